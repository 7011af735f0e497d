"""Tests for as-of joins, validity intervals and point-in-time lookups under skew (one key has a third of the rows)."""

import json
from datetime import timedelta
from random import Random

from crmweave.operators.frames import select_columns
from crmweave.operators.timeline import as_of_join
from crmweave.plans.history import field_timeline, field_values_at
from tests.brute_force import edits
from tests.support.stages import shuffle_rows_per_task
from tests.support.tables import (
    NOW,
    StoredTables,
    assert_rows_match_ignoring_nulls,
    index_by,
    write_tables,
)


def get_max_task_size(stages):
    return max(map(max, stages.values()))


def test_as_of_join_matches_hot_key_rows_across_tasks(many_tasks, tmp_path):
    left_df = select_columns(
        many_tasks.range(30_000),
        "id",
        key="IF(id % 3 = 0, 0, id)",
        time="nullif(id, 3000)",
    )
    events_df = many_tasks.createDataFrame(
        [
            (0, 300, 1),
            (0, 300, 2),
            (0, 21_000, 0),
            (0, None, 3),
            (7, 7, 4),
            (8, 9, 5),
            (None, 0, 6),
        ],
        "key long, sent long, name long",
    )
    with shuffle_rows_per_task(many_tasks, tmp_path / "log") as stages:
        joined_by_id = index_by(
            as_of_join(left_df, events_df, "key", ["time", "id"], ["sent", "name"]),
            "id",
        )
    matches = {
        row_id: (row["event"]["name"], row["place"])
        for row_id, row in joined_by_id.items()
        if row["event"] or row["place"]
    }
    first_interval = [time for time in range(300, 21_000, 3) if time != 3_000]
    second_interval = range(21_000, 30_000, 3)
    expected = {
        time: (name, rank)
        for name, times in ((2, first_interval), (0, second_interval))
        for rank, time in enumerate(times, 1)
    }
    assert len(joined_by_id) == 30_000 and matches == expected | {7: (4, 1)}
    assert get_max_task_size(stages) <= 10_000 / 3


def test_hot_key_validity_intervals_are_contiguous_across_tasks(many_tasks, tmp_path):
    rng = Random(0)
    change_log = [
        {
            "id": change_id,
            "table_name": "leads",
            "record_id": 0 if change_id % 3 == 0 else change_id % 997,
            "detected_at": NOW - timedelta(seconds=rng.randrange(9_000)),
            "change_type": "deleted" if rng.random() < 0.001 else "updated",
            "new_values": json.dumps(
                {
                    "steady": 1,
                    rng.choice(["city"] * 999 + ["rare"]): rng.choice([None, "a"]),
                }
            ),
        }
        for change_id in range(18_000)
    ]
    data_dir = write_tables(tmp_path / "data", change_log=change_log)
    with shuffle_rows_per_task(many_tasks, tmp_path / "log") as stages:
        timeline_df = field_timeline(many_tasks, data_dir, output=tmp_path / "out")
    assert_rows_match_ignoring_nulls(
        timeline_df, edits.field_timeline(StoredTables(data_dir))
    )
    # The hot key has 6,000 change log entries with two fields each.
    assert get_max_task_size(stages) <= 12_000 / 3

    as_of = NOW - timedelta(hours=1)
    assert_rows_match_ignoring_nulls(
        field_values_at(many_tasks, tmp_path / "out", as_of=as_of),
        edits.field_values_at(StoredTables(data_dir), as_of),
    )
