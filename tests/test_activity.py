"""Tests for incremental refreshes of stored emails and visits, and for approximate aggregations."""

from bisect import bisect_left, bisect_right
from operator import itemgetter
from random import Random

import pytest

from crmweave.operators import keyed
from crmweave.plans import activity, quality
from crmweave.sources.tables import Tables
from tests.brute_force.fields import fold, groups, live
from tests.support.stages import task_figures
from tests.support.tables import (
    NOW,
    assert_same_rows,
    index_by,
    read_table,
    collect_rows,
    write_tables,
)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.mark.parametrize(
    ("load", "refresh", "table"),
    [
        (activity.import_emails, activity.refresh_recent_emails, "email_tracking"),
        (activity.import_visits, activity.refresh_recent_visits, "visits"),
    ],
)
def test_refresh_preserves_other_rows_and_is_idempotent(
    spark, awkward, tmp_path, load, refresh, table
):
    folders = [awkward, *(tmp_path / name for name in ("full", "first", "second"))]
    load(spark, awkward, output=folders[1])
    refreshed = index_by(
        refresh(spark, folders[:2], output=folders[2], look_back_minutes=6), "source_id"
    )
    refresh(spark, folders[:3], output=folders[3], look_back_minutes=6)

    before, after, after_rerun = (
        index_by(Tables(spark, folders[:count])[table], "source_id")
        for count in (2, 3, 4)
    )
    unchanged_ids = set(before) - set(refreshed)
    assert unchanged_ids and refreshed and set(after) == set(before) | set(refreshed)
    assert_same_rows(
        [after[key] for key in unchanged_ids], [before[key] for key in unchanged_ids]
    )
    assert_same_rows(list(after_rerun.values()), list(after.values()))
    assert len(read_table(folders[2], f"{table}.changed")) == len(refreshed)
    assert not (folders[2] / f"{table}.parquet").exists()


def test_dropped_deliveries_are_counted_once(spark, tmp_path):
    deliveries = [
        (1, "v", "known"),
        (2, "", "known"),
        (2, "", "known"),
        (3, None, None),
        (4, "w", "stranger"),
    ]
    feed = [
        dict(zip(["delivery_id", "source_id", "parent_source_id"], row), fetched_at=NOW)
        for row in deliveries
    ]
    data_dir = write_tables(
        tmp_path / "data", visit_feed=feed, contacts=[{"id": 1, "source_id": "known"}]
    )
    activity.import_visits(spark, data_dir, output=tmp_path / "out")
    assert read_table(tmp_path / "out", "visit_ledger") == [
        {"missing_id": 2, "unknown_parent": 1, "visits": 1, "run_at": NOW}
    ]


@pytest.mark.parametrize(
    "load", [activity.import_visits, activity.refresh_recent_visits]
)
def test_visits_without_duplicates_are_not_shuffled(many_tasks, tmp_path, load):
    contacts = [
        {"id": n, "source_id": f"c{n}", "source_modified_time": NOW} for n in range(90)
    ]
    # Synthetic, incompressible 1,000-byte referrers. The first 100 visits are delivered twice.
    feed = [
        {
            "delivery_id": n,
            "source_id": f"v{n % 3_900}",
            "parent_source_id": f"c{n % 100}",
            "referrer": referrer,
        }
        for n, referrer in enumerate(
            Random(seed).randbytes(500).hex() for seed in range(4_000)
        )
    ]
    data_dir = write_tables(tmp_path / "data", contacts=contacts, visit_feed=feed)
    with task_figures(
        many_tasks, tmp_path / "log", "Shuffle Write Metrics", "Shuffle Bytes Written"
    ) as stage_metrics:
        load(many_tasks, data_dir, output=tmp_path / "out")
    expected = {
        row["source_id"]: row["referrer"]
        for row in feed
        if row["delivery_id"] % 100 < 90
    }
    assert (
        index_by(read_table(tmp_path / "out", "visits"), "source_id", "referrer")
        == expected
    )
    assert sum(map(sum, stage_metrics.values())) < 1_000 * len(feed) / 5


def test_refresh_scans_feed_once(spark, tmp_path):
    contacts = [
        {"id": n, "source_id": f"c{n}", "source_modified_time": NOW if n < 5 else None}
        for n in range(100)
    ]
    feed = [
        {
            "delivery_id": n,
            "source_id": f"v{n % 9_000}",
            "parent_source_id": f"c{n % 100}",
        }
        for n in range(10_000)
    ]
    data_dir = write_tables(tmp_path / "data", contacts=contacts, visit_feed=feed)
    with task_figures(
        spark, tmp_path / "log", "Input Metrics", "Records Read"
    ) as stage_metrics:
        loaded = index_by(activity.refresh_recent_visits(spark, data_dir), "source_id")
    assert set(loaded) == {f"v{n}" for n in range(9_000) if n % 100 < 5}
    assert sum(map(sum, stage_metrics.values())) < 1.5 * len(feed)


@pytest.mark.parametrize(
    ("words", "broadcast_keys"), [(keyed.FILTER_WORDS, 1_000), (1, 1_000), (1, 0)]
)
def test_refresh_handles_null_keys_duplicates_and_unknown_parents(
    spark, tmp_path, monkeypatch, words, broadcast_keys
):
    monkeypatch.setattr(keyed, "FILTER_WORDS", words)
    monkeypatch.setattr(keyed, "MAX_MISTAKEN_KEYS", broadcast_keys)
    keys = [None, "", "c0", *(f"c{n}" for n in range(200))]
    contacts = [
        {"id": n, "source_id": key, "source_modified_time": NOW}
        for n, key in enumerate(keys)
    ]
    deliveries = [
        (1, "v", "c0"),
        (2, "v", "c1"),
        (3, "v", "stranger"),
        (4, "w", "c0"),
        (4, "w", "c0"),
    ]
    deliveries += [
        (5, None, "c0"),
        (6, "", "c0"),
        (7, "x", None),
        (8, "y", ""),
        (None, "z", "c2"),
    ]
    feed = [
        dict(zip(["delivery_id", "source_id", "parent_source_id"], row), fetched_at=NOW)
        for row in deliveries
    ]
    data_dir = write_tables(tmp_path / "data", contacts=contacts, visit_feed=feed)
    activity.refresh_recent_visits(spark, data_dir, output=tmp_path / "out")
    assert index_by(
        read_table(tmp_path / "out", "visits"), "source_id", "delivery_id"
    ) == {"v": 2, "w": 4, "z": None}


def test_refresh_without_recent_contacts_loads_nothing(spark, tmp_path):
    feed = [{"delivery_id": 1, "source_id": "v", "parent_source_id": "c"}]
    data_dir = write_tables(
        tmp_path / "data", contacts=[{"id": 1, "source_id": "c"}], visit_feed=feed
    )
    assert (
        collect_rows(
            activity.refresh_recent_visits(spark, data_dir, output=tmp_path / "out")
        )
        == []
    )
    assert read_table(tmp_path / "out", "visit_refresh_ledger") == [
        {"parents": 0, "run_at": NOW, "visits": 0}
    ]


def test_backfill_avoids_shuffling_unique_rows_and_every_hot_key_duplicate(
    many_tasks, tmp_path
):
    # The long referrers are synthetic test data.
    feed = [
        {
            "delivery_id": n,
            "se_module": "Leads",
            "referrer": Random(n).randbytes(500).hex(),
        }
        for n in range(5_000)
    ]
    data_dir = write_tables(
        tmp_path / "data", visit_feed=feed + feed[:100] + feed[:1] * 1_200
    )
    with task_figures(
        many_tasks, tmp_path / "log", "Shuffle Write Metrics", "Shuffle Bytes Written"
    ) as stage_metrics:
        result_rows = collect_rows(
            activity.backfill_visit_parents(
                many_tasks, data_dir, output=tmp_path / "out"
            )
        )
    assert index_by(result_rows, "delivery_id", "backfilled") == dict.fromkeys(
        range(5_000), True
    )
    written_rows = read_table(tmp_path / "out", "visit_feed")
    assert len(written_rows) == len(result_rows) == len(feed)
    assert index_by(written_rows, "delivery_id", "referrer") == index_by(
        feed, "delivery_id", "referrer"
    )
    assert sum(map(sum, stage_metrics.values())) < 1_000 * len(feed) / 5


@pytest.mark.parametrize("words", [keyed.FILTER_WORDS, 1])
@pytest.mark.parametrize("copies", [1, 2])
def test_backfill_handles_nulls_duplicates_and_saturated_bloom_filter(
    spark, tmp_path, monkeypatch, words, copies
):
    monkeypatch.setattr(keyed, "FILTER_WORDS", words)
    deliveries = [
        (None, None, "Leads"),
        (1, None, None),
        (2, "", "Leads"),
        (3, None, ""),
        (4, None, "Leads"),
    ] * copies
    deliveries += [
        (5, "deals", "Leads"),
        (5, None, "Leads"),
        *[(n, "deals", None) for n in range(6, 200)] * 2,
    ]
    feed = [
        dict(zip(["delivery_id", "parent_module", "se_module"], row))
        for row in deliveries
    ]
    data_dir = write_tables(tmp_path / "data", visit_feed=feed)
    result_rows = collect_rows(
        activity.backfill_visit_parents(spark, data_dir, output=tmp_path / "out")
    )
    expected_parents = {
        None: "leads",
        1: None,
        2: "",
        3: "",
        4: "leads",
    } | dict.fromkeys(range(5, 200), "deals")
    for rows in (result_rows, read_table(tmp_path / "out", "visit_feed")):
        assert (
            len(rows) == len(expected_parents)
            and index_by(rows, "delivery_id", "parent_module") == expected_parents
        )
    assert index_by(result_rows, "delivery_id", "backfilled") == {
        key: key in (3, 4, 5) for key in expected_parents
    }


def test_backfill_of_empty_feed_writes_evolved_schema(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", visit_feed=[])
    assert activity.backfill_visit_parents(
        spark, data_dir, output=tmp_path / "out"
    ).isEmpty()
    output_tables = Tables(spark, tmp_path / "out")
    assert (
        output_tables.names() == ["visit_feed"]
        and output_tables["visit_feed"].isEmpty()
    )
    assert output_tables["visit_feed"].columns == [
        *Tables(spark, data_dir)["visit_feed"].columns,
        "visitor_type",
    ]


@pytest.mark.parametrize("broadcast_keys", [0, 1_000])
def test_key_matching_is_exact_with_saturated_bloom_filter(
    many_tasks, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(keyed, "FILTER_WORDS", 2)
    monkeypatch.setattr(keyed, "MAX_MISTAKEN_KEYS", broadcast_keys)
    df = many_tasks.range(1_000).selectExpr(
        "id", "nullif(string(id % 500), '0') AS key"
    )
    lookup_df = df.filter("id % 10 = 0")
    match_flags = index_by(
        keyed.flag_matches_by_distinct_keys(df, lookup_df, "key", "id", "found"),
        "id",
        "found",
    )
    assert match_flags == {n: n % 10 == 0 and n % 500 > 0 for n in range(1_000)}
    candidate_ids, unmatched_ids = (
        set(index_by(split_df, "id"))
        for split_df in keyed.split_by_bloom_filter(df, lookup_df, "key")
    )
    assert (
        set(range(0, 1_000, 10)) < candidate_ids
        and unmatched_ids
        and sorted([*candidate_ids, *unmatched_ids]) == list(range(1_000))
    )


def test_approx_visit_reach_is_within_tolerance(spark, data):
    visits_by_page = groups(
        collect_rows(activity.import_visits(spark, data)), itemgetter("visited_page")
    )
    reach = index_by(activity.approx_visit_reach(spark, data), "visited_page")
    assert set(reach) == set(visits_by_page)
    for page, rows in visits_by_page.items():
        assert reach[page]["visits"] == len(rows)
        assert is_within_tolerance(
            reach[page]["visitors_estimate"],
            len({row["parent_source_id"] for row in rows}),
        )
        durations = sorted(
            row["time_spent"] for row in rows if row["time_spent"] is not None
        )
        for quantile, estimate in [
            (0.5, reach[page]["median_seconds"]),
            (0.95, reach[page]["p95_seconds"]),
        ]:
            ranks = range(
                bisect_left(durations, estimate) + 1,
                bisect_right(durations, estimate) + 1,
            )
            tolerance = 0.01 * len(durations) + 1
            assert (
                any(
                    abs(rank - quantile * len(durations)) <= tolerance for rank in ranks
                )
                if durations
                else estimate is None
            )


def test_approx_column_profile_is_within_tolerance(spark, data):
    profile = collect_rows(quality.approx_column_profile(spark, data))
    assert len(profile) == 17
    for stats in profile:
        values = list(
            filter(
                None,
                (
                    fold(row[stats["column_name"]])
                    for row in live(read_table(data, stats["table_name"]))
                ),
            )
        )
        assert stats["filled"] == len(values) and is_within_tolerance(
            stats["distinct_estimate"], len(set(values))
        )
