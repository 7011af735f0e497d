"""Test that large upserts and snapshot diffs avoid shuffling existing rows, and that ledgers need no second scan."""

import re
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest

from crmweave.modules import MIRROR_TABLES
from crmweave.operators import keyed
from crmweave.operators.changes import diff_snapshots
from crmweave.operators.digests import filter_changed_ranges
from crmweave.operators.frames import align_to_schema, with_columns, select_columns
from crmweave.operators.upsert import upsert
from crmweave.plans import edits, pull
from crmweave.session import run_concurrently
from crmweave.sources.meters import Meter
from crmweave.sources.storage import materialize
from crmweave.sources.tables import MIRROR_BUCKETS_CONF, Output, Tables
from tests.brute_force import sync
from tests.support.stages import task_figures
from tests.support.tables import (
    NOW,
    StoredTables,
    assert_same_rows,
    assert_rows_match_ignoring_nulls,
    index_by,
    read_table,
    collect_rows,
)


def total(stages):
    return sum(map(sum, stages.values()))


def generate_leads(spark, awkward, count):
    """Generate leads with incompressible descriptions; a third have a null or empty ``source_id``."""
    leads_df = select_columns(
        spark.range(count, numPartitions=4),
        "id",
        source_id="IF(id % 3 = 0, nullif(repeat('x', id % 2), 'x'), concat('R', id))",
        description="concat(sha2(string(id), 512), sha2(string(-id), 512))",
    )
    return align_to_schema(leads_df, Tables(spark, awkward)["leads"])


def test_bucketed_pulls_match_unbucketed_and_preserve_bucketing(
    spark, awkward, tmp_path
):
    def pull_twice(folders, name):
        for job in (pull.bulk_pull, pull.incremental_pull):
            job(spark, folders, output=tmp_path / f"{name}-{job.__name__}")
            folders = [*folders, tmp_path / f"{name}-{job.__name__}"]
        return Tables(spark, folders)

    pull.bucket_mirror(spark, awkward, output=tmp_path / "buckets", buckets=3)
    unbucketed, bucketed = run_concurrently(
        spark,
        lambda: pull_twice([awkward], "plain"),
        lambda: pull_twice([awkward, tmp_path / "buckets"], "bucketed"),
    )
    for table in MIRROR_TABLES:
        assert_same_rows(bucketed[table], unbucketed[table])
        assert (bucketed.buckets(table), unbucketed.buckets(table)) == (3, None)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_bucketed_upsert_shuffles_only_incoming_rows(
    many_tasks, awkward, tmp_path, capsys
):
    Output(many_tasks, tmp_path / "base").write(
        "leads", generate_leads(many_tasks, awkward, 60_000)
    )
    pull.bucket_mirror(
        many_tasks,
        tmp_path / "base",
        output=tmp_path / "buckets",
        table_names=["leads"],
        buckets=5,
    )
    target_df = Tables(many_tasks, tmp_path / "buckets")["leads"]
    incoming_df = select_columns(
        many_tasks.range(0, 60_000, 100), source_id="concat('R', id)", city="'New'"
    )
    with task_figures(
        many_tasks, tmp_path / "log", "Shuffle Write Metrics", "Shuffle Records Written"
    ) as stages:
        merged_df = upsert(target_df, incoming_df, NOW, buckets=5)
        written_df = Output(many_tasks, tmp_path / "out").write(
            "leads", merged_df, buckets=5
        )
    assert total(stages) < 4 * 600
    outcomes = index_by(
        written_df.groupBy("sync_outcome").count(), "sync_outcome", "count"
    )
    assert outcomes == {"kept": 59_600, "updated": 400, "inserted": 200}
    rows_per_file = index_by(
        written_df.groupBy("_metadata.file_name").count(), "file_name", "count"
    )
    assert len(rows_per_file) <= 20 and max(rows_per_file.values()) < 60_000 / 5

    Tables(many_tasks, tmp_path / "out")["leads"].filter("source_id = 'R300'").groupBy(
        "source_id"
    ).count().explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and re.search(
        "SelectedBucketsCount: 1 out of 5", plan
    )


def test_upsert_without_broadcast_shuffles_few_target_rows(
    many_tasks, awkward, tmp_path
):
    target_df = materialize(generate_leads(many_tasks, awkward, 60_000))
    incoming_df = select_columns(
        many_tasks.range(0, 60_000, 100), source_id="concat('R', id)", city="'New'"
    )
    with task_figures(
        many_tasks, tmp_path / "log", "Shuffle Write Metrics", "Shuffle Records Written"
    ) as stages:
        merged_df = materialize(upsert(target_df, incoming_df, NOW))
    outcomes = index_by(
        merged_df.groupBy("sync_outcome").count(), "sync_outcome", "count"
    )
    assert outcomes == {"kept": 59_600, "updated": 400, "inserted": 200}
    assert total(stages) < 60_000 / 10


def test_upsert_finds_new_keys_without_extra_batch_scan(many_tasks, awkward, tmp_path):
    target_df = materialize(generate_leads(many_tasks, awkward, 300))
    incoming_df = materialize(
        select_columns(
            many_tasks.range(20_000), source_id="concat('R', id)", city="'New'"
        )
    )
    with task_figures(
        many_tasks, tmp_path / "log", "Input Metrics", "Records Read"
    ) as stages:
        merged_df = materialize(upsert(target_df, incoming_df, NOW))
    outcomes = index_by(
        merged_df.groupBy("sync_outcome").count(), "sync_outcome", "count"
    )
    assert outcomes == {"kept": 100, "updated": 200, "inserted": 19_800}
    assert total(stages) < 3.5 * 20_000


@pytest.mark.parametrize("words", [keyed.FILTER_WORDS, 1])
def test_upsert_handles_null_keys_duplicate_keys_and_empty_inputs(
    spark, awkward, monkeypatch, words
):
    def count_outcomes(existing_df, batch_df):
        return Counter(
            row["sync_outcome"]
            for row in collect_rows(upsert(existing_df, batch_df, NOW))
        )

    monkeypatch.setattr(keyed, "FILTER_WORDS", words)
    key_expr = "array(NULL, '', 'R1', 'R1', 'R2', 'other')[id]"
    target_df = with_columns(generate_leads(spark, awkward, 6), source_id=key_expr)
    incoming_df = select_columns(
        spark.range(300), source_id="IF(id = 0, NULL, concat('R', id))", city="'New'"
    )
    assert count_outcomes(target_df, incoming_df) == {
        "kept": 3,
        "updated": 3,
        "inserted": 297,
    }
    assert count_outcomes(target_df.limit(0), incoming_df) == {"inserted": 299}
    assert count_outcomes(target_df, incoming_df.limit(0)) == {"kept": 6}


def test_mirror_buckets_conf_enables_bucketed_writes(spark, awkward, tmp_path):
    session = spark.newSession()
    session.conf.set(MIRROR_BUCKETS_CONF, "2")
    for job_session, name in ((session, "bucketed"), (spark, "plain")):
        edits.delete_records(
            job_session, awkward, output=tmp_path / name, table_names=["leads"]
        )
    assert Tables(spark, tmp_path / "bucketed").buckets("leads") == 2
    assert_same_rows(
        Tables(spark, tmp_path / "bucketed")["leads"],
        read_table(tmp_path / "plain", "leads"),
    )


def test_metrics_are_observed_during_write_and_recomputed_after_restart(
    spark, tmp_path
):
    def write_and_measure(name, df):
        metrics = Meter(even="count_if(id % 2 = 0)", highest="max(id)")
        written_df = Output(spark, tmp_path).write(name, df, meter=metrics)
        with task_figures(
            spark,
            tmp_path / f"log{id(metrics)}{df.count()}",
            "Input Metrics",
            "Records Read",
        ) as stages:
            metric_values = metrics.read(written_df)
        return metric_values, total(stages)

    assert write_and_measure("numbers", spark.range(9).repartition(3)) == (
        {"even": 5, "highest": 8},
        0,
    )
    assert write_and_measure("numbers", spark.range(99)) == (
        {"even": 5, "highest": 8},
        9,
    )
    assert write_and_measure("none", spark.range(9).filter("false"))[0] == {
        "even": 0,
        "highest": None,
    }


def test_pull_rescans_written_mirror_only_after_restart(
    spark, awkward, tmp_path, stop_before, monkeypatch
):
    recomputed, has_observed = [], Meter._has_observed
    monkeypatch.setattr(
        Meter,
        "_has_observed",
        lambda metrics: has_observed(metrics) or recomputed.append(metrics),
    )
    with stop_before("pull_ledger.parquet"):
        pull.sync_ledger(spark, awkward, output=tmp_path)
    assert not recomputed
    ledger_df = pull.sync_ledger(spark, awkward, output=tmp_path)
    assert len(recomputed) == len(MIRROR_TABLES) + 1
    assert_rows_match_ignoring_nulls(ledger_df, sync.sync_ledger(StoredTables(awkward)))


def test_run_is_logged_once_with_its_duration(spark, awkward, tmp_path):
    entries = []
    for _ in range(2):
        pull.incremental_pull(spark, awkward, output=tmp_path, modules=["leads"])
        entries += read_table(tmp_path, "sync_jobs.appended")
    assert entries[0] == entries[1] and entries[0]["started_at"] == NOW
    assert (
        timedelta(seconds=0.1)
        < entries[0]["completed_at"] - NOW
        < timedelta(minutes=10)
    )


def test_snapshot_diff_shuffles_far_less_than_full_join(many_tasks, awkward, tmp_path):
    before_df = materialize(
        generate_leads(many_tasks, awkward, 100_000).orderBy("description")
    )
    edited_df = with_columns(
        before_df,
        city="IF(id % 1000 = 7, 'Moved', city)",
        updated_at="timestamp_seconds(id)",
    )
    after_df = materialize(
        with_columns(edited_df, id="IF(id = 5, -1, id)").repartition(3)
    )
    metric = ("Shuffle Write Metrics", "Shuffle Bytes Written")
    with task_figures(many_tasks, tmp_path / "pruned", *metric) as diff_stages:
        changes = index_by(
            diff_snapshots(before_df, after_df, ignore=["updated_at"]),
            "id",
            "change_type",
        )
    with task_figures(many_tasks, tmp_path / "whole", *metric) as full_join_stages:
        before_df.join(after_df, "id", "full").write.format("noop").mode(
            "append"
        ).save()
    assert changes == dict.fromkeys(range(7, 100_000, 1_000), "updated") | {
        5: "deleted",
        -1: "created",
    }
    assert total(diff_stages) < total(full_join_stages) / 10


def test_snapshot_diff_detects_changes_in_duplicate_rows(spark):
    before_df, after_df = (
        spark.createDataFrame(
            [(1, city), (1, city), (99, "Bath")], "id bigint, city string"
        )
        for city in ("Leeds", "York")
    )
    assert index_by(
        diff_snapshots(before_df, after_df).distinct(), "id", "changed_columns"
    ) == {1: ["city"]}


@pytest.mark.parametrize("key_type", ["bigint", "string"])
@pytest.mark.parametrize("bitmap_words", [1, 2**21])
def test_digests_detect_changes_missed_by_naive_hash(spark, key_type, bitmap_words):
    base_row = ("x", None, ["y", None], Decimal(1))
    changes = {
        -17: (None, "x", *base_row[2:]),
        16: (*base_row[:2], [None, "y"], base_row[3]),
        2**62: (*base_row[:3], None),
    }
    swapped = {32: ("p", *base_row[1:]), 33: ("q", *base_row[1:])}
    before = dict.fromkeys([*changes, None, 5_000, 9_001], base_row) | swapped
    after = before | changes | dict(zip(swapped, reversed(swapped.values())))
    schema = "id bigint, a string, b string, c array<string>, d decimal(5,2)"
    dfs = [
        spark.createDataFrame([(key, *row) for key, row in rows.items()], schema)
        for rows in (before, after)
    ]
    typed_dfs = [with_columns(df, id=f"CAST(id AS {key_type})") for df in dfs]
    for filtered_df in filter_changed_ranges(
        *typed_dfs, "id", list("abcd"), bitmap_words
    ):
        retained_ids = {
            row["id"] and int(row["id"]) for row in collect_rows(filtered_df)
        }
        assert retained_ids >= {*changes, *swapped, None} and (
            bitmap_words == 1 or not retained_ids & {5_000, 9_001}
        )
