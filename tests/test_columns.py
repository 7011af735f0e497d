"""Tests for schema evolution: merging files with different schemas and adding user-defined columns."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crmweave.plans import activity, edits, pull
from crmweave.plans.columns import add_column, add_column_between_loads
from crmweave.sources.tables import Tables
from tests.brute_force import files
from tests.support.files import make_delimited_bytes
from tests.support.tables import (
    NOW,
    StoredTables,
    assert_same_rows,
    index_by,
    read_table,
    collect_rows,
    write_file,
    write_tables,
)


def write_partitioned_files(table_dir, *parts):
    for index, part in enumerate(parts):
        path = table_dir / f"day={index % 2}" / f"part [{index}].parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(part), path)


@pytest.mark.parametrize("newer_name", ["a.parquet", "z.parquet"])
def test_rewrite_merges_schemas_across_files(spark, tmp_path, newer_name):
    feed_dir = tmp_path / "data" / "visit_feed.parquet"
    write_file(
        feed_dir / "m.parquet",
        "visit_feed",
        [{"delivery_id": 1, "se_module": "Leads", "browser": "Old"}],
    )
    pq.write_table(
        pa.table({"delivery_id": [2], "visitor_type": ["returning"], "campaign": [7]}),
        feed_dir / newer_name,
    )
    activity.backfill_visit_parents(spark, tmp_path / "data", output=tmp_path / "out")
    written_rows = index_by(read_table(tmp_path / "out", "visit_feed"), "delivery_id")
    columns = ("parent_module", "browser", "visitor_type", "campaign")
    actual = {key: [row[name] for name in columns] for key, row in written_rows.items()}
    assert actual == {1: ["leads", "Old", None, None], 2: [None, None, "returning", 7]}


def test_numeric_types_are_widened_across_files(spark, tmp_path):
    narrow = {
        "id": pa.array([1], pa.int32()),
        "price": pa.array([Decimal("123.5")], pa.decimal128(4, 1)),
    }
    wide = {
        "id": [2**40],
        "price": pa.array([Decimal("0.125")], pa.decimal128(4, 3)),
        "note": ["new"],
    }
    write_partitioned_files(
        tmp_path / "sales.parquet",
        narrow,
        narrow,
        wide,
        narrow,
        {"id": pa.array([3], pa.int16())},
    )
    rows = {
        (row["id"], row["price"], row["note"], row["day"])
        for row in collect_rows(Tables(spark, tmp_path)["sales"])
    }
    narrow_row = (1, Decimal("123.5"), None)
    wide_row = (2**40, Decimal("0.125"), "new", 0)
    assert rows == {(*narrow_row, 0), (*narrow_row, 1), wide_row, (3, None, None, 0)}


@pytest.mark.parametrize("other", ["seven", 0.5])
def test_lossy_type_change_is_rejected(spark, tmp_path, other):
    write_partitioned_files(
        tmp_path / "sales.parquet", {"amount": [7]}, {"amount": [other]}
    )
    with pytest.raises(TypeError, match="column amount"):
        Tables(spark, tmp_path).get("sales")


def test_added_column_requires_no_rewrite_and_is_preserved_by_later_jobs(
    spark, tmp_path
):
    staged_change = {
        "id": 1,
        "table_name": "leads",
        "record_id": 1,
        "change_type": "update",
        "review_status": "approved",
    }
    body = json.dumps({"data": [{"id": "a", "City": "Pulled"}, {"id": "c"}]})
    base_dir = write_tables(
        tmp_path / "base",
        leads=[{"id": 1, "source_id": "a"}, {"id": 2, "source_id": "b"}],
        staged_changes=[
            staged_change | {"proposed_data": '{"next_call": "2025-08-01"}'}
        ],
        record_pages=[
            {"page_id": 1, "module_name": "Leads", "fetched_at": NOW, "body": body}
        ],
    )
    folders = [base_dir, *(tmp_path / name for name in ("added", "patched", "pulled"))]
    columns_df = add_column(
        spark,
        base_dir,
        output=folders[1],
        table="leads",
        column="Next Call!",
        column_type="DATE",
    )
    assert collect_rows(columns_df)[-1] == {
        "column_name": "next_call",
        "column_type": "date",
    }
    assert not read_table(folders[1], "leads.appended")
    edits.bulk_update_records(spark, folders[:2], output=folders[2])
    pull.incremental_pull(spark, folders[:3], output=folders[3], modules=["leads"])
    next_calls = index_by(Tables(spark, folders)["leads"], "source_id", "next_call")
    assert next_calls == {"a": date(2025, 8, 1), "b": None, "c": None}
    assert index_by(
        edits.compare_snapshots(spark, folders[:3], earlier=base_dir),
        "id",
        "changed_columns",
    ) == {1: ["next_call", "sync_status"]}


@pytest.mark.parametrize(
    ("options", "error", "message"),
    [
        ({"table": "nothing"}, LookupError, "no table"),
        ({"column_type": "text; DROP"}, ValueError, "unknown type"),
        ({"column_type": "decimal(39,0)"}, ValueError, "unknown type"),
        ({"column": " Lead Status "}, ValueError, "already has"),
        ({"column": "Page Id"}, ValueError, "reserved"),
    ],
)
def test_invalid_options_are_rejected_before_loading(
    spark, awkward, tmp_path, options, error, message
):
    with pytest.raises(error, match=message):
        add_column_between_loads(spark, awkward, output=tmp_path, **options)
    assert not (tmp_path / "phases").exists()


def test_only_second_load_populates_column_and_restart_is_idempotent(
    spark, tmp_path, stop_before
):
    def make_upload(file_id, days_ago, *rows):
        metadata = {
            "file_id": file_id,
            "kind": "upload",
            "target_table": "leads",
            "file_name": "x.csv",
        }
        content = make_delimited_bytes([["Email", "Score"], *rows])
        return metadata | {
            "landed_at": NOW - timedelta(days=days_ago),
            "file_bytes": content,
        }

    landed_files = [
        make_upload(1, 20, ["b", "1"], ["a", "2"], ["ragged"]),
        make_upload(2, 15, ["b", "3"], ["c", "4"], ["d", "many"]),
    ]
    data_dir = write_tables(
        tmp_path / "data", leads=[{"id": 1, "email": "a"}], landed_files=landed_files
    )
    output_dir = tmp_path / "out"
    options = {"output": output_dir, "column": "Score", "column_type": "integer"}
    for crash_point in ("2-column/leads.appended.parquet", "3-load/leads.parquet"):
        with stop_before(crash_point):
            add_column_between_loads(spark, data_dir, **options)
    rows = index_by(add_column_between_loads(spark, data_dir, **options), "email")
    actual = {
        email: (row["origin"], row["file_id"], row["score"])
        for email, row in rows.items()
    }
    assert actual == {
        "a": ("stored", None, None),
        "b": ("first_load", 1, None),
        "c": ("second_load", 2, 4),
    }
    tables = Tables(spark, [data_dir, output_dir])
    assert sorted(index_by(tables["leads"], "id", "email").values()) == ["a", "b", "c"]
    assert index_by(tables["upload_quarantine"], "file_id", "reason") == {
        1: "ragged",
        2: "bad_value",
    }
    assert len(index_by(tables["sync_jobs"], "id")) == 2


def test_split_loads_insert_same_rows_as_single_import(spark, awkward):
    added_at = sorted(
        {file["landed_at"] for file in read_table(awkward, "landed_files")}
    )[1]
    loaded_df = add_column_between_loads(spark, awkward, added_at=added_at).filter(
        "origin <> 'stored'"
    )
    inserted_rows = (
        row
        for row in files.import_uploads(StoredTables(awkward))
        if row["outcome"] == "inserted"
    )
    assert_same_rows(
        loaded_df.select("file_id", "row_no"),
        [{k: r[k] for k in ("file_id", "row_no")} for r in inserted_rows],
    )
