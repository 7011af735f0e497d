"""Tests for the SQL console, table browsing, output folders and the CLI."""

import json

import pytest

from crmweave.cli import build_parser, main
from crmweave.jobs import get_registered_jobs
from crmweave.operators.console import NotReadOnlyError
from crmweave.plans import access, edits
from tests.support.tables import NOW, index_by, read_table, collect_rows, write_tables


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW leads",
        "SET spark.sql.shuffle.partitions = 1",
        "WITH few AS (SELECT id FROM leads) INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT * FROM few",
        "FROM leads INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT id",
        "SELECT 1; CREATE TABLE copy USING parquet LOCATION '{target}' AS SELECT 1",
        "SELECT 1) INSERT OVERWRITE DIRECTORY '{target}' USING parquet (SELECT 1",
        "EXPLAIN DROP VIEW leads",
        "EXECUTE IMMEDIATE 'DROP VIEW leads'",
        "SELECT TRANSFORM (id) USING 'mkdir {target}' FROM leads",
        "SELECT `Reflect` /* hidden */ ('java.lang.System', 'setProperty', 'a', 'b')",
        "SELECT "
        + "1, " * 40
        + "java_method('java.lang.System', 'setProperty', 'a', 'b')",
        "SELECT IDENTIFIER('ref' || 'lect')('java.lang.System', 'setProperty', 'a', 'b')",
    ],
)
def test_console_rejects_non_read_only_statements(spark, awkward, tmp_path, statement):
    with pytest.raises(NotReadOnlyError):
        access.sql_console(
            spark, awkward, statement=statement.format(target=tmp_path / "written")
        )
    assert not (tmp_path / "written").exists()


@pytest.mark.parametrize(("max_rows", "truncated"), [(2, True), (3, False)])
def test_console_preserves_order_and_reports_truncation(
    spark, awkward, tmp_path, max_rows, truncated
):
    statement = (
        "-- the first leads\nselect id from LEADS where id < 1 order by id desc;"
    )
    result_df = access.sql_console(
        spark, awkward, output=tmp_path, statement=statement, max_rows=max_rows
    )
    assert list(index_by(result_df, "id")) == [0, -1, -2][:max_rows]
    assert json.loads((tmp_path / "answer.json").read_text()) == {
        "row_count": max_rows,
        "truncated": truncated,
    }


@pytest.mark.parametrize(
    "start",
    ["explain formatted", "-- why slow?\n/* a\nb */ EXPLAIN /* how */ extended"],
)
def test_console_supports_explain(spark, awkward, start):
    [row] = collect_rows(
        access.sql_console(spark, awkward, statement=f"{start} SELECT id FROM deals")
    )
    assert "Scan parquet" in row["plan"]


def test_pagination_returns_all_rows_in_sort_order(spark, tmp_path):
    write_tables(
        tmp_path,
        leads=[
            {"id": lead_id, "city": city}
            for lead_id, city in enumerate([None, "b", "B", "b", "a"])
        ],
    )
    options = {"table": "leads", "sort_by": "city", "descending": False, "page_size": 3}
    pages = [
        index_by(
            access.browse_page(spark, tmp_path, page=page, **options), "row_no", "id"
        )
        for page in (1, 2, 3)
    ]
    assert pages == [{1: 2, 2: 4, 3: 1}, {4: 3, 5: 0}, {}]


def test_search_treats_backslashes_and_quotes_as_literals(spark, tmp_path):
    write_tables(
        tmp_path,
        leads=[{"id": 1, "city": "It's C:\\Temp"}, {"id": 2, "city": "It's C:_emp"}],
    )
    matched_ids = list(
        index_by(
            access.search_rows(
                spark, tmp_path, table="leads", pattern="'S c:\\_emp", sync_status=None
            ),
            "id",
        )
    )
    assert matched_ids == [1]


def test_output_folder_cannot_be_reused_by_another_run(spark, awkward, tmp_path):
    edits.purge_expired(spark, awkward, output=tmp_path)
    edits.purge_expired(spark, str(awkward), output=tmp_path)
    with pytest.raises(FileExistsError, match="another run"):
        edits.purge_expired(spark, awkward, output=tmp_path, upload_retention_hours=1)
    with pytest.raises(FileExistsError, match="not empty"):
        edits.purge_expired(spark, awkward, output=awkward)


def test_reading_unfinished_run_output_raises(spark, awkward, tmp_path, stop_before):
    with stop_before("sync_jobs.parquet"):
        edits.purge_expired(spark, awkward, output=tmp_path)
    with pytest.raises(RuntimeError, match="unfinished"):
        access.lookup_rows(spark, [awkward, tmp_path])


def test_missing_input_folder_raises(spark, awkward, tmp_path):
    with pytest.raises(FileNotFoundError, match="mistyped"):
        access.lookup_rows(spark, [awkward, tmp_path / "mistyped"])


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(LookupError, match="contacts"):
        access.search_rows(spark, tmp_path)


def test_cli_has_help_for_every_job(capsys):
    parser = build_parser()
    for job_name in get_registered_jobs():
        assert job_name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job_name, "--help"])
        assert "--data" in capsys.readouterr().out


def test_cli_chains_jobs(spark, tmp_path):
    contacts = [
        {"id": contact_id, "phone": "123", "last_name": "Ross"}
        for contact_id in (1, 2, 3)
    ]
    data_dir = write_tables(tmp_path / "data", contacts=contacts)
    merged_dir = tmp_path / "merged"
    report_dir = tmp_path / "report"
    main(
        [
            "merge_duplicates",
            "--data",
            str(data_dir),
            "--output",
            str(merged_dir),
            "--key",
            "phone",
            "--as-of",
            "2025-07-01",
        ],
        spark,
    )
    assert index_by(read_table(merged_dir, "contacts"), "id", "deleted_at") == {
        1: None,
        2: NOW,
        3: NOW,
    }
    main(
        [
            "field_completeness",
            "--data",
            str(data_dir),
            str(merged_dir),
            "--output",
            str(report_dir),
            "--table-names",
            '["contacts"]',
        ],
        spark,
    )
    assert (
        index_by(read_table(report_dir, "field_completeness"), "column_name", "filled")[
            "phone"
        ]
        == 1
    )
