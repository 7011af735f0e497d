"""Tests for jobs that operate on user-selected records."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crmweave.cli import build_parser
from crmweave.plans.access import lookup_rows
from crmweave.plans.edits import delete_records, set_sync_status
from crmweave.plans.history import record_history
from crmweave.plans.selections import act_on_selection
from tests.support.tables import (
    NOW,
    assert_same_rows,
    index_by,
    read_table,
    write_tables,
)


@pytest.fixture
def base(tmp_path):
    change_log = [
        {"id": i, "table_name": "leads", "record_id": 1 + i // 2} for i in range(4)
    ]
    leads = [{"id": lead_id, "sync_status": "synced"} for lead_id in (1, 2, 3)]
    base_dir = write_tables(tmp_path / "base", leads=leads, change_log=change_log)
    pq.write_table(
        pa.table({"table_name": ["leads", "leads", "deals"], "id": [2, 2, 3]}),
        base_dir / "picked.parquet",
    )
    return base_dir


def test_actions_apply_in_order_and_report_unknown_ids(spark, base, tmp_path):
    options = {
        "table_names": ["leads"],
        "actions": [
            {"action": "delete", "selection": "picked"},
            {
                "action": "update_status",
                "status": "error",
                "selection": {"leads": [1, 2, 9]},
            },
            {"action": "update_status", "status": "pending", "selection": {"leads": 1}},
        ],
    }
    rows = index_by(
        act_on_selection(spark, base, output=tmp_path / "first", **options), "id"
    )
    assert {
        key: (r["actions"], r["sync_status"], r["deleted_at"], r["history"])
        for key, r in rows.items()
    } == {
        1: (["update_status"], "pending", None, [1, 0]),
        2: (["delete", "update_status"], "error", NOW, [3, 2]),
    }
    assert index_by(
        read_table(tmp_path / "first", "not_found"), "table_name", "id"
    ) == {"leads": 9, "deals": 3}
    act_on_selection(
        spark, [base, tmp_path / "first"], output=tmp_path / "second", **options
    )
    assert_same_rows(
        read_table(tmp_path / "second", "leads"),
        read_table(tmp_path / "first", "leads"),
    )


def test_selection_accepts_single_id_list_or_table(spark, base):
    for selection, expected_ids in [
        (3, {3}),
        ([1, 1, 9], {1}),
        ([], set()),
        ("picked", {2}),
        (spark.range(3), {1, 2}),
    ]:
        assert (
            set(
                index_by(
                    lookup_rows(spark, base, table="leads", selection=selection), "id"
                )
            )
            == expected_ids
        )
    assert index_by(
        record_history(spark, base, selection={"leads": 2}), "recency", "change_id"
    ) == {1: 3, 2: 2}
    options = {"selection": {"leads": [3, 9]}, "table_names": ["leads"]}
    assert index_by(delete_records(spark, base, **options), "record_id", "outcome") == {
        3: "deleted",
        9: "not_found",
    }
    assert index_by(set_sync_status(spark, base, **options), "id", "sync_status") == {
        1: "synced",
        2: "synced",
        3: "pending",
    }


@pytest.mark.parametrize(
    ("text", "selection"),
    [("7", 7), ("picked", "picked"), ('{"leads": [1]}', {"leads": [1]})],
)
def test_cli_parses_selection_argument(text, selection):
    assert (
        build_parser()
        .parse_args(["lookup_rows", "--data", "base", "--selection", text])
        .selection
        == selection
    )


@pytest.mark.parametrize(
    "action",
    [
        {"action": "archive", "selection": {"leads": 1}},
        {"action": "update_status", "status": "conflict", "selection": {"leads": 1}},
        {"action": "delete", "selection": [1]},
    ],
)
def test_invalid_actions_are_rejected(spark, base, action):
    with pytest.raises(ValueError):
        act_on_selection(spark, base, table_names=["leads"], actions=[action])
