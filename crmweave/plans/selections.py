"""Apply bulk actions to user-selected records."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from crmweave.functions.sql import literal
from crmweave.jobs import DEFAULT_AS_OF, job
from crmweave.modules import MIRROR_TABLES
from crmweave.operators import quality
from crmweave.operators.frames import (
    aggregate,
    with_columns,
    select_columns,
    filter_by_table,
    union_tables,
    union_all,
    update_where,
)
from crmweave.operators.mutations import require_settable_status
from crmweave.plans.history import get_latest_changes
from crmweave.plans.quality import REQUIRED_COLUMNS
from crmweave.sources.selections import RECORD_KEY, Selection, resolve_selection
from crmweave.sources.storage import PathLike
from crmweave.sources.tables import DataPaths, Output, Tables, live


@dataclass(frozen=True)
class BulkAction:
    """An action to apply to a selection: ``delete``, or ``update_status`` with a target ``status``."""

    action: str
    selection: Selection
    status: str | None = None

    def __post_init__(self) -> None:
        if self.action == "update_status":
            require_settable_status(self.status)
        elif self.action != "delete" or self.status is not None:
            raise ValueError(
                f"an action is update_status with a status, or delete without one; not {self.action!r}"
            )


def _build_cleanup_actions(mirror: Mapping[str, DataFrame]) -> list[BulkAction]:
    """Build actions that flag records with an invalid email or a missing required value, and delete junk leads."""
    issues_by_table = {
        name: quality.issues(live(table), REQUIRED_COLUMNS.get(name, ()))
        for name, table in mirror.items()
    }
    actions = [
        BulkAction(
            "update_status",
            union_tables(issues_by_table, "id", "issue").filter("issue <> 'unlinked'"),
            "error",
        )
    ]
    if "leads" in mirror:
        actions.append(
            BulkAction(
                "delete",
                union_tables(
                    {"leads": mirror["leads"].filter("lead_status = 'Junk'")}, "id"
                ),
            )
        )
    return actions


def _consolidate_actions(tables: Tables, actions: Sequence[BulkAction]) -> DataFrame:
    """Return one row per selected record with its ordered ``actions`` and the last status they set."""
    steps = union_all(
        with_columns(
            resolve_selection(tables, bulk_action.selection),
            step=str(step),
            action=literal(bulk_action.action),
            status=f"string({literal(bulk_action.status)})",
        )
        for step, bulk_action in enumerate(actions)
    )
    return aggregate(
        steps,
        RECORD_KEY,
        actions="array_distinct(sort_array(collect_set(struct(step, action))).action)",
        new_status="max_by(status, IF(status IS NULL, NULL, step))",
    )


def _after(table: DataFrame, record_actions: DataFrame, as_of: datetime) -> DataFrame:
    updated = update_where(
        table.join(record_actions, "id", "left"),
        "actions IS NOT NULL",
        sync_status="coalesce(new_status, sync_status)",
        deleted_at=f"IF(array_contains(actions, 'delete'), {literal(as_of)}, deleted_at)",
        updated_at=literal(as_of),
    )
    return select_columns(updated, *table.columns)


@job
def act_on_selection(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    actions: Sequence[Mapping[str, Any]] | None = None,
    table_names: Sequence[str] = MIRROR_TABLES,
    history_length: int = 50,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Flag or soft-delete selected records; by default, mark invalid ones as ``error`` and delete junk leads.

    ``actions`` are applied in order. Each has the form ``{"action": "delete", "selection": {"leads": [7, 9]}}``
    or ``{"action": "update_status", "status": "error", "selection": "a_table_of_ids"}``. To inspect a
    selection without modifying it, pass it to ``lookup_rows`` or ``record_history``.

    Writes the updated mirror tables, and any unmatched ids to ``not_found``. Returns each selected
    record after the update, with its previous status and the ids of its latest logged changes.
    """
    tables = Tables(spark, data)
    out = Output(spark, output, as_of)
    mirror = tables.many(table_names)
    bulk_actions = (
        _build_cleanup_actions(mirror)
        if actions is None
        else [BulkAction(**spec) for spec in actions]
    )
    if not bulk_actions:
        raise ValueError("choose at least one action")
    existing = select_columns(
        union_tables(mirror, "id", "sync_status"),
        *RECORD_KEY,
        old_status="sync_status",
        found="true",
    )
    record_actions = out.stage(
        "chosen_records",
        _consolidate_actions(tables, bulk_actions).join(existing, RECORD_KEY, "left"),
    )
    output_tables = {
        name: _after(table, filter_by_table(record_actions, name), as_of)
        for name, table in mirror.items()
    }
    written = out.write_all(
        output_tables
        | {
            "not_found": select_columns(
                record_actions.filter("found IS NULL"), *RECORD_KEY, "actions"
            )
        }
    )

    changes = get_latest_changes(
        tables, record_actions, history_length
    ).withColumnRenamed("record_id", "id")
    histories = aggregate(
        changes,
        RECORD_KEY,
        history="sort_array(collect_list(struct(recency, change_id))).change_id",
    )
    result_columns = ("id", "source_id", "sync_status", "updated_at", "deleted_at")
    updated = union_tables({name: written[name] for name in mirror}, *result_columns)
    return select_columns(
        record_actions.join(updated, RECORD_KEY).join(histories, RECORD_KEY, "left"),
        *"table_name id actions source_id old_status sync_status updated_at deleted_at".split(),
        history="coalesce(history, array())",
    )
