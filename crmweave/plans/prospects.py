"""Jobs that deduplicate external prospect lists against existing records and promote rows into mirror tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crmweave.functions.rules import first_violation
from crmweave.functions.sql import (
    case_when,
    first_matching_label,
    literal,
    quoted,
    struct_of,
)
from crmweave.jobs import DEFAULT_AS_OF, job
from crmweave.modules import resolve
from crmweave.operators.frames import (
    aggregate,
    with_columns,
    select_columns,
    require_columns,
    update_where,
)
from crmweave.operators.matching import FieldPairs
from crmweave.operators.mutations import (
    prepare_new_records,
    evolve_schema,
    insert_records,
    require_settable_status,
)
from crmweave.operators.screening import (
    DEDUP_COLUMNS,
    DEDUP_STATUSES,
    DuplicateScreener,
)
from crmweave.plans.pull import load_mirror_tables
from crmweave.sources.storage import PathLike
from crmweave.sources.tables import DataPaths, Output, Tables

# The (prospect column, lead column) pairs used as match keys.
SCREENED_FIELDS = (("contact_email", "email"), ("company_name", "company"))

# Maps each column of a new lead to its source column in prospects.
PROMOTED_FIELDS = {
    "company": "company_name",
    "email": "contact_email",
    "first_name": "first_name",
    "last_name": "last_name",
    "phone": "phone",
    "industry": "industry",
    "number_of_employees": "company_size",
}

# Maps each column of a new contact to its source column in prospects.
CONTACT_FIELDS = {
    "account_name": "company_name",
    "first_name": "first_name",
    "last_name": "last_name",
    "email": "contact_email",
    "phone": "phone",
    "description": "notes",
}


def _label_duplicates(
    tables: Tables, list_table: str, screener: DuplicateScreener
) -> DataFrame:
    return screener.apply(tables[list_table], tables.live(screener.master_name))


def _run_screening(
    spark: SparkSession,
    data: DataPaths,
    output: PathLike | None,
    list_table: str,
    screener: DuplicateScreener,
) -> DataFrame:
    written = Output(spark, output).write(
        list_table, _label_duplicates(Tables(spark, data), list_table, screener)
    )
    return select_columns(written, "id", *DEDUP_COLUMNS)


@job
def screen_prospects_exact(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    list_table: str = "prospects",
    target: str = "leads",
    pairs: FieldPairs = SCREENED_FIELDS,
) -> DataFrame:
    """Label external list rows as duplicate if a single target record matches on all fields, otherwise as unique.

    Rows with a blank match field are skipped. Writes the full list with the labels added.
    """
    return _run_screening(
        spark, data, output, list_table, DuplicateScreener(target, pairs, "exact")
    )


@job
def screen_prospects_normalized(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    list_table: str = "prospects",
    target: str = "leads",
    pairs: FieldPairs = SCREENED_FIELDS,
) -> DataFrame:
    """Label external list rows as duplicate if they match the target on email, falling back to normalized company name.

    Rows with a blank match field are skipped. Writes the full list with the labels added.
    """
    return _run_screening(
        spark, data, output, list_table, DuplicateScreener(target, pairs, "normalized")
    )


@job
def screening_summary(
    spark: SparkSession,
    data: DataPaths,
    *,
    list_table: str = "prospects",
    target: str = "leads",
    pairs: FieldPairs = SCREENED_FIELDS,
    mode: str = "normalized",
) -> DataFrame:
    """Count the unique, duplicate and skipped rows in each external list, and how many were promoted."""
    labelled = _label_duplicates(
        Tables(spark, data), list_table, DuplicateScreener(target, pairs, mode)
    )
    counts = aggregate(
        with_columns(labelled, list_name="coalesce(list_name, 'null')"),
        ["list_name", "dedup_status"],
        records="count(*)",
        promoted="count_if(sync_status = 'inserted')",
    )
    return with_columns(counts, list_total="sum(records) OVER (PARTITION BY list_name)")


@dataclass(frozen=True)
class _PromotionSpec:
    """Promotion settings: the list rows to insert, the target table, the ``fields`` mapping and the initial sync ``status``."""

    list_table: str
    screen: DuplicateScreener
    label: str
    target: str
    fields: Mapping[str, str]
    status: str = "pending"

    def _checked(self, candidates: DataFrame, target_df: DataFrame) -> DataFrame:
        """Map and cast the candidates to the target schema, and add each row's first ``violation``."""
        module = resolve(self.target)
        target_types = dict(target_df.dtypes)
        cast_exprs = {
            column: f"try_cast({quoted(source_column)} AS {target_types[column]})"
            for column, source_column in self.fields.items()
        }
        cast_failures = (
            (
                f"{quoted(source_column)} IS NOT NULL AND {cast_exprs[column]} IS NULL",
                struct_of(reason="'bad_value'", column_name=literal(column)),
            )
            for column, source_column in self.fields.items()
        )
        rule_violation = first_violation(
            module.fields + module.local,
            lambda field: cast_exprs.get(field.column, "NULL"),
        )
        return select_columns(
            candidates,
            prospect_id="id",
            violation=case_when(cast_failures, rule_violation),
            **cast_exprs,
        )

    def run(
        self, tables: Tables, out: Output, as_of: datetime
    ) -> tuple[DataFrame, DataFrame]:
        """Write the updated tables, and return the screened list (before promotion) and the new records."""
        if self.label not in DEDUP_STATUSES:
            raise ValueError(
                f"label must be one of {', '.join(DEDUP_STATUSES)}, not {self.label!r}"
            )
        require_settable_status(self.status)
        target_df = load_mirror_tables(tables, [resolve(self.target)])[self.target]
        require_columns(target_df.drop("id"), self.fields)
        require_columns(tables[self.list_table], self.fields.values())
        tracking_columns = {
            "sync_status": "string",
            "promoted_id": "bigint",
            "promoted_table": "string",
        }
        source_df = evolve_schema(tables[self.list_table], tracking_columns).drop(
            "backfilled"
        )
        labelled = out.stage(
            "screened_rows",
            self.screen.apply(source_df, tables.live(self.screen.master_name)),
        )

        candidates = labelled.filter(
            f"dedup_status = {literal(self.label)} AND sync_status IS DISTINCT FROM 'inserted'"
        )
        validated = self._checked(candidates, target_df)
        valid_records = prepare_new_records(
            validated.filter("violation IS NULL").drop("violation"),
            target_df,
            ["prospect_id"],
            as_of,
        )
        new_records = out.stage(
            "new_records",
            with_columns(valid_records, sync_status=literal(self.status), new_id="id"),
        )

        joined = labelled.join(
            select_columns(new_records, "new_id", id="prospect_id"), "id", "left"
        )
        tracking_updates = {
            "sync_status": "'inserted'",
            "promoted_id": "new_id",
            "promoted_table": literal(self.target),
        }
        out.write_all(
            {
                self.target: insert_records(target_df, new_records),
                self.list_table: select_columns(
                    update_where(joined, "new_id IS NOT NULL", **tracking_updates),
                    *labelled.columns,
                ),
                "promotion_quarantine": validated.filter(
                    "violation IS NOT NULL"
                ).selectExpr("prospect_id", "violation.*"),
            }
        )
        return labelled, select_columns(
            new_records,
            "prospect_id",
            "new_id",
            *self.fields,
            "sync_status",
            "created_at",
        )


@job
def promote_prospects(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    list_table: str = "prospects",
    target: str = "leads",
    pairs: FieldPairs = SCREENED_FIELDS,
    mode: str = "exact",
    screened: str | None = None,
    label: str = "unique",
    fields: Mapping[str, str] = PROMOTED_FIELDS,
    status: str = "pending",
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Screen an external list and insert the rows with the given ``label`` (unique by default) into the target table.

    The list is matched against the ``screened`` table, which defaults to the target.
    Writes the updated target, ``promotion_quarantine`` for rows that fail validation, and the labelled
    list. In that list, promoted rows are marked as inserted, with their ``promoted_id`` and
    ``promoted_table``, so reruns do not promote them again. Returns the new records.
    """
    promotion = _PromotionSpec(
        list_table,
        DuplicateScreener(screened or target, pairs, mode),
        label,
        target,
        fields,
        status,
    )
    return promotion.run(Tables(spark, data), Output(spark, output, as_of), as_of)[1]


@job
def promote_by_label(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    list_table: str = "prospects",
    screened: str = "accounts",
    pairs: FieldPairs = (("company_name", "account_name"),),
    mode: str = "normalized",
    label: str = "duplicate",
    target: str = "contacts",
    fields: Mapping[str, str] = CONTACT_FIELDS,
    status: str = "pending",
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Screen an external list against one table, and promote the rows with the given ``label`` into another table.

    By default, prospects at existing accounts become contacts. Writes the same tables as ``promote_prospects``.
    Returns every list row with its label, its match, its outcome (other_label, already_inserted,
    rejected or inserted) and its new record.
    """
    promotion = _PromotionSpec(
        list_table,
        DuplicateScreener(screened, pairs, mode),
        label,
        target,
        fields,
        status,
    )
    labelled, new_records = promotion.run(
        Tables(spark, data), Output(spark, output, as_of), as_of
    )
    match_id_column = f"{screened.removesuffix('s')}_local_id"
    skip_reason = first_matching_label(
        other_label=f"dedup_status <> {literal(label)}",
        already_inserted="sync_status = 'inserted'",
    )
    prospects = select_columns(
        labelled,
        "dedup_status",
        prospect_id="id",
        outcome=skip_reason,
        **{match_id_column: "dedup_match_id"},
    )
    outcome = "coalesce(outcome, IF(new_id IS NULL, 'rejected', 'inserted'))"
    results = with_columns(
        prospects.join(new_records, "prospect_id", "left"), outcome=outcome
    )
    return select_columns(
        results,
        "prospect_id",
        "dedup_status",
        match_id_column,
        "outcome",
        *new_records.columns[1:],
    )
