"""Jobs that merge duplicate records while preserving their values and the references to them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crmweave.functions.names import canonicalize_company_name
from crmweave.functions.sql import literal, quoted
from crmweave.functions.text import folded
from crmweave.jobs import DEFAULT_AS_OF, job
from crmweave.operators import survivorship
from crmweave.operators.frames import (
    with_columns,
    select_columns,
    select_existing_columns,
    require_columns,
    union_tables,
    update_where,
)
from crmweave.operators.keyed import salted_lookup
from crmweave.sources.storage import PathLike
from crmweave.sources.tables import DataPaths, Output, Tables

# Tables whose ``account_id`` foreign key is redirected to the surviving account after a merge.
ACCOUNT_CHILD_TABLES = ("contacts", "deals")


@job
def merge_duplicates(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    table: str = "contacts",
    key: str = "email",
    plan_table: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Merge duplicates into the oldest record, filling its missing values from the others and soft-deleting them.

    Records are duplicates if their trimmed, case-folded ``key`` is equal. Alternatively, ``plan_table`` names a
    reviewed plan with the columns ``keep_id``, ``donor_id`` and ``position``. Writes ``merge_plan``
    and the updated table, and returns every record with its merge role: keeper, donor or untouched.
    """
    tables = Tables(spark, data)
    out = Output(spark, output, as_of)
    if plan_table is None:
        require_columns(tables[table], [key])
        plan = survivorship.plan_merge_by_key(tables.live(table), folded(quoted(key)))
    else:
        plan = select_columns(tables[plan_table], "keep_id", "donor_id", "position")
        survivorship.validate_merge_plan(plan, tables[table])
    plan = out.write("merge_plan", plan)
    return select_existing_columns(
        survivorship.with_merge_roles(
            out.write(table, survivorship.merge(tables[table], plan, as_of)), plan
        ),
        "id merge_role keep_id source_id account_id first_name last_name title email phone department mailing_city "
        "sync_status deleted_at",
    )


def _apply_redirects(
    df: DataFrame, foreign_key: str, redirects: DataFrame, as_of: datetime
) -> DataFrame:
    """Redirect the foreign key of live rows from donors to surviving records, flagging updated rows as ``moved``."""
    joined = salted_lookup(
        with_columns(df, old_source_id=foreign_key), redirects, ["old_source_id"], "id"
    )
    flagged = with_columns(joined, moved="deleted_at IS NULL AND donor_id IS NOT NULL")
    return update_where(
        flagged,
        "moved",
        **{foreign_key: "new_source_id"},
        sync_status="'modified'",
        updated_at=literal(as_of),
    )


@job
def consolidate_accounts(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Merge accounts with the same canonical company name, and reassign their contacts and deals to the survivor.

    Only accounts with a ``source_id`` are merged, since foreign keys reference remote IDs. Writes
    ``merge_plan``, ``account_redirects`` and the updated accounts, contacts and deals. Returns the
    reassigned rows.
    """
    tables = Tables(spark, data)
    out = Output(spark, output, as_of)
    child_tables = tables.many(["accounts", *ACCOUNT_CHILD_TABLES])
    accounts = child_tables.pop("accounts")
    eligible_accounts = tables.live("accounts").filter("source_id <> ''")
    plan = out.write(
        "merge_plan",
        survivorship.plan_merge_by_key(
            eligible_accounts, canonicalize_company_name("account_name")
        ),
    )
    redirects = out.write(
        "account_redirects", survivorship.build_redirects(accounts, plan)
    )

    redirected_tables = {
        name: _apply_redirects(df, "account_id", redirects, as_of)
        for name, df in child_tables.items()
    }
    output_tables = {
        name: select_columns(df, *child_tables[name].columns)
        for name, df in redirected_tables.items()
    }
    out.write_all(
        output_tables | {"accounts": survivorship.merge(accounts, plan, as_of)}
    )
    child_rows = union_tables(
        redirected_tables,
        "id",
        "old_source_id",
        "new_source_id",
        "donor_id",
        "keep_id",
        "sync_status",
        "moved",
    )
    column_renames = {
        "old_source_id": "old_account_id",
        "new_source_id": "new_account_id",
    }
    return child_rows.filter("moved").drop("moved").withColumnsRenamed(column_renames)
