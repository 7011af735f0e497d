"""Account reports: contact, deal and visit metrics, and account hierarchies."""

from pyspark.sql import DataFrame, SparkSession

from crmweave.jobs import job
from crmweave.operators.frames import aggregate, with_columns, select_columns, union_all
from crmweave.operators.hierarchy import rollup_hierarchy
from crmweave.operators.keyed import lookup, salted_lookup, with_group_aggregates
from crmweave.operators.visits import get_current_visits
from crmweave.sources.tables import DataPaths, Tables

WON, LOST = "Closed Won", "Closed Lost"


def _money_expr(amount_expr: str) -> str:
    return f"CAST(coalesce({amount_expr}, 0) AS decimal(25, 2))"


def _get_canonical_accounts(accounts: DataFrame) -> DataFrame:
    """Map each ``source_id`` to one account, choosing the oldest (lowest ``id``) among duplicates."""
    return aggregate(accounts.filter("source_id <> ''"), ["source_id"], id="min(id)")


def _resolve_parent_links(accounts: DataFrame) -> DataFrame:
    parents = _get_canonical_accounts(accounts).toDF("parent_account_id", "parent_id")
    return salted_lookup(
        select_columns(accounts, "id", "parent_account_id"),
        parents,
        ["parent_account_id"],
        "id",
    )


@job
def account_overview(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Return one row per account with its contact count, won and open deal value, and site visits.

    Child records are aggregated by account before they are joined to it, so join fan-out cannot inflate the totals.
    """
    accounts, contacts, deals, feed = (
        Tables(spark, data)
        .many_live(["accounts", "contacts", "deals", "visit_feed"])
        .values()
    )
    per_visitor = aggregate(
        get_current_visits(feed, contacts, "visited_time"),
        ["parent_source_id"],
        visits="count(*)",
        seen="max(visited_time)",
    )
    visitors = select_columns(
        contacts, "account_id", parent_source_id="source_id"
    ).distinct()
    child_dfs = [
        select_columns(contacts, "account_id", contact="1"),
        select_columns(deals, "account_id", "stage", "amount", deal="1"),
        lookup(visitors, per_visitor, ["parent_source_id"], "inner"),
    ]
    totals = aggregate(
        union_all(child_dfs).filter("account_id <> ''"),
        ["account_id"],
        contacts="count(contact)",
        deals="count(deal)",
        won=f"sum(IF(stage = '{WON}', amount, NULL))",
        still_open=f"sum(IF(stage IN ('{WON}', '{LOST}'), NULL, amount))",
        visits="sum(visits)",
        last_visit="max(seen)",
    )
    return select_columns(
        lookup(
            select_columns(accounts, "id", "account_name", account_id="source_id"),
            totals,
            ["account_id"],
        ),
        "id",
        "account_name",
        contact_count="coalesce(contacts, 0)",
        deal_count="coalesce(deals, 0)",
        won_amount=_money_expr("won"),
        open_amount=_money_expr("still_open"),
        visit_count="coalesce(visits, 0)",
        last_visit="last_visit",
    )


@job
def account_hierarchy(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Return each account's root, its depth and the longest path in its hierarchy.

    Accounts in or below a cycle of parent links have a null root and a longest path of 0.
    """
    hierarchy = with_columns(
        rollup_hierarchy(_resolve_parent_links(Tables(spark, data).live("accounts"))),
        depth="CAST(depth AS int)",
    )
    with_longest_path = with_group_aggregates(
        hierarchy, ["root_id"], "id", how="left", longest_path="max(depth)"
    )
    return select_columns(
        with_longest_path,
        "id",
        "root_id",
        "depth",
        longest_path="coalesce(longest_path, 0)",
    )


@job
def hierarchy_rollup(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Roll up deal counts and amounts through each account hierarchy, excluding accounts in or below a cycle."""
    accounts, deals = Tables(spark, data).many_live(["accounts", "deals"]).values()
    deal_totals = aggregate(
        select_columns(deals, "amount", source_id="account_id"),
        ["source_id"],
        deals="count(*)",
        amount="sum(amount)",
    )
    direct_totals = _get_canonical_accounts(accounts).join(deal_totals, "source_id")
    measures = {
        "family_accounts": "1L",
        "family_deals": "coalesce(deals, 0)",
        "family_amount": _money_expr("amount"),
    }
    nodes = with_columns(
        _resolve_parent_links(accounts).join(direct_totals, "id", "left"), **measures
    )
    subtree_totals = (
        rollup_hierarchy(nodes, list(measures))
        .filter("root_id IS NOT NULL")
        .join(direct_totals, "id", "left")
    )
    return select_columns(
        subtree_totals,
        "id",
        "family_accounts",
        "family_deals",
        own_amount=_money_expr("amount"),
        family_amount="family_amount",
    )
