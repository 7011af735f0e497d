"""Enrich accounts from stored company registry and web scraper responses."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from crmweave.jobs import DEFAULT_AS_OF, job
from crmweave.operators import registry, scrapers
from crmweave.operators.frames import with_columns, select_columns
from crmweave.operators.mutations import attach
from crmweave.session import run_concurrently
from crmweave.sources.replies import failed_replies
from crmweave.sources.storage import PathLike
from crmweave.sources.tables import DataPaths, Output, Tables, live


@job
def flatten_registry(
    spark: SparkSession, data: DataPaths, *, output: PathLike | None = None
) -> DataFrame:
    """Flatten the registry's lists of officers, controlling persons and filings into one table.

    Uses the latest successful response per company and list, and writes failures to ``failed_replies``.
    """
    responses_df = Tables(spark, data)["service_replies"]
    Output(spark, output).write(
        "failed_replies", failed_replies(responses_df, registry.LIST_ITEM_FIELDS)
    )
    return registry.explode_list_items(responses_df)


@job
def registry_snapshot(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Build one record per registry company from its profile, officers, controllers, charges and insolvency data."""
    return registry.build_company_snapshots(Tables(spark, data)["service_replies"])


@job
def registry_best_match(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Select the best-matching registry company for each account from its ranked search results.

    The score is 1.0 if the identifying tokens match, 0.9 if they match in a different order, and 0.5
    when falling back to the registry's top result.
    """
    accounts_df, responses_df = (
        Tables(spark, data).many(["accounts", "service_replies"]).values()
    )
    return registry.find_best_matches(live(accounts_df), responses_df)


@job
def registry_enrich_accounts(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Enrich matched accounts with their registry profile and officers, and backfill missing street addresses.

    Writes the updated ``accounts`` with a nested ``registry`` column, and ``failed_replies``.
    Returns each matched account, labeled enriched or no_profile (left unchanged).
    """
    accounts_df, responses_df = (
        Tables(spark, data).many(["accounts", "service_replies"]).values()
    )
    out = Output(spark, output, as_of)
    enrichment_df, _ = out.write_all(
        {
            "registry_findings": registry.build_registry_enrichment(
                registry.find_best_matches(live(accounts_df), responses_df),
                responses_df,
            ),
            "failed_replies": failed_replies(
                responses_df, ["search", "profile", "officers"]
            ),
        }
    ).values()
    updated_accounts_df = out.write(
        "accounts", registry.attach_registry(accounts_df, enrichment_df, as_of)
    )
    account_columns = ("billing_street", "shipping_street", "sync_status")
    summary_df = select_columns(
        enrichment_df,
        "id",
        outcome="IF(registry IS NULL, 'no_profile', 'enriched')",
        company_number="company_number",
        company_status="registry.profile.company_status",
        sic_codes="IF(registry IS NULL, NULL, coalesce(registry.profile.sic_codes, array()))",
        officer_names="registry.officers.name",
    )
    return summary_df.join(
        select_columns(updated_accounts_df, "id", *account_columns), "id"
    )


@job
def plan_enrichment(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    providers: Sequence[str] = tuple(scrapers.PROVIDERS),
) -> DataFrame:
    """Plan the scraper calls and their inputs for each account, and estimate the cost.

    Writes ``planned_calls``, partitioned by provider, and ``enrichment_costs`` per provider and in total.
    """
    out = Output(spark, output)
    plan_df = scrapers.plan_calls(Tables(spark, data).live("accounts"), providers)
    costs_df = plan_df.rollup("provider").agg(
        expr("count(input_value) AS calls"), expr("sum(cost) AS cost")
    )
    run_concurrently(
        spark,
        lambda: out.write(
            "planned_calls", plan_df.filter("input_value IS NOT NULL"), ["provider"]
        ),
        lambda: out.write(
            "enrichment_costs",
            with_columns(costs_df, provider="coalesce(provider, 'total')"),
        ),
    )
    return plan_df


@job
def scrape_enrich_accounts(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Aggregate scraped emails, phone numbers and social links per account.

    Writes the updated ``accounts`` with a nested ``scraped`` column, and ``failed_replies``.
    Returns the aggregated results.
    """
    accounts_df, responses_df = (
        Tables(spark, data).many(["accounts", "service_replies"]).values()
    )
    out = Output(spark, output, as_of)
    enrichment_df, _ = out.write_all(
        {
            "scraper_findings": scrapers.aggregate_scraper_results(responses_df).join(
                live(accounts_df), "id", "left_semi"
            ),
            "failed_replies": failed_replies(responses_df, scrapers.PROVIDERS),
        }
    ).values()
    out.write(
        "accounts",
        attach(
            accounts_df,
            select_columns(enrichment_df, "id", scraped="struct(* EXCEPT (id))"),
            "scraped",
            as_of,
        ),
    )
    return enrichment_df
