"""Tests that pages are parsed per record, so an invalid record does not affect the others."""

import json

from crmweave.modules import resolve_modules
from crmweave.plans import ingest
from crmweave.sources import pages
from crmweave.sources.replies import get_valid_replies
from tests.support.stages import shuffle_rows_per_task
from tests.support.tables import NOW, index_by, collect_rows, write_file, write_tables


def page(page_id, module, body):
    return {"page_id": page_id, "module_name": module, "fetched_at": NOW, "body": body}


def test_duplicate_json_key_keeps_last_value_in_new_session(spark, tmp_path):
    body = '{"data":[{"id":"1"},{"id":"2","Company":"a","Company":"b"}]}'
    write_tables(tmp_path, record_pages=[page(1, "Leads", body)])
    assert index_by(
        ingest.flatten_records(spark.newSession(), tmp_path), "source_id", "company"
    ) == {"1": None, "2": "b"}
    reply_df = spark.newSession().sql(
        """SELECT 'push' AS endpoint, 200 AS http_status, '{"a":1,"a":2}' AS body"""
    )
    assert (
        get_valid_replies(reply_df, ["push"]).selectExpr("to_json(document)").first()[0]
        == '{"a":2}'
    )


def test_oversized_record_does_not_affect_other_records(spark):
    # Derive the sizes from a column so the strings are built in the task, not constant-folded into the plan.
    record_template = """concat('{{"id":"{0}","Description":"', repeat('x', {0} * 1000000 + int(id)), '"}},')"""
    record_exprs = [record_template.format(megabytes) for megabytes in (21, 135)]
    body_expr = f"""concat('{{"data":[', {", ".join(record_exprs)}, '{{"id":"last"}},"text"]}}')"""
    page_df = spark.range(1, numPartitions=1).selectExpr(
        "id AS page_id",
        "'Leads' AS module_name",
        "now() AS fetched_at",
        f"{body_expr} AS body",
    )
    records_df = pages.read_records(page_df, resolve_modules("leads")).selectExpr(
        "pos", "reason", "length(description)"
    )
    assert list(map(tuple, records_df.collect())) == [
        (0, None, 21_000_000),
        (1, "too_large", None),
        (2, None, None),
        (3, "no_id", None),
    ]


def test_page_failing_strict_json_parsing_is_quarantined(spark, tmp_path):
    # These malformed records are synthetic.
    records = [
        '{"id":tru}',
        "{'id':'1'}",
        '{"id":NaN}',
        '{"id":01}',
        '{"id":"1",}',
        '{"id":"1"},',
        '{"id":"\t"}',
    ]
    bodies = [f'{{"data":[{{"id":"0"}},{record}]}}' for record in records] + [
        '{"data":[{"id":"0"}],"info":nope}'
    ]
    write_tables(
        tmp_path,
        record_pages=[
            page(page_id, "Leads", body) for page_id, body in enumerate(bodies)
        ],
    )
    reasons = index_by(ingest.quarantine_records(spark, tmp_path), "page_id", "reason")
    assert reasons == dict.fromkeys(range(len(bodies)), "bad_page")


def test_custom_numbers_preserve_formatting_when_key_belongs_to_another_module(
    spark, tmp_path
):
    write_tables(
        tmp_path,
        record_pages=[
            page(1, "Leads", '{"data":[{"id":"1","Amount":1.50,"Probability":1e2}]}')
        ],
    )
    fields = index_by(
        ingest.collect_custom_fields(spark, tmp_path), "field", "scalar_value"
    )
    assert fields == {"Amount": "1.50", "Probability": "1e2"}


def test_only_duplicate_pages_are_shuffled(spark, tmp_path):
    num_files = spark.sparkContext.defaultParallelism
    for part in range(num_files):
        page_rows = [
            page(page_id, "Leads", json.dumps(page_id))
            for page_id in [-1, *range(50 * part, 50 * part + 50)]
        ]
        write_file(tmp_path / "pages" / f"{part}.parquet", "record_pages", page_rows)
    unique_pages_df = pages.get_unique_pages(
        spark.read.parquet(str(tmp_path / "pages")), ["Leads"]
    )
    with shuffle_rows_per_task(spark, tmp_path / "log") as stages:
        assert sorted(row["page_id"] for row in collect_rows(unique_pages_df)) == list(
            range(-1, 50 * num_files)
        )
    assert sum(map(sum, stages.values())) <= num_files
