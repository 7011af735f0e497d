"""Tests that running aggregates match standard window functions regardless of key skew."""

import pytest

from crmweave.operators.scans import Scan, with_row_index
from tests.support.stages import shuffle_rows_per_task
from tests.support.tables import assert_same_rows


def generate_skewed_rows(spark, num_rows=3_000):
    """Return a DataFrame in which half of the rows have key 0 and a quarter have a null key."""
    return spark.range(num_rows).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN NULL ELSE 1 + id % 97 END AS key",
        "nullif(pmod(hash(id), 50), 7) AS time",
        "nullif(pmod(hash(id, 1), 9), 3) AS value",
        "id % 3 AS kind",
    )


@pytest.mark.parametrize(
    "backward, exclusive", [(False, False), (False, True), (True, False), (True, True)]
)
def test_running_aggregates_match_window_functions(many_tasks, backward, exclusive):
    df = generate_skewed_rows(many_tasks)
    aggregates = {
        "total": "sum(value)",
        "top": "max(struct(value, id))",
        "parity": "bit_xor(id)",
        "low": "min(value)",
    }
    scan = Scan.of(df, ["key"], ["time", "id"]).running(
        backward=backward, exclusive=exclusive, **aggregates
    )
    direction = "DESC" if backward else "ASC"
    frame_end = "1 PRECEDING" if exclusive else "CURRENT ROW"
    window = f"PARTITION BY key ORDER BY time {direction}, id {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
    expected_df = df.selectExpr(
        "*", *(f"{expr} OVER ({window}) AS {name}" for name, expr in aggregates.items())
    )
    assert_same_rows(scan.rows.collect(), expected_df.collect())


def test_chained_scans_support_filters_and_additional_partition_keys(many_tasks):
    input_df = generate_skewed_rows(many_tasks)
    scan = (
        Scan.of(input_df, ["key"], ["time", "id"])
        .running(place="sum(1)")
        .then(lambda df: df.filter("place % 5 > 0"))
    )
    numbered_df = input_df.selectExpr(
        "*", "bigint(row_number() OVER (PARTITION BY key ORDER BY time, id)) AS place"
    )
    expected_df = numbered_df.filter("place % 5 > 0").selectExpr(
        "*", "lag(place) OVER (PARTITION BY key, kind ORDER BY place) AS before"
    )
    assert_same_rows(
        scan.running(within=["kind"], exclusive=True, before="max(place)").rows,
        expected_df,
    )


def test_skewed_key_is_split_across_tasks(many_tasks, tmp_path):
    with shuffle_rows_per_task(many_tasks, tmp_path / "log") as stages:
        numbered_df = with_row_index(
            generate_skewed_rows(many_tasks, 60_000), ["key"], ["time", "id"]
        )
        assert numbered_df.selectExpr("max(place)").first()[0] == 29_999
    assert max(max(task_row_counts) for task_row_counts in stages.values()) < 10_000


def test_empty_input_is_handled_and_unsupported_aggregates_are_rejected(spark):
    assert with_row_index(generate_skewed_rows(spark, 0), ["key"], ["id"]).isEmpty()
    with pytest.raises(ValueError, match="must be one of"):
        Scan.of(generate_skewed_rows(spark, 5), ["key"], ["id"]).running(
            mean="avg(value)"
        )
