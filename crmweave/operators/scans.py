"""Skew-aware running aggregates that avoid sorting a hot key in a single task.

A window function sends all rows of a key to one task, so only non-skewed keys use a plain window.
Hot keys, which have more rows than an average shuffle partition, are range-partitioned by the sort
order. Each range is aggregated, a prefix scan runs over these few partial aggregates, and each
range is then seeded with the result of the preceding ranges.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crmweave.functions.sql import join_identifiers, is_in, quoted
from crmweave.operators.frames import aggregate, with_columns, select_columns, union_all
from crmweave.sources.storage import materialize

# Aggregates whose partial results can be merged with the same function.
_ASSOCIATIVE_AGGREGATES = ("sum", "min", "max", "bit_xor")

# Keys with at most this many rows are not worth splitting, however small the table is.
MIN_HOT_KEY_ROWS = 200


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_hot_key_hashes(df: DataFrame, hash_expr: str) -> list[int]:
    """Collect the hashes of keys larger than an average partition. There are fewer such keys than partitions."""
    key_counts_df = aggregate(
        select_columns(df, key=hash_expr), ["key"], size="count(*)"
    )
    threshold = df.selectExpr(
        f"greatest(count(*) DIV {_get_shuffle_partitions(df)}, {MIN_HOT_KEY_ROWS})"
    ).scalar()
    return [row.key for row in key_counts_df.filter(col("size") > threshold).collect()]


@dataclass(frozen=True)
class Scan:
    """A prefix scan over rows partitioned by ``keys`` and sorted ascending by ``order``.

    Nulls sort first, and null keys are grouped like any other value.
    """

    keys: Sequence[str]
    order: Sequence[str]
    _ordinary: DataFrame
    _crowded: DataFrame | None = None
    _is_scanned: bool = False

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> "Scan":
        """Detect and range-partition hot keys. ``df`` is read several times, so it should be cheap to compute."""
        hash_expr = f"xxhash64({join_identifiers(keys)})"
        hot_key_hashes = _find_hot_key_hashes(df, hash_expr)
        if not hot_key_hashes:
            return cls(keys, order_by, df)
        is_hot_key = is_in(hash_expr, hot_key_hashes)
        partitioned_df = df.filter(is_hot_key).repartitionByRange(
            *map(quoted, [*keys, *order_by])
        )
        skewed_df = materialize(
            with_columns(partitioned_df, _range="spark_partition_id()")
        )
        return cls(keys, order_by, df.filter(f"NOT {is_hot_key}"), skewed_df)

    @property
    def rows(self) -> DataFrame:
        """All rows, including the aggregates computed so far."""
        return (
            self._ordinary
            if self._crowded is None
            else self._ordinary.unionByName(self._crowded.drop("_range"))
        )

    def then(self, transform: Callable[[DataFrame], DataFrame]) -> "Scan":
        """Filter, add columns or explode between two aggregates. ``transform`` must preserve all columns."""
        return replace(
            self,
            _ordinary=transform(self._ordinary),
            _crowded=self._crowded and transform(self._crowded),
        )

    def running(
        self,
        *,
        within: Sequence[str] = (),
        backward: bool = False,
        exclusive: bool = False,
        **aggregations: str,
    ) -> "Scan":
        """Add running aggregates per key, such as ``sum(1)`` or ``max(price)``.

        ``within`` lists additional partition columns. ``backward`` reverses the sort order.
        ``exclusive`` omits the current row from the window frame, so the first result is null.
        """
        functions, input_exprs = {}, {}
        for name, expr in aggregations.items():
            functions[name], paren, rest = expr.partition("(")
            input_exprs[name] = paren + rest
            if functions[name] not in _ASSOCIATIVE_AGGREGATES:
                raise ValueError(
                    f"a running measure must be one of {', '.join(_ASSOCIATIVE_AGGREGATES)}, not {expr!r}"
                )
        agg_exprs = {
            name: f"{function}({quoted(name)})" for name, function in functions.items()
        }
        keys = [*self.keys, *within]
        direction = "DESC" if backward else "ASC"
        order_clause = ", ".join(f"{quoted(name)} {direction}" for name in self.order)

        def apply_window(
            df: DataFrame,
            partition_by: Sequence[str],
            order_by: str,
            exclude_current: bool,
        ) -> DataFrame:
            frame_end = "1 PRECEDING" if exclude_current else "CURRENT ROW"
            window = f"PARTITION BY {join_identifiers(partition_by)} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
            return with_columns(
                df,
                **{name: f"{expr} OVER ({window})" for name, expr in agg_exprs.items()},
            )

        non_skewed_df = apply_window(
            with_columns(self._ordinary, **input_exprs), keys, order_clause, exclusive
        )
        if self._crowded is None:
            return replace(self, _ordinary=non_skewed_df)
        skewed_input_df = with_columns(
            materialize(self._crowded) if self._is_scanned else self._crowded,
            **input_exprs,
            _is_own="true",
        )
        range_keys = [*keys, "_range"]
        prefix_df = apply_window(
            aggregate(skewed_input_df, range_keys, **agg_exprs),
            keys,
            f"_range {direction}",
            True,
        )
        # Assign each range its own partition; hash partitioning would distribute the ranges unevenly.
        partitioned_df = union_all([skewed_input_df, prefix_df]).repartitionById(
            _get_shuffle_partitions(skewed_input_df), col("_range")
        )
        skewed_df = apply_window(
            partitioned_df,
            range_keys,
            f"_is_own NULLS FIRST, {order_clause}",
            exclusive,
        )
        return replace(
            self,
            _ordinary=non_skewed_df,
            _crowded=skewed_df.filter("_is_own").drop("_is_own"),
            _is_scanned=True,
        )


def with_row_index(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    index_column: str = "place",
) -> DataFrame:
    """Add a zero-based row number per key, sorted by ``order_by``. Ties are broken arbitrarily."""
    numbered_df = Scan.of(df, keys, order_by).running(**{index_column: "sum(1)"}).rows
    return with_columns(numbered_df, **{index_column: f"{quoted(index_column)} - 1"})
