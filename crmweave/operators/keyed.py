"""Skew-tolerant joins, aggregations and other per-key operations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from crmweave.functions.sql import any_of, join_identifiers, is_in, quoted
from crmweave.operators.frames import aggregate, with_columns, select_columns
from crmweave.sources.storage import materialize, materialize_measured

# Number of independent sequences used to generate surrogate ids. Changing it changes the ids.
ID_BUCKETS = 16_384

# Each group's salts are stored in a single 64-bit bitmask.
_NUM_SALTS = 64

_MAX_FILTER_VALUES = 1_000

# Maximum size of a broadcast Bloom filter, in 64-bit words. With five million keys, the false positive
# rate is about 1 in 16. More keys raise that rate but never cause false negatives.
FILTER_WORDS = 2**19

# Maximum number of Bloom filter false positives to broadcast.
MAX_MISTAKEN_KEYS = 200_000


def _require_same_key_types(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> None:
    left_types = dict(rows.dtypes)
    right_types = dict(table.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(f"the keys {list(keys)} have different types on the two sides")


def _with_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.selectExpr("*", f"xxhash64({join_identifiers(keys)}) AS _key_hash")


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with one row per key.

    If the table turns out to be small, it is broadcast. Otherwise adaptive query execution (AQE)
    splits the skewed partition across tasks. That requires both sides to come directly from a
    shuffle and nothing downstream to rely on the join's partitioning, and neither holds next to
    an aggregation on the same key. Adding the key's hash as a join key gives the join its own
    shuffles, so the split is always possible. Hashes also sort faster than strings with a common prefix.
    """
    _require_same_key_types(rows, table, keys)
    hash_expr = f"xxhash64({join_identifiers(keys)})"
    if how in ("left", "left_anti") and "id" in rows.columns:
        # Null keys never match, so distribute those rows by id to avoid skew.
        hash_expr = f"IF({any_of(f'{quoted(key)} IS NULL' for key in keys)}, xxhash64(id), {hash_expr})"
    hashed_df = rows.selectExpr("*", f"{hash_expr} AS _key_hash")
    return hashed_df.join(_with_key_hash(table, keys), ["_key_hash", *keys], how).drop(
        "_key_hash"
    )


def _salt(salt_column: str) -> str:
    return f"pmod(hash({quoted(salt_column)}), {_NUM_SALTS})"


def collect_salts_expr(salt_column: str) -> str:
    """Return a SQL aggregate that builds a bitmask of a group's salts. ``salt_column`` should vary within the group."""
    return f"bit_or(shiftleft(1L, {_salt(salt_column)}))"


def join_salted(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_column: str,
    salts: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted ``lookup`` on a table whose ``salts`` column holds each key's ``collect_salts_expr`` bitmask.

    Each table row is replicated once per salt in use, which splits hot keys at no extra cost for rare ones.
    """
    replicated_df = with_columns(
        table, _salt=f"explode(sequence(0, {_NUM_SALTS - 1}))"
    ).filter(f"getbit({quoted(salts)}, _salt) = 1")
    return lookup(
        with_columns(rows, _salt=_salt(salt_column)),
        replicated_df.drop(salts),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_column: str,
    having: str = "true",
    how: str = "inner",
    **agg_exprs: str,
) -> DataFrame:
    """Join per-key aggregates back onto the rows, for groups that satisfy ``having``.

    A window would sort a hot key in a single task. Instead, rows are salted by a column that varies
    within a group, and the group's aggregates are replicated once per salt in use.
    """
    groups_df = aggregate(
        rows, keys, **agg_exprs, _salts=collect_salts_expr(salt_column)
    ).filter(having)
    return join_salted(rows, groups_df, keys, salt_column, "_salts", how)


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_column: str,
    how: str = "left",
) -> DataFrame:
    """Run a ``lookup`` that splits hot keys by salting, at the cost of reading the keys of ``rows`` twice.

    Use this for narrow rows, whose skewed partitions compress too well for AQE to detect them.
    """
    lookup_df = table.join(
        aggregate(rows, keys, _salts=collect_salts_expr(salt_column)), list(keys)
    )
    return join_salted(rows, lookup_df, keys, salt_column, "_salts", how)


def filter_by_values(table: DataFrame, lookup_df: DataFrame, column: str) -> DataFrame:
    """Filter a large table to rows whose value in a string or numeric column occurs in ``lookup_df``.

    Small value sets become a pushed-down filter that skips partitions and pages. Larger ones use a semi join.
    """
    values_df = select_columns(lookup_df, column).dropna().distinct()
    collected_rows = values_df.take(_MAX_FILTER_VALUES + 1)
    if len(collected_rows) > _MAX_FILTER_VALUES:
        return select_columns(
            lookup(table, values_df, [column], "left_semi"), *table.columns
        )
    return table.filter(is_in(quoted(column), (value for (value,) in collected_rows)))


def flag_matches(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key occurs at least once in ``lookup_df``."""
    joined_df = lookup(
        rows,
        with_columns(
            select_columns(lookup_df, *keys).distinct(), **{flag_column: "true"}
        ),
        keys,
    )
    return with_columns(
        joined_df, **{flag_column: f"{quoted(flag_column)} IS NOT NULL"}
    )


def _flag_bloom_matches(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Add ``_possible``, which is false only if a Bloom filter shows the row's key is not in ``lookup_df``."""
    _require_same_key_types(rows, lookup_df, [key])
    hash_expr = f"xxhash64({quoted(key)})"
    word_index_expr = f"pmod(shiftright({hash_expr}, 18), {FILTER_WORDS:d})"
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter_df = aggregate(
        select_columns(lookup_df, _word=word_index_expr, _own=bitmask_expr),
        ["_word"],
        _set="bit_or(_own)",
    )
    probed_df = with_columns(rows, _word=word_index_expr, _own=bitmask_expr).join(
        broadcast(bloom_filter_df), "_word", "left"
    )
    return select_columns(probed_df, *rows.columns, _possible="(_set & _own) <=> _own")


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches against ``lookup_df``, without shuffling them.

    Only possible matches then need an exact join, however large ``lookup_df`` is. Null is treated as a regular key.
    """
    flagged_df = _flag_bloom_matches(rows, lookup_df, key)
    return flagged_df.filter("_possible").drop("_possible"), flagged_df.filter(
        "NOT _possible"
    ).drop("_possible")


def flag_matches_by_distinct_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_column: str,
    flag_column: str,
    selective: bool = False,
) -> DataFrame:
    """Flag rows like ``flag_matches``, but shuffle only distinct keys. Use this for many or wide rows per key.

    A Bloom filter eliminates most non-matching keys, and an anti join finds its false positives. Rows are
    shuffled only if those are too many to broadcast, and are then salted by a column that varies within a key.

    Set ``selective`` if only the matches are needed and few are expected. Rows rejected by the filter are
    then dropped and the rest materialized, so ``rows`` is scanned once however often the result is read.
    """
    flagged_df = _flag_bloom_matches(rows, lookup_df, key)
    if selective:
        flagged_df = materialize(flagged_df.filter("_possible"))
    is_candidate = f"_possible AND {quoted(key)} IS NOT NULL"
    unmatched_keys_df = (
        select_columns(flagged_df.filter(is_candidate), key)
        .distinct()
        .join(select_columns(lookup_df, key), key, "left_anti")
    )
    false_positives_df, (false_positive_count,) = materialize_measured(
        with_columns(unmatched_keys_df, _mistaken="true"), keys="count(*)"
    )
    if false_positive_count <= MAX_MISTAKEN_KEYS:
        joined_df = flagged_df.join(broadcast(false_positives_df), key, "left")
    else:
        joined_df = salted_lookup(flagged_df, false_positives_df, [key], salt_column)
    return select_columns(
        joined_df,
        *rows.columns,
        **{flag_column: f"{is_candidate} AND _mistaken IS NULL"},
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the entire latest row for each key, ordering by the ``order_by`` columns with nulls first.

    Uses an aggregation, so each task reduces a key to one row before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    latest_row_expr = f"max_by(struct({join_identifiers(value_columns)}), struct({join_identifiers(order_by)}))"
    latest_df = aggregate(
        _with_key_hash(rows, keys), ["_key_hash", *keys], _latest=latest_row_expr
    )
    return latest_df.selectExpr(*map(quoted, keys), "_latest.*")


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: str, n: int, rank: str
) -> DataFrame:
    """Return the first ``n`` rows per key by an ORDER BY clause, numbered from 1 in the ``rank`` column.

    Spark's window group limit keeps ``n`` rows per key in each task before the shuffle. If ``n``
    exceeds the threshold for that optimization, the same limit is applied explicitly.
    """
    if n < 1:
        raise ValueError(f"the number of rows must be positive, not {n}")

    def limit_per_group(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
        row_number_expr = f"row_number() OVER (PARTITION BY {join_identifiers(partition_columns)} ORDER BY {order_by})"
        return with_columns(df, **{rank: row_number_expr}).filter(
            f"{quoted(rank)} <= {n:d}"
        )

    if n > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = limit_per_group(
            with_columns(rows, _task="spark_partition_id()"), [*keys, "_task"]
        ).drop("_task", rank)
    return limit_per_group(rows, keys)


def with_previous_value(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str
) -> DataFrame:
    """Add ``previous``: a struct with the ``value`` of the key's preceding row, or null for its first row.

    A window per key would sort a hot key in a single task. Instead, the rows are range-partitioned
    evenly, and each partition receives a copy of the previous partition's last row.
    """
    sort_columns = [*keys, *order_by]
    partitioned_df = materialize(
        with_columns(
            rows.repartitionByRange(*sort_columns), _range="spark_partition_id()"
        )
    )
    boundary_rows_df = with_columns(
        latest_per_key(partitioned_df, ["_range"], sort_columns),
        _range="_range + 1",
        _borrowed="true",
    )
    window_spec = f"PARTITION BY {join_identifiers(keys)}, _range ORDER BY {join_identifiers(order_by)}"
    lagged_df = with_columns(
        with_columns(partitioned_df, _borrowed="false").unionByName(boundary_rows_df),
        previous=f"lag(struct({quoted(value)})) OVER ({window_spec})",
    )
    return lagged_df.filter("NOT _borrowed").drop("_range", "_borrowed")


def with_surrogate_ids(
    rows: DataFrame,
    stored: DataFrame | None,
    unique_columns: Sequence[str],
    name: str = "id",
) -> DataFrame:
    """Assign surrogate ids greater than any id in ``stored``, deterministically across runs and retries.

    ``unique_columns`` must identify a row. Rows are hashed into buckets with independent, interleaved
    sequences, so no single task has to number them all. The ids are not consecutive.
    """
    bucket_expr = f"pmod(xxhash64({join_identifiers(unique_columns)}), {ID_BUCKETS})"
    row_number_expr = f"row_number() OVER (PARTITION BY {bucket_expr} ORDER BY {join_identifiers(unique_columns)})"
    new_id = expr(f"({row_number_expr} - 1L) * {ID_BUCKETS} + {bucket_expr} + 1")
    if stored is not None:
        new_id += stored.selectExpr("greatest(max(id), 0L)").scalar()
    return rows.withColumn(name, new_id)
