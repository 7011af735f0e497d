"""Find the key ranges that differ between two snapshots of a table without joining their rows.

Keys are bucketed into small ranges, and each range gets an order-independent digest of its rows. Digests
are aggregated map-side, so only a few bytes per range are shuffled. Changed ranges are recorded in a
fixed-size bitmap, which is broadcast to filter both snapshots without shuffling them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from crmweave.functions.casts import INTEGRAL_TYPES
from crmweave.functions.sql import literal, quoted
from crmweave.functions.times import TIMESTAMP_FORMAT
from crmweave.operators.frames import (
    aggregate,
    with_columns,
    select_columns,
    get_scalar_column_types,
    union_all,
)
from crmweave.sources.storage import materialize

# If 1 in 1,000 rows changes, about 1 in 60 ranges differs.
KEYS_PER_RANGE = 16

# Maximum number of 64-bit words in the broadcast bitmap. Ranges beyond its length wrap around and share
# bits, which can cause false positives (unchanged rows are kept) but never false negatives.
BITMAP_WORDS = 2**21

_LOSSLESS_JSON_OPTIONS = f"map('timestampFormat', {literal(TIMESTAMP_FORMAT)}, 'timestampNTZFormat', {literal(TIMESTAMP_FORMAT[:-3])})"


def _row_hash_expr(snapshot: DataFrame, columns: Sequence[str]) -> str:
    """Return a SQL expression for a 64-bit row hash. Spark's hash skips nulls, so a null flag precedes each value."""
    scalar_columns = get_scalar_column_types(snapshot)
    value_exprs = (
        (
            quoted(name)
            if name in scalar_columns
            else f"to_json({quoted(name)}, {_LOSSLESS_JSON_OPTIONS})"
        )
        for name in columns
    )
    return f"xxhash64({', '.join(f'isnull({expr}), {expr}' for expr in value_exprs)})"


def filter_changed_ranges(
    before: DataFrame,
    after: DataFrame,
    key: str,
    columns: Sequence[str],
    bitmap_words: int = BITMAP_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Filter both snapshots to the key ranges that may differ in ``columns``, dropping most unchanged rows.

    A key is kept in both snapshots or in neither, and null keys are always kept. Each snapshot is scanned twice.
    """
    is_integral_key = all(
        dict(snapshot.dtypes)[key] in INTEGRAL_TYPES for snapshot in (before, after)
    )
    key_range = (
        f"{quoted(key)} DIV {KEYS_PER_RANGE}"
        if is_integral_key
        else f"xxhash64(string({quoted(key)}))"
    )
    row_hashes = [
        select_columns(
            snapshot,
            key_range=key_range,
            digest=_row_hash_expr(snapshot, [key, *columns]),
            sign=sign,
        )
        for snapshot, sign in ((before, "-1"), (after, "1"))
    ]
    # Use sums because XOR would cancel out pairs of duplicate rows. An overflow is treated as a change.
    high_bits = "shiftrightunsigned(digest, 32)"
    low_bits = f"(digest & {2**32 - 1})"
    range_deltas = aggregate(
        union_all(row_hashes),
        ["key_range"],
        high=f"try_sum(sign * {high_bits})",
        low=f"try_sum(sign * {low_bits})",
    )

    def word_index_expr(range_expr: str) -> str:
        return f"pmod(shiftright({range_expr}, 6), {bitmap_words:d})"

    changed_ranges = with_columns(
        range_deltas.filter("NOT (high <=> 0 AND low <=> 0)"),
        _word=word_index_expr("key_range"),
    )
    bitmap = materialize(
        aggregate(
            changed_ranges,
            ["_word"],
            _bits="bit_or(shiftleft(1L, int(key_range & 63)))",
        )
    )

    def filter_by_bitmap(snapshot: DataFrame) -> DataFrame:
        joined = with_columns(snapshot, _word=word_index_expr(key_range)).join(
            broadcast(bitmap), "_word", "left"
        )
        is_bit_set = f"getbit(_bits, int(({key_range}) & 63)) = 1"
        return select_columns(
            joined.filter(f"{is_bit_set} OR {quoted(key)} IS NULL"), *snapshot.columns
        )

    return filter_by_bitmap(before), filter_by_bitmap(after)
