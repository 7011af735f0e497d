"""Mix sources to target weights by Poisson sampling with replacement, using only Spark SQL."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crmweave.functions.sql import literal
from crmweave.llm.documents import TEXT_HASH, broadcast_or_salted_join, hash_uniform
from crmweave.operators.frames import (
    aggregate,
    with_columns,
    create_literal_df,
    select_columns,
)
from crmweave.session import get_target_parallelism
from crmweave.sources.storage import materialize_measured

Weights = Mapping[str | None, float]

# Maximum number of copies of a document generated by a single task.
COPIES_PER_TASK = 1_024

_ANNOTATION_COLUMNS = ("target_weight", "rate", "copy", "shuffle_key")

# Null-safe join key, so that null is treated as a source of its own.
_SOURCE_KEY = "coalesce(concat('=', source), '')"


def _compute_source_weights(
    docs: DataFrame, weights: Weights | None, power: float, size: str
) -> DataFrame:
    """Return the total ``size`` and relative ``weight`` of each source for which both are positive."""
    doc_sizes = select_columns(
        docs, source_key=_SOURCE_KEY, size=f"greatest(double({size}), 0)"
    )
    sources = aggregate(doc_sizes, ["source_key"], size="sum(size)").filter("size > 0")
    if weights is None:
        return with_columns(sources, weight=f"pow(size, {literal(float(power))})")
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    weights_df = create_literal_df(
        docs.sparkSession, weights.items(), "source string, weight double"
    )
    return sources.join(
        select_columns(
            weights_df.filter("weight > 0"), "weight", source_key=_SOURCE_KEY
        ),
        "source_key",
    )


def with_poisson_cdf(rates: DataFrame) -> DataFrame:
    """Add ``cdf``, the Poisson CDF with mean ``rate``, as an array that starts at the count ``fewest``.

    Tails that are negligible at double precision are truncated. Probabilities are accumulated in
    log space to avoid underflow at large rates.
    """
    half_width = "(9 * sqrt(rate) + 12)"
    counts = with_columns(
        rates,
        k=f"explode(sequence(greatest(0L, floor(rate - {half_width})), ceil(rate + {half_width})))",
    )
    source_window = "PARTITION BY source_key"
    log_masses = with_columns(
        counts,
        log_mass=f"sum(IF(k = 0, 0, ln(rate / k))) OVER ({source_window} ORDER BY k)",
    )
    masses = with_columns(
        log_masses, mass=f"exp(log_mass - max(log_mass) OVER ({source_window}))"
    )
    cumulative = with_columns(
        masses,
        below=f"sum(mass) OVER ({source_window} ORDER BY k) / sum(mass) OVER ({source_window})",
    )
    return aggregate(
        cumulative,
        rates.columns,
        fewest="min(k)",
        cdf="sort_array(collect_list(below))",
    )


def _replicate(df: DataFrame, max_copies: int) -> DataFrame:
    """Explode each row into ``copies`` rows indexed by ``copy``. Large copy counts are split across tasks."""
    chunks = with_columns(
        df.filter("copies > 0"),
        run=f"explode(sequence(0L, copies - 1, {COPIES_PER_TASK}L))",
    )
    if max_copies > COPIES_PER_TASK:
        chunks = chunks.repartition(
            get_target_parallelism(chunks.sparkSession), "identity", "run"
        )
    return with_columns(
        chunks,
        copy=f"explode(sequence(run, least(run + {COPIES_PER_TASK}, copies) - 1))",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    power: float = 0.5,
    epochs: float = 1.0,
    size: str = "1",
    seed: int = 0,
    annotate: bool = False,
) -> DataFrame:
    """Resample ``docs`` so that each ``source`` has its target share, and return the rows in a random global order.

    ``weights`` sets the relative share of each source; unlisted sources are dropped. By default, shares
    are proportional to source size raised to ``power``: 1 preserves the mix and 0 weights sources equally.
    ``size`` is a SQL expression for the unit in which shares are measured, such as ``n_chars``; null
    counts as 0. The expected output size is ``epochs`` times the total size of the included sources.

    Each document's copy count is Poisson distributed with its source's ``rate`` as the mean, and is drawn
    by inverse transform sampling from a hash of the seed, id and text. Copies and order are therefore
    deterministic across runs and clusters, and duplicate rows get the same count. Null is a source of
    its own, and null or empty texts are sampled normally. All columns are preserved. ``annotate`` adds
    ``target_weight``, ``rate``, ``copy`` and ``shuffle_key``, overwriting columns with the same names.
    Empty input returns an empty result.
    """
    if not 0 < epochs < math.inf:
        raise ValueError(f"epochs must be positive, not {epochs}")
    sources, totals = materialize_measured(
        _compute_source_weights(docs, weights, power, size),
        size="coalesce(sum(size), 1)",
        weight="coalesce(sum(weight), 1)",
    )
    share = f"weight / {literal(totals.weight)}"
    rates = select_columns(
        sources,
        "source_key",
        target_weight=share,
        rate=f"{share} * {literal(epochs * totals.size)} / size",
    )
    cdf_tables, cdf_stats = materialize_measured(
        with_poisson_cdf(rates),
        most="coalesce(max(fewest + size(cdf)), 0)",
        standard_rows="coalesce(sum(ceil(size(cdf) / 32)), 0)",
    )

    annotation_cols = _ANNOTATION_COLUMNS if annotate else ()
    rows = select_columns(
        docs.drop(*annotation_cols),
        row="struct(*)",
        source_key=_SOURCE_KEY,
        identity=f"xxhash64(doc_id, {TEXT_HASH})",
    )
    uniform_draws = with_columns(rows, draw=hash_uniform(f"{seed:d}L", "identity"))
    joined = broadcast_or_salted_join(
        uniform_draws, cdf_tables, "source_key", cdf_stats.standard_rows, "identity"
    )
    copies = _replicate(
        with_columns(
            joined, copies="fewest + size(filter(cdf, below -> below <= draw))"
        ),
        cdf_stats.most,
    )
    keyed = with_columns(
        copies, shuffle_key=hash_uniform(f"{seed:d}L", "identity", "copy")
    )
    # Shuffle keys are uniform, so equal-width ranges give balanced partitions without a sampling pass.
    num_partitions = get_target_parallelism(docs.sparkSession)
    partitioned = keyed.repartitionById(
        num_partitions, expr(f"int(shuffle_key * {num_partitions})")
    )
    return partitioned.sortWithinPartitions(
        "shuffle_key", "identity", "copy"
    ).selectExpr("row.*", *annotation_cols)
