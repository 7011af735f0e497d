"""Score documents by their marginal probability over all segmentations into subword pieces.

Pieces never cross word boundaries, so a document's lattice is the concatenation of its word lattices and
its probability is their product. Each distinct word in the corpus is therefore scored only once, and the
log probabilities are summed per document.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from crmweave.functions.sql import literal
from crmweave.llm.batches import (
    Batches,
    Columns,
    with_batch_columns,
    map_batches,
    map_tasks,
    lengths_to_offsets,
)
from crmweave.llm.documents import Words, replicate_rows, select_texts
from crmweave.llm.lattice import Lattice, UnigramModel
from crmweave.operators.frames import aggregate, with_columns, select_columns, union_all
from crmweave.sources.storage import (
    free_materialized,
    materialize,
    materialize_measured,
)

# Hold out 10% of the documents by hashing doc_id.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 10 = 0"

# Additive smoothing constant for the word-count baseline.
SMOOTHING = 0.1

# Size limit for broadcasting the most frequent words. The remaining words are looked up with a join.
FREQUENT_WORDS_MAX_BYTES = 8 << 20

# Per-word metrics, summed over every word occurrence in a document.
_SUM_COLUMNS = ("n_known", "base_score", "score")


def _count_words(batch: pa.RecordBatch) -> Columns:
    """Count each word overall (``occurrences``) and in training rows (``trained``). The empty word represents EOS."""
    words = Words.of(batch["text"])
    is_training = ~batch["held_out"].to_numpy(zero_copy_only=False)
    train_counts = np.bincount(
        words.codes[is_training[words.rows]], minlength=len(words.vocabulary)
    )
    return {
        "word": pa.concat_arrays(
            [words.vocabulary, pa.array([""], words.vocabulary.type)]
        ),
        "occurrences": np.append(np.bincount(words.codes), len(batch)),
        "trained": np.append(train_counts, is_training.sum()),
    }


def _compute_expected_counts(
    batches: Batches, model: UnigramModel
) -> Iterator[Columns]:
    counts = np.zeros(len(model.log_probs))
    for batch in batches:
        counts += Lattice(model, batch["word"]).expected_counts(
            batch["trained"].to_numpy()
        )
    used_nodes = np.flatnonzero(counts)
    yield {"node": used_nodes, "uses": counts[used_nodes]}


def _fit(
    words_df: DataFrame,
    eos_count: int,
    prior: UnigramModel,
    rounds: int,
    prior_weight: float,
) -> UnigramModel:
    """Fit piece probabilities by expectation maximization. Only one count per piece is collected to the driver."""
    model = prior
    train_df = words_df.filter("trained > 0 AND word <> ''")
    for _ in range(rounds):
        expected_df = map_tasks(
            train_df,
            partial(_compute_expected_counts, model=model),
            "node long, uses double",
        )
        totals = aggregate(expected_df, ["node"], uses="sum(uses)").toArrow()
        counts = np.zeros(len(prior.log_probs))
        counts[0], counts[totals["node"].to_numpy()] = (
            eos_count,
            totals["uses"].to_numpy(),
        )
        model = prior.refitted(counts, prior_weight)
    return model


def _build_frequent_word_filter(words_df: DataFrame, max_bytes: int) -> str:
    """Return a SQL predicate for the most frequent words that fit in ``max_bytes``, based on a small histogram."""
    bucket = "floor(8 * log2(occurrences))"
    sizes_df = aggregate(
        with_columns(words_df, band=bucket),
        ["band"],
        bytes=f"sum(octet_length(word) + {4 + 8 * len(_SUM_COLUMNS)})",
    )
    for row in sorted(sizes_df.collect(), reverse=True):
        max_bytes -= row.bytes
        if max_bytes < 0:
            return f"{bucket} > {row.band}"
    return "true"


def _sum_frequent_word_scores(batch: pa.RecordBatch, frequent: Broadcast) -> Columns:
    """Sum the metrics of each text's frequent words, and return its remaining words in ``rare``."""
    words = Words.of(batch["text"])
    table = frequent.value
    indices = (
        pc.index_in(words.vocabulary, table["word"])
        .fill_null(-1)
        .to_numpy()[words.codes]
    )
    is_rare = indices < 0
    rare_offsets = lengths_to_offsets(
        np.bincount(words.rows[is_rare], minlength=len(batch))
    )
    rare_words = pa.ListArray.from_arrays(
        rare_offsets, words.vocabulary.take(words.codes[is_rare])
    )
    rows, indices = words.rows[~is_rare], indices[~is_rare]
    sums = {
        name: np.bincount(rows, table[name].to_numpy()[indices], len(batch))
        for name in _SUM_COLUMNS
    }
    return sums | {"n_words": words.lengths, "rare": rare_words}


def _sum_word_scores(
    texts: DataFrame, words_df: DataFrame, frequent_bytes: int
) -> DataFrame:
    """Sum the word metrics per text. Frequent words are broadcast, so the join on rare words has no hot keys."""
    is_frequent = _build_frequent_word_filter(words_df, frequent_bytes)
    table = (
        select_columns(words_df.filter(is_frequent), "word", *_SUM_COLUMNS)
        .toArrow()
        .combine_chunks()
    )
    sum_scores = partial(
        _sum_frequent_word_scores,
        frequent=texts.sparkSession.sparkContext.broadcast(table),
    )
    added_schema = "n_words long, rare array<string>, " + ", ".join(
        f"{name} double" for name in _SUM_COLUMNS
    )
    partial_df = materialize(
        with_batch_columns(texts, lambda: sum_scores, added_schema, ["text"])
    )

    keys = ["doc_id", "text_hash", "held_out"]
    rare_df = select_columns(partial_df, *keys, word="explode(rare)").join(
        words_df.filter(f"NOT ({is_frequent})"), "word"
    )
    scores_df = union_all(
        [
            select_columns(partial_df, *keys, *_SUM_COLUMNS, "n_words"),
            select_columns(rare_df, *keys, *_SUM_COLUMNS),
        ]
    )
    per_copy = {name: f"sum({name}) / count(n_words)" for name in _SUM_COLUMNS}
    return replicate_rows(
        aggregate(
            scores_df, keys, copies="count(n_words)", n_words="max(n_words)", **per_copy
        ),
        "copies",
    )


def score_documents(
    docs_df: DataFrame,
    vocabulary: UnigramModel,
    holdout_condition: str = HOLDOUT_CONDITION,
    rounds: int = 2,
    prior_weight: float = 10_000.0,
    frequent_bytes: int = FREQUENT_WORDS_MAX_BYTES,
) -> DataFrame:
    """Compute each row's ``score``: the log10 probability of its text, marginalized over all segmentations.

    A text is modeled as space-prefixed words, with A to Z lowercased, followed by end-of-sequence (EOS).
    Pieces come from ``vocabulary``. Their scores are refitted in ``rounds`` of expectation maximization on
    all documents that do not match the SQL predicate ``holdout_condition``; with 0 rounds they are used as is.

    ``base_score`` is the equivalent score under a smoothed word-count model. ``n_tokens`` counts a text's
    words plus EOS, ``n_known`` those seen in training, and ``train_tokens`` all training tokens.
    Null or empty text consists of EOS only, and rows where the predicate is null are used for training.
    Duplicate rows are each counted and scored. Texts are never truncated, and extra columns are read only
    if the predicate references them. Empty input returns an empty result.
    """
    texts = select_texts(
        with_columns(docs_df, held_out=f"coalesce({holdout_condition}, false)"),
        "held_out",
    )
    partial_df = map_batches(
        select_columns(texts, "text", "held_out"),
        _count_words,
        "word string, occurrences long, trained long",
    )
    counts_df, train_stats = materialize_measured(
        aggregate(
            partial_df, ["word"], occurrences="sum(occurrences)", trained="sum(trained)"
        ),
        tokens="coalesce(sum(trained), 0)",
        kinds="count_if(trained > 0)",
        ends="coalesce(sum(trained) FILTER (WHERE word = ''), 0)",
    )
    model = _fit(counts_df, train_stats.ends, vocabulary, rounds, prior_weight)

    def build_base_score_sql(count: str) -> str:
        total = train_stats.tokens + SMOOTHING * (train_stats.kinds + 1)
        return f"log10(({count} + {literal(SMOOTHING)}) / {literal(total)})"

    def score_words(batch: pa.RecordBatch) -> Columns:
        return {"score": Lattice(model, batch["word"]).log_likelihoods() / math.log(10)}

    scored_df = with_batch_columns(
        counts_df.filter("word <> ''"), lambda: score_words, "score double"
    )
    words_df = materialize(
        with_columns(
            scored_df,
            n_known="double(trained > 0)",
            base_score=build_base_score_sql("trained"),
        )
    )
    free_materialized(counts_df)
    return select_columns(
        _sum_word_scores(texts, words_df, frequent_bytes),
        "doc_id",
        "text_hash",
        "held_out",
        n_tokens="n_words + 1",
        n_known=f"bigint(n_known) + {int(train_stats.ends > 0)}",
        train_tokens=f"{train_stats.tokens}L",
        base_score=f"base_score + {build_base_score_sql(str(train_stats.ends))}",
        score=f"score + {literal(float(model.log_probs[0]) / math.log(10))}",
    )
