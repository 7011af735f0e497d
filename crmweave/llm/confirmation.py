"""Verify candidate pairs against their full shingle sets without shuffling a text once per pair.

Connected pairs are grouped into a bundle. Each text in a bundle is sent once to a single task, which
computes exact pairwise similarities. Shingles shared by most of the bundle are factored out first, so
the cost of comparing pages from the same template depends only on their differences.
"""

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import combinations_with_replacement, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from crmweave.llm.batches import (
    Batches,
    Columns,
    map_tasks,
    lengths_to_offsets,
    concat_ranges,
    values_of,
)
from crmweave.llm.shingles import assign_shingle_ids
from crmweave.operators.frames import (
    force_shuffle_join,
    select_columns,
    repartition_across_cores,
)
from crmweave.sources.storage import materialize

# Shingles that distinguish more than this many texts are counted by dense matrix product instead of pairwise.
_MAX_SPARSE_FREQUENCY = 16
_DENSE_COLUMNS = 1_024

BUNDLE_SCHEMA = "bundle long, id long"


def find_connected_components(links: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices of each connected component of a symmetric adjacency matrix, skipping empty rows."""
    unvisited = links.any(axis=1)
    while unvisited.any():
        frontiers = [unvisited.argmax(keepdims=True)]
        while len(frontiers[-1]):
            unvisited[frontiers[-1]] = False
            frontiers.append(
                np.flatnonzero(links[frontiers[-1]].any(axis=0) & unvisited)
            )
        yield np.concatenate(frontiers)


def bundle_pairs(
    pairs: np.ndarray, sizes: np.ndarray, ids: np.ndarray, budget: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (bundle id, member ids) covering all pairs in a symmetric matrix, within ``budget`` shingles per bundle."""
    for component in find_connected_components(pairs):
        blocks = np.split(
            component,
            1 + np.flatnonzero(np.diff(2 * np.cumsum(sizes[component]) // budget)),
        )
        for left, right in combinations_with_replacement(blocks, 2):
            block_pairs = pairs[np.ix_(left, right)]
            members = np.union1d(
                ids[left[block_pairs.any(axis=1)]], ids[right[block_pairs.any(axis=0)]]
            )
            if len(members):
                yield xxh3_64_intdigest(members) >> 1, members


def _count_intersections(
    rows: np.ndarray, items: np.ndarray, num_rows: int
) -> np.ndarray:
    """Count the items shared by each pair of rows. The (row, item) entries must be sorted by item."""
    item_counts = np.diff(np.flatnonzero(np.diff(items, prepend=-1, append=-1)))
    freqs = np.repeat(item_counts, item_counts)
    starts = np.repeat(lengths_to_offsets(item_counts)[:-1], item_counts)
    is_rare = freqs <= _MAX_SPARSE_FREQUENCY
    intersections = np.zeros(num_rows * num_rows, np.float64)
    for chunk in np.array_split(np.flatnonzero(is_rare), len(rows) // 100_000 + 1):
        pair_indices = (
            np.repeat(rows[chunk], freqs[chunk]) * num_rows
            + rows[concat_ranges(starts[chunk], freqs[chunk])]
        )
        intersections += np.bincount(pair_indices, minlength=len(intersections))
    rows = rows[~is_rare]
    columns = np.unique(items[~is_rare], return_inverse=True)[1]
    for start in range(0, columns.max(initial=-1) + 1, _DENSE_COLUMNS):
        span = slice(*columns.searchsorted([start, start + _DENSE_COLUMNS]))
        dense_block = np.zeros((num_rows, _DENSE_COLUMNS), np.float32)
        dense_block[rows[span], columns[span] - start] = 1
        intersections += (dense_block @ dense_block.T).ravel()
    return intersections.reshape(num_rows, num_rows)


def find_similar_pairs(texts: pa.Array, width: int, least: Fraction) -> np.ndarray:
    """Return a boolean matrix marking text pairs whose shingle sets have Jaccard similarity >= ``least``."""
    num_texts, (shingles, rows) = len(texts), assign_shingle_ids(texts, width)
    sizes = np.bincount(rows, minlength=num_texts)
    is_common = 2 * np.bincount(shingles) > num_texts
    # Record common shingles by absence instead of presence; this preserves the symmetric difference of any two sets.
    has_common = is_common[shingles]
    is_missing = np.ones((is_common.sum(), num_texts), bool)
    is_missing[np.cumsum(is_common)[shingles[has_common]] - 1, rows[has_common]] = False
    missing_shingles, missing_rows = is_missing.nonzero()
    overlap = _count_intersections(
        np.r_[missing_rows, rows[~has_common]],
        np.r_[missing_shingles, len(is_missing) + shingles[~has_common]],
        num_texts,
    )
    sym_diff = overlap.diagonal()[:, None] + overlap.diagonal() - 2 * overlap
    size_sum = sizes[:, None] + sizes
    return (size_sum > sym_diff) & (
        (size_sum - sym_diff) * least.denominator
        >= (size_sum + sym_diff) * least.numerator
    )


def _verify_bundles(batches: Batches, width: int, least: Fraction) -> Iterator[Columns]:
    members = (
        row
        for batch in batches
        for row in zip(*(values_of(batch[name]) for name in ("bundle", "id", "text")))
    )
    edges = defaultdict(list)
    for _, bundle in groupby(members, itemgetter(0)):
        _, ids, texts = zip(*bundle)
        is_similar = find_similar_pairs(pa.array(texts), width, least)
        np.fill_diagonal(is_similar, False)
        for component in find_connected_components(is_similar):
            min_id, *other_ids = np.unique(np.take(ids, component)).tolist()
            edges["high"] += other_ids
            edges["low"] += [min_id] * len(other_ids)
        if len(edges["high"]) > 10_000:
            yield edges
            edges = defaultdict(list)
    yield {column: edges[column] for column in ("high", "low")}


def verify_candidate_edges(
    bundles: DataFrame, texts: DataFrame, width: int, least: Fraction
) -> DataFrame:
    """Return (``high``, ``low``) id edges with the same connected components as the similar pairs in each bundle."""
    bundle_texts = materialize(bundles.distinct()).join(
        force_shuffle_join(select_columns(texts, "id", "text")), "id"
    )
    verify = partial(_verify_bundles, width=width, least=least)
    return map_tasks(
        repartition_across_cores(bundle_texts, "bundle").sortWithinPartitions("bundle"),
        verify,
        "high long, low long",
    )
