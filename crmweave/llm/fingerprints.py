"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts' word shingles.

Each shingle is hashed once. The top bits select a bin, and each bin keeps its minimum hash (one permutation
hashing; Li, Owen and Zhang, 2012). An empty bin copies the first non-empty bin in its own probe sequence
(optimal densification; Shrivastava, 2017). Only a few low bits of each value are stored, and the
estimate is corrected for random collisions in those bits (b-bit MinHash; Li and König, 2010).
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crmweave.functions.sql import let, literal, quoted
from crmweave.llm.batches import Columns, with_batch_columns
from crmweave.llm.shingles import hash_shingle_sets

_WORD_BITS = 64


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def probe_bins(bins: int, empty_bins: np.ndarray, attempt: int) -> np.ndarray:
    """Return the bin that each empty bin probes on the given attempt (1-based)."""
    return (splitmix64(empty_bins.astype(np.uint64) << 32 | attempt) % bins).astype(
        np.intp
    )


@cache
def _build_probe_ranks(bins: int) -> np.ndarray:
    """Build the densification lookup table, which holds ``rank * bins + source`` at [source, target].

    ``rank`` is the source bin's position among the distinct bins that the target probes, starting with itself.
    The minimum over a text's non-empty bins identifies where probing would stop, which saves thousands of
    probes for a short text.
    """
    bin_ids = np.arange(bins)
    unvisited = np.iinfo(np.int64).max
    first_attempt = np.full((bins, bins), unvisited)
    first_attempt[bin_ids, bin_ids] = attempt = 0
    remaining = bins * (bins - 1)
    while remaining:
        attempt += 1
        probed = probe_bins(bins, bin_ids, attempt)
        is_new = first_attempt[probed, bin_ids] == unvisited
        first_attempt[probed[is_new], bin_ids[is_new]] = attempt
        remaining -= is_new.sum()
    ranks = first_attempt.argsort(axis=0).argsort(axis=0)
    return (ranks * bins + bin_ids[:, None]).astype(np.min_scalar_type(bins * bins - 1))


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of ``bins`` values with ``bits`` bits each, packed into 64-bit integers.

    The defaults use 128 bytes per text and give estimates with a standard error of 0.02 to 0.04.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bins not in (64, 128, 256, 512, 1_024)
            or self.bits not in (1, 2, 4, 8, 16)
            or self.shingle_words < 1
        ):
            raise ValueError(
                "bins must be a power of two from 64 to 1024, bits one up to 16, and shingles not empty"
            )

    @property
    def _per_word(self) -> int:
        return _WORD_BITS // self.bits

    def _densified(self, texts: pa.Array) -> np.ndarray:
        """Return each text's densified signature, with one hash per bin. A text with no words gets all zeros."""
        bin_ids = np.arange(self.bins)
        probe_ranks = _build_probe_ranks(self.bins)
        bin_edges = bin_ids.astype(np.uint64) * np.uint64(2**_WORD_BITS // self.bins)
        min_hashes = np.zeros((len(texts), self.bins), np.uint64)
        source_bins = np.tile(bin_ids, (len(texts), 1))
        for row, shingles in enumerate(hash_shingle_sets(texts, self.shingle_words)):
            if len(shingles):
                bin_starts = shingles.searchsorted(bin_edges)
                is_filled = bin_starts < np.append(bin_starts[1:], len(shingles))
                source_bins[row] = probe_ranks[is_filled].min(axis=0) & (self.bins - 1)
                min_hashes[row] = shingles[bin_starts[source_bins[row]]]
        # Rehash copied values per bin so that random collisions in their low bits are not correlated.
        return np.where(
            source_bins == bin_ids, min_hashes, splitmix64(min_hashes ^ bin_edges)
        )

    def of(self, texts: pa.Array) -> np.ndarray:
        """Return each text's fingerprint as a row of 64-bit integers."""
        low_bits = self._densified(texts) & np.uint64(2**self.bits - 1)
        fields = low_bits.reshape(
            len(texts), self.bins // self._per_word, self._per_word
        )
        shifts = np.arange(0, _WORD_BITS, self.bits, dtype=np.uint64)
        return np.bitwise_or.reduce(fields << shifts, axis=2).view(np.int64)

    def add_to(self, df: DataFrame, /, **source_cols: str) -> DataFrame:
        """Replace text columns with their fingerprints, without a shuffle. Defaults to ``fingerprint="text"``.

        Text is split on ASCII whitespace and A to Z are lowercased. A text with fewer than ``shingle_words``
        words forms one shingle. Texts are never truncated. Null, empty and blank texts get an all-zero
        fingerprint, and equal texts get equal fingerprints. All rows are kept, including duplicates. Other
        columns pass through unless an output column has the same name. Empty input returns an empty result.
        """
        source_cols = source_cols or {"fingerprint": "text"}

        def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
            texts = (
                pa.concat_arrays([batch[name] for name in source_cols.values()])
                .fill_null("")
                .dictionary_encode()
            )
            packed = self.of(texts.dictionary)[texts.indices.to_numpy()]
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * packed.shape[1]
            columns = (
                pa.ListArray.from_arrays(offsets, part.ravel())
                for part in np.split(packed, len(source_cols))
            )
            return dict(zip(source_cols, columns))

        added_schema = ", ".join(
            f"{quoted(name)} array<bigint>" for name in source_cols
        )
        return with_batch_columns(
            df, lambda: fingerprint_batch, added_schema, list(source_cols.values())
        )

    def likeness(self, left: str, right: str) -> str:
        """Return SQL estimating Jaccard similarity (0 to 1) from two fingerprints. Blank texts match only each other."""
        lowest_bits = sum(1 << shift for shift in range(0, _WORD_BITS, self.bits))
        mask = f"bigint('{np.uint64(lowest_bits).view(np.int64)}')"
        any_bit = " | ".join(
            f"shiftrightunsigned(apart, {shift})" for shift in range(self.bits)
        )
        merge_expr = f"(total, apart) -> total + bit_count(({any_bit}) & {mask})"
        mismatches = (
            f"aggregate(zip_with({left}, {right}, (a, b) -> a ^ b), 0, {merge_expr})"
        )
        estimate = (
            f"greatest(0D, 1 - differing / {literal(self.bins * (1 - 0.5**self.bits))})"
        )
        is_blank = " OR ".join(
            f"forall({side}, word -> word = 0)" for side in (left, right)
        )
        return let(
            "differing",
            mismatches,
            f"IF({is_blank} OR differing IS NULL, double(differing = 0), {estimate})",
        )


def fingerprint_to_hex(fingerprint: str) -> str:
    """Return SQL that formats a fingerprint as a lowercase hex string."""
    return f"lower(array_join(transform({fingerprint}, word -> lpad(hex(word), 16, '0')), ''))"
