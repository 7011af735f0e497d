"""Word shingle sets: MinHash signatures, a candidate pair filter with no false negatives, and exact shingle IDs."""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from xxhash import xxh32_intdigest

from crmweave.llm.batches import lengths_to_offsets, concat_ranges, offsets_to_slices
from crmweave.llm.documents import Words

NUM_MINHASHES = 128
MINHASH_BYTES = 2

_MULTIPLIERS = np.array(
    [[xxh32_intdigest(bytes([i])) | 1] for i in range(NUM_MINHASHES)], np.uint32
)

# 2**64 divided by the golden ratio, the usual multiplier for mixing bits.
_HASH_MIX_CONSTANT = np.uint64(0x9E3779B97F4A7C15)

# Capping the bitmap width makes the filter less selective for long texts, but causes no false negatives.
_MAX_BITMAP_BITS = 1 << 18


def _locate_shingles(
    words: Words, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shingle count per text and, per shingle, the word offsets of its start and its text's end."""
    offsets = lengths_to_offsets(words.lengths)
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    return counts, concat_ranges(offsets[:-1], counts), np.repeat(offsets[1:], counts)


def hash_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct 64-bit shingle hashes. Fewer than ``width`` words form one shingle."""
    words = Words.of(texts)
    word_hashes, (counts, starts, ends) = words.hashes(), _locate_shingles(words, width)
    shingles = word_hashes[starts]
    for offset in range(1, width):
        mixed = shingles * _HASH_MIX_CONSTANT
        extended = (mixed ^ mixed >> 32) + word_hashes.take(
            starts + offset, mode="clip"
        )
        shingles = np.where(starts + offset < ends, extended, shingles)
    for span in offsets_to_slices(lengths_to_offsets(counts)):
        sorted_hashes = np.sort(shingles[span])
        yield np.append(
            sorted_hashes[:1],
            sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
        )


def signature(shingles: np.ndarray) -> bytes:
    """Return the MinHash signature: the low bytes of the minimum under each of ``NUM_MINHASHES`` permutations."""
    minhashes = np.full(NUM_MINHASHES, 2**32 - 1, np.uint32)
    keys = (shingles >> 32).astype(np.uint32)
    for start in range(0, len(keys), 1_024):
        minhashes = np.minimum(
            minhashes, (_MULTIPLIERS * keys[start : start + 1_024]).min(axis=1)
        )
    return minhashes.astype(f"<u{MINHASH_BYTES}").tobytes()


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Return a bitmap of the hash buckets with an odd shingle count, using 4 to 8 buckets per shingle."""
    num_bits = min(max(64, 4 << (len(shingles) - 1).bit_length()), _MAX_BITMAP_BITS)
    return np.packbits(
        np.bincount((shingles % num_bits).astype(np.intp), minlength=num_bits) & 1
    ).tobytes()


def similarity_upper_bounds(
    sizes: np.ndarray, bitmaps: Sequence[bytes], candidates: np.ndarray, least: Fraction
) -> np.ndarray:
    """Return a matrix of Jaccard similarity upper bounds for candidate pairs. Sets must be sorted by size.

    The Hamming distance between two bitmaps is at most the size of their sets' symmetric difference
    (Sandes, Teodoro and Melo, 2020), and the wider bitmap can be XOR-folded to the width of the other.
    Entries are 0 for pairs that are not in ``candidates`` or whose bound is below the threshold ``least``.
    """
    bounds = np.zeros(candidates.shape, np.float32)
    candidates = np.triu(
        candidates & (sizes[:, None] * least.denominator >= sizes * least.numerator), 1
    )
    bitmap_words = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps]
    folded, first_row = np.empty((0, 0)), 0
    for row in np.flatnonzero(candidates.any(axis=1)):
        if folded.shape[1] != len(bitmap_words[row]):
            reshaped = (
                bitmap.reshape(-1, len(bitmap_words[row]))
                for bitmap in bitmap_words[row:]
            )
            folded = np.stack([np.bitwise_xor.reduce(bitmap) for bitmap in reshaped])
            first_row = row
        cols = np.flatnonzero(candidates[row])
        hamming = np.bitwise_count(folded[cols - first_row] ^ bitmap_words[row]).sum(
            axis=1, dtype=np.int64
        )
        size_sum = sizes[row] + sizes[cols]
        meets_threshold = (size_sum - hamming) * least.denominator >= (
            size_sum + hamming
        ) * least.numerator
        bounds[row, cols] = bounds[cols, row] = (
            meets_threshold * (size_sum - hamming) / (size_sum + hamming)
        )
    return bounds


def assign_shingle_ids(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle ID, row index) pairs as two arrays, sorted by ID. IDs are collision-free."""
    words = Words.of(texts)
    codes, (counts, starts, ends) = words.codes.astype(np.int64) + 1, _locate_shingles(
        words, width
    )
    shingles = codes[starts]
    for offset in range(1, width):
        next_codes = np.where(
            starts + offset < ends, codes.take(starts + offset, mode="clip"), 0
        )
        shingles = np.unique(shingles << 32 | next_codes, return_inverse=True)[1]
    packed_pairs = np.sort(shingles << 32 | np.repeat(np.arange(len(texts)), counts))
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) > 0]
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF
