"""A unigram language model over subword pieces, and the lattice of all segmentations of a word."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from crmweave.llm.batches import get_byte_buffer, lengths_to_offsets
from crmweave.llm.transducer import get_piece_scores
from crmweave.sources.storage import PathLike


@dataclass(frozen=True)
class UnigramModel:
    """Models a text as the concatenated bytes of pieces drawn independently until end-of-sequence (EOS).

    The pieces are stored in a trie. Node 0 is the root, and the ``n``-th entry of the sorted ``branches``
    leads to node ``n + 1``. Each branch is encoded as ``parent * 256 + byte``. ``log_probs`` holds the
    natural log probability of the piece that ends at each node. The root represents EOS.
    """

    branches: np.ndarray
    log_probs: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[str, float]) -> "UnigramModel":
        """Build a model from log weights. Missing single bytes and EOS default to the minimum weight."""
        weights = dict.fromkeys(
            [b"", *(bytes([byte]) for byte in range(256))], min(scores.values())
        )
        weights |= {piece.encode(): score for piece, score in scores.items()}
        prefixes = {
            piece[:length] for piece in weights for length in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda text: (len(text), text))
            )
        }
        branches = np.array(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix]
        )
        log_weights = np.array([weights.get(prefix, -np.inf) for prefix in nodes])
        return cls(branches, log_weights - np.logaddexp.reduce(log_weights))

    @classmethod
    def from_sentencepiece(cls, model_file: PathLike) -> "UnigramModel":
        """Load the vocabulary and scores from a SentencePiece model.

        Unigram scores are log probabilities. BPE scores are ranks, which are converted using Zipf's law.
        """
        scores = get_piece_scores(
            SentencePieceProcessor(model_proto=Path(model_file).read_bytes())
        )
        if all(score.is_integer() for score in scores.values()):
            ranked = sorted(scores, key=scores.__getitem__, reverse=True)
            scores = {piece: -np.log(rank) for rank, piece in enumerate(ranked, 1)}
        return cls.from_scores(scores)

    def refitted(self, counts: np.ndarray, prior_weight: float) -> "UnigramModel":
        """Return a model fitted to per-node counts, using this one as a prior with ``prior_weight`` pseudocounts."""
        with np.errstate(divide="ignore"):
            log_counts = np.logaddexp(
                np.log(counts), self.log_probs + np.log(prior_weight)
            )
        return replace(self, log_probs=log_counts - np.log(counts.sum() + prior_weight))


class Lattice:
    """Segmentation lattice for a batch of space-prefixed words, with pieces as edges between byte positions.

    Every segmentation passes through the positions that no piece spans. A word's lattice is split there into
    independent segments, so a pass takes one step per byte of the longest segment rather than the longest word.
    """

    def __init__(self, model: UnigramModel, words: pa.Array):
        # Terminate each word with a byte that is invalid in UTF-8, so that no piece spans two words.
        delimited = pc.binary_join_element_wise(
            b" ", words.cast(pa.binary()), b"\xff", b""
        )
        data, offsets = get_byte_buffer(delimited)
        self._model, word_ends = model, offsets[1:] - 1
        start, end, piece = map(np.concatenate, zip(*self._edges(data, word_ends)))
        is_segment_start, max_end = self._cuts(start, end, word_ends)
        segment_starts = np.flatnonzero(is_segment_start)
        segment = np.cumsum(is_segment_start, dtype=np.int32)[start] - 1
        depth = start - segment_starts[segment]
        order = np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")
        self._stretch = segment[order]
        self._piece = piece[order]
        self._levels = lengths_to_offsets(np.bincount(depth))
        self._word, self._weight = (
            np.searchsorted(word_ends, segment_starts),
            model.log_probs[self._piece],
        )
        # A node id is the byte position plus the segment id, so adjacent segments do not share a boundary node.
        segment_ids = np.arange(len(segment_starts))
        self._size = len(data) + len(segment_starts)
        self._first = segment_starts + segment_ids
        self._last = max_end[np.append(segment_starts[1:], len(data)) - 1] + segment_ids
        self._start, self._end = (
            start[order] + self._stretch,
            end[order] + self._stretch,
        )

    @staticmethod
    def _cuts(
        start: np.ndarray, end: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, per position, whether a segment starts there and the maximum end of edges starting at or before it."""
        max_end = np.zeros(word_ends[-1] + 1, end.dtype)
        np.maximum.at(max_end, start, end)
        max_end = np.maximum.accumulate(max_end)
        is_segment_start = np.append(True, max_end[:-1] <= np.arange(1, len(max_end)))
        is_segment_start[word_ends] = False
        return is_segment_start, max_end

    def _edges(
        self, data: np.ndarray, word_ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse the trie from all positions at once, yielding (start, end, piece) arrays for each edge length."""
        branches = self._model.branches
        is_piece = np.isfinite(self._model.log_probs)
        start = np.delete(np.arange(len(data), dtype=np.int32), word_ends)
        node, length = np.zeros(len(start), np.int64), 0
        while len(start):
            byte = data[start + length]
            branch_key = node << 8 | byte
            branch_index = np.searchsorted(branches, branch_key).clip(
                max=len(branches) - 1
            )
            has_child = branches[branch_index] == branch_key
            start = start[has_child]
            node = branch_index[has_child] + 1
            length = length + 1
            is_terminal = is_piece[node]
            yield start[is_terminal], start[is_terminal] + length, node[
                is_terminal
            ].astype(np.int32)

    def _sweep(
        self, origins: np.ndarray, source: np.ndarray, target: np.ndarray, step: int
    ) -> np.ndarray:
        """Return the log of the total probability of all paths to each node from its segment's origin."""
        log_mass = np.full(self._size, -np.inf)
        log_mass[origins] = 0
        for level in range(len(self._levels) - 1)[::step]:
            edges = slice(self._levels[level], self._levels[level + 1])
            np.logaddexp.at(
                log_mass, target[edges], log_mass[source[edges]] + self._weight[edges]
            )
        return log_mass

    def log_likelihoods(self) -> np.ndarray:
        """Return each word's natural log probability, marginalized over all segmentations by the forward algorithm."""
        return np.bincount(
            self._word, self._sweep(self._first, self._start, self._end, 1)[self._last]
        )

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each trie node's piece, using forward-backward weighted by ``word_counts``."""
        forward = self._sweep(self._first, self._start, self._end, 1)
        backward = self._sweep(self._last, self._end, self._start, -1)
        edge_log_mass = forward[self._start] + self._weight + backward[self._end]
        posterior = np.exp(edge_log_mass - forward[self._last][self._stretch])
        return np.bincount(
            self._piece,
            posterior * word_counts[self._word][self._stretch],
            len(self._model.log_probs),
        )
