"""Compile a SentencePiece BPE model into a deterministic transducer from characters to token counts.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is one (Berglund
and van der Merwe, 2023), so encodings form a regular language. Its character-level NFA tracks each
candidate for the current piece as a *thread*. Weighted determinization (Mohri, 1997) turns sets of
threads into states, and each transition emits the tokens that all threads have completed.
States are compiled lazily, the first time a text reaches them.
"""

import re
from collections import defaultdict
from collections.abc import Mapping
from functools import cache, lru_cache
from math import inf

import numpy as np
from sentencepiece import SentencePieceProcessor

# SentencePiece's space marker. It also treats this character as a space in input text.
SPACE_MARK = "▁"

# No piece spans two segments, so the transducer effectively resets at each segment boundary.
SEGMENT_PATTERN = re.compile(r" *[^ \n]+|\n| +")

# Above this many states, a worker clears its state cache and recompiles states on demand.
MAX_STATES = 250_000


def get_piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Return the score of each piece, excluding control, unknown, byte and unused pieces."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = (
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    )
    return {
        model.id_to_piece(piece_id).replace(SPACE_MARK, " "): model.get_score(piece_id)
        for piece_id in normal_ids
    }


def _find_last_merge(piece: str, ranks: Mapping[str, float]) -> tuple[str, str]:
    """Return the left and right parts of the final BPE merge that produces a piece."""
    parts, prev_rank = list(piece), -inf
    while all(part in ranks for part in parts):
        rank, pos = min(
            (ranks.get(parts[i] + parts[i + 1], inf), i) for i in range(len(parts) - 1)
        )
        if rank < prev_rank:
            break
        if len(parts) == 2:
            return parts[0], parts[1]
        parts[pos : pos + 2], prev_rank = [parts[pos] + parts[pos + 1]], rank
    raise ValueError(
        f"not a BPE model: {piece!r} is not built by merges in the order of their ranks"
    )


class _PieceAdjacency:
    """Index of valid adjacent piece pairs: those where no merge across the boundary would apply first."""

    def __init__(self, ranks: Mapping[str, float]):
        self.ranks = ranks
        self._parts = {
            piece: _find_last_merge(piece, ranks) for piece in ranks if len(piece) > 1
        }
        self._grows_into = defaultdict(list)
        for piece in sorted(self._parts, key=ranks.__getitem__, reverse=True):
            self._grows_into[self._parts[piece][0]].append(piece)
        # Number pieces in preorder: each piece, then its extensions, latest merge first. The pieces
        # that still start with it at any given merge step then form a contiguous range.
        self._first: dict[str, int] = {}
        self._end: dict[str, int] = {}
        for piece in ranks.keys() - self._parts.keys():
            self._number(piece)
        self._alphabetical = np.array([self._first[piece] for piece in sorted(ranks)])
        self._run = cache(self._still_beginning)

    def _number(self, piece: str) -> None:
        self._first[piece] = len(self._first)
        for child in self._grows_into[piece]:
            self._number(child)
        self._end[piece] = len(self._first)

    def _still_beginning(self, merged: str) -> slice:
        """Return the index range of pieces that start with a merge's right part at the time that merge applies."""
        right = self._parts[merged][1]
        merge_rank = self.ranks[merged]
        later_merges = [
            child
            for child in self._grows_into[right]
            if self.ranks[child] >= merge_rank
        ]
        return slice(
            self._first[right],
            self._end[later_merges[-1]] if later_merges else self._first[right] + 1,
        )

    def followers(self, piece: str | None) -> int:
        """Return a bitmask, in lexicographic order, of the pieces that may follow ``piece`` (start a text if None)."""
        allowed = np.ones(len(self.ranks), bool)
        parent_rank = inf
        while piece is not None:
            for merged in self._grows_into[piece]:
                if self.ranks[merged] < parent_rank:
                    allowed[self._run(merged)] = False
            parent_rank = self.ranks[piece]
            piece = self._parts.get(piece, (None, None))[1]
        return int.from_bytes(
            np.packbits(allowed[self._alphabetical], bitorder="little").tobytes(),
            "little",
        )


class _PartialMatch:
    """An NFA thread: the prefix read so far and a bitmask of the candidate pieces with that prefix."""

    __slots__ = ("read", "pieces", "moves")

    def __init__(self, prefix: str, pieces: int):
        self.read, self.pieces = prefix, pieces
        self.moves: dict[str, tuple[_PartialMatch | None, _PartialMatch | None]] = {}


class State(dict[str, tuple["State", int]]):
    """A transition table from each character compiled so far to the next state and emitted token count.

    ``lags`` holds each thread's count of tokens completed but not yet emitted. The last thread is
    at a piece boundary, so its lag is the number left to emit if the text ends here.
    """

    __slots__ = ("threads", "lags")

    def __init__(self, threads: tuple[_PartialMatch, ...], lags: bytes):
        self.threads, self.lags = threads, lags


class CountingTransducer:
    """Counts tokens. Input must use plain spaces instead of ``SPACE_MARK`` and include the model's leading space."""

    def __init__(self, model_file: bytes):
        model = SentencePieceProcessor(model_proto=model_file)
        ranks = {piece: -score for piece, score in get_piece_scores(model).items()}
        if not all(map(SEGMENT_PATTERN.fullmatch, ranks)):
            raise ValueError("pieces must not reach across words or lines")
        self._adjacency = _PieceAdjacency(ranks)
        self._ranges: dict[str, tuple[int, int]] = {}
        for index, piece in enumerate(sorted(ranks)):
            for prefix in (piece[:length] for length in range(len(piece) + 1)):
                self._ranges[prefix] = self._ranges.get(prefix, (index,))[0], index + 1
        self._forget()
        self.count_word = lru_cache(1 << 17)(self.count)
        # Check normalization and byte fallback using spaces, compatibility forms and an unassigned code point.
        probe = " A  ﬁne\tＷord é \U000e0fff\n"
        if (
            self.count(f" {probe}") != len(model.encode(probe))
            or model.decode(model.encode(probe)) != probe
        ):
            raise ValueError(
                "the model must add a leading space, normalize nothing and fall back to bytes"
            )

    def _forget(self) -> None:
        self._thread, self._state = cache(_PartialMatch), cache(State)
        self._after = cache(
            lambda piece: _PartialMatch("", self._adjacency.followers(piece))
        )
        self.start = self._state((self._after(None),), b"\0")

    def _advance(
        self, thread: _PartialMatch, char: str
    ) -> tuple[_PartialMatch | None, _PartialMatch | None]:
        """Consume ``char`` and return the threads that continue the piece and start the next, each None if invalid."""
        prefix = thread.read + char
        if prefix not in self._ranges:
            return None, None
        if char not in thread.moves:
            start, end = self._ranges[prefix]
            pieces = (
                thread.pieces >> start - self._ranges[thread.read][0]
                & (1 << end - start) - 1
            )
            is_complete = bool(pieces & 1) and prefix in self._adjacency.ranks
            extensions = pieces - is_complete
            thread.moves[char] = (
                self._thread(prefix, extensions) if extensions else None
            ), (self._after(prefix) if is_complete else None)
        return thread.moves[char]

    def _compile(self, state: State, char: str) -> tuple[State, int]:
        if char not in self._ranges:
            return self.start, state.lags[-1] + len(char.encode())
        if self._state.cache_info().currsize > MAX_STATES:
            self._forget()
        in_progress, completed = [], []
        for thread, lag in zip(state.threads, state.lags):
            same_piece, next_piece = self._advance(thread, char)
            if same_piece:
                in_progress.append((same_piece, lag))
            if next_piece:
                completed.append((next_piece, lag + 1))
        threads, lags = zip(*in_progress, *completed)
        emitted = min(lags)
        state[char] = (
            self._state(threads, bytes([lag - emitted for lag in lags])),
            emitted,
        )
        return state[char]

    def run(self, state: State, text: str) -> tuple[State, int]:
        """Consume ``text`` from ``state`` and return the final state and the number of tokens emitted."""
        total = 0
        for char in text:
            state, emitted = state.get(char) or self._compile(state, char)
            total += emitted
        return state, total

    def count(self, text: str) -> int:
        """Return the number of tokens in a complete text."""
        state, emitted = self.run(self.start, text)
        return emitted + state.lags[-1]


@lru_cache(maxsize=1)
def load_transducer(model_file: bytes) -> CountingTransducer:
    """Load a transducer, cached per worker process so that tasks reuse its compiled states."""
    return CountingTransducer(model_file)
