"""A byte-level BPE tokenizer as tasks use it: to encode chunks, to repair their joins, and to decode.

Token ids are packed as little-endian unsigned 32-bit integers throughout.
"""

import json
from collections.abc import Sequence
from functools import cached_property, lru_cache
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from crmweave.llm.batches import get_byte_buffer, values_of

ID_BYTES = 4

# How byte-level tokenizers split a text before they merge bytes.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The faster encoder overflows its stack on a long enough run of white space.
_FAST_PATH_MAX_BYTES = 200_000

# The last byte of every white space character; U+3000 is the highest of them.
_WHITESPACE_LAST_BYTES = {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
}


def _build_byte_decoder() -> dict[int, int]:
    """The byte that each character of a vocabulary stands for: visible bytes for themselves, others from U+0100."""
    hidden = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return {256 + number: byte for number, byte in enumerate(hidden)}


def parse_tokenizer_config(definition: str) -> dict:
    """A parsed definition. Tokenizers of another kind, for which the ids would be wrong, are refused."""
    settings = json.loads(definition)
    model = settings["model"]
    splitter = settings["pre_tokenizer"] or {}
    is_plain = (
        model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and settings["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not any(
            token[flag]
            for token in settings["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in settings["added_tokens"]
        )
    )
    if not is_plain:
        raise ValueError(
            "only byte-level BPE without normalization or a prefix space is supported"
        )
    merged = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged != sorted(set(merged)) or len(merged) + 256 < len(model["vocab"]) - len(
        settings["added_tokens"]
    ):
        raise ValueError(
            "the vocabulary must number its tokens in the order of their merges"
        )
    return settings


class ByteBpeTokenizer:
    """The tokenizer that a JSON definition of the ``tokenizers`` library describes."""

    def __init__(self, definition: str):
        settings = parse_tokenizer_config(definition)
        alphabet = _build_byte_decoder()
        special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        ordinary = (
            item
            for item in settings["model"]["vocab"].items()
            if item[0] not in special
        )
        ranks = {
            token.translate(alphabet).encode("latin-1"): number
            for token, number in ordinary
        }
        spelled = {number: token for token, number in ranks.items()} | {
            n: text.encode() for text, n in special.items()
        }

        self._definition = definition
        self._special = set(special)
        self._fast = tiktoken.Encoding(
            "chunks",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special,
        )
        self._tokens = [spelled.get(number, b"") for number in range(max(spelled) + 1)]

    @cached_property
    def _robust(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_array(self) -> pa.BinaryArray:
        return pa.array([*self._tokens, b""])

    def encode(self, text: bytes) -> bytes:
        """The packed ids of a UTF-8 text."""
        if len(text) > _FAST_PATH_MAX_BYTES:
            ids = self._robust.encode(text.decode(), add_special_tokens=False).ids
            return b"".join(number.to_bytes(ID_BYTES, "little") for number in ids)
        return self._fast.encode_to_numpy(
            text.decode(), allowed_special=self._special, disallowed_special=()
        ).tobytes()

    def _word_end(self, ids: memoryview, places: range) -> int:
        """The first of some places at which white space follows something else, or the end of their range."""
        for place in places:
            if (
                self._tokens[ids[place]][0] in b" \n"
                and self._tokens[ids[place - 1]][-1] not in _WHITESPACE_LAST_BYTES
            ):
                return place
        return places.stop

    def join(self, chunks: Sequence[bytes]) -> bytes:
        """The packed ids of a text, from those of its consecutive chunks.

        The window around each join is widened a word at a time and encoded again, until both its
        ends agree with the chunks' own ids. The split pattern always cuts at the end of a word and
        never looks across it, so agreement there is agreement with the encoding of the whole text.
        """
        ids = memoryview(b"".join(chunks)).cast("I")
        repaired, settled = [], 0
        for join in accumulate(len(chunk) // ID_BYTES for chunk in chunks[:-1]):
            start = end = join
            while settled < join:
                start = self._word_end(ids, range(start - 1, settled, -1))
                end = self._word_end(ids, range(end + 1, len(ids)))
                window = memoryview(
                    self.encode(b"".join([self._tokens[i] for i in ids[start:end]]))
                ).cast("I")
                if (start == settled or window[0] == ids[start]) and (
                    end == len(ids) or window[-1] == ids[end - 1]
                ):
                    repaired += [ids[settled:start], window]
                    settled = end
        return b"".join([*repaired, ids[settled:]])

    def decode(self, packed: pa.BinaryArray) -> list[str]:
        """The text of each row of packed ids. Unknown ids are skipped, and broken UTF-8 becomes U+FFFD."""
        data, offsets = get_byte_buffer(packed)
        if (offsets % ID_BYTES).any():
            raise ValueError(f"packed ids must have {ID_BYTES} bytes each")
        tokens = self._token_array.take(data.view("<u4").clip(max=len(self._tokens)))
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets // ID_BYTES, tokens), b""
        )
        return [text.decode(errors="replace") for text in values_of(texts)]


@lru_cache(maxsize=1)
def load_byte_bpe(definition: str) -> ByteBpeTokenizer:
    """A tokenizer that is built once per worker process."""
    return ByteBpeTokenizer(definition)
