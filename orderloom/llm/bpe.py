"""Linear-time byte-pair encoding (BPE) by backtracking, with offset-table decoding.

A token sequence is the valid BPE encoding if and only if every adjacent pair, encoded in isolation,
yields the same two tokens. The encoder therefore takes the longest token that an Aho-Corasick
automaton finds, falls back to shorter ones while it is incompatible with the previous token, and
backtracks when none is compatible. Dead-end positions are memoized and never revisited.
"""

from __future__ import annotations

import json
import math
import re
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from orderloom.llm import corpus
from orderloom.llm.arrays import RaggedArray, as_byte_rows, from_arrow_lists
from orderloom.llm.tasks import with_computed_columns
from orderloom.llm.vocabulary import CachedWordEncoder, broadcast_vocabulary

_PAIR_CACHE_SIZE = 200_000


def encode(
    docs: DataFrame, vocabulary: str | None = None, round_trip: bool = False
) -> DataFrame:
    """Tokenize each text, adding `token_ids` and `n_tokens`. Empty text produces no tokens.

    The ids match those of the `tokenizers` library for the byte-level BPE file `vocabulary`. No
    special tokens are inserted, but any that appear in the text are encoded as their ids. With
    `round_trip`, the same pass also decodes the ids into `decoded_text`. No shuffle is required.
    """
    encode_batch = partial(
        _encode, broadcast_vocabulary(docs.sparkSession, vocabulary), round_trip
    )
    schema = "token_ids array<int>, n_tokens long" + (
        ", decoded_text string" if round_trip else ""
    )
    return with_computed_columns(docs, [corpus.text()], encode_batch, schema)


def decode(df: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Decode each row's `token_ids`, including special tokens, into a `decoded_text` column.

    A null array decodes to an empty string, and null or unknown ids are skipped. Invalid UTF-8,
    such as at the end of a truncated sequence, is replaced with U+FFFD.
    """
    decode_batch = partial(_decode, broadcast_vocabulary(df.sparkSession, vocabulary))
    return with_computed_columns(
        df, [F.col("token_ids")], decode_batch, "decoded_text string"
    )


class Codec:
    """BPE encoder and decoder built from the JSON content of a vocabulary file."""

    def __init__(self, vocabulary_json: str) -> None:
        spec = json.loads(vocabulary_json)
        ids: dict[str, int] = spec["model"]["vocab"]
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self._spellings = _spellings(ids, self._special)

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        self._pairs = _PairCompatibilityCache(ids, merges)
        self._matcher = ahocorasick.Automaton()
        self._sizes, self._shorter = [0] * len(self._spellings), [None] * len(
            self._spellings
        )
        reachable = {
            token: token_id
            for token, token_id in ids.items()
            if self._pairs.can_arise(token_id)
        }
        for token, token_id in reachable.items():
            self._matcher.add_word(token, (token_id, len(token) - 1))
            self._sizes[token_id] = len(token)
            prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
            self._shorter[token_id] = next(
                (reachable[p] for p in prefixes if p in reachable), None
            )
        self._matcher.make_automaton()
        self.encode = CachedWordEncoder(self._encode_texts)

    def decode(self, tokens: RaggedArray) -> list[str]:
        """Decode each row of token ids into a string."""
        sentinel_id = len(self._spellings) - 1
        ids = np.where(
            (tokens.values >= 0) & (tokens.values < sentinel_id),
            tokens.values,
            sentinel_id,
        )
        token_bytes = as_byte_rows(
            self._spellings.take(ids.astype(np.int32, copy=False))
        )
        texts = RaggedArray(
            token_bytes.values, token_bytes.offsets[tokens.offsets]
        ).to_binary()
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _encode_texts(self, texts: list[str]) -> RaggedArray:
        return from_arrow_lists(
            pa.array(map(self._encode_text, texts), pa.list_(pa.int32()))
        )

    def _encode_text(self, text: str) -> list[int]:
        tokens = []
        for part in self._special_pattern.split(text):
            if part in self._special:
                tokens.append(self._special[part])
                continue
            for piece, _ in self._splitter.pre_tokenize_str(part):
                tokens += self._encode_piece(piece)
        return tokens

    def _encode_piece(self, piece: str) -> list[int]:
        longest_token_at = [0] * len(piece)
        for end_index, (token, end_offset) in self._matcher.iter(piece):
            longest_token_at[end_index - end_offset] = token

        sizes = self._sizes
        longest_prefix = self._shorter
        compatible = self._pairs
        tokens: list[int] = []
        dead_ends: set[int] = set()
        position, token = 0, longest_token_at[0]
        while True:
            end = position + sizes[token]
            if end not in dead_ends and (not tokens or compatible[tokens[-1], token]):
                tokens.append(token)
                if end == len(piece):
                    return tokens
                position, token = end, longest_token_at[end]
            elif longest_prefix[token] is not None:
                token = longest_prefix[token]
            else:
                dead_ends.add(position)
                token = tokens.pop()
                position -= sizes[token]


class _PairCompatibilityCache(dict):
    """Lazily populated cache of whether two tokens can be adjacent in a valid encoding."""

    def __init__(self, ids: dict[str, int], merges: list[list[str]]) -> None:
        super().__init__()
        self._merge_ranks = {
            (ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)
        }
        # Maps token id -> (merge rank, left id, right id). Single-byte tokens need no merge.
        self._origins = {
            token_id: (-1, -1, -1) for token, token_id in ids.items() if len(token) == 1
        }
        defined_ids = set(self._origins)
        for rank, (a, b) in enumerate(merges):
            left, right, merged = ids[a], ids[b], ids[a + b]
            if left not in defined_ids or right not in defined_ids:
                raise ValueError(
                    f"The merge of {a!r} and {b!r} comes before one of its halves."
                )
            defined_ids.add(merged)
            if (
                self.can_arise(left)
                and self.can_arise(right)
                and self._holds(left, right, rank)
            ):
                self._origins[merged] = rank, left, right

    def can_arise(self, token_id: int) -> bool:
        """Return whether the token is reachable under the merge rules."""
        return token_id in self._origins

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= _PAIR_CACHE_SIZE:
            self.clear()
        self[pair] = is_compatible = self._holds(*pair, math.inf)
        return is_compatible

    def _holds(self, left: int, right: int, rank_limit: float) -> bool:
        """Undo both tokens' merges, latest first, checking no earlier one spans their boundary."""
        while self._merge_ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_inner = self._origins[left]
            right_rank, right_inner, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_inner, left_rank
            elif right_rank >= 0:
                # Merges of equal rank are applied left to right.
                right, rank_limit = right_inner, right_rank + 1
            else:
                return True
        return False


def _spellings(ids: dict[str, int], special_tokens: dict[str, int]) -> pa.Array:
    """Build an Arrow array of token bytes indexed by id, ending with an empty sentinel entry."""
    # Vocabulary files store printable Latin-1 bytes as is and map the rest to U+0100 and above.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(printable)), start=256)
    )
    bytes_by_id = {
        token_id: token.encode() for token, token_id in special_tokens.items()
    }
    for token, token_id in ids.items():
        if token_id not in bytes_by_id:
            bytes_by_id[token_id] = token.translate(codepoint_to_byte).encode("latin-1")
    return pa.array(
        [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 2)],
        pa.large_binary(),
    )


# Each Python worker reuses its codec, including the word cache, across tasks.
_get_codec = lru_cache(maxsize=1)(Codec)


def _encode(vocabulary: Broadcast[str], round_trip: bool, texts: pa.Array) -> list:
    codec = _get_codec(vocabulary.value)
    tokens = codec.encode(texts)
    return [
        tokens.to_lists(),
        tokens.sizes,
        *([codec.decode(tokens)] if round_trip else []),
    ]


def _decode(vocabulary: Broadcast[str], token_ids: pa.Array) -> list:
    return [_get_codec(vocabulary.value).decode(from_arrow_lists(token_ids))]
