"""Byte-level BPE vocabulary loading and batch encoding with a per-word cache."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from orderloom import files
from orderloom.errors import MissingInputError
from orderloom.llm.arrays import RaggedArray, as_byte_rows

DEFAULT_FILE = "byte_bpe_50k.json"
# Uses about 70 MB per Python worker.
_WORD_CACHE_SIZE = 500_000
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_MARKER_BYTES = [0xC2, 0x9A, 0x80, 0x81]


def broadcast_vocabulary(
    spark: SparkSession, path: str | None = None
) -> Broadcast[str]:
    """Broadcast a byte-level BPE vocabulary in `tokenizers` format (a few megabytes of JSON).

    Defaults to `byte_bpe_50k.json` in the local directory set by `TOKENIZER_DIR`.
    """
    path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE).absolute().as_uri()
    content = files.read_text(spark, path)
    if content is None:
        raise MissingInputError(f"There is no vocabulary at {path}.")
    if not _is_plain_byte_bpe(json.loads(content)):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary.")
    return spark.sparkContext.broadcast(content)


def _is_plain_byte_bpe(spec: dict) -> bool:
    """Return whether every byte has a token and words are tokenized independently of context."""
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and not spec.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            token["content"].split() == [token["content"]]
            and not any(map(token.get, ("single_word", "lstrip", "rstrip")))
            for token in spec["added_tokens"]
        )
    )


class CachedWordEncoder:
    """Encodes batches of texts, passing only uncached words to `encode_words`.

    Byte-level tokens never cross from non-whitespace into whitespace, so splitting a text at those
    boundaries does not change its tokens. Except for added tokens, they never cross from a letter
    into punctuation either. Also splitting before the ASCII punctuation in `split_chars` lets a
    word be cached once regardless of what follows it. No added token may contain those characters.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], RaggedArray], split_chars: str = ""
    ) -> None:
        self._encode_words = encode_words
        self._marks = split_chars
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        text_bytes = as_byte_rows(texts)
        boundaries = _find_word_boundaries(text_bytes, self._marks)
        words = (
            RaggedArray(text_bytes.values, boundaries)
            .to_binary()
            .view(pa.large_string())
            .dictionary_encode()
        )
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids_by_word = pa.array(self._packed_ids(distinct_words), pa.large_binary())
        packed_ids = as_byte_rows(ids_by_word.take(words.indices))
        offsets = packed_ids.offsets[np.searchsorted(boundaries, text_bytes.offsets)]
        return RaggedArray(packed_ids.values.view(np.int32), offsets // 4)

    def _packed_ids(self, words: list[str]) -> list[bytes]:
        if len(self._known) > _WORD_CACHE_SIZE:
            # Frequent words tend to be cached first, so evict the newest to make room for new topics.
            self._known = dict(islice(self._known.items(), _WORD_CACHE_SIZE * 3 // 4))
        packed_ids = list(map(self._known.get, words))
        miss_indices = [index for index, ids in enumerate(packed_ids) if ids is None]
        tokens = self._encode_words([words[index] for index in miss_indices])
        token_bytes = RaggedArray(
            tokens.values.astype(np.int32).view(np.uint8), tokens.offsets * 4
        )
        for index, ids in zip(
            miss_indices, token_bytes.to_binary().to_numpy(zero_copy_only=False)
        ):
            packed_ids[index] = self._known[words[index]] = ids
        return packed_ids


def _find_word_boundaries(text_bytes: RaggedArray, split_chars: str) -> np.ndarray:
    """Return the byte offsets at which texts can safely be split.

    These are text boundaries, spaces and line feeds known not to follow whitespace, and
    `split_chars` that follow an ASCII letter.
    """
    data = text_bytes.values
    space_offsets = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    previous_bytes = data[space_offsets - 1]
    may_be_unicode_space = (previous_bytes >= 0x80) & np.isin(
        data[space_offsets - 2], _UNICODE_SPACE_MARKER_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    if split_chars:
        is_boundary[1:-1] = _byte_mask(data[:-1], string.ascii_letters) & _byte_mask(
            data[1:], split_chars
        )
    is_boundary[space_offsets[(previous_bytes > ord(" ")) & ~may_be_unicode_space]] = (
        True
    )
    is_boundary[text_bytes.offsets] = True
    return np.flatnonzero(is_boundary)


def _byte_mask(data: np.ndarray, characters: str) -> np.ndarray:
    lookup_table = bytes(chr(byte) in characters for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)
