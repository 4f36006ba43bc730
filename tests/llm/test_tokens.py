"""Tests that token IDs match the `tokenizers` library, both in memory and in token files."""

from __future__ import annotations

import hashlib
import json
import os
import random
import zlib
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from orderloom.llm import bpe, queries, token_files
from orderloom.llm.token_files import TokenFileLayout, TokenSequenceReader
from tests.llm.corpora import make_documents_df, generate_text, read_corpus_rows
from tests.support import make_df, sort_rows, collect_sorted_rows

VOCABULARY = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXT_FRAGMENTS = [
    *"ab!é😀\0 \n\t\x1c\x85\xa0 　",
    "  ",
    "'s",
    "'ll",
    "42",
    " the",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = [
    "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=30)) for seed in range(200)
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(VOCABULARY))


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(VOCABULARY.read_text(encoding="utf-8"))


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=5)).map("".join),
        min_size=1,
    )
)
@settings(deadline=None, database=None)
def test_encoding_matches_reference_tokenizer_and_round_trips(library, codec, texts):
    tokens = codec.encode(pa.array(texts))
    assert tokens.to_lists().to_pylist() == [
        get_token_ids(library, text) for text in texts
    ]
    assert codec.decode(tokens) == texts


def test_encodes_long_words_requiring_heavy_backtracking(library, codec):
    rng = random.Random(0)
    unspaced_text = library.decode(rng.choices(range(50_000), k=20_000)).replace(
        " ", ""
    )
    texts = [
        unspaced_text,
        "a" * 50_001,
        "=-" * 9_999,
        " " * 999 + "x",
        "0" * 9_999,
        *EDGE_CASE_TEXTS,
    ]
    actual = codec.encode(pa.array(texts)).to_lists().to_pylist()
    assert actual == [get_token_ids(library, text) for text in texts]


def test_does_not_emit_tokens_unreachable_by_merges():
    spec = json.loads(VOCABULARY.read_text(encoding="utf-8"))
    merges = [["b", "c"], ["a", "b"], ["ab", "c"], ["a", "a"], ["a", "aa"], ["aa", "a"]]
    tokens = dict.fromkeys(["a", "b", "c", *map("".join, merges)])
    spec["model"] |= {
        "vocab": {token: n for n, token in enumerate(tokens)},
        "merges": merges,
    }
    tokenizer_json = json.dumps(spec | {"added_tokens": []})
    texts = ["".join(random.Random(seed).choices("aabc", k=12)) for seed in range(300)]
    actual = bpe.Codec(tokenizer_json).encode(pa.array(texts)).to_lists().to_pylist()
    assert actual == [
        get_token_ids(Tokenizer.from_str(tokenizer_json), text) for text in texts
    ]


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, library):
    truncated_ids = get_token_ids(library, "a😀")[:-1]
    id_lists = [truncated_ids, None, [64, None, -1, 10**6]]
    df = make_df(spark, "n int, token_ids array<int>", enumerate(id_lists))
    decoded = collect_sorted_rows(bpe.decode(df), "n", "decoded_text")
    assert decoded == [(0, library.decode(truncated_ids)), (1, ""), (2, "a")]


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            make_documents_df(spark, []), str(VOCABULARY.with_name("word_bpe_49k.json"))
        )


@pytest.mark.parametrize(
    "added", [[], ["a.b", "e,"], ["ab"]], ids=["none", "marks", "letters"]
)
def test_cached_encoder_matches_full_text_encoding_with_added_tokens(added):
    tokenizer = Tokenizer.from_file(str(VOCABULARY))
    tokenizer.add_tokens(added)
    fragments = [*TEXT_FRAGMENTS, *"ab.,'|<-Ġ"]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 40))
        for seed in range(3000)
    ]
    encode, _ = token_files._get_cached_encoder(tokenizer.to_str())
    for batch in (texts, [""], ["a"]):
        actual = encode(pa.array(batch)).to_lists().to_pylist()
        assert actual == [get_token_ids(tokenizer, text) for text in batch]


def test_plain_word_is_tokenized_once_and_skips_pre_tokenization(library, monkeypatch):
    tokenizer_spy = Mock(wraps=library)
    monkeypatch.setattr(
        token_files, "Tokenizer", Mock(from_str=lambda _: tokenizer_spy)
    )
    encode, _ = token_files._get_cached_encoder.__wrapped__("")
    text = " looms, looms. looms"
    assert encode(pa.array([text])).values.tolist() == get_token_ids(library, text)
    assert [call.args[0] for call in tokenizer_spy.encode.call_args_list] == [
        [",", "."]
    ]
    tokenizer_spy.model.tokenize.assert_called_once_with("Ġlooms")


@pytest.mark.parametrize(
    "layout",
    [
        TokenFileLayout(7, end_id=50256, pad_id=1),
        TokenFileLayout(4096, end_id=70_000, file_tokens=1),
    ],
    ids=["short sequences", "wide ids in many files"],
)
def test_token_files_contain_all_documents_in_order(spark, library, tmp_path, layout):
    long_text = (generate_text(0, 1000) + " ") * 180
    rows = [(None, "!"), (-5, None), (-4, "twice"), (-4, "twice"), (-3, long_text)]
    rows += enumerate(EDGE_CASE_TEXTS)
    ids = [[*get_token_ids(library, text), layout.end_id] for _, text in rows]
    output_dir = str(tmp_path / "a dataset")
    manifest = token_files.write_token_files(
        make_documents_df(spark, rows[::-1]), output_dir, layout=layout
    )

    # Simulate a partial file left by a failed task attempt.
    Path(output_dir, "tokens-000000-0000-unfinished.arrows").write_bytes(b"cut short")
    expected = zip(
        [doc_id for doc_id, _ in rows], accumulate(map(len, ids), initial=0), ids
    )
    assert collect_sorted_rows(
        token_files.read_documents(spark, output_dir)
    ) == sort_rows(expected)

    stream = [token for document in ids for token in document]
    for entry in manifest.collect():
        allocated = pa.total_allocated_bytes()
        sequences = TokenSequenceReader(entry.path)
        last_ids, last_mask = sequences[len(sequences) - 1]
        assert (
            pa.total_allocated_bytes() <= allocated
            and len(sequences) == entry.n_sequences
        )
        padding = -entry.n_tokens % layout.sequence_length
        end = entry.first_token + entry.n_tokens
        unpadded_length = layout.sequence_length - padding
        assert (
            last_ids.to_pylist()
            == stream[end - unpadded_length : end] + [layout.pad_id] * padding
        )
        assert last_mask.to_pylist() == [True] * unpadded_length + [False] * padding


def test_empty_dataset_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    assert token_files.write_token_files(
        make_documents_df(spark, []), str(tmp_path)
    ).isEmpty()
    assert token_files.read_documents(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_token_files(
            make_documents_df(spark, [(1, "a")]), str(tmp_path)
        )


def test_reports_match_reference_tokenizer(spark, library, sample_dir):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected_round_trips = []
    expected_stored_tokens = []
    start = 0
    for doc_id, text in sorted(
        read_corpus_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = get_token_ids(library, text)
        expected_round_trips.append(
            (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        )
        expected_stored_tokens.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4")))
        )
        start += len(ids) + 1
    assert (
        collect_sorted_rows(queries.token_round_trip(spark, sample_dir))
        == expected_round_trips
    )
    assert (
        collect_sorted_rows(queries.stored_tokens(spark, sample_dir))
        == expected_stored_tokens
    )
