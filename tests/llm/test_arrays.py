"""Tests that the vectorized text operations match pure Python reference implementations."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import arrays
from orderloom.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    find_representative_indices,
    mix64,
    shingle_codes,
    shingle_hashes,
    shingle_ids,
    split_words,
)
from tests.llm.corpora import words_of

BATCHES = st.lists(st.text("ab\0é😀 \n\xa0", max_size=40), min_size=1, max_size=6)


@given(BATCHES)
@settings(deadline=None, database=None)
def test_split_words_handles_sliced_arrays(texts):
    words = split_words(pa.array(["before", *texts, "after"])[1:-1])
    actual = words.by_text(words.to_binary().cast(pa.string())).to_lists().to_pylist()
    assert actual == [words_of(text) for text in texts]


@given(BATCHES, st.integers(1, 7))
@settings(deadline=None, database=None)
def test_ids_and_hashes_uniquely_identify_shingles(texts, size):
    words = split_words(pa.array(texts))
    expected = [
        [
            tuple(row[start : start + size])
            for start in range(max(len(row) - size + 1, bool(row)))
        ]
        for row in map(words_of, texts)
    ]
    flat = [shingle for row in expected for shingle in row]
    for encoded in (
        shingle_ids(words.ids(), size),
        shingle_hashes(words.hashes(), size),
    ):
        assert encoded.sizes.tolist() == list(map(len, expected))
        assert (
            len(set(zip(encoded.values, flat)))
            == len(set(encoded.values))
            == len(set(flat))
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**63), min_size=1, max_size=40), st.integers(1, 30))
def test_shingle_hash_is_mix64_of_polynomial_hash(symbols, size):
    padded = [symbol + 1 for symbol in symbols] + [0] * (size - len(symbols))
    windows = [padded[start : start + size] for start in range(len(padded) - size + 1)]
    sums = [
        sum(s * 0x9E3779B97F4A7C15**n for n, s in enumerate(window[::-1])) % 2**64
        for window in windows
    ]
    hashes = shingle_hashes(
        RaggedArray(np.array(symbols, np.uint64), sizes_to_offsets([len(symbols)])),
        size,
    )
    assert hashes.values.tolist() == mix64(np.array(sums, np.uint64)).tolist()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 20) | st.integers(0, 2**64 - 1), max_size=60),
        max_size=8,
    )
)
def test_each_distinct_value_has_one_representative_per_row(rows):
    keys = [(row, number) for row, numbers in enumerate(rows) for number in numbers]
    values = np.array([number for _, number in keys], np.uint64)
    indices = find_representative_indices(
        RaggedArray(values, sizes_to_offsets([len(row) for row in rows]))
    ).tolist()
    assert [keys[index] for index in indices] == keys
    assert len(set(indices)) == len(set(keys))


@pytest.mark.parametrize("size", [1, 5, 9])
@pytest.mark.parametrize(
    "alphabet", [(0, 97, 255), (0, 97, 0x10FFFF)], ids=["narrow", "wide"]
)
def test_shingle_codes_are_exact_across_slices(size, alphabet):
    offsets = sizes_to_offsets([0, 1, 70_000, 4, 0, 5, 6, 300, 40_000, 2, 0])
    expected = []
    symbols = RaggedArray(
        np.random.default_rng(0).choice(np.uint32(alphabet), offsets[-1]), offsets
    )
    for row in filter(len, np.split(symbols.values, symbols.offsets)):
        expected += [
            row[i : i + size].tobytes() for i in range(max(len(row) - size + 1, 1))
        ]
    codes = shingle_codes(symbols, size).values.tolist()
    assert (
        len(set(zip(codes, expected, strict=True)))
        == len(set(codes))
        == len(set(expected))
    )


def test_encode_ngrams_avoids_upcast_copy_of_input():
    symbols = np.full(1_000_000, ord("a"), np.uint32)
    tracemalloc.start()
    try:
        codes = arrays._encode_ngrams(symbols, 5)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 1.2 * codes.nbytes
