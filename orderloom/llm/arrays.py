"""Vectorized text operations on flat NumPy arrays, avoiding per-word Python loops in tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
# Sized so that the hashes of one slice fit in the CPU cache.
_SLICE_VALUES = 1 << 15


class RaggedArray(NamedTuple):
    """Variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        """Return the rows at the given indices."""
        starts = self.offsets[row_indices]
        sizes = self.offsets[row_indices + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def slices(self) -> Iterator[tuple[int, RaggedArray]]:
        """Yield `(first row index, slice)` for slices of whole rows sized for the CPU cache."""
        starts = np.flatnonzero(
            is_run_start(self.offsets[:-1] // _SLICE_VALUES)
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(self.offsets) - 1]):
            offsets = self.offsets[start : end + 1]
            yield start, RaggedArray(
                self.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def sums(self) -> np.ndarray:
        """Sum each row. Values must be integers or booleans."""
        return np.diff(sizes_to_offsets(self.values)[self.offsets])

    def tally(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's distinct values and their counts. Values must fit in 32 bits."""
        keys = np.sort(self.rows << 32 | self.values.astype(np.int64))
        run_starts = np.flatnonzero(is_run_start(keys))
        offsets = np.searchsorted(run_starts, self.offsets)
        return RaggedArray(keys[run_starts] & 0xFFFFFFFF, offsets), np.diff(
            run_starts, append=len(keys)
        )

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary array without copying."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first position and each one that differs from its predecessor in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def from_arrow_lists(lists: pa.Array) -> RaggedArray:
    """Convert numeric Arrow lists to a ragged array. Null lists become empty rows."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return RaggedArray(
        lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)
    )


def as_byte_rows(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of string or binary values as rows of bytes."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(values, offsets - offsets[0])


class Words(NamedTuple):
    """A tokenized batch: each word's byte range in `text`, and each text's first word index."""

    text: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def by_text(self, values: np.ndarray) -> RaggedArray:
        """Group per-word values into one row per text."""
        return RaggedArray(values, self.offsets)

    def to_binary(self) -> pa.Array:
        """Return all words, in order, as a flat Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.text.values)
        )
        words_and_gaps = RaggedArray(self.text.values, boundaries).to_binary()
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def ids(self) -> RaggedArray:
        """Dictionary-encode the words. The ids are only comparable within this batch."""
        return self.by_text(self.to_binary().dictionary_encode().indices.to_numpy())

    def heads(self, size: int = 8) -> np.ndarray:
        """Pack up to `size` leading bytes of each word into an integer. `size` is at most 8."""
        return self._load(self.starts, np.minimum(self.ends - self.starts, size))

    def hashes(self) -> RaggedArray:
        """Compute a 64-bit hash of each word that is stable across batches."""
        sizes = self.ends - self.starts
        hashes = mix64(self.heads() + sizes.astype(np.uint64) * _HASH_MULTIPLIER)
        long_words = np.flatnonzero(sizes > 8)
        n_blocks = (sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_blocks)
        byte_offsets = 8 * concat_ranges(np.ones_like(n_blocks), n_blocks)
        blocks = self._load(
            self.starts[word_idx] + byte_offsets,
            np.minimum(sizes[word_idx] - byte_offsets, 8),
        )
        np.add.at(
            hashes, word_idx, mix64(mix64(blocks) + byte_offsets.astype(np.uint64))
        )
        return self.by_text(hashes)

    def without(self, drop_mask: np.ndarray) -> pa.Array:
        """Return the texts with the flagged words and their trailing separators removed."""
        word_idx = np.flatnonzero(drop_mask)
        text_ends = self.text.offsets[np.searchsorted(self.offsets, word_idx, "right")]
        next_starts = np.append(self.starts, len(self.text.values))[word_idx + 1]
        sizes = np.minimum(next_starts, text_ends) - self.starts[word_idx]
        offset_shifts = sizes_to_offsets(sizes)[np.searchsorted(word_idx, self.offsets)]
        remaining_bytes = np.delete(
            self.text.values, concat_ranges(self.starts[word_idx], sizes)
        )
        return RaggedArray(
            remaining_bytes, self.text.offsets - offset_shifts
        ).to_binary()

    def within(self, spans: RaggedArray) -> np.ndarray:
        """Flag the words in each text's spans, given as flattened `[start, end)` word indices."""
        boundaries = spans.values.astype(np.int64) + self.offsets[spans.rows]
        size = len(self.starts) + 1
        start_counts, end_counts = (
            np.bincount(boundaries[side::2], minlength=size) for side in (0, 1)
        )
        return np.cumsum(start_counts - end_counts)[:-1] > 0

    def _load(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        padded = np.concatenate([self.text.values, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        return uint64_view[starts] & _LOW_BYTE_MASKS[sizes]


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
    """Split texts into words: maximal runs of characters other than the ASCII `separators`."""
    text = as_byte_rows(texts)
    lookup_table = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(text.values.tobytes().translate(lookup_table), bool)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(text, starts, ends, np.searchsorted(starts, text.offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    values = values ^ values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def shingle_hashes(symbols: RaggedArray, size: int) -> RaggedArray:
    """Hash each shingle of `size` symbols. A shorter, non-empty row yields a single shingle."""
    return _build_shingles(symbols, size, _hash_ngrams)


def shingle_codes(symbols: RaggedArray, size: int) -> RaggedArray:
    """Like `shingle_hashes`, but return collision-free codes of up to 63 bits."""
    return _build_shingles(symbols, size, _encode_ngrams)


def shingle_ids(symbols: RaggedArray, size: int) -> RaggedArray:
    """Like `shingle_codes`, but return dense, zero-based ids."""
    codes = shingle_codes(symbols, size)
    return codes._replace(values=dense_ranks(codes.values))


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return the index of each value among the sorted distinct values."""
    return np.unique(values, return_inverse=True)[1]


def find_representative_indices(keys: RaggedArray) -> np.ndarray:
    """Map each integer key to the index of one representative occurrence in the same row.

    Uses a hash table instead of a sort. Keys whose slot is taken by a different key are rehashed
    and retried, so collisions affect run time but never which keys are treated as equal.
    """
    hashes = keys.values.astype(np.uint64, copy=False) * _HASH_MULTIPLIER
    return _assign_hash_slots(hashes, keys.rows, len(keys.sizes))


def _assign_hash_slots(
    hashes: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> np.ndarray:
    slot_bits = (2 * len(hashes)).bit_length()
    slots = (hashes >> 64 - slot_bits).view(np.int64)
    # The hash is bijective, so equal hashes in the same slot imply equal keys in the same row.
    slots += row_indices
    # Use the smallest index dtype to keep the table in the CPU cache.
    hash_table = np.empty((1 << slot_bits) + n_rows, np.min_scalar_type(len(slots)))
    hash_table[slots] = np.arange(len(slots), dtype=hash_table.dtype)
    indices = hash_table.take(slots).astype(np.int64)
    collisions = np.flatnonzero(hashes.take(indices) != hashes)
    if len(collisions):
        indices[collisions] = collisions[
            _assign_hash_slots(
                mix64(hashes[collisions]), row_indices[collisions], n_rows
            )
        ]
    return indices


def _build_shingles(
    symbols: RaggedArray, size: int, encode_fn: Callable[[np.ndarray, int], np.ndarray]
) -> RaggedArray:
    sizes = symbols.sizes
    padding = np.where(sizes > 0, np.maximum(size - sizes, 0), 0)
    padded = symbols.values + 1
    if padding.any():
        padded = np.insert(padded, np.repeat(symbols.offsets[1:], padding), 0)
    counts = np.maximum(sizes + padding - size + 1, 0)
    codes = encode_fn(padded, size)
    row_boundaries = np.cumsum(sizes + padding)[sizes > 0][:-1]
    cross_row_indices = (row_boundaries[:, None] - np.arange(1, size)).ravel()
    return RaggedArray(np.delete(codes, cross_row_indices), sizes_to_offsets(counts))


def _hash_ngrams(symbols: np.ndarray, size: int) -> np.ndarray:
    """Compute each n-gram's polynomial hash from those of its halves to save multiplications."""
    symbols = symbols.astype(np.uint64, copy=False)
    hashes, ngram_size = symbols, 1
    for bit in f"{size:b}"[1:]:
        half_hashes = hashes
        hashes = hashes[:-ngram_size] * np.uint64(
            pow(int(_HASH_MULTIPLIER), ngram_size, 2**64)
        )
        hashes += half_hashes[ngram_size:]
        ngram_size *= 2
        if bit == "1":
            hashes = hashes[:-1]
            hashes *= _HASH_MULTIPLIER
            hashes += symbols[ngram_size:]
            ngram_size += 1
    return mix64(hashes)


def _encode_ngrams(symbols: np.ndarray, size: int) -> np.ndarray:
    """Bit-pack n-grams into integers, using the ranks of shorter n-grams if they exceed 63 bits."""
    codes, ngram_size = symbols, 1
    while ngram_size < size:
        subcodes = dense_ranks(codes) if ngram_size > 1 else codes
        bits = int(subcodes.max(initial=1)).bit_length()
        next_size = min(size, ngram_size * (63 // bits))
        codes = np.zeros(max(len(symbols) - next_size + 1, 0), np.int64)
        for start in range(0, len(codes), _SLICE_VALUES):
            packed = codes[start : start + _SLICE_VALUES]
            chunk = subcodes[start : start + _SLICE_VALUES + next_size].astype(
                np.int64, copy=False
            )
            for offset in (
                *range(0, next_size - ngram_size, ngram_size),
                next_size - ngram_size,
            ):
                packed <<= bits
                packed |= chunk[offset : offset + len(packed)]
        ngram_size = next_size
    return codes.astype(np.int64, copy=False)
