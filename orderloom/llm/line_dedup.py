"""Remove exact and near-duplicate lines, such as boilerplate, across the whole corpus.

Exact duplicates are collapsed first. Each distinct line gets a MinHash signature of its character
shingles, candidates that collide in an LSH band are verified by exact Jaccard similarity, and a
distributed union-find merges the verified pairs into connected components.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm import corpus
from orderloom.llm.arrays import (
    RaggedArray,
    as_byte_rows,
    from_arrow_lists,
    sizes_to_offsets,
    find_representative_indices,
    mix64,
    shingle_codes,
    shingle_hashes,
    is_run_start,
)
from orderloom.llm.linking import find_verified_components
from orderloom.llm.tasks import with_computed_columns, map_bundles, map_groups
from orderloom.operators.joins import skew_aware_join
from orderloom.scratch import ScratchFolder, materialize

_EMPTY_BIN = np.uint64(2**64 - 1)
_ENTRY = np.dtype(
    [("value", "u8"), ("member", "i8"), ("size", "i4"), ("is_shared", "?")]
)
_BUCKET_ENTRIES = 100_000
# Caps the broadcast bitmap filter at this many pairs of longs, regardless of corpus size.
_FILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class LineDedupConfig:
    """Similarity and MinHash LSH settings for line deduplication.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z. Two lines match if
    their sets of `shingle_chars`-character shingles have a Jaccard similarity of at least
    `threshold`; a shorter line is a single shingle. The number of bands, each of `band_rows`
    hashes, is chosen so that a pair at the threshold is found with a probability of about `recall`.
    """

    shingle_chars: int = 5
    threshold: float = 0.8
    recall: float = 0.995
    band_rows: int = 6

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1], and recall in (0, 1).")
        if min(self.shingle_chars, self.band_rows) < 1:
            raise ValueError("shingle_chars and band_rows must be positive.")

    @property
    def bands(self) -> int:
        """The minimum number of LSH bands needed to reach the target recall."""
        miss_prob = 1 - self.threshold**self.band_rows
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1


def remove_repeated_lines(
    docs: DataFrame, search: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Deduplicate lines, keeping the first by `doc_id` and position in each connected component.

    Splits on line feeds. Adds `n_lines`, `n_removed` and `clean_text` (the retained lines).
    Blank lines are always kept, and an empty text has no lines. Rows with a null id are left
    unchanged and cause no removals elsewhere. Duplicate rows get the same result.
    """
    with corpus.workspace(docs.sparkSession, "lines") as scratch:
        lines = _explode_lines(docs)
        position = F.struct("doc_id", "line_no", "version")
        distinct_lines = scratch.save(
            # This is a sort-based aggregate; a leading hash key avoids most string comparisons.
            lines.groupBy(F.xxhash64("text"), "text")
            .agg(F.min(position).alias("first"))
            .select("text", "first", F.monotonically_increasing_id().alias("member"))
        )
        texts = distinct_lines.select("text", "member")
        candidate_groups = scratch.save(_find_band_collisions(texts, search))
        components = find_verified_components(
            candidate_groups,
            texts,
            partial(_char_shingles, search.shingle_chars),
            search.threshold,
            scratch,
            narrow=_prefilter_members,
        )
        bitmaps = _build_kept_line_bitmaps(
            distinct_lines.select("member", "first"), components, scratch
        )
        joined, kept_lines_col = corpus.join_doc_results(docs, materialize(bitmaps))
    inputs = [corpus.text(), F.col(kept_lines_col), F.isnull("doc_id")]
    result = with_computed_columns(
        joined,
        inputs,
        _remove_duplicate_lines,
        "n_lines long, n_removed long, clean_text string",
    )
    return result.drop(kept_lines_col)


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Explode documents into one row per non-blank line, with its `text` and `line_no`."""
    exploded = F.posexplode(F.split("text", "\n")).alias("line_no", "text")
    lines = corpus.select_docs_with_id(docs).select("doc_id", "version", exploded)
    return lines.filter((F.ascii("text") > ord(" ")) | F.col("text").rlike(r"\S"))


def _build_kept_line_bitmaps(
    positions: DataFrame, components: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Build per-document bitmaps of the first occurrences that have no earlier near-duplicate.

    Each long encodes a block of 32 lines: the block index in the high bits, then one bit per line.
    """
    matched = scratch.save(
        skew_aware_join(
            _prefilter_members(positions, components), components, "member", how="inner"
        )
    )
    canonical = matched.groupBy("component").agg(F.min("first").alias("winner"))
    duplicates = skew_aware_join(matched, canonical, "component", how="inner").filter(
        "first <> winner"
    )
    block_prefix = F.shiftleft(F.shiftright("line_no", 5).cast("long"), 32).alias("run")
    return (
        positions.select("first.*")
        .union(duplicates.select("first.*"))
        # A document's lines are spread across tasks, so map-side aggregation would gain little.
        .repartition("doc_id", "version")
        .groupBy("doc_id", "version", block_prefix)
        # Near-duplicates appear twice in the union, so XOR clears their bits.
        .agg(F.bit_xor(F.expr("shiftleft(1L, line_no & 31)")).alias("bits"))
        .groupBy("doc_id", "version")
        .agg(F.collect_list(F.col("run") + F.col("bits")).alias("kept_lines"))
    )


def _prefilter_members(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Prefilter `rows` by a broadcast bitmap of the `member` ids in `wanted`, without shuffling `rows`.

    Member ids form long consecutive ranges, so the bitmap is small. Once it is full, ranges share
    bitmap words. That only adds false positives, which a subsequent exact join must remove.
    """
    word_index = F.pmod(F.xxhash64(F.shiftright("member", 6)), F.lit(_FILTER_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(member & 63))")
    bitmap = wanted.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    is_set = (word_index == F.col("word")) & (bit_mask.bitwiseAND(F.col("bits")) != 0)
    return rows.join(F.broadcast(bitmap), is_set, "left_semi")


def _find_band_collisions(texts: DataFrame, search: LineDedupConfig) -> DataFrame:
    """Return `group`, `member` and `size` rows for each set of lines that share a band hash.

    Band hashes are numerous and nearly all unique, so they are packed by bucket for the shuffle
    instead of being sent as individual rows. The bucket count scales to keep each bucket small.
    """
    buckets = math.ceil((texts.count() + 1) * search.bands / _BUCKET_ENTRIES)
    compute_entries = partial(_compute_band_entries, search, buckets)
    packed = map_bundles(
        texts, compute_entries, _pack_entries, "entries binary, bucket long"
    )
    collisions = map_groups(
        packed, "bucket", _unpack_band_collisions, "group long, member long, size int"
    )
    return collisions.distinct()


def _compute_band_entries(
    search: LineDedupConfig, buckets: int, texts: pa.Array, members: pa.Array
) -> list:
    """Return a serialized entry and its bucket id for each line and band."""
    signatures = _compute_minhash_signatures(_to_normalized_code_points(texts), search)
    band_hashes = np.arange(search.bands, dtype=np.uint64)
    for band_row in np.split(signatures, search.band_rows, axis=1):
        band_hashes = mix64(band_hashes + band_row)
    band_hashes = band_hashes.ravel()
    member_ids = np.repeat(members.to_numpy(), search.bands)
    is_shared, duplicate_idx = _find_duplicates(band_hashes)

    # Lines that collide within this batch are already candidates. Only one of them must be
    # co-located with entries from other batches, so salt the rest to spread hot keys over buckets.
    bucket_keys = band_hashes.copy()
    bucket_keys[duplicate_idx] = mix64(
        band_hashes[duplicate_idx] + member_ids[duplicate_idx].view(np.uint64)
    )
    sizes = np.repeat(as_byte_rows(texts).sizes, search.bands)
    entries = np.rec.fromarrays([band_hashes, member_ids, sizes, is_shared], _ENTRY)
    bucket = (bucket_keys % buckets).astype(np.min_scalar_type(buckets))
    return [np.frombuffer(entries, np.uint8).reshape(-1, _ENTRY.itemsize), bucket]


def _pack_entries(entries: np.ndarray, bucket: np.ndarray) -> list:
    """Pack the entries into one binary row per bucket."""
    # NumPy uses radix sort for stable sorts of small integer types.
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(is_run_start(bucket[order]))
    offsets = np.append(starts, len(order)) * _ENTRY.itemsize
    return [
        RaggedArray(entries.take(order, axis=0).ravel(), offsets).to_binary(),
        bucket[order[starts]],
    ]


def _unpack_band_collisions(packed: pa.Array, _buckets: pa.Array) -> list[np.ndarray]:
    entries = as_byte_rows(packed).values.view(_ENTRY)
    is_duplicated, _ = _find_duplicates(entries["value"])
    collisions = entries.compress(is_duplicated | entries["is_shared"])
    collisions = collisions.take(np.argsort(collisions["value"]))

    # Near-duplicates collide in many bands. A group contained in one bucket is keyed by a hash of
    # its members so that repeats deduplicate; a salted group needs the band hash as a common key.
    is_start = is_run_start(collisions["value"])
    starts = np.flatnonzero(is_start)
    run_ids = np.cumsum(is_start) - 1
    is_salted = np.logical_or.reduceat(collisions["is_shared"], starts)[run_ids]
    member_set_hashes = np.add.reduceat(
        mix64(~collisions["member"].view(np.uint64)), starts
    )[run_ids]
    group_ids = np.where(is_salted, collisions["value"], member_set_hashes)
    return [group_ids.view(np.int64), collisions["member"], collisions["size"]]


def _find_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of all duplicated values, and the indices of all but one occurrence of each."""
    representatives = find_representative_indices(
        RaggedArray(values, np.array([0, len(values)]))
    )
    is_duplicated = representatives != np.arange(len(values))
    duplicate_idx = np.flatnonzero(is_duplicated)
    is_duplicated[representatives[duplicate_idx]] = True
    return is_duplicated, duplicate_idx


def _compute_minhash_signatures(
    lines: RaggedArray, search: LineDedupConfig
) -> np.ndarray:
    """Compute one-permutation MinHash signatures: the minimum hash per bin, in one update per shingle.

    Empty bins are densified from the first non-empty bin in their own probe order (Shrivastava, 2017).
    """
    n_bins = search.bands * search.band_rows
    min_hashes = np.full((len(lines.sizes), n_bins), _EMPTY_BIN)
    for start, batch in lines.slices():
        shingles = shingle_hashes(batch, search.shingle_chars)
        flat_idx = ((shingles.values >> 32) * np.uint64(n_bins) >> 32).view(np.int64)
        flat_idx += np.repeat(
            np.arange(start, start + len(batch.sizes)) * n_bins, shingles.sizes
        )
        np.minimum.at(min_hashes.ravel(), flat_idx, shingles.values)

    probe_keys = mix64(np.arange(n_bins * n_bins, dtype=np.uint64)).reshape(
        n_bins, n_bins
    )
    signatures = min_hashes.flatten()
    flat_idx = np.flatnonzero(signatures == _EMPTY_BIN)
    empty_bins = flat_idx % n_bins
    for probe_offsets in np.argsort(probe_keys, axis=0) - np.arange(n_bins):
        probed = signatures[flat_idx] = min_hashes.take(
            flat_idx + probe_offsets[empty_bins]
        )
        unfilled = np.flatnonzero(probed == _EMPTY_BIN)
        flat_idx = flat_idx[unfilled]
        empty_bins = empty_bins[unfilled]
    return signatures.reshape(min_hashes.shape)


def _to_normalized_code_points(lines: pa.Array) -> RaggedArray:
    normalized = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
    utf32_bytes = as_byte_rows(normalized).values.tobytes().decode().encode("utf-32-le")
    return RaggedArray(
        np.frombuffer(utf32_bytes, "<u4"),
        sizes_to_offsets(pc.utf8_length(normalized).to_numpy()),
    )


def _char_shingles(shingle_chars: int, lines: pa.Array) -> RaggedArray:
    return shingle_codes(_to_normalized_code_points(lines), shingle_chars)


def _remove_duplicate_lines(
    texts: pa.Array, kept_lines: pa.Array, is_exempt: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    doc_lines = pc.split_pattern(texts, "\n")
    lines = doc_lines.flatten()
    offsets = sizes_to_offsets(doc_lines.value_lengths().to_numpy())
    keep_mask = RaggedArray(
        as_byte_rows(pc.ascii_trim_whitespace(lines)).sizes == 0, offsets
    )
    bitmaps = from_arrow_lists(kept_lines)
    block_idx, bit_idx = np.nonzero(bitmaps.values[:, None] >> np.arange(32) & 1)
    keep_mask.values[
        (offsets[bitmaps.rows] + 32 * (bitmaps.values >> 32))[block_idx] + bit_idx
    ] = True
    keep_mask.values[is_exempt.to_numpy(zero_copy_only=False)[keep_mask.rows]] = True
    n_kept = keep_mask.sums()
    clean_lines = RaggedArray(
        lines.filter(keep_mask.values), sizes_to_offsets(n_kept)
    ).to_lists()
    n_lines = np.where(as_byte_rows(texts).sizes > 0, keep_mask.sizes, 0)
    return (
        n_lines,
        keep_mask.sizes - n_kept,
        pc.binary_join(clean_lines, pa.scalar("\n", lines.type)),
    )
