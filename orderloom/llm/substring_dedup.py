"""Deduplicate long passages across documents using super-k-mer partitioning.

The minimiser of a word window is the minimum hash of its shingles, so identical windows share a
minimiser, and adjacent windows usually do. Consecutive windows with the same minimiser form a
super-k-mer, which is shuffled as one packed string to that minimiser's bucket, where sorting finds
exact matches. A minimiser unique to one document cannot belong to a cross-document duplicate, so
its strings are filtered out before the shuffle. This excludes most of a typical corpus.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm import corpus
from orderloom.llm.arrays import (
    from_arrow_lists,
    concat_ranges,
    shingle_hashes,
    shingle_ids,
    split_words,
    is_run_start,
)
from orderloom.llm.tasks import with_computed_columns, map_groups, map_chunks
from orderloom.operators.joins import skew_aware_join
from orderloom.scratch import materialize

_DOCUMENT_KEY = ["doc_id", "version"]


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    minimiser_words: int = 12,
    bucket_bytes: int = 256 << 10,
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalisation, and windows are matched
    against the original input. Adds `n_words`, `n_removed` and `clean_text`, the text without the
    removed words and their trailing whitespace. Texts shorter than a window are unchanged, and
    duplicates within one id are kept, including duplicate rows. Rows with a null id are unchanged
    and excluded from matching.

    A minimiser with more than `bucket_bytes` of strings is salted across several buckets. Each is
    deduplicated locally, and only the SHA-256 digests of retained windows are compared across them.
    """
    if min(window, minimiser_words, bucket_bytes) < 1:
        raise ValueError("window, minimiser_words and bucket_bytes must be positive.")
    with corpus.workspace(docs.sparkSession, "passages") as scratch:
        texts = corpus.select_docs_with_id(docs)
        extract_fn = partial(_extract_super_kmers, window, min(minimiser_words, window))
        schema = (
            "doc_id long, version long, minimiser long, word int, byte int, size int"
        )
        super_kmers = scratch.save(map_chunks(texts, extract_fn, schema))

        packed = _pack_super_kmers(
            texts, scratch.save(_assign_shuffle_buckets(super_kmers, bucket_bytes))
        )
        schema = "doc_id long, version long, start int, end int, digest binary"
        bucket_results = scratch.save(
            map_groups(packed, "bucket", partial(_find_duplicate_spans, window), schema)
        )

        unresolved = bucket_results.filter(F.isnotnull("digest"))
        shared_digests = _find_shared_keys(unresolved, "digest")
        cross_bucket_duplicates = skew_aware_join(
            unresolved, shared_digests, "digest", how="inner"
        ).filter("doc_id > first_doc")
        spans = (
            bucket_results.filter(F.isnull("digest"))
            .unionByName(cross_bucket_duplicates.select(bucket_results.columns))
            .groupBy(_DOCUMENT_KEY)
            .agg(F.flatten(F.collect_list(F.array("start", "end"))).alias("spans"))
        )
        docs_with_spans, spans_col = corpus.join_doc_results(docs, materialize(spans))
    schema = "n_words long, n_removed long, clean_text string"
    return with_computed_columns(
        docs_with_spans, [corpus.text(), F.col(spans_col)], _remove_spans, schema
    ).drop(spans_col)


def _find_shared_keys(df: DataFrame, key: str, **extra_aggs: Column) -> DataFrame:
    """Return `key` values found in multiple documents, with the lowest `doc_id` as `first_doc`."""
    aggs = {"first_doc": F.min("doc_id"), "last_doc": F.max("doc_id"), **extra_aggs}
    grouped = df.groupBy(key).agg(*[expr.alias(name) for name, expr in aggs.items()])
    return grouped.filter("first_doc < last_doc")


def _assign_shuffle_buckets(super_kmers: DataFrame, bucket_bytes: int) -> DataFrame:
    """Assign a bucket to each super-k-mer with a shared minimiser, grouped by document."""
    shared_minimisers = _find_shared_keys(
        super_kmers, "minimiser", parts=F.ceil(F.sum("size") / bucket_bytes)
    )
    bucket = F.xxhash64(
        "minimiser", F.pmod(F.xxhash64("doc_id", "word"), F.col("parts"))
    )
    is_split = F.col("parts") > 1
    route = F.struct(
        bucket.alias("bucket"), is_split.alias("is_split"), "word", "byte", "size"
    )
    return (
        skew_aware_join(super_kmers, shared_minimisers, "minimiser", how="inner")
        .groupBy(_DOCUMENT_KEY)
        .agg(F.collect_set(route).alias("routes"))
    )


def _pack_super_kmers(texts: DataFrame, routes: DataFrame) -> DataFrame:
    """Return one row per super-k-mer to shuffle, with its words packed into one binary value."""
    packed = F.substring("bytes", F.col("byte") + 1, F.col("size"))
    return (
        texts.select(*_DOCUMENT_KEY, F.col("text").cast("binary").alias("bytes"))
        .join(routes, _DOCUMENT_KEY)
        .select(*_DOCUMENT_KEY, "bytes", F.inline("routes"))
        .select(packed.alias("packed"), "bucket", "is_split", *_DOCUMENT_KEY, "word")
    )


def _extract_super_kmers(
    window: int,
    minimiser_words: int,
    texts: pa.Array,
    doc_ids: pa.Array,
    versions: pa.Array,
) -> list:
    """Return the document key, minimiser, first word index and byte range of each super-k-mer."""
    words = split_words(texts)
    shingles = shingle_hashes(words.hashes(), minimiser_words)
    min_hashes = shingles.values
    n_covered = 1
    shingles_per_window = window - minimiser_words + 1
    while n_covered < shingles_per_window:
        step = min(n_covered, shingles_per_window - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step

    n_windows = np.maximum(np.diff(words.offsets) - window + 1, 0)
    row = np.repeat(np.arange(len(texts)), n_windows)
    position = concat_ranges(shingles.offsets[:-1], n_windows)
    run_starts = np.flatnonzero(is_run_start(row, min_hashes[position]))
    n_words = np.diff(run_starts, append=len(row)) + window - 1
    row = row[run_starts]
    position = position[run_starts]
    first_word = position - shingles.offsets[row]
    start = words.starts[words.offsets[row] + first_word]
    end = words.ends[words.offsets[row] + first_word + n_words - 1]
    minimiser = min_hashes[position].view(np.int64)
    byte_offset = start - words.text.offsets[row]
    return [
        doc_ids.take(row),
        versions.take(row),
        minimiser,
        first_word,
        byte_offset,
        end - start,
    ]


def _find_duplicate_spans(
    window: int, packed: pa.Array, _buckets: pa.Array, *columns: pa.Array
) -> list:
    """The word spans that repeat an earlier document, and the windows that split buckets keep."""
    is_split, doc_id, version, first_word = (
        c.to_numpy(zero_copy_only=False) for c in columns
    )
    words = split_words(packed)
    windows = shingle_ids(words.ids(), window)
    row = windows.rows
    window_offset = np.arange(len(row)) - windows.offsets[row]
    min_doc_id = np.full(windows.values.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_id, windows.values, doc_id[row])
    is_duplicate = doc_id[row] > min_doc_id[windows.values]

    is_unresolved = is_split[row] & ~is_duplicate
    run_starts = np.flatnonzero(is_run_start(row, is_duplicate) | is_unresolved)
    run_lengths = np.diff(run_starts, append=len(row))
    output_mask = (is_duplicate | is_unresolved)[run_starts]
    run_starts = run_starts[output_mask]
    run_lengths = run_lengths[output_mask]
    row = row[run_starts]
    window_offset = window_offset[run_starts]

    digests = np.full(len(run_starts), None)
    if len(unresolved := np.flatnonzero(is_unresolved[run_starts])):
        word_bytes = words.to_binary().to_numpy(zero_copy_only=False).tolist()
        for index, offset in zip(
            unresolved, (words.offsets[row] + window_offset)[unresolved].tolist()
        ):
            digests[index] = hashlib.sha256(
                b" ".join(word_bytes[offset : offset + window])
            ).digest()
    start = first_word[row] + window_offset
    return [doc_id[row], version[row], start, start + run_lengths + window - 1, digests]


def _remove_spans(
    texts: pa.Array, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    words = split_words(texts)
    removal_mask = words.by_text(words.within(from_arrow_lists(spans)))
    return removal_mask.sizes, removal_mask.sums(), words.without(removal_mask.values)
