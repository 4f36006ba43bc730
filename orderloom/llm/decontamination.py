"""Detect and remove text that overlaps benchmark items, so models are not trained on test data.

The items are indexed in a broadcast suffix automaton that each task uses to scan its documents. The
corpus is never shuffled, so duplicates and frequent passages cannot cause data skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm import corpus
from orderloom.llm.arrays import (
    NOT_ALPHANUMERIC,
    Words,
    as_byte_rows,
    from_arrow_lists,
    split_words,
    is_run_start,
)
from orderloom.llm.automaton import Match, Pattern, SuffixAutomaton
from orderloom.llm.tasks import with_computed_columns
from orderloom.operators.running import running_totals
from orderloom.scratch import materialize

_RESULT_SCHEMA = (
    "n_words long, n_hit long, clean_text string, "
    "hit_spans array<int>, item_ids array<string>, longest_match int"
)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    automaton_bytes: int = 2 << 20,
) -> DataFrame:
    """Flag and remove the spans of each document that match a benchmark item (`item_id`, `text`).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A match must
    have at least `min_words` words or cover a `min_coverage` fraction of its item. Added columns:

    - `n_words`, `n_hit`: total and matched word counts; `contaminated`: whether any word matched;
    - `hit_spans`: flattened `[start, end)` word indices of each run of matched words;
    - `item_ids`: the distinct matched ids as sorted strings;
    - `longest_match`: the length of the longest match, in words;
    - `clean_text`: the text with matched words and their trailing separators removed.

    Texts and items without words never match. Matches of an item with a null id are removed but not
    listed in `item_ids`, and duplicate items count once. At most `automaton_bytes` of items, plus
    one item, are collected and broadcast at a time; a larger benchmark is split into chunks, with
    one pass over the corpus per chunk. A Python worker needs about 100 times that size in memory.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1."
        )
    prior_results = [
        F.array().cast("array<int>"),
        F.array().cast("array<string>"),
        F.lit(0),
    ]
    for chunk_index, items in enumerate(_chunk_benchmark(benchmark, automaton_bytes)):
        if chunk_index:
            docs = materialize(docs.drop("clean_text"))
            prior_results = [
                F.col("hit_spans"),
                F.col("item_ids"),
                F.col("longest_match"),
            ]
        index = docs.sparkSession.sparkContext.broadcast(
            _ItemIndex(items, min_words, min_coverage)
        )
        docs = with_computed_columns(
            docs,
            [corpus.text(), *prior_results],
            partial(_remove_matches, index),
            _RESULT_SCHEMA,
        )
    return docs.withColumn("contaminated", F.col("n_hit") > 0)


def _chunk_benchmark(benchmark: DataFrame, chunk_bytes: int) -> Iterator[pa.Table]:
    """Yield the benchmark items in size-bounded chunks. Always yields at least one chunk."""
    items = benchmark.select(F.col("item_id").cast("string"), corpus.text())
    items = items.withColumn(
        "size", F.octet_length(F.concat_ws(" ", "item_id", "text")) + 1
    )
    total_bytes = items.agg(F.zeroifnull(F.sum("size"))).first()[0]
    if total_bytes <= chunk_bytes:
        yield items.toArrow()
        return
    items_with_totals = materialize(
        running_totals(items, [], ["item_id", "text"], ["size"])
    )
    for offset in range(0, total_bytes, chunk_bytes):
        ends_in_chunk = F.col("running_size").between(offset + 1, offset + chunk_bytes)
        yield items_with_totals.filter(ends_in_chunk).toArrow()


class _ItemIndex:
    """A suffix automaton over benchmark items, with the vocabulary that maps words to token ids."""

    def __init__(self, items: pa.Table, min_words: int, min_coverage: float) -> None:
        words = _split_normalized_words(items["text"].combine_chunks())
        encoded = words.to_binary().dictionary_encode()
        sequences = words.by_text(encoded.indices.to_numpy()).to_lists().to_pylist()
        coverage = Fraction(str(min_coverage))
        patterns = [
            Pattern(item_id, tokens, min(min_words, math.ceil(coverage * len(tokens))))
            for item_id, tokens in zip(items["item_id"].to_pylist(), sequences)
            if tokens
        ]
        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton(patterns)
        self._shortest = min((pattern.window for pattern in patterns), default=1)

    def matches(self, words: Words) -> Iterator[tuple[int, Match]]:
        """Yield `(row index, match)` for every match in the batch."""
        tokens = (
            pc.index_in(words.to_binary(), self._vocabulary).fill_null(-1).to_numpy()
        )
        row_indices = words.by_text(tokens).rows
        # Out-of-vocabulary words reset the automaton, so only scan the runs between them.
        starts = np.flatnonzero(is_run_start(row_indices, tokens < 0))
        sizes = np.diff(starts, append=len(tokens))
        is_candidate = (tokens[starts] >= 0) & (sizes >= self._shortest)
        for start, size in zip(
            starts[is_candidate].tolist(), sizes[is_candidate].tolist()
        ):
            row = row_indices[start]
            offset = start - int(words.offsets[row])
            for match in self._automaton.scan(tokens[start : start + size].tolist()):
                yield row, match._replace(
                    start=match.start + offset, end=match.end + offset
                )


def _split_normalized_words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), NOT_ALPHANUMERIC)


def _remove_matches(
    index: Broadcast[_ItemIndex], texts: pa.Array, *so_far: pa.Array
) -> Sequence[Sequence]:
    """Compute the result columns for a batch, merging in the matches from previous passes.

    `so_far` holds the accumulated `hit_spans`, `item_ids` and `longest_match` columns.
    """
    spans, item_ids, longest_match = (column.to_pylist() for column in so_far)
    matched_id_sets = [{id(row_item_ids): row_item_ids} for row_item_ids in item_ids]
    words = _split_normalized_words(texts)
    for row, match in index.value.matches(words):
        spans[row] += match.start, match.end
        matched_id_sets[row][id(match.names)] = match.names
        longest_match[row] = max(longest_match[row], match.matched)

    hits = words.by_text(
        words.within(from_arrow_lists(pa.array(spans, pa.list_(pa.int32()))))
    )
    n_hit = hits.sums()
    for row in np.flatnonzero(n_hit):
        row_hits = hits.values[hits.offsets[row] : hits.offsets[row + 1]]
        spans[row] = np.flatnonzero(
            np.diff(row_hits, prepend=False, append=False)
        ).tolist()
        item_ids[row] = sorted(set().union(*matched_id_sets[row].values()) - {None})
    clean_texts = words._replace(text=as_byte_rows(texts)).without(hits.values)
    return hits.sizes, n_hit, clean_texts, spans, item_ids, longest_match
