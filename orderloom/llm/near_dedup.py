"""Find near-duplicate documents with a chosen-path similarity join (Christiani, Pagh, Sivertsen, 2018).

Each document is embedded as MinHash tokens of its word shingles. Each node of a random tree samples
token positions and splits its documents by their tokens at those positions, so two documents reach
the same child with probability equal to their similarity. Small nodes are compared exhaustively, as
are nodes whose documents are so similar that splitting would only replicate them. Enough independent
trees are built to reach the target recall. Every match is verified on the full shingle sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm import corpus
from orderloom.llm.arrays import (
    RaggedArray,
    mix64,
    shingle_codes,
    shingle_hashes,
    shingle_ids,
    split_words,
)
from orderloom.llm.linking import find_verified_components
from orderloom.llm.tasks import with_computed_columns
from orderloom.operators.joins import skew_aware_join, union_all
from orderloom.scratch import ScratchFolder, materialize

NUM_MINHASH_TOKENS = 128
_SKETCH_BITS = 32
_MAX_TREES = 10_000


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and search settings for near-duplicate document detection.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. Two documents match if
    their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`;
    a shorter text is a single shingle. A pair at the threshold is found with probability `recall`,
    and more similar pairs are missed far less often. Nodes of up to `leaf_size` documents are leaves.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    leaf_size: int = 64

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1], and recall in (0, 1).")
        if min(self.shingle_words, self.leaf_size) < 1:
            raise ValueError("shingle_words and leaf_size must be positive.")

    @property
    def trunk(self) -> int:
        """The number of top levels, whose nodes split on one position and are too large to be worth counting."""
        return max(
            [1, *(depth for depth in range(1, 9) if self.threshold**depth >= 0.4)]
        )

    @property
    def fan_out(self) -> int:
        """The number of positions sampled per deeper node, enough for similar pairs to survive at any depth."""
        return math.ceil(1.5 / self.threshold)

    @property
    def trees(self) -> int:
        """The minimum number of trees for the target recall, given that all share the same tokens."""
        n_matches = np.arange(NUM_MINHASH_TOKENS + 1)
        binom_coeffs = np.array(
            [
                float(math.comb(NUM_MINHASH_TOKENS, k))
                for k in range(NUM_MINHASH_TOKENS + 1)
            ]
        )
        pmf = (
            binom_coeffs
            * self.threshold**n_matches
            * (1 - self.threshold) ** (NUM_MINHASH_TOKENS - n_matches)
        )
        match_rate = n_matches / NUM_MINHASH_TOKENS
        survival_prob = np.ones(NUM_MINHASH_TOKENS + 1)
        # Node size at least halves at every level, which bounds the tree depth.
        for _ in range(64):
            survival_prob = 1 - (1 - match_rate * survival_prob) ** self.fan_out
        miss_prob = 1 - match_rate**self.trunk * survival_prob
        for n_trees in range(1, _MAX_TREES):
            if pmf @ miss_prob**n_trees <= 1 - self.recall:
                return n_trees
        raise ValueError(
            f"A recall of {self.recall} is out of reach at this threshold."
        )


def find_near_copies(
    docs: DataFrame, search: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    `component_id` is the smallest id in the connected component, and that document is kept.
    Texts with no words never match. Neither do rows with a null id, which are kept with a null
    `component_id`. Duplicate rows get the same result, and different texts with the same id
    share their matches.
    """
    with corpus.workspace(docs.sparkSession, "near-copies") as scratch:
        texts = docs.select(corpus.doc_id(), corpus.text())
        signatures = scratch.save(_compute_signatures(texts, search.shingle_words))
        # Collapse exact duplicates before building the trees.
        members = scratch.save(
            signatures.filter(F.isnotnull("digest"))
            .groupBy("digest", "size", "tokens")
            .agg(F.min("doc_id").alias("member"))
        )
        components = find_verified_components(
            _build_tree_leaves(members, search, scratch),
            texts.toDF("member", "text"),
            partial(_word_shingles, search.shingle_words),
            search.threshold,
            scratch,
        )
        min_ids = components.groupBy("component").agg(F.min("member").alias("smallest"))
        digest_components = skew_aware_join(
            members.select("digest", "member"),
            skew_aware_join(components, min_ids, "component"),
            "member",
        )
        component_id = F.coalesce("smallest", "member", "doc_id")
        return materialize(
            skew_aware_join(signatures, digest_components, "digest").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_copies(
    docs: DataFrame, search: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Drop the rows of `docs` whose ids `find_near_copies` marks as duplicates."""
    duplicate_id_col = corpus.temp_column_name()
    duplicate_ids = (
        find_near_copies(docs, search).filter(~F.col("kept")).select("doc_id")
    )
    return docs.join(
        duplicate_ids.toDF(duplicate_id_col),
        corpus.doc_id() == F.col(duplicate_id_col),
        "left_anti",
    )


def _compute_signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each row's shingle set size, MinHash tokens and, if it can be matched, text `digest`."""
    compute_tokens = partial(_compute_minhash_tokens, shingle_words)
    is_matchable = F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
    return with_computed_columns(
        texts, [F.col("text")], compute_tokens, "n_shingles long, tokens binary"
    ).select(
        "doc_id",
        "n_shingles",
        "tokens",
        F.octet_length("text").alias("size"),
        F.when(is_matchable, F.unhex(F.sha2("text", 256))).alias("digest"),
    )


def _build_tree_leaves(
    members: DataFrame, search: NearDedupConfig, scratch: ScratchFolder
) -> DataFrame:
    """Build all trees level by level and return the `group`, `member` and `size` rows of their leaves."""
    nodes = members.withColumn(
        "group", F.explode(F.sequence(F.lit(1), F.lit(search.trees)))
    )
    for _ in range(search.trunk):
        nodes = nodes.withColumn("group", _child_node(F.lit(0)))
    nodes = nodes.select(
        "group", "member", "size", F.lit(None).cast("long").alias("parent_count")
    )

    exceeds_half_parent = F.coalesce(
        2 * F.col("count") > F.col("parent_count"), F.lit(False)
    )
    is_leaf = (F.col("count") <= search.leaf_size) | exceeds_half_parent
    # Splitting a dense node would produce more candidate pairs than the node itself has.
    is_dense = F.col("likeness") * search.fan_out >= 1
    children = F.explode(
        F.array(*[_child_node(F.lit(branch)) for branch in range(search.fan_out)])
    )
    leaves = []
    while True:
        node_counts = nodes.groupBy("group").count().filter(F.col("count") > 1)
        level = scratch.save(skew_aware_join(nodes, node_counts, "group", how="inner"))
        leaves.append(level.filter(is_leaf))
        if level.filter(~is_leaf).isEmpty():
            return union_all(df.select("group", "member", "size") for df in leaves)
        large_nodes = skew_aware_join(
            level.filter(~is_leaf), members.select("member", "tokens"), "member"
        )
        similarities = large_nodes.groupBy("group").agg(
            _mean_similarity().alias("likeness")
        )
        large_nodes = scratch.save(skew_aware_join(large_nodes, similarities, "group"))
        leaves.append(large_nodes.filter(is_dense))
        next_level = large_nodes.filter(~is_dense).select(
            children, "member", "size", "count"
        )
        nodes = next_level.toDF(*nodes.columns)


def _mean_similarity() -> Column:
    """Return an aggregate that estimates mean pairwise similarity from a 1-bit MinHash sketch."""
    signs = [
        F.pmod(F.hash(_token_at(F.lit(i))), F.lit(2)) * 2 - 1
        for i in range(_SKETCH_BITS)
    ]
    return sum(F.pow(F.sum(sign) / F.count("*"), 2) for sign in signs) / _SKETCH_BITS


def _child_node(branch: Column) -> Column:
    """Return a document's child node id, based on its token at the position sampled for `branch`."""
    position = F.pmod(F.xxhash64("group", branch), F.lit(NUM_MINHASH_TOKENS)).cast(
        "int"
    )
    return F.xxhash64("group", branch, _token_at(position))


def _token_at(position: Column) -> Column:
    return F.substring("tokens", 2 * position + 1, 2)


def _word_shingles(shingle_words: int, texts: pa.Array) -> RaggedArray:
    return shingle_codes(split_words(pc.ascii_lower(texts)).ids(), shingle_words)


def _compute_minhash_tokens(
    shingle_words: int, texts: pa.Array
) -> tuple[np.ndarray, list[bytes]]:
    """Return each text's exact shingle set size and a two-byte MinHash token per permutation."""
    words = split_words(pc.ascii_lower(texts))
    shingle_sets, _ = shingle_ids(words.ids(), shingle_words).tally()
    shingles = shingle_hashes(words.hashes(), shingle_words)
    hashes = shingles.values.astype(np.uint32)
    is_nonempty = shingles.sizes > 0
    starts = shingles.offsets[:-1][is_nonempty]
    permuted = np.empty_like(hashes)
    multipliers = (
        mix64(np.arange(1, NUM_MINHASH_TOKENS + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    min_hashes = np.zeros((len(texts), NUM_MINHASH_TOKENS), np.uint64)
    for position, multiplier in enumerate(multipliers):
        np.multiply(hashes, multiplier, out=permuted)
        min_hashes[is_nonempty, position] = np.minimum.reduceat(permuted, starts)
    return shingle_sets.sizes, [
        tokens.tobytes() for tokens in mix64(min_hashes).astype("<u2")
    ]
