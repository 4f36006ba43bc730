"""Shared test helpers: small corpora and reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Hashable, Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df, sort_rows, collect_sorted_rows

Row = tuple[int | None, str | None]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a DataFrame of `(doc_id, text)` rows, coalesced to two partitions."""
    return make_df(spark, "doc_id long, text string", rows).coalesce(2)


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    lengths = rng.choices(range(2, 9), k=n_words)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
    )


def read_corpus_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a corpus table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only. Return an empty string for None."""
    return (text or "").translate(_LOWER)


def words_of(text: str | None) -> list[str]:
    """Split text into tokens on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def get_shingles(tokens: Sequence, size: int) -> set[tuple]:
    """Return the shingles of `size` tokens. A shorter non-empty sequence yields one shingle."""
    offsets = range(max(len(tokens) - size, 0) + 1) if tokens else []
    return {tuple(tokens[offset : offset + size]) for offset in offsets}


def compute_expected_clusters(
    sets: Mapping[Hashable, set], threshold: str = "0.8"
) -> dict:
    """Map each key to the smallest key in its connected component.

    Compares all pairs, linking overlapping sets whose Jaccard similarity is at least `threshold`.
    """
    roots, min_similarity = {key: key for key in sets}, Fraction(threshold)
    for a, b in combinations(sets, 2):
        overlap = len(sets[a] & sets[b])
        if (
            overlap
            and roots[a] != roots[b]
            and overlap >= min_similarity * len(sets[a] | sets[b])
        ):
            new_root, old_root = sorted((roots[a], roots[b]))
            roots = {
                key: new_root if root == old_root else root
                for key, root in roots.items()
            }
    return roots


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame's schema and rows match a DuckDB query over the corpus tables."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(sql))
    assert actual_df.dtypes == actual_df.sparkSession.createDataFrame(expected).dtypes
    assert collect_sorted_rows(actual_df) == sort_rows(
        tuple(row.values()) for row in expected.to_pylist()
    )
