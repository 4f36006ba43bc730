"""Tests that each corpus pipeline stage removes exactly the expected content."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderloom.llm import bpe
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import make_df, sort_rows, collect_sorted_rows

BENCHMARK_TEXT = generate_text(999, 30)
CLEAN_DOCS = [
    *[(n, generate_text(n, 200)) for n in range(30)],
    (None, generate_text(30, 200)),
    (31, generate_text(31, 30_000)),
]
LOW_QUALITY_DOCS = [
    *[(n, generate_text(n, 200).replace(" ", " | ")) for n in range(100, 110)],
    (110, None),
    (111, ""),
]
EXACT_DUPLICATES = [(200, CLEAN_DOCS[0][1]), CLEAN_DOCS[1]]
NEAR_DUPLICATES = [(300, CLEAN_DOCS[2][1] + " and more")]
CONTAMINATED_DOCS = [
    (400, f"{generate_text(400, 100)} {BENCHMARK_TEXT} {generate_text(401, 100)}"),
    (402, f"{BENCHMARK_TEXT} {generate_text(402, 20)}"),
]
DECONTAMINATED_DOC = (400, f"{generate_text(400, 100)} {generate_text(401, 100)}")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    extra_columns = {
        name: F.lit(None).cast("string")
        for name in ("lang", "row", "score", "clean_text")
    }
    docs = make_documents_df(
        spark,
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + EXACT_DUPLICATES
        + NEAR_DUPLICATES
        + CONTAMINATED_DOCS,
    )
    labels = [(n, 1) for n in (*range(20), 31, 402)] + [(n, 0) for n in range(100, 106)]
    tables = {
        "documents": docs.withColumns(
            {**extra_columns, "n_chars": F.length("text").cast("long")}
        ),
        "labels": make_df(spark, "doc_id long, quality int", labels),
        "benchmark": make_df(spark, "item_id long, text string", [(1, BENCHMARK_TEXT)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_filter_stage_returns_expected_documents(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected_by_stage = [
        CLEAN_DOCS + EXACT_DUPLICATES + NEAR_DUPLICATES + CONTAMINATED_DOCS,
        CLEAN_DOCS + NEAR_DUPLICATES + CONTAMINATED_DOCS,
        CLEAN_DOCS + CONTAMINATED_DOCS,
        [*CLEAN_DOCS, DECONTAMINATED_DOC],
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        filtered_docs = stage(spark, docs, folder)
        assert filtered_docs.dtypes == docs.dtypes
        filtered_docs.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert collect_sorted_rows(docs) == sort_rows(
            (*row, *[None] * 4, len(row[1])) for row in expected
        )


def test_output_tokens_decode_to_retained_documents(spark, folder):
    decoded = bpe.decode(corpus_pipeline.run(spark, folder))
    expected = sort_rows((*row, True) for row in [*CLEAN_DOCS, DECONTAMINATED_DOC])
    assert (
        collect_sorted_rows(decoded, "doc_id", "decoded_text", "is_lossless")
        == expected
    )


def test_each_stage_handles_null_texts_and_empty_input(spark, folder):
    blank_docs = make_documents_df(spark, [(1, None), (2, ""), (None, None)])
    for (_, stage), expected_count in zip(corpus_pipeline.STAGES, [0, 1, 3, 3, 3]):
        assert len(stage(spark, blank_docs, folder).collect()) == expected_count
        assert stage(spark, make_documents_df(spark, []), folder).collect() == []
