"""Tests every operator on nulls, duplicates, long texts, column name conflicts and empty input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderloom.llm import bpe, token_files
from orderloom.llm.decontamination import decontaminate
from orderloom.llm.exact_dedup import find_copies
from orderloom.llm.line_dedup import remove_repeated_lines
from orderloom.llm.near_dedup import find_near_copies
from orderloom.llm.pii import redact_pii
from orderloom.llm.quality import classify_quality
from orderloom.llm.substring_dedup import remove_repeated_passages
from orderloom.llm.toxicity import fit_toxicity
from orderloom.scratch import session_path
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import make_df, sort_rows

LONG_TEXT = generate_text(0, 200_000)
ROWS = [
    (1, None),
    (2, ""),
    (None, None),
    (None, "a b"),
    (3, "a b"),
    (3, "a b"),
    (4, LONG_TEXT),
]
CONFLICTING_COLUMNS = (
    "n_words n_removed clean_text score predicted strength token_ids pii_spans kept version digest "
    "member group size tokens claim row input_0 quality a.b"
).split()


def through_files(docs):
    output_dir = session_path(docs.sparkSession, "tokens")
    token_files.write_token_files(docs, output_dir)
    return token_files.read_documents(docs.sparkSession, output_dir)


OPERATORS = {
    "decontamination": lambda docs: decontaminate(
        docs, make_df(docs.sparkSession, "item_id long, text string", [(1, "a b")])
    ),
    "token files": through_files,
    "lines": remove_repeated_lines,
    "near copies": find_near_copies,
    "exact copies": find_copies,
    "bpe": bpe.encode,
    "quality": lambda docs: classify_quality(
        docs,
        make_df(
            docs.sparkSession,
            "doc_id long, quality int",
            [(3, 0), (3, 0), (4, 1), (1, 0)],
        ),
    ),
    "toxicity": lambda docs: fit_toxicity(
        docs, docs.filter("doc_id < 4"), 0.9
    ).classify(docs),
    "passages": remove_repeated_passages,
    "pii": lambda docs: redact_pii(docs, examples=100),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_returns_one_output_row_per_input_row(spark, operator):
    # Synthetic document containing invalid UTF-8.
    invalid_utf8 = spark.range(5, 6).select(
        "id", F.unhex(F.lit("61FF20C3")).cast("string")
    )
    docs = make_documents_df(spark, ROWS).union(invalid_utf8.coalesce(1))
    result = operator(
        docs.select("*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS])
    )
    empty_result = operator(make_documents_df(spark, []))
    assert empty_result.collect() == []

    assert len(result.columns) == len(set(result.columns))
    assert set(empty_result.dtypes) <= set(result.dtypes)
    passthrough_columns = (
        set(CONFLICTING_COLUMNS) - set(empty_result.columns)
        if "text" in empty_result.columns
        else set()
    )
    assert set(result.columns) - set(empty_result.columns) == passthrough_columns

    rows = result.drop("text").toArrow().to_pylist()
    assert sort_rows((row["doc_id"],) for row in rows) == sort_rows(
        r[:1] for r in [*ROWS, (5,)]
    )
    assert all(row[name] == "extra" for row in rows for name in passthrough_columns)
    nullable_columns = {"doc_id", "keep_id", "component_id"}
    assert all(
        row[name] is not None for row in rows for name in row.keys() - nullable_columns
    )
