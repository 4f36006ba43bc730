"""Tests for the column expression helpers. All malformed input here is synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from orderloom.functions.distance import EARTH_RADIUS_KM, great_circle_km
from orderloom.functions.money import add_amounts, money_sum, round_half_up
from orderloom.functions.parsing import (
    parse_integer,
    parse_number,
    parse_time,
    time_literal,
)
from orderloom.functions.strict_json import parse_object
from orderloom.functions.text import (
    fold_name,
    has_text,
    normalize_label,
    title_case,
    words,
)
from orderloom.sources.schemas import DOUBLE, LONG, TEXT, schema_of
from tests.support import make_df, collect_sorted_rows, settings


def apply_to_values(spark, column_fn, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", column_fn(F.col("value"))).collect())


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parse_number_accepts_only_finite_decimals(spark, either_ansi_mode):
    expected = {" 7.5 ": 7.5, "+3": 3.0, ".5": 0.5, "5.": 5.0, "-2.5E-1": -0.25}
    expected |= dict.fromkeys(
        ["12,90", "$5", "NaN", "Infinity", "1e999", "1d", "3\n", "１２", ""]
    )
    assert apply_to_values(spark, parse_number, expected) == expected


def test_parse_integer_accepts_only_32_bit_integers(spark, either_ansi_mode):
    expected = {
        " -7 ": -7,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "1.0": None,
        None: None,
    }
    assert apply_to_values(spark, parse_integer, expected) == expected


def test_parse_time_requires_valid_timestamp_in_exact_format(spark, either_ansi_mode):
    valid = ["2024-02-29 23:59:59", "2024-03-10 02:30:00", "0001-01-01 00:00:00"]
    invalid = [
        "2023-02-29 08:00:00",
        "2024-01-05",
        "2024-01-05T10:00:00",
        "2024-01-05 10:00:00\n",
    ]
    expected = {text: datetime.fromisoformat(text) for text in valid} | dict.fromkeys(
        invalid
    )
    assert apply_to_values(spark, parse_time, expected) == expected


def test_time_literals_ignore_the_session_time_zone(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30)
    literals_df = spark.range(1).select(
        time_literal(dst_gap_timestamp), time_literal(None)
    )
    assert tuple(literals_df.first()) == (dst_gap_timestamp, None)


def test_rounding_matches_decimal_arithmetic(spark):
    rng = random.Random(0)
    amounts = [
        Decimal(rng.randrange(-(10**digits), 10**digits)) / 200
        for digits in range(2, 14)
        for _ in range(300)
    ]
    expected = {
        float(a): float(a.quantize(Decimal("0.01"), ROUND_HALF_UP)) for a in amounts
    }
    assert apply_to_values(spark, round_half_up, expected, "double") == expected


def test_fractional_cent_sums_match_decimal_arithmetic(spark):
    rng = random.Random(0)

    def generate_amount():
        base_amount = Decimal(rng.randrange(-900, 900)) / rng.choice([200, 1000])
        return base_amount + rng.choice([0, 0, -1, 1]) * Decimal(10) ** -rng.randrange(
            4, 15
        )

    pairs = [(generate_amount(), generate_amount()) for _ in range(3_000)]
    pairs += [
        (Decimal("0.005"), 0),
        (Decimal("-0.005"), 0),
        (Decimal("0.015"), Decimal("-0.02")),
    ]
    expected_totals = [
        float((a + b).quantize(Decimal("0.01"), ROUND_HALF_UP)) for a, b in pairs
    ]
    rows = [(row_id, float(a), float(b)) for row_id, (a, b) in enumerate(pairs)]
    df = make_df(spark, "no int, a double, b double", rows)
    row_sums_df = df.select("no", add_amounts("a", "b"))
    group_sums_df = df.drop("b").union(df.drop("a")).groupBy("no").agg(money_sum("a"))
    assert (
        collect_sorted_rows(row_sums_df)
        == collect_sorted_rows(group_sums_df)
        == list(enumerate(expected_totals))
    )


@pytest.mark.parametrize("tasks", [1, 7])
def test_money_sum_is_exact_regardless_of_partitioning(spark, tasks):
    rng = random.Random(0)
    cents = [rng.randrange(10 ** rng.randrange(1, 13)) for _ in range(5_000)]
    amounts_df = make_df(
        spark, "amount double", [(value / 100,) for value in cents] + [(None,)]
    )
    assert (
        amounts_df.repartition(tasks).agg(money_sum("amount")).first()[0]
        == sum(cents) / 100
    )


def test_only_plain_spaces_are_trimmed(spark):
    expected_labels = {" Delivered ": "delivered", "A\t": "a\t", "  ": ""}
    assert apply_to_values(spark, normalize_label, expected_labels) == expected_labels
    expected_has_text = {"\n": True, " a": True, "  ": False, "": False, None: False}
    assert apply_to_values(spark, has_text, expected_has_text) == expected_has_text


def test_title_case_capitalizes_after_spaces_only(spark):
    expected = {
        " sÃO  josé ": "São  José",
        "d'el-rei": "D'el-rei",
        "vila\tnova": "Vila\tnova",
    }
    assert apply_to_values(spark, title_case, expected) == expected


def test_fold_name_normalizes_case_accents_unicode_form_and_spacing(spark):
    spellings = ["São José", "SÃO JOSÉ", "  sao   jose "]
    assert set(apply_to_values(spark, fold_name, spellings).values()) == {"sao jose"}


def test_words_tokenizes_entire_text_into_letter_sequences(spark):
    expected = {
        "Ótimo,ótimo2x!": ["ótimo", "ótimo", "x"],
        "." * 50_000 + "fim": ["fim"],
        "12": [],
    }
    assert apply_to_values(spark, words, expected) == expected


def test_json_fields_with_mismatched_types_are_null(spark):
    schema = schema_of(name=TEXT, count=LONG, seconds=DOUBLE)
    expected = {
        '{"name": "a",\n "count": 2, "seconds": 3}': ("a", 2, 3.0),
        '{"name": 1, "count": "2", "seconds": [3]}': (None, None, None),
        '{"count": 2.5, "seconds": 2.5}': (None, None, 2.5),
    }
    expected |= dict.fromkeys(
        ['{"name": "a"} x', '{"name": "a', "[{}]", "{'name': 'a'}", ""]
    )
    assert (
        apply_to_values(
            spark, lambda json_col: parse_object(json_col, schema), expected
        )
        == expected
    )


def test_great_circle_distances(spark):
    endpoints = [
        (-20.1, -45.3, -20.1, -45.3),
        (0.0, 0.0, 0.0, 90.0),
        (None, 0.0, 0.0, 0.0),
    ]
    points_df = make_df(spark, "a double, b double, c double, d double", endpoints)
    distances = [km for (km,) in points_df.select(great_circle_km(*"abcd")).collect()]
    assert distances == [0.0, pytest.approx(EARTH_RADIUS_KM * math.pi / 2), None]
