"""Tests for reading CSV inputs. All malformed and edge-case data here is synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderloom.errors import MalformedRecordError, MissingColumnError, MissingInputError
from orderloom.sources.csv_files import open_inputs, read_csv, with_schema, write_csv
from orderloom.sources.inference import infer_column_types, with_inferred_types
from orderloom.sources.landing import InputLayout, LandingFolder
from orderloom.sources.schemas import INPUT_SCHEMAS
from orderloom.sources.tables import read_table
from tests.support import assert_same_rows, collect_sorted_rows, settings

TRANSLATION_SCHEMA = INPUT_SCHEMAS["category_translation"]


@pytest.mark.parametrize("name", INPUT_SCHEMAS)
def test_csv_round_trip_preserves_values_except_empty_strings(
    spark, awkward_dir, tmp_path, name
):
    df = read_table(spark, awkward_dir, name)
    path = str(tmp_path / "rows.csv")
    write_csv(df, path)
    string_columns = [column for column, dtype in df.dtypes if dtype == "string"]
    expected_df = df.withColumns(
        {column: F.nullif(column, F.lit("")) for column in string_columns}
    )
    actual_df = with_schema(read_csv(spark, path), INPUT_SCHEMAS[name])
    assert_same_rows(collect_sorted_rows(actual_df), collect_sorted_rows(expected_df))


def test_reads_crlf_file_with_byte_order_mark(spark, tmp_path):
    schema = INPUT_SCHEMAS["order_reviews"]
    path = tmp_path / "reviews.csv"
    lines = [
        ",".join(f'"{name}"' for name in schema.names),
        'r1,o1,5,,"a, ""b""\r\nc\\",2024-01-05 00:00:00,2024-01-06 10:11:12',
        "r2,o2,five,,,not a time,",
    ]
    path.write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    created_at = datetime(2024, 1, 5)
    answered_at = datetime(2024, 1, 6, 10, 11, 12)
    assert collect_sorted_rows(with_schema(read_csv(spark, str(path)), schema)) == [
        ("r1", "o1", "5", None, 'a, "b"\r\nc\\', created_at, answered_at),
        ("r2", "o2", "five", None, None, None, None),
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_reads_multiline_fields_with_only_carriage_return_line_breaks(
    spark, tmp_path, ending
):
    (tmp_path / "rows.csv").write_bytes(
        ending.join(["a,b", '1,"x\ry"', '2,"\r"', ""]).encode()
    )
    assert collect_sorted_rows(read_csv(spark, str(tmp_path))) == [
        ("1", "x\ry"),
        ("2", "\r"),
    ]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "plain.csv").write_bytes(b"\r\na,b\r\n1,2\r\na,b\r\n")
    (tmp_path / "100% [swapped].csv").write_text('x.y,b,a,a\n"two\nlines",4,3,again\n')
    (tmp_path / "empty.csv").touch()
    df = read_csv(spark, str(tmp_path), ["a", "b"])
    assert df.columns == ["a", "b", "x.y", "a_c3"]
    assert collect_sorted_rows(df) == [
        ("1", "2", None, None),
        ("3", "4", "two\nlines", "again"),
        ("a", "b", None, None),
    ]
    with pytest.raises(MissingColumnError, match=r"plain.csv lacks x.y$"):
        read_csv(spark, str(tmp_path), ["a", "x.y"])


@pytest.mark.parametrize(
    "damage", ['1,"2', '1,"2\n3,4\n5,"6', "1", "1,2,3", '1,"2\n2",3']
)
def test_malformed_record_raises_instead_of_dropping_rows(spark, tmp_path, damage):
    (tmp_path / "rows.csv").write_text(f"a,b\n7,8\n{damage}\n7,8\n")
    source = open_inputs(spark, {"orders": str(tmp_path)})["orders"]
    with pytest.raises(
        MalformedRecordError, match="^orders"
    ), source.naming_broken_records():
        source.read().select("a").collect()


def test_file_without_multiline_fields_is_split_across_partitions(spark, tmp_path):
    path = tmp_path / "large.csv"
    path.write_text(",".join(TRANSLATION_SCHEMA.names) + '\ntoys,"play, games"' * 5_000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        df = read_csv(spark, str(path), TRANSLATION_SCHEMA.names)
        rows_per_partition = dict(df.groupBy(F.spark_partition_id()).count().collect())
    assert len(rows_per_partition) > 1 and sum(rows_per_partition.values()) == 5_000


def test_casting_to_inferred_types_is_lossless(spark, tmp_path):
    lines = [
        "n,zip,huge,x,at",
        f"+1,01,{2**63}, 1e2 ,2024-03-10 02:30:00",
        ",2,1,-Infinity,",
    ]
    (tmp_path / "rows.csv").write_text("\n".join(lines))
    assert collect_sorted_rows(with_inferred_types(read_csv(spark, str(tmp_path)))) == [
        (None, "2", "1", float("-inf"), None),
        (1, "01", str(2**63), 100.0, datetime(2024, 3, 10, 2, 30)),
    ]


def test_types_are_inferred_from_every_value(spark, tmp_path):
    cases = {
        "whole": (["0", "-07", "+3", "9" * 30], "integer", False),
        "zip": (["12345", "", "1", "01037"], "integer", True),
        "padded": (["01", "2", "3", " 4"], "double", False),
        "amount": (["1.5", "1e3", "NaN", "-Infinity"], "double", False),
        "comma": (["1", "2", "3", '"12,90"'], "string", False),
        "time": (["2024-02-29 00:00:00", "", "", ""], "timestamp", False),
        "impossible": (
            ["2024-02-29 00:00:00", "", "", "2023-02-29 00:00:00"],
            "string",
            False,
        ),
        "mixed": (["2024-02-29 00:00:00", "1", "", ""], "string", False),
        "never.filled": (["", '""', "", ""], "string", False),
    }
    rows = [cases, *zip(*(values for values, _, _ in cases.values()))]
    path = tmp_path / "unknown.csv"
    path.write_text("\n".join(map(",".join, rows)))
    expected = [
        ("t", name, dtype, lossy) for name, (_, dtype, lossy) in sorted(cases.items())
    ]
    assert (
        collect_sorted_rows(infer_column_types({"t": read_csv(spark, str(path))}))
        == expected
    )


@pytest.fixture
def headers_only(tmp_path):
    for name, schema in INPUT_SCHEMAS.items():
        (tmp_path / f"{name}.csv").write_text(",".join(schema.names))
    return tmp_path


def test_inventory_reports_header_only_inputs_as_present(spark, headers_only):
    assert collect_sorted_rows(LandingFolder(spark, str(headers_only)).inventory()) == [
        (path.stem, True, path.stat().st_size / 1e6, True)
        for path in sorted(headers_only.iterdir())
    ]


def test_all_missing_inputs_are_reported(spark, headers_only):
    layout = InputLayout({"sellers": "absent.csv", "geolocation": "gone.csv"})
    folder = LandingFolder(spark, str(headers_only), layout)
    missing = [("geolocation", False, None, False), ("sellers", False, None, False)]
    assert (
        collect_sorted_rows(folder.inventory().filter("folder_ok OR NOT present"))
        == missing
    )
    with pytest.raises(MissingInputError, match="sellers, geolocation"):
        folder.read()


def test_input_file_name_can_be_overridden(spark, headers_only):
    (headers_only / "names.csv").write_text(
        ",".join(TRANSLATION_SCHEMA.names) + "\ntoys,play"
    )
    layout = InputLayout({"category_translation": "names.csv"})
    inputs = LandingFolder(spark, str(headers_only), layout).read()
    assert collect_sorted_rows(inputs["category_translation"]) == [("toys", "play")]
    with pytest.raises(ValueError, match="No such inputs: translations"):
        InputLayout({"translations": "names.csv"})


def test_input_can_span_multiple_files(spark, headers_only):
    for part in "ab":
        (headers_only / f"{part}.csv").write_text(
            ",".join(TRANSLATION_SCHEMA.names) + f"\n{part},x"
        )
    part_files = {"category_translation": ["a.csv", "b.csv"]}
    inputs = LandingFolder(spark, str(headers_only), InputLayout(part_files)).checked()
    assert collect_sorted_rows(inputs["category_translation"]) == [
        ("a", "x"),
        ("b", "x"),
    ]
    missing_part_layout = InputLayout({"sellers": ["sellers.csv", "absent.csv"]})
    with pytest.raises(MissingInputError, match="sellers"):
        LandingFolder(spark, str(headers_only), missing_part_layout).checked()
