"""Tests for streaming jobs across multiple runs with late, duplicate and replayed input."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from orderloom.cleaning.orders import DELIVERED, ESTIMATED
from orderloom.plans.maintenance import open_monthly_table
from orderloom.sources.schemas import SCHEMAS
from orderloom.streaming import aggregates, alerts, orders
from orderloom.streaming.runner import STATE_DEFAULTS, read_file_stream
from tests.support import (
    list_data_files,
    get_executed_plan,
    make_order,
    make_raw_df,
    collect_sorted_rows,
    update,
    write_raw,
)


class StreamingJobHarness:
    """Run streaming jobs against input directories located alongside the job directory."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.job_dir = folder / "job"
        self.runs = 0

    def run(self, job, **records_by_source):
        """Write one input file for each source that has new records, then run the job."""
        self.runs += 1
        for name, records in records_by_source.items():
            (self.folder / name).mkdir(exist_ok=True)
            if records:
                write_raw(self.folder / name / f"{self.runs}.parquet", name, records)
        streams = [
            read_file_stream(self.spark, str(self.folder / name), name)
            for name in records_by_source
        ]
        return job(*streams, str(self.job_dir))

    def replay(self, job, *source_names):
        """Rerun the job as if it crashed between its last batch write and checkpoint commit."""
        commits_dir = self.job_dir / "checkpoint" / "commits"
        last_commit = max(commits_dir.glob("[0-9]*"))
        for path in (last_commit, commits_dir / f".{last_commit.name}.crc"):
            path.unlink(missing_ok=True)
        result_df = self.run(job, **dict.fromkeys(source_names, ()))
        assert last_commit.exists()
        return result_df


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


def test_ingest_writes_each_row_exactly_once_regardless_of_age(inbox):
    job = orders.ingest_orders
    duplicate_order = make_order("a", "2024-06-01")
    inbox.run(job, shop_orders=[duplicate_order, make_order(None)])
    inbox.run(
        job,
        shop_orders=[
            duplicate_order,
            make_order("old", "2001-01-01"),
            make_order("undated"),
        ],
    )
    files_before = list_data_files(inbox.job_dir / "table")
    inbox.run(job, shop_orders=[])
    assert list_data_files(inbox.job_dir / "table") == files_before
    expected = [("a", 2024), ("a", 2024), ("old", 2001), ("undated", None)]
    assert (
        collect_sorted_rows(
            inbox.replay(job, "shop_orders"), "order_id", "purchase_year"
        )
        == expected
    )


def test_ingest_reads_files_regardless_of_modification_time(inbox):
    inbox.run(orders.ingest_orders, shop_orders=[make_order("a")])
    archived_file = inbox.folder / "shop_orders" / "archived.parquet"
    write_raw(archived_file, "shop_orders", [make_order("b")])
    os.utime(archived_file, (1e9, 1e9))
    assert collect_sorted_rows(
        inbox.run(orders.ingest_orders, shop_orders=[]), "order_id"
    ) == [("a",), ("b",)]


def test_ingest_coalesces_small_partitions_and_splits_large_ones(
    inbox, as_on_a_cluster
):
    for part in range(8):
        recent_orders = [make_order(f"{part}-{i}", "2024-06-01") for i in range(3_000)]
        path = inbox.folder / "shop_orders" / f"part-{part}.parquet"
        write_raw(
            path, "shop_orders", [*recent_orders, make_order("straggler", "2023-01-01")]
        )
    assert inbox.run(orders.ingest_orders, shop_orders=[]).count() == 8 * 3_001
    years = [name.split("/")[0] for name in list_data_files(inbox.job_dir / "table")]
    assert years.count("purchase_year=2023") == 1 < years.count("purchase_year=2024")


def test_streaming_sink_table_is_protected_from_rewrites(spark, inbox):
    inbox.run(orders.ingest_orders, shop_orders=[make_order("a")])
    with pytest.raises(ValueError, match="belongs to a stream"):
        open_monthly_table(spark, str(inbox.job_dir / "table"))


def test_stale_update_does_not_overwrite_newer_version(inbox):
    job = orders.keep_current_orders
    inbox.run(
        job, order_updates=[update(5, "a", "2024-05-01"), update(2, "b", "2024-02-01")]
    )
    late_updates = [
        update(1, "a", "2024-01-01"),
        update(3, "b"),
        update(9, "a", customer_id=None),
    ]
    columns = ("order_id", "update_id", "purchase_month")
    expected = [("a", 5, 5), ("b", 3, None)]
    assert (
        collect_sorted_rows(inbox.run(job, order_updates=late_updates), *columns)
        == expected
    )
    files_before = list_data_files(inbox.job_dir / "table")
    assert collect_sorted_rows(inbox.replay(job, "order_updates"), *columns) == expected
    assert list_data_files(inbox.job_dir / "table") == files_before


def test_inactive_order_becomes_overdue_and_completed_order_stays_closed(inbox):
    job = orders.watch_overdue_orders
    columns = ("order_id", "is_overdue")
    inactive_order = update(1, "silent", **{ESTIMATED: "2025-01-05 00:00:00"})
    completed_order = update(5, "done", order_status="delivered")
    result_df = inbox.run(
        job, order_updates=[inactive_order, completed_order, update(3, "open")]
    )
    assert collect_sorted_rows(result_df, *columns) == [
        ("open", False),
        ("silent", False),
    ]

    second_batch = [update(2, "done"), update(6, "open", order_status="canceled")]
    assert collect_sorted_rows(
        inbox.run(job, order_updates=second_batch), *columns
    ) == [("silent", True)]
    assert collect_sorted_rows(inbox.replay(job, "order_updates"), *columns) == [
        ("silent", True)
    ]


def test_event_is_counted_once_per_sliding_window_even_when_late(inbox):
    job = aggregates.count_status_windows
    inbox.run(job, order_updates=[update(30, "a"), update(30, "a")])
    inbox.run(job, order_updates=[update(30, "a"), update(2, "b")])
    window_starts = [
        (1, 6),
        (1, 12),
        (1, 18),
        (2, 0),
        (29, 6),
        (29, 12),
        (29, 18),
        (30, 0),
    ]
    assert collect_sorted_rows(inbox.replay(job, "order_updates")) == [
        (datetime(2025, 1, day, hour), datetime(2025, 1, day + 1, hour), "shipped", 1)
        for day, hour in window_starts
    ]


def test_orders_are_counted_by_purchase_date(spark, inbox):
    customers_df = make_raw_df(
        spark, "shop_customers", {"customer_id": "c1", "customer_state": "AA"}
    )

    def job(raw_orders_df, job_dir):
        return aggregates.count_state_days(raw_orders_df, customers_df, job_dir)

    timestamps = {DELIVERED: "2024-01-09 00:00:01", ESTIMATED: "2024-01-09 00:00:00"}
    inbox.run(
        job,
        shop_orders=[
            make_order("a", "2024-01-01"),
            make_order("b", customer_id="stranger"),
        ],
    )
    inbox.run(
        job,
        shop_orders=[
            make_order("c", "2024-01-01", order_status="delivered", **timestamps)
        ],
    )
    expected = [(None, None, 1, 0), (date(2024, 1, 1), "AA", 2, 1)]
    assert collect_sorted_rows(inbox.replay(job, "shop_orders")) == expected


def test_centroid_weights_points_equally_regardless_of_batch_size(spark, inbox):
    def make_point(lat):
        return dict(zip(SCHEMAS["geolocation"].names, ("01000", lat, -40.0)))

    job = aggregates.track_zip_centroids
    inbox.run(job, geolocation=[make_point(-10.0)] * 3)
    inbox.run(
        job, geolocation=[make_point(-20.0), make_point(50.0), make_point(float("nan"))]
    )
    assert collect_sorted_rows(inbox.replay(job, "geolocation")) == [
        ("01000", 4, -12.5, -40.0)
    ]
    assert all(spark.conf.get(key, None) is None for key in STATE_DEFAULTS)


def test_payment_reconciliation_updates_from_both_streams(inbox):
    def make_payments(amount):
        return [{"order_id": "a", "payment_value": amount}, {"payment_value": 1.0}]

    job = aggregates.track_payment_match
    item = {"order_id": "a", "price": "9", "freight_value": "1"}
    balances_df = inbox.run(job, order_items=[], order_payments=make_payments(4.0))
    assert collect_sorted_rows(balances_df) == [("a", None, 4.0, None)]
    balances_df = inbox.run(job, order_items=[item], order_payments=[])
    assert collect_sorted_rows(balances_df) == [("a", 10.0, 4.0, False)]
    inbox.run(job, order_items=[], order_payments=make_payments(5.0))
    assert collect_sorted_rows(inbox.replay(job, "order_items", "order_payments")) == [
        ("a", 10.0, 9.0, True)
    ]


def test_alerts_are_raised_regardless_of_which_join_side_arrives_first(inbox):
    def make_review(review_id, order_id, score, created_at):
        fields = {"review_id": review_id, "order_id": order_id, "review_score": score}
        return {**fields, "review_creation_date": datetime.fromisoformat(created_at)}

    job = alerts.alert_on_bad_reviews
    purchased_at = "2024-03-01 00:00:00"
    first_batch = [make_review("at once", "b", "2.9", purchased_at)] * 3
    assert inbox.run(
        job, shop_orders=[make_order("a", purchased_at)], order_reviews=first_batch
    ).isEmpty()
    second_batch = [
        make_review("last moment", "a", "1", "2024-03-31 00:00:00"),
        make_review("too late", "a", "1", "2024-03-31 00:00:01"),
        make_review("too early", "a", "1", "2024-02-29 23:59:59"),
        make_review("not bad", "a", "3", "2024-03-05 00:00:00"),
    ]
    inbox.run(
        job, shop_orders=[make_order("b", purchased_at)] * 2, order_reviews=second_batch
    )
    alert_rows = collect_sorted_rows(
        inbox.replay(job, "shop_orders", "order_reviews"), "review_id", "review_score"
    )
    assert alert_rows == [("at once", 2)] * 6 + [("last moment", 1)]


def test_salted_join_spreads_hot_key_across_partitions(spark, as_on_a_cluster):
    (order_row,) = make_raw_df(
        spark, "shop_orders", make_order("hot", "2024-03-01")
    ).collect()
    columns = [
        F.lit(value).cast("string").alias(name)
        for name, value in order_row.asDict().items()
    ]
    review = {
        "order_id": "hot",
        "review_score": "1",
        "review_creation_date": datetime(2024, 3, 2),
    }
    skewed_orders_df = spark.range(0, 8_000, 1, 8).select(columns)
    reviews_df = make_raw_df(spark, "order_reviews", review)
    alerts_df = alerts.build_complaint_alerts(
        skewed_orders_df, reviews_df, within_days=30, salts=8
    )
    rows_per_partition = [
        n for _, n in alerts_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 8_000 and max(rows_per_partition) <= 3_000
    assert "Arrow" not in get_executed_plan(alerts_df)


def test_csv_stream_fails_on_unclosed_quote(spark, tmp_path):
    def ingest():
        stream_df = read_file_stream(spark, str(tmp_path / "in"), "shop_orders", "csv")
        return orders.ingest_orders(stream_df, str(tmp_path / "job"))

    (tmp_path / "in").mkdir()
    header = ",".join(SCHEMAS["shop_orders"].names)
    line = "\no,c,shipped,,,,,"
    (tmp_path / "in" / "1.csv").write_text(header + line * 3)
    assert ingest().count() == 3
    # The malformed record is synthetic test data.
    (tmp_path / "in" / "2.csv").write_text(header + '\no,c,"shipped,,,,,' + line * 3)
    with pytest.raises(StreamingQueryException, match="2.csv"):
        ingest()
