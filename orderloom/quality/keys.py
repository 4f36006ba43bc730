"""Uniqueness, referential integrity and fan-out checks for the raw tables' join keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.cleaning.locations import filter_valid_points
from orderloom.cleaning.orders import is_complete
from orderloom.operators.joins import union_all
from orderloom.sources.tables import Tables

EXPECTED_KEYS = {
    "shop_orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["order_id"],
    "geolocation": ["geolocation_zip_code_prefix"],
}

# Maps each join key to {relationship name: (source table, target table)}.
FOREIGN_KEYS = {
    "order_id": {
        "item_order": ("order_items", "shop_orders"),
        "payment_order": ("order_payments", "shop_orders"),
        "review_order": ("order_reviews", "shop_orders"),
        "order_item": ("shop_orders", "order_items"),
        "order_payment": ("shop_orders", "order_payments"),
    },
    "customer_id": {"order_customer": ("shop_orders", "shop_customers")},
    "product_id": {"item_product": ("order_items", "products")},
    "seller_id": {"item_seller": ("order_items", "sellers")},
    "zip_prefix": {
        "customer_zip": ("shop_customers", "geolocation"),
        "seller_zip": ("sellers", "geolocation"),
    },
    "product_category_name": {"product_category": ("products", "category_translation")},
}
_ZIP_COLUMNS = (
    "customer_zip_code_prefix",
    "seller_zip_code_prefix",
    "geolocation_zip_code_prefix",
)


def duplicate_keys(
    tables: Tables, keys: Mapping[str, Sequence[str]] = EXPECTED_KEYS
) -> DataFrame:
    """Count duplicate keys per table, distinguishing exact duplicates from conflicting versions.

    Rows with a null in any key column are counted separately and excluded from the key metrics.
    """
    return union_all(
        _count_duplicate_keys(name, tables[name], key_columns)
        for name, key_columns in keys.items()
    )


def orphan_keys(tables: Tables) -> DataFrame:
    """Count the rows with a null or unmatched key for each foreign key relationship.

    No joins are needed. Relationships on the same join key share one aggregation, which counts
    each table's rows per key value, so a table is scanned once per key column and hot keys are
    partially aggregated before the shuffle.
    """
    zip_renames = dict.fromkeys(_ZIP_COLUMNS, "zip_prefix")
    renamed_tables = {
        name: df.withColumnsRenamed(zip_renames) for name, df in tables.items()
    }
    return union_all(
        _count_orphan_keys(renamed_tables, key, relationships)
        for key, relationships in FOREIGN_KEYS.items()
    )


def prefix_fanout(
    geolocation: DataFrame, customers: DataFrame, raw_orders: DataFrame
) -> DataFrame:
    """Find zip prefixes that span multiple states and measure the resulting join fan-out.

    `extra_rows` is the number of rows the master table would gain if it joined the output of
    `geo_centroid` on zip prefix alone.
    """
    multi_state_prefixes = (
        filter_valid_points(geolocation)
        .groupBy("zip_prefix")
        .agg(F.count_distinct(F.struct("state")).alias("states"))
        .filter(F.col("states") > 1)
    )
    order_counts = raw_orders.filter(is_complete()).groupBy("customer_id").count()
    prefix_counts = (
        customers.join(order_counts, "customer_id", "left")
        .groupBy(F.col("customer_zip_code_prefix").alias("zip_prefix"))
        .agg(F.count("*").alias("customers"), F.sum("count").alias("orders"))
    )
    return (
        multi_state_prefixes.join(prefix_counts, "zip_prefix", "left")
        .fillna(0, ["customers", "orders"])
        .withColumn("extra_rows", F.col("orders") * (F.col("states") - 1))
    )


def _count_duplicate_keys(
    table_name: str, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    key_counts = (
        df.groupBy(df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*key_columns)
        .agg(F.sum("copies").alias("rows"), F.count("*").alias("versions"))
    )
    has_key = reduce(and_, map(F.isnotnull, key_columns))
    row_count = F.col("rows")
    return key_counts.select(
        F.lit(table_name).alias("table_name"),
        F.zeroifnull(F.sum(row_count)).alias("row_count"),
        _sum_where(~has_key, row_count).alias("null_key_rows"),
        F.count_if(has_key).alias("distinct_keys"),
        F.count_if(has_key & (row_count > 1)).alias("repeated_keys"),
        F.count_if(has_key & (F.col("versions") > 1)).alias("conflicting_keys"),
        _sum_where(has_key, row_count - F.col("versions")).alias("copied_rows"),
        F.zeroifnull(F.max(F.when(has_key, row_count))).alias("max_rows_per_key"),
    )


def _count_orphan_keys(
    tables: Tables, key: str, relationships: Mapping[str, tuple[str, str]]
) -> DataFrame:
    table_names = sorted(
        {name for table_pair in relationships.values() for name in table_pair}
    )
    occurrences = union_all(
        tables[name].select(key, F.lit(name).alias("origin")) for name in table_names
    )
    key_counts = occurrences.groupBy(key).agg(
        *[F.count_if(F.col("origin") == name).alias(name) for name in table_names]
    )

    def build_metrics(relationship_name: str, source: str, target: str) -> Column:
        is_orphan = F.isnotnull(key) & (F.col(source) > 0) & (F.col(target) == 0)
        return F.struct(
            F.lit(relationship_name).alias("link_name"),
            F.zeroifnull(F.sum(source)).alias("source_rows"),
            _sum_where(F.isnull(key), F.col(source)).alias("null_rows"),
            _sum_where(is_orphan, F.col(source)).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )

    metrics = F.array(
        *[
            build_metrics(name, *table_pair)
            for name, table_pair in relationships.items()
        ]
    )
    return key_counts.agg(metrics.alias("links")).select(F.inline("links"))


def _sum_where(condition: Column, amount: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, amount)))
