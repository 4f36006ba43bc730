"""Row count metrics that track how cleaning affects the raw data."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from orderloom.cleaning.items import clean_item_lines, aggregate_items_by_order
from orderloom.cleaning.locations import geo_centroid, is_inside_country
from orderloom.cleaning.orders import TIME_COLUMNS, clean_orders, is_complete
from orderloom.cleaning.payments import clean_payments, compute_paid_totals
from orderloom.cleaning.products import ENGLISH_CATEGORY, LOCAL_CATEGORY, clean_products
from orderloom.cleaning.reviews import clean_reviews, parse_score
from orderloom.functions.parsing import is_number, parse_as, parse_number, parse_time
from orderloom.operators.joins import skew_aware_join, union_all
from orderloom.quality.profile import row_counts
from orderloom.sources.schemas import INPUT_SCHEMAS, TEXT
from orderloom.sources.tables import Tables

STAGE_INPUTS = {
    "orders": "shop_orders",
    "items": "order_items",
    "payments": "order_payments",
    "reviews": "order_reviews",
    "products": "products",
    "geolocation": "geolocation",
}


def stage_row_counts(tables: Tables) -> DataFrame:
    """Count the input and output rows of each cleaning stage.

    This runs the actual transformations, so the counts cannot drift from the cleaning rules.
    Column pruning limits each stage to the few columns that determine its row count.
    """
    outputs = {
        "orders": clean_orders(tables["shop_orders"]),
        "items": aggregate_items_by_order(clean_item_lines(tables["order_items"])),
        "payments": compute_paid_totals(clean_payments(tables["order_payments"])),
        "reviews": clean_reviews(tables["order_reviews"]),
        "products": clean_products(tables["products"], tables["category_translation"]),
        "geolocation": geo_centroid(tables["geolocation"]),
    }
    inputs = {stage: tables[name] for stage, name in STAGE_INPUTS.items()}
    input_counts = row_counts(inputs).toDF("stage", "rows_in")
    return input_counts.join(row_counts(outputs).toDF("stage", "rows_out"), "stage")


def count_unparseable_values(string_tables: Tables) -> DataFrame:
    """Count the values in each non-string CSV column that fail to parse as its declared type."""

    def is_unparseable(field: StructField) -> Column:
        return (
            F.isnotnull(field.name)
            & parse_as(F.col(field.name), field.dataType).isNull()
        )

    rules_by_table = {
        name: {
            field.name: is_unparseable(field)
            for field in schema
            if field.dataType != TEXT
        }
        for name, schema in INPUT_SCHEMAS.items()
    }
    counts = union_all(
        _count_rule_matches(string_tables[name], **rules)
        for name, rules in rules_by_table.items()
        if rules
    )
    return counts.toDF("column_name", "row_count", "unreadable")


def rule_counts(tables: Tables) -> DataFrame:
    """Count the raw rows each cleaning rule drops, nulls, clamps or fills in one scan per table."""
    price = F.col("price")
    score = F.col("review_score")
    malformed_times = [
        F.isnotnull(c) & parse_time(F.col(c)).isNull() for c in TIME_COLUMNS
    ]
    return union_all(
        [
            _count_rule_matches(
                tables["shop_orders"],
                order_dropped=~is_complete(),
                order_time_malformed=reduce(or_, malformed_times),
            ),
            _count_rule_matches(
                tables["order_items"],
                price_unreadable=~is_number(price),
                price_not_positive=parse_number(price) <= 0,
                freight_negative=parse_number(F.col("freight_value")) < 0,
            ),
            _count_rule_matches(
                tables["order_payments"], payment_negative=F.col("payment_value") < 0
            ),
            _count_rule_matches(
                tables["order_reviews"],
                score_invalid=score.isNotNull() & parse_score(score).isNull(),
            ),
            _count_rule_matches(
                skew_aware_join(
                    tables["products"], tables["category_translation"], LOCAL_CATEGORY
                ),
                category_missing=F.isnull(LOCAL_CATEGORY),
                category_untranslated=F.isnotnull(LOCAL_CATEGORY)
                & F.isnull(ENGLISH_CATEGORY),
            ),
            _count_rule_matches(
                tables["geolocation"],
                point_dropped=~is_inside_country().eqNullSafe(True),
            ),
        ]
    )


def _count_rule_matches(rows: DataFrame, **rules: Column) -> DataFrame:
    counts = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count("*").alias("rows_checked"),
            F.count_if(condition).alias("rows_hit"),
        )
        for name, condition in rules.items()
    ]
    return rows.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))
