"""Declared schemas of the raw exports.

IDs and zip prefixes are strings to preserve leading zeros. Order timestamps, prices and scores are
strings because the exports contain malformed values. The cleaning step parses these columns,
counts the malformed values and sets them to null.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
TEXT_LIST = ArrayType(TEXT)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ORDER_COLUMNS = dict(
    order_id=TEXT,
    customer_id=TEXT,
    order_status=TEXT,
    order_purchase_timestamp=TEXT,
    order_approved_at=TEXT,
    order_delivered_carrier_date=TEXT,
    order_delivered_customer_date=TEXT,
    order_estimated_delivery_date=TEXT,
)

# The nine inputs that the daily run requires.
INPUT_SCHEMAS = {
    "shop_orders": schema_of(**_ORDER_COLUMNS),
    "order_items": schema_of(
        order_id=TEXT,
        order_item_id=INTEGER,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TEXT,
        price=TEXT,
        freight_value=TEXT,
    ),
    "order_payments": schema_of(
        order_id=TEXT,
        payment_sequential=INTEGER,
        payment_type=TEXT,
        payment_installments=INTEGER,
        payment_value=DOUBLE,
    ),
    "order_reviews": schema_of(
        review_id=TEXT,
        order_id=TEXT,
        review_score=TEXT,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TIME,
        review_answer_timestamp=TIME,
    ),
    "shop_customers": schema_of(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    # The "lenght" misspelling in two column names matches the source export.
    "products": schema_of(
        product_id=TEXT,
        product_category_name=TEXT,
        product_name_lenght=INTEGER,
        product_description_lenght=INTEGER,
        product_photos_qty=INTEGER,
        product_weight_g=INTEGER,
        product_length_cm=INTEGER,
        product_height_cm=INTEGER,
        product_width_cm=INTEGER,
    ),
    "sellers": schema_of(
        seller_id=TEXT, seller_zip_code_prefix=TEXT, seller_city=TEXT, seller_state=TEXT
    ),
    "geolocation": schema_of(
        geolocation_zip_code_prefix=TEXT,
        geolocation_lat=DOUBLE,
        geolocation_lng=DOUBLE,
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
    "category_translation": schema_of(
        product_category_name=TEXT, product_category_name_english=TEXT
    ),
}

SCHEMAS = {
    **INPUT_SCHEMAS,
    "order_updates": schema_of(update_id=LONG, exported_at=TIME, **_ORDER_COLUMNS),
    "item_csv_lines": schema_of(line_id=LONG, file_name=TEXT, line_text=TEXT),
    "job_runs": schema_of(
        run_id=LONG, run_date=DATE, attempt=INTEGER, metrics_json=TEXT
    ),
}
