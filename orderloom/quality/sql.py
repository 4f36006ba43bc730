"""DuckDB reference queries for the quality reports, used in tests to verify the Spark results."""

from orderloom.cleaning.master import MASTER_SCHEMA
from orderloom.cleaning.sql import (
    CLEAN_ORDERS,
    CLEAN_PRODUCTS,
    CLEAN_REVIEWS,
    GEO_CENTROID,
    INSIDE_COUNTRY,
    IS_COMPLETE,
    ITEM_ROLLUP,
    MASTER_TABLE,
    PAYMENT_ROLLUP,
    VALID_POINTS,
)
from orderloom.functions.sql import parse_number, parse_timestamp
from orderloom.sources.schemas import INPUT_SCHEMAS


def _missing_values(table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
    {len(columns)} AS column_count,
    count(*) FILTER (coalesce({column}::VARCHAR, '') = '') AS null_count,
    count(*) FILTER (regexp_full_match({column}::VARCHAR, ' +')) AS blank_count,
    100.0 * null_count / nullif(row_count, 0) AS null_pct
FROM {table}""" for column in columns)


INPUT_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in INPUT_SCHEMAS
)

INPUT_NULL_PROFILE = " UNION ALL ".join(
    _missing_values(table, schema.names) for table, schema in INPUT_SCHEMAS.items()
)

MASTER_NULL_PROFILE = f"""
WITH master_table AS MATERIALIZED ({MASTER_TABLE})
{_missing_values("master_table", MASTER_SCHEMA.names)}"""

SOURCE_DISTRIBUTIONS = " UNION ALL ".join(
    f"""
SELECT '{column}' AS report,
    CAST(row_number() OVER (ORDER BY count(*) DESC, {column} NULLS LAST) AS INT) AS place,
    {column} AS label, count(*) AS row_count
FROM {table} GROUP BY {column} QUALIFY place <= {max_rank}"""
    for table, column, max_rank in [
        ("shop_orders", "order_status", 20),
        ("order_payments", "payment_type", 20),
        ("order_reviews", "review_score", 20),
        ("shop_customers", "customer_state", 5),
        ("geolocation", "geolocation_state", 10),
        ("products", "product_category_name", 5),
        ("sellers", "seller_state", 5),
    ]
)

STAGE_ROW_COUNTS = " UNION ALL ".join(
    f"""
SELECT '{stage}' AS stage, (SELECT count(*) FROM {table}) AS rows_in, count(*) AS rows_out
FROM ({stage_query})"""
    for stage, table, stage_query in [
        ("orders", "shop_orders", CLEAN_ORDERS),
        ("items", "order_items", ITEM_ROLLUP),
        ("payments", "order_payments", PAYMENT_ROLLUP),
        ("reviews", "order_reviews", CLEAN_REVIEWS),
        ("products", "products", CLEAN_PRODUCTS),
        ("geolocation", "geolocation", GEO_CENTROID),
    ]
)

_MALFORMED_TIME = " OR ".join(
    f"({column} IS NOT NULL AND {parse_timestamp(column)} IS NULL)"
    for column in INPUT_SCHEMAS["shop_orders"].names[3:]
)
_INVALID_SCORE = f"review_score IS NOT NULL AND ({parse_number('review_score')} BETWEEN 1 AND 5) IS NOT TRUE"
_UNTRANSLATED = """product_category_name IS NOT NULL AND product_category_name NOT IN (
    SELECT product_category_name FROM category_translation
    WHERE product_category_name_english IS NOT NULL
)"""

CLEANING_RULE_COUNTS = " UNION ALL ".join(
    f"""
SELECT '{rule}' AS rule_name, count(*) AS rows_checked, count(*) FILTER ({condition}) AS rows_hit
FROM {table}"""
    for rule, table, condition in [
        ("order_dropped", "shop_orders", f"NOT ({IS_COMPLETE})"),
        ("order_time_malformed", "shop_orders", _MALFORMED_TIME),
        (
            "price_unreadable",
            "order_items",
            f"price IS NOT NULL AND {parse_number('price')} IS NULL",
        ),
        ("price_not_positive", "order_items", f"{parse_number('price')} <= 0"),
        ("freight_negative", "order_items", f"{parse_number('freight_value')} < 0"),
        ("payment_negative", "order_payments", "payment_value < 0"),
        ("score_invalid", "order_reviews", _INVALID_SCORE),
        ("category_missing", "products", "product_category_name IS NULL"),
        ("category_untranslated", "products", _UNTRANSLATED),
        ("point_dropped", "geolocation", f"({INSIDE_COUNTRY}) IS NOT TRUE"),
    ]
)

DUPLICATE_KEY_AUDIT = " UNION ALL ".join(
    f"""(
WITH keyed AS (SELECT * FROM {table} WHERE {" AND ".join(f"{k} IS NOT NULL" for k in key_columns)}),
    versions AS (SELECT DISTINCT * FROM keyed),
    key_rows AS (SELECT count(*) AS n FROM keyed GROUP BY {", ".join(key_columns)}),
    key_versions AS (SELECT count(*) AS n FROM versions GROUP BY {", ".join(key_columns)})
SELECT '{table}' AS table_name,
    (SELECT count(*) FROM {table}) AS row_count,
    (SELECT count(*) FROM {table}) - (SELECT count(*) FROM keyed) AS null_key_rows,
    (SELECT count(*) FROM key_rows) AS distinct_keys,
    (SELECT count(*) FROM key_rows WHERE n > 1) AS repeated_keys,
    (SELECT count(*) FROM key_versions WHERE n > 1) AS conflicting_keys,
    (SELECT count(*) FROM keyed) - (SELECT count(*) FROM versions) AS copied_rows,
    (SELECT coalesce(max(n), 0) FROM key_rows) AS max_rows_per_key
)"""
    for table, key_columns in [
        ("shop_orders", ["order_id"]),
        ("order_items", ["order_id", "order_item_id"]),
        ("order_payments", ["order_id", "payment_sequential"]),
        ("order_reviews", ["order_id"]),
        ("geolocation", ["geolocation_zip_code_prefix"]),
    ]
)

_POINT_PREFIXES = "geolocation_zip_code_prefix FROM geolocation"

ORPHAN_KEY_AUDIT = " UNION ALL ".join(
    f"""
SELECT '{relationship_name}' AS link_name, count(*) AS source_rows, count(*) - count(s.k) AS null_rows,
    count(s.k) FILTER (t.k IS NULL) AS orphan_rows,
    count(DISTINCT s.k) FILTER (t.k IS NULL) AS orphan_keys
FROM (SELECT {source}) s(k) LEFT JOIN (SELECT DISTINCT {target}) t(k) ON s.k = t.k"""
    for relationship_name, source, target in [
        ("item_order", "order_id FROM order_items", "order_id FROM shop_orders"),
        ("payment_order", "order_id FROM order_payments", "order_id FROM shop_orders"),
        ("review_order", "order_id FROM order_reviews", "order_id FROM shop_orders"),
        ("order_item", "order_id FROM shop_orders", "order_id FROM order_items"),
        ("order_payment", "order_id FROM shop_orders", "order_id FROM order_payments"),
        (
            "order_customer",
            "customer_id FROM shop_orders",
            "customer_id FROM shop_customers",
        ),
        ("item_product", "product_id FROM order_items", "product_id FROM products"),
        ("item_seller", "seller_id FROM order_items", "seller_id FROM sellers"),
        (
            "customer_zip",
            "customer_zip_code_prefix FROM shop_customers",
            _POINT_PREFIXES,
        ),
        ("seller_zip", "seller_zip_code_prefix FROM sellers", _POINT_PREFIXES),
        (
            "product_category",
            "product_category_name FROM products",
            "product_category_name FROM category_translation",
        ),
    ]
)

JOIN_FANOUT_CHECK = f"""
WITH states AS (
    SELECT zip_prefix, count(*) AS states
    FROM (SELECT DISTINCT zip_prefix, state FROM ({VALID_POINTS}))
    GROUP BY zip_prefix HAVING count(*) > 1
)
SELECT zip_prefix, states, count(DISTINCT customer_id) AS customers, count(order_id) AS orders,
    count(order_id) * (states - 1) AS extra_rows
FROM states
LEFT JOIN shop_customers ON zip_prefix = customer_zip_code_prefix
LEFT JOIN ({CLEAN_ORDERS}) USING (customer_id)
GROUP BY zip_prefix, states"""

ORDER_TIMELINE_CHECK = f"""
WITH orders(order_id, customer_id, status, purchase, approval, carrier, delivery)
    AS ({CLEAN_ORDERS})
SELECT order_id, problem, count(*) AS rows_hit FROM (
    SELECT order_id, 'no_purchase_time' AS problem FROM orders WHERE purchase IS NULL
    UNION ALL SELECT order_id, 'approved_before_purchase' FROM orders WHERE approval < purchase
    UNION ALL SELECT order_id, 'carrier_before_approval' FROM orders WHERE carrier < approval
    UNION ALL SELECT order_id, 'delivered_before_carrier' FROM orders WHERE delivery < carrier
    UNION ALL SELECT order_id, 'delivered_before_purchase' FROM orders WHERE delivery < purchase
    UNION ALL SELECT order_id, 'delivered_without_time' FROM orders
        WHERE status = 'delivered' AND delivery IS NULL
    UNION ALL SELECT order_id, 'time_without_delivered' FROM orders
        WHERE status <> 'delivered' AND delivery IS NOT NULL
) GROUP BY order_id, problem"""

PAYMENT_RECONCILIATION = f"""
SELECT order_id, order_total, total_paid, round(total_paid - order_total, 2) AS difference,
    CASE WHEN order_total IS NULL THEN 'no_total' WHEN total_paid IS NULL THEN 'no_payment'
        WHEN difference > 1 THEN 'overpaid' WHEN difference < -1 THEN 'underpaid' END AS finding
FROM ({ITEM_ROLLUP}) FULL JOIN ({PAYMENT_ROLLUP}) USING (order_id)
WHERE order_id IS NOT NULL AND finding IS NOT NULL"""

_CHECKED_RUNS = """
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(metrics_json) THEN metrics_json::JSON END AS m FROM job_runs
), checked AS (
    SELECT *,
        CASE WHEN metrics_json IS NULL THEN 'missing'
            WHEN json_type(m) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN (m ->> 'status') = 'SUCCESS' THEN 'passed' ELSE 'failed' END AS verdict,
        CASE WHEN verdict = 'passed' THEN m END AS passed
    FROM parsed
)
SELECT *,
    CASE WHEN json_type(passed, 'total_records') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND TRY_CAST(passed -> 'total_records' AS DOUBLE) % 1 = 0
        THEN TRY_CAST(passed -> 'total_records' AS BIGINT) END AS total_records,
    CASE WHEN json_type(passed, 'duration_seconds') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN TRY_CAST(passed -> 'duration_seconds' AS DOUBLE) END AS duration_seconds,
    CASE WHEN json_type(passed, 'output_path') = 'VARCHAR' THEN passed ->> 'output_path' END
        AS output_path,
    passed ->> 'job_run_at' AS job_run_at
FROM checked"""

METRICS_GATE = f"""
SELECT run_id, run_date, verdict, total_records, duration_seconds,
    CASE WHEN verdict = 'passed' THEN starts_with(job_run_at, run_date::VARCHAR) IS NOT TRUE END
        AS is_stale
FROM ({_CHECKED_RUNS})"""

RUN_SUMMARY = f"""
SELECT run_date, count(*) OVER (PARTITION BY run_date) AS attempts, verdict = 'passed' AS completed,
    total_records, duration_seconds, output_path
FROM ({_CHECKED_RUNS})
QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY attempt DESC, run_id DESC) = 1"""

DAILY_VOLUME = f"""
WITH purchases AS (
    SELECT order_purchase_timestamp::DATE AS purchase_date, order_id FROM ({CLEAN_ORDERS})
), days AS (
    SELECT purchase_date, count(order_id) AS orders
    FROM (
        SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE
            AS purchase_date
        FROM purchases
    ) LEFT JOIN purchases USING (purchase_date) GROUP BY purchase_date
)
SELECT *,
    CASE WHEN usual_orders IS NULL THEN NULL
        WHEN abs(sqrt(orders) - sqrt(usual_orders)) < 2 THEN 'usual'
        WHEN 2 * orders >= 3 * usual_orders THEN 'surge'
        WHEN 3 * orders <= 2 * usual_orders THEN 'drop' ELSE 'usual' END AS finding
FROM (
    SELECT *, (
        SELECT CASE WHEN count(*) = 5 THEN median(earlier.orders)::BIGINT END FROM days earlier
        WHERE days.purchase_date - earlier.purchase_date IN (7, 14, 21, 28, 35)
    ) AS usual_orders
    FROM days
)"""

ENRICHMENT_GAPS = f"""
SELECT purchase_year, purchase_month, count(*) AS orders,
    orders - count(product_ids) AS without_items, orders - count(payment_types) AS without_payments,
    orders - count(has_comment) AS without_review,
    orders - count(customer_unique_id) AS without_buyer, orders - count(geo_lng) AS without_location
FROM ({MASTER_TABLE}) GROUP BY purchase_year, purchase_month"""
