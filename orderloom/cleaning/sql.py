"""DuckDB reference queries for the cleaned tables, used in tests to validate the Spark output."""

from orderloom.functions.sql import (
    round_money,
    money_sum,
    parse_number,
    rounded_mean,
    parse_timestamp,
)

IS_COMPLETE = (
    "order_id IS NOT NULL AND customer_id IS NOT NULL AND order_status IS NOT NULL"
)
# Parquet statistics exclude NaN, so DuckDB may optimize away numeric filters that would reject it.
INSIDE_COUNTRY = """(geolocation_lat + geolocation_lng)::VARCHAR NOT LIKE '%nan'
    AND geolocation_lat BETWEEN -33.75 AND 5.27 AND geolocation_lng BETWEEN -73.99 AND -34.79"""


def _clean_orders_sql(table: str) -> str:
    return f"""
SELECT *,
    CASE WHEN order_status = 'delivered' THEN CAST(
        date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE) AS INT
    ) END AS delivery_days,
    coalesce(
        order_status = 'delivered'
        AND order_delivered_customer_date > order_estimated_delivery_date, false
    ) AS is_late,
    CAST(year(order_purchase_timestamp) AS INT) AS purchase_year,
    CAST(month(order_purchase_timestamp) AS INT) AS purchase_month,
    CAST(dayofweek(order_purchase_timestamp) + 1 AS INT) AS purchase_dow
FROM (
    SELECT * REPLACE (
        lower(trim(order_status, ' ')) AS order_status,
        {parse_timestamp("order_purchase_timestamp")} AS order_purchase_timestamp,
        {parse_timestamp("order_approved_at")} AS order_approved_at,
        {parse_timestamp("order_delivered_carrier_date")} AS order_delivered_carrier_date,
        {parse_timestamp("order_delivered_customer_date")} AS order_delivered_customer_date,
        {parse_timestamp("order_estimated_delivery_date")} AS order_estimated_delivery_date
    )
    FROM {table} WHERE {IS_COMPLETE}
)"""


def _centroids_sql(group_keys: str) -> str:
    return f"""
SELECT * REPLACE (
    array_to_string(
        [upper(word[1]) || lower(word[2:]) FOR word IN string_split(trim(geo_city, ' '), ' ')], ' '
    ) AS geo_city
)
FROM (
    SELECT {group_keys},
        {rounded_mean("geolocation_lat", 6)} AS geo_lat,
        {rounded_mean("geolocation_lng", 6)} AS geo_lng,
        first(geolocation_city ORDER BY named DESC, uses DESC, geolocation_city DESC) AS geo_city
    FROM (
        SELECT *, coalesce(trim(geolocation_city, ' ') <> '', false) AS named,
            count(*) OVER (PARTITION BY {group_keys}, geolocation_city) AS uses
        FROM geolocation WHERE {INSIDE_COUNTRY}
    )
    GROUP BY {group_keys}
)"""


CLEAN_ORDERS = _clean_orders_sql("shop_orders")
CLEAN_ORDER_UPDATES = _clean_orders_sql("order_updates")

LATEST_UPDATES = f"""
SELECT * FROM ({CLEAN_ORDER_UPDATES})
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, update_id DESC) = 1"""

CLEAN_ITEM_LINES = f"""
SELECT * REPLACE (CAST(price AS DOUBLE) AS price, CAST(freight_value AS DOUBLE) AS freight_value),
    {round_money("price + freight_value")} AS item_total
FROM (
    SELECT * REPLACE (
        {parse_timestamp("shipping_limit_date")} AS shipping_limit_date,
        CASE WHEN {parse_number("price")} > 0 THEN {parse_number("price")} END AS price,
        CASE WHEN {parse_number("freight_value")} < 0 THEN 0 ELSE {parse_number("freight_value")} END
            AS freight_value
    )
    FROM order_items
)"""

ITEM_ROLLUP = f"""
SELECT order_id, count(order_item_id) AS item_count,
    {money_sum("price")} AS products_value,
    {money_sum("freight_value")} AS freight_total,
    {money_sum("item_total")} AS order_total,
    list_sort(list_distinct(list(product_id))) AS product_ids,
    list_sort(list_distinct(list(seller_id))) AS seller_ids
FROM ({CLEAN_ITEM_LINES}) GROUP BY order_id"""

CLEAN_PAYMENTS = """
SELECT * REPLACE (
    lower(trim(payment_type, ' ')) AS payment_type,
    CASE WHEN payment_value < 0 THEN 0 ELSE payment_value END AS payment_value
)
FROM order_payments"""

PAYMENT_ROLLUP = f"""
SELECT order_id, {money_sum("payment_value")} AS total_paid,
    list_sort(list_distinct(list(payment_type))) AS payment_types,
    max(payment_installments) AS max_installments,
    count(*) AS payment_count,
    CASE WHEN order_id IS NOT NULL
        THEN first(payment_type ORDER BY uses DESC, payment_type NULLS LAST)
    END AS main_payment_type
FROM (SELECT *, count(*) OVER (PARTITION BY order_id, payment_type) AS uses FROM ({CLEAN_PAYMENTS}))
GROUP BY order_id"""

SCORED_REVIEWS = f"""
SELECT *,
    CASE WHEN review_score >= 4 THEN 'positive' WHEN review_score = 3 THEN 'neutral'
        WHEN review_score <= 2 THEN 'negative' ELSE 'unknown' END AS sentiment
FROM (
    SELECT * REPLACE (
        CASE WHEN {parse_number("review_score")} BETWEEN 1 AND 5
            THEN CAST(floor({parse_number("review_score")}) AS INT) END AS review_score
    ), coalesce(trim(review_comment_message, ' ') <> '', false) AS has_comment
    FROM order_reviews
)"""

CLEAN_REVIEWS = f"""
SELECT order_id, review_score, has_comment, sentiment, review_creation_date
FROM ({SCORED_REVIEWS}) WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY review_creation_date DESC, review_id DESC, review_score DESC, has_comment DESC
) = 1"""

CLEAN_PRODUCTS = """
SELECT product_id,
    coalesce(product_category_name_english, 'unknown') AS product_category_name_english,
    coalesce(product_weight_g, 0) AS product_weight_g,
    TRY_CAST(
        coalesce(product_length_cm::HUGEINT * product_height_cm * product_width_cm, 0) AS BIGINT
    ) AS volume_cm3,
    CASE WHEN product_weight_g > 5000 THEN 'heavy' WHEN product_weight_g > 500 THEN 'medium'
        ELSE 'light' END AS weight_tier,
    coalesce(product_photos_qty, 0) AS product_photos_qty
FROM products LEFT JOIN category_translation USING (product_category_name)"""

GEO_CENTROID = _centroids_sql("geolocation_zip_code_prefix, geolocation_state")

ZIP_LOCATIONS = f"""
SELECT geolocation_zip_code_prefix AS zip_prefix, geo_lat, geo_lng, geo_city
FROM ({_centroids_sql("geolocation_zip_code_prefix")}) WHERE geolocation_zip_code_prefix IS NOT NULL"""

VALID_POINTS = f"""
SELECT geolocation_zip_code_prefix AS zip_prefix, geolocation_lat AS lat, geolocation_lng AS lng,
    geolocation_state AS state
FROM geolocation WHERE {INSIDE_COUNTRY} AND geolocation_zip_code_prefix IS NOT NULL"""

GEO_ENRICHED_CUSTOMERS = f"""
SELECT shop_customers.*, geo_lat, geo_lng, geo_city
FROM shop_customers LEFT JOIN ({ZIP_LOCATIONS}) ON zip_prefix = customer_zip_code_prefix"""

MASTER_TABLE = f"""
SELECT *,
    CASE WHEN order_total >= 500 THEN 'high' WHEN order_total >= 100 THEN 'medium' ELSE 'low' END
        AS revenue_tier,
    round(abs(total_paid - order_total), 2) <= 1 AS payment_match
FROM ({CLEAN_ORDERS})
LEFT JOIN ({ITEM_ROLLUP}) USING (order_id)
LEFT JOIN ({PAYMENT_ROLLUP}) USING (order_id)
LEFT JOIN ({CLEAN_REVIEWS}) USING (order_id)
LEFT JOIN ({GEO_ENRICHED_CUSTOMERS}) USING (customer_id)"""

ITEM_FACTS = f"""
SELECT order_id, order_item_id, product_id, seller_id, price, freight_value, item_total,
    coalesce(product_category_name_english, 'unknown') AS category, weight_tier, seller_state,
    order_purchase_timestamp,
    CAST(year(order_purchase_timestamp) AS INT) AS purchase_year,
    CAST(month(order_purchase_timestamp) AS INT) AS purchase_month
FROM ({CLEAN_ITEM_LINES})
LEFT JOIN ({CLEAN_PRODUCTS}) USING (product_id)
LEFT JOIN sellers USING (seller_id)
LEFT JOIN (
    SELECT order_id, min(order_purchase_timestamp) AS order_purchase_timestamp
    FROM ({CLEAN_ORDERS}) GROUP BY order_id
) USING (order_id)"""
