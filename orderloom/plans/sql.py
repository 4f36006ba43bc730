"""DuckDB reference queries for the job outputs, which the tests compare with the Spark results."""

from orderloom.cleaning.sql import (
    CLEAN_ORDER_UPDATES,
    CLEAN_ORDERS,
    CLEAN_REVIEWS,
    IS_COMPLETE,
    ITEM_ROLLUP,
    LATEST_UPDATES,
    PAYMENT_ROLLUP,
)
from orderloom.functions.sql import parse_number, parse_timestamp

REJECTED_ORDERS = f"""
SELECT *, concat_ws(
    ',',
    CASE WHEN order_id IS NULL THEN 'order_id' END,
    CASE WHEN customer_id IS NULL THEN 'customer_id' END,
    CASE WHEN order_status IS NULL THEN 'order_status' END
) AS missing_fields
FROM shop_orders WHERE NOT ({IS_COMPLETE})"""

_HEADER = "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value"
_LINE = "^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 7) + "$"

ITEM_CSV_QUARANTINE = f"""
WITH split AS (
    SELECT *, list_transform(
        [{", ".join(f"regexp_extract(line_text, '{_LINE}', {group})" for group in range(1, 8))}],
        lambda t: nullif(CASE WHEN t LIKE '"%' THEN replace(t[2:-2], '""', '"') ELSE t END, '')
    ) AS f
    FROM item_csv_lines
), parsed AS (
    SELECT line_id, f[1] AS order_id,
        CASE WHEN regexp_full_match(f[2], ' *[+-]?[0-9]+ *') THEN TRY_CAST(f[2] AS INT) END
            AS order_item_id,
        f[3] AS product_id, f[4] AS seller_id, {parse_timestamp("f[5]")} AS shipping_limit_date,
        {parse_number("f[6]")}::DOUBLE AS price, {parse_number("f[7]")}::DOUBLE AS freight_value,
        CASE WHEN coalesce(trim(line_text, ' '), '') = '' THEN 'blank'
            WHEN line_text = '{_HEADER}' THEN 'header'
            WHEN NOT regexp_full_match(line_text, '{_LINE}') THEN 'bad_shape'
            WHEN (f[2] IS NOT NULL AND order_item_id IS NULL)
                OR (f[5] IS NOT NULL AND shipping_limit_date IS NULL)
                OR (f[6] IS NOT NULL AND price IS NULL)
                OR (f[7] IS NOT NULL AND freight_value IS NULL) THEN 'bad_value'
            ELSE 'ok' END AS verdict
    FROM split
)
SELECT line.line_id, line.verdict, good.* EXCLUDE (line_id, verdict)
FROM parsed line LEFT JOIN parsed good ON good.line_id = line.line_id AND good.verdict = 'ok'"""

UPDATED_ORDERS = f"""
SELECT * FROM ({CLEAN_ORDERS}) ANTI JOIN ({LATEST_UPDATES}) USING (order_id)
UNION ALL BY NAME SELECT * FROM ({LATEST_UPDATES})"""

MASTER_UPSERT = f"""
SELECT order_id, customer_id, order_status, order_purchase_timestamp, delivery_days, is_late,
    purchase_year, purchase_month, order_total, total_paid, review_score, customer_state, update_id
FROM ({UPDATED_ORDERS})
LEFT JOIN ({ITEM_ROLLUP}) USING (order_id)
LEFT JOIN ({PAYMENT_ROLLUP}) USING (order_id)
LEFT JOIN ({CLEAN_REVIEWS}) USING (order_id)
LEFT JOIN shop_customers USING (customer_id)"""

WATERMARK_ADVANCE = f"""
WITH messages AS (
    SELECT DISTINCT update_id, exported_at::DATE AS run_date, order_purchase_timestamp AS purchased
    FROM ({CLEAN_ORDER_UPDATES})
), runs AS (
    SELECT run_date, greatest(
        (SELECT max(order_purchase_timestamp) FROM ({CLEAN_ORDERS})),
        (SELECT max(purchased) FROM messages WHERE messages.run_date < days.run_date)
    ) AS watermark_before
    FROM (SELECT DISTINCT run_date FROM messages) days
)
SELECT run_date, watermark_before,
    count(purchased) FILTER (watermark_before IS NULL OR purchased > watermark_before) AS passed,
    count(*) FILTER (purchased <= watermark_before) AS missed,
    count(*) FILTER (purchased IS NULL) AS undated,
    greatest(watermark_before, max(purchased)) AS watermark_after
FROM runs JOIN messages USING (run_date) GROUP BY run_date, watermark_before"""
