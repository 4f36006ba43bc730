"""DuckDB SQL reference implementations of the business reports, used to test the Spark versions."""

from orderloom.cleaning.orders import TIME_COLUMNS
from orderloom.cleaning.sql import (
    CLEAN_ITEM_LINES,
    CLEAN_ORDER_UPDATES,
    CLEAN_ORDERS,
    CLEAN_PAYMENTS,
    CLEAN_REVIEWS,
    ITEM_FACTS,
    MASTER_TABLE,
    LATEST_UPDATES,
    SCORED_REVIEWS,
    ZIP_LOCATIONS,
)
from orderloom.functions.sql import (
    great_circle_km,
    round_money,
    money_sum,
    rounded_mean,
)

STATUS_SCORES = f"""
SELECT order_status, count(*) AS orders, {rounded_mean("review_score", 2)} AS avg_score
FROM ({MASTER_TABLE}) GROUP BY order_status"""

MAIN_PAYMENT_TYPES = f"""
SELECT main_payment_type, count(*) AS orders FROM ({MASTER_TABLE}) GROUP BY main_payment_type"""

TOP_STATES = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, customer_state NULLS LAST) AS INT) AS place,
    customer_state, count(*) AS orders,
    {rounded_mean("geo_lat", 4)} AS avg_lat, {rounded_mean("geo_lng", 4)} AS avg_lng
FROM ({MASTER_TABLE}) GROUP BY customer_state QUALIFY place <= 10"""

LATE_RATE = f"""
SELECT count(*) AS total_orders, count(*) FILTER (order_status = 'delivered') AS delivered_orders,
    count(*) FILTER (is_late) AS late_orders,
    100.0 * late_orders / nullif(total_orders, 0) AS late_pct,
    100.0 * late_orders / nullif(delivered_orders, 0) AS late_pct_delivered
FROM ({CLEAN_ORDERS})"""

RANKED_SECTIONS = f"""
WITH statuses AS ({STATUS_SCORES}), sections AS (
    SELECT 'status' AS section, order_status AS label, orders FROM statuses
    UNION ALL BY NAME SELECT 'score' AS section, order_status AS label, orders, avg_score
        FROM statuses
    UNION ALL BY NAME SELECT 'payment' AS section, main_payment_type AS label, orders
        FROM ({MAIN_PAYMENT_TYPES})
    UNION ALL BY NAME SELECT 'state' AS section, customer_state AS label, orders, avg_lat, avg_lng
        FROM ({TOP_STATES})
    UNION ALL BY NAME SELECT 'late' AS section, 'late' AS label, late_orders AS orders, late_pct
        FROM ({LATE_RATE})
)
SELECT section, CAST(row_number() OVER (
        PARTITION BY section
        ORDER BY if(section = 'score', avg_score, orders) DESC NULLS LAST, label NULLS LAST
    ) AS INT) AS place, * EXCLUDE (section)
FROM sections QUALIFY place <= 20"""

DAILY_REVENUE_TREND = f"""
WITH orders AS (
    SELECT order_purchase_timestamp::DATE AS day, CAST(order_total AS DECIMAL(30, 2)) AS value
    FROM ({MASTER_TABLE})
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS purchase_date
    FROM orders
), days AS (
    SELECT purchase_date, count(day) AS orders, coalesce(sum(value), 0) AS value
    FROM calendar LEFT JOIN orders ON day = purchase_date GROUP BY purchase_date
)
SELECT purchase_date, CAST(dayofweek(purchase_date) + 1 AS INT) AS purchase_dow, orders,
    {round_money("value")} AS revenue,
    {round_money("sum(value) OVER (ORDER BY purchase_date ROWS 6 PRECEDING)")} AS revenue_7d,
    {round_money("sum(value) OVER (ORDER BY purchase_date)")} AS revenue_to_date
FROM days"""

REVENUE_CUBE = f"""
SELECT CAST(grouping(customer_state, main_payment_type, revenue_tier) AS INT) AS rolled_up,
    customer_state, main_payment_type, revenue_tier, count(*) AS orders,
    count(*) FILTER (is_late) AS late_orders, coalesce({money_sum("order_total")}, 0) AS revenue
FROM ({MASTER_TABLE})
GROUP BY CUBE (customer_state, main_payment_type, revenue_tier) HAVING count(*) > 0"""

CATEGORY_MONTHLY_REVENUE = f"""
WITH sales AS (
    SELECT category, date_trunc('month', order_purchase_timestamp)::DATE AS month_start,
        count(*) AS units, count(DISTINCT order_id) AS orders, {money_sum("price")} AS revenue,
        sum(price) AS prices
    FROM ({ITEM_FACTS}) WHERE price IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT s.* EXCLUDE (prices),
    s.prices / sum(s.prices) OVER (PARTITION BY s.month_start) AS month_share,
    previous.revenue AS previous_revenue
FROM sales s LEFT JOIN sales previous
    ON previous.category = s.category AND previous.month_start + INTERVAL 1 MONTH = s.month_start"""

_PRODUCT_SALES = f"""
SELECT category, product_id, count(*) AS units, count(DISTINCT seller_id) AS sellers,
    {money_sum("price")} AS revenue
FROM ({ITEM_FACTS}) WHERE product_id IS NOT NULL AND price IS NOT NULL GROUP BY ALL"""

TOP_PRODUCTS_PER_CATEGORY = f"""
SELECT category,
    CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS INT)
        AS place,
    product_id, units, sellers, revenue
FROM ({_PRODUCT_SALES}) QUALIFY place <= 5"""

PRODUCT_REVENUE_CONCENTRATION = f"""
SELECT product_id, revenue, row_number() OVER ranking AS place,
    sum(value) OVER ranking / nullif(sum(value) OVER (), 0) AS cumulative_share,
    sum(value) OVER ranking - value < 0.8 * sum(value) OVER () AS in_core
FROM (SELECT *, CAST(revenue AS DECIMAL(30, 2)) AS value FROM ({_PRODUCT_SALES}))
WINDOW ranking AS (ORDER BY revenue DESC, product_id)"""

INSTALLMENT_MIX = f"""
SELECT payment_type, payment_installments, count(*) AS payments, count(DISTINCT order_id) AS orders,
    {money_sum("payment_value")} AS total_paid, avg(payment_value) AS avg_value,
    count(*) / sum(count(*)) OVER (PARTITION BY payment_type) AS type_share
FROM ({CLEAN_PAYMENTS}) GROUP BY payment_type, payment_installments"""

BUYER_PURCHASES = f"""
SELECT customer_unique_id, order_id, order_purchase_timestamp::DATE AS purchase_date, order_total
FROM ({MASTER_TABLE})
WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL"""

BUYER_RFM = f"""
WITH orders AS (
    SELECT customer_unique_id, order_id, order_total, max(purchase_date) AS day
    FROM ({BUYER_PURCHASES}) GROUP BY ALL
), buyers AS (
    SELECT customer_unique_id, CAST(max(max(day)) OVER () - max(day) AS INT) AS recency_days,
        count(*) AS frequency, coalesce({money_sum("order_total")}, 0) AS monetary
    FROM orders GROUP BY customer_unique_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers"""

COHORT_RETENTION = f"""
WITH purchases AS (
    SELECT customer_unique_id AS buyer, purchase_date,
        date_trunc('month', min(purchase_date) OVER (PARTITION BY buyer))::DATE AS cohort_month
    FROM ({BUYER_PURCHASES})
), cohorts AS (
    SELECT cohort_month, count(DISTINCT buyer) AS cohort_buyers FROM purchases GROUP BY ALL
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, purchase_date) AS INT) AS months_since,
    count(DISTINCT buyer) AS active_buyers, cohort_buyers,
    count(DISTINCT buyer) / cohort_buyers AS retention
FROM purchases JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_buyers"""

DELIVERY_TIME_BY_STATE = f"""
SELECT customer_state, count(*) AS orders, avg(delivery_days) AS avg_days,
    list_sort(list(delivery_days))[(count(*) + 1) // 2] AS median_days,
    list_sort(list(delivery_days))[(9 * count(*) + 9) // 10] AS p90_days,
    avg(is_late::INT) AS late_share
FROM ({MASTER_TABLE}) WHERE delivery_days IS NOT NULL GROUP BY customer_state"""

ORDER_STEP_DURATIONS = f"""
WITH steps AS (
    SELECT purchase_year, purchase_month, unnest(['approval', 'handover', 'transit']) AS step,
        unnest([
            date_diff('second', order_purchase_timestamp, order_approved_at),
            date_diff('second', order_approved_at, order_delivered_carrier_date),
            date_diff('second', order_delivered_carrier_date, order_delivered_customer_date)
        ]) AS seconds
    FROM ({CLEAN_ORDERS})
)
SELECT purchase_year, purchase_month, step, count(*) AS orders,
    list_sort(list(seconds))[(count(*) + 1) // 2] // 3600 AS median_hours,
    list_sort(list(seconds))[(9 * count(*) + 9) // 10] // 3600 AS p90_hours
FROM steps WHERE seconds >= 0 GROUP BY purchase_year, purchase_month, step"""

OPEN_ORDER_BACKLOG = f"""
WITH spans AS (
    SELECT order_purchase_timestamp::DATE AS opens, order_estimated_delivery_date::DATE AS due,
        CASE WHEN order_delivered_customer_date IS NOT NULL
            THEN greatest(order_delivered_customer_date::DATE, opens) END AS closes
    FROM ({CLEAN_ORDERS})
    WHERE order_purchase_timestamp IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
        AND (order_status <> 'delivered' OR order_delivered_customer_date IS NOT NULL)
), calendar AS (
    SELECT unnest(generate_series(min(opens), max(greatest(opens, closes)), INTERVAL 1 DAY))::DATE
        AS day
    FROM spans
)
SELECT day AS backlog_date, count(*) FILTER (opens = day) AS opened,
    count(*) FILTER (closes = day) AS closed,
    count(opens) FILTER (closes IS DISTINCT FROM day) AS open_orders,
    count(opens) FILTER (closes IS DISTINCT FROM day AND due < day) AS overdue_orders
FROM calendar LEFT JOIN spans ON day BETWEEN opens AND coalesce(closes, DATE '9999-12-31')
GROUP BY day"""

FREIGHT_BY_LANE = f"""
SELECT seller_state, customer_state, count(*) AS units,
    coalesce({money_sum("freight_value")}, 0) AS freight_total,
    count(s.geo_lat + c.geo_lat) AS located_units,
    avg({great_circle_km("s.geo_lat", "s.geo_lng", "c.geo_lat", "c.geo_lng")}) AS avg_km
FROM ({CLEAN_ITEM_LINES})
JOIN sellers USING (seller_id)
JOIN (SELECT order_id, min(customer_id) AS customer_id FROM ({CLEAN_ORDERS}) GROUP BY order_id)
    USING (order_id)
JOIN shop_customers USING (customer_id)
LEFT JOIN ({ZIP_LOCATIONS}) s ON s.zip_prefix = seller_zip_code_prefix
LEFT JOIN ({ZIP_LOCATIONS}) c ON c.zip_prefix = customer_zip_code_prefix
GROUP BY seller_state, customer_state"""

SELLER_SCORECARD = f"""
WITH orders AS (
    SELECT order_id, min(order_delivered_carrier_date) AS carrier, bool_or(is_late) AS is_late
    FROM ({CLEAN_ORDERS}) GROUP BY order_id
), by_item AS (
    SELECT seller_id, count(*) AS units, coalesce({money_sum("price")}, 0) AS revenue,
        count(*) FILTER (shipping_limit_date < carrier) AS missed_limits
    FROM ({CLEAN_ITEM_LINES}) LEFT JOIN orders USING (order_id) GROUP BY seller_id
), by_order AS (
    SELECT seller_id, count(order_id) AS orders, count(*) FILTER (is_late) AS late_orders,
        avg(review_score) AS avg_score
    FROM (SELECT DISTINCT seller_id, order_id FROM order_items)
    LEFT JOIN orders USING (order_id) LEFT JOIN ({CLEAN_REVIEWS}) USING (order_id)
    GROUP BY seller_id
)
SELECT seller_id, seller_state, units, revenue, missed_limits, orders, late_orders, avg_score
FROM by_item JOIN by_order USING (seller_id) LEFT JOIN sellers USING (seller_id)"""

SELLER_LATE_RATE_ASOF = f"""
WITH sales AS (
    SELECT seller_id, order_id, min(order_purchase_timestamp) AS purchased_at,
        min(order_delivered_customer_date) FILTER (order_status = 'delivered') AS delivered_at,
        bool_or(is_late) AS is_late
    FROM order_items JOIN ({CLEAN_ORDERS}) USING (order_id) WHERE seller_id IS NOT NULL
    GROUP BY seller_id, order_id
)
SELECT s.seller_id, s.order_id, s.purchased_at, count(earlier.order_id) AS prior_delivered,
    count(*) FILTER (earlier.is_late) AS prior_late, avg(earlier.is_late::INT) AS prior_late_rate
FROM sales s LEFT JOIN sales earlier
    ON earlier.seller_id = s.seller_id AND earlier.delivered_at < s.purchased_at
WHERE s.purchased_at IS NOT NULL GROUP BY ALL"""

REVIEW_SCORE_BY_DELAY = f"""
SELECT CAST(order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS INT)
        AS delay_days,
    count(*) AS orders, count(review_score) AS scored, avg(review_score) AS avg_score,
    avg((review_score <= 2)::INT) AS negative_share
FROM ({MASTER_TABLE}) WHERE order_status = 'delivered' AND delay_days IS NOT NULL GROUP BY ALL"""

REVIEW_TERMS_BY_SENTIMENT = rf"""
WITH words AS (
    SELECT row_no, sentiment,
        unnest(regexp_extract_all(lower(review_comment_message), '\pL+')) AS word
    FROM (SELECT *, row_number() OVER () AS row_no FROM ({SCORED_REVIEWS}))
    WHERE review_score IS NOT NULL
), counts AS (
    SELECT sentiment, word, count(DISTINCT row_no) AS reviews, count(*) AS occurrences
    FROM words GROUP BY ALL
)
SELECT sentiment,
    CAST(row_number() OVER (PARTITION BY sentiment ORDER BY reviews DESC, word) AS INT) AS place,
    word, reviews, occurrences
FROM counts QUALIFY place <= 20"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN bool_or(s.order_id IS NOT NULL AND s.{c} IS DISTINCT FROM u.{c}) THEN '{c}' END"
    for c in sorted(["customer_id", "order_status", *TIME_COLUMNS])
)

ORDER_CHANGE_LOG = f"""
SELECT order_id, update_id,
    CASE WHEN stored_rows = 0 THEN 'insert' WHEN changed_columns = '' THEN 'unchanged'
        ELSE 'update' END AS change_type,
    stored_rows, changed_columns
FROM (
    SELECT u.order_id, update_id, count(s.order_id) AS stored_rows,
        concat_ws(',', {_CHANGED_COLUMNS}) AS changed_columns
    FROM ({LATEST_UPDATES}) u LEFT JOIN ({CLEAN_ORDERS}) s ON s.order_id = u.order_id
    GROUP BY u.order_id, update_id
)"""

ORDER_STATUS_HISTORY = f"""
WITH messages AS (
    SELECT *, order_status IS DISTINCT FROM lag(order_status) OVER (
        PARTITION BY order_id ORDER BY exported_at, update_id
    ) AS changed
    FROM (SELECT DISTINCT * FROM ({CLEAN_ORDER_UPDATES}))
), numbered AS (
    SELECT *, CAST(
        sum(changed::INT) OVER (PARTITION BY order_id ORDER BY exported_at, update_id) AS INT
    ) AS version_no
    FROM messages
)
SELECT order_id, version_no, order_status, min(exported_at) AS valid_from,
    lead(min(exported_at)) OVER (PARTITION BY order_id ORDER BY version_no) AS valid_to,
    valid_to IS NULL AS is_current, count(*) AS updates
FROM numbered GROUP BY order_id, version_no, order_status"""
