"""DuckDB reference SQL for the graph queries, used by the tests to validate the Spark results."""

_BASKET_ITEMS = """
SELECT DISTINCT order_id, product_id FROM order_items
WHERE order_id IS NOT NULL AND product_id IS NOT NULL"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH contents AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM ({_BASKET_ITEMS}))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
    a.orders AS orders_a, b.orders AS orders_b,
    count(*) / a.orders AS confidence_ab, count(*) / b.orders AS confidence_ba,
    (SELECT count(DISTINCT order_id) FROM contents) * count(*) / (a.orders * b.orders) AS lift
FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders HAVING count(*) >= 2"""

_PAGERANK_STEPS = "".join(f""", scores_{step + 1} AS (
    SELECT links.product_id, count(*) AS neighbours,
        0.15 / (SELECT count(*) FROM scores_0) + 0.85 * sum(score / s.neighbours) AS score
    FROM links JOIN scores_{step} s ON s.product_id = neighbour GROUP BY links.product_id
)""" for step in range(10))

PRODUCT_COPURCHASE_RANK = f"""
WITH links AS MATERIALIZED (
    SELECT DISTINCT a.product_id, b.product_id AS neighbour
    FROM ({_BASKET_ITEMS}) a JOIN ({_BASKET_ITEMS}) b
        ON a.order_id = b.order_id AND a.product_id <> b.product_id
), scores_0 AS MATERIALIZED (
    SELECT product_id, count(*) AS neighbours, 1 / count(*) OVER () AS score
    FROM links GROUP BY product_id
){_PAGERANK_STEPS}
SELECT * FROM scores_10"""

SELLER_CATALOG_COMPONENTS = """
WITH RECURSIVE offers AS (
    SELECT DISTINCT product_id, seller_id FROM order_items WHERE seller_id IS NOT NULL
), links AS MATERIALIZED (
    SELECT DISTINCT a.seller_id, b.seller_id AS rival FROM offers a JOIN offers b USING (product_id)
), reached(origin, seller_id) AS (
    SELECT seller_id, seller_id FROM offers
    UNION SELECT origin, rival FROM reached JOIN links USING (seller_id) WHERE rival > origin
)
SELECT seller_id, min(origin) AS market_id, count(*) OVER (PARTITION BY min(origin)) AS market_size
FROM reached GROUP BY seller_id"""
