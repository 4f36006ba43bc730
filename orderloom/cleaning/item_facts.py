"""Item fact table: order dates plus the product and seller attributes not in the master table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderloom.cleaning.items import clean_item_lines
from orderloom.cleaning.orders import (
    PURCHASED,
    clean_orders,
    purchase_month,
    get_purchase_times,
)
from orderloom.cleaning.products import clean_products, with_category
from orderloom.operators.joins import find_hot_keys, join_unique, skew_aware_join
from orderloom.sources.tables import Tables


def build_item_facts(tables: Tables) -> DataFrame:
    """Return exactly one row per raw item, even if its order is duplicated or missing."""
    products = clean_products(tables["products"], tables["category_translation"])
    facts = with_category(
        clean_item_lines(tables["order_items"]), products, "weight_tier"
    )
    facts = skew_aware_join(facts, tables["sellers"], "seller_id")
    purchase_times = get_purchase_times(clean_orders(tables["shop_orders"]))
    hot_keys = find_hot_keys(tables["order_items"], "order_id")
    facts = join_unique(facts, [purchase_times], "order_id", hot_keys)
    return facts.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        "item_total",
        "category",
        "weight_tier",
        "seller_state",
        PURCHASED,
    ).withColumns(purchase_month())
