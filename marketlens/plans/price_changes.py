"""The price of each sold item beside that of the same product's previous sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.timestamps import parse_timestamp
from marketlens.operators.series import with_previous
from marketlens.plans.fact_sql import parsed_ts
from marketlens.sources.raw import read_raw_table


def price_changes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per item with the time and price of the product's last sale strictly before it, whoever sold it.

    Among several items sold at that time, the first by order and item number counts. Items bought at the same
    time have the same previous sale. Items whose purchase time is unknown are left out.
    """
    times = orders.select("order_id", parse_timestamp("order_purchase_timestamp").alias("order_purchase_timestamp")).distinct()
    sales = items.select("order_id", "order_item_id", "product_id", "price").distinct().join(
        times.where("order_purchase_timestamp IS NOT NULL"), "order_id"
    )
    first = F.min_by("price", F.struct("order_id", "order_item_id"))
    moments = sales.groupBy("product_id", "order_purchase_timestamp").agg(first.alias("price"))
    moments = moments.withColumn("sale", F.struct("order_purchase_timestamp", "price"))
    moments = with_previous(moments, "product_id", "order_purchase_timestamp", "sale", "previous")
    found = sales.join(moments.drop("price", "sale"), ["product_id", "order_purchase_timestamp"], "left")
    return found.select(
        "order_id", "order_item_id", "product_id", "order_purchase_timestamp", "price",
        F.col("previous.order_purchase_timestamp").alias("previous_purchase"),
        F.col("previous.price").alias("previous_price"),
        F.try_divide("price", F.col("previous.price")).alias("price_ratio"),
    )


def item_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's price against the product's previous sale."""
    return price_changes(read_raw_table(spark, data_dir, "shop_orders"), read_raw_table(spark, data_dir, "order_items"))


ITEM_PRICE_CHANGES_SQL = f"""
WITH sales AS (
  SELECT DISTINCT i.order_id, order_item_id, product_id, price, t AS order_purchase_timestamp FROM order_items i
  JOIN (SELECT DISTINCT order_id, {parsed_ts('order_purchase_timestamp')} AS t FROM shop_orders) o USING (order_id)
  WHERE t IS NOT NULL),
moments AS (SELECT product_id, order_purchase_timestamp AS sold, arg_min(price, row(order_id, order_item_id)) AS price
            FROM sales GROUP BY 1, 2)
SELECT order_id, order_item_id, s.product_id, order_purchase_timestamp, s.price, sold AS previous_purchase,
       m.price AS previous_price, s.price / nullif(m.price, 0) AS price_ratio
FROM sales s ASOF LEFT JOIN moments m ON s.product_id = m.product_id AND s.order_purchase_timestamp > m.sold
"""
