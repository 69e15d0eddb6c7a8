"""Products that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import materialize
from marketlens.sources.raw import read_raw_table


def bundles(items: DataFrame) -> DataFrame:
    """Each pair of products that an order has, with the orders that have both, and their lift.

    A product counts once per order. A lift of 1 means that the two meet as often as by chance.
    """
    contents = materialize(items.select("order_id", "product_id").distinct(), "order-contents")
    counts = contents.groupBy("product_id").agg(F.count("*").alias("orders"))
    total = contents.agg(F.count_distinct("order_id").alias("n"))
    a = contents.select("order_id", F.col("product_id").alias("product_a"))
    b = contents.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b")
    found = pairs.agg(F.count("*").alias("orders_together"))
    for side in "ab":
        found = found.join(counts.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    lift = F.col("orders_together").cast("double") * F.col("n") / (F.col("orders_a") * F.col("orders_b"))
    return found.crossJoin(F.broadcast(total)).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")
    )


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that customers order together, for cross-selling."""
    return bundles(read_raw_table(spark, data_dir, "order_items"))


PRODUCT_BUNDLES_SQL = """
WITH c AS (SELECT DISTINCT order_id, product_id FROM order_items),
n AS (SELECT product_id, count(*) AS orders FROM c GROUP BY 1),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
      FROM c a JOIN c b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, x.orders AS orders_a, y.orders AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM c) / (x.orders * y.orders) AS lift
FROM p JOIN n x ON product_a = x.product_id JOIN n y ON product_b = y.product_id
"""
