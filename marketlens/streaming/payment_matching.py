"""Match orders with their payments as both stream in.

A streaming outer join reports an order without payments only once its watermark has passed, and
never takes that back. Here both streams feed one aggregate per order instead, whose row is
written again whenever either side adds something. So an order is matched however late its other
side arrives. The state keeps one row per order and one key per payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.timestamps import parse_timestamp
from marketlens.plans.fact_sql import parsed_ts
from marketlens.session import dataset_token, work_dir
from marketlens.streaming.common import latest_rows, read_stream, run_updates

SCHEMA = "order_id string, is_order boolean, order_purchase_timestamp timestamp_ntz, payments bigint, total_paid double"


def matched(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order id of either stream: whether there is an order, and its payments, repeated rows counted once."""
    orders = orders.select("order_id", parse_timestamp("order_purchase_timestamp").alias("order_purchase_timestamp"))
    both = orders.unionByName(payments.select("order_id", "payment_sequential", "payment_value"), allowMissingColumns=True)
    # Only rows of orders lack the number of a payment.
    return both.dropDuplicates(["order_id", "payment_sequential"]).groupBy("order_id").agg(
        F.bool_or(F.col("payment_sequential").isNull()).alias("is_order"),
        F.max("order_purchase_timestamp").alias("order_purchase_timestamp"),
        F.count("payment_sequential").alias("payments"),
        F.coalesce(F.sum("payment_value"), F.lit(0.0)).alias("total_paid"),
    )


def payment_matching_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream orders and payments, and return each order id as paid, unpaid or without an order."""
    out = (output_dir or f"{work_dir(spark)}/marketlens/payment-stream-{dataset_token(spark, data_dir)}").rstrip("/")
    sides = [read_stream(spark, data_dir, t, files_per_batch) for t in ("shop_orders", "order_payments")]
    run_updates(matched(*sides), out, "orders")
    match = F.when(~F.col("is_order"), "no_order").when(F.col("payments") > 0, "paid").otherwise("unpaid")
    rows = latest_rows(spark, f"{out}/orders", SCHEMA, "order_id")
    return rows.select("order_id", match.alias("match"), "order_purchase_timestamp", "payments", "total_paid")


PAYMENT_MATCHING_STREAM_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, {parsed_ts('order_purchase_timestamp')} AS t FROM shop_orders),
p AS (SELECT order_id, count(*) AS n, sum(payment_value) AS v
      FROM (SELECT DISTINCT order_id, payment_sequential, payment_value FROM order_payments) GROUP BY 1)
SELECT coalesce(o.order_id, p.order_id) AS order_id,
       CASE WHEN o.order_id IS NULL THEN 'no_order' WHEN n > 0 THEN 'paid' ELSE 'unpaid' END AS match,
       t AS order_purchase_timestamp, coalesce(n, 0) AS payments, coalesce(v, 0.0) AS total_paid
FROM o FULL JOIN p ON o.order_id = p.order_id
"""
