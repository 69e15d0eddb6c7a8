"""Periods in which a buyer keeps ordering, from a stream of orders.

Purchases of one day always belong to the same period, so the stream only keeps a row per buyer
and day, however many orders a buyer has. Periods are put together from these rows when they are
read: an order that arrives late can still extend a period or join two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.timestamps import parse_timestamp
from marketlens.plans.fact_sql import parsed_ts
from marketlens.session import dataset_token, materialize, release, work_dir
from marketlens.sources.raw import read_raw_table
from marketlens.streaming.common import latest_rows, read_stream, run_updates

SCHEMA = (
    "customer_unique_id string, day date, period_start timestamp_ntz, period_end timestamp_ntz, orders bigint, revenue double"
)


def periods(days: DataFrame, gap_days: int = 90) -> DataFrame:
    """Join a buyer's days into periods: a gap of more than ``gap_days`` between two purchases starts a new one."""
    by_day = Window.partitionBy("customer_unique_id").orderBy("day")
    limit = F.lag("period_end").over(by_day) + F.make_interval(days=F.lit(gap_days))
    starts = F.coalesce((F.col("period_start") > limit).cast("int"), F.lit(1))
    numbered = days.withColumn("starts", starts).withColumn("period", F.sum("starts").over(by_day))
    return numbered.groupBy("customer_unique_id", "period").agg(
        F.min("period_start").alias("period_start"), F.max("period_end").alias("period_end"),
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"),
    ).drop("period")


def buyer_active_periods_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream orders and return each buyer's active periods, which end with 90 days without a purchase."""
    out = (output_dir or f"{work_dir(spark)}/marketlens/period-stream-{dataset_token(spark, data_dir)}").rstrip("/")
    paid = read_raw_table(spark, data_dir, "order_payments").dropDuplicates(["order_id", "payment_sequential"])
    paid = materialize(paid.groupBy("order_id").agg(F.sum("payment_value").alias("paid")), "order-totals")
    buyers = read_raw_table(spark, data_dir, "shop_customers").select("customer_id", "customer_unique_id")
    orders = read_stream(spark, data_dir, "shop_orders", files_per_batch).select(
        "order_id", "customer_id", parse_timestamp("order_purchase_timestamp").alias("at")
    ).where("at IS NOT NULL")
    known = orders.join(buyers, "customer_id").join(paid, "order_id", "left").dropDuplicates(["order_id"])
    days = known.groupBy("customer_unique_id", F.to_date("at").alias("day")).agg(
        F.min("at").alias("period_start"), F.max("at").alias("period_end"), F.count("*").alias("orders"),
        F.coalesce(F.sum("paid"), F.lit(0.0)).alias("revenue"),
    )
    run_updates(days, out, "days")
    release(paid)
    return periods(latest_rows(spark, f"{out}/days", SCHEMA, "customer_unique_id", "day"))


BUYER_ACTIVE_PERIODS_STREAM_SQL = f"""
WITH p AS (SELECT order_id, sum(payment_value) AS paid
           FROM (SELECT DISTINCT order_id, payment_sequential, payment_value FROM order_payments) GROUP BY 1),
o AS (SELECT DISTINCT order_id, customer_unique_id, {parsed_ts('order_purchase_timestamp')} AS t
      FROM shop_orders JOIN shop_customers USING (customer_id)),
s AS (SELECT *, coalesce(t > lag(t) OVER (PARTITION BY customer_unique_id ORDER BY t) + INTERVAL 90 DAYS, TRUE) AS new
      FROM o LEFT JOIN p USING (order_id) WHERE t IS NOT NULL),
n AS (SELECT *, sum(new::INT) OVER (PARTITION BY customer_unique_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS period FROM s)
SELECT customer_unique_id, min(t) AS period_start, max(t) AS period_end, count(*) AS orders, coalesce(sum(paid), 0.0) AS revenue
FROM n GROUP BY customer_unique_id, period
"""
