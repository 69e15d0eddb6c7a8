"""How many orders each seller has in transit, over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.timestamps import parse_timestamp
from marketlens.operators.series import with_running_total
from marketlens.plans.fact_sql import parsed_orders_sql
from marketlens.sources.raw import read_raw_table


def transit_timeline(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per seller and time at which the number of orders in transit changes, with the seller's peak.

    An order is in transit from its hand-over to the carrier until just before its delivery, once for each
    of its sellers. Shipped orders without a delivery time stay in transit. Other orders that lack a time, and
    those delivered no later than handed over, are left out. Changes that cancel out make no row.
    """
    trips = orders.select(
        "order_id", "order_status", parse_timestamp("order_delivered_carrier_date").alias("start"),
        parse_timestamp("order_delivered_customer_date").alias("end"),
    ).distinct().where("start < end OR (start IS NOT NULL AND end IS NULL AND order_status = 'shipped')")
    trips = trips.join(items.select("order_id", "seller_id").distinct(), "order_id")
    events = F.stack(F.lit(2), "start", F.lit(1), "end", F.lit(-1)).alias("at", "change")
    changes = trips.select("seller_id", events).where("at IS NOT NULL").groupBy("seller_id", "at")
    changes = changes.agg(F.sum("change").alias("change")).where("change != 0")
    timeline = with_running_total(changes, "seller_id", "at", "change", "in_transit")
    peaks = timeline.groupBy("seller_id").agg(F.max("in_transit").alias("peak"))
    return timeline.join(peaks, "seller_id").select("seller_id", F.col("at").alias("changed_at"), "in_transit", "peak")


def seller_transit_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in transit per seller over time, and each seller's peak."""
    return transit_timeline(read_raw_table(spark, data_dir, "shop_orders"), read_raw_table(spark, data_dir, "order_items"))


SELLER_TRANSIT_TIMELINE_SQL = f"""
WITH trips AS (
  SELECT DISTINCT seller_id, o.order_id, order_delivered_carrier_date AS a, order_delivered_customer_date AS b
  FROM ({parsed_orders_sql()}) o JOIN order_items i ON o.order_id = i.order_id
  WHERE order_delivered_carrier_date < order_delivered_customer_date
     OR (order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NULL AND order_status = 'shipped')),
points AS (SELECT seller_id, a AS p FROM trips UNION SELECT seller_id, b FROM trips WHERE b IS NOT NULL),
counted AS (SELECT q.seller_id, p, count(*) FILTER (WHERE a <= p AND (b > p OR b IS NULL)) AS n
            FROM points q JOIN trips t ON q.seller_id = t.seller_id GROUP BY 1, 2),
changed AS (SELECT * FROM counted
            QUALIFY n IS DISTINCT FROM coalesce(lag(n) OVER (PARTITION BY seller_id ORDER BY p), 0))
SELECT seller_id, p AS changed_at, n AS in_transit, max(n) OVER (PARTITION BY seller_id) AS peak FROM changed
"""
