"""Seller performance score for the dashboard.

The fact table repeats an item once per review, so the score first reduces
rows to the item grain (one row per order item, review scores averaged), and
only then aggregates per seller; a seller holding a large share of items is
reduced map-side by partial aggregation.

Score (0-100) = 100 * (0.5 * review + 0.3 * on_time + 0.2 * volume), where

* review  = (mean item review - 1) / 4, or 0.5 when no item was reviewed;
* on_time = share of delivered items that arrived by the estimate;
* volume  = log(1 + items) / log(1 + items of the busiest seller).

The busiest-seller figure is a one-row aggregate broadcast to all sellers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.fact import load_fact
from marketlens.plans.fact_sql import over_fact

REVIEW_WEIGHT = 0.5
ON_TIME_WEIGHT = 0.3
VOLUME_WEIGHT = 0.2


def seller_scores(fact: DataFrame) -> DataFrame:
    items = fact.where(F.col("seller_id").isNotNull()).groupBy("seller_id", "order_id", "order_item_id").agg(
        F.max("seller_state").alias("seller_state"),
        F.max("price").alias("price"),
        F.max("freight_value").alias("freight_value"),
        F.avg("review_score").alias("item_review"),
        F.max("delivery_time").alias("delivery_time"),
        F.max(
            F.when(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), 1).otherwise(0)
        ).alias("late"),
    )
    per = items.groupBy("seller_id").agg(
        F.max("seller_state").alias("seller_state"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count(F.lit(1)).cast("bigint").alias("items"),
        F.sum("price").alias("revenue"),
        F.avg("item_review").alias("avg_review"),
        F.avg("late").alias("late_rate"),
        F.avg("delivery_time").alias("mean_delivery_time"),
    )
    busiest = per.agg(F.max("items").alias("__max_items"))
    review = F.coalesce((F.col("avg_review") - 1.0) / 4.0, F.lit(0.5))
    on_time = F.lit(1.0) - F.coalesce(F.col("late_rate"), F.lit(0.0))
    volume = F.when(F.col("__max_items") > 0, F.log1p("items") / F.log1p("__max_items")).otherwise(F.lit(0.0))
    score = 100.0 * (REVIEW_WEIGHT * review + ON_TIME_WEIGHT * on_time + VOLUME_WEIGHT * volume)
    return per.crossJoin(F.broadcast(busiest)).select(
        "seller_id", "seller_state", "orders", "items", "revenue", "avg_review", "late_rate",
        "mean_delivery_time", score.alias("score"),
    )


def seller_performance_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per seller: volume, revenue, review, lateness and a 0-100 score."""
    return seller_scores(load_fact(spark, data_dir))


SELLER_PERFORMANCE_SCORE_SQL = over_fact(f"""
, items AS (
  SELECT seller_id, order_id, order_item_id, max(seller_state) AS seller_state, max(price) AS price,
         avg(review_score) AS item_review, max(delivery_time) AS delivery_time,
         max(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END) AS late
  FROM fact WHERE seller_id IS NOT NULL GROUP BY 1, 2, 3),
per AS (
  SELECT seller_id, max(seller_state) AS seller_state, count(DISTINCT order_id) AS orders, count(*) AS items,
         sum(price) AS revenue, avg(item_review) AS avg_review, avg(late) AS late_rate,
         avg(delivery_time) AS mean_delivery_time
  FROM items GROUP BY 1),
mx AS (SELECT max(items) AS m FROM per)
SELECT seller_id, seller_state, orders, items, revenue, avg_review, late_rate, mean_delivery_time,
       100.0 * ({REVIEW_WEIGHT} * coalesce((avg_review - 1.0) / 4.0, 0.5)
                + {ON_TIME_WEIGHT} * (1.0 - coalesce(late_rate, 0.0))
                + {VOLUME_WEIGHT} * CASE WHEN m > 0 THEN ln(1 + items) / ln(1 + m) ELSE 0.0 END) AS score
FROM per, mx
""")


def seller_handover(fact: DataFrame) -> DataFrame:
    """Per seller: items, items handed to the carrier after their shipping limit, and days to hand over.

    Rows are reduced to the item grain first (an item repeats once per
    review). An item counts as late when the order's carrier date is after
    the item's shipping limit; items without both dates are not judged.
    Hand-over days run from payment approval to the carrier date.
    """
    from marketlens.functions.timestamps import days_between

    items = fact.where(F.col("seller_id").isNotNull()).groupBy("seller_id", "order_id", "order_item_id").agg(
        F.max("order_delivered_carrier_date").alias("carrier"),
        F.max("shipping_limit_date").alias("limit"),
        F.max("order_approved_at").alias("approved"),
    )
    judged = F.col("carrier").isNotNull() & F.col("limit").isNotNull()
    per = items.groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("items"),
        F.count_if(judged).cast("bigint").alias("judged_items"),
        F.count_if(judged & (F.col("carrier") > F.col("limit"))).cast("bigint").alias("late_handover_items"),
        F.avg(days_between("carrier", "approved")).alias("mean_handover_days"),
    )
    return per.select(
        "seller_id", "items", "judged_items", "late_handover_items",
        F.try_divide(100.0 * F.col("late_handover_items"), F.col("judged_items")).alias("late_handover_pct"),
        "mean_handover_days",
    )


def seller_delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: share of items handed to the carrier after the shipping limit, and hand-over days."""
    return seller_handover(load_fact(spark, data_dir))


SELLER_DELIVERY_KPIS_SQL = over_fact("""
, items AS (
  SELECT seller_id, order_id, order_item_id, max(order_delivered_carrier_date) AS carrier,
         max(shipping_limit_date) AS lim, max(order_approved_at) AS approved
  FROM fact WHERE seller_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT seller_id, count(*) AS items,
       count(*) FILTER (WHERE carrier IS NOT NULL AND lim IS NOT NULL) AS judged_items,
       count(*) FILTER (WHERE carrier IS NOT NULL AND lim IS NOT NULL AND carrier > lim) AS late_handover_items,
       CASE WHEN count(*) FILTER (WHERE carrier IS NOT NULL AND lim IS NOT NULL) > 0 THEN
         100.0::DOUBLE * count(*) FILTER (WHERE carrier IS NOT NULL AND lim IS NOT NULL AND carrier > lim)
         / count(*) FILTER (WHERE carrier IS NOT NULL AND lim IS NOT NULL) END AS late_handover_pct,
       avg((epoch(carrier) - epoch(approved)) / 86400.0) AS mean_handover_days
FROM items GROUP BY 1
""")


EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lng1, lat2, lng2):
    """Great-circle distance in kilometres between two coordinates (degrees)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lng2 - lng1)
    a = F.sin(dphi / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dlmb / 2) ** 2
    return 2 * F.lit(EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def geography(fact: DataFrame, centroids: DataFrame) -> DataFrame:
    """Per customer state: buyers, orders, order-grain revenue, mean customer-seller distance.

    Revenue counts each order's payment total once. Distances are measured
    per item (one row per order item) between the customer's and the
    seller's zip centroids; items missing either centroid are left out of
    the mean. The centroid table grows with the zip domain, so its join is
    left to adaptive execution.
    """
    rows = fact.where(F.col("customer_state").isNotNull())
    orders = rows.groupBy("customer_state", "order_id").agg(F.max("total_payment_value").alias("__paid"))
    per_state_orders = orders.groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("__paid"), F.lit(0.0)).alias("revenue"),
    )
    buyers = rows.groupBy("customer_state").agg(F.count_distinct("customer_unique_id").cast("bigint").alias("buyers"))
    items = rows.groupBy("customer_state", "order_id", "order_item_id").agg(
        F.max("geolocation_lat").alias("__clat"),
        F.max("geolocation_lng").alias("__clng"),
        F.max("seller_zip_code_prefix").alias("__szip"),
    )
    c = centroids.select(
        F.col("geolocation_zip_code_prefix").alias("__szip"),
        F.col("geolocation_lat").alias("__slat"),
        F.col("geolocation_lng").alias("__slng"),
    )
    dist = items.join(c, "__szip", "left").groupBy("customer_state").agg(
        F.avg(haversine_km(F.col("__clat"), F.col("__clng"), F.col("__slat"), F.col("__slng"))).alias(
            "mean_distance_km"
        )
    )
    return buyers.join(per_state_orders, "customer_state").join(dist, "customer_state", "left").select(
        "customer_state", "buyers", "orders", "revenue", "mean_distance_km"
    )


def customer_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers, orders, revenue and mean customer-to-seller distance per customer state."""
    from marketlens.operators.aggregates import geo_centroids
    from marketlens.sources.raw import read_raw_table

    return geography(load_fact(spark, data_dir), geo_centroids(read_raw_table(spark, data_dir, "geolocation")))


def _geography_sql() -> str:
    from marketlens.plans.fact_sql import zip_centroids_sql

    return over_fact(f"""
, rows AS (SELECT * FROM fact WHERE customer_state IS NOT NULL),
o AS (SELECT customer_state, count(*) AS orders, coalesce(sum(paid), 0.0) AS revenue
      FROM (SELECT customer_state, order_id, max(total_payment_value) AS paid FROM rows GROUP BY 1, 2) x GROUP BY 1),
b AS (SELECT customer_state, count(DISTINCT customer_unique_id) AS buyers FROM rows GROUP BY 1),
i AS (SELECT customer_state, order_id, order_item_id, max(geolocation_lat) AS clat, max(geolocation_lng) AS clng,
             max(seller_zip_code_prefix) AS szip FROM rows GROUP BY 1, 2, 3),
c AS ({zip_centroids_sql()}),
d AS (SELECT customer_state,
             avg(2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1.0,
                 pow(sin(radians(c.geolocation_lat - clat) / 2), 2)
                 + cos(radians(clat)) * cos(radians(c.geolocation_lat))
                   * pow(sin(radians(c.geolocation_lng - clng) / 2), 2))))) AS mean_distance_km
      FROM i LEFT JOIN c ON i.szip = c.geolocation_zip_code_prefix GROUP BY 1)
SELECT b.customer_state, buyers, orders, revenue, mean_distance_km
FROM b JOIN o ON b.customer_state = o.customer_state LEFT JOIN d ON b.customer_state = d.customer_state
""")


CUSTOMER_GEOGRAPHY_SQL = _geography_sql()
