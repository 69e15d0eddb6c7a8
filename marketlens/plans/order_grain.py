"""Jobs that count every order once.

The fact table repeats an order's payment on each item and review row. These
jobs first reduce it to one row per order, so order values, buyer revenue
and retention are free of that weighting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.fact import load_fact
from marketlens.plans.fact_sql import over_fact
from marketlens.plans.marts import default_output, write_and_read_csv

ORDER_COLUMNS = ("customer_unique_id", "order_purchase_timestamp", "total_payment_value", "delivery_time", "delay")


def orders_of(fact: DataFrame) -> DataFrame:
    """One row per order: its own columns, its items' values, and its payment summed over its fact rows.

    An item counts once however many reviews repeat it.
    """
    items = fact.groupBy("order_id", "order_item_id").agg(
        F.min("price").alias("price"),
        F.min("freight_value").alias("freight_value"),
        F.sum("total_payment_value").alias("row_payments"),
        *[F.max(c).alias(c) for c in ORDER_COLUMNS],
    )
    return items.groupBy("order_id").agg(
        *[F.max(c).alias(c) for c in ORDER_COLUMNS],
        F.count("order_item_id").alias("items"),
        F.sum("price").alias("item_value"),
        F.sum("freight_value").alias("freight_value"),
        F.sum("row_payments").alias("row_payments"),
    )


def order_kpis(fact: DataFrame) -> DataFrame:
    """Value, freight share, delivery delay and mean review score of each order."""
    reviews = (
        fact.where(F.col("review_id").isNotNull())
        .groupBy("order_id", "review_id")
        .agg(F.max("review_score").alias("review_score"))
        .groupBy("order_id")
        .agg(F.avg("review_score").alias("avg_review_score"))
    )
    value = F.col("item_value") + F.col("freight_value")
    return orders_of(fact).join(reviews, "order_id", "left").select(
        "order_id", "customer_unique_id", "order_purchase_timestamp", "items", "item_value", "freight_value",
        value.alias("order_value"),
        F.try_divide(100 * F.col("freight_value"), value).alias("freight_pct"),
        "total_payment_value", "delivery_time", "delay",
        F.when(F.col("delay") > 0, 1).otherwise(0).alias("is_late_delivery"),
        "avg_review_score",
    )


def buyer_values(fact: DataFrame) -> DataFrame:
    """Orders, revenue and spend of each buyer with every order counted once, beside the row-summed revenue."""
    buyers = orders_of(fact).where(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum("total_payment_value"), F.lit(0.0)).alias("total_revenue"),
        F.sum(F.col("item_value") + F.col("freight_value")).alias("total_spent"),
        F.coalesce(F.sum("row_payments"), F.lit(0.0)).alias("row_revenue"),
    )
    average = F.col("total_revenue") / F.col("total_orders")
    return buyers.select(
        "customer_unique_id", "total_orders", "total_revenue", average.alias("avg_order_value"), "total_spent", "row_revenue"
    )


def retention(fact: DataFrame) -> DataFrame:
    """Buyers of each first-purchase month who order again, for every month up to the latest purchase.

    A buyer is reduced to the set of months with a purchase, which the
    calendar bounds; what follows is one row per pair of months.
    """
    purchase = F.col("order_purchase_timestamp")
    buyers = (
        fact.where(F.col("customer_unique_id").isNotNull() & purchase.isNotNull())
        .select("customer_unique_id", (F.year(purchase) * 12 + F.month(purchase) - 1).alias("month"))
        .groupBy("customer_unique_id")
        .agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    )
    active = (
        buyers.select("cohort", F.explode("months").alias("month"))
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    latest = active.agg(F.max("month").alias("latest"))
    grid = (
        active.where("month = cohort")
        .select("cohort", F.col("active").alias("cohort_size"))
        .crossJoin(F.broadcast(latest))
        .select("cohort", "cohort_size", F.explode(F.sequence("cohort", "latest")).alias("month"))
    )
    found = F.coalesce("active", F.lit(0))
    return grid.join(active, ["cohort", "month"], "left").select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        "cohort_size",
        found.alias("active_buyers"),
        (100.0 * found / F.col("cohort_size")).alias("retention_pct"),
    )


def order_kpi_mart(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Order extract for dashboards, one row per order (CSV)."""
    mart = order_kpis(load_fact(spark, data_dir))
    return write_and_read_csv(mart, output_path or default_output(spark, data_dir, "order_kpi_mart"))


def customer_value_order_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, spend and average order value per buyer, each order counted once."""
    return buyer_values(load_fact(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new buyers who order again in later months."""
    return retention(load_fact(spark, data_dir))


_ORDERS_SQL = """
, items AS (SELECT DISTINCT order_id, order_item_id, price, freight_value FROM fact),
totals AS (SELECT order_id, count(*) AS items, sum(price) AS item_value, sum(freight_value) AS freight_value
           FROM items GROUP BY order_id),
orders AS (SELECT DISTINCT order_id, customer_unique_id, order_purchase_timestamp, total_payment_value, delivery_time, delay
           FROM fact)
"""

ORDER_KPI_MART_SQL = over_fact(_ORDERS_SQL + """
, scores AS (SELECT order_id, avg(review_score) AS avg_review_score
             FROM (SELECT DISTINCT order_id, review_id, review_score FROM fact WHERE review_id IS NOT NULL) GROUP BY order_id)
SELECT order_id, customer_unique_id, order_purchase_timestamp, items, item_value, freight_value,
       item_value + freight_value AS order_value,
       100 * freight_value / nullif(item_value + freight_value, 0) AS freight_pct,
       total_payment_value, delivery_time, delay,
       CAST(coalesce(delay > 0, false) AS INTEGER) AS is_late_delivery, avg_review_score
FROM orders JOIN totals USING (order_id) LEFT JOIN scores USING (order_id)
""")

CUSTOMER_VALUE_ORDER_GRAIN_SQL = over_fact(_ORDERS_SQL + """
, by_row AS (SELECT customer_unique_id, coalesce(sum(total_payment_value), 0) AS row_revenue FROM fact GROUP BY 1)
SELECT customer_unique_id, count(*) AS total_orders, coalesce(sum(total_payment_value), 0) AS total_revenue,
       coalesce(sum(total_payment_value), 0) / count(*) AS avg_order_value,
       sum(item_value + freight_value) AS total_spent, any_value(row_revenue) AS row_revenue
FROM orders JOIN totals USING (order_id) JOIN by_row USING (customer_unique_id)
GROUP BY customer_unique_id
""")

COHORT_RETENTION_SQL = over_fact("""
, visits AS (SELECT DISTINCT customer_unique_id AS buyer, date_trunc('month', order_purchase_timestamp) AS month
             FROM fact WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
firsts AS (SELECT buyer, min(month) AS cohort FROM visits GROUP BY buyer),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort),
grid AS (SELECT cohort, cohort_size, CAST(unnest(range(0, datediff('month', cohort, (SELECT max(month) FROM visits)) + 1))
         AS INTEGER) AS months_since FROM sizes),
back AS (SELECT cohort, datediff('month', cohort, month) AS months_since, count(*) AS n
         FROM visits JOIN firsts USING (buyer) GROUP BY 1, 2)
SELECT CAST(cohort AS DATE) AS cohort_month, months_since, cohort_size, coalesce(n, 0) AS active_buyers,
       100.0::DOUBLE * coalesce(n, 0) / cohort_size AS retention_pct
FROM grid LEFT JOIN back USING (cohort, months_since)
""")
