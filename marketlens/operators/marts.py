"""Per-buyer marts.

Both marts are one ``groupBy('customer_unique_id')`` over item x review
rows with every figure fused into a single aggregate (distinct orders, sums,
means, most-frequent values via ``mode``, first non-NULL values via
``min_by``), so the rows are shuffled by buyer once, after map-side partial
aggregation. The global latest purchase travels as a broadcast one-row
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.timestamps import days_between, whole_days_between
from marketlens.operators.aggregates import first_non_null, most_frequent, row_order_key
from marketlens.operators.analysis import FACT_ROW_KEY
from marketlens.operators.features import churn_flag

ETL_MART_COLUMNS = (
    "customer_unique_id", "total_orders", "total_revenue", "avg_order_value", "avg_delivery_time",
    "avg_review_score", "recency", "churn_flag", "payment_type", "top_category", "customer_city",
    "customer_state",
)
DASHBOARD_MART_COLUMNS = (
    "customer_unique_id", "total_orders", "total_revenue", "avg_order_value", "avg_delivery_time",
    "avg_review_score", "recency", "churn_flag", "preferred_payment_type", "top_category", "location_city",
    "location_state",
)


def buyer_figures(rows: DataFrame) -> DataFrame:
    """All figures of a buyer that don't depend on other buyers; rows without a buyer form a group of their own."""
    key = row_order_key(*FACT_ROW_KEY)
    return (
        rows.groupBy("customer_unique_id")
        .agg(
            F.count_distinct("order_id").cast("bigint").alias("total_orders"),
            F.coalesce(F.sum("total_payment_value"), F.lit(0.0)).alias("total_revenue"),
            F.avg("total_payment_value").alias("__mean_payment"),
            F.avg("delivery_time").alias("avg_delivery_time"),
            F.avg("review_score").cast("double").alias("avg_review_score"),
            F.max("order_purchase_timestamp").alias("__last"),
            most_frequent("dominant_payment_type").alias("__payment"),
            most_frequent("product_category_name_english").alias("top_category"),
            first_non_null("customer_city", key).alias("__city"),
            first_non_null("customer_state", key).alias("__state"),
        )
    )


def _buyer_aggregate(rows: DataFrame) -> DataFrame:
    latest = rows.agg(F.max("order_purchase_timestamp").alias("__latest"))
    return buyer_figures(rows.where(F.col("customer_unique_id").isNotNull())).crossJoin(F.broadcast(latest))


def etl_customer_mart(rows: DataFrame, churn_days: float = 90) -> DataFrame:
    """Batch-lineage mart: fractional-day recency, text churn flag.

    ``avg_order_value`` is revenue per distinct order.
    """
    return etl_mart_columns(_buyer_aggregate(rows), churn_days)


def etl_mart_columns(per: DataFrame, churn_days: float = 90, *others: str) -> DataFrame:
    """The batch mart of buyers' figures and the latest purchase of all (``__latest``), with any ``others`` of its columns."""
    recency = days_between("__latest", "__last")
    return per.select(
        "customer_unique_id",
        "total_orders",
        "total_revenue",
        (F.col("total_revenue") / F.col("total_orders")).alias("avg_order_value"),
        "avg_delivery_time",
        "avg_review_score",
        recency.alias("recency"),
        churn_flag(recency, churn_days, ("Churned", "Active")).alias("churn_flag"),
        F.col("__payment").alias("payment_type"),
        "top_category",
        F.col("__city").alias("customer_city"),
        F.col("__state").alias("customer_state"),
        *others,
    )


def dashboard_customer_mart(fact: DataFrame, churn_days: float = 90) -> DataFrame:
    """Dashboard mart from the fact table: whole-day recency, 0/1 churn.

    ``avg_order_value`` is the mean payment total over the buyer's rows.
    """
    per = _buyer_aggregate(fact)
    recency = whole_days_between("__latest", "__last")
    return per.select(
        "customer_unique_id",
        "total_orders",
        "total_revenue",
        F.col("__mean_payment").alias("avg_order_value"),
        "avg_delivery_time",
        "avg_review_score",
        recency.alias("recency"),
        churn_flag(recency, churn_days, (1, 0)).cast("int").alias("churn_flag"),
        F.col("__payment").alias("preferred_payment_type"),
        "top_category",
        F.col("__city").alias("location_city"),
        F.col("__state").alias("location_state"),
    )


def churn_rate(mart: DataFrame) -> DataFrame:
    """Churned and active buyers of a batch mart, both rows always present."""
    t = mart.agg(
        F.count_if(F.col("churn_flag") == "Churned").alias("c"),
        F.count_if(F.col("churn_flag") == "Active").alias("a"),
        F.count(F.lit(1)).alias("n"),
    )
    rows = F.array(
        F.struct(F.lit("Churned").alias("churn_flag"), F.col("c").cast("bigint").alias("customers")),
        F.struct(F.lit("Active").alias("churn_flag"), F.col("a").cast("bigint").alias("customers")),
    )
    return t.select(F.inline(rows), "n").select(
        "churn_flag", "customers", F.try_divide(100.0 * F.col("customers"), F.col("n")).alias("pct")
    )


def churn_threshold_comparison(etl_mart: DataFrame, dashboard_mart: DataFrame) -> DataFrame:
    """Buyers per (batch churn flag, dashboard churn flag), full outer match."""
    a = etl_mart.select("customer_unique_id", F.col("churn_flag").alias("etl_churn_flag"))
    b = dashboard_mart.select("customer_unique_id", F.col("churn_flag").alias("dashboard_churn_flag"))
    return (
        a.join(b, "customer_unique_id", "full_outer")
        .groupBy("etl_churn_flag", "dashboard_churn_flag")
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    )
