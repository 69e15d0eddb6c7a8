"""The four headline KPIs, read from the stored fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.fact import load_fact
from marketlens.plans.fact_sql import over_fact


def headline_kpis(fact: DataFrame) -> DataFrame:
    """One row (kpi, value) each for churn, order value, punctuality and reviews.

    Buyers with a single order count as churned. The other three weigh every fact row once and skip
    nulls. A KPI without any value is null.
    """
    buyers = fact.where("customer_unique_id IS NOT NULL").groupBy("customer_unique_id")
    orders = buyers.agg(F.count_distinct("order_id").alias("orders"))
    churn = orders.agg((100.0 * F.avg((F.col("orders") == 1).cast("int"))).alias("churn_rate"))
    means = fact.agg(
        F.avg("total_payment_value").alias("average_order_value"),
        (100.0 * F.avg((F.col("delay") <= 0).cast("int"))).alias("on_time_delivery_rate"),
        F.avg("review_score").alias("average_review_score"),
    )
    return churn.crossJoin(means).unpivot([], [*churn.columns, *means.columns], "kpi", "value")


def kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate, average order value, on-time delivery rate and average review score."""
    return headline_kpis(load_fact(spark, data_dir))


KPI_REPORT_SQL = over_fact("""
SELECT 'churn_rate' AS kpi, (SELECT 100.0::DOUBLE * count(*) FILTER (WHERE n = 1) / nullif(count(*), 0)
  FROM (SELECT count(DISTINCT order_id) AS n FROM fact WHERE customer_unique_id IS NOT NULL
        GROUP BY customer_unique_id) b) AS value
UNION ALL SELECT 'average_order_value', avg(total_payment_value) FROM fact
UNION ALL SELECT 'on_time_delivery_rate',
  100.0::DOUBLE * count(*) FILTER (WHERE delay <= 0) / nullif(count(delay), 0) FROM fact
UNION ALL SELECT 'average_review_score', avg(review_score) FROM fact
""")
