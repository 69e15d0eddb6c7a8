"""Statistical analyses and segmentation over the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.timestamps import days_between
from marketlens.operators import analysis as A
from marketlens.operators import segmentation as SEG
from marketlens.operators import stats as ST
from marketlens.operators.quantiles import quantile_table
from marketlens.plans.fact import load_fact
from marketlens.plans.fact_sql import days_sql, over_fact

CORRELATION_VARIABLES = (
    "delivery_time", "delay", "review_score", "freight_value", "price", "total_payment_value",
    "payment_installments_total",
)

REVIEW_DRIVERS = ("seller_response", "transit", "delay", "price", "freight_value")


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among seven fact columns, pairwise deletion."""
    return ST.correlation_matrix(load_fact(spark, data_dir), CORRELATION_VARIABLES)


def _corr_sql() -> str:
    parts = []
    for a in CORRELATION_VARIABLES:
        for b in CORRELATION_VARIABLES:
            xa, xb = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
            if a == b:
                r = f"CASE WHEN regr_sxx({xb}, {xa}) > 0 THEN 1.0::DOUBLE END"
            else:
                r = (f"CASE WHEN regr_sxx({xb}, {xa}) * regr_syy({xb}, {xa}) > 0 THEN regr_sxy({xb}, {xa}) / "
                     f"sqrt(regr_sxx({xb}, {xa}) * regr_syy({xb}, {xa})) END")
            parts.append(
                f"SELECT '{a}' AS var_a, '{b}' AS var_b, CAST(regr_count({xb}, {xa}) AS BIGINT) AS n, {r} AS r FROM fact"
            )
    return over_fact("\nUNION ALL\n".join(parts))


FEATURE_CORRELATION_MATRIX_SQL = _corr_sql()


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per buyer."""
    return A.rfm_features(load_fact(spark, data_dir))


RFM_SELECT = f"""
SELECT customer_unique_id,
       CAST(floor({days_sql('latest', 'max(order_purchase_timestamp)')}) AS BIGINT) AS Recency,
       count(DISTINCT order_id) AS Frequency, coalesce(sum(total_payment_value), 0.0) AS Monetary
FROM fact, (SELECT max(order_purchase_timestamp) AS latest FROM fact) l
WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id, latest
"""
RFM_FEATURES_SQL = over_fact(RFM_SELECT)


def rfm_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM features as population z-scores (a constant feature gives 0)."""
    z = ST.standardize(A.rfm_features(load_fact(spark, data_dir)), ["Recency", "Frequency", "Monetary"])
    return z.select(
        "customer_unique_id",
        F.col("Recency_z").alias("recency_z"),
        F.col("Frequency_z").alias("frequency_z"),
        F.col("Monetary_z").alias("monetary_z"),
    )


RFM_STANDARDIZED_SQL = over_fact(f"""
, r AS ({RFM_SELECT}),
s AS (SELECT avg(Recency) AS mr, stddev_pop(Recency) AS sr, avg(Frequency) AS mf, stddev_pop(Frequency) AS sf,
             avg(Monetary) AS mm, stddev_pop(Monetary) AS sm FROM r)
SELECT customer_unique_id,
       CASE WHEN sr > 0 THEN (Recency - mr) / sr ELSE 0.0 END AS recency_z,
       CASE WHEN sf > 0 THEN (Frequency - mf) / sf ELSE 0.0 END AS frequency_z,
       CASE WHEN sm > 0 THEN (Monetary - mm) / sm ELSE 0.0 END AS monetary_z
FROM r, s
""")


def rfm_kmeans_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four k-means segments of buyers on standardised RFM features."""
    return SEG.kmeans_segments(A.rfm_features(load_fact(spark, data_dir)))


def rfm_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers and mean unscaled R, F, M per k-means segment."""
    return SEG.cluster_profile(SEG.kmeans_segments(A.rfm_features(load_fact(spark, data_dir))))


def delivery_review_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch's t-test of review scores, on-time minus late deliveries."""
    fact = load_fact(spark, data_dir).where(F.col("review_score").isNotNull())
    return ST.welch_ttest(fact, "review_score", A.timeliness_group(), "on_time", "late")


def late_review_ttest_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-sided Welch's t-test that late deliveries score lower, overall and within each customer state."""
    rows = load_fact(spark, data_dir).where("review_score IS NOT NULL AND delay IS NOT NULL")
    groups = F.when(F.col("delay") > 0, "late").otherwise("on_time")

    def test(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
        return ST.welch_ttest(df, "review_score", groups, "on_time", "late", "greater", by)

    overall = test(rows).select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("customer_state"), "*")
    states = test(rows.where("customer_state IS NOT NULL"), ("customer_state",))
    return overall.unionByName(states.withColumn("scope", F.lit("state")))


def review_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """What drives review scores: seller response, transit, delay, price and freight in one fit that allows for states."""
    rows = load_fact(spark, data_dir).withColumns({
        "seller_response": days_between("order_delivered_carrier_date", "order_approved_at"),
        "transit": days_between("order_delivered_customer_date", "order_delivered_carrier_date"),
    })
    return ST.regression_within(rows, "review_score", REVIEW_DRIVERS, "customer_state")


def delivery_review_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of delivery time and review score with a two-sided p-value."""
    return ST.pearson_test(load_fact(spark, data_dir), "delivery_time", "review_score")


def review_delivery_linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of review on delivery time with a 95% slope interval."""
    return ST.linear_trend(load_fact(spark, data_dir), "delivery_time", "review_score", 0.95)


SAMPLE_KEY = ("order_id", "order_item_id", "review_id")


def review_delivery_sample(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """Repeatable sample of at most n complete (delivery time, review) rows."""
    eligible = load_fact(spark, data_dir).where(
        F.col("delivery_time").isNotNull() & F.col("review_score").isNotNull()
    )
    return ST.sample_rows(eligible, SAMPLE_KEY, n, seed).select(*SAMPLE_KEY, "delivery_time", "review_score")


APPROX_QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_payment_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate payment-value quantiles (rank error at most 1/accuracy)."""
    fact = load_fact(spark, data_dir).where(F.col("total_payment_value").isNotNull())
    return quantile_table(fact, "total_payment_value", APPROX_QUANTILES, approx=True, accuracy=accuracy)


def approx_monthly_buyers(spark: SparkSession, data_dir: str, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Approximate distinct buyers per purchase month, exact for small months.

    A HyperLogLog++ sketch (relative standard deviation ``rsd``) estimates
    each month; months whose estimate is below ``exact_below`` are recounted
    exactly from their own rows, which is cheap because they are small.
    """
    from marketlens.functions.timestamps import month_start

    rows = load_fact(spark, data_dir).where(F.col("order_purchase_timestamp").isNotNull()).withColumn(
        "month", month_start("order_purchase_timestamp")
    )
    # Counted apart from the sketches: together with distinct orders, each order would carry a sketch of its own.
    est = rows.groupBy("month").agg(F.approx_count_distinct("customer_unique_id", rsd).alias("__est"))
    orders = rows.groupBy("month").agg(F.count_distinct("order_id").cast("bigint").alias("orders"))
    small = est.where(F.col("__est") < exact_below).select("month")
    exact = (
        rows.join(F.broadcast(small), "month", "left_semi")
        .groupBy("month")
        .agg(F.count_distinct("customer_unique_id").alias("__exact"))
    )
    return est.join(orders, "month").join(exact, "month", "left").select(
        "month", F.coalesce(F.col("__exact"), F.col("__est")).cast("bigint").alias("buyers"), "orders"
    )
