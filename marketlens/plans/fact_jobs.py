"""Jobs around the fact table: build, validation, reports, export, refresh.

Reports read the same stages the build uses (joined rows, rows before
clamping), so they describe exactly what the fact table was made from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.timestamps import days_between
from marketlens.operators.aggregates import geo_centroids, payment_summary
from marketlens.operators.analysis import order_mart
from marketlens.operators.marts import dashboard_customer_mart
from marketlens.operators.profiling import missing_report
from marketlens.operators.quantiles import approx_percentiles_row, exact_percentiles_row
from marketlens.plans.fact import (
    _FACT_PATHS, build_fact_stages, build_key, fact_stages, fact_version, join_raw_tables, load_fact, write_fact,
)
from marketlens.plans.fact_sql import (
    FACT_BEFORE_CLAMP_SQL,
    FACT_JOINED_SQL,
    FACT_TABLE_SQL,
    days_sql,
    over_fact,
    payment_summary_sql,
    zip_centroids_sql,
)
from marketlens.session import dataset_token, work_dir
from marketlens.sources.raw import read_raw_table, read_raw_tables
from marketlens.sources.schemas import FACT_SCHEMA
from marketlens.sources.sinks import mark_version, publish_table, read_csv_table, write_table

MISSING_CHECKS = ("order_id", "customer_id", "price", "order_delivered_customer_date")
FEATURE_CHECKS = (
    "order_value", "total_order_value", "delivery_time", "delay", "customer_total_orders",
    "customer_total_spent", "customer_avg_order_value", "last_purchase_date", "recency",
    "total_payment_value", "dominant_payment_type",
)


def validation_report(fact: DataFrame) -> DataFrame:
    """Nineteen checks on the fact table, computed in one aggregate; never fails.

    Output: ``check, column_name, value, passed``.
    """
    cols = set(fact.columns)
    aggs = [
        F.count_if(F.col("delivery_time") < 0).alias("neg"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_id").alias("d_order"),
        F.count_distinct("customer_unique_id").alias("d_cust"),
    ]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"m_{c}") for c in MISSING_CHECKS if c in cols]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"f_{c}") for c in FEATURE_CHECKS if c in cols]
    row = fact.agg(*aggs)

    def entry(check: str, column: str | None, value, passed) -> F.Column:
        return F.struct(
            F.lit(check).alias("check"),
            F.lit(column).cast("string").alias("column_name"),
            value.cast("bigint").alias("value"),
            passed.cast("boolean").alias("passed"),
        )

    entries = [entry("negative_delivery_time", "delivery_time", F.col("neg"), F.col("neg") == 0)]
    for c in MISSING_CHECKS:
        v = F.col(f"m_{c}") if c in cols else F.lit(None)
        entries.append(entry("missing", c, v, v == 0 if c in cols else F.lit(False)))
    entries.append(entry("row_count", None, F.col("rows"), F.lit(True)))
    entries.append(entry("distinct", "order_id", F.col("d_order"), F.lit(True)))
    entries.append(entry("distinct", "customer_unique_id", F.col("d_cust"), F.lit(True)))
    for c in FEATURE_CHECKS:
        present = c in cols
        entries.append(entry("feature_nulls", c, F.col(f"f_{c}") if present else F.lit(None), F.lit(present)))
    return row.select(F.inline(F.array(*entries)))


def fact_table_build(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Build and publish the fact table, write its validation report beside it, return it.

    The report (``<output>-validation``, header CSV) informs; a failed check
    never stops the build.
    """
    path = write_fact(spark, data_dir, output_path)
    fact = spark.read.schema(FACT_SCHEMA).parquet(path)
    publish_table(validation_report(fact), f"{path.rstrip('/')}-validation", fmt="csv")
    return fact


def fact_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation checks of the fact table of ``data_dir``."""
    return validation_report(load_fact(spark, data_dir))


FACT_VALIDATION_REPORT_SQL = over_fact(
    """
, a AS (SELECT count(*) FILTER (WHERE delivery_time < 0) AS neg, count(*) AS rows,
               count(DISTINCT order_id) AS d_order, count(DISTINCT customer_unique_id) AS d_cust,
"""
    + ",\n".join(f"count(*) FILTER (WHERE {c} IS NULL) AS m_{c}" for c in MISSING_CHECKS)
    + ",\n"
    + ",\n".join(f"count(*) FILTER (WHERE {c} IS NULL) AS f_{c}" for c in FEATURE_CHECKS)
    + " FROM fact)\n"
    + "SELECT 'negative_delivery_time' AS \"check\", 'delivery_time' AS column_name, neg AS value, neg = 0 AS passed FROM a\n"
    + "".join(f"UNION ALL SELECT 'missing', '{c}', m_{c}, m_{c} = 0 FROM a\n" for c in MISSING_CHECKS)
    + "UNION ALL SELECT 'row_count', NULL, rows, TRUE FROM a\n"
    + "UNION ALL SELECT 'distinct', 'order_id', d_order, TRUE FROM a\n"
    + "UNION ALL SELECT 'distinct', 'customer_unique_id', d_cust, TRUE FROM a\n"
    + "".join(f"UNION ALL SELECT 'feature_nulls', '{c}', f_{c}, TRUE FROM a\n" for c in FEATURE_CHECKS)
)


def fact_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values after the joins and in the finished fact table."""
    joined = join_raw_tables(read_raw_tables(spark, data_dir))
    return missing_report(joined, "joined").unionByName(missing_report(load_fact(spark, data_dir), "final"))


def _missing_sql(stage: str, source: str, columns) -> str:
    counts = ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in columns)
    unions = "\nUNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS n, rows FROM c_{stage}" for c in columns)
    return (
        f"c_{stage} AS (SELECT count(*) AS rows, {counts} FROM {source}),\n"
        f"l_{stage} AS ({unions})"
    )


def _fact_missing_sql() -> str:
    from marketlens.plans.fact import JOINED_COLUMNS
    from marketlens.sources.schemas import FACT_COLUMNS

    return (
        f"WITH joined AS ({FACT_JOINED_SQL}),\nfact AS ({FACT_TABLE_SQL}),\n"
        + _missing_sql("joined", "joined", JOINED_COLUMNS)
        + ",\n"
        + _missing_sql("final", "fact", FACT_COLUMNS)
        + "\nSELECT 'joined' AS stage, column_name, n AS missing_count, round_even(100.0::DOUBLE * n / rows * 100, 0) / 100"
        " AS missing_pct FROM l_joined WHERE n > 0\n"
        "UNION ALL SELECT 'final', column_name, n, round_even(100.0::DOUBLE * n / rows * 100, 0) / 100 FROM l_final WHERE n > 0"
    )


FACT_MISSING_REPORT_SQL = _fact_missing_sql()


def outlier_bounds(before_clamp: DataFrame) -> DataFrame:
    """Clamp bounds of price and freight and delivery-time extremes (one row)."""
    dt = days_between("order_delivered_customer_date", "order_purchase_timestamp")
    rows = before_clamp.withColumn("__dt", dt)
    q = exact_percentiles_row(
        rows,
        {
            "price_p01": ("price", 0.01), "price_p99": ("price", 0.99),
            "freight_p01": ("freight_value", 0.01), "freight_p99": ("freight_value", 0.99),
            "delivery_time_p99": ("__dt", 0.99),
        },
    )
    neg = rows.agg(F.count_if(F.col("__dt") < 0).cast("bigint").alias("negative_delivery_rows"))
    return q.crossJoin(neg).select(
        "price_p01", "price_p99", "freight_p01", "freight_p99", "negative_delivery_rows", "delivery_time_p99"
    )


def price_freight_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile clamp bounds and delivery-time extremes, before clamping."""
    return outlier_bounds(fact_stages(spark, data_dir).before_clamp)


PRICE_FREIGHT_OUTLIER_REPORT_SQL = f"""
WITH pre AS ({FACT_BEFORE_CLAMP_SQL}),
d AS (SELECT *, {days_sql('order_delivered_customer_date', 'order_purchase_timestamp')} AS dt FROM pre)
SELECT quantile_cont(price, 0.01) AS price_p01, quantile_cont(price, 0.99) AS price_p99,
       quantile_cont(freight_value, 0.01) AS freight_p01, quantile_cont(freight_value, 0.99) AS freight_p99,
       count(*) FILTER (WHERE dt < 0) AS negative_delivery_rows, quantile_cont(dt, 0.99) AS delivery_time_p99
FROM d
"""


def approx_clamp_bounds(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st/99th percentiles of price and freight (rank error 1/accuracy)."""
    pre = fact_stages(spark, data_dir).before_clamp
    row = approx_percentiles_row(
        pre,
        {"p_lo": ("price", 0.01), "p_hi": ("price", 0.99), "f_lo": ("freight_value", 0.01), "f_hi": ("freight_value", 0.99)},
        accuracy,
    )
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.lit(q).alias("q"), F.col(a).alias("value"))
        for c, q, a in [("price", 0.01, "p_lo"), ("price", 0.99, "p_hi"), ("freight_value", 0.01, "f_lo"), ("freight_value", 0.99, "f_hi")]
    ]
    return row.select(F.inline(F.array(*entries)))


def customer_lifetime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-buyer lifetime figures that the fact table carries on each row."""
    fact = load_fact(spark, data_dir)
    latest = fact.agg(F.max("order_purchase_timestamp").alias("__latest"))
    per = (
        fact.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            F.count_distinct("order_id").cast("bigint").alias("customer_total_orders"),
            F.sum("total_order_value").alias("customer_total_spent"),
            F.max("order_purchase_timestamp").alias("last_purchase_date"),
        )
    )
    return per.crossJoin(F.broadcast(latest)).select(
        "customer_unique_id",
        "customer_total_orders",
        "customer_total_spent",
        (F.col("customer_total_spent") / F.col("customer_total_orders")).alias("customer_avg_order_value"),
        "last_purchase_date",
        days_between("__latest", "last_purchase_date").alias("recency"),
    )


CUSTOMER_LIFETIME_FEATURES_SQL = over_fact(f"""
, l AS (SELECT max(order_purchase_timestamp) AS latest FROM fact)
SELECT customer_unique_id, count(DISTINCT order_id) AS customer_total_orders,
       sum(total_order_value) AS customer_total_spent,
       sum(total_order_value) / count(DISTINCT order_id) AS customer_avg_order_value,
       max(order_purchase_timestamp) AS last_purchase_date,
       {days_sql('latest', 'max(order_purchase_timestamp)')} AS recency
FROM fact, l WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id, latest
""")

FACT_EXPORT_COLUMNS = (
    "order_id", "order_item_id", "review_id", "review_comment_message", "total_payment_value",
    "order_purchase_timestamp",
)


def fact_csv_export(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write all fact columns as header CSV and read them back with the fact schema."""
    fact = load_fact(spark, data_dir)
    path = output_path or f"{work_dir(spark)}/marketlens/fact-csv-{dataset_token(spark, data_dir)}"
    write_table(fact, path, fmt="csv")
    back = read_csv_table(spark, path, FACT_SCHEMA)
    return back.select(*FACT_EXPORT_COLUMNS)


FACT_CSV_EXPORT_SQL = over_fact(f"SELECT {', '.join(FACT_EXPORT_COLUMNS)} FROM fact")


def dashboard_refresh(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rebuild every dashboard extract in one run and report the rows written.

    Each output is published atomically (staging folder + swap), so an
    interrupted run leaves either the previous or the new complete copy of
    every output. The validation report informs and never stops the run.
    """
    base = (output_dir or f"{work_dir(spark)}/marketlens/dashboard-{dataset_token(spark, data_dir)}").rstrip("/")
    fact_path = f"{base}/fact_table"
    tables = read_raw_tables(spark, data_dir)
    publish_table(build_fact_stages(tables).fact, fact_path)
    mark_version(spark, fact_path, fact_version(spark, data_dir))
    _FACT_PATHS[build_key(spark, data_dir)] = fact_path
    fact = spark.read.schema(FACT_SCHEMA).parquet(fact_path)
    outputs = {
        "fact_validation": (validation_report(fact), f"{base}/fact_validation"),
        "customer_mart": (dashboard_customer_mart(fact), f"{base}/customer_mart"),
        "order_mart": (order_mart(fact), f"{base}/order_mart"),
    }
    for _, (df, path) in outputs.items():
        publish_table(df, path, fmt="csv")
    counts = [spark.read.parquet(fact_path).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("fact_table").alias("output_name"), F.col("rows").cast("bigint"))]
    for name, (df, path) in outputs.items():
        counts.append(
            read_csv_table(spark, path, df.schema).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("output_name"), F.col("rows").cast("bigint"))
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean coordinates and sample count per normalised zip prefix."""
    return geo_centroids(read_raw_table(spark, data_dir, "geolocation"))


ZIP_CENTROIDS_SQL = zip_centroids_sql()


def order_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order: total paid, max installments, dominant type, payment rows."""
    return payment_summary(read_raw_table(spark, data_dir, "order_payments"))


ORDER_PAYMENT_SUMMARY_SQL = payment_summary_sql()


DASHBOARD_REFRESH_SQL = over_fact(f"""
SELECT 'fact_table' AS output_name, count(*) AS rows FROM fact
UNION ALL SELECT 'fact_validation', CAST({1 + len(MISSING_CHECKS) + 3 + len(FEATURE_CHECKS)} AS BIGINT)
UNION ALL SELECT 'customer_mart', count(DISTINCT customer_unique_id) FROM fact
UNION ALL SELECT 'order_mart', count(*) FROM (
  SELECT DISTINCT order_id, customer_unique_id, order_purchase_timestamp, price + freight_value,
         CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END,
         product_category_name_english, review_score, order_status FROM fact) m
""")
