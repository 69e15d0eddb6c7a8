"""Customer and order marts for dashboards, and the batch customer-mart job.

Two lineages produce a customer mart:

* ``customer_mart_etl`` -- straight from the raw tables: every raw table
  loses its exact repeats first, unusable orders are dropped before the
  joins, nothing is imputed or clamped, negative delivery times count as 0,
  recency is fractional days and churn is ``Churned``/``Active``.
* ``customer_dashboard_mart`` -- from the fact table: recency in whole days,
  churn as 1/0, average order value as the mean payment over rows.

Marts are written as header CSV for the dashboard tool and the returned
DataFrame is the written file read back with the mart's schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.analysis import order_mart
from marketlens.operators.cleaning import drop_missing, parse_timestamps
from marketlens.operators.features import add_delivery_time
from marketlens.operators.joins import translate_category
from marketlens.operators.marts import (
    churn_rate as churn_rate_of,
    churn_threshold_comparison as churn_threshold_comparison_of,
    dashboard_customer_mart,
    etl_customer_mart,
)
from marketlens.plans.fact import join_raw_tables, load_fact
from marketlens.plans.fact_sql import days_sql, joined_sql, over_fact, parsed_orders_sql
from marketlens.session import dataset_token, dataset_version, work_dir
from marketlens.sources.raw import read_raw_tables
from marketlens.sources.schemas import ORDER_TIMESTAMP_COLUMNS
from marketlens.sources.sinks import has_version, mark_version, publish_table, read_csv_table, write_table


ETL_MART_SCHEMA = (
    "customer_unique_id string, total_orders bigint, total_revenue double, avg_order_value double, "
    "avg_delivery_time double, avg_review_score double, recency double, churn_flag string, payment_type string, "
    "top_category string, customer_city string, customer_state string"
)


@dataclass
class EtlStages:
    raw: dict[str, DataFrame]
    deduped: dict[str, DataFrame]
    orders_parsed: DataFrame
    orders_kept: DataFrame
    joined: DataFrame
    joined_deduped: DataFrame
    priced: DataFrame
    rows: DataFrame
    mart: DataFrame


# Equal rows share these keys, which the tables are joined or grouped by next: one shuffle serves both.
DEALT_BY = {
    "shop_orders": "customer_id", "shop_customers": "customer_id", "order_payments": "order_id", "order_reviews": "order_id",
}


def without_repeats(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {t: (df.repartition(DEALT_BY[t]) if t in DEALT_BY else df).distinct() for t, df in tables.items()}


def etl_stages(
    tables: dict[str, DataFrame], churn_days: float = 90, deduped: dict[str, DataFrame] | None = None
) -> EtlStages:
    """The batch job's stages; ``deduped`` are the tables without repeats, if they are at hand."""
    deduped = deduped or without_repeats(tables)
    orders = parse_timestamps(deduped["shop_orders"], ORDER_TIMESTAMP_COLUMNS)
    kept = drop_missing(orders, ["order_id", "customer_id", "order_delivered_customer_date"])
    joined = translate_category(join_raw_tables(deduped, orders=kept), deduped["category_translation"])
    joined_deduped = joined.distinct()
    priced = joined_deduped.where(F.col("price").isNotNull())
    rows = add_delivery_time(priced, floor_at_zero=True)
    return EtlStages(tables, deduped, orders, kept, joined, joined_deduped, priced, rows, etl_customer_mart(rows, churn_days))


def write_and_read_csv(df: DataFrame, path: str) -> DataFrame:
    schema = df.schema
    write_table(df, path, fmt="csv")
    return read_csv_table(df.sparkSession, path, schema)


def default_output(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{work_dir(spark)}/marketlens/{name}-{dataset_token(spark, data_dir)}"


def customer_mart_etl(
    spark: SparkSession, data_dir: str, output_path: str | None = None, audit_path: str | None = None
) -> DataFrame:
    """Batch job: raw tables -> deduplicated, joined rows -> one row per buyer (CSV).

    The run also writes its stage audit (rows before and after every dedup
    and drop) next to the mart, as header CSV. The deduplicated tables and
    joined rows are kept cached while the mart is written, so the audit's
    counts read them instead of deduplicating the raw tables again (a lost
    cache block is recomputed from its lineage).
    """
    tables = read_raw_tables(spark, data_dir)
    deduped = without_repeats(tables)
    cached = [df.persist(StorageLevel.MEMORY_AND_DISK) for df in deduped.values()]
    try:
        stages = etl_stages(tables, deduped=deduped)
        cached.append(stages.joined_deduped.persist(StorageLevel.MEMORY_AND_DISK))
        target = output_path or default_output(spark, data_dir, "customer_mart_etl")
        publish_table(stages.mart, target, fmt="csv")
        publish_table(stage_audit(stages), audit_path or f"{target.rstrip('/')}-stage-audit", fmt="csv")
        mark_version(spark, target, dataset_version(spark, data_dir))
    finally:
        for df in cached:
            df.unpersist()
    return read_csv_table(spark, target, ETL_MART_SCHEMA)


def stored_customer_mart(spark: SparkSession, data_dir: str) -> str:
    """Where the batch mart of the raw tables and its audit lie; they are written first if the tables have changed."""
    path = default_output(spark, data_dir, "customer_mart_etl")
    if not has_version(spark, path, dataset_version(spark, data_dir)):
        customer_mart_etl(spark, data_dir)
    return path


def customer_dashboard_mart(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Dashboard customer mart from the fact table (CSV)."""
    mart = dashboard_customer_mart(load_fact(spark, data_dir))
    return write_and_read_csv(mart, output_path or default_output(spark, data_dir, "customer_dashboard_mart"))


def order_mart_export(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Dashboard order extract from the fact table (CSV), exact repeats removed."""
    mart = order_mart(load_fact(spark, data_dir))
    return write_and_read_csv(mart, output_path or default_output(spark, data_dir, "order_mart"))


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned and active buyer counts and shares from the batch mart."""
    return churn_rate_of(read_csv_table(spark, stored_customer_mart(spark, data_dir), ETL_MART_SCHEMA))


def churn_threshold_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers whose churn status differs between the two mart lineages."""
    etl = read_csv_table(spark, stored_customer_mart(spark, data_dir), ETL_MART_SCHEMA)
    dash = dashboard_customer_mart(load_fact(spark, data_dir))
    return churn_threshold_comparison_of(etl, dash)


def stage_audit(s: EtlStages) -> DataFrame:
    """Rows before and after each dedup, drop and pre-aggregation of the batch job.

    Each count is a one-row aggregate; they are unioned into one small table
    (no driver-side loop over data).
    """
    from marketlens.functions.keys import pad_zip

    def pair(step: str, table: str, before: DataFrame, after: DataFrame) -> DataFrame:
        b = before.agg(F.count(F.lit(1)).alias("rows_before"))
        a = after.agg(F.count(F.lit(1)).alias("rows_after"))
        return b.crossJoin(a).select(
            F.lit(step).alias("step"), F.lit(table).alias("table_name"),
            F.col("rows_before").cast("bigint"), F.col("rows_after").cast("bigint"),
        )

    parts = [pair("dedup", name, s.raw[name], s.deduped[name]) for name in s.raw]
    parts.append(pair("drop_missing", "shop_orders", s.orders_parsed, s.orders_kept))
    geo = s.deduped["geolocation"]
    parts.append(pair("centroids", "geolocation", geo, geo.select(pad_zip("geolocation_zip_code_prefix")).distinct()))
    pay = s.deduped["order_payments"]
    parts.append(pair("payment_summary", "order_payments", pay, pay.select("order_id").distinct()))
    parts.append(pair("join_dedup", "joined", s.joined, s.joined_deduped))
    parts.append(pair("drop_price", "joined", s.joined_deduped, s.priced))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def customer_mart_stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after each dedup, drop and pre-aggregation of the batch job."""
    path = f"{stored_customer_mart(spark, data_dir)}-stage-audit"
    return read_csv_table(spark, path, "step string, table_name string, rows_before bigint, rows_after bigint")


def _dedup(t: str) -> str:
    return f"(SELECT DISTINCT * FROM {t})"


ETL_ROWS_CTES = f"""
WITH o AS (SELECT * FROM ({parsed_orders_sql(_dedup('shop_orders'))}) po
           WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_delivered_customer_date IS NOT NULL),
j AS ({joined_sql(customers=_dedup('shop_customers'), items=_dedup('order_items'), payments=_dedup('order_payments'),
                  reviews=_dedup('order_reviews'), products=_dedup('products'), sellers=_dedup('sellers'),
                  geolocation=_dedup('geolocation'))}),
t AS (SELECT j.*, coalesce(ct.product_category_name_english, j.product_category_name, 'Unknown')
                    AS product_category_name_english
      FROM j LEFT JOIN {_dedup('category_translation')} ct ON j.product_category_name = ct.product_category_name),
d AS (SELECT DISTINCT * FROM t)
"""

ETL_PRICED_ROWS_SQL = ETL_ROWS_CTES + "SELECT * FROM d WHERE price IS NOT NULL"


def mart_sql(rows_cte: str, recency_expr: str, churn_expr: str, aov_expr: str, names: tuple[str, ...]) -> str:
    """Reference SQL of a per-buyer mart over a ``rows`` CTE."""
    key = ("struct_pack(a := order_purchase_timestamp IS NULL, b := order_purchase_timestamp, "
           "c := order_id IS NULL, d := order_id, e := order_item_id IS NULL, f := order_item_id, "
           "g := review_id IS NULL, h := review_id)")
    return f"""
{rows_cte},
latest AS (SELECT max(order_purchase_timestamp) AS latest FROM rows),
pt AS (SELECT customer_unique_id, arg_min(v, struct_pack(a := -c, b := v)) AS v FROM (
         SELECT customer_unique_id, dominant_payment_type AS v, count(*) AS c FROM rows
         WHERE customer_unique_id IS NOT NULL AND dominant_payment_type IS NOT NULL GROUP BY 1, 2) x GROUP BY 1),
tc AS (SELECT customer_unique_id, arg_min(v, struct_pack(a := -c, b := v)) AS v FROM (
         SELECT customer_unique_id, product_category_name_english AS v, count(*) AS c FROM rows
         WHERE customer_unique_id IS NOT NULL AND product_category_name_english IS NOT NULL GROUP BY 1, 2) x
       GROUP BY 1),
per AS (SELECT customer_unique_id, count(DISTINCT order_id) AS total_orders,
               coalesce(sum(total_payment_value), 0.0) AS total_revenue,
               avg(total_payment_value) AS mean_payment,
               avg(delivery_time) AS avg_delivery_time, CAST(avg(review_score) AS DOUBLE) AS avg_review_score,
               max(order_purchase_timestamp) AS last_ts,
               arg_min(customer_city, {key}) FILTER (WHERE customer_city IS NOT NULL) AS city,
               arg_min(customer_state, {key}) FILTER (WHERE customer_state IS NOT NULL) AS state
        FROM rows WHERE customer_unique_id IS NOT NULL GROUP BY 1),
m AS (SELECT per.*, {recency_expr} AS recency FROM per, latest)
SELECT m.customer_unique_id AS {names[0]}, total_orders AS {names[1]}, total_revenue AS {names[2]},
       {aov_expr} AS {names[3]}, avg_delivery_time AS {names[4]}, avg_review_score AS {names[5]},
       recency AS {names[6]}, {churn_expr} AS {names[7]}, pt.v AS {names[8]}, tc.v AS {names[9]},
       city AS {names[10]}, state AS {names[11]}
FROM m LEFT JOIN pt ON m.customer_unique_id = pt.customer_unique_id
       LEFT JOIN tc ON m.customer_unique_id = tc.customer_unique_id
"""


CUSTOMER_MART_ETL_SQL = mart_sql(
    f"WITH rows AS (SELECT *, CASE WHEN dt < 0 THEN 0.0 ELSE dt END AS delivery_time FROM "
    f"(SELECT *, {days_sql('order_delivered_customer_date', 'order_purchase_timestamp')} AS dt "
    f"FROM ({ETL_PRICED_ROWS_SQL}) p) q)",
    days_sql("latest", "last_ts"),
    "CASE WHEN recency > 90 THEN 'Churned' ELSE 'Active' END",
    "total_revenue / total_orders",
    ("customer_unique_id", "total_orders", "total_revenue", "avg_order_value", "avg_delivery_time",
     "avg_review_score", "recency", "churn_flag", "payment_type", "top_category", "customer_city",
     "customer_state"),
)

CUSTOMER_DASHBOARD_MART_SQL = over_fact(
    mart_sql(
        ", rows AS (SELECT * FROM fact)",
        f"CAST(floor({days_sql('latest', 'last_ts')}) AS BIGINT)",
        "CAST(CASE WHEN recency > 90 THEN 1 ELSE 0 END AS INTEGER)",
        "mean_payment",
        ("customer_unique_id", "total_orders", "total_revenue", "avg_order_value", "avg_delivery_time",
         "avg_review_score", "recency", "churn_flag", "preferred_payment_type", "top_category", "location_city",
         "location_state"),
    )
)

ORDER_MART_EXPORT_SQL = over_fact("""
SELECT DISTINCT order_id, customer_unique_id, order_purchase_timestamp, price + freight_value AS total_order_value,
       CAST(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END AS INTEGER)
         AS is_late_delivery,
       product_category_name_english, review_score, order_status
FROM fact
""")

CHURN_RATE_SQL = f"""
WITH mart AS ({CUSTOMER_MART_ETL_SQL}),
t AS (SELECT count(*) FILTER (WHERE churn_flag = 'Churned') AS c, count(*) FILTER (WHERE churn_flag = 'Active') AS a,
             count(*) AS n FROM mart)
SELECT 'Churned' AS churn_flag, c AS customers, CASE WHEN n > 0 THEN 100.0::DOUBLE * c / n END AS pct FROM t
UNION ALL SELECT 'Active', a, CASE WHEN n > 0 THEN 100.0::DOUBLE * a / n END FROM t
"""

CHURN_THRESHOLD_COMPARISON_SQL = f"""
WITH etl AS ({CUSTOMER_MART_ETL_SQL}),
dash AS ({CUSTOMER_DASHBOARD_MART_SQL})
SELECT etl.churn_flag AS etl_churn_flag, dash.churn_flag AS dashboard_churn_flag, count(*) AS customers
FROM etl FULL OUTER JOIN dash ON etl.customer_unique_id = dash.customer_unique_id
GROUP BY 1, 2
"""


def _stage_audit_sql() -> str:
    from marketlens.plans.fact_sql import padded_zip
    from marketlens.sources.raw import RAW_TABLES

    dedup = "\nUNION ALL ".join(
        f"SELECT 'dedup' AS step, '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_before, "
        f"(SELECT count(*) FROM {_dedup(t)} x) AS rows_after"
        for t in RAW_TABLES
    )
    return ETL_ROWS_CTES + f"""
{dedup}
UNION ALL SELECT 'drop_missing', 'shop_orders', (SELECT count(*) FROM {_dedup('shop_orders')} x), (SELECT count(*) FROM o)
UNION ALL SELECT 'centroids', 'geolocation', (SELECT count(*) FROM {_dedup('geolocation')} x),
  (SELECT count(DISTINCT {padded_zip('geolocation_zip_code_prefix')}) FROM {_dedup('geolocation')} x)
UNION ALL SELECT 'payment_summary', 'order_payments', (SELECT count(*) FROM {_dedup('order_payments')} x),
  (SELECT count(DISTINCT order_id) FROM {_dedup('order_payments')} x)
UNION ALL SELECT 'join_dedup', 'joined', (SELECT count(*) FROM t), (SELECT count(*) FROM d)
UNION ALL SELECT 'drop_price', 'joined', (SELECT count(*) FROM d), (SELECT count(*) FROM d WHERE price IS NOT NULL)
"""


CUSTOMER_MART_STAGE_AUDIT_SQL = _stage_audit_sql()
