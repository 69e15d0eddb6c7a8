"""Typed, deduplicated orders with a quarantine for unreadable rows.

A row is quarantined (kept with its raw text and a reason) when its
``order_id`` or ``customer_id`` is NULL or its purchase time cannot be read;
the rest become one typed row per order. Repeated rows of an order are
identical copies, so any copy represents the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.timestamps import parse_timestamp
from marketlens.session import dataset_token, work_dir
from marketlens.sources.raw import read_raw_table
from marketlens.sources.schemas import ORDER_TIMESTAMP_COLUMNS, RAW_SCHEMAS
from marketlens.plans.fact_sql import parsed_orders_sql

RAW_ORDER_COLUMNS = tuple(f.name for f in RAW_SCHEMAS["shop_orders"].fields)


def quarantine_reason() -> F.Column:
    """Why a raw order row cannot be loaded, or NULL when it can."""
    return (
        F.when(F.col("order_id").isNull(), F.lit("missing order_id"))
        .when(F.col("customer_id").isNull(), F.lit("missing customer_id"))
        .when(parse_timestamp("order_purchase_timestamp").isNull(), F.lit("unreadable order_purchase_timestamp"))
    )


def split_orders(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed orders, quarantined raw rows with a ``reason`` column)."""
    tagged = raw.withColumn("reason", quarantine_reason())
    quarantined = tagged.where(F.col("reason").isNotNull())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    typed = good.select(
        "order_id", "customer_id", "order_status",
        *[parse_timestamp(c).alias(c) for c in ORDER_TIMESTAMP_COLUMNS],
    )
    return typed, quarantined


def dedupe_orders(typed: DataFrame) -> DataFrame:
    """One row per ``order_id`` (copies are identical; the smallest row wins)."""
    return typed.groupBy("order_id").agg(
        F.min(F.struct(*[c for c in typed.columns if c != "order_id"])).alias("r")
    ).select("order_id", "r.*")


def orders_typed_load(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Load raw orders into a typed table (Parquet) plus a quarantine table."""
    base = output_path or f"{work_dir(spark)}/marketlens/orders-typed-{dataset_token(spark, data_dir)}"
    typed, quarantined = split_orders(read_raw_table(spark, data_dir, "shop_orders"))
    from marketlens.sources.sinks import publish_table

    publish_table(quarantined, f"{base}/quarantine")
    publish_table(dedupe_orders(typed), f"{base}/orders")
    return spark.read.parquet(f"{base}/orders")


ORDERS_TYPED_LOAD_SQL = f"""
SELECT DISTINCT * FROM ({parsed_orders_sql()}) o
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
"""
