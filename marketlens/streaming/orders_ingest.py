"""Continuous ingest of raw orders into the typed orders table.

Rows are typed as in the batch load; unreadable rows go to a quarantine
sink with their raw text and a reason. Repeats of an order are dropped
across the whole stream with Spark's streaming deduplication on
``order_id``: its state (one key per order, distributed over the state
store's partitions) lives in the checkpoint, so a row that comes back much
later -- or after a restart -- is still recognised. Both sinks are file
sinks, whose commit log makes the output exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.timestamps import parse_timestamp
from marketlens.plans.orders import quarantine_reason
from marketlens.session import dataset_token, work_dir
from marketlens.sources.schemas import ORDER_TIMESTAMP_COLUMNS, TYPED_ORDERS_SCHEMA
from marketlens.streaming.common import read_stream, run_available


def typed_order_stream(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(deduplicated typed orders, quarantined rows) of a raw order stream.

    Repeats are dropped across the whole stream; the state keeps one key per order.
    """
    tagged = raw.withColumn("reason", quarantine_reason())
    quarantined = tagged.where(F.col("reason").isNotNull())
    typed = tagged.where(F.col("reason").isNull()).select(
        "order_id", "customer_id", "order_status", *[parse_timestamp(c).alias(c) for c in ORDER_TIMESTAMP_COLUMNS]
    )
    return typed.dropDuplicates(["order_id"]), quarantined


def start_orders_ingest(spark: SparkSession, source_dir: str, output_dir: str, files_per_batch: int | None = None):
    """Start the two streaming queries (orders, quarantine); returns them."""
    raw = read_stream(spark, source_dir, "shop_orders", files_per_batch)
    typed, quarantined = typed_order_stream(raw)
    out = output_dir.rstrip("/")
    q1 = (
        typed.writeStream.format("parquet").option("path", f"{out}/orders")
        .option("checkpointLocation", f"{out}/_checkpoints/orders").outputMode("append")
        .trigger(availableNow=True).start()
    )
    q2 = (
        quarantined.writeStream.format("parquet").option("path", f"{out}/quarantine")
        .option("checkpointLocation", f"{out}/_checkpoints/quarantine").outputMode("append")
        .trigger(availableNow=True).start()
    )
    return q1, q2


def orders_stream_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ingest every order currently in ``data_dir`` and return the typed table."""
    out = output_dir or f"{work_dir(spark)}/marketlens/orders-stream-{dataset_token(spark, data_dir)}"
    for q in start_orders_ingest(spark, data_dir, out):
        run_available(q)
    return spark.read.schema(TYPED_ORDERS_SCHEMA).parquet(f"{out}/orders")
