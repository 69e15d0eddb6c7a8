"""Live monthly order count and revenue as orders stream in.

Orders are typed and deduplicated across the whole stream (state keyed by
``order_id``), joined to the static per-order payment totals (exact repeats
removed, materialised once before the stream starts) and counted per
purchase month. There is no watermark on the month aggregate: however late
an order arrives it still updates its own month. The aggregate runs in
update mode and each micro-batch writes its updated month rows into a
folder named after the batch id, replacing it on a replay, so the sink is
idempotent; the current value of a month is its row from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.timestamps import month_start
from marketlens.operators.aggregates import payment_summary
from marketlens.session import dataset_token, work_dir
from marketlens.sources.raw import read_raw_table
from marketlens.streaming.common import latest_rows, read_stream, run_updates
from marketlens.streaming.orders_ingest import typed_order_stream

def monthly_order_trend_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """Stream the orders of ``data_dir`` into live monthly counts and revenue; return the months."""
    out = (output_dir or f"{work_dir(spark)}/marketlens/monthly-stream-{dataset_token(spark, data_dir)}").rstrip("/")
    totals_path = f"{out}/payment_totals"
    totals = payment_summary(read_raw_table(spark, data_dir, "order_payments").distinct()).select(
        "order_id", "total_payment_value"
    )
    totals.write.mode("overwrite").parquet(totals_path)
    static_totals = spark.read.parquet(totals_path)
    orders, _ = typed_order_stream(read_stream(spark, data_dir, "shop_orders", files_per_batch))
    monthly = (
        orders.join(static_totals, "order_id", "left")
        .groupBy(month_start("order_purchase_timestamp").alias("month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            F.coalesce(F.sum("total_payment_value"), F.lit(0.0)).alias("revenue"),
        )
    )
    run_updates(monthly, out, "months")
    return latest_rows(spark, f"{out}/months", "month date, orders bigint, revenue double", "month")


def _reference_sql() -> str:
    from marketlens.plans.fact_sql import parsed_orders_sql, payment_summary_sql

    return f"""
WITH o AS (SELECT DISTINCT * FROM ({parsed_orders_sql()}) po
           WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
p AS ({payment_summary_sql('(SELECT DISTINCT * FROM order_payments)')})
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, count(*) AS orders,
       coalesce(sum(total_payment_value), 0.0) AS revenue
FROM o LEFT JOIN p ON o.order_id = p.order_id GROUP BY 1
"""


MONTHLY_ORDER_TREND_STREAM_SQL = _reference_sql()
