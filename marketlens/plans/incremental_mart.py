"""The batch customer mart, kept up to date load by load.

A store folder holds the rows of all loads, the figures of every buyer and the
mart. A load recomputes the buyers that it has rows of, from all their rows so far,
and takes over the others' figures. Recency depends on the latest purchase of
all buyers, so it is derived anew each time from those figures.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.marts import buyer_figures, etl_mart_columns
from marketlens.plans.marts import etl_stages
from marketlens.session import materialize, release
from marketlens.sources.raw import RAW_TABLES
from marketlens.sources.schemas import RAW_SCHEMAS
from marketlens.sources.sinks import mark_version, noted_version, path_exists, publish_table, restore_table, write_table

# Tables whose rows arrive over time; the others are replaced as a whole.
GROWING = ("shop_orders", "order_items", "order_payments", "order_reviews")


def _rows(spark: SparkSession, store: str, table: str) -> DataFrame:
    if table in GROWING:
        return spark.read.schema(RAW_SCHEMAS[table]).option("recursiveFileLookup", "true").parquet(f"{store}/rows/{table}")
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(f"{store}/lookups/{table}")


def touched_buyers(spark: SparkSession, store: str, new: dict[str, DataFrame]) -> DataFrame:
    """Buyers (null for orders without one) with an order that has a row among the new ones."""
    orders = reduce(DataFrame.union, [df.select("order_id") for df in new.values()]).distinct()
    buyer = _rows(spark, store, "shop_orders").join(orders, "order_id", "left_semi")
    customers = _rows(spark, store, "shop_customers").select("customer_id", "customer_unique_id")
    return buyer.join(customers, "customer_id", "left").select("customer_unique_id").distinct()


def rows_of_buyers(spark: SparkSession, store: str, buyers: DataFrame) -> dict[str, DataFrame]:
    """All raw rows so far that the given buyers' figures depend on."""
    tables = {t: _rows(spark, store, t) for t in RAW_TABLES}
    customers = tables["shop_customers"].select("customer_id", "customer_unique_id")
    owned = tables["shop_orders"].join(customers, "customer_id", "left")
    theirs = owned.join(buyers.withColumnRenamed("customer_unique_id", "buyer"), F.expr("customer_unique_id <=> buyer"), "left_semi")
    tables["shop_orders"] = materialize(theirs.select(*RAW_SCHEMAS["shop_orders"].names), "touched-orders")
    for t in GROWING[1:]:
        tables[t] = tables[t].join(tables["shop_orders"], "order_id", "left_semi").select(*RAW_SCHEMAS[t].names)
    return tables


def apply_load(spark: SparkSession, store: str, load: str, tables: dict[str, DataFrame], churn_days: float = 90) -> DataFrame:
    """Take in the raw rows of a load and return the new mart, with ``changed`` for buyers that the load has rows of.

    ``tables`` holds new rows of orders, items, payments and reviews, and whole new versions of any
    other raw tables; the first load needs all nine. New versions count for the buyers that are recomputed.
    The mart lies in ``<store>/mart`` and is complete at any time. After a stop the same load must be
    repeated before another one; repeating a load counts nothing twice.
    """
    store = store.rstrip("/")
    figures_path, mart_path = f"{store}/buyers", f"{store}/mart"
    started = noted_version(spark, f"{store}/started")
    if started not in (load, noted_version(spark, f"{store}/finished")):
        raise RuntimeError(f"load {started!r} was stopped and must be repeated before {load!r}")
    mark_version(spark, f"{store}/started", load)
    new = {t: df for t, df in tables.items() if t in GROWING}
    for t, df in tables.items():
        if t in GROWING:
            write_table(df, f"{store}/rows/{t}/{load}")
        else:
            publish_table(df, f"{store}/lookups/{t}")
    restore_table(spark, figures_path)
    # Without earlier figures every buyer is due, and all rows are theirs.
    known_before = path_exists(spark, figures_path)
    if known_before:
        buyers = materialize(touched_buyers(spark, store, new), "touched-buyers")
        raw = rows_of_buyers(spark, store, buyers)
        written = (buyers, raw["shop_orders"])
    else:
        raw, written = {t: _rows(spark, store, t) for t in RAW_TABLES}, ()
    # Coordinates play no part in the mart.
    raw["geolocation"] = raw["geolocation"].where("false")
    figures = buyer_figures(etl_stages(raw).rows).withColumn("changed", F.lit(True))
    if known_before:
        earlier = spark.read.parquet(figures_path).withColumn("changed", F.lit(False))
        other = buyers.withColumnRenamed("customer_unique_id", "buyer")
        figures = figures.unionByName(earlier.join(other, F.expr("customer_unique_id <=> buyer"), "left_anti"))
    publish_table(figures, figures_path)
    figures = spark.read.parquet(figures_path)
    latest = figures.agg(F.max("__last").alias("__latest"))
    known = figures.where("customer_unique_id IS NOT NULL").crossJoin(F.broadcast(latest))
    publish_table(etl_mart_columns(known, churn_days, "changed"), mart_path)
    mark_version(spark, f"{store}/finished", load)
    release(*written)
    return spark.read.parquet(mart_path)
