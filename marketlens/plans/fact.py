"""The order-item-review fact table and the reports built around it.

Grain: one row per order x item x review. Order-level amounts (payment
total) therefore repeat on every item and review row of an order, and sums
over fact rows count an order once per row; the analyses document where
they keep that row weighting and where they correct it.

Plan shape (what Spark runs):

1. Order side: orders -> customer record -> customer zip centroid (order
   grain, before the item fan-out, so less data moves).
2. Item side: items -> product -> seller -> category lookup (broadcast).
3. Both sides, the per-order payment summary and the reviews are joined on
   ``order_id``; these joins share one hash partitioning by order.
4. Rows without a delivery date or a price are dropped, and equal rows become
   one with their number. As the joins have put each order into one partition, that takes
   no further shuffle. The result is written once as a table in the shared work
   folder, because medians, percentiles and the rest of the plan all read it.
5. Medians over all joined rows fill product gaps, and price and freight are clamped
   to the 1st/99th percentiles of the distinct rows. Scalars travel as
   broadcast one-row tables, never through the driver.
6. Per-order totals and per-buyer figures come from one order-grain table
   (a partially aggregated ``groupBy(order_id)``) and are joined back in a
   single join on ``order_id``: the fact-sized rows are shuffled once, by
   order, never by buyer, and a hot order or buyer never lands whole in one
   task (partial aggregation and adaptive skew splitting).
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.timestamps import days_between
from marketlens.operators.aggregates import geo_centroids, payment_summary
from marketlens.operators.cleaning import (
    drop_missing,
    impute_constant,
    impute_median,
    normalize_zips,
    parse_timestamps,
    percentile_bounds,
)
from marketlens.functions.numeric import clip
from marketlens.operators.features import (
    add_delay,
    add_delivery_time,
    add_order_value,
)
from marketlens.operators.joins import attach_geolocation, translate_category
from marketlens.session import dataset_token, dataset_version, materialize, work_dir
from marketlens.sources.raw import read_raw_tables
from marketlens.sources.schemas import FACT_COLUMNS, FACT_SCHEMA, ORDER_TIMESTAMP_COLUMNS
from marketlens.sources.sinks import has_version, mark_version, publish_table

# Product measures filled with their median, and constant fills.
MEDIAN_FILLED = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
    "product_name_lenght",
    "product_description_lenght",
)
CONSTANT_FILLS = {
    "product_photos_qty": 0,
    "review_comment_title": "No Title",
    "review_comment_message": "No Message",
}
CLAMPED = ("price", "freight_value")

# Columns of the joined rows, before any derived column exists.
JOINED_COLUMNS: tuple[str, ...] = (
    "order_id",
    "customer_id",
    "order_status",
    *ORDER_TIMESTAMP_COLUMNS,
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
    "order_item_id",
    "product_id",
    "seller_id",
    "shipping_limit_date",
    "price",
    "freight_value",
    "product_category_name",
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
    "seller_zip_code_prefix",
    "seller_city",
    "seller_state",
    "total_payment_value",
    "payment_installments_total",
    "dominant_payment_type",
    "review_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
    "geolocation_zip_code_prefix",
    "geolocation_lat",
    "geolocation_lng",
)


def join_raw_tables(tables: dict[str, DataFrame], orders: DataFrame | None = None) -> DataFrame:
    """Parse, normalise and left-join the nine raw tables (no rows dropped).

    ``orders`` overrides the parsed orders table (the batch mart drops
    unusable orders before joining).
    """
    if orders is None:
        orders = parse_timestamps(tables["shop_orders"], ORDER_TIMESTAMP_COLUMNS)
    customers = normalize_zips(tables["shop_customers"], ["customer_zip_code_prefix"])
    # Once they are written their size is known, and orders need not be shuffled by zip code to meet a small table.
    centroids = materialize(geo_centroids(tables["geolocation"]), "zip-centroids")
    items = parse_timestamps(tables["order_items"], ["shipping_limit_date"])
    products = tables["products"]
    sellers = normalize_zips(tables["sellers"], ["seller_zip_code_prefix"])
    payments = payment_summary(tables["order_payments"]).drop("payments")
    reviews = parse_timestamps(tables["order_reviews"], ["review_creation_date", "review_answer_timestamp"])

    order_side = attach_geolocation(orders.join(customers, "customer_id", "left"), centroids)
    item_side = items.join(products, "product_id", "left").join(sellers, "seller_id", "left")
    joined = (
        order_side.join(item_side, "order_id", "left")
        .join(payments, "order_id", "left")
        .join(reviews, "order_id", "left")
    )
    return joined.select(*JOINED_COLUMNS)


@dataclass
class FactStages:
    """The fact table plus the intermediate stages reports look at."""

    joined: DataFrame  # after joins and parsing, nothing dropped
    before_clamp: DataFrame  # after drops, imputation and dedup
    fact: DataFrame


def clamp_to_percentiles(df: DataFrame, columns=CLAMPED, lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    bounds = percentile_bounds(df, columns, lower, upper)
    out = df.crossJoin(F.broadcast(bounds))
    out = out.withColumns({c: clip(c, F.col(f"{c}_lo"), F.col(f"{c}_hi")) for c in columns})
    return out.drop(*[f"{c}_lo" for c in columns], *[f"{c}_hi" for c in columns])


def add_order_and_buyer_totals(df: DataFrame) -> DataFrame:
    """Attach ``total_order_value`` and the per-buyer lifetime figures.

    One order-grain table feeds both: a partially aggregated
    ``groupBy(order_id)`` gives each order's summed item value, row count,
    buyer and purchase time; per-buyer figures are aggregated from those
    order rows (a buyer with very many orders contributes one row per order)
    and everything is joined back to the rows in a single join on
    ``order_id``, where adaptive execution can split a hot order.

    ``customer_total_spent`` sums ``total_order_value`` over the buyer's rows
    (an order counts once per row); recency is fractional days from the
    buyer's last purchase to the latest purchase in ``df``. Rows without a
    buyer get NULL buyer figures.
    """
    orders = df.groupBy("order_id").agg(
        F.sum("order_value").alias("total_order_value"),
        F.count(F.lit(1)).alias("__rows"),
        F.max("customer_unique_id").alias("__buyer"),
        F.max("order_purchase_timestamp").alias("__order_ts"),
    )
    latest = orders.agg(F.max("__order_ts").alias("__latest"))
    buyers = (
        orders.where(F.col("__buyer").isNotNull())
        .groupBy(F.col("__buyer").alias("__buyer_key"))
        .agg(
            F.count(F.lit(1)).alias("customer_total_orders"),
            F.sum(F.col("total_order_value") * F.col("__rows")).alias("customer_total_spent"),
            F.max("__order_ts").alias("last_purchase_date"),
        )
        .crossJoin(F.broadcast(latest))
        .withColumn("customer_avg_order_value", F.col("customer_total_spent") / F.col("customer_total_orders"))
        .withColumn("recency", days_between("__latest", "last_purchase_date"))
        .drop("__latest")
    )
    per_order = orders.join(buyers, orders["__buyer"] == buyers["__buyer_key"], "left").drop(
        "__buyer", "__buyer_key", "__rows", "__order_ts"
    )
    return df.join(per_order, "order_id", "left")


def build_fact_stages(tables: dict[str, DataFrame], checkpoint: bool = True) -> FactStages:
    """Join, clean and enrich the raw tables into the fact table.

    Raw repeats are kept up to the exact-duplicate removal, so repeated
    geolocation and payment rows weigh the centroids and payment totals, and
    the medians are taken over the joined rows before dedup. A product has one row.
    """
    joined = join_raw_tables(tables)
    kept = drop_missing(joined, ["order_delivered_customer_date", "price"])
    rows = impute_constant(kept, CONSTANT_FILLS).groupBy(*JOINED_COLUMNS).agg(F.count("*").alias("__copies"))
    if checkpoint:
        rows = materialize(rows, "fact-joined")
    deduped = impute_median(rows, MEDIAN_FILLED, "__copies").drop("__copies")
    clamped = clamp_to_percentiles(deduped)
    enriched = add_delay(add_delivery_time(add_order_value(clamped)))
    enriched = add_order_and_buyer_totals(enriched)
    enriched = translate_category(enriched, tables["category_translation"])
    fact = enriched.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields])
    return FactStages(joined=joined, before_clamp=deduped, fact=fact)


def build_fact(tables: dict[str, DataFrame]) -> DataFrame:
    return build_fact_stages(tables).fact


# Fact tables written to other places than the default, and stages, by application, input folder and its version.
_FACT_PATHS: dict[tuple[str, str, str], str] = {}
_STAGES: dict[tuple[str, str, str], FactStages] = {}


def build_key(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    """Names a build; another one is due when the raw tables change."""
    return spark.sparkContext.applicationId, data_dir, dataset_version(spark, data_dir)


def fact_version(spark: SparkSession, data_dir: str) -> str:
    """Names what a stored fact table depends on: the raw tables and its own columns."""
    return f"{dataset_version(spark, data_dir)}-{hashlib.sha1(FACT_SCHEMA.json().encode()).hexdigest()[:8]}"


def default_fact_path(spark: SparkSession, data_dir: str) -> str:
    return f"{work_dir(spark)}/marketlens/fact-{dataset_token(spark, data_dir)}"


def write_fact(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Build the fact table from the raw tables in ``data_dir`` and publish it."""
    key = build_key(spark, data_dir)
    stages = _STAGES[key] = build_fact_stages(read_raw_tables(spark, data_dir))
    target = path or default_fact_path(spark, data_dir)
    publish_table(stages.fact, target)
    mark_version(spark, target, fact_version(spark, data_dir))
    _FACT_PATHS[key] = target
    return target


def load_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table for ``data_dir``, built once for each version of the raw tables.

    It is kept in the work folder, where later applications find it.
    """
    path = _FACT_PATHS.get(build_key(spark, data_dir), default_fact_path(spark, data_dir))
    if not has_version(spark, path, fact_version(spark, data_dir)):
        path = write_fact(spark, data_dir)
    return spark.read.schema(FACT_SCHEMA).parquet(path)


def fact_stages(spark: SparkSession, data_dir: str) -> FactStages:
    """The fact table's stages for ``data_dir``, built once per application and version of the raw tables.

    The stages read intermediate tables written to the work folder, so later
    reports reuse them instead of joining the raw tables again.
    """
    key = build_key(spark, data_dir)
    if key not in _STAGES:
        _STAGES[key] = build_fact_stages(read_raw_tables(spark, data_dir))
    return _STAGES[key]


__all__ = [
    "FACT_COLUMNS",
    "FactStages",
    "build_fact",
    "build_fact_stages",
    "join_raw_tables",
    "load_fact",
    "write_fact",
]
