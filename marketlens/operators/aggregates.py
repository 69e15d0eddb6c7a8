"""Entity aggregations: zip centroids, payment summaries, per-buyer figures.

All of them are ``groupBy`` aggregates with map-side partial aggregation, so
a hot key (one zip holding a tenth of the geolocation rows, one buyer with
many orders) is reduced inside each task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.keys import pad_zip


def row_order_key(*columns: str) -> Column:
    """Sort key over ``columns`` with NULLs last, usable with ``min_by``."""
    parts: list[Column] = []
    for c in columns:
        parts.append(F.col(c).isNull())
        parts.append(F.col(c))
    return F.struct(*parts)


def first_non_null(value: str, order_key: Column) -> Column:
    """Value on the first row (by ``order_key``) where it is not NULL."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), order_key))


def most_frequent(value: str) -> Column:
    """Most frequent non-NULL value; ties go to the lowest value."""
    return F.mode(F.col(value), True)


def geo_centroids(geolocation: DataFrame, zip_col: str = "geolocation_zip_code_prefix") -> DataFrame:
    """Mean latitude/longitude and sample count per normalised zip prefix.

    Rows are used as given: repeated samples weigh the mean, and far-off
    coordinates are included.
    """
    return geolocation.groupBy(pad_zip(zip_col).alias(zip_col)).agg(
        F.avg("geolocation_lat").alias("geolocation_lat"),
        F.avg("geolocation_lng").alias("geolocation_lng"),
        F.count(F.lit(1)).alias("samples"),
    )


def dominant_payment_key() -> Column:
    """Order of payment rows for picking an order's dominant type.

    Largest value first (NULL values last), then the lowest
    ``payment_sequential``, then the smallest type name.
    """
    return F.struct(
        F.col("payment_value").isNull(),
        -F.col("payment_value"),
        F.col("payment_sequential").isNull(),
        F.col("payment_sequential"),
        F.col("payment_type"),
    )


def payment_summary(payments: DataFrame) -> DataFrame:
    """One row per order: total paid, maximum installments, dominant type.

    The dominant type is that of the single largest payment row, not of the
    largest per-type total.
    """
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment_value"),
        F.max("payment_installments").alias("payment_installments_total"),
        F.min_by("payment_type", dominant_payment_key()).alias("dominant_payment_type"),
        F.count(F.lit(1)).alias("payments"),
    )


def keep_top_groups(df: DataFrame, column: str, n: int = 10) -> DataFrame:
    """Rows of the ``n`` groups with the most rows (ties by value ascending).

    The group counts are reduced to ``n`` rows before they are broadcast
    back, so the broadcast side is bounded by ``n``.
    """
    top = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .orderBy(F.desc("count"), F.asc(column))
        .limit(n)
        .select(column)
    )
    return df.join(F.broadcast(top), column, "left_semi")


def first_row_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """One whole row per ``key``: the first by ``order_by`` (NULLs last), NULLs kept.

    Implemented as ``min_by`` of the row struct inside a ``groupBy``, so a key
    holding very many rows is reduced map-side instead of being sorted in one
    task. Rows with a NULL key are dropped.
    """
    others = [c for c in df.columns if c != key]
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(F.struct(*others), row_order_key(*order_by)).alias("__row"))
        .select(key, "__row.*")
    )
