"""Lookup joins used when assembling the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fallback category label when a product has no category at all.
UNKNOWN_CATEGORY = "Unknown"


def translate_category(
    df: DataFrame,
    lookup: DataFrame,
    source_col: str = "product_category_name",
    target_col: str = "product_category_name_english",
) -> DataFrame:
    """Attach the English category name: translated, else original, else ``Unknown``.

    The lookup holds one row per category of the catalogue (a fixed domain
    of a few dozen entries), which adaptive execution broadcasts.
    """
    lk = lookup.select(
        F.col("product_category_name").alias("__cat_key"),
        F.col("product_category_name_english").alias("__cat_english"),
    )
    out = df.join(lk, F.col(source_col) == F.col("__cat_key"), "left")
    return out.withColumn(
        target_col, F.coalesce(F.col("__cat_english"), F.col(source_col), F.lit(UNKNOWN_CATEGORY))
    ).drop("__cat_key", "__cat_english")


def attach_geolocation(df: DataFrame, centroids: DataFrame, zip_col: str = "customer_zip_code_prefix") -> DataFrame:
    """Attach the zip centroid; both key columns are kept, unmatched is NULL.

    The centroid table grows with the zip domain, so the join strategy is
    left to adaptive execution (broadcast when small at run time, otherwise a
    sort-merge join with skewed partitions split).
    """
    c = centroids.select("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng")
    return df.join(c, df[zip_col] == c["geolocation_zip_code_prefix"], "left")
