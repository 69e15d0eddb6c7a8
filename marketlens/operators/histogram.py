"""Equal-width histograms and box-plot statistics.

Bin edges come from one small aggregate (minimum and maximum per group),
which is broadcast; the data is then binned with a projection and counted
with a partially aggregated ``groupBy``. Empty bins are produced from the
(tiny) edge table with ``sequence``/``explode`` and left-joined to the
counts, so every bin appears.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.quantiles import exact_quantiles


def equal_width_histogram(
    df: DataFrame,
    value: str | Column,
    bins: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal-width bins over each group's range.

    The range is the selected values' own minimum..maximum (widened by 0.5
    on each side when they are equal); the last bin is closed on the right:
    x falls in bin ``min(bins - 1, floor((x - lo) / w))``. Output columns:
    ``*by, bin, lower, upper, count``; groups without values are absent.
    """
    x = (F.col(value) if isinstance(value, str) else value).cast("double")
    data = df.select(*[F.col(c) for c in by], x.alias("__x")).where(F.col("__x").isNotNull())
    stats = data.groupBy(*by).agg(F.min("__x").alias("__mn"), F.max("__x").alias("__mx"))
    stats = stats.select(
        *by,
        F.when(F.col("__mn") == F.col("__mx"), F.col("__mn") - 0.5).otherwise(F.col("__mn")).alias("__lo"),
        F.when(F.col("__mn") == F.col("__mx"), F.col("__mx") + 0.5).otherwise(F.col("__mx")).alias("__hi"),
    ).withColumn("__w", (F.col("__hi") - F.col("__lo")) / F.lit(float(bins)))
    # ``stats`` has one row per group: bounded by the number of groups.
    stats_b = F.broadcast(stats)
    binned = (data.crossJoin(stats_b) if not by else data.join(stats_b, list(by), "inner")).select(
        *by,
        F.least(F.lit(bins - 1), F.floor((F.col("__x") - F.col("__lo")) / F.col("__w"))).cast("int").alias("bin"),
    )
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = stats.select(*by, "__lo", "__w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = all_bins.join(counts, [*by, "bin"], "left").select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        (F.col("__lo") + F.col("bin") * F.col("__w")).alias("lower"),
        (F.col("__lo") + (F.col("bin") + 1) * F.col("__w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
    return out


def box_stats(df: DataFrame, value: str) -> DataFrame:
    """Quartiles, 1.5 x IQR whiskers and outlier count of a column (one row)."""
    x = F.col(value).cast("double")
    data = df.select(x.alias("__x")).where(F.col("__x").isNotNull())
    q = exact_quantiles(data, "__x", [0.25, 0.5, 0.75]).select(
        "n", F.col("quantiles").alias("__q")
    ).select(
        "n",
        F.col("__q")[0].alias("q1"),
        F.col("__q")[1].alias("median"),
        F.col("__q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    # A value lies below the lower whisker exactly when it lies below the lower
    # fence (the whisker is the smallest value at or above the fence), and
    # likewise above, so whiskers and outliers come from one pass.
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    fences = data.crossJoin(F.broadcast(q)).agg(
        F.min(F.when(F.col("__x") >= lo_fence, F.col("__x"))).alias("lower_whisker"),
        F.max(F.when(F.col("__x") <= hi_fence, F.col("__x"))).alias("upper_whisker"),
        F.count_if((F.col("__x") < lo_fence) | (F.col("__x") > hi_fence)).alias("outliers"),
    )
    joined = q.crossJoin(fences)
    return joined.select(
        F.col("n").cast("bigint"), "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
        F.col("outliers").cast("bigint"),
    )
