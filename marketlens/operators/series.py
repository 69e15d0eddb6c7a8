"""Ordered look-backs per key that never need a whole key in one task.

A window over a key puts all its rows into one task, and a best-selling product or a large
seller can have a large share of them. Here each window covers a single day of a key. What a day
needs from the days before comes from a second window over one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _with_days(df: DataFrame, key: str, time: str, per_day: Column, before: Column) -> DataFrame:
    """``df`` with its ``__day`` and, as ``__before``, what a window over the key's earlier days makes of ``per_day``."""
    df = df.withColumn("__day", F.col(time).cast("date"))
    days = df.groupBy(key, "__day").agg(per_day.alias("__per_day"))
    return df.join(days.select(key, "__day", before.alias("__before")), [key, "__day"])


def with_previous(df: DataFrame, key: str, time: str, value: str, name: str) -> DataFrame:
    """Add the ``value`` of the key's previous row as ``name``; null for the first. Times of a key must differ."""
    earlier = F.lag("__per_day").over(Window.partitionBy(key).orderBy("__day"))
    found = _with_days(df, key, time, F.max_by(value, time), earlier)
    today = Window.partitionBy(key, "__day").orderBy(time)
    # The first row of a day takes the last value of an earlier day, even where values are null.
    previous = F.when(F.row_number().over(today) == 1, F.col("__before")).otherwise(F.lag(value).over(today))
    return found.withColumn(name, previous).drop("__day", "__before")


def with_running_total(df: DataFrame, key: str, time: str, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the key's rows up to and including this one. Times of a key must differ."""
    days = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    found = _with_days(df, key, time, F.sum(value), F.coalesce(F.sum("__per_day").over(days), F.lit(0)))
    today = Window.partitionBy(key, "__day").orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    return found.withColumn(name, F.col("__before") + F.sum(value).over(today)).drop("__day", "__before")
