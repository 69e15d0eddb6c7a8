"""The history of a table that arrives as whole loads, kept as rows with the time they were valid.

A store folder holds the rows of the last load with the date since which each has been unchanged, and
apart from them the rows that have ended. A new load is compared with the former only. The last
load's date travels in the same table as its rows, so both are replaced in one step.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.session import materialize, release
from marketlens.sources.sinks import path_exists, publish_table, restore_table, write_table


def ended_and_current(rows: DataFrame, key: str, dates: list[date]) -> DataFrame:
    """Runs of equal rows of a key in successive loads, with ``valid_from`` and ``valid_to`` (null if it reaches the last).

    ``rows`` has the load's number (0 for the stored rows, then 1 for the first of ``dates``), and ``valid_from`` for number 0.
    """
    values = [c for c in rows.columns if c not in (key, "load", "valid_from")]
    by_load = Window.partitionBy(key).orderBy("load")
    row, before = F.struct(*values), F.lag(F.struct("load", F.struct(*values).alias("row"))).over(by_load)
    same = (before["load"] == F.col("load") - 1) & before["row"].eqNullSafe(row)
    marked = rows.withColumn("new", (~F.coalesce(same, F.lit(False))).cast("int"))
    found = marked.withColumn("run", F.sum("new").over(by_load)).groupBy(key, "run").agg(
        F.min("load").alias("first"), F.max("load").alias("last"), F.min_by("valid_from", "load").alias("since"),
        *[F.first(c).alias(c) for c in values],
    )
    days = F.array(*[F.lit(d) for d in dates])
    return found.select(
        key, F.coalesce("since", F.get(days, F.col("first") - 1)).alias("valid_from"),
        F.get(days, F.col("last")).alias("valid_to"), *values,
    )


def take_in(spark: SparkSession, store: str, loads: DataFrame, dates: list[date], key: str) -> None:
    """Compare one or more successive loads with the stored history and bring it up to date.

    ``loads`` has a ``load_date``, at most one row per ``key`` and date, and any other columns. ``dates`` names
    all loads in order, as one may be empty. Loads that are no later than the last one stored are
    passed over, so repeating a load changes nothing. Rows with a null key are left out.
    """
    current = f"{store.rstrip('/')}/current"
    restore_table(spark, current)
    stored = spark.read.parquet(current) if path_exists(spark, current) else None
    last = stored.where(F.col(key).isNull()).first()["valid_from"] if stored is not None else None
    dates = [d for d in dates if last is None or d > last]
    if not dates:
        return
    number = F.array_position(F.array(*[F.lit(d) for d in dates]), F.col("load_date")).cast("int")
    rows = loads.where(F.col(key).isNotNull()).withColumn("load", number).where("load > 0")
    rows = rows.drop("load_date").withColumn("valid_from", F.lit(None).cast("date"))
    if stored is not None:
        rows = rows.unionByName(stored.where(F.col(key).isNotNull()).withColumn("load", F.lit(0)))
    found = materialize(ended_and_current(rows, key, dates), "load-history")
    write_table(found.where("valid_to IS NOT NULL"), f"{store.rstrip('/')}/ended/{dates[0]}")
    mark = spark.range(1).select(F.lit(dates[-1]).alias("valid_from"))
    publish_table(found.where("valid_to IS NULL").drop("valid_to").unionByName(mark, allowMissingColumns=True), current)
    release(found)


def history(spark: SparkSession, store: str, key: str) -> DataFrame:
    """All rows of all loads: one of date D held those with valid_from <= D and valid_to later than D or null."""
    current = spark.read.parquet(f"{store.rstrip('/')}/current")
    last = current.where(F.col(key).isNull()).first()["valid_from"]
    ended = spark.read.option("recursiveFileLookup", "true").parquet(f"{store.rstrip('/')}/ended")
    current = current.where(F.col(key).isNotNull()).withColumn("valid_to", F.lit(None).cast("date"))
    # What a stopped run has written beyond the last complete load doesn't count yet.
    return ended.where(F.col("valid_to") <= F.lit(last)).unionByName(current)
