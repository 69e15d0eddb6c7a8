"""Profiles of raw tables.

Every profile of a table is one aggregate over it (or, for per-value
statistics, an ``unpivot`` to long form followed by a partially aggregated
``groupBy``), and the per-table results are unioned into one small report.
NULL is the only missing value: empty strings and junk text are values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from marketlens.functions.keys import pad_zip
from marketlens.operators.quantiles import exact_quantiles

NUMERIC_TYPES = (IntegerType, LongType, DoubleType)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, column): position, stored type, row and column count."""
    parts = []
    for name, df in tables.items():
        cols = [
            F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                     F.lit(f.dataType.simpleString()).alias("data_type"))
            for i, f in enumerate(df.schema.fields)
        ]
        counted = df.agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(
            counted.select(F.lit(name).alias("table_name"), F.inline(F.array(*cols)), "row_count").select(
                "table_name", "column_name", F.col("position").cast("int"), "data_type",
                F.col("row_count").cast("bigint"), F.lit(len(df.columns)).cast("int").alias("column_count"),
            )
        )
    return _union(parts)


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULLs per column of every table, with their share of the table's rows."""
    parts = []
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in df.columns]
        parts.append(
            row.select("__rows", F.inline(F.array(*entries))).select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("null_count").cast("bigint"),
                F.when(F.col("__rows") > 0, 100.0 * F.col("null_count") / F.col("__rows")).otherwise(F.lit(0.0)).alias("null_pct"),
            )
        )
    return _union(parts)


def duplicate_report(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Exact repeated rows and conflicting key values per table.

    ``conflicting_keys`` counts key values carried by two or more different
    rows; it is computed from the distinct rows grouped by key.
    """
    parts = []
    for name, df in tables.items():
        key = list(keys.get(name, ()))
        distinct_rows = df.distinct()
        base = df.agg(F.count(F.lit(1)).alias("row_count")).crossJoin(
            distinct_rows.agg(F.count(F.lit(1)).alias("distinct_rows"))
        )
        if key:
            per_key = distinct_rows.groupBy(*key).agg(F.count(F.lit(1)).alias("__n"))
            kstats = per_key.agg(
                F.count(F.lit(1)).alias("distinct_keys"), F.count_if(F.col("__n") > 1).alias("conflicting_keys")
            )
        else:
            kstats = df.sparkSession.range(1).select(
                F.lit(None).cast("bigint").alias("distinct_keys"), F.lit(None).cast("bigint").alias("conflicting_keys")
            )
        parts.append(
            base.crossJoin(kstats).select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("bigint"),
                F.col("distinct_rows").cast("bigint"),
                (F.col("row_count") - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
                F.col("distinct_keys").cast("bigint"),
                F.col("conflicting_keys").cast("bigint"),
            )
        )
    return _union(parts)


def catalog_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, columns, missing cells and exact repeated rows per table."""
    parts = []
    for name, df in tables.items():
        missing = sum((F.count_if(F.col(c).isNull()) for c in df.columns[1:]), F.count_if(F.col(df.columns[0]).isNull()))
        base = df.agg(F.count(F.lit(1)).alias("row_count"), missing.alias("missing_cells"))
        d = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(
            base.crossJoin(d).select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("bigint"),
                F.lit(len(df.columns)).cast("int").alias("column_count"),
                F.col("missing_cells").cast("bigint"),
                (F.col("row_count") - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
            )
        )
    return _union(parts)


def _long(df: DataFrame, name: str, columns: Sequence[str], cast: str) -> DataFrame:
    return df.select(
        F.lit(name).alias("table_name"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(cast).alias("value")) for c in columns])),
    )


def numeric_describe(tables: Mapping[str, DataFrame]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of numeric columns."""
    longs = []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
        if cols:
            longs.append(_long(df, name, cols, "double"))
    if not longs:
        raise ValueError("no numeric columns")
    data = _union(longs).where(F.col("value").isNotNull())
    moments = data.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quartiles = exact_quantiles(data, "value", [0.25, 0.5, 0.75], by=["table_name", "column_name"]).select(
        "table_name", "column_name", F.col("quantiles").alias("__q")
    )
    stats = moments.join(quartiles, ["table_name", "column_name"], "left")
    # Columns without any value still get a row (all statistics NULL).
    all_cols = _union(
        [
            df.sparkSession.createDataFrame(
                [(name, f.name) for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)],
                "table_name string, column_name string",
            )
            for name, df in tables.items()
            if any(isinstance(f.dataType, NUMERIC_TYPES) for f in df.schema.fields)
        ]
    )
    out = all_cols.join(stats, ["table_name", "column_name"], "left")
    return out.select(
        "table_name", "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean", "std", "min",
        F.col("__q")[0].alias("p25"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p75"),
        "max",
    )


def text_describe(tables: Mapping[str, DataFrame]) -> DataFrame:
    """count, distinct values, most frequent value (ties: smallest) and its frequency."""
    longs = []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        if cols:
            longs.append(_long(df, name, cols, "string"))
    data = _union(longs).where(F.col("value").isNotNull())
    per_value = data.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("__n"))
    stats = per_value.groupBy("table_name", "column_name").agg(
        F.sum("__n").cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_values"),
        F.min_by("value", F.struct(-F.col("__n"), F.col("value"))).alias("top"),
        F.max("__n").cast("bigint").alias("freq"),
    )
    all_cols = _union(
        [
            df.sparkSession.createDataFrame(
                [(name, f.name) for f in df.schema.fields if isinstance(f.dataType, StringType)],
                "table_name string, column_name string",
            )
            for name, df in tables.items()
            if any(isinstance(f.dataType, StringType) for f in df.schema.fields)
        ]
    )
    out = all_cols.join(stats, ["table_name", "column_name"], "left")
    return out.select(
        "table_name", "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
        "top", "freq",
    )


def preview_rows(df: DataFrame, order_by: Sequence, n: int = 5) -> DataFrame:
    """First and last ``n`` rows by an explicit ordering (``end``, ``rank``, columns).

    ``order_by`` holds ascending sort columns; the tail uses the reverse
    order, so rank 1 of ``tail`` is the very last row. Each end is a
    distributed top-k (every task keeps its own n best before a merge).
    """
    from pyspark.sql import Window

    asc = [c.asc_nulls_last() if hasattr(c, "asc_nulls_last") else F.col(c).asc_nulls_last() for c in order_by]
    desc = [c.desc_nulls_first() if hasattr(c, "desc_nulls_first") else F.col(c).desc_nulls_first() for c in order_by]
    cols = list(df.columns)

    def end(label: str, order) -> DataFrame:
        return df.orderBy(*order).limit(n).select(
            F.lit(label).alias("end"), F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols
        )

    return end("head", asc).unionByName(end("tail", desc))


def missing_report(df: DataFrame, stage: str) -> DataFrame:
    """Columns of ``df`` with NULLs: count and percentage rounded to 2 decimals."""
    from marketlens.functions.numeric import round_half_even

    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = counts.select(
        "__rows",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing_count")) for c in df.columns])),
    )
    return long.where(F.col("missing_count") > 0).select(
        F.lit(stage).alias("stage"),
        "column_name",
        F.col("missing_count").cast("bigint"),
        round_half_even(100.0 * F.col("missing_count") / F.col("__rows"), 2).alias("missing_pct"),
    )


def relationship_report(tables: Mapping[str, DataFrame], relations: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Rows and keys without a counterpart, per (child table, child column, parent table, parent column).

    Both sides are reduced to one row per key before they meet, so a key that
    most rows share costs no more than any other. Zip prefixes are padded first.
    """
    parts = []
    for child, column, parent, parent_column in relations:
        def key(name: str) -> Column:
            return (pad_zip(name) if name.endswith("zip_code_prefix") else F.col(name)).alias("key")

        refers = tables[child].select(key(column)).dropna().groupBy("key").agg(F.count(F.lit(1)).alias("child_rows"))
        known = tables[parent].select(key(parent_column)).dropna().distinct().withColumn("known", F.lit(True))
        orphan = F.col("known").isNull()
        parts.append(
            refers.join(known, "key", "full").agg(
                F.coalesce(F.sum("child_rows"), F.lit(0)).alias("child_rows"),
                F.coalesce(F.sum(F.when(orphan, F.col("child_rows"))), F.lit(0)).alias("orphan_rows"),
                F.count_if(orphan).alias("orphan_keys"),
                F.count_if(F.col("child_rows").isNull()).alias("unused_parent_keys"),
            ).select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                     F.lit(parent).alias("parent_table"), "*")
        )
    return _union(parts)


def value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and distinct values of every column of every table."""
    parts = []
    for name, df in tables.items():
        columns = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns]
        values = df.select(F.inline(F.array(*columns))).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
        found = values.groupBy("column_name").agg(
            F.sum("rows").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("nulls"),
            F.count("value").alias("distinct_values"),
        )
        names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
        counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "nulls", "distinct_values")]
        parts.append(names.join(found, "column_name", "left").select(F.lit(name).alias("table_name"), "column_name", *counts))
    return _union(parts)
