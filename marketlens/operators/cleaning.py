"""Cleaning operators: dedup, parsing, drops, imputation, clamping, selection."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.keys import pad_zip
from marketlens.functions.numeric import clip
from marketlens.functions.timestamps import parse_timestamp
from marketlens.operators.quantiles import exact_percentiles_row


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Keep one copy of each identical row (NULLs compare equal)."""
    return df.distinct()


def parse_timestamps(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse the listed text columns that exist into ``timestamp_ntz``."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: parse_timestamp(c) for c in present}) if present else df


def normalize_zips(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Left-pad the listed zip-prefix columns to five characters."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: pad_zip(c) for c in present}) if present else df


def drop_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows that are NULL in any of the listed (existing) columns.

    Each column has a condition of its own, so that it is checked before the joins that the row went through.
    """
    for c in columns:
        df = df.dropna(subset=[c]) if c in df.columns else df
    return df


def impute_median(df: DataFrame, columns: Iterable[str], times: str | None = None) -> DataFrame:
    """Fill NULLs with the column's exact median (linear interpolation).

    Medians come from one aggregate over ``df`` and are attached as a
    broadcast one-row table, so the fill is a plain projection. Filled
    columns become double, as a median of integers need not be whole. ``times`` names
    a column that says how many equal rows a row stands for.
    """
    present = [c for c in columns if c in df.columns]
    if not present:
        return df
    medians = exact_percentiles_row(df, {f"__median_{c}": (c, 0.5) for c in present}, times)
    out = df.crossJoin(F.broadcast(medians))
    out = out.withColumns({c: F.coalesce(F.col(c).cast("double"), F.col(f"__median_{c}")) for c in present})
    return out.drop(*[f"__median_{c}" for c in present])


def impute_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill NULLs of the listed columns with fixed values."""
    present = {c: v for c, v in values.items() if c in df.columns}
    return df.fillna(present) if present else df


def clip_values(df: DataFrame, column: str, lower: float | Column | None = None, upper: float | Column | None = None) -> DataFrame:
    """Clamp one column to ``[lower, upper]``, keeping NULLs."""
    return df.withColumn(column, clip(column, lower, upper))


def percentile_bounds(df: DataFrame, columns: Iterable[str], lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """One-row table of exact lower/upper percentiles per column.

    Columns are named ``<col>_lo`` and ``<col>_hi``.
    """
    spec: dict[str, tuple[str, float]] = {}
    for c in columns:
        spec[f"{c}_lo"] = (c, lower)
        spec[f"{c}_hi"] = (c, upper)
    return exact_percentiles_row(df, spec)


def winsorize(df: DataFrame, columns: Iterable[str], lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """Clamp each column to its own exact lower and upper percentiles."""
    cols = [c for c in columns if c in df.columns]
    if not cols:
        return df
    bounds = percentile_bounds(df, cols, lower, upper)
    out = df.crossJoin(F.broadcast(bounds))
    out = out.withColumns({c: clip(c, F.col(f"{c}_lo"), F.col(f"{c}_hi")) for c in cols})
    return out.drop(*[f"{c}_lo" for c in cols], *[f"{c}_hi" for c in cols])


def select_available(df: DataFrame, columns: Iterable[str], rename: Mapping[str, str] | None = None) -> DataFrame:
    """Keep the listed columns that exist, in the given order, then rename."""
    out = df.select(*[c for c in columns if c in df.columns])
    if rename:
        out = out.withColumnsRenamed({k: v for k, v in rename.items() if k in out.columns})
    return out
