"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(c: Column | str, lower: Column | float | None = None, upper: Column | float | None = None) -> Column:
    """Clamp to ``[lower, upper]`` and keep NULL as NULL.

    ``greatest``/``least`` would turn a NULL input into the bound, which is
    not what a clamp of missing data means.
    """
    x = _col(c)
    out = x
    if lower is not None and upper is not None:
        return F.when(x < lower, lower).when(x > upper, upper).otherwise(x)
    if lower is not None:
        out = F.when(x < lower, lower).otherwise(x)
    if upper is not None:
        out = F.when(x > upper, upper).otherwise(x)
    return out


def round_half_even(c: Column | str, decimals: int = 0) -> Column:
    """Round to ``decimals`` places, halves to the even neighbour.

    Scales first and rounds the binary result, the way NumPy does, so
    0.545 -> 0.55 at two places (``bround`` works on the decimal value and
    would give 0.54).
    """
    scale = float(10**decimals)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)
