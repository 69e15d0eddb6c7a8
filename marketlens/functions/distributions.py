"""Student-t tail probabilities and quantiles.

Statistical tests here reduce the data to a handful of moments in one
distributed aggregate; only the final conversion of a statistic into a
p-value (or of a confidence level into a critical value) needs these
special functions. They are evaluated on the single aggregated row through
vectorised pandas UDFs, so no per-row Python runs over the data itself.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Nodes on each piece of the integral; the integrand is smooth.
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(40)
_PIECES = 12


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom.

    With ``t = sqrt(df) * tan(u)`` the density becomes ``cos(u) ** (df - 1)`` up
    to a constant, and the tail an integral of ``sin(v) ** (df - 1)`` from 0 to
    the angle whose tangent is ``sqrt(df) / |t|``.
    """
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    end = math.atan2(math.sqrt(df), abs(t))
    # Far below the end the integrand is too small to count.
    reach = min(end, 60.0 / max((df - 1) / math.tan(end), 1e-9), 12.0 / math.sqrt(max(df - 1, 1e-9)))
    edges = np.linspace(end - reach, end, _PIECES + 1)
    half = np.diff(edges)[:, None] / 2
    angles = edges[:-1, None] + half * (1 + _NODES)
    scale = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) + math.log(2 / math.sqrt(math.pi))
    return min(1.0, float((np.exp(scale + (df - 1) * np.log(np.sin(angles))) * half * _WEIGHTS).sum()))


def t_critical_value(confidence: float, df: float) -> float:
    """Two-sided critical value: the t with P(|T| >= t) = 1 - confidence."""
    if df is None or math.isnan(df) or df <= 0:
        return float("nan")
    alpha = 1.0 - confidence
    lo, hi = 0.0, 1.0
    while t_two_sided_p(hi, df) > alpha:
        hi *= 2.0
        if hi > 1e12:
            return float("inf")
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if t_two_sided_p(mid, df) > alpha:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-14 * max(1.0, hi):
            break
    return (lo + hi) / 2.0


@F.pandas_udf(DoubleType())
def _t_two_sided_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series(
        [None if (pd.isna(a) or pd.isna(b)) else t_two_sided_p(float(a), float(b)) for a, b in zip(t, df)],
        dtype="float64",
    )


@F.pandas_udf(DoubleType())
def _t_critical_udf(confidence: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series(
        [None if (pd.isna(a) or pd.isna(b)) else t_critical_value(float(a), float(b)) for a, b in zip(confidence, df)],
        dtype="float64",
    )


def t_two_sided_p_col(t: Column, df: Column) -> Column:
    """Column version of :func:`t_two_sided_p` (NULL in, NULL out)."""
    return _t_two_sided_p_udf(t.cast("double"), df.cast("double"))


def t_critical_value_col(confidence: float, df: Column) -> Column:
    """Column version of :func:`t_critical_value` (NULL df gives NULL)."""
    return _t_critical_udf(F.lit(float(confidence)), df.cast("double"))
