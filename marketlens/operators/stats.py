"""Statistics as distributed aggregates.

Correlations and tests reduce the data to co-moments in a single pass
(``regr_*``, ``var_samp``, counts). Divisions use ``try_divide`` so that a
constant column or too few rows yields NULL instead of an error under ANSI
mode. Only the final statistic -> p-value step runs in Python, on one row.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from marketlens.functions.distributions import t_critical_value_col, t_two_sided_p_col


def pearson_r(x: Column, y: Column) -> Column:
    """Pearson r over rows where both are non-NULL; NULL if n < 2 or constant."""
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    denom = F.sqrt(sxx * syy)
    return F.when(denom > 0, F.try_divide(sxy, denom))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long-form correlation matrix ``(var_a, var_b, n, r)`` for every ordered pair.

    Pairwise deletion: each pair uses the rows where both values exist. Each
    row is expanded into one (pair, x, y) entry per unordered pair and
    reduced by a grouped aggregate of four co-moments; partial aggregation
    collapses the expansion inside every task, so only one row per pair and
    task is shuffled. The diagonal is exactly 1 when the variable is not
    constant; r(a, b) and r(b, a) are the same number.
    """
    cols = list(columns)
    k = len(cols)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    entries = [
        F.struct(
            F.lit(i).alias("i"),
            F.lit(j).alias("j"),
            F.col(cols[i]).cast("double").alias("x"),
            F.col(cols[j]).cast("double").alias("y"),
        )
        for i, j in pairs
    ]
    expanded = df.select(F.inline(F.array(*entries)))
    moments = expanded.groupBy("i", "j").agg(
        F.regr_count("y", "x").alias("n"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
    )
    denom = F.sqrt(F.col("sxx") * F.col("syy"))
    r = F.when(F.col("i") == F.col("j"), F.when(F.col("sxx") > 0, F.lit(1.0))).otherwise(
        F.when(denom > 0, F.try_divide(F.col("sxy"), denom))
    )
    both = moments.select(
        F.col("n").cast("bigint").alias("n"),
        r.alias("r"),
        F.explode(
            F.array_distinct(
                F.array(
                    F.struct(F.col("i").alias("a"), F.col("j").alias("b")),
                    F.struct(F.col("j").alias("a"), F.col("i").alias("b")),
                )
            )
        ).alias("ab"),
    )
    names = F.array(*[F.lit(c) for c in cols])
    return both.select(
        F.element_at(names, F.col("ab.a") + 1).alias("var_a"),
        F.element_at(names, F.col("ab.b") + 1).alias("var_b"),
        "n",
        "r",
    )


def pearson_test(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson r between ``x`` and ``y`` with a two-sided p-value (n - 2 df)."""
    xx, yy = F.col(x).cast("double"), F.col(y).cast("double")
    row = df.where(xx.isNotNull() & yy.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), pearson_r(xx, yy).alias("r")
    )
    # Spark evaluates a UDF's arguments for every row, so they must be safe on their own.
    inside = (F.abs(F.col("r")) < 1) & (F.col("n") >= 3)
    t = F.when(inside, F.col("r") * F.sqrt(F.try_divide(F.col("n") - 2, 1 - F.col("r") * F.col("r"))))
    p = (
        F.when(F.col("r").isNull() | (F.col("n") < 3), F.lit(None).cast("double"))
        .when(F.abs(F.col("r")) >= 1.0, F.lit(0.0))
        .otherwise(t_two_sided_p_col(t, (F.col("n") - 2).cast("double")))
    )
    return row.select(
        F.col("n").cast("bigint"), "r", p.alias("p_value")
    ).withColumn("significant", F.when(F.col("p_value").isNotNull(), F.col("p_value") < 0.05))


def welch_ttest(
    df: DataFrame, value: str, group: Column, first: str, second: str, alternative: str = "two-sided",
    by: Sequence[str] = (),
) -> DataFrame:
    """Welch's unequal-variance t-test of ``first`` minus ``second`` group means.

    ``group`` labels each row; one pass computes count, mean and sample
    variance per group with conditional aggregates. Output: ``n_<g>``,
    ``mean_<g>`` for both groups, ``t_statistic``, ``df``, ``p_value``
    and ``significant`` (p < 0.05). ``alternative`` is ``two-sided``, or ``less`` or
    ``greater`` for a first mean below or above the second. The statistic is NULL when a
    group has fewer than two rows or both variances are zero. ``by`` names columns to
    test within; they come first in the output.
    """
    v = F.col(value).cast("double")
    g = group
    mom = df.groupBy(*by).agg(
        F.count_if(g == first).alias("n1"),
        F.avg(F.when(g == first, v)).alias("m1"),
        F.var_samp(F.when(g == first, v)).alias("v1"),
        F.count_if(g == second).alias("n2"),
        F.avg(F.when(g == second, v)).alias("m2"),
        F.var_samp(F.when(g == second, v)).alias("v2"),
    )
    s1 = F.col("v1") / F.col("n1")
    s2 = F.col("v2") / F.col("n2")
    valid = (F.col("n1") >= 2) & (F.col("n2") >= 2) & ((F.col("v1") > 0) | (F.col("v2") > 0))
    t = F.when(valid, (F.col("m1") - F.col("m2")) / F.sqrt(s1 + s2))
    dof = F.when(
        valid,
        (s1 + s2) * (s1 + s2) / (s1 * s1 / (F.col("n1") - 1) + s2 * s2 / (F.col("n2") - 1)),
    )
    out = mom.select(
        *by,
        F.col("n1").cast("bigint").alias(f"n_{first}"),
        F.col("m1").alias(f"mean_{first}"),
        F.col("n2").cast("bigint").alias(f"n_{second}"),
        F.col("m2").alias(f"mean_{second}"),
        t.alias("t_statistic"),
        dof.alias("df"),
    )
    p = t_two_sided_p_col(F.col("t_statistic"), F.col("df"))
    if alternative != "two-sided":
        expected = F.col("t_statistic") < 0 if alternative == "less" else F.col("t_statistic") > 0
        p = F.when(expected, p / 2).otherwise(1 - p / 2)
    out = out.withColumn("p_value", F.when(F.col("t_statistic").isNotNull(), p))
    return out.withColumn("significant", F.when(F.col("p_value").isNotNull(), F.col("p_value") < 0.05))


@F.pandas_udf(ArrayType(DoubleType()))
def _solve(matrix: pd.Series, right: pd.Series) -> pd.Series:
    """Solutions of small symmetric systems; NULL where none is unique."""

    def one(a, b):
        a = np.array(list(a), dtype=float).reshape(len(b), len(b))
        scale = np.sqrt(np.diag(a))
        if not np.all(np.isfinite(a)) or not np.all(scale > 0):
            return None
        # Scaled to correlations, so that units do not hide or feign a dependence.
        a = a / np.outer(scale, scale)
        if np.linalg.eigvalsh(a)[0] < 1e-10:
            return None
        return np.linalg.solve(a, np.array(b, dtype=float) / scale) / scale

    return pd.Series([one(a, b) for a, b in zip(matrix, right)])


def regression_within(df: DataFrame, target: str, drivers: Sequence[str], group: str) -> DataFrame:
    """Least squares of ``target`` on all drivers with a constant of its own for each group.

    The constants drop out when every value is taken as its distance from the
    group's mean, so one aggregate of co-moments per group is enough; their
    sums form a small system that is solved on one row. Output per driver:
    ``n``, Pearson ``r`` with the target, ``slope``, ``std_slope``.
    """
    names = [*drivers, target]
    rows = df.select(F.col(group).alias("__group"), *[F.col(c).cast("double").alias(c) for c in names]).dropna()
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    within = (
        rows.groupBy("__group")
        .agg(*[F.regr_sxy(F.col(b), F.col(a)).alias(f"{a}|{b}") for a, b in pairs])
        .agg(*[F.sum(F.col(f"`{a}|{b}`")).alias(f"{a}|{b}") for a, b in pairs])
    )

    def moment(a: str, b: str) -> Column:
        return F.col(f"`{a}|{b}`" if (a, b) in pairs else f"`{b}|{a}`")

    matrix = F.array(*[F.coalesce(moment(a, b), F.lit(0.0)) for a in drivers for b in drivers])
    right = F.array(*[F.coalesce(moment(a, target), F.lit(0.0)) for a in drivers])
    overall = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_pop(target).alias("__sd"),
        *[F.struct(pearson_r(F.col(c), F.col(target)).alias("r"), F.stddev_pop(c).alias("sd")).alias(c) for c in drivers],
    )
    solved = within.select(_solve(matrix, right).alias("__slopes")).crossJoin(overall)
    entries = [
        F.struct(F.lit(c).alias("driver"), F.col(f"{c}.r").alias("r"), F.col("__slopes")[i].alias("slope"),
                 F.col(f"{c}.sd").alias("sd"))
        for i, c in enumerate(drivers)
    ]
    return solved.select("n", "__sd", F.inline(F.array(*entries))).select(
        "driver", "n", "r", "slope", F.try_divide(F.col("slope") * F.col("sd"), F.col("__sd")).alias("std_slope")
    )


def linear_trend(df: DataFrame, x: str, y: str, confidence: float = 0.95) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` with a confidence interval for the slope."""
    xx, yy = F.col(x).cast("double"), F.col(y).cast("double")
    mom = df.where(xx.isNotNull() & yy.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx(yy, xx).alias("sxx"),
        F.regr_syy(yy, xx).alias("syy"),
        F.regr_sxy(yy, xx).alias("sxy"),
        F.avg(xx).alias("mx"),
        F.avg(yy).alias("my"),
    )
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    out = mom.select(
        F.col("n").cast("bigint").alias("n"),
        slope.alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.col("sxx"),
        F.col("syy"),
        F.col("sxy"),
    )
    rss = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    se = F.sqrt(rss / (F.col("n") - 2) / F.col("sxx"))
    ci_ok = F.col("slope").isNotNull() & (F.col("n") >= 3)
    tcrit = t_critical_value_col(confidence, F.when(ci_ok, (F.col("n") - 2).cast("double")))
    out = out.withColumn("__se", F.when(ci_ok, se)).withColumn("__t", F.when(ci_ok, tcrit))
    return out.select(
        "n",
        "slope",
        "intercept",
        (F.col("slope") - F.col("__t") * F.col("__se")).alias("slope_ci_low"),
        (F.col("slope") + F.col("__t") * F.col("__se")).alias("slope_ci_high"),
    )


def standardize(df: DataFrame, columns: Sequence[str], suffix: str = "_z") -> DataFrame:
    """z-scores with the population standard deviation; a constant column -> 0."""
    stats = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"__m_{c}") for c in columns],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"__s_{c}") for c in columns],
    )
    out = df.crossJoin(F.broadcast(stats))
    for c in columns:
        z = F.when(F.col(f"__s_{c}") > 0, (F.col(c) - F.col(f"__m_{c}")) / F.col(f"__s_{c}")).otherwise(F.lit(0.0))
        out = out.withColumn(f"{c}{suffix}", z)
    return out.drop(*[f"__m_{c}" for c in columns], *[f"__s_{c}" for c in columns])


def sample_rows(df: DataFrame, key: Sequence[str], n: int = 5000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, repeatable for a seed.

    Rows are ranked by a seeded 64-bit hash of their key and the ``n``
    smallest are kept (a distributed top-k: each task keeps its own ``n``
    best before a final merge), which is a uniform sample without
    replacement as far as the hash is uniform.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    return df.orderBy(h, *[F.col(c).asc_nulls_last() for c in key]).limit(n)
