"""Exact and approximate quantiles whose tasks stay small however many rows there are.

Exact quantiles use linear interpolation between order statistics at
position ``q * (n - 1)`` (counting from 0), the definition pandas and most
dashboards use.

The rows are first reduced to one count per distinct value. For each rank that
is needed, the range of values is divided into equal buckets, the
bucket that holds the rank is found from the buckets' counts, and it is divided
again. The few values left in the last bucket are put in order. Every step is a
partial aggregate, so values that many rows share cost no more than others, and no
task collects a share of the rows.

Groups (``by``) are processed together; one row per group and rank is
broadcast, so ``by`` is meant for a bounded set of groups such as the columns of a table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import materialize

_BUCKETS = 4096
_DIVISIONS = 2


def exact_quantiles(
    df: DataFrame, value: str | Column, qs: Sequence[float], by: Sequence[str] = (), times: str | None = None
) -> DataFrame:
    """Exact quantiles of ``value`` per group: ``*by, n, quantiles`` (array aligned with ``qs``).

    NULL values are ignored. ``times`` names a column that says how many equal rows a row stands for. A group without values has no row; without
    ``by`` there is always one row, with NULL quantiles if there are no values.
    """
    x = (F.col(value) if isinstance(value, str) else value).cast("double")
    keys = list(by) or ["__all"]
    named = [F.col(c) for c in by] or [F.lit(0).alias("__all")]
    values = df.select(*named, x.alias("__x"), (F.col(times) if times else F.lit(1)).alias("__each")).where("__x IS NOT NULL")
    # Written once, as each division reads the counts again.
    counts = materialize(values.groupBy(*keys, "__x").agg(F.sum("__each").alias("__times")), "value-counts")
    totals = counts.groupBy(*keys).agg(F.sum("__times").alias("__n"), F.min("__x").alias("__lo"), F.max("__x").alias("__hi"))

    positions = [F.lit(float(q)) * (F.col("__n") - 1) for q in qs]
    ranks = F.array_distinct(F.array(*[f(p) for p in positions for f in (F.floor, F.ceil)]))
    places = totals.select(*keys, F.explode(ranks).alias("__rank"), "__lo", "__hi", F.lit(0).cast("long").alias("__below"))

    def at_rank(rows: DataFrame, order: str) -> DataFrame:
        """The row of each rank's running count that reaches the rank."""
        upto = F.col("__below") + F.sum("__times").over(Window.partitionBy(*keys, "__rank").orderBy(order))
        rows = rows.withColumn("__upto", upto)
        return rows.where((F.col("__upto") > F.col("__rank")) & (F.col("__upto") - F.col("__times") <= F.col("__rank")))

    def inside(places: DataFrame) -> DataFrame:
        return counts.join(F.broadcast(places), keys).where("__x BETWEEN __lo AND __hi")

    for _ in range(_DIVISIONS):
        share = (F.col("__x") - F.col("__lo")) / (F.col("__hi") - F.col("__lo"))
        bucket = F.when(F.col("__hi") > F.col("__lo"), F.least(F.floor(share * _BUCKETS), F.lit(_BUCKETS - 1))).otherwise(0)
        buckets = inside(places).groupBy(*keys, "__rank", "__below", bucket.alias("__bucket")).agg(
            F.sum("__times").alias("__times"), F.min("__x").alias("__lo"), F.max("__x").alias("__hi")
        )
        below = (F.col("__upto") - F.col("__times")).alias("__below")
        places = at_rank(buckets, "__bucket").select(*keys, "__rank", "__lo", "__hi", below)
    # Two values per quantile.
    found = at_rank(inside(places), "__x").groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("__rank", "__x"))).alias("__values")
    )
    out = totals.select(*keys, "__n").join(found, keys)
    if not by:
        out = df.sparkSession.range(1).select(F.lit(0).alias("__all")).join(out, "__all", "left").fillna(0, ["__n"])
    quantiles = []
    for position in positions:
        low, high = (F.try_element_at("__values", f(position)) for f in (F.floor, F.ceil))
        # low + fraction * (high - low) is exact when the two neighbours are equal.
        quantiles.append(low + (position - F.floor(position)) * (high - low))
    return out.select(*by, F.col("__n").cast("bigint").alias("n"), F.array(*quantiles).alias("quantiles"))


def exact_percentiles_row(df: DataFrame, spec: Mapping[str, tuple[str, float]], times: str | None = None) -> DataFrame:
    """One row with ``alias -> exact percentile of column at q`` for each entry.

    All columns are handled in one computation: they are
    unpivoted to ``(column, value)`` and grouped by column. ``times`` is as in :func:`exact_quantiles`.
    """
    columns = sorted({c for c, _ in spec.values()})
    qs = sorted({float(q) for _, q in spec.values()})
    long = df.select(
        *([times] if times else []),
        F.inline(F.array(*[F.struct(F.lit(c).alias("__c"), F.col(c).cast("double").alias("__v")) for c in columns])),
    )
    per_col = exact_quantiles(long, "__v", qs, by=["__c"], times=times)
    pivot = per_col.agg(*[F.max(F.when(F.col("__c") == c, F.col("quantiles"))).alias(f"__q_{i}") for i, c in enumerate(columns)])
    outs = [F.col(f"__q_{columns.index(c)}")[qs.index(float(q))].alias(alias) for alias, (c, q) in spec.items()]
    return pivot.select(*outs)


def approx_percentiles_row(df: DataFrame, spec: Mapping[str, tuple[str, float]], accuracy: int = 10000) -> DataFrame:
    """Like :func:`exact_percentiles_row` with ``percentile_approx``.

    The result for quantile q is an input value whose rank is within
    ``n / accuracy`` of ``q * n``.
    """
    by_col: dict[str, list[tuple[str, float]]] = {}
    for alias, (c, q) in spec.items():
        by_col.setdefault(c, []).append((alias, q))
    aggs = [
        F.percentile_approx(F.col(c).cast("double"), [float(q) for _, q in items], accuracy).alias(f"__p_{c}")
        for c, items in by_col.items()
    ]
    row = df.agg(*aggs)
    outs = []
    for c, items in by_col.items():
        for i, (alias, _) in enumerate(items):
            outs.append(F.col(f"__p_{c}")[i].alias(alias))
    return row.select(*outs)


def quantile_table(df: DataFrame, column: str, qs: Iterable[float], approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Long table ``(q, value)``, one row per requested quantile."""
    qs = [float(q) for q in qs]
    if approx:
        arr = df.agg(F.percentile_approx(F.col(column).cast("double"), qs, accuracy).alias("__vals"))
    else:
        arr = exact_quantiles(df, column, qs).select(F.col("quantiles").alias("__vals"))
    return arr.select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("__vals").alias("value"))))
