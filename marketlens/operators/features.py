"""Row features: order values, delivery times, flags and bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.timestamps import days_between


def add_order_value(df: DataFrame, null_freight_as_zero: bool = False) -> DataFrame:
    """``order_value = price + freight_value`` per row."""
    freight = F.coalesce(F.col("freight_value"), F.lit(0.0)) if null_freight_as_zero else F.col("freight_value")
    return df.withColumn("order_value", F.col("price") + freight)


def add_total_order_value(df: DataFrame) -> DataFrame:
    """Sum of ``order_value`` over all rows of the order, on every row.

    A window partitioned by ``order_id``: when the rows are already
    hash-partitioned by order (as after the order joins) no shuffle is added.
    """
    return df.withColumn("total_order_value", F.sum("order_value").over(Window.partitionBy("order_id")))


def add_delivery_time(df: DataFrame, floor_at_zero: bool = False) -> DataFrame:
    """Fractional days from purchase to delivery; optionally negatives -> 0."""
    d = days_between("order_delivered_customer_date", "order_purchase_timestamp")
    if floor_at_zero:
        d = F.when(d < 0, F.lit(0.0)).otherwise(d)
    return df.withColumn("delivery_time", d)


def add_delay(df: DataFrame) -> DataFrame:
    """Fractional days from the estimate to delivery; positive is late."""
    return df.withColumn("delay", days_between("order_delivered_customer_date", "order_estimated_delivery_date"))


def late_flag() -> Column:
    """1 when delivered strictly after the estimate, else 0 (NULL dates give 0)."""
    return F.when(
        F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), F.lit(1)
    ).otherwise(F.lit(0))


def add_late_flag(df: DataFrame, name: str = "is_late_delivery") -> DataFrame:
    return df.withColumn(name, late_flag())


def churn_flag(recency: Column, days: float = 90, labels: tuple[object, object] = ("Churned", "Active")) -> Column:
    """``labels[0]`` when ``recency > days``, else ``labels[1]`` (NULL is not churned)."""
    return F.when(recency > F.lit(days), F.lit(labels[0])).otherwise(F.lit(labels[1]))


def bin_by_edges(value: Column, edges: Sequence[float]) -> Column:
    """Index of the right-closed bin ``(edges[i], edges[i+1]]``; NULL outside."""
    expr = None
    for i in range(len(edges) - 1):
        cond = (value > F.lit(float(edges[i]))) & (value <= F.lit(float(edges[i + 1])))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(None).cast("int")) if expr is not None else F.lit(None).cast("int")


def bin_by_quantiles(df: DataFrame, column: str, q: int = 5, index_col: str = "bin_index") -> DataFrame:
    """Quantile bins with exact edges (repeated edges dropped).

    Bins are right-closed between consecutive distinct edges; the first one
    also holds the minimum. Adds ``index_col``, ``lower`` and ``upper``. The
    edges are one small array computed in a single aggregate and broadcast.
    """
    from marketlens.operators.quantiles import exact_quantiles

    probs = [i / q for i in range(q + 1)]
    edges = exact_quantiles(df, column, probs).select(F.array_distinct("quantiles").alias("__edges"))
    x = F.col(column).cast("double")
    out = df.where(F.col(column).isNotNull()).crossJoin(F.broadcast(edges))
    # Number of interior edges strictly below x; the minimum falls in bin 0.
    n_below = F.size(F.filter(F.slice(F.col("__edges"), 2, F.greatest(F.size("__edges") - 2, F.lit(0))), lambda e: e < x))
    out = out.withColumn(index_col, n_below.cast("int"))
    # A constant column has a single edge and so no bin: ``upper`` is NULL.
    out = out.withColumn("lower", F.try_element_at("__edges", F.col(index_col) + 1)).withColumn(
        "upper", F.try_element_at("__edges", F.col(index_col) + 2)
    )
    return out.drop("__edges")
