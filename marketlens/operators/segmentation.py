"""RFM segmentation with k-means.

Features are standardised with the population standard deviation, then
clustered with MLlib's distributed k-means (k-means|| seeding) from several
seeds; the lowest-cost model wins. Lloyd refinement passes follow,
written as DataFrame expressions over the ``k`` centres: each pass assigns
every buyer to its nearest centre (ties to the lower label) and recomputes
the centres as cluster means, until the assignment is stable. Labels are
numbered by ascending mean Monetary. A missing feature value is placed at
the feature's mean (z = 0) so that no buyer is left out. Only the ``k`` centres (k x 3 numbers)
ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.stats import standardize
from marketlens.session import materialize

RFM_COLUMNS = ("Recency", "Frequency", "Monetary")


def _distance(zcols: Sequence[str], center: list[float]) -> Column:
    return sum(((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(zcols, center)), F.lit(0.0))


def _nearest(zcols: Sequence[str], centers: list[list[float]]) -> Column:
    dists = [_distance(zcols, center) for center in centers]
    k = len(centers)
    expr = None
    for i in range(k - 1):
        cond = None
        for j in range(i + 1, k):
            c = dists[i] <= dists[j]
            cond = c if cond is None else cond & c
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return (expr.otherwise(F.lit(k - 1)) if expr is not None else F.lit(0)).cast("int")


def kmeans_segments(
    rfm: DataFrame,
    k: int = 4,
    seed: int = 42,
    restarts: int = 10,
    max_iter: int = 50,
    parallel_restarts: int = 4,
    columns: Sequence[str] = RFM_COLUMNS,
    order_by: str = "Monetary",
) -> DataFrame:
    """Add ``customer_segment`` (0..k-1) to an RFM table."""
    zcols = [f"{c}_z" for c in columns]
    # A buyer with a missing feature (no readable purchase time) sits at the
    # feature's mean, so every buyer still receives a segment.
    z = standardize(rfm, columns).fillna(0.0, subset=zcols)
    # k-means reads the points once per iteration and restart: write them once
    # (short lineage, partitions sized to the data) and keep them cached.
    points = materialize(VectorAssembler(inputCols=zcols, outputCol="__features").transform(z), "rfm-points").persist()
    def fit(i: int) -> tuple[float, int, list[list[float]]]:
        model = KMeans(
            k=k, seed=seed + i, maxIter=max_iter, tol=1e-6, featuresCol="__features", initMode="k-means||"
        ).fit(points)
        return model.summary.trainingCost, i, [list(map(float, c)) for c in model.clusterCenters()]

    # Restarts are independent Spark jobs; submitting them from a few threads
    # lets the scheduler overlap them instead of running one small job at a time.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_restarts, restarts))) as pool:
        fits = list(pool.map(fit, range(restarts)))
    centers = min(fits, key=lambda f: (f[0], f[1]))[2]
    base = points.drop("__features")
    # Each pass lowers the total distance, so the assignment becomes stable.
    while True:
        near = base.withColumn("__label", _nearest(zcols, centers))
        means = near.groupBy("__label").agg(*[F.avg(c).alias(c) for c in zcols], F.avg(order_by).alias("__order"))
        found = {r["__label"]: r for r in means.collect()}
        moved = [[float(found[i][c]) for c in zcols] if i in found else centers[i] for i in range(len(centers))]
        empty = [i for i in range(len(centers)) if i not in found]
        if empty:
            # A cluster without buyers starts again at those farthest from their centre.
            gap = F.least(*[_distance(zcols, c) for c in centers], F.lit(float("inf")))
            far = base.select(*zcols, gap.alias("__gap")).where("__gap > 0").distinct().orderBy(F.desc("__gap"), *zcols)
            for i, row in zip(empty, far.limit(len(empty)).collect()):
                moved[i] = [float(row[c]) for c in zcols]
        if moved == centers or base.where(_nearest(zcols, centers) != _nearest(zcols, moved)).isEmpty():
            break
        centers = moved
    order = sorted(found, key=lambda i: (found[i]["__order"], i))
    points.unpersist()
    label = _nearest(zcols, [centers[i] for i in order])
    return base.withColumn("customer_segment", label).select(*rfm.columns, "customer_segment")


def cluster_profile(segmented: DataFrame, columns: Sequence[str] = RFM_COLUMNS) -> DataFrame:
    """Buyers and mean unscaled features per cluster."""
    return segmented.groupBy("customer_segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        *[F.avg(c).alias(f"mean_{c.lower()}") for c in columns],
    )


def within_cluster_cost(segmented: DataFrame, columns: Sequence[str] = RFM_COLUMNS) -> DataFrame:
    """Total squared distance of standardised points to their cluster means (one row)."""
    zcols = [f"{c}_z" for c in columns]
    z = standardize(segmented, columns)
    means = z.groupBy("customer_segment").agg(*[F.avg(c).alias(f"__m_{c}") for c in zcols])
    joined = z.join(F.broadcast(means), "customer_segment")
    d = sum(((F.col(c) - F.col(f"__m_{c}")) ** 2 for c in zcols), F.lit(0.0))
    return joined.agg(F.sum(d).alias("cost"))
