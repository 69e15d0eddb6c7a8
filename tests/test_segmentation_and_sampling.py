"""Laws of results that are not fixed exactly: k-means, sampling, approximations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import analysis as A
from marketlens.operators import segmentation as SEG
from marketlens.operators.stats import standardize
from marketlens.plans import statistics as S
from marketlens.plans.fact import load_fact


def _kmeans_pp_cost(x, k, seed, iters=100):
    rng = np.random.default_rng(seed)
    centers = [x[rng.integers(len(x))]]
    for _ in range(k - 1):
        d = np.min(((x[:, None, :] - np.array(centers)[None]) ** 2).sum(-1), axis=1)
        centers.append(x[rng.choice(len(x), p=d / d.sum())])
    c = np.array(centers)
    for _ in range(iters):
        lab = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
        new = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
        if np.allclose(new, c):
            break
        c = new
    return float(((x - c[lab]) ** 2).sum())


def test_kmeans_laws(spark, sf001):
    seg = S.rfm_kmeans_segmentation(spark, sf001)
    z = standardize(seg, ["Recency", "Frequency", "Monetary"]).fillna(0.0).toPandas()
    x = z[["Recency_z", "Frequency_z", "Monetary_z"]].to_numpy()
    lab = z["customer_segment"].to_numpy()
    assert set(lab) == {0, 1, 2, 3}
    means = np.array([x[lab == j].mean(0) for j in range(4)])
    d = ((x[:, None, :] - means[None]) ** 2).sum(-1)
    best = d.min(1)
    assert np.all(d[np.arange(len(x)), lab] <= best + 1e-9)
    monetary = [z["Monetary"][lab == j].mean() for j in range(4)]
    assert monetary == sorted(monetary)
    cost = float(best.sum())
    reference = min(_kmeans_pp_cost(x, 4, s) for s in range(10))
    assert cost <= reference * 1.02
    assert seg.count() == seg.select("customer_unique_id").distinct().count() == A.rfm_features(
        load_fact(spark, sf001)).count()


def test_cluster_profile_laws(spark, sf001):
    prof = S.rfm_cluster_profile(spark, sf001).orderBy("customer_segment").collect()
    rfm = A.rfm_features(load_fact(spark, sf001)).agg(F.count("*"), F.avg("Monetary")).first()
    assert sum(r["customers"] for r in prof) == rfm[0]
    weighted = sum(r["customers"] * r["mean_monetary"] for r in prof) / rfm[0]
    assert weighted == pytest.approx(rfm[1])
    assert [r["mean_monetary"] for r in prof] == sorted(r["mean_monetary"] for r in prof)


def test_sample_is_repeatable_subset(spark, sf001):
    fact = load_fact(spark, sf001)
    eligible = fact.where(F.col("delivery_time").isNotNull() & F.col("review_score").isNotNull())
    n = eligible.count()
    a = S.review_delivery_sample(spark, sf001).collect()
    b = S.review_delivery_sample(spark, sf001).collect()
    assert len(a) == min(5000, n)
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    keys = {(r[0], r[1], r[2]) for r in a}
    assert len(keys) == len(a)
    small = S.review_delivery_sample(spark, sf001, n=10)
    joined = small.join(eligible, ["order_id", "order_item_id", "review_id", "delivery_time", "review_score"], "left_semi")
    assert joined.count() == 10


def test_approx_quantiles_within_rank_error(spark, sf001):
    vals = np.sort(load_fact(spark, sf001).where("total_payment_value IS NOT NULL").toPandas()["total_payment_value"])
    n = len(vals)
    for r in S.approx_payment_quantiles(spark, sf001).collect():
        below = np.sum(vals < r["value"])
        above = np.sum(vals > r["value"])
        assert below <= r["q"] * n + 0.001 * n + 1e-9
        assert above <= (1 - r["q"]) * n + 0.001 * n + 1e-9


def test_approx_monthly_buyers_within_five_percent(spark, sf001):
    fact = load_fact(spark, sf001).where("order_purchase_timestamp IS NOT NULL").withColumn(
        "month", F.trunc(F.col("order_purchase_timestamp").cast("date"), "month"))
    exact = {r["month"]: r["b"] for r in fact.groupBy("month").agg(F.count_distinct("customer_unique_id").alias("b")).collect()}
    for r in S.approx_monthly_buyers(spark, sf001).collect():
        e = exact[r["month"]]
        if e < 100:
            assert r["buyers"] == e
        assert abs(r["buyers"] - e) <= 0.05 * e


def test_approx_monthly_buyers_keeps_one_sketch_per_month(spark, sf001):
    plan = S.approx_monthly_buyers(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    sketches = [line for line in plan.splitlines() if "approx_count_distinct" in line]
    assert sketches and not any("order_id" in line for line in sketches)
