"""Runs that follow an interrupted run or changed input, and clusters that lose all their buyers."""

import os
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from marketlens.operators import segmentation
from marketlens.plans import fact
from marketlens.plans.fact import load_fact
from marketlens.plans.kpis import kpi_report
from marketlens.session import dataset_token
from marketlens.sources.raw import RAW_TABLES, read_raw_table
from marketlens.sources.sinks import publish_table, restore_table


def _ids(spark, path):
    return sorted(r["id"] for r in spark.read.parquet(path).collect())


@pytest.mark.parametrize("left", ["part", "aside", "swapped"])
def test_one_copy_remains_after_a_stopped_publish(spark, left):
    base = tempfile.mkdtemp(prefix="ml-stopped-")
    target = os.path.join(base, "table")
    publish_table(spark.range(4), target)
    if left == "part":  # stopped while writing
        os.makedirs(f"{target}._new/_temporary")
    elif left == "aside":  # stopped between the two renames
        spark.range(9).write.parquet(f"{target}._new")
        os.rename(target, f"{target}._old")
    else:  # stopped before the earlier copy was removed
        spark.range(9).write.parquet(f"{target}._old")
    restore_table(spark, target)
    assert _ids(spark, target) == [0, 1, 2, 3]
    publish_table(spark.range(2), target)
    assert _ids(spark, target) == [0, 1]
    assert os.listdir(base) == ["table"]


def test_outputs_do_not_move_with_the_working_folder(spark, monkeypatch):
    monkeypatch.chdir(tempfile.gettempdir())
    before = dataset_token(spark, "file:/data/shop"), dataset_token(spark, "/data/shop/")
    monkeypatch.chdir("/")
    assert before == (dataset_token(spark, "/data/shop"),) * 2


def test_later_application_uses_the_stored_fact_table(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.001"
    # Other tests may have written this fact table to places of their own.
    monkeypatch.setattr(fact, "_FACT_PATHS", {})
    expected = sorted(map(tuple, kpi_report(spark, folder).collect()))
    monkeypatch.setattr(fact, "_FACT_PATHS", {})
    monkeypatch.setattr(fact, "write_fact", None)
    assert sorted(map(tuple, kpi_report(spark, folder).collect())) == expected


def test_fact_table_follows_changed_raw_tables(spark, data_root):
    source = f"{data_root}/sf0.001"
    folder = tempfile.mkdtemp(prefix="ml-changed-")
    for table in RAW_TABLES:
        read_raw_table(spark, source, table).write.parquet(f"{folder}/{table}.parquet")
    before = load_fact(spark, folder)
    orders = {r["order_id"] for r in before.select("order_id").distinct().collect()}
    gone = min(orders)
    kept = read_raw_table(spark, source, "shop_orders").where(F.col("order_id") != gone)
    kept.write.mode("overwrite").parquet(f"{folder}/shop_orders.parquet")
    after = {r["order_id"] for r in load_fact(spark, folder).select("order_id").distinct().collect()}
    assert after == orders - {gone}


def test_empty_cluster_restarts_at_the_farthest_buyers(spark, monkeypatch):
    class FarCentre:
        """Stands in for a fit that left one of its three centres without any buyer."""

        def __init__(self, **_):
            pass

        def fit(self, _points):
            centres = [[-1.0, 0.0, -1.0], [1.0, 0.0, 1.0], [99.0, 99.0, 99.0]]
            return SimpleNamespace(summary=SimpleNamespace(trainingCost=1.0), clusterCenters=lambda: centres)

    monkeypatch.setattr(segmentation, "KMeans", FarCentre)
    money = [1.0, 1.1, 50.0, 50.1, 100.0, 100.1]
    rfm = spark.createDataFrame([(str(i), m, 1.0, m) for i, m in enumerate(money)], "buyer string, Recency double, Frequency double, Monetary double")
    rows = segmentation.kmeans_segments(rfm, k=3, restarts=1).orderBy("buyer").collect()
    assert [r["customer_segment"] for r in rows] == [0, 0, 1, 1, 2, 2]


def test_fewer_distinct_buyers_than_clusters(spark):
    rfm = spark.createDataFrame(
        [(str(i), float(i % 2), 1.0, float(i % 2)) for i in range(8)], "buyer string, Recency double, Frequency double, Monetary double"
    )
    rows = segmentation.kmeans_segments(rfm, k=4, restarts=2).collect()
    assert len(rows) == 8
    assert {(r["Monetary"], r["customer_segment"]) for r in rows} == {(0.0, 0), (1.0, 1)}
