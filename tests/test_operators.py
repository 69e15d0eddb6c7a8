"""Operators on small rows built here, including odd ones."""

import pytest
from pyspark.sql import functions as F

from marketlens.operators.aggregates import first_non_null, most_frequent, payment_summary, row_order_key
from marketlens.operators.analysis import DELAY_BAND_EDGES, DELAY_BAND_LABELS, revenue_concentration
from marketlens.operators.features import bin_by_edges, bin_by_quantiles
from marketlens.operators.histogram import equal_width_histogram
from marketlens.operators.joins import translate_category

PAY = "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double"


def test_dominant_payment_is_largest_single_row(spark):
    df = spark.createDataFrame(
        [("o1", 1, "voucher", 1, 30.0), ("o1", 2, "voucher", 1, 30.0), ("o1", 3, "credit_card", 4, 40.0),
         ("o2", 1, "credit_card", 1, 50.0), ("o2", 2, "voucher", 1, 50.0)], PAY)
    rows = {r["order_id"]: r for r in payment_summary(df).collect()}
    assert rows["o1"]["dominant_payment_type"] == "credit_card"
    assert rows["o1"]["total_payment_value"] == 100.0 and rows["o1"]["payment_installments_total"] == 4
    assert rows["o2"]["dominant_payment_type"] == "credit_card"


def test_histogram_closes_last_bin_and_widens_constant_range(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4, 5, 5)], "x double")
    assert [r["count"] for r in equal_width_histogram(df, "x", 5).orderBy("bin").collect()] == [1, 1, 1, 1, 2]
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = equal_width_histogram(const, "x", 2).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [0, 2]
    assert (rows[0]["lower"], rows[1]["upper"]) == (2.5, 3.5)


def test_quantile_bins_drop_repeated_edges(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 1, 1, 1, 1, 1, 2, 3, 4, 5)], "x double")
    out = bin_by_quantiles(df, "x", 5).groupBy("bin_index", "lower", "upper").count().orderBy("bin_index").collect()
    bounds = [b for r in out for b in (r["lower"], r["upper"])]
    assert bounds == pytest.approx([1.0, 1.4, 1.4, 3.2, 3.2, 5.0])
    assert [r["count"] for r in out] == [6, 2, 2]


def test_delay_bands_are_right_closed(spark):
    df = spark.createDataFrame([(x,) for x in (-50.0, -10.0, 0.0, 50.0, 50.1)], "d double")
    idx = [r[0] for r in df.select(bin_by_edges(F.col("d"), DELAY_BAND_EDGES)).collect()]
    labels = [None if i is None else DELAY_BAND_LABELS[i] for i in idx]
    assert labels == [None, "Very Early", "On Time", "Severe Delay", None]


def test_category_translation_fallbacks(spark):
    df = spark.createDataFrame([("cama",), ("rare",), (None,)], "product_category_name string")
    lookup = spark.createDataFrame([("cama", "bed")], "product_category_name string, product_category_name_english string")
    got = [r[0] for r in translate_category(df, lookup).select("product_category_name_english").collect()]
    assert sorted(got) == ["Unknown", "bed", "rare"]


def test_mode_ties_and_first_non_null(spark):
    df = spark.createDataFrame(
        [("u", "b", None, "2020-01-02 00:00:00"), ("u", "a", "x", "2020-01-03 00:00:00"),
         ("u", "b", "y", "2020-01-04 00:00:00"), ("u", "a", None, "2020-01-01 00:00:00")],
        "k string, v string, city string, order_purchase_timestamp string",
    )
    r = df.groupBy("k").agg(
        most_frequent("v").alias("m"), first_non_null("city", row_order_key("order_purchase_timestamp")).alias("c")
    ).first()
    assert r["m"] == "a" and r["c"] == "x"


def test_revenue_concentration_small_and_ties(spark):
    nine = spark.createDataFrame([(float(i),) for i in range(9)], "total_payment_value double")
    r = revenue_concentration(nine).first()
    assert r["top_rows"] == 0 and r["top_revenue"] == 0.0 and r["top_share"] == 0.0
    # twenty rows: 10.0 three times, 5.0 and NULLs; the top two are 10 + 10
    rows = [(10.0,)] * 3 + [(5.0,)] * 7 + [(None,)] * 10
    r = revenue_concentration(spark.createDataFrame(rows, "total_payment_value double")).first()
    assert (r["rows"], r["top_rows"], r["top_revenue"], r["total_revenue"]) == (20, 2, 20.0, 65.0)


def test_revenue_concentration_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    # values spread over several magnitudes with many ties, some NULLs and a negative refund
    vals = [round(rnd.choice([rnd.uniform(0, 5), rnd.uniform(10, 400), rnd.uniform(1e3, 1e5)]), 2) for _ in range(3000)]
    vals += [vals[i] for i in range(0, 600, 3)] + [None] * 150 + [-12.5]
    df = spark.createDataFrame([(v,) for v in vals], "total_payment_value double")
    for share in (0.1, 0.37, 1.0):
        r = revenue_concentration(df, share).first()
        k = int(len(vals) * share)
        ranked = sorted((v for v in vals if v is not None), reverse=True) + [0.0] * vals.count(None)
        assert r["top_rows"] == k
        assert r["top_revenue"] == pytest.approx(sum(ranked[:k]), rel=1e-9)


def test_quantile_bins_of_constant_column_are_empty(spark):
    from marketlens.operators.analysis import review_by_freight_bracket

    df = spark.createDataFrame([(7.0, 5), (7.0, 4)], "freight_value double, review_score int")
    assert review_by_freight_bracket(df).count() == 0
