"""Statistical operators against hand-checked values."""

import pytest
from pyspark.sql import functions as F

from marketlens.functions.distributions import t_critical_value, t_two_sided_p
from marketlens.operators.quantiles import exact_percentiles_row
from marketlens.operators.stats import correlation_matrix, linear_trend, pearson_test, standardize, welch_ttest


def test_t_distribution_reference_points():
    assert t_two_sided_p(2.228138852, 10) == pytest.approx(0.05, abs=1e-9)
    assert t_critical_value(0.95, 10) == pytest.approx(2.228138852, abs=1e-8)
    assert t_critical_value(0.95, 1) == pytest.approx(12.70620474, abs=1e-6)


def test_welch_ttest(spark):
    rows = [("a", float(v)) for v in (5, 4, 5, 3, 5)] + [("b", float(v)) for v in (1, 2, 3, 1)]
    df = spark.createDataFrame(rows, "g string, v double")
    r = welch_ttest(df, "v", F.col("g"), "a", "b").first()
    assert r["t_statistic"] == pytest.approx(4.247937, abs=1e-6)
    assert r["df"] == pytest.approx(6.335315, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.004769, abs=1e-6)
    assert r["significant"] is True


def test_welch_ttest_degenerate_groups_give_null(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("b", 3.0)], "g string, v double")
    r = welch_ttest(df, "v", F.col("g"), "a", "b").first()
    assert r["t_statistic"] is None and r["p_value"] is None and r["significant"] is None


def test_pearson_and_trend(spark):
    df = spark.createDataFrame(list(zip([2.0, 4.0, 6.0, 8.0, 10.0], [5.0, 5.0, 3.0, 4.0, 1.0])), "x double, y double")
    p = pearson_test(df, "x", "y").first()
    assert p["n"] == 5
    assert p["r"] == pytest.approx(-0.850420, abs=1e-6)
    assert p["p_value"] == pytest.approx(0.067866, abs=1e-6)
    assert p["significant"] is False
    t = linear_trend(df, "x", "y").first()
    assert t["slope"] == pytest.approx(-0.45)
    assert t["intercept"] == pytest.approx(6.3)
    assert t["slope_ci_low"] < t["slope"] < t["slope_ci_high"]


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 3.0), (3.0, 3.0)], "a double, b double")
    rows = {(r["var_a"], r["var_b"]): r for r in correlation_matrix(df, ["a", "b"]).collect()}
    assert len(rows) == 4
    assert rows[("a", "b")]["r"] is None and rows[("b", "b")]["r"] is None
    assert rows[("a", "a")]["r"] == 1.0 and rows[("a", "b")]["n"] == 3


def test_exact_percentiles_and_describe(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    r = exact_percentiles_row(
        df, {"p01": ("x", 0.01), "q1": ("x", 0.25), "med": ("x", 0.5), "q3": ("x", 0.75), "p99": ("x", 0.99)}
    ).first()
    assert (r["p01"], r["q1"], r["med"], r["q3"], r["p99"]) == pytest.approx((1.03, 1.75, 2.5, 4.75, 9.79))
    assert df.agg(F.stddev_samp("x")).first()[0] == pytest.approx(4.0825, abs=1e-4)


def test_standardize_population(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "a double, c double")
    rows = standardize(df, ["a", "c"]).orderBy("a").collect()
    assert [r["a_z"] for r in rows] == pytest.approx([-1.2247449, 0.0, 1.2247449])
    assert [r["c_z"] for r in rows] == [0.0, 0.0, 0.0]


def test_pearson_test_of_a_line_of_two_points_and_of_a_constant(spark):
    cases = {((1, 2), (2, 4), (3, 6)): (3, 0.0), ((1, 2), (2, 5)): (2, None), ((1, 1), (2, 1), (3, 1)): (3, None)}
    for points, expected in cases.items():
        row = pearson_test(spark.createDataFrame(list(points), "x int, y int"), "x", "y").first()
        assert (row["n"], row["p_value"]) == expected


def test_welch_test_in_one_direction(spark):
    df = spark.createDataFrame([("a", v) for v in (1.0, 2.0, 3.0)] + [("b", v) for v in (2.0, 4.0, 6.0)], "g string, v double")
    two, less, greater = (welch_ttest(df, "v", F.col("g"), "a", "b", x).first()["p_value"] for x in ("two-sided", "less", "greater"))
    assert less == pytest.approx(two / 2) and greater == pytest.approx(1 - two / 2)


@pytest.mark.parametrize("t,df,p", [(0.0, 5, 1.0), (1.0, 1, 0.5), (1.0, 2, 0.4226497308103742), (3.0, 1e6, 0.0026998), (12.0, 4, 0.000276)])
def test_known_tail_probabilities(t, df, p):
    assert t_two_sided_p(t, df) == pytest.approx(p, rel=2e-3)
