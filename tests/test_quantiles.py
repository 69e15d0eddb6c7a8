"""Bounded-memory exact quantiles equal Spark's exact percentile aggregate."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.operators.quantiles import exact_percentiles_row, exact_quantiles

QS = [0.0, 0.01, 0.2, 0.25, 0.5, 0.75, 0.99, 1.0]


@pytest.mark.parametrize("n,distinct", [(1, 1), (2, 2), (7, 3), (1000, 1000), (5000, 40), (20000, 20000)])
def test_matches_exact_percentile(spark, n, distinct):
    rnd = random.Random(n)
    rows = [(rnd.choice("ab"), float(rnd.randrange(distinct)) * 0.37 if rnd.random() > 0.05 else None) for _ in range(n)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r["quantiles"] for r in exact_quantiles(df, "x", QS, by=["g"]).collect()}
    want = {r["g"]: r["p"] for r in df.groupBy("g").agg(F.percentile("x", F.array(*[F.lit(q) for q in QS])).alias("p")).collect()}
    for g, p in want.items():
        if p is None:
            assert got.get(g) is None or all(v is None for v in got[g])
        else:
            assert got[g] == pytest.approx(p, rel=1e-12, abs=1e-12)


def test_heavy_ties_and_a_long_tail(spark):
    df = spark.range(20000).selectExpr("CASE WHEN id % 10 < 8 THEN 1.0 ELSE pow(1.01, id % 3000) END AS x")
    got = exact_quantiles(df, "x", QS).first()
    want = df.agg(F.percentile("x", F.array(*[F.lit(q) for q in QS]))).first()[0]
    assert got["n"] == 20000 and got["quantiles"] == pytest.approx(want, rel=1e-12)


def test_empty_input_gives_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    r = exact_percentiles_row(df, {"m": ("x", 0.5)}).first()
    assert r["m"] is None



@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    values=st.lists(st.one_of(st.none(), st.integers(-50, 50).map(lambda v: v / 4.0)), min_size=0, max_size=300),
)
def test_property_matches_exact_percentile(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_quantiles(df, "x", QS).first()["quantiles"]
    want = df.agg(F.percentile("x", F.array(*[F.lit(q) for q in QS]))).first()[0]
    if want is None:
        assert all(v is None for v in got)
    else:
        assert got == pytest.approx(want, rel=1e-12, abs=1e-12)
