"""Order-grain jobs, relationships, regression and churn model on small made-up tables with known answers."""

import datetime as dt
import random

import numpy as np
import pytest

from fixtures import GEO, LOOKUP, PRODUCT, SELLER, customer, item, order, payment, review, tables
from marketlens.operators.profiling import relationship_report
from marketlens.operators.stats import regression_within, welch_ttest
from marketlens.plans import order_grain, profiles
from marketlens.plans.churn_model import buyers_at, fit_churn
from marketlens.plans.fact import build_fact_stages
from marketlens.sources.schemas import FACT_SCHEMA
from oracle import compare_frames, run_sql
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def fact(spark):
    """One buyer with a two-item, two-review order in January and an order in March; another with one in February."""
    raw = tables(
        spark,
        shop_orders=[
            order("o1", "c1", "2020-01-05 10:00:00", "2020-01-10 10:00:00", "2020-01-09"),
            order("o2", "c2", "2020-03-01 00:00:00", "2020-03-02 00:00:00", "2020-03-09"),
            order("o3", "c3", "2020-02-29 23:00:00", "2020-03-02 00:00:00", "2020-03-09"),
        ],
        shop_customers=[customer("c1", "u1"), customer("c2", "u1"), customer("c3", "u2")],
        order_items=[item("o1", 1), item("o1", 2), item("o2", 1), item("o3", 1)],
        order_payments=[payment("o1", 1, "card", 20.0), payment("o2", 1, "card", 10.0)],
        order_reviews=[review("r1", "o1", 5), review("r2", "o1", 2)],
        products=[PRODUCT], sellers=[SELLER], geolocation=[GEO], category_translation=[LOOKUP],
    )
    return build_fact_stages(raw, checkpoint=False).fact.cache()


def test_items_and_reviews_of_an_order_count_once(fact):
    rows = {r["order_id"]: r for r in order_grain.order_kpis(fact).collect()}
    o1 = rows["o1"]
    assert (o1["items"], o1["item_value"], o1["order_value"], o1["avg_review_score"]) == (2, 20.0, 20.0, 3.5)
    assert (o1["freight_pct"], o1["is_late_delivery"], o1["total_payment_value"]) == (0.0, 1, 20.0)
    assert rows["o3"]["avg_review_score"] is None and rows["o3"]["total_payment_value"] is None


def test_an_order_without_value_has_no_freight_share(fact):
    free = fact.withColumns({"price": F.lit(0.0), "freight_value": F.lit(0.0)})
    assert {r["freight_pct"] for r in order_grain.order_kpis(free).collect()} == {None}


def test_buyer_revenue_counts_each_order_once(fact):
    rows = {r["customer_unique_id"]: tuple(r)[1:] for r in order_grain.buyer_values(fact).collect()}
    assert rows == {"u1": (2, 30.0, 15.0, 30.0, 90.0), "u2": (1, 0.0, 0.0, 10.0, 0.0)}


def test_retention_lists_months_without_returning_buyers(fact):
    jan, feb = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    assert sorted(tuple(r) for r in order_grain.retention(fact).collect()) == [
        (jan, 0, 1, 1, 100.0), (jan, 1, 1, 0, 0.0), (jan, 2, 1, 1, 100.0), (feb, 0, 1, 1, 100.0), (feb, 1, 1, 0, 0.0),
    ]


def test_empty_fact_table(spark):
    empty = spark.createDataFrame([], FACT_SCHEMA)
    for job in (order_grain.order_kpis, order_grain.buyer_values, order_grain.retention):
        assert job(empty).collect() == []


@pytest.mark.parametrize("job,sql", [
    (order_grain.order_kpi_mart, order_grain.ORDER_KPI_MART_SQL),
    (order_grain.customer_value_order_grain, order_grain.CUSTOMER_VALUE_ORDER_GRAIN_SQL),
    (order_grain.cohort_retention, order_grain.COHORT_RETENTION_SQL),
    (profiles.raw_relationship_report, profiles.RAW_RELATIONSHIP_REPORT_SQL),
], ids=lambda v: getattr(v, "__name__", "sql"))
def test_jobs_match_reference_sql(spark, odd, job, sql):
    compare_frames(job(spark, odd), run_sql(odd, sql), rel=1e-7)


def test_relationships_pad_zips_and_count_orphans(spark):
    raw = tables(
        spark,
        shop_customers=[customer("c1", "u1", "1234"), customer("c2", "u2", "99999"), customer("c3", "u3", "99999")],
        geolocation=[("01234", 0.0, 0.0, "x", "AA"), ("00007", 0.0, 0.0, "x", "AA")],
    )
    rows = relationship_report(raw, profiles.RELATIONS).collect()
    assert len(rows) == 9
    found = {(r["child_table"], r["child_column"]): tuple(r)[3:] for r in rows}
    assert found["shop_customers", "customer_zip_code_prefix"] == (3, 2, 1, 1)
    assert found["shop_orders", "customer_id"] == (0, 0, 0, 3)


def test_regression_allows_for_groups(spark):
    rng = random.Random(3)
    rows = [(g, rng.random(), rng.random() * 9) for g in "abc" for _ in range(20)]
    rows = [(g, x, z, 2 * x - 0.5 * z + 10 * ord(g) + rng.random()) for g, x, z in rows]
    df = spark.createDataFrame([*rows, ("a", None, 1.0, 1.0), (None, 1.0, 1.0, 1.0)], "g string, x double, z double, y double")
    dummies = [[g == "a", g == "b", g == "c", x, z] for g, x, z, _ in rows]
    expected = np.linalg.lstsq(np.array(dummies, float), np.array([r[3] for r in rows]), rcond=None)[0][3:]
    got = {r["driver"]: r for r in regression_within(df, "y", ["x", "z"], "g").collect()}
    assert [got["x"]["slope"], got["z"]["slope"]] == pytest.approx(list(expected))
    assert got["x"]["n"] == 60
    assert got["x"]["r"] == pytest.approx(np.corrcoef([r[1] for r in rows], [r[3] for r in rows])[0, 1])


@pytest.mark.parametrize("rows", [[], [("a", 1.0, 1.0, 1.0)], [("a", float(i), 2.0 * i, 1.0) for i in range(9)]])
def test_regression_without_a_unique_solution(spark, rows):
    df = spark.createDataFrame(rows, "g string, x double, z double, y double")
    got = regression_within(df, "y", ["x", "z"], "g").collect()
    assert [(r["driver"], r["n"], r["r"], r["slope"], r["std_slope"]) for r in got] == [
        ("x", len(rows), None, None, None), ("z", len(rows), None, None, None)]


def test_welch_within_groups(spark):
    rows = [("a", "x", 1.0), ("a", "x", 2.0), ("a", "y", 5.0), ("a", "y", 7.0), ("b", "x", 1.0), ("c", "x", 1.0),
            ("c", "x", 1.0), ("c", "y", 1.0), ("c", "y", 1.0)]
    df = spark.createDataFrame(rows, "s string, g string, v double")
    got = {r["s"]: r for r in welch_ttest(df, "v", F.col("g"), "x", "y", "greater", ["s"]).collect()}
    assert got["a"]["t_statistic"] == pytest.approx(-4.5 / 1.25**0.5) and got["a"]["p_value"] > 0.5
    for s in "bc":
        assert got[s]["t_statistic"] is None and got[s]["df"] is None and got[s]["significant"] is None


def test_churn_scores_ignore_the_future(spark):
    end = dt.datetime(2021, 1, 1)
    fields = [f.name for f in FACT_SCHEMA]

    def row(buyer, order_id, days_before_end, score=5):
        bought = end - dt.timedelta(days=days_before_end)
        known = dict(customer_unique_id=buyer, order_id=order_id, order_purchase_timestamp=bought,
                     order_delivered_customer_date=bought + dt.timedelta(days=3), review_score=score,
                     review_answer_timestamp=bought + dt.timedelta(days=5), delivery_time=3.0)
        return tuple(known.get(f) for f in fields)

    rows = [row("u1", "o1", 400), row("u1", "o2", 100), row("u2", "o3", 184), row("u3", "o4", 181), row("u4", "o5", 0)]
    buyers = {r["customer_unique_id"]: r for r in buyers_at(spark.createDataFrame(rows, FACT_SCHEMA), 180).collect()}
    # u3's order was not delivered by the cut-off and u4 had not bought yet; u2's review was not answered.
    assert {b: (r["total_orders"], r["churned"]) for b, r in buyers.items()} == {"u1": (1, 0), "u2": (1, 1)}
    assert (buyers["u1"]["review_score"], buyers["u2"]["review_score_missing"]) == (5.0, 1.0)


def test_equal_buyers_get_equal_churn_probabilities(fact):
    buyers = buyers_at(fact, 0)
    scored = fit_churn(buyers).transform(buyers.unionAll(buyers)).select("customer_unique_id", "probability").distinct()
    assert scored.count() == buyers.count()
