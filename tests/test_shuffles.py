"""Steps of the fact table and the marts that must not move more rows than they need (all rows are made up)."""

import tempfile

import pytest
from fixtures import GEO, LOOKUP, PRODUCT, SELLER, customer, item, order, payment, review, tables

from marketlens.operators.aggregates import payment_summary
from marketlens.operators.cleaning import drop_missing
from marketlens.plans import incremental_mart
from marketlens.plans.fact import join_raw_tables
from marketlens.plans.marts import etl_stages

ROWS = dict(
    shop_orders=[order("o1", "c1", "2020-01-01 10:00:00", "2020-01-20 10:00:00", "2020-01-25")],
    shop_customers=[customer("c1", "a")], order_items=[item("o1", 1)], order_reviews=[review("r1", "o1", 5)],
    order_payments=[payment("o1", 1, "boleto", 5.0), payment("o1", 1, "boleto", 5.0), payment("o1", 2, "voucher", 7.0)],
    products=[PRODUCT], sellers=[SELLER], category_translation=[LOOKUP], geolocation=[GEO] * 5000,
)


@pytest.fixture
def small_broadcasts(spark):
    """Only tables of up to 20 kB count as small."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "20000")
    yield
    spark.conf.set(name, before)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_orders_are_not_shuffled_by_zip_code(spark, small_broadcasts):
    joined = join_raw_tables(tables(spark, **ROWS))
    assert "hashpartitioning(customer_zip_code_prefix" not in plan(joined)
    assert joined.first()["geolocation_lat"] == -10.0


def test_missing_values_are_dropped_before_a_join(spark):
    left = spark.createDataFrame([(1, 2.0), (2, None), (3, 4.0)], "k int, a double")
    right = spark.createDataFrame([(1, 5.0), (2, 6.0), (3, None)], "k int, b double")
    kept = drop_missing(left.join(right, "k", "left"), ["a", "b", "absent"])
    assert "LeftOuter" not in kept._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in kept.collect()] == [(1, 2.0, 5.0)]


def test_payments_are_shuffled_once_for_repeats_and_totals(spark):
    totals = payment_summary(etl_stages(tables(spark, **ROWS)).deduped["order_payments"])
    assert plan(totals).count("Exchange hashpartitioning") == 1
    assert totals.first()["total_payment_value"] == 12.0


def test_first_load_takes_all_rows_without_looking_for_their_buyers(spark, monkeypatch):
    monkeypatch.setattr(incremental_mart, "touched_buyers", None)
    mart = incremental_mart.apply_load(spark, tempfile.mkdtemp(prefix="ml-store-"), "1", tables(spark, **ROWS))
    assert [(r["customer_unique_id"], r["total_revenue"], r["changed"]) for r in mart.collect()] == [("a", 12.0, True)]
