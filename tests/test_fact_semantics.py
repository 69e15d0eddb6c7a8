"""Fact-table and mart semantics on tables built here."""

import pytest
from pyspark.sql import functions as F

from fixtures import GEO, LOOKUP, PRODUCT, SELLER, customer, item, order, payment, review, tables
from marketlens.operators.analysis import order_mart
from marketlens.operators.marts import dashboard_customer_mart
from marketlens.plans.fact import build_fact_stages
from marketlens.plans.marts import etl_stages


def _one_order(spark, items, reviews, pay=100.0, delivered="2020-01-05 10:00:00"):
    return tables(
        spark,
        shop_orders=[order("o1", "c1", "2020-01-01 10:00:00", delivered, "2020-01-20 00:00:00")],
        shop_customers=[customer("c1", "u1")],
        order_items=items,
        order_payments=[payment("o1", 1, "credit_card", pay)],
        order_reviews=reviews,
        products=[PRODUCT],
        sellers=[SELLER],
        geolocation=[GEO],
        category_translation=[LOOKUP],
    )


def test_grain_repeats_order_amounts(spark):
    t = _one_order(spark, [item("o1", i) for i in (1, 2, 3)], [review("r1", "o1", 5), review("r2", "o1", 3)])
    fact = build_fact_stages(t, checkpoint=False).fact
    rows = fact.collect()
    assert len(rows) == 6
    assert sum(r["total_payment_value"] for r in rows) == 600.0
    assert {r["total_order_value"] for r in rows} == {60.0}
    assert {r["customer_total_spent"] for r in rows} == {360.0}
    assert {r["customer_avg_order_value"] for r in rows} == {360.0}
    assert {r["geolocation_zip_code_prefix"] for r in rows} == {"01234"}
    assert {r["product_category_name_english"] for r in rows} == {"bed"}
    # three definitions of an average order value
    assert etl_stages(t).mart.first()["avg_order_value"] == 600.0
    assert dashboard_customer_mart(fact).first()["avg_order_value"] == 100.0


def test_order_mart_keeps_distinct_item_values(spark):
    items = [item("o1", 1, price=10.0), item("o1", 2, price=10.0), item("o1", 3, price=20.0)]
    t = _one_order(spark, items, [review("r1", "o1", 4)])
    fact = build_fact_stages(t, checkpoint=False).fact
    assert order_mart(fact).count() == 2


def test_negative_delivery_kept_in_fact_floored_in_batch_mart(spark):
    t = _one_order(spark, [item("o1", 1)], [review("r1", "o1", 4)], delivered="2019-12-31 22:00:00")
    fact = build_fact_stages(t, checkpoint=False).fact
    assert fact.first()["delivery_time"] == pytest.approx(-0.5)
    assert etl_stages(t).mart.first()["avg_delivery_time"] == 0.0


def test_churn_thresholds_differ_between_marts(spark):
    # three buyers whose last purchase is 90, 90.5 and 91 days before the latest one (made-up rows)
    latest = "2020-06-01 12:00:00"
    purchases = {"u90": "2020-03-03 12:00:00", "u905": "2020-03-03 00:00:00", "u91": "2020-03-02 12:00:00",
                 "ulast": latest}
    orders, customers, items, reviews = [], [], [], []
    for i, (uid, ts) in enumerate(purchases.items()):
        oid, cid = f"o{i}", f"c{i}"
        orders.append(order(oid, cid, ts, "2020-07-01 00:00:00", "2020-07-10 00:00:00"))
        customers.append(customer(cid, uid))
        items.append(item(oid, 1))
        reviews.append(review(f"r{i}", oid, 5))
    t = tables(spark, shop_orders=orders, shop_customers=customers, order_items=items, order_reviews=reviews,
               products=[PRODUCT], sellers=[SELLER], geolocation=[GEO], category_translation=[LOOKUP])
    etl = {r["customer_unique_id"]: r["churn_flag"] for r in etl_stages(t).mart.collect()}
    dash = {r["customer_unique_id"]: r["churn_flag"]
            for r in dashboard_customer_mart(build_fact_stages(t, checkpoint=False).fact).collect()}
    assert (etl["u90"], etl["u905"], etl["u91"]) == ("Active", "Churned", "Churned")
    assert (dash["u90"], dash["u905"], dash["u91"]) == (0, 0, 1)


def test_buyer_without_payments_has_zero_revenue(spark):
    t = _one_order(spark, [item("o1", 1)], [review("r1", "o1", 4)])
    t["order_payments"] = t["order_payments"].where(F.lit(False))
    mart = etl_stages(t).mart.first()
    assert mart["total_revenue"] == 0.0 and mart["payment_type"] is None
