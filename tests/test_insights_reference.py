"""Price changes, transit, drill-downs, rivals, bundles, review terms and their streams against reference SQL and small cases."""

import math
import os
import random
import tempfile

import pytest
from fixtures import item, order, payment
from oracle import compare_frames, run_sql

from marketlens.plans import baskets, drilldown, kpis, price_changes, review_terms, rivals, transit
from marketlens.sources.schemas import RAW_SCHEMAS
from marketlens.streaming import active_periods, payment_matching

CASES = [
    (price_changes.item_price_changes, price_changes.ITEM_PRICE_CHANGES_SQL),
    (transit.seller_transit_timeline, transit.SELLER_TRANSIT_TIMELINE_SQL),
    (drilldown.category_revenue_growth, drilldown.CATEGORY_REVENUE_GROWTH_SQL),
    (kpis.kpi_report, kpis.KPI_REPORT_SQL),
    (baskets.product_bundles, baskets.PRODUCT_BUNDLES_SQL),
    (review_terms.bad_review_terms, review_terms.BAD_REVIEW_TERMS_SQL),
    (rivals.nearest_rival_seller, rivals.NEAREST_RIVAL_SELLER_SQL),
    (payment_matching.payment_matching_stream, payment_matching.PAYMENT_MATCHING_STREAM_SQL),
    (active_periods.buyer_active_periods_stream, active_periods.BUYER_ACTIVE_PERIODS_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    compare_frames(job(spark, data_dir), run_sql(data_dir, sql), rel=1e-7)


def test_subtotals_are_exact_but_for_the_estimated_buyers(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    found = drilldown.revenue_subtotals(spark, data_dir)
    expected = run_sql(data_dir, drilldown.REVENUE_SUBTOTALS_SQL)
    keys = ["grouped_by", *drilldown.DIMENSIONS]
    compare_frames(found, expected, key=keys, rel=1e-7, ignore=("buyers",))
    exact = {tuple(None if x != x else x for x in r[:4]): r[-1] for r in expected.itertuples(index=False)}
    for row in found.collect():
        n = exact[tuple(row)[:4]]
        assert row.buyers == n if n < 100 else abs(row.buyers - n) <= 0.05 * n


def rows(df, *columns):
    return sorted(tuple(str(x) if i in (0, 1) else x for i, x in enumerate(r)) for r in df.select(*columns).collect())


def frames(spark, orders, items):
    return (spark.createDataFrame(orders, RAW_SCHEMAS["shop_orders"]), spark.createDataFrame(items, RAW_SCHEMAS["order_items"]))


def test_previous_price_skips_items_of_the_same_moment(spark):
    # Made-up sales of one product: two at once, one a day later, one of an order without a time.
    times = {"a": "2020-01-01 10:00:00", "b": "2020-01-01 10:00:00", "c": "2020-01-01 10:00:01", "d": "2020-03-01", "e": "NaT"}
    orders = [order(k, "c", t, None, "2020-05-01") for k, t in times.items()]
    items = [item("a", 2, price=2.0), item("a", 1, price=0.0), item("b", 1, price=9.0), item("c", 1, price=4.0),
             item("d", 1, price=6.0), item("d", 1, price=6.0), item("e", 1)]
    found = price_changes.price_changes(*frames(spark, orders, items))
    assert rows(found, "order_id", "order_item_id", "previous_price", "price_ratio") == [
        ("a", "1", None, None), ("a", "2", None, None), ("b", "1", None, None), ("c", "1", 0.0, None), ("d", "1", 4.0, 1.5)
    ]


def test_transit_nets_changes_of_one_second_and_keeps_open_orders(spark):
    def trip(oid, start, end, status="delivered"):
        return (oid, "c", status, start, start, start, end, "2020-05-01")

    # Made-up trips: b starts when a ends, c never ends, d is delivered at hand-over, e lacks its delivery.
    orders = [trip("a", "2020-01-01 10:00:00", "2020-01-03 10:00:00"), trip("b", "2020-01-03 10:00:00", "2020-01-05"),
              trip("c", "2020-01-04", None, "shipped"), trip("d", "2020-01-04", "2020-01-04"), trip("e", "2020-01-04", None)]
    found = transit.transit_timeline(*frames(spark, orders, [item(o, n) for o in "abcde" for n in (1, 2)]))
    assert rows(found, "seller_id", "changed_at", "in_transit", "peak") == [
        ("s1", "2020-01-01 10:00:00", 1, 2), ("s1", "2020-01-04 00:00:00", 2, 2), ("s1", "2020-01-05 00:00:00", 1, 2)
    ]


def test_nearest_rivals_match_all_pairs_anywhere_on_earth(spark):
    r = random.Random(2)
    places = [(r.uniform(-90, 90), r.uniform(-180, 180)) for _ in range(40)]
    places += [(10 + r.random() / 50, 179.99 + r.random() / 50 - 360 * (i % 2)) for i in range(40)] + [(90.0, 0.0), (0.0, 0.0)]
    offers = [(f"s{i}", f"c{i % 3}", *places[i % len(places)]) for i in range(130)] + [("s0", "alone", 1.0, 1.0)]
    found = rivals.nearest_rivals(spark.createDataFrame(offers, "seller_id string, category string, lat double, lng double"))

    def km(a, b):
        lat1, lng1, lat2, lng2 = map(math.radians, (*a[2:], *b[2:]))
        h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    result = {(x.seller_id, x.category): x for x in found.collect()}
    assert len(result) == len(offers)
    for a in offers:
        others = [(km(a, b), b[0]) for b in offers if b[1] == a[1] and b[0] != a[0]]
        row = result[a[:2]]
        if not others:
            assert row.rival_id is None and row.distance_km is None
        else:
            assert row.distance_km == pytest.approx(min(others)[0], abs=1e-6)
            assert row.rival_id in [s for d, s in others if d <= min(others)[0] + 1e-6]


def test_planted_word_is_found(spark):
    # Made-up words: "broken" marks bad texts in one category, "fine" is everywhere.
    texts = [("a", i % 4 == 0, ["fine", "broken"] if i % 4 == 0 or i == 1 else ["fine", "blue"]) for i in range(80)]
    texts += [("only bad", True, ["broken"])]
    found = review_terms.marking_words(spark.createDataFrame(texts, "category string, bad boolean, words array<string>"))
    assert [(x.category, x.word, x.bad_reviews, x.other_reviews, x["rank"]) for x in found.collect()] == [("a", "broken", 20, 1, 1)]


def _files(spark, folder, table, *parts):
    for rows in parts:
        name = f"{table}_{len(os.listdir(folder))}"
        spark.createDataFrame(rows, RAW_SCHEMAS[table]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_payments_find_their_order_however_late(spark):
    source, out = tempfile.mkdtemp(prefix="ml-match-"), tempfile.mkdtemp(prefix="ml-match-out-")
    # Made-up rows: the order of p1 comes a year later, after a restart, and both sides repeat.
    early = [order("o1", "c1", "2020-01-05 10:00:00", None, "2020-02-01"), order("o2", "c2", "2021-01-05", None, "2021-02-01")]
    _files(spark, source, "shop_orders", early)
    _files(spark, source, "order_payments", [payment("p1", 1, "boleto", 3.0), payment("o2", 1, "voucher", 0.0)])
    columns = ("order_id", "match", "payments", "total_paid")
    first = payment_matching.payment_matching_stream(spark, source, out)
    assert rows(first, *columns) == [("o1", "unpaid", 0, 0.0), ("o2", "paid", 1, 0.0), ("p1", "no_order", 1, 3.0)]
    _files(spark, source, "shop_orders", [order("p1", "c3", "2020-01-07", None, "2020-02-01"), early[0]])
    _files(spark, source, "order_payments", [payment("p1", 1, "boleto", 3.0), payment("p1", 2, "boleto", 4.0)])
    second = payment_matching.payment_matching_stream(spark, source, out, files_per_batch=1)
    assert rows(second, *columns) == [("o1", "unpaid", 0, 0.0), ("o2", "paid", 1, 0.0), ("p1", "paid", 2, 7.0)]


def test_late_order_joins_two_periods(spark):
    source, out = tempfile.mkdtemp(prefix="ml-period-"), tempfile.mkdtemp(prefix="ml-period-out-")
    # Made-up rows: exactly 90 days keep a period going, one second more ends it.
    _files(spark, source, "shop_customers", [(f"c{i}", "a" if i < 4 else "b", "1", "x", "AA") for i in range(7)])
    _files(spark, source, "order_payments", [payment("o0", 1, "boleto", 3.0), payment("o0", 1, "boleto", 3.0)])
    for table in ("shop_customers", "order_payments"):
        name = next(n for n in os.listdir(source) if n.startswith(table))
        os.rename(f"{source}/{name}", f"{source}/{table}.parquet")
    times = ["2020-01-01 10:00:00", "2020-03-31 10:00:00", "2020-09-01 00:00:00", "2020-06-20", "2020-01-01 10:00:00", "2020-03-31 10:00:01"]
    made = [order(f"o{i}", f"c{i}", t, None, "2021-01-01") for i, t in enumerate(times)]
    _files(spark, source, "shop_orders", [*made[:3], *made[4:]])
    columns = ("customer_unique_id", "period_start", "orders", "revenue")
    other = [("b", "2020-01-01 10:00:00", 1, 0.0), ("b", "2020-03-31 10:00:01", 1, 0.0)]
    first = active_periods.buyer_active_periods_stream(spark, source, out)
    assert rows(first, *columns) == [("a", "2020-01-01 10:00:00", 2, 3.0), ("a", "2020-09-01 00:00:00", 1, 0.0), *other]
    _files(spark, source, "shop_orders", [made[3], made[0]])
    second = active_periods.buyer_active_periods_stream(spark, source, out)
    assert rows(second, *columns) == [("a", "2020-01-01 10:00:00", 4, 3.0), *other]
