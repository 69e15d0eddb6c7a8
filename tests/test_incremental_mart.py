"""The incremental mart equals a mart of all rows at once, however they arrive."""

import tempfile

import pytest
from fixtures import GEO, LOOKUP, PRODUCT, SELLER, customer, item, order, payment, review, tables

from marketlens.plans import incremental_mart
from marketlens.plans.incremental_mart import GROWING, apply_load
from marketlens.plans.marts import etl_stages

# Made-up rows: a buys again later, b gets a late review, c stays as they are, the order of x has no customer record.
OLD = dict(
    shop_orders=[order(f"o{i}", f"c{i}", f"2020-01-0{i} 10:00:00", "2020-01-20 10:00:00", "2020-01-25") for i in (1, 2, 3, 4)],
    order_items=[item("o1", 1, price=5.0), item("o2", 1), item("o3", 1), item("o3", 2), item("o4", 1), item("o9", 1)],
    order_payments=[payment("o1", 1, "boleto", 5.0), payment("o2", 1, "voucher", 7.0), payment("o3", 1, "boleto", 9.0)],
    order_reviews=[review("r1", "o1", 5)],
    shop_customers=[customer("c1", "a"), customer("c2", "b"), customer("c3", "c"), customer("c9", "a", city="ogdenville")],
    products=[PRODUCT], sellers=[SELLER], category_translation=[LOOKUP], geolocation=[GEO],
)
NEW = dict(
    shop_orders=[order("o9", "c9", "2020-06-01 10:00:00", "2020-06-03 10:00:00", "2020-06-25")],
    order_items=[item("o1", 1, price=5.0)],
    order_payments=[payment("o9", 1, "credit_card", 50.0), payment("o9", 2, "credit_card", 1.0)],
    order_reviews=[review("r2", "o2", 1)],
)


def rows(mart):
    return sorted(tuple(x)[:12] for x in mart.collect())


@pytest.fixture(scope="module")
def loads(spark):
    old, new = tables(spark, **OLD), tables(spark, **NEW)
    return old, {t: new[t] for t in GROWING}, {t: old[t].union(new[t]) if t in GROWING else old[t] for t in old}


def test_two_loads_give_the_mart_of_all_rows(spark, loads):
    old, new, both = loads
    store = tempfile.mkdtemp(prefix="ml-store-")
    first = {x[0]: x for x in rows(apply_load(spark, store, "1", old))}
    second = apply_load(spark, store, "2", new)
    assert rows(second) == rows(etl_stages(both).mart)
    assert {x.customer_unique_id: x.changed for x in second.collect()} == {"a": True, "b": True, "c": False}
    kept = next(x for x in rows(second) if x[0] == "c")
    assert kept[:6] + kept[8:] == first["c"][:6] + first["c"][8:]
    expected = sorted(map(tuple, second.collect()))
    assert sorted(map(tuple, apply_load(spark, store, "2", new).collect())) == expected


def test_stopped_load_leaves_the_mart_and_must_be_repeated(spark, loads, monkeypatch):
    old, new, both = loads
    store = tempfile.mkdtemp(prefix="ml-store-")
    before = rows(apply_load(spark, store, "1", old))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(incremental_mart, "buyer_figures", stop)
        with pytest.raises(KeyboardInterrupt):
            apply_load(spark, store, "2", new)
    assert rows(spark.read.parquet(f"{store}/mart")) == before
    with pytest.raises(RuntimeError, match="'2' was stopped"):
        apply_load(spark, store, "3", new)
    assert rows(apply_load(spark, store, "2", new)) == rows(etl_stages(both).mart)


def test_only_touched_buyers_are_recomputed(spark, loads, monkeypatch):
    old, new, _ = loads
    store = tempfile.mkdtemp(prefix="ml-store-")
    apply_load(spark, store, "1", old)
    seen, compute = [], incremental_mart.buyer_figures

    def spy(joined):
        seen.extend(x[0] for x in joined.select("customer_unique_id").distinct().collect())
        return compute(joined)

    monkeypatch.setattr(incremental_mart, "buyer_figures", spy)
    apply_load(spark, store, "2", new)
    assert sorted(seen) == ["a", "b"]
