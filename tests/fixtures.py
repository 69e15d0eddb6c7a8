"""Small raw tables built in the tests (all ids and values are made up)."""

from __future__ import annotations

from marketlens.sources.schemas import RAW_SCHEMAS


def tables(spark, **rows):
    """The nine raw tables; tables not given are empty."""
    return {name: spark.createDataFrame(rows.get(name, []), RAW_SCHEMAS[name]) for name in RAW_SCHEMAS}


def order(oid, cid, purchase, delivered, estimate, status="delivered"):
    return (oid, cid, status, purchase, purchase, purchase, delivered, estimate)


def customer(cid, uid, zip_="01234", city="springfield", state="AA"):
    return (cid, uid, zip_, city, state)


def item(oid, n, pid="p1", sid="s1", price=10.0, freight=0.0):
    return (oid, n, pid, sid, "2020-01-01 00:00:00", price, freight)


def payment(oid, seq, kind, value, installments=1):
    return (oid, seq, kind, installments, value)


def review(rid, oid, score, created="2020-01-10"):
    return (rid, oid, score, None, None, created, "2020-01-11 10:00:00")


PRODUCT = ("p1", "cama", 10, 100, 1, 100.0, 10.0, 10.0, 10.0)
SELLER = ("s1", "1000", "shelbyville", "BB")
LOOKUP = ("cama", "bed")
GEO = ("1234", -10.0, -50.0, "springfield", "AA")
