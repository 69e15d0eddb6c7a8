"""Every earlier load can be restored from the history, whatever changed in between."""

import random
import tempfile
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from marketlens.plans import load_history
from marketlens.plans.load_history import history, take_in

SCHEMA = "load_date date, id string, state string, at int"


@pytest.fixture(scope="module")
def loads():
    # Made-up loads with rows that come, change, go and come back; the third load is empty.
    r, days, rows = random.Random(4), [date(2020, 1, 6) + timedelta(weeks=i) for i in range(9)], []
    for i, day in enumerate(days):
        rows += [(day, f"k{k}", r.choice(["a", None]), r.choice([1, 1, None])) for k in range(12) if i != 2 and r.random() < 0.8]
    return rows, days


def restored(df, day):
    rows = df.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
    return sorted((tuple(x) for x in rows.select("id", "state", "at").collect()), key=repr)


@pytest.mark.parametrize("step", [1, 4])
def test_any_load_can_be_restored(spark, loads, step):
    rows, days = loads
    store, df = tempfile.mkdtemp(prefix="ml-history-"), spark.createDataFrame(rows, SCHEMA)
    for i in range(0, len(days), step):
        take_in(spark, store, df, days[i : i + step], "id")
    found = history(spark, store, "id").cache()
    for day in days:
        assert restored(found, day) == sorted((x[1:] for x in rows if x[0] == day), key=repr)
    # Equal rows of successive loads are one row.
    kept = {(x.id, x.valid_to): x for x in found.collect()}
    assert not any((x.id, x.valid_from) in kept and kept[x.id, x.valid_from][2:] == x[2:] for x in kept.values() if x.valid_to)
    take_in(spark, store, df, days, "id")
    assert sorted(history(spark, store, "id").collect(), key=repr) == sorted(found.collect(), key=repr)


def test_stopped_load_shows_the_earlier_history(spark, loads, monkeypatch):
    rows, days = loads
    store, df = tempfile.mkdtemp(prefix="ml-history-"), spark.createDataFrame(rows, SCHEMA)
    take_in(spark, store, df, days[:4], "id")
    before = sorted(history(spark, store, "id").collect(), key=repr)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(load_history, "publish_table", stop)
        with pytest.raises(KeyboardInterrupt):
            take_in(spark, store, df, days[4:6], "id")
    assert sorted(history(spark, store, "id").collect(), key=repr) == before
    take_in(spark, store, df, days[4:6], "id")
    assert restored(history(spark, store, "id"), days[5]) == sorted((x[1:] for x in rows if x[0] == days[5]), key=repr)
