"""Streaming jobs: whole-stream dedup, late rows, restart without loss or repeats."""

import os
import tempfile

from fixtures import order, payment, review
from marketlens.sources.schemas import RAW_SCHEMAS
from marketlens.streaming.monthly_trend import monthly_order_trend_stream
from marketlens.streaming.orders_ingest import orders_stream_ingest
from marketlens.streaming.review_scores import review_scores_stream

# Made-up orders arriving in three files; o1 comes again in a later file and
# o4 arrives 40 days after its purchase; o5 has an unreadable purchase time.
BATCHES = [
    [order("o1", "c1", "2020-01-05 10:00:00", "2020-01-09 10:00:00", "2020-01-20 00:00:00"),
     order("o2", "c2", "2020-01-06 10:00:00", None, "2020-01-21 00:00:00", "shipped")],
    [order("o3", "c3", "2020-02-15 10:00:00", "2020-02-20 10:00:00", "2020-03-01 00:00:00"),
     order("o1", "c1", "2020-01-05 10:00:00", "2020-01-09 10:00:00", "2020-01-20 00:00:00")],
    [order("o4", "c4", "2020-01-10 09:00:00", "2020-01-15 10:00:00", "2020-01-25 00:00:00"),
     order("o5", "c5", "NaT", None, "2020-01-25 00:00:00"),
     order("o1", "c1", "2020-01-05 10:00:00", "2020-01-09 10:00:00", "2020-01-20 00:00:00")],
]


def _write(spark, folder, table, name, rows):
    spark.createDataFrame(rows, RAW_SCHEMAS[table]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_orders_ingest_restart_is_exact(spark):
    src = tempfile.mkdtemp(prefix="ml-stream-src-")
    out = tempfile.mkdtemp(prefix="ml-stream-out-")
    _write(spark, src, "shop_orders", "shop_orders_1", BATCHES[0])
    _write(spark, src, "shop_orders", "shop_orders_2", BATCHES[1])
    first = orders_stream_ingest(spark, src, out)
    assert sorted(r["order_id"] for r in first.collect()) == ["o1", "o2", "o3"]
    # a restart picks up only the new file
    _write(spark, src, "shop_orders", "shop_orders_3", BATCHES[2])
    final = orders_stream_ingest(spark, src, out).collect()
    assert sorted(r["order_id"] for r in final) == ["o1", "o2", "o3", "o4"]
    quarantine = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert [(r["order_id"], r["reason"]) for r in quarantine] == [("o5", "unreadable order_purchase_timestamp")]
    # running again with nothing new changes nothing
    assert orders_stream_ingest(spark, src, out).count() == 4


def test_monthly_trend_stream_counts_late_rows_in_their_month(spark):
    src = tempfile.mkdtemp(prefix="ml-stream-src-")
    out = tempfile.mkdtemp(prefix="ml-stream-out-")
    _write(spark, src, "order_payments", "order_payments",
           [payment("o1", 1, "credit_card", 10.0), payment("o1", 1, "credit_card", 10.0),
            payment("o3", 1, "boleto", 7.5), payment("o4", 1, "voucher", 2.5)])
    for i, rows in enumerate(BATCHES):
        _write(spark, src, "shop_orders", f"shop_orders_{i}", rows)
        got = monthly_order_trend_stream(spark, src, out, files_per_batch=1)
    months = {str(r["month"]): (r["orders"], r["revenue"]) for r in got.collect()}
    assert months == {"2020-01-01": (3, 12.5), "2020-02-01": (1, 7.5)}


def test_review_scores_stream_counts_each_review_once(spark):
    src = tempfile.mkdtemp(prefix="ml-stream-src-")
    out = tempfile.mkdtemp(prefix="ml-stream-out-")
    _write(spark, src, "order_reviews", "order_reviews_1", [review("r1", "o1", 5), review("r2", "o2", 4, "bad")])
    review_scores_stream(spark, src, out)
    _write(spark, src, "order_reviews", "order_reviews_2", [review("r1", "o1", 5), review("r3", "o3", 5)])
    got = {(str(r["day"]), r["review_score"]): r["reviews"] for r in review_scores_stream(spark, src, out).collect()}
    assert got == {("2020-01-10", 5): 2}
