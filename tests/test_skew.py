"""Hot keys: one seller, one zip and one buyer each hold about a third of the rows.

The tables are made up for the test and written to a fresh folder; adaptive
skew-join splitting is forced on with tiny thresholds so the split plans
actually run, and the fact table must still equal the reference statement.
"""

import os
import random
import tempfile

from fixtures import LOOKUP
from marketlens.plans.fact import build_fact_stages
from marketlens.plans.fact_sql import FACT_TABLE_SQL
from marketlens.sources.raw import read_raw_tables
from marketlens.sources.schemas import RAW_SCHEMAS
from oracle import compare_frames, run_sql


def _skewed_tables(n_orders: int = 1500):
    rnd = random.Random(11)
    rows = {name: [] for name in RAW_SCHEMAS}
    for p in range(40):
        rows["products"].append((f"p{p}", "cama" if p % 2 else "mesa", 10, 100, 1, 100.0, 10.0, 10.0, 10.0))
    for s in range(30):
        rows["sellers"].append((f"s{s}", f"{1000 + s}", "shelbyville", "BB"))
    for z in range(50):
        for _ in range(3 if z else 60):
            rows["geolocation"].append((f"{z:05d}", -10.0 - z / 7.0, -50.0 + z / 9.0, "springfield", "AA"))
    rows["category_translation"].append(LOOKUP)
    for o in range(n_orders):
        oid, cid = f"o{o}", f"c{o}"
        hot = o % 3 == 0
        buyer = "u-hot" if hot else f"u{o % 700}"
        zip_ = "00000" if hot else f"{rnd.randrange(1, 50):05d}"
        day = 1 + o % 27
        rows["shop_orders"].append(
            (oid, cid, "delivered", f"2020-03-{day:02d} 10:00:00", None, None,
             f"2020-04-{day:02d} 1{o % 10}:00:00", f"2020-04-{1 + (o * 7) % 27:02d} 00:00:00")
        )
        rows["shop_customers"].append((cid, buyer, zip_, "springfield", "AA"))
        for i in range(1 + o % 3):
            seller = "s0" if rnd.random() < 0.34 else f"s{rnd.randrange(1, 30)}"
            rows["order_items"].append(
                (oid, i + 1, f"p{rnd.randrange(40)}", seller, "2020-03-05 00:00:00",
                 round(rnd.uniform(5, 300), 2), round(rnd.uniform(0, 40), 2))
            )
        rows["order_payments"].append((oid, 1, rnd.choice(["credit_card", "boleto"]), 1 + o % 5, round(rnd.uniform(5, 500), 2)))
        rows["order_reviews"].append((f"r{o}", oid, 1 + o % 5, None, None, "2020-04-20", "2020-04-21 10:00:00"))
    return rows


def test_fact_table_is_exact_under_hot_keys(spark):
    folder = tempfile.mkdtemp(prefix="ml-skew-")
    for name, rows in _skewed_tables().items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    settings = {
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        fact = build_fact_stages(read_raw_tables(spark, folder)).fact
        compare_frames(fact, run_sql(folder, FACT_TABLE_SQL), key=["order_id", "order_item_id", "review_id"], rel=1e-9)
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
