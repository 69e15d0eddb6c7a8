"""The one-star risk ranks later orders better than chance and sees nothing of their future."""

import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens.plans.review_risk import low_review_risk
from marketlens.sources.raw import read_raw_tables


def scores(raw):
    rows = low_review_risk(raw, f"{tempfile.mkdtemp(prefix='ml-risk-')}/model").collect()
    return {x.order_id: (x.one_star, x.one_star_probability) for x in rows}


@pytest.fixture(scope="module")
def found(spark, data_root):
    return scores(read_raw_tables(spark, f"{data_root}/sf0.1"))


def test_one_star_orders_rank_higher(found):
    rated = sorted((p, star) for star, p in found.values() if star is not None)
    assert len(rated) > 5000 and len({p for p, _ in rated}) > 1000
    bad = sum(star for _, star in rated)
    ranks = sum(i for i, (_, star) in enumerate(rated) if star)
    assert (ranks - bad * (bad - 1) / 2) / (bad * (len(rated) - bad)) > 0.55


def test_the_future_alters_no_probability(spark, data_root):
    raw = read_raw_tables(spark, f"{data_root}/sf0.001")
    before = scores(raw)
    changed = dict(raw)
    changed["shop_orders"] = raw["shop_orders"].withColumns(
        {"order_status": F.lit("x"), "order_delivered_customer_date": F.lit(None).cast("string")}
    )
    last = raw["order_reviews"].agg(F.max("review_answer_timestamp")).first()[0]
    late = F.col("review_answer_timestamp") > F.lit(f"{last[:4]}-01-15")
    changed["order_reviews"] = raw["order_reviews"].withColumn("review_score", F.when(late, 1).otherwise(F.col("review_score")))
    after = scores(changed)
    assert {k: p for k, (_, p) in after.items()} == pytest.approx({k: p for k, (_, p) in before.items()})
    assert after != before


def test_nothing_to_learn_from(spark, data_root):
    raw = read_raw_tables(spark, f"{data_root}/sf0.001")
    raw["order_reviews"] = raw["order_reviews"].where("false")
    assert set(scores(raw).values()) == {(None, 0.5)}
