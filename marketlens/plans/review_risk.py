"""Which orders are likely to end in a one-star review, told while they are on their way.

An order is scored when the carrier takes it over, from what is known by then: how long it has
taken so far, how much time is left until the promised date, what it holds and where it goes.
The model learns from orders handed over up to a cut-off and from the reviews answered by then.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.timestamps import days_between, parse_timestamp
from marketlens.operators.cleaning import parse_timestamps
from marketlens.operators.joins import translate_category
from marketlens.plans.marts import default_output
from marketlens.session import materialize, release
from marketlens.sources.raw import read_raw_tables

CUTOFF_DAYS = 180
MEASURES = ("days_so_far", "days_left", "days_over_limit", "price", "freight", "installments")
CATEGORIES = ("category", "customer_state")
REGULARISATION = 0.005


def orders_at_handover(raw: dict[str, DataFrame]) -> DataFrame:
    """One row per order with a purchase and a hand-over time: its predictors and ``handed_over``.

    A missing measure is 0 with its flag set, so that no order is dropped.
    """
    times = ["order_purchase_timestamp", "order_delivered_carrier_date", "order_estimated_delivery_date"]
    orders = parse_timestamps(raw["shop_orders"].select("order_id", "customer_id", *times).distinct(), times)
    orders = orders.where("order_purchase_timestamp IS NOT NULL AND order_delivered_carrier_date IS NOT NULL")
    items = raw["order_items"].distinct().join(raw["products"].select("product_id", "product_category_name"), "product_id", "left")
    items = translate_category(items, raw["category_translation"], target_col="category").groupBy("order_id").agg(
        F.sum("price").alias("total"), F.sum("freight_value").alias("freight_total"), F.count("*").alias("n_items"),
        F.count_distinct("seller_id").alias("n_sellers"), F.min(parse_timestamp("shipping_limit_date")).alias("limit"),
        F.max_by("category", F.struct("price", "category")).alias("category"),
    )
    payments = raw["order_payments"].groupBy("order_id").agg(F.max("payment_installments").cast("double").alias("installments"))
    customers = raw["shop_customers"].select("customer_id", "customer_state")
    known = orders.join(customers, "customer_id", "left").join(items, "order_id", "left").join(payments, "order_id", "left")
    known = known.select(
        "order_id", F.col("order_delivered_carrier_date").alias("handed_over"),
        days_between("order_delivered_carrier_date", "order_purchase_timestamp").alias("days_so_far"),
        days_between("order_estimated_delivery_date", "order_delivered_carrier_date").alias("days_left"),
        days_between("order_delivered_carrier_date", "limit").alias("days_over_limit"),
        F.log1p("total").alias("price"), F.log1p("freight_total").alias("freight"), "installments",
        *[F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in ("n_items", "n_sellers")],
        *[F.coalesce(c, F.lit("Unknown")).alias(c) for c in CATEGORIES],
    )
    return known.select(
        *[c for c in known.columns if c not in MEASURES], *[F.coalesce(c, F.lit(0.0)).alias(c) for c in MEASURES],
        *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in MEASURES],
    )


def fit_risk(orders: DataFrame) -> PipelineModel:
    """Logistic regression of ``one_star``; a category or state not seen in training adds nothing."""
    numbers = ["n_items", "n_sellers", *MEASURES, *[f"{c}_missing" for c in MEASURES]]
    indexes, flags = [f"{c}_index" for c in CATEGORIES], [f"{c}_flags" for c in CATEGORIES]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORIES), outputCols=indexes, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexes, outputCols=flags),
        VectorAssembler(inputCols=[*numbers, *flags], outputCol="features"),
        LogisticRegression(labelCol="one_star", regParam=REGULARISATION),
    ]).fit(orders)


def low_review_risk(raw: dict[str, DataFrame], model_path: str) -> DataFrame:
    """Score the orders handed over in the last 180 days of the data, and save the model.

    ``one_star`` tells whether any review of the order has a single star; null without a review. If no earlier
    order has a review to learn from, every probability is 0.5 and no model is saved.
    """
    orders = materialize(orders_at_handover(raw), "orders-at-handover")
    cutoff = orders.agg((F.max("handed_over") - F.make_dt_interval(F.lit(CUTOFF_DAYS))).alias("cutoff"))
    bad, answered = F.col("review_score") == 1, parse_timestamp("review_answer_timestamp") <= F.col("cutoff")
    reviews = raw["order_reviews"].crossJoin(F.broadcast(cutoff)).groupBy("order_id").agg(
        F.max(bad.cast("int")).alias("one_star"), F.max(F.when(answered, bad.cast("int"))).alias("known")
    )
    marked = orders.crossJoin(F.broadcast(cutoff)).join(reviews, "order_id", "left")
    learnt = marked.where("handed_over <= cutoff AND known IS NOT NULL").withColumn("one_star", F.col("known"))
    later = marked.where("handed_over > cutoff")
    learnt = materialize(learnt, "risk-training")
    if learnt.isEmpty():
        return later.select("order_id", "one_star", F.lit(0.5).alias("one_star_probability"))
    model = fit_risk(learnt)
    release(learnt)
    model.write().overwrite().save(model_path)
    return model.transform(later).select("order_id", "one_star", vector_to_array("probability")[1].alias("one_star_probability"))


def low_review_risk_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Probability of a one-star review for each order handed over in the last 180 days; saves the trained model."""
    return low_review_risk(read_raw_tables(spark, data_dir), model_path or default_output(spark, data_dir, "review-risk-model"))
