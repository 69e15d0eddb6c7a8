"""A model of buyer churn: how likely is it that a buyer does not order again?

At a cut-off date a buyer is described by the orders purchased and delivered
by then, and has churned when no purchase follows within the horizon. The
model learns from the buyers at an earlier cut-off, whose horizon is over by
the time the later ones are scored, so no score sees its own future.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.timestamps import days_between
from marketlens.operators.aggregates import most_frequent
from marketlens.plans.fact import load_fact
from marketlens.plans.marts import default_output
from marketlens.session import materialize, release

HORIZON_DAYS = 180
MEASURES = ("delivery_time", "delay", "review_score", "days_since_purchase")
REGULARISATION = 0.02


def _days(n: int) -> Column:
    return F.make_dt_interval(F.lit(n))


def buyers_at(fact: DataFrame, days_before_end: int) -> DataFrame:
    """Each buyer's predictors and churn flag at a cut-off that many days before the latest purchase.

    Predictors come from orders purchased and delivered by the cut-off, and
    from reviews answered by then. A missing measure is 0 with its flag set,
    so that no buyer is dropped.
    """
    purchase, cutoff = F.col("order_purchase_timestamp"), F.col("cutoff")
    last = fact.agg(F.max(purchase).alias("latest")).select((F.col("latest") - _days(days_before_end)).alias("cutoff"))
    rows = fact.where(F.col("customer_unique_id").isNotNull()).crossJoin(F.broadcast(last))
    past = (purchase <= cutoff) & (F.col("order_delivered_customer_date") <= cutoff)
    answered = past & (F.col("review_answer_timestamp") <= cutoff)
    described = rows.select(
        "customer_unique_id",
        F.when(past, F.col("order_id")).alias("order_id"),
        F.when(past, F.col("product_category_name_english")).alias("category"),
        F.when(past, F.col("delivery_time")).alias("delivery_time"),
        F.when(past, F.col("delay")).alias("delay"),
        F.when(answered, F.col("review_score")).alias("review_score"),
        F.when(past, days_between("cutoff", "order_purchase_timestamp")).alias("age"),
        ((purchase > cutoff) & (purchase <= cutoff + _days(HORIZON_DAYS))).alias("returned"),
    )
    buyers = described.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.avg("delivery_time").alias("delivery_time"),
        F.avg("delay").alias("delay"),
        F.avg("review_score").alias("review_score"),
        F.min("age").alias("days_since_purchase"),
        most_frequent("category").alias("category"),
        F.when(F.coalesce(F.bool_or("returned"), F.lit(False)), 0).otherwise(1).alias("churned"),
    )
    return buyers.where("total_orders > 0").select(
        "customer_unique_id", "total_orders", "churned", F.coalesce("category", F.lit("Unknown")).alias("category"),
        F.log1p("total_orders").alias("orders_log"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in MEASURES],
        *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in MEASURES],
    )


def fit_churn(buyers: DataFrame) -> PipelineModel:
    """Logistic regression of the churn flag; a category not seen in training adds nothing to a score.

    The penalty on the weights keeps few buyers from deciding a category. At
    least one buyer is needed.
    """
    numbers = ["orders_log", *MEASURES, *[f"{c}_missing" for c in MEASURES]]
    return Pipeline(stages=[
        VectorAssembler(inputCols=numbers, outputCol="numbers"),
        StringIndexer(inputCol="category", outputCol="category_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="category_index", outputCol="category_flags"),
        VectorAssembler(inputCols=["numbers", "category_flags"], outputCol="features"),
        LogisticRegression(labelCol="churned", regParam=REGULARISATION),
    ]).fit(buyers)


def churn_prediction_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Probability that each buyer does not order again within 180 days; saves the trained model.

    If there is no buyer to learn from, every probability is 0.5 and no model is saved.
    """
    fact = load_fact(spark, data_dir)
    training = materialize(buyers_at(fact, 2 * HORIZON_DAYS), "churn-training")
    if training.isEmpty():
        return buyers_at(fact, HORIZON_DAYS).select(
            "customer_unique_id", "total_orders", "churned", F.lit(0.5).alias("churn_probability")
        )
    model = fit_churn(training)
    release(training)
    model.write().overwrite().save(model_path or default_output(spark, data_dir, "churn_model"))
    probability = vector_to_array("probability")[1]
    return model.transform(buyers_at(fact, HORIZON_DAYS)).select(
        "customer_unique_id", "total_orders", "churned", probability.alias("churn_probability")
    )
