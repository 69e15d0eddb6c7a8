"""Live daily count of reviews per score as review answers stream in.

A review is a distinct (review_id, order_id) pair; repeats are dropped
across the whole stream with streaming deduplication, rows whose creation
date cannot be read are left out, and reviews are counted per (day, score)
in update mode into an idempotent per-batch sink, as in the monthly trend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.timestamps import parse_timestamp
from marketlens.session import dataset_token, work_dir
from marketlens.streaming.common import latest_rows, read_stream, run_updates


def review_scores_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Stream the reviews of ``data_dir`` into daily counts per score; return the counts."""
    out = (output_dir or f"{work_dir(spark)}/marketlens/review-stream-{dataset_token(spark, data_dir)}").rstrip("/")
    reviews = read_stream(spark, data_dir, "order_reviews", files_per_batch)
    dated = reviews.withColumn("day", parse_timestamp("review_creation_date").cast("date")).where(
        F.col("day").isNotNull()
    )
    counts = (
        dated.dropDuplicates(["review_id", "order_id"])
        .groupBy("day", "review_score")
        .agg(F.count(F.lit(1)).cast("bigint").alias("reviews"))
    )
    run_updates(counts, out, "counts")
    schema = "day date, review_score int, reviews bigint"
    return latest_rows(spark, f"{out}/counts", schema, "day", "review_score")


def _reference_sql() -> str:
    from marketlens.plans.fact_sql import parsed_ts

    return f"""
SELECT CAST(ts AS DATE) AS day, review_score, count(*) AS reviews
FROM (SELECT DISTINCT review_id, order_id, review_score, {parsed_ts('review_creation_date')} AS ts
      FROM order_reviews) r
WHERE ts IS NOT NULL GROUP BY 1, 2
"""


REVIEW_SCORES_STREAM_SQL = _reference_sql()
