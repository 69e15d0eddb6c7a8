"""Revenue for drilling down: all subtotals by state, category and payment type, and growth by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.plans.fact import load_fact
from marketlens.plans.fact_sql import over_fact
from marketlens.session import materialize

DIMENSIONS = {"customer_state": "state", "product_category_name_english": "category", "dominant_payment_type": "payment"}
# 2**14 registers: a standard error of 0.8%, and practically exact counts of some hundred buyers.
SKETCH_SIZE = 14


def revenue_cells(fact: DataFrame) -> DataFrame:
    """Rows, revenue and a mergeable sketch of the buyers for each combination of the dimensions."""
    return fact.groupBy(*DIMENSIONS).agg(
        F.count("*").alias("fact_rows"),
        F.sum("total_payment_value").alias("revenue"),
        F.hll_sketch_agg("customer_unique_id", SKETCH_SIZE).alias("buyers"),
    )


def subtotals(cells: DataFrame) -> DataFrame:
    """The cells and all their subtotals; ``grouped_by`` names the dimensions of a row, so null can be a value.

    Revenue counts an order once per fact row. ``buyers`` is an estimate.
    """
    of = {c: F.when(F.grouping(c) == 0, F.lit(name)) for c, name in DIMENSIONS.items()}
    name = F.concat_ws("+", *of.values())
    found = cells.cube(*DIMENSIONS).agg(
        F.when(name == "", "total").otherwise(name).alias("grouped_by"),
        F.sum("fact_rows").alias("fact_rows"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"),
    )
    return found.select("grouped_by", *DIMENSIONS, "fact_rows", "revenue", "buyers")


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and approximate buyers by state, category and payment type, with all subtotals."""
    return subtotals(materialize(revenue_cells(load_fact(spark, data_dir)), "revenue-cells"))


REVENUE_SUBTOTALS_SQL = over_fact("""
SELECT coalesce(nullif(concat_ws('+', CASE grouping(customer_state) WHEN 0 THEN 'state' END,
         CASE grouping(product_category_name_english) WHEN 0 THEN 'category' END,
         CASE grouping(dominant_payment_type) WHEN 0 THEN 'payment' END), ''), 'total') AS grouped_by,
       customer_state, product_category_name_english, dominant_payment_type, count(*) AS fact_rows,
       coalesce(sum(total_payment_value), 0.0) AS revenue, count(DISTINCT customer_unique_id) AS buyers
FROM fact GROUP BY CUBE (customer_state, product_category_name_english, dominant_payment_type)
""")


def revenue_growth(fact: DataFrame, days: int = 30) -> DataFrame:
    """Revenue per category and calendar day, over the last ``days`` days, and relative to as many days before.

    Every category has every day from the first purchase to the last one of all, with 0 for days without
    sales. ``growth`` is null where the calendar lacks a day of either period or the earlier revenue is 0.
    """
    category = "product_category_name_english"
    sold = fact.where("order_purchase_timestamp IS NOT NULL").groupBy(category, F.to_date("order_purchase_timestamp").alias("day"))
    sold = materialize(sold.agg(F.sum("total_payment_value").alias("revenue")), "daily-revenue")
    span = sold.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = sold.select(category).distinct().crossJoin(F.broadcast(span)).where("first IS NOT NULL")
    calendar = calendar.select(category, F.explode(F.sequence("first", "last")).alias("day"))
    by_day = Window.partitionBy(category).orderBy("day")
    daily = calendar.join(sold, [category, "day"], "left").withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
    earlier = F.sum("revenue").over(by_day.rowsBetween(1 - 2 * days, -days))
    complete = F.row_number().over(by_day) >= 2 * days
    recent = F.sum("revenue").over(by_day.rowsBetween(1 - days, 0))
    daily = daily.select("*", recent.alias("revenue_30d"), F.when(complete, earlier).alias("earlier"))
    return daily.select(category, "day", "revenue", "revenue_30d", F.try_divide("revenue_30d", "earlier").alias("growth"))


def category_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's revenue over the last 30 days, day by day, and its growth against the 30 days before."""
    return revenue_growth(load_fact(spark, data_dir))


CATEGORY_REVENUE_GROWTH_SQL = over_fact("""
, sold AS (SELECT product_category_name_english AS c, CAST(order_purchase_timestamp AS DATE) AS d, total_payment_value AS v
           FROM fact WHERE order_purchase_timestamp IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM sold),
totals AS (SELECT c, d, coalesce(sum(v), 0.0) AS revenue FROM sold GROUP BY 1, 2),
filled AS (SELECT cs.c, ds.day, coalesce(t.revenue, 0.0) AS revenue
           FROM (SELECT DISTINCT c FROM sold) cs CROSS JOIN days ds
           LEFT JOIN totals t ON t.c = cs.c AND t.d = ds.day)
SELECT a.c AS product_category_name_english, a.day, a.revenue, sum(b.revenue) FILTER (WHERE b.day > a.day - 30) AS revenue_30d,
       CASE WHEN count(*) = 60 THEN sum(b.revenue) FILTER (WHERE b.day > a.day - 30)
         / nullif(sum(b.revenue) FILTER (WHERE b.day <= a.day - 30), 0) END AS growth
FROM filled a JOIN filled b ON a.c = b.c AND b.day BETWEEN a.day - 59 AND a.day GROUP BY a.c, a.day, a.revenue
""")
