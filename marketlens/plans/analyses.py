"""Business analyses as jobs over the fact table of a raw-data folder.

Each job reads (building once per application if needed) the fact table of
``data_dir`` and returns the analysis as a small DataFrame. Next to each job
is a reference statement in DuckDB SQL of the same result, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import analysis as A
from marketlens.plans.fact import load_fact
from marketlens.plans.fact_sql import over_fact

PCT = "100.0::DOUBLE"


def monthly_order_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders and row-summed revenue per purchase month."""
    return A.monthly_trend(load_fact(spark, data_dir))


MONTHLY_TREND_SELECT = """
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
       count(DISTINCT order_id) AS orders,
       coalesce(sum(total_payment_value), 0.0) AS revenue
FROM fact WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
"""
MONTHLY_ORDER_TREND_SQL = over_fact(MONTHLY_TREND_SELECT)


def monthly_order_trend_order_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly orders and revenue counting each order's payment total once."""
    return A.monthly_trend(load_fact(spark, data_dir), grain="order")


MONTHLY_ORDER_TREND_ORDER_GRAIN_SQL = over_fact("""
, o AS (SELECT order_id, min(CAST(date_trunc('month', order_purchase_timestamp) AS DATE)) AS month,
               max(total_payment_value) AS v
        FROM fact WHERE order_purchase_timestamp IS NOT NULL GROUP BY order_id)
SELECT month, count(*) AS orders, coalesce(sum(v), 0.0) AS revenue FROM o GROUP BY month
""")


def peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase month with the most distinct orders (earliest on ties)."""
    return A.peak_month(A.monthly_trend(load_fact(spark, data_dir)))


PEAK_MONTH_SQL = over_fact(f"""
SELECT month, strftime(month, '%B %Y') AS month_label, orders, revenue
FROM ({MONTHLY_TREND_SELECT}) t ORDER BY orders DESC, month LIMIT 1
""")

BUYER_ORDERS = """
SELECT customer_unique_id, count(DISTINCT order_id) AS n FROM fact
WHERE customer_unique_id IS NOT NULL GROUP BY 1
"""


def repeat_buyer_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-time and repeat buyers, counts and percentages."""
    return A.repeat_buyer_split(load_fact(spark, data_dir))


REPEAT_BUYER_SPLIT_SQL = over_fact(f"""
, t AS (SELECT count(*) FILTER (WHERE n = 1) AS one, count(*) FILTER (WHERE n > 1) AS rep, count(*) AS total
        FROM ({BUYER_ORDERS}) b)
SELECT 'One-Time' AS buyer_type, one AS customers, CASE WHEN total > 0 THEN {PCT} * one / total END AS pct FROM t
UNION ALL
SELECT 'Repeat', rep, CASE WHEN total > 0 THEN {PCT} * rep / total END FROM t
""")


def order_frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers per number of orders, for the eight smallest order counts."""
    return A.order_frequency(load_fact(spark, data_dir))


ORDER_FREQUENCY_DISTRIBUTION_SQL = over_fact(f"""
SELECT n AS num_orders, count(*) AS customers FROM ({BUYER_ORDERS}) b GROUP BY 1 ORDER BY 1 LIMIT 8
""")


def customer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-buyer repeat/one-time segment and high/low value tier."""
    return A.customer_value_segments(load_fact(spark, data_dir))


SEGMENTS_SELECT = """
SELECT customer_unique_id, total_orders, total_spent, avg_review, avg_delivery_time,
       CASE WHEN total_orders > 1 THEN 'Repeat (2+)' ELSE 'One-Time' END AS segment,
       CASE WHEN round_even(total_spent * 100, 0) / 100 > round_even(med * 100, 0) / 100
            THEN 'High-Value' ELSE 'Low-Value' END AS value_tier
FROM (SELECT customer_unique_id, count(DISTINCT order_id) AS total_orders,
             coalesce(sum(total_payment_value), 0.0) AS total_spent,
             avg(review_score) AS avg_review, avg(delivery_time) AS avg_delivery_time
      FROM fact WHERE customer_unique_id IS NOT NULL GROUP BY 1) per,
     (SELECT quantile_cont(total_spent, 0.5) AS med FROM (
        SELECT coalesce(sum(total_payment_value), 0.0) AS total_spent FROM fact
        WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id) x) m
"""
CUSTOMER_VALUE_SEGMENTS_SQL = over_fact(SEGMENTS_SELECT)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-time vs repeat buyers: count and mean spend, review, delivery time."""
    return A.segment_summary(A.customer_value_segments(load_fact(spark, data_dir)))


SEGMENT_SUMMARY_SQL = over_fact(f"""
SELECT segment, count(*) AS customers, avg(total_spent) AS mean_spent, avg(avg_review) AS mean_review,
       avg(avg_delivery_time) AS mean_delivery_time
FROM ({SEGMENTS_SELECT}) s GROUP BY segment
""")


def value_tier_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean buyer review for high- and low-value buyers."""
    return A.value_tier_review(A.customer_value_segments(load_fact(spark, data_dir)))


VALUE_TIER_REVIEW_SQL = over_fact(f"""
SELECT value_tier, count(*) AS customers, avg(avg_review) AS mean_review FROM ({SEGMENTS_SELECT}) s GROUP BY 1
""")


def order_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median payment value over fact rows."""
    return A.order_value_stats(load_fact(spark, data_dir))


ORDER_VALUE_STATS_SQL = over_fact("""
SELECT count(total_payment_value) AS rows, avg(total_payment_value) AS mean_payment,
       quantile_cont(total_payment_value, 0.5) AS median_payment FROM fact
""")


def histogram_sql(value: str, bins: int, condition: str = "TRUE") -> str:
    """Reference SQL of an equal-width histogram over fact rows."""
    return over_fact(f"""
, sel AS (SELECT CAST({value} AS DOUBLE) AS x FROM fact WHERE {value} IS NOT NULL AND ({condition})),
st AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
              CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
       FROM sel HAVING count(*) > 0),
w AS (SELECT lo, (hi - lo) / {bins} AS w FROM st),
c AS (SELECT CAST(least({bins} - 1, floor((x - lo) / w)) AS INTEGER) AS bin, count(*) AS cnt FROM sel, w GROUP BY 1)
SELECT CAST(b.bin AS INTEGER) AS bin, lo + b.bin * w AS lower, lo + (b.bin + 1) * w AS upper,
       CAST(coalesce(c.cnt, 0) AS BIGINT) AS count
FROM w CROSS JOIN range(0, {bins}) b(bin) LEFT JOIN c ON c.bin = b.bin
""")


def payment_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment values up to 500 in 60 equal-width bins."""
    return A.histogram_of(load_fact(spark, data_dir), "total_payment_value", 60, upper=500)


PAYMENT_VALUE_HISTOGRAM_SQL = histogram_sql("total_payment_value", 60, "total_payment_value <= 500")


def delivery_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery times up to 40 days in 40 equal-width bins."""
    return A.histogram_of(load_fact(spark, data_dir), "delivery_time", 40, upper=40)


DELIVERY_TIME_HISTOGRAM_SQL = histogram_sql("delivery_time", 40, "delivery_time <= 40")


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery delay from 20 days early to 30 days late in 50 bins."""
    return A.histogram_of(load_fact(spark, data_dir), "delay", 50, lower=-20, upper=30)


DELAY_HISTOGRAM_SQL = histogram_sql("delay", 50, "delay >= -20 AND delay <= 30")


def payment_value_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of payment values over fact rows."""
    from marketlens.operators.histogram import box_stats

    return box_stats(load_fact(spark, data_dir), "total_payment_value")


PAYMENT_VALUE_BOX_STATS_SQL = over_fact("""
, v AS (SELECT CAST(total_payment_value AS DOUBLE) AS x FROM fact WHERE total_payment_value IS NOT NULL),
q AS (SELECT count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v),
f AS (SELECT min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lw,
             max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS uw FROM v, q),
o AS (SELECT count(*) AS outliers FROM v, f WHERE x < lw OR x > uw)
SELECT n, q1, median, q3, q3 - q1 AS iqr, lw AS lower_whisker, uw AS upper_whisker, outliers FROM q, f, o
""")


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue share of the top tenth of fact rows by payment value."""
    return A.revenue_concentration(load_fact(spark, data_dir))


REVENUE_CONCENTRATION_SQL = over_fact("""
, t AS (SELECT count(*) AS rows, coalesce(sum(total_payment_value), 0.0) AS total_revenue,
               CAST(floor(count(*) * 0.1) AS BIGINT) AS top_rows FROM fact),
r AS (SELECT total_payment_value AS v,
             row_number() OVER (ORDER BY total_payment_value DESC NULLS LAST) AS rn FROM fact),
tr AS (SELECT coalesce(sum(v), 0.0) AS top_revenue FROM r, t WHERE rn <= top_rows)
SELECT rows, top_rows, top_revenue, total_revenue,
       CASE WHEN total_revenue <> 0 THEN top_revenue / total_revenue END AS top_share FROM t, tr
""")


def delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean/median delivery days, late share and mean lateness when late."""
    return A.delivery_kpis(load_fact(spark, data_dir))


DELIVERY_KPIS_SQL = over_fact(f"""
SELECT mean_delivery_time, median_delivery_time, delay_rows, late_rows, late_pct,
       100 - late_pct AS on_time_pct, mean_delay_when_late
FROM (SELECT avg(delivery_time) AS mean_delivery_time,
             quantile_cont(delivery_time, 0.5) AS median_delivery_time,
             count(delay) AS delay_rows, count(*) FILTER (WHERE delay > 0) AS late_rows,
             CASE WHEN count(delay) > 0 THEN {PCT} * count(*) FILTER (WHERE delay > 0) / count(delay) END AS late_pct,
             avg(delay) FILTER (WHERE delay > 0) AS mean_delay_when_late
      FROM fact) k
""")


def review_by_delivery_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review by whole delivery day, days above 30 grouped at 30."""
    return A.review_by_delivery_day(load_fact(spark, data_dir))


REVIEW_BY_DELIVERY_DAY_SQL = over_fact("""
SELECT CAST(round_even(CASE WHEN delivery_time > 30 THEN 30 ELSE delivery_time END, 0) AS BIGINT) AS delivery_day,
       count(*) AS rows, avg(review_score) AS mean_review
FROM fact WHERE delivery_time IS NOT NULL GROUP BY 1
""")


def review_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per review score, as share of all fact rows."""
    return A.review_score_distribution(load_fact(spark, data_dir))


REVIEW_SCORE_DISTRIBUTION_SQL = over_fact(f"""
SELECT review_score, count(*) AS rows, {PCT} * count(*) / (SELECT count(*) FROM fact) AS pct
FROM fact WHERE review_score IS NOT NULL GROUP BY 1
""")

CATEGORY_REVENUE = """
SELECT product_category_name_english AS category, coalesce(sum(total_payment_value), 0.0) AS revenue
FROM fact WHERE product_category_name_english IS NOT NULL GROUP BY 1
"""


def top_categories_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten highest-revenue categories with their revenue shares."""
    return A.top_categories(load_fact(spark, data_dir))


TOP_CATEGORIES_BY_REVENUE_SQL = over_fact(f"""
SELECT rank, category, revenue, share_pct, sum(share_pct) OVER () AS combined_share_pct FROM (
  SELECT CAST(rank AS INTEGER) AS rank, category, revenue,
         CASE WHEN total <> 0 THEN {PCT} * revenue / total END AS share_pct
  FROM (SELECT row_number() OVER (ORDER BY revenue DESC, category) AS rank, category, revenue
        FROM ({CATEGORY_REVENUE}) c QUALIFY rank <= 10) top,
       (SELECT coalesce(sum(total_payment_value), 0.0) AS total FROM fact) tot) s
""")


def bottom_categories_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five lowest-revenue categories."""
    return A.bottom_categories(load_fact(spark, data_dir))


BOTTOM_CATEGORIES_BY_REVENUE_SQL = over_fact(f"""
SELECT CAST(row_number() OVER (ORDER BY revenue, category) AS INTEGER) AS rank, category, revenue
FROM ({CATEGORY_REVENUE}) c QUALIFY rank <= 5
""")


def worst_rated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five worst-reviewed categories among those with at least 50 orders."""
    return A.worst_rated_categories(load_fact(spark, data_dir))


WORST_RATED_CATEGORIES_SQL = over_fact("""
SELECT CAST(row_number() OVER (ORDER BY avg_review ASC NULLS LAST, category) AS INTEGER) AS rank,
       category, avg_review, order_count
FROM (SELECT product_category_name_english AS category, avg(review_score) AS avg_review,
             count(DISTINCT order_id) AS order_count
      FROM fact WHERE product_category_name_english IS NOT NULL GROUP BY 1) c
WHERE order_count >= 50 QUALIFY rank <= 5
""")


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows, row share and revenue per dominant payment type."""
    return A.payment_mix(load_fact(spark, data_dir))


PAYMENT_MIX_SQL = over_fact(f"""
SELECT CAST(row_number() OVER (ORDER BY rows DESC, payment_type) AS INTEGER) AS rank, payment_type, rows,
       {PCT} * rows / (SELECT count(*) FROM fact) AS pct_rows, revenue
FROM (SELECT dominant_payment_type AS payment_type, count(*) AS rows,
             coalesce(sum(total_payment_value), 0.0) AS revenue
      FROM fact WHERE dominant_payment_type IS NOT NULL GROUP BY 1) p
""")


def credit_card_mean_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean installments of rows paid mainly by credit card."""
    return A.mean_installments(load_fact(spark, data_dir), "credit_card")


CREDIT_CARD_MEAN_INSTALLMENTS_SQL = over_fact("""
SELECT 'credit_card' AS payment_type, count(*) AS rows, avg(payment_installments_total) AS mean_installments
FROM fact WHERE dominant_payment_type = 'credit_card'
""")


def review_by_delay_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review per delivery-delay band."""
    return A.review_by_delay_band(load_fact(spark, data_dir))


REVIEW_BY_DELAY_BAND_SQL = over_fact("""
SELECT CAST(band_index AS INTEGER) AS band_index,
       ['Very Early', 'Early', 'On Time', 'Slight Delay', 'Moderate Delay', 'Severe Delay'][band_index + 1] AS band,
       CAST([-50, -10, -5, 0, 5, 10][band_index + 1] AS DOUBLE) AS lower,
       CAST([-10, -5, 0, 5, 10, 50][band_index + 1] AS DOUBLE) AS upper,
       count(*) AS rows, avg(review_score) AS mean_review
FROM (SELECT review_score,
             CASE WHEN delay > -50 AND delay <= -10 THEN 0 WHEN delay > -10 AND delay <= -5 THEN 1
                  WHEN delay > -5 AND delay <= 0 THEN 2 WHEN delay > 0 AND delay <= 5 THEN 3
                  WHEN delay > 5 AND delay <= 10 THEN 4 WHEN delay > 10 AND delay <= 50 THEN 5 END AS band_index
      FROM fact) b
WHERE band_index IS NOT NULL GROUP BY band_index
""")


def review_by_freight_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review per freight-value quintile bracket."""
    return A.review_by_freight_bracket(load_fact(spark, data_dir))


REVIEW_BY_FREIGHT_BRACKET_SQL = over_fact("""
, v AS (SELECT CAST(freight_value AS DOUBLE) AS x, review_score FROM fact WHERE freight_value IS NOT NULL),
e AS (SELECT list_sort(list_distinct(quantile_cont(x, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS edges FROM v),
b AS (SELECT review_score, len(list_filter(edges[2:len(edges) - 1], lambda t: t < x)) AS idx, edges FROM v, e)
SELECT CAST(idx AS INTEGER) AS bracket_index, edges[idx + 1] AS lower, edges[idx + 2] AS upper,
       count(*) AS rows, avg(review_score) AS mean_review
FROM b WHERE edges[idx + 2] IS NOT NULL GROUP BY idx, edges
""")


def churn_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned vs active buyers (180-day rule) from each buyer's first fact row."""
    return A.churn_comparison(load_fact(spark, data_dir))


CHURN_COMPARISON_SQL = over_fact("""
SELECT CASE WHEN r.recency > 180 THEN 'Churned' ELSE 'Active' END AS churn_flag, count(*) AS customers,
       avg(r.review_score) AS avg_review_score, avg(r.delivery_time) AS avg_delivery_time,
       avg(r.total_order_value) AS avg_order_value
FROM (SELECT customer_unique_id,
             arg_min(struct_pack(recency := recency, review_score := review_score, delivery_time := delivery_time,
                                 total_order_value := total_order_value),
                     struct_pack(a := order_purchase_timestamp IS NULL, b := order_purchase_timestamp,
                                 c := order_id IS NULL, d := order_id, e := order_item_id IS NULL,
                                 f := order_item_id, g := review_id IS NULL, h := review_id)) AS r
      FROM fact WHERE customer_unique_id IS NOT NULL GROUP BY 1) firsts
GROUP BY 1
""")


def category_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review, delivery time and orders for the ten busiest categories."""
    return A.category_impact(load_fact(spark, data_dir))


CATEGORY_IMPACT_SQL = over_fact("""
SELECT CAST(row_number() OVER (ORDER BY avg_review_score DESC NULLS LAST, category) AS INTEGER) AS rank,
       category, rows, avg_review_score, avg_delivery_time, order_count
FROM (SELECT product_category_name_english AS category, count(*) AS rows, avg(review_score) AS avg_review_score,
             avg(delivery_time) AS avg_delivery_time, count(DISTINCT order_id) AS order_count
      FROM fact WHERE product_category_name_english IS NOT NULL GROUP BY 1
      ORDER BY rows DESC, category LIMIT 10) b
""")


def payment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review, payment and orders per dominant payment type."""
    return A.payment_impact(load_fact(spark, data_dir))


PAYMENT_IMPACT_SQL = over_fact("""
SELECT CAST(row_number() OVER (ORDER BY avg_review_score DESC NULLS LAST, payment_type) AS INTEGER) AS rank,
       payment_type, avg_review_score, avg_order_value, order_count
FROM (SELECT dominant_payment_type AS payment_type, avg(review_score) AS avg_review_score,
             avg(total_payment_value) AS avg_order_value, count(DISTINCT order_id) AS order_count
      FROM fact WHERE dominant_payment_type IS NOT NULL GROUP BY 1) p
""")


def late_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of late deliveries per customer state."""
    return A.late_rate_by_state(load_fact(spark, data_dir))


LATE_RATE_BY_STATE_SQL = over_fact(f"""
SELECT customer_state, count(delay) AS delay_rows, count(*) FILTER (WHERE delay > 0) AS late_rows,
       CASE WHEN count(delay) > 0 THEN {PCT} * count(*) FILTER (WHERE delay > 0) / count(delay) END AS late_pct,
       avg(delay) AS mean_delay
FROM fact WHERE customer_state IS NOT NULL GROUP BY 1
""")


def review_histogram_by_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review-score histograms for on-time and late deliveries."""
    return A.review_histogram_by_timeliness(load_fact(spark, data_dir))


REVIEW_HISTOGRAM_BY_TIMELINESS_SQL = over_fact("""
, sel AS (SELECT CASE WHEN order_delivered_customer_date <= order_estimated_delivery_date THEN 'on_time'
                      WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 'late' END AS grp,
                 CAST(review_score AS DOUBLE) AS x
          FROM fact WHERE review_score IS NOT NULL),
s2 AS (SELECT * FROM sel WHERE grp IS NOT NULL),
st AS (SELECT grp, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
              CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM s2 GROUP BY grp),
w AS (SELECT grp, lo, (hi - lo) / 5 AS w FROM st),
c AS (SELECT s2.grp, CAST(least(4, floor((x - lo) / w)) AS INTEGER) AS bin, count(*) AS cnt
      FROM s2 JOIN w ON s2.grp = w.grp GROUP BY 1, 2)
SELECT w.grp AS "group", CAST(b.bin AS INTEGER) AS bin, lo + b.bin * w AS lower, lo + (b.bin + 1) * w AS upper,
       CAST(coalesce(c.cnt, 0) AS BIGINT) AS count
FROM w CROSS JOIN range(0, 5) b(bin) LEFT JOIN c ON c.grp = w.grp AND c.bin = b.bin
""")


def fact_range_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, recency, order-count, spend and category ranges of the fact table."""
    return A.fact_range_summary(load_fact(spark, data_dir))


FACT_RANGE_SUMMARY_SQL = over_fact("""
SELECT min(CAST(order_purchase_timestamp AS DATE)) AS first_purchase_date,
       max(CAST(order_purchase_timestamp AS DATE)) AS last_purchase_date,
       min(recency) AS min_recency, max(recency) AS max_recency,
       min(customer_total_orders) AS min_customer_orders, max(customer_total_orders) AS max_customer_orders,
       min(customer_total_spent) AS min_customer_spent, max(customer_total_spent) AS max_customer_spent,
       count(DISTINCT product_category_name_english) AS categories
FROM fact
""")
