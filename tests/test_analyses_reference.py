"""Each analysis job equals its reference SQL (DuckDB) on the shared tables."""

import pytest

from marketlens.plans import analyses as A
from oracle import compare_frames, run_sql

CASES = [
    (A.monthly_order_trend, A.MONTHLY_ORDER_TREND_SQL),
    (A.monthly_order_trend_order_grain, A.MONTHLY_ORDER_TREND_ORDER_GRAIN_SQL),
    (A.peak_month, A.PEAK_MONTH_SQL),
    (A.repeat_buyer_split, A.REPEAT_BUYER_SPLIT_SQL),
    (A.order_frequency_distribution, A.ORDER_FREQUENCY_DISTRIBUTION_SQL),
    (A.customer_value_segments, A.CUSTOMER_VALUE_SEGMENTS_SQL),
    (A.segment_summary, A.SEGMENT_SUMMARY_SQL),
    (A.value_tier_review, A.VALUE_TIER_REVIEW_SQL),
    (A.order_value_stats, A.ORDER_VALUE_STATS_SQL),
    (A.payment_value_histogram, A.PAYMENT_VALUE_HISTOGRAM_SQL),
    (A.delivery_time_histogram, A.DELIVERY_TIME_HISTOGRAM_SQL),
    (A.delay_histogram, A.DELAY_HISTOGRAM_SQL),
    (A.payment_value_box_stats, A.PAYMENT_VALUE_BOX_STATS_SQL),
    (A.revenue_concentration, A.REVENUE_CONCENTRATION_SQL),
    (A.delivery_kpis, A.DELIVERY_KPIS_SQL),
    (A.review_by_delivery_day, A.REVIEW_BY_DELIVERY_DAY_SQL),
    (A.review_score_distribution, A.REVIEW_SCORE_DISTRIBUTION_SQL),
    (A.top_categories_by_revenue, A.TOP_CATEGORIES_BY_REVENUE_SQL),
    (A.bottom_categories_by_revenue, A.BOTTOM_CATEGORIES_BY_REVENUE_SQL),
    (A.worst_rated_categories, A.WORST_RATED_CATEGORIES_SQL),
    (A.payment_mix, A.PAYMENT_MIX_SQL),
    (A.credit_card_mean_installments, A.CREDIT_CARD_MEAN_INSTALLMENTS_SQL),
    (A.review_by_delay_band, A.REVIEW_BY_DELAY_BAND_SQL),
    (A.review_by_freight_bracket, A.REVIEW_BY_FREIGHT_BRACKET_SQL),
    (A.churn_comparison, A.CHURN_COMPARISON_SQL),
    (A.category_impact, A.CATEGORY_IMPACT_SQL),
    (A.payment_impact, A.PAYMENT_IMPACT_SQL),
    (A.late_rate_by_state, A.LATE_RATE_BY_STATE_SQL),
    (A.review_histogram_by_timeliness, A.REVIEW_HISTOGRAM_BY_TIMELINESS_SQL),
    (A.fact_range_summary, A.FACT_RANGE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_analysis_matches_reference(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    compare_frames(job(spark, data_dir), run_sql(data_dir, sql), rel=1e-7)
