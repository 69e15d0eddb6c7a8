"""Fact-table jobs and lookups equal their reference SQL (DuckDB)."""

import pytest

from marketlens.plans import fact_jobs as J
from marketlens.plans import marts as M
from marketlens.plans import orders as O
from marketlens.plans.fact_sql import FACT_TABLE_SQL
from oracle import compare_frames, run_sql

CASES = [
    (J.fact_table_build, FACT_TABLE_SQL),
    (J.fact_validation_report, J.FACT_VALIDATION_REPORT_SQL),
    (J.fact_missing_report, J.FACT_MISSING_REPORT_SQL),
    (J.price_freight_outlier_report, J.PRICE_FREIGHT_OUTLIER_REPORT_SQL),
    (J.customer_lifetime_features, J.CUSTOMER_LIFETIME_FEATURES_SQL),
    (J.fact_csv_export, J.FACT_CSV_EXPORT_SQL),
    (J.zip_centroids, J.ZIP_CENTROIDS_SQL),
    (J.order_payment_summary, J.ORDER_PAYMENT_SUMMARY_SQL),
    (O.orders_typed_load, O.ORDERS_TYPED_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fact_job_matches_reference(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    compare_frames(job(spark, data_dir), run_sql(data_dir, sql), rel=1e-7)
