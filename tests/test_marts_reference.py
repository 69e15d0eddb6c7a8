"""Customer and order marts equal their reference SQL (DuckDB)."""

import pytest

from marketlens.plans import marts as M
from marketlens.plans import profiles as P
from marketlens.plans import sellers as S
from oracle import compare_frames, run_sql

CASES = [
    (M.customer_mart_etl, M.CUSTOMER_MART_ETL_SQL),
    (M.customer_dashboard_mart, M.CUSTOMER_DASHBOARD_MART_SQL),
    (M.order_mart_export, M.ORDER_MART_EXPORT_SQL),
    (M.churn_rate, M.CHURN_RATE_SQL),
    (M.churn_threshold_comparison, M.CHURN_THRESHOLD_COMPARISON_SQL),
    (M.customer_mart_stage_audit, M.CUSTOMER_MART_STAGE_AUDIT_SQL),
    (S.seller_performance_score, S.SELLER_PERFORMANCE_SCORE_SQL),
    (S.seller_delivery_kpis, S.SELLER_DELIVERY_KPIS_SQL),
    (P.review_response_time, P.REVIEW_RESPONSE_TIME_SQL),
    (S.customer_geography, S.CUSTOMER_GEOGRAPHY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mart_matches_reference(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    compare_frames(job(spark, data_dir), run_sql(data_dir, sql), rel=1e-7)


def test_batch_mart_writes_its_stage_audit(spark, data_root):
    import os
    import tempfile

    from marketlens.sources.sinks import read_csv_table

    out = os.path.join(tempfile.mkdtemp(prefix="ml-mart-"), "mart")
    mart = M.customer_mart_etl(spark, f"{data_root}/sf0.001", output_path=out)
    assert mart.count() > 0
    audit = read_csv_table(spark, out + "-stage-audit", "step string, table_name string, rows_before bigint, rows_after bigint")
    rows = audit.collect()
    assert len(rows) == 14 and all(r["rows_after"] <= r["rows_before"] for r in rows)
