"""Raw-table profiles equal their reference SQL (DuckDB)."""

import pytest

from marketlens.plans import profiles as P
from oracle import compare_frames, run_sql

CASES = [
    (P.raw_schema_profile, P.RAW_SCHEMA_PROFILE_SQL),
    (P.raw_null_counts, P.RAW_NULL_COUNTS_SQL),
    (P.raw_duplicate_report, P.RAW_DUPLICATE_REPORT_SQL),
    (P.raw_catalog_summary, P.RAW_CATALOG_SUMMARY_SQL),
    (P.raw_numeric_describe, P.RAW_NUMERIC_DESCRIBE_SQL),
    (P.raw_text_describe, P.RAW_TEXT_DESCRIBE_SQL),
    (P.order_head_tail_preview, P.ORDER_HEAD_TAIL_PREVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_matches_reference(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    compare_frames(job(spark, data_dir), run_sql(data_dir, sql), rel=1e-7)
