"""The command-line runner lists every job and rejects unknown ones."""

from marketlens.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    jobs = available_jobs()
    assert {"fact_table_build", "customer_mart_etl", "monthly_order_trend", "orders_stream_ingest"} <= set(jobs)
    assert main(["list"]) == 0
    assert "monthly_order_trend" in capsys.readouterr().out


def test_unknown_job(capsys):
    assert main(["run", "no_such_job", "/nowhere"]) == 2
