"""Run a marketlens job from the command line.

    python -m marketlens list
    python -m marketlens run monthly_order_trend /data/shop --show 20
    python -m marketlens run customer_mart_etl /data/shop --output /out/mart --format csv

``run`` builds the job's DataFrame over the raw tables in the folder and
either shows rows or writes the result (replacing earlier output).
"""

from __future__ import annotations

import argparse
import sys

from marketlens.plans import (
    analyses, baskets, churn_model, drilldown, fact_jobs, kpis, marts, order_grain, orders, price_changes, profiles,
    review_risk, review_terms, rivals, sellers, statistics, transit,
)
from marketlens.streaming import active_periods, monthly_trend, orders_ingest, payment_matching, review_scores

JOB_MODULES = (
    analyses, baskets, churn_model, drilldown, fact_jobs, kpis, marts, order_grain, orders, price_changes, profiles,
    review_risk, review_terms, rivals, sellers, statistics, transit, active_periods, monthly_trend, orders_ingest, payment_matching,
    review_scores,
)


def available_jobs() -> dict:
    """Public functions of the job modules that take ``(spark, data_dir)``."""
    import inspect

    jobs = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marketlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--output", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'python -m marketlens list'", file=sys.stderr)
        return 2
    from marketlens.session import build_session
    from marketlens.sources.sinks import write_table

    spark = build_session(f"marketlens-{args.job}")
    df = jobs[args.job](spark, args.data_dir)
    if args.output:
        write_table(df, args.output, fmt=args.format)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
