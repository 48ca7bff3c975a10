"""Command line: run one report over a folder of tables and store the result.

    python -m routekit route_timeline --input /data/extract --output /data/reports/timeline
    python -m routekit route_timeline --input /data/extract --routes wanted.txt --output /data/reports/wanted
    python -m routekit gps_audit --input /data/extract --tickets /data/cs --output out --format csv

The session comes from spark-submit or the environment; --master is optional.
"""

from __future__ import annotations

import argparse
import inspect

from routekit.plans import jobs
from routekit.session import build_session, release_stored, stored
from routekit.sources.sinks import write_csv, write_table, write_timeline


def available() -> list[str]:
    skip = {"plan", "route_timeline_requested", "write_route_timeline", "timeline_export"}
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and n not in skip
                  and not n.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="routekit")
    ap.add_argument("report", choices=available())
    ap.add_argument("--input", required=True, help="folder with one <table>.parquet per input table")
    ap.add_argument("--tickets", help="separate folder holding tickets.parquet")
    ap.add_argument("--routes", help="text file of route ids, one a line: only these routes enter the timeline")
    ap.add_argument("--output", required=True)
    ap.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    ap.add_argument("--master")
    a = ap.parse_args(argv)
    if a.tickets and "tickets" not in inspect.signature(getattr(jobs, a.report)).parameters:
        ap.error(f"{a.report} reads no tickets")
    if a.routes and a.report != "route_timeline":
        ap.error("--routes goes with route_timeline only")
    spark = build_session(a.master)
    options = {"tickets": a.tickets} if a.tickets else {}
    if a.routes:
        df = jobs.route_timeline_requested(spark, a.input, spark.read.text(a.routes).toDF("route_id"), **options)
    else:
        df = getattr(jobs, a.report)(spark, a.input, **options)
    if a.report.startswith("route_timeline"):
        write_timeline(df, a.output, a.format)
    elif a.format == "csv":
        write_csv(df, a.output)
    else:
        write_table(df, a.output)
    release_stored(spark, list(stored))


if __name__ == "__main__":
    main()
