"""Command line: ``python -m starmart <command> ...`` (or through ``spark-submit``).

Commands:

* ``ingest CSV_DIR TARGET`` - load a delivery's CSV files into raw tables.
* ``refresh RAW_DIR TARGET`` - rebuild the warehouse from raw tables.
* ``check RAW_DIR TARGET`` - refresh, run the check catalogue, store report,
  evidence and gate under TARGET/quality.
* ``daily CSV_DIR TARGET`` - ingest, refresh, check and gate one delivery.

The exit status is 1 when a load failed (ingest) or the quality gate failed
(check, daily), after every output has been written, so a scheduler sees the
run as failed.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmart")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("ingest", "refresh", "check", "daily"):
        p = sub.add_parser(name)
        p.add_argument("source", help="CSV folder (ingest, daily) or raw-table folder")
        p.add_argument("target", help="output folder")
        if name in ("check", "daily"):
            p.add_argument("--sql-check", nargs=3, action="append", default=[],
                           metavar=("NAME", "COMMENT", "STATEMENT"), help="a further check in Spark SQL")
    args = parser.parse_args(argv)

    from starmart.plans.refresh import check_models, daily_load_refresh_check, warehouse_refresh
    from starmart.session import build_session
    from starmart.sources.ingest import ingest_raw_files
    from starmart.sources.sinks import read_table

    spark = build_session()
    target = args.target.rstrip("/")
    if args.command == "ingest":
        report = ingest_raw_files(spark, args.source, target)
        rows = report.collect()
        report.show(truncate=False)
        return 1 if any(r["status"] == "failed" for r in rows) else 0
    if args.command == "refresh":
        warehouse_refresh(spark, args.source, target).show(truncate=False)
        return 0
    if args.command == "check":
        warehouse_refresh(spark, args.source, f"{target}/warehouse", count_rows=False)
        check_models(spark, f"{target}/quality", args.sql_check)
        gate = read_table(spark, f"{target}/quality/gate").first()
        print(dict(gate.asDict()))
        return 0 if gate["gate"] == "PASSED" else 1
    run = daily_load_refresh_check(spark, args.source, target, raise_on_failure=False,
                                   sql_checks=args.sql_check)
    run.summary.show(truncate=False)
    return 0 if run.gate["gate"] == "PASSED" else 1


if __name__ == "__main__":
    sys.exit(main())
