"""Command line: ``python -m tillsight <command> ...`` (or through spark-submit).

Commands:

* ``refresh --tables DIR --report DIR`` - one full refresh from the landed
  till lines in ``DIR/invoice_lines.parquet`` (or ``--till PATH --format csv``);
* ``refresh-feed --tables DIR --report DIR`` - the same from API responses;
* ``watch --landing DIR --store DIR --report DIR --checkpoint DIR`` - refresh
  whenever till files land (hourly trigger by default);
* ``section --report DIR --name NAME`` - print one published section.
"""

from __future__ import annotations

import argparse
import sys

from tillsight.plans import report
from tillsight.session import build_session
from tillsight.sources import tables
from tillsight.streaming import till


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillsight")
    parser.add_argument("--master", default=None, help="Spark master (default: that of spark-submit, or all local cores)")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh")
    r.add_argument("--tables")
    r.add_argument("--till", help="till-export files instead of a tables folder")
    r.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    r.add_argument("--report", required=True)
    f = sub.add_parser("refresh-feed")
    f.add_argument("--tables", required=True)
    f.add_argument("--report", required=True)
    w = sub.add_parser("watch")
    for name in ("landing", "store", "report", "checkpoint"):
        w.add_argument(f"--{name}", required=True)
    w.add_argument("--every", default="1 hour")
    w.add_argument("--files-per-batch", type=int, default=100)
    s = sub.add_parser("section")
    s.add_argument("--report", required=True)
    s.add_argument("--name", required=True)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "refresh":
        raw = (tables.read_till_exports(spark, args.till, fmt=args.format) if args.till
               else tables.invoice_lines(spark, args.tables))
        report.refresh_sales_report(spark, raw, args.report).show(truncate=False)
    elif args.command == "refresh-feed":
        report.refresh_from_feed(spark, tables.feed_responses(spark, args.tables), args.report).show(truncate=False)
    elif args.command == "watch":
        query = till.start_refresh_on_arrival(spark, args.landing, args.store, args.report, args.checkpoint,
                                              {"processingTime": args.every}, args.files_per_batch)
        query.awaitTermination()
    elif args.command == "section":
        report.read_summary_section(spark, args.report, args.name).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
