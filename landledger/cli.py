"""Command line: run the report job, refresh the register or run one named job.

    python -m landledger.cli report  --extract PATH [--csv] --out DIR [--no-charts]
    python -m landledger.cli refresh --extract PATH [--csv] --table NAME --work DIR [--location DIR]
    python -m landledger.cli run     NAME --data DIR [--out DIR]

``--extract`` is a data folder holding ``property_sales.parquet`` or, with
``--csv``, raw extract CSV files. Without ``--out`` a job's result is shown.
Run it with ``spark-submit`` on a cluster; the session's own settings apply.
"""

from __future__ import annotations

import argparse
import inspect

from landledger import jobs
from landledger.plans.insights import run_report
from landledger.session import build_session, work_path
from landledger.sinks.register import refresh_register
from landledger.sources.sales import read_extract_csv
from landledger.sources.tables import read_sales


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters)
                  [:2] == ["spark", "data_dir"])


def _extract(spark, path: str, csv: bool):
    return read_extract_csv(spark, path) if csv else read_sales(spark, path)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="landledger")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="load the extract once and write every report output")
    rep.add_argument("--extract", required=True)
    rep.add_argument("--csv", action="store_true")
    rep.add_argument("--out", required=True)
    rep.add_argument("--no-charts", action="store_true")
    ref = sub.add_parser("refresh", help="replace the register table with the extract")
    ref.add_argument("--extract", required=True)
    ref.add_argument("--csv", action="store_true")
    ref.add_argument("--table", required=True)
    ref.add_argument("--work", required=True)
    ref.add_argument("--location", help="where the table's files live when it is created")
    run = sub.add_parser("run", help="run one named job over a data folder")
    run.add_argument("name", choices=job_names())
    run.add_argument("--data", required=True)
    run.add_argument("--out")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "report":
        extract = _extract(spark, args.extract, args.csv)
        if args.csv:
            stored = work_path(spark, "extract")
            extract.write.parquet(stored)
            extract = spark.read.parquet(stored)
        run_report(spark, extract, args.out,
                   with_charts=not args.no_charts).show(truncate=False)
    elif args.command == "refresh":
        result = refresh_register(spark, _extract(spark, args.extract, args.csv), args.table,
                                  args.work, args.location)
        print(f"rows read {result.rows_read}, rows stored {result.rows_stored}")
    else:
        df = getattr(jobs, args.name)(spark, args.data)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(50, truncate=False)


if __name__ == "__main__":
    main()
