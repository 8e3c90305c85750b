"""Command line: run one report over a folder of raw tables and write the result.

    python -m tidemark best_year --tables /data/tables --output /data/out/best_year --format parquet
    python -m tidemark --list

A report name ``N`` runs ``N_from_tables(spark, tables)`` from the report modules. Reports that write
scratch data need ``spark.checkpoint.dir``, which ``--checkpoint-dir`` sets when the session has none.
"""

from __future__ import annotations

import argparse
import sys

MODULES = ("tidemark.plans.reports", "tidemark.plans.series", "tidemark.plans.population",
           "tidemark.plans.mirror", "tidemark.plans.jobs")
SUFFIX = "_from_tables"


def available() -> dict[str, object]:
    import importlib
    found = {}
    for module_name in MODULES:
        module = importlib.import_module(module_name)
        for attr in dir(module):
            if attr.endswith(SUFFIX) and callable(getattr(module, attr)):
                found[attr[: -len(SUFFIX)]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?", help="report to run")
    parser.add_argument("--tables", help="folder with one Parquet dataset per raw table")
    parser.add_argument("--output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="output format")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for scratch data, if the session has none")
    parser.add_argument("--list", action="store_true", help="list the available reports")
    args = parser.parse_args(argv)

    reports = available()
    if args.list or not args.report:
        print("\n".join(sorted(reports)))
        return 0
    if args.report not in reports:
        parser.error(f"unknown report {args.report!r}; use --list")
    if not args.tables or not args.output:
        parser.error("--tables and --output are required")

    from tidemark.session import build_session, ship_package
    from tidemark.sinks.tables import write_csv, write_parquet
    spark = build_session(master=args.master)
    ship_package(spark)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = reports[args.report](spark, args.tables)
    (write_csv if args.format == "csv" else write_parquet)(result, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
