"""Run a catalog query from the command line and write its result.

    python -m shelfline list
    python -m shelfline run QUERY --tables DIR --out PATH [--format parquet|json|csv]

With ``spark-submit``, pass this file as the application.  The session
takes its settings (master, shuffle partitions, ``spark.checkpoint.dir``)
from the submit command or the cluster defaults.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shelfline.plans import (
    catalog, jobs, products, publishing, quarantine_jobs, reports, runs, sku_catalog, upkeep, versions,
)

_MODULES = (catalog, reports, runs, versions, publishing, jobs, quarantine_jobs, upkeep, products, sku_catalog)


def available() -> dict:
    """Query functions that take only (spark, tables_dir)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "tables_dir"] and len(required) == 2:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries that can be run")
    run = sub.add_parser("run", help="run one query and write its result")
    run.add_argument("query")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet datasets")
    run.add_argument("--out", required=True, help="new location for the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)

    queries = available()
    if args.command == "list":
        for name in sorted(queries):
            doc = (inspect.getdoc(queries[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see 'python -m shelfline list'")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"shelfline-{args.query}").getOrCreate()
    result = queries[args.query](spark, args.tables)
    writer = result.write
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
