"""Command line for the warehouse jobs.

    python -m starloom extract --source DIR --out DIR     snapshot the operational tables
    python -m starloom land    --snapshot DIR --root DIR  publish snapshots under ROOT/raw/
    python -m starloom load    --landing DIR --out DIR    load typed raw tables
    python -m starloom build   --source DIR --out DIR     build or refresh the five marts
    python -m starloom feed    --source DIR --out DIR     merge the change feed into the fact
    python -m starloom check   --warehouse DIR            run the 24 quality rules
                               --queries DIR              and the checks in its .sql files

``--source`` is a folder with one ``<table>.parquet`` per operational table;
``extract`` also takes a database's JDBC address, whose driver Spark must have.
Each command prints its result table; ``check`` exits with status 1 when a
rule fails.  A file of ``--queries`` holds one query that selects bad rows and
names its tables in braces, as in ``select * from {fact_trades} where price < 0``.  The session comes from ``spark-submit`` or a local default.
"""

from __future__ import annotations

import argparse
import sys
from pathlib import Path

from pyspark import SparkConf
from pyspark.sql import SparkSession

from starloom.operators.quality import quality_report, run_checks
from starloom.plans import incremental, pipeline
from starloom.session import local_session
from starloom.sources import ingest
from starloom.sources.catalog import Sources
from starloom.sources.schemas import OPERATIONAL_TABLES


def _session() -> SparkSession:
    """The session ``spark-submit`` configured, or a local one when run directly."""
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    if SparkConf().contains("spark.master"):
        return SparkSession.builder.appName("starloom").getOrCreate()
    return local_session()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("extract")
    p.add_argument("--source", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("land")
    p.add_argument("--snapshot", required=True)
    p.add_argument("--root", required=True)
    p.add_argument("--prefix", default="raw")
    p = sub.add_parser("load")
    p.add_argument("--landing", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("build")
    p.add_argument("--source", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("feed")
    p.add_argument("--source", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("check")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--queries", type=Path)
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "extract":
        source = Sources.database(args.source) if args.source.startswith("jdbc:") else args.source
        result = ingest.extract_snapshot(spark, source, args.out)
    elif args.command == "land":
        snap = Sources({n: f"{args.snapshot.rstrip('/')}/{n}" for n in OPERATIONAL_TABLES})
        result = ingest.land_raw(spark, snap, args.root, args.prefix)
    elif args.command == "load":
        result = ingest.load_raw_tables(spark, Sources.landing(args.landing), args.out)
    elif args.command == "build":
        result = pipeline.build_warehouse(spark, args.source, args.out)
    elif args.command == "feed":
        loader = incremental.fact_loader(spark, args.source, args.out)
        audits = incremental.run_incremental_load(spark, args.source, loader)
        result = spark.createDataFrame([tuple(vars(a).values()) for a in audits], incremental.AUDIT_COLUMNS)
    else:
        marts = pipeline.read_warehouse(spark, args.warehouse)
        rows = quality_report(marts).collect()
        for r in rows:
            print(f"{r['table']:<14} {r['column']:<16} {r['check']:<22} {r['failures']:>8}  "
                  f"{'PASS' if r['passed'] else 'FAIL'}")
        if args.queries:
            own = run_checks(marts, {f.stem: f.read_text() for f in sorted(args.queries.glob("*.sql"))}).collect()
            for r in own:
                print(f"{r['check']:<54} {r['failures']:>8}  {'PASS' if r['passed'] else 'FAIL'}")
            rows += own
        return 0 if all(r["passed"] for r in rows) else 1
    result.show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
