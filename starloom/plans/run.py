"""The whole star run from CSV exports on disk, as a command.

    python -m starloom.plans.run --allocations <csv path> --time-entries <csv path> \
        --database <name> [--location <folder>] [--mode append|overwrite] [--date-format M/d/yyyy]
    python -m starloom.plans.run --data <folder of Parquet tables> --database <name> ...

Reads both exports (binding columns by header name, rejecting records with
a wrong field count), builds the five dimensions, the calendar and the
fact, validates all seven tables and loads them only if every one passes.
Prints one line per table: name, rows built, rows failing, loaded.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.loads import load_star
from starloom.plans.star import build_star
from starloom.sources import warehouse
from starloom.sources.csv_exports import COMMON_NA_TOKENS, typed_sources
from starloom.sources.csv_scan import read_exports


def read_sources(spark: SparkSession, allocations_path: str, entries_path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typed allocations and time entries from CSV files, plus the rejected records.

    Files may have any size: each is read and parsed once, by as many tasks as
    it needs, into a staged table in the shared folder, which every later step reads.
    """
    records = read_exports(spark, allocations_path, "allocations", COMMON_NA_TOKENS).unionByName(
        read_exports(spark, entries_path, "time_entries", COMMON_NA_TOKENS)
    )
    alloc, entries = typed_sources(records)
    rejected = records.where(F.col("status") != "ok").select("file_id", "kind", "record_no", "status")
    return alloc, entries, rejected


def run(
    spark: SparkSession,
    allocations_path: str,
    entries_path: str,
    database: str,
    location: str | None = None,
    mode: str = "append",
    date_format: str | None = None,
) -> DataFrame:
    """Build, validate and load the star; returns the per-table load report.

    Records with a wrong field count are rejected before the build; if any
    were found nothing is loaded, as for any other failing check.
    """
    warehouse.ensure_namespace(spark, database, location)
    alloc, entries, rejected = read_sources(spark, allocations_path, entries_path)
    built = build_star(alloc, entries, spark, date_format)
    clean = rejected.limit(1).count() == 0
    return load_star(built, database, mode, write=clean)


def run_tables(
    spark: SparkSession,
    data_dir: str,
    database: str,
    location: str | None = None,
    mode: str = "append",
    date_format: str | None = None,
) -> DataFrame:
    """The same run over source tables already stored as Parquet in ``data_dir``."""
    from starloom.sources import tables

    warehouse.ensure_namespace(spark, database, location)
    built = build_star(tables.allocations(spark, data_dir), tables.time_entries(spark, data_dir), spark, date_format)
    return load_star(built, database, mode)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Build and load the work-tracking star from CSV exports.")
    parser.add_argument("--allocations", help="allocation CSV export(s): a file, folder or glob")
    parser.add_argument("--time-entries", help="time-entry CSV export(s): a file, folder or glob")
    parser.add_argument("--data", help="instead of CSV: folder holding allocations.parquet and time_entries.parquet")
    parser.add_argument("--database", required=True)
    parser.add_argument("--location")
    parser.add_argument("--mode", choices=["append", "overwrite"], default="append")
    parser.add_argument("--date-format", help="format of the date texts, e.g. M/d/yyyy (default: YYYY-MM-DD)")
    args = parser.parse_args(argv)
    if not args.data and not (args.allocations and args.time_entries):
        parser.error("give --allocations and --time-entries, or --data")
    spark = SparkSession.builder.appName("starloom-run").getOrCreate()
    if args.data:
        report = run_tables(spark, args.data, args.database, args.location, args.mode, args.date_format)
    else:
        report = run(spark, args.allocations, args.time_entries, args.database, args.location, args.mode,
                     args.date_format)
    rows = report.collect()
    for r in rows:
        print(f"{r.table_name}\t{r.rows_built}\t{r.bad_rows}\t{r.loaded}")
    if not all(r.loaded for r in rows):
        raise SystemExit("nothing was loaded: a check failed")


if __name__ == "__main__":
    main()
