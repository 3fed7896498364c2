"""The star straight from raw CSV exports, with every file accounted for."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import iso_date, iso_text, mdy_date
from starloom.operators.facts import JOIN_KEYS, build_fact
from starloom.plans.loads import load_star
from starloom.plans.star import build_star
from starloom.runtime import bounded_broadcast, new_database_name, new_run_dir
from starloom.sources import tables, warehouse
from starloom.sources.csv_exports import COMMON_NA_TOKENS, decimal_or_null, parse_exports, typed_sources
from starloom.sources.csv_scan import read_exports

#: Columns that a record of each kind must fill.
REQUIRED = {
    "allocations": ["client", "project", "role", "name", "start_date", "end_date"],
    "time_entries": ["client", "project", "name", "task", "date", "hours", "billable"],
}


def any_date(text: Column | str) -> Column:
    """ISO text of a real day written YYYY-MM-DD or month/day/year; null for any other text."""
    return iso_text(F.coalesce(iso_date(text), mdy_date(text)))


def judged(records: DataFrame) -> DataFrame:
    """Parsed records with dates as ISO text, and why each can't be loaded.

    ``reason`` is 'bad_field_count', 'bad_values' if a required value is missing
    or unreadable, or null.
    """
    r = records.select([any_date(c).alias(c) if c in ("date", "start_date", "end_date") else F.col(c) for c in records.columns])
    readable = {"hours": decimal_or_null("hours").isNotNull(), "billable": F.col("billable").isin("Yes", "No")}
    complete = F.lit(False)
    for kind, columns in REQUIRED.items():
        fine = F.col("kind") == kind
        for c in columns:
            fine = fine & F.coalesce(readable.get(c, F.col(c).isNotNull()), F.lit(False))
        complete = complete | fine
    return r.withColumn("reason", F.when(F.col("status") != "ok", F.col("status")).when(~complete, "bad_values"))


def load_records(records: DataFrame, database: str, quarantine: str, mode: str = "append") -> DataFrame:
    """Build the star from parsed records, load it, and say per file what became of its records.

    Records that can't be loaded go to the new folder ``quarantine`` with file,
    record number and reason.  The seven tables are loaded only if all pass their
    checks; otherwise none is written and a ``ValueError`` names those that fail.

    Returns file_id, kind, and the numbers of records, of records with a wrong
    field count, of those with bad values, and of those that occur in the fact.
    """
    spark = records.sparkSession
    # Both the build and the account read the judged records; each knows its file.
    r = warehouse.stage(judged(records), os.path.join(new_run_dir(spark, "judged_records"), "records"))
    r.where(F.col("reason").isNotNull()).select("file_id", "kind", "record_no", "reason").write.parquet(quarantine)
    good = r.where(F.col("reason").isNull())
    allocations, entries = typed_sources(good)
    built = build_star(allocations, entries, spark)
    built["fact_work_tracking"] = build_fact(allocations, entries, unmatched="drop")
    report = load_star(built, database, mode).collect()
    if not all(t.loaded for t in report):
        raise ValueError("nothing was loaded; bad rows: " + ", ".join(f"{t.table_name} {t.bad_rows}" for t in report if t.bad_rows))
    # A record is in the fact if the other kind has its client, project and person.
    sides = good.groupBy(*JOIN_KEYS).agg((F.min("kind") != F.max("kind")).alias("paired"))
    pairs, _ = bounded_broadcast(sides.where("paired"))
    counted = r.join(pairs, list(JOIN_KEYS), "left")
    return counted.groupBy("file_id", "kind").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("reason") == "bad_field_count").alias("bad_field_count"),
        F.count_if(F.col("reason") == "bad_values").alias("bad_values"),
        F.count_if(F.col("reason").isNull() & F.col("paired")).alias("in_fact"))


def _all_files(files: DataFrame, account: DataFrame) -> DataFrame:
    """The account with a row of zeros for each file without records."""
    counts = ["records", "bad_field_count", "bad_values", "in_fact"]
    return files.select("file_id", "kind").join(account.drop("kind"), "file_id", "left").select(
        "file_id", "kind", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


def csv_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run over a table of raw export files, one row per file."""
    root, database = new_run_dir(spark, "csv_star"), new_database_name("csv_star")
    warehouse.ensure_namespace(spark, database, os.path.join(root, "warehouse"))
    files = tables.export_files(spark, data_dir)
    return _all_files(files, load_records(parse_exports(files, COMMON_NA_TOKENS), database, os.path.join(root, "quarantine")))


def csv_folder_load(spark: SparkSession, allocations_path: str, entries_path: str, database: str,
                    quarantine: str, mode: str = "append") -> DataFrame:
    """The same run over CSV files on disk, whatever their size; files without records have no row."""
    records = read_exports(spark, allocations_path, "allocations", COMMON_NA_TOKENS).unionByName(
        read_exports(spark, entries_path, "time_entries", COMMON_NA_TOKENS))
    return load_records(records, database, quarantine, mode)
