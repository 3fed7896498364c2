"""Jobs over raw CSV export files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.facts import build_fact
from starloom.runtime import new_run_dir
from starloom.sources import tables
from starloom.sources.csv_exports import COMMON_NA_TOKENS, decimal_or_null, header_audit, parse_exports, typed_sources
from starloom.sources.csv_scan import read_exports
from starloom.sources.warehouse import stage


def csv_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data record of every export, values bound by header name, bad records flagged."""
    return parse_exports(tables.export_files(spark, data_dir))


def export_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: byte-order mark, header names, standard header, line ends and record health."""
    return header_audit(tables.export_files(spark, data_dir))


def csv_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The work-tracking fact built straight from the raw CSV exports.

    The files are parsed once into a staged table in the shared folder; the
    fact's branches then read the staged records instead of parsing again.
    Records with a wrong field count go to the quarantine table beside it.
    """
    root = new_run_dir(spark, "csv_records")
    records = stage(parse_exports(tables.export_files(spark, data_dir)), os.path.join(root, "records"))
    records.where(F.col("status") != "ok").write.parquet(os.path.join(root, "quarantine"))
    alloc, entries = typed_sources(records)
    return build_fact(alloc, entries)


def entry_file_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Time entries of CSV exports of any size: record number and the eight values, hours as a number.

    Records with a wrong field count go to a quarantine table in the shared
    folder with their file and record number.
    """
    records = read_exports(spark, path, "time_entries", COMMON_NA_TOKENS)
    bad = records.where(F.col("status") != "ok").select("file_id", "record_no", "status")
    bad.write.parquet(os.path.join(new_run_dir(spark, "csv_quarantine"), "records"))
    return records.where(F.col("status") == "ok").select(
        "record_no", "client", "project", "name", "task", "date", decimal_or_null("hours").alias("hours"), "note", "billable")
