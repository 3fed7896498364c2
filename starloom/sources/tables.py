"""Typed readers for the source tables.

Each source is a Parquet table in a folder (``<folder>/<name>.parquet``).
The readers select the declared columns by name and cast them, so a
reordered or widened export still binds correctly, and column pruning and
filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALLOCATIONS_SCHEMA = T.StructType(
    [
        T.StructField("allocation_id", T.LongType()),
        T.StructField("client", T.StringType()),
        T.StructField("project", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("task", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("estimated_hours", T.DoubleType()),
    ]
)

TIME_ENTRIES_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("client", T.StringType()),
        T.StructField("project", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("task", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("hours", T.DoubleType()),
        T.StructField("note", T.StringType()),
        T.StructField("billable", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

ENTRY_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("entry_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("client", T.StringType()),
        T.StructField("project", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("task", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("hours", T.DoubleType()),
        T.StructField("note", T.StringType()),
        T.StructField("billable", T.StringType()),
    ]
)

EXPORT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

SCHEMAS = {
    "allocations": ALLOCATIONS_SCHEMA,
    "time_entries": TIME_ENTRIES_SCHEMA,
    "entry_updates": ENTRY_UPDATES_SCHEMA,
    "export_files": EXPORT_FILES_SCHEMA,
}

# Value columns a time entry and a change carry (everything but ids and times).
ENTRY_VALUE_COLUMNS = ["client", "project", "name", "task", "date", "hours", "note", "billable"]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared columns and types.

    Unknown table names are read as they are.
    """
    df = spark.read.parquet(table_path(folder, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def allocations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "allocations")


def time_entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "time_entries")


def entry_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "entry_updates")


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_files")
