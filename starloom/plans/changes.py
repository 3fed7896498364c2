"""Jobs over the time-entry change feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.changes import apply_changes, late_changes, version_history
from starloom.runtime import staged
from starloom.sources import tables

# The instant the as-of report reconstructs: start of 2024-07-01 in UTC.
AS_OF_INSTANT = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def time_entry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshot merged with the change feed as the current entry table: latest change wins, deletes remove."""
    return staged(apply_changes(tables.time_entries(spark, data_dir), tables.entry_updates(spark, data_dir)),
                  "current_entries")


def entry_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every entry (snapshot, then changes) with validity intervals."""
    return version_history(tables.time_entries(spark, data_dir), tables.entry_updates(spark, data_dir))


def late_delivered_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes delivered after a newer change of the same entry, which must not overwrite it."""
    return late_changes(tables.entry_updates(spark, data_dir)).select(
        "change_id", "entry_id", "changed_at", "op", "newer_changes"
    )


def hours_as_of(entries: DataFrame, changes: DataFrame, instant: dt.datetime) -> DataFrame:
    """Entries and hours per client project as the trackers knew them at ``instant``."""
    at = F.timestamp_micros(F.lit(round(instant.timestamp() * 1_000_000)))
    state = apply_changes(entries, changes, as_of=at, values=["client", "project", "hours"])
    state = state.where(F.col("client").isNotNull() & F.col("project").isNotNull())
    return state.groupBy("client", "project").agg(
        F.count(F.lit(1)).alias("entries"), F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours")
    )


def project_hours_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and hours per client project as the trackers knew them at the start of 2024-07-01 UTC."""
    return hours_as_of(tables.time_entries(spark, data_dir), tables.entry_updates(spark, data_dir), AS_OF_INSTANT)
