"""Staffing outlook: the planned hours that people still have to work."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import iso_date, week_start
from starloom.operators.additive import assign_entries
from starloom.operators.changes import apply_changes
from starloom.operators.dedup import one_per_id
from starloom.operators.facts import JOIN_KEYS
from starloom.plans.changes import AS_OF_INSTANT
from starloom.sources import tables

#: Less than this many hours left counts as done; sums of hours are no more exact than that.
DONE_BELOW = 0.001


def weekdays_before(day: Column) -> Column:
    """Mondays to Fridays from a fixed Monday up to ``day``, itself left out; differences of two count the days between."""
    n = F.datediff(day, F.lit(dt.date(1970, 1, 5)))
    return F.floor(n / F.lit(7)) * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def logged_by_allocation(allocations: DataFrame, entries: DataFrame) -> DataFrame:
    """``allocation_id`` and ``logged``: hours of the entries that fit each allocation best by date."""
    placed = assign_entries(allocations, entries).where(F.col("allocation_id").isNotNull())
    return placed.groupBy("allocation_id").agg(F.coalesce(F.sum("hours"), F.lit(0.0)).alias("logged"))


def open_allocations(allocations: DataFrame, logged: DataFrame, first_day: dt.date) -> DataFrame:
    """Allocations with a weekday left from ``first_day`` on: ``name``, ``start`` and ``end`` of what is left, ``open_days``, ``open_hours``.

    Left out are those without an estimate or with dates that can't be read or
    are in the wrong order.  More logged than planned leaves 0 hours.
    """
    spans = one_per_id(allocations, "allocation_id", ["name", "start_date", "end_date", "estimated_hours"]).select(
        "allocation_id", "name", "estimated_hours", iso_date("start_date").alias("first"), iso_date("end_date").alias("end"))
    spans = spans.where("first <= end and estimated_hours is not null").withColumn("start", F.greatest("first", F.lit(first_day)))
    days = weekdays_before(F.date_add("end", 1)) - weekdays_before(F.col("start"))
    spans = spans.where(F.col("start") <= F.col("end")).withColumn("open_days", days).where("open_days > 0")
    left = F.col("estimated_hours") - F.coalesce("logged", F.lit(0.0))
    return spans.join(logged, "allocation_id", "left").select(
        "allocation_id", "name", "start", "end", "open_days", F.when(left < DONE_BELOW, 0.0).otherwise(left).alias("open_hours"))


def remaining_by_week(open_work: DataFrame) -> DataFrame:
    """Open hours spread evenly over the open weekdays, summed per person and ISO week.

    Allocations are spread over weeks, not days.  The hours add up to all open hours.
    """
    weeks = open_work.withColumn("week_start", F.explode(F.sequence(
        week_start("start"), week_start("end"), F.expr("interval 7 days"))))
    from_day, to_day = F.greatest("start", "week_start"), F.least("end", F.date_add("week_start", 4))
    weeks = weeks.withColumn("days", F.datediff(to_day, from_day) + 1).where("days > 0")
    return weeks.groupBy("name", "week_start").agg(
        F.sum(F.col("open_hours") * F.col("days") / F.col("open_days")).alias("remaining_hours"),
        F.count(F.lit(1)).alias("allocations"))


def remaining_work_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned hours each person still has to work in each week from 2024-07-01 on, given what was logged by then."""
    allocations = tables.allocations(spark, data_dir)
    at = F.timestamp_micros(F.lit(round(AS_OF_INSTANT.timestamp() * 1_000_000)))
    known = apply_changes(tables.time_entries(spark, data_dir), tables.entry_updates(spark, data_dir), as_of=at,
                          values=[*JOIN_KEYS, "date", "hours"])
    logged = logged_by_allocation(allocations, known)
    return remaining_by_week(open_allocations(allocations, logged, AS_OF_INSTANT.date()))
