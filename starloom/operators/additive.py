"""Each time entry under the one allocation that fits it best, so that hours add up.

The work-tracking fact repeats an entry for every allocation of its client,
project and person.  Here it belongs to the allocation closest in time.

Plan shape.  Which allocation is closest depends only on the client, project,
person and day, and a person has far fewer days than entries.  So allocations
meet the distinct days, not the entries: a person with very many entries and
allocations costs days times allocations at most, and candidates shrink to one
row a day before they leave their task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.dates import iso_date
from starloom.functions.keys import surrogate_key
from starloom.functions.recode import yes_no
from starloom.operators.changes import snapshot_by_id
from starloom.operators.dedup import one_per_id
from starloom.operators.facts import JOIN_KEYS
from starloom.operators.validation import TableSpec
from starloom.runtime import bounded_broadcast

ADDITIVE_FACT = TableSpec("fact_additive_hours", T.StructType([
    T.StructField("entry_id", T.LongType(), False), T.StructField("allocation_id", T.LongType()),
    *[T.StructField(f"{c}_id", T.StringType()) for c in ("client", "project", "role", "person", "task")],
    T.StructField("date", T.DateType()), T.StructField("billable", T.BooleanType()),
    T.StructField("hours_logged", T.DoubleType()), T.StructField("days_outside", T.IntegerType()),
]), partition_by=("date",), cluster_by=("project_id", "client_id", "person_id", "task_id"))


def closest_allocations(allocations: DataFrame, days: DataFrame) -> DataFrame:
    """The allocation closest in time to each (client, project, name, day) of ``days``.

    An allocation that spans the day is 0 days away, another one as many as to
    its nearer end.  Unknown distances (no day, an unreadable date, a start after
    the end) come last, and of equally close allocations the smallest id wins.
    Adds allocation_id, role and days_outside; days without a candidate are left out.
    """
    spans = one_per_id(allocations, "allocation_id", [*JOIN_KEYS, "role", "start_date", "end_date"]).select(
        "allocation_id", *JOIN_KEYS, "role", iso_date("start_date").alias("start"), iso_date("end_date").alias("end"))
    spans, _ = bounded_broadcast(spans.dropna(subset=list(JOIN_KEYS)))
    away = F.when(F.col("start") <= F.col("end"), F.greatest(
        F.datediff("start", "day"), F.datediff("day", "end"), F.when(F.col("day").isNotNull(), 0)))
    # Without a day the distance is unknown; greatest() would skip nulls.
    away = F.when(F.col("day").isNotNull(), away)
    choice = F.struct(away.isNull().alias("unknown"), away.alias("days_outside"), "allocation_id", "role")
    best = days.join(spans, list(JOIN_KEYS)).groupBy(*JOIN_KEYS, "day").agg(F.min(choice).alias("best"))
    return best.select(*JOIN_KEYS, "day", "best.allocation_id", "best.role", "best.days_outside")


def assign_entries(allocations: DataFrame, entries: DataFrame) -> DataFrame:
    """Every entry once, with ``day`` and the closest allocation's allocation_id, role and days_outside (null if none)."""
    dated = entries.withColumn("day", iso_date("date"))
    days = dated.select(*JOIN_KEYS, "day").dropna(subset=list(JOIN_KEYS)).distinct()
    best = closest_allocations(allocations, days)
    right = best.select(*[F.col(c).alias(f"best_{c}") for c in [*JOIN_KEYS, "day"]], "allocation_id", "role", "days_outside")
    same = F.col("day").eqNullSafe(F.col("best_day"))
    for c in JOIN_KEYS:
        same = same & (F.col(c) == F.col(f"best_{c}"))
    return dated.join(right, same, "left").drop(*[f"best_{c}" for c in [*JOIN_KEYS, "day"]])


def build_additive_fact(allocations: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per entry id, keyed like the work-tracking fact; hours_logged sums to the hours of all distinct entries."""
    once = snapshot_by_id(entries, [*JOIN_KEYS, "task", "date", "hours", "billable"])
    placed = assign_entries(allocations, once)
    return placed.select(
        "entry_id", "allocation_id", surrogate_key("client").alias("client_id"), surrogate_key("project").alias("project_id"),
        surrogate_key("role").alias("role_id"), surrogate_key("name").alias("person_id"), surrogate_key("task").alias("task_id"),
        F.col("day").alias("date"), yes_no("billable").alias("billable"), F.col("hours").alias("hours_logged"), "days_outside")
