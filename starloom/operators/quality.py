"""Row-level rules that decide whether a time entry can be loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import iso_date
from starloom.operators.facts import JOIN_KEYS
from starloom.runtime import bounded_broadcast

# Rules in the order they are checked; an entry's reason is the first that fails.
ENTRY_RULES = ["missing_field", "bad_date", "bad_hours", "bad_billable", "no_allocation"]
MAX_HOURS_PER_ENTRY = 24.0


def entry_reason(allocated: Column) -> Column:
    """First failing rule of an entry row, null when the row is clean.

    ``allocated`` is a boolean column: whether some allocation has the
    entry's exact client, project and name.
    """
    missing = F.lit(False)
    for c in ("client", "project", "task", "date", "hours"):
        missing = missing | F.col(c).isNull()
    return (
        F.when(missing, "missing_field")
        .when(iso_date("date").isNull(), "bad_date")
        .when((F.col("hours") < 0) | (F.col("hours") > MAX_HOURS_PER_ENTRY), "bad_hours")
        .when(~F.coalesce(F.col("billable").isin("Yes", "No"), F.lit(False)), "bad_billable")
        .when(~allocated, "no_allocation")
    )


def with_entry_reason(entries: DataFrame, allocations: DataFrame) -> DataFrame:
    """``entries`` with a ``reason`` column (see ``ENTRY_RULES``)."""
    keys = allocations.select(*JOIN_KEYS).where(
        F.col("client").isNotNull() & F.col("project").isNotNull() & F.col("name").isNotNull()
    ).distinct().withColumn("__allocated", F.lit(True))
    keys, _ = bounded_broadcast(keys)
    j = entries.join(keys, list(JOIN_KEYS), "left")
    out = j.withColumn("reason", entry_reason(F.coalesce(F.col("__allocated"), F.lit(False))))
    return out.drop("__allocated").select(*entries.columns, "reason")


def clean_allocations(allocations: DataFrame) -> DataFrame:
    """Allocations (one per id) with client, role, task and both dates set and valid."""
    a = allocations.distinct()
    ok = F.lit(True)
    for c in ("client", "project", "name", "role", "task"):
        ok = ok & F.col(c).isNotNull()
    ok = ok & iso_date("start_date").isNotNull() & iso_date("end_date").isNotNull()
    return a.where(ok)
