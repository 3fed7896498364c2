"""Invoicing from tracked time: billable lines, corrections after invoicing, and where hours go missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import iso_date
from starloom.functions.keys import surrogate_key
from starloom.operators.changes import snapshot_by_id, winning_changes
from starloom.operators.facts import JOIN_KEYS, build_fact
from starloom.runtime import bounded_broadcast
from starloom.sources import tables

LINE = [*JOIN_KEYS, "month"]
#: What decides an entry's invoice line and its amount.
_VALUES = [*JOIN_KEYS, "date", "hours", "billable"]
#: Hours by which a line must change to be corrected.
SMALLEST_CHANGE = 0.001


def _billable(entries: DataFrame) -> DataFrame:
    """Invoice line and hours of entries exported as billable on a real day."""
    day = iso_date("date")
    rows = entries.where((F.col("billable") == "Yes") & day.isNotNull()).dropna(subset=list(JOIN_KEYS))
    return rows.select(*JOIN_KEYS, F.trunc(day, "month").alias("month"), F.coalesce("hours", F.lit(0.0)).alias("hours"))


def _named(lines: DataFrame, *values: str) -> DataFrame:
    return lines.select(F.col("client").alias("client_name"), F.col("project").alias("project_name"),
                        F.col("name").alias("person_name"), "month", *values)


def client_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billable hours per client, project, person and month, with the person's roles there.

    Only people with an allocation on the client project are invoiced, and each
    entry counts once however many allocations it has.
    """
    roles = tables.allocations(spark, data_dir).dropna(subset=list(JOIN_KEYS)).groupBy(*JOIN_KEYS).agg(
        F.sort_array(F.collect_set("role")).alias("roles"))
    lines = _billable(snapshot_by_id(tables.time_entries(spark, data_dir), _VALUES)).groupBy(*LINE).agg(
        F.sum("hours").alias("billable_hours"), F.count(F.lit(1)).alias("entries"))
    return _named(lines.join(roles, list(JOIN_KEYS)), "roles", "billable_hours", "entries")


def adjustment_lines(allocations: DataFrame, entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Invoice lines that ``changes`` alter: hours before and after, and the difference.

    Only changed entries are compared.  Their old hours leave a line and their
    new ones enter one; the lines where that doesn't cancel out are then summed
    over the snapshot, and no others.
    """
    once = snapshot_by_id(entries, _VALUES)
    changed = winning_changes(changes, values=_VALUES)
    gone = _billable(once.join(changed.select("entry_id"), "entry_id", "left_semi")).withColumn("hours", -F.col("hours"))
    new = _billable(changed.where("op = 'upsert'"))
    shifts = gone.unionByName(new).groupBy(*LINE).agg(F.sum("hours").alias("adjustment")).where(
        F.abs("adjustment") > SMALLEST_CHANGE)
    invoiced = allocations.select(*JOIN_KEYS).dropna().distinct()
    shifts, _ = bounded_broadcast(shifts.join(invoiced, list(JOIN_KEYS), "left_semi"))
    before = _billable(once).join(shifts.select(*LINE), LINE, "left_semi").groupBy(*LINE).agg(F.sum("hours").alias("held"))
    held = F.coalesce("held", F.lit(0.0))
    lines = shifts.join(before, LINE, "left").select(
        *LINE, held.alias("hours_before"), (held + F.col("adjustment")).alias("hours_after"), "adjustment")
    return _named(lines, "hours_before", "hours_after", "adjustment")


def invoice_adjustment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits and extra charges per invoice line after the change feed."""
    return adjustment_lines(tables.allocations(spark, data_dir), tables.time_entries(spark, data_dir),
                            tables.entry_updates(spark, data_dir))


def star_hours_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, how the tracker's hours become the fact's: copies added, unallocated time dropped, the rest multiplied.

    tracker_hours + repeated_hours - unallocated_hours + fanout_hours = fact_hours.
    """
    allocations, entries = tables.allocations(spark, data_dir), tables.time_entries(spark, data_dir)
    matches, _ = bounded_broadcast(
        allocations.select(*JOIN_KEYS).dropna().groupBy(*JOIN_KEYS).agg(F.count(F.lit(1)).alias("m")))
    copies = entries.groupBy("entry_id", *JOIN_KEYS, "hours").agg(F.count(F.lit(1)).alias("copies"))
    hours, m = F.coalesce("hours", F.lit(0.0)), F.coalesce("m", F.lit(0))
    all_hours = hours * F.col("copies")
    per_client = copies.join(matches, list(JOIN_KEYS), "left").groupBy("client").agg(
        F.sum(hours).alias("tracker_hours"), F.sum(all_hours - hours).alias("repeated_hours"),
        F.sum(F.when(m == 0, all_hours).otherwise(0.0)).alias("unallocated_hours"),
        F.sum(F.when(m > 1, all_hours * (m - 1)).otherwise(0.0)).alias("fanout_hours"))
    fact = build_fact(allocations, entries, unmatched="drop").groupBy("client_id").agg(F.sum("hours_logged").alias("fact_hours"))
    return per_client.withColumn("client_id", surrogate_key("client")).join(fact, "client_id", "left").select(
        "client", "tracker_hours", "repeated_hours", "unallocated_hours", "fanout_hours",
        F.coalesce("fact_hours", F.lit(0.0)).alias("fact_hours"))
