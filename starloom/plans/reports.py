"""Reports over time entries and allocations.

Conventions shared by the reports:

* "one row per entry" means repeated export rows count once;
* a date counts only when its text is exactly ``YYYY-MM-DD`` naming a real
  day, other rows are skipped where a report needs a date;
* names, clients and projects are compared as exact text;
* sums of hours skip nulls and are 0 when nothing is left to sum.

Every report aggregates partially before its shuffle (Spark's partial
hash aggregate), so a client or person holding a large share of the rows
does not pile its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import iso_date, utc_date, week_start
from starloom.functions.recode import yes_no
from starloom.operators.calendar import calendar_for_dates
from starloom.operators.dedup import one_per_id
from starloom.operators.facts import JOIN_KEYS
from starloom.runtime import bounded_broadcast
from starloom.sources import tables


def hours_sum(c: Column | str = "hours") -> Column:
    """Sum that skips nulls and is 0 when nothing is left."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def entries_once(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Time entries, one row per entry_id, with the given columns."""
    return one_per_id(tables.time_entries(spark, data_dir), "entry_id", columns)


def dated_entries(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """One row per entry with a valid date, as column ``day``."""
    cols = list(dict.fromkeys(["date", *columns]))
    e = entries_once(spark, data_dir, *cols)
    return e.withColumn("day", iso_date("date")).where(F.col("day").isNotNull())


def allocations_once(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return one_per_id(tables.allocations(spark, data_dir), "allocation_id", columns)


def _is_yes(c: str = "billable") -> Column:
    return F.col(c) == F.lit("Yes")


def hours_by_client_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged and billable hours and entries per client and calendar month."""
    e = dated_entries(spark, data_dir, "client", "hours", "billable")
    return e.groupBy("client", F.trunc("day", "month").alias("month")).agg(
        hours_sum("hours").alias("hours"),
        hours_sum(F.when(_is_yes(), F.col("hours"))).alias("billable_hours"),
        F.count(F.lit(1)).alias("entries"),
    )


def hours_by_person_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours, entries and active days per person and ISO week."""
    e = dated_entries(spark, data_dir, "name", "hours")
    return e.groupBy("name", week_start("day").alias("week_start")).agg(
        hours_sum("hours").alias("hours"),
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("day").alias("days"),
    )


def billable_share_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billable, non-billable and unclassified hours per client project, with the billable share."""
    e = entries_once(spark, data_dir, "client", "project", "hours", "billable").where(
        F.col("client").isNotNull() & F.col("project").isNotNull()
    )
    flag = yes_no("billable")
    agg = e.groupBy("client", "project").agg(
        hours_sum(F.when(flag, F.col("hours"))).alias("billable_hours"),
        hours_sum(F.when(~flag, F.col("hours"))).alias("non_billable_hours"),
        hours_sum(F.when(flag.isNull(), F.col("hours"))).alias("unknown_hours"),
    )
    known = F.col("billable_hours") + F.col("non_billable_hours")
    return agg.withColumn("share", F.when(known != 0, F.col("billable_hours") / known))


def weekend_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person, entries, hours and days logged on Saturdays and Sundays."""
    e = dated_entries(spark, data_dir, "name", "hours").where(F.weekday("day") >= 5)
    return e.groupBy("name").agg(
        F.count(F.lit(1)).alias("weekend_entries"),
        hours_sum("hours").alias("weekend_hours"),
        F.count_distinct("day").alias("weekend_days"),
    )


def daily_hours_over_limit(spark: SparkSession, data_dir: str, limit: float = 12.0) -> DataFrame:
    """Person-days whose logged hours exceed the limit (12 by default), a plausibility check."""
    e = dated_entries(spark, data_dir, "name", "hours")
    per_day = e.groupBy("name", F.col("day").alias("date")).agg(
        hours_sum("hours").alias("hours"), F.count(F.lit(1)).alias("entries")
    )
    return per_day.where(F.col("hours") > F.lit(limit))


def person_utilization_week(spark: SparkSession, data_dir: str, week_hours: float = 40.0) -> DataFrame:
    """Weekly billable hours per person against a 40-hour week."""
    e = dated_entries(spark, data_dir, "name", "hours", "billable")
    agg = e.groupBy("name", week_start("day").alias("week_start")).agg(
        hours_sum("hours").alias("total_hours"),
        hours_sum(F.when(_is_yes(), F.col("hours"))).alias("billable_hours"),
    )
    return agg.withColumn("utilization", F.col("billable_hours") / F.lit(week_hours))


def project_burn_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and cumulative hours per client project against its summed estimate."""
    e = dated_entries(spark, data_dir, "client", "project", "hours").where(
        F.col("client").isNotNull() & F.col("project").isNotNull()
    )
    daily = e.groupBy("client", "project", F.col("day").alias("date")).agg(
        hours_sum("hours").alias("day_hours")
    )
    upto = Window.partitionBy("client", "project").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    daily = daily.withColumn("cumulative_hours", F.sum("day_hours").over(upto))
    planned = allocations_once(spark, data_dir, "client", "project", "estimated_hours").groupBy(
        "client", "project"
    ).agg(F.sum("estimated_hours").alias("planned_hours"))
    out = daily.join(planned, ["client", "project"], "left")
    burn = F.when(F.col("planned_hours") != 0, F.col("cumulative_hours") / F.col("planned_hours"))
    return out.select(
        "client", "project", "date", "day_hours", "cumulative_hours", "planned_hours", burn.alias("burn")
    )


def top_tasks_by_hours(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """The three tasks with most hours in each client project (ties share a rank)."""
    e = entries_once(spark, data_dir, "client", "project", "task", "hours").where(
        F.col("client").isNotNull() & F.col("project").isNotNull()
        & F.col("task").isNotNull() & F.col("hours").isNotNull()
    )
    per_task = e.groupBy("client", "project", "task").agg(F.sum("hours").alias("hours"))
    by_hours = Window.partitionBy("client", "project").orderBy(F.col("hours").desc())
    ranked = per_task.withColumn("rank", F.rank().over(by_hours).cast("int"))
    return ranked.where(F.col("rank") <= top)


def project_shared_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project names used by more than one client, which the project dimension merges."""
    pairs = tables.allocations(spark, data_dir).select("project", "client").where(
        F.col("client").isNotNull() & F.col("project").isNotNull()
    ).distinct()
    agg = pairs.groupBy("project").agg(
        F.count(F.lit(1)).alias("clients"), F.array_sort(F.collect_list("client")).alias("client_names")
    )
    return agg.where(F.col("clients") >= 2)


def cross_client_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who logged time for more than one client, with the clients and their hours."""
    e = entries_once(spark, data_dir, "name", "client", "hours").where(F.col("client").isNotNull())
    # Per (name, client) first: the client list per person is then short.
    per_client = e.groupBy("name", "client").agg(F.sum("hours").alias("hours"))
    agg = per_client.groupBy("name").agg(
        F.count(F.lit(1)).alias("clients"),
        F.array_sort(F.collect_list("client")).alias("client_names"),
        hours_sum("hours").alias("hours"),
    )
    return agg.where(F.col("clients") >= 2)


def first_and_last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person: first and last day with logged time, active days, entries and hours."""
    e = dated_entries(spark, data_dir, "name", "hours")
    return e.groupBy("name").agg(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.count_distinct("day").alias("active_days"),
        F.count(F.lit(1)).alias("entries"),
        hours_sum("hours").alias("hours"),
    )


def active_people_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct people, entries and hours per day worked: how busy each day was."""
    e = dated_entries(spark, data_dir, "name", "hours")
    return e.groupBy(F.col("day").alias("date")).agg(
        F.count_distinct("name").alias("people"),
        F.count(F.lit(1)).alias("entries"),
        hours_sum("hours").alias("hours"),
    )


def billable_hours_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billable hours per client and quarter, with client subtotals and a grand total."""
    e = dated_entries(spark, data_dir, "client", "hours", "billable").where(
        _is_yes() & F.col("client").isNotNull()
    ).select("client", F.year("day").alias("year"), F.quarter("day").alias("quarter"), "hours")
    sets = [["client", "year", "quarter"], ["client"], []]
    agg = e.groupingSets(sets, "client", "year", "quarter").agg(
        hours_sum("hours").alias("hours"),
        F.count(F.lit(1)).alias("entries"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "quarter").when(F.col("gid") == 3, "client").otherwise("total")
    return agg.select(
        level.alias("level"), "client", F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"), "hours", "entries",
    )


def late_logged_entries(spark: SparkSession, data_dir: str, max_lag_days: int = 7) -> DataFrame:
    """Entries recorded more than seven days after the day worked."""
    e = dated_entries(spark, data_dir, "logged_at")
    lag = F.datediff(utc_date("logged_at"), F.col("day")).cast("int")
    out = e.select("entry_id", F.col("day").alias("date"), "logged_at", lag.alias("lag_days"))
    return out.where(F.col("lag_days") > max_lag_days)


def calendar_for_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension covering exactly the span of valid entry dates."""
    days = tables.time_entries(spark, data_dir).select(iso_date("date").alias("date"))
    return calendar_for_dates(days, "date")


def unmatched_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocations without any entry: the rows that get null keys in the fact."""
    a = allocations_once(
        spark, data_dir, "client", "project", "name", "role", "task", "start_date", "end_date"
    )
    keys = tables.time_entries(spark, data_dir).select(*JOIN_KEYS).distinct()
    return a.join(keys, list(JOIN_KEYS), "left_anti").select(
        "allocation_id", "client", "project", "name", "role", "task", "start_date", "end_date"
    )


def unallocated_time_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries with no allocation of equal client, project and person: rows the fact drops."""
    e = entries_once(spark, data_dir, "client", "project", "name", "task", "date", "hours")
    keys = tables.allocations(spark, data_dir).select(*JOIN_KEYS).where(
        F.col("client").isNotNull() & F.col("project").isNotNull() & F.col("name").isNotNull()
    ).distinct()
    keys, _ = bounded_broadcast(keys)
    return e.join(keys, list(JOIN_KEYS), "left_anti").select(
        "entry_id", "client", "project", "name", "task", "date", "hours"
    )


def allocation_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join keys held by several allocations, with how many fact rows and hours the fact repeats for them."""
    keys = list(JOIN_KEYS)
    non_null = F.col("client").isNotNull() & F.col("project").isNotNull() & F.col("name").isNotNull()
    a = tables.allocations(spark, data_dir).where(non_null).groupBy(*keys).agg(
        F.count_distinct("allocation_id").alias("allocations"),
        F.count(F.lit(1)).alias("allocation_rows"),
    ).where(F.col("allocations") >= 2)
    e_rows = tables.time_entries(spark, data_dir).where(non_null).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("entry_rows"), F.sum("hours").alias("row_hours")
    )
    e_once = one_per_id(tables.time_entries(spark, data_dir).where(non_null), "entry_id", keys + ["hours"])
    e_ids = e_once.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("entries"), F.sum("hours").alias("logged_hours")
    )
    j = a.join(e_rows, keys, "left").join(e_ids, keys, "left")
    return j.select(
        *keys,
        "allocations",
        F.coalesce(F.col("entries"), F.lit(0)).cast("long").alias("entries"),
        # The fact keeps one (null-keyed) row per allocation row when the key has no entry.
        (F.col("allocation_rows") * F.greatest(F.coalesce(F.col("entry_rows"), F.lit(0)), F.lit(1)))
        .cast("long").alias("fact_rows"),
        F.coalesce(F.col("logged_hours"), F.lit(0.0)).alias("logged_hours"),
        F.coalesce(F.col("allocation_rows") * F.col("row_hours"), F.lit(0.0)).alias("fact_hours"),
    )


def planned_vs_logged_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned against logged hours per client, project and person, each side summed before joining."""
    keys = list(JOIN_KEYS)
    non_null = F.col("client").isNotNull() & F.col("project").isNotNull() & F.col("name").isNotNull()
    planned = allocations_once(spark, data_dir, *keys, "estimated_hours").where(non_null).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("allocations"), F.sum("estimated_hours").alias("planned_hours")
    )
    logged = entries_once(spark, data_dir, *keys, "hours").where(non_null).groupBy(*keys).agg(
        F.sum("hours").alias("logged_hours"), F.count(F.lit(1)).alias("entries")
    )
    j = planned.join(logged, keys, "left")
    logged_hours = F.coalesce(F.col("logged_hours"), F.lit(0.0))
    return j.select(
        *keys,
        "allocations",
        "planned_hours",
        logged_hours.alias("logged_hours"),
        F.coalesce(F.col("entries"), F.lit(0)).cast("long").alias("entries"),
        F.when(F.col("planned_hours") != 0, logged_hours / F.col("planned_hours")).alias("ratio"),
    )
