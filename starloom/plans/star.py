"""The work-tracking star: five dimensions, the calendar and the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.calendar import calendar
from starloom.operators.dimensions import build_dimension
from starloom.operators.facts import allocation_entry_pairs, build_fact
from starloom.sources import tables


def fact_work_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every allocation paired with each matching time entry, keyed for the star."""
    return build_fact(tables.allocations(spark, data_dir), tables.time_entries(spark, data_dir))


def fact_drop_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact without the null-keyed rows of allocations that have no entry."""
    return build_fact(
        tables.allocations(spark, data_dir), tables.time_entries(spark, data_dir), unmatched="drop"
    )


def allocation_entry_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw many-to-many join (allocation id, entry id, both tasks) before key resolution."""
    a = tables.allocations(spark, data_dir).select("allocation_id", "client", "project", "name", "task")
    e = tables.time_entries(spark, data_dir).select("entry_id", "client", "project", "name", "task")
    pairs = allocation_entry_pairs(a, e)
    return pairs.select("allocation_id", "entry_id", "assigned_task", "task_action")


def dim_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client dimension: distinct allocation clients with their keys."""
    return build_dimension(tables.allocations(spark, data_dir), "client")


def dim_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project dimension: distinct allocation projects with their keys (one member per name, whatever the client)."""
    return build_dimension(tables.allocations(spark, data_dir), "project")


def dim_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role dimension: distinct allocation roles with their keys."""
    return build_dimension(tables.allocations(spark, data_dir), "role")


def dim_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person dimension: distinct allocation names with their keys."""
    return build_dimension(tables.allocations(spark, data_dir), "name")


def dim_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks come from the time entries, not from allocations."""
    return build_dimension(tables.time_entries(spark, data_dir), "task")


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default calendar, 2020-01-01 to 2030-12-31 (independent of the data)."""
    return calendar(spark)


def build_star(
    allocations: DataFrame,
    entries: DataFrame,
    spark: SparkSession | None = None,
    date_format: str | None = None,
) -> dict[str, DataFrame]:
    """The seven star tables as lazy DataFrames, keyed by table name."""
    spark = spark or allocations.sparkSession
    return {
        "dim_clients": build_dimension(allocations, "client"),
        "dim_projects": build_dimension(allocations, "project"),
        "dim_roles": build_dimension(allocations, "role"),
        "dim_persons": build_dimension(allocations, "name"),
        "dim_tasks": build_dimension(entries, "task"),
        "dim_time": calendar(spark),
        "fact_work_tracking": build_fact(allocations, entries, date_format=date_format),
    }


def star_hours_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact hours per weekday through the calendar dimension."""
    fact = fact_work_tracking(spark, data_dir).select("date", "hours_logged")
    cal = calendar(spark).select("date", "day_of_week", "day_of_week_number")
    # Aggregate the fact per date first: the join then sees one row per day.
    per_day = fact.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("hours_logged").alias("hours")
    )
    joined = per_day.join(F.broadcast(cal), "date")
    return joined.groupBy("day_of_week", "day_of_week_number").agg(
        F.sum("fact_rows").cast("long").alias("fact_rows"),
        F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours"),
    )


def star_hours_by_role_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact hours per role name, year and month through the role dimension."""
    fact = fact_work_tracking(spark, data_dir).select("role_id", "date", "hours_logged", "billable")
    roles = dim_roles(spark, data_dir).where(F.col("role_id").isNotNull())
    per_role = fact.where(F.col("role_id").isNotNull() & F.col("date").isNotNull()).groupBy(
        "role_id", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("hours_logged").alias("hours"),
        F.sum(F.when(F.col("billable"), F.col("hours_logged"))).alias("billable_hours"),
    )
    joined = per_role.join(roles, "role_id")
    return joined.groupBy("role_name", "year", "month").agg(
        F.sum("fact_rows").cast("long").alias("fact_rows"),
        F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours"),
        F.coalesce(F.sum("billable_hours"), F.lit(0.0)).alias("billable_hours"),
    )
