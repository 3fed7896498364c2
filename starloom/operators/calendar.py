"""Calendar (date) dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_START = "2020-01-01"
DEFAULT_END = "2030-12-31"

CALENDAR_COLUMNS = [
    "date", "day_of_week", "day_of_week_number", "day_of_month", "day_of_year",
    "week_of_year", "month", "month_name", "quarter", "year", "is_weekend",
]


def calendar_attributes(d: Column) -> list[Column]:
    """The ten calendar attributes of date ``d``, in dimension order.

    ``week_of_year`` is the ISO-8601 week while ``year`` is the calendar
    year, so 2021-01-03 is week 53 of year 2021.
    """
    return [
        d.alias("date"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        (F.weekday(d) + 1).cast("long").alias("day_of_week_number"),
        F.dayofmonth(d).cast("long").alias("day_of_month"),
        F.dayofyear(d).cast("long").alias("day_of_year"),
        F.weekofyear(d).cast("long").alias("week_of_year"),
        F.month(d).cast("long").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("long").alias("quarter"),
        F.year(d).cast("long").alias("year"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    ]


def calendar(spark: SparkSession, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; empty if start > end."""
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    n_days = max((last - first).days + 1, 0)
    days = spark.range(n_days).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("date")
    )
    return days.select(calendar_attributes(F.col("date")))


def calendar_for_dates(dates: DataFrame, column: str = "date") -> DataFrame:
    """Calendar over exactly the span of the non-null dates in ``dates[column]``.

    The span is found by one aggregate; the days are then generated from it
    without collecting anything to the driver.
    """
    span = dates.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("date")
    )
    return days.select(calendar_attributes(F.col("date")))
