import datetime as dt

import pytest

from starloom.plans import outlook, sql
from tests.compare import assert_same_rows

FIRST = dt.date(2024, 7, 3)  # a Wednesday


def test_remaining_work_matches_sql(spark, sf001):
    assert_same_rows(outlook.remaining_work_plan(spark, sf001), sf001, sql.statement("remaining_work_plan"))


def test_open_hours_are_spread_over_open_weekdays(spark):
    rows = [(1, "Ann", "2024-06-24", "2024-07-09", 50.0),  # Wednesday to Friday, then Monday and Tuesday
            (1, "Ann", "2024-06-24", "2024-07-09", 50.0),
            (2, "Ann", "2024-07-06", "2024-07-08", 8.0),   # starts on a Saturday, all hours logged
            (3, "Bob", "2024-07-06", "2024-07-07", 8.0),   # a weekend
            (4, "Bob", "2024-06-01", "2024-07-02", 8.0),   # over
            (5, "Bob", "2024-07-09", "2024-07-04", 8.0), (6, "Bob", "2024-02-30", "2024-07-09", 8.0),
            (7, "Bob", "2024-07-04", "2024-07-04", None), (8, "Bob", "2024-07-07", "2024-07-15", 12.0)]
    allocations = spark.createDataFrame(rows, "allocation_id long, name string, start_date string, end_date string, estimated_hours double")
    logged = spark.createDataFrame([(1, 10.0), (2, 8.0), (9, 3.0)], "allocation_id long, logged double")
    work = outlook.open_allocations(allocations, logged, FIRST)
    assert {(r.allocation_id, r.open_days, r.open_hours) for r in work.collect()} == {(1, 5, 40.0), (2, 1, 0.0), (8, 6, 12.0)}
    got = {(r.name, r.week_start.isoformat()): (r.remaining_hours, r.allocations) for r in outlook.remaining_by_week(work).collect()}
    assert got == {("Ann", "2024-07-01"): (pytest.approx(24), 1), ("Ann", "2024-07-08"): (pytest.approx(16), 2),
                   ("Bob", "2024-07-08"): (pytest.approx(10), 1), ("Bob", "2024-07-15"): (pytest.approx(2), 1)}
