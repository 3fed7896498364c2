import pytest

from starloom.plans import sql, star

STAR_JOBS = [
    "fact_work_tracking",
    "fact_drop_unmatched",
    "allocation_entry_join",
    "dim_clients",
    "dim_projects",
    "dim_roles",
    "dim_persons",
    "dim_tasks",
    "dim_time",
    "star_hours_by_weekday",
    "star_hours_by_role_month",
]


def test_fact_row_count_small(spark, sf0001):
    fact = star.fact_work_tracking(spark, sf0001)
    assert fact.count() > 0
