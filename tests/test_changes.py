import datetime as dt
import random

import pytest

from starloom.operators.changes import apply_changes, late_changes
from starloom.plans import sql
from starloom.sources import tables
from tests.compare import rows_of_spark

JOBS = ["time_entry_upsert", "entry_version_history", "late_delivered_changes", "project_hours_as_of"]


def test_applying_feed_twice_changes_nothing(spark, sf0001):
    entries = tables.time_entries(spark, sf0001)
    feed = tables.entry_updates(spark, sf0001)
    once = apply_changes(entries, feed)
    # Re-applying: the merged state as a new snapshot, the same feed again.
    again = apply_changes(once.drop("last_changed_at"), feed)
    a = rows_of_spark(once.select("entry_id", "client", "project", "name", "task", "date", "hours", "note", "billable"))
    b = rows_of_spark(again.select("entry_id", "client", "project", "name", "task", "date", "hours", "note", "billable"))
    assert a == b


def test_upsert_plan_shuffles_snapshot_once(spark, sf0001):
    merged = apply_changes(tables.time_entries(spark, sf0001), tables.entry_updates(spark, sf0001))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    # snapshot repartition + winners aggregate (partial/final) + one for distinct changes
    assert plan.count("Exchange hashpartitioning") <= 4


def test_late_changes_of_busy_entries_match_brute_force(spark):
    # Made-up deliveries in no order, many at the same minute, some repeated.
    rnd, start = random.Random(1), dt.datetime(2024, 1, 1)
    rows = [(i, rnd.choice([1, 1, 1, 2, 3]), start + dt.timedelta(minutes=rnd.randint(0, 90)), "upsert") for i in range(400)]
    df = spark.createDataFrame(rows + rows[:50], "change_id long, entry_id long, changed_at timestamp, op string")
    want = {c: n for c, e, t, _ in rows if (n := sum(e == f and d < c and u > t for d, f, u, _ in rows))}
    assert {r.change_id: r.newer_changes for r in late_changes(df).collect()} == want
