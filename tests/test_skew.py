"""Hot keys: one client with half of all entries, one entry exported thousands of times."""

import datetime as dt
import os
import tempfile

import pandas as pd

from starloom.plans import changes, reports, star
from starloom.sources.tables import ALLOCATIONS_SCHEMA, ENTRY_UPDATES_SCHEMA, TIME_ENTRIES_SCHEMA


def _skewed_folder(spark):
    # Made-up rows shaped to stress skew handling.
    ts = dt.datetime(2024, 2, 1, 12, tzinfo=dt.timezone.utc)
    entries = []
    for i in range(2000):
        client = "Hot Client" if i % 2 == 0 else f"Client {i % 7}"
        entries.append((i, client, "P", f"person {i % 5}", "Build", f"2024-01-{1 + i % 28:02d}",
                        0.25 * (1 + i % 8), None, "Yes" if i % 3 else "No", ts))
    copy = (99999, "Hot Client", "P", "person 0", "Build", "2024-01-15", 2.0, "same", "Yes", ts)
    entries += [copy] * 3000
    allocations = [(j, "Hot Client", "P", "Dev", f"person {j % 5}", "Build", "2024-01-01", "2024-01-31", 40.0)
                   for j in range(3)]
    allocations += [(10, "Client 1", "P", "Dev", "person 1", "Build", "2024-01-01", "2024-01-31", None)]
    feed = [(k, 99999, "upsert", ts + dt.timedelta(hours=k), "Hot Client", "P", "person 0", "Build",
             "2024-01-16", float(k), None, "No") for k in range(1, 6)] * 200
    folder = tempfile.mkdtemp(prefix="skew-")
    spark.createDataFrame(entries, TIME_ENTRIES_SCHEMA).repartition(8).write.parquet(os.path.join(folder, "time_entries.parquet"))
    spark.createDataFrame(allocations, ALLOCATIONS_SCHEMA).write.parquet(os.path.join(folder, "allocations.parquet"))
    spark.createDataFrame(feed, ENTRY_UPDATES_SCHEMA).write.parquet(os.path.join(folder, "entry_updates.parquet"))
    return folder, pd.DataFrame(entries, columns=TIME_ENTRIES_SCHEMA.fieldNames()), \
        pd.DataFrame(allocations, columns=ALLOCATIONS_SCHEMA.fieldNames())


def test_hot_keys_give_exact_results(spark):
    folder, e, a = _skewed_folder(spark)
    once = e.drop_duplicates("entry_id")
    once = once.assign(month=pd.to_datetime(once["date"]).dt.to_period("M").dt.to_timestamp().dt.date)
    want = once.groupby(["client", "month"]).agg(hours=("hours", "sum"), entries=("entry_id", "count"))
    got = {(r.client, r.month): (r.hours, r.entries) for r in reports.hours_by_client_month(spark, folder).collect()}
    assert got == {k: (v.hours, v.entries) for k, v in want.iterrows()}

    pairs = a.merge(e, on=["client", "project", "name"], how="inner")
    unmatched = a.merge(e[["client", "project", "name"]].drop_duplicates(), how="left", indicator=True)
    n_unmatched = int((unmatched["_merge"] == "left_only").sum())
    fact = star.fact_work_tracking(spark, folder)
    assert fact.count() == len(pairs) + n_unmatched
    assert abs(fact.agg({"hours_logged": "sum"}).first()[0] - pairs["hours"].sum()) < 1e-9

    merged = {r.entry_id: r for r in changes.time_entry_upsert(spark, folder).collect()}
    assert len(merged) == e["entry_id"].nunique()
    assert merged[99999].hours == 5.0 and merged[99999].date == "2024-01-16"
