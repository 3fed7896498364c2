"""Publishing the star as releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.changes import apply_changes
from starloom.operators.facts import fact_rows, with_row_id
from starloom.plans.loads import STAR_SPECS, clean_inputs
from starloom.plans.star import build_star
from starloom.runtime import new_run_dir, staged
from starloom.sources import tables
from starloom.sources.releases import changes_between, publish, read_release


def publish_star(allocations: DataFrame, entries: DataFrame, root: str, copies: bool = True) -> str:
    """Publish the star of all clean rows, without allocations that have no entry; returns the release's name.

    Without ``copies``, ``entries`` holds each entry once already.
    """
    allocations, entries = clean_inputs(allocations, entries, copies)
    entries = staged(entries, "clean_entries")  # the fact and the tasks read them
    built = build_star(allocations, entries)
    built["fact_work_tracking"] = fact_rows(allocations, entries, unmatched="drop")
    return publish(built, STAR_SPECS, root, {"fact_work_tracking": with_row_id})


def star_release_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star as exported, then with the change feed applied, and count what changed in each table."""
    root = new_run_dir(spark, "star_releases")
    allocations, entries = tables.allocations(spark, data_dir), tables.time_entries(spark, data_dir)
    first = publish_star(allocations, entries, root)
    current = apply_changes(entries, tables.entry_updates(spark, data_dir)).drop("last_changed_at")
    second = publish_star(allocations, current, root, copies=False)
    return changes_between(*(read_release(spark, root, STAR_SPECS, r) for r in (first, second)))
