import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.validation import TableSpec
from starloom.runtime import new_database_name, new_run_dir
from starloom.sources import warehouse
from starloom.sources.compaction import compact, compaction_report, file_ranges, overlapping_files
from tests.compare import rows_of_spark

SPEC = TableSpec("hours", T.StructType([T.StructField("project_id", T.StringType()), T.StructField("person_id", T.StringType()),
                                        T.StructField("hours", T.DoubleType()), T.StructField("date", T.DateType())]),
                 partition_by=("date",), cluster_by=("project_id", "person_id"))


@pytest.fixture()
def small_tasks(spark):
    """Keeps adaptive execution from putting the small ranges of a test into one task, and so into one file."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    yield
    spark.conf.unset(key)


@pytest.fixture()
def table(spark):
    """A made-up table that three appends have scattered; one day is large, one has no date and one a single row."""
    database = new_database_name("compact")
    root = new_run_dir(spark, "compact")
    warehouse.ensure_namespace(spark, database, os.path.join(root, "wh"))
    warehouse.ensure_tables(spark, database, {SPEC.name: SPEC})
    day = F.when(F.col("id") == 7, dt.date(2024, 1, 3)).when(F.col("id") % 50 == 0, None).when(
        F.col("id") % 10 == 0, dt.date(2024, 1, 2)).otherwise(dt.date(2024, 1, 1))
    rows = spark.range(3000).select(
        F.when(F.col("id") % 4 == 0, "hot").otherwise(F.sha1(F.col("id").cast("string"))).alias("project_id"),
        F.when(F.col("id") % 9 > 0, F.md5((F.col("id") % 40).cast("string"))).alias("person_id"),
        (F.col("id") % 8 / 4).alias("hours"), day.alias("date"))
    for i in range(3):
        warehouse.write_table(rows.where(F.crc32("project_id") % 3 == i), SPEC, database)
    return database, root


def test_days_have_few_files_in_order_and_the_same_rows(spark, table, small_tasks):
    database, root = table
    stored = lambda: rows_of_spark(warehouse.read_stored(spark, database, SPEC))
    before = stored()
    report = {r.date: r for r in compaction_report(spark, database, SPEC, os.path.join(root, "one"), 30_000).collect()}
    assert stored() == before and len(before) == 3000
    assert all(r.files_after <= r.files_before and r.overlaps == 0 for r in report.values())
    assert report[dt.date(2024, 1, 1)].files_after > 1 == report[None].files_after == report[dt.date(2024, 1, 3)].files_after
    again = {r.date: r for r in compaction_report(spark, database, SPEC, os.path.join(root, "two"), 30_000).collect()}
    assert stored() == before and {d: r.files_after for d, r in again.items()} == {d: r.files_after for d, r in report.items()}


def test_a_stop_between_days_keeps_every_row(spark, table, monkeypatch):
    database, root = table
    before = rows_of_spark(warehouse.read_stored(spark, database, SPEC))
    run, switched = type(spark).sql, []

    def stop(self, text, *a, **k):
        if "SET LOCATION" in text:
            if switched:
                raise KeyboardInterrupt
            switched.append(text)
        return run(self, text, *a, **k)

    monkeypatch.setattr(type(spark), "sql", stop)
    with pytest.raises(KeyboardInterrupt):
        compact(spark, database, SPEC, os.path.join(root, "stopped"))
    monkeypatch.undo()
    spark.catalog.refreshTable(f"{database}.{SPEC.name}")
    assert rows_of_spark(warehouse.read_stored(spark, database, SPEC)) == before


def test_range_cuts_leave_no_overlap_in_a_large_day(spark, small_tasks):
    database = new_database_name("ranges")
    warehouse.ensure_namespace(spark, database, os.path.join(new_run_dir(spark, "ranges"), "wh"))
    rows = spark.range(5000).selectExpr("sha1(cast(id as string)) as project_id", "'p' as person_id", "1.0D as hours",
                                        "date'2024-01-01' as date")
    warehouse.write_table(rows, SPEC, database, ranges=True)
    files = file_ranges(spark.table(f"{database}.{SPEC.name}"), "date", "project_id")
    assert files.count() > 4 and overlapping_files(files).isEmpty()
