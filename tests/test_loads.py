import glob
import os

import pytest

from starloom.operators.changes import apply_changes
from starloom.operators.facts import FACT_CLUSTER_COLUMNS
from starloom.plans import loads, sql
from starloom.plans.star import build_star
from starloom.runtime import new_database_name, new_run_dir
from starloom.sources import tables, warehouse
from tests.compare import rows_of_spark

JOBS = [
    "additive_fact_load",
    "bad_rows_quarantine",
    "dimension_incremental_merge",
    "incremental_fact_refresh",
    "fact_append_load",
    "fact_partitioned_load",
]


def _db(spark, label):
    root = new_run_dir(spark, label)
    db = new_database_name(label)
    warehouse.ensure_namespace(spark, db, os.path.join(root, "wh"))
    return db


def test_star_load_writes_nothing_when_invalid(spark, sf0001):
    report = {r.table_name: r for r in loads.work_tracking_star_load(spark, sf0001).collect()}
    assert set(report) == set(loads.STAR_SPECS)
    assert any(r.bad_rows > 0 for r in report.values())
    assert not any(r.loaded for r in report.values())


def test_clean_star_loads_and_rerun_appends(spark, sf0001):
    alloc, entries = loads.clean_inputs(tables.allocations(spark, sf0001), tables.time_entries(spark, sf0001))
    built = build_star(alloc, entries, spark)
    from starloom.operators.facts import build_fact
    built["fact_work_tracking"] = build_fact(alloc, entries, unmatched="drop")
    db = _db(spark, "twice")
    first = {r.table_name: r for r in loads.load_star(built, db).collect()}
    assert all(r.loaded and r.bad_rows == 0 for r in first.values())
    loads.load_star(built, db)
    for name, spec in loads.STAR_SPECS.items():
        assert warehouse.read_stored(spark, db, spec).count() == 2 * first[name].rows_built


def test_clean_overwrite_is_idempotent(spark, sf0001):
    a = {r.table_name: r.rows_stored for r in loads.clean_star_overwrite_load(spark, sf0001).collect()}
    assert a["dim_time"] == 4018 and a["fact_work_tracking"] > 0
    alloc, entries = loads.clean_inputs(tables.allocations(spark, sf0001), tables.time_entries(spark, sf0001))
    built = build_star(alloc, entries, spark)
    from starloom.operators.facts import build_fact
    built["fact_work_tracking"] = build_fact(alloc, entries, unmatched="drop")
    db = _db(spark, "over")
    loads.load_star(built, db, "overwrite")
    loads.load_star(built, db, "overwrite")
    for name, spec in loads.STAR_SPECS.items():
        assert warehouse.read_stored(spark, db, spec).count() == a[name]


def test_bundle_validation_reports_null_keys(spark, sf0001):
    rows = loads.star_bundle_validation(spark, sf0001).collect()
    checks = {(r.table_name, r.column_name, r.check) for r in rows}
    assert ("fact_work_tracking", "task_id", "null_value") in checks
    assert all(r.check == "null_value" and r.bad_rows > 0 for r in rows)


def test_bundle_validation_schema_checks(spark):
    dim = spark.createDataFrame([("a", 1)], "client_id string, extra int")
    rows = loads.validate_bundle({"dim_clients": dim, "unknown": dim}, loads.STAR_SPECS).collect()
    assert {(r.column_name, r.check, r.bad_rows) for r in rows} == {("client_name", "missing_column", 1)}
    typed = spark.createDataFrame([(1, "x")], "client_id int, client_name string")
    rows = loads.validate_bundle({"dim_clients": typed}, loads.STAR_SPECS).collect()
    assert [(r.column_name, r.check) for r in rows] == [("client_id", "wrong_type")]


def test_partitioned_layout_sorted_and_one_dir_per_date(spark, sf0001):
    from starloom.operators.facts import build_fact
    spec = loads.STAR_SPECS["fact_work_tracking"]
    db = _db(spark, "layout")
    warehouse.ensure_tables(spark, db, {spec.name: spec})
    fact = build_fact(tables.allocations(spark, sf0001), tables.time_entries(spark, sf0001))
    warehouse.write_table(fact, spec, db, "overwrite")
    n_dates = fact.select("date").distinct().count()
    loc = spark.sql(f"DESCRIBE TABLE EXTENDED `{db}`.fact_work_tracking").where("col_name = 'Location'").first()[1]
    dirs = [d for d in glob.glob(os.path.join(loc.replace("file:", ""), "date=*")) if os.path.isdir(d)]
    assert len(dirs) == n_dates
    for d in dirs[:20]:
        for f in glob.glob(os.path.join(d, "*.parquet")):
            rows = spark.read.parquet(f).select(*FACT_CLUSTER_COLUMNS).collect()
            keys = [tuple(x if x is not None else "" for x in r) for r in rows]
            assert keys == sorted(keys)


def test_refresh_leaves_untouched_partitions_alone(spark, tmp_path):
    from starloom.sources.tables import ALLOCATIONS_SCHEMA, ENTRY_UPDATES_SCHEMA, TIME_ENTRIES_SCHEMA
    import datetime as dt
    ts = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)
    # Made-up rows: three days of entries, one change moves an entry, one deletes the only entry of a day.
    alloc = spark.createDataFrame([(1, "A", "P", "R", "ann", "T", "2024-01-01", "2024-01-31", 8.0)], ALLOCATIONS_SCHEMA)
    entries = spark.createDataFrame([
        (10, "A", "P", "ann", "T", "2024-01-02", 1.0, None, "Yes", ts),
        (11, "A", "P", "ann", "T", "2024-01-03", 2.0, None, "Yes", ts),
        (12, "A", "P", "ann", "T", "2024-01-04", 3.0, None, "No", ts),
    ], TIME_ENTRIES_SCHEMA)
    feed = spark.createDataFrame([
        (1, 11, "upsert", ts, "A", "P", "ann", "T", "2024-01-05", 2.5, "moved", "Yes"),
        (2, 12, "delete", ts, None, None, None, None, None, None, None, None),
    ], ENTRY_UPDATES_SCHEMA)
    spec = loads.STAR_SPECS["fact_work_tracking"]
    db = _db(spark, "refresh")
    warehouse.ensure_tables(spark, db, {spec.name: spec})
    from starloom.operators.facts import build_fact
    warehouse.write_table(build_fact(alloc, entries), spec, db, "overwrite")
    loc = spark.sql(f"DESCRIBE TABLE EXTENDED `{db}`.fact_work_tracking").where("col_name = 'Location'").first()[1]
    loc = loc.replace("file:", "")
    before = {f: os.path.getmtime(f) for f in glob.glob(os.path.join(loc, "date=2024-01-02", "*.parquet"))}
    for _ in range(2):
        loads.refresh_fact(alloc, entries, feed, db, spec)
    after = {f: os.path.getmtime(f) for f in glob.glob(os.path.join(loc, "date=2024-01-02", "*.parquet"))}
    assert before == after
    stored = warehouse.read_stored(spark, db, spec)
    days = sorted((r.date.isoformat(), r.hours_logged) for r in stored.collect())
    assert days == [("2024-01-02", 1.0), ("2024-01-05", 2.5)]


def test_refresh_rewrites_undated_rows_only_when_they_change(spark):
    import datetime as dt

    from starloom.operators.facts import build_fact
    from starloom.sources.tables import ALLOCATIONS_SCHEMA, ENTRY_UPDATES_SCHEMA, TIME_ENTRIES_SCHEMA
    ts = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)
    # Made-up rows: bob has no entries, so the fact holds their allocation without a date.
    alloc = spark.createDataFrame([(1, "A", "P", "R", "ann", "T", "2024-01-01", "2024-01-31", 8.0),
                                   (2, "A", "P", "R", "bob", "T", "2024-01-01", "2024-01-31", 4.0)], ALLOCATIONS_SCHEMA)
    entries = spark.createDataFrame([(10, "A", "P", "ann", "T", "2024-01-02", 1.0, None, "Yes", ts)], TIME_ENTRIES_SCHEMA)
    first = (1, 10, "upsert", ts, "A", "P", "ann", "T", "2024-01-02", 2.5, None, "Yes")
    second = (2, 11, "upsert", ts, "A", "P", "bob", "T", "2024-01-03", 3.0, None, "Yes")
    spec, db = loads.STAR_SPECS["fact_work_tracking"], _db(spark, "undated")
    warehouse.ensure_tables(spark, db, {spec.name: spec})
    warehouse.write_table(build_fact(alloc, entries), spec, db, "overwrite")

    def undated_files():
        stored = spark.table(f"`{db}`.`{spec.name}`").where("date IS NULL")
        return {r[0] for r in stored.selectExpr("_metadata.file_path").distinct().collect()}

    before = undated_files()
    assert before
    loads.refresh_fact(alloc, entries, spark.createDataFrame([first], ENTRY_UPDATES_SCHEMA), db, spec)
    assert undated_files() == before
    loads.refresh_fact(alloc, entries, spark.createDataFrame([first, second], ENTRY_UPDATES_SCHEMA), db, spec)
    stored = sorted((str(r.date), r.hours_logged) for r in warehouse.read_stored(spark, db, spec).collect())
    assert stored == [("2024-01-02", 2.5), ("2024-01-03", 3.0)]


def test_person_merge_twice_adds_nothing(spark, sf0001):
    db = _db(spark, "merge")
    warehouse.ensure_tables(spark, db, {loads.PERSON_DIM.name: loads.PERSON_DIM})
    names = tables.time_entries(spark, sf0001).select("name")
    loads.merge_person_dimension(db, names)
    once = rows_of_spark(warehouse.read_stored(spark, db, loads.PERSON_DIM))
    loads.merge_person_dimension(db, names)
    assert rows_of_spark(warehouse.read_stored(spark, db, loads.PERSON_DIM)) == once


def test_overwriting_again_after_a_stop_gives_the_same_tables(spark):
    root = new_run_dir(spark, "rerun")
    database = new_database_name("rerun")
    warehouse.ensure_namespace(spark, database, root)
    spec = loads.PERSON_DIM
    people = spark.createDataFrame([("1", "ann"), ("2", "bob")], "person_id string, person_name string")
    warehouse.write_table(people, spec, database, "overwrite")
    # What a stopped writer leaves in the table's folder.
    people.write.parquet(os.path.join(root, spec.name, "_temporary", "0"))
    for _ in range(2):
        warehouse.write_table(people, spec, database, "overwrite")
        assert warehouse.read_stored(spark, database, spec).count() == 2


def test_changes_merge_into_the_stored_snapshot_without_moving_it(spark, sf0001):
    db = _db(spark, "snapshot")
    entries, changes = tables.time_entries(spark, sf0001), tables.entry_updates(spark, sf0001)
    merged = apply_changes(loads.stored_snapshot(entries, db), changes)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1  # the changes
    assert rows_of_spark(merged) == rows_of_spark(apply_changes(entries, changes))
