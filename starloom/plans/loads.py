"""Loading the star into catalog tables.

Each job writes under a fresh folder and database of the cluster's shared
folder (``spark.checkpoint.dir``), then returns a report or the stored
rows read back.  The building blocks (``load_star``, ``refresh_fact``,
``merge_person_dimension``, ``quarantine_entries``) take the database
and folders as arguments for use against real warehouses.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.dates import iso_date
from starloom.operators.additive import ADDITIVE_FACT, build_additive_fact
from starloom.operators.changes import apply_changes, snapshot_by_id
from starloom.operators.dimensions import build_dimension, merge_dimension
from starloom.operators.facts import FACT_CLUSTER_COLUMNS, JOIN_KEYS, build_fact, fact_rows, with_row_id
from starloom.operators.quality import clean_allocations, with_entry_reason
from starloom.operators.validation import TableSpec, health_measures, schema_problems, table_health, validate_bundle
from starloom.plans.star import build_star
from starloom.runtime import new_database_name, new_run_dir, staged
from starloom.sources import tables, warehouse


def _dim_spec(name: str, base: str, cluster: tuple[str, ...] = ()) -> TableSpec:
    schema = T.StructType([
        T.StructField(f"{base}_id", T.StringType(), False),
        T.StructField(f"{base}_name", T.StringType(), False),
    ])
    return TableSpec(name, schema, cluster_by=cluster)


def _fields(*spec: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in spec])


S, L, D, B, X = T.StringType(), T.LongType(), T.DateType(), T.BooleanType(), T.DoubleType()

# The warehouse catalogue: the seven star tables as they are declared.
STAR_SPECS: dict[str, TableSpec] = {
    "dim_clients": _dim_spec("dim_clients", "client"),
    "dim_projects": _dim_spec("dim_projects", "project", ("project_id",)),
    "dim_persons": _dim_spec("dim_persons", "person"),
    "dim_roles": _dim_spec("dim_roles", "role"),
    "dim_tasks": _dim_spec("dim_tasks", "task", ("task_id",)),
    "dim_time": TableSpec("dim_time", _fields(
        ("date", D, False), ("day_of_week", S, False), ("day_of_week_number", L, False),
        ("day_of_month", L, False), ("day_of_year", L, False), ("week_of_year", L, False),
        ("month", L, False), ("month_name", S, False), ("quarter", L, False), ("year", L, False),
        ("is_weekend", B, False),
    )),
    "fact_work_tracking": TableSpec("fact_work_tracking", _fields(
        ("work_tracking_id", S, False), ("client_id", S, False), ("project_id", S, False),
        ("role_id", S, False), ("person_id", S, False), ("task_id", S, False), ("date", D, False),
        ("billable", B, False), ("hours_logged", X, False), ("estimated_hours", X, True),
        ("task_note", S, True), ("start_date", D, False), ("end_date", D, False),
    ), partition_by=("date",), cluster_by=tuple(FACT_CLUSTER_COLUMNS)),
}

LOAD_REPORT_SCHEMA = "table_name string, rows_built bigint, bad_rows bigint, loaded boolean"


def _workspace(spark: SparkSession, label: str) -> tuple[str, str]:
    root = new_run_dir(spark, label)
    database = new_database_name(label)
    warehouse.ensure_namespace(spark, database, os.path.join(root, "warehouse"))
    return root, database


def load_star(
    built: Mapping[str, DataFrame],
    database: str,
    mode: str = "append",
    specs: Mapping[str, TableSpec] = STAR_SPECS,
    write: bool = True,
) -> DataFrame:
    """Validate every table, then write all of them or none.

    With ``write=False`` nothing is written whatever the checks find.

    Creates missing tables first (existing ones are left alone).  Partitioned
    tables, the large ones, are staged in the shared folder and checked by the
    write that stages them, so that their rows are computed and read just once
    before the load.  All others are checked in one job.  The writes then bind
    columns by name.  Returns one report row per table.
    """
    spark = next(iter(built.values())).sparkSession
    built, health = dict(built), {}
    if write:
        for name in [n for n in built if specs[n].partition_by]:
            # The measures sit in the stage that writes, whose tasks count once however often they run.
            seen = Observation()
            built[name] = staged(built[name].observe(seen, *health_measures(built[name], specs[name])), name)
            health[name] = seen.get
    warehouse.ensure_tables(spark, database, specs)
    schema_ok = all(not schema_problems(df, specs[name]) for name, df in built.items())
    checks = None
    for name, df in built.items():
        if name not in health:
            h = table_health(df, specs[name]).select(F.lit(name).alias("table_name"), "rows", "bad_rows")
            checks = h if checks is None else checks.unionByName(h)
    health |= {r["table_name"]: r for r in checks.collect()} if checks is not None else {}
    ok = write and schema_ok and all(h["bad_rows"] == 0 for h in health.values())
    if ok:
        for name, df in built.items():
            warehouse.write_table(df, specs[name], database, mode, ranges=bool(specs[name].partition_by))
    rows = [(n, int(health[n]["rows"]), int(health[n]["bad_rows"]), ok) for n in built]
    return spark.createDataFrame(rows, LOAD_REPORT_SCHEMA)


def work_tracking_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole run: build the seven tables, validate all, append all only if all pass."""
    _, database = _workspace(spark, "star_load")
    built = build_star(tables.allocations(spark, data_dir), tables.time_entries(spark, data_dir), spark)
    return load_star(built, database, "append")


def star_bundle_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failing (table, column, check) of the built star against the catalogue."""
    built = build_star(tables.allocations(spark, data_dir), tables.time_entries(spark, data_dir), spark)
    return validate_bundle(built, STAR_SPECS)


def clean_inputs(allocations: DataFrame, entries: DataFrame, copies: bool = True) -> tuple[DataFrame, DataFrame]:
    """Clean allocations and the entries (one per id) that pass every rule.

    Without ``copies``, ``entries`` holds each entry once already.
    """
    alloc = clean_allocations(allocations)
    e = with_entry_reason(entries.distinct() if copies else entries, allocations)
    return alloc, e.where(F.col("reason").isNull()).drop("reason")


def clean_star_overwrite_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star from clean rows only and replace all seven tables.

    Overwriting makes the job safe to rerun after a stop at any point: each
    table ends up exactly as after one complete run.
    """
    _, database = _workspace(spark, "clean_star")
    alloc, entries = clean_inputs(tables.allocations(spark, data_dir), tables.time_entries(spark, data_dir))
    built = build_star(alloc, entries, spark)
    built["fact_work_tracking"] = build_fact(alloc, entries, unmatched="drop")
    report = load_star(built, database, "overwrite")
    loaded = all(r["loaded"] for r in report.collect())
    rows = []
    for name, spec in STAR_SPECS.items():
        stored = warehouse.read_stored(spark, database, spec).count() if loaded else 0
        rows.append((name, stored))
    return spark.createDataFrame(rows, "table_name string, rows_stored bigint")


def fact_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the fact to a stored fact that already holds one earlier run.

    The stored table declares its columns in another order than the built
    fact; the append binds by name, so every value lands in its column.
    """
    _, database = _workspace(spark, "fact_append")
    spec = STAR_SPECS["fact_work_tracking"]
    reordered = TableSpec(spec.name, T.StructType(list(reversed(spec.schema.fields))),
                          spec.partition_by, spec.cluster_by)
    warehouse.ensure_tables(spark, database, {spec.name: reordered})
    fact = build_fact(tables.allocations(spark, data_dir), tables.time_entries(spark, data_dir))
    warehouse.write_table(fact, spec, database, "append")
    warehouse.write_table(fact, spec, database, "append")
    return warehouse.read_stored(spark, database, spec)


def fact_partitioned_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact as date partitions sorted by the cluster columns; report each."""
    _, database = _workspace(spark, "fact_layout")
    spec = STAR_SPECS["fact_work_tracking"]
    warehouse.ensure_tables(spark, database, {spec.name: spec})
    fact = build_fact(tables.allocations(spark, data_dir), tables.time_entries(spark, data_dir))
    warehouse.write_table(fact, spec, database, "overwrite")
    stored = spark.table(f"`{database}`.`{spec.name}`")
    return stored.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))


def additive_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact that holds each entry once, by date, replacing what the table held."""
    _, database = _workspace(spark, "additive_fact")
    warehouse.ensure_tables(spark, database, {ADDITIVE_FACT.name: ADDITIVE_FACT})
    fact = build_additive_fact(tables.allocations(spark, data_dir), tables.time_entries(spark, data_dir))
    warehouse.write_table(fact, ADDITIVE_FACT, database, "overwrite")
    return warehouse.read_stored(spark, database, ADDITIVE_FACT)


def refresh_fact(
    allocations: DataFrame,
    base_entries: DataFrame,
    changes: DataFrame,
    database: str,
    spec: TableSpec = STAR_SPECS["fact_work_tracking"],
) -> None:
    """Bring a stored fact built from ``base_entries`` up to date with ``changes``.

    Only date partitions holding an old or new date of a changed entry are
    rewritten, plus the null-date partition (unmatched allocations and
    invalid dates can change with any entry) if its rows differ.  Partitions
    left without rows are dropped.  The new contents are computed from the inputs alone, so a
    rerun after a stop rewrites the same partitions with the same rows.
    """
    spark = allocations.sparkSession
    table = f"`{database}`.`{spec.name}`"
    changed_ids = changes.select("entry_id").distinct()
    current = apply_changes(base_entries, changes)
    old_dates = snapshot_by_id(base_entries, ["date"]).join(changed_ids, "entry_id", "left_semi")
    new_dates = current.where(F.col("last_changed_at").isNotNull()).select("entry_id", "date")
    touched = old_dates.unionByName(new_dates).select(iso_date("date").alias("date")).where(
        F.col("date").isNotNull()
    ).distinct()
    # Distinct days are bounded by the calendar (under 3.7 million, 4 bytes each).
    marks = F.broadcast(touched.select(F.col("date").alias("__day")))
    entries = current.drop("logged_at", "last_changed_at")
    # Only entries of touched days, and those without a valid day, meet the allocations;
    # all others matter only through the keys that leave an allocation unmatched.
    dated = entries.withColumn("__at", iso_date("date"))
    wanted = dated.where(F.col("__at").isNull()).unionByName(
        dated.join(marks, F.col("__at") == F.col("__day"), "left_semi")).drop("__at")
    keys = entries.select(*JOIN_KEYS).dropna().distinct()
    # Few rows, and read more than once: without the staging all keys would move each time.
    lonely = staged(allocations.join(keys, list(JOIN_KEYS), "left_anti"), "unmatched_allocations")
    fresh = fact_rows(allocations, wanted, unmatched="drop").unionByName(fact_rows(lonely, entries.limit(0)))
    # The fresh rows feed the write, the comparison and the list of emptied days.
    stored = spark.table(table)
    fresh = staged(fresh, "fresh_fact")
    undated = spec.conform(with_row_id(fresh.where(F.col("date").isNull()))).select(*stored.columns)
    old = stored.where(F.col("date").isNull())
    no_undated = undated.isEmpty()
    if no_undated or undated.exceptAll(old).isEmpty() and old.exceptAll(undated).isEmpty():
        fresh = fresh.where(F.col("date").isNotNull())
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        warehouse.arranged(fresh, spec, finish=with_row_id).select(*stored.columns).write.mode("overwrite").insertInto(table)
    finally:
        spark.conf.set(key, previous)
    # Touched days that now hold no rows keep their old files; drop them.
    kept = fresh.select("date").distinct()
    emptied = [r["date"] for r in touched.join(kept, "date", "left_anti").collect()]
    if no_undated:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (`date` = NULL)")
    if emptied:
        parts = ", ".join(f"PARTITION (`date` = DATE '{d.isoformat()}')" for d in emptied)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {parts}")


def stored_snapshot(entries: DataFrame, database: str) -> DataFrame:
    """One row per entry id, stored in buckets of ids, so that merging changes moves only the changes."""
    spark, table = entries.sparkSession, f"`{database}`.`entry_snapshot`"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Neighbours with equal names take far less room, here and in the shuffles of later joins.
    snapshot_by_id(entries).write.option("compression", "zstd").bucketBy(buckets, "entry_id").sortBy(*JOIN_KEYS).saveAsTable(table)
    return spark.table(table)


def incremental_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact of the snapshot, then refresh only the days the changes touch."""
    _, database = _workspace(spark, "fact_refresh")
    spec = STAR_SPECS["fact_work_tracking"]
    warehouse.ensure_tables(spark, database, {spec.name: spec})
    alloc = tables.allocations(spark, data_dir)
    # The deduplicated snapshot feeds the first load and every step of the refresh.
    base = stored_snapshot(tables.time_entries(spark, data_dir), database)
    warehouse.write_table(fact_rows(alloc, base), spec, database, "overwrite", finish=with_row_id)
    refresh_fact(alloc, base, tables.entry_updates(spark, data_dir), database, spec)
    return warehouse.read_stored(spark, database, spec)


PERSON_DIM = _dim_spec("dim_persons", "person")


def merge_person_dimension(existing_database: str, names: DataFrame) -> None:
    """Append names not yet in the stored person dimension; never rewrite members."""
    spark = names.sparkSession
    stored = warehouse.read_stored(spark, existing_database, PERSON_DIM)
    new = merge_dimension(stored, names, "person_id", "person_name")
    warehouse.write_table(new, PERSON_DIM, existing_database, "append")


def dimension_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person dimension from allocations, merged with names from entries and upserts."""
    _, database = _workspace(spark, "person_merge")
    warehouse.ensure_tables(spark, database, {PERSON_DIM.name: PERSON_DIM})
    alloc = tables.allocations(spark, data_dir)
    warehouse.write_table(build_dimension(alloc, "name").where(F.col("person_name").isNotNull()),
                          PERSON_DIM, database, "append")
    upserts = tables.entry_updates(spark, data_dir).where(F.col("op") == "upsert").select("name")
    names = tables.time_entries(spark, data_dir).select("name").unionByName(upserts)
    merge_person_dimension(database, names)
    stored = warehouse.read_stored(spark, database, PERSON_DIM)
    in_alloc = alloc.select(F.col("name").alias("person_name")).distinct().withColumn("in_allocations", F.lit(True))
    out = stored.join(in_alloc, "person_name", "left")
    return out.select("person_id", "person_name",
                      F.coalesce(F.col("in_allocations"), F.lit(False)).alias("in_allocations"))


def quarantine_entries(entries: DataFrame, allocations: DataFrame, path: str) -> tuple[str, str]:
    """Write clean entries and rejected ones, with reason, to two folders under ``path`` and return these.

    ``path`` must not exist yet; nothing already there is replaced.  Entries are
    checked once per entry id and written once, parted by outcome.
    """
    judged = with_entry_reason(entries.distinct(), allocations)
    outcome = F.when(F.col("reason").isNull(), "staging").otherwise("quarantine")
    judged.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(path)
    return os.path.join(path, "outcome=staging"), os.path.join(path, "outcome=quarantine")


def bad_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entry with the first rule it fails (null when clean), from the written tables."""
    path = new_run_dir(spark, "quarantine")
    quarantine_entries(tables.time_entries(spark, data_dir), tables.allocations(spark, data_dir), path)
    return spark.read.schema("entry_id long, reason string").parquet(path).select("entry_id", "reason")
