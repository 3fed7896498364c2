import csv
import datetime as dt
import io
import os
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.plans import csv_loads, loads
from starloom.runtime import new_database_name, new_run_dir
from starloom.sources import tables, warehouse
from starloom.sources.csv_exports import COMMON_NA_TOKENS


def _day(text):
    for shape, fmt in ((r"\d{4}-\d\d-\d\d", "%Y-%m-%d"), (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y")):
        if text and re.fullmatch(shape, text, re.ASCII):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                return None


def brute(files):
    """Counts per file, by the csv module and loops."""
    counts, good = {}, {"allocations": [], "time_entries": []}
    for f in files:
        rows = [r or [""] for r in csv.reader(io.StringIO(f.body.lstrip("﻿"), newline=""))]
        if len(rows) > 1 and rows[-1] == [""]:
            rows.pop()
        c = counts[f.file_id] = Counter(records=len(rows) - 1)
        for fields in rows[1:]:
            if len(fields) != len(rows[0]):
                c["bad_field_count"] += 1
                continue
            v = {k: None if x in COMMON_NA_TOKENS else x for k, x in zip(rows[0], fields)}
            if f.kind == "allocations":
                ok = all(v[k] for k in ("Client", "Project", "Role", "Name")) and _day(v["Start Date"]) and _day(v["End Date"])
            else:
                ok = (all(v[k] for k in ("Client", "Project", "Name", "Task")) and _day(v["Date"])
                      and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v["Hours"] or "") and v["Billable"] in ("Yes", "No"))
            if not ok:
                c["bad_values"] += 1
                continue
            good[f.kind].append((f.file_id, (v["Client"], v["Project"], v["Name"])))
    for kind, other in (("allocations", "time_entries"), ("time_entries", "allocations")):
        keys = {k for _, k in good[other]}
        for i, k in good[kind]:
            counts[i]["in_fact"] += k in keys
    return {(i, c["records"], c["bad_field_count"], c["bad_values"], c["in_fact"]) for i, c in counts.items()}


def test_every_file_is_accounted_for(spark, sf001):
    got = {(r.file_id, r.records, r.bad_field_count, r.bad_values, r.in_fact) for r in csv_loads.csv_star_load(spark, sf001).collect()}
    want = brute(tables.export_files(spark, sf001).collect())
    assert got == want and sum(r[3] for r in got) > 0 and sum(r[4] for r in got) > 0


# Made-up exports: a bad record of each kind, M/D/YYYY dates, and a note with line breaks.
ALLOCATIONS = ("Client,Project,Role,Name,Task,Start Date,End Date,Estimated Hours\n"
               "Acme,Portal,Lead,Zoë Park,,1/2/2024,2024-03-31,n/a\nAcme,Portal,,Sam Okafor,Build,2024-01-02,2024-03-31,5\nAcme,Portal\n")
ENTRIES = ("Name,Client,Project,Task,Date,Hours,Note,Billable,Tags\r\n"
           'Zoë Park,Acme,Portal,Build,1/15/2024,2,"a\r\n""b"", c",Yes,x\r\nZoë Park,Acme,Portal,Build,2024-02-30,2,,Yes,\r\n'
           "Sam Okafor,Acme,Portal,Build,2024-01-15,3,,No,\r\n")


def _load(spark, allocations, entries):
    folder = tempfile.mkdtemp(prefix="csv-loads-")
    for name, text in (("a.csv", allocations), ("t.csv", entries)):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    root, db = new_run_dir(spark, "csv_folder"), new_database_name("csv_folder")
    warehouse.ensure_namespace(spark, db, os.path.join(root, "wh"))
    quarantine = os.path.join(root, "quarantine")
    return db, quarantine, lambda: csv_loads.csv_folder_load(
        spark, os.path.join(folder, "a.csv"), os.path.join(folder, "t.csv"), db, quarantine)


def test_files_on_disk_load_in_the_same_way(spark):
    db, quarantine, run = _load(spark, ALLOCATIONS, ENTRIES)
    got = {(r.kind, r.records, r.bad_field_count, r.bad_values, r.in_fact) for r in run().collect()}
    assert got == {("allocations", 3, 1, 1, 1), ("time_entries", 3, 0, 1, 1)}
    fact = warehouse.read_stored(spark, db, loads.STAR_SPECS["fact_work_tracking"]).collect()
    assert [(r.date, r.task_note, r.start_date, r.estimated_hours) for r in fact] == [
        (dt.date(2024, 1, 15), 'a\r\n"b", c', dt.date(2024, 1, 2), None)]
    bad = {(r.kind, r.record_no, r.reason) for r in spark.read.parquet(quarantine).collect()}
    assert bad == {("allocations", 2, "bad_values"), ("allocations", 3, "bad_field_count"), ("time_entries", 2, "bad_values")}


def test_a_failing_table_leaves_all_unwritten(spark, monkeypatch):
    monkeypatch.setitem(csv_loads.REQUIRED, "allocations", ["client", "project", "name"])  # lets a missing role through
    db, _, run = _load(spark, ALLOCATIONS, ENTRIES)
    with pytest.raises(ValueError, match="dim_roles 1"):
        run()
    assert all(warehouse.read_stored(spark, db, s).isEmpty() for s in loads.STAR_SPECS.values())


def test_overwriting_replaces_all_days_in_any_session(spark):
    db = new_database_name("modes")
    warehouse.ensure_namespace(spark, db, os.path.join(new_run_dir(spark, "modes"), "wh"))
    spec = loads.STAR_SPECS["fact_work_tracking"]
    warehouse.ensure_tables(spark, db, {spec.name: spec})
    fact = spark.createDataFrame([(dt.date(2024, 1, 1),)], "date date").select(
        *[F.col(f.name) if f.name == "date" else F.lit(None).cast(f.dataType).alias(f.name) for f in spec.schema])
    key = "spark.sql.sources.partitionOverwriteMode"
    kept = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        warehouse.write_table(fact, spec, db, "overwrite")
        warehouse.write_table(fact.selectExpr("* except (date)", "date'2024-01-02' as date"), spec, db, "overwrite")
    finally:
        spark.conf.set(key, kept)
    assert [r.date for r in warehouse.read_stored(spark, db, spec).collect()] == [dt.date(2024, 1, 2)]
