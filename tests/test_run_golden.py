import os
import tempfile


from starloom.functions.keys import surrogate_key
from starloom.plans import loads, run
from starloom.runtime import new_database_name, new_run_dir
from starloom.sources import warehouse

# A small hand-written pair of exports (made up for this test).
ALLOCATIONS = (
    "Client,Project,Role,Name,Task,Start Date,End Date,Estimated Hours\r\n"
    "Acme,Portal,Designer,Zoë Park,Research,2023-06-12,2023-07-14,40\r\n"
    "Acme,Portal,Engineer,Sam Okafor,Migration,2023-06-19,2023-09-08,120\r\n"
    "Acme,Portal,Reviewer,Sam Okafor,Handover,2023-08-30,2023-09-13,0\r\n"
    "Birch,Portal,Designer,Zoë Park,Workshops,2023-07-17,2023-08-11,"
)
ENTRIES = (
    "Client,Project,Name,Task,Date,Hours,Note,Billable\n"
    'Acme,Portal,Zoë Park,Design,2023-07-03,4.5,"Wireframes, ""v2""",Yes\n'
    "Acme,Portal,Zoë Park,Design,2023-07-03,1.0,Follow-up,No\n"
    "Acme,Portal,Sam Okafor,Meeting,2023-07-04,2.0,Kick-off,No\n"
    "Birch,Portal,Zoë Park,Design,2023-07-29,0.0,Weekend check,Yes\n"
    "Cedar,Audit,Noor Haddad,Research,2023-07-05,3.0,No allocation,Yes\n"
)


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def _run(spark, allocations=ALLOCATIONS, entries=ENTRIES, mode="append", database=None, date_format=None):
    folder = tempfile.mkdtemp(prefix="golden-")
    a = _write(folder, "allocations.csv", allocations)
    e = _write(folder, "time_entries.csv", entries)
    database = database or new_database_name("golden")
    report = run.run(spark, a, e, database, os.path.join(new_run_dir(spark, "golden"), "wh"), mode, date_format)
    return {r.table_name: r for r in report.collect()}, database


def test_key_vectors(spark):
    df = spark.createDataFrame([(t,) for t in ["Acme", "Portal", "Designer", "Design", "Zoë Park"]], "t string")
    got = {r.t: r.k for r in df.select("t", surrogate_key("t").alias("k")).collect()}
    assert got == {
        "Acme": "37036cd8f9746d3", "Portal": "b65ffe0cec61786", "Designer": "8b6d8e40753ad9f",
        "Design": "0072e6b934945d5", "Zoë Park": "62fb2681df51ed8",
    }


def test_golden_run(spark):
    report, db = _run(spark)
    assert all(r.loaded and r.bad_rows == 0 for r in report.values())
    counts = {n: warehouse.read_stored(spark, db, s).count() for n, s in loads.STAR_SPECS.items()}
    assert counts == {"dim_clients": 2, "dim_projects": 1, "dim_roles": 3, "dim_persons": 2, "dim_tasks": 3,
                      "dim_time": 4018, "fact_work_tracking": 5}
    fact = warehouse.read_stored(spark, db, loads.STAR_SPECS["fact_work_tracking"])
    rows = sorted(
        (r.work_tracking_id, r.date.isoformat(), r.billable, r.hours_logged, r.estimated_hours, r.task_note)
        for r in fact.collect()
    )
    assert rows == sorted([
        ("298bcaf6eeea6e0", "2023-07-03", True, 4.5, 40.0, 'Wireframes, "v2"'),
        ("298bcaf6eeea6e0", "2023-07-03", False, 1.0, 40.0, "Follow-up"),
        ("761e68bcec8735c", "2023-07-04", False, 2.0, 120.0, "Kick-off"),
        ("a9ea67da5d890e2", "2023-07-04", False, 2.0, 0.0, "Kick-off"),
        ("f546f3cc99cea79", "2023-07-29", True, 0.0, None, "Weekend check"),
    ])
    tasks = {r.task_name for r in warehouse.read_stored(spark, db, loads.STAR_SPECS["dim_tasks"]).collect()}
    assert tasks == {"Design", "Meeting", "Research"}


def test_second_run_appends_again(spark):
    report, db = _run(spark)
    _run(spark, database=db)
    fact = warehouse.read_stored(spark, db, loads.STAR_SPECS["fact_work_tracking"])
    assert fact.count() == 10


def test_rejected_inputs_write_nothing(spark):
    cases = {
        "unmatched allocation": (ALLOCATIONS + "\r\nDune,Portal,Designer,Ann Lee,Design,2023-07-03,2023-07-04,8", ENTRIES),
        "null client": (ALLOCATIONS.replace("Birch,Portal", "NA,Portal"), ENTRIES),
        "billable yes": (ALLOCATIONS, ENTRIES.replace("Follow-up,No", "Follow-up,yes")),
        "empty hours": (ALLOCATIONS, ENTRIES.replace("2023-07-03,1.0,", "2023-07-03,,")),
        "bad date": (ALLOCATIONS, ENTRIES.replace("2023-07-04,2.0", "2023-02-30,2.0")),
        "short record": (ALLOCATIONS, ENTRIES.replace("Kick-off,No", "Kick-off")),
    }
    for label, (a, e) in cases.items():
        report, db = _run(spark, a, e)
        assert not any(r.loaded for r in report.values()), label
        fact = spark.table(f"`{db}`.fact_work_tracking")
        assert fact.count() == 0, label


def test_accepted_variants(spark):
    cases = {
        "whole-number hours": ENTRIES.replace("4.5", "4").replace("1.0", "1").replace("2.0", "2").replace("0.0", "0").replace("3.0", "3"),
        "empty note": ENTRIES.replace("Follow-up", ""),
        "reordered columns": "Project,Client,Name,Task,Date,Hours,Billable,Note,Tags\n" + "\n".join(
            ",".join([p, c, n, t, d, h, b, note, "x"])
            for c, p, n, t, d, h, note, b in (
                line.replace('"Wireframes, ""v2"""', "W").split(",") for line in ENTRIES.strip().split("\n")[1:]
            )
        ),
    }
    for label, e in cases.items():
        report, _ = _run(spark, ALLOCATIONS, e)
        assert all(r.loaded for r in report.values()), label


def _to_mdy(text):
    import re

    return re.sub(r"(\d{4})-(\d{2})-(\d{2})", lambda m: f"{int(m[2])}/{int(m[3])}/{m[1]}", text)


def test_month_day_year_files_need_their_format(spark):
    a, e = _to_mdy(ALLOCATIONS), _to_mdy(ENTRIES)
    assert "7/3/2023" in e
    report, _ = _run(spark, a, e)
    assert not any(r.loaded for r in report.values())
    report, db = _run(spark, a, e, date_format="M/d/yyyy")
    assert all(r.loaded for r in report.values())
    dates = {r.date.isoformat() for r in warehouse.read_stored(spark, db, loads.STAR_SPECS["fact_work_tracking"]).collect()}
    assert dates == {"2023-07-03", "2023-07-04", "2023-07-29"}


def test_run_over_parquet_tables(spark, sf0001):
    db = new_database_name("tables")
    report = {r.table_name: r for r in run.run_tables(
        spark, sf0001, db, os.path.join(new_run_dir(spark, "tables"), "wh")).collect()}
    assert set(report) == set(loads.STAR_SPECS)
    # The shipped tables hold null keys, so the run validates and writes nothing.
    assert not any(r.loaded for r in report.values())
    assert report["dim_time"].rows_built == 4018
