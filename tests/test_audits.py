import pytest

from starloom.plans import audits, sql
from tests.compare import assert_same_rows

AUDITS = [
    "entries_outside_allocation_window",
    "allocation_overlaps",
    "work_tracking_id_collisions",
    "fact_dates_outside_calendar",
    "name_variant_groups",
    "repeated_export_rows",
    "time_entries_dedup",
    "recode_billable",
    "parse_entry_dates",
    "note_surrogate_keys",
    "input_null_profile",
    "planned_hours_by_day",
    "planned_vs_logged_by_week",
    "dimension_key_lookup",
    "person_allocation_timeline",
]


@pytest.mark.parametrize("job", AUDITS)
def test_audit_matches_sql(spark, sf001, job):
    assert_same_rows(getattr(audits, job)(spark, sf001), sf001, sql.statement(job))


def test_input_schema_check_passes_on_sources(spark, sf001):
    rows = audits.input_schema_check(spark, sf001).collect()
    assert len(rows) == 16
    assert all(r.present and r.ok for r in rows)


def test_input_schema_check_flags_missing_and_wrong_types(spark):
    # A made-up allocations table: hours as text, no role column, an extra column.
    df = spark.createDataFrame(
        [("c", "p", "n", "t", "2023-01-01", "2023-01-02", "8", "x")],
        "client string, project string, name string, task string, start_date string, "
        "end_date string, estimated_hours string, extra string",
    )
    out = {r.column_name: r for r in audits.schema_conformance(
        df, "allocations", audits.REQUIRED_INPUT_COLUMNS["allocations"]).collect()}
    assert not out["role"].present and out["role"].actual_type is None and not out["role"].ok
    assert out["estimated_hours"].present and out["estimated_hours"].actual_type == "string"
    assert not out["estimated_hours"].ok
    assert out["client"].ok


def test_integer_hours_pass_for_double(spark):
    df = spark.createDataFrame([(1,)], "hours int")
    row = audits.schema_conformance(df, "t", [("hours", "double")]).first()
    assert row.ok and row.actual_type == "int"


def test_overlap_bucketing_matches_brute_force(spark):
    # Small made-up allocations, including ranges that touch, nest and span buckets.
    rows = [
        (1, "A", "P", "R", "ann", "T", "2024-01-01", "2024-01-10", 10.0),
        (2, "A", "P", "R", "ann", "T", "2024-01-10", "2024-03-10", 10.0),
        (3, "B", "Q", "R", "ann", "T", "2024-02-01", "2024-02-02", 10.0),
        (4, "B", "Q", "R", "ann", "T", "2023-01-01", "2025-01-01", 10.0),
        (5, None, "Q", "R", "ann", "T", "2024-01-11", "2024-01-11", 10.0),
        (6, "B", "Q", "R", "bob", "T", "2024-01-11", "2024-01-01", 10.0),
        (7, "B", "Q", "R", "bob", "T", "2024-02-30", "2024-03-01", 10.0),
    ]
    for bucket in (1, 7, 28, 400):
        got = {tuple(r) for r in _overlaps_from_rows(spark, rows, bucket).collect()}
        want = set()
        import datetime as dt
        valid = []
        for r in rows:
            try:
                s, t = dt.date.fromisoformat(r[6]), dt.date.fromisoformat(r[7])
            except ValueError:
                continue
            if s <= t:
                valid.append((r[0], r[1], r[2], r[4], s, t))
        for a in valid:
            for b in valid:
                if a[3] == b[3] and a[0] < b[0] and a[4] <= b[5] and b[4] <= a[5]:
                    same = a[1] is not None and a[1] == b[1] and a[2] == b[2]
                    want.add((a[0], b[0], a[3], (min(a[5], b[5]) - max(a[4], b[4])).days + 1, same))
        assert got == want, bucket


def _overlaps_from_rows(spark, rows, bucket):
    import os
    import tempfile
    from starloom.sources.tables import ALLOCATIONS_SCHEMA

    folder = tempfile.mkdtemp(prefix="overlaps-")
    spark.createDataFrame(rows, ALLOCATIONS_SCHEMA).write.parquet(os.path.join(folder, "allocations.parquet"))
    return audits.allocation_overlaps(spark, folder, bucket_days=bucket)
