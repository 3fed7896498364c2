import csv
import io
import random

import pyarrow as pa
from pyspark.sql import functions as F

from starloom.plans import exports
from starloom.sources import csv_exports, tables
from starloom.sources.csv_exports import (
    COMMON_NA_TOKENS, NA_TOKENS, STANDARD_HEADERS, VALUE_COLUMNS, parse_exports, typed_sources,
)


def _expected_records(rows):
    """Brute-force parse of each export with the csv module, bound by header name."""
    out = set()
    for file_id, kind, body in rows:
        text = body[1:] if body.startswith("﻿") else body
        recs = [r if r else [""] for r in csv.reader(io.StringIO(text, newline=""))]
        if recs and recs[-1] == [""] and text.endswith(("\n", "\r")):
            recs.pop()
        header, data = recs[0], recs[1:]
        for i, fields in enumerate(data, start=1):
            ok = len(fields) == len(header)
            vals = []
            for _, name in VALUE_COLUMNS:
                v = None
                if ok and name in header and name in STANDARD_HEADERS[kind]:
                    v = fields[header.index(name)]
                    if v in NA_TOKENS:
                        v = None
                vals.append(v)
            out.add((file_id, kind, i, "ok" if ok else "bad_field_count", *vals))
    return out


def test_ingest_matches_brute_force(spark, sf001):
    files = tables.export_files(spark, sf001)
    want = _expected_records([(r.file_id, r.kind, r.body) for r in files.collect()])
    got = {tuple(r) for r in exports.csv_export_ingest(spark, sf001).collect()}
    assert got == want
    assert any(r[3] == "bad_field_count" for r in got)


def test_round_trip_of_awkward_fields(spark):
    rnd = random.Random(7)
    pieces = ["a", "b,c", 'say "hi"', "line\nbreak", "crlf\r\nin", " pad ", "é😀", "", "NA", "x" * 200_000]
    header = ["Client", "Project", "Name", "Task", "Date", "Hours", "Note", "Billable", "Tags"]
    rows = [[rnd.choice(pieces) for _ in header] for _ in range(60)]
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\r\n").writerows([header] + rows)
    body = "﻿" + buf.getvalue()
    # Made-up export file built for this test.
    df = spark.createDataFrame([(1, "time_entries", body)], "file_id long, kind string, body string")
    got = sorted(csv_exports.parse_exports(df).collect(), key=lambda r: r.record_no)
    assert len(got) == len(rows)
    for r, src in zip(got, rows):
        assert r.status == "ok"
        want = {k: (None if v in NA_TOKENS else v) for k, v in zip(["client", "project", "name", "task", "date", "hours", "note", "billable"], src)}
        assert {k: getattr(r, k) for k in want} == want
        assert r.role is None and r.start_date is None


def test_header_audit(spark, sf001):
    files = tables.export_files(spark, sf001)
    audit = {r.file_id: r for r in exports.export_header_audit(spark, sf001).collect()}
    for f in files.collect():
        a = audit[f.file_id]
        assert a.has_bom == f.body.startswith("﻿")
        text = f.body.lstrip("﻿")
        head = next(csv.reader(io.StringIO(text, newline="")))
        assert a.columns == head
        assert a.standard == (head == STANDARD_HEADERS[f.kind])
        assert a.extra_columns == [h for h in head if h not in STANDARD_HEADERS[f.kind]]
        first_line = text.split("\n", 1)[0]
        assert a.crlf == (first_line.endswith("\r") and "\n" in text)


def test_csv_fact_build_typing(spark, sf001):
    fact = exports.csv_fact_build(spark, sf001)
    assert fact.columns[0] == "work_tracking_id" and fact.count() > 0
    assert fact.where(F.col("hours_logged").isNotNull()).count() > 0


def test_lone_carriage_returns_and_trailing_breaks_stay_text(spark):
    # Made-up export with awkward characters.
    body = 'Client,Project,Name,Task,Date,Hours,Note,Billable\r\nA\rB,P,n,t,2024-01-02,8,"x\ry",Yes\r\nC,N/A,n,t,2024-01-02,"8\n",,No'
    files = spark.createDataFrame([(1, "time_entries", body)], "file_id long, kind string, body string")
    rows = parse_exports(files).orderBy("record_no").collect()
    assert [(r.client, r.note, r.project) for r in rows] == [("A\rB", "x\ry", "P"), ("C", None, "N/A")]
    assert parse_exports(files, COMMON_NA_TOKENS).where("project is null").count() == 1
    assert sorted(str(r.hours) for r in typed_sources(parse_exports(files))[1].collect()) == ["8.0", "None"]


from hypothesis import given, settings
from hypothesis import strategies as st

# Made-up field texts: quotes, commas, line breaks inside fields, other scripts, missing-value tokens.
FIELD = st.one_of(
    st.lists(st.sampled_from(list('ab ,"\nxé😀\t') + ["\r\n"]), max_size=12).map("".join),
    st.sampled_from(NA_TOKENS),
)


@settings(max_examples=15, deadline=None)
@given(rows=st.lists(st.lists(FIELD, min_size=8, max_size=8), min_size=1, max_size=12),
       crlf=st.booleans(), bom=st.booleans(), final_break=st.booleans())
def test_parse_round_trips_any_fields(spark, rows, crlf, bom, final_break):
    header = STANDARD_HEADERS["time_entries"]
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\r\n" if crlf else "\n").writerows([header] + rows)
    body = buf.getvalue()
    if not final_break:
        body = body[: -2 if crlf else -1]
    body = ("﻿" if bom else "") + body
    df = spark.createDataFrame([(7, "time_entries", body)], "file_id long, kind string, body string")
    got = sorted(csv_exports.parse_exports(df).collect(), key=lambda r: r.record_no)
    assert [r.record_no for r in got] == list(range(1, len(rows) + 1))
    cols = ["client", "project", "name", "task", "date", "hours", "note", "billable"]
    for r, src in zip(got, rows):
        assert r.status == "ok"
        assert [getattr(r, c) for c in cols] == [None if v in NA_TOKENS else v for v in src]


def test_files_with_different_header_orders_bind_by_name(spark, tmp_path):
    # Two made-up export files of one folder, columns in different orders.
    (tmp_path / "a.csv").write_text("Client,Project,Name,Task,Date,Hours,Note,Billable\nAcme,P,Ann,T,2024-01-02,1.5,n1,Yes\n")
    (tmp_path / "b.csv").write_text("Hours,Billable,Note,Date,Task,Name,Project,Client,Tags\r\n2.0,No,n2,2024-01-03,T,Bob,P,Acme,x\r\n")
    files = csv_exports.read_export_files(spark, str(tmp_path / "*.csv"), "time_entries")
    got = sorted((r.client, r.name, r.date, r.hours, r.note, r.billable)
                 for r in csv_exports.parse_exports(files).collect())
    assert got == [("Acme", "Ann", "2024-01-02", "1.5", "n1", "Yes"), ("Acme", "Bob", "2024-01-03", "2.0", "n2", "No")]


def test_records_leave_in_small_batches_however_many_files_come_at_once():
    # Made-up files: 30 of 12,000 records each, in one batch.
    body = "Client,Hours\n" + "Acme,1\n" * 12_000
    files = pa.RecordBatch.from_pydict({"file_id": list(range(30)), "kind": ["time_entries"] * 30, "body": [body] * 30})
    sizes, last = [], {}
    for b in csv_exports._one_by_one(iter([files])):
        sizes.append(b.num_rows)
        last[b.column(0)[0].as_py()] = b.column(3)[-1].as_py()
    assert max(sizes) <= csv_exports.BATCH_RECORDS and sum(sizes) == 360_000
    assert last == dict.fromkeys(range(30), 12_000)
