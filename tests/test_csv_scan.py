import csv
import io
import os
import random
import tempfile

import pytest

from starloom.sources import csv_scan
from starloom.sources.csv_exports import COMMON_NA_TOKENS, STANDARD_HEADERS, parse_exports, read_export_files
from starloom.sources.csv_scan import csv_records, read_exports

HEADER = STANDARD_HEADERS["time_entries"]


@pytest.fixture()
def small_ranges(spark):
    """Files are cut every few thousand bytes, so that most ranges start somewhere inside a record."""
    kept = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "6000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for k, v in kept.items():
        spark.conf.set(k, v)


def _folder(bodies):
    folder = tempfile.mkdtemp(prefix="csv-scan-")
    for i, body in enumerate(bodies):
        with open(os.path.join(folder, f"{i}.csv"), "w", encoding="utf-8", newline="") as f:
            f.write(body)
    return folder


def _file(rows, end="\n", bom="", last=True, header=HEADER):
    out = io.StringIO()
    csv.writer(out, lineterminator=end).writerows([header, *rows])
    text = bom + out.getvalue()
    return text if last else text[:-len(end)]


def _rows(n, seed):
    # Made-up records with everything that a line-based reader gets wrong.
    rnd = random.Random(seed)
    parts = ["a", "b,c", 'say "hi"', "line\nbreak", "\n\n\n", "crlf\r\nin", "lone\rcr", " pad ", "é😀", "", "NA", '"', '""\n"',
             "x" * 900, "long\n" * 300]
    rows = [[rnd.choice(parts) for _ in HEADER] for _ in range(n)]
    for i in range(0, n, 9):
        rows[i] = rows[i][:-1] if i % 2 else [*rows[i], "more"]
    return rows


BODIES = [
    _file(_rows(60, 1)), _file(_rows(40, 2), "\r\n", "﻿"), _file(_rows(30, 3), last=False), _file([]), _file([], last=False), "",
    _file(_rows(5, 4)) + "\n", _file(_rows(5, 5)) + "\n\n", _file(_rows(5, 6), "\r\n") + "\r\n",
    _file([r[::-1] for r in _rows(20, 7)], header=HEADER[::-1]),
    "\n".join([",".join(f'"{h}"' for h in HEADER), "a,b,c,d,e,1,,Yes", ",,,,,,,", "", 'x,"never closed\nagain,\n,']),
]


def _by_file(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_same_records_as_reading_whole_files(spark, small_ranges):
    folder = _folder(BODIES)
    lines = spark.read.text(folder)
    assert lines.rdd.getNumPartitions() > 20  # the files really are cut
    want = _by_file(parse_exports(read_export_files(spark, folder, "time_entries"), COMMON_NA_TOKENS).drop("file_id"))
    got = read_exports(spark, folder, "time_entries", COMMON_NA_TOKENS)
    assert _by_file(got.drop("file_id")) == want
    assert got.select("file_id").distinct().count() == len(BODIES) - 3


def test_only_records_with_line_breaks_are_shuffled(spark, small_ranges):
    folder = _folder([_file([["c", "p", "n", "t", "2024-01-01", "1", "note", "Yes"]] * 500 + [["c", "p", "n", "t", "", "", "two\nlines", ""]])])
    out = csv_records(spark, folder)
    assert out.count() == 502
    assert out.where("fields[6] = 'two\nlines'").first().record_no == 501


def test_a_quote_that_never_closes_is_set_aside(spark, small_ranges, monkeypatch):
    monkeypatch.setattr(csv_scan, "MAX_RECORD", 5000)
    folder = _folder([_file([["ok"] * 8, ["fine"] * 8]) + 'bad,"open\n' + "a,b,c,d,e,f,g,h\n" * 1000])
    got = read_exports(spark, folder, "time_entries").orderBy("record_no").collect()
    assert [(r.record_no, r.status, r.client) for r in got] == [(1, "ok", "ok"), (2, "ok", "fine"), (3, "bad_field_count", None)]


def test_empty_folder_and_unknown_kind(spark):
    assert read_exports(spark, _folder([""]), "allocations").count() == 0
    with pytest.raises(ValueError):
        read_exports(spark, "nowhere", "invoices")
