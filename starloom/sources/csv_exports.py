"""Raw CSV exports held as text, one file per row.

Each export file arrives as one row (``file_id``, ``kind``, ``body``).
Splitting a body into records is the only step done in Python: a small
Arrow-batched helper runs the standard ``csv`` reader over each body, since
quoted fields may hold commas, doubled quotes and line breaks that plain
string splitting would cut.  It splits one file at a time and passes its
records on in small batches.  Everything else — binding values to columns
by header name, missing-value tokens, field-count checks, typing — is
Spark expressions over the record arrays.  Files are independent, so the
work spreads over as many tasks as there are files.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "﻿"

# The header each export kind is expected to carry, in order.
STANDARD_HEADERS = {
    "allocations": ["Client", "Project", "Role", "Name", "Task", "Start Date", "End Date", "Estimated Hours"],
    "time_entries": ["Client", "Project", "Name", "Task", "Date", "Hours", "Note", "Billable"],
}

# Output column and the header name it binds to.
VALUE_COLUMNS = [
    ("client", "Client"), ("project", "Project"), ("role", "Role"), ("name", "Name"),
    ("task", "Task"), ("start_date", "Start Date"), ("end_date", "End Date"),
    ("estimated_hours", "Estimated Hours"), ("date", "Date"), ("hours", "Hours"),
    ("note", "Note"), ("billable", "Billable"),
]

# Field texts that mean "no value" in the exports.
NA_TOKENS = ["", "NA", "n/a", "null", "None", "#N/A", "NaN"]

# The texts that spreadsheet and data-frame tools read as missing by default.
COMMON_NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
]

DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def _records(body: str | None) -> list[list[str]] | None:
    if body is None:
        return None
    if body.startswith(BOM):
        body = body[1:]
    # Only LF and CR LF end a record.  The csv module also ends one at a lone CR,
    # which therefore goes through it as a character that the file doesn't hold.
    alone = None
    if re.search("\r(?!\n)", body):
        alone = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in body)
        body = re.sub("\r(?!\n)", alone, body)
    rows = [r if r else [""] for r in csv.reader(io.StringIO(body, newline=""))]
    if alone:
        rows = [[f.replace(alone, "\r") for f in r] for r in rows]
    # A line break after the last record is not a record of its own.
    if rows and rows[-1] == [""] and body.endswith("\n"):
        rows.pop()
    return rows


#: Records that a task holds in split form at a time, beside the file it is at.
BATCH_RECORDS = 5_000


def _bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[str]] | None]]:
    """Each file (a batch of one row, its body last) with its CSV records, header first; one file is split at a time."""
    csv.field_size_limit(sys.maxsize)
    for b in batches:
        for i in range(b.num_rows):
            yield b.slice(i, 1), _records(b.column(b.num_columns - 1)[i].as_py())


def _one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each data record: the file's columns without its body, the header, the record's number and its fields."""
    texts = pa.list_(pa.string())
    for file, records in _bodies(batches):
        for i in range(1, len(records or []), BATCH_RECORDS):
            part = records[i : i + BATCH_RECORDS]
            same = pa.array([0] * len(part))
            yield pa.RecordBatch.from_arrays(
                [*[c.take(same) for c in file.columns[:-1]], pa.array([records[0]], texts).take(same),
                 pa.array(range(i, i + len(part)), pa.int32()), pa.array(part, texts)],
                names=[*file.schema.names[:-1], "header", "record_no", "fields"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each file: its columns without its body, the header, and the numbers of records and of bad ones."""
    for file, records in _bodies(batches):
        header, *data = records or [[]]
        n = None if records is None else len(data)
        bad = None if records is None else sum(len(r) != len(header) for r in data)
        yield pa.RecordBatch.from_arrays(
            [*file.columns[:-1], pa.array([header], pa.list_(pa.string())), pa.array([n], pa.int64()), pa.array([bad], pa.int64())],
            names=[*file.schema.names[:-1], "header", "records", "bad_records"])


def _split(files: DataFrame, how: Callable, found: str) -> DataFrame:
    """``files``, whose last column is the body, through ``how``, which puts the columns ``found`` in the body's place."""
    kept = T.StructType(files.schema.fields[:-1])
    return files.mapInArrow(how, T.StructType([*kept, *T._parse_datatype_string(found)]))


def _null_tokens(c: Column, na_values: Sequence[str]) -> Column:
    return F.when(~c.isin(list(na_values)), c)


def parse_exports(files: DataFrame, na_values: Sequence[str] = NA_TOKENS) -> DataFrame:
    """One row per data record of every file, values bound by header name; ``na_values`` read as null.

    Columns: file_id, kind, record_no (1 for the first data record),
    status ('ok' or 'bad_field_count'), then the text of each value column
    (null for missing-value tokens, for columns the file's kind lacks and
    for every value of a bad record).
    """
    records = _split(files.select("file_id", "kind", "body"), _one_by_one,
                     "header array<string>, record_no int, fields array<string>")
    return bind_fields(records, na_values)


def bind_fields(records: DataFrame, na_values: Sequence[str] = NA_TOKENS) -> DataFrame:
    """Field lists bound to the value columns by their file's header, as ``parse_exports`` returns them.

    ``records`` has file_id, kind, record_no, and the arrays ``header`` and ``fields``.
    """
    ok = F.size("fields") == F.size("header")
    cols = []
    for out, header_name in VALUE_COLUMNS:
        kinds = [k for k, h in STANDARD_HEADERS.items() if header_name in h]
        at = F.array_position("header", F.lit(header_name))
        value = F.when(ok & (at > 0) & F.col("kind").isin(kinds), F.try_element_at("fields", at.cast("int")))
        cols.append(_null_tokens(value, na_values).alias(out))
    return records.select(
        "file_id", "kind", "record_no",
        F.when(ok, "ok").otherwise("bad_field_count").alias("status"),
        *cols,
    )


def header_audit(files: DataFrame) -> DataFrame:
    """Per file: byte-order mark, header names, standard header, line ends, record health.

    Files are counted one by one where they are read, so it needs no shuffle.
    """
    first_lf = F.instr("body", "\n")
    crlf = (first_lf > 1) & (F.substring("body", first_lf - 1, 1) == "\r")
    parsed = _split(files.select("file_id", "kind", F.coalesce(crlf, F.lit(False)).alias("crlf"),
                                 F.col("body").startswith(BOM).alias("has_bom"), "body"),
                    _counted, "header array<string>, records long, bad_records long")
    standard = F.when(F.col("kind") == "allocations", F.array(*map(F.lit, STANDARD_HEADERS["allocations"]))) \
        .when(F.col("kind") == "time_entries", F.array(*map(F.lit, STANDARD_HEADERS["time_entries"])))
    return parsed.select(
        "file_id", "kind", "has_bom",
        F.col("header").alias("columns"),
        F.coalesce(F.col("header") == standard, F.lit(False)).alias("standard"),
        F.filter("header", lambda c: ~F.coalesce(F.array_contains(standard, c), F.lit(False))).alias("extra_columns"),
        "crlf", "records", "bad_records",
    )


def decimal_or_null(c: Column | str) -> Column:
    """The number a text spells as optional minus, digits and optional decimals; else null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(DECIMAL_PATTERN), c.cast("double"))


def typed_sources(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Allocations and time entries from the 'ok' records, typed for the fact build."""
    ok = records.where(F.col("status") == "ok")
    alloc = ok.where(F.col("kind") == "allocations").select(
        "client", "project", "role", "name", "task", "start_date", "end_date",
        decimal_or_null("estimated_hours").alias("estimated_hours"),
    )
    entries = ok.where(F.col("kind") == "time_entries").select(
        "client", "project", "name", "task", "date", decimal_or_null("hours").alias("hours"),
        "note", "billable",
    )
    return alloc, entries


def read_export_files(spark, path: str, kind: str) -> DataFrame:
    """CSV export files on disk (a file, folder or glob) as one row per file.

    Each file is read whole, so quoted line breaks never split a record
    across tasks; ``file_id`` is a hash of the file's path.  The result has
    the shape ``parse_exports`` takes.
    """
    if kind not in STANDARD_HEADERS:
        raise ValueError(f"kind must be one of {sorted(STANDARD_HEADERS)}")
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.xxhash64(F.input_file_name()).alias("file_id"),
        F.lit(kind).alias("kind"),
        F.col("value").alias("body"),
    )
