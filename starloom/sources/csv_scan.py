"""CSV export files of any size, read by as many tasks as their bytes need.

Spark cuts a large text file into ranges at line ends, but a line end inside a
quoted field doesn't end a record, and a task can't see from its own range
whether it starts inside one.  It can count quotes, though: a line starts inside
a field if an odd number of quotes stands before it.

1.  Each range is read once.  Its lines are numbered and marked by the quotes
    before them in the range alone, and go to a staged table.
2.  One small row a range (quotes, and the lines that start a record in either
    case) is added up along each file, which gives every range its start: inside
    a field or not, and after how many records.
3.  Lines that are records by themselves, nearly all, stay where they are.  Only
    the lines of records with line breaks in a field meet in a shuffle.
"""

from __future__ import annotations

import csv
import os
import re
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starloom.runtime import bounded_broadcast, new_run_dir
from starloom.sources.csv_exports import BOM, NA_TOKENS, STANDARD_HEADERS, bind_fields
from starloom.sources.warehouse import stage

#: Characters of a record that one task puts together; a longer one is taken for a quote that never closes.
MAX_RECORD = 1 << 28

_LINES = "file_id long, block long, line long, inside boolean, even long, odd long, quotes long, value string"


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of each range with their number and the state of quotes, counted from the range's start."""
    at, line, quotes, odd = None, 0, 0, 0
    for b in batches:
        files, blocks = b.column(0).to_numpy(), b.column(1).to_numpy()
        marks = pc.count_substring(b.column(2), '"').to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = np.flatnonzero((files[1:] != files[:-1]) | (blocks[1:] != blocks[:-1])) + 1
        for i, j in zip([0, *cuts], [*cuts, len(files)]):
            if at != (files[i], blocks[i]):
                at, line, quotes, odd = (files[i], blocks[i]), 0, 0, 0
            total = quotes + np.cumsum(marks[i:j])
            inside = (total - marks[i:j]) % 2 == 1
            number, odds = line + np.arange(1, j - i + 1), odd + np.cumsum(inside)
            line, quotes, odd = int(number[-1]), int(total[-1]), int(odds[-1])
            yield pa.RecordBatch.from_arrays(
                [b.column(0).slice(i, j - i), b.column(1).slice(i, j - i), pa.array(number), pa.array(inside),
                 pa.array(number - odds), pa.array(odds), pa.array(marks[i:j]), b.column(2).slice(i, j - i)],
                names=["file_id", "block", "line", "inside", "even", "odd", "quotes", "value"])


def _range_starts(lines: DataFrame) -> DataFrame:
    """Per range of a file: whether it starts inside a field, and the records begun before it."""
    ranges = lines.groupBy("file_id", "block").agg(
        (F.sum("quotes") % 2).alias("quotes"), F.max("even").alias("even"), F.max("odd").alias("odd"))
    before = Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    marked = ranges.withColumn("from_inside", F.coalesce(F.sum("quotes").over(before) % 2 == 1, F.lit(False)))
    # A line starts a record if quotes are closed: even before it in the range, unless the range starts inside a field.
    begun = F.when(F.col("from_inside"), F.col("odd")).otherwise(F.col("even"))
    counted = marked.withColumn("begun", begun)
    everywhere = Window.partitionBy("file_id")
    return counted.select("file_id", "block", "from_inside", F.coalesce(F.sum("begun").over(before), F.lit(0)).alias("earlier"),
                          F.sum("begun").over(everywhere).alias("records"))


def _fields(record: str) -> list[str]:
    """Fields of one record.  A lone CR ends no record, so it goes through the csv module as another character."""
    if "\r" not in record:
        return next(csv.reader([record]), [""]) or [""]
    stand_in = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in record)
    found = next(csv.reader([re.sub("\r", stand_in, record)]), [""]) or [""]
    return [f.replace(stand_in, "\r") for f in found]


def _fields_batch(records: pd.Series) -> pd.Series:
    csv.field_size_limit(sys.maxsize)
    return records.map(_fields, na_action="ignore")


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of the CSV files at ``path`` (a file, folder or glob), whatever their size.

    Columns: file_id (a hash of the file's path), record_no (the header is 0)
    and ``fields``; null fields stand for a record of over ``MAX_RECORD``
    characters.  Records end at LF or CR LF outside quotes; a final empty line is
    none; a text with a quote in it must be quoted and its quotes doubled.
    """
    read = spark.read.text(path, lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("file_id"), F.col("_metadata.file_block_start").alias("block"), "value")
    lines = stage(read.mapInArrow(_numbered, _LINES), os.path.join(new_run_dir(spark, "csv_lines"), "lines"))
    starts, _ = bounded_broadcast(_range_starts(lines))
    placed = lines.join(starts, ["file_id", "block"]).select(
        "file_id", "block", "line", "value", "quotes", "records",
        (F.col("inside") == F.col("from_inside")).alias("first"),
        (F.col("earlier") + F.when(F.col("from_inside"), F.col("odd")).otherwise(F.col("even")) - 1).alias("record_no"))
    alone = F.col("first") & (F.col("quotes") % 2 == 0)
    single = placed.where(alone & ~((F.col("record_no") == F.col("records") - 1) & F.col("value").isin("", "\r")))
    spread = placed.where(~alone)
    too_long = spread.groupBy("file_id", "record_no").agg(F.sum(F.length("value") + 1).alias("n")).where(
        F.col("n") > MAX_RECORD).select("file_id", "record_no")
    joined = spread.join(too_long, ["file_id", "record_no"], "left_anti").groupBy("file_id", "record_no").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "line", "value"))), lambda x: x.value), "\n")
        .alias("value"))
    fields = pandas_udf(_fields_batch, "array<string>")
    whole = single.select("file_id", "record_no", "value").unionByName(joined)
    # The CR of a closing CR LF belongs to the line end, and a byte-order mark to no field.
    text = F.when(F.endswith("value", F.lit("\r")), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    text = F.when(F.col("record_no") == 0, F.regexp_replace(text, f"^{BOM}", "")).otherwise(text)
    out = whole.select("file_id", "record_no", fields(text).alias("fields"))
    return out.unionByName(too_long.withColumn("fields", F.lit(None).cast("array<string>")))


def read_exports(spark: SparkSession, path: str, kind: str, na_values: Sequence[str] = NA_TOKENS) -> DataFrame:
    """Data records of CSV export files on disk, bound by header name, as ``parse_exports`` returns them.

    The records are staged once in the shared folder.  Those with another number
    of fields than their header, or too long to be one, have status 'bad_field_count'.
    """
    if kind not in STANDARD_HEADERS:
        raise ValueError(f"kind must be one of {sorted(STANDARD_HEADERS)}")
    records = stage(csv_records(spark, path), os.path.join(new_run_dir(spark, "csv_records"), "records"))
    headers, _ = bounded_broadcast(records.where("record_no = 0").select("file_id", F.col("fields").alias("header")))
    data = records.where("record_no > 0").join(headers, "file_id").withColumn("kind", F.lit(kind))
    return bind_fields(data.withColumn("fields", F.coalesce("fields", F.array().cast("array<string>"))), na_values)
