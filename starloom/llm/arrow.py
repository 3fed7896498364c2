"""Small helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What counts as white space between words: space and U+0009 to U+000D.
WHITE_SPACE = b" \t\n\v\f\r"


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; a null is the empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def small(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, which bounds what a task holds beside them."""
    for b in batches:
        for i in range(0, b.num_rows, rows):
            yield b.slice(i, rows)


def with_results(
    docs: DataFrame,
    text_col: str,
    fields: dict[str, str],
    fn: Callable[[Iterable[bytes]], list],
    new_text: bool = False,
) -> DataFrame:
    """``docs`` with result columns computed from whole texts, batch by batch.

    ``fn`` gets the texts of a batch and returns one list per entry of
    ``fields`` (name to Spark type), preceded by the new texts if ``new_text``.
    Columns of ``docs`` travel by position, so any names are safe; one that
    has the name of a result is replaced.
    """
    clash = {f.lower() for f in fields}
    docs = docs.drop(*[c for c in docs.columns if c.lower() in clash])
    at = [c.lower() for c in docs.columns].index(text_col.lower())
    inner = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    schema = T.StructType([*inner.schema.fields, *[T.StructField(f"r{i}", T._parse_datatype_string(t))
                                                   for i, t in enumerate(fields.values())]])

    kinds = [f.dataType for f in schema.fields[len(inner.columns):]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(k) for k in kinds]
        for b in small(batches):
            out = fn(as_bytes(b.column(at)))
            columns = list(b.columns)
            if new_text:
                columns[at] = pa.array(out[0], pa.binary()).cast(pa.string())
                out = out[1:]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, out, types)], names=schema.names)

    return inner.mapInArrow(run, schema).toDF(*docs.columns, *fields)


_MADE: dict[str, object] = {}


def once_per_worker(key: str, make: Callable[[], object]):
    """What ``make`` returns, kept while a Python worker goes on with the same job."""
    if key not in _MADE:
        _MADE.clear()
        _MADE[key] = make()
    return _MADE[key]


def column(df: DataFrame, name: str):
    """A column by name, dots and all."""
    return df[f"`{name}`"] if "." in name else F.col(name)
