"""Removal of lines that many documents share, such as menus and notices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.arrow import WHITE_SPACE, as_bytes, column, small
from starloom.runtime import bounded_broadcast, staged


def _keys(text: bytes, min_chars: int) -> list[bytes | None]:
    """128-bit hash of each line's normalised form; None for a line too short to count."""
    out: list[bytes | None] = []
    for line in text.lower().split(b"\n"):  # bytes.lower() changes A-Z only
        key = line.strip(WHITE_SPACE)
        long_enough = len(key) >= min_chars and (
            len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars)
        out.append(xxhash.xxh3_128_digest(key) if long_enough else None)
    return out


def shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 3,
                 min_chars: int = 20) -> DataFrame:
    """Lines to drop, as ``id``, ``hi`` and ``lo`` (the halves of the line's hash).

    Only hashes leave the scan.  Each document gives a line once, so counting
    rows counts documents; counts are combined before the shuffle, and a line
    that a third of all documents hold costs one row per task there.  Common lines
    are staged, so that their holders are found by a join of its own: without a
    shuffle if the lines are few enough to broadcast, else in one that can be split.
    """
    slim = docs.select(column(docs, id_col).alias("id"), column(docs, text_col).alias("text"))
    schema = T.StructType([slim.schema["id"], T.StructField("hi", T.LongType()), T.StructField("lo", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small(batches):
            found = [set(_keys(t, min_chars)) - {None} for t in as_bytes(b.column(1))]
            halves = np.frombuffer(b"".join(k for keys in found for k in keys), "<i8").reshape(-1, 2)
            rows = np.repeat(np.arange(len(found)), [len(keys) for keys in found])
            yield pa.RecordBatch.from_arrays(
                [b.column(0).take(pa.array(rows)), *(pa.array(np.ascontiguousarray(halves[:, i])) for i in (0, 1))],
                names=schema.names)

    lines = slim.mapInArrow(run, schema)
    common = lines.groupBy("hi", "lo").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("keeper")).where(
        F.col("n") >= min_docs)
    common, _ = bounded_broadcast(staged(common.select("hi", "lo", "keeper"), "common-lines"))
    return lines.join(common, ["hi", "lo"]).where(~F.col("id").eqNullSafe(F.col("keeper"))).select("id", "hi", "lo")


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 3,
                      min_chars: int = 20) -> DataFrame:
    """``docs`` without the lines that ``min_docs`` or more documents hold.

    Lines end at \\n.  They are compared without surrounding white space and
    with A-Z in lower case; those of fewer than ``min_chars`` characters always
    stay.  The document with the largest id that holds a shared line keeps it.
    Adds ``n_lines`` (before dropping) and ``n_dropped``; the text is what
    remains, in order, joined by \\n.

    A null or empty text is one empty line and comes back as the empty text.
    Rows that repeat an id count as documents of their own but drop the same
    lines.  A null id ranks below all others.  An empty table gives an empty
    table, and columns named like the results are replaced.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ("n_lines", "n_dropped")])
    names = docs.columns
    lower = [c.lower() for c in names]
    id_at, text_at = lower.index(id_col.lower()), lower.index(text_col.lower())
    drops = shared_lines(docs, id_col, text_col, min_docs, min_chars).groupBy("id").agg(
        F.collect_set(F.struct("hi", "lo")).alias("drops"))
    inner = docs.toDF(*[f"c{i}" for i in range(len(names))])
    joined = inner.join(drops, F.col(f"c{id_at}").eqNullSafe(F.col("id")), "left").drop("id")
    schema = T.StructType([*inner.schema.fields, T.StructField("n_lines", T.LongType()),
                           T.StructField("n_dropped", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small(batches):
            texts, before, dropped = [], [], []
            lists = b.column(len(names))
            flat = lists.flatten()
            halves = np.column_stack([flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1)]).astype("<i8")
            ends = np.cumsum([len(x) if x.is_valid else 0 for x in lists])
            for text, lo, hi in zip(as_bytes(b.column(text_at)), [0, *ends[:-1]], ends):
                lines = text.split(b"\n")
                kept = lines
                if hi > lo:
                    raw = halves[lo:hi].tobytes()
                    gone = {raw[i:i + 16] for i in range(0, len(raw), 16)}
                    kept = [x for x, key in zip(lines, _keys(text, min_chars)) if key not in gone]
                texts.append(b"\n".join(kept))
                before.append(len(lines))
                dropped.append(len(lines) - len(kept))
            columns = list(b.columns[:len(names)])
            columns[text_at] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(before, pa.int64()), pa.array(dropped, pa.int64())],
                                             names=schema.names)

    return joined.mapInArrow(run, schema).toDF(*names, "n_lines", "n_dropped")
