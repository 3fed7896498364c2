"""Ranked search of documents by the words they share with queries.

A document matters to a set of queries only through the words that occur in
some query, how often it has each, and its length.  Documents that agree in
these form a class: it is scored once, and its members, in order of id, share
the score.  Scores are integers, so that equal documents tie exactly on any cluster.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.arrow import as_bytes, column, once_per_worker, small
from starloom.runtime import staged

#: Bytes of query text that are searched at a time; more queries go in several passes over the documents.
QUERY_BYTES = 4 << 20
#: Scores of classes by query that a task works out at a time.
_CELLS = 1 << 22
#: A-Z in lower case; ASCII other than letters and digits parts words.
_TABLE = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def words(text: bytes) -> list[bytes]:
    return text.translate(_TABLE).split()


class Queries(NamedTuple):
    """A set of queries by word: ``items[start[w]:start[w + 1]]`` are the places in ``ids`` of those with word ``w``."""

    ids: list
    vocabulary: dict[bytes, int]
    start: np.ndarray
    items: np.ndarray


def query_index(rows: list[tuple[object, str | None]]) -> Queries:
    """Rows of one id make up one query."""
    terms: dict[object, set[bytes]] = {}
    for key, text in rows:
        terms.setdefault(key, set()).update(words((text or "").encode()))
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*terms.values())))}
    pairs = np.array(sorted((vocabulary[w], i) for i, found in enumerate(terms.values()) for w in found),
                     np.int64).reshape(-1, 2)
    return Queries(list(terms), vocabulary, np.searchsorted(pairs[:, 0], np.arange(len(vocabulary) + 1)), pairs[:, 1])


def bags(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n`` (words of the whole text) and how often each vocabulary word occurs: ``terms``, ascending, and ``tfs``."""
    job, shared = uuid4().hex, docs.sparkSession.sparkContext.broadcast(vocabulary)
    slim = docs.select(column(docs, id_col).cast("long").alias("id"), column(docs, text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = once_per_worker(job, lambda: shared.value).get
        for b in small(batches):
            sizes, terms, tfs = [], [], []
            for text in as_bytes(b.column(1)):
                found = words(text)
                counts = Counter(map(place, found))
                counts.pop(None, None)
                known = sorted(counts)
                sizes.append(len(found))
                terms.append(known)
                tfs.append([counts[t] for t in known])
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(tfs, pa.list_(pa.int32()))], names=["id", "n", "terms", "tfs"])

    return slim.mapInArrow(run, "id long, n long, terms array<int>, tfs array<int>")


def classes(found: DataFrame, members: int) -> DataFrame:
    """One row for all documents with the same ``terms``, ``tfs`` and ``m``, with the ``members`` smallest ids.

    Rows are dealt by a hash and told apart by their values.  No more than
    ``members`` rows of a class leave a task, however many it has there.
    """
    same = ["key", "terms", "tfs", "m"]
    place = F.row_number().over(Window.partitionBy(*same).orderBy("id"))
    first = found.select("id", F.xxhash64("terms", "tfs", "m").alias("key"), *same[1:]).withColumn("place", place)
    return first.where(F.col("place") <= members).groupBy(*same).agg(F.sort_array(F.collect_list("id")).alias("ids"))


def _best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each query, ties to the smaller document."""
    order = np.lexsort((doc, -score, item))
    item, score, doc = item[order], score[order], doc[order]
    kept = np.arange(len(item)) - np.searchsorted(item, item) < k
    return item[kept], score[kept], doc[kept]


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one range after the other."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.diff(lists.offsets.to_numpy())


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text", length_share: int = 90,
           saturation: int = 8) -> DataFrame:
    """The ``k`` best documents of each query: ``query_id``, ``rank`` (from 1), ``id`` and ``score``.

    A word is a run of ASCII letters and digits and of any other characters, A-Z
    in lower case.  A query's words count once each, the more the rarer they are
    and the oftener the document has them; ``saturation`` (in tenths) says how
    soon more of the same stops to count, and ``length_share`` (per cent) how far
    long documents need more of them.  Only scores above 0 rank; equal scores go
    by ascending id.

    Query rows that share an id are one query.  Null and empty texts hold no
    words.  Documents with a null id count in the statistics but are never
    found; of those that share an id, each is found for itself.  Ids must be integers.
    """
    spark = docs.sparkSession
    rows = queries.select(column(queries, query_id_col).alias("query_id"), column(queries, query_text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // QUERY_BYTES) or 1
    out = None
    for i in range(passes):
        part = rows.where(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == i)
        found = _search(docs, query_index([tuple(r) for r in part.collect()]), rows.schema["query_id"].dataType, k, id_col,
                        text_col, length_share, saturation)
        out = found if out is None else out.unionByName(found)
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return out.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")


def _search(docs: DataFrame, queries: Queries, id_type: T.DataType, k: int, id_col: str, text_col: str,
            length_share: int, saturation: int) -> DataFrame:
    """``query_id``, ``id`` and ``score`` of each task's best documents."""
    spark = docs.sparkSession
    schema = T.StructType([T.StructField("query_id", id_type), T.StructField("id", T.LongType()),
                           T.StructField("score", T.LongType())])
    found = staged(bags(docs, queries.vocabulary, id_col, text_col), "word-bags")
    total = found.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    n_docs, n_words = total[0], total[1] or 0
    weight = np.zeros(len(queries.vocabulary), np.int64)
    for r in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight[r.term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["count"] + 1)))
    if not n_words:
        return spark.createDataFrame([], schema)
    m = F.expr(f"{100 - length_share}L + ({length_share}L * n * {n_docs}L) div {n_words}L")
    told_apart = classes(found.where("id is not null and size(terms) > 0").withColumn("m", m), k)
    job, shared = uuid4().hex, spark.sparkContext.broadcast((queries, weight))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        (ids, _, start, items), weight = once_per_worker(job, lambda: shared.value)
        width = np.diff(start)
        best = (np.zeros(0, np.int64),) * 3
        least = np.ones(len(ids), np.int64)  # the score that a document needs to be among the best
        for b in small(batches, max(1, min(512, _CELLS // max(len(items), 1)))):
            (term, size), (tf, _), (doc, members) = (_flat(b.column(c)) for c in ("terms", "tfs", "ids"))
            row = np.repeat(np.arange(b.num_rows), size)
            length = b.column("m").to_numpy()[row]
            worth = weight[term] * (1_000_000_000 * tf // (1000 * tf + saturation * length))
            cells = np.zeros(b.num_rows * len(ids), np.int64)
            np.add.at(cells, np.repeat(row * len(ids), width[term]) + items[_ranges(start[term], width[term])],
                      np.repeat(worth, width[term]))
            score = cells.reshape(b.num_rows, len(ids))
            if b.num_rows > k:
                least = np.maximum(least, np.partition(score, -k, axis=0)[-k])
            row, item = np.nonzero(score >= least)
            first = np.cumsum(members) - members
            best = _best(*(np.concatenate([held, new]) for held, new in zip(best, (
                np.repeat(item, members[row]), np.repeat(score[row, item], members[row]),
                doc[_ranges(first[row], members[row])]))), k)
            full = np.flatnonzero(np.bincount(best[0], minlength=len(ids)) == k)
            least[full] = np.maximum(least[full], best[1][np.searchsorted(best[0], full, "right") - 1])
        item, score, doc = best
        yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i in item], to_arrow_type(id_type)), pa.array(doc),
                                          pa.array(score)], names=schema.names)

    return told_apart.select("terms", "tfs", "m", "ids").mapInArrow(run, schema)
