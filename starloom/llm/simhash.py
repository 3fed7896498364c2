"""Near-duplicate documents by SimHash fingerprints and a Gray-order index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.arrow import as_bytes, column, small
from starloom.llm.links import Forest
from starloom.operators.graph import component_roots
from starloom.runtime import staged

BITS = 64
SEED = 42
#: Children per node of the index.
FANOUT = 8
#: Node pairs compared at once while the index is searched.
FRONT = 16384
#: A bucket of more fingerprints than this is searched by several tasks.
BUCKET_ROWS = 50_000


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """64-bit SimHash: each bit is set if more than half of the shingles' hashes set it."""
    words = text.lower().split()  # on bytes: A-Z only, and the six white-space characters
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    stops = ends[shingle - 1:] if len(words) > shingle else ends[-1:]
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(stops)]
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(stops), 65536):
        spans = zip(starts[i:i + 65536].tolist(), stops[i:i + 65536].tolist())
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in spans])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(stops)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``id`` and ``code``, the fingerprint as a signed long, of every row."""
    slim = docs.select(column(docs, id_col).alias("id"), column(docs, text_col).alias("text"))
    schema = T.StructType([slim.schema["id"], T.StructField("code", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small(batches):
            codes = np.array([fingerprint(t, shingle) for t in as_bytes(b.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(codes.view(np.int64))], names=schema.names)

    return slim.mapInArrow(run, schema)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchy over fingerprints in Gray order, one root per group.

    Consecutive fingerprints share many bits.  A node keeps the bits that all
    codes below it have in common, as the AND and the OR of those codes: where
    the two agree, the bit is shared.  Two nodes differ at least in the shared
    bits of both that are unequal, and at most in those plus all others, so a
    pair of whole groups is dropped or linked without looking below it.
    """

    def __init__(self, groups: np.ndarray, codes: np.ndarray):
        order = np.lexsort((gray_rank(codes), groups))
        self.order, codes, groups = order, codes[order], groups[order]
        self.levels = [(codes, codes, np.arange(len(codes) + 1))]
        while True:
            first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
            if len(first) == len(groups):
                break
            place = np.arange(len(groups)) - np.repeat(first, np.diff(np.r_[first, len(groups)]))
            starts = np.flatnonzero(place % FANOUT == 0)
            every, some, _ = self.levels[-1]
            self.levels.append((np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts),
                                np.r_[starts, len(groups)]))
            groups = groups[starts]

    def link(self, distance: int) -> np.ndarray:
        """For each code, a representative of the codes it reaches in its group by steps of up to ``distance`` bits."""
        top = len(self.levels) - 1
        roots = np.arange(len(self.levels[top][0]))
        forest = Forest(len(self.levels[0][0]))
        stack = [(top, roots, roots)]
        while stack:
            level, left, right = stack.pop()
            if len(left) > FRONT:
                stack += [(level, left[i:i + FRONT], right[i:i + FRONT]) for i in range(0, len(left), FRONT)]
                continue
            every, some, _ = self.levels[level]
            free = (every[left] ^ some[left]) | (every[right] ^ some[right])
            apart = np.bitwise_count((every[left] ^ every[right]) & ~free)
            near = apart <= distance
            whole = near & (apart + np.bitwise_count(free) <= distance)
            if whole.any():
                self._join_whole(forest, level, left[whole], right[whole])
            near &= ~whole
            if level and near.any():
                stack.append((level - 1, *self._children(level, left[near], right[near])))
        out = np.empty(len(self.order), np.int64)
        out[self.order] = self.order[forest.roots()]
        return out

    def _leaves(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start, stop = nodes, nodes + 1
        for k in range(level, 0, -1):
            bounds = self.levels[k][2]
            start, stop = bounds[start], bounds[stop]
        return start, stop

    def _join_whole(self, forest: Forest, level: int, left: np.ndarray, right: np.ndarray) -> None:
        (a, a_end), (b, b_end) = self._leaves(level, left), self._leaves(level, right)
        forest.join(a, b)
        for start, stop in ((a, a_end), (b, b_end)):
            size = stop - start
            if size.max() > 1:
                first = np.repeat(start, size)
                forest.join(first, first + np.arange(len(first)) - np.repeat(np.cumsum(size) - size, size))

    def _children(self, level: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bounds = self.levels[level][2]
        step = np.arange(FANOUT)
        a = (bounds[left][:, None] + step)[:, :, None]
        b = (bounds[right][:, None] + step)[:, None, :]
        fits = (a < bounds[left + 1][:, None, None]) & (b < bounds[right + 1][:, None, None])
        fits &= (left != right)[:, None, None] | (a <= b)
        a, b = np.broadcast_arrays(a, b)
        return a[fits], b[fits]


def _search(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Index each bucket of a task's sorted rows as soon as all its rows are there."""
    bucket, codes = np.empty(0, np.int64), np.empty(0, np.uint64)

    def links(groups: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        root = GrayIndex(groups, values).link(distance)
        moved = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(values[moved].view(np.int64)),
                                           pa.array(values[root[moved]].view(np.int64))], names=["a", "b"])

    for b in batches:
        bucket = np.concatenate([bucket, b.column(0).to_numpy()])
        codes = np.concatenate([codes, b.column(1).to_numpy().view(np.uint64)])
        done = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
        if done:
            yield links(bucket[:done], codes[:done])
            bucket, codes = bucket[done:], codes[done:]
    if len(bucket):
        yield links(bucket, codes)


def similar_codes(codes: DataFrame, distance: int = 4, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``code`` values at most ``distance`` bits apart.

    Two such codes agree in at least one of ``distance + 1`` blocks of bits, so
    every code goes to one bucket per block and each bucket is searched by its
    own Gray-order index.  The links of a bucket are a forest: never more than
    its codes, even if all are alike.  Buckets of over ``bucket_rows`` codes are
    cut into parts by hash, and each pair of parts is searched by its own task.
    """
    blocks = distance + 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    width = max(b - a for a, b in zip(edges, edges[1:]))
    keys = [F.shiftrightunsigned("code", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) + F.lit(i << width)
            for i, (a, b) in enumerate(zip(edges, edges[1:]))]
    rows = codes.select("code", F.explode(F.array(*keys)).alias("bucket"))
    # One row at most per bucket, of which there are (distance + 1) * 2 ** width: 40,960 for 4 bits.
    large = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > bucket_rows).select(
        "bucket", F.ceil(2 * F.col("n") / bucket_rows).cast("int").alias("parts"))
    rows = rows.join(F.broadcast(large) if width <= 16 else large, "bucket", "left")
    part = F.pmod(F.xxhash64("code"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != part)
    pairs = F.transform(others, lambda p: F.least(p, part) * F.col("parts") + F.greatest(p, part) + 1)
    rows = rows.select("code", "bucket", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0)))
                                                   .otherwise(pairs)).alias("pair"))
    rows = rows.select(F.xxhash64("bucket", "pair").alias("bucket"), "code")
    rows = rows.repartition("bucket").sortWithinPartitions("bucket")
    return rows.mapInArrow(lambda batches: _search(batches, distance), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    distance: int = 4) -> DataFrame:
    """``id``, ``code`` and ``component_id`` of every document.

    Words are runs of non-white-space with A-Z in lower case; a document's
    fingerprint comes from all its runs of ``shingle`` words, or from all its
    words if there are fewer.  Documents whose fingerprints differ in up to
    ``distance`` bits are linked, and ``component_id`` is the smallest id that
    a document reaches through links, itself included.

    Null, empty and blank texts have fingerprint 0 and link like any other.
    Rows with a repeated id stay, each with its own fingerprint; a null id never
    names a component unless the component holds no other.  An empty table
    gives an empty table.
    """
    codes = staged(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    least = codes.groupBy("code").agg(F.min("id").alias("least"))
    roots = component_roots(similar_codes(least.select("code"), distance))
    groups = least.join(roots.withColumnRenamed("node", "code"), "code", "left").select(
        "code", "least", F.coalesce("root", "code").alias("root"))
    named = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    members = groups.join(named, "root").select("code", "component_id")
    return codes.join(members, "code").select("id", "code", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                         distance: int = 4) -> DataFrame:
    """``docs`` with the document of the smallest id from each group of near duplicates.

    Rows that repeat an id all stay or all go; rows without an id stay.
    """
    found = near_duplicates(docs, id_col, text_col, shingle, distance)
    gone = found.where(F.col("id") != F.col("component_id")).select(F.col("id").alias("__gone")).distinct()
    return docs.join(gone, column(docs, id_col) == F.col("__gone"), "left_anti")
