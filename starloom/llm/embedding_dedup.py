"""Near-duplicate embeddings by an exact subspace pigeonhole join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow import column
from starloom.llm.links import Forest
from starloom.llm.vectors import matrix, unit, usable
from starloom.operators.graph import component_roots
from starloom.runtime import staged

BLOCKS = 4
#: Most vectors of one side of a task.
TILE_ROWS = 16_384
#: Rotated components are whole numbers of this fraction of 1, so that sums of
#: their products are exact in single precision and every task agrees on them.
SCALE = 1024
STEP = 2048


def _rotated(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors turned by a fixed random rotation, which spreads any direction over all blocks."""
    d = vectors.shape[1]
    turn = np.linalg.qr(np.random.default_rng(d).standard_normal((d, d)))[0]
    return np.rint(unit(vectors) @ turn * SCALE).astype(np.int16)


def _bounds(d: int, blocks: int) -> list[int]:
    blocks = min(blocks, d)
    return [d * i // blocks for i in range(blocks + 1)]


def _budget(width: int, d: int, min_cosine: float) -> int:
    """Largest squared distance within a block of ``width`` of ``d`` components that can hold a link.

    Vectors of cosine c lie 2 - 2c apart, squared.  In some block they are no
    further apart than its share of that; rounding adds one unit a component.
    """
    return int((np.sqrt((2 - 2 * min_cosine) * width / d) * SCALE + np.sqrt(width) + 1e-6) ** 2)


def _slab(codes: np.ndarray, block: int, blocks: int, min_cosine: float) -> np.ndarray:
    """Range of a block's first component, as wide as its budget: links never skip a slab."""
    d = codes.shape[1]
    cut = _bounds(d, blocks)
    width = int(np.sqrt(_budget(cut[block + 1] - cut[block], d, min_cosine))) + 1
    return codes[:, cut[block]].astype(np.int64) // width


def _linked(left: tuple, right: tuple, same: bool, block: int, blocks: int, min_cosine: float,
            forest: Forest, links: np.ndarray, offset: int) -> None:
    """Adds the links between two tiles whose first cheap block is ``block``; ``links`` counts rows at the other end."""
    (codes_a, units_a, n_a), (codes_b, units_b, n_b) = left, right
    cut = _bounds(codes_a.shape[1], blocks)

    def near(b: int, i: slice, j: slice) -> np.ndarray:
        x, y = (c[s, cut[b]:cut[b + 1]].astype(np.float32) for c, s in ((codes_a, i), (codes_b, j)))
        xx, yy = (np.einsum("ij,ij->i", v, v)[:, None] for v in (x, y))
        one = np.ones_like
        apart = np.hstack([-2 * x, xx, one(xx)]) @ np.hstack([y, one(yy), yy]).T
        return apart <= _budget(cut[b + 1] - cut[b], codes_a.shape[1], min_cosine)

    for i0 in range(0, len(n_a), STEP):
        for j0 in range(i0 if same else 0, len(n_b), STEP):
            i, j = slice(i0, i0 + STEP), slice(j0, j0 + STEP)
            found = near(block, i, j)
            if same and i0 == j0:
                found = np.triu(found, 1)
            if not found.any():
                continue
            for earlier in range(block):
                found &= ~near(earlier, i, j)
            rows, cols = np.flatnonzero(found.any(1)), np.flatnonzero(found.any(0))
            if not len(rows):
                continue
            found = found[np.ix_(rows, cols)] & (units_a[i][rows] @ units_b[j][cols].T >= min_cosine)
            links[i0 + rows] += found @ n_b[j][cols]
            links[offset + j0 + cols] += n_a[i][rows] @ found
            a, b = np.nonzero(found)
            forest.join(i0 + rows[a], offset + j0 + cols[b])


def _join_task(table: pa.Table, blocks: int, min_cosine: float) -> pa.Table:
    ids, n = table["id"].to_numpy(), table["n"].to_numpy().astype(np.float64)
    side, block = table["side"].to_numpy(), int(table["block"][0].as_py())
    order = np.lexsort((ids, side))
    table, ids, n, split = table.take(pa.array(order)), ids[order], n[order], int((side == 0).sum())
    codes, units = matrix(table["codes"]), unit(matrix(table["vector"]))
    forest, links = Forest(len(ids)), np.zeros(len(ids))
    tile = lambda s: (codes[s], units[s], n[s])
    if bool(table["same"][0].as_py()) and split == len(ids):
        _linked(tile(slice(None)), tile(slice(None)), True, block, blocks, min_cosine, forest, links, 0)
    elif 0 < split < len(ids):
        _linked(tile(slice(split)), tile(slice(split, None)), False, block, blocks, min_cosine, forest, links, split)
    some = np.flatnonzero(links)
    return pa.table({"id": ids[some], "links": links[some].astype(np.int64), "root": ids[forest.roots()[some]]})


def near_duplicate_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           min_cosine: float = 0.9, blocks: int = BLOCKS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """``id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Rows link if the cosine of their vectors is at least ``min_cosine``.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id reachable through links, itself included, and ``kept`` marks
    the rows that have that id.

    Equal vectors are compared once.  Rotated vectors are split into
    ``blocks``; two linked vectors are close in at least one of them, so each
    block is joined by range over slabs of its first component, and what is
    close there is verified on the original vectors, in the first such block
    only.  Tasks return counts and a forest, never pairs; slabs of more than
    ``tile_rows`` vectors are cut into tiles that are joined pair by pair.

    Vectors that are null, empty, zero or hold a null or non-finite component
    link with nothing, nor do vectors of different length or rows without an id
    (these have no component and are kept).  Rows that repeat an id count as
    one item with all their links.  Columns keep no names from the input.
    """
    pairs = usable(rows, id_col, vector_col)
    distinct = pairs.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            size = b.column(0).value_lengths().to_numpy()
            for d in np.unique(size):
                part = b.take(pa.array(np.flatnonzero(size == d)))
                codes = _rotated(matrix(part.column(0)))
                slabs = np.column_stack([_slab(codes, k, blocks, min_cosine) for k in range(min(blocks, d))])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(codes)), pa.array(list(slabs))],
                                                 names=["vector", "id", "n", "codes", "slabs"])

    coded = staged(distinct.mapInArrow(code, "vector array<double>, id long, n long, codes array<short>, slabs array<long>"),
                   "rotated-vectors")
    each = coded.select("*", F.posexplode("slabs").alias("block", "slab"), F.size("vector").alias("d")).drop("slabs")
    # A component has under 2 / sqrt(2 - 2 * min_cosine) * sqrt(d) slabs, whatever the number of vectors.
    sizes = each.groupBy("d", "block", "slab").agg(F.ceil(F.count(F.lit(1)) / tile_rows).cast("int").alias("tiles"))
    for name, step in (("before", -1), ("after", 1)):
        sizes = sizes.join(sizes.select("d", "block", (F.col("slab") - step).alias("slab"), F.col("tiles").alias(name)),
                           ["d", "block", "slab"], "left")
    sizes = staged(sizes.fillna(0), "slab-sizes")
    tile = F.pmod(F.xxhash64("vector"), F.col("tiles")).cast("int")

    def to(count: str, make) -> F.Column:
        return F.when(F.col(count) > 0, F.transform(F.sequence(F.lit(0), F.col(count) - 1), make)).otherwise(F.array())

    def task(slab, same: bool, a, b, side) -> F.Column:
        return F.struct(slab.alias("slab"), F.lit(same).alias("same"), a.alias("a"), b.alias("b"),
                        side.cast("int").alias("side"))

    tasks = F.concat(
        to("tiles", lambda t: task(F.col("slab"), True, F.least(t, tile), F.greatest(t, tile), tile > t)),
        to("after", lambda t: task(F.col("slab"), False, tile, t, F.lit(0))),
        to("before", lambda t: task(F.col("slab") - 1, False, t, tile, F.lit(1))))
    dealt = each.join(F.broadcast(sizes), ["d", "block", "slab"]).select(
        "d", "block", "id", "n", "vector", "codes", F.explode(tasks).alias("task")).select("*", "task.*").drop("task")
    found = staged(dealt.groupBy("d", "block", "slab", "same", "a", "b").applyInArrow(
        lambda table: _join_task(table, blocks, min_cosine), "id long, links long, root long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = component_roots(found.select("id", "root")).withColumnRenamed("node", "id")
    members = pairs.join(distinct.select("vector", F.col("id").alias("first"), "n"), "vector").groupBy("id").agg(
        F.min("first").alias("first"), F.max("n").alias("n"))
    members = members.join(links.withColumnRenamed("id", "first"), "first", "left").join(
        roots.withColumnRenamed("id", "first"), "first", "left")
    members = members.select(F.col("id").alias("member"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"),
                             F.coalesce("root", "first").alias("root"))
    ids = rows.select(column(rows, id_col).cast("long").alias("id"))
    out = ids.join(members, F.col("id") == F.col("member"), "left")
    component = F.coalesce("root", "id")
    return out.select("id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      component.eqNullSafe(F.col("id")).alias("kept"))
