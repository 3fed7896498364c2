"""Approximate nearest neighbours with robust-pruned directed graphs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.vectors import matrix, unit, usable
from starloom.runtime import bounded_broadcast, staged

#: Vectors of one graph, about.
SHARD_ROWS = 16_384
#: Edges that leave a vertex, at most.
DEGREE = 32
#: Vertices kept while a search walks the graph: when it is built, and when it is asked.
BUILD_WIDTH, SEARCH_WIDTH = 48, 96
#: How much nearer than the new edge a kept one must bring us to make it needless.
RELAX = 1.2
_BATCH, _EXPAND = 512, 4


def beam_search(vectors: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` vertices nearest to each query that a greedy walk from ``entry`` meets, nearest first; -1 fills up."""
    n, rows = len(vectors), np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, [entry, n]] = True
    beam = np.full((len(queries), width), n)
    near = np.full((len(queries), width), -np.inf, np.float32)
    beam[:, 0], near[:, 0] = entry, queries @ vectors[entry]
    done = np.ones((len(queries), width), bool)
    done[:, 0] = False
    while True:
        live = np.flatnonzero(~done.all(1))
        if not len(live):
            return np.where(beam == n, -1, beam)
        r = rows[live]
        next_up = np.argsort(done[live], axis=1, kind="stable")[:, :_EXPAND]  # the nearest not yet expanded
        fresh = np.where(done[r, next_up], n, beam[r, next_up])
        done[r, next_up] = True
        found = np.sort(edges[fresh].reshape(len(live), -1), axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = n
        found[seen[r, found]] = n
        seen[r, found] = True
        score = np.einsum("qd,qrd->qr", queries[live], vectors[np.minimum(found, n - 1)])
        score[found == n] = -np.inf
        all_near, all_ids = np.hstack([near[live], score]), np.hstack([beam[live], found])
        all_done = np.hstack([done[live], found == n])
        best = np.argsort(-all_near, axis=1, kind="stable")[:, :width]
        at = np.arange(len(live))[:, None]
        near[live], beam[live], done[live] = all_near[at, best], all_ids[at, best], all_done[at, best]


def prune(vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """Edges for each point: its nearest candidate first, then only those that no kept edge leads to anyway."""
    n = len(vectors)
    candidates = np.sort(np.where((candidates < 0) | (candidates == points[:, None]), n, candidates), axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = n
    x = vectors[np.minimum(candidates, n - 1)]
    far = 2 - 2 * np.einsum("pd,pcd->pc", vectors[points], x)
    far[candidates == n] = np.inf
    between = 2 - 2 * x @ x.transpose(0, 2, 1)
    out, at = np.full((len(points), degree), n), np.arange(len(points))
    for k in range(degree):
        best = far.argmin(1)
        left = np.isfinite(far[at, best])
        if not left.any():
            break
        out[left, k] = candidates[at, best][left]
        far[(relax ** 2 * between[at, best] <= far) & left[:, None]] = np.inf
        far[at, best] = np.inf
    return out


def build_graph(vectors: np.ndarray, degree: int = DEGREE, width: int = BUILD_WIDTH,
                relax: float = RELAX) -> tuple[np.ndarray, int]:
    """Edges (one row per vertex and one spare; the number of vertices fills up) and the vertex where searches start.

    Starts from random edges.  Twice over all vertices, the second time with the
    relaxed rule, a greedy search proposes neighbours, pruning keeps diverse
    ones, and each new edge is offered to its other end too.
    """
    n, rng = len(vectors), np.random.default_rng(len(vectors))
    edges = np.full((n + 1, degree), n)
    edges[:n, :min(degree, n)] = rng.integers(0, n, (n, min(degree, n)))
    entry = int((vectors @ vectors.mean(0)).argmax())
    for rule in (1.0, relax):
        order = rng.permutation(n)
        for i in range(0, n, _BATCH):
            points = order[i:i + _BATCH]
            met = beam_search(vectors, edges, entry, vectors[points], width)
            edges[points] = prune(vectors, points, np.hstack([met, edges[points]]), degree, rule)
            ends, starts = edges[points].ravel(), np.repeat(points, degree)
            order_back = np.argsort(ends, kind="stable")
            ends, starts = ends[order_back], starts[order_back]
            ends, starts = ends[ends < n], starts[ends < n]
            back, first, count = np.unique(ends, return_index=True, return_counts=True)
            offered = np.full((len(back), count.max(initial=0)), n)
            offered[np.repeat(np.arange(len(back)), count), np.arange(len(ends)) - np.repeat(first, count)] = starts
            for j in range(0, len(back), _BATCH):
                some = back[j:j + _BATCH]
                edges[some] = prune(vectors, some, np.hstack([edges[some], offered[j:j + _BATCH]]), degree, rule)
    return edges, entry


def build_index(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", copies: int = 6,
                shard_rows: int = SHARD_ROWS) -> DataFrame:
    """A table of graphs, one row per distinct vector: ``d``, ``shard``, ``place``, ``ids``, ``vector``, ``edges``, ``entry``.

    Every row is indexed.  Equal vectors share a vertex that names the
    ``copies`` smallest of their ids; as ties go to the smaller id, a search for
    fewer than ``copies`` neighbours never returns another.  Vectors are dealt
    to graphs of about ``shard_rows`` vertices by hash.
    """
    found = usable(rows, id_col, vector_col)
    first = Window.partitionBy("vector").orderBy("id")
    distinct = found.withColumn("k", F.row_number().over(first)).where(F.col("k") <= copies).groupBy("vector").agg(
        F.sort_array(F.collect_list("id")).alias("ids"))
    distinct = staged(distinct, "distinct-vectors")
    shards = -(-distinct.count() // shard_rows) or 1
    dealt = distinct.select(F.size("vector").alias("d"), F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard"),
                            "ids", "vector")

    def build(table: pa.Table) -> pa.Table:
        table = table.take(pa.array(np.argsort([x[0].as_py() for x in table["ids"]], kind="stable")))
        edges, entry = build_graph(unit(matrix(table["vector"])).astype(np.float32))
        n = len(table)
        return pa.table({"d": table["d"], "shard": table["shard"], "place": np.arange(n), "ids": table["ids"],
                         "vector": table["vector"], "edges": pa.array(list(edges[:n])), "entry": np.full(n, entry)})

    return staged(dealt.groupBy("d", "shard").applyInArrow(
        build, "d int, shard long, place long, ids array<long>, vector array<double>, edges array<long>, entry long"),
        "neighbour-graphs")


class _Graph:
    """One graph of the index, ready to be searched."""

    def __init__(self, rows: list[pa.RecordBatch]):
        table = pa.Table.from_batches(rows)
        self.exact = unit(matrix(table["vector"]))
        self.vectors, self.ids = self.exact.astype(np.float32), table["ids"].to_pylist()
        edges = matrix(table["edges"])
        self.edges = np.vstack([edges, np.full((1, edges.shape[1]), len(table))])
        self.entry = table["entry"][0].as_py()

    def nearest(self, names: np.ndarray, points: np.ndarray, k: int, width: int) -> pa.RecordBatch:
        """The ``k`` nearest found for each point; ``names`` are the ids that must not be their own neighbours."""
        asked, found, scores = [], [], []
        met = beam_search(self.vectors, self.edges, self.entry, points.astype(np.float32), width)
        for name, point, places in zip(names.tolist(), points, met):
            places = places[places >= 0][:2 * k + 2]
            cosines = np.minimum(self.exact[places] @ point, 1.0).tolist()
            best = sorted((-s, v) for s, p in zip(cosines, places) for v in self.ids[p] if v != name)[:k]
            asked += [name] * len(best)
            found += [v for _, v in best]
            scores += [-s for s, _ in best]
        return pa.RecordBatch.from_arrays([pa.array(asked, pa.int64()), pa.array(found, pa.int64()),
                                           pa.array(scores, pa.float64())], names=["query_id", "vec_id", "score"])


def _answers(batches: Iterator[pa.RecordBatch], k: int, width: int) -> Iterator[pa.RecordBatch]:
    """Answers to the queries that follow each graph's rows; holds one graph and one batch of queries at a time."""
    at, held, graph = None, [], None
    for batch in batches:
        keys = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("d", "shard", "asks")])
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            part, place = batch.slice(start, end - start), tuple(keys[start, :2])
            if place != at:
                at, held, graph = place, [], None
            if not keys[start, 2]:
                held.append(part)
                continue
            if held:
                held, graph = [], _Graph(held)
            for i in range(0, len(part) if graph else 0, _BATCH):
                some = part.slice(i, _BATCH)
                yield graph.nearest(some.column("place").to_numpy(), unit(matrix(some.column("vector"))), k, width)


def search(index: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5,
           width: int = SEARCH_WIDTH) -> DataFrame:
    """The ``k`` nearest found for each query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Nearness is the cosine in double precision, ties go to the smaller id, and
    an id is never its own neighbour.  Each graph travels to one task, however
    many queries there are; behind it come all queries of its vector length, in
    batches.  A graph returns ``k`` rows a query, and the best over all graphs
    remain.  ``index`` must hold more than ``k`` copies.

    Queries whose id is null or whose vector cannot be compared get no rows;
    those that repeat an id are searched once per distinct id, by one of its
    vectors.  Where fewer than ``k`` others exist, fewer rows come back.
    """
    asked = usable(queries, id_col, vector_col).groupBy("id").agg(F.min("vector").alias("vector"))
    # One row per length of vector, with the number of its graphs.
    graphs, _ = bounded_broadcast(index.groupBy("d").agg(F.max("shard").alias("last")))
    asked = asked.withColumn("d", F.size("vector")).join(graphs, "d").select(
        "d", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("shard"), F.lit(True).alias("asks"),
        F.col("id").alias("place"), "vector")
    rows = index.withColumn("asks", F.lit(False)).unionByName(asked, allowMissingColumns=True)
    met = rows.repartition("d", "shard").sortWithinPartitions("d", "shard", "asks", "place").mapInArrow(
        lambda batches: _answers(batches, k, width), "query_id long, vec_id long, score double")
    met = met.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
