import os

import numpy as np

from starloom.llm.neighbours import build_index, search


def exact(ids, vectors, queries, k):
    x = np.array(vectors, float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    out = {}
    for q in queries:
        cos = x @ x[ids.index(q)]
        out[q] = [i for _, i in sorted((-round(float(c), 12), i) for c, i in zip(cos, ids) if i != q)[:k]]
    return out


def test_recall_over_a_whole_table_is_at_least_nine_tenths(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    rows = df.select("vec_id", "embedding").collect()
    ids = [r.vec_id for r in rows]
    want = exact(ids, [r.embedding for r in rows], [i for i in ids if i % 50 == 0], 5)
    for options in ({}, {"shard_rows": 1000}):
        got = search(build_index(df, **options), df.where("vec_id % 50 = 0")).collect()
        assert sum(r.vec_id in want[r.query_id] for r in got) >= 0.9 * 5 * len(want)
        assert len(got) == 5 * len(want)


def test_copies_odd_vectors_and_few_candidates(spark):
    rows = [(i, [1.0, 0.0]) for i in range(10, 30)] + [(1, [0.0, 1.0]), (2, [1.0, 1.0]), (3, None), (4, [0.0, 0.0]),
                                                        (5, [float("nan"), 1.0]), (6, [1.0]), (None, [1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "0 as shard", "1 as d")
    got = {}
    for r in search(build_index(df), df).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got[12] == [10, 11, 13, 14, 15] and got[29] == [10, 11, 12, 13, 14]
    assert got[1] == [2, 10, 11, 12, 13] and got[2] == [1, 10, 11, 12, 13]
    assert set(got) == {1, 2, *range(10, 30)}
    assert search(build_index(df.limit(0)), df).count() == 0
