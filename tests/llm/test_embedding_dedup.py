import numpy as np

from starloom.llm.embedding_dedup import near_duplicate_vectors


def brute(rows, least=0.9):
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    cos = lambda a, b: len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= least
    near = {i: {j for j in good if j != i and i in good and cos(good[i], good[j])} for i, _ in rows}
    out = {}
    for i in near:
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(near[i]), min(seen), min(seen) == i)
    return out


def test_matches_brute_force_with_tiles_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 12))
    vectors = [(c + rng.standard_normal(12) * rng.choice([0.05, 0.3, 0.5])).tolist() for c in centres for _ in range(9)]
    vectors += [vectors[0]] * 5 + [[2 * x for x in vectors[0]], [0.0] * 12, None, [], [1.0, None], [float("nan")] * 12,
                                   [float("inf"), *vectors[1][1:]], [1.0, 2.0], [1.0, 2.1], [3.0], [-1.0]]
    rows = [(int(i), v) for i, v in zip(rng.permutation(len(vectors)), vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as n", "2 as slab")
    want = brute(rows)
    for blocks, tile_rows in ((4, 16384), (3, 40)):
        got = {r.id: (r.n_links, r.component_id, r.kept) for r in
               near_duplicate_vectors(df, blocks=blocks, tile_rows=tile_rows).collect()}
        assert got == want


def test_null_and_repeated_ids_and_an_empty_table(spark):
    df = spark.createDataFrame([(None, [1.0, 0.0]), (3, [1.0, 0.0]), (3, [1.0, 0.0]), (5, [1.0, 0.1])],
                               "vec_id long, embedding array<float>")
    got = sorted(near_duplicate_vectors(df).collect(), key=str)
    assert [(r.id, r.component_id, r.kept) for r in got] == [(3, 3, True), (3, 3, True), (5, 3, False), (None, None, True)]
    assert near_duplicate_vectors(df.limit(0)).count() == 0
