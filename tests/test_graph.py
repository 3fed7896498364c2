import random

from starloom.operators.graph import component_roots, linked_components


def brute_roots(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        lo, hi = sorted((find(a), find(b)))
        root[hi] = lo
    return {x: find(x) for x in list(root) if find(x) != x}


def test_component_roots_match_a_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(7, 7), (500, 3), (500, 3)]
    df = spark.createDataFrame([*edges, (None, 4), (9, None)], "a long, b long")
    got = {r.node: r.root for r in component_roots(df).collect()}
    assert got == brute_roots(edges)


def test_no_edges_give_no_roots(spark):
    assert component_roots(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_chain_of_a_thousand_projects_is_one_component(spark):
    # Project i shares person i with project i+1: the longest possible chain.
    order = list(range(1000))
    random.Random(3).shuffle(order)
    rows = [("c", f"p{order[i + k]:04d}", f"person{i}") for i in range(999) for k in (0, 1)]
    out = linked_components(spark.createDataFrame(rows, "client string, project string, name string"),
                            ["client", "project"], "name")
    got = out.collect()
    assert len(got) == 1000
    assert {(r.label.project, r.component_size) for r in got} == {("p0000", 1000)}
