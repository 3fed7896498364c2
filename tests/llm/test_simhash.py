import random
import re

import numpy as np
import xxhash

from starloom.llm.simhash import GrayIndex, drop_near_duplicates, fingerprint, near_duplicates, similar_codes
from starloom.operators.graph import component_roots


def slow_fingerprint(text, k=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def brute_components(codes, distance):
    codes = sorted(set(codes))
    group = {c: c for c in codes}
    for a in codes:
        for b in codes:
            if (a ^ b).bit_count() <= distance and group[a] != group[b]:
                lo, hi = sorted((group[a], group[b]))
                group = {k: lo if v == hi else v for k, v in group.items()}
    return group


def balls(rng, n, flips):
    """Random codes, each with close variants around it."""
    out = []
    for _ in range(n):
        c = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 9)):
            out.append(c)
            for _ in range(rng.randrange(flips + 1)):
                c ^= 1 << rng.randrange(64)
    return out


def test_fingerprints_of_odd_texts():
    for text in ["", " \n", "One", "one two THREE four", "a b c d e f g\x1fh É é " * 40, "x " * 70000]:
        assert fingerprint(text.encode()) == slow_fingerprint(text)


def test_spark_hashes_shingles_alike(spark):
    assert spark.sql("select xxhash64('a b c d')").first()[0] % 2**64 == xxhash.xxh64_intdigest(b"a b c d", 42)


def test_index_finds_the_components_of_a_brute_force_search():
    rng = random.Random(2)
    codes = list(set(balls(rng, 60, 5)))
    groups = np.array([c % 3 for c in codes])
    root = GrayIndex(groups, np.array(codes, np.uint64)).link(4)
    for g in range(3):
        mine = [i for i, c in enumerate(codes) if c % 3 == g]
        want = brute_components([codes[i] for i in mine], 4)
        assert len({root[i] for i in mine}) == len(set(want.values()))
        assert all(want[codes[i]] == want[codes[root[i]]] for i in mine)


def test_links_connect_all_close_codes_also_in_split_buckets(spark):
    codes = list(set(balls(random.Random(4), 80, 5)) | {7 ^ (1 << i) for i in range(40)})
    want = brute_components(codes, 4)
    signed = [(c - (1 << 64) if c >> 63 else c,) for c in codes]
    df = spark.createDataFrame(signed, "code long")
    for rows in (50_000, 10):
        roots = {r.node % 2**64: r.root % 2**64 for r in component_roots(similar_codes(df, 4, rows)).collect()}
        sets = {}
        for c in codes:
            sets.setdefault(roots.get(c, c), set()).add(want[c])
        assert all(len(s) == 1 for s in sets.values()) and len(sets) == len(set(want.values()))


def test_near_duplicates_over_odd_rows(spark):
    rng = random.Random(1)
    base = [f"w{rng.randrange(5000)}" for _ in range(400)]
    near = [*base[:200], "changed", *base[201:]]
    rows = [(5, " ".join(base)), (3, " ".join(near)), (8, " ".join(base).upper()), (9, None), (2, ""), (7, "\n"),
            (4, "alone here"), (None, "no id at all"), (6, " ".join(f"v{i}" for i in range(90_000)))]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as code", "2 as id")
    got = near_duplicates(df).collect()
    codes = {i: slow_fingerprint(t) for i, t in rows if i != 6}
    want = brute_components(codes.values(), 4)
    for r in got:
        if r.id != 6:
            assert r.code % 2**64 == codes[r.id]
            group = [i for i, c in codes.items() if want[c] == want[codes[r.id]] and i is not None]
            assert r.component_id == min(group, default=None)
    kept = drop_near_duplicates(df)
    assert kept.columns == ["doc_id", "text", "code", "id"]
    assert {r.doc_id for r in kept.collect()} == {3, 2, 4, None, 6}
    assert near_duplicates(df.limit(0)).count() == 0
