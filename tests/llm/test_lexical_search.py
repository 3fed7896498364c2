import math
import re
from collections import Counter

from starloom.llm import lexical_search
from starloom.llm.lexical_search import classes, search

WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def bag(text):
    return Counter(WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def brute(docs, queries, k):
    bags = [(i, bag(t)) for i, t in docs]
    n_docs, n_words = sum(1 for _, b in bags if b), sum(b.total() for _, b in bags)
    held = Counter(w for _, b in bags for w in b)
    asked = {}
    for i, t in queries:
        asked.setdefault(i, set()).update(bag(t))
    out = []
    for i, terms in asked.items():
        found = []
        for doc, b in bags:
            m = 10 + 90 * b.total() * n_docs // n_words if n_words else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1)))
                        * (10**9 * b[w] // (1000 * b[w] + 8 * m)) for w in terms if b[w])
            if score > 0 and doc is not None:
                found.append((-score, doc))
        out += [(i, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=str)


# Made-up texts: copies, ties, other scripts, a long one, nulls and repeated ids.
DOCS = [(i, "Red fox, red HEN") for i in range(40, 0, -1)] + [
    (100, "fox"), (101, "Fox!"), (102, "the_hen 7 Füchse"), (103, None), (104, ""), (105, "... !"), (106, "hen " * 5000 + "fox"),
    (None, "red fox"), (107, "owl"), (107, "owl owl"), (108, "狐 fox"), (-5, "owl")]
QUERIES = [(1, "red fox"), (2, "RED red hen"), (3, "nothing here"), (4, None), (5, "owl"), (5, "狐"), (None, "füchse 7")]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_matches_brute_force(spark, monkeypatch):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").repartition(7).selectExpr("*", "1 as n", "'x' as terms")
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    want = brute(DOCS, QUERIES, 4)
    assert rows(search(docs, queries, 4)) == want
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 20)  # several passes
    assert rows(search(docs, queries, 4)) == want


def test_batches_smaller_than_a_class_list_keep_the_best(spark, monkeypatch):
    docs = [(i, " ".join(["fox"] * (i % 7) + ["hen"] * (i % 5) + ["owl"] * (i % 3))) for i in range(400)]
    queries = [(1, "fox hen"), (2, "owl"), (3, "owl fox hen")]
    want = brute(docs, queries, 10)
    assert rows(search(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame(queries, "item_id long, text string"))) == want


def test_a_class_keeps_its_smallest_ids(spark):
    df = spark.createDataFrame([(i, [1, 2], [1, 1 + i % 2], 10) for i in range(1000)],
                               "id long, terms array<int>, tfs array<int>, m long")
    assert sorted(r.ids for r in classes(df, 3).collect()) == [[0, 2, 4], [1, 3, 5]]


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    assert search(docs.limit(0), queries).count() == search(docs, queries.limit(0)).count() == 0
    assert search(docs.limit(0), queries).columns == ["query_id", "rank", "id", "score"]
