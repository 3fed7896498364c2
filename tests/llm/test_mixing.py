import random
import re

from pyspark.sql import functions as F

from starloom.llm.mixing import mix, mixed_documents, source_targets, words_taken


def brute_targets(sizes, most=3):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    stopped = {}
    while True:
        left = sum(sizes.values()) - sum(stopped.values())
        still = [s for s in order if s not in stopped]
        share = {s: left * weight[s] / sum(weight[x] for x in still) for s in still}
        over = {s: most * sizes[s] for s in still if share[s] > most * sizes[s]}
        if not over:
            return stopped | share
        stopped |= over


def test_targets_match_repeated_sharing(spark):
    rng = random.Random(1)
    for n in (1, 2, 7, 30):
        sizes = {f"s{i}": rng.choice([0, 3, 40, 500, 20000]) for i in range(n)} | {None: 11, "": 5}
        df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in source_targets(df).collect()}
        want = brute_targets(sizes)
        assert all(abs(got[s] - want[s]) < 1e-6 * max(1, want[s]) for s in sizes)


def test_mix_meets_targets_and_takes_blocks_in_order(spark):
    rng = random.Random(2)
    docs = [(i, " \n".join(["w"] * rng.choice([0, 1, 5, 60, 900])), rng.choice(["a", "a", "a", "b", "c", None]))
            for i in range(600)] + [(7, None, "a"), (7, "x y", "a"), (7, "x y", "a"), (None, "z", "b"), (900, "q " * 60000, "a")]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "1 as size", "2 as key")
    out = mix(df, slot_bits=10).withColumn("taken", words_taken())
    rows = out.collect()
    assert sorted((r.id or -1, r.size) for r in rows) == sorted(
        (i or -1, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, t, _ in docs)
    total = sum(r.size for r in rows)
    for s in {r.source for r in rows}:
        mine = [r for r in rows if r.source == s]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= total / 1024 + 1
        assert {r.source_size for r in mine} == {sum(r.size for r in mine)}
    assert all(r.taken <= 3 * r.size for r in rows)
    per_slot = out.select(F.explode("pieces").alias("p")).groupBy("p.slot").agg(F.sum("p.words").alias("n")).collect()
    assert max(r.n for r in per_slot) <= total / 1024 + 1
    again = {(r.id, r.place, r.taken) for r in mix(df.repartition(7), slot_bits=10).withColumn("taken", words_taken()).collect()}
    assert again == {(r.id, r.place, r.taken) for r in rows}


def test_whole_documents_repeat_with_the_mix(spark):
    docs = [(i, "one two three", "big") for i in range(90)] + [(100 + i, "one two three", "small") for i in range(10)]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    out = mixed_documents(df)
    assert out.columns == df.columns
    n = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    assert n["small"] == 30 and abs(n["big"] - 70) <= 1
    assert mixed_documents(df.limit(0)).count() == 0


def test_small_sources_meet_their_targets_however_few_slots_there_are(spark):
    docs = [(i, "w " * 5000, "large") for i in range(20)] + [(100 + i, "one two three", f"s{i}") for i in range(40)]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    by_source = mix(df, slot_bits=4).withColumn("taken", words_taken()).groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert len(by_source) == 41 and all(r.target > 0 and abs(r.taken - r.target) <= 0.5 for r in by_source)
    n = {r.source: r["count"] for r in mixed_documents(df, slot_bits=4).groupBy("source").count().collect()}
    assert n.pop("large") == 20 and set(n.values()) == {3} and len(n) == 40


def test_a_source_keeps_a_document_longer_than_twice_its_target(spark):
    docs = [(i, "w " * 100, f"s{i}") for i in range(3)]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    n = {r.source: r["count"] for r in mixed_documents(df, weights=(1, 9, 9)).groupBy("source").count().collect()}
    assert n["s0"] == 1 and n["s1"] >= 1 and n["s2"] >= 1
