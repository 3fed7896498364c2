import os

from starloom.llm.quality import score, train


def test_held_out_pages_and_odd_rows(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    seen, held = labels.where("crc32(cast(doc_id as string)) % 3 > 0"), labels.where("crc32(cast(doc_id as string)) % 3 = 0")
    model = train(docs, seen)
    rows = score(docs.join(held, "doc_id"), model).selectExpr("quality", "int(quality_score >= 0.5) as said").collect()
    good = [r.said for r in rows if r.quality == 1]
    bad = [r.said for r in rows if r.quality == 0]
    assert sum(good) / len(good) > 0.98 and sum(bad) / len(bad) < 0.1
    odd = spark.createDataFrame([(None, None, None, None), (1, "", "en", "new"), (1, "x " * 50_000, None, "src1")],
                                "doc_id long, text string, lang string, source string").selectExpr("*", "3 as QUALITY_score")
    out = score(odd, model)
    assert out.columns == ["doc_id", "text", "lang", "source", "quality_score"]
    assert all(0 <= r.quality_score <= 1 for r in out.collect())
    assert score(odd.limit(0), model).count() == 0


def test_without_labels_every_page_gets_the_same_even_chance(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "s"), (2, "c", "en", "t")], "doc_id long, text string, lang string, source string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.quality_score for r in score(docs, train(docs, none)).collect()} == {0.5}
    assert {r.quality_score for r in score(docs, train(docs.limit(0), none)).collect()} == {0.5}
