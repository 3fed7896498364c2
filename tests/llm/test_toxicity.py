import os

from starloom.llm.toxicity import score, train


def test_held_out_documents_and_their_worst_sentences(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{root}/documents.parquet").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    held_out = "crc32(cast(doc_id as string)) % 5 = 0"
    rows = score(docs.where(held_out), *train(docs.where(f"not ({held_out})"))).collect()
    toxic, clean = ([r.score >= 0.5 for r in rows if r.toxic == t] for t in (1, 0))
    assert sum(toxic) / len(toxic) > 0.88 and sum(clean) / len(clean) < 0.02


def test_labels_of_documents_locate_the_sentence(spark):
    # Made-up sentences; "vile" stands for any insult.
    calm = ["the sun is warm", "we walk home", "tea is ready", "rain fell today", "the cat sleeps"]
    rows = [(i, ". ".join([calm[i % 5], "you vile thing" if i % 3 == 0 else calm[(i + 1) % 5], calm[(i + 2) % 5]]), int(i % 3 == 0))
            for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train(df)
    odd = spark.createDataFrame([(None, None), (1, ""), (2, "?!"), (3, "tea is ready. You VILE thing! we walk home")],
                                "doc_id long, text string").selectExpr("*", "1 as Score")
    got = {r.doc_id: r for r in score(odd, *model).collect()}
    assert got[None].score == got[1].score == got[2].score == 0 and got[1].worst is None
    assert got[3].score > 0.5 and got[3].worst.sentence == 1
    assert score(odd.limit(0), *model).count() == 0
    assert score(odd, *train(df.limit(0))).where("score > 0.01").count() == 0
