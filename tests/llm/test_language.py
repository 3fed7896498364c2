import os
from collections import Counter

import numpy as np
import pyspark.sql.functions as F

from starloom.llm import language
from starloom.llm.language import groups, identify, letters, train


def brute_groups(text):
    found = Counter()
    for word in "".join(c.lower() if c.isalpha() else " " for c in text).split():
        word = f" {word} "
        found.update(word[i:i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1) if word[i:i + n] != " ")
    return found


def spelled(code):
    return "".join(chr(c) for c in (code >> 42, code >> 21 & 0x1FFFFF, code & 0x1FFFFF) if c)


def test_groups_match_brute_force_in_pieces_of_any_size(monkeypatch):
    texts = ["", "a", "Ab c", "é1É, 漢字!  xyz", "it's\n\nfine 🦊 ok " * 5]
    for piece in (1, 2, 3, 7, 1 << 20):
        monkeypatch.setattr(language, "_PIECE", piece)
        for t in texts:
            got = {spelled(int(g)): int(n) for g, n in zip(*groups(letters(t.encode())))}
            assert got == brute_groups(t), (piece, t)


def brute_identify(profiles, text, size):
    ranked = sorted((-n, [ord(c) for c in g][::1], g) for g, n in brute_groups(text).items())
    own = [g for _, _, g in sorted(ranked, key=lambda r: (r[0], int("".join(f"{ord(c):021b}" for c in r[2]), 2)))][:size]
    off = {}
    for lang, codes in profiles.items():
        place = {spelled(int(c)): i for i, c in enumerate(codes)}
        off[lang] = sum(abs(place[g] - i) if g in place else size for i, g in enumerate(own)) / (size * len(own))
    return min(off.items(), key=lambda x: (x[1], x[0]))


def test_odd_texts_match_brute_force(spark):
    taught = spark.createDataFrame(
        [("the cat and the dog", "en"), ("the end", "en"), ("le chat et le chien", "fr"), ("der Hund und die Katze", "de"),
         (None, "en"), ("1234", "xx"), ("no language", None)], "text string, lang string").repartition(3)
    profiles = train(taught, size=30)
    assert set(profiles) == {"en", "fr", "de"}
    texts = [None, "", "123 !?", "́", "THE", "le", "ÉTÉ", "und der", "zzz", "the " * 50_000]
    df = spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)], "doc_id long, text string, Score string")
    got = identify(df, profiles, size=30).orderBy("doc_id").collect()
    for r in got:
        if r.doc_id < 4:
            assert (r.lang_pred, r.score) == ("und", 0)
        else:
            lang, off = brute_identify(profiles, r.text, 30)
            assert r.lang_pred == lang and abs(r.score - (1 - off)) < 1e-12
    assert identify(df.limit(0), profiles).count() == 0
    assert {r.lang_pred for r in identify(df, train(taught.limit(0))).collect()} == {"und"}


def test_profiles_do_not_depend_on_how_rows_are_dealt(spark, monkeypatch):
    df = spark.range(300).selectExpr("concat(hex(id * 7919), ' ghi jkl ', hex(id)) as text", "concat('l', id % 3) as lang")
    one = train(df.coalesce(1))
    monkeypatch.setattr(language, "_HELD", 5)
    many = train(df.repartition(9))
    assert one.keys() == many.keys() and all(np.array_equal(one[k], many[k]) for k in one)


def test_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    out = identify(docs.where(held_out), train(docs.where(~held_out)))
    right = out.where("lang is not null and text is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.98
