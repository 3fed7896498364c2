import hashlib
import os
import re
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.llm import jobs, mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    rows = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def by_doc(df):
    rows = df.collect()
    out = {r.doc_id: r for r in rows}
    assert len(out) == len(rows)
    return out


def test_shared_line_report(spark, sf0001, texts):
    key = lambda line: re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    held = {}
    for d, t in texts.items():
        for k in {key(line) for line in t.split("\n")}:
            held.setdefault(k, set()).add(d)
    got = by_doc(jobs.shared_line_report(spark, sf0001))
    assert got.keys() == texts.keys()
    for d, t in texts.items():
        lines = t.split("\n")
        kept = [x for x in lines if len(k := key(x)) < 20 or len(held[k]) < 3 or max(held[k]) == d]
        assert tuple(got[d])[1:4] == (len(lines), len(lines) - len(kept), sha("\n".join(kept)))


def test_scores_are_chances_and_a_fifth_is_held_out(spark, sf0001, texts):
    for job in (jobs.toxicity_scores, jobs.document_languages):
        got = by_doc(job(spark, sf0001))
        assert got.keys() == texts.keys()
        for d, r in got.items():
            assert r.held_out == (zlib.crc32(str(d).encode()) % 5 == 0) and 0 <= r.score <= 1
            assert "predicted" not in r or r.predicted == (r.score >= 0.5)


def test_token_digests(spark, sf0001, texts):
    library = Tokenizer.from_file(jobs.tokenizer_file("word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    got = by_doc(jobs.bpe_round_trip(spark, sf0001))
    assert got.keys() == texts.keys()
    for d, t in texts.items():
        ids = library.encode(t, add_special_tokens=False).ids
        assert tuple(got[d])[1:] == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))


def test_each_pipeline_stage_takes_effect_on_what_the_one_before_kept(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    kept, columns = {None: docs}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, sf0001), "stage")
        assert name == "encoding" or docs.columns == columns
        kept[name] = docs
    rows = {name: df.collect() for name, df in kept.items()}
    ids = {name: {r.doc_id for r in found} for name, found in rows.items()}
    assert ids["quality"] < ids[None] and ids["line dedup"] == ids["quality"] and ids["near duplicates"] < ids["line dedup"]
    assert {r.text for r in rows["line dedup"]} != {r.text for r in rows["quality"]}
    # No source may be repeated more often than the mix allows, and each document is encoded as often as it was taken.
    times = Counter(r.doc_id for r in rows["source mix"])
    assert times.keys() <= ids["near duplicates"] and max(times.values()) <= mixing.MAX_EPOCHS
    assert Counter(r.doc_id for r in rows["encoding"]) == times
