import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm.bpe import read_definition
from starloom.llm.token_files import ChunkTokenizer, read_tokens, token_checksums, write_tokens
from starloom.runtime import new_run_dir

DEFINITION = read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
LIBRARY = Tokenizer.from_str(DEFINITION)
CHUNKS = ChunkTokenizer(DEFINITION)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("ab 's\n\t1!\x00\x1f\x85　é漢"), st.characters(exclude_categories=["Cs"])),
                        max_size=30), max_size=3))
def test_chunks_give_the_ids_of_whole_texts(texts):
    got = CHUNKS.encode([t.encode() for t in texts])
    assert [x.tolist() for x in got] == [LIBRARY.encode(t, add_special_tokens=False).ids for t in texts]


def test_files_round_trip(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").where("doc_id < 200")
    odd = spark.createDataFrame([(None, "no id"), (-3, None), (-2, ""), (-1, "x<|endoftext|>"), (7, "again"), (900, "y" * 70_000)],
                                docs.schema)
    docs = docs.union(odd).repartition(6).selectExpr("*", "1 as id", "2 as part")
    path = new_run_dir(spark, "token-files")
    write_tokens(docs, path, DEFINITION, 2, pack_ids=5000)
    rows = sorted(read_tokens(spark, path).collect(), key=lambda r: r.start)
    texts = {}
    for r in docs.collect():
        texts.setdefault(r.doc_id, []).append([*LIBRARY.encode(r.text or "", add_special_tokens=False).ids, 2])
    at = 0
    for r in rows:
        assert r.start == at and r.n_tokens == len(r.ids) and r.ids in texts[r.id]
        texts[r.id].remove(r.ids)
        at += len(r.ids)
    assert not any(texts.values())
    assert [r.id for r in rows] == sorted((r.id for r in rows), key=lambda i: (i is not None, i))
    sums = {(r.start, r.crc32) for r in token_checksums(spark, path).collect()}
    assert sums == {(r.start, zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in rows}


def test_an_empty_table_gives_empty_files(spark):
    path = new_run_dir(spark, "token-files")
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, DEFINITION, 2)
    assert read_tokens(spark, path).count() == 0
