import json
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from starloom.llm.bpe import Decoder, Encoder, MergeList, Transducer, decode, encode, read_definition, round_trip


def definition(name="word_bpe_49k.json"):
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def word_bpe():
    return Encoder(definition()), Tokenizer.from_str(definition()), Decoder(definition())


def ids_of(encoder, text):
    return [i for chunk in text.encode().split() for i in encoder.chunks[chunk]]


def test_random_merge_lists_match_the_library():
    rng = random.Random(4)
    for trial in range(300):
        symbols, merges = ["a", "b", "c"][:rng.randint(1, 3)], []
        tokens = list(symbols)
        for _ in range(rng.randint(1, 12)):
            pair = rng.choice(tokens), rng.choice(tokens)
            if pair[0] + pair[1] not in tokens:
                merges.append(pair)
                tokens.append(pair[0] + pair[1])
        library = Tokenizer(BPE({t: i for i, t in enumerate(tokens)}, merges))
        rules = MergeList(merges)
        for _ in range(30):
            word = "".join(rng.choice(symbols) for _ in range(rng.randint(1, 30)))
            machine, tokens = Transducer(rules), []
            for i, symbol in enumerate(word):
                tokens += machine.feed(symbol, i == len(word) - 1)
            assert tokens == list(Transducer(rules).feed(word, True)) == library.encode(word).tokens, (merges, word)


def test_tokens_beyond_the_lookahead_never_change():
    rng = random.Random(5)
    merges = [("a", "b"), ("b", "c"), ("ab", "c"), ("c", "a"), ("bc", "a")]
    rules = MergeList(merges)
    ahead = rules.lookahead
    for _ in range(300):
        word = "".join(rng.choice("abc") for _ in range(40))
        cut = rng.randint(ahead + 1, 39)
        full, part = (list(Transducer(rules).feed(w, True)) for w in (word, word[:cut]))
        at = 0
        for x, y in zip(full, part):
            at += len(y)
            if at > cut - ahead:
                break
            assert x == y


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from("abIT's 09!?\n\t\x1f\x85 éÉßΣİ́漢\U0001F600"), st.characters(exclude_categories=["Cs"])), max_size=40))
def test_any_text_is_encoded_and_decoded_as_by_the_library(word_bpe, text):
    encoder, library, decoder = word_bpe
    want = library.encode(text, add_special_tokens=False).ids
    assert ids_of(encoder, text) == want
    assert decoder.decode(want) == library.decode(want, skip_special_tokens=False)


def test_bytes_split_over_tokens_decode_as_by_the_library():
    text = definition("byte_bpe_50k.json")
    library, decoder = Tokenizer.from_str(text), Decoder(text)
    rng = random.Random(6)
    for _ in range(200):
        ids = [rng.choice([rng.randrange(256), rng.randrange(50257)]) for _ in range(12)]
        assert decoder.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_long_words_stream_in_bounded_memory():
    spec = json.loads(definition())["model"]
    rules = MergeList(map(tuple, spec["merges"]), "</w>")
    library = Tokenizer.from_str(definition())
    word = "".join(random.Random(7).choice("etaoinshrdlu") for _ in range(20_000))
    machine, tokens, most = Transducer(rules), [], 0
    for i in range(0, len(word), 100):
        tokens += machine.feed(word[i:i + 100], i + 100 >= len(word))
        most = max(most, len(machine.text))
    assert tokens == library.encode(word).tokens and most < 3000


def test_whole_tables(spark, sf001, word_bpe):
    _, library, _ = word_bpe
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").where("doc_id < 150")
    # The marks are made up for the test: text that spells a special token.
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, " \n"), (-4, "x<|endoftext|>y <|startoftext|><|endoftext|>")],
                                docs.schema)
    out = decode(encode(docs.union(odd).selectExpr("*", "1 as IDS", "2 as Decoded"), definition()), definition())
    assert out.columns == ["doc_id", "text", "ids", "decoded"]
    for r in out.collect():
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == want and r.decoded == library.decode(want, skip_special_tokens=False)
    assert {(r.doc_id, *r.ids, r.decoded) for r in round_trip(docs.union(odd), definition()).collect()} == {
        (r.doc_id, *r.ids, r.decoded) for r in out.collect()}
    assert encode(docs.limit(0), definition()).count() == 0


def test_long_runs_of_special_tokens_and_plain_latin_texts(word_bpe, spark):
    encoder, library, decoder = word_bpe
    many = "<|endoftext|>" * 100_000
    for text in [many, "Tea<|endoftext|>for two\n\t<|startoftext|> é", "Ça va,\x0bl'été 2024?\r\n'S ÀÉ", "don't  \x1f x", "漢字 Tea's"]:
        want = library.encode(text, add_special_tokens=False).ids
        assert encoder.whole(text.encode()) == want, text[:40]
    row = round_trip(spark.createDataFrame([(many,)], "text string"), definition()).first()
    assert len(row.ids) == 100_000 and row.decoded == " ".join(["<|endoftext|>"] * 100_000)
