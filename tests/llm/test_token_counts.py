import os
import random

from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from starloom.llm.token_counts import PieceCounter, piece_vocabulary, token_counts


def library(vocabulary):
    ids = {p: i for i, p in enumerate(dict.fromkeys(["[UNK]", *vocabulary]))}
    return Tokenizer(WordPiece(ids, unk_token="[UNK]", max_input_chars_per_word=10**9))


def test_random_small_vocabularies_match_the_library():
    rng = random.Random(1)
    word = lambda n: "".join(rng.choice("abc") for _ in range(rng.randint(1, n)))
    for _ in range(200):
        vocabulary = [rng.choice(["", "##"]) + word(4) for _ in range(rng.randint(1, 12))]
        counter, known = PieceCounter(vocabulary), library(vocabulary)
        for w in (word(12) for _ in range(40)):
            assert counter.count(w) == len(known.encode(w).ids), (vocabulary, w)


def test_whole_texts_match_the_library(spark, sf001):
    vocabulary = piece_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    known = library(vocabulary)
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").limit(60)
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, " \n"), (-4, "a" * 3000), (-5, "snow ☃\U0001F600x y")],
                                docs.schema)
    for r in token_counts(docs.union(odd).selectExpr("*", "5 as N_TOKENS"), vocabulary).collect():
        words = (r.text or "").split()
        assert (r.n_words, r.n_tokens) == (len(words), sum(len(known.encode(w).ids) for w in words))
    assert token_counts(docs.limit(0), vocabulary).count() == 0
