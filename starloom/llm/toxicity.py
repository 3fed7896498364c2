"""Toxic documents and the sentences that make them so."""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow import as_bytes, column, once_per_worker, with_results
from starloom.llm.logistic import descend, sigmoid

#: Labelled documents that the model is fitted to, about; the rest of the labels goes unused.
TRAINING_ROWS = 8000
#: How much worse it is to miss a toxic document than to blame a clean one.
MISS = 2.0
#: Penalty that keeps words out of the model unless several documents speak for them.
L1 = 1e-4
#: ASCII marks that end a sentence, and all others, which only part words.
_ENDS = b".!?\n"
_TABLE = bytes(10 if c in _ENDS else 32 if c < 128 and not chr(c).isalnum() and c != 39 else c for c in range(256))


def sentences(text: bytes) -> list[list[bytes]]:
    """Words of each sentence, A-Z in lower case."""
    return [words for s in text.lower().translate(_TABLE).split(b"\n") if (words := s.split())]


def features(word: bytes) -> list[bytes]:
    """The word and its beginnings of four to six bytes, which word forms and compounds share."""
    return [word + b" ", *{word[:n] for n in (4, 5, 6)}]


def fit(texts: list[bytes], toxic: np.ndarray, steps: int = 150) -> tuple[dict[bytes, float], float]:
    """Weights of word features and intercept of a sentence model, learned from document labels alone.

    A document is toxic if at least one sentence is: the sentences' chances
    combine by noisy-or, so the gradient of a toxic document's label goes mostly
    to the sentence that explains it.
    """
    vocabulary: dict[bytes, int] = {}
    words, lengths, owner = [], [], []
    for i, text in enumerate(texts):
        for s in sentences(text):
            words += [vocabulary.setdefault(w, len(vocabulary)) for w in s]
            lengths.append(len(s))
            owner.append(i)
    word, doc = np.array(words, np.int64), np.array(owner, np.int64)
    sentence = np.repeat(np.arange(len(lengths)), lengths)
    names: dict[bytes, int] = {}
    parts = [[names.setdefault(f, len(names)) for f in features(w)] for w in vocabulary]
    holder, part = np.repeat(np.arange(len(parts)), list(map(len, parts))), np.array([f for p in parts for f in p], np.int64)
    n, ones = len(texts), int(toxic.sum())
    if not 0 < ones < n or not len(doc):
        return {}, -35.0 if not ones else 0.0

    def gradient(w: np.ndarray) -> np.ndarray:
        z = np.bincount(sentence, np.bincount(holder, w[part], len(parts))[word], len(doc)) + w[-1]
        clean = np.bincount(doc, np.logaddexp(0, z), n)  # minus the log of the chance that no sentence is toxic
        pull = np.where(toxic == 1, -1 / np.maximum(np.expm1(np.minimum(clean, 50)), 1e-9) * MISS, 1.0) / n
        g = pull[doc] * sigmoid(z)
        by_word = np.bincount(word, g[sentence], len(parts))
        return np.r_[np.bincount(part, by_word[holder], len(names)), g.sum()]

    w = descend(gradient, np.r_[np.zeros(len(names)), -4.0], steps, 0.5, L1, 0)
    return {k: float(w[i]) for k, i in names.items() if w[i]}, float(w[-1])


class WordWeights(dict):
    """Weight of each word seen so far, from the weights of its features."""

    def __init__(self, weights: dict[bytes, float]):
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) >= 500_000:  # bounds the memory of a long task
            self.clear()
        self[word] = out = sum([self.weights.get(f, 0.0) for f in features(word)])
        return out


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", key_col: str = "doc_id",
          max_rows: int = TRAINING_ROWS) -> tuple[dict[bytes, float], float]:
    """Fit the sentence model to about ``max_rows`` rows, chosen by a hash of their key; null labels don't count."""
    rows = labelled.where(column(labelled, label_col).isNotNull())
    share = min(1.0, max_rows / max(1, rows.count()))
    sample = rows.where(F.pmod(F.xxhash64(column(rows, key_col)), F.lit(1_000_000)) < int(share * 1_000_000)).select(
        column(rows, text_col).alias("text"), column(rows, label_col).cast("int").alias("label"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for b in batches:
            texts += as_bytes(b.column(0))
            labels += b.column(1).to_pylist()
        order = sorted(range(len(texts)), key=lambda i: (texts[i], labels[i]))  # the same model however rows arrive
        weights, start = fit([texts[i] for i in order], np.array([labels[i] for i in order]))
        yield pa.RecordBatch.from_arrays([pa.array([*weights, None], pa.binary()),
                                          pa.array([*weights.values(), start])], names=["word", "weight"])

    # The model is as large as the sample's vocabulary at most, whatever the size of the corpus.
    model = {r.word and bytes(r.word): r.weight for r in
             sample.repartition(1).mapInArrow(run, "word binary, weight double").collect()}
    return model, model.pop(None, -35.0)  # nothing labelled: nothing is toxic


def score(docs: DataFrame, weights: dict[bytes, float], start: float, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the chance that a sentence is toxic, and ``worst``.

    ``worst`` is the most toxic sentence: its place among the text's sentences
    that have words (from 0), its chance and its words; null if there is none.
    A null or empty text scores 0, and columns named like the results are replaced.
    """
    job = uuid4().hex
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def run(texts: list[bytes]) -> list[list]:
        weight = once_per_worker(job, lambda: WordWeights(model.value)).__getitem__
        scores, worst = [], []
        for text in texts:
            said = sentences(text)
            z = np.array([sum(map(weight, s)) for s in said]) + start
            scores.append(float(-np.expm1(-np.logaddexp(0, z).sum())) if said else 0.0)
            at = int(z.argmax()) if said else None
            worst.append(None if at is None else {"sentence": at, "score": float(sigmoid(z[at])),
                                                  "words": b" ".join(said[at]).decode("utf-8", "replace")})
        return [scores, worst]

    return with_results(docs, text_col, {"score": "double", "worst": "struct<sentence:int,score:double,words:string>"},
                        run)
