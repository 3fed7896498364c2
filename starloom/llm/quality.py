"""Page quality, learned by two models that teach each other."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow import as_bytes, column, with_results
from starloom.llm.logistic import fit_logistic, sigmoid

#: Documents that the models are fitted to, about: with labels, and without.
LABELLED_ROWS, UNLABELLED_ROWS = 3000, 3000
ROUNDS = 3
#: A pseudo-label passes to the other view from this chance on.
CONFIDENT = 0.95
_AGAIN = b" again "


def _repeats(words: list[bytes]) -> float:
    """Share of words that only repeat the one before."""
    return 3 * sum(map(operator.eq, words, words[1:])) / max(1, len(words))


def content_view(text: bytes) -> dict[bytes, float]:
    """Share of each word and of each word ending of three bytes among the words, and of repeats."""
    words = text.lower().split()
    out: dict[bytes, float] = {_AGAIN: _repeats(words)}
    for w in words:
        out[w] = out.get(w, 0.0) + 10 / len(words)
        end = b" " + w[-3:]
        out[end] = out.get(end, 0.0) + 10 / len(words)
    return out


_KINDS = np.array([0 if c < 33 else 1 if 48 <= c < 58 else 2 if 65 <= c < 91 else 3 if 97 <= c < 123 or c > 127
                   else 4 if c in b".,'" else 5 for c in range(256)])


def page_view(text: bytes, facts: list[str]) -> dict[bytes, float]:
    """What is known about the page without reading it: ``facts``, length, lines and kinds of characters."""
    n, lines = max(1, len(text)), text.count(b"\n") + 1
    kinds = np.bincount(_KINDS, np.bincount(np.frombuffer(text, np.uint8), minlength=256), 6) / n
    out = {b"length": math.log(n) / 10, b"lines": math.log(lines) / 5, b"line length": math.log(n / lines) / 5}
    out |= {b"kind %d" % i: 5 * float(k) for i, k in enumerate(kinds)}
    return out | {f"fact {i} {v}".encode(): 0.3 for i, v in enumerate(facts)}


class _View:
    """One view of all pages, as numbered features and their values."""

    def __init__(self, pages: Iterable[dict[bytes, float]]):
        self.names: dict[bytes, int] = {}
        self.features, self.values = [], []
        for page in pages:
            self.features.append(np.fromiter((self.names.setdefault(k, len(self.names)) for k in page), np.int32))
            self.values.append(np.fromiter(page.values(), np.float32))

    def fit(self, labels: dict[int, int]) -> None:
        rows = np.repeat(np.arange(len(labels)), [len(self.values[i]) for i in labels])
        features, values = (np.concatenate([x[i] for i in labels] or [np.empty(0, np.int32)]) for x in (self.features, self.values))
        self.weights = fit_logistic(rows, features, values, np.array(list(labels.values())), len(self.names),
                                    steps=100, l1=1e-5)

    def logits(self, pages: np.ndarray) -> np.ndarray:
        return np.array([self.values[i] @ self.weights[self.features[i]] for i in pages]) + self.weights[-1]

    def model(self) -> tuple[dict[bytes, float], float]:
        return {k: float(self.weights[i]) for k, i in self.names.items() if self.weights[i]}, float(self.weights[-1])


def _logit(view: dict[bytes, float], weights: dict[bytes, float], start: float) -> float:
    get = weights.get
    return sum([x * get(k, 0.0) for k, x in view.items()]) + start


def co_train(texts: list[bytes], facts: list[list[str]], labels: np.ndarray, rounds: int = ROUNDS) -> dict:
    """Two view models and how to combine them; a label of -1 is unknown.

    In each round both views are fitted to their own labels, judge the
    unlabelled pages, and hand the verdicts they are sure of to the other view.
    A quarter of the labelled pages stays out of this; on it the two scores are
    calibrated and weighed against each other.
    """
    views = [_View(map(content_view, texts)), _View(map(page_view, texts, facts))]
    known = np.flatnonzero(labels >= 0)
    aside, taught = known[::4], np.setdiff1d(known, known[::4])
    free = np.flatnonzero(labels < 0)
    own = [{int(i): int(labels[i]) for i in taught} for _ in views]
    for r in range(rounds + 1):
        for view, labelled in zip(views, own):
            view.fit(labelled)
        if r == rounds:
            break
        said = [sigmoid(view.logits(free)) for view in views]
        for k in (0, 1):
            sure = np.maximum(said[k], 1 - said[k]) >= CONFIDENT
            own[1 - k] |= {int(i): int(p > 0.5) for i, p in zip(free[sure], said[k][sure])}
    z = np.column_stack([view.logits(aside) for view in views])
    w = fit_logistic(np.repeat(np.arange(len(z)), 2), np.tile([0, 1], len(z)), z.ravel(), labels[aside], 2, l2=1e-3)
    return {"content": views[0].model(), "page": views[1].model(), "mix": [float(x) for x in w]}


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", fact_cols: tuple[str, ...] = ("source", "lang"),
          labelled_rows: int = LABELLED_ROWS, unlabelled_rows: int = UNLABELLED_ROWS) -> dict:
    """Co-train on about ``labelled_rows`` labelled and ``unlabelled_rows`` other documents, chosen by hash of their id."""
    known = labels.select(column(labels, id_col).alias("id"), column(labels, label_col).cast("int").alias("label")).where(
        "id is not null and label is not null").groupBy("id").agg(F.max("label").alias("label"))
    n_known, n_docs = known.count(), docs.count()
    share = [min(1.0, most / max(1, n)) for most, n in ((labelled_rows, n_known), (unlabelled_rows, n_docs - n_known))]
    place = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    slim = docs.select(column(docs, id_col).alias("id"), column(docs, text_col).alias("text"),
                       F.array(*[column(docs, c).cast("string") for c in fact_cols]).alias("facts"))
    sample = slim.where(place < max(share)).join(known.where(place < max(share)), "id", "left").where(
        place < F.when(F.col("label").isNull(), share[1]).otherwise(share[0])).select(
        "text", "facts", F.coalesce("label", F.lit(-1)).alias("label"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pickle

        texts, facts, said = [], [], []
        for b in batches:
            texts += as_bytes(b.column(0))
            facts += b.column(1).to_pylist()
            said += b.column(2).to_pylist()
        order = sorted(range(len(texts)), key=lambda i: (texts[i], said[i]))  # the same model however rows arrive
        model = co_train([texts[i] for i in order], [facts[i] for i in order], np.array([said[i] for i in order]))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    import pickle

    # One row, no larger than the sample's vocabulary.
    made = sample.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(bytes(made.model)) if made else {"content": ({}, 0.0), "page": ({}, 0.0), "mix": [0.0, 0.0, 0.0]}


def score(docs: DataFrame, model: dict, text_col: str = "text",
          fact_cols: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """``docs`` with ``quality_score``, the chance that a page is good.

    Null and empty texts are scored by what else is known of them, null facts
    are a value of their own, and a column named like the result is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    split = b"\x00"
    facts = F.concat_ws("\x01", *[F.coalesce(column(docs, c).cast("string"), F.lit("None")) for c in fact_cols])
    docs = docs.drop("quality_score")
    names = docs.columns

    def run(rows: list[bytes]) -> list[list]:
        (words, first), (page, second), (a, b, c) = (shared.value[k] for k in ("content", "page", "mix"))
        get, out = words.get, []
        for row in rows:
            known, _, text = row.partition(split)
            seen = text.lower().split()
            z = sum([get(w, 0.0) + get(b" " + w[-3:], 0.0) for w in seen]) * 10 / max(1, len(seen)) + first + get(_AGAIN, 0.0) * _repeats(seen)
            y = _logit(page_view(text, known.decode().split("\x01")), page, second)
            out.append(float(sigmoid(np.float64(a * z + b * y + c))))
        return [out]

    joined = docs.select("*", F.concat(facts, F.lit("\x00"), F.coalesce(column(docs, text_col), F.lit(""))).alias("\x02"))
    out = with_results(joined, "\x02", {"quality_score": "double"}, run)
    return out.drop("\x02").toDF(*names, "quality_score")
