"""Language of documents, by the order of their most frequent letter groups.

A profile is a list of letter groups (one to three letters, with a space for a
word's edge), most frequent first.  A document has the language whose profile
is least out of place with its own: the distance adds up, over the document's
groups, how far each stands from its place in the language's profile.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrow import as_bytes, column, once_per_worker, small, with_results

#: Letter groups in a profile.
PROFILE = 400
#: What documents without letters get for a language.
UNKNOWN = "und"
#: Characters whose groups are counted at a time.
_PIECE = 1 << 20
#: Different groups of a language that a task holds before it hands them on.
_HELD = 1 << 20
_BITS = 21  # of a code point


@cache
def _letters() -> np.ndarray:
    """Each code point's lower-case letter; marks, which only go with letters, are negative, all others a space."""
    table = np.full(0x110000, 32, np.int64)
    for c in range(0x110000):
        char = chr(c)
        kind = unicodedata.category(char)[0]
        if kind == "L":
            low = char.lower()
            table[c] = ord(low) if len(low) == 1 else c
        elif kind == "M":
            table[c] = -c
    return table


def letters(text: bytes) -> np.ndarray:
    """Code points of the text in lower case, a space for whatever is no letter, and a space at both ends."""
    codes = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le", "replace"), "<u4")
    found = _letters()[codes]
    return np.concatenate([[32], np.abs(found), [32]]) if (found > 32).any() else np.array([32])


def groups(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter groups of a text, ascending, and how often each occurs.

    A group is one number: its letters' code points side by side.  None crosses
    a word's edge, and no group is just a space.
    """
    found, counts = [], []
    for i in range(0, len(text), _PIECE):
        a = text[i:i + _PIECE + 2]
        word = a != 32
        first = slice(None, _PIECE)  # groups belong to the piece in which they start
        two, three = a[:-1] << _BITS | a[1:], a[:-2] << 2 * _BITS | a[1:-1] << _BITS | a[2:]
        parts = [a[first][word[first]], two[first][(word[:-1] | word[1:])[first]], three[first][word[1:-1][first]]]
        one, n = np.unique(np.concatenate(parts), return_counts=True)
        found.append(one)
        counts.append(n)
    return (found[0], counts[0]) if len(found) == 1 else _added(found, counts)


def _added(found: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    every, at = np.unique(np.concatenate(found), return_inverse=True)
    return every, np.bincount(at, np.concatenate(counts), len(every)).astype(np.int64)


def most_frequent(found: np.ndarray, counts: np.ndarray, size: int = PROFILE) -> np.ndarray:
    """The profile of counted groups; of equally frequent ones, the smaller number comes first."""
    return found[np.argsort(-counts, kind="stable")[:size]]


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = PROFILE) -> dict[str, np.ndarray]:
    """The profile of each language, counted over all whole texts that have one.

    Rows without a language or without letters teach nothing.  What comes to
    the driver is ``size`` groups a language.
    """
    rows = labelled.select(column(labelled, lang_col).cast("string").alias("lang"),
                           column(labelled, text_col).alias("text")).where(F.col("lang").isNotNull())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def close(lang: str) -> pa.RecordBatch:
            found, counts = _added(*zip(*held.pop(lang)))
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(counts)],
                                              names=["lang", "letters", "n"])

        for b in small(batches):
            for lang, text in zip(b.column(0).to_pylist(), as_bytes(b.column(1))):
                held.setdefault(lang, []).append(groups(letters(text)))
            for lang in list(held):
                held[lang] = [_added(*zip(*held[lang]))]
                if len(held[lang][0][0]) > _HELD:
                    yield close(lang)
        for lang in list(held):
            yield close(lang)

    counted = rows.mapInArrow(run, "lang string, letters long, n long").groupBy("lang", "letters").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "letters"))
    profiles: dict[str, list[int]] = {}
    for r in counted.withColumn("place", place).where(F.col("place") <= size).orderBy("lang", "place").collect():
        profiles.setdefault(r.lang, []).append(r.letters)
    return {lang: np.array(found, np.int64) for lang, found in profiles.items()}


class Profiles:
    """Places of all languages' groups in one table, to compare a text with all of them at once."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int):
        self.names, self.size = sorted(profiles), size
        self.groups = np.unique(np.concatenate([*profiles.values(), [-1]]))
        self.place = np.full((len(self.groups), len(self.names)), -1)
        for k, name in enumerate(self.names):
            self.place[np.searchsorted(self.groups, profiles[name]), k] = np.arange(len(profiles[name]))

    def distances(self, profile: np.ndarray) -> np.ndarray:
        """How far out of place the text is in each language, from 0 to 1; a group that a profile lacks is ``size`` off."""
        at = np.minimum(np.searchsorted(self.groups, profile), len(self.groups) - 1)
        place = np.where((self.groups[at] == profile)[:, None], self.place[at], -1)
        off = np.where(place < 0, self.size, np.abs(place - np.arange(len(profile))[:, None]))
        return off.sum(0) / (self.size * len(profile))


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text", size: int = PROFILE) -> DataFrame:
    """``docs`` with ``lang_pred``, the nearest language of each whole text, and ``score``, its nearness from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if there are no profiles.  Of equally near languages the first by name
    is taken.  Columns named like the results are replaced.
    """
    job, shared = uuid4().hex, docs.sparkSession.sparkContext.broadcast(profiles)

    def run(texts: list[bytes]) -> list[list]:
        known = once_per_worker(job, lambda: Profiles(shared.value, size))
        langs, scores = [], []
        for text in texts:
            found, counts = groups(letters(text))
            lang, score = UNKNOWN, 0.0
            if len(found) and known.names:
                off = known.distances(most_frequent(found, counts, size))
                lang, score = known.names[off.argmin()], 1 - float(off.min())
            langs.append(lang)
            scores.append(score)
        return [langs, scores]

    return with_results(docs, text_col, {"lang_pred": "string", "score": "double"}, run)
