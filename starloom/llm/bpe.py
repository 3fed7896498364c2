"""Byte-pair encoding as a stream, and back."""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starloom.llm.arrow import once_per_worker, small, with_results

#: Symbols that the transducer takes in before it looks for tokens to emit.
FLUSH = 1024
#: First symbols by which tokens are looked up, and the sizes to try if no longer token starts with them.
HEAD = 4
SHORT = range(HEAD, 0, -1)
#: Chunks of text and words whose tokens a task remembers.
REMEMBERED = 200_000


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in kept} | {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(kept)))}


class Recent(dict):
    """What ``make`` returns for each key, remembered for the keys in use.

    Once full, the present memory becomes the old one, from which keys that
    turn up again are taken back: frequent keys stay, and memory is bounded.
    """

    def __init__(self, make: Callable, longest: int = 64):
        self.make, self.longest, self.old = make, longest, {}

    def __missing__(self, key):
        found = self.old.get(key)
        if found is None:
            found = self.make(key)
        if len(key) <= self.longest:
            if len(self) >= REMEMBERED:
                self.old = dict(self)
                self.clear()
            self[key] = found
        return found


class MergeList:
    """What a list of merges decides about neighbouring tokens.

    ``suffix`` marks the last symbol of a word in vocabularies that have such a
    mark.  A token is the text of its symbols; its rank is its merge's place.
    ``whole`` has the tokens whose own text is encoded as that one token, and
    ``fits`` tells whether two tokens, side by side, stay as they are.
    ``sizes`` has the sizes of tokens by their first symbols, longest first.
    """

    def __init__(self, merges: Iterable[tuple[str, str]], suffix: str = ""):
        self.suffix = suffix
        self.rank: dict[tuple[str, str], int] = {}
        self.parts: dict[str, tuple[str, str]] = {}
        for i, (a, b) in enumerate(merges):
            self.rank.setdefault((a, b), i)
            self.parts.setdefault(a + b, (a, b))
        self.fits = Recent(lambda pair: self._meeting(*pair) is None)
        self.whole: set[str] = set()
        for token, parts in self.parts.items():  # in order of rank: parts come before what they make
            if all(p in self.whole or p not in self.parts for p in parts) and self._meeting(*parts) == parts:
                self.whole.add(token)
        sizes: dict[str, set[int]] = {}
        for token in self.whole:
            sizes.setdefault(token[:HEAD], set(range(1, HEAD + 1))).add(self._size(token))
        self.sizes = {head: sorted(found, reverse=True) for head, found in sizes.items()}

    def _size(self, token: str) -> int:
        return len(token) - len(self.suffix) * bool(self.suffix and token.endswith(self.suffix))

    @cached_property
    def lookahead(self) -> int:
        """Symbols after a token's end that can still change it, at most.

        A later symbol undoes a token only by a merge of higher priority across
        its end, and that in turn is undone only by one of higher priority yet,
        further right, whose left part ends where the former ends: one of the
        two is a suffix of the other.  The longest such chain of merges bounds
        the lookahead.
        """
        # The reach of merges so far, by their left part and by each suffix of it.
        left: dict[str, int] = {}
        suffix: dict[str, int] = {}
        longest = 0
        for a, b in self.rank:
            reach = self._size(b)
            if not (self.suffix and b.endswith(self.suffix)):
                reach += max(suffix.get(b, 0), *(left.get(b[k:], 0) for k in range(len(b))))
            longest = max(longest, reach)
            left[a] = max(reach, left.get(a, 0))
            for k in range(len(a)):
                suffix[a[k:]] = max(reach, suffix.get(a[k:], 0))
        return longest

    def _meeting(self, left: str, right: str) -> tuple[str, str] | None:
        """The first merge across the border while both tokens form from symbols; None if there is none.

        At any time the border has one part of each token beside it.  A part
        lives until its own merge; of equal merges the one further left is first.
        """
        inner, outer = [left], [right]
        while inner[-1] in self.parts:
            inner.append(self.parts[inner[-1]][1])
        while outer[-1] in self.parts:
            outer.append(self.parts[outer[-1]][0])
        a, b = inner.pop(), outer.pop()
        never = len(self.rank)
        while True:
            ends_a = self.rank[self.parts[inner[-1]]] if inner else never
            ends_b = self.rank[self.parts[outer[-1]]] if outer else never
            now = self.rank.get((a, b), never)
            if now < ends_a and now <= ends_b and now < never:
                return a, b
            if not inner and not outer:
                return None
            if ends_a <= ends_b:
                a = inner.pop()
            else:
                b = outer.pop()


class Transducer:
    """Encodes one word, symbol by symbol, in memory that doesn't grow with it.

    Symbols have just one row of tokens in which all neighbours fit.  It is
    found from the left by taking the longest token that fits the one before.
    Where none does, no row passes, and the token before is taken back.  Tokens
    further from the end than the merge list's lookahead are final and leave.
    """

    def __init__(self, merges: MergeList):
        self.merges = merges
        self.text, self.before = "", ""

    def _tokens(self, end: str = "") -> list[str]:
        """Tokens of the symbols held; ``end`` marks the last one."""
        text, n, sizes, whole, fits = self.text, len(self.text), self.merges.sizes, self.merges.whole, self.merges.fits
        tokens, starts, blocked, at, last = [], [], set(), 0, self.before
        while at < n:
            for size in sizes.get(text[at:at + HEAD], SHORT):
                stop = at + size
                if stop >= n:
                    if stop > n:
                        continue
                    token = text[at:] + end
                else:
                    token = text[at:stop]
                if (token in whole or size == 1) and stop not in blocked and (not last or fits[last, token]):
                    tokens.append(token)
                    starts.append(at)
                    at, last = stop, token
                    break
            else:
                if not tokens:
                    raise ValueError("merges don't cover the text")
                blocked.add(at)
                at = starts.pop()
                tokens.pop()
                last = tokens[-1] if tokens else self.before
        return tokens

    def feed(self, text: str, final: bool) -> Iterator[str]:
        """Adds symbols and yields tokens that can't change any more; ``final`` ends the word."""
        while len(text) > FLUSH or text and not final:
            self.text += text[:FLUSH]
            text = text[FLUSH:]
            yield from self._settled()
        self.text += text
        if final and self.text:
            yield from self._tokens(self.merges.suffix)

    def word(self, text: str) -> list[str]:
        """Tokens of a whole word, fed at once if it is short."""
        if len(text) > FLUSH:
            return list(self.feed(text, True))
        self.text = text
        return self._tokens(self.merges.suffix) if text else []

    def _settled(self) -> Iterator[str]:
        # The last symbol may yet turn out to end the word, which makes it another one.
        sure = len(self.text) - 1 - self.merges.lookahead
        if sure <= 0:
            return
        done = 0
        for token in self._tokens():
            if done + len(token) > sure:
                break
            done += len(token)
            self.before = token
            yield token
        self.text = self.text[done:]


#: ASCII text and the accented letters of Latin-1, which all are composed and have simple lower case.
_LATIN = re.compile("[\t-\r -~À-ÖØ-öø-ÿ]*")


def _latin_rule(spec: dict) -> re.Pattern | None:
    """How the file's rules cut lower-cased ``_LATIN`` text, as one pattern; None for rules of another kind."""
    kinds = [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])]
    cuts = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    if kinds != ["NFC", "Replace", "Lowercase"] or [c["type"] for c in cuts] != ["Split", "ByteLevel"]:
        return None
    split, level = cuts
    if not split["invert"] or split["behavior"] != "Removed" or level["use_regex"] or level["add_prefix_space"]:
        return None
    return re.compile(split["pattern"]["Regex"].replace(r"\p{L}", "a-zß-öø-ÿ").replace(r"\p{N}", "0-9"))


class Encoder:
    """Token ids of text, as a vocabulary file's own rules cut and merge it.

    ``chunks`` maps a piece of text between white space, as UTF-8, to its ids.
    Texts of plain Latin letters are cut into words at once instead.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = MergeList(map(tuple, pairs), model.get("end_of_word_suffix") or "")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        library = Tokenizer.from_str(definition)
        self.normalise = library.normalizer.normalize_str if library.normalizer else str
        self.cut = library.pre_tokenizer.pre_tokenize_str
        self.latin = _latin_rule(spec)
        spelled = byte_characters()
        self.spelled = {c: "".join(spelled[b] for b in chr(c).encode()) for c in range(0xC0, 0x100)}
        self.marks = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self.words = Recent(self._word)
        self.latin_words = Recent(lambda word: self._word(word if word.isascii() else word.translate(self.spelled)))
        self.chunks = Recent(lambda chunk: tuple(self.encode(chunk.decode("utf-8", "replace"))))

    def _word(self, word: str) -> tuple[int, ...]:
        return tuple([self.vocabulary[t] for t in Transducer(self.merges).word(word)])

    def _plain(self, text: str) -> list[int]:
        if self.latin and _LATIN.fullmatch(text):
            return list(chain.from_iterable(map(self.latin_words.__getitem__, self.latin.findall(text.lower()))))
        return [i for word, _ in self.cut(self.normalise(text)) for i in self.words[word]]

    def encode(self, text: str) -> list[int]:
        ids, at = [], 0
        for mark in self.marks.finditer(text):
            if mark.start() > at:
                ids += self._plain(text[at:mark.start()])
            ids.append(self.special[mark[0]])
            at = mark.end()
        return ids + self._plain(text[at:]) if at < len(text) else ids

    def whole(self, text: bytes) -> list[int]:
        """The ids of a whole text."""
        if self.latin and _LATIN.fullmatch(plain := text.decode("utf-8", "replace")):
            return self.encode(plain)
        return list(chain.from_iterable(map(self.chunks.__getitem__, text.split())))


def encode(docs: DataFrame, definition: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the token ids of the whole text.

    ``definition`` is the content of a ``tokenizers`` file with a BPE model that
    drops white space, so that chunks between white space are independent; the
    ids are those of that library without special tokens around the text.  Null
    and empty texts have no ids.  A column named like the result is replaced.
    """
    job, shared = uuid4().hex, docs.sparkSession.sparkContext.broadcast(definition)

    def run(texts: list[bytes]) -> list[list]:
        encoder = once_per_worker(job, lambda: Encoder(shared.value))
        return [[np.array(encoder.whole(t), np.int32) for t in texts]]

    return with_results(docs, text_col, {"ids": "array<int>"}, run)


class Decoder:
    """Text from ids, token by token.

    Vocabularies with a byte-level decoder spell bytes, and a character may be
    spread over tokens: the state between tokens is the bytes begun.  Those
    without a decoder give their tokens' own spelling, parted by spaces.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        spelling = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.bytes = (spec.get("decoder") or {}).get("type") == "ByteLevel"
        if self.bytes:
            value = {c: b for b, c in byte_characters().items()}
            self.pieces = {i: bytes(value[c] for c in t) if all(c in value for c in t) else t.encode()
                           for i, t in spelling.items()}
        else:
            self.pieces = spelling

    def stream(self, ids: Iterable[int]) -> Iterator[str]:
        if not self.bytes:
            for n, i in enumerate(ids):
                yield " " + self.pieces[i] if n else self.pieces[i]
            return
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for i in ids:
            yield state.decode(self.pieces[i])
        yield state.decode(b"", True)

    def decode(self, ids: list[int]) -> str:
        return "".join(self.stream(ids)) if self.bytes else " ".join(map(self.pieces.__getitem__, ids))


def decode(rows: DataFrame, definition: str, ids_col: str = "ids") -> DataFrame:
    """``rows`` with ``decoded``, the text that the ids stand for, special tokens included; null ids give the empty text."""
    job, shared = uuid4().hex, rows.sparkSession.sparkContext.broadcast(definition)
    rows = rows.drop("decoded")
    names = rows.columns
    at = [c.lower() for c in names].index(ids_col.lower())
    inner = rows.toDF(*[f"c{i}" for i in range(len(names))])
    schema = inner.selectExpr("*", "'' as decoded").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = once_per_worker(job, lambda: Decoder(shared.value))
        for b in small(batches):
            texts = [decoder.decode(x.values.to_pylist() if x.is_valid else []) for x in b.column(at)]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(texts, pa.string())], names=schema.names)

    return inner.mapInArrow(run, schema).toDF(*names, "decoded")


def round_trip(docs: DataFrame, definition: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids`` and ``decoded``, as ``encode`` and then ``decode`` give them, in one pass and one worker a task."""
    job, shared = uuid4().hex, docs.sparkSession.sparkContext.broadcast(definition)

    def run(texts: list[bytes]) -> list[list]:
        encoder, decoder = once_per_worker(job, lambda: (Encoder(shared.value), Decoder(shared.value)))
        ids = [encoder.whole(t) for t in texts]
        return [[np.array(x, np.int32) for x in ids], [decoder.decode(x) for x in ids]]

    return with_results(docs, text_col, {"ids": "array<int>", "decoded": "string"}, run)


def read_definition(path: str) -> str:
    """The content of a tokenizer file on the machine that starts the job."""
    return Path(path).read_text(encoding="utf-8")
