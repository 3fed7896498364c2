"""Token counts of greedy word pieces, without cutting words into pieces."""

from __future__ import annotations

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame

from starloom.llm.arrow import once_per_worker, with_results

#: Marks pieces that continue a word.
CONTINUES = "##"
#: Words whose counts a task remembers.
REMEMBERED = 500_000


def piece_vocabulary(model_file: str) -> list[str]:
    """Word pieces of a SentencePiece vocabulary: what starts with its word mark begins a word, the rest continues one."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    plain = [model.id_to_piece(i) for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return [p[1:] if p[0] == "▁" else CONTINUES + p for p in plain if p != "▁"]


class PieceCounter(dict):
    """Maps a word (as UTF-8) to its number of pieces under greedy longest match, 1 if it can't be covered.

    The vocabulary is a trie.  Where no longer piece matches, the failure link
    of the state leads to where matching goes on, and ``popped`` holds how many
    pieces that settles, so each character is looked at once.
    """

    def __init__(self, vocabulary: Iterable[str]):
        self.step: dict[tuple[int, str], int] = {}
        children: list[list[tuple[str, int]]] = [[], []]  # of the state before a word, and of that within one
        ends = set()
        for piece in vocabulary:
            at = int(piece.startswith(CONTINUES) and len(piece) > len(CONTINUES))
            for c in piece[len(CONTINUES) * at:]:
                if (at, c) not in self.step:
                    self.step[at, c] = len(children)
                    children[at].append((c, len(children)))
                    children.append([])
                at = self.step[at, c]
            ends.add(at)
        self.fail: list[int | None] = [None] * len(children)
        self.popped = [0] * len(children)
        level = [0, 1]
        while level:
            below = []
            for state in level:
                for c, child in children[state]:
                    below.append(child)
                    if child in ends:
                        self.fail[child], self.popped[child] = 1, 1
                        continue
                    back, n = self.fail[state], self.popped[state]
                    while back is not None and (back, c) not in self.step:
                        n += self.popped[back]
                        back = self.fail[back]
                    if back is not None:
                        self.fail[child], self.popped[child] = self.step[back, c], n
            level = below

    def count(self, word: str) -> int:
        state, n, step, fail = 0, 0, self.step, self.fail
        for c in word:
            while (state, c) not in step:
                n += self.popped[state]
                state = fail[state]
                if state is None:
                    return 1
            state = step[state, c]
        while state != 1:
            n += self.popped[state]
            state = fail[state]
            if state is None:
                return 1
        return n

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        n = self.count(word.decode("utf-8", "replace"))
        if len(word) <= 64:
            self[word] = n
        return n


def token_counts(docs: DataFrame, vocabulary: list[str], text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``n_tokens`` of the whole text.

    Words are runs of non-white-space, cut greedily into the longest pieces of
    ``vocabulary``; a word that pieces cannot cover is one unknown token.  Null
    and empty texts have none.  Columns named like the results are replaced.
    """
    job = uuid4().hex
    pieces = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(texts: list[bytes]) -> list[list]:
        counter = once_per_worker(job, lambda: PieceCounter(pieces.value))
        words = [t.split() for t in texts]
        return [list(map(len, words)), [sum(map(counter.__getitem__, w)) for w in words]]

    return with_results(docs, text_col, {"n_words": "long", "n_tokens": "long"}, run)
