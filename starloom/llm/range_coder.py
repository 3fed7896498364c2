"""Compression of token ids by an adaptive range coder that mixes contexts.

Ids are coded in blocks that start from nothing and know nothing of each other,
so all blocks of a pack are coded side by side: each step handles one id of
every block with array operations.

For the next id there are three predictions: what last followed the two ids
before it (order 2), what last followed the one before it (order 1), and how
often the block had ids of about this size (order 0), which tells much, since
vocabularies list frequent tokens first.  How much the first two count depends on
how often predictions as sure as these came true in this block.  The mixed
chances divide the coder's range.  All of them start afresh in each block.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

BLOCK = 2048
_SLOTS = 1024  # a power of two
#: Ids are below this; order 0 tells 16 sizes apart, the first up to 31, each other twice as wide as those before.
_LIMIT = 1 << 20
_SIZE = np.array([i.bit_length() for i in range(_LIMIT >> 5)], np.int64)
_FIRST = np.array([0, *(32 << i for i in range(15))], np.int64)
_WIDTH = np.array([5, *range(5, 20)], np.uint64)  # bits that tell the ids of a size apart
#: Ends of the sizes' shares of 65,536 if every id so far had one size; no share falls to zero.
_PULL = np.array([[48 * (i + 1) + (65536 - 48 * 16 if i >= size else 0) for size in range(16)] for i in range(16)], np.int32)
_LOW, _WORD = np.uint64(1 << 32), np.uint64(16)
_U = np.uint64


class Pack(NamedTuple):
    """Coded ids: their number, then length, checksum and bytes of each block."""

    n_ids: int
    sizes: list[int]
    checksums: list[int]
    payload: bytes


#: How sure a prediction is, 0 to 3, after it failed (first four) or came true, by how sure it was; for order 1 and 2.
_SURER = np.array([[0, 0, 1, 1, 1, 2, 3, 3], [0, 0, 0, 0, 1, 2, 3, 3]])


class _Contexts:
    """The predictions of order 1 and 2 of every block, and how far to trust them."""

    def __init__(self, lanes: int):
        self.at, self.row = np.arange(lanes) * _SLOTS, np.arange(lanes) * 4
        self.guess = [np.zeros(lanes * _SLOTS, np.int64) for _ in range(2)]  # id times 4, plus how sure
        self.chance = [np.tile(np.array([600, 16000, 30000, 45000]), lanes) for _ in range(2)]
        self.last = [np.zeros(lanes, np.int64) for _ in range(2)]

    def predict(self) -> tuple[np.ndarray, ...]:
        """Ids guessed by order 2 and 1, and the upper ends of their shares of 65,536."""
        a, b = self.last
        a = a * 40503
        self.slot = [self.at + (a >> 4 & _SLOTS - 1), self.at + (a + b * 30011 >> 5 & _SLOTS - 1)]
        held = [g.take(s) for g, s in zip(self.guess, self.slot)]
        self.sure = [h & 3 for h in held]
        self.cell = [self.row + s for s in self.sure]
        self.p = p1, p2 = [c.take(s) for c, s in zip(self.chance, self.cell)]
        return held[1] >> 2, held[0] >> 2, p2, p2 + ((65536 - p2) * p1 >> 16)

    def learn(self, ids: np.ndarray, guesses: tuple[np.ndarray, np.ndarray]) -> None:
        for k, guess in enumerate(guesses):
            hit = (ids == guess).astype(np.int64)
            self.chance[k][self.cell[k]] = self.p[k] + ((hit * 60000 + 64 - self.p[k]) >> 4)  # stays from 64 to 60,064
            self.guess[k][self.slot[k]] = (ids << 2) + _SURER[k].take((hit << 2) + self.sure[k])
        self.last = [ids, self.last[0]]


class _Sizes:
    """Order 0: each block's shares of ids by size, as their ends in 65,536; a row has one size's ends in all blocks."""

    def __init__(self, lanes: int):
        self.lanes, self.ends = lanes, np.repeat(np.arange(1, 17, dtype=np.int32) * 4096, lanes).reshape(16, lanes)

    def share(self, lane: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, ends = size * self.lanes + lane, self.ends.ravel()
        return np.where(size > 0, ends.take(at - self.lanes, mode="wrap"), 0).astype(np.uint64), ends.take(at).astype(np.uint64)

    def find(self, place: np.ndarray) -> np.ndarray:
        """The size that has each block's place in 65,536."""
        return (self.ends <= place).sum(0)

    def learn(self, ids: np.ndarray) -> None:
        self.ends += (_PULL.take(_SIZE.take(ids >> 5), 1) - self.ends) >> 5


def compress(ids: np.ndarray, block: int = BLOCK) -> Pack:
    """Ids below 2 ** 20 as a pack."""
    n = len(ids)
    if not n:
        return Pack(0, [], [], b"")
    if ids.max() >= _LIMIT:
        raise ValueError(f"ids must be below {_LIMIT}")
    lanes = -(-n // block)
    grid = np.zeros(lanes * block, np.int64)
    grid[:n] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, block).T)
    contexts, order0, lane = _Contexts(lanes), _Sizes(lanes), np.arange(lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 48) - 1, np.uint64)
    words, filled = np.zeros((3 * min(block, n) + 8, lanes), np.uint32), np.zeros(lanes, np.int64)

    def settle() -> None:
        while len(short := np.flatnonzero(width < _LOW)):
            words[filled[short], short] = low[short] >> _U(32)  # 17 bits: a carry is settled at the end
            filled[short] += 1
            low[short] = (low[short] & _U(0xFFFFFFFF)) << _WORD
            width[short] <<= _WORD

    for now in grid[:min(block, n)]:
        two, one, end2, end1 = contexts.predict()
        hit2 = now == two
        hit1 = ~hit2 & (now == one)
        begin = np.where(hit2, 0, np.where(hit1, end2, end1)).astype(np.uint64)
        end = np.where(hit2, end2, np.where(hit1, end1, 65536)).astype(np.uint64)
        unit = width >> _WORD
        low += unit * begin
        width = unit * (end - begin)
        settle()
        new = np.flatnonzero(~(hit2 | hit1))
        if len(new):
            id_new = now[new]
            size = _SIZE[id_new >> 5]
            begin, end = order0.share(new, size)
            unit = width[new] >> _WORD
            each = unit * (end - begin) >> _WIDTH[size]
            low[new] += unit * begin + each * (id_new - _FIRST[size]).astype(np.uint64)
            width[new] = each
            settle()
        contexts.learn(now, (one, two))
        order0.learn(now)
    for shift in (32, 16, 0):
        words[filled, lane] = (low >> _U(shift)) & _U(0x1FFFF if shift == 32 else 0xFFFF)
        filled += 1
    for i in range(filled.max() - 1, 0, -1):
        words[i - 1] += words[i] >> 16
    cells = (words & 0xFFFF).astype("<u2").T
    payload = cells[np.arange(cells.shape[1]) < filled[:, None]].tobytes()
    sizes = (2 * filled).tolist()
    return Pack(n, sizes, _checksums(ids.astype("<u4"), sizes, payload, block), payload)


def _checksums(ids: np.ndarray, sizes: list[int], payload: bytes, block: int) -> list[int]:
    """Per block, of its bytes and its ids, so that no damage stays unseen."""
    ends = np.cumsum(sizes).tolist()
    return [zlib.crc32(ids[k * block:(k + 1) * block], zlib.crc32(payload[end - size:end]))
            for k, (end, size) in enumerate(zip(ends, sizes))]


def decompress(pack: Pack, block: int = BLOCK) -> np.ndarray:
    """The ids of a pack; raises ``ValueError`` if a block's checksum doesn't hold."""
    n, lanes = pack.n_ids, len(pack.sizes)
    if not n:
        return np.empty(0, np.uint32)
    filled = np.array(pack.sizes) // 2
    if 2 * filled.sum() != len(pack.payload):
        raise ValueError("the payload has another length than its blocks")
    words = np.concatenate([np.frombuffer(pack.payload, "<u2").astype(np.uint64), np.zeros(4, np.uint64)])
    at = np.cumsum(filled) - filled
    last_word = len(words) - 1
    code = (words[at] << _U(32)) | (words[np.minimum(at + 1, last_word)] << _WORD) | words[np.minimum(at + 2, last_word)]
    at = at + 3
    width, contexts, order0 = np.full(lanes, (1 << 48) - 1, np.uint64), _Contexts(lanes), _Sizes(lanes)
    grid = np.zeros((block, lanes), np.int64)

    def settle() -> None:
        while len(short := np.flatnonzero(width < _LOW)):
            code[short] = (code[short] << _WORD) | words[np.minimum(at[short], last_word)]
            width[short] <<= _WORD
            at[short] += 1

    for i in range(min(block, n)):
        two, one, end2, end1 = contexts.predict()
        unit = width >> _WORD
        seen = np.minimum(code // unit, _U(65535)).astype(np.int64)
        hit2, known = seen < end2, seen < end1
        begin = np.where(hit2, 0, np.where(known, end2, end1)).astype(np.uint64)
        end = np.where(hit2, end2, np.where(known, end1, 65536)).astype(np.uint64)
        code -= unit * begin
        width = unit * (end - begin)
        settle()
        now = np.where(hit2, two, one)
        new = np.flatnonzero(~known)
        if len(new):
            unit = width >> _WORD
            size = order0.find(np.minimum(code // unit, _U(65535)).astype(np.int32))[new]
            unit = unit[new]
            begin, end = order0.share(new, size)
            each = unit * (end - begin) >> _WIDTH[size]
            rest = code[new] - unit * begin
            value = np.minimum(rest // each, (_U(1) << _WIDTH[size]) - _U(1))  # the bound is for damaged blocks
            code[new], width[new] = rest - each * value, each
            now[new] = _FIRST[size] + value.astype(np.int64)
            settle()
        grid[i] = now
        contexts.learn(now, (one, two))
        order0.learn(now)
    ids = grid.T.ravel()[:n].astype("<u4")
    for k, (want, found) in enumerate(zip(pack.checksums, _checksums(ids, pack.sizes, pack.payload, block))):
        if want != found:
            raise ValueError(f"block {k} is damaged")
    return ids
