"""A context-mixing range coder for token ids.

Each block is coded on its own. It is cut into lanes of equal length that
numpy codes side by side, one id per lane and step, with one shared model:

* order 2 and order 1 each predict the id that last followed the same two ids
  or the same id, with a confidence that grows while they are right;
* how often either was right at the present pair of confidences, learned as the
  block goes, mixes the two with order 0, the frequency of every id so far.

The mixture gives the id its share of the coder's range. The decoder repeats
the same steps, so the model is never stored.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 1 << 14
STEPS_BETWEEN_COUNTS = 4
HASH_BITS = 20
SURE = 7
MIX_TOTAL = 1 << 11
COUNT_TOTAL = 1 << 20
COUNT_STEP = 24
TOP = np.uint64(1 << 48)
BOTTOM = np.uint64(1 << 32)
WORD = np.uint64(16)
HEADER = struct.Struct("<IIIII")


class _Model:
    """Adaptive predictions for all lanes at one step."""

    def __init__(self, n_ids: int, lanes: int):
        self.by_one = np.zeros(n_ids, np.int64)
        self.by_two = np.zeros(1 << HASH_BITS, np.int64)
        self.sure_one, self.sure_two = np.zeros(n_ids, np.int8), np.zeros(1 << HASH_BITS, np.int8)
        self.right = np.ones(((SURE + 1) ** 2, 3), np.int64)
        self.count = np.ones(n_ids, np.int64)
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.waiting: list[np.ndarray] = []
        self._sum_counts()

    def _sum_counts(self) -> None:
        self.below = np.concatenate(([0], np.cumsum(self.count)))
        self.total = self.below[-1]

    def predict(self) -> None:
        """Both predictions of every lane, and how the range is shared among them."""
        self.slot = (self.before * 40503 + self.last * 9973) & ((1 << HASH_BITS) - 1)
        self.two, self.one = self.by_two[self.slot], self.by_one[self.last]
        self.context = self.sure_two[self.slot].astype(np.int64) * (SURE + 1) + self.sure_one[self.last]
        mix = self.right
        self.share_two, self.share_one, self.share_rest = (np.take(mix[:, k], self.context) for k in range(3))
        self.whole = ((self.share_two + self.share_one + self.share_rest) * self.total).view(np.uint64)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each lane's id within ``whole``."""
        self.outcome = np.where(ids == self.two, 0, np.where(ids == self.one, 1, 2))
        known = self.share_two + self.share_one
        start = np.where(self.outcome == 0, 0, self.share_two) * self.total
        size = np.where(self.outcome == 0, self.share_two, self.share_one) * self.total
        rest = self.outcome == 2
        own = ids[rest]
        start[rest] = known[rest] * self.total + self.share_rest[rest] * self.below[own]
        size[rest] = self.share_rest[rest] * self.count[own]
        return start, size

    def find(self, point: np.ndarray) -> np.ndarray:
        """The id whose interval holds each lane's point."""
        known = (self.share_two + self.share_one) * self.total
        ids = np.where(point < self.share_two * self.total, self.two, self.one)
        rest = point >= known
        ids[rest] = np.searchsorted(self.below, (point[rest] - known[rest]) // self.share_rest[rest], "right") - 1
        return ids

    def learn(self, ids: np.ndarray) -> None:
        self.right += np.bincount(self.context * 3 + self.outcome, minlength=self.right.size).reshape(-1, 3)
        if (full := self.right.sum(1) > MIX_TOTAL).any():
            self.right[full] = np.maximum(self.right[full] * (MIX_TOTAL // 2) // self.right[full].sum(1)[:, None], 1)
        for table, sure, at, said in ((self.by_two, self.sure_two, self.slot, self.two), (self.by_one, self.sure_one, self.last, self.one)):
            sure[at] = np.where(said == ids, np.minimum(sure[at] + 1, SURE), 0)
            table[at] = ids
        self.waiting.append(ids)
        if len(self.waiting) == STEPS_BETWEEN_COUNTS:
            self.count += COUNT_STEP * np.bincount(np.concatenate(self.waiting), minlength=len(self.count))
            while self.count.sum() > COUNT_TOTAL:
                self.count = (self.count + 1) // 2
            self.waiting = []
            self._sum_counts()
        self.before, self.last = self.last, ids


def _shift(low: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Lanes whose leading 16 bits are settled, after making room where the range became too small."""
    settled = (low ^ (low + span)) < TOP
    narrow = ~settled & (span < BOTTOM)
    if narrow.any():
        span[narrow] = (~low[narrow] + np.uint64(1)) & (BOTTOM - np.uint64(1))
        settled |= narrow
    return np.flatnonzero(settled)


def _lanes(n: int) -> tuple[int, int]:
    """Lanes and steps for a block of ``n`` ids; small blocks have few lanes."""
    lanes = max(1, min(LANES, n // 64))
    return lanes, -(-n // lanes)


def encode_block(ids: np.ndarray) -> bytes:
    """One coded block: id count, vocabulary bound, sizes, checksum, then each lane's words."""
    ids = np.ascontiguousarray(ids, "<u4")
    n, n_ids = len(ids), int(ids.max(initial=0)) + 1
    if n_ids > COUNT_TOTAL // 2:
        raise ValueError(f"ids must be below {COUNT_TOTAL // 2}")
    lanes, steps = _lanes(n)
    padded = np.zeros(lanes * steps, np.int64)
    padded[:n] = ids
    grid = np.ascontiguousarray(padded.reshape(lanes, steps).T)
    model = _Model(n_ids, lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    words, owners = [], []
    for row in grid:
        model.predict()
        start, size = model.interval(row)
        span //= model.whole
        low += start.view(np.uint64) * span
        span *= size.view(np.uint64)
        while len(at := _shift(low, span)):
            words.append((low[at] >> np.uint64(48)).astype("<u2"))
            owners.append(at)
            low[at] <<= WORD
            span[at] <<= WORD
        model.learn(row)
    for _ in range(4):
        words.append((low >> np.uint64(48)).astype("<u2"))
        owners.append(np.arange(lanes))
        low <<= WORD
    owner = np.concatenate(owners)
    body = np.bincount(owner, minlength=lanes).astype("<u4").tobytes() + np.concatenate(words)[np.argsort(owner, kind="stable")].tobytes()
    return HEADER.pack(n, n_ids, lanes, len(body), zlib.crc32(ids.tobytes())) + body


def decode_block(header: bytes, body: bytes) -> np.ndarray:
    """The ids of one block; ``header`` is its first ``HEADER.size`` bytes. Raises ValueError if it is damaged."""
    n, n_ids, lanes, size, check = HEADER.unpack(header)
    steps = -(-n // lanes)
    sizes = np.frombuffer(body, "<u4", lanes).astype(np.int64)
    words = np.concatenate((np.frombuffer(body, "<u2", offset=4 * lanes), np.zeros(4, "<u2"))).astype(np.uint64)
    at = np.cumsum(sizes) - sizes
    model = _Model(n_ids, lanes)
    low, span, code = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0)), np.zeros(lanes, np.uint64)
    for _ in range(4):
        code = code << WORD | words[at]
        at += 1
    grid = np.empty((steps, lanes), np.int64)
    for step in range(steps):
        model.predict()
        span //= model.whole
        point = np.minimum((code - low) // span, model.whole - np.uint64(1)).view(np.int64)
        ids = model.find(point)
        start, size = model.interval(ids)
        low += start.view(np.uint64) * span
        span *= size.view(np.uint64)
        while len(lane := _shift(low, span)):
            code[lane] = code[lane] << WORD | words[np.minimum(at[lane], len(words) - 1)]
            at[lane] += 1
            low[lane] <<= WORD
            span[lane] <<= WORD
        model.learn(ids)
        grid[step] = ids
    ids = grid.T.ravel()[:n].astype("<u4")
    if zlib.crc32(ids.tobytes()) != check:
        raise ValueError("a block's checksum does not match its ids")
    return ids
