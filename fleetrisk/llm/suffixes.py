"""Suffix order of a text by induced sorting, with queues that overflow to disk.

The order of a few suffixes (those starting where the text turns from falling
to rising) induces that of all others: a scan in order puts each suffix's left
neighbour into the queue of its first byte. Queues are emptied byte by byte, so
every scan works on whole arrays, and only the current byte's queue has to be
in memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
from pyarrow.fs import FileSystem

HELD_BYTES = 256 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


class ByteQueues:
    """First-in-first-out queues of text positions, one per byte; beyond ``held`` bytes they go to files in ``folder``."""

    def __init__(self, folder: str | None = None, held: int = HELD_BYTES):
        self.queues: list[list] = [[] for _ in range(256)]
        self.folder, self.limit, self.size = folder, held, 0

    def push(self, positions: np.ndarray, first: np.ndarray) -> None:
        """Append positions to the queues of their first bytes, keeping their order."""
        order = np.argsort(first, kind="stable")
        ends = np.cumsum(np.bincount(first, minlength=256))
        for byte in np.flatnonzero(np.bincount(first, minlength=256)).tolist():
            self.queues[byte].append(positions[order[ends[byte - 1] if byte else 0:ends[byte]]])
        self.size += positions.nbytes
        if self.folder and self.size > self.limit:
            self._overflow()

    def _overflow(self) -> None:
        files, root = FileSystem.from_uri(self.folder)
        files.create_dir(root, recursive=True)
        for queue in self.queues:
            if held := [a for a in queue if isinstance(a, np.ndarray)]:
                path = f"{root}/{uuid.uuid4().hex}.queue"
                with files.open_output_stream(path) as out:
                    out.write(np.concatenate(held).tobytes())
                queue[:] = [a for a in queue if not isinstance(a, np.ndarray)] + [path]
        self.size = 0

    def pop(self, byte: int) -> np.ndarray:
        """Everything in one queue, oldest first."""
        parts = []
        for part in self.queues[byte]:
            if isinstance(part, str):
                files, _ = FileSystem.from_uri(self.folder)
                with files.open_input_stream(part) as file:
                    part = np.frombuffer(file.read(), np.int64)
            else:
                self.size -= part.nbytes
            parts.append(part)
        self._forget(byte)
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)

    def _forget(self, byte: int) -> None:
        for path in (p for p in self.queues[byte] if isinstance(p, str)):
            FileSystem.from_uri(self.folder)[0].delete_file(path)
        self.queues[byte] = []


def _rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last is not."""
    change = np.sign(text[1:].astype(np.int16) - text[:-1])
    at = np.where(change != 0, np.arange(len(change)), len(change))
    following = np.minimum.accumulate(at[::-1])[::-1]
    return np.r_[np.r_[change, -1][following] > 0, False]


def _scan(text: np.ndarray, wanted: np.ndarray, queues: ByteQueues, byte: int) -> Iterator[np.ndarray]:
    """Empty one byte's queue in rounds, queueing the wanted left neighbours of what comes out."""
    batch = queues.pop(byte)
    while len(batch):
        yield batch
        left = batch[batch > 0] - 1
        left = left[wanted[left]]
        first = text[left]
        queues.push(left[first != byte], first[first != byte])
        batch = left[first == byte]


def _induce(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray, folder: str | None) -> np.ndarray:
    """All suffixes in order, from the order of the seeds."""
    none, falling = np.zeros(0, np.int64), ~rising
    first = text[seeds]
    order = np.argsort(first, kind="stable")
    seeds = np.split(seeds[order], np.cumsum(np.bincount(first, minlength=256))[:-1])
    up = ByteQueues(folder)
    up.push(np.array([len(text) - 1]), text[-1:])
    fallen = []
    for byte in range(256):
        fallen.append(np.concatenate([none, *_scan(text, falling, up, byte)]))
        up.push(seeds[byte] - 1, text[seeds[byte] - 1])
    down, parts = ByteQueues(folder), []
    for byte in range(255, -1, -1):
        parts.append(np.concatenate([none, *_scan(text, rising, down, byte)]))
        parts.append(fallen[byte][::-1])
        left = parts[-1][parts[-1] > 0] - 1
        left = left[rising[left]]
        down.push(left, text[left])
    return np.concatenate(parts)[::-1]


def _ranked(values: np.ndarray, follow: np.ndarray) -> np.ndarray:
    """Dense ranks, from 1, of pairs of ranks."""
    pairs = values * (len(values) + 1) + follow
    order = np.argsort(pairs)
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.cumsum(np.r_[1, np.diff(pairs[order]) != 0])
    return ranks


def suffix_order(text: np.ndarray, depth: int, folder: str | None = None) -> np.ndarray:
    """Start positions of all suffixes of a byte array, sorted by at least their first ``depth`` bytes."""
    if not len(text):
        return np.zeros(0, np.int64)
    rising = _rising(text)
    seeds = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if len(seeds) > 1:
        # One pass orders the stretches between seeds. Equal stretches get equal names, and the names, doubled up to the depth, order the seeds.
        order = _induce(text, rising, seeds, folder)
        is_seed = np.zeros(len(text), bool)
        is_seed[seeds] = True
        order = order[is_seed[order]]
        powers = np.cumprod(np.full(len(text), MIX))
        sums = np.zeros(len(text) + 1, np.uint64)
        sums[1:] = text
        sums[1:] += np.uint64(1)
        sums[1:] *= powers
        np.cumsum(sums, out=sums)
        ends = np.r_[seeds[1:] + 1, len(text)]
        place = (np.cumsum(is_seed) - 1)[order]
        content = (sums[ends[place]] - sums[order]) * powers[len(text) - 1 - order]
        length = ends[place] - order
        new = (content[1:] != content[:-1]) | (length[1:] != length[:-1])
        names = np.empty(len(seeds), np.int64)
        names[place] = np.cumsum(np.r_[1, new])
        span = 1
        while 2 * span < depth and names.max() < len(names):  # a stretch has two bytes at least
            names = _ranked(names, np.r_[names[span:], np.zeros(min(span, len(names)), np.int64)])
            span *= 2
        seeds = seeds[np.argsort(names, kind="stable")]
        del order, is_seed, powers, sums, place, content, length, new, names
    return _induce(text, rising, seeds, folder)
