"""Encoding text through a cache of its pre-tokens.

A tokenizer works on each pre-token alone, and most pre-tokens of a corpus are
frequent, so a worker encodes a unit of text once and looks it up afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

#: A space starts a new unit of byte-level BPE text unless white space (or a byte that may begin a non-ASCII space) follows.
SPACED_UNIT = re.compile(rb"(?= [\x21-\x7e\xc3-\xdf\xe4-\xf4])")
ODD_SPACE = re.compile(rb" (?![\x21-\x7e\xc3-\xdf\xe4-\xf4])")
LONGEST_KEPT = 64
KEPT_BYTES = 32 << 20
#: About what Python adds to an entry besides the unit and what it becomes.
ENTRY_BYTES = 160
GROUP_SIZE = 1 << 20


def spaced_units(text: bytes) -> list[bytes]:
    """Units of a text for tokenizers that keep white space as a word's first character."""
    if ODD_SPACE.search(text):
        return SPACED_UNIT.split(text)
    return text.replace(b" ", b"\xff ").split(b"\xff")  # a byte that UTF-8 never holds


class UnitCache(dict):
    """Maps units of text to what ``encode`` makes of them, encoding new ones in batches.

    Only units of ordinary length are kept, and the cache starts anew when it
    holds about `KEPT_BYTES`, so its memory is bounded whatever the text holds.
    """

    def __init__(self, encode: Callable[[list[bytes]], Iterable], known: dict | None = None):
        super().__init__()
        self.encode = encode
        self.known = known or {}
        self.long: dict = {}
        self.size = 0

    def __missing__(self, unit: bytes):
        return self.known[unit] if unit in self.known else self.long[unit]

    def _learn(self, units: Iterable[bytes]) -> None:
        new = [u for u in dict.fromkeys(units) if u not in self and u not in self.known]
        if self.size > KEPT_BYTES:
            self.clear()
            self.size = 0
            new = [u for u in dict.fromkeys(units) if u not in self.known]
        for unit, made in zip(new, self.encode(new)):
            if len(unit) <= LONGEST_KEPT:
                self[unit] = made
                self.size += ENTRY_BYTES + len(unit) + (len(made) if isinstance(made, bytes) else 0)
            else:
                self.long[unit] = made

    def each(self, texts: Iterable, split: Callable[..., list]) -> Iterator[list]:
        """For every text, what its units become, in order; new units are encoded once for about a megabyte of text."""
        for group in grouped(texts):
            units = [split(text) for text in group]
            try:
                found = [list(map(self.__getitem__, own)) for own in units]
            except KeyError:
                self._learn([u for own in units for u in own])
                found = [list(map(self.__getitem__, own)) for own in units]
            self.long.clear()
            yield from found


def grouped(texts: Iterable, limit: int = GROUP_SIZE) -> Iterator[list]:
    """Runs of texts that together hold about ``limit`` characters or bytes; the last may be empty."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= limit:
            yield group
            group, size = [], 0
    yield group
