"""Groups rare spellings of a word with the common one they differ from in one letter.

Two words with one difference agree before or after it. Each word is therefore
filed under its outer letters with a window of letters left open, once with
the window in its first half and once in its second. Only words with equal
outer letters are compared, and only by their windows. Where too many words
share their outer letters, the window is halved again.

Within a block of words, the comparison is bit-sliced: for every position and
letter of the window one bit per word says whether the word has that letter
there. Walking along a word then keeps, with a few bitwise operations per
letter, the set of all words that agree so far and the sets of those with one
difference, with the positions behind an extra letter shifted by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.llm.store import saved

WORDS_PER_BLOCK = 1024
MOST_TOGETHER = 8192
PLACE = ["length", "lo", "hi", "outer"]
SHORTEST = 2


def _filed(word: Column, length: Column, lo: Column, hi: Column) -> Column:
    """A word under its letters outside a window of words of ``length`` letters; the word may be one longer."""
    behind = F.char_length(word) - length + hi
    outer = F.concat(F.substring(word, F.lit(1), lo), F.substring(word, behind + 1, length))
    return F.struct(length.alias("length"), lo.alias("lo"), hi.alias("hi"), outer.alias("outer"), F.substring(word, lo + 1, behind - lo).alias("inner"))


def _halves(word: Column, length: Column, lo: Column, hi: Column) -> list[Column]:
    middle = F.floor((lo + hi) / 2).cast("int")
    return [_filed(word, length, lo, middle), _filed(word, length, middle, hi)]


def _filed_words(words: DataFrame, folder: str) -> DataFrame:
    """Every word in its windows, with no more than `MOST_TOGETHER` words under the same outer letters if they can be split."""
    size = F.char_length("word")
    places = [p for length in (size, size - 1) for p in _halves(F.col("word"), length, F.lit(0), length)]
    filed = words.select("word", "n", F.inline(F.filter(F.array(*places), lambda p: p["length"] >= SHORTEST)))
    done, turn = [], 0
    while True:
        crowded = filed.groupBy(*PLACE).count().where((F.col("count") > MOST_TOGETHER) & (F.col("hi") - F.col("lo") > 1)).drop("count")
        crowded = saved(crowded, f"{folder}/crowded-{turn}")
        if not crowded.limit(1).count():
            break
        done.append(filed.join(crowded, PLACE, "left_anti"))
        split = F.inline(F.array(*_halves(F.col("word"), *map(F.col, PLACE[:3]))))
        filed = saved(filed.join(crowded, PLACE, "left_semi").select("word", "n", split), f"{folder}/split-{turn}")
        turn += 1
    for part in done:
        filed = filed.unionByName(part)
    return filed


def _bits(flags: np.ndarray) -> np.ndarray:
    """Rows of flags as rows of 64-bit words."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


def near_in_window(asked: np.ndarray, known: np.ndarray, asked_group: np.ndarray, known_group: np.ndarray, last: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``known`` differ from each of the ``asked`` in one letter: pairs of row numbers.

    Both are letter codes, a row per word and zeros behind its end. The asked
    have one letter less than there are columns; the known may have one more.
    Rows of different groups never match. A letter added at the very end
    counts only in the ``last`` window, since the next one finds it too.
    """
    letters, codes = np.unique(np.concatenate([known.ravel(), asked.ravel()]), return_inverse=True)
    known, asked = codes[: known.size].reshape(known.shape), codes[known.size :].reshape(asked.shape)
    width = asked.shape[1] - 1
    longer = letters[known[:, width]] != 0
    slices = _bits(known.T[:, None, :] == np.arange(len(letters))[None, :, None])
    groups = np.unique(asked_group)
    agree = _bits(groups[:, None] == known_group[None, :])[np.searchsorted(groups, asked_group)]
    replaced, added = np.zeros_like(agree), np.zeros_like(agree)
    for at in range(width):
        same, shifted = slices[at, asked[:, at]], slices[at + 1, asked[:, at]]
        differ = agree & ~same
        replaced = replaced & same | differ
        added = (added | differ) & shifted
        agree &= same
    if last:
        added |= agree
    near = replaced & ~_bits(longer) | added & _bits(longer)
    rows = np.flatnonzero(near.any(axis=1))
    found = np.unpackbits(near[rows].view(np.uint8), axis=1, count=len(known), bitorder="little")
    asked_at, known_at = np.nonzero(found)
    return rows[asked_at], known_at


def _coded(texts: list[str], width: int) -> np.ndarray:
    return np.array(texts, f"<U{width}").view(np.uint32).reshape(len(texts), width)


class _Block:
    """Words of one kind of window, in whole groups of equal outer letters."""

    def __init__(self, length: int, lo: int, hi: int, outer: list[str], inner: list[str], n: np.ndarray):
        self.last, self.width, self.n = hi == length, hi - lo, n
        self.group = np.cumsum([a != b for a, b in zip(outer, outer[:1] + outer)])
        self.codes = _coded(inner, self.width + 1)
        self.words = [o[:lo] + i + o[lo:] for o, i in zip(outer, inner)]
        order = sorted(range(len(n)), key=lambda i: (-n[i], self.words[i]))
        self.rank, self.by_rank = np.empty(len(n), np.int64), np.array(order)
        self.rank[order] = np.arange(len(n))

    def near(self) -> tuple[np.ndarray, np.ndarray]:
        """Per word, its near words in this block and the rank of the most frequent one."""
        count, best = np.zeros(len(self.n), np.int64), np.full(len(self.n), len(self.n))
        short = np.flatnonzero(self.codes[:, self.width] == 0)
        for a in range(0, len(short), WORDS_PER_BLOCK):
            asked = short[a : a + WORDS_PER_BLOCK]
            first, end = np.searchsorted(self.group, [self.group[asked[0]], self.group[asked[-1]] + 1])
            for k in range(first, end, WORDS_PER_BLOCK):
                known = np.arange(k, min(k + WORDS_PER_BLOCK, end))
                x, y = near_in_window(self.codes[asked], self.codes[known], self.group[asked], self.group[known], self.last)
                x, y = asked[x], known[y]
                grown = self.codes[y, self.width] != 0
                for one, other in ((x, y), (y[grown], x[grown])):
                    count += np.bincount(one, minlength=len(count))
                    np.minimum.at(best, one, self.rank[other])
        return count, best

    def result(self) -> pa.RecordBatch:
        count, best = self.near()
        rows = np.flatnonzero(count)
        forms = self.by_rank[best[rows]]
        columns = [[self.words[i] for i in rows], count[rows], [self.words[i] for i in forms], self.n[forms]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64()))], ["word", "near", "form", "form_n"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    """Runs of whole groups from sorted rows; a group is never larger than the filing allows."""
    held, kind, outer = [], None, None

    def block() -> _Block:
        letters, inner, n = zip(*held)
        return _Block(*kind, list(letters), list(inner), np.array(n))

    for batch in batches:
        for length, lo, hi, letters, inner, n in zip(*(c.to_pylist() for c in batch.columns)):
            if held and ((length, lo, hi) != kind or letters != outer and len(held) * (hi - lo + 1) >= 8 * WORDS_PER_BLOCK):
                yield block()
                held = []
            kind, outer = (length, lo, hi), letters
            held.append((letters, inner, n))
    if held:
        yield block()


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        yield block.result()


def spelling_variants(words: DataFrame, folder: str, times: int = 10) -> DataFrame:
    """The common form of every word, if it has one: ``word, form, root, n, n_near, form_n``.

    ``words`` has one row per distinct ``word`` with its frequency ``n``; words
    of one letter have no near words. Words are near if one inserted, deleted
    or replaced letter (code point) turns one into the other. A word's form is
    its most frequent near word, the first in code-point order on ties, if that
    occurs at least ``times`` as often; else it is null. ``root`` follows forms
    to the last one and is the word itself if it has none. Null words are
    ignored. Words that occur twice in ``words`` count with both frequencies.
    """
    counted = words.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    counted = saved(counted, f"{folder}/words")
    filed = _filed_words(counted, folder).select(*PLACE, "inner", "n").repartition(*PLACE).sortWithinPartitions(*PLACE)
    found = filed.mapInArrow(_compared, "word string, near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), F.col("form"))).alias("best")
    near = found.groupBy("word").agg(F.sum("near").alias("n_near"), best)
    common = -F.col("best.order") >= times * F.col("n")
    known = saved(
        counted.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, F.col("best.form")).alias("form"), F.when(common, -F.col("best.order")).alias("form_n")),
        f"{folder}/forms")
    steps = known.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(_doublings(known, times)):
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return known.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _doublings(known: DataFrame, times: int) -> int:
    """How often steps along forms must be doubled; frequencies grow by ``times`` with every step."""
    most = known.agg(F.max("n")).first()[0] or 1
    return math.ceil(math.log2(max(math.log(most, times), 1)))
