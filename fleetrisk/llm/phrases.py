"""Removing repeated phrases, found by Aho-Corasick automata.

A phrase is a window of consecutive words. Hashes confirm which phrases of a
shard an earlier document holds. Those phrases are compiled into automata, and
all documents of the shard stream through them to locate every occurrence word
for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.llm.shards import answered, bucket_bits, exchange, pack_documents, unpack
from fleetrisk.llm.store import work_folder

PHRASES_PER_AUTOMATON = 1 << 16
MIX = np.uint64(0x9E3779B97F4A7C15)
FIRST = np.iinfo(np.int64).min
RESULT = "id long, n_words long, n_removed long, kept binary"


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a shard's words, and how many words each document has."""
    words = [text.split() for text in texts]
    sizes = np.array([len(own) for own in words])
    return np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(words)), np.uint64, sizes.sum()), sizes


def _phrases(words: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, document number and first word of every phrase of a shard."""
    n = max(len(words) - width + 1, 0)
    mixed = np.zeros(n, np.uint64)
    for k in range(width):
        mixed = mixed * MIX + words[k:k + n]
    mixed ^= mixed >> np.uint64(32)
    mixed *= MIX
    doc = np.repeat(np.arange(len(sizes)), sizes)
    at = np.flatnonzero(doc[:n] == doc[width - 1:width - 1 + n])
    return mixed[at], doc[at], at


def _ids(ids: list[int | None]) -> np.ndarray:
    """Ids for comparison; a null comes before all others."""
    return np.array([FIRST if i is None else i for i in ids], np.int64)


def _distinct(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct phrases in order, the least and largest id with each, and where each occurs first."""
    order = np.lexsort((owners, hashes))
    ordered = hashes[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)])
    last = np.r_[first[1:], len(ordered)][:len(first)] - 1
    return ordered[first], owners[order[first]], owners[order[last]], order[first]


def _later(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Entries whose phrase a smaller id holds; entries come sorted by phrase, then id."""
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return owners > np.repeat(owners[first], np.diff(np.r_[first, len(keys)]))


def _spelled(words: np.ndarray) -> tuple[str, int]:
    """Words as a fixed number of letters each, of 256 kinds, and that number.

    Automata look through the successors of a state one by one, so few kinds of
    letters keep them fast, however many words there are.
    """
    _, number = np.unique(words, return_inverse=True)
    size = -(-int(number.max(initial=1)).bit_length() // 8)
    letters = number[:, None] >> np.arange(0, 8 * size, 8) & 255
    return letters.astype(np.uint8).tobytes().decode("latin-1"), size


def _locate(words: np.ndarray, sizes: np.ndarray, owners: np.ndarray, starts: np.ndarray, after: np.ndarray, width: int) -> np.ndarray:
    """Which words of a shard the phrases cover.

    A phrase is given by the first word of one occurrence, and the id after
    which documents lose it.
    """
    (text, letters), ends = _spelled(words), np.cumsum(sizes)
    change = np.zeros(len(words) + 1, np.int32)
    for at in range(0, len(starts), PHRASES_PER_AUTOMATON):
        automaton = ahocorasick.Automaton()
        for start, least in zip(starts[at:at + PHRASES_PER_AUTOMATON].tolist(), after[at:at + PHRASES_PER_AUTOMATON].tolist()):
            automaton.add_word(text[letters * start:letters * (start + width)], least)
        automaton.make_automaton()
        for end, size, owner in zip(ends.tolist(), sizes.tolist(), owners.tolist()):
            if size >= width:
                own = automaton.iter(text, letters * (end - size), letters * end)
                if found := [last // letters for last, least in own if owner > least and last % letters == letters - 1]:
                    last = np.array(found) + 1
                    change[last - width] += 1
                    change[last] -= 1
    return np.cumsum(change[:-1]) > 0


def remove_repeated_phrases(docs: DataFrame, width: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the words of phrases that a document with a smaller id holds too.

    Returns ``id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words
    joined by single spaces, in UTF-8. A phrase is ``width`` consecutive
    words, words end at ASCII white space, and phrases are judged on the input.
    A null text has no words. A null id counts as smaller than all others, and
    rows with equal ids as one document, none earlier than the other.
    """
    folder = work_folder(docs.sparkSession, "phrases")
    shards = pack_documents(docs, f"{folder}/shards", id_col, text_col)
    bits = bucket_bits((shards.agg(F.sum("bytes")).first()[0] or 0) / 6)

    def keys_of(ids: list, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found, doc, _ = _phrases(*_words(texts), width)
        return _distinct(found, _ids(ids)[doc])[:2]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, own_sizes, packed, answers in (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))):
            texts, owners = unpack(own_sizes, packed), _ids(ids)
            words, sizes = _words(texts)
            found, doc, start = _phrases(words, sizes, width)
            keys, least, largest, at = _distinct(found, owners[doc])
            earlier = answered(keys, bits, answers)
            shared = earlier | (largest > least)
            after = np.where(earlier, least - (least > FIRST), least)[shared]
            lost = _locate(words, sizes, owners, start[at[shared]], after, width)
            rows = []
            for ident, text, gone in zip(ids, texts, np.split(lost, np.cumsum(sizes)[:-1])):
                kept = list(compress(text.split(), ~gone)) if gone.any() else text.split()
                rows.append((ident, len(gone), len(gone) - len(kept), b" ".join(kept)))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["id", "n_words", "n_removed", "kept"])

    answers = exchange(shards, bits, keys_of, _later)
    return shards.join(answers, "shard", "left").select("ids", "sizes", "packed", "answers").mapInArrow(remove, RESULT)
