"""Removing byte strings that occur more than once in the corpus, with suffix sorting.

Equal strings of a given length have the same smallest hash of their k-byte
parts, their anchor. Anchors that occur once rule out most of the text. The
rest is cut in pieces, one for each run of strings with a common anchor, and
pieces with equal anchors meet in one group, where the sorted suffixes of all
distinct pieces show which strings repeat.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fleetrisk.llm.pretokens import grouped
from fleetrisk.llm.shards import answered, bucket_bits, bucket_slices, exchange, pack_documents, unpack
from fleetrisk.llm.store import saved, work_folder
from fleetrisk.llm.suffixes import suffix_order

PART = 32
BLOCK = 1 << 18
TEXT_PER_GROUP = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
BYTE_CODES = np.random.default_rng(32).integers(1, 1 << 63, 256, np.uint64)


def window_hashes(text: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width``-byte string of a text, built from those of half the length."""
    total, done, own, size, factor = None, 0, BYTE_CODES[text], 1, MIX
    while done < width:
        if width & size:
            part = own[done:]
            total = part if total is None else total[:len(part)] * factor + part
            done += size
        if done < width:
            own = own[:-size] * (factor | np.uint64(1)) + own[size:] if len(own) > size else own[:0]
            own, size, factor = own ^ (own >> np.uint64(31)), 2 * size, np.uint64(int(factor) * int(MIX) % (1 << 64))
    return total[:max(len(text) - width + 1, 0)]


def _extreme(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """Smallest or largest value of every ``width`` consecutive ones."""
    size = 1
    while 2 * size <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    return best(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def _block_anchors(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of the string at every byte (0 where a document ends before it does), and every part that is one."""
    text = np.frombuffer(b"".join(texts), np.uint8)
    anchors = np.zeros(len(text), np.uint64)
    if len(text) < width:
        return anchors, anchors[:0]
    parts = window_hashes(text, PART) | np.uint64(1)
    span = width - PART + 1
    anchors[:len(text) - width + 1] = _extreme(parts, span, np.minimum)
    for end in np.cumsum([len(t) for t in texts]).tolist():
        anchors[max(end - width + 1, 0):end] = 0
    # A part is an anchor if it is the smallest in any string that holds it.
    padded = np.concatenate((np.zeros(span - 1, np.uint64), anchors[:len(parts)]))
    chosen = parts[_extreme(padded, span, np.maximum) == parts]
    # The smallest hashes share their leading bits, which name the buckets; an odd factor spreads them and keeps them distinct.
    return anchors * MIX, chosen * MIX


def _anchors(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchor of the string at every byte of a shard, and the distinct anchors with 2 for those found twice, else 1.

    Documents are taken in blocks whose arrays stay small: a worker keeps such memory, but gives back and clears larger arrays at every step.
    """
    anchors, chosen = zip(*(_block_anchors(block, width) for block in grouped(texts, BLOCK)))
    found, count = np.unique(np.concatenate(chosen), return_counts=True)
    return np.concatenate(anchors), found, np.minimum(count, 2)


def _repeated(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[first, len(keys)])
    return np.repeat(np.add.reduceat(counts, first) > 1, sizes)


def _pieces(texts: list[bytes], width: int, bits: int, groups: int, answers: list[dict] | None) -> Iterator[tuple[int, list[tuple]]]:
    """Per group, the distinct pieces of a shard with recurring anchors: anchor, bytes and start positions."""
    anchors, found, _ = _anchors(texts, width)
    recurring = found[answered(found, bits, answers)]
    if not len(recurring):
        return
    first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    last = np.r_[first[1:], len(anchors)] - 1
    place = np.minimum(np.searchsorted(recurring, anchors[first]), len(recurring) - 1)
    wanted = recurring[place] == anchors[first]
    text, pieces = b"".join(texts), {}
    for anchor, start, end in zip(anchors[first[wanted]].tolist(), first[wanted].tolist(), last[wanted].tolist()):
        pieces.setdefault((anchor, text[start:end + width]), []).append(start)
    ordered = sorted(pieces.items(), key=lambda item: item[0][0])
    keys = np.array([anchor for (anchor, _), _ in ordered], np.uint64)
    for bucket, own in bucket_slices(keys, groups):
        yield bucket, [(anchor, piece, starts) for (anchor, piece), starts in ordered[own]]


def repeated_strings(pieces: list[bytes], width: int, folder: str | None = None) -> list[np.ndarray]:
    """For every piece, which of its ``width``-byte strings occur more than once in all pieces."""
    text = np.frombuffer(b"".join(pieces), np.uint8)
    order = suffix_order(text, width, folder)
    sizes = np.array([len(p) for p in pieces])
    ends = np.repeat(np.cumsum(sizes), sizes)
    order = order[ends[order] - order >= width]
    hashes = window_hashes(text, width)[order]
    same = hashes[1:] == hashes[:-1]
    again = np.zeros(len(text), bool)
    again[order[np.r_[False, same] | np.r_[same, False]]] = True
    return [part[:len(part) - width + 1] for part in np.split(again, np.cumsum(sizes)[:-1])]


def _runs(marks: np.ndarray) -> np.ndarray:
    """Start and end of every run of set marks, one row each."""
    edges = np.diff(np.r_[0, marks.astype(np.int8), 0])
    return np.stack((np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)), 1)


def _by_anchor(keys: list[tuple[int, bytes]]) -> Iterator[list[tuple[int, bytes]]]:
    """Pieces in parts of about `BLOCK` bytes that share no anchor, and so no string."""
    part, size = [], 0
    for key in sorted(keys, key=lambda k: k[0]):
        if size >= BLOCK and key[0] != part[-1][0]:
            yield part
            part, size = [], 0
        part.append(key)
        size += len(key[1])
    if part:
        yield part


def _judge(rows: pd.DataFrame, width: int, folder: str) -> pd.DataFrame:
    """Spans to remove per shard, from all pieces of one bucket."""
    seen: dict[tuple[int, bytes], list] = {}
    for shard, anchors, sizes, pieces, counts, starts in rows.itertuples(index=False):
        at, places = 0, iter(np.frombuffer(starts, "<i8").tolist())
        for anchor, size, n in zip(np.frombuffer(anchors, np.uint64).tolist(), np.frombuffer(sizes, "<i8").tolist(), np.frombuffer(counts, "<i8").tolist()):
            seen.setdefault((anchor, pieces[at:at + size]), []).extend((shard, next(places)) for _ in range(n))
            at += size
    kinds = pd.Series([anchor for anchor, _ in seen]).value_counts()
    # Copies of the only piece with an anchor repeat as a whole; all others are sorted.
    whole = {key for key, places in seen.items() if len(places) > 1}
    mixed = [key for key in seen if key not in whole or kinds[key[0]] > 1]
    found = {key: marks for part in _by_anchor(mixed) for key, marks in zip(part, repeated_strings([piece for _, piece in part], width, folder))}
    spans: dict[int, list] = {}
    for key, places in seen.items():
        runs = [(0, len(key[1]))] if key in whole else [(s, e + width - 1) for s, e in _runs(found[key]).tolist()]
        for shard, start in places:
            spans.setdefault(shard, []).extend((start + s, start + e) for s, e in runs)
    return pd.DataFrame({"shard": list(spans), "spans": [np.array(s, "<i8").tobytes() for s in spans.values()]})


def remove_repeats(docs: DataFrame, width: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes of ``width``-byte strings that start anywhere else too.

    Returns ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept``, the remaining bytes. Strings are judged on the UTF-8
    input, never cross documents, and may overlap or repeat within a document.
    All occurrences go, the first included. A null text counts as empty; ids
    are only passed on, so they may be null or repeat.
    """
    if width < 2 * PART:
        raise ValueError(f"width must be at least {2 * PART}")
    folder = work_folder(docs.sparkSession, "repeats")
    shards = pack_documents(docs, f"{folder}/shards", id_col, text_col)
    size = shards.agg(F.sum("bytes")).first()[0] or 0
    bits, groups = bucket_bits(size / 8), max(0, math.ceil(math.log2(max(size / TEXT_PER_GROUP, 1))))
    anchors = exchange(shards, bits, lambda ids, texts: _anchors(texts, width)[1:], _repeated)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["bucket", "shard", "anchors", "sizes", "pieces", "counts", "starts"]
        for shard, own_sizes, packed, answers in (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))):
            texts = unpack(own_sizes, packed)
            rows = [(bucket, shard, np.array([a for a, _, _ in own], np.uint64).tobytes(), np.array([len(p) for _, p, _ in own], "<i8").tobytes(), b"".join(p for _, p, _ in own),
                     np.array([len(s) for _, _, s in own], "<i8").tobytes(), np.array([x for _, _, s in own for x in s], "<i8").tobytes()) for bucket, own in _pieces(texts, width, bits, groups, answers)]
            columns = list(zip(*rows)) or [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int32(), pa.int64(), *[pa.binary()] * 5))], names)

    sent = shards.join(anchors, "shard").select("shard", "sizes", "packed", "answers").mapInArrow(send, "bucket int, shard long, anchors binary, sizes binary, pieces binary, counts binary, starts binary")
    columns = ["shard", "anchors", "sizes", "pieces", "counts", "starts"]
    judged = sent.groupBy("bucket").applyInPandas(lambda rows: _judge(rows[columns], width, f"{folder}/queues"), "shard long, spans binary")
    spans = saved(judged.groupBy("shard").agg(F.collect_list("spans").alias("spans")), f"{folder}/spans")
    return shards.join(spans, "shard", "left").select("ids", "sizes", "packed", "spans").mapInArrow(_cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeats(docs: DataFrame, width: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with `remove_repeats` applied to their texts; all rows and other columns stay.

    Characters that a cut leaves incomplete are dropped. A null text becomes empty.
    """
    key, kept = "repeats_key" + "_" * max(map(len, docs.columns)), "repeats_kept" + "_" * max(map(len, docs.columns))

    @arrow_udf("string")
    def readable(texts: pa.Array) -> pa.Array:
        return pa.array([t.decode("utf-8", "ignore") for t in texts.to_pylist()], pa.string())

    keyed = docs.withColumn(key, F.xxhash64(id_col, text_col))
    cut = remove_repeats(keyed, width, key, text_col).select(F.col("id").alias(key), F.col("kept").alias(kept)).dropDuplicates([key])
    joined = keyed.join(cut, key).withColumn(text_col, readable(F.col(kept)))
    return joined.select(docs.columns)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the spans out of a shard's documents."""
    for ids, sizes, packed, spans in (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))):
        texts, change = unpack(sizes, packed), np.zeros(sum(sizes) + 1, np.int32)
        for starts, ends in (np.frombuffer(s, "<i8").reshape(-1, 2).T for s in spans or ()):
            np.add.at(change, starts, 1)
            np.add.at(change, ends, -1)
        gone, rows, at = np.cumsum(change) > 0, [], 0
        for ident, text in zip(ids, texts):
            own = gone[at:at + len(text)]
            at += len(text)
            runs = _runs(own)
            kept = np.frombuffer(text, np.uint8)[~own].tobytes() if len(runs) else text
            rows.append((ident, len(text), len(text) - len(kept), len(runs), kept))
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (*[pa.int64()] * 4, pa.binary()))], ["id", "n_bytes", "n_removed", "n_spans", "kept"])
