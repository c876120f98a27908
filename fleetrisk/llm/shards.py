"""Documents packed in shards, and a compact exchange of keys between them.

A shard is one row with about a megabyte of whole documents, compressed. To learn which of
its keys (hashes of windows, say) other shards hold too, each shard sends every
bucket of the key space one sorted array and gets back one bit per key. A key
costs a few bytes instead of a row, and a key that many documents share is sent
once per shard, so no bucket grows with its frequency.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.llm.store import saved

SHARD_BYTES = 1 << 20
KEYS_PER_BUCKET = 1 << 21
SHARD = "shard long, ids array<long>, sizes array<int>, packed binary, bytes long"


def pack_documents(docs: DataFrame, path: str, id_col: str, text_col: str) -> DataFrame:
    """Write the documents as shards; null texts become empty."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size, number = [], [], 0, TaskContext.get().partitionId() << 32

        def row() -> pa.RecordBatch:
            columns = ([number], [ids], [[len(t) for t in texts]], [pa.compress(b"".join(texts), "zstd", asbytes=True)], [size])
            kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in SHARD.split(", ")])

        for batch in batches:
            for ident, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(ident)
                texts.append(text)
                size += len(text)
                if size >= SHARD_BYTES:
                    yield row()
                    ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield row()

    columns = F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return saved(docs.select(*columns).mapInArrow(pack, SHARD), path)


def unpack(sizes: list[int], packed: bytes) -> list[bytes]:
    """The texts of a shard."""
    text, ends = pa.decompress(packed, sum(sizes), "zstd", asbytes=True), [0, *accumulate(sizes)]
    return [text[s:e] for s, e in zip(ends, ends[1:])]


def bucket_bits(keys: float) -> int:
    """Leading key bits that name a bucket, for about `KEYS_PER_BUCKET` keys in each."""
    return max(0, math.ceil(math.log2(max(keys / KEYS_PER_BUCKET, 1))))


def bucket_slices(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The part of a sorted key array that lies in each bucket, empty ones left out."""
    ends = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else np.array([], int)
    bounds = [0, *ends.tolist(), len(keys)]
    yield from ((b, slice(s, e)) for b, (s, e) in enumerate(zip(bounds, bounds[1:])) if e > s)


def _planes(values: np.ndarray) -> bytes:
    """Numbers byte by byte: all first bytes, then all second ones. In sorted keys most leading bytes are equal, so Spark's compression shrinks them."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _numbers(planes: bytes, kind: str) -> np.ndarray:
    """What `_planes` was given."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind)[:, 0]


def exchange(shards: DataFrame, bits: int, keys_of: Callable[[list, list[bytes]], tuple[np.ndarray, np.ndarray]], judge: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """One bit per key of every shard: ``shard``, ``answers`` (a list of bucket and packed bits).

    ``keys_of`` turns a shard's ids and texts into sorted distinct keys and a
    long for each. ``judge`` gets the keys and longs of all shards in one
    bucket, sorted by key, then long, and says which entries get a set bit.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, ids, sizes, packed in (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))):
            keys, values = keys_of(ids, unpack(sizes, packed))
            rows = []
            for bucket, own in bucket_slices(keys, bits):
                known, place = np.unique(values[own], return_inverse=True)
                rows.append((bucket, shard, _planes(keys[own]), _planes(place.astype("<u4" if len(known) > 65535 else "<u2")), known.tobytes()))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int32(), pa.int64(), *[pa.binary()] * 3)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["bucket", "shard", "keys", "place", "known"])

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [_numbers(k, "<u8") for k in rows["keys"]]
        values = [np.frombuffer(n, np.int64)[_numbers(p, "<u2" if len(p) == 2 * len(k) else "<u4")] for k, p, n in zip(keys, rows["place"], rows["known"])]
        all_keys, all_values = np.concatenate(keys), np.concatenate(values)
        order = np.lexsort((all_values, all_keys))
        found = np.empty(len(order), bool)
        found[order] = judge(all_keys[order], all_values[order])
        ends = np.cumsum([len(k) for k in keys])
        parts = [np.packbits(p).tobytes() for p in np.split(found, ends[:-1])]
        return pd.DataFrame({"shard": rows["shard"], "bucket": rows["bucket"], "found": parts})

    sent = shards.select("shard", "ids", "sizes", "packed").mapInArrow(send, "bucket int, shard long, keys binary, place binary, known binary")
    answers = sent.groupBy("bucket").applyInPandas(answer, "shard long, bucket int, found binary")
    return answers.groupBy("shard").agg(F.collect_list(F.struct("bucket", "found")).alias("answers"))


def answered(keys: np.ndarray, bits: int, answers: list[dict] | None) -> np.ndarray:
    """The bits that `exchange` returned for a shard's sorted keys."""
    found, parts = np.zeros(len(keys), bool), {a["bucket"]: a["found"] for a in answers or ()}
    for bucket, own in bucket_slices(keys, bits):
        found[own] = np.unpackbits(np.frombuffer(parts[bucket], np.uint8), count=own.stop - own.start)
    return found
