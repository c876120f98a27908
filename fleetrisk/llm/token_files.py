"""Token-id files: whole documents in id order, coded in independent blocks.

A file is a row of frames. A frame holds whole documents: a checked, deflated
table of their ids and lengths, then one block of their token ids coded by
`idcoder`. Any frame can be read alone.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetrisk.llm.idcoder import HEADER, decode_block, encode_block
from fleetrisk.llm.pretokens import UnitCache
from fleetrisk.llm.store import saved
from fleetrisk.llm.token_counts import TokenCounter

MAGIC = b"TIDS"
FRAME = struct.Struct("<4sII")
FRAME_IDS = 1 << 22
WORDS_AT_ONCE = 1 << 10
MANIFEST = "path string, frame int, offset long, size long, first_id long, n_docs long, n_tokens long"


class UnitEncoder:
    """Packed token ids of units of text.

    Single words are encoded as lines of one text, since a call for each costs
    more than the encoding. If the tokenizer does not give every line break its
    own id, they are encoded one by one like all other units.
    """

    def __init__(self, model: Tokenizer):
        self.model = model
        self.line_break = model.encode("\n", add_special_tokens=False).ids

    def __call__(self, units: list[bytes]) -> Iterator[bytes]:
        texts = [u.decode() for u in units]
        words = [t for t in texts if t.split() == [t.removeprefix(" ")]]
        made = {}
        for at in range(0, len(words), WORDS_AT_ONCE):
            made.update(zip(words[at:at + WORDS_AT_ONCE], self._lines(words[at:at + WORDS_AT_ONCE])))
        others = [t for t in texts if t not in made]
        made.update(zip(others, self._each(others)))
        return map(made.__getitem__, texts)

    def _each(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.model.encode_batch_fast(texts, add_special_tokens=False)]

    def _lines(self, words: list[str]) -> list[bytes]:
        packed, = self._each(["\n".join(words)])
        breaks = 4 * np.flatnonzero(np.frombuffer(packed, np.uint32) == self.line_break[0])
        if len(self.line_break) > 1 or len(breaks) != len(words) - 1:
            return self._each(words)
        return [packed[start:end] for start, end in zip([0, *(breaks + 4).tolist()], [*breaks.tolist(), len(packed)])]


_ENCODERS: dict[str, tuple[TokenCounter, UnitCache]] = {}


def _encoder(path: str) -> tuple[TokenCounter, UnitCache]:
    """One tokenizer and one cache of packed ids per worker process."""
    if path not in _ENCODERS:
        counter = TokenCounter(path)
        _ENCODERS[path] = counter, UnitCache(UnitEncoder(counter.model))
    return _ENCODERS[path]


def _frame(ids: list[int | None], tokens: list[bytes]) -> bytes:
    table = np.array([(i is None, i or 0, len(t) // 4) for i, t in zip(ids, tokens)], "<i8").T
    packed = zlib.compress(table.tobytes())
    return FRAME.pack(MAGIC, len(ids), len(packed)) + packed + encode_block(np.frombuffer(b"".join(tokens), "<u4"))


def read_frame(data: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Document ids, token counts and all token ids of a frame."""
    magic, n, size = FRAME.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a token-id frame")
    null, ids, lengths = np.frombuffer(zlib.decompress(data[FRAME.size:FRAME.size + size]), "<i8").reshape(3, n)
    block = FRAME.size + size
    tokens = decode_block(data[block:block + HEADER.size], data[block + HEADER.size:])
    return [None if k else i for k, i in zip(null.tolist(), ids.tolist())], lengths, tokens


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all documents and write their ids, each ended by ``end_id``, in ascending id order.

    ``tokenizer`` is a tokenizers ``.json`` file; special tokens are added
    nowhere but read where a text spells them. Returns the manifest, one row
    per frame, which alone says which files count: a task that ran twice leaves
    a file that no manifest names. Null ids come first, null texts count as
    empty, rows with equal ids stay next to each other.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, cache = _encoder(tokenizer)
        end, rows = np.array([end_id], "<u4").tobytes(), []
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        path = f"{root}/{uuid.uuid4().hex}.ids"
        with files.open_output_stream(path, compression=None) as out:
            for ids, tokens in _filled(batches, cache, counter, end):
                start = out.tell()
                out.write(_frame(ids, tokens))
                rows.append((path, len(rows), start, out.tell() - start, ids[0], len(ids), sum(map(len, tokens)) // 4))
        columns = list(zip(*rows)) or [[]] * 7
        kinds = (pa.string(), pa.int32(), *[pa.int64()] * 5)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in MANIFEST.split(", ")])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return saved(texts.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(write, MANIFEST), f"{folder}/manifest")


def _filled(batches: Iterator[pa.RecordBatch], cache: UnitCache, counter: TokenCounter, end: bytes) -> Iterator[tuple[list, list[bytes]]]:
    """Documents and their packed ids, in groups of about `FRAME_IDS` ids."""
    ids, tokens, size = [], [], 0
    for batch in batches:
        for ident, found in zip(batch.column(0).to_pylist(), cache.each(batch.column(1).to_pylist(), counter.split)):
            ids.append(ident)
            tokens.append(b"".join(found) + end)
            size += len(tokens[-1]) // 4
            if size >= FRAME_IDS:
                yield ids, tokens
                ids, tokens, size = [], [], 0
    if ids:
        yield ids, tokens


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of ids in all documents before it, ``ids`` the
    document's ids as packed little-endian 32-bit integers. Damaged blocks
    raise an error. Only frame sizes are ordered in one task, one row for some
    million ids.
    """
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "path", "frame").rowsBetween(Window.unboundedPreceding, -1)
    frames = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).select("path", "offset", "size", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = FileSystem.from_uri(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            with files.open_input_file(row["path"]) as file:
                ids, lengths, tokens = read_frame(file.read_at(row["size"], row["offset"]))
            ends = np.concatenate(([0], np.cumsum(lengths)))
            packed = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer((ends * 4).astype("<i4")), pa.py_buffer(tokens)])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(row["start"] + ends[:-1]), pa.array(lengths), packed], ["doc_id", "start", "n_tokens", "ids"])

    spread = frames.repartition(max(1, manifest.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
