"""Near-duplicate documents by SimHash fingerprints within a few bits.

Two 64-bit fingerprints that differ in three bits meet in the middle: one
turns into the other by flipping one bit on one side and two on the other. So
each fingerprint emits its variants within half the allowed distance, and
fingerprints that share a variant are candidates. When the distance is odd,
the larger half is emitted only by fingerprints with an even number of set
bits (an odd distance always joins an even and an odd one), and only for pairs
of bits of one colour: of any three bits two share one of two colours.

All variants with equal leading bits meet in one group, so a fingerprint is
shuffled once for every group its variants fall in and expanded there. The
number of leading bits grows with the number of distinct fingerprints, which
keeps a group's memory constant.
"""

from __future__ import annotations

import math
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fleetrisk.llm.components import connected_components
from fleetrisk.llm.store import saved, work_folder

BITS = 64
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 14
VARIANTS_PER_GROUP = 1 << 20


def simhash(text: bytes, width: int) -> int:
    """Unsigned fingerprint of one text's word shingles, 0 if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e + i for i, e in enumerate(accumulate(map(len, words)))]
    starts = [0, *(e + 1 for e in ends[:-1])]
    spans = zip(starts, ends[width - 1:]) if len(words) >= width else [(0, len(joined))]
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    hashes = np.array([digest(joined[s:e], seed) for s, e in spans], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at:at + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, width: int = 3) -> Column:
    """The SimHash of a text column as a signed long; a null text counts as empty.

    A-Z are lower-cased, words end at ASCII white space, and every occurrence
    of a ``width``-word shingle votes with its XXH64.
    """

    @arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t, width) for t in texts.to_pylist()], np.uint64).view(np.int64))

    return hashed(F.coalesce(text, F.lit("")).cast("binary"))


def _colour(bit: int) -> int:
    return bit % 2


def _flips(bits: range, most: int) -> list[tuple[int, ...]]:
    """Sets of up to ``most`` bits to flip; two only when they share a colour."""
    sets = [c for n in range(most + 1) for c in combinations(bits, n)]
    return [c for c in sets if len(c) < 2 or _colour(c[0]) == _colour(c[1])]


def _mask(bits: tuple[int, ...]) -> int:
    return sum(1 << b for b in bits)


def _variants(prints: np.ndarray, group: int, lead: int, reach: dict[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Variants that start with ``group``: value, fingerprint and flipped bits of each."""
    low = BITS - lead
    flipped = (prints >> np.uint64(low)) ^ np.uint64(group)
    odd = np.bitwise_count(prints) & 1
    found = []
    for lead_bits in _flips(range(low, BITS), max(reach.values())):
        here = flipped == np.uint64(_mask(lead_bits) >> low)
        for parity, most in reach.items():
            own = prints[here & (odd == parity)]
            if len(lead_bits) > most or not len(own):
                continue
            rest = [c for c in _flips(range(low), most - len(lead_bits))
                    if not (lead_bits and c) or _colour(lead_bits[0]) == _colour(c[0])]
            masks = np.array([_mask(lead_bits + c) for c in rest], np.uint64)
            sizes = np.array([len(lead_bits + c) for c in rest], np.uint8)
            found.append(((own[:, None] ^ masks).ravel(), np.repeat(own, len(masks)), np.tile(sizes, len(own))))
    return tuple(np.concatenate(part) for part in zip(*found))


def _meetings(prints: np.ndarray, group: int, lead: int, max_bits: int) -> pd.DataFrame:
    """Links between fingerprints that share a variant in one group.

    Of the fingerprints at one variant, all lie within ``max_bits`` of any that
    flipped at most the smaller half, so a star around the smallest such one
    joins them without listing every pair.
    """
    far = -(-max_bits // 2)
    near = max_bits - far
    value, owner, size = _variants(np.unique(prints), group, lead, {0: far, 1: near})
    order = np.argsort(value)
    same = value[order][1:] == value[order][:-1]
    shared = order[np.r_[False, same] | np.r_[same, False]]
    value, owner, size = value[shared], owner[shared], size[shared]
    order = np.lexsort((owner, size > near, value))
    value, owner, size = value[order], owner[order], size[order]
    first = np.flatnonzero(np.r_[True, value[1:] != value[:-1]][:len(value)])
    hub = np.repeat(first, np.diff(np.r_[first, len(value)]))
    linked = (size[hub] <= near) & (owner != owner[hub]) & (np.bitwise_count(owner ^ owner[hub]) <= max_bits)
    links = np.unique(np.stack([owner[hub][linked], owner[linked]], 1), axis=0).view(np.int64)
    return pd.DataFrame({"a": links[:, 0], "b": links[:, 1]})


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints differing in at most ``max_bits`` (0 to 3).

    ``prints`` holds distinct fingerprints in its first column. The links span
    the same groups as all such pairs would.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    column = prints.columns[0]
    far = -(-max_bits // 2)
    spread = prints.count() * len(_flips(range(BITS), far)) / VARIANTS_PER_GROUP
    lead = max(4, math.ceil(math.log2(max(spread, 1))))
    top = range(BITS - lead, BITS)
    masks = [F.array(*(F.lit(_mask(c) >> (BITS - lead)) for c in _flips(top, most))) for most in (far, max_bits - far)]
    start = F.shiftrightunsigned(column, BITS - lead)
    even = F.bit_count(column) % 2 == 0
    placed = prints.select(F.col(column).alias("print"), start.alias("start"), F.explode(F.when(even, masks[0]).otherwise(masks[1])).alias("mask"))

    def meet(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return _meetings(rows["print"].to_numpy().view(np.uint64), int(key[0]), lead, max_bits)

    placed = placed.select("print", F.col("start").bitwiseXOR(F.col("mask")).alias("group"))
    return placed.groupBy("group").applyInPandas(meet, "a long, b long").distinct()


def near_groups(prints: DataFrame, folder: str, max_bits: int = 3) -> DataFrame:
    """``(print, root)`` for every distinct fingerprint of the one-column table ``prints``."""
    column = prints.columns[0]
    distinct = saved(prints.where(F.col(column).isNotNull()).distinct(), f"{folder}/prints")
    roots = connected_components(near_links(distinct, max_bits), folder)
    joined = distinct.join(roots, distinct[column] == roots["node"], "left")
    return joined.select(F.col(column).alias("print"), F.coalesce("root", column).alias("root"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id among documents reachable over fingerprints within
    ``max_bits``. Other columns are ignored. A null text counts as empty; all
    texts without words share fingerprint zero. Repeated rows stay, each with
    its result. A null id never names a group: ``component_id`` is null only
    when every id of the group is. An empty table gives an empty result.
    """
    folder = work_folder(docs.sparkSession, "near-duplicates")
    prints = saved(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), width).alias("print")), f"{folder}/documents")
    roots = saved(near_groups(prints.select("print"), folder, max_bits), f"{folder}/roots")
    least = prints.groupBy("print").agg(F.min("id").alias("id")).join(roots, "print")
    names = least.groupBy("root").agg(F.min("id").alias("component_id"))
    named = roots.join(names, "root").select("print", "component_id")
    return prints.join(named, "print").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without near-duplicates: of each group the row with the smallest id stays.

    All columns are returned unchanged. Null ids come last, so such a row stays
    only in a group without other ids; of rows repeating the kept id one stays.
    """
    folder = work_folder(docs.sparkSession, "near-duplicates")
    mark = "near_group" + "_" * max(map(len, docs.columns))
    marked = docs.withColumn(mark, fingerprint(F.col(text_col), width))
    ids = saved(marked.select(F.col(id_col).alias("id"), F.col(mark).alias("print")), f"{folder}/documents")
    roots = saved(near_groups(ids.select("print"), folder, max_bits), f"{folder}/roots")
    least = ids.groupBy("print").agg(F.min("id").alias("id")).join(roots, "print")
    kept = least.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "print")).alias("kept")).select("kept.id", "kept.print")
    same = marked[id_col].eqNullSafe(kept["id"]) & (marked[mark] == kept["print"])
    return marked.join(kept, same, "left_semi").dropDuplicates([mark]).drop(mark)
