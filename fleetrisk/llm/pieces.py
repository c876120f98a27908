"""SentencePiece BPE encoding and decoding with vectorised merge rounds.

The new words of a batch lie end to end in one numpy array of symbols. In each
round every word finds its best-ranked pair of neighbours and merges its
leftmost occurrences at once; the array is then compacted, and words without a
pair leave it, until none remains. Text without spaces, such as an embedded
image, would need thousands of rounds; words above `LONGEST_IN_ROUNDS` take
their next pair from a queue instead.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fleetrisk.llm.pretokens import UnitCache
from fleetrisk.llm.store import bound_batches

SPACE = "▁"
NONE = np.iinfo(np.int64).max
LONGEST_IN_ROUNDS = 128


class PieceModel:
    """Vocabulary of a BPE ``.model`` file with byte fallback and no text normalisation."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        norm, kind = model.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        usual = norm.add_dummy_prefix and norm.escape_whitespaces and not (norm.remove_extra_whitespaces or norm.precompiled_charsmap)
        if model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or not usual:
            raise ValueError("only BPE models with byte fallback and identity normalisation are supported")
        normal = {p.piece: (i, p.score) for i, p in enumerate(model.pieces) if p.type == kind.NORMAL}
        if any(p.type in (kind.USER_DEFINED, kind.UNUSED) for p in model.pieces) or any(SPACE in p.lstrip(SPACE) for p in normal):
            raise ValueError("user-defined, unused or multi-word pieces are not supported")
        self.fallback = np.zeros(256, np.int64)
        for i, p in enumerate(model.pieces):
            if p.type == kind.BYTE:
                self.fallback[int(p.piece[3:5], 16)] = i
        self.size = len(model.pieces)
        self.single = {p: i for p, (i, _) in normal.items() if len(p) == 1}
        self._learn_pairs(normal)
        self._learn_bytes(model, normal, kind.BYTE)
        isolated = "" if any("\n" in p and len(p) > 1 for p in normal) else "\n"
        self.split = re.compile(f"{SPACE}+[^{SPACE}{isolated}]*|[^{SPACE}{isolated}]+" + f"|{isolated}+" * bool(isolated)).findall
        self.cache = UnitCache(self.encode_words)

    def _learn_pairs(self, normal: dict[str, tuple[int, float]]) -> None:
        """Every way to join two pieces to a third, sorted by the pair; rank 0 is the best score."""
        ranks = {s: r for r, s in enumerate(sorted({s for _, s in normal.values()}, reverse=True))}
        joins = sorted((normal[p[:k]][0] * self.size + normal[p[k:]][0], ranks[s], i)
                       for p, (i, s) in normal.items() for k in range(1, len(p)) if p[:k] in normal and p[k:] in normal)
        self.pairs, self.ranks, self.merged = np.array(joins, np.int64).reshape(-1, 3).T
        self.joins = None
        next_rank = np.full(self.size, NONE)
        for part in (self.pairs // self.size, self.pairs % self.size):
            np.minimum.at(next_rank, part, self.ranks)
        #: Whether no pair with the merged piece can come before the merge itself, so that all its occurrences may merge at once.
        self.last = next_rank[self.merged] > self.ranks

    def _learn_bytes(self, model, normal: dict, byte: int) -> None:
        """The text of every id as one byte string with offsets; control pieces have none."""
        texts = [p.piece.replace(SPACE, " ").encode() if p.piece in normal else bytes([int(p.piece[3:5], 16)]) if p.type == byte else b"" for p in model.pieces]
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.text_size = np.array([len(t) for t in texts])
        self.text_start = np.cumsum(self.text_size) - self.text_size

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as packed 32-bit integers."""
        usual = iter(self._merge_in_rounds([w for w in words if len(w) <= LONGEST_IN_ROUNDS]))
        return [next(usual) if len(w) <= LONGEST_IN_ROUNDS else self._merge_from_queue(w) for w in words]

    def _merge_from_queue(self, word: str) -> bytes:
        """Ids of one word; after a merge only the two pairs beside it are looked up."""
        if self.joins is None:
            self.joins = dict(zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.merged.tolist())))
        joins, size, end = self.joins, self.size, len(word)
        symbols = [self.single.get(c, -1 - ord(c)) for c in word]
        after, before, queue = list(range(1, end + 1)), list(range(-1, end - 1)), []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < end and symbols[left] >= 0 and symbols[right] >= 0:
                pair = symbols[left] * size + symbols[right]
                if pair in joins:
                    heapq.heappush(queue, (joins[pair][0], left, right, pair))

        for left in range(end - 1):
            offer(left, left + 1)
        while queue:
            _, left, right, pair = heapq.heappop(queue)
            if after[left] != right or symbols[left] * size + symbols[right] != pair:
                continue  # one of the two has merged since
            symbols[left], after[left] = joins[pair][1], after[right]
            symbols[right] = after[right] = None
            if after[left] < end:
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        left = np.array([s for s in symbols if s is not None], np.int64)
        return self._packed(left, np.zeros(len(left), np.int64), 1)[0]

    def _merge_in_rounds(self, words: list[str]) -> list[bytes]:
        """Ids of words, all merged at the same time."""
        chars = "".join(words)
        codes = np.frombuffer(chars.encode("utf-32-le", "surrogatepass"), np.uint32)
        known, back = np.unique(codes, return_inverse=True)
        # A character without a piece gets a negative symbol of its own, which no pair contains.
        symbols = np.array([self.single.get(chr(c), -1 - int(c)) for c in known], np.int64)[back]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done_symbols, done_words = [], []
        while len(symbols):
            key = symbols[:-1] * self.size + symbols[1:]
            key[(word[1:] != word[:-1]) | (symbols[:-1] < 0) | (symbols[1:] < 0)] = -1
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            rank = np.append(np.where(self.pairs[at] == key, self.ranks[at], NONE), NONE)
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[first, len(word)])
            best = np.minimum.reduceat(rank, first)
            over = np.repeat(best == NONE, sizes)
            done_symbols.append(symbols[over])
            done_words.append(word[over])
            hit = np.flatnonzero((rank == np.repeat(best, sizes)) & ~over)
            if not len(hit):
                break
            # Pairs of equal rank may overlap, as in "aaa": in a run of neighbours every other one merges.
            run = np.flatnonzero(np.r_[True, (np.diff(hit) > 1) | (word[hit[1:]] != word[hit[:-1]])])
            place = np.arange(len(hit)) - np.repeat(run, np.diff(np.r_[run, len(hit)]))
            leftmost = np.r_[True, word[hit[1:]] != word[hit[:-1]]]
            hit = hit[leftmost | (place % 2 == 0) & self._safe(at, hit, word)]
            symbols[hit] = self.merged[at[hit]]
            keep = ~over
            keep[hit + 1] = False
            symbols, word = symbols[keep], word[keep]
        return self._packed(np.concatenate(done_symbols or [symbols]), np.concatenate(done_words or [word]), len(words))

    def _safe(self, at: np.ndarray, hit: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Whether all of a word's best pairs may merge in one round."""
        unsafe = np.unique(word[hit[~self.last[at[hit]]]])
        return ~np.isin(word[hit], unsafe)

    def _packed(self, symbols: np.ndarray, word: np.ndarray, n_words: int) -> list[bytes]:
        """Order the symbols by word and spell unknown characters as bytes."""
        order = np.argsort(word, kind="stable")
        symbols, word = symbols[order], word[order]
        unknown = np.flatnonzero(symbols < 0)
        if len(unknown):
            spelled = [chr(-1 - int(s)).encode("utf-8", "surrogatepass") for s in symbols[unknown]]
            sizes = np.ones(len(symbols), np.int64)
            sizes[unknown] = [len(s) for s in spelled]
            at = np.repeat(symbols < 0, sizes)
            symbols, word = np.repeat(symbols, sizes), np.repeat(word, sizes)
            symbols[at] = self.fallback[np.frombuffer(b"".join(spelled), np.uint8)]
        packed, ends = symbols.astype("<i4").tobytes(), np.searchsorted(word, np.arange(n_words), "right") * 4
        return [packed[s:e] for s, e in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def words(self, text: str) -> list[str]:
        """Parts of a text that merges never cross, white space escaped."""
        return self.split(SPACE + text.replace(" ", SPACE)) if text else []

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text as packed 32-bit integers."""
        return map(b"".join, self.cache.each(texts, self.words))

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of an id sequence, without the space put before its first word."""
        sizes = self.text_size[ids]
        starts = self.text_start[ids] - (np.cumsum(sizes) - sizes)
        text = self.text[np.repeat(starts, sizes) + np.arange(sizes.sum())].tobytes()
        text = text[1:] if text.startswith(b" ") else text
        try:
            text.decode()
            return text
        except UnicodeDecodeError:
            return text.decode("utf-8", "replace").encode()


_MODELS: dict[str, PieceModel] = {}


def piece_model(path: str) -> PieceModel:
    """One loaded model per worker process."""
    if path not in _MODELS:
        _MODELS[path] = PieceModel(path)
    return _MODELS[path]


def encode_pieces(docs: DataFrame, model: str, text_col: str = "text", into: str = "ids") -> DataFrame:
    """Add the ids of every whole text as an array of ints, equal to the sentencepiece library's.

    ``model`` is a BPE ``.model`` file that all workers can read. A null text
    gives an empty array. All other columns and rows stay; a column named
    ``into`` is replaced.
    """
    bound_batches(docs.sparkSession)

    @arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        own = piece_model(model)
        packed = list(own.encode(texts.to_pylist()))
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "<i4")))

    return docs.withColumn(into, encoded(F.coalesce(F.col(text_col), F.lit(""))))


def decode_pieces(docs: DataFrame, model: str, ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text of an id array, equal to the sentencepiece library's; null ids give an empty text."""
    bound_batches(docs.sparkSession)

    @arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        own, flat, ends = piece_model(model), np.asarray(ids.flatten()), np.asarray(ids.offsets) - ids.offsets[0].as_py()
        return pa.array([own.decode(flat[s:e]) for s, e in zip(ends[:-1], ends[1:])], pa.binary()).cast(pa.string())

    return docs.withColumn(into, decoded(F.coalesce(F.col(ids_col), F.array().cast("array<int>"))))
