"""Token counts per document without shuffling pre-tokens.

Lengths of the corpus's frequent pre-tokens are broadcast as one small hash
table; a worker encodes what the table lacks and remembers it.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fleetrisk.llm.pretokens import LONGEST_KEPT, UnitCache, spaced_units
from fleetrisk.llm.store import bound_batches

TABLE_SIZE = 1 << 15
WORDS_PER_TASK = 1 << 12


class TokenCounter:
    """Counts tokens of units of text for one tokenizer file, ``.json`` or ``.model``."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            self.model = SentencePieceProcessor(model_file=path)
            self.split = lambda text: [text]
            self.lengths = lambda units: map(len, self.model.encode([u.decode() for u in units], num_threads=1))
            return
        import json

        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.model.no_truncation()
        self.model.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [t["content"].encode() for t in spec["added_tokens"]]
        drops_space = (spec["model"].get("end_of_word_suffix") or "") != ""
        self.split = bytes.split if drops_space else self._spaced
        self.lengths = lambda units: map(len, self.model.encode_batch([u.decode() for u in units], add_special_tokens=False))

    def _spaced(self, text: bytes) -> list[bytes]:
        """A special token's neighbours lose their spaces to it, so such a text stays whole."""
        return [text] if any(s in text for s in self.special) else spaced_units(text)


_COUNTERS: dict[str, TokenCounter] = {}
_CACHES: dict[str, UnitCache] = {}


def _counter(path: str) -> TokenCounter:
    """One loaded tokenizer per worker process."""
    if path not in _COUNTERS:
        _COUNTERS[path] = TokenCounter(path)
    return _COUNTERS[path]


def frequent_units(docs: DataFrame, text_col: str, tokenizer: str, size: int = TABLE_SIZE) -> dict[bytes, int]:
    """Token counts of up to ``size`` frequent pre-tokens of the whole corpus.

    Each task counts all its pre-tokens and passes on its most frequent few
    thousand; only those summaries are added up. The table affects speed, never
    a count.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, seen = _counter(tokenizer).split, Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(split(text))
            if len(seen) > 64 * WORDS_PER_TASK:
                seen = Counter(dict(seen.most_common(16 * WORDS_PER_TASK)))
        top = [(u, n) for u, n in seen.most_common(WORDS_PER_TASK) if n > 1 and len(u) <= LONGEST_KEPT]
        yield pa.RecordBatch.from_arrays([pa.array([u for u, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64())], ["unit", "n"])

    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).cast("binary"))
    counted = texts.mapInArrow(summarise, "unit binary, n long").groupBy("unit").agg(F.sum("n").alias("n"))
    units = [bytes(r["unit"]) for r in counted.orderBy(F.desc("n"), "unit").limit(size).collect()]
    return dict(zip(units, _counter(tokenizer).lengths(units))) if units else {}


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text", table_size: int = TABLE_SIZE) -> DataFrame:
    """Bytes and tokens of every document: ``id_col``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    ``tokenizer`` is a tokenizers ``.json`` or a sentencepiece ``.model`` file
    that all workers can read. Counts equal the library's for the whole text,
    without added tokens; special strings inside a text count as the library
    reads them. A null text counts as empty, ids may be null or repeat, and
    other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    known = docs.sparkSession.sparkContext.broadcast(frequent_units(docs, text_col, tokenizer, table_size))

    @arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        counter = _counter(tokenizer)
        cache = _CACHES.setdefault(tokenizer, UnitCache(counter.lengths))
        cache.known = known.value
        return pa.array([sum(found) for found in cache.each(texts.to_pylist(), counter.split)], pa.int64())

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    counted = docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
