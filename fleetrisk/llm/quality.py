"""Quality rules: repetition limits, then divergence from the document's language.

A document's histogram of character classes and its histogram of common words
are compared with those of all distinct texts in its language by Jensen-Shannon
distance (0 for equal histograms, 1 for disjoint ones). Shouted, symbol-ridden
and machine-made text stands far from its language in one or the other. A document
without a language is compared with every language and judged by the nearest.
"""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fleetrisk.llm.store import saved, work_folder

#: Character classes by the first letters of their Unicode categories.
CLASSES = ("Ll", "Lu", "L", "M", "N", "P", "S", "Z", "C")
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
COUNTS_AT_ONCE = 1 << 19
HASH_SLOTS = 1 << 22
FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules.

    ``char_distance`` bounds the character-class distance. The word distance of
    a short text is mostly chance, so its limit is ``word_distance`` plus
    ``word_slack`` over the root of the number of words. Texts under
    ``min_words`` always fail, and languages with fewer than
    ``min_reference_words`` words have no reference: their documents are held
    to the repetition rule alone.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    common_words: int = 50
    char_distance: float = 0.3
    word_distance: float = 0.28
    word_slack: float = 1.2
    min_reference_words: int = 2000


def _class_table() -> np.ndarray:
    """Class of every code point."""
    order = {c: i for i, c in enumerate(CLASSES)}
    kinds = map(unicodedata.category, map(chr, range(0x110000)))
    return np.fromiter((order.get(k, order.get(k[0])) for k in kinds), np.uint8, 0x110000)


_TABLE: list[np.ndarray] = []


def char_classes(text: str) -> np.ndarray:
    """How many characters of each class a text has."""
    if not _TABLE:
        _TABLE.append(_class_table())
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.bincount(_TABLE[0][codes], minlength=len(CLASSES))


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words inside ``width``-word windows that the text holds more than once."""
    windows = list(zip(*(words[k:] for k in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    again = np.fromiter((seen[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[k:k + len(windows)] |= again
    return int(covered.sum())


def text_features(text: bytes, words: list[bytes]) -> tuple[int, ...]:
    """The values of `FEATURES` for one text."""
    points = len(text.decode()) - sum(map(text.count, (bytes([s]) for s in SPACES)))
    lines = [line for line in text.split(b"\n") if line.strip()]
    symbols = sum(text.count(bytes([s])) for s in SYMBOLS)
    return len(words), points, symbols, len(lines) - len(set(lines)), repeated_words(words)


def distance(a: np.ndarray, b: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms; 0 if either is empty."""
    if not a.sum() or not b.sum():
        return 0.0
    p, q = a / a.sum(), b / b.sum()
    mean = (p + q) / 2
    bits = sum(float(np.sum(x[x > 0] * np.log2(x[x > 0] / mean[x > 0]))) for x in (p, q))
    return max(bits / 2, 0.0) ** 0.5


def _distinct(texts: DataFrame, path: str) -> DataFrame:
    """The distinct rows of a table of long texts.

    Only rows whose hash falls in a slot of some repeated row are compared, so
    most texts are not shuffled. The number of slots bounds what is broadcast.
    """
    code, slots = F.xxhash64(*texts.columns), F.lit(HASH_SLOTS)
    repeated = texts.groupBy(code.alias("code")).count().where("count > 1")
    copied = F.broadcast(saved(repeated.select(F.pmod("code", slots).alias("slot")).distinct(), path))
    placed = texts.withColumn("slot", F.pmod(code, slots))
    return placed.join(copied, "slot", "left_anti").drop("slot").union(placed.join(copied, "slot", "left_semi").drop("slot").distinct())


def language_references(docs: DataFrame, text_col: str, lang_col: str, rules: QualityRules) -> dict[str, tuple[np.ndarray, dict[bytes, int], np.ndarray]]:
    """Per language, over all distinct texts: character classes, common words by rank, and their counts with all others last.

    Copies count once, so that a text found many times does not stand for its language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, classes, held = defaultdict(Counter), defaultdict(lambda: np.zeros(len(CLASSES), np.int64)), 0

        def rows(lang: str, kinds: Iterable[int], keys: Iterable[bytes], counts: Iterable[int]) -> pa.RecordBatch:
            own = pa.array(counts, pa.int64())
            columns = [pa.repeat(lang, len(own)), pa.array(kinds, pa.int32()), pa.array(keys, pa.binary()), own]
            return pa.RecordBatch.from_arrays(columns, ["lang", "kind", "word", "n"])

        def counted() -> Iterator[pa.RecordBatch]:
            """What was counted so far, which is forgotten."""
            for lang in list(words):
                own = words.pop(lang)
                yield rows(lang, np.zeros(len(own), np.int32), own.keys(), own.values())
                yield rows(lang, range(1, len(CLASSES) + 1), [b""] * len(CLASSES), classes.pop(lang))

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held -= len(words[lang])
                words[lang].update(text.lower().split())
                held += len(words[lang])
                classes[lang] += char_classes(text.decode())
                if held > COUNTS_AT_ONCE:
                    yield from counted()
                    held = 0
        yield from counted()

    folder = work_folder(docs.sparkSession, "quality")
    texts = docs.where(F.col(text_col).isNotNull()).select(F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    totals = _distinct(texts, f"{folder}/copied").mapInArrow(count, "lang string, kind int, word binary, n long").groupBy("lang", "kind", "word").agg(F.sum("n").alias("n"))
    totals = saved(totals, f"{folder}/counts")
    best = Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "word")
    sizes = totals.groupBy("lang", "kind").agg(F.sum("n").alias("all"))
    large = sizes.where((F.col("kind") == 0) & (F.col("all") >= rules.min_reference_words)).select("lang")
    top = totals.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= rules.common_words)
    rows = top.join(sizes, ["lang", "kind"]).join(large, "lang", "left_semi").collect()
    found = {}
    for lang in {r["lang"] for r in rows}:
        own = sorted((r for r in rows if r["lang"] == lang), key=lambda r: (r["kind"], r["rank"]))
        common = [r for r in own if r["kind"] == 0]
        counts = np.array([r["n"] for r in common], float)
        found[lang] = (np.array([r["n"] for r in own if r["kind"]], float), {bytes(r["word"]): k for k, r in enumerate(common)}, np.append(counts, common[0]["all"] - counts.sum()))
    return found


def _distances(words: list[bytes], classes: np.ndarray, reference: tuple[np.ndarray, dict[bytes, int], np.ndarray]) -> tuple[float, float]:
    """Distances of a text's character classes and common words from those of a language."""
    all_classes, common, counts = reference
    own = Counter(map(common.get, words))
    histogram = np.array([own[k] for k in (*range(len(common)), None)], float)
    return distance(classes, all_classes), distance(histogram, counts)


def judge_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", rules: QualityRules = QualityRules(), into: str = "quality") -> DataFrame:
    """Add a struct column ``into`` with each document's features, distances and verdict.

    Fields: those of `FEATURES`, ``char_distance``, ``word_distance``,
    ``base_failed`` (too short or too repetitive) and ``kept``. A null text
    counts as empty and fails. A null or empty language is unknown: the
    document is kept if it would be in any language that has a reference, and
    only where none has one are such documents compared with each other. All
    rows and other columns stay, a column named ``into`` is replaced, and an
    empty table gives an empty result.
    """
    found = language_references(docs, text_col, lang_col, rules)
    references = docs.sparkSession.sparkContext.broadcast(found)
    languages = sorted(filter(None, found)) or list(found)

    @arrow_udf(", ".join(f"{f} long" for f in FEATURES) + ", char_distance double, word_distance double")
    def measured(texts: pa.Array, langs: pa.Array) -> pa.Array:
        rows = []
        for text, lang in zip(texts.to_pylist(), langs.to_pylist()):
            row = text_features(text, text.split())
            words, own = text.lower().split(), char_classes(text.decode())
            near = [_distances(words, own, references.value[k]) for k in ([lang] if lang else languages) if k in references.value]
            limit = rules.word_distance + rules.word_slack / max(len(words), 1) ** 0.5
            rows.append((*row, *min(near, key=lambda d: max(d[0] - rules.char_distance, d[1] - limit), default=(0.0, 0.0))))
        columns = list(zip(*rows)) or [[]] * (len(FEATURES) + 2)
        kinds = [pa.int64()] * len(FEATURES) + [pa.float64()] * 2
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*FEATURES, "char_distance", "word_distance"])

    text, lang = F.coalesce(F.col(text_col), F.lit("")).cast("binary"), F.coalesce(F.col(lang_col).cast("string"), F.lit(""))
    judged = docs.withColumn(into, measured(text, lang))
    own = F.col(into)
    n = own["n_words"]
    failed = (n < rules.min_words) | (100 * own["n_repeat_words"] > rules.max_repeat_percent * n)
    close = (own["char_distance"] <= rules.char_distance) & (own["word_distance"] <= rules.word_distance + rules.word_slack / F.sqrt(n))
    return judged.withColumn(into, own.withField("base_failed", failed).withField("kept", ~failed & close))
