"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, base)`` and returns what it kept; its result
is written and read again before the next one. All but the last return the
columns of the documents.

Null and empty texts fail the quality rules; the later stages take them as
empty. A null language or source is a group of its own. Null ids are passed on,
of repeated rows one stays, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.llm.mixture import mix_sources
from fleetrisk.llm.pieces import encode_pieces
from fleetrisk.llm.quality import judge_quality
from fleetrisk.llm.queries import source_tree, tokenizer_file
from fleetrisk.llm.repeats import without_repeats
from fleetrisk.llm.simhash import keep_one_per_group
from fleetrisk.llm.store import saved, work_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the quality rules."""
    verdict = "quality" + "_" * max(map(len, docs.columns))
    return judge_quality(docs, into=verdict).where(f"{verdict}.kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group whose fingerprints differ in three bits or fewer."""
    return keep_one_per_group(docs, width=3, max_bits=3)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the 200-byte strings that occur more than once."""
    return _measured(without_repeats(docs, width=200))


def mix_to_weights(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents drawn so that small languages and sources weigh more; some are drawn several times, some not at all, and one of each source may be cut to its budget."""
    return _measured(mix_sources(docs, source_tree(docs), into="epoch" + "_" * max(map(len, docs.columns))).select(docs.columns))


def _measured(docs: DataFrame) -> DataFrame:
    """Documents whose texts have changed, with their lengths brought up to date."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents with the piece ids of their texts."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("source mixture", mix_to_weights),
    ("piece encoding", encode_text),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents table."""
    docs, folder = spark.read.parquet(f"{base}/documents.parquet"), work_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, base), f"{folder}/{number}")
    return docs
