"""The corpus jobs over a folder of tables, with production settings.

Each takes a session and the folder that holds ``documents.parquet`` and
``embeddings.parquet``. Tokenizer files are read from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.llm.mixture import mix_sources, word_tokens
from fleetrisk.llm.neighbours import nearest_neighbours
from fleetrisk.llm.phrases import remove_repeated_phrases
from fleetrisk.llm.pieces import decode_pieces, encode_pieces
from fleetrisk.llm.quality import FEATURES, judge_quality
from fleetrisk.llm.repeats import remove_repeats
from fleetrisk.llm.simhash import near_duplicates
from fleetrisk.llm.store import work_folder
from fleetrisk.llm.token_counts import count_tokens
from fleetrisk.llm.token_files import read_token_files, write_token_files

LONG_TEXT = 5000


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_tree(docs: DataFrame) -> dict[str, Column]:
    """Levels for mixing documents: long or short reading, then language, then source."""
    domain = F.when(F.char_length("text") >= LONG_TEXT, "long").otherwise("short")
    return {"domain": domain, "lang": docs["lang"], "source": docs["source"]}


def _documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Which documents a training run reads, and in which epoch, so that small sources weigh more."""
    docs = _documents(spark, base)
    drawn = mix_sources(docs, source_tree(docs))
    return drawn.select("doc_id", "lang", "source", "epoch", word_tokens(F.col("text")).alias("n_tokens"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(_documents(spark, base), width=3, max_bits=3)


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = spark.read.parquet(f"{base}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def repeated_bytes(spark: SparkSession, base: str) -> DataFrame:
    """What each document loses when 200-byte strings that occur twice are removed."""
    found = remove_repeats(_documents(spark, base), width=200)
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_id_files(spark: SparkSession, base: str) -> DataFrame:
    """Where each document lies in the written token-id files, with a checksum of its ids as read back."""
    folder = work_folder(spark, "token-files")
    manifest = write_token_files(_documents(spark, base), tokenizer_file("byte_bpe_50k.json"), folder, end_id=0)
    return read_token_files(manifest, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_phrases(spark: SparkSession, base: str) -> DataFrame:
    """What each document loses when 13-word phrases of earlier documents are removed."""
    found = remove_repeated_phrases(_documents(spark, base), width=13)
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality features, distances from the language, and verdict of every document."""
    judged = judge_quality(_documents(spark, base))
    return judged.select("doc_id", *(f"quality.{f}" for f in (*FEATURES, "base_failed", "kept", "char_distance", "word_distance")))


def piece_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    found = decode_pieces(encode_pieces(_documents(spark, base).select("doc_id", "text"), model), model)
    joined = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return count_tokens(_documents(spark, base), tokenizer_file("word_bpe_49k.json"), limit=2048)
