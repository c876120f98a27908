"""Spot signatures and their likeness. All rows are made up for the tests."""

import re

from pyspark.sql import functions as F

from fleetrisk.llm.spots import ANCHORS, fingerprint, likeness, spot_signatures

TEXTS = [
    "The cat sat on the mat, and THE dog of the house ran.", "the CAT sat on the mat and the dog, of the house; ran",
    "The cat sat on the rug, and the dog of the house ran.", "Menu Home Contact Login", "menu home contact", "", None, "!!!", "!?", "the", "of the",
    "a" * 50_000, "word " * 3000, "Das Haus, in dem der Hund von Anna wohnt, ist für alle offen.", "水 の the 火", "x\x01y the z",
]


def chains(text):
    words = [w for w in re.findall(r"[^\W_]+", (text or "").lower())]
    starts = [i for i, w in enumerate(words) if w in ANCHORS] or range(-1, len(words) - 1)
    anchored = any(w in ANCHORS for w in words)
    content = [[w for w in words[i + 1 :] if not anchored or w not in ANCHORS][:3] for i in starts]
    return {tuple(c) for c in content if c} or {text or ""}


def test_likeness_equals_that_of_the_chains(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string").withColumn("s", spot_signatures(F.col("text")))
    pairs = df.alias("a").join(df.alias("b"), F.col("a.id") <= F.col("b.id"))
    found = pairs.select("a.id", F.col("b.id").alias("other"), likeness(F.col("a.s"), F.col("b.s"), 0.01).alias("all"), likeness(F.col("a.s"), F.col("b.s"), 0.5).alias("half"),
                         (fingerprint(F.col("a.s")) == fingerprint(F.col("b.s"))).alias("equal")).collect()
    for r in found:
        a, b = chains(TEXTS[r.id]), chains(TEXTS[r.other])
        want = len(a & b) / len(a | b)
        assert abs(r["all"] - want) < 1e-12, (TEXTS[r.id], TEXTS[r.other])
        assert r.half == r["all"] or r["all"] < 0.5 and r.half == 0
        assert r.equal == (a == b)


def test_every_text_has_signatures(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    assert all(r.n > 0 for r in df.select(F.size(spot_signatures(F.col("text"))).alias("n")).collect())
