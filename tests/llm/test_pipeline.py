"""Corpus preparation, stage by stage and as a whole. Made-up rows stand beside the given tables."""

from collections import Counter

import corpus_pipeline
import pytest
from helpers import data_dir
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def results(spark):
    """What every stage makes of the odd tables."""
    docs, made = spark.read.parquet(f"{data_dir('odd')}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, data_dir("odd"))
        docs = spark.createDataFrame(docs.collect(), docs.schema).cache()
        made.append((before, docs))
    return made


def test_stages_keep_the_columns(results):
    for before, after in results[:-1]:
        assert after.columns == before.columns and 0 < after.count()
    assert results[-1][1].columns == [*results[-1][0].columns, "ids"]


def test_stages_filter_cut_and_draw(results):
    (docs, good), (_, single), (_, cut), (_, mixed), (_, encoded) = results
    assert good.exceptAll(docs).isEmpty() and single.exceptAll(good).isEmpty()
    assert single.select("text").distinct().count() == single.count() < good.count() < docs.count()
    whole = {r.doc_id: r.text for r in single.collect()}
    left = {r.doc_id: r for r in cut.collect()}
    assert left.keys() == whole.keys() and all(len(r.text) <= len(whole[i]) for i, r in left.items())
    assert any(len(r.text) < len(whole[i]) for i, r in left.items())
    drawn = mixed.collect()
    assert all(left[r.doc_id].text.startswith(r.text) and r.n_chars == len(r.text) for r in drawn)
    assert max(Counter(r.doc_id for r in drawn).values()) > 1
    assert encoded.where(F.size("ids") == 0).isEmpty() and encoded.count() == mixed.count()


def test_whole_run_equals_its_stages(spark, results):
    ran = corpus_pipeline.run(spark, data_dir("odd"))
    assert Counter(map(str, ran.collect())) == Counter(map(str, results[-1][1].collect()))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_takes_odd_rows(spark, name, stage):
    long = "the cat and the dog of a house in the wood " * 9
    rows = [(1, long, "en", "s", 1), (1, long, "en", "s", 1), (None, long + "x", None, None, None), (2, None, None, "s", None), (3, "", "en", None, 0), (4, "x" * 200_000, "", "", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = stage(spark, docs, data_dir("odd")).collect()
    assert {r.doc_id for r in found} <= {1, None, 2, 3, 4}
    assert stage(spark, docs.limit(0), data_dir("odd")).collect() == []
