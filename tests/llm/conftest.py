import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
if ROOT not in os.environ.get("PYTHONPATH", "").split(os.pathsep):
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, kept string, ids string"


@pytest.fixture
def documents(spark):
    """Documents from (id, text) pairs, with columns named like those the operators add."""

    def made(rows):
        return spark.createDataFrame([(i, t, "en", None, None, 7, "x", None) for i, t in rows], SCHEMA).repartition(3)

    return made


@pytest.fixture
def tokenizer():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
