import os
import sys

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

sys.path.insert(0, os.path.dirname(__file__))
from sample_words import words

DOCS = StructType(
    [StructField("doc_id", LongType()), StructField("text", StringType()), StructField("lang", StringType()),
     StructField("source", StringType()), StructField("n_chars", LongType())]
)


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, ids=None, **columns):
        ids = list(range(len(texts))) if ids is None else ids
        source = columns.get("source", ["a"] * len(texts))
        lang = columns.get("lang", ["en"] * len(texts))
        rows = [(i, t, x, s, len(t or "")) for i, t, x, s in zip(ids, texts, lang, source)]
        return spark.createDataFrame(rows, DOCS)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Nulls, blanks, repeats, one very long text, odd blanks and characters; made up for tests."""
    return [None, "", " \n\t ", "one", "one", words(1, 80), words(1, 80), words(2, 30_000), "É x\x0bÿ 漢字 \U0001f600", "a b c d"]
