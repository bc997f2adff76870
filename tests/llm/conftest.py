import os

import pytest
from pyspark.sql import functions as F

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, shard string, size string"


@pytest.fixture
def documents(spark):
    """Builds a table of documents with extra columns whose names clash with results."""
    def build(texts):
        rows = [(i, t, None, None, None, "x", None) for i, t in (texts.items() if isinstance(texts, dict) else enumerate(texts))]
        return spark.createDataFrame(rows, DOCUMENT)
    return build


@pytest.fixture
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture
def rows():
    def read(frame, *columns):
        return sorted((tuple(r) for r in frame.select(*(F.col(c) for c in columns)).collect()), key=repr)
    return read
