import os

import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
                          T.StructField("source", T.StringType()), T.StructField("size", T.StringType())])


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from ``(id, text)`` or ``(id, text, source)``; ``size`` is an extra column whose name operators also use."""

    def make(rows):
        return spark.createDataFrame([(r[0], r[1], "en", r[2] if len(r) > 2 else "web", "extra") for r in rows], DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def tokenizer_file():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def sample_texts(spark, sf_dir):
    return [r["text"] for r in spark.read.parquet(f"{sf_dir}/documents.parquet").orderBy("doc_id").collect()]
