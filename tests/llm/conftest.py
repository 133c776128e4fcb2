import os

import pytest


@pytest.fixture(scope="session")
def documents(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet").cache()


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture
def texts(spark):
    """Turn ``{id: text}`` into a table with columns whose names clash with those of the jobs."""

    def make(rows: dict):
        columns = "doc_id long, text string, id string, n long, kept string, owner string"
        return spark.createDataFrame([(i, t, "x", 1, "y", None) for i, t in rows.items()], columns)

    return make
