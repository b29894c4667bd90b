"""Small documents, made up for these tests, in the shape of the documents table."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, hash STRING, id STRING"


@pytest.fixture(scope="session")
def words():
    rng = random.Random(11)
    return ["".join(rng.choices("abcdefghiklmnorstuv", k=rng.randint(2, 9))) for _ in range(3000)]


@pytest.fixture()
def make_docs(spark):
    """Documents from texts; ``hash`` and ``id`` are extra columns with names that operators use inside."""

    def make(texts, first_id=0):
        rows = [(first_id + i, t, "en", f"src{i % 3}", len(t or ""), "extra", "extra") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS)

    return make
