"""Helpers that the tests share: table folders, reference rows, and rows made comparable."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("movies", "ratings", "csv_lines", "part", "orders", "lineitem")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="favorank-test-checkpoints-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("favorank-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session


def norm_value(v, ordered=False):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else round(v, 6)
    if hasattr(v, "asDict"):
        return norm_value(v.asDict(), ordered)
    if isinstance(v, dict):
        return tuple(sorted((k, norm_value(x, ordered)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        items = [norm_value(x, ordered) for x in v]
        return tuple(items if ordered else sorted(items, key=repr))
    return v


def norm_rows(rows, ordered=False):
    """Rows as a sorted list of comparable tuples; lists count as multisets unless ``ordered``."""
    return sorted((tuple(norm_value(x, ordered) for x in r) for r in rows), key=repr)


def duck_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()
