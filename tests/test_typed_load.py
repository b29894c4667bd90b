"""The typed table of rating exports: stored by year, replaced by each load."""

from __future__ import annotations

import os
from datetime import datetime

from favorank.plans.line_jobs import typed_ratings_load
from table_helpers import norm_rows, tables

# Export lines made up for this test.
LINES = [
    "userId,movieId,rating,timestamp", "1,02,4.5,0", "1,02,4.5,0", "1,2,4,5,86400", "1,3,abc,1600000000", "1,4,5.0, 1600000000\r", "1,4,5.0",
    "1,5,3.0,-5", "1,6,3.0,253402300799", "1,7,3.0,253402300800", "1,8,3.0,000000000000000000000000000001", "1,9", "",
]


def test_times_and_outcomes(spark, workdir):
    source, target = workdir + "/tables", workdir + "/target"
    rows = [("ratings/a.csv", i + 1, line) for i, line in enumerate(LINES)] + [("x/movies.csv", 1, "2,Two,Drama")]
    spark.createDataFrame(rows, "file_path STRING, line_no BIGINT, line STRING").write.parquet(source + "/csv_lines.parquet")
    at = datetime(2020, 9, 13, 12, 26, 40)
    expected = [
        ("1", "02", 4.5, datetime(1970, 1, 1), 1970), ("1", "2", 4.0, datetime(1970, 1, 1, 0, 0, 5), 1970), ("1", "3", None, at, 2020), ("1", "4", 5.0, at, 2020),
        ("1", "4", 5.0, None, None), ("1", "5", 3.0, None, None), ("1", "6", 3.0, datetime(9999, 12, 31, 23, 59, 59), 9999), ("1", "7", 3.0, None, None),
        ("1", "8", 3.0, datetime(1970, 1, 1, 0, 0, 1), 1970)]
    for _ in range(2):  # the second load replaces the first
        assert norm_rows(typed_ratings_load(spark, source, target).collect()) == norm_rows(expected)
    outcomes = spark.read.parquet(target + "/lines")
    assert [r.line_no for r in outcomes.where("outcome = 'malformed'").orderBy("line_no").collect()] == [12, 13]
    assert [(r.line_no, r.rating_text) for r in outcomes.where("outcome = 'rejected'").collect()] == [(5, "abc")]


def test_stored_by_year(spark, workdir):
    table = typed_ratings_load(spark, tables("odd"), workdir)
    years = {f"year={r.year or '__HIVE_DEFAULT_PARTITION__'}" for r in table.select("year").distinct().collect()}
    assert years == {name for name in os.listdir(workdir + "/ratings") if name.startswith("year=")}
