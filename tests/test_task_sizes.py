"""Tasks that sort or hash ratings get a steady number of rows, also from one large file or one hot movie."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from favorank.operators import nesting, partitions
from favorank.operators.catalogue import catalogue_titles
from favorank.operators.nesting import nest_ratings
from favorank.operators.quality import repeated_pairs
from favorank.plans import report_jobs, staged
from favorank.sources.tables import read_movies, read_ratings

N_ROWS, ROWS_PER_TASK = 6_000, 100


@pytest.fixture()
def folder(spark, workdir, monkeypatch):
    """One file of ratings, each user's twice over, half of them of movie 0."""
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", ROWS_PER_TASK)
    spark.range(N_ROWS).selectExpr(
        "id % 3000 AS user_id", "IF(id % 2 = 0, 0, id % 50) AS movie_id", "CAST(4 AS FLOAT) AS rating",
        "CAST(NULL AS TIMESTAMP) AS rated_at").coalesce(1).write.parquet(workdir + "/ratings.parquet")
    spark.range(50).selectExpr("id AS movie_id", "CONCAT('title ', id) AS title", "'Drama|War' AS genres").coalesce(1).write.parquet(
        workdir + "/movies.parquet")
    return workdir


def largest_task(df) -> int:
    sizes = df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(sizes) >= N_ROWS / 2
    return max(sizes)


def test_repeated_pairs(spark, folder):
    pairs = repeated_pairs(read_ratings(spark, folder))
    assert pairs.count() == N_ROWS / 2
    assert largest_task(pairs) < 2 * ROWS_PER_TASK


def test_ratings_by_genre(spark, folder, monkeypatch):
    seen, best_rows = [], report_jobs.best_rows
    monkeypatch.setattr(report_jobs, "best_rows", lambda rows, *a, **k: seen.append(rows) or best_rows(rows, *a, **k))
    report = report_jobs.genre_favourite_report(spark, folder)
    assert {r.genre for r in report.collect()} == {"Drama", "War"}
    assert largest_task(seen[0]) < 2 * 3 * ROWS_PER_TASK  # each rating counts for two genres


def test_staged_favourites(spark, folder, workdir, monkeypatch):
    seen, choose = [], staged.favourites_from_titled
    monkeypatch.setattr(staged, "favourites_from_titled", lambda rows, *a: seen.append(rows) or choose(rows, *a))
    catalogue = catalogue_titles(read_movies(spark, folder))
    stages = staged.staged_report(catalogue, read_ratings(spark, folder), workdir + "/stages")
    assert stages.favourites.count() == N_ROWS / 2
    assert largest_task(seen[0]) < 3 * ROWS_PER_TASK


def test_finished_lists_are_not_sorted(spark, folder):
    nested = nest_ratings(read_movies(spark, folder).select("movie_id", "title"), read_ratings(spark, folder))
    assert nested.where("movie_id = 0").first().n_ratings == N_ROWS / 2
    assert "SortMergeJoin" not in nested._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in nested._jdf.queryExecution().executedPlan().toString()


def test_long_lists_are_flattened_in_pieces(spark, folder, workdir, monkeypatch):
    seen, flatten = [], staged.flatten_ratings
    monkeypatch.setattr(nesting, "PIECE", 70)
    monkeypatch.setattr(staged, "flatten_ratings", lambda lists: seen.append(lists) or flatten(lists))
    catalogue = catalogue_titles(read_movies(spark, folder))
    staged.staged_report(catalogue, read_ratings(spark, folder), workdir + "/stages")
    sizes = seen[0].agg(F.sum(F.size("ratings")), F.max(F.size("ratings"))).first()
    assert tuple(sizes) == (N_ROWS, 70)
    rows = flatten(seen[0]).select("user_id", "movie_id", "rating")
    assert rows.exceptAll(read_ratings(spark, folder).select(*rows.columns)).count() == 0
