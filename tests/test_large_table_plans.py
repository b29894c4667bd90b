"""The jobs give the same rows when Spark plans them as it would for large tables.

Broadcast joins are switched off and skew handling splits every partition it
can, so joins run as shuffled sort-merge joins with skewed partitions split,
as they would once the catalogue outgrows the broadcast threshold.
"""

from __future__ import annotations

import pytest

from favorank.plans import line_jobs, quality_jobs, report_jobs

from table_helpers import duck_rows, norm_rows, tables

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.0",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
}

JOBS = [
    (report_jobs.favourite_report_positive, report_jobs.FAVOURITE_REPORT_POSITIVE_SQL),
    (report_jobs.favourite_per_user_any, report_jobs.FAVOURITE_PER_USER_ANY_SQL),
    (report_jobs.ratings_with_titles, report_jobs.RATINGS_WITH_TITLES_SQL),
    (report_jobs.ratings_nested_by_movie, report_jobs.RATINGS_NESTED_BY_MOVIE_SQL),
    (quality_jobs.orphan_ratings, quality_jobs.ORPHAN_RATINGS_SQL),
    (quality_jobs.unrated_movies, quality_jobs.UNRATED_MOVIES_SQL),
    (quality_jobs.eligibility_divergent_users, quality_jobs.ELIGIBILITY_DIVERGENT_USERS_SQL),
    (line_jobs.resent_rating_lines, line_jobs.RESENT_RATING_LINES_SQL),
]


@pytest.fixture()
def large_table_planning(spark):
    previous = {k: spark.conf.get(k, None) for k in LARGE_TABLE_CONF}
    for key, value in LARGE_TABLE_CONF.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in previous.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_same_rows_without_broadcast(large_table_planning, job, sql):
    spark = large_table_planning
    folder = tables("odd")
    df = job(spark, folder)
    assert norm_rows(df.collect()) == norm_rows(duck_rows(sql, folder))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan


@pytest.mark.parametrize("job", [report_jobs.ratings_with_titles, report_jobs.favourite_per_user_any, quality_jobs.orphan_ratings], ids=lambda job: job.__name__)
def test_a_hot_movie_is_split(large_table_planning, workdir, job):
    """Half of all ratings are for one movie; its rows go to several tasks."""
    spark = large_table_planning
    ratings = spark.range(40_000).selectExpr(
        "id AS user_id", "IF(id % 2 = 0, 1, id % 500) AS movie_id", "CAST(4 AS FLOAT) AS rating", "CAST(NULL AS TIMESTAMP) AS rated_at")
    ratings.repartition(8).write.parquet(workdir + "/ratings.parquet")
    spark.range(400).selectExpr("id AS movie_id", "CONCAT('title ', id) AS title", "'' AS genres").repartition(4).write.parquet(workdir + "/movies.parquet")
    df = job(spark, workdir)
    df.collect()
    assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
