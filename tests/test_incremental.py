"""Incremental refresh: two runs equal one batch run, and reruns change nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from favorank.operators.catalogue import catalogue_titles
from favorank.operators.favourites import favourite_report
from favorank.functions.time import before_utc
from favorank.plans.incremental import INCREMENT_START, run_refresh, state_path
from favorank.sources.tables import read_movies, read_ratings

from table_helpers import norm_rows, tables


def test_runs_match_batch_report_and_reruns_are_stable(spark, workdir):
    catalogue = catalogue_titles(read_movies(spark, tables("odd")))
    ratings = read_ratings(spark, tables("odd"))
    split = F.coalesce(F.col("rated_at") < F.lit("2020-06-01 00:00:00").cast("timestamp_ntz"), F.lit(False))
    base, later = ratings.where(split), ratings.where(~split)
    state, report = os.path.join(workdir, "state"), os.path.join(workdir, "report")

    run_refresh(spark, catalogue, base, state, 0, report)
    first = norm_rows(run_refresh(spark, catalogue, later, state, 1, report).collect())
    first_state = norm_rows(spark.read.parquet(state_path(state, 1)).collect())
    assert first == norm_rows(favourite_report(catalogue, ratings, "positive").collect())

    again = norm_rows(run_refresh(spark, catalogue, later, state, 1, report).collect())
    assert again == first
    assert norm_rows(spark.read.parquet(state_path(state, 1)).collect()) == first_state
    assert spark.read.parquet(state_path(state, 1)).count() == ratings.select("user_id").distinct().count()


def test_the_increment_is_cut_in_the_scan(spark):
    ratings = read_ratings(spark, tables("sf0.001"))
    in_base = before_utc(ratings, "rated_at", INCREMENT_START)
    plan = ratings.where(~in_base | F.col("rated_at").isNull())._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters"):]
    assert "GreaterThanOrEqual(rated_at" in pushed
