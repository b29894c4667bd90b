"""Incremental refresh of the positive favourite report.

State is each user's best row so far under the positive rule (user_id,
movie_id, rating; a null rating means no qualifying row yet).  A run merges
the saved state with the new ratings only, picks each user's best again with
the same key as the batch report, saves the new state and rewrites the
report.  Old ratings are never reread, and the state grows with the number
of users, not with the rating log.

Runs are numbered.  Run ``n`` reads the state of run ``n - 1`` and writes its
own under ``state_root/run=<n>``, replacing whatever a stopped attempt of the
same run left, so rerunning a run gives the same state and report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from favorank.functions.time import before_utc
from favorank.operators.catalogue import catalogue_titles
from favorank.operators.favourites import best_rows, bucket_titles, order_report, title_counts_from_best
from favorank.session import scratch_path
from favorank.sources.sinks import read_report, save_stage, write_report
from favorank.sources.tables import read_movies, read_ratings

# Rows rated before this UTC instant form the base; the rest, including rows
# without a time, form the increment.
INCREMENT_START = "2024-01-01 00:00:00"

STATE_COLUMNS = ("user_id", "movie_id", "rating")


def state_path(state_root: str, run: int) -> str:
    return f"{state_root.rstrip('/')}/run={run:06d}"


def merge_state(previous: DataFrame | None, new_ratings: DataFrame) -> DataFrame:
    """Each user's best row over the previous state and the new ratings."""
    rows = new_ratings.select(*STATE_COLUMNS)
    if previous is not None:
        rows = previous.select(*STATE_COLUMNS).unionByName(rows)
    return best_rows(rows, "positive")


def report_from_state(state: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The positive favourite report from per-user best rows."""
    return order_report(bucket_titles(title_counts_from_best(state, catalogue)))


def run_refresh(spark: SparkSession, catalogue: DataFrame, new_ratings: DataFrame,
                state_root: str, run: int, report_path: str) -> DataFrame:
    """One run: merge, save state ``run``, rewrite the report; return the report."""
    previous = spark.read.parquet(state_path(state_root, run - 1)) if run > 0 else None
    state = save_stage(merge_state(previous, new_ratings), state_path(state_root, run))
    write_report(report_from_state(state, catalogue), report_path)
    return read_report(spark, report_path)


def incremental_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two runs: the base ratings, then the increment; returns the final report.

    The final report equals the batch positive report over all ratings.
    """
    catalogue = catalogue_titles(read_movies(spark, tables_dir))
    ratings = read_ratings(spark, tables_dir)
    in_base = before_utc(ratings, "rated_at", INCREMENT_START)
    in_increment = ~in_base | F.col("rated_at").isNull()
    root = scratch_path(spark, "incremental_report_refresh")
    report_path = f"{root}/report"
    run_refresh(spark, catalogue, ratings.where(in_base), f"{root}/state", 0, report_path)
    return run_refresh(spark, catalogue, ratings.where(in_increment), f"{root}/state", 1, report_path)
