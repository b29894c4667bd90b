"""Laws the jobs must keep, on the shared tables and on reshuffled input."""

from __future__ import annotations

from pyspark.sql import functions as F

from favorank.operators.catalogue import catalogue_titles
from favorank.operators.favourites import (
    best_rows,
    favourite_report,
    favourites,
    title_counts,
    title_counts_from_best,
)
from favorank.operators.nesting import flatten_ratings, nest_ratings
from favorank.operators.catalogue import attach_titles
from favorank.sources.tables import read_movies, read_ratings

from table_helpers import norm_rows, tables


def inputs(spark, name="odd"):
    return catalogue_titles(read_movies(spark, tables(name))), read_ratings(spark, tables(name))


def test_counts_sum_to_users(spark):
    catalogue, ratings = inputs(spark)
    n_users = ratings.select("user_id").distinct().count()
    counts = title_counts(favourites(catalogue, ratings, "positive"))
    assert counts.agg(F.sum("n_users")).first()[0] == n_users
    n_valid_users = ratings.where(F.abs("rating") < float("inf")).select("user_id").distinct().count()
    counts_any = title_counts(favourites(catalogue, ratings, "any"))
    assert counts_any.agg(F.sum("n_users")).first()[0] == n_valid_users


def test_per_movie_counting_equals_per_user_join(spark):
    catalogue, ratings = inputs(spark)
    direct = title_counts(favourites(catalogue, ratings, "positive"))
    grouped = title_counts_from_best(best_rows(ratings, "positive"), catalogue)
    assert norm_rows(direct.collect()) == norm_rows(grouped.collect())


def test_report_ignores_input_order_and_partitioning(spark):
    catalogue, ratings = inputs(spark)
    base = favourite_report(catalogue, ratings, "positive").collect()
    shuffled = ratings.repartition(13, F.rand(7)).orderBy(F.rand(3))
    assert norm_rows(favourite_report(catalogue.repartition(5), shuffled, "positive").collect()) == norm_rows(base)


def test_flatten_after_nest_gives_titled_ratings(spark):
    catalogue, ratings = inputs(spark)
    rows = ratings.select("user_id", "movie_id", "rating")
    assert norm_rows(flatten_ratings(nest_ratings(catalogue, rows)).collect()) == norm_rows(
        attach_titles(rows, catalogue).select("user_id", "movie_id", "rating", "title").collect())


def test_rules_agree_on_valid_positive_data(spark):
    catalogue, ratings = inputs(spark, "sf0.001")
    clean = ratings.where((F.abs("rating") < float("inf")) & (F.col("rating") > 0))
    assert norm_rows(favourite_report(catalogue, clean, "positive").collect()) == norm_rows(
        favourite_report(catalogue, clean, "any").collect())


def test_favourite_rating_is_users_top_positive(spark):
    catalogue, ratings = inputs(spark)
    top = (ratings.where((F.abs("rating") < float("inf")) & (F.col("rating") > 0))
           .groupBy("user_id").agg(F.max("rating").alias("top")))
    favs = favourites(catalogue, ratings, "positive").join(top, "user_id", "left")
    assert favs.where(~F.col("rating").eqNullSafe(F.col("top"))).count() == 0


def test_seed_changes_only_ties(spark):
    catalogue, ratings = inputs(spark)
    plain = favourites(catalogue, ratings, "positive").select("user_id", F.col("rating").alias("r1"))
    seeded = favourites(catalogue, ratings, "positive", seed="2027").select("user_id", F.col("rating").alias("r2"))
    again = favourites(catalogue, ratings, "positive", seed="2027")
    assert plain.join(seeded, "user_id").where(~F.col("r1").eqNullSafe(F.col("r2"))).count() == 0
    assert norm_rows(again.collect()) == norm_rows(favourites(catalogue, ratings, "positive", seed="2027").collect())


def test_distinct_rater_estimates_within_five_percent(spark):
    from favorank.operators.quality import approx_raters

    ratings = read_ratings(spark, tables("sf0.01"))
    exact = (ratings.where(F.col("movie_id").isNotNull()).groupBy("movie_id")
             .agg(F.countDistinct("user_id").alias("exact")))
    joined = approx_raters(ratings).join(exact, "movie_id", "full")
    assert joined.where(F.col("exact").isNull() | F.col("n_raters_est").isNull()).count() == 0
    worst = joined.select(F.max(F.abs(F.col("n_raters_est") / F.col("exact") - 1))).first()[0]
    assert worst <= 0.05


def test_chunked_nesting_flattens_to_the_same_rows(spark):
    from favorank.operators.nesting import nest_ratings_chunked
    from favorank.plans.staged import staged_report

    catalogue, ratings = inputs(spark)
    rows = ratings.select("user_id", "movie_id", "rating")
    chunked = nest_ratings_chunked(catalogue, rows, 64)
    sizes = chunked.where(F.col("n_ratings") > 0).agg(F.avg("n_ratings"), F.max("n_ratings")).first()
    assert sizes[0] <= 40 and sizes[1] <= 3 * 64
    assert norm_rows(flatten_ratings(chunked).collect()) == norm_rows(
        flatten_ratings(nest_ratings(catalogue, rows)).collect())
    import tempfile
    staged = staged_report(catalogue, ratings, tempfile.mkdtemp(prefix="favorank-staged-"), pairs_per_row=64)
    assert norm_rows(staged.report.collect()) == norm_rows(favourite_report(catalogue, ratings).collect())


def test_saved_stages_equal_their_queries(spark, workdir):
    """The staged job's saved tables read back as the stand-alone jobs' rows."""
    from favorank.operators.catalogue import catalogue_titles
    from favorank.plans import report_jobs
    from favorank.plans.staged import STAGE_NAMES, staged_report

    folder = tables("odd")
    catalogue = catalogue_titles(read_movies(spark, folder))
    stages = staged_report(catalogue, read_ratings(spark, folder), workdir)
    expected = {
        STAGE_NAMES[0]: report_jobs.ratings_nested_by_movie(spark, folder),
        STAGE_NAMES[1]: report_jobs.favourite_per_user_positive(spark, folder),
        STAGE_NAMES[2]: report_jobs.title_favourite_counts(spark, folder),
    }
    for name, want in expected.items():
        saved = spark.read.parquet(f"{workdir}/{name}").select(*want.columns)
        assert norm_rows(saved.collect()) == norm_rows(want.collect())
    assert norm_rows(stages.report.collect()) == norm_rows(report_jobs.favourite_report_positive(spark, folder).collect())


def test_staged_report_with_seed_equals_seeded_report(spark, workdir):
    """Seeded tie breaking gives the same report with or without saved stages."""
    from favorank.plans.staged import staged_report

    catalogue, ratings = inputs(spark)
    staged = staged_report(catalogue, ratings, workdir, seed="2027")
    assert norm_rows(staged.report.collect()) == norm_rows(
        favourite_report(catalogue, ratings, "positive", "2027").collect())
