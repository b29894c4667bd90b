"""Data-quality profiles of the rating log and the favourite rules.

These explain the report: which rows cannot compete, which point nowhere,
which repeat, and which users are decided only by the tie or eligibility
rule.  Every profile is a grouping or a join over whole tables; repeated
keys are combined before the shuffle wherever the grouping allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from favorank.functions.ordering import favourite_key, id_text
from favorank.functions.ratings import (
    invalid_reason,
    is_finite,
    is_on_scale,
    is_positive_valid,
    is_valid,
    rating_class,
    valid_or_null,
)
from favorank.operators.catalogue import attach_titles
from favorank.operators.partitions import spread

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")


def invalid_rows(ratings: DataFrame) -> DataFrame:
    """Rows whose rating is null, NaN or infinite, with reason."""
    return ratings.where(~is_valid("rating")).select(
        *RATING_COLUMNS, invalid_reason("rating").alias("reason"))


def valid_rows(ratings: DataFrame) -> DataFrame:
    """Rows with a finite rating, whatever its value."""
    return ratings.where(is_valid("rating")).select(*RATING_COLUMNS)


def out_of_scale_rows(ratings: DataFrame) -> DataFrame:
    """Rows with a finite rating off the half-star scale 0.5 .. 5.0."""
    return ratings.where(is_finite("rating") & ~is_on_scale("rating")).select(*RATING_COLUMNS)


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Per distinct rating value: rating_class, rating, n_rows, n_users.

    Nulls form one value and all NaNs another.  Rows are first combined per
    (value, user), so the distinct-user count needs no per-value set.
    """
    per_user = ratings.groupBy("rating", "user_id").agg(F.count("*").alias("_n"))
    return (
        per_user.groupBy("rating")
        .agg(F.sum("_n").alias("n_rows"), F.count("*").alias("n_users"))
        .select(rating_class("rating").alias("rating_class"), "rating", "n_rows", "n_users")
    )


def orphan_rows(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows whose movie id is null or absent from the catalogue.

    Repeated catalogue ids don't matter to an anti join, and without an aggregation
    before it Spark can split a hot movie's rows.
    """
    return ratings.join(movies.select("movie_id"), "movie_id", "left_anti").select(*RATING_COLUMNS)


def repeated_pairs(ratings: DataFrame) -> DataFrame:
    """(user, movie) pairs with two or more rows.

    Columns: user_id, movie_id, n_rows, n_distinct_ratings (null and NaN are
    one value each), best_rating (highest valid, or null).  The rows are dealt
    out by pair once, in tasks of a steady size, which serves both groupings.
    """
    named = ratings.where(F.col("movie_id").isNotNull()).select("user_id", "movie_id", "rating")
    per_value = (spread(named, ratings.count(), "user_id", "movie_id")
                 .groupBy("user_id", "movie_id", "rating")
                 .agg(F.count("*").alias("_n")))
    return (
        per_value.groupBy("user_id", "movie_id")
        .agg(
            F.sum("_n").alias("n_rows"),
            F.count("*").alias("n_distinct_ratings"),
            F.max(valid_or_null("rating")).alias("best_rating"),
        )
        .where(F.col("n_rows") >= 2)
    )


def redelivered(ratings: DataFrame) -> DataFrame:
    """Full rows that occur two or more times, with n_copies."""
    return (ratings.groupBy(*RATING_COLUMNS).agg(F.count("*").alias("n_copies"))
            .where(F.col("n_copies") >= 2))


def users_without_positive(ratings: DataFrame) -> DataFrame:
    """Users with no valid rating above 0: user_id, n_rows, n_valid."""
    return (
        ratings.groupBy("user_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_valid("rating")).alias("n_valid"),
            F.count_if(is_positive_valid("rating")).alias("_n_positive"),
        )
        .where(F.col("_n_positive") == 0)
        .drop("_n_positive")
    )


def tied_top(ratings: DataFrame) -> DataFrame:
    """Users whose top positive rating is held by two or more distinct movie ids.

    Columns: user_id, top_rating, n_tied, chosen_movie_id (smallest id as
    text, null last).  Rows are first reduced to one per (user, movie), so
    repeats of one movie never make a tie.
    """
    per_movie = (ratings.where(is_positive_valid("rating"))
                 .groupBy("user_id", "movie_id")
                 .agg(F.max("rating").alias("_r")))
    top = F.max("_r").over(Window.partitionBy("user_id"))
    at_top = per_movie.withColumn("_top", top).where(F.col("_r") == F.col("_top"))
    order = F.struct(F.col("movie_id").isNull().alias("_missing"), id_text("movie_id").alias("_tie"),
                     F.col("movie_id").alias("_id"))
    return (
        at_top.groupBy("user_id")
        .agg(F.max("_top").alias("top_rating"), F.count("*").alias("n_tied"),
             F.min(order).alias("_chosen"))
        .where(F.col("n_tied") >= 2)
        .select("user_id", "top_rating", "n_tied", F.col("_chosen._id").alias("chosen_movie_id"))
    )


def eligibility_divergence(catalogue: DataFrame, ratings: DataFrame) -> DataFrame:
    """Users whose positive-rule and any-rule favourite titles differ.

    Both favourites come from one aggregation per user.  Users whose two
    favourites are the same movie id (or both null) cannot differ, so they
    are dropped before the title lookups; only the few candidates meet the
    catalogue.  Columns: user_id, positive_title, any_title (null when the
    user has no valid rating).
    """
    both = ratings.groupBy("user_id").agg(
        F.min(favourite_key(eligible="positive")).alias("_pos"),
        F.min(favourite_key(eligible="any")).alias("_any"),
    ).select(
        "user_id",
        F.col("_pos.movie_id").alias("_pos_id"),
        F.col("_any.movie_id").alias("_any_id"),
        (~F.col("_any.ineligible")).alias("_has_valid"),
    ).where(~F.col("_has_valid") | ~F.col("_pos_id").eqNullSafe(F.col("_any_id")))
    titled = attach_titles(both, catalogue, "_pos_id").withColumnRenamed("title", "positive_title")
    titled = attach_titles(titled, catalogue, "_any_id").withColumn(
        "any_title", F.when(F.col("_has_valid"), F.col("title")))
    return titled.where(
        F.col("any_title").isNull() | (F.col("positive_title") != F.col("any_title"))
    ).select("user_id", "positive_title", "any_title")


def genre_counts(best: DataFrame, movies: DataFrame) -> DataFrame:
    """Users per genre of their favourite movie: genre, n_users.

    Favourites are first counted per movie, so the join with the genres sees
    one row per favoured movie rather than one per user.
    """
    per_movie = (best.where(F.col("movie_id").isNotNull())
                 .groupBy("movie_id").agg(F.count("*").alias("_n")))
    genres = (movies.select("movie_id", F.explode(F.split(F.col("genres"), r"\|", -1)).alias("genre"))
              .where((F.col("genre") != "") & (F.col("genre") != "(no genres listed)"))
              .distinct())
    return (per_movie.join(genres, "movie_id")
            .groupBy("genre").agg(F.sum("_n").alias("n_users"))
            .where(F.col("n_users") >= 1))


# Size of the distinct-rater sketch: 2^14 slots, a relative standard error of
# about 0.8%, so a 5% bound is six standard errors away.  The sketch stays a
# short exact list while a movie has few raters and grows only for busy ones.
RATERS_LG_K = 14


def approx_raters(ratings: DataFrame, lg_k: int = RATERS_LG_K) -> DataFrame:
    """Estimated distinct users per non-null movie id: movie_id, n_raters_est.

    A HyperLogLog sketch (Apache DataSketches) per movie, built partially in
    every map task and merged after the shuffle, so even the hot movie never
    collects its users in one place, and small movies cost a few bytes.
    """
    return (ratings.where(F.col("movie_id").isNotNull())
            .groupBy("movie_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("n_raters_est")))


def key_skew(ratings: DataFrame, keys=("movie_id", "user_id"), k: int = 10) -> DataFrame:
    """The k heaviest values of each key column, with their share of all rows.

    Columns: key_name, position_no, key_value, n_rows, share.  Counts are
    hash aggregates computed partially before the shuffle, so the heaviest
    key is itself one row per task; ties go to the smaller value, and null
    values (counted like any other) sort first among equal counts.  The
    total row count is one number, counted first.
    """
    from functools import reduce

    total = ratings.count()
    parts = []
    for name in keys:
        counts = ratings.groupBy(F.col(name).alias("key_value")).agg(F.count("*").alias("n_rows"))
        top = counts.orderBy(F.col("n_rows").desc(), F.col("key_value").asc_nulls_first()).limit(k)
        w = Window.orderBy(F.col("n_rows").desc(), F.col("key_value").asc_nulls_first())
        parts.append(top.select(F.lit(name).alias("key_name"),
                                F.row_number().over(w).cast("int").alias("position_no"),
                                F.col("key_value").cast("bigint").alias("key_value"), "n_rows"))
    top_keys = reduce(lambda a, b: a.unionByName(b), parts)
    return top_keys.select("key_name", "position_no", "key_value", "n_rows",
                           (F.col("n_rows") / F.lit(max(total, 1))).alias("share"))
