"""How far results can be trusted: scores per movie, the spread that ties allow, and load differences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from favorank.functions.ratings import is_positive_valid, is_valid
from favorank.operators.catalogue import attach_titles
from favorank.operators.favourites import best_rows


def movie_scores(catalogue: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per catalogue movie: its raters, their mean rating, and how many of them favour it most.

    A user's highest valid rating of the movie counts.  Ratings are reduced to
    one row per (movie, user) and then to one per movie before the catalogue
    is joined.
    """
    per_user = (ratings.where(is_valid("rating") & F.col("movie_id").isNotNull())
                .groupBy("movie_id", "user_id").agg(F.max("rating").cast("double").alias("_rating")))
    scores = per_user.groupBy("movie_id").agg(F.count("*").alias("_raters"), F.avg("_rating").alias("mean_rating"))
    favoured = (best_rows(ratings, "positive").where(F.col("movie_id").isNotNull())
                .groupBy("movie_id").agg(F.count("*").alias("_favourites")))
    n_favourites = F.coalesce(F.col("_favourites"), F.lit(0))
    return catalogue.join(scores, "movie_id", "left").join(favoured, "movie_id", "left").select(
        "movie_id", "title", F.coalesce("_raters", F.lit(0)).alias("n_raters"), "mean_rating",
        n_favourites.alias("n_favourites"), (n_favourites / F.col("_raters")).alias("favourite_share"))


def count_ranges(catalogue: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per title, the least, most and expected users when ties are broken in any way.

    A user's candidates are the movies that share the user's top positive
    rating; a user without one has the title ''.  Rows are reduced to one per
    (user, movie) before the top is looked up, so no user has more rows than
    there are movies.
    """
    user = Window.partitionBy("user_id")
    best = ratings.groupBy("user_id", "movie_id").agg(
        F.max(F.when(is_positive_valid("rating"), F.col("rating"))).alias("_best"))
    candidates = (best.withColumn("_top", F.max("_best").over(user))
                  .where(F.col("_best").eqNullSafe(F.col("_top")))
                  .select("user_id", F.when(F.col("_top").isNotNull(), F.col("movie_id")).alias("movie_id")))
    per_title = (attach_titles(candidates, catalogue).groupBy("user_id", "title").agg(F.count("*").alias("_n"))
                 .withColumn("_all", F.sum("_n").over(user)))
    return per_title.groupBy("title").agg(
        F.count_if(F.col("_n") == F.col("_all")).alias("n_certain"), F.count("*").alias("n_possible"),
        F.sum(F.col("_n") / F.col("_all")).alias("n_expected"))


def unquoted(column: str):
    """A CSV field without its enclosing quotes, and with doubled quotes inside made single."""
    value = F.col(column)
    quoted = (F.length(value) >= 2) & value.startswith('"') & value.endswith('"')
    return F.when(quoted, F.replace(F.substring(value, F.lit(2), F.length(value) - 2), F.lit('""'), F.lit('"'))).otherwise(value)


def load_differences(parsed_movies: DataFrame, movies: DataFrame) -> DataFrame:
    """Movies whose titles in the export lines and in the loaded table are not the same set.

    Ids compare as text.  Both sides go through one grouping by id, which
    leaves one row for each id with its distinct titles.
    """
    in_files = parsed_movies.select("movie_id", unquoted("title").alias("title"), F.lit(True).alias("_in_files"))
    in_table = movies.select(F.col("movie_id").cast("string").alias("movie_id"), F.coalesce("title", F.lit("")).alias("title"),
                             F.lit(False).alias("_in_files"))
    titles = in_files.union(in_table).groupBy("movie_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("_in_files"), F.col("title")))).alias("file_titles"),
        F.sort_array(F.collect_set(F.when(~F.col("_in_files"), F.col("title")))).alias("table_titles"))
    status = (F.when(F.size("table_titles") == 0, "only_in_files").when(F.size("file_titles") == 0, "only_in_table")
              .otherwise("titles_differ"))
    return titles.where(F.col("file_titles") != F.col("table_titles")).select(
        "movie_id", status.alias("status"), "file_titles", "table_titles")
