"""Catalogue operators: one title per movie id, and the title lookup.

A movie id may carry several catalogue rows.  The jobs keep the smallest
non-empty title in code-point order (null and '' count as empty), so joining
ratings to the catalogue never multiplies a rating and the choice does not
depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from favorank.sources.sinks import saved


def catalogue_titles(movies: DataFrame, id_col: str = "movie_id",
                     title_col: str = "title") -> DataFrame:
    """One row per movie id with its smallest non-empty title, else ''.

    A hash aggregate on the id, computed partially before the shuffle, so
    repeated rows collapse map-side.
    """
    return (
        movies.groupBy(id_col)
        .agg(F.coalesce(F.min(F.nullif(F.col(title_col), F.lit(""))), F.lit("")).alias("title"))
        .withColumnRenamed(id_col, "movie_id")
    )


def attach_titles(df: DataFrame, catalogue: DataFrame, id_col: str = "movie_id") -> DataFrame:
    """Add the catalogue title of each row's movie id; '' for a null or unknown id.

    A left join, so every input row is kept exactly once.  The join strategy is
    Spark's: adaptive execution broadcasts the catalogue when its measured size is
    under the broadcast threshold and otherwise shuffles both sides.  To split a
    hot movie's rows it needs a catalogue that comes from a saved table, not from
    an aggregation in the same plan; jobs with a row per user or rating save it first.
    """
    titles = catalogue.select(F.col("movie_id").alias("_cat_id"), F.col("title").alias("_cat_title"))
    joined = df.join(titles, df[id_col] == titles["_cat_id"], "left")
    return joined.withColumn("title", F.coalesce(F.col("_cat_title"), F.lit(""))).drop("_cat_id", "_cat_title")


def conflicting_ids(movies: DataFrame) -> DataFrame:
    """Movie ids whose rows carry two or more distinct titles.

    null and '' count as one empty value, shown as ''.  Columns: movie_id,
    n_titles, titles (sorted by code point), kept_title (the catalogue choice).
    """
    values = movies.select("movie_id", F.coalesce(F.col("title"), F.lit("")).alias("title")).distinct()
    return (
        values.groupBy("movie_id")
        .agg(
            F.count("*").alias("n_titles"),
            F.sort_array(F.collect_list("title")).alias("titles"),
            F.coalesce(F.min(F.nullif(F.col("title"), F.lit(""))), F.lit("")).alias("kept_title"),
        )
        .where(F.col("n_titles") >= 2)
    )


def shared_titles(catalogue: DataFrame) -> DataFrame:
    """Non-empty titles held by two or more movie ids after deduplication."""
    return (
        catalogue.where(F.col("title") != "")
        .groupBy("title")
        .agg(F.count("*").alias("n_movies"), F.sort_array(F.collect_list("movie_id")).alias("movie_ids"))
        .where(F.col("n_movies") >= 2)
    )


def unrated_movies(catalogue: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue movies that no rating row names, whatever its value.

    The rated ids are deduplicated first (partially, before the shuffle), so
    a hot movie with millions of rows reaches the anti join as one row.
    """
    rated = ratings.where(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    return catalogue.join(rated, "movie_id", "left_anti")


def near_duplicate_titles(catalogue: DataFrame) -> DataFrame:
    """Normal forms shared by two or more distinct exact non-empty titles.

    Columns: norm_title, n_titles, titles (sorted by code point).  Titles are
    deduplicated before the normal form is computed, so the Python step runs
    once per distinct title.
    """
    from favorank.functions.text import title_normal_form

    titles = catalogue.where(F.col("title") != "").select("title").distinct()
    return (
        titles.withColumn("norm_title", title_normal_form("title"))
        .groupBy("norm_title")
        .agg(F.count("*").alias("n_titles"), F.sort_array(F.collect_list("title")).alias("titles"))
        .where(F.col("n_titles") >= 2)
    )


def identity_groups(movies: DataFrame) -> DataFrame:
    """Ids that share a title in normal form, directly or through further ids.

    One row per distinct movie id: movie_id, group_id (the smallest id of its group)
    and n_ids (the group's size).  Every title of an id counts; null titles and those
    whose normal form is empty link nothing.  Rows without an id are left out.
    """
    from favorank.functions.text import title_normal_form
    from favorank.operators.components import connected_components

    rows = movies.where(F.col("movie_id").isNotNull()).select("movie_id", "title").distinct()
    titled = saved(rows.where(F.col("title").isNotNull()).withColumn("name", title_normal_form("title")).where(F.col("name") != ""), "normal-titles")
    first = saved(titled.groupBy("name").agg(F.min("movie_id").alias("first")), "first-ids")
    groups = connected_components(titled.join(first, "name").select(F.col("movie_id").alias("a"), F.col("first").alias("b")))
    grouped = saved(rows.select("movie_id").distinct().join(groups, F.col("movie_id") == F.col("node"), "left").select(
        "movie_id", F.coalesce("component", "movie_id").alias("group_id")), "identity-groups")
    sizes = saved(grouped.groupBy("group_id").agg(F.count("*").alias("n_ids")), "group-sizes")
    return grouped.join(sizes, "group_id").select("movie_id", "group_id", "n_ids")
