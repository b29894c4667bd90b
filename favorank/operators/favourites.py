"""Favourite per user, counts per title and the report.

The report answers: how many users have each title as their favourite?

1. :func:`best_rows` picks one row per user (highest rating, fixed tie order).
2. :func:`favourites` attaches the catalogue title to those rows.
3. :func:`title_counts` counts users per exact title.
4. :func:`bucket_titles` groups titles that share a count, in code-point order.

The favourite is chosen *before* any join.  For the counts, favourites are
then counted per movie id (combined map-side, so a hot movie becomes one row
per task) and only those per-movie counts meet the catalogue: the join sees
at most one row per favoured movie, never one per user or per rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from favorank.functions.ordering import favourite_key
from favorank.functions.ratings import is_valid
from favorank.operators.catalogue import attach_titles


def best_rows(ratings: DataFrame, eligible: str = "positive", seed: str | None = None,
              user_col: str = "user_id", item_col: str = "movie_id",
              rating_col: str = "rating", by: tuple[str, ...] = ()) -> DataFrame:
    """One row per user with the movie id and rating of that user's favourite.

    ``eligible="positive"``: rows with a valid rating above 0 compete; a user
    without one is kept with a null movie id and rating.
    ``eligible="any"``: every valid rating competes, whatever its value; users
    without a valid rating are left out.

    Ties at the top rating go to the smallest movie id as decimal text, a null
    id losing; with ``seed`` they go to the smallest seeded MD5 instead.
    Repeated rows all compete, so the higher of two ratings counts.
    With ``by`` columns (such as a year), each user gets one favourite per
    value of those columns.
    """
    return _unpacked(keyed_rows(ratings, eligible, seed, user_col, item_col, rating_col, by), by)


def keyed_rows(ratings: DataFrame, eligible: str = "positive", seed: str | None = None,
               user_col: str = "user_id", item_col: str = "movie_id",
               rating_col: str = "rating", by: tuple[str, ...] = ()) -> DataFrame:
    """The rows that :func:`best_rows` unpacks: the ``by`` columns, user_id and the key of the best row.

    Results over parts of the ratings can be put together and go to
    :func:`best_of`, in any order and also more than once.
    """
    rows = ratings.where(is_valid(rating_col)) if eligible == "any" else ratings
    key = favourite_key(user_col, item_col, rating_col, eligible, seed)
    # Grouped by user first: Spark sorts by the first key's leading bytes, which tell few genres or years apart.
    return (rows.groupBy(F.col(user_col).alias("user_id"), *by).agg(F.min(key).alias("_best"))
            .select(*by, "user_id", "_best"))


def best_of(keyed: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per user with movie_id and rating, from rows of :func:`keyed_rows`."""
    return _unpacked(keyed.groupBy(*by, "user_id").agg(F.min("_best").alias("_best")), by)


def _unpacked(keyed: DataFrame, by: tuple[str, ...]) -> DataFrame:
    return keyed.select(*by, "user_id", F.col("_best.movie_id").alias("movie_id"), F.col("_best.rating").alias("rating"))


def favourites(catalogue: DataFrame, ratings: DataFrame, eligible: str = "positive",
               seed: str | None = None) -> DataFrame:
    """Each user's favourite with its title: user_id, movie_id, rating, title.

    The title is the catalogue title, or '' for a null or unknown movie id and
    for a user without an eligible rating.
    """
    return attach_titles(best_rows(ratings, eligible, seed), catalogue).select(
        "user_id", "movie_id", "rating", "title")


def favourites_from_titled(titled: DataFrame, eligible: str = "positive",
                           seed: str | None = None) -> DataFrame:
    """Favourites chosen from rows that already carry their title.

    Used by the staged report, whose second stage reads the flattened
    per-movie lists.  Same rule and output as :func:`favourites`.
    """
    rows = titled
    if eligible == "any":
        rows = rows.where(is_valid("rating"))
    key = favourite_key("user_id", "movie_id", "rating", eligible, seed, carry=("title",))
    return (
        rows.groupBy("user_id")
        .agg(F.min(key).alias("_best"))
        .select(
            "user_id",
            F.col("_best.movie_id").alias("movie_id"),
            F.col("_best.rating").alias("rating"),
            F.coalesce(F.col("_best.title"), F.lit("")).alias("title"),
        )
    )


def title_counts(favs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Users per exact favourite title: title, n_users.

    Titles compare exactly, so ids sharing a title are counted together.
    """
    return favs.groupBy(*by, "title").agg(F.count("*").alias("n_users"))


def title_counts_from_best(best: DataFrame, catalogue: DataFrame,
                          by: tuple[str, ...] = ()) -> DataFrame:
    """Users per exact favourite title, from :func:`best_rows` output.

    Counts per movie id first, then titles those counts and sums per title.
    Gives the same rows as ``title_counts(favourites(...))``.
    """
    per_movie = best.groupBy(*by, "movie_id").agg(F.count("*").alias("_n"))
    titled = attach_titles(per_movie, catalogue)
    return titled.groupBy(*by, "title").agg(F.sum("_n").alias("n_users"))


def bucket_titles(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct count: n_users, titles joined by single spaces.

    Titles are sorted ascending by code point; '' is an element, so a row's
    titles may start with a space.
    """
    return counts.groupBy(*by, "n_users").agg(
        F.array_join(F.sort_array(F.collect_list("title")), " ").alias("titles"))


def order_report(report: DataFrame) -> DataFrame:
    """Ascending by numeric n_users (2 before 10)."""
    return report.orderBy(F.col("n_users").cast("long"))


def favourite_report(catalogue: DataFrame, ratings: DataFrame, eligible: str = "positive",
                     seed: str | None = None, ordered: bool = True) -> DataFrame:
    """The favourite report: n_users, titles, ascending by n_users.

    ``ordered=False`` skips the global sort, for callers that write the
    report through the ordered text sink, which sorts it once anyway.
    """
    counts = title_counts_from_best(best_rows(ratings, eligible, seed), catalogue)
    report = bucket_titles(counts)
    return order_report(report) if ordered else report


def top_titles(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k non-empty titles with most users: position_no, title, n_users.

    Ordered by n_users descending, then title ascending.  ``limit`` after the
    ordering plans as a per-partition top-k followed by one small merge.
    """
    ranked = (counts.where(F.col("title") != "")
              .orderBy(F.col("n_users").desc(), F.col("title").asc())
              .limit(k))
    w = Window.orderBy(F.col("n_users").desc(), F.col("title").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("position_no"), "title", "n_users")
