"""Data-quality jobs over the movies and ratings tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from favorank.operators import catalogue as cat_ops
from favorank.operators import quality
from favorank.session import scratch_path
from favorank.sources.sinks import save_stage
from favorank.sources.sinks import saved
from favorank.sources.tables import read_movies, read_ratings


def invalid_rating_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose rating is null, NaN or infinite, quarantined apart from the valid rows.

    Valid and invalid rows are written to separate outputs under one run
    folder; the quarantine is returned as read back.
    """
    ratings = read_ratings(spark, tables_dir)
    run = scratch_path(spark, "invalid_rating_rows")
    save_stage(quality.valid_rows(ratings), f"{run}/valid", inputs=[tables_dir])
    return save_stage(quality.invalid_rows(ratings), f"{run}/quarantine", inputs=[tables_dir])


def out_of_scale_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finite ratings off the half-star scale."""
    return quality.out_of_scale_rows(read_ratings(spark, tables_dir))


def rating_value_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct users per rating value, classed."""
    return quality.rating_distribution(read_ratings(spark, tables_dir))


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings whose movie is null or not in the catalogue."""
    return quality.orphan_rows(read_ratings(spark, tables_dir), read_movies(spark, tables_dir))


def unrated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue movies nobody rated, with their kept title."""
    catalogue = cat_ops.catalogue_titles(read_movies(spark, tables_dir))
    return cat_ops.unrated_movies(catalogue, read_ratings(spark, tables_dir))


def conflicting_movie_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue ids with two or more distinct titles, and the kept one."""
    return cat_ops.conflicting_ids(read_movies(spark, tables_dir))


def shared_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles held by several movie ids after deduplication."""
    return cat_ops.shared_titles(cat_ops.catalogue_titles(read_movies(spark, tables_dir)))


def repeated_user_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user, movie) pairs rated more than once."""
    return quality.repeated_pairs(read_ratings(spark, tables_dir))


def redelivered_rating_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full rating rows delivered more than once."""
    return quality.redelivered(read_ratings(spark, tables_dir))


def users_without_positive_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with no valid rating above 0."""
    return quality.users_without_positive(read_ratings(spark, tables_dir))


def tied_top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose top positive rating is shared by several movies."""
    return quality.tied_top(read_ratings(spark, tables_dir))


def eligibility_divergent_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose favourite title differs between the positive and any rules."""
    catalogue = saved(cat_ops.catalogue_titles(read_movies(spark, tables_dir)), "catalogue")
    return quality.eligibility_divergence(catalogue, read_ratings(spark, tables_dir))


def rating_key_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten heaviest movie ids and user ids, with their share of all rating rows."""
    return quality.key_skew(read_ratings(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the movies and ratings views.

INVALID_RATING_ROWS_SQL = """
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN rating IS NULL THEN 'null' WHEN isnan(rating) THEN 'nan' ELSE 'infinite' END AS reason
FROM ratings WHERE NOT COALESCE(isfinite(rating), FALSE)"""

OUT_OF_SCALE_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM ratings
WHERE isfinite(rating) AND NOT (rating >= 0.5 AND rating <= 5.0 AND rating * 2 = floor(rating * 2))"""

RATING_VALUE_DISTRIBUTION_SQL = """
SELECT CASE WHEN rating IS NULL THEN 'null' WHEN isnan(rating) THEN 'nan'
            WHEN NOT isfinite(rating) THEN 'infinite'
            WHEN rating >= 0.5 AND rating <= 5.0 AND rating * 2 = floor(rating * 2) THEN 'on_scale'
            ELSE 'off_scale' END AS rating_class,
       rating, COUNT(*) AS n_rows, COUNT(DISTINCT user_id) AS n_users
FROM ratings GROUP BY rating"""

ORPHAN_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM ratings r
WHERE movie_id IS NULL OR NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)"""

UNRATED_MOVIES_SQL = """
SELECT movie_id, COALESCE(MIN(NULLIF(title, '')), '') AS title FROM movies m
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id = m.movie_id)
GROUP BY movie_id"""

CONFLICTING_MOVIE_IDS_SQL = """
WITH v AS (SELECT DISTINCT movie_id, COALESCE(title, '') AS title FROM movies)
SELECT movie_id, COUNT(*) AS n_titles, list_sort(list(title)) AS titles,
       COALESCE(MIN(NULLIF(title, '')), '') AS kept_title
FROM v GROUP BY movie_id HAVING COUNT(*) >= 2"""

SHARED_TITLES_SQL = """
WITH catalogue AS (
  SELECT movie_id, COALESCE(MIN(NULLIF(title, '')), '') AS title FROM movies GROUP BY movie_id
)
SELECT title, COUNT(*) AS n_movies, list_sort(list(movie_id)) AS movie_ids
FROM catalogue WHERE title <> '' GROUP BY title HAVING COUNT(*) >= 2"""

REPEATED_USER_RATINGS_SQL = """
WITH v AS (
  SELECT user_id, movie_id, rating, COUNT(*) AS n FROM ratings
  WHERE movie_id IS NOT NULL GROUP BY user_id, movie_id, rating
)
SELECT user_id, movie_id, SUM(n) AS n_rows, COUNT(*) AS n_distinct_ratings,
       MAX(CASE WHEN isfinite(rating) THEN rating END) AS best_rating
FROM v GROUP BY user_id, movie_id HAVING SUM(n) >= 2"""

REDELIVERED_RATING_ROWS_SQL = """
SELECT user_id, movie_id, rating, rated_at, COUNT(*) AS n_copies
FROM ratings GROUP BY user_id, movie_id, rating, rated_at HAVING COUNT(*) >= 2"""

USERS_WITHOUT_POSITIVE_RATING_SQL = """
SELECT user_id, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE isfinite(rating)) AS n_valid
FROM ratings GROUP BY user_id
HAVING COUNT(*) FILTER (WHERE isfinite(rating) AND rating > 0) = 0"""

TIED_TOP_USERS_SQL = """
WITH q AS (SELECT user_id, movie_id, rating FROM ratings WHERE isfinite(rating) AND rating > 0),
top AS (SELECT user_id, MAX(rating) AS top_rating FROM q GROUP BY user_id),
at_top AS (
  SELECT DISTINCT q.user_id, q.movie_id, t.top_rating FROM q JOIN top t
  ON q.user_id = t.user_id AND q.rating = t.top_rating
)
SELECT user_id, MAX(top_rating) AS top_rating, COUNT(*) AS n_tied,
       arg_min(movie_id, (movie_id IS NULL, CAST(movie_id AS VARCHAR))) AS chosen_movie_id
FROM at_top GROUP BY user_id HAVING COUNT(*) >= 2"""

ELIGIBILITY_DIVERGENT_USERS_SQL = """
WITH catalogue AS (
  SELECT movie_id, COALESCE(MIN(NULLIF(title, '')), '') AS title FROM movies GROUP BY movie_id
), pos AS (
  SELECT user_id, CASE WHEN isfinite(rating) AND rating > 0 THEN movie_id END AS movie_id,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY
           CASE WHEN isfinite(rating) AND rating > 0 THEN rating END DESC NULLS LAST,
           CAST(movie_id AS VARCHAR) ASC NULLS LAST) AS k
  FROM ratings
), anyr AS (
  SELECT user_id, movie_id,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY rating DESC,
           CAST(movie_id AS VARCHAR) ASC NULLS LAST) AS k
  FROM ratings WHERE isfinite(rating)
), p AS (
  SELECT pos.user_id, COALESCE(c.title, '') AS title FROM pos LEFT JOIN catalogue c
  ON pos.movie_id = c.movie_id WHERE k = 1
), a AS (
  SELECT anyr.user_id, COALESCE(c.title, '') AS title FROM anyr LEFT JOIN catalogue c
  ON anyr.movie_id = c.movie_id WHERE k = 1
)
SELECT p.user_id, p.title AS positive_title, a.title AS any_title
FROM p LEFT JOIN a ON p.user_id = a.user_id
WHERE a.title IS NULL OR a.title <> p.title"""


def catalogue_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue ids that share a title, directly or through further ids, to review and merge duplicates."""
    return cat_ops.identity_groups(read_movies(spark, tables_dir))


def near_duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles equal up to case, white space, zero-width spaces and Unicode form."""
    return cat_ops.near_duplicate_titles(cat_ops.catalogue_titles(read_movies(spark, tables_dir)))


def approx_distinct_raters_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters per non-null movie id (HyperLogLog sketch)."""
    return quality.approx_raters(read_ratings(spark, tables_dir))

RATING_KEY_SKEW_SQL = """
WITH total AS (SELECT COUNT(*) AS n FROM ratings),
movies_top AS (
  SELECT 'movie_id' AS key_name, movie_id AS key_value, COUNT(*) AS n_rows FROM ratings GROUP BY movie_id
  ORDER BY n_rows DESC, key_value ASC NULLS FIRST LIMIT 10
), users_top AS (
  SELECT 'user_id' AS key_name, user_id AS key_value, COUNT(*) AS n_rows FROM ratings GROUP BY user_id
  ORDER BY n_rows DESC, key_value ASC NULLS FIRST LIMIT 10
), both_top AS (SELECT * FROM movies_top UNION ALL SELECT * FROM users_top)
SELECT key_name,
       CAST(ROW_NUMBER() OVER (PARTITION BY key_name ORDER BY n_rows DESC, key_value ASC NULLS FIRST) AS INTEGER)
         AS position_no,
       key_value, n_rows, n_rows / (SELECT n FROM total) AS share
FROM both_top"""
