"""Jobs that show how far the reports can be trusted, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from favorank.functions.time import before_utc
from favorank.operators import audit
from favorank.operators.catalogue import catalogue_titles
from favorank.operators.overlap import loved_together
from favorank.plans.line_jobs import ANNOTATED_LINES_CTE, movie_line_parse
from favorank.plans.report_jobs import (
    CATALOGUE_CTE,
    FAVOURITE_REPORT_POSITIVE_SQL,
    POSITIVE_FAVOURITES_CTE,
)
from favorank.plans.staged import STAGE_NAMES, staged_report
from favorank.session import output_path
from favorank.sources.sinks import check_apart, write_report
from favorank.sources.tables import read_movies, read_ratings

#: The first of two staged runs sees the ratings before this UTC time.
FIRST_RUN_END = "2024-01-01 00:00:00"
#: What each saved stage holds, in the order in which they are made.
STAGE_CONTENTS = ("ratings_by_movie", "favourites", "title_counts")


def movies_loved_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each movie, the ten others that share the most fans with it, for "also loved" lists."""
    return loved_together(read_ratings(spark, tables_dir))


def movie_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per catalogue movie: raters, their mean rating, and how many hold it as their favourite."""
    return audit.movie_scores(catalogue_titles(read_movies(spark, tables_dir)), read_ratings(spark, tables_dir))


def favourite_count_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title, the range of favourite counts that different choices among tied movies can give."""
    ranges = audit.count_ranges(catalogue_titles(read_movies(spark, tables_dir)), read_ratings(spark, tables_dir))
    return ranges.select("title", "n_certain", "n_possible", "n_expected")


def catalogue_load_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies that are missing or titled differently in the export lines or in the loaded table."""
    return audit.load_differences(movie_line_parse(spark, tables_dir), read_movies(spark, tables_dir))


def staged_rerun_in_place(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          stage_dir: str | None = None) -> DataFrame:
    """Run the staged report on older ratings, then on all, in one place; count what lies there afterwards.

    The second run replaces the stages and the report of the first.  The two
    directories must lie apart from each other and from the tables.  Columns:
    artifact, n_rows.
    """
    output_dir = output_dir or output_path(spark, "staged_rerun", tables_dir)
    stage_dir = stage_dir or output_path(spark, "staged_rerun_stages", tables_dir)
    check_apart(spark, [output_dir, stage_dir, tables_dir])
    catalogue, ratings = catalogue_titles(read_movies(spark, tables_dir)), read_ratings(spark, tables_dir)
    for rows in (ratings.where(before_utc(ratings, "rated_at", FIRST_RUN_END)), ratings):
        stages = staged_report(catalogue, rows, stage_dir, "positive", inputs=[tables_dir])
        write_report(stages.report, output_dir, inputs=[tables_dir])
    found = [(content, spark.read.parquet(f"{stage_dir.rstrip('/')}/{stage}").count())
             for content, stage in zip(STAGE_CONTENTS, STAGE_NAMES)]
    report = spark.read.option("lineSep", "\n").text(output_dir)
    return spark.createDataFrame([*found, ("report", report.count())], "artifact STRING, n_rows BIGINT")


# Reference SQL (DuckDB dialect) over the tables registered as views.

MOVIE_SCORECARD_SQL = ("WITH " + CATALOGUE_CTE + ", " + POSITIVE_FAVOURITES_CTE + """
, per_user AS (
  SELECT movie_id, user_id, MAX(rating) AS rating FROM ratings WHERE isfinite(rating) GROUP BY movie_id, user_id
), scores AS (
  SELECT movie_id, COUNT(*) AS n, AVG(CAST(rating AS DOUBLE)) AS mean_rating FROM per_user GROUP BY movie_id
), favoured AS (SELECT movie_id, COUNT(*) AS n FROM favourites GROUP BY movie_id)
SELECT c.movie_id, c.title, COALESCE(s.n, 0) AS n_raters, s.mean_rating, COALESCE(f.n, 0) AS n_favourites,
       COALESCE(f.n, 0) / s.n AS favourite_share
FROM catalogue c LEFT JOIN scores s ON c.movie_id = s.movie_id LEFT JOIN favoured f ON c.movie_id = f.movie_id""")

FAVOURITE_COUNT_RANGE_SQL = ("WITH " + CATALOGUE_CTE + """
, tops AS (
  SELECT user_id, MAX(rating) FILTER (WHERE isfinite(rating) AND rating > 0) AS top FROM ratings GROUP BY user_id
), candidates AS (
  SELECT DISTINCT t.user_id, r.movie_id FROM tops t JOIN ratings r ON r.user_id = t.user_id AND r.rating = t.top
  UNION ALL SELECT user_id, NULL FROM tops WHERE top IS NULL
), titled AS (
  SELECT user_id, COALESCE(c.title, '') AS title, COUNT(*) AS n
  FROM candidates d LEFT JOIN catalogue c ON d.movie_id = c.movie_id GROUP BY ALL
), shares AS (SELECT title, n / SUM(n) OVER (PARTITION BY user_id) AS share FROM titled)
SELECT title, COUNT(*) FILTER (WHERE share = 1) AS n_certain, COUNT(*) AS n_possible, SUM(share) AS n_expected
FROM shares GROUP BY title""")

CATALOGUE_LOAD_CHECK_SQL = ("WITH " + ANNOTATED_LINES_CTE + """
, file_side AS (
  SELECT movie_id, list_sort(list(DISTINCT CASE WHEN length(title) >= 2 AND title[1] = '"' AND title[-1] = '"'
    THEN replace(title[2:-2], '""', '"') ELSE title END)) AS titles
  FROM parsed WHERE kind = 'movies' AND well_formed AND NOT is_header GROUP BY movie_id
), table_side AS (
  SELECT CAST(movie_id AS VARCHAR) AS movie_id, list_sort(list(DISTINCT COALESCE(title, ''))) AS titles FROM movies GROUP BY movie_id
)
SELECT COALESCE(f.movie_id, t.movie_id) AS movie_id,
       CASE WHEN t.titles IS NULL THEN 'only_in_files' WHEN f.titles IS NULL THEN 'only_in_table' ELSE 'titles_differ' END AS status,
       COALESCE(f.titles, []) AS file_titles, COALESCE(t.titles, []) AS table_titles
FROM file_side f FULL JOIN table_side t ON f.movie_id = t.movie_id
WHERE f.titles IS DISTINCT FROM t.titles""")

STAGED_RERUN_IN_PLACE_SQL = ("WITH " + CATALOGUE_CTE + ", " + POSITIVE_FAVOURITES_CTE + """
SELECT 'ratings_by_movie' AS artifact, COUNT(*) AS n_rows FROM (SELECT movie_id FROM movies UNION SELECT movie_id FROM ratings)
UNION ALL SELECT 'favourites', COUNT(*) FROM favourites
UNION ALL SELECT 'title_counts', COUNT(DISTINCT title) FROM favourites
UNION ALL SELECT 'report', COUNT(*) FROM (""" + FAVOURITE_REPORT_POSITIVE_SQL + ")")

MOVIES_LOVED_TOGETHER_SQL = """
WITH valid AS (
  SELECT DISTINCT user_id, movie_id, rating FROM ratings WHERE isfinite(rating) AND rating > 0
), fans AS (
  SELECT DISTINCT v.user_id, v.movie_id
  FROM valid v JOIN (SELECT user_id, MAX(rating) AS rating FROM valid GROUP BY user_id) t
    ON v.user_id = t.user_id AND v.rating = t.rating
  WHERE v.movie_id IS NOT NULL
), sizes AS (
  SELECT movie_id, COUNT(*) AS n FROM fans GROUP BY movie_id
), shared AS (
  SELECT a.movie_id, b.movie_id AS other_movie_id, COUNT(*) AS n_shared
  FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL
), ranked AS (
  SELECT s.*, s.n_shared / (x.n + y.n - s.n_shared) AS jaccard, ROW_NUMBER() OVER (
    PARTITION BY s.movie_id ORDER BY n_shared DESC, y.n, CAST(other_movie_id AS VARCHAR)) AS position_no
  FROM shared s JOIN sizes x ON x.movie_id = s.movie_id JOIN sizes y ON y.movie_id = s.other_movie_id
)
SELECT movie_id, CAST(position_no AS INTEGER), other_movie_id, n_shared, jaccard FROM ranked WHERE position_no <= 10"""
