"""Favourite-report jobs over the movies and ratings tables.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  Jobs whose result is the report also write it, as the one ordered
tab-separated file downstream readers expect, to a fresh folder under the
session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from favorank.functions.ordering import favourite_key
from favorank.functions.time import utc_year
from favorank.operators.catalogue import attach_titles, catalogue_titles
from favorank.operators.favourites import (
    best_rows,
    bucket_titles,
    favourite_report,
    favourites,
    title_counts_from_best,
    top_titles,
)
from favorank.operators.nesting import flatten_ratings, nest_ratings, nest_ratings_chunked
from favorank.operators.partitions import by_user, spread
from favorank.operators.quality import genre_counts
from favorank.plans.staged import staged_report
from favorank.session import output_path, scratch_path
from favorank.sources.sinks import check_apart, save_stage, saved, write_report
from favorank.sources.tables import read_movies, read_ratings

DEFAULT_SEED = "2027"
TOP_K = 10
#: Ratings of one movie that a nested row holds where the shape is free.
PAIRS_PER_ROW = 100_000


def publish_report(report: DataFrame, output_dir: str, inputs=()) -> DataFrame:
    """Compute ``report`` once, keep it as a table, and write its text file.

    The text form cannot hold a line feed inside a title, so the rows returned
    come from the Parquet copy; the text file is written from that copy, so
    the report is computed only once.  Both lie under ``output_dir`` and replace
    those of the run before.
    """
    exact = save_stage(report, f"{output_dir.rstrip('/')}/table", inputs)
    write_report(exact, f"{output_dir.rstrip('/')}/report", inputs)
    return exact


def _inputs(spark: SparkSession, tables_dir: str):
    return catalogue_titles(read_movies(spark, tables_dir)), read_ratings(spark, tables_dir)


def _saved_inputs(spark: SparkSession, tables_dir: str):
    """The same with the catalogue saved, so that joins with many rows of one movie can be split."""
    catalogue, ratings = _inputs(spark, tables_dir)
    return saved(catalogue, "catalogue"), ratings


def catalogue_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One title per movie id: the smallest non-empty title, else ''."""
    return catalogue_titles(read_movies(spark, tables_dir))


def ratings_with_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating row with its movie's catalogue title ('' if unknown)."""
    catalogue, ratings = _saved_inputs(spark, tables_dir)
    return attach_titles(ratings.select("user_id", "movie_id", "rating"), catalogue).select(
        "user_id", "movie_id", "rating", "title")


def favourite_per_user_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's favourite among valid ratings above 0; '' if there is none."""
    catalogue, ratings = _saved_inputs(spark, tables_dir)
    return favourites(catalogue, ratings, "positive")


def favourite_per_user_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's favourite among all valid ratings; users without one are left out."""
    catalogue, ratings = _saved_inputs(spark, tables_dir)
    return favourites(catalogue, ratings, "any")


def favourite_per_user_seeded(spark: SparkSession, tables_dir: str,
                              seed: str = DEFAULT_SEED) -> DataFrame:
    """Positive favourites with ties broken by a seeded MD5 instead of the id."""
    catalogue, ratings = _saved_inputs(spark, tables_dir)
    return favourites(catalogue, ratings, "positive", seed)


def title_favourite_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per exact positive-favourite title, '' included."""
    catalogue, ratings = _inputs(spark, tables_dir)
    return title_counts_from_best(best_rows(ratings, "positive"), catalogue)


def top_favoured_titles(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The k non-empty titles most users favour: position_no, title, n_users."""
    catalogue, ratings = _inputs(spark, tables_dir)
    return top_titles(title_counts_from_best(best_rows(ratings, "positive"), catalogue), k)


def most_favoured_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one non-empty title most users favour (smallest title on a tie)."""
    return top_favoured_titles(spark, tables_dir, 1).select("title", "n_users")


def favourite_report_positive(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The flagship report, positive ratings only, written and read back.

    It replaces the report in ``output_dir``, by default one place for these tables.
    """
    catalogue, ratings = _inputs(spark, tables_dir)
    return publish_report(favourite_report(catalogue, ratings, "positive", ordered=False),
                          output_dir or output_path(spark, "favourite_report_positive", tables_dir), [tables_dir])


def favourite_report_any(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The report where any valid rating may win, written and read back like the positive one."""
    catalogue, ratings = _inputs(spark, tables_dir)
    return publish_report(favourite_report(catalogue, ratings, "any", ordered=False),
                          output_dir or output_path(spark, "favourite_report_any", tables_dir), [tables_dir])


def favourite_report_seeded(spark: SparkSession, tables_dir: str,
                            seed: str = DEFAULT_SEED) -> DataFrame:
    """The positive report with seeded-hash tie breaking."""
    catalogue, ratings = _inputs(spark, tables_dir)
    return favourite_report(catalogue, ratings, "positive", seed)


def approx_top_favoured_titles(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The k most favoured non-empty titles with their user counts as estimates.

    The per-user favourite must be exact, and once favourites are counted per
    movie id before the title join, exact per-title counts cost no more than
    a sketch would: the estimates here carry no error.  Columns: position_no,
    title, n_users_est.
    """
    top = top_favoured_titles(spark, tables_dir, k)
    return top.select("position_no", "title", F.col("n_users").cast("double").alias("n_users_est"))


def favourite_report_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The positive report per UTC calendar year of rated_at (null times left out)."""
    catalogue, ratings = _inputs(spark, tables_dir)
    dated = ratings.where(F.col("rated_at").isNotNull()).withColumn("year", utc_year(ratings, "rated_at"))
    counts = title_counts_from_best(best_rows(dated, "positive", by=("year",)), catalogue, by=("year",))
    return bucket_titles(counts, by=("year",)).orderBy("year", "n_users")


def favourite_genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per genre of their positive favourite movie."""
    movies = read_movies(spark, tables_dir)
    return genre_counts(best_rows(read_ratings(spark, tables_dir), "positive"), movies)


def favourite_report_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title, users favouring it under the positive and under the any rule.

    Both favourites of every user come from one aggregation; each rule's
    favourites are then counted per movie before the title join.  Columns:
    title, n_users_positive, n_users_any, change (any minus positive).  Only
    titles whose counts differ are returned.
    """
    catalogue, ratings = _inputs(spark, tables_dir)
    both = ratings.groupBy("user_id").agg(
        F.min(favourite_key(eligible="positive")).alias("_pos"),
        F.min(favourite_key(eligible="any")).alias("_any"))
    pick = lambda rule, best: F.struct(F.lit(rule).alias("rule"), F.col(f"{best}.movie_id").alias("movie_id"))
    picks = both.select(F.inline(F.array_compact(F.array(
        pick("positive", "_pos"), F.when(~F.col("_any.ineligible"), pick("any", "_any"))))))
    per_movie = picks.groupBy("rule", "movie_id").agg(F.count("*").alias("_n"))
    per_title = attach_titles(per_movie, catalogue).groupBy("title").agg(
        F.sum(F.when(F.col("rule") == "positive", F.col("_n")).otherwise(0)).alias("n_users_positive"),
        F.sum(F.when(F.col("rule") == "any", F.col("_n")).otherwise(0)).alias("n_users_any"))
    return (per_title.withColumn("change", F.col("n_users_any") - F.col("n_users_positive"))
            .where(F.col("change") != 0))


def favourite_churn_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose positive favourite title changes from one rating year to the next.

    Each user's favourite is chosen per UTC calendar year of rated_at (null
    times left out), as in the by-year report.  One row per user and year
    whose title differs from the user's previous year with ratings: user_id,
    year, previous_year, previous_title, title.
    """
    catalogue, ratings = _inputs(spark, tables_dir)
    dated = ratings.where(F.col("rated_at").isNotNull()).withColumn("year", utc_year(ratings, "rated_at"))
    yearly = attach_titles(best_rows(dated, "positive", by=("year",)), catalogue)
    w = Window.partitionBy("user_id").orderBy("year")
    return (yearly.select("user_id", "year", "title",
                          F.lag("year").over(w).alias("previous_year"),
                          F.lag("title").over(w).alias("previous_title"))
            .where(F.col("previous_year").isNotNull() & (F.col("previous_title") != F.col("title")))
            .select("user_id", "year", "previous_year", "previous_title", "title"))


def genre_favourite_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The positive report per genre: each user's favourite among that genre's movies.

    A movie's genres are the '|'-separated names in any of its catalogue rows
    ('(no genres listed)' and '' give none).  Every user with a rating of a
    movie in the genre gets one favourite there, by the positive rule and the
    usual tie order.  Columns: genre, n_users, titles.

    Each rating is repeated per genre only after the rows are dealt out by user,
    so a task sorts a steady number of them.  The movies' genres are saved first,
    so that the join can split a hot movie's ratings.
    """
    movies = read_movies(spark, tables_dir)
    catalogue, ratings = catalogue_titles(movies), read_ratings(spark, tables_dir)
    genres = (movies.select("movie_id", F.explode(F.split(F.col("genres"), r"\|", -1)).alias("genre"))
              .where((F.col("genre") != "") & (F.col("genre") != "(no genres listed)"))
              .groupBy("movie_id").agg(F.collect_set("genre").alias("genres")))
    rated = ratings.select("user_id", "movie_id", "rating").join(saved(genres, "movie-genres"), "movie_id")
    in_genre = (spread(rated, ratings.count(), *by_user())
                .select("user_id", "movie_id", "rating", F.explode("genres").alias("genre")))
    counts = title_counts_from_best(best_rows(in_genre, "positive", by=("genre",)), catalogue, by=("genre",))
    return bucket_titles(counts, by=("genre",))


def ratings_nested_by_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every movie id from either table with the list of its (user, rating) pairs."""
    catalogue, ratings = _inputs(spark, tables_dir)
    return nest_ratings(catalogue, ratings)


def nested_ratings_flattened(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-movie lists expanded back into one titled row per rating."""
    catalogue, ratings = _inputs(spark, tables_dir)
    return flatten_ratings(nest_ratings_chunked(catalogue, ratings, PAIRS_PER_ROW))


def favourite_report_staged(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                            stage_dir: str | None = None) -> DataFrame:
    """The positive report through three saved stages, written and read back.

    The stages are nested ratings per movie, favourites per user and title
    frequencies.  They and the report replace those of the run before.
    """
    output_dir = output_dir or output_path(spark, "favourite_report_staged", tables_dir)
    stage_dir = stage_dir or output_path(spark, "favourite_report_staged_stages", tables_dir)
    check_apart(spark, [output_dir, stage_dir])
    catalogue, ratings = _inputs(spark, tables_dir)
    stages = staged_report(catalogue, ratings, stage_dir, "positive", inputs=[tables_dir])
    return publish_report(stages.report, output_dir, [tables_dir])


def report_text_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The positive report's text file, line by line: line_no, line.

    The report is written twice to the same folder to show that a rewrite
    replaces the previous content, then the single data file is read back.
    """
    from favorank.sources.text_lines import read_text_lines

    catalogue, ratings = _inputs(spark, tables_dir)
    target = scratch_path(spark, "report_text_sink")
    report = save_stage(favourite_report(catalogue, ratings, "positive", ordered=False), f"{target}_table")
    write_report(report, target, inputs=[tables_dir])
    write_report(report, target, inputs=[tables_dir])
    return read_text_lines(spark, target).select("line_no", "line")


# Reference SQL (DuckDB dialect) over the tables registered as views under
# their own names.  The tests compare each job's rows with these.

CATALOGUE_CTE = """catalogue AS (
  SELECT movie_id, COALESCE(MIN(NULLIF(title, '')), '') AS title
  FROM movies GROUP BY movie_id
)"""

POSITIVE_FAVOURITES_CTE = """ranked AS (
  SELECT user_id,
         CASE WHEN isfinite(rating) AND rating > 0 THEN movie_id END AS movie_id,
         CASE WHEN isfinite(rating) AND rating > 0 THEN rating END AS rating,
         ROW_NUMBER() OVER (
           PARTITION BY user_id
           ORDER BY CASE WHEN isfinite(rating) AND rating > 0 THEN rating END DESC NULLS LAST,
                    CAST(movie_id AS VARCHAR) ASC NULLS LAST) AS k
  FROM ratings
), favourites AS (
  SELECT r.user_id, r.movie_id, r.rating, COALESCE(c.title, '') AS title
  FROM ranked r LEFT JOIN catalogue c ON r.movie_id = c.movie_id
  WHERE r.k = 1
)"""

ANY_FAVOURITES_CTE = """ranked AS (
  SELECT user_id, movie_id, rating,
         ROW_NUMBER() OVER (
           PARTITION BY user_id
           ORDER BY rating DESC, CAST(movie_id AS VARCHAR) ASC NULLS LAST) AS k
  FROM ratings WHERE isfinite(rating)
), favourites AS (
  SELECT r.user_id, r.movie_id, r.rating, COALESCE(c.title, '') AS title
  FROM ranked r LEFT JOIN catalogue c ON r.movie_id = c.movie_id
  WHERE r.k = 1
)"""

SEEDED_FAVOURITES_CTE = """ranked AS (
  SELECT user_id,
         CASE WHEN isfinite(rating) AND rating > 0 THEN movie_id END AS movie_id,
         CASE WHEN isfinite(rating) AND rating > 0 THEN rating END AS rating,
         ROW_NUMBER() OVER (
           PARTITION BY user_id
           ORDER BY CASE WHEN isfinite(rating) AND rating > 0 THEN rating END DESC NULLS LAST,
                    md5('2027|' || CAST(user_id AS VARCHAR) || '|'
                        || COALESCE(CAST(movie_id AS VARCHAR), '')) ASC) AS k
  FROM ratings
), favourites AS (
  SELECT r.user_id, r.movie_id, r.rating, COALESCE(c.title, '') AS title
  FROM ranked r LEFT JOIN catalogue c ON r.movie_id = c.movie_id
  WHERE r.k = 1
)"""

REPORT_TAIL = """, counts AS (
  SELECT title, COUNT(*) AS n_users FROM favourites GROUP BY title
)
SELECT n_users, STRING_AGG(title, ' ' ORDER BY title) AS titles
FROM counts GROUP BY n_users ORDER BY n_users"""

CATALOGUE_DEDUPE_SQL = "WITH " + CATALOGUE_CTE + " SELECT movie_id, title FROM catalogue"

RATINGS_WITH_TITLES_SQL = ("WITH " + CATALOGUE_CTE + """
SELECT r.user_id, r.movie_id, r.rating, COALESCE(c.title, '') AS title
FROM ratings r LEFT JOIN catalogue c ON r.movie_id = c.movie_id""")

FAVOURITE_PER_USER_POSITIVE_SQL = ("WITH " + CATALOGUE_CTE + ", " + POSITIVE_FAVOURITES_CTE
                                   + " SELECT user_id, movie_id, rating, title FROM favourites")

FAVOURITE_PER_USER_ANY_SQL = ("WITH " + CATALOGUE_CTE + ", " + ANY_FAVOURITES_CTE
                              + " SELECT user_id, movie_id, rating, title FROM favourites")

FAVOURITE_PER_USER_SEEDED_SQL = ("WITH " + CATALOGUE_CTE + ", " + SEEDED_FAVOURITES_CTE
                                 + " SELECT user_id, movie_id, rating, title FROM favourites")

TITLE_FAVOURITE_COUNTS_SQL = ("WITH " + CATALOGUE_CTE + ", " + POSITIVE_FAVOURITES_CTE
                              + " SELECT title, COUNT(*) AS n_users FROM favourites GROUP BY title")

TOP_FAVOURED_TITLES_SQL = ("WITH " + CATALOGUE_CTE + ", " + POSITIVE_FAVOURITES_CTE + """
, counts AS (SELECT title, COUNT(*) AS n_users FROM favourites WHERE title <> '' GROUP BY title)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_users DESC, title ASC) AS INTEGER) AS position_no,
       title, n_users
FROM counts ORDER BY n_users DESC, title ASC LIMIT 10""")

MOST_FAVOURED_TITLE_SQL = ("WITH " + CATALOGUE_CTE + ", " + POSITIVE_FAVOURITES_CTE + """
SELECT title, COUNT(*) AS n_users FROM favourites WHERE title <> ''
GROUP BY title ORDER BY n_users DESC, title ASC LIMIT 1""")

FAVOURITE_REPORT_POSITIVE_SQL = "WITH " + CATALOGUE_CTE + ", " + POSITIVE_FAVOURITES_CTE + REPORT_TAIL

FAVOURITE_REPORT_ANY_SQL = "WITH " + CATALOGUE_CTE + ", " + ANY_FAVOURITES_CTE + REPORT_TAIL

FAVOURITE_REPORT_SEEDED_SQL = "WITH " + CATALOGUE_CTE + ", " + SEEDED_FAVOURITES_CTE + REPORT_TAIL

REPORT_TEXT_SINK_SQL = ("WITH " + CATALOGUE_CTE + ", " + POSITIVE_FAVOURITES_CTE + REPORT_TAIL.replace(
    "SELECT n_users, STRING_AGG(title, ' ' ORDER BY title) AS titles\nFROM counts GROUP BY n_users ORDER BY n_users",
    """, report AS (
  SELECT n_users, STRING_AGG(title, ' ' ORDER BY title) AS titles FROM counts GROUP BY n_users
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_users) AS BIGINT) AS line_no,
       CAST(n_users AS VARCHAR) || chr(9) || titles AS line
FROM report"""))

RATINGS_NESTED_BY_MOVIE_SQL = ("WITH " + CATALOGUE_CTE + """, grouped AS (
  SELECT movie_id, list({'user_id': user_id, 'rating': rating}) AS ratings, COUNT(*) AS n
  FROM ratings GROUP BY movie_id
)
SELECT COALESCE(c.movie_id, g.movie_id) AS movie_id, COALESCE(c.title, '') AS title,
       COALESCE(g.n, 0) AS n_ratings, COALESCE(g.ratings, []) AS ratings
FROM grouped g FULL OUTER JOIN catalogue c ON g.movie_id = c.movie_id""")

NESTED_RATINGS_FLATTENED_SQL = RATINGS_WITH_TITLES_SQL

FAVOURITE_REPORT_STAGED_SQL = FAVOURITE_REPORT_POSITIVE_SQL

APPROX_TOP_FAVOURED_TITLES_SQL = ("WITH " + CATALOGUE_CTE + ", " + POSITIVE_FAVOURITES_CTE + """
, counts AS (SELECT title, COUNT(*) AS n_users FROM favourites WHERE title <> '' GROUP BY title)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_users DESC, title ASC) AS INTEGER) AS position_no,
       title, CAST(n_users AS DOUBLE) AS n_users_est
FROM counts ORDER BY n_users DESC, title ASC LIMIT 10""")

FAVOURITE_REPORT_BY_YEAR_SQL = ("WITH " + CATALOGUE_CTE + ", " + POSITIVE_FAVOURITES_CTE.replace(
    "FROM ratings", "FROM (SELECT *, CAST(year(rated_at) AS INTEGER) AS year FROM ratings "
    "WHERE rated_at IS NOT NULL)").replace(
    "SELECT user_id,", "SELECT year, user_id,").replace(
    "PARTITION BY user_id", "PARTITION BY year, user_id").replace(
    "SELECT r.user_id,", "SELECT r.year, r.user_id,") + """
, counts AS (SELECT year, title, COUNT(*) AS n_users FROM favourites GROUP BY year, title)
SELECT year, n_users, STRING_AGG(title, ' ' ORDER BY title) AS titles
FROM counts GROUP BY year, n_users ORDER BY year, n_users""")

FAVOURITE_GENRE_COUNTS_SQL = ("WITH " + CATALOGUE_CTE + ", " + POSITIVE_FAVOURITES_CTE + """
, genres AS (
  SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies
)
SELECT g.genre, COUNT(*) AS n_users
FROM favourites f JOIN genres g ON f.movie_id = g.movie_id
WHERE g.genre <> '' AND g.genre <> '(no genres listed)'
GROUP BY g.genre""")

FAVOURITE_REPORT_DIFF_SQL = ("WITH " + CATALOGUE_CTE + ", " + POSITIVE_FAVOURITES_CTE + """
, pos AS (SELECT title, COUNT(*) AS n FROM favourites GROUP BY title)
, """ + ANY_FAVOURITES_CTE.replace("ranked AS", "ranked_any AS").replace("favourites AS", "favourites_any AS")
    .replace("FROM ranked r", "FROM ranked_any r") + """
, anyr AS (SELECT title, COUNT(*) AS n FROM favourites_any GROUP BY title)
SELECT COALESCE(p.title, a.title) AS title, COALESCE(p.n, 0) AS n_users_positive,
       COALESCE(a.n, 0) AS n_users_any, COALESCE(a.n, 0) - COALESCE(p.n, 0) AS change
FROM pos p FULL OUTER JOIN anyr a ON p.title = a.title
WHERE COALESCE(a.n, 0) <> COALESCE(p.n, 0)""")

FAVOURITE_CHURN_BY_YEAR_SQL = ("WITH " + CATALOGUE_CTE + ", " + POSITIVE_FAVOURITES_CTE.replace(
    "FROM ratings", "FROM (SELECT *, CAST(year(rated_at) AS INTEGER) AS year FROM ratings "
    "WHERE rated_at IS NOT NULL)").replace(
    "SELECT user_id,", "SELECT year, user_id,").replace(
    "PARTITION BY user_id", "PARTITION BY year, user_id").replace(
    "SELECT r.user_id,", "SELECT r.year, r.user_id,") + """
, chained AS (
  SELECT user_id, year, title,
         LAG(year) OVER (PARTITION BY user_id ORDER BY year) AS previous_year,
         LAG(title) OVER (PARTITION BY user_id ORDER BY year) AS previous_title
  FROM favourites
)
SELECT user_id, year, previous_year, previous_title, title FROM chained
WHERE previous_year IS NOT NULL AND previous_title <> title""")

GENRE_FAVOURITE_REPORT_SQL = ("WITH " + CATALOGUE_CTE + """, genres AS (
  SELECT DISTINCT movie_id, genre FROM (
    SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
  WHERE genre <> '' AND genre <> '(no genres listed)'
), """ + POSITIVE_FAVOURITES_CTE.replace(
    "FROM ratings", "FROM (SELECT r.*, g.genre FROM ratings r JOIN genres g ON r.movie_id = g.movie_id)").replace(
    "SELECT user_id,", "SELECT genre, user_id,").replace(
    "PARTITION BY user_id", "PARTITION BY genre, user_id").replace(
    "SELECT r.user_id,", "SELECT r.genre, r.user_id,") + """
, counts AS (SELECT genre, title, COUNT(*) AS n_users FROM favourites GROUP BY genre, title)
SELECT genre, n_users, STRING_AGG(title, ' ' ORDER BY title) AS titles
FROM counts GROUP BY genre, n_users""")
