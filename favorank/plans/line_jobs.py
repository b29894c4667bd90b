"""Line-level ingest jobs over the raw export lines table.

The ``csv_lines`` table holds export files already split into
(file_path, line_no, line); it has the same shape as the output of
:func:`favorank.sources.text_lines.read_text_lines`, so every operator here
applies unchanged to files read from a directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from favorank.operators.lines import (
    MALFORMED,
    RATING,
    RATINGS_KIND,
    REJECTED,
    annotate_lines,
    file_layout,
    file_summary,
    lines_by_outcome,
    lines_under,
    non_header_lines,
    parsed_movie_lines,
    parsed_rating_lines,
    rejected_ratings,
    resent_lines,
    route_lines,
    typed_ratings,
)
from favorank.session import output_path, scratch_path
from favorank.sources.sinks import save_stage
from favorank.sources.tables import read_csv_lines
from favorank.sources.text_lines import split_key_value

# The two input paths read together by the multi-path scan; the second lies
# inside the first, so its files are read twice.
UNION_PREFIXES = ("ratings/", "ratings/part-000/")


#: Tasks that write a year of the typed ratings.
FILES_PER_YEAR = 16


def _annotated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return annotate_lines(read_csv_lines(spark, tables_dir))


def routed_line_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its file's base name and routed kind."""
    return route_lines(read_csv_lines(spark, tables_dir)).select(
        "file_path", "line_no", "file_name", "kind", "line")


def movie_line_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue lines parsed into text movie id and verbatim title."""
    return parsed_movie_lines(_annotated(spark, tables_dir))


def rating_line_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating lines parsed into text ids, rating text and a finite float rating."""
    return parsed_rating_lines(_annotated(spark, tables_dir))


def header_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines except headers, wherever the headers sit."""
    return non_header_lines(_annotated(spark, tables_dir))


def malformed_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that cannot be parsed for their kind, kept apart from the parsed rows.

    All lines are parsed once and written once, to a table partitioned by what
    became of them; the quarantine is the partition of malformed lines.
    """
    return _stored_lines(spark, tables_dir, scratch_path(spark, "export-lines")).where(F.col("outcome") == MALFORMED).select(
        "file_path", "line_no", "kind", "line")


def _stored_lines(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    return save_stage(lines_by_outcome(_annotated(spark, tables_dir)), path, [tables_dir], ["outcome"])


def typed_ratings_load(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the rating exports into a typed table stored by year, and read it back.

    The lines are parsed once.  ``output_dir`` then holds ``lines`` (partitioned by
    outcome: the malformed ones are the quarantine, the rejected ones have unusable
    rating values, each with its file and line number) and ``ratings`` (partitioned
    by year).  A load replaces the one before, so loading twice changes nothing.
    """
    target = output_dir or output_path(spark, "typed-ratings", tables_dir)
    lines = _stored_lines(spark, tables_dir, f"{target}/lines")
    ratings = typed_ratings(lines.where(F.col("outcome").isin(RATING, REJECTED)))
    return save_stage(ratings.repartition("year", F.pmod(F.xxhash64("user_id"), F.lit(FILES_PER_YEAR))), f"{target}/ratings", [tables_dir], ["year"])


def rejected_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rating lines whose rating text was rejected."""
    return rejected_ratings(parsed_rating_lines(_annotated(spark, tables_dir)))


def file_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, headers, malformed, parsed and rejected counts."""
    return file_summary(_annotated(spark, tables_dir))


def file_layout_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: first line, expected header match, mid-file headers, malformed count."""
    return file_layout(_annotated(spark, tables_dir))


def key_value_line_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line split at its first tab into key and value."""
    return split_key_value(read_csv_lines(spark, tables_dir)).select(
        "file_path", "line_no", "key", "value")


def multi_path_union_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating lines of two overlapping path prefixes read as one input."""
    lines = lines_under(read_csv_lines(spark, tables_dir), *UNION_PREFIXES)
    return parsed_rating_lines(annotate_lines(lines))


def resent_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rating line texts that occur more than once across the files."""
    annotated = _annotated(spark, tables_dir)
    parsed = annotated.where((F.col("kind") == RATINGS_KIND) & F.col("well_formed") & ~F.col("is_header"))
    return resent_lines(parsed.select("file_path", "line_no", "line"))


# Reference SQL (DuckDB dialect) over csv_lines.

ANNOTATED_LINES_CTE = r"""routed AS (
  SELECT file_path, line_no, line,
         regexp_extract(file_path, '[^/]*$') AS file_name,
         CASE WHEN strpos(regexp_extract(file_path, '[^/]*$'), 'movies') > 0
              THEN 'movies' ELSE 'ratings' END AS kind,
         string_split(regexp_replace(line, ',+$', ''), ',') AS fields,
         regexp_matches(line, '^([^,]*),(.*),[^,]*$', 's') AS movie_ok
  FROM csv_lines
), annotated AS (
  SELECT *,
         CASE WHEN kind = 'movies' THEN movie_ok ELSE len(fields) >= 3 END AS well_formed,
         CASE WHEN kind = 'movies' AND movie_ok THEN regexp_extract(line, '^([^,]*),(.*),[^,]*$', 1, 's')
              WHEN kind = 'ratings' AND len(fields) >= 3 THEN fields[2] END AS movie_id,
         CASE WHEN kind = 'movies' AND movie_ok THEN regexp_extract(line, '^([^,]*),(.*),[^,]*$', 2, 's') END AS title,
         CASE WHEN kind = 'ratings' AND len(fields) >= 3 THEN fields[1] END AS user_id,
         CASE WHEN kind = 'ratings' AND len(fields) >= 3 THEN fields[3] END AS rating_text
  FROM routed
), classified AS (
  SELECT *, COALESCE(well_formed AND movie_id = 'movieId', FALSE) AS is_header,
         CASE WHEN regexp_matches(regexp_replace(rating_text, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
                                  '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(regexp_replace(rating_text, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS FLOAT)
         END AS raw_rating
  FROM annotated
), parsed AS (
  SELECT *, CASE WHEN isfinite(raw_rating) THEN raw_rating END AS rating
  FROM classified
)"""

ROUTED_LINE_SCAN_SQL = "WITH " + ANNOTATED_LINES_CTE + """
SELECT file_path, line_no, file_name, kind, line FROM parsed"""

MOVIE_LINE_PARSE_SQL = "WITH " + ANNOTATED_LINES_CTE + """
SELECT file_path, line_no, movie_id, title FROM parsed
WHERE kind = 'movies' AND well_formed AND NOT is_header"""

RATING_LINE_PARSE_SQL = "WITH " + ANNOTATED_LINES_CTE + """
SELECT file_path, line_no, user_id, movie_id, rating_text, rating FROM parsed
WHERE kind = 'ratings' AND well_formed AND NOT is_header"""

TYPED_RATINGS_LOAD_SQL = "WITH " + ANNOTATED_LINES_CTE + r""", timed AS (
  SELECT user_id, movie_id, rating, TRY_CAST(NULLIF(regexp_extract(split_part(line, ',', 4), '^[ \t-\r]*([0-9]+)[ \t-\r]*$', 1), '') AS HUGEINT) AS seconds
  FROM parsed WHERE kind = 'ratings' AND well_formed AND NOT is_header
)
SELECT DISTINCT user_id, movie_id, rating, make_timestamp(CAST(s * 1000000 AS BIGINT)) AS rated_at,
       CAST(year(make_timestamp(CAST(s * 1000000 AS BIGINT))) AS INTEGER) AS year
FROM (SELECT *, CASE WHEN seconds <= 253402300799 THEN seconds END AS s FROM timed)"""

HEADER_LINE_REMOVAL_SQL = "WITH " + ANNOTATED_LINES_CTE + """
SELECT file_path, line_no, kind, line FROM parsed WHERE NOT is_header"""

MALFORMED_LINE_QUARANTINE_SQL = "WITH " + ANNOTATED_LINES_CTE + """
SELECT file_path, line_no, kind, line FROM parsed WHERE NOT well_formed"""

REJECTED_RATING_LINES_SQL = "WITH " + ANNOTATED_LINES_CTE + """
SELECT file_path, line_no, user_id, movie_id, rating_text FROM parsed
WHERE kind = 'ratings' AND well_formed AND NOT is_header AND rating IS NULL"""

FILE_VALIDATION_SUMMARY_SQL = "WITH " + ANNOTATED_LINES_CTE + """
SELECT file_path, kind, COUNT(*) AS n_lines,
       COUNT(*) FILTER (WHERE is_header) AS n_headers,
       COUNT(*) FILTER (WHERE NOT well_formed) AS n_malformed,
       COUNT(*) FILTER (WHERE well_formed AND NOT is_header) AS n_parsed,
       COUNT(*) FILTER (WHERE well_formed AND NOT is_header AND kind = 'ratings' AND rating IS NULL) AS n_rejected
FROM parsed GROUP BY file_path, kind"""

FILE_LAYOUT_CHECK_SQL = "WITH " + ANNOTATED_LINES_CTE + """, expected AS (
  SELECT *, CASE WHEN kind = 'movies' THEN 'movieId,title,genres'
                 ELSE 'userId,movieId,rating,timestamp' END AS expected_header
  FROM parsed
)
SELECT file_path, kind, MAX(CASE WHEN line_no = 1 THEN line END) AS first_line,
       COALESCE(MAX(CASE WHEN line_no = 1 THEN line END) = MAX(expected_header), FALSE) AS has_header,
       COUNT(*) FILTER (WHERE line_no > 1 AND line = expected_header) AS mid_file_headers,
       COUNT(*) AS n_lines,
       COUNT(*) FILTER (WHERE NOT well_formed) AS n_malformed
FROM expected GROUP BY file_path, kind"""

KEY_VALUE_LINE_SPLIT_SQL = """
SELECT file_path, line_no,
       CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS key,
       CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS value
FROM csv_lines"""

MULTI_PATH_UNION_SCAN_SQL = ("WITH " + ANNOTATED_LINES_CTE.replace(
    "FROM csv_lines",
    "FROM (SELECT * FROM csv_lines WHERE starts_with(file_path, 'ratings/') "
    "UNION ALL SELECT * FROM csv_lines WHERE starts_with(file_path, 'ratings/part-000/'))") + """
SELECT file_path, line_no, user_id, movie_id, rating_text, rating FROM parsed
WHERE kind = 'ratings' AND well_formed AND NOT is_header""")

RESENT_RATING_LINES_SQL = "WITH " + ANNOTATED_LINES_CTE + """
SELECT line, COUNT(*) AS n_copies, COUNT(DISTINCT file_path) AS n_files,
       arg_min(file_path, (file_path, line_no)) AS first_file_path,
       arg_min(line_no, (file_path, line_no)) AS first_line_no
FROM parsed WHERE kind = 'ratings' AND well_formed AND NOT is_header
GROUP BY line HAVING COUNT(*) >= 2"""
