"""Ingest of raw export lines: routing, parsing, headers and quarantine.

Input is a lines relation (file_path, line_no, line), as read by
:func:`favorank.sources.text_lines.read_text_lines`.

Routing: a file whose base name contains ``movies`` (that case exactly) holds
catalogue lines; every other file holds rating lines, so a stray file in the
input directory is parsed as ratings.

Catalogue line: ``movieId,title,genres``.  It needs two commas; the id is the
text before the first comma and the title is everything strictly between
the first and the last comma, verbatim (CSV quotes stay).

Rating line: ``userId,movieId,rating[,...]``.  Split at every comma and drop
trailing empty fields; fewer than three fields is malformed.  Ids stay text.

A well-formed line whose movie id field is exactly ``movieId`` is a header,
wherever it sits, so concatenated and headerless files both work.

Everything here is a row-wise column expression; only the per-file and
per-line summaries aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from favorank.functions.ratings import parse_rating_text
from favorank.functions.time import utc_date
from favorank.sources.text_lines import file_name

MOVIES_KIND = "movies"
RATINGS_KIND = "ratings"
HEADER_ID = "movieId"
# The header line each kind of file is expected to start with.
EXPECTED_HEADERS = {
    MOVIES_KIND: "movieId,title,genres",
    RATINGS_KIND: "userId,movieId,rating,timestamp",
}

_MOVIE_LINE = r"(?s)^([^,]*),(.*),[^,]*\z"


def route_lines(lines: DataFrame) -> DataFrame:
    """Add file_name (base name) and kind ('movies' or 'ratings')."""
    name = file_name("file_path")
    return lines.withColumn("file_name", name).withColumn(
        "kind", F.when(name.contains(MOVIES_KIND), F.lit(MOVIES_KIND)).otherwise(F.lit(RATINGS_KIND)))


def annotate_lines(lines: DataFrame) -> DataFrame:
    """Route lines and add the parse of each for its kind.

    Added columns: file_name, kind, well_formed, is_header, movie_id, title
    (movies lines), user_id, rating_text (ratings lines).  Ids are text.

    The comma split (Java-style: trailing empty fields dropped) and the
    catalogue-line match are computed once per line as columns, so the
    expressions built on them stay small enough for generated code.
    """
    routed = route_lines(lines)
    is_movies = F.col("kind") == MOVIES_KIND
    staged = routed.select(
        "*",
        F.split(F.regexp_replace(F.col("line"), r",+\z", ""), ",", -1).alias("_fields"),
        F.col("line").rlike(_MOVIE_LINE).alias("_movie_ok"),
    )
    movie_ok = F.col("_movie_ok")
    rating_ok = F.size("_fields") >= 3
    well_formed = F.when(is_movies, movie_ok).otherwise(rating_ok)
    return staged.select(
        *routed.columns,
        well_formed.alias("well_formed"),
        F.when(is_movies & movie_ok, F.regexp_extract("line", _MOVIE_LINE, 1))
        .when(~is_movies & rating_ok, F.get(F.col("_fields"), 1)).alias("movie_id"),
        F.when(is_movies & movie_ok, F.regexp_extract("line", _MOVIE_LINE, 2)).alias("title"),
        F.when(~is_movies & rating_ok, F.get(F.col("_fields"), 0)).alias("user_id"),
        F.when(~is_movies & rating_ok, F.get(F.col("_fields"), 2)).alias("rating_text"),
    ).withColumn("is_header", F.col("well_formed") & (F.col("movie_id") == HEADER_ID))


def parsed_movie_lines(annotated: DataFrame) -> DataFrame:
    """Catalogue lines that parse and are not headers: file_path, line_no, movie_id, title."""
    return annotated.where((F.col("kind") == MOVIES_KIND) & F.col("well_formed") & ~F.col("is_header")) \
        .select("file_path", "line_no", "movie_id", "title")


def parsed_rating_lines(annotated: DataFrame) -> DataFrame:
    """Rating lines that parse and are not headers.

    Columns: file_path, line_no, user_id, movie_id, rating_text, rating.
    rating is null when the trimmed text is not a finite decimal number.
    """
    return annotated.where((F.col("kind") == RATINGS_KIND) & F.col("well_formed") & ~F.col("is_header")) \
        .select("file_path", "line_no", "user_id", "movie_id", "rating_text",
                parse_rating_text("rating_text").alias("rating"))


def non_header_lines(annotated: DataFrame) -> DataFrame:
    """Every line that is not a header; malformed lines are kept."""
    return annotated.where(~F.col("is_header")).select("file_path", "line_no", "kind", "line")


def malformed_lines(annotated: DataFrame) -> DataFrame:
    """Lines that cannot be parsed for their kind: file_path, line_no, kind, line."""
    return annotated.where(~F.col("well_formed")).select("file_path", "line_no", "kind", "line")


def rejected_ratings(parsed_ratings: DataFrame) -> DataFrame:
    """Parsed rating lines whose rating text was rejected (null rating)."""
    return parsed_ratings.where(F.col("rating").isNull()).select(
        "file_path", "line_no", "user_id", "movie_id", "rating_text")


def file_summary(annotated: DataFrame) -> DataFrame:
    """Per file: kind, n_lines, n_headers, n_malformed, n_parsed, n_rejected."""
    parsed = F.col("well_formed") & ~F.col("is_header")
    rejected = parsed & (F.col("kind") == RATINGS_KIND) & parse_rating_text("rating_text").isNull()
    return annotated.groupBy("file_path", "kind").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("is_header")).alias("n_headers"),
        F.count_if(~F.col("well_formed")).alias("n_malformed"),
        F.count_if(parsed).alias("n_parsed"),
        F.count_if(rejected).alias("n_rejected"),
    )


def file_layout(annotated: DataFrame) -> DataFrame:
    """Per file: the expected header, whether line 1 is it, and mid-file headers.

    Columns: file_path, kind, first_line, has_header, mid_file_headers,
    n_lines, n_malformed.  Header matches are exact (case, blanks and CR count).
    """
    expected = F.when(F.col("kind") == MOVIES_KIND, F.lit(EXPECTED_HEADERS[MOVIES_KIND])) \
        .otherwise(F.lit(EXPECTED_HEADERS[RATINGS_KIND]))
    first = F.max(F.when(F.col("line_no") == 1, F.col("line")))
    return (
        annotated.withColumn("_expected", expected)
        .groupBy("file_path", "kind", "_expected")
        .agg(
            first.alias("first_line"),
            F.count_if((F.col("line_no") > 1) & (F.col("line") == F.col("_expected"))).alias("mid_file_headers"),
            F.count("*").alias("n_lines"),
            F.count_if(~F.col("well_formed")).alias("n_malformed"),
        )
        .select(
            "file_path", "kind", "first_line",
            F.coalesce(F.col("first_line") == F.col("_expected"), F.lit(False)).alias("has_header"),
            "mid_file_headers", "n_lines", "n_malformed",
        )
    )


def resent_lines(parsed_ratings_with_line: DataFrame) -> DataFrame:
    """Rating line texts that occur two or more times among parsed rating lines.

    Columns: line, n_copies, n_files, first_file_path, first_line_no.  Counts
    are first combined per (line, file), so a file's copies shuffle as one row.
    """
    per_file = parsed_ratings_with_line.groupBy("line", "file_path").agg(
        F.count("*").alias("_n"), F.min("line_no").alias("_first_no"))
    return (
        per_file.groupBy("line")
        .agg(
            F.sum("_n").alias("n_copies"),
            F.count("*").alias("n_files"),
            F.min(F.struct("file_path", "_first_no")).alias("_first"),
        )
        .where(F.col("n_copies") >= 2)
        .select("line", "n_copies", "n_files",
                F.col("_first.file_path").alias("first_file_path"),
                F.col("_first._first_no").alias("first_line_no"))
    )


def lines_under(lines: DataFrame, *prefixes: str) -> DataFrame:
    """The lines of files under each path prefix, as one input (UNION ALL).

    A file under two of the prefixes contributes its lines once per prefix.
    """
    parts = [lines.where(F.col("file_path").startswith(p)) for p in prefixes]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


#: What became of a line.
OUTCOMES = (HEADER, MALFORMED, MOVIE, RATING, REJECTED) = ("header", "malformed", "movie", "rating", "rejected")


def lines_by_outcome(annotated: DataFrame) -> DataFrame:
    """Every line with its parsed fields and an ``outcome``, to be written in one pass, partitioned by it.

    ``rejected`` lines are ratings without a usable value; their rating is null.
    """
    rating = parse_rating_text("rating_text")
    outcome = (
        F.when(~F.col("well_formed"), MALFORMED).when(F.col("is_header"), HEADER).when(F.col("kind") == MOVIES_KIND, MOVIE)
        .when(F.col("rating").isNull(), REJECTED).otherwise(RATING))
    return annotated.select(
        "file_path", "line_no", "kind", "line", "user_id", "movie_id", "title", "rating_text", rating.alias("rating"), "well_formed", "is_header",
    ).withColumn("outcome", outcome).drop("well_formed", "is_header")


#: The last second of the year 9999.
MAX_EPOCH_SECONDS = 253_402_300_799


def rated_at(line="line") -> Column:
    """The instant in a rating line's fourth field, in seconds since 1970 UTC; null if it holds anything else."""
    digits = F.regexp_extract(F.get(F.split(line, ","), 3), r"^[ \t-\r]*0*([0-9]{1,12})[ \t-\r]*\z", 1)
    seconds = F.nullif(digits, F.lit("")).cast("bigint")
    return F.when(seconds <= MAX_EPOCH_SECONDS, F.timestamp_seconds(seconds))


def typed_ratings(rating_lines: DataFrame) -> DataFrame:
    """Distinct (user_id, movie_id, rating, rated_at, year) of parsed rating lines; year is that of rated_at in UTC."""
    rows = rating_lines.select("user_id", "movie_id", "rating", rated_at().alias("rated_at")).distinct()
    return rows.withColumn("year", F.year(utc_date(F.col("rated_at"))))
