"""Readers for the Parquet tables the jobs consume.

Each reader names its columns, so the scan reads only those (the parquet
``ReadSchema`` shows the pruning) and filters written later reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MOVIES_COLUMNS = ("movie_id", "title", "genres")
RATINGS_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")
LINES_COLUMNS = ("file_path", "line_no", "line")


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def read_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue: movie_id BIGINT, title STRING, genres STRING."""
    return read_table(spark, tables_dir, "movies", MOVIES_COLUMNS)


def read_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating log: user_id BIGINT, movie_id BIGINT, rating FLOAT, rated_at."""
    return read_table(spark, tables_dir, "ratings", RATINGS_COLUMNS)


def read_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export lines already split per file: file_path, line_no, line."""
    return read_table(spark, tables_dir, "csv_lines", LINES_COLUMNS)
