"""Text-line sources: raw export files as (file_path, line_no, line) rows.

:func:`read_text_lines` reads every file under one or more paths as lines
split at LF only, so a trailing CR stays in the line.  Several paths are read
as one input with duplicates kept, so overlapping paths give a line once per
path that matches its file.

Line numbers come from the scan itself: rows keep file order within each
split, so a line's number is the number of lines in the file's earlier splits
plus its position in its own split.  Only one small row per split is
aggregated, so large files are still read in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from favorank.session import scratch_path
from favorank.sources.sinks import save_stage


def _decoded(col: Column) -> Column:
    # Scan paths are URL-encoded; '+' is literal in them, so protect it from
    # form decoding.
    return F.url_decode(F.replace(col, F.lit("+"), F.lit("%2B")))


# Scheme and authority at the head of a URI ("file:", "file://", "hdfs://nn:8020").
_URI_HEAD = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def _root_path(spark: SparkSession, path: str) -> str:
    """The URL-encoded path part of ``path``, qualified the way scans report it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hpath).toUri().getRawPath()).rstrip("/")


def _scan(spark: SparkSession, path: str, files=None) -> DataFrame:
    root = _root_path(spark, path)
    sources = list(files) if files else [path]
    df = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(sources)
          .select(
              F.col("value").alias("line"),
              F.col("_metadata.file_path").alias("_uri"),
              F.col("_metadata.file_block_start").alias("_split"),
              F.monotonically_increasing_id().alias("_pos"),
          ))
    # The file's path relative to the root it was found under, with '/'.
    file_part = F.regexp_replace(F.col("_uri"), _URI_HEAD, "")
    rel = F.when(file_part == F.lit(root), F.element_at(F.split(file_part, "/"), -1)) \
        .otherwise(F.substring(file_part, len(root) + 2, 1 << 30))
    return df.withColumn("file_path", _decoded(rel))


def _number_lines(df: DataFrame) -> DataFrame:
    splits = (df.groupBy("_uri", "_split")
              .agg(F.min("_pos").alias("_first"), F.count("*").alias("_n")))
    before = F.coalesce(
        F.sum("_n").over(Window.partitionBy("_uri").orderBy("_split")
                         .rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    # Saved first: one small row per split, whose size Spark then knows, so the
    # join sends it to the lines instead of moving them.
    offsets = save_stage(splits.select("_uri", "_split", "_first", before.alias("_before")),
                         scratch_path(df.sparkSession, "line-offsets"))
    numbered = df.join(offsets, ["_uri", "_split"])
    return numbered.select(
        "file_path",
        (F.col("_before") + F.col("_pos") - F.col("_first") + 1).alias("line_no"),
        "line",
    )


def read_text_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Every file under ``paths`` as lines: file_path, line_no, line.

    ``file_path`` is relative to the path the file was found under.  Lines are
    split at LF only and keep any CR; a final line without LF is kept, and a
    blank line is ''.  Paths are read as one input and nothing is
    deduplicated (a UNION ALL of the paths).
    """
    if not paths:
        raise ValueError("at least one path is needed")
    parts = [_number_lines(_scan(spark, p)) for p in paths]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_text_files(spark: SparkSession, root: str, files) -> DataFrame:
    """Given files under ``root`` as lines: file_path (relative to root), line_no, line."""
    return _number_lines(_scan(spark, root, files))


def file_name(path_col="file_path") -> Column:
    """The base name: the text after the last '/', or the whole path."""
    c = F.col(path_col) if isinstance(path_col, str) else path_col
    return F.element_at(F.split(c, "/", -1), -1)


def split_key_value(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split each line at its first tab into key and value.

    A line without a tab is all key, with value ''.  Further tabs stay in the
    value, and nothing is trimmed.
    """
    parts = F.split(F.col(line_col), "\t", 2)
    return lines.withColumn("key", F.get(parts, 0)).withColumn(
        "value", F.coalesce(F.get(parts, 1), F.lit("")))


def read_key_value(spark: SparkSession, *paths: str) -> DataFrame:
    """Tab-separated text files as file_path, line_no, key, value."""
    return split_key_value(read_text_lines(spark, *paths)).select(
        "file_path", "line_no", "key", "value")
