"""Sinks: the report text file and saved stage tables.

The report is tab-separated text with no header and no quoting: one line per
count, ``n_users<TAB>titles``, ascending by numeric ``n_users``, in exactly
one data file.  Both sinks replace the target's previous content through
Spark's overwrite mode, and refuse a target that is, or contains, an input.
"""

from __future__ import annotations

import posixpath
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from favorank.session import scratch_path


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with scheme and authority, as its file system names it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = fs.makeQualified(hpath).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{posixpath.normpath(uri.getPath())}"


def _holds(outer: str, inner: str) -> bool:
    return inner == outer or inner.startswith(outer.rstrip("/") + "/")


def check_target(spark: SparkSession, target: str, inputs=()) -> None:
    """Raise ValueError if ``target`` is, or contains, one of ``inputs``."""
    where = qualified_path(spark, target)
    for source in inputs:
        if _holds(where, qualified_path(spark, source)):
            raise ValueError(f"refusing to overwrite {target!r}: it holds input {source!r}")


def check_apart(spark: SparkSession, targets) -> None:
    """Raise ValueError if one output is, or lies within, another: writing one would remove the other."""
    for outer, inner in permutations(targets, 2):
        if _holds(qualified_path(spark, outer), qualified_path(spark, inner)):
            raise ValueError(f"outputs {outer!r} and {inner!r} overlap")


def write_key_value_text(df: DataFrame, key: str, value: str, path: str,
                         order_by: str | None = None, inputs=()) -> None:
    """Write ``key<TAB>value`` lines, replacing ``path``.

    With ``order_by``, the rows go to a single partition sorted by that column,
    so the output is one ordered file.  Nulls are written as ''.
    """
    check_target(df.sparkSession, path, inputs)
    lines = df.select(
        F.concat(F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit("\t"),
                 F.coalesce(F.col(value).cast("string"), F.lit(""))).alias("value"),
        *([F.col(order_by).alias("_order")] if order_by else []),
    )
    if order_by:
        lines = lines.repartition(1).sortWithinPartitions("_order").drop("_order")
    lines.write.mode("overwrite").option("lineSep", "\n").text(path)


def write_report(report: DataFrame, path: str, inputs=()) -> None:
    """Write the favourite report as one ordered tab-separated text file."""
    write_key_value_text(report, "n_users", "titles", path,
                         order_by="n_users", inputs=inputs)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report file back: n_users BIGINT, titles STRING."""
    from favorank.sources.text_lines import split_key_value

    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))
    kv = split_key_value(lines)
    return kv.select(F.col("key").cast("bigint").alias("n_users"), F.col("value").alias("titles"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write the rows as a table of this run in the shared checkpoint folder and read them from there.

    Later stages restart from the table if an executor is lost, and joins with it
    can be planned by its measured size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_stage(df: DataFrame, path: str, inputs=(), partition_by=()) -> DataFrame:
    """Save a stage table as Parquet, replacing the previous run's, and read it back.

    Reading the saved table back cuts the lineage: later stages restart from
    the shared folder after a lost executor instead of recomputing the chain.
    """
    check_target(df.sparkSession, path, inputs)
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
