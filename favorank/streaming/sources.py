"""Streaming sources: rating rows appended as Parquet files, and export files.

Sources take explicit schemas, as streaming requires.  ``max_files_per_trigger``
bounds each micro-batch, so a backlog is worked off in bounded steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

RATINGS_SCHEMA = StructType([
    StructField("user_id", LongType()),
    StructField("movie_id", LongType()),
    StructField("rating", FloatType()),
    StructField("rated_at", TimestampNTZType()),
])

_FILE_LISTING_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("modificationTime", TimestampType()),
    StructField("length", LongType()),
    StructField("content", BinaryType()),
])



def read_rating_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None,
                       schema: StructType | None = None) -> DataFrame:
    """Rating rows from Parquet files landing in ``source_dir``.

    ``source_dir`` may also be a single file.  Without ``schema`` that of the
    files already there is used, so ``rated_at`` keeps its stored type (TIMESTAMP
    or TIMESTAMP_NTZ); a folder without files needs one, such as
    :data:`RATINGS_SCHEMA`.
    """
    schema = schema or spark.read.option("pathGlobFilter", file_glob).parquet(source_dir).schema
    # A stream watches folders; a single file is watched in the folder around it.
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_dir)
    if where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(where).isFile():
        source_dir, file_glob = str(where.getParent().toString()), where.getName()
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir).select(*[f.name for f in RATINGS_SCHEMA.fields])


def read_file_arrivals(spark: SparkSession, input_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per file landing under ``input_dir``: its path only.

    Only the path column is selected, so file contents are not read here.
    """
    reader = (spark.readStream.format("binaryFile").schema(_FILE_LISTING_SCHEMA)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(input_dir).select("path")


__all__ = ["RATINGS_SCHEMA", "read_file_arrivals", "read_rating_stream"]
