"""What streams write: a folder of Parquet files for each micro-batch.

A batch that is replayed after a stop or a lost driver replaces its own folder with
the same rows, so nothing is lost or counted twice.  Tables with a key hold a row
for each change of a key; :func:`newest` finds the current ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(rows: DataFrame, root: str, batch_id: int) -> None:
    """Write the rows of one micro-batch, in files of a sensible size."""
    rows.hint("rebalance").write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={batch_id}")


def read_all(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all batches, with the number of their batch in ``batch``."""
    return spark.read.parquet(root)


def newest(changes: DataFrame, key: str) -> DataFrame:
    """The last written row of each key: a partial maximum in each task, then one row per key and task."""
    values = [c for c in changes.columns if c not in (key, "batch")]
    return changes.groupBy(key).agg(F.max_by(F.struct(*values), "batch").alias("_row")).select(key, "_row.*")
