"""Intermediate results in the cluster's shared folder, and compact set filters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from favorank.sources.sinks import saved

#: Bits in one row of Spark's bitmap functions.
_BITS_PER_ROW = 32_768


#: Text that travels to a Python worker at a time; a longer text travels alone.
ARROW_BATCH_BYTES = 2 << 20


def bound_batches(spark: SparkSession) -> None:
    """Limit Arrow batches by bytes, since ten thousand long texts would not fit a worker's memory.

    This holds for the session; a lower limit that is set already stays.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    limit = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(name))
    if not 0 < limit <= ARROW_BATCH_BYTES:
        spark.conf.set(name, str(ARROW_BATCH_BYTES))


def bit_position(column: Column | str, n_bits: int) -> Column:
    """The bit, numbered from 1, that stands for a value in a filter of ``n_bits`` bits."""
    return F.pmod(F.xxhash64(column), F.lit(n_bits)) + 1


def bit_filter(values: DataFrame, n_bits: int) -> np.ndarray:
    """Bits set for all values of the only column; ``n_bits`` / 8 bytes, however many rows there are.

    Spark builds the bitmap by a partial aggregation, so only the filter itself
    reaches the driver.  A value that is absent may find its bit set by another.
    """
    (name,) = values.columns
    rows = (
        values.select(bit_position(name, n_bits).alias("position"))
        .groupBy(F.bitmap_bucket_number("position").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("position")).alias("bits"))
        .collect()
    )
    row_bytes = _BITS_PER_ROW // 8
    bits = np.zeros(max(n_bits // 8, row_bytes), np.uint8)
    for bucket, part in rows:
        bits[(bucket - 1) * row_bytes:bucket * row_bytes] = np.frombuffer(bytes(part), np.uint8)
    return bits


def has_bit(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Whether the filter holds the values of these bit positions."""
    place = positions - 1
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


#: Bits in the largest filter; more values only let more other rows through.
MAX_FILTER_BITS = 1 << 26


def filter_bits(n_values: int) -> int:
    """A filter size that lets few other values through."""
    return min(MAX_FILTER_BITS, 1 << max(15, (16 * n_values).bit_length()))


def without(docs: DataFrame, dropped: DataFrame, id_column: str) -> DataFrame:
    """The rows of ``docs`` whose id is not in the only column of ``dropped``; rows with a null id stay.

    Only rows that a bitmap of the dropped ids points out are joined with them,
    so the texts of all others stay where they are.
    """
    dropped = saved(dropped.toDF("dropped_id").distinct(), "dropped-ids")
    n_bits = filter_bits(dropped.count())
    bits = bit_filter(dropped, n_bits)

    def find(positions: pa.Array) -> pa.Array:
        return pa.array(has_bit(bits, numbers(positions)))

    maybe = F.arrow_udf(find, T.BooleanType())(bit_position(id_column, n_bits))
    doubtful = docs.where(maybe).join(dropped, F.col(id_column) == F.col("dropped_id"), "left_anti")
    return docs.where(~maybe).union(doubtful)


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow column without nulls as a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def lists(flat: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from the flat values of all lists and each list's length."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))
