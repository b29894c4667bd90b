"""Shards of bounded size by extendible hashing.

A row's place follows from the bits of its key's hash.  The directory begins
with as many leading bits as shards of the wished size would need; then only
shards over the limit are split, each on its next bit, until all fit.  Rows of
a shard that fits are never looked at again.

A single key above the limit goes on being split, on the bits of a second hash
over the other columns of its rows.

A shard is a range of hashes, so the directory is a sorted list of where the
shards begin.  Its size follows from the data's size over the limit.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from favorank.llm.storage import numbers, saved

SHARD_BYTES = 64 << 20


def _prefix(hashes: str, n_bits: int) -> Column:
    """The leading bits of a hash as a number; all hashes agree in none."""
    return F.shiftrightunsigned(hashes, 64 - n_bits) if n_bits else F.lit(0).cast("long")


def _other_columns(docs: DataFrame, id_column: str) -> Column:
    """A hash over all columns but the id; maps can't be hashed and are left out."""
    kinds = {field.name: field.dataType.simpleString() for field in docs.schema}
    return F.xxhash64(*[F.col(f"`{name}`") for name, kind in kinds.items()
                        if name != id_column and "map<" not in kind and "variant" not in kind])


def shard_directory(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The shards that the rows of ``docs`` need, with the ``bytes`` of their texts.

    ``prefix`` and ``n_bits`` are the leading bits of the id's hash as a number
    and how many they are; ``row_prefix`` and ``row_bits`` are those of the second
    hash, in shards of a single id that is above the limit.  Shards without rows
    are left out.  Rows with the same id (or without one) stay together while they
    fit; a shard is over the limit only if it holds a single row that is, or
    copies of a row that are equal in every column.
    """
    size = F.coalesce(F.octet_length(text_column), F.lit(0))
    rows = docs.select(F.xxhash64(id_column).alias("hash"), size.alias("bytes"))
    keys = saved(rows.groupBy("hash").agg(F.sum("bytes").alias("bytes")), "shard-keys")
    total = keys.agg(F.sum("bytes")).first()[0] or 0
    n_bits = max(0, math.ceil(math.log2(total / shard_bytes))) if total > shard_bytes else 0
    shards = saved(_fitting(keys, "hash", shard_bytes, n_bits), "shard-directory")
    fits = shards.where(F.col("bytes") <= shard_bytes).select(
        "prefix", "n_bits", F.lit(0).cast("long").alias("row_prefix"), F.lit(0).alias("row_bits"), "bytes")
    large = shards.where(F.col("bytes") > shard_bytes).select("prefix", "n_bits", F.col("any_hash").alias("hash"))
    if large.isEmpty():
        return fits
    # as many ids as shards at most, so Spark can send them to the rows
    rows = docs.select(F.xxhash64(id_column).alias("hash"), _other_columns(docs, id_column).alias("row_hash"), size.alias("bytes"))
    keys = saved(rows.join(large, "hash").groupBy("prefix", "n_bits", "row_hash").agg(F.sum("bytes").alias("bytes")), "shard-rows")
    keys = keys.select(F.struct("prefix", "n_bits").alias("key"), "row_hash", "bytes")
    return fits.union(_fitting(keys, "row_hash", shard_bytes, 1, "key").select(
        "key.prefix", "key.n_bits", F.col("prefix").alias("row_prefix"), F.col("n_bits").alias("row_bits"), "bytes"))


def _fitting(keys: DataFrame, hashes: str, shard_bytes: int, n_bits: int, *within: str) -> DataFrame:
    """Shards by leading bits of a hash, each split until it fits or has a single hash (``any_hash``)."""
    directory = None
    while True:
        shards = saved(
            keys.groupBy(*within, _prefix(hashes, n_bits).alias("prefix"))
            .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n_keys"), F.min(hashes).alias("any_hash"))
            .withColumn("n_bits", F.lit(n_bits)), "shards")
        fits = (F.col("bytes") <= shard_bytes) | (F.col("n_keys") == 1)
        found = shards.where(fits).drop("n_keys")
        directory = found if directory is None else directory.union(found)
        over = shards.where(~fits).select(*within, "prefix")
        if n_bits == 64 or over.isEmpty():
            return directory
        keys = keys.withColumn("prefix", _prefix(hashes, n_bits)).join(over, [*within, "prefix"], "left_semi").drop("prefix")
        n_bits += 1


class _Places:
    """Finds the shard of a hash among (prefix, n_bits) pairs."""

    def __init__(self, shards: list[tuple[int, int]]):
        starts = np.array([(prefix << 64 - n_bits) & (1 << 64) - 1 for prefix, n_bits in shards], np.uint64)
        self.order = np.argsort(starts)
        self.starts = starts[self.order]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash's shard in the list given."""
        return self.order[np.searchsorted(self.starts, hashes.view(np.uint64), "right") - 1]


def _bits(prefix: int, n_bits: int) -> str:
    return format(prefix, f"0{n_bits}b") if n_bits else ""


def with_shards(docs: DataFrame, directory: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with the column ``shard``: the leading hash bits that its rows share, such as ``0110``.

    Bits of the second hash follow after a hyphen, as in ``0110-01``.
    ``directory`` must have been made from the same columns.
    """
    split: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for prefix, n_bits, row_prefix, row_bits in directory.select("prefix", "n_bits", "row_prefix", "row_bits").collect():
        split.setdefault((prefix, n_bits), []).extend([(row_prefix, row_bits)] if row_bits else [])
    shards = list(split)
    places = _Places(shards)
    names = np.array([_bits(*shard) for shard in shards], object)
    parts = {i: (_Places(split[shard]), np.array([f"{names[i]}-{_bits(*part)}" for part in split[shard]], object))
             for i, shard in enumerate(shards) if split[shard]}

    def find(hashes: pa.Array, row_hashes: pa.Array) -> pa.Array:
        found = places.find(numbers(hashes))
        shard = names[found]
        for i in np.intersect1d(found, list(parts)).tolist() if parts else ():
            inside, part_names = parts[i]
            shard[found == i] = part_names[inside.find(numbers(row_hashes)[found == i])]
        return pa.array(shard, pa.string())

    row_hash = _other_columns(docs, id_column) if parts else F.lit(0).cast("long")
    return docs.withColumn("shard", F.arrow_udf(find, T.StringType())(F.xxhash64(id_column), row_hash))


def write_shards(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text",
                 shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write ``docs`` as one Parquet file for each shard and return the directory.

    The files lie in folders ``shard=b0110`` and so on; ``docs`` must have no
    other column ``shard``, which is replaced.
    """
    docs = docs.drop("shard")
    directory = shard_directory(docs, id_column, text_column, shard_bytes)
    placed = with_shards(docs, directory, id_column).withColumn("shard", F.concat(F.lit("b"), "shard"))
    placed.repartition("shard").write.partitionBy("shard").parquet(path)
    return directory
