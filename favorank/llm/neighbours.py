"""Each row beside the next one in a total order, without gathering the table in one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Runs of the order for each shuffle partition, so that partitions are of similar size.
RUNS_PER_PARTITION = 4


class DescendingOrder:
    """The rows of a table in descending order of an id; the last is followed by the first.

    Rows that share an id are ordered by a hash of ``tie_column``.  Null ids come
    last.  ``rows`` is the table with all of its columns, cut into runs that are
    each in one partition; the first row of each run is also, as a guest, at the
    end of the run before it.  :meth:`next` may look at it before
    :meth:`without_guests` takes these out.  Only the ends of the runs, a few for
    each shuffle partition, reach the driver.
    """

    def __init__(self, df: DataFrame, id_column: str, tie_column: str) -> None:
        keyed = df.withColumn("_key", F.struct(F.col(id_column).alias("id"), F.xxhash64(tie_column).alias("tie")))
        ends = _run_ends(keyed.select("_key"))
        n_runs = max(1, len(ends))
        kind = keyed.schema["_key"].dataType
        ends = F.array(*[F.struct(F.lit(e["id"]).alias("id"), F.lit(e["tie"]).alias("tie")) for e in ends]).cast(f"array<{kind.simpleString()}>")
        run = _count_below(ends, n_runs, F.col("_key"))
        here = F.struct(F.col("_run").alias("run"), F.lit(0).alias("guest"))
        before = F.struct(F.pmod(F.col("_run") + 1, F.lit(n_runs)).alias("run"), F.lit(1).alias("guest"))
        is_end = F.get(ends, F.col("_run")) == F.col("_key")
        self.rows = (
            keyed.withColumn("_run", run)
            .withColumn("_place", F.explode(F.when(is_end, F.array(here, before)).otherwise(F.array(here))))
            .drop("_run").select("*", "_place.*").drop("_place")
        )
        self._order = Window.partitionBy("run").orderBy("guest", F.col("_key").desc())

    def next(self, column: Column | str) -> Column:
        """The value that the next row has."""
        return F.lead(column).over(self._order)

    @staticmethod
    def without_guests(rows: DataFrame) -> DataFrame:
        return rows.where("guest = 0").drop("_key", "run", "guest")


def _run_ends(keys: DataFrame) -> list:
    """The greatest key of each run, ascending."""
    n_runs = RUNS_PER_PARTITION * int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = keys.repartitionByRange(n_runs, "_key").select("_key", F.spark_partition_id().alias("run"))
    return [row["end"] for row in ranged.groupBy("run").agg(F.max("_key").alias("end")).orderBy("end").collect()]


def _count_below(ascending: Column, n: int, value: Column) -> Column:
    """How many elements of an ascending array are less than the value, by halving steps."""
    steps = [1 << i for i in reversed(range(n.bit_length()))]
    further = lambda found, step: F.when(F.get(ascending, found + step - 1) < value, found + step).otherwise(found)
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), further)
