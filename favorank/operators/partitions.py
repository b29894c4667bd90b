"""How many rows one task works on.

A task that sorts or hashes its rows holds them in memory.  Left alone, it gets
as many as fit a file split or a shuffled partition of the session's size, and
compact columns such as ids and ratings put many millions there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from favorank.functions.columns import as_column

#: Rows that a task gets on average, once there are more than this for each core.
ROWS_PER_TASK = 500_000
#: Tasks that one user's rows go to at most.
TASKS_PER_USER = 16


def spread(df: DataFrame, n_rows: int, *keys) -> DataFrame:
    """Deal ``df``, of about ``n_rows`` rows, by ``keys`` over tasks of a steady size: more rows make more tasks."""
    n_tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_TASK))
    return df.repartition(n_tasks, *keys)


def by_user(user_col="user_id", item_col="movie_id") -> tuple[Column, Column]:
    """Keys for :func:`spread` that keep a user's rows in few tasks, but a very busy user's not in one."""
    return as_column(user_col), F.pmod(F.hash(as_column(item_col)), F.lit(TASKS_PER_USER))
