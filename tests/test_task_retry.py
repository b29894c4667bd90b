"""Jobs give the same rows when tasks fail and are retried.

Runs in a separate process whose Spark master allows task retries.  The
rating rows pass through a step that fails the first attempt of one task, as
a lost executor would; the report and the per-user favourites must equal a
clean run.
"""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent('''
    import os, sys
    from pyspark import TaskContext
    from pyspark.sql import SparkSession
    from favorank.operators.catalogue import catalogue_titles
    from favorank.operators.favourites import favourite_report, favourites
    from favorank.sources.tables import read_movies, read_ratings

    spark = (SparkSession.builder.master("local[2,4]")
             .config("spark.sql.shuffle.partitions", "4")
             .config("spark.ui.enabled", "false").getOrCreate())
    spark.sparkContext.setLogLevel("OFF")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    catalogue = catalogue_titles(read_movies(spark, folder))
    ratings = read_ratings(spark, folder).repartition(4)

    def fail_first_attempt(batches):
        ctx = TaskContext.get()
        if ctx.partitionId() == 1 and ctx.attemptNumber() == 0:
            raise RuntimeError("task lost on purpose")
        yield from batches

    flaky = ratings.mapInPandas(fail_first_attempt, ratings.schema)
    clean_report = sorted(map(tuple, favourite_report(catalogue, ratings).collect()))
    flaky_report = sorted(map(tuple, favourite_report(catalogue, flaky).collect()))
    clean_favs = sorted(map(repr, favourites(catalogue, ratings).collect()))
    flaky_favs = sorted(map(repr, favourites(catalogue, flaky).collect()))
    sys.exit(0 if (clean_report == flaky_report and clean_favs == flaky_favs and clean_report) else 3)
''')


def test_results_survive_task_retries():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
