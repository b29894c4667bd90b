"""Session set-up and shared scratch locations.

Library operators never create a session; only the command-line jobs and
benchmarks do, through :func:`build_session`.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC day and year boundaries, adaptive execution
# (runtime broadcast decisions from measured sizes, skew-join splitting and
# partition coalescing), generated code for the sort aggregate that picks each
# user's favourite, and no web UI.
DEFAULT_CONF = {
    "spark.sql.codegen.aggregate.sortAggregate.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "favorank", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession, shared: bool = False) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only when neither is set, as in a local test, a fresh folder is made and
    registered as the checkpoint directory; on a cluster that is an error, as
    its machines would not see the folder.  ``shared`` asks for the folder that
    all runs have in common, where one is named.
    """
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if shared and named:
        return named.rstrip("/")
    root = sc.getCheckpointDir()
    if not root:
        root = named
        if not root:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
            root = tempfile.mkdtemp(prefix="favorank-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def output_path(spark: SparkSession, name: str, tables_dir: str) -> str:
    """Where a job keeps its output by default: the same place for the same tables each time."""
    tables = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark, shared=True)}/favorank/{name}-{tables}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/favorank/{name}-{uuid.uuid4().hex}"
