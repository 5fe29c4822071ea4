"""Session construction and the shared work folder.

Jobs that write tables (sinks, indexes, model stores, streaming checkpoints)
place them below the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared storage on a cluster, so every executor can read what
another wrote, and lineage can be cut by writing a table there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Fall back from whole-stage code generation when a stage's generated
    # method is too large for the JIT (such as big CASE ensembles).
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def get_session(app_name: str = "cabflow", master: str | None = None,
                conf: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this application.

    That is the folder set on the session or named by ``spark.checkpoint.dir``.
    Where neither is given, it lies in the warehouse, which a cluster shares
    as well; a machine-local temporary folder would lose data with its machine.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        shared = spark.conf.get("spark.checkpoint.dir", None)
        if not shared:
            shared = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
        spark.sparkContext.setCheckpointDir(shared)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/cabflow/{name}/{uuid.uuid4().hex}"
