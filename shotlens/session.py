"""Session settings and the shared working folder for jobs.

Jobs cut lineage and keep streaming checkpoints in the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system on a real cluster).
The folder is read from the session; :func:`build_session` sets one only when
the caller passes it and the setting is still unset, as tests do.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "shotlens",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared working folder named by ``spark.checkpoint.dir``.

    On a cluster it raises when the setting is missing, because a
    machine-local temporary folder would not survive the loss of an executor;
    a local session falls back to a fresh scratch folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path and spark.sparkContext.master.startswith("local"):
        # A local session has no other machine to share with: its own
        # scratch folder is as durable as the session itself.
        path = tempfile.mkdtemp(prefix="shotlens-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared working folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def small_batches(spark: SparkSession) -> None:
    """Pass batches of 8 MB to Python, for rows that hold texts or arrays.

    A task holds a batch several times over, as Arrow buffers, Python objects and results. A size that the session has set
    itself is left alone.
    """
    if BATCH_SIZE not in spark.conf.getAll:
        spark.conf.set(BATCH_SIZE, "8m")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared working folder, unique to one run."""
    return os.path.join(checkpoint_dir(spark), "shotlens", f"{name}-{uuid.uuid4().hex[:12]}")
