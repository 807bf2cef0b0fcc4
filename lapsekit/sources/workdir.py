"""Where jobs keep intermediate tables and checkpoints.

Jobs that cut lineage or persist results write under the cluster's shared
checkpoint folder, read from the session: ``spark.checkpoint.dir`` or the
folder set with ``SparkContext.setCheckpointDir``. Only in local mode, with
neither set, a temporary folder of the machine is used.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    ``spark.checkpoint.dir`` names the cluster's shared folder; stores that
    later sessions reuse (trained models, run outputs) live under it. Spark
    itself checkpoints into a per-application subfolder of it, set on the
    context. When neither is set and Spark runs in local mode (one machine,
    as in tests), a fresh folder under the system temporary directory is
    used; on a cluster a missing setting is an error, since a machine-local
    folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        else:
            raise RuntimeError(
                "no shared checkpoint folder: set spark.checkpoint.dir or call SparkContext.setCheckpointDir"
            )
    return (configured or sc.getCheckpointDir()).rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/lapsekit/{job}/{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that the path names."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def written(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to the end."""
    return exists(spark, f"{path}/_SUCCESS")
