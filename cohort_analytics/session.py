"""Where jobs keep checkpoints and outputs.

Jobs write exports, stored tables and streaming checkpoints below the shared
folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that
setting must point at storage every executor reaches (HDFS, object store).
Without it, jobs that write stop with an error that says so.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # SparkContext appends a per-application folder; keep its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError("spark.checkpoint.dir is not set: point it at a folder all executors share")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's outputs below the shared folder."""
    return "/".join([shared_dir(spark), "jobs", *parts])


def data_tag(path: str) -> str:
    """A short stable tag of an input folder, so stateful jobs over different
    inputs keep separate state."""
    import hashlib

    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:10]
