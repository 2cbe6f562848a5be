"""Where jobs keep their state.

Streams, model-reply stores, versioned subscription tables and the outbox are
written below the folder the cluster names in ``spark.checkpoint.dir``.  That
folder must be shared by all executors (HDFS, S3, ABFS, ...); jobs never fall
back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

ROOT = "briefkit"


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir``; when it was set through
    ``SparkContext.setCheckpointDir`` instead, uses that folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "briefkit keeps job state in the shared folder named by "
        "spark.checkpoint.dir; set it when the session is created")


def job_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """A stable folder for one job, below the shared checkpoint folder."""
    return "/".join([shared_dir(spark), ROOT, job, *parts])


def input_tag(path: str) -> str:
    """Short stable tag of an input folder, used to key job state by input."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job (never reused)."""
    return job_dir(spark, job, "runs", uuid.uuid4().hex)
