"""Where jobs put intermediate and output tables when the caller gives no path.

On a cluster the only safe place for such files is the shared folder named by
``spark.checkpoint.dir``: it is visible to every executor and survives the loss
of any of them.  The folder is read from the session and never invented here.
"""

from __future__ import annotations

import re
import uuid

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/shelfwise/{job}/{uuid.uuid4().hex}"


def shared_files(folder: str) -> tuple[FileSystem, str]:
    """Access to a shared folder from within tasks, and the folder's path there.

    Spark's names for S3 are understood; HDFS needs its native client library.
    """
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))
