"""Where jobs keep their own intermediate and output folders.

Jobs that must write (prepared tables, saved models, streaming progress) put their
files under the shared folder that the cluster names in ``spark.checkpoint.dir``, so
every executor sees them and a lost executor loses nothing.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    A local-mode session without one (every task runs on this machine, so a local
    folder is shared by all of them) gets a new folder of its own; a cluster session
    without one is an error.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every executor shares"
            )
        import tempfile

        d = tempfile.mkdtemp(prefix="tabprep-")
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir() or d
    return d.rstrip("/")


def work_path(spark: SparkSession, job: str, *keys: str) -> str:
    """A stable folder for a job's output, one per job and input location."""
    tag = hashlib.sha1("|".join(keys).encode()).hexdigest()[:12] if keys else "default"
    return f"{shared_dir(spark)}/tabprep/{job}/{tag}"


def fresh_path(spark: SparkSession, job: str) -> str:
    """A new, never used folder for one run of a job."""
    return f"{shared_dir(spark)}/tabprep/{job}/run-{uuid.uuid4().hex}"


def input_version(spark: SparkSession, *paths: str) -> str:
    """Changes whenever the files under ``paths`` do: a hash of their names, sizes and times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    return str(tuple(files.agg(F.count("path"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()))


def versioned_path(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for what a job derives from ``inputs``, another one once they change."""
    return work_path(spark, job, *inputs, input_version(spark, *inputs))


def path_status(spark: SparkSession, path: str) -> str:
    """``folder``, ``file`` or ``missing``."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(location):
        return "missing"
    return "folder" if files.getFileStatus(location).isDirectory() else "file"


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Say that all of a folder has been written; writing the folder anew removes the mark."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark, True).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    return path_status(spark, f"{folder}/_SUCCESS") == "file"
