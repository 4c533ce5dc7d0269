"""Session helpers: where jobs keep the tables they write, and small file-system
utilities expressed through the Hadoop client that Spark already carries.

Jobs that write tables need a folder every executor can reach. On a cluster that
is the shared folder named by ``spark.checkpoint.dir``; the same folder also
receives RDD checkpoints. Only when the setting is absent (a laptop or a test
session) is a folder under the warehouse used. Jobs cut lineage by writing
their intermediate tables there, never with local checkpoints.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if it is unset.

    The cluster's ``spark.checkpoint.dir`` is used as it is. Without one, the
    context's checkpoint folder is used, and only when that is unset too a folder
    under the warehouse. On a cluster that one must not be on a local disk, where
    each executor would see its own files only.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        is_local = warehouse.startswith(("file:", "/")) or ":" not in warehouse
        if is_local and not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError(f"Set {CHECKPOINT_KEY} to a folder that all executors share; the warehouse {warehouse} is local")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tablework/{name}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right under a path."""
    fs, p = _fs_and_path(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(p) if entry.isDirectory()]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that the calling job created in this run."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def scale_settings(input_bytes: int, partition_bytes: int = 128 * 1024 * 1024) -> dict[str, str]:
    """Shuffle and scan settings sized for a job reading ``input_bytes``.

    Shuffle partitions start at about one per ``partition_bytes`` of input (at
    least 200), adaptive execution coalesces small ones and splits skewed joins,
    and scans cut files into ``partition_bytes`` splits, so each task's share
    stays well inside executor memory at any input size.
    """
    partitions = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }


class session_settings:
    """Apply settings to the session for the duration of a block, then restore them."""

    def __init__(self, spark: SparkSession, settings: dict[str, str]):
        self.spark = spark
        self.settings = settings
        self.saved: dict[str, str | None] = {}

    def __enter__(self):
        for key, value in self.settings.items():
            self.saved[key] = self.spark.conf.get(key, None)
            self.spark.conf.set(key, value)
        return self.spark

    def __exit__(self, *exc):
        for key, value in self.saved.items():
            if value is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, value)
        return False


class scaled_session(session_settings):
    """Apply ``scale_settings`` for the duration of a block, then restore the session.

    >>> with scaled_session(spark, input_bytes=100 * 2**40):
    ...     racing.driver_standings(spark, tables_dir).write.parquet(out)
    """

    def __init__(self, spark: SparkSession, input_bytes: int, partition_bytes: int = 128 * 1024 * 1024):
        super().__init__(spark, scale_settings(input_bytes, partition_bytes))
