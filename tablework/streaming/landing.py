"""Landing folders read as file streams: each landed file is processed once.

A landing folder is read with Structured Streaming's file source. The stream
runs with ``trigger(availableNow=True)``: it processes every file present and
stops, so a scheduler can start it whenever files may have landed. Progress
(which files were taken, which micro-batch committed) lives in the checkpoint
folder, so a restart resumes after the last committed micro-batch and a rerun
with no new files does nothing. The landed files stay where they are; the rows of
every micro-batch are written to an archive table first, and what the batch feeds
is worked out from there, so each file is read once and archived before it counts.

Micro-batches are handed to a function ``(batch_df, batch_id)``. Handlers must be
idempotent per ``batch_id``, because a micro-batch interrupted before its commit
is replayed with the same id: the handlers in this library overwrite the output
partition of their batch id, or fold with set semantics.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablework.session import path_exists, session_settings


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
OPEN_COST = "spark.sql.files.openCostInBytes"
#: Landed files are small. A task reads as many as fit its share of bytes, each counted as this
#: much at least, and writes one archive file for them; there's still work for every core.
LANDED_FILE_BYTES = 256 * 1024


def ingest_landing(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    name_column: str | None = None,
) -> int:
    """Process every file landed since the last run; returns the micro-batches run.

    ``name_column`` adds each row's file name under that name.
    """
    reader = spark.readStream.schema(schema).format(fmt).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A folder is listed several times per run. Each task lists many of its folders; by
    # default there is a task for each, which takes far longer to start than to list.
    settings = {LISTING_TASKS: str(4 * spark.sparkContext.defaultParallelism), OPEN_COST: str(LANDED_FILE_BYTES)}
    with session_settings(spark, settings):
        stream = reader.load(landing_dir)
        if name_column:
            stream = stream.withColumn(name_column, F.col("_metadata.file_name"))
        query = (
            stream.writeStream.foreachBatch(handle_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return len([p for p in query.recentProgress if p.get("numInputRows", 0) > 0])


def write_batch_partition(df: DataFrame, path: str, batch_id: int, column: str = "batch_id") -> None:
    """Write one micro-batch's rows as the partition of its id, replacing a replay's."""
    (
        df.withColumn(column, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def archive_batch(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Store one micro-batch's rows in the archive table and return them as stored."""
    write_batch_partition(batch, path, batch_id)
    spark, partition = batch.sparkSession, f"{path}/batch_id={batch_id}"
    if not path_exists(spark, partition):  # files without rows
        return spark.createDataFrame([], batch.schema)
    return spark.read.schema(batch.schema).parquet(partition)
