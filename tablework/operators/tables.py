"""Keyed changes applied to partitioned Parquet tables stored at a path.

The pattern for every incremental load is the same:

1. find the partitions the batch touches (their number is bounded by the
   partition scheme, however many rows there are);
2. read only those partitions of the table (static partition pruning);
3. merge the batch into them with a DataFrame operator;
4. write the merged partitions with a dynamic partition overwrite: Spark
   stages the new files and swaps in only the partitions present in the output
   when the job commits, so other partitions are never rewritten and the job
   may read the partitions it replaces.

The partition column must be a function of the merge keys, so a key can live in
one partition only; that is what makes touching only the batch's partitions exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.operators.changes import upsert_all
from tablework.session import path_exists


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def clustered(df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str] = ()) -> DataFrame:
    """Gather each partition value's rows into few tasks before a partitioned write.

    A rebalance lets adaptive execution split a large partition value over
    several tasks and merge small ones, so files stay few without one task per
    hot value. ``sort_by`` orders rows inside each file, so Parquet row-group
    statistics let later filters on those columns skip most of the file.
    """
    out = df.hint("rebalance", *partition_by) if partition_by else df
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    return out


def write_new(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite", sort_by: Sequence[str] = (),
    gather: bool = True,
) -> None:
    w = (clustered(df, partition_by, sort_by) if gather else df.sortWithinPartitions(*partition_by, *sort_by)).write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


#: A batch of at most so many rows is sent to every executor, to be matched with the rows that
#: a table holds where these lie. Of most merges that's the keys alone, some 50 bytes a row.
BROADCAST_ROWS = 2_000_000
#: Merges in place leave small files behind. Rows are gathered again once a table has more files
#: to a partition than this, and fewer rows to a file.
FILES_PER_PARTITION = 8
ROWS_PER_FILE = 200_000


def is_scattered(table: DataFrame) -> bool:
    """Whether a partitioned table has many small files."""
    files = table.inputFiles()
    folders = {name.rpartition("/")[0] for name in files}
    return len(files) > FILES_PER_PARTITION * len(folders) and table.count() < ROWS_PER_FILE * len(files)


def touched_partitions(batch: DataFrame, partition_by: Sequence[str]) -> list[tuple]:
    """Distinct partition values of a batch: one entry per folder that the load writes."""
    return [tuple(r) for r in batch.select(*partition_by).distinct().collect()]


def prune_partitions(df: DataFrame, partition_by: Sequence[str], values: list[tuple]) -> DataFrame:
    if not values:
        return df.limit(0)
    if len(partition_by) == 1:
        c = partition_by[0]
        non_null = [v[0] for v in values if v[0] is not None]
        cond = F.col(c).isin(non_null) if non_null else F.lit(False)
        if any(v[0] is None for v in values):
            cond = cond | F.col(c).isNull()
        return df.filter(cond)
    cond = F.lit(False)
    for v in values:
        one = F.lit(True)
        for c, x in zip(partition_by, v):
            one = one & (F.col(c).isNull() if x is None else (F.col(c) == F.lit(x)))
        cond = cond | one
    return df.filter(cond)


def replace_partitions(
    merged: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str] = (), gather: bool = True
) -> None:
    """Swap the partitions present in ``merged`` into the table at ``path``.

    Without ``gather``, every task writes the rows that it has, so these aren't shuffled.
    """
    (
        (clustered(merged, partition_by, sort_by) if gather else merged.sortWithinPartitions(*partition_by, *sort_by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def merge_partitions(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    partition_by: Sequence[str],
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    sort_by: Sequence[str] = (),
    values: list[tuple] | None = None,
    in_place: bool = False,
    gathered: bool = False,
) -> bool:
    """Apply ``merge(current_partitions, batch)`` to the partitions the batch touches.

    On first use ``merge(None, batch)`` gives the rows the table is created with.
    ``values`` are the batch's partition values when the caller already has them.
    Joins of ``merge`` shuffle the held rows only if the batch is large, by its counted
    rows: Spark's estimate of a batch is far too high where it was filtered or joined.
    ``in_place`` is for a ``merge`` that changes or drops held rows one by one and adds rows of
    the batch. Unless the batch is large, held rows are then written by the tasks that read them.
    ``gathered`` says that few tasks have rows of each partition of the batch already.
    Returns True when the table was created.
    """
    current = read_table(spark, path) if path_exists(spark, path) else None
    if current is None:
        write_new(merge(None, batch), path, partition_by, sort_by=sort_by, gather=not gathered)
        return True
    gather = True
    if values is None:
        counted = batch.groupBy(*partition_by).count().collect()
        values = [tuple(r)[:-1] for r in counted]
        if sum(r[-1] for r in counted) <= BROADCAST_ROWS:
            gather = not in_place or is_scattered(current)
            batch = F.broadcast(batch if gather or gathered else clustered(batch, partition_by))
    part = prune_partitions(current, partition_by, values)
    replace_partitions(merge(part, batch), path, partition_by, sort_by, gather)
    return False


def upsert_into(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: Sequence[str],
    sort_by: Sequence[str] = (),
) -> bool:
    """Create the table from the batch, or upsert the batch into it on ``keys``."""
    return merge_partitions(
        spark, batch, path, partition_by, lambda cur, b: b if cur is None else upsert_all(cur, b, keys), sort_by
    )


def overwrite_touched_partitions(batch: DataFrame, path: str, partition_by: Sequence[str], rows_per_task: int = 1_000_000) -> None:
    """Replace every partition the batch has rows for; keep the others.

    For a partition column with very many values (one folder per race): rows are
    dealt over as many tasks as shuffles have, each value to one task. A rebalance
    would merge them into a few tasks that write thousands of files in turn. A value
    with more than ``rows_per_task`` rows is dealt over several tasks, by its size.
    """
    tasks = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = batch.groupBy(*partition_by).agg(F.ceil(F.count(F.lit(1)) / rows_per_task).alias("__shares"))
    # large values are few: at most one per rows_per_task rows of the batch
    shared = batch.join(F.broadcast(sizes.filter("__shares > 1")), list(partition_by), "left")
    share = F.coalesce(F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in batch.columns]), F.col("__shares")), F.lit(0))
    shared.repartition(tasks, *partition_by, share).select(*batch.columns).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*partition_by).parquet(path)
