"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.session import new_run_root

#: A word is a longest run of characters other than space, tab, LF, VT, FF and CR.
#: ``bytes.split()`` without arguments cuts UTF-8 text at exactly these characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"

#: Rows that a Python task turns into objects at once, which bounds its memory.
ROWS_AT_ONCE = 250

#: A group with more than 1/HEAVY_PARTS of all rows is heavy, so at most this many groups are.
HEAVY_PARTS = 1000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "documents")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the session's shared checkpoint folder and read it back.

    This cuts the lineage, so what follows neither repeats the work nor depends
    on the executors that did it.
    """
    path = new_run_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """The name, with underscores if the table has such a column already."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def utf8(column: Column | str) -> Column:
    """A text column as UTF-8 bytes, NULL as empty."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column, F.lit("")).cast("binary")


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ROWS_AT_ONCE."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Deal rows out to as many tasks as shuffles have, however little data they are.

    Adaptive execution would merge small partitions, which is wrong where each row
    takes much work.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner-join rows with one stored row per group, without a task per hot group.

    ``groups`` holds ``key`` and ``size``, the group's number of rows out of
    ``total``. Groups with more than 1/HEAVY_PARTS of all rows number fewer than
    HEAVY_PARTS, so they are broadcast; the rest are shuffled, and none of them
    is large.
    """
    heavy = groups.filter(F.col(size) > total / HEAVY_PARTS)
    light = groups.filter(F.col(size) <= total / HEAVY_PARTS)
    hot = rows.join(F.broadcast(heavy), key)
    rest = rows.join(F.broadcast(heavy.select(key)), key, "left_anti").join(light, key)
    return hot.unionByName(rest)
