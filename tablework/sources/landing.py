"""Landing folders of delivered sheets: listing, routing by name, and reading
CSV files whose headers differ from file to file.

One CSV scan over files with different headers silently misaligns columns, so
files are grouped by their header line first and each group is scanned with its
own header; the groups are then unioned by column name, missing columns NULL.
Headers are found with one distributed pass over the text of the files (the
first line of each file), so only the handful of distinct headers reaches the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_landing_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """(path, file_name, size, modified) of every file in ``folder``, contents unread."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    return files.select(
        "path",
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modified"),
    )


def route_landing_files(files: DataFrame, price_prefix: str = "valor") -> DataFrame:
    """Adds ``kind``: ``prices`` for names starting with the prefix, else ``counts``."""
    kind = F.when(F.col("file_name").startswith(price_prefix), F.lit("prices")).otherwise(F.lit("counts"))
    return files.withColumn("kind", kind)


def file_headers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(path, header) with each file's first line.

    Row ids grow in read order within a task, and a file's first block starts
    at offset 0, so the least id among that block's rows is the file's first line.
    """
    text = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value"),
        F.monotonically_increasing_id().alias("rid"),
    )
    return text.filter(F.col("block") == 0).groupBy("path").agg(F.min_by("value", "rid").alias("header"))


def scan_csv_untyped(spark: SparkSession, paths: list[str], sep: str = ",") -> DataFrame:
    """Files with one header: names from the header, every column text, plus ``file_name``."""
    df = spark.read.option("header", "true").option("sep", sep).option("inferSchema", "false").csv(paths)
    return df.withColumn("file_name", F.col("_metadata.file_name"))


def scan_csv_by_header(spark: SparkSession, paths: list[str], sep: str = ",") -> DataFrame:
    """Files whose headers differ: each header group scanned alone, then unioned by name."""
    if not paths:
        raise ValueError("no files to read")
    groups: dict[str, list[str]] = {}
    for row in file_headers(spark, paths).collect():
        groups.setdefault(row["header"], []).append(row["path"])
    out = None
    for group_paths in groups.values():
        part = scan_csv_untyped(spark, sorted(group_paths), sep)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out
