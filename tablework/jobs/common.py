"""Shared plumbing for jobs that take a folder of Parquet tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.sources.feeds import FeedSource, drop_dates
from tablework.session import new_run_root


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def feeds(tables_dir: str) -> FeedSource:
    return FeedSource(tables_dir, layout="tables")


def ordered_drops(spark: SparkSession, source: FeedSource, feeds: list[str] | None = None) -> list[str]:
    """Delivery dates of the fact feeds (or of the given ones), oldest first.

    One value per delivery, so the list stays short however large the feeds are.
    """
    return sorted(r[0] for r in drop_dates(spark, source, feeds).collect())


def run_root(spark: SparkSession, name: str) -> str:
    return new_run_root(spark, name)


def load_time() -> Column:
    """The wall-clock time of a load, fixed once so every row and table agrees."""
    return F.lit(datetime.now()).cast("timestamp")
