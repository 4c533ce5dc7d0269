"""Table maintenance jobs on versioned copies of stored tables: adopting plain
Parquet, and in-place rewrites of the processed results saved as new versions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.jobs.common import feeds, run_root
from tablework.operators.changes import delete_where, update_where
from tablework.operators.history import RowHistory, adopt_parquet as adopt
from tablework.plans.racing.builds import processed_results
from tablework.plans.versioning import rewrite
from tablework.sources.feeds import read_feed

RESULT_COLUMNS = ["result_id", "race_id", "driver_id", "position", "points"]


def adopt_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The races table made versioned; version 0 holds exactly its rows."""
    table = adopt(spark, f"{tables_dir.rstrip('/')}/races.parquet", f"{run_root(spark, 'adopt')}/races",
                  datetime.now())
    return table.as_of_version(0)


def _results_table(spark: SparkSession, tables_dir: str) -> RowHistory:
    results = processed_results(read_feed(spark, feeds(tables_dir), "results")).select(*RESULT_COLUMNS)
    return adopt(spark, results, f"{run_root(spark, 'results-versions')}/results", datetime.now())


def rescore_top_ten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points become 11 - position for top-ten finishes, saved as a new version."""
    table = _results_table(spark, tables_dir)
    pos = F.col("position")
    updated = update_where(table.current(), pos <= 10, {"points": F.lit(11) - pos})
    rewrite(table, updated, "UPDATE", datetime.now())
    return table.current()


def delete_low_finishers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results placed below tenth removed (unplaced kept), saved as a new version."""
    table = _results_table(spark, tables_dir)
    rewrite(table, delete_where(table.current(), F.col("position") > 10), "DELETE", datetime.now())
    return table.current()
