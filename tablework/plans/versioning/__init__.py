"""Keeping a dimension as a versioned table: audited daily merges, deletes and
restores, each saved as a new state of the table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.operators.changes import delete_where, insert_missing, upsert_audited
from tablework.operators.history import RowHistory


def create_empty(table: RowHistory, schema_ddl: str, saved_at: datetime) -> int:
    """Version 0: the empty table."""
    return table.save(table.spark.createDataFrame([], schema_ddl), "CREATE", saved_at)


def merge_batch(
    table: RowHistory,
    batch: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    saved_at: datetime,
    created_col: str = "createdDate",
    updated_col: str = "updatedDate",
) -> int:
    """Audited merge of one batch, saved as a new version."""
    now = F.lit(saved_at).cast("timestamp")
    merged = upsert_audited(table.current(), batch, keys, update_cols, now, created_col, updated_col)
    return table.save(merged, "MERGE", saved_at)


def delete_rows(table: RowHistory, cond: Column, saved_at: datetime) -> int:
    return table.save(delete_where(table.current(), cond), "DELETE", saved_at)


def restore_missing(table: RowHistory, from_version: int, keys: Sequence[str], saved_at: datetime) -> int:
    """Insert back, unchanged, the rows of an earlier version whose key is now missing."""
    restored = insert_missing(table.current(), table.as_of_version(from_version), keys)
    return table.save(restored, "MERGE", saved_at)


def rewrite(table: RowHistory, rows: DataFrame, operation: str, saved_at: datetime) -> int:
    """Save a table-level rewrite (update or delete) as a new version."""
    return table.save(rows, operation, saved_at)
