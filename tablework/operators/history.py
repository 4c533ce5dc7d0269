"""Tables that keep their earlier states as ordinary rows.

Every row carries the version it came with (``valid_from``) and the one that took it
away (``valid_to``, NULL while it stands). A state is a filter on these two columns, and
a row that many states share is stored once. Saving a state compares it with the current
rows in one grouped pass; the table is partitioned by ``valid_to``, so the write replaces
the current rows, adds the partition of those just taken away and leaves the rest alone.

A log beside the table has one row per version: when it was saved, and by what operation.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.operators.tables import read_table

FROM, TO = "valid_from", "valid_to"
LOG_DDL = "version INT, saved_at TIMESTAMP, operation STRING"
#: A log row with this operation names the earliest version that can still be read.
EXPIRE = "EXPIRE"


@dataclass(frozen=True)
class RowHistory:
    spark: SparkSession
    root: str

    def _rows(self) -> DataFrame | None:
        rows = read_table(self.spark, f"{self.root}/rows")
        return None if rows is None else rows.withColumn(TO, F.col(TO).cast("int"))

    def _log(self) -> DataFrame:
        log = read_table(self.spark, f"{self.root}/log")
        return self.spark.createDataFrame([], LOG_DDL) if log is None else log

    def _record(self, version: int, saved_at: datetime, operation: str) -> None:
        self.spark.createDataFrame([(version, saved_at, operation)], LOG_DDL).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    # ---------------------------------------------------------------- reads
    def states(self) -> DataFrame:
        """One row per saved version: ``version, saved_at, operation``."""
        return self._log().filter(F.col("operation") != EXPIRE)

    def history(self) -> DataFrame:
        """The saved versions with their number of rows."""
        rows = self._rows().filter(F.col(FROM).isNotNull())
        changes = rows.select(F.inline(F.array(F.struct(F.col(FROM).alias("version"), F.lit(1).alias("n")), F.struct(F.col(TO).alias("version"), F.lit(-1).alias("n")))))
        sizes = self.states().join(changes.groupBy("version").agg(F.sum("n").alias("n")), "version", "left")
        so_far = F.sum(F.coalesce("n", F.lit(0))).over(Window.orderBy("version").rowsBetween(Window.unboundedPreceding, 0))
        return sizes.select("version", "saved_at", "operation", so_far.alias("rows"))

    def readable_versions(self) -> DataFrame:
        earliest = self._log().filter(F.col("operation") == EXPIRE).agg(F.coalesce(F.max("version"), F.lit(0)).alias("earliest"))
        return self.states().join(F.broadcast(earliest), F.col("version") >= F.col("earliest")).select("version")

    def latest_version(self) -> int | None:
        return self.states().agg(F.max("version")).first()[0]

    def _state(self, version: int) -> DataFrame:
        stands = F.col(TO).isNull() | (F.col(TO) > version)
        return self._rows().filter((F.col(FROM) <= version) & stands).drop(FROM, TO)

    def as_of_version(self, version: int) -> DataFrame:
        """The rows of a version; one that doesn't exist or has expired is an error."""
        if self.readable_versions().filter(F.col("version") == version).isEmpty():
            raise ValueError(f"version {version} does not exist or has expired")
        return self._state(version)

    def version_at(self, ts: datetime) -> int:
        """The latest version saved at or before ``ts``."""
        version = self.states().filter(F.col("saved_at") <= F.lit(ts)).agg(F.max("version")).first()[0]
        if version is None:
            raise ValueError(f"no version saved at or before {ts}")
        return version

    def as_of_timestamp(self, ts: datetime) -> DataFrame:
        return self.as_of_version(self.version_at(ts))

    def current(self) -> DataFrame:
        version = self.latest_version()
        if version is None:
            raise ValueError("the table has no version yet")
        return self._state(version)

    # --------------------------------------------------------------- writes
    def save(self, rows: DataFrame, operation: str, saved_at: datetime) -> int:
        """Make ``rows`` the next version; later ones take the columns and types of the first."""
        held, last = self._rows(), self.latest_version()
        version = 0 if last is None else last + 1
        if held is None:
            old = rows.limit(0).withColumn(FROM, F.lit(None).cast("int"))
        else:
            old = held.filter(F.col(TO).isNull() & F.col(FROM).isNotNull()).drop(TO)
        columns = [F.col(f"`{c}`") for c in old.columns if c != FROM]
        new = rows.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in old.schema if f.name != FROM]).withColumn(FROM, F.lit(version))
        both = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
        # equal rows of the two states are matched one to one, so repeats stay
        number = F.row_number().over(Window.partitionBy(*columns, "is_new").orderBy(FROM))
        matched = both.withColumn("number", number).groupBy(*columns, "number").agg(F.min(FROM).alias(FROM), F.max("is_new").alias("stands"))
        states = matched.select(*columns, FROM, F.when(~F.col("stands"), F.lit(version)).alias(TO))
        # a row without a version keeps the columns, and replaces the current rows when no others are left
        nothing = self.spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in states.schema])
        states.unionByName(nothing).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(TO).parquet(f"{self.root}/rows")
        self._record(version, saved_at, operation)
        return version

    def expire(self, retain_hours: float, now: datetime) -> DataFrame:
        """Give up versions that were replaced longer ago than the retention; returns those still readable.

        The latest version always stays. Rows of expired versions only can't be read any
        more; their partitions are left to the storage's clean-up.
        """
        if retain_hours < 0:
            raise ValueError("retain_hours must be at least 0")
        replaced_at = F.lead("saved_at").over(Window.orderBy("version"))
        kept = F.col("replaced_at").isNull() | (F.col("replaced_at") >= F.lit(now - timedelta(hours=retain_hours)))
        earliest = self.states().withColumn("replaced_at", replaced_at).filter(kept).agg(F.min("version")).first()[0]
        if earliest is not None:
            self._record(earliest, now, EXPIRE)
        return self.readable_versions()


def adopt_parquet(spark: SparkSession, source: str | DataFrame, root: str, saved_at: datetime) -> RowHistory:
    """Start the history of existing Parquet data: its rows, repeats included, are version 0."""
    table = RowHistory(spark, root)
    table.save(spark.read.parquet(source) if isinstance(source, str) else source, "CONVERT", saved_at)
    return table
