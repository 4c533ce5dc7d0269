"""Full builds of the racing layers as single declarative plans.

Loading the drops one after another (``ingest`` and ``presentation``) and the
plans here give the same rows; reports that only read the layers use these
plans, so they run as one job with no intermediate writes.

A drop's results batch is one row per driver of a race, and of these one per result
id, the least row each time. After all drops, the processed table holds for each
(resultId, raceId) the row of the latest drop whose batch had it. All steps are grouped ``min`` /
``max`` over structs, aggregated partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.operators.changes import first_per_key, last_per_key
from tablework.plans.racing.ingest import (
    LAP_TIME_RENAMES,
    PIT_STOP_RENAMES,
    QUALIFYING_RENAMES,
    RESULT_RENAMES,
    prepare_circuits,
    prepare_constructors,
    prepare_drivers,
    prepare_races,
    results_batch,
)
from tablework.plans.racing.presentation import join_results, scored_finishes
from tablework.sources.feeds import FeedSource, read_feed


def _snake(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(s).alias(d) for s, d in renames.items() if s in df.columns], "file_date")


RESULT_KEY_COLUMNS = ["result_id", "race_id", "driver_id"]


def result_batches(results_feed: DataFrame, columns=None) -> DataFrame:
    """Every drop's results batch, in snake case, with its ``file_date``.

    A feed may hold near-repeats: rows with the same lowest resultId that differ
    in a cell. The kept row is then the least by all columns in feed order,
    exactly as a drop-by-drop load keeps it, so every build picks the same row;
    that is why the whole row is read even when ``columns`` (snake case) limits
    the output to what the caller needs.
    """
    out = _snake(results_batch(results_feed, ["file_date"]), RESULT_RENAMES)
    if columns is None:
        return out
    keep = set(RESULT_KEY_COLUMNS) | set(columns) | {"file_date"}
    return out.select(*[c for c in out.columns if c in keep])


def processed_results(results_feed: DataFrame, columns=None) -> DataFrame:
    """The processed results table after loading every drop in date order."""
    return last_per_key(result_batches(results_feed, columns), ["result_id", "race_id"], ["file_date"])


def processed_fact(feed_df: DataFrame, renames: dict[str, str], keys: list[str]) -> DataFrame:
    """Pit stops, lap times or qualifying after all drops: the least row of the latest drop per key."""
    age = -F.unix_date(F.to_date("file_date"))
    return first_per_key(_snake(feed_df, renames).withColumn("age", age), keys, ["age"]).drop("age")


def processed_pit_stops(feed_df: DataFrame) -> DataFrame:
    return processed_fact(feed_df, PIT_STOP_RENAMES, ["race_id", "driver_id", "stop"])


def processed_lap_times(feed_df: DataFrame) -> DataFrame:
    return processed_fact(feed_df, LAP_TIME_RENAMES, ["race_id", "driver_id", "lap"])


def processed_qualifying(feed_df: DataFrame) -> DataFrame:
    return processed_fact(feed_df, QUALIFYING_RENAMES, ["qualify_id", "race_id"])


class RacingLayers:
    """The processed tables and presentation views built from the feeds in one plan."""

    def __init__(self, spark: SparkSession, source: FeedSource, now: Column | None = None):
        self.spark = spark
        self.source = source
        self.now = F.current_timestamp() if now is None else now

    def feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.source, name)

    def races(self) -> DataFrame:
        return prepare_races(self.feed("races"), self.now)

    def circuits(self) -> DataFrame:
        return prepare_circuits(self.feed("circuits"), "", "", self.now)

    def drivers(self) -> DataFrame:
        return prepare_drivers(self.feed("drivers"), "", "", self.now)

    def constructors(self) -> DataFrame:
        return prepare_constructors(self.feed("constructors"), "", "", self.now)

    def results(self, columns=None) -> DataFrame:
        return processed_results(self.feed("results"), columns)

    def race_results(self) -> DataFrame:
        needed = ["constructor_id", "grid", "fastest_lap", "time", "points", "position"]
        return join_results(self.results(needed), self.races(), self.circuits(), self.drivers(),
                            self.constructors(), self.now)

    def calculated(self) -> DataFrame:
        """Scored finishes after all drops: first drop's names, latest drop's scores.

        ``first_drop`` and ``last_drop`` name the drops that created and last
        updated each row; ``drops`` counts the drops that carried it.
        """
        rows = scored_finishes(
            result_batches(self.feed("results"), ["constructor_id", "position", "points"]),
            self.races(), self.drivers(), self.constructors(),
        )
        keys = ["driver_id", "race_id"]
        first = F.min(F.struct("file_date", "race_year", "team_name", "driver_name"))
        last = F.max(F.struct("file_date", "position", "points", "calculated_points"))
        agg = rows.groupBy(*keys).agg(first.alias("f"), last.alias("l"), F.count(F.lit(1)).alias("drops"))
        return agg.select(
            "f.race_year", "f.team_name", "driver_id", "f.driver_name", "race_id",
            "l.position", "l.points", "l.calculated_points",
            F.col("f.file_date").alias("first_drop"), F.col("l.file_date").alias("last_drop"), "drops",
        )
