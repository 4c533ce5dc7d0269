"""Racing ingestion: one delivery (drop) of the eight feeds into the processed layer.

Dimensions (circuits, races, constructors, drivers) are replaced whole on each
load. Facts are upserted on their natural keys, so a drop can correct rows of an
earlier one and a rerun of a drop changes nothing but ``ingestion_date``:

===========  ==========================  ==========================================
feed         merge key                   batch rule
===========  ==========================  ==========================================
results      result_id, race_id          least row per driver, then per result id
pit_stops    race_id, driver_id, stop    least row per key; the others are set aside
lap_times    race_id, driver_id, lap     exact repeats once; conflicting rows fail
qualifying   qualify_id, race_id         exact repeats once; conflicting rows fail
===========  ==========================  ==========================================

Processed facts are partitioned by ``race_bucket``, a fixed number of hash
buckets of ``race_id``. Every merge key holds ``race_id``, so a key lives in one
bucket and a drop rewrites only the buckets of the races it carries, while the
number of folders stays bounded however many races accumulate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.parsing import timestamp_from_parts
from tablework.operators.changes import first_per_key, one_row_per_key_or_fail, ranked_per_key, upsert_latest
from tablework.operators.tables import merge_partitions, read_table, replace_partitions, write_new
from tablework.session import new_run_root, path_exists
from tablework.sources.feeds import DROP_COLUMN, FEED_ORDER, FEEDS, FeedSource, read_feed

BUCKET_COLUMN = "race_bucket"


@dataclass(frozen=True)
class RacingStore:
    """Folder layout of the processed and presentation layers.

    ``race_buckets`` sizes the processed facts' partitioning. Corrections in a
    later drop touch races across the whole history, so a drop rewrites the
    buckets holding them; more buckets make each rewrite smaller. Size it so a
    bucket holds a few hundred megabytes at the expected volume.
    """

    root: str
    race_buckets: int = 16

    def processed(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/processed/{table}"

    def set_aside(self, table: str) -> str:
        """Delivered rows that were not loaded, as another row of the same drop has their key."""
        return f"{self.root.rstrip('/')}/set_aside/{table}"

    def presentation(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/presentation/{table}"


def _lineage(df: DataFrame, data_source: str, now: Column) -> DataFrame:
    return df.withColumn("data_source", F.lit(data_source)).withColumn("ingestion_date", now)


def _bucket(store: RacingStore, race: str = "race_id") -> Column:
    return F.pmod(F.xxhash64(F.col(race)), F.lit(store.race_buckets)).cast("int")


def prepare_circuits(df: DataFrame, file_date: str, data_source: str, now: Column) -> DataFrame:
    out = df.select(
        F.col("circuitId").alias("circuit_id"),
        F.col("circuitRef").alias("circuit_ref"),
        "name",
        "location",
        "country",
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        F.col("alt").alias("altitude"),
    )
    return _lineage(out, data_source, now).withColumn("file_date", F.lit(file_date)).select(
        "circuit_id", "circuit_ref", "name", "location", "country", "latitude", "longitude", "altitude",
        "data_source", "file_date", "ingestion_date",
    )


def prepare_races(df: DataFrame, now: Column) -> DataFrame:
    return df.select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        "round",
        F.col("circuitId").alias("circuit_id"),
        "name",
        timestamp_from_parts("date", "time").alias("race_timestamp"),
        now.alias("ingestion_date"),
    )


def prepare_constructors(df: DataFrame, file_date: str, data_source: str, now: Column) -> DataFrame:
    out = df.select(
        F.col("constructorId").alias("constructor_id"),
        F.col("constructorRef").alias("constructor_ref"),
        "name",
        "nationality",
    )
    return _lineage(out, data_source, now).withColumn("file_date", F.lit(file_date)).select(
        "constructor_id", "constructor_ref", "name", "nationality", "data_source", "file_date", "ingestion_date"
    )


def full_name(struct_col: str = "name") -> Column:
    """Forename, one space, surname; NULL when either part is NULL."""
    return F.concat(F.col(f"{struct_col}.forename"), F.lit(" "), F.col(f"{struct_col}.surname"))


def prepare_drivers(df: DataFrame, file_date: str, data_source: str, now: Column) -> DataFrame:
    out = df.select(
        F.col("driverId").alias("driver_id"),
        F.col("driverRef").alias("driver_ref"),
        "number",
        "code",
        full_name("name").alias("name"),
        "dob",
        "nationality",
    )
    return _lineage(out, data_source, now).withColumn("file_date", F.lit(file_date)).select(
        "driver_id", "driver_ref", "number", "code", "name", "dob", "nationality",
        "data_source", "file_date", "ingestion_date",
    )


RESULT_RENAMES = {
    "resultId": "result_id",
    "raceId": "race_id",
    "driverId": "driver_id",
    "constructorId": "constructor_id",
    "number": "number",
    "grid": "grid",
    "position": "position",
    "positionText": "position_text",
    "positionOrder": "position_order",
    "points": "points",
    "laps": "laps",
    "time": "time",
    "milliseconds": "milliseconds",
    "fastestLap": "fastest_lap",
    "rank": "rank",
    "fastestLapTime": "fastest_lap_time",
    "fastestLapSpeed": "fastest_lap_speed",
}
PIT_STOP_RENAMES = {
    "raceId": "race_id", "driverId": "driver_id", "stop": "stop", "lap": "lap",
    "time": "time", "duration": "duration", "milliseconds": "milliseconds",
}
LAP_TIME_RENAMES = {
    "raceId": "race_id", "driverId": "driver_id", "lap": "lap", "position": "position",
    "time": "time", "milliseconds": "milliseconds",
}
QUALIFYING_RENAMES = {
    "qualifyId": "qualify_id", "raceId": "race_id", "driverId": "driver_id", "constructorId": "constructor_id",
    "number": "number", "position": "position", "q1": "q1", "q2": "q2", "q3": "q3",
}


PIT_STOP_KEY = ["raceId", "driverId", "stop"]


def _facts(df: DataFrame, renames: dict[str, str], data_source: str, now: Column) -> DataFrame:
    cols = [F.col(src).alias(dst) for src, dst in renames.items()] + [F.col("file_date")]
    out = _lineage(df.select(cols), data_source, now)
    return out.select(*renames.values(), "data_source", "file_date", "ingestion_date")


def results_batch(df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """A drop's results: the least row of each driver in a race, of these the least of each result id.

    Rows compare by their columns in the feed's order, so the lowest resultId counts
    first. ``per`` names further columns that tell groups apart, such as the drop of
    each row when several drops are reduced at once. Rows that have their race's bucket
    come out in its order, ready to be written.
    """
    # both steps compare rows of one race only, so dealing rows out by race serves both
    by_race = df.drop("statusId")
    if BUCKET_COLUMN in df.columns:
        by_race, per = by_race.repartitionByRange(BUCKET_COLUMN, "raceId"), [*per, BUCKET_COLUMN]
    else:
        by_race = by_race.repartition("raceId")
    per_driver = first_per_key(by_race, [*per, "raceId", "driverId"], ["resultId"])
    return first_per_key(per_driver, [*per, "resultId", "raceId"], ["driverId"])


def prepare_results(df: DataFrame, data_source: str, now: Column) -> DataFrame:
    return _facts(results_batch(df), RESULT_RENAMES, data_source, now)


def prepare_pit_stops(df: DataFrame, data_source: str, now: Column) -> DataFrame:
    return _facts(first_per_key(df, PIT_STOP_KEY, []), PIT_STOP_RENAMES, data_source, now)


def prepare_lap_times(df: DataFrame, data_source: str, now: Column) -> DataFrame:
    batch = one_row_per_key_or_fail(df, ["raceId", "driverId", "lap"], "lap times")
    return _facts(batch, LAP_TIME_RENAMES, data_source, now)


def prepare_qualifying(df: DataFrame, data_source: str, now: Column) -> DataFrame:
    batch = one_row_per_key_or_fail(df, ["qualifyId", "raceId"], "qualifying rows")
    return _facts(batch, QUALIFYING_RENAMES, data_source, now)


FACT_KEYS = {
    "results": ["result_id", "race_id"],
    "pit_stops": ["race_id", "driver_id", "stop"],
    "lap_times": ["race_id", "driver_id", "lap"],
    "qualifying": ["qualify_id", "race_id"],
}

_FACT_PREPARE: dict[str, Callable[[DataFrame, str, Column], DataFrame]] = {
    "results": prepare_results,
    "pit_stops": prepare_pit_stops,
    "lap_times": prepare_lap_times,
    "qualifying": prepare_qualifying,
}


def prepare_feed(feed: str, raw: DataFrame, file_date: str, data_source: str, now: Column) -> DataFrame:
    """The processed rows of one feed's drop, before they are stored."""
    if feed == "circuits":
        return prepare_circuits(raw, file_date, data_source, now)
    if feed == "races":
        return prepare_races(raw, now)
    if feed == "constructors":
        return prepare_constructors(raw, file_date, data_source, now)
    if feed == "drivers":
        return prepare_drivers(raw, file_date, data_source, now)
    return _FACT_PREPARE[feed](raw, data_source, now)


def read_processed(spark: SparkSession, store: RacingStore, table: str) -> DataFrame | None:
    """A processed table as users see it (storage-only columns dropped)."""
    df = read_table(spark, store.processed(table))
    if df is None:
        return None
    return df.drop(BUCKET_COLUMN)


def _without_conflicts(spark: SparkSession, store: RacingStore, feed: str, raw: DataFrame, key: list[str]) -> DataFrame:
    """The least row of each key of a drop; different rows of a key go to a table of their own.

    One grouped pass tells both kinds apart. Its result is stored, so neither the table
    nor the merge that follows reads the delivered files again.
    """
    ranked = ranked_per_key(raw, key)
    path = new_run_root(spark, f"batch-{feed}")
    ranked.write.partitionBy("is_first").parquet(path)
    batch = spark.read.schema(ranked.schema).parquet(path)
    others = batch.filter("not is_first").drop("is_first")
    if not others.isEmpty():
        replace_partitions(others, store.set_aside(feed), [DROP_COLUMN])
    return batch.filter("is_first").drop("is_first")


def ingest_feed(
    spark: SparkSession,
    source: FeedSource,
    store: RacingStore,
    feed: str,
    file_date: str,
    data_source: str = "",
    now: Column | None = None,
) -> None:
    """Load one feed of one drop into the processed layer."""
    now = F.current_timestamp() if now is None else now
    raw = read_feed(spark, source, feed, file_date)
    if feed == "pit_stops":
        raw = _without_conflicts(spark, store, feed, raw, PIT_STOP_KEY)
    path = store.processed(feed)
    # most results come with the first drop: these are dealt out once, for the batch and the table
    by_bucket = feed == "results" and not path_exists(spark, path)
    if by_bucket:
        raw = raw.withColumn(BUCKET_COLUMN, _bucket(store, "raceId"))
    rows = prepare_feed(feed, raw, file_date, data_source, now)
    if not FEEDS[feed].fact:
        write_new(rows, path, ["race_year"] if feed == "races" else ())
        return
    batch = rows.withColumn(BUCKET_COLUMN, _bucket(store))
    # Rows sorted by drop inside each file let a later read of one drop skip
    # the row groups of the others.
    merge_partitions(
        spark,
        batch,
        path,
        [BUCKET_COLUMN],
        lambda held, new: new if held is None else upsert_latest(held, new, FACT_KEYS[feed], "file_date"),
        sort_by=["file_date"],
        in_place=True,
        gathered=by_bucket,
    )


def ingest_drop(
    spark: SparkSession,
    source: FeedSource,
    store: RacingStore,
    file_date: str,
    data_source: str = "",
    feeds: list[str] | None = None,
    parallel: int = 4,
) -> None:
    """Load every feed of one delivery.

    The feeds are independent tables, so up to ``parallel`` of them are loaded
    at once as concurrent Spark jobs of the same session; the drop counts as
    loaded only when all have finished, and a failure in any is raised.
    """
    names = feeds or FEED_ORDER
    if parallel <= 1:
        for feed in names:
            ingest_feed(spark, source, store, feed, file_date, data_source)
        return
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = [pool.submit(ingest_feed, spark, source, store, f, file_date, data_source) for f in names]
        for fut in futures:
            fut.result()
