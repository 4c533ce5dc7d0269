"""Racing jobs over a folder holding the eight feeds as Parquet tables.

Jobs that maintain tables (ingestion, presentation loads, table maintenance)
load the deliveries one after another into a fresh warehouse under the
session's shared checkpoint folder, then return the stored table. Reports that
only read the layers run as one plan over the full builds.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.jobs.common import feeds, load_time, ordered_drops, run_root
from tablework.operators.changes import first_per_key
from tablework.operators.tables import overwrite_touched_partitions, read_table
from tablework.plans.racing import reports
from tablework.plans.racing.builds import (
    RacingLayers,
    processed_lap_times,
    processed_pit_stops,
    processed_qualifying,
)
from tablework.plans.racing.ingest import RESULT_RENAMES, RacingStore, ingest_feed, read_processed
from tablework.plans.racing.ingest import ingest_drop as load_drop
from tablework.plans.racing.presentation import (
    CALCULATED_COLUMNS,
    RACE_RESULT_COLUMNS,
    driver_team_standings as team_split_standings,
    load_calculated,
    load_race_results,
    load_standings,
    read_presentation,
    scored_finishes,
)
from tablework.plans.racing.replay import replay
from tablework.sources.feeds import FEED_ORDER, FEEDS, read_feed

STANDINGS_COLUMNS = ["race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank"]
DIMENSIONS = ["circuits", "races", "constructors", "drivers"]
PRESENTATION_FEEDS = ["circuits", "races", "constructors", "drivers", "results"]


def _store(spark: SparkSession, name: str) -> RacingStore:
    return RacingStore(run_root(spark, name))


# ------------------------------------------------------------------ ingestion


def _ingest_dimension(spark: SparkSession, tables_dir: str, feed: str, data_source: str = "tables") -> DataFrame:
    source = feeds(tables_dir)
    store = _store(spark, f"ingest-{feed}")
    latest = ordered_drops(spark, source)[-1]
    ingest_feed(spark, source, store, feed, latest, data_source)
    return read_processed(spark, store, feed)


def ingest_circuits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circuits of the latest drop, snake case with lineage; replaced whole."""
    return _ingest_dimension(spark, tables_dir, "circuits")


def ingest_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Races with a race timestamp, stored partitioned by season; replaced whole."""
    df = _ingest_dimension(spark, tables_dir, "races")
    return df.select("race_id", "race_year", "round", "circuit_id", "name", "race_timestamp", "ingestion_date")


def ingest_constructors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_dimension(spark, tables_dir, "constructors")


def ingest_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_dimension(spark, tables_dir, "drivers")


def _ingest_fact(spark: SparkSession, tables_dir: str, feed: str, data_source: str = "tables") -> DataFrame:
    source = feeds(tables_dir)
    store = _store(spark, f"ingest-{feed}")
    for drop in ordered_drops(spark, source, [feed]):
        ingest_feed(spark, source, store, feed, drop, data_source)
    return read_processed(spark, store, feed)


def ingest_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results after upserting every drop in date order on (result_id, race_id)."""
    return _ingest_fact(spark, tables_dir, "results")


def ingest_pit_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_fact(spark, tables_dir, "pit_stops")


def ingest_lap_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_fact(spark, tables_dir, "lap_times")


def ingest_qualifying(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_fact(spark, tables_dir, "qualifying")


def _counts(parts: list[tuple[str, DataFrame]]) -> dict[str, int]:
    """Row counts of several tables in one Spark job: a union of one-row aggregates."""
    rows = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n")
        rows = one if rows is None else rows.unionByName(one)
    return {r["name"]: r["n"] for r in rows.collect()}


def drop_report(spark: SparkSession, source, store: RacingStore, file_date: str) -> list[tuple[str, int, int]]:
    """(feed, rows read from the drop, rows of its processed table after it)."""
    rows_in = _counts([(f, read_feed(spark, source, f, file_date if FEEDS[f].fact else None)) for f in FEED_ORDER])
    rows_after = _counts([(f, read_processed(spark, store, f)) for f in FEED_ORDER])
    return [(f, rows_in[f], rows_after[f]) for f in FEED_ORDER]


def ingest_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the latest delivery (after the earlier ones) and report rows per feed."""
    source = feeds(tables_dir)
    store = _store(spark, "ingest-drop")
    drops = ordered_drops(spark, source)
    for drop in drops:
        load_drop(spark, source, store, drop, "tables")
    report = drop_report(spark, source, store, drops[-1])
    return spark.createDataFrame(report, "feed string, rows_in bigint, rows_after bigint")


def replay_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every delivery not yet recorded as loaded, resuming after a stop.

    The first run stops after one drop, as an interrupted run would; the second
    resumes with the drops not yet recorded; the third finds every drop
    recorded and loads nothing.
    """
    source = feeds(tables_dir)
    store = _store(spark, "replay")
    replay(spark, source, store, "tables", stop_after=1)
    replay(spark, source, store, "tables")
    return replay(spark, source, store, "tables")


# ---------------------------------------------------------------- presentation


def load_dimensions_and_results(spark: SparkSession, source, store: RacingStore, drop: str, first: bool) -> None:
    """Load one drop's feeds needed by the presentation layer.

    Dimension feeds stored as tables carry no delivery date, so every drop
    would read the same rows; they are loaded with the first drop only. Feeds
    delivered per drop folder are loaded with every drop.
    """
    names = [f for f in PRESENTATION_FEEDS if first or source.layout != "tables" or f not in DIMENSIONS]
    load_drop(spark, source, store, drop, "tables", feeds=names)


def _presentation(spark: SparkSession, tables_dir: str, standings=(), calculated: bool = False) -> RacingStore:
    """Load every drop, then its presentation tables, in date order.

    Within a drop, race results (then the standings built from them) and the
    scored finishes read only the processed layer, so the two branches run as
    concurrent Spark jobs.
    """
    source = feeds(tables_dir)
    store = _store(spark, "presentation")
    for i, drop in enumerate(ordered_drops(spark, source, ["results"])):
        load_dimensions_and_results(spark, source, store, drop, first=(i == 0))
        now = load_time()

        def results_branch(drop=drop, now=now):
            load_race_results(spark, store, drop, now)
            for t in standings:
                load_standings(spark, store, t, drop)

        with ThreadPoolExecutor(max_workers=2) as pool:
            futures = [pool.submit(results_branch)]
            if calculated:
                futures.append(pool.submit(load_calculated, spark, store, drop, now))
            for fut in futures:
                fut.result()
    return store


def race_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presentation race results after loading every drop in date order."""
    store = _presentation(spark, tables_dir)
    return read_presentation(spark, store, "race_results", RACE_RESULT_COLUMNS)


def _standings_job(spark: SparkSession, tables_dir: str, table: str, columns: list[str]) -> DataFrame:
    store = _presentation(spark, tables_dir, standings=(table,))
    return read_presentation(spark, store, table, columns)


def driver_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season standings per driver, maintained drop by drop."""
    return _standings_job(
        spark, tables_dir, "driver_standings", STANDINGS_COLUMNS,
    )


def driver_team_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _standings_job(
        spark, tables_dir, "driver_team_standings",
        ["race_year", "driver_name", "driver_nationality", "team", "total_points", "wins", "rank"],
    )


def constructor_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _standings_job(
        spark, tables_dir, "constructor_standings", ["race_year", "team", "total_points", "wins", "rank"]
    )


def calculated_race_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audited table of scored top-ten finishes after every drop."""
    store = _presentation(spark, tables_dir, calculated=True)
    return read_presentation(spark, store, "calculated_race_results", CALCULATED_COLUMNS)


def reconcile_calculated_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop: batch rows, table rows after the merge, and rows it updated."""
    source = feeds(tables_dir)
    store = _store(spark, "reconcile")
    rows = []
    for i, drop in enumerate(ordered_drops(spark, source, ["results"])):
        load_dimensions_and_results(spark, source, store, drop, first=(i == 0))
        now = load_time()
        load_calculated(spark, store, drop, now)
        batch = scored_finishes(
            read_processed(spark, store, "results").filter(F.col("file_date") == drop),
            read_processed(spark, store, "races"),
            read_processed(spark, store, "drivers"),
            read_processed(spark, store, "constructors"),
        )
        target = read_table(spark, store.presentation("calculated_race_results"))
        t = target.agg(
            F.count(F.lit(1)).alias("target_rows"),
            F.count_if(F.col("updated_date") == now).alias("updated_rows"),
        ).first()
        rows.append((drop, batch.count(), t["target_rows"], t["updated_rows"]))
    return spark.createDataFrame(rows, "file_date string, batch_rows bigint, target_rows bigint, updated_rows bigint")


# -------------------------------------------------------------------- reports


def _layers(spark: SparkSession, tables_dir: str) -> RacingLayers:
    return RacingLayers(spark, feeds(tables_dir))


def driver_season_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.driver_season_points(_layers(spark, tables_dir).race_results())


def driver_points_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.driver_points_rank(reports.driver_season_points(_layers(spark, tables_dir).race_results()))


def season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of the latest season present in the race results."""
    rr = _layers(spark, tables_dir).race_results()
    latest = rr.select(F.max("race_year")).scalar()
    return reports.season_summary(rr, latest)


def races_without_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    layers = _layers(spark, tables_dir)
    return reports.races_without_results(layers.races(), layers.results([]))


def _half_of_best(calculated: DataFrame, group: str):
    """A threshold that keeps groups: half the largest group's scored finishes."""
    counts = calculated.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.floor(F.max("n") / 2)).scalar()


def dominant_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    calc = _layers(spark, tables_dir).calculated()
    return reports.dominant_drivers(calc, _half_of_best(calc, "driver_name"))


def dominant_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    calc = _layers(spark, tables_dir).calculated()
    return reports.dominant_teams(calc, _half_of_best(calc, "team_name"))


def top_driver_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    calc = _layers(spark, tables_dir).calculated()
    return reports.top_driver_trend(calc, 10, _half_of_best(calc, "driver_name"))


def top_team_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    calc = _layers(spark, tables_dir).calculated()
    return reports.top_team_trend(calc, 5, _half_of_best(calc, "team_name"))


def compare_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest season against the one before, under a full outer join."""
    standings = team_split_standings(_layers(spark, tables_dir).race_results())
    latest = standings.select(F.max("race_year")).scalar()
    return reports.compare_seasons(standings, latest, latest - 1, "full")


def duplicate_result_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(raceId, driverId) pairs delivered more than once over all drops."""
    results = read_feed(spark, feeds(tables_dir), "results")
    return reports.duplicate_keys(results, ["raceId", "driverId"])


def feed_rows_per_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per delivery date of each fact feed, for load monitoring."""
    source = feeds(tables_dir)
    parts = [
        reports.rows_per_value(read_feed(spark, source, f).select("file_date"), "file_date")
        .select(F.lit(f).alias("feed"), "file_date", "rows")
        for f in ("results", "lap_times", "pit_stops", "qualifying")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def overwrite_result_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each drop's results by replacing whole race partitions.

    The table is partitioned by race_id; a drop rewrites the partitions of the
    races it carries and leaves the others alone.
    """
    source = feeds(tables_dir)
    path = f"{run_root(spark, 'race-partitions')}/results"
    cols = ["result_id", "race_id", "driver_id", "position", "points", "file_date"]
    for drop in ordered_drops(spark, source, ["results"]):
        delivered = first_per_key(read_feed(spark, source, "results", drop).drop("statusId"), ["raceId", "driverId"], ["resultId"])
        batch = delivered.withColumnsRenamed(RESULT_RENAMES).select(*cols)
        overwrite_touched_partitions(batch, path, ["race_id"])
    return spark.read.parquet(path).select(*cols)


def fastest_laps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fastest lap of every race over the processed lap times (all drops applied)."""
    layers = _layers(spark, tables_dir)
    laps = processed_lap_times(layers.feed("lap_times").drop("position"))
    return reports.fastest_laps(laps, layers.races(), layers.drivers())


def pit_stop_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pit stops per driver and race over the processed pit stops (all drops applied)."""
    layers = _layers(spark, tables_dir)
    stops = processed_pit_stops(layers.feed("pit_stops"))
    return reports.pit_stop_summary(stops, layers.races(), layers.drivers())


def lap_time_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of lap times within races per driver and season (all drops applied)."""
    layers = _layers(spark, tables_dir)
    laps = processed_lap_times(layers.feed("lap_times").drop("position", "time"))
    return reports.lap_time_consistency(laps, layers.races(), layers.drivers())


def leaders_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Championship leaders after each round of each season (all drops applied)."""
    layers = _layers(spark, tables_dir)
    return reports.leaders_by_round(layers.results(["points", "position"]), layers.races(), layers.drivers())


#: Columns of the feeds that refer to another feed's rows.
REFERENCES = {
    "races": ["circuitId"],
    "results": ["raceId", "driverId", "constructorId"],
    "lap_times": ["raceId", "driverId"],
    "pit_stops": ["raceId", "driverId"],
    "qualifying": ["raceId", "driverId", "constructorId"],
}
REFERENCED = {"circuitId": "circuits", "raceId": "races", "driverId": "drivers", "constructorId": "constructors"}


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that a feed names but their own table lacks, with the number of rows."""
    source = feeds(tables_dir)
    used = [reports.reference_counts(read_feed(spark, source, f), f, columns) for f, columns in REFERENCES.items()]
    known = [read_feed(spark, source, f).select(F.lit(c).alias("column_name"), F.col(c).alias("id")) for c, f in REFERENCED.items()]
    return reduce(DataFrame.unionByName, used).join(reduce(DataFrame.unionByName, known), ["column_name", "id"], "left_anti").select(
        "feed", "column_name", "id", "rows"
    )


def standings_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver standings that each delivery after the first has changed.

    The standings are kept as they were after each drop: one row per driver and season.
    """
    source = feeds(tables_dir)
    store = _store(spark, "standings-changes")
    before, changes = None, []
    for i, drop in enumerate(ordered_drops(spark, source, ["results"])):
        load_dimensions_and_results(spark, source, store, drop, first=(i == 0))
        load_race_results(spark, store, drop, load_time())
        load_standings(spark, store, "driver_standings", drop)
        path = f"{run_root(spark, 'standings')}/{drop}"
        read_presentation(spark, store, "driver_standings", STANDINGS_COLUMNS).write.parquet(path)
        after = spark.read.parquet(path)
        compared = reports.standings_changes(after if before is None else before, after)
        changes.append(compared.select(F.lit(drop).alias("file_date"), "*"))
        before = after
    return reduce(DataFrame.unionByName, changes)


def qualifying_vs_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualifying position against grid and finish for every processed result."""
    layers = _layers(spark, tables_dir)
    qualifying = processed_qualifying(layers.feed("qualifying"))
    results = layers.results(["grid", "position"])
    return reports.qualifying_vs_result(results, qualifying, layers.races(), layers.drivers())
