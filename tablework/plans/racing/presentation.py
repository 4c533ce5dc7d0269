"""Racing presentation layer: race results, season standings and scored finishes.

Every table has two builds that give the same rows:

* a *full build*, one declarative plan over the processed tables, and
* an *incremental load* for one drop that touches only the seasons the drop
  carries: race results are upserted on the processed results' key, and scored
  finishes get an audited upsert on (driver_id, race_id). Standings follow from
  differences: for each result that a drop changes, its new row adds to the totals
  of its group and its old row takes away from them. A drop's differences are kept as
  one small partition, so the standings of a season are sums over these and never
  read its results again, and loading a drop twice counts it once.

Race results are keyed by the result they come from (``result_id``, kept as a
storage column and dropped on read) rather than by driver name: two namesakes
in one race are two rows, and a later drop correcting one of them must not
replace the other.

Presentation tables are partitioned by ``race_year``. The upsert keys determine
the season (a race belongs to one season), so an incremental load rewrites the
touched season folders only.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.operators.changes import upsert_all, upsert_audited
from tablework.operators.tables import clustered, merge_partitions, read_table, replace_partitions
from tablework.plans.racing.ingest import RacingStore, read_processed
from tablework.session import new_run_root, path_exists

SEASON = "race_year"

RACE_RESULT_COLUMNS = [
    "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name", "driver_number",
    "driver_nationality", "team", "grid", "fastest_lap", "race_time", "points", "position", "file_date",
    "created_date",
]

DRIVER_KEYS = ["race_year", "driver_name", "driver_nationality"]
DRIVER_TEAM_KEYS = ["race_year", "driver_name", "driver_nationality", "team"]
TEAM_KEYS = ["race_year", "team"]


def join_results(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    now: Column,
    keep: Sequence[str] = (),
    mark: str | None = None,
) -> DataFrame:
    """Processed results joined to race, circuit, driver and team; orphans drop out.

    With ``mark``, results of known races all stay, and the column of that name says
    which of them have a known circuit, driver and team.

    Equi-joins on the dimension ids, fact first; circuits are joined to the races, which
    are fewer than results. Spark broadcasts dimensions when their measured size is under
    its threshold; otherwise each join shuffles on its id.
    """
    r = races.select(
        "race_id", SEASON, F.col("name").alias("race_name"), F.col("race_timestamp").alias("race_date"), "circuit_id"
    )
    c = circuits.select("circuit_id", F.col("location").alias("circuit_location"))
    d = drivers.select(
        "driver_id",
        F.col("name").alias("driver_name"),
        F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"),
    )
    t = constructors.select("constructor_id", F.col("name").alias("team"))
    res = results.select(
        "race_id", "driver_id", "constructor_id", "grid", "fastest_lap", F.col("time").alias("race_time"),
        "points", "position", "file_date", *[k for k in keep if k not in ("race_id", "driver_id")],
    )
    if mark is None:
        joined = res.join(r.join(c, "circuit_id"), "race_id").join(d, "driver_id").join(t, "constructor_id")
        return joined.withColumn("created_date", now).select(*RACE_RESULT_COLUMNS, *keep)
    joined = res.join(r.join(c.withColumn("has_circuit_id", F.lit(True)), "circuit_id", "left"), "race_id")
    found = ["has_circuit_id"]
    for table, key in ((d, "driver_id"), (t, "constructor_id")):
        found.append(f"has_{key}")
        joined = joined.join(table.withColumn(found[-1], F.lit(True)), key, "left")
    known = reduce(Column.__and__, [F.col(name).isNotNull() for name in found])
    return joined.withColumn("created_date", now).select(*RACE_RESULT_COLUMNS, *keep, known.alias(mark))


def ranked(groups: DataFrame) -> DataFrame:
    """Add ``rank``: the order of a season's groups by points, then wins; ties share a rank with a gap after them.

    The window runs over aggregated groups, never over raw rows.
    """
    return groups.withColumn("rank", F.rank().over(Window.partitionBy(SEASON).orderBy(F.desc("total_points"), F.desc("wins"))))


def standings(race_results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Points, wins and rank per group of a season.

    ``total_points`` sums points (NULL adds nothing; all NULL gives NULL) and ``wins``
    counts first places.
    """
    totals = race_results.groupBy(*keys).agg(F.sum("points").alias("total_points"), F.count_if(F.col("position") == 1).alias("wins"))
    return ranked(totals)


def driver_standings(race_results: DataFrame) -> DataFrame:
    return standings(race_results, DRIVER_KEYS)


def driver_team_standings(race_results: DataFrame) -> DataFrame:
    return standings(race_results, DRIVER_TEAM_KEYS)


def constructor_standings(race_results: DataFrame) -> DataFrame:
    return standings(race_results, TEAM_KEYS)


def scored_finishes(
    results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame
) -> DataFrame:
    """Top-ten finishes scored ``11 - position``, with season, team and driver name.

    ``points`` is the result's points truncated toward zero.
    """
    res = results.filter(F.col("position").between(1, 10)).select(
        "race_id", "driver_id", "constructor_id", "position", "points", "file_date"
    )
    r = races.select("race_id", SEASON)
    d = drivers.select("driver_id", F.col("name").alias("driver_name"))
    t = constructors.select("constructor_id", F.col("name").alias("team_name"))
    joined = res.join(d, "driver_id").join(t, "constructor_id").join(r, "race_id")
    return joined.select(
        SEASON,
        "team_name",
        "driver_id",
        "driver_name",
        "race_id",
        "position",
        F.col("points").cast("int").alias("points"),
        (F.lit(11) - F.col("position")).alias("calculated_points"),
        "file_date",
    )


CALCULATED_COLUMNS = [
    "race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points", "calculated_points",
    "created_date", "updated_date",
]
CALCULATED_KEYS = ["driver_id", "race_id"]
CALCULATED_UPDATES = ["position", "points", "calculated_points"]


# ---------------------------------------------------------------- incremental


RESULT_KEY = ["result_id", "race_id"]
#: False in stored rows that readers don't see. They take the place of rows that a later
#: drop took away, as overwriting partitions can't empty one.
PRESENT = "present"


#: Presentation table of what each drop added to the totals of a season's drivers and teams.
DIFFERENCES = "season_differences"


def season_differences(new: DataFrame, old: DataFrame) -> DataFrame:
    """What changed race results add to each group's points, scored results, wins and results."""
    columns = [*DRIVER_TEAM_KEYS, F.col("points").cast("double").alias("points"), "position"]
    rows = new.select(*columns, F.lit(1).alias("sign")).unionByName(old.select(*columns, F.lit(-1).alias("sign")))
    return rows.groupBy(*DRIVER_TEAM_KEYS).agg(
        F.sum(F.col("sign") * F.col("points")).alias("points"),
        F.sum(F.when(F.col("points").isNotNull(), F.col("sign")).otherwise(0)).alias("scored"),
        F.sum(F.when(F.col("position") == 1, F.col("sign")).otherwise(0)).alias("wins"),
        F.sum("sign").alias("results"),
    )


#: Drivers or teams are sent to every executor up to this number, so results needn't be dealt out by them.
BROADCAST_MEMBERS = 1_000_000


def _members(spark: SparkSession, store: RacingStore, table: str) -> DataFrame:
    """The processed drivers or constructors, to be joined to results."""
    rows = read_processed(spark, store, table)
    return F.broadcast(rows) if rows.count() <= BROADCAST_MEMBERS else rows


def load_race_results(spark: SparkSession, store: RacingStore, file_date: str, now: Column | None = None) -> None:
    """Upsert one drop's joined results on the result key, and keep what it changes in the seasons' totals."""
    now = F.current_timestamp() if now is None else now
    results = read_processed(spark, store, "results").filter(F.col("file_date") == F.lit(file_date))
    # Every result of the drop replaces its old row, also when a correction leaves it
    # without a known driver or team: it then stays as a row that isn't present.
    batch = join_results(
        results,
        read_processed(spark, store, "races"),
        read_processed(spark, store, "circuits"),
        _members(spark, store, "drivers"),
        _members(spark, store, "constructors"),
        now,
        keep=["result_id"],
        mark=PRESENT,
    )
    # joined and gathered by season once: the differences and the merge both read the batch, more than once
    path = new_run_root(spark, "batch-race-results")
    clustered(batch, [SEASON]).write.parquet(path)
    batch = spark.read.schema(batch.schema).parquet(path)
    differences = f"{store.presentation(DIFFERENCES)}/file_date={file_date}"

    def merge(held: DataFrame | None, new: DataFrame) -> DataFrame:
        # written before the old rows go; a drop that is loaded again has its differences already
        if not path_exists(spark, f"{differences}/_SUCCESS"):
            old = new.limit(0) if held is None else held.join(new.select(*RESULT_KEY), RESULT_KEY, "left_semi")
            season_differences(new.filter(PRESENT), old.filter(PRESENT)).write.mode("overwrite").parquet(differences)
        return new if held is None else upsert_all(held, new, RESULT_KEY)

    merge_partitions(spark, batch, store.presentation("race_results"), [SEASON], merge, ["file_date"], in_place=True, gathered=True)


def load_standings(spark: SparkSession, store: RacingStore, table: str, file_date: str) -> None:
    """Replace the standings of the seasons that a drop touches, from the differences of all drops.

    ``table`` is ``driver_standings``, ``driver_team_standings`` or
    ``constructor_standings``.
    """
    keys = {"driver_standings": DRIVER_KEYS, "driver_team_standings": DRIVER_TEAM_KEYS,
            "constructor_standings": TEAM_KEYS}[table]
    differences = spark.read.parquet(store.presentation(DIFFERENCES))
    touched = differences.filter(F.col("file_date") == F.lit(file_date)).select(SEASON).distinct()
    sums = differences.join(touched, SEASON, "left_semi").groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("points", "scored", "wins", "results")])
    totals = sums.filter("results > 0").select(*keys, F.when(F.col("scored") > 0, F.col("points")).alias("total_points"), "wins")
    # a season that lost its last result keeps one row that isn't present
    rows = touched.join(ranked(totals).withColumn(PRESENT, F.lit(True)), SEASON, "left").withColumn(PRESENT, F.coalesce(PRESENT, F.lit(False)))
    replace_partitions(rows, store.presentation(table), [SEASON])


def load_calculated(spark: SparkSession, store: RacingStore, file_date: str, now: Column) -> None:
    """Audited upsert of one drop's scored finishes on (driver_id, race_id)."""
    results = read_processed(spark, store, "results").filter(F.col("file_date") == F.lit(file_date))
    batch = scored_finishes(
        results,
        read_processed(spark, store, "races"),
        _members(spark, store, "drivers"),
        _members(spark, store, "constructors"),
    ).drop("file_date")

    def merge(cur: DataFrame | None, b: DataFrame) -> DataFrame:
        if cur is None:
            return b.select(
                *[c for c in CALCULATED_COLUMNS if c not in ("created_date", "updated_date")],
                now.cast("timestamp").alias("created_date"),
                F.lit(None).cast("timestamp").alias("updated_date"),
            )
        return upsert_audited(cur, b, CALCULATED_KEYS, CALCULATED_UPDATES, now)

    merge_partitions(spark, batch, store.presentation("calculated_race_results"), [SEASON], merge, in_place=True)


def read_presentation(spark: SparkSession, store: RacingStore, table: str, columns: Sequence[str]) -> DataFrame:
    """A presentation table as users see it, without storage-only rows and columns."""
    rows = read_table(spark, store.presentation(table))
    return (rows.filter(PRESENT) if PRESENT in rows.columns else rows).select(*columns)
