"""Racing reports over the presentation tables: season points and ranks, season
summaries, all-time dominance rankings and their per-season trends, season
comparisons, and data checks on the feeds.

Rankings over all groups (``dominant_*``, ``top_*_trend``) aggregate first and
rank the aggregated groups only, so the single-partition window sees one row per
driver or team, never raw results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEASON = "race_year"


def driver_season_points(race_results: DataFrame) -> DataFrame:
    """Points and distinct races per (season, driver name); namesakes merge."""
    return race_results.groupBy(SEASON, "driver_name").agg(
        F.sum("points").alias("total_points"),
        F.count_distinct("race_name").alias("number_of_races"),
    )


def driver_points_rank(season_points: DataFrame) -> DataFrame:
    """Rank within each season by total points alone; NULL totals rank last."""
    w = Window.partitionBy(SEASON).orderBy(F.col("total_points").desc_nulls_last())
    return season_points.withColumn("driver_rank", F.rank().over(w))


def season_summary(race_results: DataFrame, season: Column | int) -> DataFrame:
    """One row: result rows, distinct races, total and best points of a season.

    A global aggregate always gives one row, with 0 counts and NULL sums when
    the season has no rows.
    """
    season_col = season if isinstance(season, Column) else F.lit(season)
    rows = race_results.filter(F.col(SEASON) == season_col)
    return rows.agg(
        F.count(F.lit(1)).alias("results"),
        F.count_distinct("race_name").alias("races"),
        F.sum("points").alias("total_points"),
        F.max("points").alias("max_points"),
    )


def races_without_results(races: DataFrame, results: DataFrame) -> DataFrame:
    """Races whose id matches no processed result (an anti join on race_id)."""
    return races.join(results.select("race_id"), "race_id", "left_anti").select("race_id", SEASON, "name")


def _career(calculated: DataFrame, group: str, year_from, year_to) -> DataFrame:
    rows = calculated
    if year_from is not None:
        rows = rows.filter(F.col(SEASON) >= F.lit(year_from))
    if year_to is not None:
        rows = rows.filter(F.col(SEASON) <= F.lit(year_to))
    return rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"),
    )


def dominance(calculated: DataFrame, group: str, min_races: Column | int, year_from=None, year_to=None) -> DataFrame:
    """Count, sum and mean of calculated points per group, best mean first.

    Groups with fewer than ``min_races`` scored finishes in the span are dropped.
    """
    threshold = min_races if isinstance(min_races, Column) else F.lit(min_races)
    out = _career(calculated, group, year_from, year_to).filter(F.col("total_races") >= threshold)
    return out.orderBy(F.desc("avg_points"))


def dominant_drivers(calculated: DataFrame, min_races: Column | int = 50, year_from=None, year_to=None) -> DataFrame:
    return dominance(calculated, "driver_name", min_races, year_from, year_to)


def dominant_teams(calculated: DataFrame, min_races: Column | int = 100, year_from=None, year_to=None) -> DataFrame:
    return dominance(calculated, "team_name", min_races, year_from, year_to)


def top_trend(calculated: DataFrame, group: str, k: int, min_races: Column | int) -> DataFrame:
    """Per-season totals of the groups ranked in the all-time top ``k``.

    Ties share a rank, so more than ``k`` groups may be kept. The kept groups are
    a semi join on the ranked list.
    """
    threshold = min_races if isinstance(min_races, Column) else F.lit(min_races)
    career = _career(calculated, group, None, None).filter(F.col("total_races") >= threshold)
    ranked = career.withColumn("r", F.rank().over(Window.orderBy(F.desc("avg_points"))))
    kept = ranked.filter(F.col("r") <= k).select(group)
    per_season = calculated.join(kept, group, "left_semi").groupBy(SEASON, group).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"),
    )
    return per_season.orderBy(SEASON, F.desc("avg_points"))


def top_driver_trend(calculated: DataFrame, k: int = 10, min_races: Column | int = 50) -> DataFrame:
    return top_trend(calculated, "driver_name", k, min_races)


def top_team_trend(calculated: DataFrame, k: int = 5, min_races: Column | int = 100) -> DataFrame:
    return top_trend(calculated, "team_name", k, min_races)


COMPARE_KINDS = {"inner", "left", "right", "full", "semi", "anti", "cross"}


def compare_seasons(standings: DataFrame, season_a, season_b, how: str = "inner") -> DataFrame:
    """Two seasons' driver standings side by side on driver name.

    ``how`` is inner, left, right, full, semi, anti or cross. Names pair only when
    equal and not NULL; semi and anti give the A rows with B columns NULL.
    """
    if how not in COMPARE_KINDS:
        raise ValueError(f"unknown join kind {how!r}")
    cols = ["driver_name", "team", "total_points", "rank"]

    def side(season, suffix):
        s = season if isinstance(season, Column) else F.lit(season)
        return standings.filter(F.col(SEASON) == s).select(*[F.col(c).alias(f"{c}_{suffix}") for c in cols])

    a, b = side(season_a, "a"), side(season_b, "b")
    out_cols = [f"{c}_a" for c in cols] + [f"{c}_b" for c in cols]
    if how == "cross":
        return a.crossJoin(b).select(*out_cols)
    cond = a["driver_name_a"] == b["driver_name_b"]
    if how in ("semi", "anti"):
        kept = a.join(b, cond, "left_semi" if how == "semi" else "left_anti")
        return kept.select(*[f"{c}_a" for c in cols], *[F.lit(None).cast(b.schema[f"{c}_b"].dataType).alias(f"{c}_b")
                                                      for c in cols])
    return a.join(b, cond, how).select(*out_cols)


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "n") -> DataFrame:
    """Keys occurring more than once, with their counts (partial aggregation)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1)


def rows_per_value(df: DataFrame, col: str, count_name: str = "rows") -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def fastest_laps(lap_times: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per race, the fastest lap and who set it (ties: lowest driver id, then lap).

    A grouped ``min`` over (milliseconds, driver, lap) per race, combined
    map-side, so a driver holding a large share of all laps adds no hot reducer.
    """
    best = lap_times.filter(F.col("milliseconds").isNotNull()).groupBy("race_id").agg(
        F.min(F.struct("milliseconds", "driver_id", "lap", "time")).alias("b")
    )
    out = best.select("race_id", "b.driver_id", "b.lap", F.col("b.time").alias("lap_time"), "b.milliseconds")
    r = races.select("race_id", SEASON, F.col("name").alias("race_name"))
    d = drivers.select("driver_id", F.col("name").alias("driver_name"))
    return out.join(r, "race_id").join(d, "driver_id").select(
        "race_id", SEASON, "race_name", "driver_id", "driver_name", "lap", "lap_time", "milliseconds"
    )


def pit_stop_summary(pit_stops: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Stops per driver and race with total, mean and longest stop in milliseconds."""
    agg = pit_stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("milliseconds").alias("total_ms"),
        F.avg("milliseconds").alias("mean_ms"),
        F.max("milliseconds").alias("longest_ms"),
    )
    r = races.select("race_id", SEASON)
    d = drivers.select("driver_id", F.col("name").alias("driver_name"))
    return agg.join(r, "race_id").join(d, "driver_id").select(
        "race_id", SEASON, "driver_id", "driver_name", "stops", "total_ms", "mean_ms", "longest_ms"
    )


def qualifying_vs_result(
    results: DataFrame, qualifying: DataFrame, races: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Each result with the driver's qualifying position in that race and places gained.

    Results without a qualifying row, as all early seasons', have no qualifying position.

    Qualifying is reduced to one row per (race, driver) before the join, so the
    join never multiplies results. ``places_gained`` is grid minus finishing
    position; NULL when either is missing or the car started from the pit lane
    (grid 0).
    """
    q = qualifying.groupBy("race_id", "driver_id").agg(F.min("position").alias("qualifying_position"))
    gained = F.when((F.col("grid") > 0) & F.col("position").isNotNull(), F.col("grid") - F.col("position"))
    r = races.select("race_id", SEASON)
    d = drivers.select("driver_id", F.col("name").alias("driver_name"))
    return (
        results.select("race_id", "driver_id", "grid", "position")
        .join(q, ["race_id", "driver_id"], "left")
        .join(r, "race_id")
        .join(d, "driver_id")
        .select("race_id", SEASON, "driver_id", "driver_name", "qualifying_position", "grid", "position",
                gained.alias("places_gained"))
    )


def lap_time_consistency(lap_times: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per season and driver, the spread of lap times around the mean of each race.

    Laps are reduced to their count and squared deviations per race first, so only
    one row per (race, driver) meets the races. ``lap_spread`` is NULL when every
    race has a single lap.
    """
    per_race = lap_times.filter(F.col("milliseconds").isNotNull()).groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("milliseconds").alias("variance")
    )
    spread = F.sqrt(F.sum(F.col("variance") * F.col("n")) / (F.sum("n") - F.count(F.lit(1))))
    seasons = per_race.join(races.select("race_id", SEASON), "race_id").groupBy(SEASON, "driver_id").agg(
        F.count(F.lit(1)).alias("races"),
        F.sum("n").alias("laps"),
        F.when(F.sum("n") > F.count(F.lit(1)), spread).alias("lap_spread"),
    )
    d = drivers.select("driver_id", F.col("name").alias("driver_name"))
    return seasons.join(d, "driver_id", "left").select(SEASON, "driver_id", "driver_name", "races", "laps", "lap_spread")


def leaders_by_round(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Who leads the championship after each round, by points and then by wins.

    A driver's totals hold from a round they raced in until their next one. Points
    are never negative, so the leading totals of a season only rise and are a running
    maximum; joining on them finds the leaders, also those who missed the round,
    without a row for every driver and round.
    """
    by_round = (
        results.join(races.select("race_id", SEASON, "round"), "race_id")
        .groupBy(SEASON, "round", "driver_id")
        .agg(F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"), F.count_if(F.col("position") == 1).alias("won"))
    )
    own = Window.partitionBy(SEASON, "driver_id").orderBy("round")
    totals = by_round.select(
        SEASON, "driver_id", F.col("round").alias("since"), F.lead("round").over(own).alias("until"),
        F.sum("points").over(own).alias("total_points"), F.sum("won").over(own).alias("wins"),
    )
    best = totals.groupBy(SEASON, F.col("since").alias("round")).agg(F.max(F.struct("total_points", "wins")).alias("best"))
    so_far = F.max("best").over(Window.partitionBy(SEASON).orderBy("round"))
    leading = best.select(SEASON, "round", so_far.alias("best")).select(SEASON, "round", "best.*")
    leaders = leading.join(totals, [SEASON, "total_points", "wins"]).filter(
        (F.col("round") >= F.col("since")) & (F.col("until").isNull() | (F.col("round") < F.col("until")))
    )
    d = drivers.select("driver_id", F.col("name").alias("driver_name"))
    return leaders.join(d, "driver_id", "left").select(SEASON, "round", "driver_id", "driver_name", "total_points", "wins")


def reference_counts(feed: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """Rows of a feed per id in each of its reference columns, in one scan."""
    ids = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("id")) for c in columns])
    rows = feed.select(F.inline(ids)).filter(F.col("id").isNotNull())
    return rows.groupBy(F.lit(name).alias("feed"), "column_name", "id").agg(F.count(F.lit(1)).alias("rows"))


def standings_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Driver standings that differ between two states, or stand in one of them only."""
    keys = [SEASON, "driver_name", "driver_nationality"]
    values = {"total_points": "points", "wins": "wins", "rank": "rank"}
    b, a = before.alias("b"), after.alias("a")
    same_key = [F.col(f"b.{k}").eqNullSafe(F.col(f"a.{k}")) for k in keys]
    same = F.lit(True)
    for v in values:
        same &= F.col(f"b.{v}").eqNullSafe(F.col(f"a.{v}"))
    return b.join(a, same_key, "full").filter(~same).select(
        *[F.coalesce(f"a.{k}", f"b.{k}").alias(k) for k in keys],
        *[F.col(f"{side}.{v}").alias(f"{short}_{when}") for v, short in values.items() for side, when in (("b", "before"), ("a", "after"))],
    )
