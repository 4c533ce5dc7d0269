import pytest

from tablework.jobs import racing as R
from tablework.jobs import racing_sql as Q
from tests.oracle import assert_matches

CASES = [
    (R.driver_season_points, Q.DRIVER_SEASON_POINTS_SQL),
    (R.driver_points_rank, Q.DRIVER_POINTS_RANK_SQL),
    (R.season_summary, Q.SEASON_SUMMARY_SQL),
    (R.races_without_results, Q.RACES_WITHOUT_RESULTS_SQL),
    (R.dominant_drivers, Q.DOMINANT_DRIVERS_SQL),
    (R.dominant_teams, Q.DOMINANT_TEAMS_SQL),
    (R.top_driver_trend, Q.TOP_DRIVER_TREND_SQL),
    (R.top_team_trend, Q.TOP_TEAM_TREND_SQL),
    (R.compare_seasons, Q.COMPARE_SEASONS_SQL),
    (R.duplicate_result_keys, Q.DUPLICATE_RESULT_KEYS_SQL),
    (R.feed_rows_per_drop, Q.FEED_ROWS_PER_DROP_SQL),
    (R.fastest_laps, Q.FASTEST_LAPS_SQL),
    (R.pit_stop_summary, Q.PIT_STOP_SUMMARY_SQL),
    (R.qualifying_vs_result, Q.QUALIFYING_VS_RESULT_SQL),
    (R.lap_time_consistency, Q.LAP_TIME_CONSISTENCY_SQL),
    (R.leaders_by_round, Q.LEADERS_BY_ROUND_SQL),
    (R.orphan_references, Q.ORPHAN_REFERENCES_SQL),
    (R.standings_changes, Q.STANDINGS_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf01, job, sql):
    assert_matches(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_report_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def test_compare_seasons_every_join_kind(spark):
    from tablework.plans.racing.reports import compare_seasons

    # Made-up standings for the test: one shared driver, one per season only, a NULL name in each.
    rows = [(2020, "Ana", "T1", 10.0, 1), (2020, "Bia", "T2", 5.0, 2), (2020, None, "T3", 1.0, 3),
            (2021, "Ana", "T1", 8.0, 1), (2021, "Cid", "T4", 6.0, 2), (2021, None, "T5", 2.0, 3)]
    st = spark.createDataFrame(rows, "race_year int, driver_name string, team string, total_points double, rank int")

    def names(how):
        return sorted((r["driver_name_a"] or "-", r["driver_name_b"] or "-")
                      for r in compare_seasons(st, 2020, 2021, how).collect())

    assert names("inner") == [("Ana", "Ana")]
    assert names("left") == [("-", "-"), ("Ana", "Ana"), ("Bia", "-")]
    assert names("right") == [("-", "-"), ("-", "Cid"), ("Ana", "Ana")]
    assert names("full") == [("-", "-"), ("-", "-"), ("-", "Cid"), ("Ana", "Ana"), ("Bia", "-")]
    assert names("semi") == [("Ana", "-")]
    assert names("anti") == [("-", "-"), ("Bia", "-")]
    assert len(names("cross")) == 9


def test_standings_rank_ties_share_and_skip(spark):
    from tablework.plans.racing.presentation import constructor_standings

    # Made-up race results for the test: teams end on (points, wins) (50, 2), (50, 1), (50, 1), (10, 0),
    # and one team whose points are all NULL.
    base = spark.createDataFrame(
        [(2020, "A", 25.0, 1), (2020, "A", 25.0, 1), (2020, "B", 25.0, 1), (2020, "B", 25.0, 2),
         (2020, "C", 50.0, 1), (2020, "D", 10.0, 3), (2020, "E", None, 4)],
        "race_year int, team string, points double, position int")
    got = {r["team"]: (r["total_points"], r["wins"], r["rank"]) for r in constructor_standings(base).collect()}
    assert got == {"A": (50.0, 2, 1), "B": (50.0, 1, 2), "C": (50.0, 1, 2), "D": (10.0, 0, 4), "E": (None, 0, 5)}


def test_top_ten_scoring_truncates_points_and_drops_unplaced(spark):
    from tablework.plans.racing.presentation import scored_finishes

    # Made-up processed rows for the test.
    results = spark.createDataFrame(
        [(1, 7, 5, 1, 1.5, "d"), (1, 8, 5, 10, 0.0, "d"), (1, 9, 5, 11, 0.0, "d"), (1, 6, 5, None, 0.0, "d")],
        "race_id bigint, driver_id bigint, constructor_id bigint, position int, points float, file_date string")
    races = spark.createDataFrame([(1, 2021)], "race_id bigint, race_year int")
    drivers = spark.createDataFrame([(i, f"D{i}") for i in (6, 7, 8, 9)], "driver_id bigint, name string")
    teams = spark.createDataFrame([(5, "T")], "constructor_id bigint, name string")
    got = sorted((r["driver_id"], r["points"], r["calculated_points"])
                 for r in scored_finishes(results, races, drivers, teams).collect())
    assert got == [(7, 1, 10), (8, 0, 1)]


def test_leaders_include_ties_and_those_who_miss_a_round(spark):
    from tablework.plans.racing.reports import leaders_by_round

    # Made-up results for the test: A leads, sits out round 2, is caught by B in round 3 and has fewer wins in 4.
    results = spark.createDataFrame(
        [(1, 1, 10.0, 1), (1, 2, 6.0, 2), (2, 2, 2.0, 5), (3, 2, 2.0, 5), (3, 3, None, None), (4, 2, 10.0, 1), (4, 1, 10.0, 2)],
        "race_id bigint, driver_id bigint, points double, position int")
    races = spark.createDataFrame([(i, 2020, i) for i in range(1, 5)], "race_id bigint, race_year int, round int")
    drivers = spark.createDataFrame([(1, "A")], "driver_id bigint, name string")
    got = sorted((r["round"], r["driver_id"], r["driver_name"], r["total_points"], r["wins"])
                 for r in leaders_by_round(results, races, drivers).collect())
    assert got == [(1, 1, "A", 10.0, 1), (2, 1, "A", 10.0, 1), (3, 1, "A", 10.0, 1),
                   (4, 1, "A", 20.0, 1), (4, 2, None, 20.0, 1)]


def test_lap_spread_is_within_races(spark):
    from tablework.plans.racing.reports import lap_time_consistency

    # Made-up laps for the test: slow and fast races, each driven steadily within 10 ms of its mean.
    laps = spark.createDataFrame(
        [(1, 1, 90), (1, 1, 110), (2, 1, 990), (2, 1, 1010), (1, 2, 50), (1, 2, None)],
        "race_id bigint, driver_id bigint, milliseconds int")
    races = spark.createDataFrame([(1, 2020), (2, 2020)], "race_id bigint, race_year int")
    drivers = spark.createDataFrame([(1, "A")], "driver_id bigint, name string")
    got = {r["driver_id"]: (r["driver_name"], r["races"], r["laps"], r["lap_spread"] and round(r["lap_spread"], 6))
           for r in lap_time_consistency(laps, races, drivers).collect()}
    assert got == {1: ("A", 2, 4, round(200 ** 0.5, 6)), 2: (None, 1, 1, None)}


def test_standings_changes_list_new_gone_and_changed_rows(spark):
    from tablework.plans.racing.reports import standings_changes

    # Made-up standings for the test, one driver without a name.
    schema = "race_year int, driver_name string, driver_nationality string, total_points double, wins bigint, rank int"
    before = spark.createDataFrame([(2020, None, "x", 9.0, 1, 1), (2020, "B", "x", 5.0, 0, 2), (2020, "C", "x", 1.0, 0, 3)], schema)
    after = spark.createDataFrame([(2020, None, "x", 9.0, 1, 1), (2020, "B", "x", 6.0, 0, 2), (2020, "D", None, 1.0, 0, 3)], schema)
    got = {r["driver_name"]: (r["points_before"], r["points_after"], r["rank_before"], r["rank_after"])
           for r in standings_changes(before, after).collect()}
    assert got == {"B": (5.0, 6.0, 2, 2), "C": (1.0, None, 3, None), "D": (None, 1.0, None, 3)}
