import json
import os

from pyspark.sql import functions as F

from tablework.jobs import racing as R
from tablework.jobs import racing_sql as Q
from tablework.plans.racing.builds import RacingLayers, processed_results
from tablework.plans.racing.ingest import (
    BUCKET_COLUMN,
    RacingStore,
    ingest_drop,
    ingest_feed,
    read_processed,
    results_batch,
)
from tablework.plans.racing.presentation import CALCULATED_COLUMNS
from tablework.sources.feeds import FeedSource, read_feed
from tests.oracle import assert_matches, rows_of


def with_other_tables(tables_dir, folder):
    """Add the tables that a test's own folder lacks."""
    os.makedirs(folder, exist_ok=True)
    for name in set(os.listdir(tables_dir)) - set(os.listdir(folder)):
        os.symlink(f"{tables_dir}/{name}", f"{folder}/{name}")
    return folder


def test_standings_loaded_drop_by_drop_equal_full_build(spark, sf01):
    for job, sql in [(R.driver_standings, Q.DRIVER_STANDINGS_SQL),
                     (R.driver_team_standings, Q.DRIVER_TEAM_STANDINGS_SQL),
                     (R.constructor_standings, Q.CONSTRUCTOR_STANDINGS_SQL)]:
        assert_matches(job(spark, sf01), sf01, sql)


def test_race_results_loaded_drop_by_drop_equal_full_build(spark, odd):
    cols = [c for c in R.RACE_RESULT_COLUMNS if c != "created_date"]
    loaded = R.race_results(spark, odd)
    full = RacingLayers(spark, FeedSource(odd)).race_results()
    assert rows_of(loaded, cols) == rows_of(full, cols)


def test_calculated_results_audit_stamps(spark, sf01):
    loaded = R.calculated_race_results(spark, sf01)
    full = RacingLayers(spark, FeedSource(sf01)).calculated()
    values = ["race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
              "calculated_points"]
    assert rows_of(loaded, values) == rows_of(full, values)
    # Rows carried by more than one drop were updated; the others never were.
    stamps = loaded.join(full.select("driver_id", "race_id", "drops"), ["driver_id", "race_id"])
    assert stamps.filter((F.col("drops") > 1) & F.col("updated_date").isNull()).count() == 0
    assert stamps.filter((F.col("drops") == 1) & F.col("updated_date").isNotNull()).count() == 0
    assert stamps.filter(F.col("created_date").isNull()).count() == 0
    assert loaded.columns == CALCULATED_COLUMNS


def test_ingested_results_equal_full_build_and_rerun_changes_only_load_time(spark, odd, scratch_dir):
    source = FeedSource(odd)
    store = RacingStore(f"{scratch_dir}/wh")
    drops = ["2021-03-21", "2021-03-28", "2021-04-18"]
    for d in drops:
        ingest_feed(spark, source, store, "results", d, "x")
    cols = [c for c in read_processed(spark, store, "results").columns if c not in ("ingestion_date", "data_source")]
    first = rows_of(read_processed(spark, store, "results"), cols)
    assert first == rows_of(processed_results(read_feed(spark, source, "results")), cols)
    for again in (drops[-1], drops[0]):
        ingest_feed(spark, source, store, "results", again, "x")
        assert rows_of(read_processed(spark, store, "results"), cols) == first


def test_a_result_moved_to_an_unknown_team_leaves_the_race_results(spark, sf001, scratch_dir):
    tables = f"{scratch_dir}/tables"
    os.makedirs(tables)
    for name in os.listdir(sf001):
        if name != "results.parquet":
            os.symlink(f"{sf001}/{name}", f"{tables}/{name}")
    results = spark.read.parquet(f"{sf001}/results.parquet")
    first = results.filter("file_date = '2021-03-21'")
    season = spark.read.parquet(f"{sf001}/races.parquet").join(first, "raceId").groupBy("year").count().orderBy("count").first()[0]
    races = spark.read.parquet(f"{sf001}/races.parquet").filter(F.col("year") == season).select("raceId")
    # made up: a later delivery files one season's results under a team that doesn't exist
    moved = first.join(races, "raceId", "left_semi").withColumns({"constructorId": F.lit(-1).cast("long"), "file_date": F.lit("2021-04-18")})
    results.join(moved.select("resultId"), "resultId", "left_anti").unionByName(first.join(races, "raceId", "left_semi")).unionByName(
        moved
    ).write.parquet(f"{tables}/results.parquet")
    cols = [c for c in R.RACE_RESULT_COLUMNS if c != "created_date"]
    assert rows_of(R.race_results(spark, tables), cols) == rows_of(RacingLayers(spark, FeedSource(tables)).race_results(), cols)


def test_reconcile_counts_per_drop(spark, sf001):
    rows = {r["file_date"]: r for r in R.reconcile_calculated_results(spark, sf001).collect()}
    assert sorted(rows) == ["2021-03-21", "2021-03-28", "2021-04-18"]
    assert rows["2021-03-21"]["updated_rows"] == 0
    assert rows["2021-03-21"]["target_rows"] == rows["2021-03-21"]["batch_rows"]
    last = rows["2021-04-18"]
    assert last["target_rows"] == R.calculated_race_results(spark, sf001).count()


def _write_drop(folder, feed_rows):
    """Write feeds as delivered: CSV with header, JSON lines, multi-line JSON, headerless CSV parts."""
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/circuits.csv", "w", encoding="utf-8") as fh:
        fh.write("circuitId,circuitRef,name,location,country,lat,lng,alt,url\n")
        fh.write("1,albert_park,Albert Park,Melbourne,Australia,-37.8,144.9,10,http://x\n")
        fh.write("2,bad,Bad Row,Nowhere,Nowhere,notanumber,1.0,,http://y\n")
    with open(f"{folder}/races.csv", "w", encoding="utf-8") as fh:
        fh.write("raceId,year,round,circuitId,name,date,time,url\n")
        fh.write("10,2021,1,1,First GP,2021-03-28,15:00:00,http://r\n")
        fh.write("11,2021,2,1,Second GP,2021-04-18,\\N,http://r\n")
    with open(f"{folder}/constructors.json", "w", encoding="utf-8") as fh:
        fh.write(json.dumps({"constructorId": 5, "constructorRef": "t", "name": "Team", "nationality": "X", "url": "u"}) + "\n")
    with open(f"{folder}/drivers.json", "w", encoding="utf-8") as fh:
        fh.write(json.dumps({"driverId": 7, "driverRef": "d", "number": 44, "code": "DRV",
                             "name": {"forename": "Ana", "surname": "Lima"}, "dob": "1990-01-02",
                             "nationality": "Y", "url": "u"}) + "\n")
        fh.write(json.dumps({"driverId": 8, "driverRef": "e", "number": None, "code": None,
                             "name": {"forename": None, "surname": "Solo"}, "dob": None,
                             "nationality": "Y", "url": "u"}) + "\n")
    with open(f"{folder}/results.json", "w", encoding="utf-8") as fh:
        for r in feed_rows:
            fh.write(json.dumps(r) + "\n")
    with open(f"{folder}/pit_stops.json", "w", encoding="utf-8") as fh:
        json.dump([{"raceId": 10, "driverId": 7, "stop": "1", "lap": 3, "time": "15:10:00", "duration": "22.1",
                    "milliseconds": 22100}], fh, indent=2)
    os.makedirs(f"{folder}/lap_times", exist_ok=True)
    with open(f"{folder}/lap_times/part1.csv", "w", encoding="utf-8") as fh:
        fh.write("10,7,1,1,1:30.000,90000\n10,7,2,1,1:29.000,89000\n")
    os.makedirs(f"{folder}/qualifying", exist_ok=True)
    with open(f"{folder}/qualifying/q1.json", "w", encoding="utf-8") as fh:
        json.dump([{"qualifyId": 1, "raceId": 10, "driverId": 7, "constructorId": 5, "number": 44, "position": 1,
                    "q1": "1:20.000", "q2": "\\N", "q3": None}], fh, indent=2)


def _result(rid, race, drv, pos, pts):
    return {"resultId": rid, "raceId": race, "driverId": drv, "constructorId": 5, "number": 44, "grid": 1,
            "position": pos, "positionText": str(pos), "positionOrder": pos, "points": pts, "laps": 50,
            "time": "1:30:00.000", "milliseconds": 5400000, "fastestLap": None, "rank": None,
            "fastestLapTime": None, "fastestLapSpeed": None, "statusId": "1"}


def test_delivered_drop_folders_load_and_correct(spark, scratch_dir):
    # Made-up delivery folders for the test: drop 2 corrects result 1 and repeats the drop-1 pair
    # under a higher result id, which the per-drop batch rule removes.
    root = f"{scratch_dir}/deliveries"
    _write_drop(f"{root}/2021-03-28", [_result(1, 10, 7, 1, 25.0), _result(2, 11, 7, 2, 18.5)])
    _write_drop(f"{root}/2021-04-18", [_result(1, 10, 7, 1, 26.0), _result(3, 10, 7, 1, 99.0)])
    source = FeedSource(root, layout="drops")
    store = RacingStore(f"{scratch_dir}/wh")
    for d in ["2021-03-28", "2021-04-18"]:
        ingest_drop(spark, source, store, d, "files")
    results = {r["result_id"]: r for r in read_processed(spark, store, "results").collect()}
    assert sorted(results) == [1, 2]
    assert results[1]["points"] == 26.0 and results[1]["file_date"] == "2021-04-18"
    assert results[2]["file_date"] == "2021-03-28"
    circuits = {r["circuit_id"]: r for r in read_processed(spark, store, "circuits").collect()}
    assert circuits[2]["latitude"] is None and circuits[1]["altitude"] == 10
    races = {r["race_id"]: r for r in read_processed(spark, store, "races").collect()}
    assert str(races[10]["race_timestamp"]) == "2021-03-28 15:00:00" and races[11]["race_timestamp"] is None
    drivers = {r["driver_id"]: r["name"] for r in read_processed(spark, store, "drivers").collect()}
    assert drivers == {7: "Ana Lima", 8: None}
    assert read_processed(spark, store, "lap_times").count() == 2
    assert read_processed(spark, store, "pit_stops").count() == 1
    q = read_processed(spark, store, "qualifying").first()
    assert q["q2"] == "\\N" and q["q3"] is None


def test_conflicting_rows_for_one_key_fail_the_load(spark, scratch_dir):
    # Made-up lap times for the test: the same (race, driver, lap) twice with different times.
    root = f"{scratch_dir}/deliveries"
    _write_drop(f"{root}/2021-03-28", [_result(1, 10, 7, 1, 25.0)])
    with open(f"{root}/2021-03-28/lap_times/part2.csv", "w", encoding="utf-8") as fh:
        fh.write("10,7,1,1,1:31.000,91000\n")
    source = FeedSource(root, layout="drops")
    store = RacingStore(f"{scratch_dir}/wh")
    try:
        ingest_feed(spark, source, store, "lap_times", "2021-03-28", "files")
    except Exception as e:
        assert "two different lap times share one key" in str(e)
    else:
        raise AssertionError("the load should fail")


def test_exact_repeats_count_once(spark, scratch_dir):
    root = f"{scratch_dir}/deliveries"
    _write_drop(f"{root}/2021-03-28", [_result(1, 10, 7, 1, 25.0)])
    with open(f"{root}/2021-03-28/lap_times/part2.csv", "w", encoding="utf-8") as fh:
        fh.write("10,7,1,1,1:30.000,90000\n")
    source = FeedSource(root, layout="drops")
    store = RacingStore(f"{scratch_dir}/wh")
    ingest_feed(spark, source, store, "lap_times", "2021-03-28", "files")
    assert read_processed(spark, store, "lap_times").count() == 2


def test_drop_report_replay_log_and_reconciliation_match_sql(spark, sf001, odd):
    assert_matches(R.ingest_drop(spark, sf001), sf001, Q.INGEST_DROP_SQL)
    assert_matches(R.replay_drops(spark, sf001), sf001, Q.REPLAY_DROPS_SQL)
    assert_matches(R.reconcile_calculated_results(spark, odd), odd, Q.RECONCILE_CALCULATED_RESULTS_SQL)


def test_conflicting_pit_stops_are_set_aside(spark, odd, scratch_dir):
    source, store = FeedSource(odd), RacingStore(f"{scratch_dir}/wh")
    delivered = {}
    for r in spark.read.parquet(f"{odd}/pit_stops.parquet").collect():
        rest = tuple((v is not None, v) for v in (r.lap, r.time, r.duration, r.milliseconds))
        delivered.setdefault((r.file_date, r.raceId, r.driverId, r.stop), set()).add(rest)
    for drop in sorted({key[0] for key in delivered}):
        ingest_feed(spark, source, store, "pit_stops", drop, "x")

    def found(rows):
        return {((r.file_date, r.race_id, r.driver_id, r.stop), tuple((v is not None, v) for v in (r.lap, r.time, r.duration, r.milliseconds))) for r in rows}

    latest = {}
    for key in sorted(delivered):
        latest[key[1:]] = (key, min(delivered[key]))
    assert found(read_processed(spark, store, "pit_stops").collect()) == set(latest.values())
    aside = spark.read.parquet(store.set_aside("pit_stops")).withColumnsRenamed({"raceId": "race_id", "driverId": "driver_id"})
    aside = aside.withColumn("file_date", F.col("file_date").cast("string")).collect()
    others = {(key, row) for key, rows in delivered.items() for row in rows if row != min(rows)}
    assert len(others) == len(aside) > 0 and found(aside) == others
    assert_matches(R.pit_stop_summary(spark, odd), odd, Q.PIT_STOP_SUMMARY_SQL)


def test_one_result_id_for_two_drivers_keeps_one_row(spark, sf001, scratch_dir):
    results = spark.read.parquet(f"{sf001}/results.parquet").filter("file_date = '2021-03-21'")
    race, lowest = results.groupBy("raceId").agg(F.min("resultId"), F.count("*").alias("n")).orderBy(F.desc("n"), "raceId").first()[:2]
    # made up: one race gives all its drivers the same result id
    shared = F.when(F.col("raceId") == race, F.lit(lowest)).otherwise(F.col("resultId")).cast(results.schema["resultId"].dataType)
    results.withColumn("resultId", shared).write.parquet(f"{scratch_dir}/tables/results.parquet")
    source, store = FeedSource(f"{scratch_dir}/tables"), RacingStore(f"{scratch_dir}/wh")
    ingest_feed(spark, source, store, "results", "2021-03-21", "x")
    loaded = read_processed(spark, store, "results")
    cols = [c for c in loaded.columns if c not in ("ingestion_date", "data_source")]
    assert rows_of(loaded, cols) == rows_of(processed_results(read_feed(spark, source, "results")), cols)
    lowest_driver = results.filter(F.col("raceId") == race).agg(F.min("driverId")).first()[0]
    assert [r["driver_id"] for r in loaded.filter(F.col("race_id") == race).collect()] == [lowest_driver]
    assert_matches(R.driver_season_points(spark, with_other_tables(sf001, f"{scratch_dir}/tables")), f"{scratch_dir}/tables", Q.DRIVER_SEASON_POINTS_SQL)


def test_a_batch_of_results_is_dealt_out_once(spark, odd):
    batch = results_batch(read_feed(spark, FeedSource(odd), "results"))
    assert batch._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_results_with_a_bucket_are_dealt_out_once_and_lie_in_its_order(spark):
    # two rows for every driver of a race, in four buckets of races
    rows = [(2 * i + k, i // 3, i % 3, "1") for i in range(120) for k in range(2)]
    delivered = spark.createDataFrame(rows, "resultId bigint, raceId bigint, driverId bigint, statusId string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        batch = results_batch(delivered.withColumn(BUCKET_COLUMN, F.col("raceId") % 4))
        got = batch.withColumn("task", F.spark_partition_id()).collect()
        tasks = batch.rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sorted((r["resultId"], r["raceId"], r["driverId"]) for r in got) == [(2 * i, i // 3, i % 3) for i in range(120)]
    # every task has one stretch of the buckets, so few tasks write to each
    assert 1 < len({(r["task"], r[BUCKET_COLUMN]) for r in got}) <= tasks + 3
