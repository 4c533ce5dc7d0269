from datetime import datetime

from pyspark.sql import functions as F

from tablework.operators.changes import (
    delete_where,
    first_per_key,
    insert_missing,
    one_row_per_key_or_fail,
    update_where,
    upsert_all,
    upsert_audited,
    upsert_latest,
)
from tablework.operators.tables import FILES_PER_PARTITION, merge_partitions

TARGET = "id INT, v STRING, created TIMESTAMP, updated TIMESTAMP"


def test_upsert_replaces_inserts_keeps_and_never_matches_null_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "id int, v string")
    source = spark.createDataFrame([(2, None), (3, "c"), (3, "c2"), (None, "m")], "id int, v string")
    got = sorted(map(tuple, upsert_all(target, source, ["id"]).collect()), key=repr)
    # A source NULL overwrites; both unmatched rows for id 3 are inserted; NULL keys stay apart.
    assert got == sorted([(1, "a"), (2, None), (3, "c"), (3, "c2"), (None, "n"), (None, "m")], key=repr)


def test_audited_merge_three_days(spark):
    t1, t2, t3 = datetime(2021, 3, 21), datetime(2021, 3, 22), datetime(2021, 3, 23)
    empty = spark.createDataFrame([], TARGET)

    def batch(ids, upper):
        return spark.createDataFrame([(i, f"n{i}".upper() if upper else f"n{i}") for i in ids], "id int, v string")

    day1 = upsert_audited(empty, batch(range(1, 11), False), ["id"], ["v"], F.lit(t1), "created", "updated")
    day2 = upsert_audited(day1, batch(range(6, 16), True), ["id"], ["v"], F.lit(t2), "created", "updated")
    day3 = upsert_audited(day2, batch(list(range(1, 6)) + list(range(16, 21)), True), ["id"], ["v"],
                          F.lit(t3), "created", "updated")
    rows = {r["id"]: r for r in day3.collect()}
    assert len(rows) == 20
    assert sum(1 for r in rows.values() if r["updated"] is not None) == 10
    assert rows[1]["created"] == t1 and rows[1]["updated"] == t3 and rows[1]["v"] == "N1"
    assert rows[7]["created"] == t1 and rows[7]["updated"] == t2
    assert rows[12]["created"] == t2 and rows[12]["updated"] is None
    assert rows[18]["created"] == t3
    restored = insert_missing(delete_where(day3, F.col("id") == 1), day3, ["id"])
    assert restored.count() == 20


def test_update_and_delete_see_old_values_and_keep_null_conditions(spark):
    df = spark.createDataFrame([(1, 5.0), (11, 0.0), (None, 3.0)], "position int, points double")
    up = {r["position"]: r["points"] for r in update_where(df, F.col("position") <= 10,
                                                            {"points": F.lit(11) - F.col("position")}).collect()}
    assert up == {1: 10.0, 11: 0.0, None: 3.0}
    kept = delete_where(df, F.col("position") > 10).collect()
    assert sorted(r["position"] for r in kept if r["position"] is not None) == [1] and len(kept) == 2


def test_first_per_key_is_lowest_and_deterministic(spark):
    df = spark.createDataFrame([(9, 1, 1, "x"), (7, 1, 1, "y"), (8, 2, 1, "z")], "rid int, race int, drv int, t string")
    got = {(r["race"], r["drv"]): r["rid"] for r in first_per_key(df, ["race", "drv"], ["rid"]).collect()}
    assert got == {(1, 1): 7, (2, 1): 8}


def test_one_row_per_key_collapses_repeats(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, "b", 3)], "k int, v string, w int")
    assert one_row_per_key_or_fail(df, ["k"]).count() == 2


def test_scaled_session_restores_settings(spark):
    from tablework.session import scale_settings, scaled_session

    before = spark.conf.get("spark.sql.shuffle.partitions")
    with scaled_session(spark, input_bytes=100 * 2**40):
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) == 819200
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert scale_settings(0)["spark.sql.shuffle.partitions"] == "200"


def _explained(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_small_batches_are_merged_without_shuffling_the_held_rows(spark, scratch_dir, capsys):
    held = spark.createDataFrame([(1, "2021-01-01", "a", None), (2, "2021-03-01", "b", None)], "id int, day string, created string, updated string")
    batch = spark.createDataFrame([(1, "2021-02-01"), (2, "2021-02-01"), (3, "2021-02-01")], "id int, day string")
    plans = []

    def merge(cur, new):
        if cur is None:
            return new
        audited = upsert_audited(cur, new, ["id"], ["day"], F.lit("now"), "created", "updated")
        latest = upsert_latest(cur, new, ["id"], "day")
        plans.extend(_explained(df, capsys) for df in (audited, latest))
        return latest

    path = f"{scratch_dir}/table"
    merge_partitions(spark, held.withColumn("part", F.lit(0)), path, ["part"], merge)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merge_partitions(spark, batch.withColumn("part", F.lit(0)), path, ["part"], merge)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert all("BroadcastHashJoin" in plan and "FullOuter" not in plan for plan in plans) and len(plans) == 2
    # the older row for 2 doesn't undo the newer one
    assert sorted((r["id"], r["day"]) for r in spark.read.parquet(path).collect()) == [(1, "2021-02-01"), (2, "2021-03-01"), (3, "2021-02-01")]


def test_a_merge_in_place_adds_the_batch_without_moving_held_rows(spark, scratch_dir):
    path = f"{scratch_dir}/table"

    def merge(cur, new):
        return new if cur is None else upsert_latest(cur, new, ["id"], "day")

    def load(ids, day):
        batch = spark.createDataFrame([(i, day, i % 2) for i in ids], "id int, day string, part int")
        merge_partitions(spark, batch, path, ["part"], merge, in_place=True)

    # part 0 starts as two files; a merge that gathers its rows would leave one
    halves = spark.createDataFrame([(i, "2021-01-01", 0) for i in range(0, 20, 2)], "id int, day string, part int")
    halves.repartition(2).write.partitionBy("part").parquet(path)
    load([0, 40], "2021-02-01")
    files = spark.read.parquet(path).inputFiles()
    assert len(files) == 3
    # many small merges don't leave ever more files
    for k in range(FILES_PER_PARTITION + 2):
        load([100 + 2 * k], "2021-03-01")
    assert len(spark.read.parquet(path).inputFiles()) <= FILES_PER_PARTITION + 1
    got = {r["id"]: r["day"] for r in spark.read.parquet(path).collect()}
    assert len(got) == spark.read.parquet(path).count() == 11 + FILES_PER_PARTITION + 2
    assert got[0] == "2021-02-01" and got[2] == "2021-01-01"


def test_a_gathered_batch_is_stored_as_it_lies(spark, scratch_dir):
    rows = spark.createDataFrame([(i, 0) for i in range(20)], "id int, part int").repartition(2)
    for name, gathered, files in (("loose", False, 1), ("gathered", True, 2)):
        path = f"{scratch_dir}/{name}"
        merge_partitions(spark, rows, path, ["part"], lambda cur, new: new, gathered=gathered)
        table = spark.read.parquet(path)
        assert len(table.inputFiles()) == files and table.count() == 20
