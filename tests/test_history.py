from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tablework.operators.history import RowHistory, adopt_parquet
from tablework.plans import versioning as V

DDL = "driverId BIGINT, dob DATE, forename STRING, surname STRING, createdDate TIMESTAMP, updatedDate TIMESTAMP"
T0 = datetime(2024, 1, 1)


def t(k):
    return T0 + timedelta(hours=k)


def _batch(spark, ids, upper):
    # Made-up driver rows for the test.
    rows = [(i, None, f"f{i}".upper() if upper else f"f{i}", f"s{i}".upper() if upper else f"s{i}") for i in ids]
    return spark.createDataFrame(rows, "driverId bigint, dob date, forename string, surname string")


def test_three_day_merge_delete_restore_history_and_expiry(spark, scratch_dir):
    table = RowHistory(spark, f"{scratch_dir}/drivers")
    V.create_empty(table, DDL, t(0))
    V.merge_batch(table, _batch(spark, range(1, 11), False), ["driverId"], ["dob", "forename", "surname"], t(1))
    V.merge_batch(table, _batch(spark, range(6, 16), True), ["driverId"], ["dob", "forename", "surname"], t(2))
    V.merge_batch(table, _batch(spark, list(range(1, 6)) + list(range(16, 21)), True), ["driverId"],
                  ["dob", "forename", "surname"], t(3))
    V.delete_rows(table, F.col("driverId") == 1, t(4))
    V.restore_missing(table, 3, ["driverId"], t(5))
    hist = [(r["version"], r["operation"], r["rows"]) for r in table.history().orderBy("version").collect()]
    assert hist == [(0, "CREATE", 0), (1, "MERGE", 10), (2, "MERGE", 15), (3, "MERGE", 20), (4, "DELETE", 19),
                    (5, "MERGE", 20)]
    assert table.as_of_version(0).count() == 0
    v3 = sorted(map(tuple, table.as_of_version(3).collect()))
    assert sorted(map(tuple, table.current().collect())) == v3
    assert sum(1 for r in v3 if r[5] is not None) == 10
    assert table.version_at(t(2) + timedelta(minutes=30)) == 2 and table.version_at(t(3)) == 3
    with pytest.raises(ValueError):
        table.version_at(t(0) - timedelta(seconds=1))
    with pytest.raises(ValueError):
        table.as_of_version(6)
    kept = sorted(r[0] for r in table.expire(2.5, t(6)).collect())
    assert kept == [3, 4, 5]
    with pytest.raises(ValueError):
        table.as_of_version(1)
    assert table.current().count() == 20
    assert sorted(r[0] for r in table.expire(0, t(7)).collect()) == [5]


def test_adopt_keeps_rows_and_repeats(spark, scratch_dir):
    src = f"{scratch_dir}/plain"
    spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id int, v string").write.parquet(src)
    table = adopt_parquet(spark, src, f"{scratch_dir}/adopted", T0)
    assert [r["operation"] for r in table.history().collect()] == ["CONVERT"]
    assert sorted(map(tuple, table.as_of_version(0).collect()), key=repr) == sorted(
        [(1, "a"), (1, "a"), (2, None)], key=repr)


def test_shared_rows_are_stored_once_and_an_empty_state_is_a_state(spark, scratch_dir):
    table = RowHistory(spark, f"{scratch_dir}/t")
    first = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "id int, v string")
    changed = spark.createDataFrame([(3, "c"), (1, "a"), (2, None), (4, "d")], "id bigint, v string")
    for rows in (first, changed, changed.limit(0), changed):
        table.save(rows, "WRITE", t(table.latest_version() or 0))
    states = [sorted(map(tuple, table.as_of_version(v).collect()), key=repr) for v in range(4)]
    want = sorted(map(tuple, changed.collect()), key=repr)
    assert states == [sorted(map(tuple, first.collect()), key=repr), want, [], want]
    assert table.as_of_version(2).dtypes == first.dtypes
    assert [r["rows"] for r in table.history().orderBy("version").collect()] == [4, 4, 0, 4]
    # three rows stand in both first versions
    assert spark.read.parquet(f"{scratch_dir}/t/rows").filter("valid_from <= 1").count() == 5
