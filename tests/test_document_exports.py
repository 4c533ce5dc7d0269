"""Exported documents whose fields differ."""

import datetime
import json

import pytest

from tablework.sources.documents import load_exports


def export(folder, documents):
    with open(f"{folder}/part.json", "w", encoding="utf-8") as fh:
        fh.writelines(json.dumps(d, ensure_ascii=False) + "\n" for d in documents)


def test_documents_with_different_fields_load_whole(spark, scratch_dir):
    # made-up documents: fields come and go, and some change their type
    stamp = {"$date": "2024-02-03T04:05:06.000007Z"}
    documents = [
        {"_id": {"$oid": "1a"}, "code": 12, "tags": [{"k": 1.5}, {"k": None}, {}], "at": stamp, "empty": {}, "none": []},
        {"_id": {"$oid": "2"}, "code": "012", "tags": [], "note": "", "a.b": 123456789012344},
        {"_id": {"$oid": "3"}, "tags": None, "visits": [{"at": stamp, "rooms": [{"no": "x"}, {"no": 7}]}, {"rooms": [{"no": 8}]}], "ok": True},
    ]
    export(scratch_dir, documents)
    report = {tuple(r) for r in load_exports(spark, f"{scratch_dir}/part.json", f"{scratch_dir}/table").collect()}
    assert report == {
        ("_id", "text", 3, 3), ("code", "text", 2, 2), ("tags.k", "number", 1, 1), ("at", "date", 1, 1), ("note", "text", 1, 1),
        ("a.b", "number", 1, 1), ("visits.at", "date", 1, 1), ("visits.rooms.no", "text", 1, 3), ("ok", "boolean", 1, 1),
    }
    rows = {r["_id"]: r.asDict(recursive=True) for r in spark.read.parquet(f"{scratch_dir}/table").collect()}
    when = datetime.datetime(2024, 2, 3, 4, 5, 6, 7)
    assert [rows[i]["code"] for i in ("1a", "2", "3")] == ["12", "012", None]
    assert rows["1a"]["tags"] == [{"k": 1.5}, {"k": None}, {"k": None}] and rows["1a"]["at"] == when and rows["2"]["a.b"] == 123456789012344
    assert rows["3"]["visits"] == [{"at": when, "rooms": [{"no": "x"}, {"no": "7"}]}, {"at": None, "rooms": [{"no": "8"}]}]


def test_fields_are_counted_while_documents_are_stored(spark, scratch_dir):
    # made-up documents: one comes twice, fields have the names of columns that are added meanwhile, and one has no values
    documents = [{"document": "a", "counts": {"n0": 1}, "n0": None}, {"document": "a", "counts": {"n0": 1}, "n0": None}, {"fields": [2, None, 3]}, {}]
    export(scratch_dir, documents)
    report = load_exports(spark, f"{scratch_dir}/part.json", f"{scratch_dir}/table")
    assert "FileScan" not in report._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in report.collect()} == {("document", "text", 2, 2), ("counts.n0", "number", 2, 2), ("fields", "number", 1, 2)}
    table = spark.read.parquet(f"{scratch_dir}/table")
    assert table.count() == 4 and set(table.columns) == {"document", "counts", "n0", "fields"}


def test_documents_without_values_give_an_empty_report(spark, scratch_dir):
    export(scratch_dir, [{"a": None}, {"a": None}])
    report = load_exports(spark, f"{scratch_dir}/part.json", f"{scratch_dir}/table")
    assert report.columns == ["field", "type", "documents", "field_values"] and report.collect() == []
    assert spark.read.parquet(f"{scratch_dir}/table").count() == 2


def test_a_broken_line_fails_the_load(spark, scratch_dir):
    export(scratch_dir, [{"_id": 1}])
    with open(f"{scratch_dir}/part.json", "a", encoding="utf-8") as fh:
        fh.write('{"_id": 2\n')
    with pytest.raises(Exception, match="(?i)malformed|parse"):
        load_exports(spark, f"{scratch_dir}/part.json", f"{scratch_dir}/table")
