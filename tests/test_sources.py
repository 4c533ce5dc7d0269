import json
import os
from pathlib import Path

import pytest

from tablework.functions.parsing import parse_number
from tablework.operators.tables import overwrite_touched_partitions
from tablework.sources.documents import conform_documents, read_documents
from tablework.sources.landing import  scan_csv_by_header


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_documents_with_object_ids_conform(spark, scratch_dir):
    # Made-up document export for the test: one id as text, one as an object with oid.
    path = f"{scratch_dir}/docs.json"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(json.dumps({"_id": {"oid": "abc"}, "Nome": "Ana", "Turma": "1A"}) + "\n")
        fh.write(json.dumps({"_id": {"oid": "def"}, "Nome": "Bia", "Turma": "1B", "Extra": 1}) + "\n")
    docs = read_documents(spark, path)
    out = conform_documents(docs, ["Nome"], {"Disciplinas": "array<struct<Nome:string>>"})
    assert out.columns == ["_id", "Nome", "Disciplinas"]
    assert sorted(r["_id"] for r in out.collect()) == ["abc", "def"]


def test_a_large_partition_is_written_by_several_tasks(spark, scratch_dir):
    path = f"{scratch_dir}/races"
    rows = [(i, 7 if i % 2 else i) for i in range(400)]  # race 7 has half of all rows
    overwrite_touched_partitions(spark.createDataFrame(rows, "result_id int, race_id int"), path, ["race_id"], rows_per_task=25)
    assert len(list(Path(path, "race_id=7").glob("*.parquet"))) > 2 and len(list(Path(path, "race_id=8").glob("*.parquet"))) == 1
    overwrite_touched_partitions(spark.createDataFrame([(1000, 7), (1001, None)], "result_id int, race_id int"), path, ["race_id"])
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("result_id", "race_id").collect() if r[1] in (7, None))
    assert got == [(1000, 7), (1001, None)]


def test_one_scan_over_mixed_headers_misaligns_but_grouped_scan_does_not(spark, scratch_dir):
    # Made-up landed files for the test: the same columns in a different order.
    folder = f"{scratch_dir}/mixed"
    os.makedirs(folder)
    _write(f"{folder}/a.csv", "NOME,QTD\nA,1\n")
    _write(f"{folder}/b.csv", "QTD,NOME\n2,B\n")
    paths = [f"{folder}/a.csv", f"{folder}/b.csv"]
    naive = spark.read.option("header", "true").csv(paths)
    assert sorted(r["NOME"] for r in naive.collect()) != ["A", "B"]
    grouped = scan_csv_by_header(spark, paths)
    assert sorted((r["NOME"], r["QTD"]) for r in grouped.collect()) == [("A", "1"), ("B", "2")]


def test_a_number_ends_with_its_cell(spark):
    cells = spark.createDataFrame([("12",), (" 12 ",), ("12\n",)], "c string")
    assert [r[0] for r in cells.select(parse_number("c")).collect()] == [12.0, 12.0, None]
