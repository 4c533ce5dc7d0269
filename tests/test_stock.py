from datetime import date

import pytest
from tablework.session import session_settings
from tablework.streaming.landing import LISTING_TASKS, archive_batch, ingest_landing


SHEET = "file_name string, row_no int, NOME string, TIPO string, QTD string, DATA string, valor_unidade string, " \
    "QTD1 string, DATA1 string, QTD2 string, DATA2 string, QTD3 string, DATA3 string, QTD4 string, DATA4 string, " \
    "QTD5 string, DATA5 string, n_pairs int"


def _row(file_name, row_no, nome, tipo=None, qtd=None, data=None, price=None, pairs=(), n_pairs=None):
    cells = []
    for k in range(5):
        cells += list(pairs[k]) if k < len(pairs) else [None, None]
    return (file_name, row_no, nome, tipo, qtd, data, price, *cells, n_pairs)


def test_stock_sheets_find_cells_by_their_own_header(spark):
    from tablework.plans.stock.sheets import sheet_cells, sheet_counts, sheet_prices

    # Made-up lines for the test: pairs 1 and 3 in any order, a quoted comma, a repeated row, a short line, a price list.
    lines = [("saldo_a.csv", 1, "DATA3,NOME,QTD3,LOCAL,TIPO,QTD1,DATA1"), ("saldo_a.csv", 2, '01/02/2024,"A, ""x""",-2.7,z,oral,5,'),
             ("saldo_a.csv", 2, '01/02/2024,"A, ""x""",-2.7,z,oral,5,'), ("saldo_a.csv", 3, ""), ("contagem_b.CSV", 1, "NOME,DATA,QTD"),
             ("contagem_b.CSV", 2, "B,03/02/2024,1.5"), ("contagem_b.CSV", 3, "C"), ("valor_c.csv", 1, "valor_unidade,NOME,DATA"), ("valor_c.csv", 2, "2.5,B,03/02/2024")]
    cells = sheet_cells(spark.createDataFrame(lines, "file_name string, line_no int, line string"))
    got = sorted((r["NOME"], r["QTD"], str(r["DATA"]), r["TIPO"]) for r in sheet_counts(cells).collect())
    assert got == [('A, "x"', -2.0, "2024-02-01", "oral"), ('A, "x"', 5.0, "None", "oral"), ("B", 1.5, "2024-02-03", None), ("C", None, "None", None)]
    assert [(r["NOME"], str(r["DATA"]), r["valor_unidade"]) for r in sheet_prices(cells).collect()] == [("B", "2024-02-03", 2.5)]


def test_landed_files_are_listed_by_few_tasks(spark, scratch_dir):
    lines = spark.createDataFrame([(f"saldo_{i}.csv", 1, "NOME,QTD,DATA") for i in range(40)], "file_name string, line_no int, line string")
    lines.repartition(1).write.partitionBy("file_name").parquet(f"{scratch_dir}/landing")
    before, seen = spark.conf.get(LISTING_TASKS), []

    def handle(batch, batch_id):
        seen.append((int(batch.sparkSession.conf.get(LISTING_TASKS)), batch.count()))

    ingest_landing(spark, f"{scratch_dir}/landing", lines.schema, handle, f"{scratch_dir}/progress")
    assert seen == [(4 * spark.sparkContext.defaultParallelism, 40)]
    assert spark.conf.get(LISTING_TASKS) == before


def test_small_landed_files_share_tasks_and_archive_files(spark, scratch_dir):
    rows = [(f"saldo_{i}.csv", n, line) for i in range(40) for n, line in enumerate(["NOME,QTD,DATA", None if i else ""], 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    lines.repartition(1).write.partitionBy("file_name").parquet(f"{scratch_dir}/landing")
    stored = []

    def handle(batch, batch_id):
        stored.append(archive_batch(batch, f"{scratch_dir}/archive", batch_id))

    # so few bytes to a task that each file would by default have one of its own
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        ingest_landing(spark, f"{scratch_dir}/landing", lines.schema, handle, f"{scratch_dir}/progress")
    assert len(stored) == 1 and len(stored[0].inputFiles()) <= spark.sparkContext.defaultParallelism
    assert sorted(map(tuple, stored[0].select(*lines.columns).collect()), key=str) == sorted(rows, key=str)
