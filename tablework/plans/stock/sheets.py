"""Stock CSV files as they land, each with its own header, loaded as a file stream.

The stream delivers lines with their file name and number. Line 1 names a file's
columns, in any order, so cells are found by name: the few header lines are joined
to the others. Counts and prices are appended to their tables and the lines of every
loaded file to the archive, one partition per micro-batch, which a replay replaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.parsing import parse_day_month_year, parse_number
from tablework.plans.stock.loads import PRICE_PREFIX
from tablework.plans.stock.stream import StockStore, stock_table
from tablework.streaming.landing import archive_batch, ingest_landing, write_batch_partition

LINES_DDL = "file_name STRING, line_no INT, line STRING"


def sheet_cells(lines: DataFrame) -> DataFrame:
    """Each line below a header as ``file_name, names, cells``; empty lines are left out.

    Cells are cut at commas outside double quotes. Lines that occur twice under one
    number are one line.
    """
    lines = lines.select("file_name", "line_no", "line").distinct()
    headers = lines.filter("line_no = 1")
    widest = headers.agg(F.max(F.size(F.split("line", ",")))).first()[0]
    places = [f"c{i}" for i in range(widest or 1)]
    parsed = F.from_csv("line", ", ".join(f"{p} STRING" for p in places), {"quote": '"', "escape": '"'})

    def cut(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("file_name", parsed.alias("p")).select("file_name", F.array(*[f"p.{p}" for p in places]).alias(name))

    return cut(lines.filter("line_no > 1 and line <> ''"), "cells").join(cut(headers, "names"), "file_name")


def _cell(name: Column | str) -> Column:
    """The cell under a column name; NULL if it is empty or there is no such column."""
    place = F.array_position("names", F.lit(name)).cast("int") - 1
    return F.nullif(F.get("cells", place), F.lit(""))


def sheet_counts(cells: DataFrame) -> DataFrame:
    """Counts of each line: one row per DATAk column, or one from QTD and DATA without any."""
    dates = F.filter("names", lambda n: n.rlike("^DATA[0-9]+$"))
    pair = F.transform(dates, lambda d: F.struct(_cell(F.concat(F.lit("QTD"), F.substring(d, 5, 20))).alias("q"), _cell(d).alias("d"), F.lit(True).alias("wide")))
    single = F.array(F.struct(_cell("QTD").alias("q"), _cell("DATA").alias("d"), F.lit(False).alias("wide")))
    rows = cells.filter(~F.col("file_name").startswith(PRICE_PREFIX)).select(
        "file_name", _cell("NOME").alias("NOME"), _cell("TIPO").alias("TIPO"), F.inline(F.when(F.size(dates) > 0, pair).otherwise(single))
    )
    number = parse_number("q")
    whole = number - number % 1
    return rows.select("file_name", "NOME", F.when(F.col("wide"), whole).otherwise(number).alias("QTD"), parse_day_month_year("d").alias("DATA"), "TIPO")


def sheet_prices(cells: DataFrame) -> DataFrame:
    rows = cells.filter(F.col("file_name").startswith(PRICE_PREFIX))
    rows = rows.select(*[_cell(c).alias(c) for c in ("NOME", "DATA", "valor_unidade")])
    return rows.select("NOME", parse_day_month_year("DATA").alias("DATA"), parse_number("valor_unidade").alias("valor_unidade"))


def ingest_stock_sheets(spark: SparkSession, landing_dir: str, store: StockStore) -> DataFrame:
    """Load every file that has landed since the last run; returns the stock table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        cells = sheet_cells(archive_batch(batch, store.archive, batch_id))
        write_batch_partition(sheet_prices(cells), store.prices, batch_id)
        write_batch_partition(sheet_counts(cells), store.stock, batch_id)

    ingest_landing(spark, landing_dir, LINES_DDL, handle, store.checkpoint)
    return stock_table(spark, store)
