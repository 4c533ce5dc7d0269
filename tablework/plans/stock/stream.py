"""Stock landing folder as a file stream: each landed file appended once.

Each micro-batch is routed by file name: price lists go to the price table,
wide and long count files to the stock table (QTD as double, with the file they
came from). Both tables are partitioned by micro-batch id and each batch
overwrites its own partition, so a replayed batch replaces rather than repeats
its rows; the stream's checkpoint makes a rerun with no new files add nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablework.operators.tables import read_table
from tablework.plans.stock import loads as L
from tablework.streaming.landing import archive_batch, ingest_landing, write_batch_partition

LANDING_DDL = (
    "file_name STRING, row_no INT, NOME STRING, TIPO STRING, QTD STRING, DATA STRING, valor_unidade STRING, "
    "QTD1 STRING, DATA1 STRING, QTD2 STRING, DATA2 STRING, QTD3 STRING, DATA3 STRING, QTD4 STRING, DATA4 STRING, "
    "QTD5 STRING, DATA5 STRING, n_pairs INT"
)


@dataclass(frozen=True)
class StockStore:
    root: str

    @property
    def stock(self) -> str:
        return f"{self.root}/stock"

    @property
    def prices(self) -> str:
        return f"{self.root}/prices"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"


def batch_handler(store: StockStore):
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = archive_batch(batch, store.archive, batch_id)
        write_batch_partition(L.load_prices(rows), store.prices, batch_id)
        write_batch_partition(L.stock_rows(rows, with_file=True), store.stock, batch_id)

    return handle


def ingest_stock_files(
    spark: SparkSession,
    landing_dir: str,
    store: StockStore,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Load every newly landed stock file; returns the stock table."""
    ingest_landing(spark, landing_dir, LANDING_DDL, batch_handler(store), store.checkpoint, max_files_per_trigger)
    return stock_table(spark, store)


def stock_table(spark: SparkSession, store: StockStore) -> DataFrame:
    df = read_table(spark, store.stock)
    if df is None:
        return spark.createDataFrame([], "file_name string, NOME string, QTD double, DATA date, TIPO string")
    return df.select("file_name", "NOME", "QTD", "DATA", "TIPO")


def price_table(spark: SparkSession, store: StockStore) -> DataFrame | None:
    df = read_table(spark, store.prices)
    return None if df is None else df.select("NOME", "DATA", "valor_unidade")
