"""Clinic landing folders as file streams folded into the patient documents.

Sheets land as tables that name their file on each row, or as CSV files whose cells
may span lines. Each micro-batch of sheet rows is archived, then split into rejects (written to the
quarantine, one partition per batch id), cleaned visits and cleaned
applications; the accepted rows are folded into the documents. Documents are
stored partitioned by a hash bucket of the CPF, so a micro-batch rewrites only
the buckets of the patients it carries. The fold has set semantics and keeps
the first attributes of an existing document, so replaying a micro-batch after
an interruption changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablework.operators.tables import merge_partitions, read_table, write_new
from tablework.plans.clinic import clean as C
from tablework.plans.clinic.documents import DOCUMENT_COLUMNS, FIRST_FILE, fold_rows
from tablework.session import path_exists
from tablework.streaming.landing import archive_batch, ingest_landing, write_batch_partition

BUCKET = "cpf_bucket"
SHEET_DDL = (
    "file_name STRING, row_no INT, sheet STRING, Nome STRING, CPF STRING, Data_Atendimento STRING, "
    "AGENDAMENTO STRING, Medicamento STRING, Processo_Judicial STRING, INDICACAO STRING, OBS STRING"
)


@dataclass(frozen=True)
class ClinicStore:
    root: str
    buckets: int = 16

    @property
    def documents(self) -> str:
        return f"{self.root}/documents"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"


def _bucketed(df: DataFrame, store: ClinicStore) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64("CPF"), F.lit(store.buckets)).cast("int"))


def seed_documents(spark: SparkSession, store: ClinicStore, documents: DataFrame) -> None:
    """Store the existing documents once, before the first landed file is folded."""
    if not path_exists(spark, store.documents):
        write_new(_bucketed(_with_first_file(documents), store), store.documents, [BUCKET])


def _with_first_file(documents: DataFrame) -> DataFrame:
    return documents.select(*DOCUMENT_COLUMNS, F.lit(None).cast("string").alias(FIRST_FILE))


def read_documents(spark: SparkSession, store: ClinicStore, schema: StructType) -> DataFrame:
    """The stored documents; an empty table with ``schema`` while there are none."""
    held = read_table(spark, store.documents)
    return spark.createDataFrame([], schema) if held is None else held.select(*DOCUMENT_COLUMNS)


def fold_batch(spark: SparkSession, store: ClinicStore, documents: DataFrame, rows: DataFrame, batch_id: int, origin: str, report: str) -> None:
    """Set the rejects of one micro-batch aside and fold its other rows into the stored documents."""
    write_batch_partition(C.rejected_rows(rows), store.quarantine, batch_id)
    visits = C.accepted(C.clean_visits(rows.filter(F.col("sheet") == C.VISIT_SHEET), origin, report), "Data_Atendimento")
    apps = C.accepted(C.clean_applications(rows.filter(F.col("sheet") == C.APPLICATION_SHEET), origin), "AGENDAMENTO")
    touched = _bucketed(visits.select("CPF").unionByName(apps.select("CPF")), store)

    def merge(current: DataFrame | None, _touched: DataFrame) -> DataFrame:
        docs = current.drop(BUCKET) if current is not None else _with_first_file(documents).limit(0)
        return _bucketed(fold_rows(docs, visits, apps), store)

    merge_partitions(spark, touched, store.documents, [BUCKET], merge)


def ingest_clinic_files(
    spark: SparkSession,
    landing_dir: str,
    store: ClinicStore,
    documents: DataFrame,
    origin: str = C.DEFAULT_ORIGIN,
    report: str = " ",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Fold every newly landed sheet into the documents; returns the documents."""
    seed_documents(spark, store, documents)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fold_batch(spark, store, documents, archive_batch(batch, store.archive, batch_id), batch_id, origin, report)

    ingest_landing(spark, landing_dir, SHEET_DDL, handle, store.checkpoint, max_files_per_trigger)
    return read_documents(spark, store, documents.select(*DOCUMENT_COLUMNS).schema)


# ------------------------------------------------------------------------ CSV

CSV_DDL = ", ".join(part for part in SHEET_DDL.split(", ") if part.split(" ")[0] not in ("file_name", "row_no"))
#: A file is read as a whole, as its cells may hold line breaks; a doubled quote is one quote.
CSV_OPTIONS = {"header": "true", "enforceSchema": "false", "multiLine": "true", "escape": '"'}


def _numbered(rows: DataFrame) -> DataFrame:
    """Rows with their number in the file, from 1; ``place`` grows by one from row to row of a file."""
    starts = rows.groupBy("file_name").agg(F.min("place").alias("first_place"))
    return rows.join(starts, "file_name").withColumn("row_no", F.col("place") - F.col("first_place") + 1).drop("place", "first_place")


def ingest_clinic_csv(
    spark: SparkSession,
    landing_dir: str,
    store: ClinicStore,
    documents: DataFrame,
    origin: str = C.DEFAULT_ORIGIN,
    report: str = " ",
) -> DataFrame:
    """Fold every newly landed CSV sheet into the documents; returns ``clinic_file_report``.

    Columns have the names and the order of ``CSV_DDL``; a file with another header fails
    the run. Empty cells are NULL. All files that have landed since the last run are one
    batch, folded in the order of their names, whatever order they arrived in.
    """
    seed_documents(spark, store, documents)

    def handle(batch: DataFrame, batch_id: int) -> None:
        cells = [F.nullif(F.col(c), F.lit("")).alias(c) for c in batch.columns if c != "file_name"]
        # a file is read by one task in its own order, so these numbers follow its rows
        placed = batch.select("file_name", *cells, F.monotonically_increasing_id().alias("place"))
        rows = _numbered(archive_batch(placed, store.archive, batch_id))
        fold_batch(spark, store, documents, rows, batch_id, origin, report)

    ingest_landing(spark, landing_dir, CSV_DDL, handle, store.checkpoint, fmt="csv", options=CSV_OPTIONS, name_column="file_name")
    return clinic_file_report(spark, store)


def clinic_file_report(spark: SparkSession, store: ClinicStore) -> DataFrame:
    """What each loaded file brought: its rows, those rejected, and the patients new with it.

    All of it follows from the stored archive and documents, so a run that was stopped
    and taken up again reports the same. Files without rows are not listed.
    """
    archive, documents = read_table(spark, store.archive), read_table(spark, store.documents)
    if archive is None:
        return spark.createDataFrame([], "file_name string, rows_read bigint, rejected bigint, new_patients bigint")
    files = archive.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(C.is_rejected()).alias("rejected"))
    if documents is None:
        return files.withColumn("new_patients", F.lit(0).cast("long"))
    made = documents.filter(F.col(FIRST_FILE).isNotNull()).groupBy(F.col(FIRST_FILE).alias("file_name")).agg(F.count(F.lit(1)).alias("new_patients"))
    return files.join(made, "file_name", "left").withColumn("new_patients", F.coalesce("new_patients", F.lit(0)))
