"""Clinic jobs over a folder holding ``clinic_sheets`` and ``patients`` as Parquet.

Cleaning, rejecting and folding read the landed sheet rows; flattening, monthly
counts and searches read the stored patient documents. Jobs that write
(documents, flat tables, quarantine) do so under a fresh folder in the session's
shared checkpoint folder and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.jobs.common import run_root, table
from tablework.plans.clinic import clean as C
from tablework.plans.clinic import documents as D
from tablework.plans.clinic import reports as Rp

# The report file name stamped on visits cleaned by these jobs.
REPORT_NAME = "laudo.pdf"
# A name fragment for the name search.
NAME_FRAGMENT = "an"


def _sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "clinic_sheets")


def _patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "patients")


def visit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_visits(_sheets(spark, tables_dir).filter(F.col("sheet") == C.VISIT_SHEET),
                          C.DEFAULT_ORIGIN, REPORT_NAME)


def application_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_applications(_sheets(spark, tables_dir).filter(F.col("sheet") == C.APPLICATION_SHEET),
                                C.DEFAULT_ORIGIN)


def clean_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit-sheet rows with blanks filled, origin and report set, labels fixed."""
    return visit_rows(spark, tables_dir)


def clean_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return application_rows(spark, tables_dir)


def _write_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def reject_clinic_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet rows with a blank person id or an unreadable date, written to quarantine."""
    rejects = C.rejected_rows(_sheets(spark, tables_dir))
    return _write_read(spark, rejects, f"{run_root(spark, 'clinic-rejects')}/quarantine")


def _fold_job(spark: SparkSession, tables_dir: str, visits: bool, applications: bool) -> DataFrame:
    root = run_root(spark, "clinic-documents")
    sheets = _sheets(spark, tables_dir)
    C.rejected_rows(sheets).write.mode("append").parquet(f"{root}/quarantine")
    v = C.accepted(visit_rows(spark, tables_dir), "Data_Atendimento") if visits else None
    a = C.accepted(application_rows(spark, tables_dir), "AGENDAMENTO") if applications else None
    docs = D.fold_rows(_patients(spark, tables_dir), v, a)
    return _write_read(spark, docs, f"{root}/documents")


def upsert_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned visit rows folded into the patient documents, stored back."""
    return _fold_job(spark, tables_dir, visits=True, applications=False)


def upsert_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned application rows folded into the patient documents, stored back."""
    return _fold_job(spark, tables_dir, visits=False, applications=True)


def patients_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat = D.patients_table(_patients(spark, tables_dir))
    return _write_read(spark, flat, f"{run_root(spark, 'clinic-flat')}/patients")


def visits_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat = D.visits_table(_patients(spark, tables_dir))
    return _write_read(spark, flat, f"{run_root(spark, 'clinic-flat')}/visits")


def applications_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat = D.applications_table(_patients(spark, tables_dir))
    return _write_read(spark, flat, f"{run_root(spark, 'clinic-flat')}/applications")


def monthly_indicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Rp.monthly_indicated(_patients(spark, tables_dir))


def monthly_treated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Rp.monthly_treated(_patients(spark, tables_dir))


def monthly_not_indicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Rp.monthly_not_indicated(_patients(spark, tables_dir))


def monthly_no_show(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Rp.monthly_no_show(_patients(spark, tables_dir))


def search_visits_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits on the latest visit day in the documents, any name."""
    docs = _patients(spark, tables_dir)
    latest = Rp.visit_elements(docs).select(F.max(F.to_date("Data_Atendimento"))).scalar()
    return Rp.search_visits_by_date(docs, latest, "")


def search_visits_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Rp.search_visits_by_name(_patients(spark, tables_dir), NAME_FRAGMENT)


def search_visits_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All visits of the patient with the smallest CPF text among documents."""
    docs = _patients(spark, tables_dir)
    return Rp.search_visits_by_id(docs, docs.select(F.min("CPF")).scalar())


def treatment_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Rp.treatment_waits(_patients(spark, tables_dir))


def merge_duplicate_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient documents after all sheets, one per person however the id was written."""
    documents = _fold_job(spark, tables_dir, visits=True, applications=True)
    merged = D.merge_persons(documents, _patients(spark, tables_dir))
    return _write_read(spark, merged, f"{run_root(spark, 'clinic-persons')}/documents")
