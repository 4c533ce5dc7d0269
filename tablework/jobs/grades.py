"""Grade jobs over a folder holding ``report_cards`` as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.jobs.common import run_root, table
from tablework.plans.grades import report_cards as G


def _cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "report_cards")


def _store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = f"{run_root(spark, 'grades')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def students_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store(spark, G.students_table(_cards(spark, tables_dir)), "students")


def grades_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store(spark, G.grades_table(_cards(spark, tables_dir)), "grades")


def grade_filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.grade_filter_options(G.grades_table(_cards(spark, tables_dir)))


def grade_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All subjects of the first class in sort order."""
    grades = G.grades_table(_cards(spark, tables_dir))
    turma = grades.select(F.min("Turma")).first()[0]
    return G.grade_report(grades, turma if turma is not None else G.ALL, G.ALL)
