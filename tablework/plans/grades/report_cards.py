"""Report cards: student documents flattened to headers and to one grade per
(student, subject, term), with the choice lists and the class report.

The term (``Bimestre``) is a grade's one-based position in its subject's list.
Flattening is two ``posexplode`` generators in one projection; a NULL grade keeps
its row and position, while NULL or empty lists give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ALL = "Todas"

STUDENT_RENAMES = {
    "_id": "id", "Nome": "Nome", "Matricula": "Matricula", "Turno": "Turno", "Data_Nascimento": "Data_Nascimento",
    "No_Chamada": "No_Chamada", "Tipo_Curso": "Tipo_Curso", "Turma": "Turma", "Ano_Letivo": "Ano_Letivo",
}


def students_table(cards: DataFrame) -> DataFrame:
    """The nine header fields under plain names; students without subjects too."""
    return cards.select(*[F.col(s).alias(d) for s, d in STUDENT_RENAMES.items()])


def grades_table(cards: DataFrame) -> DataFrame:
    subjects = cards.select(F.col("_id").alias("id"), "Turma", F.explode("Disciplinas").alias("d"))
    grades = subjects.select("id", "Turma", F.col("d.Nome").alias("Disciplina"),
                             F.posexplode("d.Notas").alias("pos", "g"))
    return grades.select(
        "id", "Turma", "Disciplina", (F.col("pos") + 1).cast("int").alias("Bimestre"),
        F.col("g.Nota").alias("Nota"),
    )


def grade_filter_options(grades: DataFrame) -> DataFrame:
    """Choice lists: classes with 'Todas' first, subjects with 'Todas' sorted in.

    The lists hold distinct values only, so numbering them with an unpartitioned
    window runs over a handful of rows.
    """
    classes = grades.select(F.col("Turma").alias("value")).distinct()
    subjects = grades.select(F.col("Disciplina").alias("value")).distinct()
    all_row = grades.sparkSession.createDataFrame([(ALL,)], "value string")
    class_seq = classes.filter(F.col("value").isNull() | (F.col("value") != ALL)).withColumn(
        "seq", (F.row_number().over(Window.orderBy(F.col("value").asc_nulls_first())) + 1).cast("int")
    )
    class_list = all_row.withColumn("seq", F.lit(1)).unionByName(class_seq).withColumn("kind", F.lit("Turma"))
    subject_list = (
        subjects.unionByName(all_row)
        .distinct()
        .withColumn("seq", F.row_number().over(Window.orderBy(F.col("value").asc_nulls_first())).cast("int"))
        .withColumn("kind", F.lit("Disciplina"))
    )
    return class_list.unionByName(subject_list).select("kind", "value", "seq")


def grade_report(grades: DataFrame, turma: str = ALL, subject: str = ALL) -> DataFrame:
    """One class's grades for one subject or all; 'Todas' drops that condition."""
    rows = grades
    if turma != ALL:
        rows = rows.filter(F.col("Turma") == F.lit(turma))
    if subject != ALL:
        rows = rows.filter(F.col("Disciplina") == F.lit(subject))
    return rows.select("Turma", "Disciplina", "Bimestre", "Nota").orderBy("Disciplina", "Bimestre")
