import pytest

from tablework.jobs import grades as J
from tablework.jobs import grades_sql as Q
from tablework.plans.grades import report_cards as G
from tests.oracle import assert_matches

CASES = [
    (J.students_table, Q.STUDENTS_TABLE_SQL),
    (J.grades_table, Q.GRADES_TABLE_SQL),
    (J.grade_filter_options, Q.GRADE_FILTER_OPTIONS_SQL),
    (J.grade_report, Q.GRADE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_grade_job_matches_sql(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


CARDS = ("_id string, Nome string, Matricula string, Turno string, Data_Nascimento string, No_Chamada int, "
         "Tipo_Curso string, Turma string, Ano_Letivo int, "
         "Disciplinas array<struct<Nome:string,Notas:array<struct<Nota:double>>>>")


def test_terms_are_positions_and_null_grades_stay(spark):
    # Made-up student documents for the test.
    rows = [
        ("s1", "Ana", "1", "manhã", None, 1, "EM", "1A", 2024,
         [("Mat", [(7.5,), (None,), (9.0,)]), ("Port", []), ("Mat", [(5.0,)])]),
        ("s2", "Bia", "2", "Tarde", None, 2, "EM", "1B", 2024, None),
    ]
    cards = spark.createDataFrame(rows, CARDS)
    got = sorted((r["Disciplina"], r["Bimestre"], r["Nota"]) for r in G.grades_table(cards).collect())
    assert got == [("Mat", 1, 5.0), ("Mat", 1, 7.5), ("Mat", 2, None), ("Mat", 3, 9.0)]
    assert G.students_table(cards).count() == 2
    report = G.grade_report(G.grades_table(cards), "1A", "Todas").collect()
    assert [(r["Disciplina"], r["Bimestre"]) for r in report][:2] == [("Mat", 1), ("Mat", 1)]
    opts = {(r["kind"], r["value"]): r["seq"] for r in G.grade_filter_options(G.grades_table(cards)).collect()}
    assert opts[("Turma", "Todas")] == 1
    assert opts[("Disciplina", "Mat")] == 1 and opts[("Disciplina", "Todas")] == 2
