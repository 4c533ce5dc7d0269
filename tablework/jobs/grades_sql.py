"""Expected-output SQL (DuckDB dialect) for the grade jobs over ``report_cards``."""

STUDENTS_TABLE_SQL = """
SELECT _id AS id, Nome, Matricula, Turno, Data_Nascimento, No_Chamada, Tipo_Curso, Turma, Ano_Letivo
FROM report_cards"""

GRADES_CTE = """grades AS (
    SELECT c._id AS id, c.Turma, d.Nome AS Disciplina, CAST(g.pos AS INTEGER) AS Bimestre, g.n.Nota AS Nota
    FROM report_cards c, unnest(c.Disciplinas) AS t(d),
         unnest(d.Notas) WITH ORDINALITY AS g(n, pos)
)"""

GRADES_TABLE_SQL = "WITH " + GRADES_CTE + " SELECT * FROM grades"

GRADE_FILTER_OPTIONS_SQL = "WITH " + GRADES_CTE + """,
subjects AS (SELECT DISTINCT Disciplina AS value FROM grades UNION SELECT 'Todas')
SELECT 'Turma' AS kind, 'Todas' AS value, 1 AS seq
UNION ALL SELECT 'Turma', value, CAST(1 + row_number() OVER (ORDER BY value ASC NULLS FIRST) AS INTEGER)
    FROM (SELECT DISTINCT Turma AS value FROM grades WHERE Turma IS NULL OR Turma <> 'Todas')
UNION ALL SELECT 'Disciplina', value, CAST(row_number() OVER (ORDER BY value ASC NULLS FIRST) AS INTEGER) FROM subjects"""

GRADE_REPORT_SQL = "WITH " + GRADES_CTE + """
SELECT Turma, Disciplina, Bimestre, Nota FROM grades WHERE Turma = (SELECT min(Turma) FROM grades)
ORDER BY Disciplina, Bimestre"""
