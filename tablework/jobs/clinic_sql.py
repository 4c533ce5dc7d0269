"""Expected-output SQL (DuckDB dialect) for the clinic jobs over ``clinic_sheets`` and
``patients``; tests compare each job with its statement."""

_VALID_DATE = "(regexp_matches({c}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') AND try_strptime({c}, '%d/%m/%Y') IS NOT NULL)"


def _replace(col: str, mapping: dict) -> str:
    whens = " ".join(f"WHEN {col} = '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {whens} ELSE {col} END"


_VISIT_MAP = {
    "Não Indicado": "SEM INDICAÇÃO", "Não indicado": "SEM INDICAÇÃO",
    "Não Compareceu": "NÃO COMPARECEU", "Não compareceu": "NÃO COMPARECEU",
    "BEVACIZUMABE": "BEVACIZUMABE (Avastin®)", "AFLIBERCEPTE": "AFLIBERCEPTE (Eylia®)",
    "RANIBIZUMABE": "RANIBIZUMABE (Lucentis®)", "INTRAVÍTREA": "INJEÇÃO INTRAVÍTREA",
    "Intravitrea": "INJEÇÃO INTRAVÍTREA",
}
_APP_MAP = {"Não Indicado": "SEM INDICAÇÃO", "Não indicado": "SEM INDICAÇÃO", "Não Compareceu": "NÃO COMPARECEU"}

_VISIT_CELLS = ["Nome", "CPF", "Data_Atendimento", "AGENDAMENTO", "Medicamento", "Processo_Judicial", "INDICACAO", "OBS"]

CLEAN_VISITS_SQL = f"""
WITH f AS (
    SELECT file_name, row_no, {", ".join(f"coalesce({c}, ' ') AS {c}" for c in _VISIT_CELLS)}
    FROM clinic_sheets WHERE sheet = 'atendimento'
),
o AS (
    SELECT * REPLACE (CASE WHEN INDICACAO LIKE '%SIM OD%' THEN 'SIM OD' WHEN INDICACAO LIKE '%SIM OE%' THEN 'SIM OE'
                           WHEN INDICACAO LIKE '%SIM AO%' THEN 'SIM AO' ELSE INDICACAO END AS INDICACAO)
    FROM f
)
SELECT file_name, row_no, {", ".join(f"{_replace(c, _VISIT_MAP)} AS {c}" for c in _VISIT_CELLS)},
       'Central de Mandados' AS Origem, 'laudo.pdf' AS Laudo
FROM o"""

_APP_CELLS = ["Nome", "CPF", "AGENDAMENTO", "Medicamento", "Processo_Judicial", "INDICACAO", "OBS"]

CLEAN_APPLICATIONS_SQL = f"""
WITH f AS (
    SELECT file_name, row_no, {", ".join(f"coalesce({c}, ' ') AS {c}" for c in _APP_CELLS)}
    FROM clinic_sheets WHERE sheet = 'aplicacao'
),
o AS (
    SELECT * REPLACE (CASE WHEN INDICACAO LIKE '%OD%' THEN 'SIM OD' WHEN INDICACAO LIKE '%OE%' THEN 'SIM OE'
                           WHEN INDICACAO LIKE '%AO%' THEN 'SIM AO' ELSE INDICACAO END AS INDICACAO)
    FROM f
),
r AS (SELECT file_name, row_no, {", ".join(f"{_replace(c, _APP_MAP)} AS {c}" for c in _APP_CELLS)} FROM o)
SELECT * REPLACE (CASE WHEN Medicamento LIKE '%BEVACIZUMABE%' THEN 'BEVACIZUMABE (Avastin®)'
                       WHEN Medicamento LIKE '%AFLIBERCEPTE%' THEN 'AFLIBERCEPTE (Eylia®)'
                       WHEN Medicamento LIKE '%RANIBIZUMABE%' THEN 'RANIBIZUMABE (Lucentis®)'
                       ELSE Medicamento END AS Medicamento),
       'Central de Mandados' AS Origem
FROM r"""

REJECT_CLINIC_ROWS_SQL = f"""
WITH s AS (
    SELECT *, CASE WHEN sheet = 'atendimento' THEN Data_Atendimento ELSE AGENDAMENTO END AS date_text
    FROM clinic_sheets
)
SELECT file_name, row_no, sheet, CPF, date_text,
       CASE WHEN CPF IS NULL OR trim(CPF) = '' THEN 'blank_cpf' ELSE 'bad_date' END AS reason
FROM s
WHERE CPF IS NULL OR trim(CPF) = '' OR date_text IS NULL OR NOT {_VALID_DATE.format(c="date_text")}"""

PATIENTS_TABLE_SQL = "SELECT _id, CPF, Nome, Medicamento, Origem FROM patients"

VISITS_TABLE_SQL = """
SELECT p._id AS id, p.Nome, v.Medicamento, v.Agendado, v.Indicacao, v.Data_Atendimento, v.OBS, v.Laudo
FROM patients p, unnest(p.Atendimento_Inicial) AS t(v)"""

APPLICATIONS_TABLE_SQL = """
SELECT p._id AS id, p.Nome, a.Medicamento, a.Indicacao, a.Data, a.OBS
FROM patients p, unnest(p.Agendamento_Aplicacao) AS t(a)"""


def _monthly_sql(array: str, date_field: str, prefix: str, count_name: str) -> str:
    return f"""
SELECT count(DISTINCT p.CPF) AS {count_name}, strftime(e.{date_field}, '%Y-%m') AS Meses
FROM patients p, unnest(p.{array}) AS t(e)
WHERE starts_with(e.Indicacao, '{prefix}')
GROUP BY Meses ORDER BY Meses DESC"""


MONTHLY_INDICATED_SQL = _monthly_sql("Atendimento_Inicial", "Data_Atendimento", "SIM",
                                     "Pacientes_Primeiro_Atend_com_Indicacao")
MONTHLY_NOT_INDICATED_SQL = _monthly_sql("Atendimento_Inicial", "Data_Atendimento", "SEM",
                                         "Pacientes_Primeiro_Atend_sem_Indicacao")
MONTHLY_NO_SHOW_SQL = _monthly_sql("Atendimento_Inicial", "Data_Atendimento", "NÃO",
                                   "Pacientes_Primeiro_Atend_nao_compareceram")
MONTHLY_TREATED_SQL = _monthly_sql("Agendamento_Aplicacao", "Data", "SIM", "Aplicacoes_em_Pacientes_Distintos")

_SEARCH = """
WITH s AS (
    SELECT p.Nome, p.CPF AS cpf, p.Origem AS origem, v.Medicamento, v.Agendado, v.Indicacao, v.Data_Atendimento,
           v.OBS, v.Laudo
    FROM patients p, unnest(p.Atendimento_Inicial) AS t(v)
)
SELECT * FROM s WHERE {cond} ORDER BY Nome, Agendado"""

SEARCH_VISITS_BY_DATE_SQL = _SEARCH.format(
    cond="CAST(Data_Atendimento AS DATE) = (SELECT max(CAST(Data_Atendimento AS DATE)) FROM s) AND Nome IS NOT NULL"
)
SEARCH_VISITS_BY_NAME_SQL = _SEARCH.format(cond="contains(upper(Nome), upper('an'))")
SEARCH_VISITS_BY_ID_SQL = _SEARCH.format(cond="cpf = (SELECT min(CPF) FROM patients)")

TREATMENT_WAITS_SQL = """
WITH indicated AS (
    SELECT _id, CPF, Nome, Agendamento_Aplicacao AS applications,
           list_min([CAST(v.Data_Atendimento AS DATE) FOR v IN Atendimento_Inicial
                     IF starts_with(v.Indicacao, 'SIM') AND v.Data_Atendimento IS NOT NULL]) AS indicated_on
    FROM patients
),
treated AS (
    SELECT *, (SELECT min(CAST(a.Data AS DATE)) FROM (SELECT unnest(applications) AS a)
               WHERE starts_with(a.Indicacao, 'SIM') AND CAST(a.Data AS DATE) >= indicated_on) AS treated_on
    FROM indicated WHERE indicated_on IS NOT NULL
)
SELECT _id, CPF, Nome, indicated_on, treated_on, CAST(treated_on - indicated_on AS INTEGER) AS days_waited FROM treated"""
