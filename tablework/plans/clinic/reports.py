"""Clinic reports: distinct patients per month by visit or application outcome,
and visit searches by day, name fragment or person id.

Monthly counts unwind the document arrays and count distinct CPFs per month;
Spark plans the distinct count as a two-level aggregation, so a patient with
many elements in one month is collapsed map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.text import contains_ignore_case

SEARCH_COLUMNS = ["Nome", "cpf", "origem", "Medicamento", "Agendado", "Indicacao", "Data_Atendimento", "OBS",
                  "Laudo"]


def _monthly(elements: DataFrame, date_col: str, prefix: str, count_name: str) -> DataFrame:
    hits = elements.filter(F.coalesce(F.col("Indicacao").startswith(prefix), F.lit(False)))
    out = hits.groupBy(F.date_format(date_col, "yyyy-MM").alias("Meses")).agg(
        F.count_distinct("CPF").alias(count_name)
    )
    return out.select(count_name, "Meses").orderBy(F.col("Meses").desc_nulls_last())


def visit_elements(documents: DataFrame) -> DataFrame:
    """Each visit with its document's CPF, Nome and Origem."""
    v = documents.select("CPF", "Nome", "Origem", F.explode("Atendimento_Inicial").alias("v"))
    return v.select("CPF", "Nome", "Origem", "v.*")


def application_elements(documents: DataFrame) -> DataFrame:
    a = documents.select("CPF", "Nome", F.explode("Agendamento_Aplicacao").alias("a"))
    return a.select("CPF", "Nome", "a.*")


def monthly_indicated(documents: DataFrame) -> DataFrame:
    return _monthly(visit_elements(documents), "Data_Atendimento", "SIM", "Pacientes_Primeiro_Atend_com_Indicacao")


def monthly_not_indicated(documents: DataFrame) -> DataFrame:
    return _monthly(visit_elements(documents), "Data_Atendimento", "SEM", "Pacientes_Primeiro_Atend_sem_Indicacao")


def monthly_no_show(documents: DataFrame) -> DataFrame:
    return _monthly(
        visit_elements(documents), "Data_Atendimento", "NÃO", "Pacientes_Primeiro_Atend_nao_compareceram"
    )


def monthly_treated(documents: DataFrame) -> DataFrame:
    return _monthly(application_elements(documents), "Data", "SIM", "Aplicacoes_em_Pacientes_Distintos")


def _search_rows(documents: DataFrame) -> DataFrame:
    v = visit_elements(documents)
    return v.select(
        "Nome", F.col("CPF").alias("cpf"), F.col("Origem").alias("origem"), "Medicamento", "Agendado", "Indicacao",
        "Data_Atendimento", "OBS", "Laudo",
    )


def _sorted(rows: DataFrame) -> DataFrame:
    return rows.orderBy(F.col("Nome"), F.col("Agendado").cast("string"))


def search_visits_by_date(documents: DataFrame, day: Column | str, name: str = "") -> DataFrame:
    """Visits on one day whose patient name contains ``name`` (literal, any case)."""
    d = F.to_date(F.lit(day)) if isinstance(day, str) else day
    rows = _search_rows(documents).filter((F.to_date("Data_Atendimento") == d) & contains_ignore_case("Nome", name))
    return _sorted(rows)


def search_visits_by_name(documents: DataFrame, name: str) -> DataFrame:
    if not name:
        raise ValueError("a name fragment is needed")
    return _sorted(_search_rows(documents).filter(contains_ignore_case("Nome", name)))


def search_visits_by_id(documents: DataFrame, cpf: Column | str) -> DataFrame:
    """All visits of the document whose CPF equals ``cpf`` exactly."""
    c = F.lit(cpf) if isinstance(cpf, str) else cpf
    return _sorted(_search_rows(documents).filter(F.col("cpf") == c))


def treatment_waits(documents: DataFrame) -> DataFrame:
    """Days from a patient's first indication to the first application since then.

    Patients without a dated indication are left out; those still waiting have NULL.
    """

    def first_day(elements: str, date_col: str, since: Column | None = None) -> Column:
        def counts(e: Column) -> Column:
            hit = e["Indicacao"].startswith("SIM") & e[date_col].isNotNull()
            return hit if since is None else hit & (F.to_date(e[date_col]) >= since)

        return F.array_min(F.transform(F.filter(elements, counts), lambda e: F.to_date(e[date_col])))

    indicated = documents.withColumn("indicated_on", first_day("Atendimento_Inicial", "Data_Atendimento")).filter(
        F.col("indicated_on").isNotNull()
    )
    treated = indicated.withColumn("treated_on", first_day("Agendamento_Aplicacao", "Data", F.col("indicated_on")))
    return treated.select(
        "_id", "CPF", "Nome", "indicated_on", "treated_on", F.date_diff("treated_on", "indicated_on").alias("days_waited")
    )
