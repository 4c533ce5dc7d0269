"""Cleaning of clinic sheets as landed: visit sheets and application sheets.

Sheets arrive with every cell as text. Cleaning is one projection:

1. NULL cells become one space, as empty spreadsheet cells read;
2. the outcome cell is replaced by the label of the first pattern it contains
   (rule order decides, not text order: ``SIM OE e SIM OD`` gives ``SIM OD``);
3. whole cells equal to a known raw spelling are replaced by the fixed label,
   in every text column;
4. on application sheets, the drug cell is replaced by the first drug name it
   contains, with its brand.

All matching is case-, accent- and space-sensitive. The rule tables are data;
callers may pass their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.parsing import parse_day_month_year
from tablework.functions.text import fill_blank_text, first_match_label, is_blank, replace_whole_cells

VISIT_SHEET = "atendimento"
APPLICATION_SHEET = "aplicacao"
DEFAULT_ORIGIN = "Central de Mandados"

# Outcome labels on visit sheets: the cell becomes the first label it contains.
VISIT_OUTCOME_RULES = [("SIM OD", "SIM OD"), ("SIM OE", "SIM OE"), ("SIM AO", "SIM AO")]

# Outcome labels on application sheets: a bare eye code marks an indication.
APPLICATION_OUTCOME_RULES = [("OD", "SIM OD"), ("OE", "SIM OE"), ("AO", "SIM AO")]

# Whole-cell replacements on visit sheets: raw spelling -> fixed label.
VISIT_REPLACEMENTS = {
    "Não Indicado": "SEM INDICAÇÃO",
    "Não indicado": "SEM INDICAÇÃO",
    "Não Compareceu": "NÃO COMPARECEU",
    "Não compareceu": "NÃO COMPARECEU",
    "BEVACIZUMABE": "BEVACIZUMABE (Avastin®)",
    "AFLIBERCEPTE": "AFLIBERCEPTE (Eylia®)",
    "RANIBIZUMABE": "RANIBIZUMABE (Lucentis®)",
    "INTRAVÍTREA": "INJEÇÃO INTRAVÍTREA",
    "Intravitrea": "INJEÇÃO INTRAVÍTREA",
}

# Whole-cell replacements on application sheets.
APPLICATION_REPLACEMENTS = {
    "Não Indicado": "SEM INDICAÇÃO",
    "Não indicado": "SEM INDICAÇÃO",
    "Não Compareceu": "NÃO COMPARECEU",
}

# Drug names on application sheets: a cell containing the name becomes name and brand.
APPLICATION_DRUG_RULES = [
    ("BEVACIZUMABE", "BEVACIZUMABE (Avastin®)"),
    ("AFLIBERCEPTE", "AFLIBERCEPTE (Eylia®)"),
    ("RANIBIZUMABE", "RANIBIZUMABE (Lucentis®)"),
]

VISIT_COLUMNS = [
    "file_name", "row_no", "Nome", "CPF", "Data_Atendimento", "AGENDAMENTO", "Medicamento", "Processo_Judicial",
    "INDICACAO", "OBS",
]
APPLICATION_COLUMNS = [
    "file_name", "row_no", "Nome", "CPF", "AGENDAMENTO", "Medicamento", "Processo_Judicial", "INDICACAO", "OBS",
]
_NOT_CELLS = {"file_name", "row_no", "sheet"}


def _replace_cells(df: DataFrame, mapping: dict) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if f.name in _NOT_CELLS or f.dataType.simpleString() != "string":
            cols.append(F.col(f.name))
        else:
            cols.append(replace_whole_cells(f.name, mapping).alias(f.name))
    return df.select(cols)


def clean_visits(
    sheet_rows: DataFrame,
    origin: str = DEFAULT_ORIGIN,
    report: str = " ",
    outcome_rules=VISIT_OUTCOME_RULES,
    replacements=VISIT_REPLACEMENTS,
) -> DataFrame:
    """Visit-sheet rows cleaned, one row per input row, with Origem and Laudo set."""
    rows = sheet_rows.select(*VISIT_COLUMNS)
    rows = fill_blank_text(rows, " ", [c for c in VISIT_COLUMNS if c not in _NOT_CELLS])
    rows = rows.withColumn("Origem", F.lit(origin)).withColumn("Laudo", F.lit(report))
    rows = rows.withColumn("INDICACAO", first_match_label("INDICACAO", outcome_rules))
    return _replace_cells(rows, replacements)


def clean_applications(
    sheet_rows: DataFrame,
    origin: str = DEFAULT_ORIGIN,
    outcome_rules=APPLICATION_OUTCOME_RULES,
    replacements=APPLICATION_REPLACEMENTS,
    drug_rules=APPLICATION_DRUG_RULES,
) -> DataFrame:
    """Application-sheet rows cleaned with the looser outcome and drug rules."""
    rows = sheet_rows.select(*APPLICATION_COLUMNS)
    rows = fill_blank_text(rows, " ", [c for c in APPLICATION_COLUMNS if c not in _NOT_CELLS])
    rows = rows.withColumn("INDICACAO", first_match_label("INDICACAO", outcome_rules))
    rows = _replace_cells(rows, replacements)
    rows = rows.withColumn("Medicamento", first_match_label("Medicamento", drug_rules))
    return rows.withColumn("Origem", F.lit(origin))


def sheet_date_text(sheet_col: str = "sheet"):
    """The cell holding a row's date: visit date on visits, booking on applications."""
    return F.when(F.col(sheet_col) == VISIT_SHEET, F.col("Data_Atendimento")).otherwise(F.col("AGENDAMENTO"))


def is_rejected() -> Column:
    """Whether a sheet row can't become a visit or application: no person id or no readable date."""
    return is_blank("CPF") | parse_day_month_year(sheet_date_text()).isNull()


def rejected_rows(sheets: DataFrame) -> DataFrame:
    """Rows that cannot become a visit or application, with the reason.

    A blank person id (NULL, empty or spaces) gives ``blank_cpf``; otherwise a
    date that is not a real day/month/year gives ``bad_date``.
    """
    date_text = sheet_date_text()
    return sheets.filter(is_rejected()).select(
        "file_name",
        "row_no",
        "sheet",
        "CPF",
        date_text.alias("date_text"),
        F.when(is_blank("CPF"), F.lit("blank_cpf")).otherwise(F.lit("bad_date")).alias("reason"),
    )


def accepted(rows: DataFrame, date_col: str) -> DataFrame:
    """Cleaned rows with a person id and a readable date (the rest are rejects)."""
    return rows.filter(~is_blank("CPF") & parse_day_month_year(date_col).isNotNull())
