"""Patient documents: folding cleaned sheet rows in, and flattening them out.

A patient document is one row per CPF holding two arrays of structs: the visits
(``Atendimento_Inicial``) and the scheduled applications
(``Agendamento_Aplicacao``). Folding rows into documents follows set semantics:

* a document is matched on the exact CPF text;
* an existing document keeps its header fields; a new CPF takes them from its
  first row in file order (file_name, then row_no) and gets an id derived from
  the CPF;
* an element is added to an array unless one equal in every field is there
  (a NULL array counts as empty; elements already present are left alone);
* a new CPF whose first row is an application also gets one visit built from
  that row.

Because only the first row per CPF and the set of elements matter, splitting
the rows into ordered batches and folding them one after another gives the same
documents as folding them at once.

At scale the fold is three shuffles: new elements are de-duplicated per
(CPF, element), so a patient with very many rows is spread over many tasks;
the first row per CPF is a ``min`` over structs, combined map-side; and only
the distinct new elements are gathered per CPF, which is the document itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tablework.functions.parsing import date_at_midnight, parse_day_month_year

VISIT_TYPE = (
    "struct<Medicamento:string,Agendado:string,Indicacao:string,Data_Atendimento:timestamp_ntz,"
    "OBS:string,Laudo:string>"
)
APPLICATION_TYPE = "struct<Medicamento:string,Indicacao:string,Data:timestamp_ntz,OBS:string>"
DOCUMENT_COLUMNS = [
    "_id", "Nome", "CPF", "Processo_Judicial", "Medicamento", "Origem", "Atendimento_Inicial",
    "Agendamento_Aplicacao",
]
#: Storage column of documents that a stream maintains: the file that made the document.
FIRST_FILE = "first_file"
HEADER = ["Nome", "Processo_Judicial", "Medicamento", "Origem"]


def visit_element(date_col: str = "Data_Atendimento") -> Column:
    return F.struct(
        F.col("Medicamento").alias("Medicamento"),
        F.col("AGENDAMENTO").alias("Agendado"),
        F.col("INDICACAO").alias("Indicacao"),
        date_at_midnight(parse_day_month_year(date_col)).alias("Data_Atendimento"),
        F.col("OBS").alias("OBS"),
        F.col("Laudo").alias("Laudo"),
    ).cast(VISIT_TYPE)


def seeded_visit_element() -> Column:
    """The first visit of a patient known only from an application row."""
    return F.struct(
        F.col("Medicamento").alias("Medicamento"),
        F.col("AGENDAMENTO").alias("Agendado"),
        F.col("INDICACAO").alias("Indicacao"),
        date_at_midnight(parse_day_month_year("AGENDAMENTO")).alias("Data_Atendimento"),
        F.lit(" ").alias("OBS"),
        F.lit(" ").alias("Laudo"),
    ).cast(VISIT_TYPE)


def application_element() -> Column:
    return F.struct(
        F.col("Medicamento").alias("Medicamento"),
        F.col("INDICACAO").alias("Indicacao"),
        date_at_midnight(parse_day_month_year("AGENDAMENTO")).alias("Data"),
        F.col("OBS").alias("OBS"),
    ).cast(APPLICATION_TYPE)


def new_document_id(cpf: Column) -> Column:
    """A 24-hex-digit id derived from the CPF text, stable across reruns."""
    return F.substring(F.sha2(F.concat(F.lit("patient:"), cpf), 256), 1, 24)


def _conform_documents(docs: DataFrame) -> DataFrame:
    return docs.select(
        *[F.col(c) for c in DOCUMENT_COLUMNS[:6]],
        F.col("Atendimento_Inicial").cast(ArrayType(StructType.fromDDL(VISIT_TYPE))).alias("Atendimento_Inicial"),
        F.col("Agendamento_Aplicacao")
        .cast(ArrayType(StructType.fromDDL(APPLICATION_TYPE)))
        .alias("Agendamento_Aplicacao"),
        *[F.col(c) for c in docs.columns if c == FIRST_FILE],
    )


def _added(elements: DataFrame, existing: DataFrame, name: str) -> DataFrame:
    """Distinct (CPF, element) pairs not already in the document's array, gathered per CPF.

    Only documents of patients that have new rows are unwound, so a small batch
    against a large collection reads the large side once and explodes little.
    """
    new = elements.dropDuplicates(["CPF", "e"])
    touched = existing.join(new.select("CPF").distinct(), "CPF", "left_semi")
    have = touched.select("CPF", F.explode(name).alias("e")).dropDuplicates(["CPF", "e"])
    # merged, as Spark takes exploded elements for as few as the documents they come from
    fresh = new.join(have.hint("merge"), (new["CPF"] == have["CPF"]) & new["e"].eqNullSafe(have["e"]), "left_anti")
    return fresh.groupBy("CPF").agg(F.collect_list("e").alias(f"add_{name}"))


def fold_rows(documents: DataFrame, visits: DataFrame | None, applications: DataFrame | None) -> DataFrame:
    """Fold cleaned, accepted visit and application rows into the documents.

    ``visits`` has the clean visit columns (with Origem and Laudo),
    ``applications`` the clean application columns (with Origem); either may be
    None. Returns every document, one row per CPF. If documents name the file that
    made them (``first_file``), new ones do too.
    """
    docs = _conform_documents(documents)
    order = F.struct(F.col("file_name"), F.col("row_no"))
    firsts = []
    visit_elems = []
    app_elems = []
    if visits is not None:
        firsts.append(visits.select("CPF", F.struct(order.alias("o"), F.lit(0).alias("kind"),
                                                     *[F.col(c) for c in HEADER],
                                                     F.lit(None).cast(VISIT_TYPE).alias("seed")).alias("f")))
        visit_elems.append(visits.select("CPF", visit_element().alias("e")))
    if applications is not None:
        firsts.append(applications.select("CPF", F.struct(order.alias("o"), F.lit(1).alias("kind"),
                                                          *[F.col(c) for c in HEADER],
                                                          seeded_visit_element().alias("seed")).alias("f")))
        app_elems.append(applications.select("CPF", application_element().alias("e")))

    def union(parts):
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    first = union(firsts).groupBy("CPF").agg(F.min("f").alias("f"))
    new_docs = first.join(docs.select("CPF"), "CPF", "left_anti")
    seeds = new_docs.filter(F.col("f.kind") == 1).select("CPF", F.col("f.seed").alias("e"))
    visit_elems.append(seeds)

    added_visits = _added(union(visit_elems), docs, "Atendimento_Inicial")
    added_apps = _added(union(app_elems), docs, "Agendamento_Aplicacao") if app_elems else None

    shells = new_docs.select(
        new_document_id(F.col("CPF")).alias("_id"),
        F.col("f.Nome").alias("Nome"),
        "CPF",
        F.col("f.Processo_Judicial").alias("Processo_Judicial"),
        F.col("f.Medicamento").alias("Medicamento"),
        F.col("f.Origem").alias("Origem"),
        F.lit(None).cast(ArrayType(StructType.fromDDL(VISIT_TYPE))).alias("Atendimento_Inicial"),
        F.lit(None).cast(ArrayType(StructType.fromDDL(APPLICATION_TYPE))).alias("Agendamento_Aplicacao"),
        F.col("f.o.file_name").alias(FIRST_FILE),
    ).select(*docs.columns)
    all_docs = docs.unionByName(shells)
    out = all_docs.join(added_visits, "CPF", "left")
    if added_apps is not None:
        out = out.join(added_apps, "CPF", "left")
    else:
        out = out.withColumn(
            "add_Agendamento_Aplicacao", F.lit(None).cast(ArrayType(StructType.fromDDL(APPLICATION_TYPE)))
        )

    return out.select(
        "_id", "Nome", "CPF", "Processo_Judicial", "Medicamento", "Origem",
        _grow("Atendimento_Inicial", VISIT_TYPE), _grow("Agendamento_Aplicacao", APPLICATION_TYPE),
        *docs.columns[len(DOCUMENT_COLUMNS):],
    )


def _grow(name: str, element_type: str) -> Column:
    """Existing array (NULL as empty) followed by the added elements, if any."""
    add = F.col(f"add_{name}")
    empty = F.array().cast(ArrayType(StructType.fromDDL(element_type)))
    return F.when(add.isNull(), F.col(name)).otherwise(F.concat(F.coalesce(F.col(name), empty), add)).alias(name)


def upsert_visits(documents: DataFrame, clean_visit_rows: DataFrame) -> DataFrame:
    return fold_rows(documents, clean_visit_rows, None)


def upsert_applications(documents: DataFrame, clean_application_rows: DataFrame) -> DataFrame:
    return fold_rows(documents, None, clean_application_rows)


# ------------------------------------------------------------------ flattening


def patients_table(documents: DataFrame) -> DataFrame:
    return documents.select("_id", "CPF", "Nome", "Medicamento", "Origem")


def visits_table(documents: DataFrame) -> DataFrame:
    """One row per visit element; NULL or empty arrays give no rows."""
    v = documents.select(F.col("_id").alias("id"), "Nome", F.explode("Atendimento_Inicial").alias("v"))
    return v.select("id", "Nome", "v.Medicamento", "v.Agendado", "v.Indicacao", "v.Data_Atendimento", "v.OBS",
                    "v.Laudo")


def applications_table(documents: DataFrame) -> DataFrame:
    a = documents.select(F.col("_id").alias("id"), "Nome", F.explode("Agendamento_Aplicacao").alias("a"))
    return a.select("id", "Nome", "a.Medicamento", "a.Indicacao", "a.Data", "a.OBS")


# -------------------------------------------------------------------- persons


def person_id(cpf: str = "CPF") -> Column:
    """The digits of a person id, with leading zeros to 11; ids without or with more digits stay."""
    digits = F.regexp_replace(cpf, "[^0-9]", "")
    return F.when(F.length(digits).between(1, 11), F.lpad(digits, 11, "0")).otherwise(F.col(cpf))


def merge_persons(documents: DataFrame, stored: DataFrame) -> DataFrame:
    """One document per person, with the elements of all that were filed under their id.

    The header comes from one document: of those in ``stored`` that with the lowest
    ``_id``, else of all. ``documents`` counts the merged ones.
    """
    old = stored.select("_id").distinct().withColumn("is_old", F.lit(True))
    header = ["_id", "Nome", "Processo_Judicial", "Medicamento", "Origem"]
    first = F.min(F.struct(F.col("is_old").isNull().alias("is_new"), *header))

    def merged(name: str) -> Column:
        return F.when(F.count(name) > 0, F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)

    persons = documents.join(old, "_id", "left").groupBy(person_id().alias("CPF")).agg(
        first.alias("first"), merged("Atendimento_Inicial"), merged("Agendamento_Aplicacao"), F.count(F.lit(1)).alias("documents")
    )
    return persons.select("CPF", *[F.col(f"first.{c}") for c in header], "Atendimento_Inicial", "Agendamento_Aplicacao", "documents").select(
        *DOCUMENT_COLUMNS, "documents"
    )
