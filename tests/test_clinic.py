import datetime
import hashlib
import csv
import os

import pytest
from pyspark.sql import functions as F

from tablework.jobs import clinic as J
from tablework.jobs import clinic_sql as Q
from tablework.plans.clinic import clean as C
from tablework.plans.clinic import documents as D
from tablework.plans.clinic import monthly, reports, stream
from tablework.plans.clinic.stream import ClinicStore, ingest_clinic_files
from tests.oracle import assert_matches

CASES = [
    (J.clean_visits, Q.CLEAN_VISITS_SQL),
    (J.clean_applications, Q.CLEAN_APPLICATIONS_SQL),
    (J.reject_clinic_rows, Q.REJECT_CLINIC_ROWS_SQL),
    (J.patients_table, Q.PATIENTS_TABLE_SQL),
    (J.visits_table, Q.VISITS_TABLE_SQL),
    (J.applications_table, Q.APPLICATIONS_TABLE_SQL),
    (J.monthly_indicated, Q.MONTHLY_INDICATED_SQL),
    (J.monthly_treated, Q.MONTHLY_TREATED_SQL),
    (J.monthly_not_indicated, Q.MONTHLY_NOT_INDICATED_SQL),
    (J.monthly_no_show, Q.MONTHLY_NO_SHOW_SQL),
    (J.search_visits_by_date, Q.SEARCH_VISITS_BY_DATE_SQL),
    (J.search_visits_by_name, Q.SEARCH_VISITS_BY_NAME_SQL),
    (J.search_visits_by_id, Q.SEARCH_VISITS_BY_ID_SQL),
    (J.treatment_waits, Q.TREATMENT_WAITS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_clinic_job_matches_sql(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def test_visit_rules_follow_rule_order_not_text_order(spark):
    # Made-up sheet rows for the test.
    rows = [("f.xlsx", 1, "atendimento", "ANA", "1", "1/2/2024", "Intravitrea", "BEVACIZUMABE", "p", "SIM OE e SIM OD", None)]
    df = spark.createDataFrame(rows, "file_name string, row_no int, sheet string, Nome string, CPF string, "
                               "Data_Atendimento string, AGENDAMENTO string, Medicamento string, "
                               "Processo_Judicial string, INDICACAO string, OBS string")
    out = C.clean_visits(df, "Central de Mandados", "r.pdf").first()
    assert out["INDICACAO"] == "SIM OD"
    assert out["AGENDAMENTO"] == "INJEÇÃO INTRAVÍTREA"
    assert out["Medicamento"] == "BEVACIZUMABE (Avastin®)"
    assert out["OBS"] == " "


def test_application_bare_ao_marks_no_show_as_indicated(spark):
    # Made-up sheet rows for the test.
    rows = [("a.xlsx", 1, "aplicacao", "ANA", "1", None, "1/2/2024", "Aflibercepte 2mg", "p", "NAO COMPARECEU", None),
            ("a.xlsx", 2, "aplicacao", "ANA", "1", None, "1/2/2024", "xRANIBIZUMABEx", "p", "Não Compareceu", None)]
    df = spark.createDataFrame(rows, "file_name string, row_no int, sheet string, Nome string, CPF string, "
                               "Data_Atendimento string, AGENDAMENTO string, Medicamento string, "
                               "Processo_Judicial string, INDICACAO string, OBS string")
    out = {r["row_no"]: r for r in C.clean_applications(df).collect()}
    assert out[1]["INDICACAO"] == "SIM AO"
    assert out[1]["Medicamento"] == "Aflibercepte 2mg"
    assert out[2]["INDICACAO"] == "NÃO COMPARECEU"
    assert out[2]["Medicamento"] == "RANIBIZUMABE (Lucentis®)"


def _parse(text):
    import re
    if text is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        return None
    d, m, y = (int(x) for x in text.split("/"))
    try:
        return datetime.datetime(y, m, d)
    except ValueError:
        return None


def _brute_fold(docs, visits, apps):
    """Fold rows one at a time in file order, as the documents promise."""
    out = {d["CPF"]: dict(d) for d in docs}
    rows = [("v", r) for r in visits] + [("a", r) for r in apps]
    rows.sort(key=lambda kr: (kr[1]["file_name"], kr[1]["row_no"]))
    for kind, r in rows:
        cpf = r["CPF"]
        if cpf not in out:
            out[cpf] = {"_id": hashlib.sha256(("patient:" + cpf).encode()).hexdigest()[:24], "CPF": cpf,
                        "Nome": r["Nome"], "Processo_Judicial": r["Processo_Judicial"],
                        "Medicamento": r["Medicamento"], "Origem": r["Origem"],
                        "Atendimento_Inicial": None, "Agendamento_Aplicacao": None}
            if kind == "a":
                out[cpf]["Atendimento_Inicial"] = [(r["Medicamento"], r["AGENDAMENTO"], r["INDICACAO"],
                                                    _parse(r["AGENDAMENTO"]), " ", " ")]
        doc = out[cpf]
        if kind == "v":
            e = (r["Medicamento"], r["AGENDAMENTO"], r["INDICACAO"], _parse(r["Data_Atendimento"]), r["OBS"], r["Laudo"])
            arr = list(doc["Atendimento_Inicial"] or [])
            if e not in arr:
                doc["Atendimento_Inicial"] = arr + [e]
        else:
            e = (r["Medicamento"], r["INDICACAO"], _parse(r["AGENDAMENTO"]), r["OBS"])
            arr = list(doc["Agendamento_Aplicacao"] or [])
            if e not in arr:
                doc["Agendamento_Aplicacao"] = arr + [e]
    return out


def _as_plain(doc):
    def arr(a):
        return None if a is None else sorted((tuple(x) for x in a), key=repr)
    return (doc["_id"], doc["Nome"], doc["Processo_Judicial"], doc["Medicamento"], doc["Origem"],
            arr(doc["Atendimento_Inicial"]), arr(doc["Agendamento_Aplicacao"]))


@pytest.mark.parametrize("with_visits,with_apps", [(True, False), (False, True), (True, True)])
def test_fold_matches_row_by_row_fold(spark, odd, with_visits, with_apps):
    docs = spark.read.parquet(f"{odd}/patients.parquet")
    v = C.accepted(J.visit_rows(spark, odd), "Data_Atendimento") if with_visits else None
    a = C.accepted(J.application_rows(spark, odd), "AGENDAMENTO") if with_apps else None
    got = {r["CPF"]: _as_plain(r.asDict(recursive=False) | {
        "Atendimento_Inicial": None if r["Atendimento_Inicial"] is None else [tuple(x) for x in r["Atendimento_Inicial"]],
        "Agendamento_Aplicacao": None if r["Agendamento_Aplicacao"] is None else [tuple(x) for x in r["Agendamento_Aplicacao"]],
    }) for r in D.fold_rows(docs, v, a).collect()}
    plain_docs = [r.asDict() | {
        "Atendimento_Inicial": None if r["Atendimento_Inicial"] is None else [tuple(x) for x in r["Atendimento_Inicial"]],
        "Agendamento_Aplicacao": None if r["Agendamento_Aplicacao"] is None else [tuple(x) for x in r["Agendamento_Aplicacao"]],
    } for r in docs.collect()]
    want = _brute_fold(plain_docs, v.collect() if v is not None else [], a.collect() if a is not None else [])
    assert set(got) == set(want)
    bad = [k for k in want if _as_plain(want[k]) != got[k]]
    assert not bad, (bad[:3], [got[k] for k in bad[:1]], [_as_plain(want[k]) for k in bad[:1]])


def test_fold_in_ordered_batches_equals_one_fold(spark, odd):
    docs = spark.read.parquet(f"{odd}/patients.parquet")
    v = C.accepted(J.visit_rows(spark, odd), "Data_Atendimento")
    a = C.accepted(J.application_rows(spark, odd), "AGENDAMENTO")
    names = sorted(r[0] for r in v.select("file_name").union(a.select("file_name")).distinct().collect())
    cut = names[len(names) // 2]
    step1 = D.fold_rows(docs, v.filter(F.col("file_name") < cut), a.filter(F.col("file_name") < cut))
    step1 = spark.createDataFrame(step1.collect(), step1.schema)
    step2 = D.fold_rows(step1, v.filter(F.col("file_name") >= cut), a.filter(F.col("file_name") >= cut))
    once = D.fold_rows(docs, v, a)

    def norm(df):
        return {r["CPF"]: (r["_id"], r["Nome"],
                           sorted(map(repr, r["Atendimento_Inicial"] or [])) if r["Atendimento_Inicial"] is not None else None,
                           sorted(map(repr, r["Agendamento_Aplicacao"] or [])) if r["Agendamento_Aplicacao"] is not None else None)
                for r in df.collect()}

    assert norm(step2) == norm(once)


def test_stream_starts_without_patients(spark, sf001, scratch_dir):
    sheets = spark.read.parquet(f"{sf001}/clinic_sheets.parquet")
    none = spark.read.parquet(f"{sf001}/patients.parquet").limit(0)
    os.makedirs(f"{scratch_dir}/landing")
    store = ClinicStore(f"{scratch_dir}/store")
    assert ingest_clinic_files(spark, f"{scratch_dir}/landing", store, none).count() == 0
    sheets.write.mode("append").parquet(f"{scratch_dir}/landing")
    got = ingest_clinic_files(spark, f"{scratch_dir}/landing", store, none)
    visits = C.accepted(C.clean_visits(sheets.filter(F.col("sheet") == C.VISIT_SHEET), C.DEFAULT_ORIGIN, " "), "Data_Atendimento")
    applications = C.accepted(C.clean_applications(sheets.filter(F.col("sheet") == C.APPLICATION_SHEET)), "AGENDAMENTO")
    want = {r["CPF"] for r in visits.select("CPF").union(applications.select("CPF")).distinct().collect()}
    assert want and sorted(r["CPF"] for r in got.collect()) == sorted(want)


def _sheet_row(name, cpf, day, note, kind="atendimento"):
    return {"sheet": kind, "Nome": name, "CPF": cpf, "Data_Atendimento": day if kind == "atendimento" else "", "AGENDAMENTO": day,
            "Medicamento": "BEVACIZUMABE", "Processo_Judicial": "", "INDICACAO": "SIM OD", "OBS": note}


def _write_sheet(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as fh:
        out = csv.DictWriter(fh, list(rows[0]), lineterminator="\n")
        out.writeheader()
        out.writerows(rows)


def test_csv_sheets_with_line_breaks_load_once(spark, sf001, scratch_dir, monkeypatch):
    # made-up sheets: cells with line breaks, quotes, commas and spaces at their ends
    notes = ['first\nsecond, "third"\r\nfourth', " padded ", 'back\\slash "', "\n"]
    landing, store = f"{scratch_dir}/landing", ClinicStore(f"{scratch_dir}/store")
    none = spark.read.parquet(f"{sf001}/patients.parquet").limit(0)
    _write_sheet(landing, "b.csv", [_sheet_row("Bia", "2", "01/02/2024", notes[0]), _sheet_row("Late Ana", "1", "02/02/2024", notes[1])])
    _write_sheet(landing, "a.csv", [_sheet_row("Ana", "1", "01/01/2024", notes[2]), _sheet_row("", "", "03/01/2024", "no id"),
                                    _sheet_row("Caio", "3", "3/1/2024", notes[3], "aplicacao")])
    merge = stream.merge_partitions

    def stopped(*args, **kwargs):
        merge(*args, **kwargs)
        raise RuntimeError("stopped after the documents were written")

    monkeypatch.setattr(stream, "merge_partitions", stopped)
    with pytest.raises(Exception, match="stopped after the documents"):
        stream.ingest_clinic_csv(spark, landing, store, none)
    monkeypatch.setattr(stream, "merge_partitions", merge)
    report = {("a.csv", 3, 1, 2), ("b.csv", 2, 0, 1)}
    for _ in range(2):
        assert {tuple(r) for r in stream.ingest_clinic_csv(spark, landing, store, none).collect()} == report
    docs = {r.CPF: r for r in stream.read_documents(spark, store, none.schema).collect()}
    assert {cpf: r.Nome for cpf, r in docs.items()} == {"1": "Ana", "2": "Bia", "3": "Caio"}
    assert {v.OBS for cpf in "12" for v in docs[cpf].Atendimento_Inicial} == set(notes[:3])
    assert [a.OBS for a in docs["3"].Agendamento_Aplicacao] == notes[3:]
    assert {r.file_name for r in spark.read.parquet(store.archive).collect()} == {"a.csv", "b.csv"}
    _write_sheet(landing, "c.csv", [_sheet_row("Davi", "4", "31/02/2024", "no such day"), _sheet_row("Eva", "5", "01/03/2024", "")])
    assert {tuple(r) for r in stream.ingest_clinic_csv(spark, landing, store, none).collect()} == {*report, ("c.csv", 2, 1, 1)}


def test_monthly_report_follows_the_landed_sheets(spark, sf001, scratch_dir):
    sheets, documents = spark.read.parquet(f"{sf001}/clinic_sheets.parquet"), spark.read.parquet(f"{sf001}/patients.parquet")
    store, landing = ClinicStore(f"{scratch_dir}/store"), f"{scratch_dir}/landing"
    middle = sorted(r[0] for r in sheets.select("file_name").distinct().collect())[40]
    for part in (sheets.filter(F.col("file_name") < middle), sheets.filter(F.col("file_name") >= middle), sheets.limit(0)):
        part.write.mode("append").parquet(landing)
        report = monthly.keep_monthly_report(spark, landing, store, documents)
        held = stream.read_documents(spark, store, documents.schema)
        want = {}
        for i, count in enumerate((reports.monthly_indicated, reports.monthly_treated, reports.monthly_not_indicated, reports.monthly_no_show)):
            for r in count(held).collect():
                want.setdefault(r["Meses"], [0] * 4)[i] = r[0]
        assert {r["Meses"]: list(r)[1:] for r in report.collect()} == want and len(want) > 12


def test_merge_persons_joins_differently_written_ids(spark):
    # Made-up documents for the test: one person under three spellings, two stored; one id without digits.
    visit = "struct<Medicamento:string>"
    docs = spark.createDataFrame(
        [("c", "New", "123.456.789-01", [("x",), ("y",)], None), ("b", "Old", "12345678901", [("x",)], None),
         ("a", "Newer", "12345678901 ", None, None), ("d", "Short", "42", None, None), ("e", "None", "n/a", [], None)],
        f"_id string, Nome string, CPF string, Atendimento_Inicial array<{visit}>, Agendamento_Aplicacao array<{visit}>",
    ).selectExpr("*", "'p' AS Processo_Judicial", "'m' AS Medicamento", "'o' AS Origem")
    merged = D.merge_persons(docs, docs.filter("_id in ('b', 'c')"))
    got = {r["CPF"]: (r["_id"], r["Nome"], r["documents"], r["Atendimento_Inicial"] and sorted(v[0] for v in r["Atendimento_Inicial"]))
           for r in merged.collect()}
    assert got == {"12345678901": ("b", "Old", 3, ["x", "y"]), "00000000042": ("d", "Short", 1, None), "n/a": ("e", "None", 1, [])}
    again = D.merge_persons(merged, docs)
    assert again.count() == 3 and again.filter("documents > 1").isEmpty()


def test_merged_patients_keep_every_person_and_element(spark, sf001):
    merged = J.merge_duplicate_patients(spark, sf001)
    folded = J._fold_job(spark, sf001, visits=True, applications=True)
    assert merged.select(F.sum("documents")).collect()[0][0] == folded.count()
    assert merged.count() == folded.select(D.person_id()).distinct().count() < folded.count()
    for name in ("Atendimento_Inicial", "Agendamento_Aplicacao"):
        want = folded.select(D.person_id().alias("CPF"), F.explode(name).alias("e")).distinct()
        got = merged.select("CPF", F.explode(name).alias("e"))
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_patients_are_dealt_out_by_bitmap_before_bitmaps_are_made(spark, capsys):
    found = spark.createDataFrame([("a", "2024-01", "treated"), ("b", "2024-01", "treated"), ("b", "2024-02", "treated")], "CPF string, Meses string, figure string")
    numbers = spark.createDataFrame([("a", 1), ("b", 40_000)], "CPF string, number long")
    bits = monthly.patient_bitmaps(found, numbers)
    capsys.readouterr()
    bits.explain()
    plan = capsys.readouterr().out
    assert plan.index("partial_bitmap_construct_agg") < plan.index("Exchange") and "BroadcastHashJoin" not in plan
    counts = bits.select("Meses", "bucket", F.bitmap_count("patients")).collect()
    assert sorted(map(tuple, counts)) == [("2024-01", 1, 1), ("2024-01", 2, 1), ("2024-02", 2, 1)]
