"""The clinic's monthly figures, kept up to date as sheets land.

Each figure counts the distinct patients of a month. Counts can't be added up from batch
to batch, as a patient may come again, but sets of patients can: every patient has a
number, and a month's patients are a bitmap with one bit each, cut into buckets as
Spark's bitmap functions do. Bitmaps of a landed batch are joined to the stored ones by a
bitwise or, which gives exact counts and changes nothing when a batch is taken twice.

Numbers are given once. A batch's new patients get the numbers after the highest so far.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.operators.tables import read_table
from tablework.plans.clinic.clean import DEFAULT_ORIGIN
from tablework.plans.clinic.documents import DOCUMENT_COLUMNS
from tablework.plans.clinic.reports import application_elements, visit_elements
from tablework.plans.clinic.stream import SHEET_DDL, ClinicStore, fold_batch, read_documents, seed_documents
from tablework.session import path_exists
from tablework.streaming.landing import archive_batch, ingest_landing, write_batch_partition

#: Hash ranges within which new patients are numbered.
RANGES = 1024
#: What tells bitmaps apart.
BITMAP = ["Meses", "figure", "bucket"]
#: The batch that stands for the documents held before the first file.
SEED_BATCH = -1
#: Figure, source of its elements and how their outcome begins.
FIGURES = [
    ("indicated", "visits", "SIM"),
    ("treated", "applications", "SIM"),
    ("not_indicated", "visits", "SEM"),
    ("no_show", "visits", "NÃO"),
]


def figure_patients(documents: DataFrame) -> DataFrame:
    """Each patient once per month and figure: ``CPF, Meses, figure``."""
    elements = {
        "visits": visit_elements(documents).select("CPF", "Indicacao", F.col("Data_Atendimento").alias("day")),
        "applications": application_elements(documents).select("CPF", "Indicacao", F.col("Data").alias("day")),
    }
    parts = [
        elements[source].filter(F.col("Indicacao").startswith(start)).select("CPF", F.date_format("day", "yyyy-MM").alias("Meses"), F.lit(figure).alias("figure"))
        for figure, source, start in FIGURES
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def _patient_numbers(spark: SparkSession, path: str) -> DataFrame:
    held = read_table(spark, path)
    return spark.createDataFrame([], "CPF string, number long, batch_id int") if held is None else held


def number_patients(spark: SparkSession, store: ClinicStore, patients: DataFrame, batch_id: int) -> DataFrame:
    """Give numbers to the patients that have none yet; returns all numbers as ``CPF, number``.

    Patients are numbered within hash ranges, and each range starts after those before it,
    so no task sees them all. A batch that is taken again keeps the numbers it gave.
    """
    path = f"{store.root}/patient_numbers"
    earlier = _patient_numbers(spark, path).filter(F.col("batch_id") != batch_id)
    highest = earlier.select(F.coalesce(F.max("number"), F.lit(0))).scalar()
    new = patients.select("CPF").distinct().join(earlier, "CPF", "left_anti").withColumn("range", F.pmod(F.xxhash64("CPF"), F.lit(RANGES)))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = new.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("range").orderBy("CPF"))
    numbered = new.withColumn("place", place).join(starts, "range").select("CPF", (highest + F.col("start") + F.col("place")).alias("number"))
    write_batch_partition(numbered, path, batch_id)
    return _patient_numbers(spark, path).select("CPF", "number")


def patient_bitmaps(found: DataFrame, numbers: DataFrame) -> DataFrame:
    """The patients of each month and figure as bitmaps: ``Meses, figure, bucket, patients``."""
    # Both sides grow with the patients. Spark takes exploded documents for as small as their
    # files, and would else send all of them to every task.
    numbered = found.join(numbers.hint("merge"), "CPF")
    # Numbers are dealt out by bitmap before any bitmap is made. Else every task would make nearly
    # all of them, and those that join them would sort as many copies of each, 4 KB apiece.
    places = numbered.select(
        "Meses", "figure", F.bitmap_bucket_number("number").alias("bucket"), F.bitmap_bit_position("number").alias("place")
    )
    return places.repartition(*BITMAP).groupBy(*BITMAP).agg(F.bitmap_construct_agg("place").alias("patients"))


def update_report(spark: SparkSession, store: ClinicStore, touched: DataFrame, batch_id: int) -> None:
    """Add the figures of a batch's documents to the stored bitmaps."""
    found = figure_patients(touched)
    bits = patient_bitmaps(found, number_patients(spark, store, found, batch_id))
    write_batch_partition(bits, f"{store.root}/monthly_patients", batch_id)


def monthly_report(spark: SparkSession, store: ClinicStore) -> DataFrame:
    """Distinct patients per month: ``Meses, indicated, treated, not_indicated, no_show``."""
    bits = read_table(spark, f"{store.root}/monthly_patients")
    names = [figure for figure, _, _ in FIGURES]
    if bits is None:
        return spark.createDataFrame([], "Meses string, " + ", ".join(f"{n} long" for n in names))
    # bitmaps take little room in a shuffle but 4 KB each in a task, so Spark would give a task too many
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = bits.repartition(tasks, *BITMAP).groupBy(*BITMAP).agg(F.bitmap_count(F.bitmap_or_agg("patients")).alias("n"))
    counts = [F.coalesce(F.sum(F.when(F.col("figure") == name, F.col("n"))), F.lit(0)).alias(name) for name in names]
    return buckets.groupBy("Meses").agg(*counts)


def keep_monthly_report(
    spark: SparkSession,
    landing_dir: str,
    store: ClinicStore,
    documents: DataFrame,
    origin: str = DEFAULT_ORIGIN,
    report: str = " ",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Fold every newly landed sheet into the documents and return the monthly report.

    A batch reads the documents of its own patients only. All their months are added again,
    which leaves the sets as they are where nothing is new.
    """
    seed_documents(spark, store, documents)
    if not path_exists(spark, f"{store.root}/monthly_patients/batch_id={SEED_BATCH}"):
        update_report(spark, store, documents, SEED_BATCH)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = archive_batch(batch, store.archive, batch_id)
        fold_batch(spark, store, documents, rows, batch_id, origin, report)
        held = read_documents(spark, store, documents.select(*DOCUMENT_COLUMNS).schema)
        update_report(spark, store, held.join(rows.select("CPF").distinct().hint("merge"), "CPF", "left_semi"), batch_id)

    ingest_landing(spark, landing_dir, SHEET_DDL, handle, store.checkpoint, max_files_per_trigger)
    return monthly_report(spark, store)
