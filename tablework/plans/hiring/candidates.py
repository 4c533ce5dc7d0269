"""Hiring: the candidate file and the hire counts reported from it.

A candidate is a hire when their code score reaches ``min_code`` (7 by
default); a NULL score is never a hire. An interview threshold is available but
off by default, since the reports count on the code score alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CANDIDATE_DDL = (
    "First_Name STRING, Last_Name STRING, Email STRING, Application_Date DATE, Country STRING, YOE INT, "
    "Seniority STRING, Technology STRING, CodeScore DOUBLE, InterviewScore DOUBLE"
)


def read_candidates(spark: SparkSession, path: str) -> DataFrame:
    """The ``;``-separated candidate file with a header, typed by the fixed schema.

    Cells that do not parse as their column's type become NULL.
    """
    return (
        spark.read.schema(CANDIDATE_DDL)
        .option("header", "true")
        .option("sep", ";")
        .option("mode", "PERMISSIVE")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def store_candidates(candidates: DataFrame, path: str) -> None:
    candidates.write.mode("overwrite").parquet(path)


def hires(candidates: DataFrame, min_code: float = 7, min_interview: float | None = None) -> DataFrame:
    cond = F.coalesce(F.col("CodeScore") >= F.lit(min_code), F.lit(False))
    if min_interview is not None:
        cond = cond & F.coalesce(F.col("InterviewScore") >= F.lit(min_interview), F.lit(False))
    return candidates.filter(cond)


def hires_by_technology(candidates: DataFrame, min_code: float = 7) -> DataFrame:
    """Hires per technology with each one's percentage of all hires.

    The share divides by a window total over the aggregated technologies only.
    """
    counts = hires(candidates, min_code).groupBy("Technology").agg(F.count(F.lit(1)).alias("Amount"))
    total = F.sum("Amount").over(Window.partitionBy())
    return counts.withColumn("Share", F.lit(100.0) * F.col("Amount") / total).orderBy("Technology")


def hires_by_year(candidates: DataFrame, min_code: float = 7) -> DataFrame:
    year = F.substring(F.col("Application_Date").cast("string"), 1, 4).alias("Year")
    return hires(candidates, min_code).groupBy(year).agg(F.count(F.lit(1)).alias("Amount")).orderBy("Year")


def hires_by_experience(candidates: DataFrame, min_code: float = 7) -> DataFrame:
    """Hires per years of experience, reported under the name Seniority."""
    out = hires(candidates, min_code).groupBy(F.col("YOE").alias("Seniority")).agg(
        F.count(F.lit(1)).alias("Amount")
    )
    return out.orderBy(F.col("Seniority").desc())
