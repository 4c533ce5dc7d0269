"""Load checks across domains: the latest loaded date per input source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.parsing import drop_date_text, parse_day_month_year
from tablework.jobs.common import feeds, table
from tablework.plans.clinic.clean import sheet_date_text
from tablework.plans.stock import loads as L
from tablework.sources.feeds import read_feed


def latest_date(df: DataFrame, date_col, source: str) -> DataFrame:
    return df.agg(F.max(date_col).alias("latest")).select(F.lit(source).alias("source"), "latest")


def table_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest loaded date per source, before deciding what to load next.

    Fact feeds report their latest delivery date; stock and prices their
    latest count or price date; clinic its latest valid visit or booking date.
    """
    source = feeds(tables_dir)
    parts = [
        latest_date(read_feed(spark, source, f).select("file_date"), drop_date_text("file_date"), f)
        for f in ("results", "lap_times", "pit_stops", "qualifying")
    ]
    landing = table(spark, tables_dir, "stock_landing")
    parts.append(latest_date(L.stock_rows(landing), F.col("DATA"), "stock"))
    parts.append(latest_date(L.load_prices(landing), F.col("DATA"), "prices"))
    sheets = table(spark, tables_dir, "clinic_sheets")
    parts.append(latest_date(sheets, parse_day_month_year(sheet_date_text()), "clinic"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
