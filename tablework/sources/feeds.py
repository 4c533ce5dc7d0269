"""The eight racing feeds: declared schemas, merge keys and delivered layouts.

A feed can be read from two layouts:

* ``drops``: one folder per delivery date, ``<root>/<yyyy-MM-dd>/<file>``, with
  the feed in its delivered format (CSV with a header, headerless CSV parts,
  JSON lines or multi-line JSON). The drop date is stamped on every row.
* ``tables``: one Parquet table per feed, ``<root>/<feed>.parquet``, whose fact
  feeds carry the drop date in a ``file_date`` column. Reading one drop is a
  filter on that column, which Parquet pushes down to the scan.

Schemas are declared, never inferred: a field that does not parse becomes NULL.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.session import folder_names

DROP_COLUMN = "file_date"


@dataclass(frozen=True)
class FeedSpec:
    name: str
    ddl: str
    fact: bool
    file: str
    fmt: str
    options: dict = field(default_factory=dict)

    def columns(self) -> list[str]:
        return [part.strip().split(" ")[0] for part in self.ddl.split(",")]


CIRCUITS = FeedSpec(
    "circuits",
    "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
    "lat DOUBLE, lng DOUBLE, alt INT, url STRING",
    fact=False,
    file="circuits.csv",
    fmt="csv",
    options={"header": "true"},
)
RACES = FeedSpec(
    "races",
    "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, time STRING, url STRING",
    fact=False,
    file="races.csv",
    fmt="csv",
    options={"header": "true"},
)
CONSTRUCTORS = FeedSpec(
    "constructors",
    "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
    fact=False,
    file="constructors.json",
    fmt="json",
)
DRIVERS = FeedSpec(
    "drivers",
    "driverId BIGINT, driverRef STRING, number INT, code STRING, "
    "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING",
    fact=False,
    file="drivers.json",
    fmt="json",
)
RESULTS = FeedSpec(
    "results",
    "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, grid INT, "
    "position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, time STRING, "
    "milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, fastestLapSpeed FLOAT, statusId STRING",
    fact=True,
    file="results.json",
    fmt="json",
)
PIT_STOPS = FeedSpec(
    "pit_stops",
    "raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, milliseconds INT",
    fact=True,
    file="pit_stops.json",
    fmt="json",
    options={"multiLine": "true"},
)
LAP_TIMES = FeedSpec(
    "lap_times",
    "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT",
    fact=True,
    file="lap_times",
    fmt="csv",
)
QUALIFYING = FeedSpec(
    "qualifying",
    "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, position INT, "
    "q1 STRING, q2 STRING, q3 STRING",
    fact=True,
    file="qualifying",
    fmt="json",
    options={"multiLine": "true"},
)

FEEDS: dict[str, FeedSpec] = {
    s.name: s for s in (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
}
FEED_ORDER = list(FEEDS)
FACT_FEEDS = [n for n, s in FEEDS.items() if s.fact]


@dataclass(frozen=True)
class FeedSource:
    """Where the feeds are delivered: ``layout`` is ``tables`` or ``drops``."""

    root: str
    layout: str = "tables"

    def table_path(self, spec: FeedSpec) -> str:
        return f"{self.root.rstrip('/')}/{spec.name}.parquet"

    def drop_path(self, spec: FeedSpec, file_date: str) -> str:
        return f"{self.root.rstrip('/')}/{file_date}/{spec.file}"


def read_feed(spark: SparkSession, source: FeedSource, feed: str, file_date: str | None = None) -> DataFrame:
    """Read one feed with its declared schema.

    Fact feeds are restricted to the drop ``file_date`` (all drops when None) and
    keep a ``file_date`` column. Dimension feeds are read whole; when a drop date
    is given it is stamped as ``file_date``.
    """
    spec = FEEDS[feed]
    if source.layout == "tables":
        ddl = spec.ddl + (f", {DROP_COLUMN} STRING" if spec.fact else "")
        df = spark.read.schema(ddl).parquet(source.table_path(spec))
        if spec.fact and file_date is not None:
            df = df.filter(F.col(DROP_COLUMN) == F.lit(file_date))
        elif not spec.fact and file_date is not None:
            df = df.withColumn(DROP_COLUMN, F.lit(file_date))
        return df
    if source.layout == "drops":
        if file_date is None:
            raise ValueError("a drop date is needed to read the drops layout")
        reader = spark.read.schema(spec.ddl).options(**spec.options)
        path = source.drop_path(spec, file_date)
        df = reader.csv(path) if spec.fmt == "csv" else reader.json(path)
        return df.withColumn(DROP_COLUMN, F.lit(file_date))
    raise ValueError(f"unknown feed layout {source.layout!r}")


def drop_dates(spark: SparkSession, source: FeedSource, feeds: list[str] | None = None) -> DataFrame:
    """Distinct delivery dates present in the given fact feeds (all by default).

    Of tables only the ``file_date`` column is read, and the distinct is combined
    map-side. Delivered folders are named after their date; other folders are no deliveries.
    """
    if source.layout == "drops":
        dates = [(name,) for name in folder_names(spark, source.root) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", name)]
        return spark.createDataFrame(dates, f"{DROP_COLUMN} string")
    parts = [
        spark.read.schema(f"{DROP_COLUMN} STRING").parquet(source.table_path(FEEDS[n])).select(DROP_COLUMN)
        for n in (feeds or FACT_FEEDS)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col(DROP_COLUMN).isNotNull()).distinct()
