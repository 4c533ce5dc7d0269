"""Expected-output SQL (DuckDB dialect) for the racing jobs whose output is fully
determined by the feeds. Each statement reads the feeds as tables named after
them and states what the matching job returns; tests compare the two.
"""

# Order inside a drop's (raceId, driverId) group: the lowest resultId, and among
# rows sharing it the least by every column in feed order, NULL first.
BATCH_ORDER = "resultId, constructorId NULLS FIRST, number NULLS FIRST, grid NULLS FIRST, position NULLS FIRST, positionText NULLS FIRST, positionOrder NULLS FIRST, points NULLS FIRST, laps NULLS FIRST, time NULLS FIRST, milliseconds NULLS FIRST, fastestLap NULLS FIRST, rank NULLS FIRST, fastestLapTime NULLS FIRST, fastestLapSpeed NULLS FIRST"

# One row per driver of a race in each drop.
PER_DRIVER = """SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY """ + BATCH_ORDER + """) AS rn
        FROM results) WHERE rn = 1"""
# A drop's batch: of these, one row per result id.
BATCH = """SELECT * EXCLUDE (place) FROM (
        SELECT *, row_number() OVER (PARTITION BY file_date, resultId, raceId ORDER BY driverId) AS place
        FROM (""" + PER_DRIVER + """)) WHERE place = 1"""

# Processed results after all drops: the latest drop wins per (resultId, raceId).
PROCESSED_RESULTS_CTE = """
batch AS (
    """ + BATCH + """
),
processed AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) AS rn
        FROM batch) WHERE rn = 1
)"""

RACE_RESULTS_CTE = PROCESSED_RESULTS_CTE + """,
rr AS (
    SELECT p.raceId AS race_id, r.year AS race_year, r.name AS race_name, c.location AS circuit_location,
           d.name.forename || ' ' || d.name.surname AS driver_name, d.number AS driver_number,
           d.nationality AS driver_nationality, k.name AS team, p.grid, p.fastestLap AS fastest_lap,
           p.time AS race_time, p.points, p.position, p.file_date
    FROM processed p
    JOIN races r ON p.raceId = r.raceId
    JOIN circuits c ON r.circuitId = c.circuitId
    JOIN drivers d ON p.driverId = d.driverId
    JOIN constructors k ON p.constructorId = k.constructorId
)"""

CALCULATED_CTE = """
batch AS (
    """ + BATCH + """
),
scored AS (
    SELECT r.year AS race_year, k.name AS team_name, b.driverId AS driver_id,
           d.name.forename || ' ' || d.name.surname AS driver_name, b.raceId AS race_id,
           b.position, CAST(trunc(b.points) AS INTEGER) AS points, 11 - b.position AS calculated_points,
           b.file_date
    FROM batch b
    JOIN drivers d ON b.driverId = d.driverId
    JOIN constructors k ON b.constructorId = k.constructorId
    JOIN races r ON b.raceId = r.raceId
    WHERE b.position BETWEEN 1 AND 10
),
calc AS (
    SELECT arg_min(race_year, file_date) AS race_year, arg_min(team_name, file_date) AS team_name, driver_id,
           arg_min(driver_name, file_date) AS driver_name, race_id,
           arg_max(position, file_date) AS position, arg_max(points, file_date) AS points,
           arg_max(calculated_points, file_date) AS calculated_points
    FROM scored GROUP BY driver_id, race_id
)"""


def _standings_sql(keys: str) -> str:
    return "WITH " + RACE_RESULTS_CTE + f"""
SELECT {keys}, CAST(sum(points) AS DOUBLE) AS total_points,
       count(*) FILTER (WHERE position = 1) AS wins,
       CAST(rank() OVER (PARTITION BY race_year
            ORDER BY sum(points) DESC NULLS LAST, count(*) FILTER (WHERE position = 1) DESC) AS INTEGER) AS rank
FROM rr GROUP BY {keys}"""


DRIVER_STANDINGS_SQL = _standings_sql("race_year, driver_name, driver_nationality")
DRIVER_TEAM_STANDINGS_SQL = _standings_sql("race_year, driver_name, driver_nationality, team")
CONSTRUCTOR_STANDINGS_SQL = _standings_sql("race_year, team")

DRIVER_SEASON_POINTS_SQL = "WITH " + RACE_RESULTS_CTE + """
SELECT race_year, driver_name, CAST(sum(points) AS DOUBLE) AS total_points,
       count(DISTINCT race_name) AS number_of_races
FROM rr GROUP BY race_year, driver_name"""

DRIVER_POINTS_RANK_SQL = "WITH " + RACE_RESULTS_CTE + """,
sp AS (
    SELECT race_year, driver_name, CAST(sum(points) AS DOUBLE) AS total_points,
           count(DISTINCT race_name) AS number_of_races
    FROM rr GROUP BY race_year, driver_name
)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST) AS INTEGER) AS driver_rank
FROM sp"""

SEASON_SUMMARY_SQL = "WITH " + RACE_RESULTS_CTE + """
SELECT count(*) AS results, count(DISTINCT race_name) AS races, CAST(sum(points) AS DOUBLE) AS total_points,
       max(points) AS max_points
FROM rr WHERE race_year = (SELECT max(race_year) FROM rr)"""

RACES_WITHOUT_RESULTS_SQL = "WITH " + PROCESSED_RESULTS_CTE + """
SELECT r.raceId AS race_id, r.year AS race_year, r.name
FROM races r WHERE NOT EXISTS (SELECT 1 FROM processed p WHERE p.raceId = r.raceId)"""


def _dominance_sql(group: str) -> str:
    return "WITH " + CALCULATED_CTE + f""",
career AS (
    SELECT {group}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
           avg(calculated_points) AS avg_points
    FROM calc GROUP BY {group}
)
SELECT * FROM career WHERE total_races >= (SELECT floor(max(total_races) / 2) FROM career)
ORDER BY avg_points DESC"""


DOMINANT_DRIVERS_SQL = _dominance_sql("driver_name")
DOMINANT_TEAMS_SQL = _dominance_sql("team_name")


def _trend_sql(group: str, k: int) -> str:
    return "WITH " + CALCULATED_CTE + f""",
career AS (
    SELECT {group}, count(*) AS total_races, avg(calculated_points) AS avg_points
    FROM calc GROUP BY {group}
),
kept AS (
    SELECT {group} FROM (
        SELECT {group}, rank() OVER (ORDER BY avg_points DESC) AS r FROM career
        WHERE total_races >= (SELECT floor(max(total_races) / 2) FROM career)) WHERE r <= {k}
)
SELECT race_year, {group}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM calc WHERE {group} IN (SELECT {group} FROM kept)
GROUP BY race_year, {group}
ORDER BY race_year, avg_points DESC"""


TOP_DRIVER_TREND_SQL = _trend_sql("driver_name", 10)
TOP_TEAM_TREND_SQL = _trend_sql("team_name", 5)

COMPARE_SEASONS_SQL = "WITH " + RACE_RESULTS_CTE + """,
st AS (
    SELECT race_year, driver_name, driver_nationality, team, CAST(sum(points) AS DOUBLE) AS total_points,
           CAST(rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST,
                count(*) FILTER (WHERE position = 1) DESC) AS INTEGER) AS rank
    FROM rr GROUP BY race_year, driver_name, driver_nationality, team
),
a AS (SELECT * FROM st WHERE race_year = (SELECT max(race_year) FROM st)),
b AS (SELECT * FROM st WHERE race_year = (SELECT max(race_year) FROM st) - 1)
SELECT a.driver_name AS driver_name_a, a.team AS team_a, a.total_points AS total_points_a, a.rank AS rank_a,
       b.driver_name AS driver_name_b, b.team AS team_b, b.total_points AS total_points_b, b.rank AS rank_b
FROM a FULL OUTER JOIN b ON a.driver_name = b.driver_name"""

DUPLICATE_RESULT_KEYS_SQL = """
SELECT raceId, driverId, count(*) AS n FROM results GROUP BY raceId, driverId HAVING count(*) > 1"""

FEED_ROWS_PER_DROP_SQL = """
SELECT 'results' AS feed, file_date, count(*) AS rows FROM results GROUP BY file_date
UNION ALL SELECT 'lap_times', file_date, count(*) FROM lap_times GROUP BY file_date
UNION ALL SELECT 'pit_stops', file_date, count(*) FROM pit_stops GROUP BY file_date
UNION ALL SELECT 'qualifying', file_date, count(*) FROM qualifying GROUP BY file_date"""

OVERWRITE_RESULT_PARTITIONS_SQL = """
WITH batch AS (
    """ + PER_DRIVER + """
),
latest AS (SELECT raceId, max(file_date) AS file_date FROM batch GROUP BY raceId)
SELECT b.resultId AS result_id, b.raceId AS race_id, b.driverId AS driver_id, b.position, b.points, b.file_date
FROM batch b JOIN latest l ON b.raceId = l.raceId AND b.file_date = l.file_date"""

ADOPT_PARQUET_SQL = "SELECT * FROM races"

_RESULT_COLS = "resultId AS result_id, raceId AS race_id, driverId AS driver_id, position"

RESCORE_TOP_TEN_SQL = "WITH " + PROCESSED_RESULTS_CTE + f"""
SELECT {_RESULT_COLS}, CASE WHEN position <= 10 THEN CAST(11 - position AS FLOAT) ELSE points END AS points
FROM processed"""

DELETE_LOW_FINISHERS_SQL = "WITH " + PROCESSED_RESULTS_CTE + f"""
SELECT {_RESULT_COLS}, points FROM processed WHERE position IS NULL OR position <= 10"""

REGISTER_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
    for t in ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying")
)


def _latest_fact_cte(feed: str, keys: str, least: str = "") -> str:
    """A fact feed after all drops: the latest drop per key, of different rows in it the ``least``."""
    return f"""{feed}_processed AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY file_date DESC{least}) AS rn
        FROM {feed}) WHERE rn = 1
)"""


FASTEST_LAPS_SQL = "WITH " + _latest_fact_cte("lap_times", "raceId, driverId, lap") + """,
best AS (
    SELECT raceId, arg_min(driverId, (milliseconds, driverId, lap)) AS driver_id,
           arg_min(lap, (milliseconds, driverId, lap)) AS lap,
           arg_min(time, (milliseconds, driverId, lap)) AS lap_time, min(milliseconds) AS milliseconds
    FROM lap_times_processed WHERE milliseconds IS NOT NULL GROUP BY raceId
)
SELECT b.raceId AS race_id, r.year AS race_year, r.name AS race_name, b.driver_id,
       d.name.forename || ' ' || d.name.surname AS driver_name, b.lap, b.lap_time, b.milliseconds
FROM best b JOIN races r ON b.raceId = r.raceId JOIN drivers d ON b.driver_id = d.driverId"""

PIT_STOP_SUMMARY_SQL = "WITH " + _latest_fact_cte(
    "pit_stops", "raceId, driverId, stop", ", lap NULLS FIRST, time NULLS FIRST, duration NULLS FIRST, milliseconds NULLS FIRST"
) + """
SELECT p.raceId AS race_id, r.year AS race_year, p.driverId AS driver_id,
       d.name.forename || ' ' || d.name.surname AS driver_name, count(*) AS stops,
       sum(p.milliseconds) AS total_ms, avg(p.milliseconds) AS mean_ms, max(p.milliseconds) AS longest_ms
FROM pit_stops_processed p JOIN races r ON p.raceId = r.raceId JOIN drivers d ON p.driverId = d.driverId
GROUP BY p.raceId, r.year, p.driverId, d.name.forename, d.name.surname"""

_FACT_KEYS = {
    "results": "resultId, raceId",
    "pit_stops": "raceId, driverId, stop",
    "lap_times": "raceId, driverId, lap",
    "qualifying": "qualifyId, raceId",
}
_DIMENSIONS = ("circuits", "races", "constructors", "drivers")


def _fact_rows(feed: str) -> str:
    """The rows a fact feed contributes per drop before its upsert (batch rule applied)."""
    if feed == "results":
        return f"({BATCH})"
    return f"(SELECT DISTINCT * FROM {feed})"


_LAST_DROP = "(SELECT max(file_date) FROM results)"

INGEST_DROP_SQL = " UNION ALL ".join(
    [f"SELECT '{d}' AS feed, (SELECT count(*) FROM {d}) AS rows_in, (SELECT count(*) FROM {d}) AS rows_after"
     for d in _DIMENSIONS]
    + [f"SELECT '{f}', (SELECT count(*) FROM {f} WHERE file_date = {_LAST_DROP}), "
       f"(SELECT count(*) FROM (SELECT DISTINCT {_FACT_KEYS[f]} FROM {_fact_rows(f)}))"
       for f in _FACT_KEYS]
)

REPLAY_DROPS_SQL = "WITH drops AS (SELECT DISTINCT file_date FROM (" + " UNION ALL ".join(
    f"SELECT file_date FROM {f}" for f in _FACT_KEYS) + ") WHERE file_date IS NOT NULL)\n" + " UNION ALL ".join(
    [f"SELECT d.file_date, '{dim}' AS feed, (SELECT count(*) FROM {dim}) AS rows_after FROM drops d"
     for dim in _DIMENSIONS]
    + [f"SELECT d.file_date, '{f}', (SELECT count(*) FROM (SELECT DISTINCT {_FACT_KEYS[f]} FROM {_fact_rows(f)} x "
       f"WHERE x.file_date <= d.file_date)) FROM drops d" for f in _FACT_KEYS]
)

RECONCILE_CALCULATED_RESULTS_SQL = "WITH " + CALCULATED_CTE + """,
drops AS (SELECT DISTINCT file_date FROM results),
first_seen AS (SELECT driver_id, race_id, min(file_date) AS first_drop FROM scored GROUP BY driver_id, race_id)
SELECT d.file_date,
       (SELECT count(*) FROM scored s WHERE s.file_date = d.file_date) AS batch_rows,
       (SELECT count(*) FROM first_seen f WHERE f.first_drop <= d.file_date) AS target_rows,
       (SELECT count(*) FROM scored s JOIN first_seen f USING (driver_id, race_id)
        WHERE s.file_date = d.file_date AND f.first_drop < d.file_date) AS updated_rows
FROM drops d"""

QUALIFYING_VS_RESULT_SQL = "WITH " + PROCESSED_RESULTS_CTE + ", " + _latest_fact_cte(
    "qualifying", "qualifyId, raceId") + """,
q AS (SELECT raceId, driverId, min(position) AS qualifying_position FROM qualifying_processed GROUP BY 1, 2)
SELECT p.raceId AS race_id, r.year AS race_year, p.driverId AS driver_id,
       d.name.forename || ' ' || d.name.surname AS driver_name, q.qualifying_position, p.grid, p.position,
       CASE WHEN p.grid > 0 AND p.position IS NOT NULL THEN p.grid - p.position END AS places_gained
FROM processed p LEFT JOIN q ON p.raceId = q.raceId AND p.driverId = q.driverId
JOIN races r ON p.raceId = r.raceId JOIN drivers d ON p.driverId = d.driverId"""

LAP_TIME_CONSISTENCY_SQL = "WITH " + _latest_fact_cte("lap_times", "raceId, driverId, lap") + """,
laps AS (
    SELECT r.year AS race_year, l.driverId AS driver_id, l.raceId, l.milliseconds,
           avg(l.milliseconds) OVER (PARTITION BY l.raceId, l.driverId) AS mean
    FROM lap_times_processed l JOIN races r ON l.raceId = r.raceId WHERE l.milliseconds IS NOT NULL
)
SELECT race_year, driver_id, any_value(d.name.forename || ' ' || d.name.surname) AS driver_name,
       count(DISTINCT l.raceId) AS races, count(*) AS laps,
       CASE WHEN count(*) > count(DISTINCT l.raceId)
            THEN sqrt(sum((milliseconds - mean) ** 2) / (count(*) - count(DISTINCT l.raceId))) END AS lap_spread
FROM laps l LEFT JOIN drivers d ON l.driver_id = d.driverId GROUP BY race_year, driver_id"""

LEADERS_BY_ROUND_SQL = "WITH " + PROCESSED_RESULTS_CTE + """,
seasons AS (SELECT r.year, r.round, p.driverId, p.points, p.position FROM processed p JOIN races r ON p.raceId = r.raceId),
totals AS (
    SELECT n.year, n.round, s.driverId, sum(s.points) AS points, count(*) FILTER (WHERE s.position = 1) AS wins
    FROM (SELECT DISTINCT year, round FROM seasons) n JOIN seasons s ON s.year = n.year AND s.round <= n.round
    GROUP BY n.year, n.round, s.driverId
),
ranked AS (SELECT *, rank() OVER (PARTITION BY year, round ORDER BY points DESC, wins DESC) AS place FROM totals)
SELECT t.year AS race_year, t.round, t.driverId AS driver_id, d.name.forename || ' ' || d.name.surname AS driver_name,
       t.points AS total_points, t.wins
FROM ranked t LEFT JOIN drivers d ON t.driverId = d.driverId WHERE place = 1"""

ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, '{column}' AS column_name, {column} AS id, count(*) AS rows FROM {feed} "
    f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {known} WHERE {column} IS NOT NULL) GROUP BY {column}"
    for feed, column, known in [
        ("races", "circuitId", "circuits"),
        *[(f, c, t) for f in ("results", "qualifying", "lap_times", "pit_stops")
          for c, t in (("raceId", "races"), ("driverId", "drivers"), ("constructorId", "constructors"))
          if c != "constructorId" or f in ("results", "qualifying")],
    ]
)

STANDINGS_CHANGES_SQL = "WITH " + PROCESSED_RESULTS_CTE + """,
drops AS (SELECT file_date AS upto, row_number() OVER (ORDER BY file_date) AS i FROM (SELECT DISTINCT file_date FROM results)),
states AS (
    SELECT * FROM (SELECT b.*, i, row_number() OVER (PARTITION BY i, resultId, raceId ORDER BY b.file_date DESC) AS rn
                   FROM batch b JOIN drops ON b.file_date <= upto) WHERE rn = 1
),
standing AS (
    SELECT i, r.year AS race_year, d.name.forename || ' ' || d.name.surname AS driver_name, d.nationality AS driver_nationality,
           CAST(sum(s.points) AS DOUBLE) AS points, count(*) FILTER (WHERE s.position = 1) AS wins
    FROM states s JOIN races r ON s.raceId = r.raceId JOIN circuits c ON r.circuitId = c.circuitId
    JOIN drivers d ON s.driverId = d.driverId JOIN constructors k ON s.constructorId = k.constructorId GROUP BY 1, 2, 3, 4
),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY i, race_year ORDER BY points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank FROM standing),
compared AS (
    SELECT coalesce(a.i, b.i + 1) AS i, coalesce(a.race_year, b.race_year) AS race_year,
           coalesce(a.driver_name, b.driver_name) AS driver_name, coalesce(a.driver_nationality, b.driver_nationality) AS driver_nationality,
           b.points AS points_before, a.points AS points_after, b.wins AS wins_before, a.wins AS wins_after,
           b.rank AS rank_before, a.rank AS rank_after
    FROM ranked a FULL JOIN ranked b ON a.i = b.i + 1 AND a.race_year = b.race_year
     AND a.driver_name IS NOT DISTINCT FROM b.driver_name AND a.driver_nationality IS NOT DISTINCT FROM b.driver_nationality
)
SELECT upto AS file_date, compared.* EXCLUDE (i) FROM compared JOIN drops USING (i)
WHERE i > 1 AND (points_before IS DISTINCT FROM points_after OR wins_before IS DISTINCT FROM wins_after
                 OR rank_before IS DISTINCT FROM rank_after)"""

SEASON_TABLES_SQL = "WITH " + RACE_RESULTS_CTE + """,
n AS (SELECT count(*) AS everything, count(*) FILTER (WHERE race_year = (SELECT max(race_year) FROM rr)) AS season FROM rr)
SELECT 'race_results_python' AS table_name, 'managed' AS kind, everything AS rows, true AS listed, everything AS rows_left FROM n
UNION ALL SELECT 'race_results_ext_py', 'external', everything, true, everything FROM n
UNION ALL SELECT 'race_results_sql', 'managed', season, false, 0 FROM n
UNION ALL SELECT 'race_results_ext_sql', 'external', season, false, season FROM n"""
