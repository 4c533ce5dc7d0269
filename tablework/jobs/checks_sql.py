"""Expected-output SQL (DuckDB dialect) for the load checks."""

from tablework.jobs.stock_sql import PRICES_CTE, STOCK_CTE

TABLE_FRESHNESS_SQL = "WITH " + STOCK_CTE + ", " + PRICES_CTE + """
SELECT 'results' AS source, max(try_strptime(file_date, '%Y-%m-%d'))::DATE AS latest FROM results
UNION ALL SELECT 'lap_times', max(try_strptime(file_date, '%Y-%m-%d'))::DATE FROM lap_times
UNION ALL SELECT 'pit_stops', max(try_strptime(file_date, '%Y-%m-%d'))::DATE FROM pit_stops
UNION ALL SELECT 'qualifying', max(try_strptime(file_date, '%Y-%m-%d'))::DATE FROM qualifying
UNION ALL SELECT 'stock', max(DATA) FROM stock
UNION ALL SELECT 'prices', max(DATA) FROM prices
UNION ALL SELECT 'clinic', max(CASE WHEN regexp_matches(d, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                               THEN CAST(try_strptime(d, '%d/%m/%Y') AS DATE) END)
FROM (SELECT CASE WHEN sheet = 'atendimento' THEN Data_Atendimento ELSE AGENDAMENTO END AS d FROM clinic_sheets)"""
