"""Expected-output SQL (DuckDB dialect) for the stock jobs over ``stock_landing``."""

_NUM = "CASE WHEN regexp_matches(trim({c}), '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN CAST(trim({c}) AS DOUBLE) END"
_INT = ("CASE WHEN regexp_matches(trim({c}), '^[+-]?[0-9]+(\\.[0-9]+)?$') "
        "THEN TRY_CAST(regexp_extract(trim({c}), '^([+-]?[0-9]+)', 1) AS INTEGER) END")
_DATE = ("CASE WHEN regexp_matches({c}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
         "THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END")


def _pairs(kind: str) -> str:
    q = _INT if kind == "int" else _INT + "::DOUBLE"
    parts = [
        f"SELECT {'file_name, ' if kind == 'file' else ''}NOME, {q.format(c=f'QTD{k}') if kind != 'file' else (_INT.format(c=f'QTD{k}') + '::DOUBLE')} AS QTD, "
        f"{_DATE.format(c=f'DATA{k}')} AS DATA, TIPO FROM stock_landing WHERE n_pairs >= {k}"
        for k in range(1, 6)
    ]
    return " UNION ALL ".join(parts)


PRICES_CTE = f"""prices AS (
    SELECT NOME, {_DATE.format(c='DATA')} AS DATA, {_NUM.format(c='valor_unidade')} AS valor_unidade
    FROM stock_landing WHERE starts_with(file_name, 'valor')
)"""

STOCK_CTE = f"""stock AS (
    {_pairs('double')}
    UNION ALL
    SELECT NOME, {_NUM.format(c='QTD')} AS QTD, {_DATE.format(c='DATA')} AS DATA, TIPO
    FROM stock_landing WHERE starts_with(file_name, 'contagem')
)"""

ROUTE_STOCK_FILES_SQL = """
SELECT file_name, CASE WHEN starts_with(file_name, 'valor') THEN 'prices' ELSE 'counts' END AS kind, count(*) AS rows
FROM stock_landing GROUP BY file_name"""

LOAD_STOCK_WIDE_SQL = _pairs("int")

LOAD_PRICES_SQL = "WITH " + PRICES_CTE + " SELECT * FROM prices"

LOAD_STOCK_LONG_SQL = f"""
SELECT NOME, {_NUM.format(c='QTD')} AS QTD, {_DATE.format(c='DATA')} AS DATA, TIPO
FROM stock_landing WHERE starts_with(file_name, 'contagem')"""

LATEST_PRICE_DATE_SQL = "WITH " + PRICES_CTE + " SELECT NOME, max(DATA) AS max_data FROM prices GROUP BY NOME"

STOCK_ITEMS_SQL = "WITH " + STOCK_CTE + """
SELECT DISTINCT NOME FROM stock WHERE NOME IS NOT NULL AND length(trim(NOME)) > 0 ORDER BY NOME"""

STOCK_ITEM_HISTORY_SQL = "WITH " + STOCK_CTE + ", " + PRICES_CTE + """,
item AS (SELECT min(NOME) AS NOME FROM stock WHERE NOME IS NOT NULL AND length(trim(NOME)) > 0)
SELECT s.NOME, s.QTD, s.DATA, s.TIPO, coalesce(p.valor_unidade, 0.0) AS valor_unidade
FROM stock s LEFT JOIN prices p ON s.NOME = p.NOME AND s.DATA = p.DATA
WHERE s.NOME = (SELECT NOME FROM item) AND s.QTD >= 0
ORDER BY s.DATA"""

_VALUE = "s.QTD * coalesce(p.valor_unidade, 0.0)"

STOCK_VALUE_BY_TYPE_SQL = "WITH " + STOCK_CTE + ", " + PRICES_CTE + f"""
SELECT s.TIPO, sum({_VALUE}) AS valor
FROM stock s LEFT JOIN prices p ON s.NOME = p.NOME AND s.DATA = p.DATA
WHERE s.QTD >= 0 AND s.DATA = (SELECT max(DATA) FROM stock)
GROUP BY s.TIPO ORDER BY s.TIPO"""

STOCK_VALUE_OVER_TIME_SQL = "WITH " + STOCK_CTE + ", " + PRICES_CTE + f"""
SELECT s.DATA, sum({_VALUE}) AS valor
FROM stock s LEFT JOIN prices p ON s.NOME = p.NOME AND s.DATA = p.DATA
WHERE s.QTD >= 0
GROUP BY s.DATA HAVING sum({_VALUE}) > 0 ORDER BY s.DATA"""

STOCK_QUANTITY_BY_TYPE_SQL = "WITH " + STOCK_CTE + """
SELECT TIPO, DATA, sum(QTD) AS QTD FROM stock WHERE QTD >= 0 GROUP BY TIPO, DATA ORDER BY TIPO, DATA"""

LOADED_PRICE_DATES_SQL = "WITH " + PRICES_CTE + """
SELECT DISTINCT DATA FROM prices
WHERE DATA IS NOT NULL AND strftime(DATA, '%Y-%m') = (SELECT strftime(max(DATA), '%Y-%m') FROM prices)
ORDER BY DATA"""

STOCK_RUN_OUT_SQL = "WITH " + STOCK_CTE + """,
levels AS (
    SELECT NOME, DATA, sum(QTD) AS level FROM stock WHERE trim(NOME) <> '' AND DATA IS NOT NULL AND QTD >= 0 GROUP BY NOME, DATA
),
falls AS (SELECT *, greatest(lag(level) OVER (PARTITION BY NOME ORDER BY DATA) - level, 0) AS used FROM levels),
items AS (
    SELECT NOME, max(DATA) AS last_date, arg_max(level, DATA) AS quantity,
           sum(used) / nullif(date_diff('day', min(DATA), max(DATA)), 0) AS daily_use
    FROM falls GROUP BY NOME
)
SELECT *, quantity / nullif(daily_use, 0) AS days_left FROM items"""
