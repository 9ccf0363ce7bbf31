"""Reference SQL (DuckDB dialect) for the spreadsheet and ingest jobs."""

from kedai.jobs.sales_sql import TYPED_ORDER_LINES_CTE

_T = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _int(x: str) -> str:
    t = _T.format(x=x)
    return f"CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


def _sales_date(x: str) -> str:
    t = _T.format(x=x)
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({t}, '%Y/%m/%d') AS DATE) "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END")


def _iso_date(x: str) -> str:
    t = _T.format(x=x)
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END")


def _cell(name: str) -> str:
    return f"v[i][list_position(v[1], '{name}')]"


_GRID = """
g AS (
  SELECT fetch_id, spreadsheet_key, sheet_name, fetched_at,
         CAST(json_extract(payload, '$.values') AS VARCHAR[][]) AS v
  FROM sheet_grids WHERE http_status = 200
),
r AS (
  SELECT fetch_id, spreadsheet_key, sheet_name, fetched_at, v, i, CAST(i - 1 AS INTEGER) AS row_no
  FROM g, unnest(range(2, len(v) + 1)) AS t(i)
)"""

SCAN_SHEET_ORDERS_SQL = "WITH " + _GRID + f"""
SELECT fetch_id, row_no, {_int(_cell('order_id'))} AS order_id, {_int(_cell('menu_id'))} AS menu_id,
       {_int(_cell('quantity'))} AS quantity, {_sales_date(_cell('sales_date'))} AS sales_date
FROM r WHERE sheet_name = 'Order'"""

SCAN_SHEET_MENU_SQL = "WITH " + _GRID + f"""
SELECT fetch_id, row_no, {_int(_cell('menu_id'))} AS menu_id, {_cell('brand')} AS brand, {_cell('name')} AS name,
       {_int(_cell('price'))} AS price, {_int(_cell('cogs'))} AS cogs,
       {_iso_date(_cell('effective_date'))} AS effective_date
FROM r WHERE sheet_name = 'Menu'"""

SCAN_SHEET_GRID_LONG_SQL = "WITH " + _GRID + """
SELECT fetch_id, sheet_name, row_no, v[1][j] AS column_name, v[i][j] AS cell
FROM r, unnest(range(1, len(v[1]) + 1)) AS t2(j)"""

SHEET_SNAPSHOT_NEW_ROWS_SQL = "WITH " + _GRID + f""",
reads AS (
  SELECT fetch_id, coalesce(lag(greatest(len(v) - 1, 0)) OVER (PARTITION BY spreadsheet_key ORDER BY fetched_at, fetch_id), 0) AS prev_rows
  FROM g WHERE sheet_name = 'Order'
)
SELECT r.fetch_id, row_no, {_int(_cell('order_id'))} AS order_id, {_int(_cell('menu_id'))} AS menu_id,
       {_int(_cell('quantity'))} AS quantity, {_sales_date(_cell('sales_date'))} AS sales_date
FROM r JOIN reads USING (fetch_id) WHERE sheet_name = 'Order' AND row_no > prev_rows"""

JSON_RECORDS_ROUNDTRIP_SQL = "WITH " + TYPED_ORDER_LINES_CTE + """
SELECT line_no, order_id, menu_id, quantity, sales_date FROM ol"""

INGEST_SALES_TABLES_SQL = "WITH " + TYPED_ORDER_LINES_CTE + """
SELECT 'order' AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE sales_date IS NULL) AS n_null_dates FROM ol
UNION ALL
SELECT 'menu', count(*), count(*) FILTER (WHERE effective_date IS NULL) FROM menu_prices
UNION ALL
SELECT 'promotion', count(*), count(*) FILTER (WHERE start_date IS NULL) FROM promotions"""
