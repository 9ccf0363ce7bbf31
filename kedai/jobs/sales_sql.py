"""Reference SQL (DuckDB dialect) for the sales jobs, used by the tests.

The statements read the landed tables as views named order_lines, menu_prices and
promotions and restate each job's rules in plain SQL: dedup by row_number over the
source position, as-of by join-then-rank and promotions by a BETWEEN join.
"""

# Typed order lines: text dates in year/month/day or year-month-day form.
TYPED_ORDER_LINES_CTE = r"""
ol AS (
  SELECT line_no, landed_at, order_id, menu_id, quantity,
    CASE
      WHEN regexp_full_match(t, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(t, '%Y/%m/%d') AS DATE)
      WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE)
    END AS sales_date
  FROM (SELECT *, regexp_replace(sales_date, '^\s+|\s+$', '', 'g') AS t FROM order_lines)
)"""


def _clean_orders_cte(name: str, source: str) -> str:
    """Default order cleaning of ``source`` as CTE ``name``."""
    return f"""
{name}_d AS (
  SELECT * FROM {source}
  QUALIFY row_number() OVER (PARTITION BY order_id, menu_id ORDER BY line_no DESC) = 1
),
{name}_v AS (
  SELECT * FROM {name}_d
  WHERE quantity IS NOT NULL AND sales_date IS NOT NULL AND order_id IS NOT NULL AND menu_id IS NOT NULL
    AND order_id >= 0 AND menu_id >= 0 AND quantity >= 0
),
{name} AS (
  SELECT line_no, order_id, menu_id, quantity,
         arg_min(sales_date, line_no) OVER (PARTITION BY order_id) AS sales_date
  FROM {name}_v
)"""


CLEAN_MENU_CTE = """
menu_d AS (
  SELECT * FROM menu_prices
  QUALIFY row_number() OVER (PARTITION BY menu_id, brand, name, effective_date ORDER BY line_no DESC) = 1
),
menu_c AS (
  SELECT * FROM menu_d
  WHERE price IS NOT NULL AND cogs IS NOT NULL AND effective_date IS NOT NULL
    AND menu_id IS NOT NULL AND brand IS NOT NULL AND name IS NOT NULL
    AND menu_id >= 0 AND price >= 0 AND cogs >= 0
)"""

CLEAN_PROMOTIONS_CTE = """
promo_d AS (
  SELECT * FROM promotions
  QUALIFY row_number() OVER (PARTITION BY start_date, end_date ORDER BY line_no DESC) = 1
),
promo_c AS (
  SELECT * FROM promo_d
  WHERE id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
    AND disc_value IS NOT NULL AND max_disc IS NOT NULL
    AND id >= 0 AND disc_value >= 0 AND max_disc >= 0
)"""

STAGED_ORDERS_TWO_RUNS = """
staged_orders AS (
  SELECT order_id, menu_id, sales_date, quantity FROM run2
  UNION ALL
  SELECT order_id, menu_id, sales_date, quantity FROM run1 r
  WHERE NOT EXISTS (SELECT 1 FROM run2 s WHERE s.order_id = r.order_id AND s.menu_id = r.menu_id
                    AND s.sales_date = r.sales_date)
)"""

# All cleaned lines staged as one batch.
STAGED_ORDERS_ONE_BATCH = _clean_orders_cte("allrun", "ol") + """,
staged_orders AS (SELECT order_id, menu_id, sales_date, quantity FROM allrun)"""

# Staged tables: two order runs split at 2023-01-01 UTC; menu and promotions in one batch.
STAGED_CTES = ",".join([
    TYPED_ORDER_LINES_CTE,
    "\nrun1_src AS (SELECT * FROM ol WHERE landed_at < TIMESTAMPTZ '2023-01-01 00:00:00+00')",
    "\nrun2_src AS (SELECT * FROM ol WHERE landed_at >= TIMESTAMPTZ '2023-01-01 00:00:00+00')",
    _clean_orders_cte("run1", "run1_src"),
    _clean_orders_cte("run2", "run2_src"),
    STAGED_ORDERS_TWO_RUNS,
    CLEAN_MENU_CTE,
    """
staged_menu AS (
  SELECT * FROM menu_c
  QUALIFY row_number() OVER (PARTITION BY menu_id, effective_date ORDER BY line_no DESC) = 1
)""",
    CLEAN_PROMOTIONS_CTE,
    """
staged_promotions AS (
  SELECT * FROM promo_c
  QUALIFY row_number() OVER (PARTITION BY id, start_date, end_date ORDER BY line_no DESC) = 1
)""",
])

TRANSACTION_CTES = STAGED_CTES + """,
matched AS (
  SELECT o.order_id, o.menu_id, o.quantity, o.sales_date, m.effective_date, m.brand, m.name, m.price, m.cogs
  FROM staged_orders o LEFT JOIN staged_menu m
    ON o.menu_id = m.menu_id AND m.effective_date <= o.sales_date
  QUALIFY row_number() OVER (PARTITION BY o.order_id, o.menu_id, o.sales_date
                             ORDER BY m.effective_date DESC NULLS LAST) = 1
),
kept AS (
  SELECT * FROM matched
  QUALIFY row_number() OVER (PARTITION BY order_id, menu_id
                             ORDER BY effective_date DESC NULLS LAST, sales_date DESC) = 1
),
disc AS (
  SELECT k.*, CAST(CASE WHEN p.start_date IS NOT NULL AND k.price IS NOT NULL
                        THEN LEAST(p.disc_value * k.price, p.max_disc) ELSE 0 END AS DECIMAL(38,3)) AS unit_disc
  FROM kept k LEFT JOIN staged_promotions p ON k.sales_date BETWEEN p.start_date AND p.end_date
),
tx AS (
  SELECT order_id, menu_id, quantity, sales_date, brand, name,
         price AS price_per_menu_befdisc,
         CAST(price - unit_disc AS DECIMAL(38,3)) AS price_per_menu_afdisc,
         unit_disc AS disc_value,
         cogs AS cogs_per_menu,
         cogs * quantity AS total_cogs,
         price * quantity AS total_price_befdisc,
         CAST((price - unit_disc) * quantity AS DECIMAL(38,3)) AS total_price_afdisc
  FROM disc
)"""

DAILY_SALES_TRANSACTION_SQL = "WITH " + TRANSACTION_CTES + "\nSELECT * FROM tx"


def _trend_sql(keys: str, key_names: str, gross: str, cogs: str, discount: str, net: str) -> str:
    return "WITH " + TRANSACTION_CTES + f""",
g AS (
  SELECT {keys}, CAST(SUM(total_price_befdisc) AS BIGINT) AS G, CAST(SUM(total_price_afdisc) AS DECIMAL(38,3)) AS N,
         CAST(SUM(total_cogs) AS BIGINT) AS C, CAST(SUM(quantity) AS BIGINT) AS U,
         CAST(SUM(disc_value) AS DECIMAL(38,3)) AS D
  FROM tx GROUP BY ALL
)
SELECT {key_names}, G AS {gross}, U AS total_quantity, C AS {cogs}, G - C AS total_profit_befdisc,
       CASE WHEN U <> 0 THEN CAST(G AS DOUBLE) / CAST(U AS DOUBLE) END AS avg_price_per_item_befdisc,
       CASE WHEN G <> 0 THEN CAST(G - C AS DOUBLE) / CAST(G AS DOUBLE) * 100 END AS avg_profit_margin_befdisc,
       D AS {discount}, N AS total_price_afdisc, CAST(N - C AS DECIMAL(38,3)) AS {net},
       CASE WHEN U <> 0 THEN CAST(N AS DOUBLE) / CAST(U AS DOUBLE) END AS avg_price_per_item_afdisc,
       CASE WHEN N <> 0 THEN CAST(N - C AS DOUBLE) / CAST(N AS DOUBLE) * 100 END AS avg_profit_margin_afdisc
FROM g ORDER BY {key_names}"""


DAILY_SALES_TREND_SQL = _trend_sql("sales_date", "sales_date", "gross_revenue_daily", "total_cogs_daily",
                                   "total_discount_daily", "net_profit_daily")

# Monday-based week: (day of year of the Monday on or before the date - 1) // 7 + 1.
_WEEK = "CAST((dayofyear(date_trunc('week', sales_date)) - 1) // 7 + 1 AS INTEGER)"
_WEEK_YEAR = "CAST(year(date_trunc('week', sales_date)) AS INTEGER)"

WEEKLY_SALES_TREND_SQL = _trend_sql(f"{_WEEK} AS week", "week", "gross_revenue_weekly",
                                    "total_cogs_weekly", "total_discount", "net_profit_weekly")

WEEKLY_SALES_TREND_BY_YEAR_SQL = _trend_sql(
    f"{_WEEK_YEAR} AS week_year, {_WEEK} AS week", "week_year, week", "gross_revenue_weekly",
    "total_cogs_weekly", "total_discount", "net_profit_weekly")

MONTH_TO_DATE_SALES_SQL = _trend_sql(
    "CAST(year(sales_date) AS INTEGER) AS Year, CAST(month(sales_date) AS INTEGER) AS Month", "Year, Month",
    "gross_revenue_monthly", "total_cogs_monthly", "total_discount", "net_profit_monthly")

BRAND_DAILY_SALES_SQL = "WITH " + TRANSACTION_CTES + """
SELECT sales_date, brand, CAST(SUM(total_price_befdisc) AS BIGINT) AS gross_revenue,
       CAST(SUM(total_price_afdisc) AS DECIMAL(38,3)) AS net_revenue, CAST(SUM(total_cogs) AS BIGINT) AS total_cogs,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity, CAST(SUM(disc_value) AS DECIMAL(38,3)) AS total_discount
FROM tx GROUP BY sales_date, brand"""

BRAND_MONTHLY_MARGIN_SQL = "WITH " + TRANSACTION_CTES + """,
g AS (
  SELECT CAST(year(sales_date) AS INTEGER) AS Year, CAST(month(sales_date) AS INTEGER) AS Month, brand,
         CAST(SUM(total_price_befdisc) AS BIGINT) AS gross_revenue,
         CAST(SUM(total_price_afdisc) AS DECIMAL(38,3)) AS net_revenue, CAST(SUM(total_cogs) AS BIGINT) AS total_cogs
  FROM tx WHERE brand IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN gross_revenue <> 0 THEN CAST(gross_revenue - total_cogs AS DOUBLE) / CAST(gross_revenue AS DOUBLE) * 100 END AS margin_befdisc,
       CASE WHEN net_revenue <> 0 THEN CAST(net_revenue - total_cogs AS DOUBLE) / CAST(net_revenue AS DOUBLE) * 100 END AS margin_afdisc
FROM g"""

MENU_ITEM_SALES_SQL = "WITH " + TRANSACTION_CTES + """
SELECT menu_id, COUNT(*) AS n_rows, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(total_price_befdisc) AS BIGINT) AS gross_revenue,
       CAST(SUM(total_price_afdisc) AS DECIMAL(38,3)) AS net_revenue, CAST(SUM(total_cogs) AS BIGINT) AS total_cogs
FROM tx GROUP BY menu_id"""

TOP_ITEMS_PER_MONTH_SQL = "WITH " + TRANSACTION_CTES + """,
g AS (
  SELECT CAST(year(sales_date) AS INTEGER) AS Year, CAST(month(sales_date) AS INTEGER) AS Month, menu_id,
         CAST(SUM(total_price_befdisc) AS BIGINT) AS gross_revenue
  FROM tx WHERE total_price_befdisc IS NOT NULL GROUP BY ALL
)
SELECT Year, Month, CAST(row_number() OVER (PARTITION BY Year, Month ORDER BY gross_revenue DESC, menu_id) AS INTEGER) AS rank,
       menu_id, gross_revenue
FROM g QUALIFY rank <= 10"""

RUNNING_MONTH_TO_DATE_SQL = "WITH " + TRANSACTION_CTES + """,
d AS (
  SELECT sales_date, CAST(SUM(total_price_befdisc) AS BIGINT) AS G, CAST(SUM(total_price_afdisc) AS DECIMAL(38,3)) AS N,
         CAST(SUM(quantity) AS BIGINT) AS U
  FROM tx GROUP BY sales_date
)
SELECT sales_date,
  CAST(SUM(G) OVER w AS BIGINT) AS mtd_gross_revenue,
  CAST(SUM(N) OVER w AS DECIMAL(38,3)) AS mtd_net_revenue,
  CAST(SUM(U) OVER w AS BIGINT) AS mtd_quantity
FROM d
WINDOW w AS (PARTITION BY year(sales_date), month(sales_date) ORDER BY sales_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


# The daily mart of a whole refresh, which stages every cleaned line as one batch.
SALES_MART_REFRESH_SQL = DAILY_SALES_TREND_SQL.replace(STAGED_ORDERS_TWO_RUNS, STAGED_ORDERS_ONE_BATCH)

WEEKLY_BRAND_SALES_SQL = "WITH " + TRANSACTION_CTES + f""",
g AS (
  SELECT {_WEEK_YEAR} AS week_year, {_WEEK} AS week, brand,
         CAST(SUM(total_price_befdisc) AS BIGINT) AS gross_revenue,
         CAST(SUM(total_price_afdisc) AS DECIMAL(38,3)) AS net_revenue, CAST(SUM(total_cogs) AS BIGINT) AS total_cogs,
         CAST(SUM(quantity) AS BIGINT) AS total_quantity, CAST(SUM(disc_value) AS DECIMAL(38,3)) AS total_discount
  FROM tx GROUP BY ALL
)
SELECT *, CASE WHEN gross_revenue <> 0 THEN CAST(gross_revenue - total_cogs AS DOUBLE) / CAST(gross_revenue AS DOUBLE) * 100 END AS margin_befdisc,
       CASE WHEN net_revenue <> 0 THEN CAST(net_revenue - total_cogs AS DOUBLE) / CAST(net_revenue AS DOUBLE) * 100 END AS margin_afdisc
FROM g"""
