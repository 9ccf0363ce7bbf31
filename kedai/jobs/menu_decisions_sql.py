"""Reference SQL (DuckDB dialect) for the menu reports, used by the tests."""

from kedai.jobs.sales_sql import CLEAN_MENU_CTE, TRANSACTION_CTES, TYPED_ORDER_LINES_CTE, _clean_orders_cte

_ITEMS = "WITH " + TRANSACTION_CTES + """,
items AS (
  SELECT CAST(date_trunc('month', sales_date) AS DATE) AS m, brand, menu_id, CAST(sum(quantity) AS BIGINT) AS u,
    CAST(sum(total_price_befdisc) AS BIGINT) AS g, sum(total_price_afdisc) AS n, sum(total_price_afdisc - total_cogs) AS profit
  FROM tx WHERE price_per_menu_befdisc IS NOT NULL GROUP BY ALL
)"""

MENU_ENGINEERING_CLASSES_SQL = _ITEMS + """,
judged AS (
  SELECT i.*, i.u * 10 * b.n >= 7 * b.u AS popular, i.profit * b.u >= b.profit * i.u AS profitable
  FROM items i JOIN (SELECT m, brand, count(*) AS n, CAST(sum(u) AS BIGINT) AS u, sum(profit) AS profit FROM items WHERE u > 0 GROUP BY ALL) b USING (m, brand)
  WHERE i.u > 0
)
SELECT CAST(year(m) AS INTEGER) AS "Year", CAST(month(m) AS INTEGER) AS "Month", brand, menu_id, u AS units,
  CAST(profit AS DECIMAL(38,3)) AS profit,
  CASE WHEN popular THEN if(profitable, 'star', 'plowhorse') ELSE if(profitable, 'puzzle', 'dog') END AS item_class
FROM judged"""

REVENUE_CHANGE_DRIVERS_SQL = _ITEMS + """,
sold AS (SELECT * FROM items WHERE u > 0),
months AS (SELECT CAST(unnest(generate_series(min(m) + INTERVAL 1 MONTH, max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM items),
new AS (SELECT months.m, brand, menu_id, u, g, n FROM months JOIN sold USING (m)),
old AS (SELECT months.m, brand, menu_id, u, g, n FROM months JOIN sold ON sold.m = months.m - INTERVAL 1 MONTH),
pairs AS (
  SELECT m, brand, new.u AS u1, old.u AS u0, new.g AS g1, old.g AS g0, new.n AS n1, old.n AS n0
  FROM new FULL JOIN old USING (m, brand, menu_id)
)
SELECT CAST(year(m) AS INTEGER) AS "Year", CAST(month(m) AS INTEGER) AS "Month", brand,
  CAST(sum(coalesce(n1, 0) - coalesce(n0, 0)) AS DECIMAL(38,3)) AS revenue_change,
  coalesce(sum((g1 / u1 - g0 / u0) * u1), 0) AS price_effect,
  coalesce(sum((u1 - u0) * (g0 / u0)), 0) AS volume_effect,
  CAST(coalesce(sum(g1) FILTER (u0 IS NULL), 0) AS BIGINT) AS new_item_effect,
  CAST(-coalesce(sum(g0) FILTER (u1 IS NULL), 0) AS BIGINT) AS dropped_item_effect,
  CAST(sum(coalesce(n1 - g1, 0) - coalesce(n0 - g0, 0)) AS DECIMAL(38,3)) AS discount_effect
FROM pairs GROUP BY m, brand"""

# The long way: one row for each day of every version.
PRICE_CHANGE_RESPONSE_SQL = "WITH " + ",".join([TYPED_ORDER_LINES_CTE, CLEAN_MENU_CTE, _clean_orders_cte("lines", "ol")]) + """,
menu AS (
  SELECT *, lag(effective_date) OVER (PARTITION BY menu_id ORDER BY effective_date) AS before FROM (
    SELECT * FROM menu_c QUALIFY row_number() OVER (PARTITION BY menu_id, effective_date ORDER BY line_no DESC) = 1)
),
days AS (SELECT CAST(unnest(generate_series(min(sales_date), max(sales_date), INTERVAL 1 DAY)) AS DATE) AS day FROM lines),
sold AS (SELECT menu_id, sales_date AS day, sum(quantity) AS units FROM lines GROUP BY ALL),
in_force AS (
  SELECT menu_id, day, max(effective_date) AS effective_date FROM days JOIN menu ON effective_date <= day GROUP BY ALL
),
rates AS (
  SELECT menu_id, effective_date, count(*) AS days, coalesce(sum(units), 0) / count(*) AS units
  FROM in_force LEFT JOIN sold USING (menu_id, day) GROUP BY ALL
)
SELECT m.menu_id, m.effective_date, p.price AS prev_price, m.price, b.days AS prev_days, a.days,
  b.units AS prev_units_per_day, a.units AS units_per_day,
  (p.price - p.cogs) * b.units AS prev_profit_per_day, (m.price - m.cogs) * a.units AS profit_per_day
FROM menu m JOIN menu p ON p.menu_id = m.menu_id AND p.effective_date = m.before AND p.price <> m.price
JOIN rates a ON a.menu_id = m.menu_id AND a.effective_date = m.effective_date
JOIN rates b ON b.menu_id = m.menu_id AND b.effective_date = m.before"""

ITEM_PAIR_AFFINITY_SQL = "WITH " + ",".join([TYPED_ORDER_LINES_CTE, _clean_orders_cte("lines", "ol")]) + """,
basket AS (SELECT DISTINCT order_id, menu_id FROM lines),
item AS (SELECT menu_id, count(*) AS n FROM basket GROUP BY menu_id),
pair AS (
  SELECT a.menu_id AS item_a, b.menu_id AS item_b, count(*) AS n
  FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.menu_id < b.menu_id GROUP BY ALL
)
SELECT item_a, item_b, pair.n AS n_orders, a.n AS n_orders_a, b.n AS n_orders_b, pair.n / a.n AS confidence_a_b, pair.n / b.n AS confidence_b_a,
  pair.n * (SELECT count(DISTINCT order_id) FROM basket) / (a.n * b.n) AS lift
FROM pair JOIN item a ON a.menu_id = item_a JOIN item b ON b.menu_id = item_b"""
