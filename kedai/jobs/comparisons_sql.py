"""Reference SQL (DuckDB dialect) for the comparison jobs, used by the tests.

Both statements take the long way: every day's first report is cleaned on its own copy of the
lines, and every item gets a row for each day of its span.
"""

from kedai.jobs.sales_sql import CLEAN_MENU_CTE, CLEAN_PROMOTIONS_CTE, TYPED_ORDER_LINES_CTE, _clean_orders_cte

DAILY_SALES_RESTATEMENT_SQL = "WITH " + ",".join([TYPED_ORDER_LINES_CTE, CLEAN_MENU_CTE, _clean_orders_cte("final", "ol")]) + """,
menu AS (
  SELECT * FROM menu_c QUALIFY row_number() OVER (PARTITION BY menu_id, effective_date ORDER BY line_no DESC) = 1
),
days AS (SELECT DISTINCT sales_date AS d FROM ol WHERE sales_date IS NOT NULL),
known AS (
  SELECT d, line_no, order_id, menu_id, quantity, sales_date
  FROM days JOIN ol ON landed_at < CAST(d + INTERVAL 2 DAY AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY d, order_id, menu_id ORDER BY line_no DESC) = 1
),
valid AS (
  SELECT d, line_no, order_id, menu_id, quantity, arg_min(sales_date, line_no) OVER (PARTITION BY d, order_id) AS sales_date
  FROM known WHERE order_id >= 0 AND menu_id >= 0 AND quantity >= 0 AND sales_date IS NOT NULL
),
both_states AS (
  SELECT 'first' AS state, menu_id, quantity, sales_date FROM valid WHERE sales_date = d
  UNION ALL SELECT 'final', menu_id, quantity, sales_date FROM final
),
priced AS (
  SELECT b.*, coalesce(quantity * (SELECT arg_max(price, effective_date) FROM menu m
                                   WHERE m.menu_id = b.menu_id AND effective_date <= sales_date), 0) AS revenue
  FROM both_states b
)
SELECT sales_date,
  count(*) FILTER (state = 'first') AS first_lines, count(*) FILTER (state = 'final') AS final_lines,
  CAST(coalesce(sum(quantity) FILTER (state = 'first'), 0) AS BIGINT) AS first_quantity,
  CAST(coalesce(sum(quantity) FILTER (state = 'final'), 0) AS BIGINT) AS final_quantity,
  CAST(coalesce(sum(revenue) FILTER (state = 'first'), 0) AS BIGINT) AS first_revenue,
  CAST(coalesce(sum(revenue) FILTER (state = 'final'), 0) AS BIGINT) AS final_revenue,
  CAST(coalesce(sum(revenue) FILTER (state = 'final'), 0) - coalesce(sum(revenue) FILTER (state = 'first'), 0) AS BIGINT) AS revenue_change
FROM priced GROUP BY sales_date"""

PROMOTION_UPLIFT_SQL = "WITH " + ",".join([TYPED_ORDER_LINES_CTE, CLEAN_PROMOTIONS_CTE, _clean_orders_cte("lines", "ol")]) + """,
spans AS (SELECT menu_id, min(sales_date) AS first, max(sales_date) AS last FROM lines GROUP BY menu_id),
days AS (
  SELECT menu_id, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM spans
),
sold AS (SELECT menu_id, sales_date AS day, sum(quantity) AS units FROM lines GROUP BY ALL),
promoted AS (SELECT DISTINCT CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day FROM promo_c),
per_day AS (
  SELECT menu_id, isodow(day) AS weekday, coalesce(units, 0) AS units, day IN (SELECT day FROM promoted) AS promo
  FROM days LEFT JOIN sold USING (menu_id, day)
),
base AS (SELECT menu_id, weekday, avg(units) AS usual FROM per_day WHERE NOT promo GROUP BY ALL),
compared AS (
  SELECT menu_id, count(*) AS promo_days, avg(units) AS promo_units_per_day, avg(usual) AS base_units_per_day
  FROM per_day JOIN base USING (menu_id, weekday) WHERE promo GROUP BY menu_id
)
SELECT menu_id, coalesce(promo_days, 0) AS promo_days, promo_units_per_day, base_units_per_day,
  CASE WHEN base_units_per_day <> 0 THEN promo_units_per_day / base_units_per_day END AS uplift_ratio
FROM spans LEFT JOIN compared USING (menu_id)"""
