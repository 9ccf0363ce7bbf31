"""Reference SQL (DuckDB dialect) for the lookup and promotion reports."""

from kedai.jobs.sales_sql import (CLEAN_MENU_CTE, CLEAN_PROMOTIONS_CTE, STAGED_CTES, TYPED_ORDER_LINES_CTE,
                                  _clean_orders_cte)

_LINES_MENU = "WITH " + TYPED_ORDER_LINES_CTE + "," + _clean_orders_cte("c", "ol") + "," + CLEAN_MENU_CTE + """,
staged_menu AS (
  SELECT * FROM menu_c
  QUALIFY row_number() OVER (PARTITION BY menu_id, effective_date ORDER BY line_no DESC) = 1
),
priced AS (
  SELECT c.line_no, c.order_id, c.menu_id, c.quantity, c.sales_date, m.effective_date, m.price, m.cogs
  FROM c LEFT JOIN staged_menu m ON c.menu_id = m.menu_id AND m.effective_date <= c.sales_date
  QUALIFY row_number() OVER (PARTITION BY c.line_no ORDER BY m.effective_date DESC NULLS LAST) = 1
)"""

ASOF_PRICE_JOIN_SQL = _LINES_MENU + """
SELECT line_no, order_id, menu_id, sales_date, effective_date, price, cogs FROM priced"""

UNPRICED_ORDER_LINES_SQL = _LINES_MENU + """
SELECT line_no, order_id, menu_id, sales_date,
       CASE WHEN menu_id IN (SELECT menu_id FROM staged_menu) THEN 'before_first_version' ELSE 'unknown_item' END AS reason
FROM priced WHERE effective_date IS NULL"""

ORDER_BASKET_SUMMARY_SQL = _LINES_MENU + """
SELECT order_id, min(sales_date) AS sales_date, CAST(count(*) AS INTEGER) AS n_items,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(price * quantity) AS BIGINT) AS basket_value,
       CAST(count(*) FILTER (WHERE price IS NULL) AS INTEGER) AS n_unpriced
FROM priced GROUP BY order_id"""

ORPHAN_ORDER_ITEMS_SQL = _LINES_MENU + """
SELECT line_no, order_id, menu_id FROM c WHERE menu_id NOT IN (SELECT menu_id FROM staged_menu)"""

PRICE_CHANGE_HISTORY_SQL = "WITH " + CLEAN_MENU_CTE + """,
staged_menu AS (
  SELECT * FROM menu_c
  QUALIFY row_number() OVER (PARTITION BY menu_id, effective_date ORDER BY line_no DESC) = 1
),
h AS (
  SELECT menu_id, effective_date, price,
         lag(effective_date) OVER (PARTITION BY menu_id ORDER BY effective_date) AS prev_effective_date,
         lag(price) OVER (PARTITION BY menu_id ORDER BY effective_date) AS prev_price
  FROM staged_menu WHERE effective_date IS NOT NULL
)
SELECT *, price - prev_price AS price_change,
       CASE WHEN prev_price <> 0 THEN 100.0 * CAST(price - prev_price AS DOUBLE) / CAST(prev_price AS DOUBLE) END AS pct_change
FROM h"""

PROMOTION_INTERVAL_JOIN_SQL = "WITH " + TYPED_ORDER_LINES_CTE + "," + _clean_orders_cte("c", "ol") + "," \
    + CLEAN_PROMOTIONS_CTE + """
SELECT c.line_no, c.sales_date, p.line_no AS promo_line_no, p.id, p.disc_value, p.max_disc
FROM c LEFT JOIN promo_c p ON c.sales_date BETWEEN p.start_date AND p.end_date"""

_COVERED = "WITH " + STAGED_CTES + """,
matched AS (
  SELECT o.order_id, o.menu_id, o.quantity, o.sales_date, m.effective_date, m.price
  FROM staged_orders o LEFT JOIN staged_menu m ON o.menu_id = m.menu_id AND m.effective_date <= o.sales_date
  QUALIFY row_number() OVER (PARTITION BY o.order_id, o.menu_id, o.sales_date ORDER BY m.effective_date DESC NULLS LAST) = 1
),
kept AS (
  SELECT * FROM matched
  QUALIFY row_number() OVER (PARTITION BY order_id, menu_id ORDER BY effective_date DESC NULLS LAST, sales_date DESC) = 1
),
cov AS (
  SELECT p.id, p.start_date, p.end_date, p.disc_value, p.max_disc, k.quantity, k.price
  FROM staged_promotions p JOIN kept k ON k.sales_date BETWEEN p.start_date AND p.end_date
)"""

PROMOTION_EFFECTIVENESS_SQL = _COVERED + """,
g AS (
  SELECT id, start_date, end_date, count(*) AS n_lines, sum(quantity) AS total_quantity,
         sum(CASE WHEN price IS NOT NULL THEN LEAST(disc_value * price, max_disc) ELSE 0 END * quantity) AS disc,
         sum(price * quantity) AS gross
  FROM cov GROUP BY ALL
)
SELECT p.id, p.start_date, p.end_date, CAST(coalesce(n_lines, 0) AS BIGINT) AS n_lines,
       CAST(coalesce(total_quantity, 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(disc, 0) AS DECIMAL(38,3)) AS discount_given,
       CAST(coalesce(gross, 0) AS BIGINT) AS gross_revenue,
       CAST(coalesce(gross, 0) - coalesce(disc, 0) AS DECIMAL(38,3)) AS net_revenue
FROM staged_promotions p LEFT JOIN g USING (id, start_date, end_date)"""

PROMOTION_CAP_BINDING_SQL = _COVERED + """,
g AS (
  SELECT id, start_date, end_date, count(*) AS n_priced, count(*) FILTER (WHERE disc_value * price > max_disc) AS n_capped
  FROM cov WHERE price IS NOT NULL GROUP BY ALL
)
SELECT p.id, p.start_date, p.end_date, CAST(coalesce(n_priced, 0) AS BIGINT) AS n_priced,
       CAST(coalesce(n_capped, 0) AS BIGINT) AS n_capped
FROM staged_promotions p LEFT JOIN g USING (id, start_date, end_date)"""

PROMOTION_CALENDAR_SQL = "WITH " + CLEAN_PROMOTIONS_CTE + """,
days AS (
  SELECT CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day, disc_value, max_disc
  FROM promo_c WHERE start_date <= end_date
)
SELECT day, CAST(count(*) AS INTEGER) AS n_promotions, max(disc_value) AS max_rate, min(max_disc) AS min_cap
FROM days GROUP BY day"""

PROMOTION_PERIODS_SQL = "WITH " + CLEAN_PROMOTIONS_CTE + """,
days AS (
  SELECT DISTINCT CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day
  FROM promo_c WHERE start_date <= end_date
),
isl AS (SELECT day, day - CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS grp FROM days),
per AS (SELECT min(day) AS period_start, max(day) AS period_end FROM isl GROUP BY grp)
SELECT period_start, period_end,
       CAST((SELECT count(*) FROM promo_c p WHERE p.start_date <= p.end_date
             AND p.start_date <= per.period_end AND p.end_date >= per.period_start) AS INTEGER) AS n_promotions
FROM per"""

OVERLAPPING_PROMOTIONS_SQL = "WITH " + CLEAN_PROMOTIONS_CTE + """
SELECT a.line_no AS a_line_no, b.line_no AS b_line_no, a.id AS a_id, b.id AS b_id,
       greatest(a.start_date, b.start_date) AS overlap_start, least(a.end_date, b.end_date) AS overlap_end,
       CAST(least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date) + 1 AS INTEGER) AS overlap_days
FROM promo_c a JOIN promo_c b ON a.line_no < b.line_no
WHERE a.start_date <= a.end_date AND b.start_date <= b.end_date
  AND greatest(a.start_date, b.start_date) <= least(a.end_date, b.end_date)"""

MULTI_DATE_ORDERS_SQL = "WITH " + TYPED_ORDER_LINES_CTE + """
SELECT order_id, CAST(count(DISTINCT sales_date) AS INTEGER) AS n_dates, min(sales_date) AS min_date,
       max(sales_date) AS max_date, arg_min(sales_date, line_no) AS first_line_date
FROM ol WHERE order_id IS NOT NULL AND sales_date IS NOT NULL
GROUP BY order_id HAVING count(DISTINCT sales_date) >= 2"""

MENU_NAME_VARIANTS_SQL = r"""
WITH m AS (
  SELECT menu_id, name, lower(regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS norm
  FROM menu_prices WHERE menu_id IS NOT NULL AND name IS NOT NULL
)
SELECT menu_id, CAST(count(DISTINCT name) AS INTEGER) AS n_raw_names, min(norm) AS normal_name
FROM m GROUP BY menu_id HAVING count(DISTINCT name) >= 2 AND count(DISTINCT norm) = 1"""

LANDING_LAG_HISTOGRAM_SQL = "WITH " + TYPED_ORDER_LINES_CTE + """
SELECT CAST(CAST(timezone('UTC', landed_at) AS DATE) - sales_date AS INTEGER) AS lag_days, count(*) AS n_lines
FROM ol WHERE sales_date IS NOT NULL GROUP BY 1"""

BATCH_QUALITY_TREND_SQL = "WITH " + TYPED_ORDER_LINES_CTE + """
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landed_date, count(*) AS n_rows,
       count(*) FILTER (WHERE order_id IS NULL) AS n_null_order_id,
       count(*) FILTER (WHERE menu_id IS NULL) AS n_null_menu_id,
       count(*) FILTER (WHERE quantity IS NULL) AS n_null_quantity,
       count(*) FILTER (WHERE sales_date IS NULL) AS n_null_sales_date,
       count(*) FILTER (WHERE quantity < 0) AS n_negative_quantity
FROM ol GROUP BY 1"""

CHECK_NOT_NULL_SQL = "SELECT line_no FROM order_lines WHERE order_id IS NULL"

CHECK_UNIQUE_SQL = """
SELECT menu_id AS unique_field, count(*) AS n_records FROM menu_prices
WHERE menu_id IS NOT NULL GROUP BY menu_id HAVING count(*) > 1"""
