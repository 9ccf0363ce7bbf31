"""Reference SQL (DuckDB dialect) for the typing and cleaning jobs."""

from kedai.jobs.sales_sql import (CLEAN_MENU_CTE, CLEAN_PROMOTIONS_CTE, TYPED_ORDER_LINES_CTE,
                                  _clean_orders_cte)

CONFORM_ORDER_LINES_SQL = "WITH " + TYPED_ORDER_LINES_CTE + "\nSELECT * FROM ol"

CLEAN_ORDERS_ISOLATE_SQL = ("WITH " + TYPED_ORDER_LINES_CTE + "," + _clean_orders_cte("c", "ol")
                            + "\nSELECT line_no, order_id, menu_id, quantity, sales_date FROM c")

CLEAN_MENU_ISOLATE_SQL = "WITH " + CLEAN_MENU_CTE + """
SELECT line_no, menu_id, brand, name, price, cogs, effective_date FROM menu_c"""

CLEAN_PROMOTIONS_SQL = "WITH " + CLEAN_PROMOTIONS_CTE + """
SELECT line_no, id, start_date, end_date, disc_value, max_disc FROM promo_c"""

# Upper median: non-NULL values sorted ascending, element floor(n/2) (0-based).
CLEAN_ORDERS_FILL_SQL = "WITH " + TYPED_ORDER_LINES_CTE + """,
d AS (
  SELECT * FROM ol QUALIFY row_number() OVER (PARTITION BY order_id, menu_id ORDER BY line_no DESC) = 1
),
med AS (
  SELECT (list_sort(list(quantity) FILTER (WHERE quantity IS NOT NULL)))[count(quantity) // 2 + 1] AS mq FROM d
),
f AS (
  SELECT line_no, order_id, menu_id, coalesce(quantity, mq) AS quantity,
         CASE WHEN order_id IS NULL THEN sales_date
              ELSE last_value(sales_date IGNORE NULLS) OVER (PARTITION BY order_id ORDER BY line_no
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS sales_date
  FROM d, med
),
v AS (
  SELECT * FROM f WHERE sales_date IS NOT NULL AND order_id IS NOT NULL AND menu_id IS NOT NULL
    AND order_id >= 0 AND menu_id >= 0 AND coalesce(quantity >= 0, true)
)
SELECT line_no, order_id, menu_id, quantity,
       arg_min(sales_date, line_no) OVER (PARTITION BY order_id) AS sales_date
FROM v"""

CLEAN_MENU_FILL_SQL = """
WITH d AS (
  SELECT * FROM menu_prices
  QUALIFY row_number() OVER (PARTITION BY menu_id, brand, name, effective_date ORDER BY line_no DESC) = 1
),
med AS (
  SELECT (list_sort(list(price) FILTER (WHERE price IS NOT NULL)))[count(price) // 2 + 1] AS mp,
         (list_sort(list(cogs) FILTER (WHERE cogs IS NOT NULL)))[count(cogs) // 2 + 1] AS mc
  FROM d
),
f AS (
  SELECT line_no, menu_id, brand, name, coalesce(price, mp) AS price, coalesce(cogs, mc) AS cogs,
         last_value(effective_date IGNORE NULLS) OVER (ORDER BY line_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS effective_date
  FROM d, med
)
SELECT * FROM f
WHERE menu_id IS NOT NULL AND brand IS NOT NULL AND name IS NOT NULL
  AND menu_id >= 0 AND coalesce(price >= 0, true) AND coalesce(cogs >= 0, true)"""

DEDUP_EXACT_ROWS_SQL = "WITH " + TYPED_ORDER_LINES_CTE + """
SELECT min(line_no) AS line_no, order_id, menu_id, quantity, sales_date
FROM ol GROUP BY order_id, menu_id, quantity, sales_date"""

CLEANING_ROW_ACCOUNTING_SQL = "WITH " + TYPED_ORDER_LINES_CTE + "," + _clean_orders_cte("c", "ol") + "," \
    + CLEAN_MENU_CTE + "," + CLEAN_PROMOTIONS_CTE + """
SELECT * FROM (VALUES
  ('order', 0, 'input', (SELECT count(*) FROM ol)),
  ('order', 1, 'dedup', (SELECT count(*) FROM c_d)),
  ('order', 2, 'missing_measures', (SELECT count(*) FROM c_d WHERE quantity IS NOT NULL AND sales_date IS NOT NULL)),
  ('order', 3, 'missing_keys', (SELECT count(*) FROM c_d WHERE quantity IS NOT NULL AND sales_date IS NOT NULL
                                AND order_id IS NOT NULL AND menu_id IS NOT NULL)),
  ('order', 4, 'negatives', (SELECT count(*) FROM c_v)),
  ('order', 5, 'align_dates', (SELECT count(*) FROM c)),
  ('menu', 0, 'input', (SELECT count(*) FROM menu_prices)),
  ('menu', 1, 'dedup', (SELECT count(*) FROM menu_d)),
  ('menu', 2, 'missing_measures', (SELECT count(*) FROM menu_d WHERE price IS NOT NULL AND cogs IS NOT NULL
                                   AND effective_date IS NOT NULL)),
  ('menu', 3, 'missing_keys', (SELECT count(*) FROM menu_d WHERE price IS NOT NULL AND cogs IS NOT NULL
                               AND effective_date IS NOT NULL AND menu_id IS NOT NULL AND brand IS NOT NULL
                               AND name IS NOT NULL)),
  ('menu', 4, 'negatives', (SELECT count(*) FROM menu_c)),
  ('promotion', 0, 'input', (SELECT count(*) FROM promotions)),
  ('promotion', 1, 'dedup', (SELECT count(*) FROM promo_d)),
  ('promotion', 2, 'incomplete', (SELECT count(*) FROM promo_d WHERE id IS NOT NULL AND start_date IS NOT NULL
                                  AND end_date IS NOT NULL AND disc_value IS NOT NULL AND max_disc IS NOT NULL)),
  ('promotion', 3, 'negatives', (SELECT count(*) FROM promo_c))
) AS t(table_name, step_no, step_name, rows_out)"""
