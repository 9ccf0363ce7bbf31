"""Reference SQL (DuckDB dialect) for the staging jobs' business columns."""

from kedai.jobs.sales_sql import (CLEAN_PROMOTIONS_CTE, DAILY_SALES_TREND_SQL, STAGED_CTES, STAGED_ORDERS_TWO_RUNS,
                                  TYPED_ORDER_LINES_CTE)

READ_STAGED_ORDERS_SQL = "WITH " + STAGED_CTES + """
SELECT order_id, menu_id, quantity, sales_date FROM staged_orders"""

STAGED_MENU_COLUMNS_SQL = "WITH " + STAGED_CTES + """
SELECT menu_id, brand, name, price, cogs, effective_date FROM staged_menu"""

STAGE_PROMOTIONS_UPSERT_SQL = "WITH " + STAGED_CTES + """
SELECT id, start_date, end_date, disc_value, max_disc FROM staged_promotions"""

STAGE_PROMOTIONS_UPSERT_BY_ID_SQL = "WITH " + CLEAN_PROMOTIONS_CTE + """
SELECT id, arg_min(start_date, line_no) AS start_date, arg_min(end_date, line_no) AS end_date,
       arg_max(disc_value, line_no) AS disc_value, arg_max(max_disc, line_no) AS max_disc
FROM promo_c GROUP BY id"""

STAGING_UPSERT_CHANGES_SQL = "WITH " + STAGED_CTES + """,
s1 AS (SELECT order_id, menu_id, sales_date, quantity FROM run1)
SELECT r.order_id, r.menu_id, r.sales_date,
       CASE WHEN s1.order_id IS NULL THEN 'insert' WHEN s1.quantity = r.quantity THEN 'unchanged' ELSE 'update' END AS action,
       s1.quantity AS old_quantity, r.quantity AS new_quantity
FROM run2 r LEFT JOIN s1 ON r.order_id = s1.order_id AND r.menu_id = s1.menu_id AND r.sales_date = s1.sales_date"""

# Every UTC load day cleaned alone; per staging key the latest day's quantity wins.
INCREMENTAL_STAGED_ORDERS_CTE = """
b AS (SELECT *, CAST(timezone('UTC', landed_at) AS DATE) AS day FROM ol),
d AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY day, order_id, menu_id ORDER BY line_no DESC) = 1),
v AS (SELECT * FROM d WHERE quantity IS NOT NULL AND sales_date IS NOT NULL AND order_id IS NOT NULL
      AND menu_id IS NOT NULL AND order_id >= 0 AND menu_id >= 0 AND quantity >= 0),
c AS (SELECT day, order_id, menu_id, quantity, arg_min(sales_date, line_no) OVER (PARTITION BY day, order_id) AS sales_date FROM v),
staged_orders AS (
  SELECT order_id, menu_id, sales_date, arg_max(quantity, day) AS quantity FROM c GROUP BY order_id, menu_id, sales_date
)"""

INCREMENTAL_STAGED_ORDERS_SQL = "WITH " + TYPED_ORDER_LINES_CTE + "," + INCREMENTAL_STAGED_ORDERS_CTE + """
SELECT order_id, menu_id, quantity, sales_date FROM staged_orders"""

# The daily mart when the priced lines read the orders staged load day by load day.
STREAM_DAILY_SALES_SQL = DAILY_SALES_TREND_SQL.replace(STAGED_ORDERS_TWO_RUNS, INCREMENTAL_STAGED_ORDERS_CTE)
