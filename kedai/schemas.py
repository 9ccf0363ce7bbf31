"""Declared schemas of the raw sales tables, their typed forms and the staging tables."""

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
D = T.DateType()
TS = T.TimestampType()
RATE = T.DecimalType(5, 3)

# Landed order lines: sales_date is still text in two formats.
RAW_ORDER_LINES = T.StructType([
    T.StructField("line_no", L), T.StructField("landed_at", TS),
    T.StructField("order_id", L), T.StructField("menu_id", L),
    T.StructField("quantity", L), T.StructField("sales_date", S),
])

# Order lines after typing (conform_order_lines).
ORDER_LINES = T.StructType([
    T.StructField("line_no", L), T.StructField("landed_at", TS),
    T.StructField("order_id", L), T.StructField("menu_id", L),
    T.StructField("quantity", L), T.StructField("sales_date", D),
])

MENU_PRICES = T.StructType([
    T.StructField("line_no", L), T.StructField("menu_id", L),
    T.StructField("brand", S), T.StructField("name", S),
    T.StructField("price", L), T.StructField("cogs", L),
    T.StructField("effective_date", D),
])

PROMOTIONS = T.StructType([
    T.StructField("line_no", L), T.StructField("id", L),
    T.StructField("start_date", D), T.StructField("end_date", D),
    T.StructField("disc_value", RATE), T.StructField("max_disc", L),
])

PASSENGERS = T.StructType([
    T.StructField("PassengerId", L), T.StructField("Survived", L),
    T.StructField("Pclass", L), T.StructField("Name", S),
    T.StructField("Sex", S), T.StructField("Age", T.DoubleType()),
    T.StructField("SibSp", L), T.StructField("Parch", L),
    T.StructField("Ticket", S), T.StructField("Fare", T.DoubleType()),
    T.StructField("Cabin", S), T.StructField("Embarked", S),
])

SHEET_GRIDS = T.StructType([
    T.StructField("fetch_id", L), T.StructField("spreadsheet_key", S),
    T.StructField("sheet_name", S), T.StructField("fetched_at", TS),
    T.StructField("http_status", L), T.StructField("payload", S),
])

# Business columns of each sales table, in staging order.
ORDER_COLUMNS = ["order_id", "menu_id", "quantity", "sales_date"]
MENU_COLUMNS = ["menu_id", "brand", "name", "price", "cogs", "effective_date"]
PROMOTION_COLUMNS = ["id", "start_date", "end_date", "disc_value", "max_disc"]

# Numeric business columns, checked for negatives and outliers.
ORDER_NUMERIC = ["order_id", "menu_id", "quantity"]
MENU_NUMERIC = ["menu_id", "price", "cogs"]
PROMOTION_NUMERIC = ["id", "disc_value", "max_disc"]

# Keys of the three stages that deduplicate or merge rows.
ORDER_DUPLICATE_KEY = ["order_id", "menu_id", "sales_date"]
MENU_DUPLICATE_KEY = ["menu_id", "brand", "name", "effective_date"]
PROMOTION_DUPLICATE_KEY = ["start_date", "end_date", "disc_value", "max_disc"]

ORDER_DEDUP_KEY = ["order_id", "menu_id"]
MENU_DEDUP_KEY = ["menu_id", "brand", "name", "effective_date"]
PROMOTION_DEDUP_KEY = ["start_date", "end_date"]

ORDER_STAGING_KEY = ["order_id", "menu_id", "sales_date"]
MENU_STAGING_KEY = ["menu_id", "effective_date"]
PROMOTION_STAGING_KEY = ["id", "start_date", "end_date"]
PROMOTION_ID_KEY = ["id"]

# The six numeric passenger columns kept by the imputation flow, in output order.
PASSENGER_NUMERIC = ["Age", "Fare", "Parch", "Pclass", "SibSp", "Survived"]
