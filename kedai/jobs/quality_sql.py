"""Reference SQL (DuckDB dialect) for the quality jobs."""

from kedai.jobs.sales_sql import TYPED_ORDER_LINES_CTE

_TABLES = {
    "order": ("ol", ["order_id", "menu_id", "quantity", "sales_date"], ["order_id", "menu_id", "quantity"],
              ["order_id", "menu_id", "sales_date"]),
    "menu": ("menu_prices", ["menu_id", "brand", "name", "price", "cogs", "effective_date"],
             ["menu_id", "price", "cogs"], ["menu_id", "brand", "name", "effective_date"]),
    "promotion": ("promotions", ["id", "start_date", "end_date", "disc_value", "max_disc"],
                  ["id", "disc_value", "max_disc"], ["start_date", "end_date", "disc_value", "max_disc"]),
}


def _stats(src: str, numeric: list[str]) -> str:
    cols = ", ".join(f"avg(CAST({c} AS DOUBLE)) AS {c}_m, stddev_pop(CAST({c} AS DOUBLE)) AS {c}_s" for c in numeric)
    return f"(SELECT {cols} FROM {src})"


def _outlier(c: str, alias: str = "st") -> str:
    return f"coalesce({alias}.{c}_s > 0 AND abs((CAST({c} AS DOUBLE) - {alias}.{c}_m) / {alias}.{c}_s) > 3, false)"


def _report_table(name: str) -> str:
    src, data, numeric, key = _TABLES[name]
    parts = [f"SELECT 'duplicate' AS check_name, '{','.join(key)}' AS column_name, 'WARNING' AS severity, "
             f"(SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM {src} "
             f"GROUP BY {', '.join(key)})) AS n_rows"]
    for c in data:
        parts.append(f"SELECT 'missing', '{c}', 'WARNING', (SELECT count(*) FROM {src} WHERE {c} IS NULL)")
    for c in numeric:
        parts.append(f"SELECT 'negative', '{c}', 'ERROR', (SELECT count(*) FROM {src} WHERE {c} < 0)")
    for c in numeric:
        parts.append(f"SELECT 'outlier', '{c}', 'INFO', (SELECT count(*) FROM {src}, {_stats(src, numeric)} st "
                     f"WHERE {_outlier(c)})")
    body = "\n  UNION ALL ".join(parts)
    return (f"SELECT '{name}' AS table_name, check_name, column_name, severity, CAST(n_rows AS BIGINT) AS n_rows, "
            f"100.0 * n_rows / (SELECT count(*) FROM {src}) AS pct FROM (\n  {body}\n) WHERE n_rows > 0")


QUALITY_REPORT_SQL = "WITH " + TYPED_ORDER_LINES_CTE + "\n" + "\nUNION ALL\n".join(
    _report_table(n) for n in ["order", "menu", "promotion"])


def _flagged(name: str) -> str:
    src, data, numeric, _ = _TABLES[name]
    conds = [f"{c} IS NULL" for c in data] + [f"coalesce({c} < 0, false)" for c in numeric] \
        + [_outlier(c) for c in numeric]
    return (f"SELECT '{name}' AS table_name, line_no FROM {src}, {_stats(src, numeric)} st WHERE "
            + " OR ".join(conds))


QUARANTINE_FLAGGED_ROWS_SQL = "WITH " + TYPED_ORDER_LINES_CTE + "\n" + "\nUNION ALL\n".join(
    _flagged(n) for n in ["order", "menu", "promotion"])

OUTLIER_ROWS_SQL = "WITH " + TYPED_ORDER_LINES_CTE + ",\nst AS " + _stats("ol", ["order_id", "menu_id", "quantity"]) \
    + "\n" + "\nUNION ALL\n".join(
        f"SELECT line_no, '{c}' AS column_name, {c} AS value, (CAST({c} AS DOUBLE) - st.{c}_m) / st.{c}_s AS z_score "
        f"FROM ol, st WHERE {_outlier(c)}" for c in ["order_id", "menu_id", "quantity"])

_PASSENGER_COLS = ["Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]


def _passenger_missing(c: str) -> str:
    return f"({c} IS NULL OR isnan(CAST({c} AS DOUBLE)))"


PROFILE_PASSENGERS_SQL = "WITH p AS (SELECT * FROM passengers),\nst AS (SELECT " + ", ".join(
    f"avg(CASE WHEN NOT {_passenger_missing(c)} THEN CAST({c} AS DOUBLE) END) AS {c}_m, "
    f"stddev_pop(CASE WHEN NOT {_passenger_missing(c)} THEN CAST({c} AS DOUBLE) END) AS {c}_s"
    for c in _PASSENGER_COLS) + " FROM p)\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_passenger_missing(c)}) AS n_missing, "
    f"count(*) FILTER (WHERE {c} < 0) AS n_negative, "
    f"count(*) FILTER (WHERE NOT {_passenger_missing(c)} AND {_outlier(c)}) AS n_outliers, "
    f"100.0 * count(*) FILTER (WHERE {_passenger_missing(c)}) / count(*) AS pct_missing FROM p, st"
    for c in _PASSENGER_COLS)
