"""Reference SQL (DuckDB dialect) for the passenger imputation job."""

_COLS = ["Age", "Fare", "Parch", "Pclass", "SibSp", "Survived"]


def _present(c: str) -> str:
    return f"CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN {c} END"


# Upper median per column: non-missing values sorted ascending, element floor(n/2) (0-based).
PASSENGER_MEDIAN_IMPUTE_SQL = "WITH med AS (SELECT " + ", ".join(
    f"(list_sort(list({_present(c)}) FILTER (WHERE {_present(c)} IS NOT NULL)))[count({_present(c)}) // 2 + 1] AS {c}_med"
    for c in _COLS) + " FROM passengers)\nSELECT CAST(row_number() OVER (ORDER BY PassengerId) - 1 AS BIGINT) AS row_index, " \
    + ", ".join(f"coalesce({_present(c)}, {c}_med) AS {c}" for c in _COLS) + "\nFROM passengers, med"
