"""Joins the sales marts need and Spark lacks: as-of and point-in-interval.

The small side of each join is broadcast only after its row count is checked;
above the limit a shuffle join takes its place, keyed so that a hot item is spread
over its days.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window, functions as F

# Largest dimension side, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, known_small: bool | None = None) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    ``known_small`` is the caller's proof from a cheaper bound (for example the row
    count of the raw table the side is derived from); without it the side is counted.
    """
    if known_small is None:
        known_small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if known_small else df


def rows_at_most(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True if ``df`` has at most ``max_rows`` rows (a Parquet scan counts from its footers)."""
    return df.limit(max_rows + 1).count() <= max_rows


def validity_intervals(versions: DataFrame, key: str | Sequence[str], start: str, end_col: str = "_valid_to") -> DataFrame:
    """Give each version of ``key``, one column or several, an exclusive end: the start of its next version.

    Versions with a NULL start never hold and are dropped.
    """
    w = Window.partitionBy(key).orderBy(start)
    return versions.filter(F.col(start).isNotNull()).withColumn(end_col, F.lead(start).over(w))


def asof_join(lines: DataFrame, versions: DataFrame, key: str | Sequence[str], line_date: str, version_date: str,
              version_cols: Sequence[str], max_broadcast_rows: int = BROADCAST_MAX_ROWS,
              known_small: bool | None = None) -> DataFrame:
    """Left as-of join: each line gets the version of its ``key`` with the greatest
    ``version_date`` on or before ``line_date``. Unmatched lines keep NULL version columns.

    ``key`` is one column or several, none of them NULL where a version is to match.
    ``versions`` must hold one row per (key, version_date).
    """
    keys = [key] if isinstance(key, str) else list(key)
    iv = validity_intervals(versions.select(*keys, version_date, *version_cols), keys, version_date)
    iv = iv.withColumnsRenamed({k: f"_v_{k}" for k in keys})
    renamed = [f"_v_{k}" for k in keys]
    if known_small is None:
        known_small = rows_at_most(versions, max_broadcast_rows)
    cond = (F.col(line_date) >= F.col(version_date)) & (F.col("_valid_to").isNull() | (F.col(line_date) < F.col("_valid_to")))
    for k in keys:
        cond = (F.col(k) == F.col(f"_v_{k}")) & cond
    if known_small:
        return lines.join(F.broadcast(iv), cond, "left").drop(*renamed, "_valid_to")
    # Versions are looked up once per key and day; joining lines on both spreads a hot key over its days.
    found = lines.select(*keys, line_date).distinct().join(iv, cond).drop(*renamed, "_valid_to")
    return lines.join(found, [*keys, line_date], "left").select(*lines.columns, version_date, *version_cols)


def expand_days(ranges: DataFrame, start: str, end: str, day_col: str = "day") -> DataFrame:
    """One row per calendar day of each inclusive range. Reversed ranges give none."""
    return (ranges.filter(F.col(start) <= F.col(end))
                  .withColumn(day_col, F.explode(F.sequence(F.col(start), F.col(end)))))


def interval_join(lines: DataFrame, ranges: DataFrame, line_date: str, start: str, end: str,
                  range_cols: Sequence[str], max_broadcast_rows: int = BROADCAST_MAX_ROWS,
                  known_small: bool | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Left point-in-interval join: every (line, range) with start <= date <= end,
    and one row with NULL range columns for a line that no range covers. Ranges only
    cover lines with equal ``by`` columns, NULL matching NULL.

    Ranges are expanded to days so the join is an equi-join on the date.
    """
    days = expand_days(ranges.select(start, end, *range_cols, *[F.col(c).alias(f"_r_{c}") for c in by]), start, end, "_day").drop(start, end)
    days = bounded_broadcast(days, max_broadcast_rows, known_small)
    cond = F.col(line_date) == F.col("_day")
    for c in by:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_r_{c}"))
    return lines.join(days, cond, "left").drop("_day", *[f"_r_{c}" for c in by])
