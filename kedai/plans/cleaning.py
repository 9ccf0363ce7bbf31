"""Cleaning of the three sales tables, in the source's step order.

Deduplication runs before validation, so an invalid last row removes its valid
predecessor and is then dropped itself. Repeated order lines are discarded, never
summed. Source order is the ``line_no`` column.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import DataFrame, Window, functions as F

from kedai import schemas as S
from kedai.operators import rows
from kedai.operators.impute import fill_medians
from kedai.operators.ordered import fill_forward_global

SEQ = "line_no"
ORDER_OUT = ["line_no", "order_id", "menu_id", "quantity", "sales_date"]
MENU_OUT = ["line_no"] + S.MENU_COLUMNS
PROMO_OUT = ["line_no"] + S.PROMOTION_COLUMNS


def order_steps_isolate(n_lines: int) -> list[tuple[str, Callable[[DataFrame], DataFrame]]]:
    """Default order cleaning of ``n_lines`` lines as named steps, each applied to the previous result."""
    return [
        ("dedup", lambda d: rows.keep_last(d, S.ORDER_DEDUP_KEY, SEQ, n_lines)),
        ("missing_measures", lambda d: rows.drop_nulls(d, ["quantity", "sales_date"])),
        ("missing_keys", lambda d: rows.drop_nulls(d, ["order_id", "menu_id"])),
        ("negatives", lambda d: rows.drop_negatives(d, S.ORDER_NUMERIC)),
        ("align_dates", lambda d: rows.align_to_first(by_order(d, n_lines), "order_id", SEQ, "sales_date")),
    ]


def by_order(d: DataFrame, n_lines: int) -> DataFrame:
    """Hash-partition deduplicated lines by order, into tasks of a bounded share of ``n_lines`` lines.

    After dedup an order holds at most one row per item, so no order can be hot;
    every later per-order or per-line step (date alignment, staging keys, the
    latest version per line) then reuses this partitioning instead of shuffling.
    """
    return rows.partition_by(d, "order_id", n_lines)


def menu_steps_isolate(by: Sequence[str] = ()) -> list[tuple[str, Callable[[DataFrame], DataFrame]]]:
    return [
        ("dedup", lambda d: rows.keep_last(d, [*by, *S.MENU_DEDUP_KEY], SEQ)),
        ("missing_measures", lambda d: rows.drop_nulls(d, ["price", "cogs", "effective_date"])),
        ("missing_keys", lambda d: rows.drop_nulls(d, ["menu_id", "brand", "name"])),
        ("negatives", lambda d: rows.drop_negatives(d, S.MENU_NUMERIC)),
    ]


def promotion_steps(by: Sequence[str] = ()) -> list[tuple[str, Callable[[DataFrame], DataFrame]]]:
    return [
        ("dedup", lambda d: rows.keep_last(d, [*by, *S.PROMOTION_DEDUP_KEY], SEQ)),
        ("incomplete", lambda d: rows.drop_nulls(d, S.PROMOTION_COLUMNS)),
        ("negatives", lambda d: rows.drop_negatives(d, S.PROMOTION_NUMERIC)),
    ]


def run_steps(df: DataFrame, steps) -> DataFrame:
    for _, step in steps:
        df = step(df)
    return df


def clean_orders_isolate(lines: DataFrame) -> DataFrame:
    """Typed order lines -> cleaned lines (line_no, order_id, menu_id, quantity, sales_date)."""
    return run_steps(lines.select(*ORDER_OUT), order_steps_isolate(lines.count()))


def clean_menu_isolate(menu: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Default menu cleaning, of each value of the ``by`` columns on its own rows."""
    return run_steps(menu.select(*by, *MENU_OUT), menu_steps_isolate(by))


def clean_promotions(promotions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Promotion cleaning, of each value of the ``by`` columns on its own rows."""
    return run_steps(promotions.select(*by, *PROMO_OUT), promotion_steps(by))


def clean_orders_isolate_by(lines: DataFrame, batch_col: str, n_lines: int | None = None) -> DataFrame:
    """Default order cleaning applied to each ``batch_col`` value on its own rows only.

    Equivalent to cleaning every batch separately, done in one pass: the batch
    column joins the dedup key and the date-alignment group. ``n_lines`` is about how
    many lines there are; they are counted without it.
    """
    if n_lines is None:
        n_lines = lines.count()
    d = lines.select(*ORDER_OUT, batch_col)
    d = rows.keep_last(d, S.ORDER_DEDUP_KEY + [batch_col], SEQ, n_lines)
    d = rows.drop_nulls(d, ["quantity", "sales_date"])
    d = rows.drop_nulls(d, ["order_id", "menu_id"])
    d = by_order(rows.drop_negatives(d, S.ORDER_NUMERIC), n_lines)
    w = Window.partitionBy("order_id", batch_col)
    return d.withColumn("sales_date", F.min_by("sales_date", SEQ).over(w))


def clean_orders_fill(lines: DataFrame) -> DataFrame:
    """Imputing order cleaning: median quantity, dates filled within an order,
    then invalid rows dropped and dates aligned."""
    n_lines = lines.count()
    d = rows.keep_last(lines.select(*ORDER_OUT), S.ORDER_DEDUP_KEY, SEQ, n_lines)
    d = fill_medians(d, ["quantity"])
    d = rows.fill_forward_in_group(d, "order_id", SEQ, "sales_date")
    d = rows.drop_nulls(d, ["sales_date"])
    d = rows.drop_nulls(d, ["order_id", "menu_id"])
    d = by_order(rows.drop_negatives(d, S.ORDER_NUMERIC), n_lines)
    return rows.align_to_first(d, "order_id", SEQ, "sales_date")


def clean_menu_fill(menu: DataFrame) -> DataFrame:
    """Imputing menu cleaning: median price and cost, dates carried forward in
    source order across items, then invalid rows dropped."""
    d = rows.keep_last(menu.select(*MENU_OUT), S.MENU_DEDUP_KEY, SEQ)
    d = fill_medians(d, ["price", "cogs"])
    d = fill_forward_global(d, SEQ, "effective_date")
    d = rows.drop_nulls(d, ["menu_id", "brand", "name"])
    return rows.drop_negatives(d, S.MENU_NUMERIC)


def clean_orders(lines: DataFrame, missing: str = "isolate") -> DataFrame:
    """Order cleaning by policy: 'isolate' drops incomplete rows, anything else imputes."""
    return clean_orders_isolate(lines) if missing == "isolate" else clean_orders_fill(lines)


def clean_menu(menu: DataFrame, missing: str = "isolate") -> DataFrame:
    return clean_menu_isolate(menu) if missing == "isolate" else clean_menu_fill(menu)
