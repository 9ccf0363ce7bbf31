"""Priced order lines (the transaction mart).

Each staged order line takes the newest menu version dated on or before its sale,
one line is kept per (order, item), and the line is paired with every promotion
covering its sale day. Overlapping promotions therefore repeat a line; this is the
published behaviour and the marts count such lines once per promotion.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from kedai.functions.money import MONEY, capped_discount
from kedai.operators.joins import asof_join, interval_join, rows_at_most

VERSION_COLS = ["brand", "name", "price", "cogs"]

TRANSACTION_COLUMNS = [
    "order_id", "menu_id", "quantity", "sales_date", "brand", "name",
    "price_per_menu_befdisc", "price_per_menu_afdisc", "disc_value", "cogs_per_menu",
    "total_cogs", "total_price_befdisc", "total_price_afdisc",
]


def attach_versions(orders: DataFrame, menu: DataFrame, keep_cols=("line_no",),
                    menu_small: bool | None = None) -> DataFrame:
    """As-of join of order lines to menu versions on menu_id and sale date.

    ``menu_small`` says the menu is proven small enough to broadcast (None: count it).
    """
    cols = [c for c in keep_cols if c in orders.columns]
    base = orders.select(*cols, "order_id", "menu_id", "quantity", "sales_date")
    return asof_join(base, menu, "menu_id", "sales_date", "effective_date", VERSION_COLS, known_small=menu_small)


def latest_version_per_item(priced: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One line per (order_id, menu_id): the newest matched version (unmatched last),
    then the latest sale date. An aggregation, so hot items are reduced per task."""
    rank = date_pair_rank(F.col("effective_date"), F.col("sales_date"))
    keys = [*by, "order_id", "menu_id"]
    rest = [c for c in priced.columns if c not in keys]
    kept = priced.groupBy(*keys).agg(
        *[F.max_by(F.col(c), rank).alias(c) for c in rest])
    return kept.select(*priced.columns)


def date_pair_rank(first: Column, second: Column) -> Column:
    """A bigint ordering rows by ``first`` (NULL lowest), then ``second``.

    Days are offset by 2^20 so any date between the years -900 and 4700 packs
    into 21 bits; a numeric rank keeps the aggregation hash-based.
    """
    off = 1 << 20
    hi = F.when(first.isNull(), F.lit(0)).otherwise(F.unix_date(first) + off + 1).cast("bigint")
    lo = F.coalesce(F.unix_date(second) + off, F.lit(0)).cast("bigint")
    return hi * F.lit(1 << 22) + lo


def versioned_lines(orders: DataFrame, menu: DataFrame, menu_small: bool | None = None,
                    by: Sequence[str] = ()) -> DataFrame:
    """Kept, version-matched lines before promotions are paired.

    Lines carry only the date of their version while one per item is chosen, so that
    aggregation stays hash-based; text and money are attached to the lines that are kept.
    """
    if menu_small is None:
        menu_small = rows_at_most(menu)
    lines = orders.select(*by, "order_id", "menu_id", "quantity", "sales_date")
    kept = latest_version_per_item(
        asof_join(lines, menu, [*by, "menu_id"], "sales_date", "effective_date", [], known_small=menu_small), by)
    versions = menu.select(*by, "menu_id", "effective_date", *VERSION_COLS)
    return kept.join(F.broadcast(versions) if menu_small else versions, [*by, "menu_id", "effective_date"], "left").select(
        *kept.columns, *VERSION_COLS)


def apply_promotions(lines: DataFrame, promotions: DataFrame, days_small: bool | None = None,
                     by: Sequence[str] = ()) -> DataFrame:
    """Pair lines with covering promotions and compute the discounted money columns."""
    promos = promotions.select(*by, "start_date", "end_date",
                               F.col("disc_value").alias("_rate"), F.col("max_disc").alias("_cap"),
                               F.lit(True).alias("_matched"))
    j = interval_join(lines, promos, "sales_date", "start_date", "end_date", ["_rate", "_cap", "_matched"],
                      known_small=days_small, by=by)
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    disc = capped_discount(F.col("price"), F.col("_rate"), F.col("_cap"), matched)
    after = (F.col("price") - disc).cast(MONEY)
    return j.select(
        *by, "order_id", "menu_id", "quantity", "sales_date", "brand", "name",
        F.col("price").alias("price_per_menu_befdisc"),
        after.alias("price_per_menu_afdisc"),
        disc.alias("disc_value"),
        F.col("cogs").alias("cogs_per_menu"),
        (F.col("cogs") * F.col("quantity")).alias("total_cogs"),
        (F.col("price") * F.col("quantity")).alias("total_price_befdisc"),
        (after * F.col("quantity")).cast(MONEY).alias("total_price_afdisc"),
    )


def daily_sales_transaction(orders: DataFrame, menu: DataFrame, promotions: DataFrame,
                            menu_small: bool | None = None, days_small: bool | None = None,
                            by: Sequence[str] = ()) -> DataFrame:
    """Staged orders, menu and promotions -> priced, discounted order lines.

    ``menu_small`` and ``days_small`` carry the caller's proof that the menu and the
    promotion days fit a broadcast; None counts them. Lines only meet versions and
    promotions with equal ``by`` columns, which the result starts with.
    """
    return apply_promotions(versioned_lines(orders, menu, menu_small, by), promotions, days_small, by)
