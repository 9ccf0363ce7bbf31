"""Staged state of the three sales tables, as set-based merges.

These functions compute what the staging tables hold after applying cleaned
batches, without writing anything; the writers in ``kedai.sinks.staging`` use the
same merges and persist the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from kedai import schemas as S
from kedai.operators.upsert import merge, merge_keep_first
from kedai.operators.rows import keep_last
from kedai.plans.cleaning import clean_orders_isolate, clean_orders_isolate_by

# Orders staged by the first run landed before this instant (UTC); the second run
# stages the rest.
SECOND_RUN_FROM = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)

ORDER_VALUES = ["quantity"]
MENU_VALUES = ["brand", "name", "price", "cogs"]
PROMOTION_VALUES = ["disc_value", "max_disc"]


def landed_before(ts: dt.datetime) -> Column:
    return F.col("landed_at") < F.lit(ts.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")).cast("timestamp")


def order_runs(lines: DataFrame, split: dt.datetime = SECOND_RUN_FROM) -> tuple[DataFrame, DataFrame]:
    """Typed lines -> (run 1 cleaned batch, run 2 cleaned batch), each cleaned alone."""
    run1 = clean_orders_isolate(lines.filter(landed_before(split)))
    run2 = clean_orders_isolate(lines.filter(~landed_before(split)))
    return run1, run2


def stage_orders(target: DataFrame | None, batch: DataFrame, with_ids: bool = False) -> DataFrame:
    return merge(target, batch, S.ORDER_STAGING_KEY, ORDER_VALUES, "line_no",
                 id_col="id" if with_ids else None)


def staged_orders_two_runs(lines: DataFrame, split: dt.datetime = SECOND_RUN_FROM) -> DataFrame:
    """The staged order table's business columns after run 1 inserts and run 2 upserts.

    One pass: both runs are cleaned together with the run as an extra key, then per
    staging key the later run's row wins, which is what upserting run 2 into run 1
    leaves behind.
    """
    tagged = lines.withColumn("_run", F.when(landed_before(split), F.lit(1)).otherwise(F.lit(2)))
    cleaned = clean_orders_isolate_by(tagged, "_run")
    staged = keep_last(cleaned.select(*S.ORDER_STAGING_KEY, *ORDER_VALUES, "_run"), S.ORDER_STAGING_KEY, "_run")
    return staged.select(*S.ORDER_STAGING_KEY, *ORDER_VALUES)


def staged_menu(cleaned_menu: DataFrame, with_ids: bool = False) -> DataFrame:
    """Cleaned menu applied in source order to an empty table on (menu_id, effective_date)."""
    return merge(None, cleaned_menu, S.MENU_STAGING_KEY, MENU_VALUES, "line_no",
                 id_col="id" if with_ids else None)


def staged_promotions(cleaned_promotions: DataFrame) -> DataFrame:
    """Cleaned promotions applied to an empty table on (id, start_date, end_date)."""
    return merge(None, cleaned_promotions, S.PROMOTION_STAGING_KEY, PROMOTION_VALUES, "line_no")


def staged_promotions_by_id(cleaned_promotions: DataFrame) -> DataFrame:
    """Cleaned promotions upserted on id alone: first dates kept, rate and cap replaced."""
    return merge_keep_first(None, cleaned_promotions, S.PROMOTION_ID_KEY,
                            ["start_date", "end_date"], PROMOTION_VALUES, "line_no")
