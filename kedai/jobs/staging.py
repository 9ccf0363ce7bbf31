"""Staging jobs: create the staging tables, upsert cleaned batches, audit and export.

Staged orders are partitioned by sale month, so a batch rewrites only the months
it touches; menu and promotion tables are small dimensions kept whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from kedai import schemas as S
from kedai.functions.dates import utc_day
from kedai.operators.upsert import change_actions, last_per_key, merge, merge_keep_first
from kedai.plans import cleaning, staging as plans
from kedai.session import new_job_dir
from kedai.sinks.files import read_indexed_csv, write_indexed_csv
from kedai.sinks.staging import StagingInterrupted, StagingTable
from kedai.sources import tables

STAGED_ORDERS = T.StructType([T.StructField("id", T.LongType())] + [
    f for f in S.ORDER_LINES.fields if f.name in S.ORDER_COLUMNS])
STAGED_MENU = T.StructType([T.StructField("id", T.LongType())] + [
    f for f in S.MENU_PRICES.fields if f.name in S.MENU_COLUMNS])
STAGED_PROMOTIONS = T.StructType([f for f in S.PROMOTIONS.fields if f.name in S.PROMOTION_COLUMNS])


class StagingDatabase:
    """The three staging tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.orders = StagingTable(spark, f"{self.root}/orders", STAGED_ORDERS,
                                   lambda: F.date_format(F.col("sales_date"), "yyyy-MM"))
        self.menu = StagingTable(spark, f"{self.root}/menu", STAGED_MENU)
        self.promotions = StagingTable(spark, f"{self.root}/promotions", STAGED_PROMOTIONS)

    def tables(self) -> dict[str, StagingTable]:
        return {"order": self.orders, "menu": self.menu, "promotion": self.promotions}

    def create_if_absent(self) -> dict[str, bool]:
        return {name: t.create_if_absent() for name, t in self.tables().items()}


def order_merge(seq: str):
    def run(target, batch, max_id):
        return merge(target, batch, S.ORDER_STAGING_KEY, plans.ORDER_VALUES, seq, id_col="id", id_start=max_id)
    return run


def menu_merge(target, batch, max_id):
    return merge(target, batch, S.MENU_STAGING_KEY, plans.MENU_VALUES, "line_no", id_col="id", id_start=max_id)


def promotion_merge(target, batch, _max_id):
    return merge(target, batch, S.PROMOTION_STAGING_KEY, plans.PROMOTION_VALUES, "line_no")


def promotion_merge_by_id(target, batch, _max_id):
    return merge_keep_first(target, batch, S.PROMOTION_ID_KEY, ["start_date", "end_date"],
                            plans.PROMOTION_VALUES, "line_no")


def _db(spark: SparkSession, root: str | None) -> StagingDatabase:
    db = StagingDatabase(spark, root or new_job_dir(spark, "staging"))
    db.create_if_absent()
    return db


def stage_two_order_runs(spark: SparkSession, tables_dir: str, db: StagingDatabase):
    """Run 1 inserts lines landed before 2023 (cleaned alone); run 2 upserts the rest."""
    run1, run2 = plans.order_runs(tables.order_lines(spark, tables_dir))
    first = db.orders.commit_merge(run1, order_merge("line_no"))
    db.orders.commit_merge(run2, order_merge("line_no"))
    return first, run2


def stage_orders_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The staged order table after run 1 inserts and run 2 upserts its cleaned lines."""
    db = _db(spark, root)
    stage_two_order_runs(spark, tables_dir, db)
    return db.orders.current()


def read_staged_orders(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The staged order table's business columns, without the surrogate id."""
    return stage_orders_upsert(spark, tables_dir, root).select(*S.ORDER_COLUMNS)


def assign_staging_ids(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Staged keys with their surrogate id and the run that inserted them."""
    db = _db(spark, root)
    first, _ = stage_two_order_runs(spark, tables_dir, db)
    after_run1 = db.orders._read_paths(sorted(first.parts.values())).select(
        *S.ORDER_STAGING_KEY, F.lit(1).alias("_r1"))
    final = db.orders.current()
    j = final.join(after_run1, S.ORDER_STAGING_KEY, "left")
    return j.select(*S.ORDER_STAGING_KEY, F.coalesce("_r1", F.lit(2)).cast("int").alias("first_run"), "id")


def staging_upsert_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What run 2 does to each key of its cleaned batch: insert, update or unchanged."""
    run1, run2 = plans.order_runs(tables.order_lines(spark, tables_dir))
    staged1 = plans.stage_orders(None, run1)
    batch = last_per_key(run2, S.ORDER_STAGING_KEY, plans.ORDER_VALUES, "line_no")
    return change_actions(staged1, batch, S.ORDER_STAGING_KEY, "quantity")


def stage_menu_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The staged menu after upserting cleaned versions on (menu_id, effective_date)."""
    db = _db(spark, root)
    menu = cleaning.clean_menu_isolate(tables.menu_prices(spark, tables_dir))
    db.menu.commit_merge(menu, menu_merge)
    return db.menu.current()


def stage_promotions_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The staged promotions after upserting cleaned rows on (id, start_date, end_date)."""
    db = _db(spark, root)
    promos = cleaning.clean_promotions(tables.promotions(spark, tables_dir))
    db.promotions.commit_merge(promos, promotion_merge, id_col=None)
    return db.promotions.current()


def stage_promotions_upsert_by_id(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Promotions upserted on id alone: first dates kept, rate and cap replaced."""
    db = StagingDatabase(spark, root or new_job_dir(spark, "staging-by-id"))
    db.create_if_absent()
    promos = cleaning.clean_promotions(tables.promotions(spark, tables_dir))
    db.promotions.commit_merge(promos, promotion_merge_by_id, id_col=None)
    return db.promotions.current()


def export_staged_promotions_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Staged promotions as headered CSV with an unnamed 0-based row index; read back."""
    staged = plans.staged_promotions(cleaning.clean_promotions(tables.promotions(spark, tables_dir)))
    path = path or new_job_dir(spark, "promotions-csv")
    write_indexed_csv(staged.select(*S.PROMOTION_COLUMNS), path, S.PROMOTION_STAGING_KEY)
    schema = T.StructType([T.StructField("row_index", T.LongType())] + list(STAGED_PROMOTIONS.fields))
    return read_indexed_csv(spark, path, schema)


# -- batch-by-batch staging of orders per load day -------------------------------

DAYS_PER_COMMIT = 120


def _utc_midnight(d: dt.date) -> F.Column:
    return F.lit(f"{d.isoformat()}T00:00:00Z").cast("timestamp")


def stage_order_days(spark: SparkSession, lines: DataFrame, table: StagingTable,
                     days_per_commit: int = DAYS_PER_COMMIT, max_commits: int | None = None,
                     before_commit=None, on_commit=None) -> int:
    """Stage typed order lines one UTC load day at a time, resuming after the last committed day.

    Each day is cleaned on its own rows, then upserted in day order; a commit
    carries ``days_per_commit`` consecutive days and records them, so a rerun
    skips committed days. ``before_commit(folder)`` runs between writing and committing,
    ``on_commit(cleaned_batch)`` after each commit.
    Returns the number of commits made.
    """
    table.create_if_absent()
    day_col = utc_day(F.col("landed_at"))
    days = sorted(r[0] for r in lines.select(day_col.alias("d")).distinct().collect())
    done = table.committed_batches()
    last = max(done) if done else None
    pending = [d for d in days if last is None or d.isoformat() > last]
    made = 0
    for i in range(0, len(pending), days_per_commit):
        if max_commits is not None and made >= max_commits:
            break
        chunk = pending[i:i + days_per_commit]
        batch = lines.filter((F.col("landed_at") >= _utc_midnight(chunk[0]))
                             & (F.col("landed_at") < _utc_midnight(chunk[-1] + dt.timedelta(days=1))))
        cleaned = cleaning.clean_orders_isolate_by(batch.withColumn("_day", day_col), "_day")
        table.commit_merge(cleaned, order_merge("_day"), batches=[d.isoformat() for d in chunk],
                           before_commit=before_commit)
        if on_commit is not None:
            on_commit(cleaned)
        made += 1
    return made


def incremental_stage_orders(spark: SparkSession, tables_dir: str, root: str | None = None,
                             days_per_commit: int = DAYS_PER_COMMIT) -> DataFrame:
    """The staged order table after staging every load day in order."""
    db = _db(spark, root)
    stage_order_days(spark, tables.order_lines(spark, tables_dir), db.orders, days_per_commit)
    return db.orders.current()


def resume_staging_after_stop(spark: SparkSession, tables_dir: str, root: str | None = None,
                              days_per_commit: int = DAYS_PER_COMMIT, stop_after: int = 2) -> DataFrame:
    """Stage some load days, stop during the next write, restart, and finish.

    The stopped write leaves a version folder without a commit record; the
    restart ignores it and resumes after the last committed day.
    """
    def stop(folder: str) -> None:
        raise StagingInterrupted(f"stopped after writing {folder}, before its commit record")

    db = _db(spark, root)
    lines = tables.order_lines(spark, tables_dir)
    stage_order_days(spark, lines, db.orders, days_per_commit, max_commits=stop_after)
    try:
        stage_order_days(spark, lines, db.orders, days_per_commit, max_commits=1, before_commit=stop)
    except StagingInterrupted:
        pass
    stage_order_days(spark, lines, db.orders, days_per_commit)
    return db.orders.current()
