"""Publishing the sales marts as named views, and the whole refresh run.

The priced lines are written once below the shared folder, the daily, weekly and
monthly marts are computed from those files and written beside them, and then all get a
catalog view, so reports of any session read them by name without repeating a join.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, functions as F

from kedai.jobs import quality
from kedai.jobs.sales import staged_tables
from kedai.jobs.staging import StagingDatabase, menu_merge, order_merge, promotion_merge
from kedai.plans import cleaning, marts, pricing
from kedai.session import new_job_dir
from kedai.sinks.files import append_findings, write_quarantine
from kedai.sources import tables

MART_VIEWS = ["daily_sales_transaction", "daily_sales_trend", "weekly_sales_trend",
              "weekly_sales_trend_by_year", "month_to_date_sales"]


def write_marts(spark: SparkSession, transactions: DataFrame, mart_dir: str) -> dict[str, str]:
    """Write a new version of all marts under ``mart_dir``, unseen by readers; returns each one's folder."""
    version = f"{mart_dir.rstrip('/')}/v={uuid.uuid4().hex[:12]}"
    paths = {name: f"{version}/{name}" for name in MART_VIEWS}
    transactions.write.parquet(paths["daily_sales_transaction"])
    tx = spark.read.parquet(paths["daily_sales_transaction"])
    for name in MART_VIEWS[1:]:
        getattr(marts, name)(tx).write.parquet(paths[name])
    return paths


def publish_written(spark: SparkSession, paths: dict[str, str], database: str = "default") -> dict[str, DataFrame]:
    """Point the marts' views in ``database``, which all sessions can read, at written folders."""
    for name, path in paths.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM parquet.`{path}`")
    return {name: spark.table(f"`{database}`.`{name}`") for name in paths}


def publish(spark: SparkSession, transactions: DataFrame, mart_dir: str, database: str = "default") -> dict[str, DataFrame]:
    """Write all marts under ``mart_dir``, then publish them together as views of ``database``."""
    return publish_written(spark, write_marts(spark, transactions, mart_dir), database)


def publish_marts(spark: SparkSession, tables_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Publish the four marts over the staged tables; returns (view_name, n_rows)."""
    publish(spark, pricing.daily_sales_transaction(*staged_tables(spark, tables_dir)),
            mart_dir or new_job_dir(spark, "marts"))
    counts = [(name, spark.table(name).count()) for name in MART_VIEWS]
    return spark.createDataFrame(counts, "view_name string, n_rows bigint")


def read_transaction_mart(spark: SparkSession, tables_dir: str, mart_dir: str | None = None) -> DataFrame:
    """The published priced-lines mart, read back by its name; no row limit."""
    publish(spark, pricing.daily_sales_transaction(*staged_tables(spark, tables_dir)),
            mart_dir or new_job_dir(spark, "marts"))
    return spark.table("daily_sales_transaction")


def build_aside(spark: SparkSession, tables_dir: str, missing: str, root: str) -> tuple[StagingDatabase, DataFrame]:
    """Clean the raw tables by policy and upsert them as one batch into the staging tables under ``root``.

    Returns these tables and the priced lines over them; nothing is published.
    """
    orders = cleaning.clean_orders(tables.order_lines(spark, tables_dir), missing)
    menu = cleaning.clean_menu(tables.menu_prices(spark, tables_dir), missing)
    promos = cleaning.clean_promotions(tables.promotions(spark, tables_dir))
    db = StagingDatabase(spark, f"{root}/staging")
    db.create_if_absent()
    db.orders.commit_merge(orders, order_merge("line_no"))
    db.menu.commit_merge(menu, menu_merge)
    db.promotions.commit_merge(promos, promotion_merge, id_col=None)
    return db, pricing.daily_sales_transaction(db.orders.current(), db.menu.current(), db.promotions.current())


MISSING_POLICIES_NOTE = "'isolate' drops incomplete rows; any other text imputes them"


def sales_mart_refresh(spark: SparkSession, tables_dir: str, missing: str = "isolate",
                       run_date: dt.date | None = None, root: str | None = None) -> DataFrame:
    """Raw tables to published marts in one run; returns the daily mart.

    Checks quality (findings appended, flagged rows quarantined for the run date),
    cleans by the ``missing`` policy, upserts all cleaned rows as one batch into
    the staging tables, prices the staged lines and publishes the marts. Rerunning
    with the same inputs leaves staging and marts unchanged.
    """
    if not isinstance(missing, str):
        raise ValueError(f"missing policy must be text: {MISSING_POLICIES_NOTE}")
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()
    if not isinstance(run_date, dt.date):
        raise ValueError("run_date must be a date")
    root = (root or new_job_dir(spark, "refresh")).rstrip("/")
    run_ts = dt.datetime.combine(run_date, dt.datetime.now(dt.timezone.utc).time(), dt.timezone.utc)

    typed = quality.typed_sales_tables(spark, tables_dir)
    append_findings(quality.quality_findings(typed), f"{root}/findings", run_ts)
    for name, flagged in quality.quarantine(typed).items():
        write_quarantine(flagged, f"{root}/quarantine", name, run_date)

    _, tx = build_aside(spark, tables_dir, missing, root)
    views = publish(spark, tx, f"{root}/marts")
    return views["daily_sales_trend"]


def missing_policy_impact(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Each day's revenue and units if incomplete rows are dropped, and if they are imputed.

    Both policies run from the same raw tables into staging tables of their own; published marts stay
    as they are. A day that only one of them has is NULL in the other's columns and 0 in the change.
    """
    root = (root or new_job_dir(spark, "policies")).rstrip("/")
    measures = {"gross_revenue": "gross_revenue_daily", "net_revenue": "total_price_afdisc", "quantity": "total_quantity"}

    def daily(missing: str) -> DataFrame:
        _, priced = build_aside(spark, tables_dir, missing, f"{root}/{missing}")
        return marts.daily_sales_trend(priced).select("sales_date", *(F.col(c).alias(f"{missing}_{m}") for m, c in measures.items()))

    def change(measure: str):
        fill, isolate = (F.coalesce(f"{missing}_{measure}", F.lit(0)) for missing in ("fill", "isolate"))
        return (fill - isolate).alias(f"{measure}_change")

    return daily("isolate").join(daily("fill"), "sales_date", "full").select(
        "sales_date", *(f"{missing}_{m}" for m in measures for missing in ("isolate", "fill")), change("gross_revenue"), change("quantity"))


#: Keys that no two rows of a relation may share before the marts are released.
UNIQUE_KEYS = {
    "order_staging": ["order_id", "menu_id", "sales_date"],
    "menu_staging": ["menu_id", "effective_date"],
    "promotion_staging": ["id", "start_date", "end_date"],
    "daily_sales_transaction": ["order_id", "menu_id"],
}


def marts_release_gate(spark: SparkSession, tables_dir: str, only_warn: Collection[tuple[str, str]] = (),
                       root: str | None = None, database: str = "default") -> DataFrame:
    """Build staging tables and marts aside, test them, and publish the marts only if the tests pass.

    Keys must be unique, and every staged order line needs a menu item. One row per test. Those named in
    ``only_warn``, as (relation, test), don't hold the release back. Without a release, readers of
    ``database`` keep the marts published before.
    """
    root = (root or new_job_dir(spark, "release")).rstrip("/")
    db, priced = build_aside(spark, tables_dir, "isolate", root)
    paths = write_marts(spark, priced, f"{root}/marts")
    relations = {"order_staging": db.orders.current(), "menu_staging": db.menu.current(), "promotion_staging": db.promotions.current(),
                 "daily_sales_transaction": spark.read.parquet(paths["daily_sales_transaction"])}
    failed = {(name, "unique", ",".join(keys)): relations[name].groupBy(*keys).count().where("count > 1").count()
              for name, keys in UNIQUE_KEYS.items()}
    orphans = relations["order_staging"].join(relations["menu_staging"].select("menu_id").distinct(), "menu_id", "left_anti")
    failed["order_staging", "relationships", "menu_id"] = orphans.count()
    released = all(n == 0 or test[:2] in set(only_warn) for test, n in failed.items())
    if released:
        publish_written(spark, paths, database)
    return spark.createDataFrame([(*test, n, n == 0, released) for test, n in failed.items()],
                                 "relation_name string, test_name string, column_names string, n_failed bigint, passed boolean, released boolean")
