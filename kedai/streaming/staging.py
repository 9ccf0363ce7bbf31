"""Streaming order staging by load day, with the daily mart kept current.

Arriving lines are buffered durably per micro-batch (a rerun of a batch
overwrites its own buffer folder). A load day is complete once a later day's line
has arrived; complete days are staged in order by the same job as batch staging,
whose commit log records them, so a restart never stages a day twice. After every
commit the daily mart rows of the affected sale days are recomputed. The mart's own log
records the load days it covers, so a restart after a stop between the two catches up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from kedai.functions.dates import utc_day
from kedai.jobs.staging import StagingDatabase, stage_order_days
from kedai.plans import marts, pricing
from kedai.sinks.staging import StagingTable
from kedai.streaming.orders import order_stream, run_to_end

DAILY_MART = T.StructType([
    T.StructField("sales_date", T.DateType()), T.StructField("gross_revenue_daily", T.LongType()),
    T.StructField("total_quantity", T.LongType()), T.StructField("total_cogs_daily", T.LongType()),
    T.StructField("total_profit_befdisc", T.LongType()), T.StructField("avg_price_per_item_befdisc", T.DoubleType()),
    T.StructField("avg_profit_margin_befdisc", T.DoubleType()),
    T.StructField("total_discount_daily", T.DecimalType(38, 3)),
    T.StructField("total_price_afdisc", T.DecimalType(38, 3)), T.StructField("net_profit_daily", T.DecimalType(38, 3)),
    T.StructField("avg_price_per_item_afdisc", T.DoubleType()), T.StructField("avg_profit_margin_afdisc", T.DoubleType()),
])


def daily_mart_table(spark: SparkSession, root: str) -> StagingTable:
    t = StagingTable(spark, f"{root.rstrip('/')}/daily_sales_trend", DAILY_MART,
                     lambda: F.date_format(F.col("sales_date"), "yyyy-MM"))
    t.create_if_absent()
    return t


def refresh_daily_mart(mart: StagingTable, staged: DataFrame, menu: DataFrame, promos: DataFrame,
                       changed: DataFrame, load_days: list[str]) -> None:
    """Recompute the daily rows of every sale day a staging commit can have changed.

    A changed (order, item) can move its kept line between dates, so the affected
    days are all dates staged for those keys; every key with a line on an
    affected day is repriced, and only those days are rewritten. The commit records
    ``load_days``, also if they changed nothing.
    """
    keys = changed.select("order_id", "menu_id").distinct()
    days = staged.join(keys, ["order_id", "menu_id"], "left_semi").select("sales_date").distinct()
    day_list = [r[0] for r in days.collect()]
    days = mart.spark.createDataFrame([(d,) for d in day_list], "sales_date date")
    touched_keys = staged.join(F.broadcast(days), "sales_date", "left_semi").select("order_id", "menu_id").distinct()
    lines = staged.join(touched_keys, ["order_id", "menu_id"], "left_semi")
    tx = pricing.daily_sales_transaction(lines, menu, promos).join(F.broadcast(days), "sales_date", "left_semi")
    fresh = marts.daily_sales_trend(tx)
    months = sorted({d.strftime("%Y-%m") for d in day_list})

    def replace_days(target, batch, _max_id):
        return target.join(F.broadcast(days), "sales_date", "left_anti").unionByName(batch)

    mart.commit_merge(fresh, replace_days, batches=load_days, id_col=None, touched=months)


def catch_up_mart(spark: SparkSession, buffer_dir: str, db: StagingDatabase, mart: StagingTable,
                  menu: DataFrame, promos: DataFrame) -> None:
    """Refresh the mart for every load day that is staged but that no mart commit covers."""
    missing = sorted(set(db.orders.committed_batches()) - set(mart.committed_batches()))
    if not missing:
        return
    before = (dt.date.fromisoformat(missing[0]) - dt.timedelta(days=1)).isoformat()
    arrived = _pending_arrivals(spark, buffer_dir, before)
    days = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in missing], "landed_date date")
    changed = arrived.join(F.broadcast(days), "landed_date", "left_semi")
    refresh_daily_mart(mart, db.orders.current(), menu, promos, changed, missing)


def _pending_arrivals(spark: SparkSession, buffer_dir: str, last: str | None) -> DataFrame | None:
    """Buffered lines of the micro-batches that still hold uncommitted load days.

    Each micro-batch records its newest load day, so only batches newer than the
    last committed day are read: the work per batch follows the pending data, not
    everything that ever arrived.
    """
    try:
        epochs = (spark.read.schema(EPOCH_SCHEMA).option("recursiveFileLookup", True)
                  .json(f"{buffer_dir}/_epochs").collect())
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e):
            return None
        raise
    wanted = sorted({r.epoch for r in epochs if r.max_day is not None and (last is None or r.max_day.isoformat() > last)})
    if not wanted:
        return None
    schema = T.StructType(list(_BUFFER_FIELDS))
    return spark.read.schema(schema).parquet(*[f"{buffer_dir}/epoch={e}" for e in wanted])


def stage_complete_days(spark: SparkSession, buffer_dir: str, db: StagingDatabase, mart: StagingTable | None,
                        menu: DataFrame | None, promos: DataFrame | None, include_last: bool,
                        days_per_commit: int) -> None:
    """Stage buffered days not yet committed: those before the newest day, or all at the end.

    The mart first catches up with days staged before a stop, then follows each commit.
    """
    if mart is not None:
        catch_up_mart(spark, buffer_dir, db, mart, menu, promos)
    done = db.orders.committed_batches()
    last = max(done) if done else None
    buf = _pending_arrivals(spark, buffer_dir, last)
    if buf is None:
        return
    if last is not None:
        buf = buf.filter(F.col("landed_date") > F.lit(last).cast("date"))
    if not include_last:
        newest = buf.agg(F.max("landed_date")).first()[0]
        if newest is None:
            return
        buf = buf.filter(F.col("landed_date") < F.lit(newest))

    def after_commit(_cleaned: DataFrame) -> None:
        if mart is not None:
            catch_up_mart(spark, buffer_dir, db, mart, menu, promos)

    stage_order_days(spark, buf.drop("landed_date"), db.orders, days_per_commit, on_commit=after_commit)


EPOCH_SCHEMA = T.StructType([T.StructField("epoch", T.LongType()), T.StructField("max_day", T.DateType())])

_BUFFER_FIELDS = [
    T.StructField("line_no", T.LongType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("order_id", T.LongType()), T.StructField("menu_id", T.LongType()),
    T.StructField("quantity", T.LongType()), T.StructField("sales_date", T.DateType()),
    T.StructField("landed_date", T.DateType()),
]


def stream_stage_orders(spark: SparkSession, landing_dir: str, root: str, checkpoint_dir: str,
                        menu: DataFrame | None = None, promos: DataFrame | None = None,
                        days_per_commit: int = 366, max_files_per_trigger: int | None = None,
                        finish: bool = True) -> StagingDatabase:
    """Stage each complete load day as it arrives; with ``finish``, stage the last day at the end.

    With ``menu`` and ``promos`` (staged tables), the daily mart below ``root`` is
    refreshed after every commit. A micro-batch already bounds how many days
    arrive at once, so by default all its complete days go into one commit.
    """
    db = StagingDatabase(spark, f"{root.rstrip('/')}/staging")
    db.create_if_absent()
    mart = daily_mart_table(spark, root) if menu is not None else None
    buffer_dir = f"{root.rstrip('/')}/arrivals"

    def on_batch(df: DataFrame, epoch_id: int) -> None:
        # A rerun of the same micro-batch overwrites its own folder and record.
        arrived = df.withColumn("landed_date", utc_day(F.col("landed_at")))
        arrived.write.mode("overwrite").parquet(f"{buffer_dir}/epoch={epoch_id}")
        newest = spark.read.schema(T.StructType(list(_BUFFER_FIELDS))).parquet(
            f"{buffer_dir}/epoch={epoch_id}").agg(F.max("landed_date")).first()[0]
        spark.createDataFrame([(epoch_id, newest)], EPOCH_SCHEMA).coalesce(1).write.mode("overwrite").json(
            f"{buffer_dir}/_epochs/batch-{epoch_id}")
        stage_complete_days(spark, buffer_dir, db, mart, menu, promos, False, days_per_commit)

    q = (order_stream(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(on_batch)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    run_to_end(q)
    if finish:
        stage_complete_days(spark, buffer_dir, db, mart, menu, promos, True, days_per_commit)
    return db
