"""Streaming jobs over landed order-line files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from kedai import schemas as S
from kedai.functions.dates import utc_day
from kedai.operators.rows import any_of
from kedai.sources.tables import conform_order_lines


def order_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed order lines read as a stream of landed Parquet files, with a declared schema."""
    reader = spark.readStream.schema(S.RAW_ORDER_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform_order_lines(reader.parquet(landing_dir))


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ingest_orders(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Append every newly landed line, typed, to ``table_dir``; stops when caught up.

    The file sink and its checkpoint make each line land exactly once across restarts.
    """
    q = (order_stream(spark, landing_dir, max_files_per_trigger).writeStream.format("parquet")
         .option("checkpointLocation", checkpoint_dir).outputMode("append")
         .trigger(availableNow=True).start(table_dir))
    run_to_end(q)


def quarantine_flags(lines: DataFrame) -> DataFrame:
    """Rows that are incomplete or negative, judged on the row alone."""
    is_missing = any_of(F.col(c).isNull() for c in S.ORDER_COLUMNS)
    is_negative = any_of(F.coalesce(F.col(c) < 0, F.lit(False)) for c in S.ORDER_NUMERIC)
    return (lines.select("line_no", "landed_at", *S.ORDER_COLUMNS, is_missing.alias("is_missing"),
                         is_negative.alias("is_negative"))
                 .filter(F.col("is_missing") | F.col("is_negative")))


def quarantine_orders(spark: SparkSession, landing_dir: str, quarantine_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Route arriving incomplete or negative lines to a quarantine partitioned by load day."""
    flagged = quarantine_flags(order_stream(spark, landing_dir, max_files_per_trigger))
    # Flagged lines are few: a load day's go into one file, however many tasks read the batch.
    q = (flagged.withColumn("landed_date", utc_day(F.col("landed_at"))).repartition("landed_date").writeStream.format("parquet")
         .partitionBy("landed_date").option("checkpointLocation", checkpoint_dir).outputMode("append")
         .trigger(availableNow=True).start(quarantine_dir))
    run_to_end(q)
