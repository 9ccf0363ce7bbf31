"""Streaming spreadsheet reads: keep only order rows beyond the previous read.

Per workbook the stream keeps one number in state, the data-row count of its last
successful order-sheet read; each new read emits only rows past that count. The
state lives in the query's checkpoint, so it survives restarts.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kedai import schemas as S
from kedai.sources import sheets
from kedai.streaming.orders import run_to_end

READ_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("prev_rows", T.LongType()),
    T.StructField("payload", T.StringType()),
])
STATE_SCHEMA = T.StructType([T.StructField("rows", T.LongType())])


def previous_counts(key: tuple, reads: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """For one workbook's reads in this micro-batch, in fetch order: the previous read's row count."""
    prev = state.get[0] if state.exists else 0
    batch = pd.concat(list(reads), ignore_index=True).sort_values(["fetched_at", "fetch_id"])
    out = []
    for fetch_id, n, payload in zip(batch["fetch_id"], batch["n_rows"], batch["payload"]):
        out.append((int(fetch_id), int(prev), payload))
        prev = int(n)
    state.update((prev,))
    yield pd.DataFrame(out, columns=["fetch_id", "prev_rows", "payload"])


def new_rows_stream(grids: DataFrame) -> DataFrame:
    """Streaming sheet reads -> typed order rows new since each workbook's previous read."""
    ok = sheets.successful(grids, "Order").select(
        "spreadsheet_key", "fetch_id", "fetched_at", "payload",
        sheets.data_row_count(F.col("_values")).cast("bigint").alias("n_rows"))
    with_prev = ok.groupBy("spreadsheet_key").applyInPandasWithState(
        previous_counts, READ_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    parsed = with_prev.withColumn("_values", F.from_json("payload", sheets.PAYLOAD)["values"])
    rows = sheets.grid_rows(parsed, ("fetch_id", "prev_rows"))
    rows = rows.filter(F.col("row_no") > F.col("prev_rows"))
    layout = sheets.ORDER_SHEET
    return rows.select("fetch_id", "row_no",
                       *[sheets.PARSERS[kind](sheets.cell(c)).alias(c) for c, kind in layout.items()])


def ingest_sheet_orders(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Append new order rows of arriving sheet reads to ``table_dir``; stops when caught up."""
    reader = spark.readStream.schema(S.SHEET_GRIDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    q = (new_rows_stream(reader.parquet(landing_dir)).writeStream.format("parquet")
         .option("checkpointLocation", checkpoint_dir).outputMode("append")
         .trigger(availableNow=True).start(table_dir))
    run_to_end(q)
