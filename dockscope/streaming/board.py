"""A live board of every station's latest state, kept up to date as feed files arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockscope.functions import parse_wall_clock, whole_number
from dockscope.operators import parse_readings
from dockscope.streaming.batches import batch_path, read_batches, write_batch
from dockscope.streaming.source import FILES_AT_ONCE, feed_stream

BOARD = "board"
_SCHEMA = "station string, last_ts timestamp_ntz, online boolean, bikes int, docks int"


def latest_states(states: DataFrame) -> DataFrame:
    """One row per station from ``states`` of any times: what is known of its latest time.

    States of the same time are merged: online if any is, with the smallest
    numbers of bikes and docks.  The order in which states arrive makes no
    difference, nor do repeats.
    """
    merged = states.groupBy("station", "last_ts").agg(
        F.bool_or("online").alias("online"), F.min("bikes").alias("bikes"), F.min("docks").alias("docks"))
    latest = merged.groupBy("station").agg(F.max_by(F.struct("last_ts", "online", "bikes", "docks"), "last_ts").alias("s"))
    return latest.select("station", "s.*")


def reading_states(lines: DataFrame) -> DataFrame:
    """The state that each reading with a real time reports; offline readings tell no numbers."""
    readings = parse_readings(lines, keep=[])
    online = F.col("status") == "0"
    states = readings.select(
        "station", parse_wall_clock("time").alias("last_ts"), online.alias("online"),
        F.when(online, whole_number("bikes", "int")).alias("bikes"), F.when(online, whole_number("docks", "int")).alias("docks"))
    return states.where(F.col("last_ts").isNotNull())


def board_handler(out_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that stores the board after each batch, made from the batch and the board before it."""
    path = batch_path(out_dir, BOARD)

    def handle(batch: DataFrame, batch_id: int) -> None:
        states = reading_states(batch.select("value"))
        if batch_id > 0:
            states = states.unionByName(batch.sparkSession.read.schema(_SCHEMA).parquet(f"{path}/batch_id={batch_id - 1}"))
        write_batch(latest_states(states), path, batch_id)

    return handle


def start_board_stream(
    spark: SparkSession, feed_dir: str, out_dir: str, checkpoint_dir: str, trigger_seconds: int | None = 10,
    files_at_once: int = FILES_AT_ONCE,
) -> StreamingQuery:
    """Keep the board of the feed files in ``feed_dir``; a restart with the same folders goes on with the stored board."""
    writer = feed_stream(spark, feed_dir, files_at_once).writeStream.foreachBatch(board_handler(out_dir)).option("checkpointLocation", checkpoint_dir)
    trigger = {"availableNow": True} if trigger_seconds is None else {"processingTime": f"{trigger_seconds} seconds"}
    return writer.trigger(**trigger).start()


def read_board(spark: SparkSession, out_dir: str) -> DataFrame:
    """The board after the last finished batch: ``station, last_ts, online, bikes, docks``."""
    boards = read_batches(spark, batch_path(out_dir, BOARD), _SCHEMA)
    last = boards.agg(F.max("batch_id")).first()[0]
    return boards.where(F.col("batch_id") == F.lit(last)).drop("batch_id")
