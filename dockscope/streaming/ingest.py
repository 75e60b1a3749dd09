"""Continuous ingest of arriving feed files into the typed readings table.

Each micro-batch numbers its lines by position in their file, converts the
seven-field lines (headers excluded) to typed readings and sets the other
lines aside as rejects.  Both are stored under the batch id with overwrite,
so together with the checkpoint every file lands exactly once, across
restarts and replays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockscope.operators import malformed_lines, typed_readings
from dockscope.streaming.batches import batch_path, read_batches
from dockscope.streaming.source import FILES_AT_ONCE, batch_lines, feed_stream

READINGS_SCHEMA = (
    "file_name string, line_no int, status string, station string, lon double, lat double, "
    "reading_ts timestamp_ntz, bikes int, docks int, is_stockout boolean"
)


def ingest_handler(out_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing a batch's readings (by reading date) and rejects."""
    readings_path = batch_path(out_dir, "readings")
    rejects_path = batch_path(out_dir, "rejects")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch_lines(batch).select("file_name", "line_no", "value").persist()
        try:
            readings = typed_readings(lines, keep=["file_name", "line_no"]).withColumn(
                "reading_date", F.to_date("reading_ts")
            )
            # A few files for each date, whatever the number of tasks; large dates are split.
            readings.hint("rebalance", "reading_date").write.mode("overwrite").partitionBy("reading_date").parquet(
                f"{readings_path}/batch_id={batch_id}"
            )
            rejects = malformed_lines(lines).select("file_name", "line_no", "value")
            rejects.write.mode("overwrite").parquet(f"{rejects_path}/batch_id={batch_id}")
        finally:
            lines.unpersist()

    return handle


def start_ingest_stream(
    spark: SparkSession,
    feed_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    trigger_seconds: int | None = 10,
    max_file_age: str | None = None,
    files_at_once: int = FILES_AT_ONCE,
) -> StreamingQuery:
    """Start ingesting files arriving in ``feed_dir`` into ``out_dir/readings`` and ``out_dir/rejects``."""
    writer = (
        feed_stream(spark, feed_dir, files_at_once, None, max_file_age)
        .writeStream.foreachBatch(ingest_handler(out_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if trigger_seconds is None else writer.trigger(
        processingTime=f"{trigger_seconds} seconds"
    )
    return writer.start()


def read_ingested_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ingested readings table (all batches), without the partition columns."""
    stored = read_batches(spark, batch_path(out_dir, "readings"), READINGS_SCHEMA)
    return stored.drop("batch_id")


def read_ingested_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected lines of all micro-batches, with the id of theirs: ``batch_id, file_name, line_no, value``."""
    return read_batches(spark, batch_path(out_dir, "rejects"), "file_name string, line_no int, value string")
