"""Event-time streaming: windows, late-data audit, running totals and episodes.

Reading times are wall-clock values without a zone; for event-time windows
they are read as UTC, so windows align with UTC midnight whatever the
session time zone.  The watermark of a batch (one delivered file) is the latest
stock-out time of the earlier batches minus the allowed lateness.  Open windows
are stored after every micro-batch, sessions and totals live in the stream's
checkpoint, so all of them survive restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockscope.functions import parse_wall_clock
from dockscope.operators import parse_readings, stockouts
from dockscope.streaming.batches import (
    batch_path,
    by_batch,
    cores,
    number_files,
    read_batches,
    read_together,
    tag_stockouts,
    write_batch,
    write_together,
)
from dockscope.streaming.source import FILES_AT_ONCE, feed_stream

DAY_SECONDS = 86_400
EPISODE_DELAY = "10 days"
OPEN_SCHEMA = "window_start timestamp, window_end timestamp, station string, n bigint"


def timed_stream_stockouts(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stock-outs of a stream with ``ts`` (wall clock) and ``event_time`` (the same instant read as UTC).

    Stock-outs whose time is not a real time carry NULL times; event-time
    windows leave them out.
    """
    rows = stockouts(parse_readings(lines, keep=list(keep)))
    ts = parse_wall_clock("time")
    return rows.select(
        *keep, "station", ts.alias("ts"), F.timestamp_seconds(F.unix_timestamp(ts)).alias("event_time")
    )


def _start_stateful(spark: SparkSession, writer, settings: dict[str, str] | None = None) -> StreamingQuery:
    """Start a query that keeps state, in no more partitions than tasks run at once.

    Every micro-batch writes files for each partition of the state, even an
    empty one, which takes longer than updating the few rows per station.  A
    query that has a checkpoint keeps the number it began with.  ``settings``
    are further ones for this query.  They are read when the query starts (each
    query runs on its own copy of the session), so they are restored right after.
    """
    conf, key = spark.conf, "spark.sql.shuffle.partitions"
    partitions = min(int(conf.get(key)), spark.sparkContext.defaultParallelism)
    settings = {key: str(partitions)} | (settings or {})
    before = {name: conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def _trigger(writer, trigger_seconds: int | None):
    if trigger_seconds is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{trigger_seconds} seconds")


@contextmanager
def file_window_counts(
    batch: DataFrame, window: Column, delay: str, latest_path: str, micro_batch: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Stock-outs of a micro-batch per file, window and station, and the files with their number and latest times.

    Each count has its file's ``batch_id`` and whether it is ``late``: its
    window ends at or before the watermark of its file, which is the latest
    stock-out time in all files before it minus ``delay``.  What both results
    share is cached until the context ends.
    """
    ts = F.timestamp_seconds(F.unix_timestamp(parse_wall_clock("time")))
    rows = tag_stockouts(batch).withColumn("event_time", ts)
    # Windows leave out NULL times, so lines without a timed stock-out, which are kept for their file, get any time.
    timed = F.col("event_time").isNotNull()
    rows = rows.withColumn("station", F.when(timed, F.col("station"))).withColumn(
        "event_time", F.coalesce("event_time", F.timestamp_seconds(F.lit(0)))
    )
    latest = F.max(F.when(F.col("station").isNotNull(), F.unix_seconds("event_time")))
    per_file = (
        rows.withColumn("window", window)
        .groupBy("_file_path", "file_name", "file_time", "window", "station")
        .agg(F.count(F.lit(1)).alias("n"), latest.alias("t"))
        .coalesce(cores(batch))
        .persist()
    )
    found = per_file.groupBy("_file_path", "file_time").agg(F.max("t").alias("t"))
    files = number_files(found, latest_path, micro_batch)
    watermark = F.timestamp_seconds("latest") - F.expr(f"INTERVAL {delay}")
    late = F.coalesce(F.col("window.end") <= watermark, F.lit(False))
    try:
        counts = per_file.where(F.col("station").isNotNull()).drop("t", "file_time")
        yield counts.join(F.broadcast(files.drop("t")), "_file_path").withColumn("late", late), files
    finally:
        files.unpersist()
        per_file.unpersist()


def event_window_handler(out_dir: str, size: str, slide: str, delay: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that counts stock-outs in event-time windows and stores each window once it has closed.

    The counts of open windows are stored under ``open`` after each micro-batch
    and taken up by the next one; those that the watermark has passed go to
    ``closed``.
    """
    open_path, closed_path = batch_path(out_dir, "open"), batch_path(out_dir, "closed")

    def store(counts: DataFrame, files: DataFrame, micro_batch: int) -> None:
        start, end = F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")
        totals = counts.where(~F.col("late")).select(start, end, "station", "n")
        if micro_batch > 0:
            before = files.sparkSession.read.schema(OPEN_SCHEMA).parquet(f"{open_path}/batch_id={micro_batch - 1}")
            totals = totals.unionByName(before)
        totals = totals.groupBy("window_start", "window_end", "station").agg(F.sum("n").alias("n"))
        # Each partition is stored as a file of its own, which takes longer to create than to fill.
        totals = totals.coalesce(cores(files)).persist()
        latest = files.agg(F.max(F.greatest("t", "latest"))).first()[0]
        watermark = F.timestamp_seconds(F.lit(latest).cast("bigint")) - F.expr(f"INTERVAL {delay}")
        closed = F.coalesce(F.col("window_end") <= watermark, F.lit(False))
        try:
            write_batch(totals.where(closed).drop("window_end"), closed_path, micro_batch)
            write_batch(totals.where(~closed), open_path, micro_batch)
        finally:
            totals.unpersist()

    def handle(batch: DataFrame, micro_batch: int) -> None:
        window = F.window("event_time", size, slide)
        with file_window_counts(batch, window, delay, batch_path(out_dir, "latest"), micro_batch) as (counts, files):
            store(counts, files, micro_batch)

    return handle


def start_event_window_stream(
    spark: SparkSession,
    feed_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    size: str = "2 days",
    slide: str = "1 day",
    delay: str = "1 day",
    trigger_seconds: int | None = 10,
    max_file_age: str | None = None,
    files_at_once: int = FILES_AT_ONCE,
) -> StreamingQuery:
    """Count stock-outs per station in event-time windows, storing each window once it closes.

    Windows of ``size`` start every ``slide`` from UTC midnight; a stock-out
    updates a window only while that window ends after the watermark of the
    stock-out's file, however many files a micro-batch holds.
    """
    writer = (
        feed_stream(spark, feed_dir, files_at_once, None, max_file_age)
        .writeStream.foreachBatch(event_window_handler(out_dir, size, slide, delay))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, trigger_seconds).start()


def read_event_windows(spark: SparkSession, out_dir: str, start_column: str = "window_start") -> DataFrame:
    """The closed windows: their start, ``station, n``."""
    closed = read_batches(spark, batch_path(out_dir, "closed"), "window_start timestamp, station string, n bigint")
    return closed.select(F.col("window_start").alias(start_column), "station", "n")


def late_drop_handler(
    out_dir: str, delay_seconds: int = DAY_SECONDS, window_seconds: int = DAY_SECONDS, session_seconds: int | None = None
) -> Callable:
    """``foreachBatch`` function listing stock-outs an event-time stream would ignore.

    For batch ``b`` the watermark is the latest stock-out time of batches
    before ``b`` minus ``delay_seconds``; a stock-out is dropped when its
    window (a UTC day by default) ends at or before it.  With
    ``session_seconds`` the window is instead the session of that gap which the
    stock-out would open.  The drops are stored per file and station under
    ``drops``.  Each micro-batch stores the latest time so far under
    ``latest``; the next one reads it back, also after a restart.
    """
    window = F.window("event_time", f"{window_seconds} seconds")
    if session_seconds is not None:
        window = F.struct((F.col("event_time") + F.make_dt_interval(secs=F.lit(session_seconds))).alias("end"))

    def handle(batch: DataFrame, micro_batch: int) -> None:
        delay = f"{delay_seconds} seconds"
        with file_window_counts(batch, window, delay, batch_path(out_dir, "latest"), micro_batch) as (counts, _):
            dropped = counts.where("late").groupBy("batch_id", "file_name", "station").agg(F.sum("n").alias("n_dropped"))
            write_together(by_batch(dropped), batch_path(out_dir, "drops"), micro_batch)

    return handle


def start_late_drop_stream(
    spark: SparkSession,
    feed_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    delay_seconds: int = DAY_SECONDS,
    trigger_seconds: int | None = 10,
    max_file_age: str | None = None,
    session_seconds: int | None = None,
    files_at_once: int = FILES_AT_ONCE,
) -> StreamingQuery:
    """Audit, per batch, the stock-outs that arrive too late for the daily event-time counts.

    With ``session_seconds`` (an episode's interval) and the same delay it
    audits :func:`start_episode_stream` instead.
    """
    writer = (
        feed_stream(spark, feed_dir, files_at_once, None, max_file_age)
        .writeStream.foreachBatch(late_drop_handler(out_dir, delay_seconds, session_seconds=session_seconds))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, trigger_seconds).start()


def read_late_drops(spark: SparkSession, out_dir: str) -> DataFrame:
    """Stored late drops: ``batch_id, file_name, station, n_dropped``."""
    return read_together(spark, batch_path(out_dir, "drops"), "file_name string, station string, n_dropped bigint")


def start_running_totals_stream(
    spark: SparkSession,
    feed_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    trigger_seconds: int | None = 10,
    max_file_age: str | None = None,
    files_at_once: int = FILES_AT_ONCE,
) -> StreamingQuery:
    """Keep running stock-out totals per station across all batches.

    A stateful streaming aggregation in update mode: each micro-batch stores
    the new totals of the stations it touched, under its id.
    """
    rows = stockouts(parse_readings(feed_stream(spark, feed_dir, files_at_once, None, max_file_age), keep=[]))
    totals = rows.groupBy("station").agg(F.count(F.lit(1)).alias("n"))
    path = batch_path(out_dir, "totals")
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, path, batch_id))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _start_stateful(spark, _trigger(writer, trigger_seconds))


def read_running_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest running total per station: ``station, n``."""
    updates = read_batches(spark, batch_path(out_dir, "totals"), "station string, n bigint")
    return updates.groupBy("station").agg(F.max("n").alias("n"))


def start_episode_stream(
    spark: SparkSession,
    feed_dir: str,
    out_path: str,
    checkpoint_dir: str,
    interval_seconds: int = 300,
    delay: str = EPISODE_DELAY,
    trigger_seconds: int | None = 10,
    max_file_age: str | None = None,
    files_at_once: int = FILES_AT_ONCE,
) -> StreamingQuery:
    """Build stock-out episodes incrementally with event-time session windows.

    Spark merges sessions that touch, so readings exactly one interval apart
    share an episode, as in the batch build.  An episode is written
    once the watermark (latest stock-out time minus ``delay``) has passed its
    end, that is when no reading within the allowed lateness can extend it.
    Files are resent up to about a week late, which ``delay`` allows for;
    :func:`start_late_drop_stream` stores whatever arrives later still.
    """
    rows = timed_stream_stockouts(feed_stream(spark, feed_dir, files_at_once, None, max_file_age))
    sessions = (
        # Stock-outs without a real time never move the watermark.  They are left out after it, as a filter before it
        # would move into the reading of the lines and split each line again for every part of its time.
        rows.withWatermark("event_time", delay)
        .where(F.col("event_time").isNotNull())
        .groupBy(F.session_window("event_time", f"{interval_seconds} seconds"), "station")
        .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("n"))
        .select("station", "start_ts", "end_ts", "n")
    )
    writer = (
        sessions.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint_dir)
    )
    # With chained stateful operators allowed (Spark's default), late rows are judged against the watermark of the
    # micro-batch before.  This query has a single one, so a row is late exactly when its session ends at or before
    # the watermark of its own micro-batch.
    single = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
    return _start_stateful(spark, _trigger(writer, trigger_seconds), single)
