"""Per-batch results of the feed stream.

A batch is one delivered file.  Batches are numbered from 0 in order of
arrival, and stock-outs are counted per station within each batch only --
nothing carries over.  One micro-batch of the stream handles all files that
are waiting, up to a limit.  It stores the ranking of each under
``<path>/batch_id=<id>`` and the other, smaller results of all of them together
under ``<path>/micro_batch=<id>``, both with overwrite.  A micro-batch replayed
after a failure numbers its files as before and replaces their rows, so results
stay exactly-once together with the stream's checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockscope.functions import N_FIELDS, field, is_stockout, split_fields
from dockscope.streaming.source import FILES_AT_ONCE, feed_stream, look_up_in_few_tasks

RANKING = "ranking"
PREVIEW = "preview"
QUARANTINE = "quarantine"
STATION_COUNT = "station_count"
BATCH_LOG = "batches"
PROGRESS = "progress"
OUTPUTS = (RANKING, PREVIEW, QUARANTINE, STATION_COUNT, BATCH_LOG)
PREVIEW_ROWS = 10
REPEATS_AT_ONCE = 10_000


def batch_path(out_dir: str, output: str) -> str:
    """Folder of one per-batch output."""
    return f"{out_dir.rstrip('/')}/{output}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store the rows of a micro-batch under its id, replacing an earlier attempt of the same one."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def write_batches(df: DataFrame, path: str) -> None:
    """Store rows under the ``batch_id`` that each has, replacing earlier attempts of these batches."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def write_together(df: DataFrame, path: str, micro_batch: int) -> None:
    """Store the rows of all batches in a micro-batch together, replacing an earlier attempt of the same one.

    ``df`` has a ``batch_id``.  Results of a few rows for each batch go here, as
    a file for each would take far longer to create than to fill.
    """
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/micro_batch={micro_batch}")


def cores(df: DataFrame) -> int:
    """Number of tasks that run at once, which is enough partitions for counts per file and station."""
    return df.sparkSession.sparkContext.defaultParallelism


def by_batch(df: DataFrame, *order: str | Column) -> DataFrame:
    """Gather the rows of each batch, so that it is stored as one file, and sort them by ``order``.

    Opening a file takes longer than writing the few rows in it, so the batches
    are spread over all cores however small they are.
    """
    return df.repartition(cores(df), "batch_id").sortWithinPartitions("batch_id", *order)


def tag_stockouts(lines: DataFrame) -> DataFrame:
    """Every line's file with the ``station`` and ``time`` of its stock-out, both NULL if the line is none.

    As the other lines stay, one pass over a micro-batch counts its stock-outs
    and finds all of its files.  A line without seven fields also has its text
    as ``rejected``, with ``n_fields``; both are NULL for the others.
    """
    file = ("_file_path", "file_name", "file_time")
    split = lines.select(*file, "value", split_fields("value").alias("_parts"))
    bad = F.size("_parts") != F.lit(N_FIELDS)
    stock = (F.size("_parts") == F.lit(N_FIELDS)) & is_stockout(field("_parts", 0), field("_parts", 5))
    return split.select(
        *file,
        F.when(stock, field("_parts", 1)).alias("station"),
        F.when(stock, field("_parts", 4)).alias("time"),
        F.when(bad, F.col("value")).alias("rejected"),
        F.when(bad, F.size("_parts")).alias("n_fields"),
    )


def repeat_rows(rows: DataFrame) -> DataFrame:
    """Each row as often as its ``n`` says, without that column; no array of that length is built."""
    step = F.lit(REPEATS_AT_ONCE)
    parts = rows.withColumn("_before", F.explode(F.sequence(F.lit(0), F.col("n") - 1, step)))
    return parts.withColumn("_row", F.explode(F.sequence(F.lit(1), F.least(F.col("n") - F.col("_before"), step)))).drop(
        "n", "_before", "_row"
    )


def number_files(files: DataFrame, path: str, micro_batch: int) -> DataFrame:
    """Number the files of a micro-batch in order of arrival, from where the micro-batch before it stopped.

    ``files`` has a row per file, ``_file_path, file_time, t``, with the latest
    stock-out time ``t`` in it (NULL if there is none or it doesn't matter).
    Returns ``_file_path, t, batch_id, latest``: with the file's number and the
    latest time in all files before it.  What the next micro-batch needs is stored
    under ``path``.  The result is cached; the caller releases it.
    """
    before = read_batches(files.sparkSession, f"{path}/batch_id={micro_batch - 1}", "t bigint, next_id bigint").first()
    # Results that were stored with a single file in each micro-batch have no next number; it is the micro-batch's own.
    first = micro_batch if before is None or before["next_id"] is None else before["next_id"]
    latest = F.lit(None if before is None else before["t"]).cast("bigint")
    # One row per file of the micro-batch, so a single task can order them.
    arrival = Window.orderBy("file_time", "_file_path")
    numbered = files.select(
        "_file_path",
        "t",
        (F.row_number().over(arrival) + F.lit(first - 1)).cast("bigint").alias("batch_id"),
        F.greatest(F.max("t").over(arrival.rowsBetween(Window.unboundedPreceding, -1)), latest).alias("latest"),
    ).persist()
    carried = numbered.agg(F.greatest(F.max("t"), latest).alias("t"), (F.count(F.lit(1)) + F.lit(first)).alias("next_id"))
    write_batch(carried, path, micro_batch)
    return numbered


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All stored batches of one output, with ``batch_id`` as bigint.

    ``schema`` is the DDL of the stored columns (without ``batch_id``); an
    output that has no batch yet reads as an empty table.
    """
    full = f"batch_id bigint, {schema}"
    look_up_in_few_tasks(spark)
    try:
        stored = spark.read.schema(schema + ", batch_id bigint").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)
    return stored.select(*[c.split()[0] for c in full.split(", ")])


def read_together(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Like :func:`read_batches`, for results stored by :func:`write_together`."""
    full = f"batch_id bigint, {schema}"
    look_up_in_few_tasks(spark)
    try:
        stored = spark.read.schema(full).option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)
    # Results that were stored in a folder for each batch have its number only in the folder's name.
    folder = F.regexp_extract("_metadata.file_path", "/batch_id=([0-9]+)/[^/]*$", 1).try_cast("bigint")
    return stored.select(F.coalesce("batch_id", folder).alias("batch_id"), *[c.split()[0] for c in schema.split(", ")])


def preview(counts: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``rows`` rows of each batch's ranking with their position and whether more were cut.

    ``counts`` holds the counts per batch and station, so each window runs over
    at most one row per station.
    """
    ranked = Window.partitionBy("batch_id").orderBy(F.col("n").desc(), F.col("station").asc())
    return (
        counts.withColumn("position", F.row_number().over(ranked).cast("int"))
        .withColumn("more", F.count(F.lit(1)).over(Window.partitionBy("batch_id")) > F.lit(rows))
        .where(F.col("position") <= rows)
        .select("batch_id", "position", "station", "n", "more")
    )


def batch_handler(
    out_dir: str, outputs: Sequence[str] = (RANKING, BATCH_LOG), show: bool = False
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function computing and storing the chosen outputs of every batch.

    * ``ranking``: ``station, n`` stock-outs within the batch.
    * ``preview``: the first ten ranking rows, ``position, station, n, more``.
    * ``quarantine``: lines without seven fields, ``file_name, value, n_fields``.
    * ``station_count``: distinct stations with a stock-out in the batch.
    * ``batches``: one row per batch, ``n_files, n_lines, n_stockouts``,
      written even for a batch without stock-outs.

    ``show`` also prints the preview of every batch.
    """
    unknown = set(outputs) - set(OUTPUTS)
    if unknown:
        raise ValueError(f"unknown outputs {sorted(unknown)}; choose from {OUTPUTS}")

    def handle(batch: DataFrame, micro_batch: int) -> None:
        # Rejected lines are counted in the same pass, as reading the files again would take as long as the first time.
        reject = ("file_name", "rejected", "n_fields") if QUARANTINE in outputs else ()
        per_file = tag_stockouts(batch).groupBy("_file_path", "file_time", "station", *reject).agg(F.count(F.lit(1)).alias("n"))
        per_file = per_file.coalesce(cores(batch)).persist()
        cached = [per_file]
        try:
            found = per_file.select("_file_path", "file_time", F.lit(None).cast("bigint").alias("t")).distinct()
            files = number_files(found, batch_path(out_dir, PROGRESS), micro_batch)
            cached.append(files)
            lines = per_file.join(F.broadcast(files), "_file_path").select("batch_id", "station", "n")
            counts = lines.where(F.col("station").isNotNull())
            if RANKING in outputs:
                write_batches(by_batch(counts, F.col("n").desc(), "station"), batch_path(out_dir, RANKING))
            if PREVIEW in outputs or show:
                shown = preview(counts)
                if PREVIEW in outputs:
                    write_together(by_batch(shown, "position"), batch_path(out_dir, PREVIEW), micro_batch)
                if show:
                    for row in files.select("batch_id").orderBy("batch_id").collect():
                        print(f"-- batch {row['batch_id']}")
                        shown.where(F.col("batch_id") == row["batch_id"]).drop("batch_id").show(PREVIEW_ROWS, truncate=False)
            if QUARANTINE in outputs:
                rejected = per_file.where(F.col("rejected").isNotNull()).join(F.broadcast(files), "_file_path")
                rejected = rejected.select("batch_id", "file_name", F.col("rejected").alias("value"), "n_fields", "n")
                write_together(repeat_rows(rejected), batch_path(out_dir, QUARANTINE), micro_batch)
            if STATION_COUNT in outputs:
                stations = lines.groupBy("batch_id").agg(F.count("station").alias("n_stations"))
                write_together(by_batch(stations), batch_path(out_dir, STATION_COUNT), micro_batch)
            if BATCH_LOG in outputs:
                write_together(by_batch(_batch_log(lines)), batch_path(out_dir, BATCH_LOG), micro_batch)
        finally:
            for df in cached:
                df.unpersist()

    return handle


def _batch_log(lines: DataFrame) -> DataFrame:
    stock = F.when(F.col("station").isNotNull(), F.col("n")).otherwise(0)
    return lines.groupBy("batch_id").agg(
        F.lit(1).cast("bigint").alias("n_files"),
        F.sum("n").alias("n_lines"),
        F.sum(stock).alias("n_stockouts"),
    )


def start_batch_stream(
    spark: SparkSession,
    feed_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    outputs: Sequence[str] = (RANKING, BATCH_LOG),
    trigger_seconds: int | None = 10,
    files_at_once: int = FILES_AT_ONCE,
    path_glob: str | None = None,
    max_file_age: str | None = None,
    show: bool = False,
) -> StreamingQuery:
    """Start the per-batch stream over ``feed_dir``.

    ``trigger_seconds=None`` processes what is available now and stops (for
    backfills and tests); otherwise a micro-batch runs every
    ``trigger_seconds`` when new files have arrived.  It reads up to
    ``files_at_once`` files, each of which is a batch of its own.  Restarting with the
    same ``checkpoint_dir`` continues after the last committed file.
    """
    lines = feed_stream(spark, feed_dir, files_at_once, path_glob, max_file_age)
    writer = (
        lines.writeStream.foreachBatch(batch_handler(out_dir, outputs, show))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if trigger_seconds is None else writer.trigger(
        processingTime=f"{trigger_seconds} seconds"
    )
    return writer.start()


def read_ranking(spark: SparkSession, out_dir: str) -> DataFrame:
    """Stored per-batch rankings: ``batch_id, station, n``."""
    return read_batches(spark, batch_path(out_dir, RANKING), "station string, n bigint")


def read_preview(spark: SparkSession, out_dir: str) -> DataFrame:
    """Stored per-batch previews: ``batch_id, position, station, n, more``."""
    return read_together(spark, batch_path(out_dir, PREVIEW), "position int, station string, n bigint, more boolean")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Stored rejected lines: ``batch_id, file_name, value, n_fields``."""
    return read_together(spark, batch_path(out_dir, QUARANTINE), "file_name string, value string, n_fields int")


def read_station_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Stored per-batch distinct station counts: ``batch_id, n_stations``."""
    return read_together(spark, batch_path(out_dir, STATION_COUNT), "n_stations bigint")


def read_batch_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per processed batch: ``batch_id, n_files, n_lines, n_stockouts``."""
    return read_together(spark, batch_path(out_dir, BATCH_LOG), "n_files bigint, n_lines bigint, n_stockouts bigint")


def batch_window_counts(ranking: DataFrame, batch_log: DataFrame, size: int = 2, slide: int = 1) -> DataFrame:
    """Stock-outs per station over the last ``size`` batches, every ``slide`` batches.

    For each end batch ``e`` (every batch of the log with ``(e + 1) % slide ==
    0``) a station's counts in batches ``e - size + 1 .. e`` are summed.  Each
    stored count is spread to the ``size`` windows containing it and summed,
    so no batch is re-read.  The end batches come from the batch log, which
    has a row for every batch, including those without stock-outs.
    """
    if size < 1 or slide < 1:
        raise ValueError("size and slide must be positive")
    spread = ranking.select(
        F.explode(F.sequence(F.col("batch_id"), F.col("batch_id") + F.lit(size - 1))).alias("end_batch"),
        "station",
        "n",
    ).where(((F.col("end_batch") + 1) % slide) == 0)
    ends = batch_log.select(F.col("batch_id").alias("end_batch"))
    kept = spread.join(ends, "end_batch", "left_semi")
    return kept.groupBy("end_batch", "station").agg(F.sum("n").cast("bigint").alias("n"))
