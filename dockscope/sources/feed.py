"""Readers for the dock-status feed and its side tables.

The feed arrives as plain text files, one per day and collector.  It can be
read in two forms that give the same ``lines`` DataFrame
``(file_name, line_no, value[, line_id, file_time])``:

* the landed Parquet table ``dock_lines`` (one row per physical line), and
* the raw text files themselves, where each line's position in its file is
  recovered without funnelling a file through one task.

Every reader returns a lazy DataFrame, so column pruning and filters reach the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DOCK_LINES = "dock_lines"
STATION_DIRECTORY = "station_directory"
PROFILE_REQUESTS = "profile_requests"
REPLAY_FILES = "replay_files"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table (one Parquet dataset per table) under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the feed's tables from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_dock_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed: ``line_id, file_name, file_time, line_no, value``."""
    return read_table(spark, tables_dir, DOCK_LINES)


def read_station_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The operator's station register."""
    return read_table(spark, tables_dir, STATION_DIRECTORY)


def read_profile_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analyst requests for station profiles."""
    return read_table(spark, tables_dir, PROFILE_REQUESTS)


def read_replay_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay allow-lists, one row per listed file name."""
    return read_table(spark, tables_dir, REPLAY_FILES)


def read_feed_values(spark: SparkSession, path: str) -> DataFrame:
    """The lines of raw feed text files, ``file_name, value``, for jobs that need no line numbers."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_name").alias("file_name"), "value")


def read_feed_text(spark: SparkSession, path: str, path_glob: str | None = None) -> DataFrame:
    """Read raw feed text files into ``(file_name, file_time, line_no, value)``.

    Only ``\\n`` ends a line, so a stray carriage return stays in its line.
    ``line_no`` is the 1-based position of the line in its file.  Large files
    are split into blocks that are read in parallel: each line is numbered
    within its block, and each block is offset by the line count of the
    blocks before it in the same file (a small per-file aggregate), so no
    file is ever read by a single task.
    """
    reader = spark.read.option("lineSep", "\n")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    raw = reader.text(path).select(
        F.col("value"),
        F.col("_metadata.file_path").alias("_file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_block_start").alias("_block_start"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    return number_lines(raw)


def number_lines(raw: DataFrame) -> DataFrame:
    """Attach 1-based in-file line numbers to lines tagged with block and scan position.

    ``raw`` has ``_file_path``, ``_block_start`` and ``_pos`` (a scan-order id
    that increases along a block).  Returns ``raw`` with ``line_no`` and the
    helper columns removed.
    """
    in_block = Window.partitionBy("_file_path", "_block_start").orderBy("_pos")
    numbered = raw.withColumn("_in_block", F.row_number().over(in_block))
    blocks = raw.groupBy("_file_path", "_block_start").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_file_path").orderBy("_block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = blocks.select(
        "_file_path", "_block_start", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return (
        numbered.join(offsets, ["_file_path", "_block_start"])
        .withColumn("line_no", (F.col("_offset") + F.col("_in_block")).cast("int"))
        .drop("_file_path", "_block_start", "_pos", "_in_block", "_offset")
    )


def allow_list(replay_files: DataFrame, plan_id: int | None = None) -> DataFrame:
    """Distinct file names of one replay plan; by default the plan with the smallest id."""
    if plan_id is None:
        first = replay_files.agg(F.min("plan_id").alias("plan_id"))
        chosen = replay_files.join(first, "plan_id", "left_semi")
    else:
        chosen = replay_files.where(F.col("plan_id") == F.lit(plan_id))
    return chosen.select("file_name").distinct()


def only_named_files(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Keep the rows (lines, or counts per file) of files whose name equals an allow-listed name exactly.

    A semi join: a name listed twice reads its file once, and names that match
    no file add nothing.  The allow-list side is small, so the planner
    broadcasts it when its measured size is under the broadcast threshold and
    shuffles both sides otherwise.
    """
    return rows.join(names.select("file_name"), "file_name", "left_semi")
