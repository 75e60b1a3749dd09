"""The feed as a stream: text files arriving in a folder.

Files are picked up in order of modification time, up to ``files_at_once`` in
a micro-batch.  A micro-batch costs seconds however little it holds, so a
backlog of many files must not take one for each.  Results that are kept per
file number the files themselves (see :mod:`dockscope.streaming.batches`).
Each line carries its file's name and arrival time, and the block position
needed to number lines within their file inside a batch.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters with a meaning in Hadoop glob patterns, escaped when a file name
# is used as a literal inside a path filter.
GLOB_SPECIAL = "\\*?[]{},"


MAX_FILE_AGE = "3650d"
FILES_AT_ONCE = 2000
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def glob_literal(name: str) -> str:
    """A glob matching exactly ``name``."""
    return "".join("\\" + ch if ch in GLOB_SPECIAL else ch for ch in name)


def names_glob(names: Iterable[str]) -> str:
    """A glob matching exactly the given file names."""
    escaped = sorted({glob_literal(n) for n in names})
    if not escaped:
        return "{}"
    return "{" + ",".join(escaped) + "}"


def look_up_in_few_tasks(spark: SparkSession) -> None:
    """Let the session look up files in no more tasks than run at once.

    By default Spark starts a task for each file of a micro-batch or folder of
    results, up to 10,000, which takes far longer than looking it up.  A running
    stream reads this setting from its session, so it stays lowered.
    """
    tasks = min(int(spark.conf.get(LISTING_TASKS)), spark.sparkContext.defaultParallelism)
    spark.conf.set(LISTING_TASKS, str(tasks))


def feed_stream(
    spark: SparkSession,
    feed_dir: str,
    files_at_once: int = FILES_AT_ONCE,
    path_glob: str | None = None,
    max_file_age: str | None = None,
) -> DataFrame:
    """Stream the lines of feed files arriving in ``feed_dir``.

    Columns: ``value, file_name, file_time`` and the helper columns
    ``_file_path, _block_start`` used to number lines per file within a batch.
    ``path_glob`` restricts the stream to matching file names (see
    :func:`names_glob`).  A file that arrives with a modification time more than
    ``max_file_age`` behind the newest one processed is ignored.  The default
    lets resent files with old times in; the names of files seen within that
    age are remembered, so a stream over very many files may want it shorter.
    """
    look_up_in_few_tasks(spark)
    reader = (
        spark.readStream.option("lineSep", "\n")
        .option("maxFilesPerTrigger", files_at_once)
        .option("maxFileAge", max_file_age or MAX_FILE_AGE)
    )
    if path_glob is not None:
        reader = reader.option("pathGlobFilter", path_glob)
    return reader.text(feed_dir).select(
        "value",
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_path").alias("_file_path"),
        F.col("_metadata.file_block_start").alias("_block_start"),
    )


def batch_lines(batch: DataFrame) -> DataFrame:
    """Number the lines of one micro-batch by their position in their file.

    ``batch`` is the static DataFrame handed to ``foreachBatch``; the result
    has ``file_name, file_time, line_no, value``.
    """
    from dockscope.sources.feed import number_lines

    return number_lines(batch.withColumn("_pos", F.monotonically_increasing_id()))
