"""Feed quality: parsing, rejects, per-file validation, repeats, lateness and gaps.

These jobs look at the feed as delivered: lines, files and collectors.  A
line is valid when it splits (no quoting, empty fields kept) into exactly
seven fields; header lines are valid lines whose status is 'STATUS'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscope.functions import collector, file_date, parse_wall_clock
from dockscope.functions.fields import HEADER_STATUS, N_FIELDS
from dockscope.operators import count_by, parse_readings
from dockscope.operators import malformed_lines as malformed
from dockscope.plans.common import FEED_READINGS_CTE, feed_readings
from dockscope.sources import read_dock_lines, read_replay_files

LINE_KEYS = ["line_id", "file_name", "line_no"]

# Feed file name parts in SQL, matching dockscope.functions.files.
FILE_NAME_REGEX_LITERAL = r"'^dockfeed_([0-9]{8})_(.+?)(_resend)?\.txt$'"


def parsed_readings(spark: SparkSession, tables_dir: str, on_malformed: str = "drop") -> DataFrame:
    """Valid lines as seven string fields, unchanged; ``on_malformed='fail'`` fails on any bad line."""
    lines = read_dock_lines(spark, tables_dir)
    return parse_readings(lines, on_malformed=on_malformed, keep=LINE_KEYS)


PARSED_READINGS_SQL = FEED_READINGS_CTE + """
SELECT line_id, file_name, line_no, status, station, lon, lat, time, bikes, docks FROM readings
"""


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that does not split into seven fields, with its field count."""
    return malformed(read_dock_lines(spark, tables_dir).select(*LINE_KEYS, "value"))


MALFORMED_LINES_SQL = FEED_READINGS_CTE + """
SELECT line_id, file_name, line_no, value, len(p)::INTEGER AS n_fields FROM lines WHERE len(p) <> 7
"""


def feed_validation(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """The validation report of the landed feed (see :func:`validate_files`)."""
    return validate_files(read_dock_lines(spark, tables_dir), strict)


def validate_files(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Per delivered file: lines, valid, malformed, blank and header lines.

    With ``strict=True`` the job fails when any file holds a malformed line,
    whatever columns of the report are used.
    """
    parts = F.split("value", ";", -1)
    valid = F.size(parts) == F.lit(N_FIELDS)
    report = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(valid, F.lit(1))).alias("n_valid"),
        F.count(F.when(~valid, F.lit(1))).alias("n_malformed"),
        F.count(F.when(F.col("value") == F.lit(""), F.lit(1))).alias("n_blank"),
        F.count(F.when(valid & (F.get(parts, 0) == F.lit(HEADER_STATUS)), F.lit(1))).alias("n_header"),
    )
    if strict:
        good = F.when(F.col("n_malformed") == 0, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed lines in "), F.col("file_name"))))
        report = report.where(good)
    return report


FEED_VALIDATION_SQL = FEED_READINGS_CTE + """
SELECT file_name, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE len(p) = 7)::BIGINT AS n_valid,
       count(*) FILTER (WHERE len(p) <> 7)::BIGINT AS n_malformed,
       count(*) FILTER (WHERE value = '')::BIGINT AS n_blank,
       count(*) FILTER (WHERE len(p) = 7 AND p[1] = 'STATUS')::BIGINT AS n_header
FROM lines GROUP BY file_name
"""


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty line values that occur more than once, with copies and files holding them."""
    lines = read_dock_lines(spark, tables_dir).where(F.col("value") != F.lit(""))
    return (
        lines.groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("file_name").alias("n_files"))
        .where(F.col("copies") >= 2)
    )


DUPLICATE_LINES_SQL = """
SELECT value, count(*)::BIGINT AS copies, count(DISTINCT file_name)::BIGINT AS n_files
FROM dock_lines WHERE value <> '' GROUP BY value HAVING count(*) >= 2
"""


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings delivered in a file dated after the reading's own day."""
    rows = feed_readings(spark, tables_dir, keep=["line_id", "file_name"]).select(
        "line_id", "file_name", "station",
        parse_wall_clock("time").alias("reading_ts"), file_date("file_name").alias("file_date"),
    )
    days = F.datediff("file_date", F.to_date("reading_ts"))
    return rows.where(days >= 1).withColumn(
        "days_late", days.cast("int")
    )


LATE_READINGS_SQL = FEED_READINGS_CTE + f"""
SELECT line_id, file_name, station, reading_ts, file_date,
       (file_date - CAST(reading_ts AS DATE))::INTEGER AS days_late
FROM (SELECT line_id, file_name, station, ts AS reading_ts,
             CASE WHEN regexp_full_match(file_name, {FILE_NAME_REGEX_LITERAL})
                  THEN try_strptime(regexp_extract(file_name, {FILE_NAME_REGEX_LITERAL}, 1), '%Y%m%d')::DATE END AS file_date
      FROM readings)
WHERE reading_ts IS NOT NULL AND file_date IS NOT NULL AND CAST(reading_ts AS DATE) < file_date
"""


def missing_feed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collector, the calendar days between its first and last file with no file (resends count)."""
    files = (
        read_dock_lines(spark, tables_dir).select("file_name").distinct()
        .select(collector("file_name").alias("collector"), file_date("file_name").alias("day"))
        .where(F.col("collector").isNotNull() & F.col("day").isNotNull())
        .distinct()
    )
    spans = files.groupBy("collector").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    every_day = spans.select("collector", F.explode(F.sequence("first", "last")).alias("day"))
    return every_day.join(files, ["collector", "day"], "left_anti")


MISSING_FEED_DAYS_SQL = f"""
WITH files AS (
  SELECT DISTINCT regexp_extract(file_name, {FILE_NAME_REGEX_LITERAL}, 2) AS collector,
         try_strptime(regexp_extract(file_name, {FILE_NAME_REGEX_LITERAL}, 1), '%Y%m%d')::DATE AS day
  FROM dock_lines WHERE regexp_full_match(file_name, {FILE_NAME_REGEX_LITERAL})
),
spans AS (SELECT collector, min(day) AS first, max(day) AS last FROM files WHERE day IS NOT NULL GROUP BY 1)
SELECT s.collector, CAST(g.d AS DATE) AS day
FROM spans s, generate_series(s.first, s.last, INTERVAL 1 DAY) g(d)
WHERE NOT EXISTS (SELECT 1 FROM files f WHERE f.collector = s.collector AND f.day = CAST(g.d AS DATE))
"""


def replay_missing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow-list entries naming no delivered file (exact, case-sensitive)."""
    delivered = read_dock_lines(spark, tables_dir).select("file_name").distinct()
    return read_replay_files(spark, tables_dir).join(delivered, "file_name", "left_anti").select(
        "entry_id", "plan_id", "position", "file_name"
    )


REPLAY_MISSING_FILES_SQL = """
SELECT entry_id, plan_id, position, file_name FROM replay_files
WHERE file_name NOT IN (SELECT DISTINCT file_name FROM dock_lines)
"""


def zero_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes values of normal readings that mean zero but are not written exactly '0' (so are not stock-outs).

    The text, after trimming spaces, is a decimal number equal to zero.  One
    row per spelling with its number of lines, which a careless numeric
    comparison would count as stock-outs.
    """
    readings = feed_readings(spark, tables_dir).where(F.col("status") == F.lit("0"))
    trimmed = F.trim("bikes")
    zero = trimmed.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$") & (trimmed.try_cast("double") == 0.0)
    return count_by(readings.where(zero & (F.col("bikes") != F.lit("0"))), "bikes")


ZERO_VARIANTS_SQL = FEED_READINGS_CTE + """
SELECT bikes, count(*)::BIGINT AS n
FROM readings
WHERE status = '0' AND regexp_full_match(trim(bikes), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
  AND TRY_CAST(trim(bikes) AS DOUBLE) = 0 AND bikes <> '0'
GROUP BY bikes
"""


def unparseable_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid non-header lines whose time is not a real calendar time, set aside with their place in the feed."""
    readings = feed_readings(spark, tables_dir, keep=["line_id", "file_name"]).where(
        F.col("status") != F.lit(HEADER_STATUS))
    return readings.where(parse_wall_clock("time").isNull()).select("line_id", "file_name", "status", "time")


UNPARSEABLE_TIMES_SQL = FEED_READINGS_CTE + """
SELECT line_id, file_name, status, time FROM readings
WHERE status <> 'STATUS' AND ts IS NULL
"""
