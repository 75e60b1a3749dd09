"""Typed readings tables: ingest, rejects and a cleaned copy.

The readings table is what downstream users query: one row per seven-field
line (headers excluded) with typed columns, written as Parquet partitioned
by reading date.  Lines without seven fields go to a rejects table.  Writes
replace their output, so rerunning an ingest over the same files never
duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscope.functions import N_FIELDS, n_fields
from dockscope.functions.fields import HEADER_STATUS
from dockscope.operators import malformed_lines, typed_readings
from dockscope.plans.common import FEED_READINGS_CTE
from dockscope.sources import read_dock_lines

LINE_KEYS = ["line_id", "file_name", "line_no"]
READING_DATE = "reading_date"

# Typed readings in SQL over dock_lines, matching dockscope.operators.typed_readings.
TYPED_READINGS_CTE = FEED_READINGS_CTE + r""",
typed AS (
  SELECT line_id, file_name, line_no, value, status, station,
         CASE WHEN regexp_full_match(lon, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(lon AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(lat, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(lat AS DOUBLE) END AS lat,
         ts AS reading_ts,
         CASE WHEN regexp_full_match(trim(bikes), '[0-9]+') THEN TRY_CAST(trim(bikes) AS INTEGER) END AS bikes,
         CASE WHEN regexp_full_match(trim(docks), '[0-9]+') THEN TRY_CAST(trim(docks) AS INTEGER) END AS docks,
         (status = '0' AND bikes = '0') AS is_stockout
  FROM readings WHERE status <> 'STATUS'
)
"""


def readings_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed readings of the landed feed (repeats kept)."""
    return typed_readings(read_dock_lines(spark, tables_dir).select(*LINE_KEYS, "value"), keep=LINE_KEYS)


READINGS_INGEST_SQL = TYPED_READINGS_CTE + """
SELECT line_id, file_name, line_no, status, station, lon, lat, reading_ts, bikes, docks, is_stockout FROM typed
"""


def cleaned_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings with repeated lines and resent copies removed.

    Among lines with the same value only the one with the smallest line_id is
    kept, in one aggregation by value: copies collapse on the map side first.
    """
    return clean_lines(read_dock_lines(spark, tables_dir))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Typed readings of ``lines(line_id, file_name, line_no, value)``, one per distinct line."""
    valid = lines.where((n_fields("value") == N_FIELDS) & ~F.startswith("value", F.lit(f"{HEADER_STATUS};")))
    first = valid.groupBy("value").agg(F.min(F.struct(*LINE_KEYS)).alias("first")).select("first.*", "value")
    return typed_readings(first, keep=LINE_KEYS)


CLEANED_READINGS_SQL = TYPED_READINGS_CTE + """
SELECT line_id, file_name, line_no, status, station, lon, lat, reading_ts, bikes, docks, is_stockout FROM typed
WHERE line_id IN (SELECT min(line_id) FROM dock_lines GROUP BY value)
"""


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines without seven fields, with their place in the feed."""
    cols = [c for c in ("line_id", "file_name", "line_no") if c in lines.columns]
    return malformed_lines(lines.select(*cols, "value")).select(*cols, "value")


def write_readings(readings: DataFrame, path: str) -> None:
    """Write typed readings as Parquet partitioned by reading date, replacing earlier output.

    Readings without a real time go to the ``reading_date=__HIVE_DEFAULT_PARTITION__``
    partition.  Rows are gathered by date before the write, so that tasks write
    few files; a day too large for one task is split.
    """
    out = readings.withColumn(READING_DATE, F.to_date("reading_ts"))
    out.hint("rebalance", READING_DATE).write.mode("overwrite").partitionBy(READING_DATE).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a result as Parquet, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)


def ingest_feed(lines: DataFrame, readings_path: str, rejects_path: str) -> None:
    """Ingest a lines table: typed readings by reading date, and a rejects table."""
    keep = [c for c in ("line_id", "file_name", "line_no") if c in lines.columns]
    write_readings(typed_readings(lines.select(*keep, "value"), keep=keep), readings_path)
    write_table(rejected_lines(lines), rejects_path)
