"""Shared heads of the batch jobs and the SQL statement of the feed's readings.

Every batch job is a function of ``(spark, tables_dir, ...)`` that reads the
tables it needs from ``tables_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dockscope.operators import parse_readings, stockouts, with_reading_ts
from dockscope.sources import read_dock_lines

# The feed's readings and stock-outs in plain SQL over a table ``dock_lines``:
# split with no quoting, seven fields, wall-clock time parsed after collapsing
# spaces (NULL when not a real time).  The SQL statements of the batch jobs
# start from these common table expressions.
FEED_READINGS_CTE = r"""
WITH lines AS (
  SELECT line_id, file_name, file_time, line_no, value, string_split(value, ';') AS p
  FROM dock_lines
),
readings AS (
  SELECT line_id, file_name, file_time, line_no, value,
         p[1] AS status, p[2] AS station, p[3] AS lon, p[4] AS lat, p[5] AS time,
         p[6] AS bikes, p[7] AS docks,
         CASE WHEN regexp_full_match(regexp_replace(p[5], ' +', ' ', 'g'),
                   '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
              THEN try_strptime(regexp_replace(p[5], ' +', ' ', 'g'), '%d-%m-%Y %H:%M:%S')
         END AS ts
  FROM lines
  WHERE len(p) = 7
),
stockouts AS (
  SELECT * FROM readings WHERE status = '0' AND bikes = '0'
)
"""

DEFAULT_STATION = "Harbourgate Central Hub"


def feed_readings(spark: SparkSession, tables_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """Seven-field readings of the landed feed, carrying ``keep`` line columns."""
    return parse_readings(read_dock_lines(spark, tables_dir), keep=list(keep))


def feed_stockouts(spark: SparkSession, tables_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """Stock-out readings of the landed feed, carrying ``keep`` line columns."""
    return stockouts(feed_readings(spark, tables_dir, keep))


def timed_stockouts(spark: SparkSession, tables_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """Stock-outs with their parsed time ``ts``; an unparseable stock-out time fails the job."""
    return with_reading_ts(feed_stockouts(spark, tables_dir, keep), strict=True)
