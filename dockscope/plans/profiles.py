"""When stations run empty: weekday-hour slots, hours, weekdays and days.

Times are wall-clock ``d-M-yyyy H:m:s`` readings without a zone, parsed after
collapsing repeated spaces; an unparseable stock-out time fails the job.  A
slot is the English weekday name, ``_`` and the unpadded hour, e.g.
``Monday_8``.  Percentages are ``(n / total) * 100`` in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockscope.functions import is_stockout, parse_wall_clock, slot, weekday_name
from dockscope.operators import count_by, top_per_group, with_reading_ts, with_share
from dockscope.operators.episodes import DAY_SECONDS
from dockscope.plans.common import DEFAULT_STATION, FEED_READINGS_CTE, feed_readings, feed_stockouts

# Weekday-hour slot in SQL, matching dockscope.functions.slot.
SLOT_SQL_EXPR = "dayname(ts) || '_' || CAST(hour(ts) AS VARCHAR)"


def _timed(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    return with_reading_ts(feed_stockouts(spark, tables_dir, keep), strict=True)


def station_slot_profile(spark: SparkSession, tables_dir: str, station: str = DEFAULT_STATION) -> DataFrame:
    """One station's stock-outs per weekday-hour slot with each slot's percentage.

    The station filter runs before the time parse, so only that station's
    rows are parsed; the share runs over at most 168 aggregated rows.
    """
    return slot_profile(feed_stockouts(spark, tables_dir), station)


def slot_profile(rows: DataFrame, station: str) -> DataFrame:
    """:func:`station_slot_profile` over any stock-out readings."""
    timed = with_reading_ts(rows.where(F.col("station") == F.lit(station)), strict=True)
    counts = count_by(timed.select(slot("ts").alias("slot")), "slot")
    return with_share(counts).orderBy(F.col("pct").desc(), F.col("slot").asc())


STATION_SLOT_PROFILE_SQL = FEED_READINGS_CTE + f"""
SELECT slot, n, (n::DOUBLE / sum(n) OVER ()) * 100 AS pct
FROM (SELECT {SLOT_SQL_EXPR} AS slot, count(*)::BIGINT AS n FROM stockouts
      WHERE station = 'Harbourgate Central Hub' GROUP BY 1)
ORDER BY pct DESC, slot
"""


def all_station_slot_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekday-hour profile of every station at once, shares within each station."""
    counts = count_by(_timed(spark, tables_dir).select("station", slot("ts").alias("slot")), "station", "slot")
    return with_share(counts, partition_by=["station"])


ALL_STATION_SLOT_PROFILES_SQL = FEED_READINGS_CTE + f"""
SELECT station, slot, n, (n::DOUBLE / sum(n) OVER (PARTITION BY station)) * 100 AS pct
FROM (SELECT station, {SLOT_SQL_EXPR} AS slot, count(*)::BIGINT AS n FROM stockouts GROUP BY 1, 2)
"""


def station_peak_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each station, its most frequent stock-out slot (ties: smallest slot string)."""
    profiles = all_station_slot_profiles(spark, tables_dir)
    best = Window.partitionBy("station").orderBy(F.col("n").desc(), F.col("slot").asc())
    return (
        profiles.withColumn("_r", F.row_number().over(best))
        .where(F.col("_r") == 1)
        .select("station", "slot", "n", "pct")
    )


STATION_PEAK_SLOT_SQL = FEED_READINGS_CTE + f"""
SELECT station, slot, n, pct FROM (
  SELECT station, slot, n, (n::DOUBLE / sum(n) OVER (PARTITION BY station)) * 100 AS pct,
         row_number() OVER (PARTITION BY station ORDER BY n DESC, slot) AS r
  FROM (SELECT station, {SLOT_SQL_EXPR} AS slot, count(*)::BIGINT AS n FROM stockouts GROUP BY 1, 2))
WHERE r = 1
"""


def network_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network-wide stock-outs per hour of day with each hour's share."""
    counts = count_by(_timed(spark, tables_dir).select(F.hour("ts").alias("hour")), "hour")
    return with_share(counts).orderBy("hour")


NETWORK_HOURLY_PROFILE_SQL = FEED_READINGS_CTE + """
SELECT hour, n, (n::DOUBLE / sum(n) OVER ()) * 100 AS pct
FROM (SELECT hour(ts)::INTEGER AS hour, count(*)::BIGINT AS n FROM stockouts GROUP BY 1)
ORDER BY hour
"""


def network_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network-wide stock-outs per weekday with each weekday's share."""
    counts = count_by(_timed(spark, tables_dir).select(weekday_name("ts").alias("weekday")), "weekday")
    return with_share(counts).orderBy(F.col("n").desc(), "weekday")


NETWORK_WEEKDAY_PROFILE_SQL = FEED_READINGS_CTE + """
SELECT weekday, n, (n::DOUBLE / sum(n) OVER ()) * 100 AS pct
FROM (SELECT dayname(ts) AS weekday, count(*)::BIGINT AS n FROM stockouts GROUP BY 1)
ORDER BY n DESC, weekday
"""


def station_hour_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock-outs per station and hour of day, the cells of a heat map (empty cells have no row)."""
    return count_by(_timed(spark, tables_dir).select("station", F.hour("ts").alias("hour")), "station", "hour")


STATION_HOUR_MATRIX_SQL = FEED_READINGS_CTE + """
SELECT station, hour(ts)::INTEGER AS hour, count(*)::BIGINT AS n FROM stockouts GROUP BY 1, 2
"""


def daily_station_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock-outs per station per calendar day of the reading (late readings count on their own day)."""
    return count_by(_timed(spark, tables_dir).select("station", F.to_date("ts").alias("day")), "station", "day")


DAILY_STATION_COUNTS_SQL = FEED_READINGS_CTE + """
SELECT station, CAST(ts AS DATE) AS day, count(*)::BIGINT AS n FROM stockouts GROUP BY 1, 2
"""


def weekly_station_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock-outs per station per calendar week; weeks start on Monday."""
    rows = _timed(spark, tables_dir).select("station", F.to_date(F.date_trunc("week", "ts")).alias("week_start"))
    return count_by(rows, "station", "week_start")


WEEKLY_STATION_COUNTS_SQL = FEED_READINGS_CTE + """
SELECT station, CAST(date_trunc('week', ts) AS DATE) AS week_start, count(*)::BIGINT AS n
FROM stockouts GROUP BY 1, 2
"""


def daily_top_stations(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most often empty stations of each reading day, ties by station name."""
    counts = daily_station_counts(spark, tables_dir)
    ranked = top_per_group(counts, ["day"], k)
    return ranked.select("day", F.col("position").cast("int").alias("position"), "station", "n").orderBy(
        "day", "position"
    )


DAILY_TOP_STATIONS_SQL = FEED_READINGS_CTE + """
SELECT day, position, station, n FROM (
  SELECT day, station, n, (row_number() OVER (PARTITION BY day ORDER BY n DESC, station))::INTEGER AS position
  FROM (SELECT CAST(ts AS DATE) AS day, station, count(*)::BIGINT AS n FROM stockouts GROUP BY 1, 2))
WHERE position <= 3 ORDER BY day, position
"""


def daily_first_stockout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day, the first stock-out time and the day's stock-outs."""
    rows = _timed(spark, tables_dir).select("station", "ts", F.to_date("ts").alias("day"))
    return rows.groupBy("station", "day").agg(F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("n"))


DAILY_FIRST_STOCKOUT_SQL = FEED_READINGS_CTE + """
SELECT station, CAST(ts AS DATE) AS day, min(ts) AS first_ts, count(*)::BIGINT AS n FROM stockouts GROUP BY 1, 2
"""


def first_last_stockout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, its first and last stock-out times and its stock-outs."""
    return _timed(spark, tables_dir).groupBy("station").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n")
    )


FIRST_LAST_STOCKOUT_SQL = FEED_READINGS_CTE + """
SELECT station, min(ts) AS first_ts, max(ts) AS last_ts, count(*)::BIGINT AS n FROM stockouts GROUP BY 1
"""


SILENCE_SECONDS = 3600


def daily_empty_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day, the seconds observed and the seconds that it stood empty.

    Each distinct reading time starts a span that lasts until the station's
    next one.  Spans of over an hour (silence) and spans that start without a
    normal reading (offline) are left out; a span across midnight is split
    there.  A reading of a day's first hour also closes the day before, so each
    (station, day) finds its spans by itself.
    """
    readings = feed_readings(spark, tables_dir).select("station", "status", "bikes", parse_wall_clock("time").alias("ts"))
    points = (
        readings.groupBy("station", F.unix_timestamp("ts").alias("t"))
        .agg(F.bool_or(F.col("status") == "0").alias("online"), F.bool_or(is_stockout("status", "bikes")).alias("empty"))
        .where(F.col("t").isNotNull())
        .withColumn("own_day", F.floor(F.col("t") / DAY_SECONDS))
    )
    early = F.col("t") % DAY_SECONDS < SILENCE_SECONDS
    days = F.when(early, F.array("own_day", F.col("own_day") - 1)).otherwise(F.array("own_day"))
    until = F.lead("t").over(Window.partitionBy("station", "day").orderBy("t"))
    spans = (
        points.withColumn("day", F.explode(days)).withColumn("until", until)
        .where((F.col("day") == F.col("own_day")) & F.col("online") & (F.col("until") - F.col("t") <= SILENCE_SECONDS))
    )
    midnight = (F.col("day") + 1) * DAY_SECONDS
    parts = F.explode(F.array(
        F.struct(F.col("day"), (F.least("until", midnight) - F.col("t")).alias("seconds")),
        F.struct((F.col("day") + 1).alias("day"), (F.col("until") - midnight).alias("seconds"))))
    return (
        spans.select("station", "empty", parts.alias("part")).where(F.col("part.seconds") > 0)
        .groupBy("station", F.date_from_unix_date(F.col("part.day").cast("int")).alias("day"))
        .agg(F.sum("part.seconds").alias("observed_seconds"), F.sum(F.when(F.col("empty"), F.col("part.seconds")).otherwise(0)).alias("empty_seconds"))
    )


DAILY_EMPTY_TIME_SQL = FEED_READINGS_CTE + """,
points AS (
  SELECT station, ts, bool_or(status = '0') AS online, bool_or(status = '0' AND bikes = '0') AS empty
  FROM readings WHERE ts IS NOT NULL GROUP BY station, ts
),
spans AS (
  SELECT *, lead(ts) OVER (PARTITION BY station ORDER BY ts) AS until, date_trunc('day', ts) + INTERVAL 1 DAY AS midnight FROM points
),
kept AS (SELECT * FROM spans WHERE online AND until <= ts + INTERVAL 60 MINUTE),
parts AS (
  SELECT station, CAST(ts AS DATE) AS day, epoch(least(until, midnight)) - epoch(ts) AS s, empty FROM kept
  UNION ALL SELECT station, CAST(midnight AS DATE), epoch(until) - epoch(midnight), empty FROM kept WHERE until > midnight
)
SELECT station, day, sum(s)::BIGINT AS observed_seconds, coalesce(sum(s) FILTER (WHERE empty), 0)::BIGINT AS empty_seconds
FROM parts GROUP BY station, day
"""
