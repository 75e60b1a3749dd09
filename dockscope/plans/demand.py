"""What stock-outs cost: rentals that could not take place because a station stood empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockscope.functions import is_stockout, parse_wall_clock, whole_number
from dockscope.operators.episodes import DAY_SECONDS
from dockscope.plans.common import FEED_READINGS_CTE, feed_readings

#: Longest time between two readings over which the number of bikes is followed.
MAX_STEP_SECONDS = 3600


def bike_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(station, t, seconds, empty, rentals)``: what happened from each reading time to the station's next.

    ``rentals`` is the drop in bikes; returned bikes hide some of them, so it is
    a lower bound.  Of several readings at one time the smallest number of bikes
    counts.  Readings without a number are ignored.  A reading of a day's first
    hour also closes the day before, so that each (station, day) is followed by
    itself and no task holds a busy station.
    """
    online = feed_readings(spark, tables_dir).where("status = '0'")
    points = (
        online.select("station", F.unix_timestamp(parse_wall_clock("time")).alias("t"), whole_number("bikes").alias("n"), is_stockout("status", "bikes").alias("empty"))
        .groupBy("station", "t").agg(F.min("n").alias("n"), F.bool_or("empty").alias("empty")).where("t is not null and n is not null")
        .withColumn("own_day", F.floor(F.col("t") / DAY_SECONDS))
    )
    early = F.col("t") % DAY_SECONDS <= MAX_STEP_SECONDS
    days = F.when(early, F.array("own_day", F.col("own_day") - 1)).otherwise(F.array("own_day"))
    following = F.lead(F.struct("t", "n")).over(Window.partitionBy("station", "day").orderBy("t"))
    return (
        points.withColumn("day", F.explode(days)).withColumn("next", following)
        .where((F.col("day") == F.col("own_day")) & (F.col("next.t") - F.col("t") <= MAX_STEP_SECONDS))
        .select("station", "t", (F.col("next.t") - F.col("t")).alias("seconds"), "empty", F.greatest(F.col("n") - F.col("next.n"), F.lit(0)).alias("rentals"))
    )


def lost_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and hour of day, the rentals lost by standing empty.

    The station's own rentals per hour while it had bikes at that time of day,
    times how long it had none: ``station, hour, empty_seconds,
    rentals_per_hour, lost_rentals``.  The last two are null where a station
    never had bikes at that time of day.
    """
    stocked = lambda column: F.sum(F.when(~F.col("empty"), F.col(column)))
    hour = F.floor(F.col("t") % DAY_SECONDS / 3600).cast("int")
    return (
        bike_changes(spark, tables_dir).groupBy("station", hour.alias("hour"))
        .agg(F.sum(F.when(F.col("empty"), F.col("seconds"))).alias("empty_seconds"), (stocked("rentals") * 3600 / stocked("seconds")).alias("rentals_per_hour"))
        .where("empty_seconds is not null")
        .withColumn("lost_rentals", F.col("rentals_per_hour") * F.col("empty_seconds") / 3600)
    )


LOST_RENTALS_SQL = FEED_READINGS_CTE + """,
points AS (
  SELECT station, ts, min(CAST(trim(bikes) AS BIGINT)) AS n, bool_or(bikes = '0') AS empty
  FROM readings WHERE status = '0' AND ts IS NOT NULL AND regexp_full_match(trim(bikes), '[0-9]{1,18}') GROUP BY station, ts
),
steps AS (
  SELECT station, hour(ts)::INTEGER AS hour, empty, epoch(lead(ts) OVER w) - epoch(ts) AS seconds, greatest(n - lead(n) OVER w, 0) AS rentals
  FROM points WINDOW w AS (PARTITION BY station ORDER BY ts)
),
totals AS (
  SELECT station, hour, sum(seconds) FILTER (WHERE empty) AS empty_seconds,
         sum(rentals) FILTER (WHERE NOT empty) * 3600.0 / sum(seconds) FILTER (WHERE NOT empty) AS rate
  FROM steps WHERE seconds <= 3600 GROUP BY station, hour
)
SELECT station, hour, empty_seconds::BIGINT AS empty_seconds, rate::DOUBLE AS rentals_per_hour, (rate * empty_seconds / 3600)::DOUBLE AS lost_rentals
FROM totals WHERE empty_seconds IS NOT NULL
"""
