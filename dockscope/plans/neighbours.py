"""Neighbouring stations: empty at the same time, or one after the other.

Pairs of stations within walking distance are found by map cells.  Their times
meet by hour (or half hour), after each station's readings have been merged, so
a station that reports every few seconds costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockscope.functions import is_stockout, parse_wall_clock
from dockscope.plans.alternatives import great_circle_distance, station_positions
from dockscope.plans.common import FEED_READINGS_CTE, feed_readings
from dockscope.plans.outages import OUTAGES_CTE, outages
from dockscope.sources import read_station_directory

WALKING_M = 500.0
HOUR = 3600
#: Time after a station runs empty in which a neighbour's running empty counts as following it.
FOLLOWS_SECONDS = 1800


def station_pairs(positions: DataFrame, within: float = WALKING_M) -> DataFrame:
    """``(station_a, station_b)`` in both orders for different stations at most ``within`` metres apart."""
    # A cell is twice as wide as the distance, so what lies within it is in one of two cells along each axis.
    cell = lambda shift: F.transform("place", lambda x: F.floor((x + shift) / (2 * within)))
    low, high = cell(-within), cell(within)
    around = F.array_distinct(F.array(*(F.array(*((high if corner >> axis & 1 else low)[axis] for axis in range(3))) for corner in range(8))))
    others = positions.select(F.col("station").alias("station_b"), F.col("lon").alias("other_lon"), F.col("lat").alias("other_lat"), cell(0).alias("cell"))
    return (
        positions.select(F.col("station").alias("station_a"), "lon", "lat", F.explode(around).alias("cell")).join(others, "cell")
        .where((F.col("station_a") != F.col("station_b")) & (great_circle_distance() <= within)).select("station_a", "station_b")
    )


def observed_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(station, hour, since, until, empty)``: the seconds of each hour in which a station is known to be empty, or not.

    A reading counts until the station's next one, if that comes within an
    hour, and not at all while the station is offline.
    """
    readings = feed_readings(spark, tables_dir).select("station", "status", "bikes", F.unix_timestamp(parse_wall_clock("time")).alias("since"))
    own = F.floor(F.col("since") / HOUR)
    # A reading also closes a span of the hour before.
    points = (
        readings.groupBy("station", "since").agg(F.bool_or(F.col("status") == "0").alias("online"), F.bool_or(is_stockout("status", "bikes")).alias("empty"))
        .where(F.col("since").isNotNull()).withColumn("hour", F.explode(F.array(own, own - 1)))
        .withColumn("until", F.lead("since").over(Window.partitionBy("station", "hour").orderBy("since")))
        .where(F.col("online") & (own == F.col("hour")) & (F.col("until") - F.col("since") <= HOUR))
    )
    end = (F.col("hour") + 1) * HOUR
    parts = F.explode(F.array(F.struct("hour", "since", F.least("until", end).alias("until")),
                              F.struct((F.col("hour") + 1).alias("hour"), end.alias("since"), F.col("until").alias("until"))))
    along = Window.partitionBy("station", "hour").orderBy("since")
    goes_on = (F.lag("until").over(along) == F.col("since")) & (F.lag("empty").over(along) == F.col("empty"))
    return (
        points.select("station", "empty", parts.alias("part")).select("station", "empty", "part.*").where("until > since")
        .withColumn("run", F.sum(F.when(goes_on, 0).otherwise(1)).over(along))
        .groupBy("station", "hour", "run", "empty").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("run")
    )


def simultaneous_stockouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring stations that were ever empty together: ``station_a, station_b, observed_seconds, empty_seconds``.

    Times count where both stations were observed.
    """
    spans = observed_spans(spark, tables_dir)
    pairs = station_pairs(station_positions(read_station_directory(spark, tables_dir))).where("station_a < station_b")
    one = spans.select(F.col("station").alias("station_a"), "hour", F.col("since").alias("since_a"), F.col("until").alias("until_a"), F.col("empty").alias("empty_a"))
    other = spans.withColumnRenamed("station", "station_b")
    seconds = F.least("until", "until_a") - F.greatest("since", "since_a")
    return (
        one.join(pairs, "station_a").join(other, ["station_b", "hour"]).where(seconds > 0)
        .groupBy("station_a", "station_b")
        .agg(F.sum(seconds).alias("observed_seconds"), F.sum(F.when(F.col("empty") & F.col("empty_a"), seconds).otherwise(0)).alias("empty_seconds"))
        .where("empty_seconds > 0")
    )


_PAIRS_CTE = """,
places AS (
  SELECT name, radians(lon) AS lon, radians(lat) AS lat FROM station_directory
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY opened_on DESC NULLS LAST, station_id DESC) = 1
),
pairs AS (
  SELECT a.name AS a, b.name AS b FROM places a JOIN places b ON a.name <> b.name
  WHERE 2 * 6371000 * asin(sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2)) <= 500
)"""

SIMULTANEOUS_STOCKOUTS_SQL = FEED_READINGS_CTE + _PAIRS_CTE + """,
points AS (
  SELECT station, epoch(ts)::BIGINT AS t, bool_or(status = '0') AS online, bool_or(status = '0' AND bikes = '0') AS empty
  FROM readings WHERE ts IS NOT NULL GROUP BY ALL
),
spans AS (
  SELECT * FROM (SELECT *, lead(t) OVER (PARTITION BY station ORDER BY t) AS until FROM points) WHERE online AND until <= t + 3600
)
SELECT p.a AS station_a, p.b AS station_b, sum(least(x.until, y.until) - greatest(x.t, y.t))::BIGINT AS observed_seconds,
       (sum(least(x.until, y.until) - greatest(x.t, y.t)) FILTER (WHERE x.empty AND y.empty))::BIGINT AS empty_seconds
FROM pairs p JOIN spans x ON x.station = p.a JOIN spans y ON y.station = p.b AND y.t < x.until AND x.t < y.until
WHERE p.a < p.b GROUP BY ALL HAVING empty_seconds > 0
"""


def stockout_cascades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a neighbour runs empty within half an hour after a station does.

    ``station, next_station, n_outages`` (of the station), ``n_followed`` and
    ``mean_seconds`` (wait until the first outage of the neighbour).
    """
    starts = outages(spark, tables_dir).select("station", "since")
    pairs = station_pairs(station_positions(read_station_directory(spark, tables_dir))).toDF("station", "next_station")
    slot = F.floor(F.col("since") / FOLLOWS_SECONDS)
    later = starts.select(F.col("station").alias("next_station"), F.col("since").alias("next_since"), F.explode(F.array(slot, slot - 1)).alias("slot"))
    wait = F.col("next_since") - F.col("since")
    followed = (
        starts.withColumn("slot", slot).join(pairs, "station").join(later, ["next_station", "slot"]).where((wait > 0) & (wait <= FOLLOWS_SECONDS))
        .groupBy("station", "next_station", "since").agg(F.min(wait).alias("wait"))
        .groupBy("station", "next_station").agg(F.count("*").alias("n_followed"), F.avg("wait").alias("mean_seconds"))
    )
    totals = starts.groupBy("station").agg(F.count("*").alias("n_outages"))
    return followed.join(totals, "station").select("station", "next_station", "n_outages", "n_followed", "mean_seconds")


STOCKOUT_CASCADES_SQL = OUTAGES_CTE + _PAIRS_CTE + """,
waits AS (
  SELECT o.station, p.b AS next_station, o.since, min(epoch(n.since) - epoch(o.since)) AS wait
  FROM outages o JOIN pairs p ON p.a = o.station
  JOIN outages n ON n.station = p.b AND n.since > o.since AND n.since <= o.since + INTERVAL 30 MINUTE GROUP BY ALL
)
SELECT w.station, w.next_station, t.n AS n_outages, count(*)::BIGINT AS n_followed, avg(w.wait) AS mean_seconds
FROM waits w JOIN (SELECT station, count(*)::BIGINT AS n FROM outages GROUP BY station) t ON t.station = w.station GROUP BY ALL
"""
