"""Outages: how long stations stand empty, and whether one running empty is a warning for the next.

An outage is a run of successive readings of a station that all show no bikes,
at most an hour apart.  Unlike an episode, it ends as soon as a reading shows
bikes, so every reading counts, not only the stock-outs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockscope.functions import is_stockout, parse_wall_clock
from dockscope.operators.episodes import DAY_SECONDS
from dockscope.plans.common import FEED_READINGS_CTE, feed_readings

#: Longest time between two readings of one outage.
MAX_STEP_SECONDS = 3600


def _merge(runs: DataFrame, *group: str) -> DataFrame:
    """Join neighbouring runs ``(since, last, following, empty)`` of each group that are equally empty; ``following`` is the reading after."""
    along = Window.partitionBy(*group).orderBy("since")
    goes_on = (F.lag("empty").over(along) == F.col("empty")) & (~F.col("empty") | (F.col("since") - F.lag("last").over(along) <= MAX_STEP_SECONDS))
    return (
        runs.withColumn("run", F.sum(F.when(goes_on, 0).otherwise(1)).over(along))
        .withColumn("following", F.coalesce(F.lead("since").over(along), "following"))
        .groupBy(*group, "run", "empty").agg(F.min("since").alias("since"), F.max("last").alias("last"), F.max_by("following", "since").alias("following"))
        .drop("run")
    )


def outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(station, since, last, following)`` in seconds: first and last empty reading and the station's next reading, if any.

    Readings are merged within each day first, so no task sorts all readings
    of a busy station.
    """
    online = feed_readings(spark, tables_dir).where("status = '0'")
    points = (
        online.groupBy("station", F.unix_timestamp(parse_wall_clock("time")).alias("since"))
        .agg(F.bool_or(is_stockout("status", "bikes")).alias("empty")).where(F.col("since").isNotNull())
        .withColumn("last", F.col("since")).withColumn("following", F.lit(None).cast("long"))
        .withColumn("day", F.floor(F.col("since") / DAY_SECONDS))
    )
    return _merge(_merge(points, "station", "day"), "station").where("empty").drop("empty")


OUTAGES_CTE = FEED_READINGS_CTE + """,
points AS (
  SELECT station, ts, bool_or(bikes = '0') AS empty FROM readings WHERE status = '0' AND ts IS NOT NULL GROUP BY station, ts
),
steps AS (
  SELECT *, lead(ts) OVER w AS following,
         CASE WHEN lag(empty) OVER w AND ts <= lag(ts) OVER w + INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS begins
  FROM points WINDOW w AS (PARTITION BY station ORDER BY ts)
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY station ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM steps),
outages AS (
  SELECT station, min(ts) AS since, max(ts) AS last,
         CASE WHEN bool_and(following IS NOT NULL) THEN max(following) END AS following
  FROM numbered WHERE empty GROUP BY station, run
)"""


def stockout_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """By hour of day in which an outage begins, the chance that it lasts longer than each length seen.

    The product-limit estimate: an outage whose end nobody saw, as the station
    fell silent, counts among those at risk up to its last reading.  Returns
    ``start_hour, seconds, at_risk, ended, p``.
    """
    seen = F.coalesce(F.col("following") - F.col("last") <= MAX_STEP_SECONDS, F.lit(False))
    lengths = outages(spark, tables_dir).select(
        F.floor(F.col("since") % DAY_SECONDS / 3600).cast("int").alias("start_hour"),
        (F.when(seen, F.col("following")).otherwise(F.col("last")) - F.col("since")).alias("seconds"), seen.cast("long").alias("seen"))
    counted = lengths.groupBy("start_hour", "seconds").agg(F.count("*").alias("n"), F.sum("seen").alias("ended"))
    by_length = Window.partitionBy("start_hour").orderBy("seconds")
    longer = by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        counted.withColumn("at_risk", F.sum("n").over(longer)).where("ended > 0")
        .withColumn("p", F.product(1 - F.col("ended") / F.col("at_risk")).over(by_length))
        .select("start_hour", "seconds", "at_risk", "ended", "p")
    )


STOCKOUT_SURVIVAL_SQL = OUTAGES_CTE + """,
lengths AS (
  SELECT hour(since) AS start_hour, coalesce(following <= last + INTERVAL 60 MINUTE, false) AS seen,
         epoch(CASE WHEN following <= last + INTERVAL 60 MINUTE THEN following ELSE last END) - epoch(since) AS seconds
  FROM outages
),
marks AS (SELECT start_hour, seconds, count(*) AS ended FROM lengths WHERE seen GROUP BY ALL),
risks AS (
  SELECT m.start_hour, m.seconds, m.ended, count(*) AS at_risk FROM marks m JOIN lengths l ON l.start_hour = m.start_hour AND l.seconds >= m.seconds
  GROUP BY ALL
)
SELECT start_hour::INTEGER, seconds::BIGINT, at_risk::BIGINT, ended::BIGINT,
       product(1 - ended / at_risk) OVER (PARTITION BY start_hour ORDER BY seconds ROWS UNBOUNDED PRECEDING) AS p
FROM risks
"""
