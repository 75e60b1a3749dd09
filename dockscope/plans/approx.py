"""Approximate answers in bounded memory.

For feeds too large to count exactly in one pass these jobs trade a stated
error for memory that does not grow with the data: theta sketches for
distinct stations, a frequent-items sketch for the busiest stations and an
approximate percentile for episode durations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscope.operators import episode_seconds
from dockscope.operators.sketches import approx_distinct
from dockscope.plans.common import FEED_READINGS_CTE, feed_stockouts, timed_stockouts
from dockscope.plans.episodes import EPISODES_CTE, episodes

# Stations that the frequent-items sketch tracks; its error is then about 0.02% of all stock-outs.
TRACKED_STATIONS = 10_000
# Report stations whose estimate reaches 0.75% of all stock-outs: every
# station with 1% or more is then reported, none under 0.5% can be.
REPORT_SHARE = 0.0075
QUANTILES = (0.5, 0.9, 0.99)
PERCENTILE_ACCURACY = 10_000


def approx_station_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct stations with a stock-out (exact below 16,384 stations)."""
    rows = feed_stockouts(spark, tables_dir)
    return rows.agg(F.coalesce(approx_distinct("station"), F.lit(0)).cast("bigint").alias("n_stations"))


APPROX_STATION_COUNT_SQL = FEED_READINGS_CTE + """
SELECT count(DISTINCT station)::BIGINT AS n_stations FROM stockouts
"""


def approx_daily_distinct_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading day, the estimated number of distinct stations that ran empty."""
    rows = timed_stockouts(spark, tables_dir).select("station", F.to_date("ts").alias("day"))
    return rows.groupBy("day").agg(approx_distinct("station").cast("bigint").alias("n_stations"))


APPROX_DAILY_DISTINCT_STATIONS_SQL = FEED_READINGS_CTE + """
SELECT CAST(ts AS DATE) AS day, count(DISTINCT station)::BIGINT AS n_stations FROM stockouts GROUP BY 1
"""


APPROX_TOP_STATIONS_SQL = FEED_READINGS_CTE + """
SELECT station, n FROM (SELECT station, count(*) AS n, sum(count(*)) OVER () AS t FROM stockouts GROUP BY station)
WHERE n >= 0.0075 * t
"""


def approx_top_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations holding at least about one percent of all stock-outs, with estimated counts."""
    most = int(1 / REPORT_SHARE) + 1
    sketch = feed_stockouts(spark, tables_dir).agg(
        F.expr(f"approx_top_k(station, {most}, {TRACKED_STATIONS})").alias("top"), F.count(F.lit(1)).alias("total"))
    found = sketch.select("total", F.explode("top").alias("t")).where(F.col("t.count") >= F.lit(REPORT_SHARE) * F.col("total"))
    return found.select(F.col("t.item").alias("station"), F.col("t.count").alias("n_est"))


def approx_episode_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and upper quantiles of episode durations in seconds.

    The percentile summary has a rank error of at most 1/10,000 of the number
    of episodes.
    """
    eps = episodes(spark, tables_dir).select(episode_seconds().alias("seconds"))
    qs = eps.agg(F.percentile_approx("seconds", list(QUANTILES), PERCENTILE_ACCURACY).alias("_v"))
    return qs.select(
        F.posexplode("_v").alias("_i", "_s")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("_i") + 1).alias("q"),
        F.col("_s").cast("double").alias("seconds"),
    )


APPROX_EPISODE_QUANTILES_SQL = EPISODES_CTE + """
SELECT 0.5::DOUBLE AS q, quantile_disc(seconds, 0.5)::DOUBLE AS seconds FROM episodes
UNION ALL SELECT 0.9, quantile_disc(seconds, 0.9)::DOUBLE FROM episodes
UNION ALL SELECT 0.99, quantile_disc(seconds, 0.99)::DOUBLE FROM episodes
ORDER BY q
"""
