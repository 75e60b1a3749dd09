"""Answers to analyst profile requests.

Each request names a station as typed into a form and optionally a sampling
interval in minutes.  Names match feed stations exactly (no trimming or case
folding); unknown names find nothing, and duplicate requests are each
answered.  Work is done once per distinct requested station (or station and
interval), then joined back to the requests, so a station requested many
times is not recomputed per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscope.functions import slot
from dockscope.operators import build_episodes, count_by, with_share
from dockscope.plans.common import FEED_READINGS_CTE, feed_stockouts, timed_stockouts
from dockscope.plans.profiles import SLOT_SQL_EXPR
from dockscope.sources import read_profile_requests


def request_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with the stock-out total of its station (0 when none or unknown)."""
    requests = read_profile_requests(spark, tables_dir)
    totals = count_by(feed_stockouts(spark, tables_dir), "station")
    return requests.select("request_id", "station").join(totals, "station", "left").select(
        "request_id", "station", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


REQUEST_TOTALS_SQL = FEED_READINGS_CTE + """
SELECT r.request_id, r.station, coalesce(t.n, 0)::BIGINT AS n
FROM profile_requests r
LEFT JOIN (SELECT station, count(*) AS n FROM stockouts GROUP BY station) t ON t.station = r.station
"""


def request_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with the weekday-hour profile of its station: slot, n and percentage."""
    requests = read_profile_requests(spark, tables_dir)
    rows = timed_stockouts(spark, tables_dir)
    counts = count_by(rows.select("station", slot("ts").alias("slot")), "station", "slot")
    profiles = with_share(counts, partition_by=["station"])
    return requests.select("request_id", "station").join(profiles, "station").select(
        "request_id", "slot", "n", "pct"
    )


REQUEST_PROFILES_SQL = FEED_READINGS_CTE + f"""
SELECT r.request_id, p.slot, p.n, p.pct
FROM profile_requests r
JOIN (SELECT station, slot, n, (n::DOUBLE / sum(n) OVER (PARTITION BY station)) * 100 AS pct
      FROM (SELECT station, {SLOT_SQL_EXPR} AS slot, count(*)::BIGINT AS n FROM stockouts GROUP BY 1, 2)) p
  ON p.station = r.station
"""


def request_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with the episodes of its station under the request's own interval.

    Requests without a positive interval get no rows.  Episodes are built once
    per distinct (station, interval) pair, from stock-outs counted per second,
    so no raw reading enters a join.
    """
    requests = read_profile_requests(spark, tables_dir).where(F.col("measurement_minutes") > 0)
    pairs = requests.select("station", (F.col("measurement_minutes").cast("bigint") * 60).alias("interval_s")).distinct()
    points = count_by(timed_stockouts(spark, tables_dir), "station", "ts").join(pairs, "station")
    eps = build_episodes(points, ["station", "interval_s"], "interval_s", count="n")
    keyed = requests.select(
        "request_id", "station", (F.col("measurement_minutes").cast("bigint") * 60).alias("interval_s")
    )
    return keyed.join(eps, ["station", "interval_s"]).select("request_id", "station", "start_ts", "end_ts", "n")


REQUEST_EPISODES_SQL = FEED_READINGS_CTE + """,
pairs AS (
  SELECT DISTINCT station, measurement_minutes * 60 AS gap FROM profile_requests WHERE measurement_minutes > 0
),
pts AS (
  SELECT p.station, p.gap, s.ts, count(*) AS c FROM stockouts s JOIN pairs p ON p.station = s.station
  GROUP BY 1, 2, 3
),
flags AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > gap THEN 1 ELSE 0 END AS st
  FROM pts WINDOW w AS (PARTITION BY station, gap ORDER BY ts)
),
grp AS (
  SELECT *, sum(st) OVER (PARTITION BY station, gap ORDER BY ts ROWS UNBOUNDED PRECEDING) AS g FROM flags
),
eps AS (
  SELECT station, gap, min(ts) AS start_ts, max(ts) AS end_ts, sum(c)::BIGINT AS n FROM grp GROUP BY station, gap, g
)
SELECT r.request_id, r.station, e.start_ts, e.end_ts, e.n
FROM profile_requests r JOIN eps e ON e.station = r.station AND e.gap = r.measurement_minutes * 60
WHERE r.measurement_minutes > 0
"""
