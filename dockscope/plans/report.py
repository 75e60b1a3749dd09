"""The whole stock-out analysis of a feed in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockscope.functions import slot
from dockscope.operators import build_episodes, count_by, episode_seconds, order_by_count, parse_readings, stockouts, with_reading_ts, with_share
from dockscope.plans.episodes import INTERVAL_MINUTES
from dockscope.plans.ingest import write_table


def station_report(lines: DataFrame, out: str, interval_minutes: int = INTERVAL_MINUTES) -> DataFrame:
    """Write ranking, weekday-hour profiles and episodes of feed ``lines(value)`` under ``out``; return a row per station.

    ``station, n_stockouts, peak_slot`` (the slot with most stock-outs, of
    equal ones the first by name), ``peak_pct, n_episodes, longest_seconds``,
    busiest station first.  The summary is made from the written tables, so the
    feed is parsed once per table and not again.  An unparseable stock-out time
    fails the job.
    """
    spark = lines.sparkSession
    timed = with_reading_ts(stockouts(parse_readings(lines.select("value")))).select("station", "ts")
    profiles = with_share(count_by(timed.select("station", slot("ts").alias("slot")), "station", "slot"), partition_by=["station"])
    write_table(profiles, f"{out}/profiles")
    write_table(build_episodes(timed, ["station"], interval_minutes * 60), f"{out}/episodes")
    profiles, episodes = spark.read.parquet(f"{out}/profiles"), spark.read.parquet(f"{out}/episodes")
    write_table(order_by_count(profiles.groupBy("station").agg(F.sum("n").cast("bigint").alias("n"))), f"{out}/ranking")
    peaks = profiles.groupBy("station").agg(
        F.sum("n").cast("bigint").alias("n_stockouts"), F.min(F.struct(-F.col("n"), "slot", "pct")).alias("peak"))
    lengths = episodes.groupBy("station").agg(F.count(F.lit(1)).alias("n_episodes"), F.max(episode_seconds()).alias("longest_seconds"))
    return peaks.join(lengths, "station").select(
        "station", "n_stockouts", F.col("peak.slot").alias("peak_slot"), F.col("peak.pct").alias("peak_pct"), "n_episodes", "longest_seconds",
    ).orderBy(F.col("n_stockouts").desc(), "station")
