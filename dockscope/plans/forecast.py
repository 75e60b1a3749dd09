"""Stock-out forecast: the chance that a station runs empty in a given clock hour.

The unit is a (station, clock hour) in which the station sent at least one
normal reading (status '0'); its label is whether that hour holds a
stock-out.  Stock-outs come in episodes, so the strongest signal available
before an hour starts is the station's state at its last reading before
that hour.  Each unit gets a lag state from the station's previous unit:
empty or not at its last reading, and whether that unit is the hour just
before (state 0-3), or no earlier unit (state 4).  The model is a smoothed
rate table learnt with aggregations over the training months:

    p(station, state) = (empty + M * p(state)) / (hours + M)

Scoring an hour uses only readings before it.  The per-station lag runs over
hour units (at most one row per station and hour), and rate tables have one
row per state or per station and state, and nothing is collected.  Learning
and scoring share the hour units, so the feed is read once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockscope.functions import is_stockout, parse_wall_clock
from dockscope.plans.common import feed_readings

TRAIN_FROM = dt.date(2025, 3, 1)
TRAIN_TO = dt.date(2025, 4, 15)
SCORE_FROM = dt.date(2025, 4, 16)
SCORE_TO = dt.date(2025, 4, 30)
# Pseudo-count pulling a station's rate for a state towards the network's.
STATION_WEIGHT = 8.0


def station_hours(readings: DataFrame) -> DataFrame:
    """One row per (station, clock hour) with a normal reading: its label and its lag state."""
    ts = parse_wall_clock("time")
    rows = readings.where(F.col("status") == F.lit("0")).select(
        "station", ts.alias("ts"), is_stockout("status", "bikes").cast("int").alias("_so")
    )
    # The latest reading's time with its state in the last bit: a plain number, which is aggregated without sorting the feed.
    last = F.max(F.unix_timestamp("ts") * 2 + F.col("_so"))
    units = rows.groupBy("station", (F.to_date("ts").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour("ts"))).alias("hour_start")).agg(
        F.max("_so").alias("label"), F.pmod(last, F.lit(2)).cast("int").alias("_last_empty")
    ).where(F.col("hour_start").isNotNull())
    along = Window.partitionBy("station").orderBy("hour_start")
    prev_hour = F.lag("hour_start").over(along)
    prev_empty = F.lag("_last_empty").over(along)
    adjacent = (F.unix_timestamp("hour_start") - F.unix_timestamp(prev_hour)) <= F.lit(3600)
    state = F.when(prev_hour.isNull(), F.lit(4)).otherwise(
        prev_empty + F.when(adjacent, F.lit(0)).otherwise(F.lit(2))
    )
    return units.select("station", "hour_start", "label", state.alias("state"))


def with_rates(units: DataFrame, train: Column) -> DataFrame:
    """Add what the units chosen by ``train`` tell of each unit's state.

    ``prior`` is the network's rate in that state, ``_e`` and ``_h`` are the
    station's empty hours and all its hours in it.
    """
    network = units.where(train).groupBy("state").agg((F.sum("label") / F.count(F.lit(1))).alias("prior"))
    alike = Window.partitionBy("station", "state")
    return units.select(
        "*", F.sum(F.when(train, F.col("label"))).over(alike).alias("_e"), F.count(F.when(train, F.lit(1))).over(alike).alias("_h")
    ).join(F.broadcast(network), "state", "left")


def score(units: DataFrame) -> DataFrame:
    """Probability of a stock-out for each (station, hour_start) of units with their rates."""
    e = F.coalesce(F.col("_e"), F.lit(0)).cast("double")
    prior = F.coalesce(F.col("prior"), F.lit(0.0))
    p = (e + F.lit(STATION_WEIGHT) * prior) / (F.col("_h").cast("double") + F.lit(STATION_WEIGHT))
    return units.select("station", "hour_start", p.alias("p"))


def stockout_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from 1 March - 15 April 2025 and score every station-hour of 16-30 April 2025."""
    units = station_hours(feed_readings(spark, tables_dir))
    day = F.to_date("hour_start")
    rated = with_rates(units, day.between(F.lit(TRAIN_FROM), F.lit(TRAIN_TO)))
    return score(rated.where(day.between(F.lit(SCORE_FROM), F.lit(SCORE_TO))))
