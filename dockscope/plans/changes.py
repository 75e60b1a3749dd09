"""Days on which a station began to stand empty more, or less, than before."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscope.functions import is_stockout, parse_wall_clock
from dockscope.plans.common import feed_readings

# Tasks carry this module's functions with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Reading times that a day needs for its share to count.
MIN_TIMES = 24
#: Days that a level lasts at least.
MIN_DAYS = 7
#: What a further level must save in squared differences to be worth having.
LEVEL_COST = 0.2

_TIE = 1e-9


def level_starts(shares: np.ndarray, min_days: int = MIN_DAYS, level_cost: float = LEVEL_COST) -> list[int]:
    """Where the levels of a series begin that follow it best: least squared differences plus ``level_cost`` per level.

    Equally good choices go to fewer levels, then to earlier cuts.  A series
    shorter than ``min_days`` has no level.  The best levels of every rest of
    the series are found from its end, so the result is exact.
    """
    n = len(shares)
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (shares, shares**2))
    cost, levels, following = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.full(n + 1, n)
    cost[n] = 0.0
    for start in range(n - min_days, -1, -1):
        ends = np.arange(start + min_days, n + 1)
        apart = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = apart + level_cost + cost[ends]
        best = ends[total <= total.min() + _TIE]
        following[start] = best[np.argmin(levels[best])]
        cost[start], levels[start] = total.min(), levels[following[start]] + 1
    starts, at = [], 0
    while at < n and np.isfinite(cost[at]):
        starts.append(at)
        at = int(following[at])
    return starts


def daily_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(station, day, share)``: the part of a day's distinct reading times at which the station was empty."""
    online = feed_readings(spark, tables_dir).where("status = '0'")
    times = (
        online.groupBy("station", parse_wall_clock("time").alias("ts")).agg(F.bool_or(is_stockout("status", "bikes")).alias("empty"))
        .where("ts is not null")
    )
    return (
        times.groupBy("station", F.to_date("ts").alias("day")).agg(F.count("*").alias("n"), F.avg(F.col("empty").cast("int")).alias("share"))
        .where(F.col("n") >= MIN_TIMES).drop("n")
    )


def empty_time_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days on which a station's daily share of empty readings moved to a new level.

    ``station, day, share_before, share_after``: the mean share of the level
    before and of the one that begins.  A task sees one row per day of a
    station, however often the station reports.
    """

    def shifts(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        starts = level_starts(days["share"].to_numpy())
        means = [part.mean() for part in np.split(days["share"].to_numpy(), starts[1:])]
        return pd.DataFrame({
            "station": days["station"][starts[1:]], "day": days["day"][starts[1:]], "share_before": means[:-1], "share_after": means[1:]})

    return daily_shares(spark, tables_dir).groupBy("station").applyInPandas(
        shifts, "station string, day date, share_before double, share_after double")
