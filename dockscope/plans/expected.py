"""The chance that a station is empty at each hour of the week, also where it has few readings or none.

A new station has been seen in a few slots only.  What it showed in nearby
slots tells much about the others, and so does the rest of the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockscope.functions import is_stockout, parse_wall_clock
from dockscope.plans.common import feed_readings

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
WEEK_HOURS = 168
#: What a reading counts for slots so many hours before and after its own.
NEAR_WEIGHTS = {0: 1.0, 1: 0.5, 2: 0.1}
#: The same around the same hour of the other weekdays.
OTHER_DAY_WEIGHTS = {0: 0.3, 1: 0.05}
#: Readings that the guess from the network's shares is worth.
PRIOR_READINGS = 1.0
#: Empty readings, seen and expected, with which every station's level starts.
LEVEL_READINGS = 5.0


def slot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(station, slot, n, empty)``: readings and stock-outs in each hour of the week, from 0 on Monday at midnight."""
    online = feed_readings(spark, tables_dir).where("status = '0'")
    timed = online.select("station", parse_wall_clock("time").alias("ts"), is_stockout("status", "bikes").cast("int").alias("empty")).where("ts is not null")
    return timed.groupBy("station", (F.weekday("ts") * 24 + F.hour("ts")).alias("slot")).agg(F.count("*").alias("n"), F.sum("empty").alias("empty"))


def expected_shares(counts: DataFrame) -> DataFrame:
    """``(station, slot, p)`` for every station in ``counts`` and all 168 slots.

    Readings count for their own slot and, with less weight, for those around
    it and for the same hour of other days.  To these comes a guess: the
    network's share in the slot, scaled by how much more or less often than
    the network the station is empty.  A slot without any reading in the
    network takes the mean of the other slots.
    """
    # Joins filter out nulls below the counts; where all three uses of the counts do so alike, the feed is read once.
    counts = counts.where("station is not null and slot is not null")
    offsets = {shift % WEEK_HOURS: weight
               for day in range(7) for hours, weight in (OTHER_DAY_WEIGHTS if day else NEAR_WEIGHTS).items() for shift in (day * 24 + hours, day * 24 - hours)}
    reach = F.explode(F.array(*(F.struct(F.lit(o).alias("offset"), F.lit(w).alias("weight")) for o, w in offsets.items())))
    around = (
        counts.select("*", reach.alias("r")).groupBy("station", ((F.col("slot") + F.col("r.offset")) % WEEK_HOURS).alias("slot"))
        .agg(F.sum(F.col("n") * F.col("r.weight")).alias("n"), F.sum(F.col("empty") * F.col("r.weight")).alias("empty"))
    )
    seen = counts.groupBy("slot").agg((F.sum("empty") / F.sum("n")).alias("seen"))
    slots = counts.sparkSession.range(WEEK_HOURS).select(F.col("id").cast("int").alias("slot"))
    # 168 rows, however large the feed.
    network = F.broadcast(slots.join(seen, "slot", "left").select("slot", F.coalesce("seen", F.avg("seen").over(Window.partitionBy())).alias("share")))
    levels = counts.join(network, "slot").groupBy("station").agg(
        ((F.sum("empty") + LEVEL_READINGS) / (F.sum(F.col("n") * F.col("share")) + LEVEL_READINGS)).alias("level"))
    guess = F.least(F.col("share") * F.col("level"), F.lit(1.0)) * PRIOR_READINGS
    return (
        levels.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1)))).join(network, "slot").join(around, ["station", "slot"], "left")
        .select("station", "slot", ((F.coalesce("empty", F.lit(0.0)) + guess) / (F.coalesce("n", F.lit(0.0)) + PRIOR_READINGS)).alias("p"))
    )


def expected_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected share of empty readings of every station in every slot, such as ``Monday_8``: ``station, slot, p``."""
    day = F.array(*map(F.lit, WEEKDAYS))[F.floor(F.col("slot") / 24).cast("int")]
    return expected_shares(slot_counts(spark, tables_dir)).select("station", F.concat_ws("_", day, F.col("slot") % 24).alias("slot"), "p")
