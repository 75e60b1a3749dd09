"""Stations grouped by the shape of their weekday-hour stock-out profile.

Each station with stock-outs becomes a 168-long vector of its slot shares
(``pct / 100`` per weekday-hour slot, 0 for slots without stock-outs), and
k-means (Spark ML, iterative refinement of centroids) groups stations whose
stock-outs fall in similar hours of the week -- commuter-morning stations,
evening stations, weekend stations.  The profile matrix has one row per
station; the pivot over the fixed list of 168 slots needs no extra pass to
discover its columns.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscope.functions import WEEKDAY_NAMES
from dockscope.plans.profiles import all_station_slot_profiles

N_CLUSTERS = 4
SEED = 7
ALL_SLOTS = [f"{day}_{hour}" for day in WEEKDAY_NAMES for hour in range(24)]


def profile_matrix(profiles: DataFrame) -> DataFrame:
    """One row per station: its stock-outs ``n`` and a ``features`` vector of 168 slot shares."""
    wide = (
        profiles.groupBy("station")
        .pivot("slot", ALL_SLOTS)
        .agg(F.first(F.col("pct") / F.lit(100.0)))
        .na.fill(0.0, subset=ALL_SLOTS)
    )
    totals = profiles.groupBy("station").agg(F.sum("n").cast("bigint").alias("n"))
    assembled = VectorAssembler(inputCols=ALL_SLOTS, outputCol="features").transform(wide)
    return assembled.select("station", "features").join(totals, "station")


def station_profile_clusters(spark: SparkSession, tables_dir: str, k: int = N_CLUSTERS) -> DataFrame:
    """Each station with stock-outs, its cluster id and stock-outs, plus its squared distance to the centre."""
    matrix = profile_matrix(all_station_slot_profiles(spark, tables_dir))
    model = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster").fit(matrix)
    centres = model.clusterCenters()
    assigned = model.transform(matrix)
    centre_col = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    diff = F.aggregate(
        F.zip_with(vector_to_array("features"), F.element_at(centre_col, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return assigned.select("station", F.col("cluster").cast("int").alias("cluster"), "n", diff.alias("distance"))
