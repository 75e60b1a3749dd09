"""The feed against the operator's station register, and spelling variants.

Register names are matched to feed station names exactly.  Stock-outs are
counted per feed station before any join, so joins work on one row per
station, never on the raw feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscope.functions import normalized_name, weekday_name
from dockscope.operators import count_by
from dockscope.plans.common import FEED_READINGS_CTE, feed_readings, feed_stockouts, timed_stockouts
from dockscope.sources import read_profile_requests, read_station_directory

#: Most letters by which a name may differ from the register's.
MAX_EDITS = 2


def stations_never_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register records whose name equals no stock-out's station."""
    empty_stations = feed_stockouts(spark, tables_dir).select(F.col("station").alias("name")).distinct()
    return read_station_directory(spark, tables_dir).select("station_id", "name").join(
        empty_stations, "name", "left_anti"
    ).select("station_id", "name")


STATIONS_NEVER_EMPTY_SQL = FEED_READINGS_CTE + """
SELECT station_id, name FROM station_directory
WHERE name NOT IN (SELECT station FROM stockouts)
"""


def district_stockouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock-outs per district of the register record named like the station.

    When several records share a name, the one with the largest station_id
    decides.  Unmatched stock-outs are left out; a NULL district is a group.
    """
    per_station = count_by(feed_stockouts(spark, tables_dir), "station")
    register = read_station_directory(spark, tables_dir)
    by_name = register.groupBy(F.col("name").alias("station")).agg(
        F.max_by("district", "station_id").alias("district")
    )
    matched = per_station.join(by_name, "station")
    return matched.groupBy("district").agg(
        F.sum("n").cast("bigint").alias("n"), F.count_distinct("station").alias("n_stations")
    )


DISTRICT_STOCKOUTS_SQL = FEED_READINGS_CTE + """
SELECT d.district, count(*)::BIGINT AS n, count(DISTINCT s.station)::BIGINT AS n_stations
FROM stockouts s
JOIN (SELECT name, arg_max_null(district, station_id) AS district FROM station_directory GROUP BY name) d
  ON d.name = s.station
GROUP BY d.district
"""


def unknown_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed station names that match no register record, with their normal readings (status exactly '0').

    Pop-up stations, misspellings and case or spacing variants all show up here.
    """
    readings = feed_readings(spark, tables_dir).where(F.col("status") == F.lit("0"))
    names = read_station_directory(spark, tables_dir).select(F.col("name").alias("station")).distinct()
    return count_by(readings, "station", name="n_lines").join(names, "station", "left_anti")


UNKNOWN_STATIONS_SQL = FEED_READINGS_CTE + """
SELECT station, count(*)::BIGINT AS n_lines
FROM readings
WHERE status = '0' AND station NOT IN (SELECT name FROM station_directory)
GROUP BY station
"""


def station_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed spellings of one station that differ only in case, spacing or apostrophe style.

    Lines per spelling are counted first; the normal form is then computed per
    spelling and spellings are grouped by it.
    """
    readings = feed_readings(spark, tables_dir).where(F.col("status") == F.lit("0"))
    spellings = count_by(readings, "station", name="n_lines").withColumn("norm", normalized_name("station"))
    shared = spellings.groupBy("norm").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") >= 2)
    return spellings.join(shared.select("norm"), "norm").select("norm", "station", "n_lines")


STATION_NAME_VARIANTS_SQL = FEED_READINGS_CTE + """,
spellings AS (
  SELECT station, lower(regexp_replace(trim(replace(station, '’', ''''), ' '), ' +', ' ', 'g')) AS norm,
         count(*)::BIGINT AS n_lines
  FROM readings WHERE status = '0' GROUP BY station
)
SELECT norm, station, n_lines FROM spellings
WHERE norm IN (SELECT norm FROM spellings GROUP BY norm HAVING count(*) >= 2)
"""


def _pieces(name: Column, max_edits: int) -> Column:
    """A name in ``max_edits + 1`` pieces, each with its number and the name's length.

    So few edits leave one piece as it is, and move it by ``max_edits`` letters at most.
    """
    n, count = F.length(name), max_edits + 1
    begin = lambda i: F.floor(n * i / count)
    return F.array(*(F.struct(n.alias("n"), F.lit(i).alias("i"), F.substring(name, (begin(i) + 1).cast("int"), (begin(i + 1) - begin(i)).cast("int")).alias("piece"))
                     for i in range(count)))


def _possible_pieces(name: Column, max_edits: int) -> Column:
    """The pieces of every name within ``max_edits`` edits that may stand unchanged in this one."""
    lengths = F.sequence(F.greatest(F.length(name) - max_edits, F.lit(0)), F.length(name) + max_edits)
    count = max_edits + 1

    def shifted(n: Column, i: int) -> Column:
        begin, end = F.floor(n * i / count), F.floor(n * (i + 1) / count)
        starts = F.filter(F.sequence(begin - max_edits, begin + max_edits), lambda at: (at >= 0) & (at + end - begin <= F.length(name)))
        return F.transform(starts, lambda at: F.struct(
            n.alias("n"), F.lit(i).alias("i"), F.substring(name, (at + 1).cast("int"), (end - begin).cast("int")).alias("piece")))

    return F.array_distinct(F.flatten(F.transform(lengths, lambda n: F.concat(*(shifted(n, i) for i in range(count))))))


def nearest_names(names: DataFrame, register: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``(station, register_name, edits)`` for every row of ``names(station)``: the nearest of ``register(name)``.

    Names are compared in their normal form, letter by letter, but only where
    they share a piece, so not every name meets every other.  Ties go to the
    smallest register name.  Both columns are null if none is within
    ``max_edits``, or if the name is blank.
    """
    known = register.select("name").distinct().withColumn("known", normalized_name("name"))
    known = known.select("name", "known", F.explode(_pieces(F.col("known"), max_edits)).alias("key"))
    asked = names.withColumn("norm", normalized_name("station"))
    edits = F.levenshtein("norm", "known", max_edits)
    found = (
        asked.where("norm != ''").select("station", "norm", F.explode(_possible_pieces(F.col("norm"), max_edits)).alias("key")).join(known, "key")
        .select("station", "name", edits.alias("edits")).where("edits >= 0")
        .groupBy("station").agg(F.min(F.struct("edits", "name")).alias("best"))
    )
    return names.join(found, "station", "left").select("station", F.col("best.name").alias("register_name"), F.col("best.edits").alias("edits"))


def register_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likely register name for every feed or request name that the register lacks."""
    register = read_station_directory(spark, tables_dir).select("name")
    seen = feed_readings(spark, tables_dir).where(F.col("status") == F.lit("0")).select("station").distinct()
    names = seen.union(read_profile_requests(spark, tables_dir).select("station")).distinct()
    return nearest_names(names.join(register.withColumnRenamed("name", "station"), "station", "left_anti"), register)


def stockout_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock-outs and stations affected by district, weekday and hour, with every subtotal and the total.

    ``level`` names what a row is split by.  Stock-outs are counted per
    station, weekday and hour before they are joined with the register.
    """
    counted = count_by(timed_stockouts(spark, tables_dir).select("station", weekday_name("ts").alias("weekday"), F.hour("ts").alias("hour")), "station", "weekday", "hour")
    by_name = read_station_directory(spark, tables_dir).groupBy(F.col("name").alias("station")).agg(F.max_by("district", "station_id").alias("district"))
    split = ("district", "weekday", "hour")
    level = F.concat_ws("+", *(F.when(F.grouping(c) == 0, c) for c in split))
    cube = counted.join(by_name, "station", "left").cube(*split).agg(
        level.alias("level"), F.sum("n").cast("bigint").alias("n"), F.count_distinct("station").alias("n_stations"))
    return cube.select(F.when(F.col("level") == "", "total").otherwise(F.col("level")).alias("level"), *split, "n", "n_stations").where("n > 0")


STOCKOUT_CUBE_SQL = FEED_READINGS_CTE + """,
rows AS (
  SELECT s.station, d.district, dayname(s.ts) AS weekday, hour(s.ts)::INTEGER AS hour
  FROM stockouts s LEFT JOIN (SELECT name, arg_max_null(district, station_id) AS district FROM station_directory GROUP BY name) d ON d.name = s.station
)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(district) = 0 THEN 'district' END, CASE WHEN grouping(weekday) = 0 THEN 'weekday' END,
                                 CASE WHEN grouping(hour) = 0 THEN 'hour' END), ''), 'total') AS level,
       district, weekday, hour, count(*)::BIGINT AS n, count(DISTINCT station)::BIGINT AS n_stations
FROM rows GROUP BY CUBE (district, weekday, hour) HAVING count(*) > 0
"""
