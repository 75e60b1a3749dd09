"""Station rankings and per-station counts over the whole feed.

A stock-out is a seven-field reading with status and bikes both exactly the
string '0'.  Every line counts (repeats and resent files included) and station
names match exactly as written.  Each job is ``(spark, tables_dir) ->
DataFrame``; the ``*_SQL`` constants state the same result in plain SQL over
tables of the same names and are used to check the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscope.functions import collector, initial, is_stockout, split_fields, whole_number
from dockscope.operators import (
    count_by,
    parse_readings,
    dense_positions,
    order_by_count,
    stockouts,
    sum_count_by,
    top,
    with_share,
)
from dockscope.plans.common import DEFAULT_STATION, FEED_READINGS_CTE, feed_readings, feed_stockouts
from dockscope.sources import allow_list, only_named_files, read_dock_lines, read_replay_files

TOP_K = 10


def station_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations by number of stock-out readings, most first; the flagship job.

    Scan (only ``value``) -> split and filter -> partial and final hash
    aggregate on station -> sort.  Stations without stock-outs have no row.
    """
    return order_by_count(count_by(feed_stockouts(spark, tables_dir), "station"))


STATION_RANKING_SQL = FEED_READINGS_CTE + """
SELECT station, count(*)::BIGINT AS n FROM stockouts GROUP BY station ORDER BY n DESC, station
"""


def station_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct stations with a stock-out (0 when there are none)."""
    return feed_stockouts(spark, tables_dir).agg(F.count_distinct("station").alias("n_stations"))


STATION_COUNT_SQL = FEED_READINGS_CTE + """
SELECT count(DISTINCT station)::BIGINT AS n_stations FROM stockouts
"""


def top_stations(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` stations with the most stock-outs, ties broken by name."""
    return top(count_by(feed_stockouts(spark, tables_dir), "station"), k)


TOP_STATIONS_SQL = FEED_READINGS_CTE + """
SELECT station, count(*)::BIGINT AS n FROM stockouts GROUP BY station ORDER BY n DESC, station LIMIT 10
"""


def station_total(spark: SparkSession, tables_dir: str, station: str = DEFAULT_STATION) -> DataFrame:
    """Stock-outs of one station, matched exactly; no row if it has none."""
    rows = feed_stockouts(spark, tables_dir).where(F.col("station") == F.lit(station))
    return count_by(rows, "station")


STATION_TOTAL_SQL = FEED_READINGS_CTE + """
SELECT station, count(*)::BIGINT AS n FROM stockouts
WHERE station = 'Harbourgate Central Hub' GROUP BY station
"""


def count_by_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock-outs by the first character of the station name (empty name: '')."""
    rows = feed_stockouts(spark, tables_dir).select(initial("station").alias("initial"))
    return order_by_count(count_by(rows, "initial"), key="initial")


COUNT_BY_INITIAL_SQL = FEED_READINGS_CTE + """
SELECT substring(station, 1, 1) AS initial, count(*)::BIGINT AS n FROM stockouts
GROUP BY 1 ORDER BY n DESC, initial
"""


def station_sum_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station over all seven-field lines: sum of whole-number bikes and number of lines."""
    rows = feed_readings(spark, tables_dir).select("station", whole_number("bikes").alias("bikes_n"))
    return sum_count_by(rows, "station", "bikes_n")


STATION_SUM_COUNT_SQL = FEED_READINGS_CTE + """
SELECT station,
       sum(CASE WHEN regexp_full_match(trim(bikes), '[0-9]+') THEN TRY_CAST(trim(bikes) AS BIGINT) END)::BIGINT AS total,
       count(*)::BIGINT AS n
FROM readings GROUP BY station
"""


def stockout_share_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's stock-outs and percentage of all stock-outs."""
    counts = count_by(feed_stockouts(spark, tables_dir), "station")
    return order_by_count(with_share(counts))


STOCKOUT_SHARE_BY_STATION_SQL = FEED_READINGS_CTE + """
SELECT station, n, (n::DOUBLE / sum(n) OVER ()) * 100 AS pct
FROM (SELECT station, count(*)::BIGINT AS n FROM stockouts GROUP BY station)
ORDER BY n DESC, station
"""


def station_rank_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations with their dense position in the ranking (equal counts share a position)."""
    counts = count_by(feed_stockouts(spark, tables_dir), "station")
    return dense_positions(counts).select("station", "n", "position").orderBy("position", "station")


STATION_RANK_POSITIONS_SQL = FEED_READINGS_CTE + """
SELECT station, n, (dense_rank() OVER (ORDER BY n DESC))::INTEGER AS position
FROM (SELECT station, count(*)::BIGINT AS n FROM stockouts GROUP BY station)
ORDER BY position, station
"""


def dedup_station_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking that counts each distinct stock-out line once, across repeats and resent files.

    Distinct line values are found with a partial-then-final aggregation on
    the value, so a line repeated many times is collapsed map-side.
    """
    lines = read_dock_lines(spark, tables_dir).select("value").distinct()
    rows = stockouts(parse_readings(lines, keep=[]))
    return order_by_count(count_by(rows, "station"))


DEDUP_STATION_RANKING_SQL = FEED_READINGS_CTE + """
SELECT station, count(DISTINCT value)::BIGINT AS n FROM stockouts GROUP BY station ORDER BY n DESC, station
"""


def station_stockout_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, the share of its normal readings (status '0') that are stock-outs."""
    rows = feed_readings(spark, tables_dir).where(F.col("status") == F.lit("0"))
    out = rows.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count(F.when(is_stockout("status", "bikes"), F.lit(1))).alias("n_stockouts"),
    )
    return out.withColumn("rate", F.col("n_stockouts").cast("double") / F.col("n_readings").cast("double"))


STATION_STOCKOUT_RATE_SQL = FEED_READINGS_CTE + """
SELECT station, count(*)::BIGINT AS n_readings,
       count(*) FILTER (WHERE bikes = '0')::BIGINT AS n_stockouts,
       (count(*) FILTER (WHERE bikes = '0'))::DOUBLE / count(*)::DOUBLE AS rate
FROM readings WHERE status = '0' GROUP BY station
"""


def station_mean_bikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, the mean of whole-number bikes over its normal readings."""
    rows = (
        feed_readings(spark, tables_dir)
        .where(F.col("status") == F.lit("0"))
        .select("station", whole_number("bikes").alias("bikes_n"))
        .where(F.col("bikes_n").isNotNull())
    )
    out = rows.groupBy("station").agg(
        F.count(F.lit(1)).alias("n"), F.sum("bikes_n").cast("bigint").alias("total")
    )
    return out.withColumn("mean_bikes", F.col("total").cast("double") / F.col("n").cast("double"))


STATION_MEAN_BIKES_SQL = FEED_READINGS_CTE + """
SELECT station, count(*)::BIGINT AS n, sum(b)::BIGINT AS total, sum(b)::DOUBLE / count(*)::DOUBLE AS mean_bikes
FROM (SELECT station, CASE WHEN regexp_full_match(trim(bikes), '[0-9]+') THEN TRY_CAST(trim(bikes) AS BIGINT) END AS b
      FROM readings WHERE status = '0')
WHERE b IS NOT NULL GROUP BY station
"""


def status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per status string of valid lines: how many lines, and how many show bikes exactly '0'."""
    rows = feed_readings(spark, tables_dir)
    return rows.groupBy("status").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("bikes") == F.lit("0"), F.lit(1))).alias("n_zero"),
    )


STATUS_SUMMARY_SQL = FEED_READINGS_CTE + """
SELECT status, count(*)::BIGINT AS n, count(*) FILTER (WHERE bikes = '0')::BIGINT AS n_zero
FROM readings GROUP BY status
"""


def file_station_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock-outs per station within each delivered file (a resent file counts on its own)."""
    rows = feed_stockouts(spark, tables_dir, keep=["file_name"])
    return count_by(rows, "file_name", "station")


FILE_STATION_COUNTS_SQL = FEED_READINGS_CTE + """
SELECT file_name, station, count(*)::BIGINT AS n FROM stockouts GROUP BY file_name, station
"""


def collector_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed collector: distinct files, all lines and stock-outs delivered."""
    lines = read_dock_lines(spark, tables_dir)
    parts = split_fields("value")
    stock = (F.size(parts) == F.lit(7)) & is_stockout(F.get(parts, 0), F.get(parts, 5))
    return (
        lines.groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("_lines"), F.count(F.when(stock, F.lit(1))).alias("_stockouts"))
        .groupBy(collector("file_name").alias("collector"))
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum("_lines").cast("bigint").alias("n_lines"),
            F.sum("_stockouts").cast("bigint").alias("n_stockouts"),
        )
    )


COLLECTOR_SUMMARY_SQL = FEED_READINGS_CTE + """
SELECT regexp_extract(file_name, '^dockfeed_([0-9]{8})_(.+?)(_resend)?\\.txt$', 2) AS collector,
       count(DISTINCT file_name)::BIGINT AS n_files, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE len(p) = 7 AND p[1] = '0' AND p[6] = '0')::BIGINT AS n_stockouts
FROM lines
WHERE regexp_full_match(file_name, '^dockfeed_([0-9]{8})_(.+?)(_resend)?\\.txt$')
GROUP BY 1
"""


def named_files_ranking(spark: SparkSession, tables_dir: str, plan_id: int | None = None) -> DataFrame:
    """Station ranking over only the files of one replay allow-list (default: smallest plan id)."""
    names = allow_list(read_replay_files(spark, tables_dir), plan_id)
    per_file = count_by(feed_stockouts(spark, tables_dir, keep=["file_name"]), "file_name", "station")
    named = only_named_files(per_file, names)
    return order_by_count(named.groupBy("station").agg(F.sum("n").cast("bigint").alias("n")))


NAMED_FILES_RANKING_SQL = FEED_READINGS_CTE + """
SELECT station, count(*)::BIGINT AS n FROM stockouts
WHERE file_name IN (SELECT file_name FROM replay_files
                    WHERE plan_id = (SELECT min(plan_id) FROM replay_files))
GROUP BY station ORDER BY n DESC, station
"""


def replay_plan_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every replay allow-list, the station ranking over the files it names.

    Stock-outs are first counted per (file, station) -- one partial aggregate
    over the feed -- and only those counts are joined with the
    (plan, file) pairs, so a file named by many plans is not re-read per plan.
    """
    per_file = count_by(feed_stockouts(spark, tables_dir, keep=["file_name"]), "file_name", "station")
    plans = read_replay_files(spark, tables_dir).select("plan_id", "file_name").distinct()
    joined = per_file.join(plans, "file_name")
    return joined.groupBy("plan_id", "station").agg(F.sum("n").cast("bigint").alias("n"))


REPLAY_PLAN_RANKINGS_SQL = FEED_READINGS_CTE + """
SELECT r.plan_id, s.station, count(*)::BIGINT AS n
FROM (SELECT DISTINCT plan_id, file_name FROM replay_files) r
JOIN stockouts s ON s.file_name = r.file_name
GROUP BY r.plan_id, s.station
"""

