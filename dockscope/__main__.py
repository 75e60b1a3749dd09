"""Command-line jobs.

    python -m dockscope rank     --feed FEED_DIR --out OUT_DIR
    python -m dockscope profile  --feed FEED_DIR --out OUT_DIR --station NAME
    python -m dockscope episodes --feed FEED_DIR --out OUT_DIR [--minutes N]
    python -m dockscope validate --feed FEED_DIR --out OUT_DIR [--strict]
    python -m dockscope ingest   --feed FEED_DIR --out OUT_DIR
    python -m dockscope clean    --tables TABLES_DIR --out OUT_DIR
    python -m dockscope report   --feed FEED_DIR --out OUT_DIR
    python -m dockscope stream   --feed FEED_DIR --out OUT_DIR [--once]
    python -m dockscope board    --feed FEED_DIR --out OUT_DIR [--once]

``--feed`` is a folder of raw feed text files, ``--tables`` one of Parquet
tables.  ``rank`` writes the station ranking and the skipped (malformed) lines
with their file and line number, and prints the number of ranked stations.
``profile`` writes one station's stock-outs by weekday and hour, ``episodes``
every station's stock-out episodes.  ``validate`` writes a report per file; with
``--strict`` a malformed line fails it.  ``ingest`` writes the typed readings
partitioned by reading date and the rejects, ``clean`` the typed readings
without repeated lines.  ``report`` writes the ranking, all profiles, all
episodes and a summary per station.  A rerun replaces the output.  ``stream``
ranks stations in each arriving file and ``board`` keeps every station's latest
state, until they are stopped or, with ``--once``, until the files at hand are
done; started again they go on where they stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscope.operators import build_episodes, count_by, malformed_lines, order_by_count, parse_readings, stockouts, with_reading_ts
from dockscope.plans.common import DEFAULT_STATION
from dockscope.plans.episodes import INTERVAL_MINUTES
from dockscope.plans.ingest import cleaned_readings, ingest_feed, write_readings, write_table
from dockscope.plans.profiles import slot_profile
from dockscope.plans.quality import validate_files
from dockscope.plans.report import station_report
from dockscope.session import build_session
from dockscope.sources import read_feed_text, read_feed_values
from dockscope.streaming.batches import start_batch_stream
from dockscope.streaming.board import start_board_stream

JOBS = ("rank", "profile", "episodes", "validate", "ingest", "clean", "report", "stream", "board")


def feed_file_stockouts(spark: SparkSession, feed: str) -> DataFrame:
    """Stock-out readings of raw feed files."""
    return stockouts(parse_readings(read_feed_values(spark, feed), keep=[]))


def rank(spark: SparkSession, feed: str, out: str) -> int:
    """Write the ranking and the skipped lines; return the number of ranked stations."""
    write_table(order_by_count(count_by(feed_file_stockouts(spark, feed), "station")), f"{out}/ranking")
    skipped = malformed_lines(read_feed_text(spark, feed).select("file_name", "line_no", "value"))
    write_table(skipped.select("file_name", "line_no", "value", "n_fields"), f"{out}/skipped")
    stored = spark.read.parquet(f"{out}/ranking")
    n = stored.agg(F.count(F.lit(1))).first()[0]
    print(f"{n} stations ranked")
    stored.orderBy(F.col("n").desc(), "station").show(10, truncate=False)
    return n


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the chosen job."""
    if args.job == "rank":
        rank(spark, args.feed, args.out)
    elif args.job == "profile":
        write_table(slot_profile(feed_file_stockouts(spark, args.feed), args.station), f"{args.out}/profile")
    elif args.job == "episodes":
        points = with_reading_ts(feed_file_stockouts(spark, args.feed)).select("station", "ts")
        write_table(build_episodes(points, ["station"], args.minutes * 60), f"{args.out}/episodes")
    elif args.job == "validate":
        write_table(validate_files(read_feed_values(spark, args.feed), args.strict), f"{args.out}/validation")
    elif args.job == "ingest":
        ingest_feed(read_feed_text(spark, args.feed), f"{args.out}/readings", f"{args.out}/rejects")
    elif args.job == "clean":
        write_readings(cleaned_readings(spark, args.tables), f"{args.out}/cleaned")
    elif args.job == "report":
        write_table(station_report(read_feed_values(spark, args.feed), args.out, args.minutes), f"{args.out}/summary")
    else:
        start = start_batch_stream if args.job == "stream" else start_board_stream
        start(spark, args.feed, args.out, f"{args.out}/checkpoint", trigger_seconds=None if args.once else 10).awaitTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dockscope")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--feed", help="folder of raw feed text files")
    parser.add_argument("--tables", help="folder of Parquet tables (clean)")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--station", default=DEFAULT_STATION, help="station to profile")
    parser.add_argument("--minutes", type=int, default=INTERVAL_MINUTES, help="largest gap within an episode")
    parser.add_argument("--strict", action="store_true", help="fail validation on a malformed line")
    parser.add_argument("--once", action="store_true", help="stop the stream when the files at hand are done")
    parser.add_argument("--master", default=None, help="Spark master; the launcher's by default")
    args = parser.parse_args(argv)
    if (args.tables if args.job == "clean" else args.feed) is None:
        parser.error(f"{args.job} needs {'--tables' if args.job == 'clean' else '--feed'}")
    run(build_session("dockscope-" + args.job, args.master), args)


if __name__ == "__main__":
    main()
