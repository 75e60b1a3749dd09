"""Command-line jobs and written tables, on small feed files made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from dockscope import __main__ as cli
from dockscope.plans import ingest, quality, register
from dockscope.streaming import batches, board, event_time
from tests.fixture_feed import FILES


def write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
            f.write("".join(line + "\n" for line in lines))


def lines_table(spark, folder, values):
    """A dock_lines table of (file_name, value) pairs."""
    rows = [(i, name, i, value) for i, (name, value) in enumerate(values)]
    spark.createDataFrame(rows, "line_id long, file_name string, line_no int, value string").write.parquet(f"{folder}/dock_lines.parquet")
    return folder


@pytest.fixture()
def feed(scratch):
    write_files(f"{scratch}/feed", FILES | {"dockfeed_20170505_k00.txt": ["0;too;short", "0;Old Mill;a;b;05-05-2017 12:00:00;0;5"]})
    return f"{scratch}/feed"


def run(spark, job, feed, out, *more):
    return cli.run(spark, cli.argparse.Namespace(**{
        "job": job, "feed": feed, "out": out, "tables": None, "station": "King's Quay", "minutes": 5, "strict": False, "once": True, **dict(more)}))


def test_rank_writes_ranking_and_skipped_lines(spark, feed, scratch):
    assert cli.rank(spark, feed, f"{scratch}/out") == 4
    ranking = {(r.station, r.n) for r in spark.read.parquet(f"{scratch}/out/ranking").collect()}
    assert ranking == {("King's Quay", 5), ("Kiln Road", 3), ("Market Square", 2), ("Old Mill", 1)}
    skipped = [tuple(r) for r in spark.read.parquet(f"{scratch}/out/skipped").collect()]
    assert skipped == [("dockfeed_20170505_k00.txt", 1, "0;too;short", 3)]


def test_profile_and_episodes_over_text_files(spark, feed, scratch):
    run(spark, "profile", feed, scratch)
    slots = {(r.slot, r.n) for r in spark.read.parquet(f"{scratch}/profile").collect()}
    assert slots == {("Monday_8", 2), ("Monday_9", 1), ("Tuesday_23", 1), ("Wednesday_0", 1)}
    run(spark, "episodes", feed, scratch)
    quay = spark.read.parquet(f"{scratch}/episodes").where("station = \"King's Quay\"")
    assert sorted((str(r.start_ts), r.n) for r in quay.collect()) == [
        ("2017-05-01 08:00:00", 2), ("2017-05-01 09:00:00", 1), ("2017-05-02 23:55:00", 2)]


def test_validation_report_and_strict_mode(spark, feed, scratch):
    run(spark, "validate", feed, scratch)
    assert spark.read.parquet(f"{scratch}/validation").agg(F.sum("n_malformed")).first()[0] == 1
    with pytest.raises(Exception, match="malformed lines in dockfeed_20170505_k00.txt"):
        quality.validate_files(cli.read_feed_values(spark, feed), strict=True).select("file_name").collect()


def test_ingest_partitions_rejects_and_rerun(spark, feed, scratch):
    write_files(feed, {"dockfeed_20170506_k00.txt": ["1;Old Mill;a;b;00-00-0000;5;5"]})
    for _ in range(2):
        run(spark, "ingest", feed, scratch)
        days = {str(r[0]): r[1] for r in spark.read.parquet(f"{scratch}/readings").groupBy("reading_date").count().collect()}
        assert days == {"2017-05-01": 7, "2017-05-02": 4, "2017-05-03": 3, "2017-05-04": 1, "2017-05-05": 1, "None": 1}
        assert spark.read.parquet(f"{scratch}/rejects").count() == 1


def test_clean_keeps_the_first_of_repeated_lines(spark, scratch):
    line = "0;Old Mill;a;b;01-05-2017 12:00:00;0;5"
    tables = lines_table(spark, scratch, [("b", "STATUS;NAME;c;d;e;f;g"), ("b", line), ("a", line), ("a", "x"), ("a", line.replace("0;Old", "1;Old"))])
    run(spark, "clean", None, scratch, ("tables", tables))
    assert sorted((r.line_id, r.file_name, r.is_stockout) for r in spark.read.parquet(f"{scratch}/cleaned").collect()) == [(1, "b", True), (4, "a", False)]
    assert ingest.cleaned_readings(spark, tables)._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_offline_readings_are_neither_unknown_stations_nor_zero_variants(spark, scratch):
    tables = lines_table(spark, scratch, [("a", f"{status};Pop-up;a;b;01-05-2017 12:00:00;00;5") for status in "011"])
    spark.createDataFrame([("Old Mill",)], "name string").write.parquet(f"{scratch}/station_directory.parquet")
    assert [tuple(r) for r in register.unknown_stations(spark, tables).collect()] == [("Pop-up", 1)]
    assert [tuple(r) for r in quality.zero_variants(spark, tables).collect()] == [("00", 1)]


def test_stream_job_takes_files_with_old_times(spark, feed, scratch):
    run(spark, "stream", feed, f"{scratch}/out")
    old = f"{feed}/dockfeed_20170401_k00_resend.txt"
    write_files(feed, {os.path.basename(old): ["0;Kiln Road;a;b;01-04-2017 12:00:00;0;5"]})
    long_ago = os.path.getmtime(f"{feed}/dockfeed_20170504_k00.txt") - 10 * 86_400
    os.utime(old, (long_ago, long_ago))
    run(spark, "stream", feed, f"{scratch}/out")
    assert [r.station for r in batches.read_ranking(spark, f"{scratch}/out").where("batch_id = 5").collect()] == ["Kiln Road"]


def test_late_stockouts_are_stored_per_batch(spark, scratch):
    """The watermark runs on from the last batch alone, through batches without a stock-out."""
    days = {"a": 20, "b": None, "c": 19, "d": 5}
    for i, (name, day) in enumerate(days.items()):
        write_files(f"{scratch}/feed", {name: [f"0;Old Mill;a;b;{day}-05-2017 12:00:00;0;5" if day else "x"]})
        os.utime(f"{scratch}/feed/{name}", (1_600_000_000 + i, 1_600_000_000 + i))
    event_time.start_late_drop_stream(
        spark, f"{scratch}/feed", f"{scratch}/out", f"{scratch}/cp", 10 * 86_400, None, session_seconds=301).awaitTermination()
    assert [tuple(r) for r in event_time.read_late_drops(spark, f"{scratch}/out").collect()] == [(3, "d", "Old Mill", 1)]


def test_report_summarises_each_station(spark, feed, scratch):
    run(spark, "report", feed, scratch)
    rows = {r.station: tuple(r)[1:] for r in spark.read.parquet(f"{scratch}/summary").collect()}
    assert rows["King's Quay"] == (5, "Monday_8", 40.0, 3, 300)
    assert rows["Old Mill"] == (1, "Friday_12", 100.0, 1, 0)
    assert spark.read.parquet(f"{scratch}/ranking").count() == spark.read.parquet(f"{scratch}/episodes").select("station").distinct().count() == 4


def test_board_is_never_set_back(spark, scratch):
    feed = f"{scratch}/feed"
    batches_of_lines = [["0;A;a;b;02-05-2017 12:00:00;7;5", "1;B;a;b;02-05-2017 12:00:00;9;9", "0;C;a;b;xx;1;1"],
                        ["0;A;a;b;01-05-2017 12:00:00;1;1", "0;A;a;b;02-05-2017 12:00:00; 6 ;x", "0;B;a;b;02-05-2017 13:00:00;;3"]]
    for i, lines in enumerate(batches_of_lines):
        write_files(feed, {f"f{i}": lines})
        run(spark, "board", feed, f"{scratch}/out")
    rows = sorted((r.station, str(r.last_ts), r.online, r.bikes, r.docks) for r in board.read_board(spark, f"{scratch}/out").collect())
    assert rows == [("A", "2017-05-02 12:00:00", True, 6, 5), ("B", "2017-05-02 13:00:00", True, None, 3)]
