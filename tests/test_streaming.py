"""Streaming jobs on small feed files written by the test (all lines are invented)."""

import os

from dockscope.sources import read_feed_text
from dockscope.streaming import batches as sb
from dockscope.streaming import event_time

FILES = [
    ("dockfeed_20170501_k00.txt", ["0;King's Quay;a;b;01-05-2017 08:00:00;0;12", "0;Kiln Road;a;b;01-05-2017 08:00:00;0;2",
                                   "0;King's Quay;a;b;01-05-2017 08:05:00;0;12", "", "0;bad;line"]),
    ("dockfeed_20170502_k00.txt", ["0;Old Mill;a;b;02-05-2017 08:00:00;4;6"]),
    ("dockfeed_20170503_k00.txt", ["0;Kiln Road;a;b;03-05-2017 10:00:00;0;20"]),
]


def deliver(folder, files, start=0):
    os.makedirs(folder, exist_ok=True)
    for i, (name, lines) in enumerate(files):
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as f:
            f.write("".join(line + "\n" for line in lines))
        t = 1_600_000_000 + 3600 * (start + i)
        os.utime(path, (t, t))


def test_per_batch_outputs_and_resume(spark, scratch):
    feed, out, cp = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/cp"
    outputs = (sb.RANKING, sb.PREVIEW, sb.QUARANTINE, sb.BATCH_LOG)
    deliver(feed, FILES[:2])
    sb.start_batch_stream(spark, feed, out, cp, outputs, trigger_seconds=None).awaitTermination()
    sb.start_batch_stream(spark, feed, out, cp, outputs, trigger_seconds=None).awaitTermination()
    assert sorted(tuple(r) for r in sb.read_batch_log(spark, out).collect()) == [(0, 1, 5, 3), (1, 1, 1, 0)]
    deliver(feed, FILES[2:], start=2)
    sb.start_batch_stream(spark, feed, out, cp, outputs, trigger_seconds=None).awaitTermination()
    ranking = sorted(tuple(r) for r in sb.read_ranking(spark, out).collect())
    assert ranking == [(0, "Kiln Road", 1), (0, "King's Quay", 2), (2, "Kiln Road", 1)]
    preview = sorted(tuple(r) for r in sb.read_preview(spark, out).collect())
    assert preview[0] == (0, 1, "King's Quay", 2, False)
    quarantine = sorted(tuple(r) for r in sb.read_quarantine(spark, out).collect())
    assert quarantine == [(0, "dockfeed_20170501_k00.txt", "", 1), (0, "dockfeed_20170501_k00.txt", "0;bad;line", 3)]
    window = sorted(tuple(r) for r in sb.batch_window_counts(
        sb.read_ranking(spark, out), sb.read_batch_log(spark, out), 2, 1).collect())
    assert window == [(0, "Kiln Road", 1), (0, "King's Quay", 2), (1, "Kiln Road", 1), (1, "King's Quay", 2),
                      (2, "Kiln Road", 1)]
    single = sorted(tuple(r) for r in sb.batch_window_counts(
        sb.read_ranking(spark, out), sb.read_batch_log(spark, out), 1, 1).collect())
    assert single == ranking


def test_text_lines_are_numbered_across_blocks(spark, scratch):
    lines = [f"line {i};" + "x" * (i % 50) for i in range(3000)] + ["", "last"]
    deliver(f"{scratch}/text", [("dockfeed_20170501_k00.txt", lines), ("dockfeed_20170502_k00.txt", ["only"])])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "1024")
    try:
        assert spark.read.text(f"{scratch}/text").rdd.getNumPartitions() > 5
        got = read_feed_text(spark, f"{scratch}/text")
        rows = sorted((r.file_name, r.line_no, r.value) for r in got.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    expected = sorted([("dockfeed_20170501_k00.txt", i + 1, v) for i, v in enumerate(lines)]
                      + [("dockfeed_20170502_k00.txt", 1, "only")])
    assert rows == expected


def test_waiting_files_share_a_micro_batch_and_keep_their_own_batch(spark, scratch):
    feed, out = f"{scratch}/feed", f"{scratch}/out"
    deliver(feed, FILES)
    query = sb.start_batch_stream(spark, feed, out, f"{scratch}/cp", sb.OUTPUTS, trigger_seconds=None)
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 0
    assert sorted(tuple(r) for r in sb.read_batch_log(spark, out).collect()) == [(0, 1, 5, 3), (1, 1, 1, 0), (2, 1, 1, 1)]
    assert sorted(tuple(r) for r in sb.read_station_counts(spark, out).collect()) == [(0, 2), (1, 0), (2, 1)]
    assert sorted(r.batch_id for r in sb.read_preview(spark, out).collect()) == [0, 0, 2]


def test_daily_windows_judge_each_file_by_those_before_it(spark, scratch):
    """The last four files come in one micro-batch, yet the third of them is too late for its day."""
    days = [("a", 1), ("b", 1), ("c", 9), ("d", 1), ("e", 9)]
    files = [(name, [f"0;Old Mill;a;b;{day}-05-2017 08:00:00;0;6"]) for name, day in days]
    args = (f"{scratch}/feed", f"{scratch}/out", f"{scratch}/cp", "1 day", "1 day", "1 day", None)
    deliver(f"{scratch}/feed", files[:1])
    event_time.start_event_window_stream(spark, *args).awaitTermination()
    deliver(f"{scratch}/feed", files[1:], start=1)
    query = event_time.start_event_window_stream(spark, *args)
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 1
    assert [(str(r.window_start)[:10], r.station, r.n) for r in event_time.read_event_windows(spark, f"{scratch}/out").collect()] == [("2017-05-01", "Old Mill", 2)]


def test_late_drops_read_the_feed_once(spark, scratch):
    deliver(f"{scratch}/feed", FILES)
    query = event_time.start_late_drop_stream(spark, f"{scratch}/feed", f"{scratch}/out", f"{scratch}/cp", trigger_seconds=None)
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] == sum(len(lines) for _, lines in FILES)


def test_each_batch_is_one_file_and_a_long_backlog_one_micro_batch(spark, scratch):
    files = [(f"{i:03}", [f"0;Stop {k};a;b;01-05-2017 08:00:00;0;6" for k in range(i % 3)] + ["0;bad"]) for i in range(210)]
    deliver(f"{scratch}/feed", files)
    query = sb.start_batch_stream(spark, f"{scratch}/feed", f"{scratch}/out", f"{scratch}/cp", (sb.RANKING,), trigger_seconds=None)
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 0
    ranking = sb.read_ranking(spark, f"{scratch}/out")
    assert sorted(tuple(r) for r in ranking.collect()) == [(i, f"Stop {k}", 1) for i in range(210) for k in range(i % 3)]
    assert len(ranking.inputFiles()) == 140


def most_tasks(spark, group):
    """Tasks of the largest stage that ran under a job group."""
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    return max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)


def test_many_waiting_files_are_looked_up_by_few_tasks(spark, scratch):
    deliver(f"{scratch}/feed", [(f"{i:03}", ["0;Old Mill;a;b;01-05-2017 08:00:00;0;6"]) for i in range(70)])
    query = event_time.start_running_totals_stream(spark, f"{scratch}/feed", f"{scratch}/out", f"{scratch}/cp", None)
    query.awaitTermination()
    assert [tuple(r) for r in event_time.read_running_totals(spark, f"{scratch}/out").collect()] == [("Old Mill", 70)]
    assert most_tasks(spark, str(query.runId)) < 70


def test_results_in_many_folders_are_looked_up_by_few_tasks(spark, scratch):
    sb.write_batches(spark.range(70).selectExpr("id AS batch_id", "'Old Mill' AS station", "id AS n").coalesce(1), f"{scratch}/ranking")
    spark.conf.unset("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    spark.sparkContext.setJobGroup(scratch, "read the ranking")
    try:
        ranking = sb.read_ranking(spark, scratch)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert most_tasks(spark, scratch) < 70
    assert sorted(tuple(r) for r in ranking.collect()) == [(i, "Old Mill", i) for i in range(70)]


def test_rejected_lines_are_set_aside_while_the_feed_is_read_once(spark, scratch):
    """Repeats of a rejected line stay, also very many; the lines are made up for the test."""
    files = [("a", ["0;bad"] * 3 + ["", "0;Old Mill;a;b;01-05-2017 08:00:00;0;6"]), ("b", ["0;bad"] + [""] * 20_001)]
    deliver(f"{scratch}/feed", files)
    outputs = (sb.RANKING, sb.QUARANTINE)
    query = sb.start_batch_stream(spark, f"{scratch}/feed", f"{scratch}/out", f"{scratch}/cp", outputs, trigger_seconds=None)
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] == sum(len(lines) for _, lines in files)
    rejected = sb.read_quarantine(spark, f"{scratch}/out").groupBy("batch_id", "file_name", "value", "n_fields").count()
    assert sorted(tuple(r) for r in rejected.collect()) == [
        (0, "a", "", 1, 1), (0, "a", "0;bad", 2, 3), (1, "b", "", 1, 20_001), (1, "b", "0;bad", 2, 1)]
    assert [tuple(r) for r in sb.read_ranking(spark, f"{scratch}/out").collect()] == [(0, "Old Mill", 1)]


def test_windows_are_stored_in_no_more_files_than_tasks_run_at_once(spark, scratch):
    stations = [f"Stop {k:02}" for k in range(60)]
    deliver(f"{scratch}/feed", [(f"{day}", [f"0;{s};a;b;{day}-05-2017 08:00:00;0;6" for s in stations]) for day in (1, 9)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        args = (f"{scratch}/feed", f"{scratch}/out", f"{scratch}/cp", "1 day", "1 day", "1 day", None)
        event_time.start_event_window_stream(spark, *args).awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    windows = event_time.read_event_windows(spark, f"{scratch}/out")
    assert sorted((str(r.window_start)[:10], r.station, r.n) for r in windows.collect()) == [("2017-05-01", s, 1) for s in stations]
    assert len(windows.inputFiles()) <= spark.sparkContext.defaultParallelism


def test_episodes_parse_each_time_once_and_leave_out_unreal_ones(spark, scratch, capsys):
    """The times of the first and third file are made up and not real."""
    times = ["30-02-2017 08:00:00", "01-05-2017 08:00:00", "", "01-05-2017 08:05:00", "20-05-2017 08:00:00"]
    feed, out, cp = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/cp"
    for i, time in enumerate(times):
        deliver(feed, [(f"{i}", [f"0;Old Mill;a;b;{time};0;6"])], start=i)
        query = event_time.start_episode_stream(spark, feed, out, cp, trigger_seconds=None)
        query.awaitTermination()
        query.explain()
    filters = [line for line in capsys.readouterr().out.splitlines() if "Filter" in line]
    assert filters and not any("make_timestamp" in line for line in filters)
    assert [(r.station, str(r.start_ts), str(r.end_ts), r.n) for r in spark.read.parquet(out).collect()] == [
        ("Old Mill", "2017-05-01 08:00:00", "2017-05-01 08:05:00", 2)]


def test_small_results_of_a_micro_batch_are_stored_together(spark, scratch):
    out = f"{scratch}/out"
    deliver(f"{scratch}/feed", [(f"{i:03}", ["0;Old Mill;a;b;01-05-2017 08:00:00;0;6", "0;bad"]) for i in range(40)])
    outputs = (sb.PREVIEW, sb.QUARANTINE, sb.STATION_COUNT, sb.BATCH_LOG)
    sb.start_batch_stream(spark, f"{scratch}/feed", out, f"{scratch}/cp", outputs, trigger_seconds=None).awaitTermination()
    for read in (sb.read_preview, sb.read_quarantine, sb.read_station_counts, sb.read_batch_log):
        stored = read(spark, out)
        assert sorted(r.batch_id for r in stored.collect()) == list(range(40))
        assert len(stored.inputFiles()) < 20


def test_results_stored_in_a_folder_for_each_batch_are_still_read(spark, scratch):
    sb.write_batch(spark.createDataFrame([(5,)], "n_stations bigint"), f"{scratch}/station_count", 3)
    sb.write_together(spark.createDataFrame([(4, 6)], "batch_id bigint, n_stations bigint"), f"{scratch}/station_count", 4)
    assert sorted(tuple(r) for r in sb.read_station_counts(spark, scratch).collect()) == [(3, 5), (4, 6)]


def test_state_has_no_more_partitions_than_tasks_run_at_once(spark, scratch):
    deliver(f"{scratch}/feed", FILES)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        args = (spark, f"{scratch}/feed", f"{scratch}/out", f"{scratch}/cp")
        query = event_time.start_running_totals_stream(*args, trigger_seconds=None)
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == spark.sparkContext.defaultParallelism
    totals = event_time.read_running_totals(spark, f"{scratch}/out").collect()
    assert sorted(tuple(r) for r in totals) == [("Kiln Road", 2), ("King's Quay", 2)]
