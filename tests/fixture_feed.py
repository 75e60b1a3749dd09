"""A small invented feed used by the golden tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

# Four daily files; 1 May 2017 is a Monday.  Rows are invented.
FILES = {
    "dockfeed_20170501_k00.txt": [
        "0;King's Quay;a;b;01-05-2017 08:00:00;0;12",
        "0;King's Quay;a;b;01-05-2017 08:05:00;0;12",
        "0;King's Quay;a;b;01-05-2017 08:10:00;3;9",
        "0;King's Quay;a;b;01-05-2017 09:00:00;0;12",
        "0;Kiln Road;a;b;01-05-2017 08:00:00;0;20",
        "1;Kiln Road;a;b;01-05-2017 08:05:00;0;20",
        "0;Market Square;a;b;01-05-2017 08:00:00;00;15",
    ],
    "dockfeed_20170502_k00.txt": [
        "0;Kiln Road;a;b;02-05-2017 10:00:00;0;20",
        "0;Kiln Road;a;b;02-05-2017 10:05:00;0;20",
        "0;Market Square;a;b;02-05-2017 10:00:00;0;15",
        "0;King's Quay;a;b;02-05-2017 23:55:00;0;12",
    ],
    "dockfeed_20170503_k00.txt": [
        "0;King's Quay;a;b;03-05-2017 00:00:00;0;12",
        "0;Market Square;a;b;03-05-2017 00:00:00;0;",
        "0;Old Mill;a;b;03-05-2017 00:00:00;4;6",
    ],
    "dockfeed_20170504_k00.txt": [
        "0;Old Mill;a;b;04-05-2017 12:00:00;5;5",
    ],
}


def arrival_times() -> dict[str, dt.datetime]:
    """Each file arrives at 01:00 the day after its date."""
    out = {}
    for name in FILES:
        day = dt.datetime.strptime(name.split("_")[1], "%Y%m%d")
        out[name] = day + dt.timedelta(days=1, hours=1)
    return out


def dock_lines_rows(files: dict[str, list[str]] = FILES) -> list[tuple]:
    times = arrival_times() if files is FILES else {n: dt.datetime(2017, 5, 1) + dt.timedelta(days=i + 1) for i, n in enumerate(files)}
    rows, line_id = [], 1
    for name, lines in files.items():
        for i, value in enumerate(lines, start=1):
            rows.append((line_id, name, times[name], i, value))
            line_id += 1
    return rows


def write_tables(spark: SparkSession, folder: str, files: dict[str, list[str]] = FILES,
                 directory: list[tuple] | None = None, requests: list[tuple] | None = None,
                 replay: list[tuple] | None = None) -> str:
    """Write a small set of feed tables under ``folder`` and return it."""
    spark.createDataFrame(
        dock_lines_rows(files), "line_id bigint, file_name string, file_time timestamp, line_no int, value string"
    ).write.parquet(f"{folder}/dock_lines.parquet")
    spark.createDataFrame(
        directory or [(1, "King's Quay", "KQ", "Harbour", 0.0, 0.0, 10, dt.date(2015, 1, 1), None)],
        "station_id bigint, name string, short_code string, district string, lon double, lat double, "
        "capacity int, opened_on date, retired_on date",
    ).write.parquet(f"{folder}/station_directory.parquet")
    spark.createDataFrame(
        requests or [(1, "King's Quay", 5, dt.datetime(2017, 6, 1))],
        "request_id bigint, station string, measurement_minutes int, requested_at timestamp",
    ).write.parquet(f"{folder}/profile_requests.parquet")
    spark.createDataFrame(
        replay or [(1, 1, 1, "dockfeed_20170501_k00.txt"), (2, 1, 2, "dockfeed_20170503_k00.txt"),
                   (3, 1, 3, "dockfeed_20170599_k00.txt"), (4, 2, 1, "dockfeed_20170502_k00.txt")],
        "entry_id bigint, plan_id bigint, position int, file_name string",
    ).write.parquet(f"{folder}/replay_files.parquet")
    return folder
