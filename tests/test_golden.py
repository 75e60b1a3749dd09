"""Golden results on a small invented feed, including row order."""

import datetime as dt

import pytest

from dockscope.plans import profiles, quality, ranking, register, requests
from tests.fixture_feed import write_tables

T = dt.datetime


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_station_ranking(spark, tables):
    assert rows(ranking.station_ranking(spark, tables)) == [("King's Quay", 5), ("Kiln Road", 3), ("Market Square", 2)]


def test_station_count_and_top(spark, tables):
    assert rows(ranking.station_count(spark, tables)) == [(3,)]
    assert rows(ranking.top_stations(spark, tables, k=2)) == [("King's Quay", 5), ("Kiln Road", 3)]


def test_station_total(spark, tables):
    assert rows(ranking.station_total(spark, tables, "King's Quay")) == [("King's Quay", 5)]
    assert rows(ranking.station_total(spark, tables, "king's quay")) == []


def test_slot_profile(spark, tables):
    got = rows(profiles.station_slot_profile(spark, tables, "King's Quay"))
    assert got == [("Monday_8", 2, 40.0), ("Monday_9", 1, 20.0), ("Tuesday_23", 1, 20.0), ("Wednesday_0", 1, 20.0)]
    assert rows(profiles.station_slot_profile(spark, tables, "Nowhere")) == []


def test_named_files_and_initials(spark, tables):
    assert rows(ranking.named_files_ranking(spark, tables)) == [("King's Quay", 4), ("Kiln Road", 1), ("Market Square", 1)]
    assert rows(ranking.count_by_initial(spark, tables)) == [("K", 8), ("M", 2)]


def test_sum_count(spark, tables):
    got = sorted(rows(ranking.station_sum_count(spark, tables)))
    assert got == [("Kiln Road", 0, 4), ("King's Quay", 3, 6), ("Market Square", 0, 3), ("Old Mill", 9, 2)]


def test_requests(spark, tables):
    assert rows(requests.request_totals(spark, tables)) == [(1, "King's Quay", 5)]
    assert len(rows(requests.request_episodes(spark, tables))) == 3


def test_register(spark, tables):
    assert rows(register.stations_never_empty(spark, tables)) == []
    assert rows(register.district_stockouts(spark, tables)) == [("Harbour", 5, 1)]


def test_malformed_and_strict(spark, tables, tmp_path):
    bad = {"dockfeed_20170501_k00.txt": ["0;A;a;b;01-05-2017 08:00:00;0;1", "", '0;"C;D";a;b;01-05-2017 08:00:00;0;1']}
    folder = write_tables(spark, str(tmp_path / "bad"), files=bad)
    assert sorted((r.value, r.n_fields) for r in quality.malformed_lines(spark, folder).collect()) == [
        ("", 1), ('0;"C;D";a;b;01-05-2017 08:00:00;0;1', 8)
    ]
    assert quality.parsed_readings(spark, folder).count() == 1
    with pytest.raises(Exception, match="malformed feed line"):
        quality.parsed_readings(spark, folder, on_malformed="fail").count()
    with pytest.raises(Exception, match="malformed lines"):
        quality.feed_validation(spark, folder, strict=True).collect()
