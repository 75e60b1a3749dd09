"""Column functions on edge cases: splitting, stock-out test, time parsing, slots, shares."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dockscope.functions import (
    collector,
    file_date,
    initial,
    is_stockout,
    n_fields,
    normalized_name,
    parse_wall_clock,
    parse_wall_clock_strict,
    percentage,
    slot,
    whole_number,
)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_field_counts(spark):
    assert one(spark, n_fields, "0;A;a;b;t;0;") == 7
    assert one(spark, n_fields, "") == 1
    assert one(spark, n_fields, '0;"C;D";a;b;t;0;1') == 8


@pytest.mark.parametrize("status,bikes,expected", [("0", "0", True), ("0", "00", False), ("0", " 0", False),
                                                     ("0", "0.0", False), ("1", "0", False), ("", "0", False)])
def test_stockout_is_string_equality(spark, status, bikes, expected):
    df = spark.createDataFrame([(status, bikes)], "status string, bikes string")
    assert df.select(is_stockout()).first()[0] is expected


@pytest.mark.parametrize("raw,expected", [
    ("1-5-2017 8:0:0", dt.datetime(2017, 5, 1, 8)),
    ("01-05-2017  08:00:00", dt.datetime(2017, 5, 1, 8)),
    ("31-02-2017 08:00:00", None),
    ("29-02-2025 10:00:00", None),
    ("00-00-0000 00:00:00", None),
    ("01-05-2017 08:00:60", None),
    ("", None),
    ("STAMP", None),
])
def test_parse_wall_clock(spark, raw, expected):
    assert one(spark, parse_wall_clock, raw) == expected


def test_strict_parse_fails(spark):
    with pytest.raises(Exception, match="unparseable reading time"):
        one(spark, parse_wall_clock_strict, "31-02-2017 08:00:00")


def test_daylight_saving_gap_keeps_hour(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Dublin")
    try:
        assert one(spark, lambda c: slot(parse_wall_clock(c)), "26-03-2017 01:30:00") == "Sunday_1"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_slot_names(spark):
    assert one(spark, lambda c: slot(parse_wall_clock(c)), "01-05-2017 08:05:00") == "Monday_8"
    assert one(spark, lambda c: slot(parse_wall_clock(c)), "07-05-2017 23:59:59") == "Sunday_23"


def test_percentage_order_of_operations(spark):
    df = spark.createDataFrame([(1, 3)], "n long, t long")
    assert df.select(percentage("n", "t")).first()[0] == (1 / 3) * 100


def test_whole_number(spark):
    assert one(spark, whole_number, " 12 ") == 12
    assert one(spark, whole_number, "0.0") is None
    assert one(spark, whole_number, "") is None
    assert one(spark, whole_number, "99999999999999999999999") is None


def test_names_and_files(spark):
    assert one(spark, normalized_name, "  St. Ronan’s   ROW ") == "st. ronan's row"
    assert one(spark, initial, "") == ""
    assert one(spark, initial, "Sráid") == "S"
    assert one(spark, collector, "dockfeed_20250313_k00_resend.txt") == "k00"
    assert one(spark, file_date, "dockfeed_20250313_k00.txt") == dt.date(2025, 3, 13)
    assert one(spark, file_date, "dockfeed_20250230_k00.txt") is None
    assert one(spark, collector, "DOCKFEED_20250306_K00.TXT") is None
