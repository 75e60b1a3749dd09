"""Expected weekly profiles, against withheld slots and over a few readings made up for the tests."""

import pytest
from pyspark.sql import functions as F

from dockscope.plans import expected
from tests.fixture_feed import write_tables


@pytest.mark.parametrize("seed", [1, 2])
def test_withheld_slots_are_predicted_better_than_by_the_network(spark, data_root, seed):
    counts = expected.slot_counts(spark, f"{data_root}/sf0.01")
    withheld = F.pmod(F.xxhash64("station", "slot", F.lit(seed)), F.lit(10)) == 0
    known, asked = counts.where(~withheld), counts.where(withheld).withColumn("true", F.col("empty") / F.col("n"))
    network = known.groupBy("slot").agg((F.sum("empty") / F.sum("n")).alias("share"))
    error = lambda guess: F.avg((F.col(guess) - F.col("true")) ** 2)
    ours, plain = asked.join(expected.expected_shares(known), ["station", "slot"]).join(network, "slot").agg(error("p"), error("share")).first()
    assert ours <= 0.4 * plain


def test_every_station_has_every_slot(spark, scratch):
    rows = expected.expected_profiles(spark, write_tables(spark, f"{scratch}/t")).collect()
    p = {(r.station, r.slot): r.p for r in rows}
    assert len(rows) == len(p) == 4 * 168
    assert all(0 <= x <= 1 for x in p.values())
    assert p["Kiln Road", "Tuesday_10"] > p["Kiln Road", "Tuesday_12"] > p["Old Mill", "Tuesday_12"]
    assert {slot for _, slot in p} >= {"Monday_0", "Sunday_23"}


def test_no_readings_give_no_rows(spark, scratch):
    assert expected.expected_profiles(spark, write_tables(spark, f"{scratch}/t", {"dockfeed_20170501_k00.txt": [""]})).collect() == []
