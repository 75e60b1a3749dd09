"""Shifts in how long stations stand empty, over series and readings made up for the tests."""

import datetime as dt
from itertools import combinations

import numpy as np

from dockscope.plans import changes
from tests.fixture_feed import write_tables


def best_starts(shares, min_days, level_cost):
    """Try every way to cut the series."""
    tried = []
    for k in range(len(shares) // min_days):
        for cuts in combinations(range(1, len(shares)), k):
            parts = np.split(shares, cuts)
            if min(map(len, parts)) >= min_days:
                tried.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + level_cost * len(parts), 9), k, [0, *cuts]))
    return min(tried)[2] if tried else []


def test_levels_equal_those_of_trying_every_cut():
    rng = np.random.default_rng(4)
    for n in [*range(13), 13, 14, 15] * 4:
        shares = np.round(rng.random(n) * 3) / 3
        assert changes.level_starts(shares, 3, 0.2) == best_starts(shares, 3, 0.2)
    assert changes.level_starts(np.full(40, 0.3)) == [0]


def test_shift_is_found_and_steady_stations_have_none(spark, scratch):
    """One station runs empty half the time from the eleventh day on; another always does; one has too few readings."""
    first = dt.datetime(2017, 5, 1)
    files = {}
    for day in range(20):
        lines = []
        for step in range(24):
            at = (first + dt.timedelta(days=day, hours=step)).strftime("%d-%m-%Y %H:%M:%S")
            bikes = {"Quarry Gate": 0 if day >= 10 and step % 2 else 5, "Steady Row": step % 2, "Quiet End": 0 if day >= 10 else 5}
            lines += [f"0;{s};a;b;{at};{n};9" for s, n in bikes.items() if s != "Quiet End" or step < 23]
        # Repeated lines change nothing.
        files[f"dockfeed_201705{day + 1:02}_k00.txt"] = lines + lines[:30]
    rows = changes.empty_time_shifts(spark, write_tables(spark, f"{scratch}/t", files)).collect()
    assert [tuple(r) for r in rows] == [("Quarry Gate", dt.date(2017, 5, 11), 0.0, 0.5)]
