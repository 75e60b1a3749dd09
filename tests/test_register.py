"""Suggested register names against a comparison of every name with every other."""

from dockscope.plans import register


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def norm(name):
    return " ".join(w for w in name.replace("’", "'").split(" ") if w).lower()


def nearest(name, known):
    near = min(((distance(norm(name), norm(k)), k) for k in known if abs(len(norm(name)) - len(norm(k))) <= 2), default=(3, None))
    return (near[1], near[0]) if norm(name) and near[0] <= 2 else (None, None)


def test_short_and_odd_names(spark):
    known = ["", "A", "Ab", "Abc", "Sráid Mhór", "O'Brien  Square", "Long " * 60, "Dock 1", "Dock 2", "ß🚲x"]
    asked = ["a", "Abd", "xyz", "Sraid Mhor", "Sraid Mor", "o’brien square", "Long " * 59 + "Lnog ", "Dock 3", "   ", "", "🚲x", "dcko 1", "qqqq"]
    frame = lambda rows, name: spark.createDataFrame([(r,) for r in rows], f"{name} string")
    found = {r.station: (r.register_name, r.edits) for r in register.nearest_names(frame(asked, "station"), frame(known * 2, "name")).collect()}
    assert found == {a: nearest(a, known) for a in asked}


def test_matches_of_the_feed(spark, data_root):
    tables = f"{data_root}/sf0.01"
    column = lambda table, name: {r[0] for r in spark.read.parquet(f"{tables}/{table}.parquet").select(name).collect()}
    known = column("station_directory", "name")
    lines = [v.split(";") for v in column("dock_lines", "value")]
    asked = ({p[1] for p in lines if len(p) == 7 and p[0] == "0"} | column("profile_requests", "station")) - known
    rows = register.register_matches(spark, tables).collect()
    assert len(rows) == len(asked)
    assert {r.station: (r.register_name, r.edits) for r in rows} == {a: nearest(a, known) for a in asked}
    assert any(r.register_name for r in rows) and not all(r.register_name for r in rows)
