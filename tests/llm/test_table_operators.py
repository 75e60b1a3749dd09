"""Operators on vectors, pages, shards and tool calls, over small rows made up for the tests."""

import json
import random
import re

import numpy as np
from pyspark.sql import functions as F

from dockscope.llm import embedding_dedup, sharding, tool_calls, url_reputation
from dockscope.llm.components import connected_components


def test_components_of_chains_and_stars(spark):
    links = [(i + 1, i) for i in range(100, 140)] + [(200, i) for i in range(201, 230)] + [(7, 7), (None, 3)]
    rows = connected_components(spark.createDataFrame(links, "u long, v long")).collect()
    assert {r.node: r.component for r in rows} == {i: 100 for i in range(101, 141)} | {i: 200 for i in range(201, 230)}


def test_vectors_link_by_cosine_and_label(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 16))
    rows = [(i, (centres[i % 30] + 0.25 * rng.standard_normal(16)).tolist(), i % 2) for i in range(300)]
    rows += [(300, rows[0][1], 0), (301, rows[0][1], 1), (302, rows[0][1], None), (303, [0.0] * 16, 0), (304, None, 0), (305, [], 0),
             (306, [float("nan")] * 16, 0), (307, [None, 1.0], 0), (308, [1.0, 2.0], 0), (309, [2.0, 4.0], 0)]
    good = [r for r in rows if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    links = {i: set() for i, _, _ in rows}
    for i, a, p in good:
        for j, b, q in good:
            if i != j and p == q and len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93:
                links[i].add(j)
    component = {i: i for i in links}
    for _ in rows:
        component = {i: min([component[i], *(component[j] for j in links[i])]) for i in links}
    found = embedding_dedup.linked_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), block_size=3).collect()
    assert {r.id: (r.n_links, r.component) for r in found} == {i: (len(links[i]), component[i]) for i in links}
    assert sum(map(len, links.values())) > 300


def test_neighbours_held_by_different_tasks_are_linked(spark, monkeypatch):
    """One pass over a fan of vectors a degree apart, dealt to two tasks; cosine 0.9998 links next neighbours only."""
    monkeypatch.setattr(embedding_dedup, "TASK_ROWS", 90)
    fan = [(i, [float(np.cos(np.radians(i))), float(np.sin(np.radians(i)))], 0) for i in range(180)]
    found = embedding_dedup.linked_vectors(
        spark.createDataFrame(fan, "vec_id long, embedding array<float>, label int"), min_cosine=0.9998, passes=1, window=180).collect()
    assert {r.id: (r.n_links, r.component) for r in found} == {i: (1 if i in (0, 179) else 2, 0) for i in range(180)}


def test_rows_that_repeat_an_id_or_have_none(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.01], 0), (2, [1.0, 0.02], 0), (None, [1.0, 0.0], 0), (5, [0.0, 1.0], 0)]
    found = embedding_dedup.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(((r.id or 0), r.n_links, r.component) for r in found) == [(0, 0, None), (1, 2, 1), (1, 2, 1), (2, 2, 1), (5, 0, 5)]


def test_larger_labels_get_more_passes():
    assert [embedding_dedup.passes_for(n) for n in (0, 30_000, 300_000, 1_500_000, 10**9)] == [10, 10, 16, 22, 81]


def smallest_capacity(sizes, shards):
    """Try every set of cuts, from left to right."""
    best = {0: 0}
    for _ in range(shards):
        best = {end: min(max(worst, sum(sizes[start:end])) for start, worst in best.items() if start <= end) for end in range(len(sizes) + 1)}
    return best[len(sizes)]


def test_shards_reach_the_smallest_capacity(spark):
    rng = random.Random(2)
    for shards in (1, 3, 7):
        sizes = [rng.randrange(10, 40) for _ in range(40)]
        groups = spark.createDataFrame(list(enumerate(sizes)), "group int, size long")
        dealt = {r["group"]: r.shard for r in sharding.group_shards(groups, shards).collect()}
        assert [dealt[i] for i in range(40)] == sorted(dealt.values())
        assert max(sum(s for i, s in enumerate(sizes) if dealt[i] == k) for k in range(shards)) == smallest_capacity(sizes, shards)


def test_equal_texts_share_a_shard_and_slots_have_no_gaps(spark):
    texts = [None, "", "é"] + ["hot " * 500] * 40 + [f"text {i}" * (i % 7) for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(5, "again")], "doc_id long, text string")
    rows = sharding.deal(docs, shards=5).collect()
    assert len(rows) == len(texts) + 1
    by_shard, by_text = {}, {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r.slot)
        by_text.setdefault((r.text_crc32, r.size), set()).add(r.shard)
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert all(len(shards) == 1 for shards in by_text.values())
    hot = next(r.shard for r in rows if r.size == 2008)
    assert {r.size for r in rows if r.shard == hot} == {2008}
    assert sorted(r.size for r in rows if r.id in (0, 1, 2)) == [8, 8, 10]
    assert sharding.deal(docs.limit(0)).count() == 0


def test_url_rules_and_reputation(spark):
    urls = ["http://Blog.Example.ORG/es/1?q#x", "https://example.org/en/15", "https://example.org/en/2", "http://xexample.org/es/", "http://a.com/de/",
            "http://a.com?x=/fr/", "no host", None]
    pages = [(i, u) for i, u in enumerate(urls)] + [(100 + i, f"http://{'bad' if i % 2 else 'good'}.shop.net/{i}") for i in range(200)] + [(500, "http://new.shop.net/"), (501, "http://one.net/x")]
    outcomes = [(100 + i, 1 - i % 2) for i in range(200)] + [(501, 0), (501, 1), (None, 1)]
    frame = spark.createDataFrame(pages, "page_id long, url string")
    rows = {r.id: r for r in url_reputation.judge(frame, spark.createDataFrame(outcomes, "id long, good int")).collect()}
    assert [(rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) for i in range(8)] == [
        ("blog.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/15", "example.org/en/1", "block"),
        ("example.org", "/en/2", "org/", "allow"), ("xexample.org", "/es/", "org/", "allow"), ("a.com", "/de/", "com/de/", "block"),
        ("a.com", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow")]
    assert {r.verdict for r in rows.values() if r.host == "bad.shop.net"} == {"block"}
    assert {r.verdict for r in rows.values() if r.host in ("good.shop.net", "new.shop.net", "one.net")} == {"allow"}
    unlabelled = url_reputation.judge(frame, spark.createDataFrame([], "id long, good int"))
    assert unlabelled.filter("rule is null and verdict = 'block'").count() == 0


def test_registered_domains(spark):
    hosts = ["a.b.example.co.uk", "example.co.uk", "co.uk", "a.example.org", "org", ""]
    frame = spark.createDataFrame([(h,) for h in hosts], "host string")
    assert [tuple(r) for r in frame.select(*url_reputation.suffix_and_domain(F.col("host"))).collect()] == [
        ("co.uk", "example.co.uk"), ("co.uk", "example.co.uk"), ("co.uk", "co.uk"), ("org", "example.org"), ("org", "org"), ("", "")]


def test_page_outcomes(spark):
    """The pages are made up."""
    long = "word " * 50
    pages = [(1, "http://a.org/x", f"<p>{long}</p>"), (2, "http://a.org/x", f"<p>few words</p><script>{long}</script><NAV>{long}</nav>"),
             (3, "http://free-Casino.a.org/x", long), (4, "http://casinos.a.org/casino", long), (5, None, None), (6, None, ""), (7, "x", long)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert dict(url_reputation.page_outcomes(frame).collect()) == {1: 1, 2: 0, 3: 0, 4: 1, 5: 0, 6: 0, 7: 1}


def expected_verdict(url, rules=url_reputation.RULES):
    """Host, path and the longest fitting rule with its verdict, in plain Python."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fitting = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fitting)[1:] if fitting else (None, None))


def test_page_job_blocks_hosts_by_reputation(spark, data_root):
    """Every page has its rule's verdict; hosts that name a trade are blocked and all others allowed."""
    folder = f"{data_root}/sf0.1"
    urls = dict(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect())
    rows = url_reputation.page_verdicts(spark, folder).collect()
    assert len(rows) == len(urls)
    by_host = {}
    for r in rows:
        host, path, rule, verdict = expected_verdict(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or r.verdict)
        if not rule:
            by_host.setdefault(r.host, set()).add(r.verdict)
    named = {h for h in by_host if set(re.split("[.-]", h)) & set(url_reputation.UNWANTED)}
    assert all(by_host[h] == {"block" if h in named else "allow"} for h in by_host) and 3 <= len(named) < len(by_host) / 2


def test_page_job_over_no_pages(spark, scratch):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert url_reputation.page_verdicts(spark, scratch).count() == 0


def message(*calls):
    return json.dumps({"tool_calls": [{"id": i, "name": n, "arguments": a, "uses": u} for i, n, a, u in calls]})


def test_tool_calls_are_linked_ordered_and_checked(spark):
    """The chat turns are made up."""
    rows = [
        (1, 0, "assistant", message(("b", "sum", {"y": 2, "x": 1}, ["a", "gone"]), ("a", "sum", {"x": "1"}, None))),
        (1, 1, "tool", '{"content": {"z": 1, "k": [1, 2]}, "tool_call_id": "b"}'),
        (1, 2, "tool", '{"tool_call_id": "b", "content": "second result"}'),
        (1, 3, "assistant", message(("c", "sum", {"x": 1, "w": 0}, ["b"]), ("d", "none", {}, ["e"]), ("e", "sum", {"x": 3}, ["d"]), (None, "sum", {}, None))),
        (1, 4, "user", "plain text"), (1, 5, "assistant", None), (1, 6, "assistant", "[1]"), (2, 0, "assistant", message(("a", "sum", {"x": 5}, ["b"]))),
    ]
    schemas = spark.createDataFrame([("sum", "x", "integer", True), ("sum", "y", "number", False)], "name string, parameter string, type string, required boolean")
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.call_id): r for r in tool_calls.link_tool_calls(frame, schemas).collect()}
    assert {k: (r.level, r.status, r.problems) for k, r in found.items()} == {
        (1, "a"): (0, "invalid", ["wrong type of x"]), (1, "b"): (1, "ok", None), (1, "c"): (2, "invalid", ["unexpected w"]),
        (1, "d"): (None, "circular", ["unknown tool"]), (1, "e"): (None, "circular", None), (2, "a"): (0, "unanswered", None)}
    assert found[1, "b"].record == '{"arguments":{"x":1,"y":2},"id":"b","name":"sum","result":{"k":[1,2],"z":1}}'
    assert tool_calls.link_tool_calls(frame.limit(0), schemas).count() == 0


def longest_chains(calls):
    """Levels by trying again until nothing changes."""
    ids, levels = {(c, i) for c, _, i, _ in calls}, {}
    for _ in calls:
        for c, _, i, uses in calls:
            known = [(c, u) for u in uses or () if (c, u) in ids]
            if all(k in levels for k in known):
                levels[c, i] = max((levels[k] + 1 for k in known), default=0)
    return levels


def test_levels_equal_the_longest_chains(spark):
    """Uses point both ways, some in circles, and one conversation is a chain of 500 calls in order, another in reverse."""
    rng = random.Random(3)
    calls = [(c, i // 2, f"c{i}", rng.choice([None, [], [f"c{rng.randrange(12)}", "gone"], [f"c{max(0, i - 1 - k)}" for k in range(2)]]))
             for c in range(40) for i in range(10)]
    calls += [(100, i, f"c{i}", [f"c{i - 1}"]) for i in range(500)] + [(101, i, f"c{i}", [f"c{i + 1}"]) for i in range(100)]
    frame = spark.createDataFrame(calls, "conv_id long, turn long, id string, uses array<string>")
    expected = longest_chains(calls)
    assert expected[100, "c499"] == 499 and expected[101, "c0"] == 99 and len(expected) < len(calls)
    assert {(r.conv_id, r.id): r.level for r in tool_calls.topological_levels(frame).collect()} == expected
    short = [c for c in calls if c[0] < 40]
    frame = spark.createDataFrame(short, "conv_id long, turn long, id string, uses array<string>")
    assert {(r.conv_id, r.id): r.level for r in tool_calls.topological_levels(frame, max_calls=9).collect()} == longest_chains(short)
