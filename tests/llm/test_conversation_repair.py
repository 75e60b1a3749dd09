"""Repairs equal those of a plain search that tries edits in order of cost.  All conversations are made up for the tests."""

import hashlib
import heapq
import random
import re
from itertools import groupby

import pytest

from dockscope.llm import conversation_repair


def fault(role, text, seen):
    end = text.rstrip(" \t\n\v\f\r")
    return "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None


def plain_repair(messages):
    """Faults, cost, edits and repaired messages; sequences of edits are tried by cost, then in alphabetical order."""
    seen, faults = set(), []
    for role, text in messages:
        faults.append(fault(role, text, seen))
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, roles, repaired = heapq.heappop(heap)
        if at == len(messages) and re.fullmatch("(s?(ua)+)?", roles):
            return faults, cost, edits, repaired
        state = at, roles[-1:]
        if state in done:
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, edits + "I", at, roles + role[0], (*repaired, (role, ""))))
        if at < len(messages):
            role, text = messages[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, roles, repaired))
            if faults[at] in (None, "truncated"):
                late = faults[at] == "truncated"
                for other in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + late, edits + "R", at + 1, roles + other[0], (*repaired, (other, text))))
                if role[:1]:
                    heapq.heappush(heap, (cost + late, edits + "K", at + 1, roles + role[0], (*repaired, (role, text))))
        heap = [h for h in heap if re.fullmatch("s?(ua)*u?", h[3])]
        heapq.heapify(heap)


def made_up(rng):
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    return [(rng.choice([None, *range(1, 12)]), rng.choice(roles), rng.choice(["", " \n", None, "Yes.", "No!", "Cut sho", "Why? \t", f"{rng.random()}."]))
            for _ in range(rng.choice([1, 2, 3, 5, 8, 24]))]


@pytest.mark.parametrize("block", [3, 16])
def test_report_equals_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    rng = random.Random(block)
    rows = [(c if c else None, *m, "extra") for c in range(120) for m in made_up(rng)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost string")
    keys = dict(spark.createDataFrame([(t,) for t in {r[3] or "" for r in rows}], "t string").selectExpr("t", "xxhash64(t)").collect())
    order = lambda r: (r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", keys[r[3] or ""])
    found = {r.conv_id: r for r in conversation_repair.repair_report(table).collect()}
    assert len(found) == 120
    for conv, group in groupby(sorted(rows, key=order), key=lambda r: r[0]):
        group = list(group)
        faults, cost, edits, repaired = plain_repair([(r[2] or "", r[3] or "") for r in group])
        turns = [r[1] for r in group if r[1] is not None]
        pairs = [(a[2] or " ")[0] + (b[2] or " ")[0] for a, b in zip(group, group[1:])]
        r = found[conv]
        assert (r.cost, r.audit) == (cost, edits)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode()).hexdigest()
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.gaps == (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0)
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_edits_carry_the_messages(spark):
    rows = [(1, 1, "user", "Hi."), (1, 2, "user", "Hello?"), (1, 3, "assistant", "Yes."), (1, 4, "assistant", " ")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    edited = conversation_repair.apply_repairs(messages, conversation_repair.find_repairs(messages))
    assert [tuple(r)[1:] for r in edited.collect()] == [
        (0, "K", 1, "user", "Hi."), (1, "I", None, "assistant", ""), (2, "K", 2, "user", "Hello?"), (3, "K", 3, "assistant", "Yes."), (4, "D", 4, "assistant", " ")]


def test_a_long_conversation_and_none(spark):
    """One conversation holds nearly all rows, and one message is very long."""
    rows = [(7, i, ("user", "assistant")[i % 2], f"{i}.") for i in range(20_000)] + [(7, 20_000, "user", "long " * 400_000 + "."), (8, 1, "user", "Hi.")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in conversation_repair.repair_report(messages).collect()}
    assert (found[7].cost, found[7].audit) == (2, "K" * 20_001 + "I") and (found[8].cost, found[8].audit) == (2, "KI")
    assert conversation_repair.repair_report(messages.limit(0)).count() == 0
