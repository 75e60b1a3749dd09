"""Repair the order of roles in conversations with the fewest changes.

A sound conversation is empty, or an optional system message followed by pairs
of a user's and an assistant's message.  Every message can be kept (K), given
another role (R) or deleted (D), and empty messages can be inserted (I).  A
branch-and-bound search finds the cheapest edits: it follows one sequence of
edits to the end, then goes back and abandons every other one as soon as it costs
more than the best found, counting what the remaining messages must cost at
least, or as soon as a better sequence has led to the same message and role.

Texts take no part in the search.  It reads a letter for each message, so that
a conversation of any length can be searched in blocks, and its edits are then
applied to the texts as they stream by.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from os.path import commonprefix

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockscope.llm.storage import cut_lineage

RETAG, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Messages searched at once.
BLOCK = 16
#: Rows and characters that a task hands on at once.
BATCH_ROWS, BATCH_CHARS = 4096, 1 << 22

_SPACE = " \t\n\v\f\r"
#: What stands last in a repaired conversation: nothing, or a system, user or assistant message.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_SOUND = (_START, _ASSISTANT)
_REACHABLE = {_START: {0, 1, 2, 3}, _SYSTEM: {1, 2, 3}, _USER: {2, 3}, _ASSISTANT: {2, 3}}
_KEPT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_ASSISTANT, "u"): _USER, (_USER, "a"): _ASSISTANT}


def cheapest(messages: str, start: int, goals: tuple[tuple[int, ...], ...]) -> list[tuple[int, str, int] | None]:
    """For each goal, a set of last messages, the least ``(cost, edits, last)``; none where a goal can't be reached.

    ``messages`` has one letter each: the role's initial, in upper case if the
    message is cut short, or ``d`` if it must be deleted.
    """
    rest = [0]
    for message in reversed(messages):
        rest.append(rest[-1] + (DELETE if message == "d" else TRUNCATED if message.isupper() else 0))
    rest.reverse()
    best, reached, stack = [None] * len(goals), {(0, start): (0, "")}, [(0, start, 0, "")]

    def push(at: int, last: int, cost: int, edits: str) -> None:
        least, open_ends = cost + rest[at], _REACHABLE[last]
        if all(found and least > found[0] for goal, found in zip(goals, best) if not open_ends.isdisjoint(goal)):
            return
        if (at, last) not in reached or (cost, edits) < reached[at, last]:
            reached[at, last] = cost, edits
            stack.append((at, last, cost, edits))

    while stack:
        at, last, cost, edits = stack.pop()
        if reached[at, last] < (cost, edits):
            continue
        following = _ASSISTANT if last == _USER else _USER
        if at == len(messages):
            for i, goal in enumerate(goals):
                if last in goal and (not best[i] or (cost, edits) < best[i][:2]):
                    best[i] = cost, edits, last
        else:
            message, late = messages[at], TRUNCATED * messages[at].isupper()
            push(at + 1, last, cost + DELETE, edits + "D")
            if message != "d":
                push(at + 1, following, cost + RETAG + late, edits + "R")
        push(at, following, cost + INSERT, edits + "I")
        if at < len(messages) and (last, message.lower()) in _KEPT:
            push(at + 1, _KEPT[last, message.lower()], cost + late, edits + "K")
    return best


def cheapest_edits(messages: Iterable[str], search: Callable = cheapest) -> tuple[int, str]:
    """Cost and edits that repair a conversation of any length, whose letters come one by one."""
    letters, settled, ends = iter(messages), [], {_START: (0, "")}
    block, following = "".join(islice(letters, BLOCK)), "".join(islice(letters, BLOCK))
    while following:
        found = [(cost + c, edits + e, last) for start, (cost, edits) in ends.items()
                 for c, e, last in filter(None, search(block, start, ((_START,), (_SYSTEM,), (_USER,), (_ASSISTANT,))))]
        ends = {}
        for cost, edits, last in sorted(found):
            ends.setdefault(last, (cost, edits))
        # Whatever may follow the start or a system message can follow an assistant's, but for one more system message.
        enough = min(ends[_ASSISTANT][0], ends[_USER][0] + INSERT)
        ends = {last: e for last, e in ends.items() if last >= _USER or e[0] <= enough + (DELETE if last == _START else 0)}
        shared = commonprefix([edits for _, edits in ends.values()])
        settled.append(shared)
        ends = {last: (cost, edits[len(shared):]) for last, (cost, edits) in ends.items()}
        block, following = following, "".join(islice(letters, BLOCK))
    cost, edits = min((cost + c, edits + e) for start, (cost, edits) in ends.items()
                      for c, e, _ in filter(None, search(block, start, (_SOUND,))))
    return cost, "".join(settled) + edits


def _rows(batches: Iterator) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema) -> Iterator:
    """Arrow batches of bounded size from rows, one at a time."""
    import pyarrow as pa

    held, size = [], 0
    pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= BATCH_ROWS or size >= BATCH_CHARS:
            yield pack()
            held, size = [], 0
    if held:
        yield pack()


def _streamed(sorted_rows: DataFrame, rows_of, schema) -> DataFrame:
    """The rows that the generator ``rows_of`` makes from the rows of each partition."""

    def run(batches: Iterator) -> Iterator:
        from pyspark.sql.pandas.types import to_arrow_schema

        yield from _batches(rows_of(_rows(batches)), to_arrow_schema(schema))

    return sorted_rows.mapInArrow(run, schema)


def _search_all(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row for each conversation in rows of ``conv_id, turn, initial, fault``."""
    # Most conversations are short and alike.
    search = lru_cache(maxsize=1 << 14)(cheapest)
    for conversation, messages in groupby(rows, key=lambda row: row[0]):
        faults, gaps, illegal = dict.fromkeys(("blank", "duplicate", "truncated"), 0), [None, None, 0], [0, None]

        def letters() -> Iterator[str]:
            for _, turn, initial, fault in messages:
                if turn is not None and turn != gaps[1]:
                    gaps[:] = turn if gaps[0] is None else gaps[0], turn, gaps[2] + 1
                if illegal[1] is not None and illegal[1] + initial not in ("su", "ua", "au"):
                    illegal[0] += 1
                illegal[1] = initial
                if fault:
                    faults[fault] += 1
                known = initial if initial in ("s", "u", "a") else "x"
                yield "d" if fault in ("blank", "duplicate") else known.upper() if fault else known

        cost, edits = cheapest_edits(letters(), search)
        missing = gaps[1] - gaps[0] + 1 - gaps[2] if gaps[2] else 0
        yield conversation, missing, *faults.values(), illegal[0], cost, edits


def _described(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, key`` without nulls in role and text; ``key`` stands for the text in sorting."""
    text = F.coalesce("text", F.lit(""))
    return messages.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
                           F.xxhash64(text).alias("key"))


def find_repairs(messages: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation in ``messages(conv_id, turn, role, text)``.

    ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``: turn
    numbers missing between the first and the last, messages by their first
    fault, neighbours whose roles must not follow each other, and the edits in
    order.  A message is blank without any visible character, duplicate if role
    and text were there before, and truncated if it does not end with a full
    stop, exclamation or question mark.  The first two must be deleted.

    Messages are taken by turn, those without a number first; those of one turn
    by role and a hash of their text.  A null text is blank.  Roles are known by
    their initials; a message of an unknown or null role can't be kept.  Of
    equally cheap repairs, the one whose edits come first in the alphabet is
    taken.
    """
    end = F.rtrim("text", F.lit(_SPACE))
    before = Window.partitionBy("conv_id", "role", "key").orderBy(F.col("turn").asc_nulls_first())
    fault = (
        F.when(F.col("blank"), "blank").when(F.col("nth") > 1, "duplicate")
        .when(~F.col("whole"), "truncated"))
    rows = (
        _described(messages).withColumn("blank", end == "").withColumn("whole", F.right(end, F.lit(1)).isin(".", "!", "?")).drop("text")
        .withColumn("nth", F.row_number().over(before))
        .repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "key", "nth")
        .select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault")))
    counts = [F.lit(0).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return _streamed(rows, _search_all, messages.select("conv_id", *counts, F.lit("").alias("audit")).schema)


def _apply_all(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Edited messages from rows of ``conv_id, turn, role, text``; a conversation's edits come first, as the text of a row."""
    for conversation, messages in groupby(rows, key=lambda row: row[0]):
        last = ""
        for at, edit in enumerate(next(messages)[3]):
            _, turn, role, text = (conversation, None, None, "") if edit == "I" else next(messages)
            if edit in "RI":
                role = "assistant" if last == "u" else "user"
            if edit != "D":
                last = role[:1]
            yield conversation, at, edit, turn, role, text


def apply_repairs(messages: DataFrame, repairs: DataFrame) -> DataFrame:
    """``(conv_id, at, edit, turn, role, text)``: one row for each edit, with the message as it is after it.

    Deleted messages are listed as they were.  ``at`` counts a conversation's
    edits from 0; partitions hold whole conversations, sorted by it.
    """
    edits = repairs.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"),
                           F.lit(0).cast("long").alias("key"), F.lit(0).alias("side"))
    rows = (
        _described(messages).withColumn("side", F.lit(1)).unionByName(edits)
        .repartition("conv_id").sortWithinPartitions("conv_id", "side", F.col("turn").asc_nulls_first(), "role", "key")
        .select("conv_id", "turn", "role", "text"))
    return _streamed(rows, _apply_all, rows.select("conv_id", F.lit(0).cast("long").alias("at"), F.lit("").alias("edit"), "turn", "role", "text").schema)


def _digest_all(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, edits in groupby(rows, key=lambda row: row[0]):
        digest, between = hashlib.sha256(), ""
        for _, _, edit, _, role, text in edits:
            if edit != "D":
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
        yield conversation, digest.hexdigest()


def repair_report(messages: DataFrame) -> DataFrame:
    """The columns of :func:`find_repairs` and a digest of each repaired conversation, ``repaired_sha256``.

    The digest covers its messages as ``role:text`` in lines of their own.  It
    is taken as the messages stream by, so a conversation need not fit into
    memory.
    """
    repairs = cut_lineage(find_repairs(messages))
    edited = apply_repairs(messages, repairs)
    digests = _streamed(edited, _digest_all, repairs.select(F.col("conv_id").alias("repaired_id"), F.lit("").alias("repaired_sha256")).schema)
    return repairs.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id"))).drop("repaired_id")
