"""Find passages of benchmark items inside documents, by Wu-Manber search over words.

Every window of ``WINDOW_WORDS`` consecutive words of an item is a pattern.
The search moves along a document by a table of shifts: the pair of words
under the end of the window says how far the next possible occurrence lies
ahead, so most positions are never looked at.  Where the shift is zero, the
pair picks the few patterns that end in it, and these are compared word by
word.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscope.sources.feed import read_table

WINDOW_WORDS = 10
#: Bytes of item text whose patterns are sent to every task at once; larger benchmarks are searched in blocks.
BLOCK_BYTES = 8 << 20

_ASCII_UPPER = {c: c + 32 for c in range(65, 91)}
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return _WORD.findall(text.translate(_ASCII_UPPER)) if text else []


class WuManber:
    """Patterns of one common length over a vocabulary of word numbers."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.span = min(2, length)
        self.shifts: dict = {}
        self.buckets: dict = defaultdict(list)

    def add(self, pattern: tuple[int, ...], items: set) -> None:
        for end in range(self.span, self.length + 1):
            block = pattern[end - self.span : end]
            self.shifts[block] = min(self.shifts.get(block, self.length), self.length - end)
        self.buckets[pattern[-self.span :]].append((pattern, items))

    def search(self, words: list[int]) -> Iterator[tuple[int, set]]:
        """Start of each occurrence, with the items that hold the pattern."""
        length, span, shifts = self.length, self.span, self.shifts
        farthest = length - span + 1
        end, last = length, len(words)
        while end <= last:
            block = tuple(words[end - span : end])
            shift = shifts.get(block, farthest)
            if shift:
                end += shift
                continue
            found = tuple(words[end - length : end])
            for pattern, items in self.buckets[block]:
                if pattern == found:
                    yield end - length, items
                    break
            end += 1


class PassageIndex:
    """The windows of a set of items, ready to search documents for."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW_WORDS) -> None:
        self.vocabulary: dict[str, int] = {}
        patterns: dict[tuple[int, ...], set] = defaultdict(set)
        for item, text in items:
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(text)]
            length = min(window, len(numbers))
            for start in range(len(numbers) - length + 1 if length else 0):
                patterns[tuple(numbers[start : start + length])].add(item)
        self.searches: dict[int, WuManber] = {}
        for pattern, found in patterns.items():
            self.searches.setdefault(len(pattern), WuManber(len(pattern))).add(pattern, found)

    def hits(self, words: list[str]) -> tuple[list[tuple[int, int]], set]:
        """Word ranges covered by occurrences (sorted, disjoint, end exclusive) and the items they come from."""
        known = self.vocabulary.get
        numbers = [known(w, -1) for w in words]
        found, items = [], set()
        for length, search in self.searches.items():
            for start, holders in search.search(numbers):
                found.append((start, start + length))
                items |= holders
        return merge_ranges(found), items


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions as sorted ranges that neither overlap nor touch."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _blocks(items: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple[str, str | None]]]:
    """The items in blocks of about ``block_bytes`` of text."""
    rows = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), F.col(text_col).alias("text"))
    rows = rows.filter("text is not null")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = total // block_bytes + 1
    for block in range(count):
        part = rows.filter(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == block) if count > 1 else rows
        yield [(r["item"], r["text"]) for r in part.toLocalIterator()]


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(id, n_words, ranges, items)`` per row of ``docs``: where benchmark windows occur and whose they are.

    An item of fewer than ``window`` words, but not none, is one shorter
    window.  ``ranges`` holds the covered word positions as (start, end) pairs,
    ``items`` the sorted item ids.  A null text has no words.  Items without an
    id count as one item with an empty id; without items nothing is hit.  A
    repeated id keeps a row for each of its rows.  When the items need several
    blocks, the documents are searched once per block and the results of equal
    (id, text) rows are put together.
    """
    schema = "id long, digest string, n_words long, ranges array<struct<start:long,end:long>>, items array<string>"
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def searcher(shared, several: bool):
        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = PassageIndex(shared.value, window)
            for batch in batches:
                out = []
                for number, text in zip(batch["id"], batch["text"]):
                    words = words_of(text)
                    ranges, found = index.hits(words)
                    digest = hashlib.sha256(text.encode("utf-8", "replace")).hexdigest() if several and text else None
                    out.append((number, digest, len(words), ranges, sorted(found)))
                yield pd.DataFrame(out, columns=["id", "digest", "n_words", "ranges", "items"])

        return search

    blocks = [spark.sparkContext.broadcast(b) for b in _blocks(items, item_id_col, item_text_col, block_bytes)]
    parts = [rows.mapInPandas(searcher(b, len(blocks) > 1), schema) for b in blocks]
    if len(parts) == 1:
        return parts[0].drop("digest")
    merged = parts[0].withColumn("copies", F.lit(1))
    for part in parts[1:]:
        merged = merged.unionByName(part.withColumn("copies", F.lit(0)))

    def put_together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ranges = [merge_ranges([(r["start"], r["end"]) for r in rs]) for rs in batch["ranges"]]
            found = [sorted(set(i)) for i in batch["items"]]
            whole = pd.DataFrame({"id": batch["id"], "n_words": batch["n_words"], "ranges": ranges, "items": found})
            yield whole.loc[whole.index.repeat(batch["copies"])]

    return merged.groupBy("id", "digest").agg(
        F.first("n_words").alias("n_words"), F.flatten(F.collect_set("ranges")).alias("ranges"),
        F.flatten(F.collect_set("items")).alias("items"), F.sum("copies").alias("copies"),
    ).mapInPandas(put_together, "id long, n_words long, ranges array<struct<start:long,end:long>>, items array<string>")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words in every row of ``documents``.

    ``doc_id, n_words, n_hit`` (words inside an occurrence), ``n_items,
    items_sha256`` (of the comma-joined item ids) and ``contaminated``.
    """
    found = find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select(
        F.col("id").alias("doc_id"), "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("ranges") > 0).alias("contaminated"))


def keep_uncontaminated(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` in whose text no benchmark window occurs, each judged by itself.

    Each block of items is searched in what the blocks before it left, so the
    documents are read once and never shuffled.
    """

    def without_hits(shared):
        def keep(batches: Iterator) -> Iterator:
            index = PassageIndex(shared.value)
            for batch in batches:
                clean = [not index.hits(words_of(text))[0] for text in batch.column(text_col).to_pylist()]
                yield batch.filter(clean) if not all(clean) else batch

        return keep

    for block in _blocks(items, "item_id", "text", BLOCK_BYTES):
        docs = docs.mapInArrow(without_hits(docs.sparkSession.sparkContext.broadcast(block)), docs.schema)
    return docs
