"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint takes the majority of every bit over the hashes of
its word shingles, so similar texts get fingerprints that differ in few bits.
Fingerprints within ``MAX_BITS`` differing bits are linked.

Looking for links in one BK-tree over all fingerprints would visit a large
part of it for every query, because unrelated fingerprints all lie about 32
bits apart.  The trees are therefore built per shard.  The 64 bits are cut
into ``MAX_BITS + 2`` pieces; two fingerprints within the radius agree in at
least two whole pieces, so a shard holds the fingerprints that share the bits
of one pair of pieces, and every link lies within some shard.  A shard that
outgrows ``SHARD_SIZE`` is cut into parts, and each pair of parts gets a tree
of its own, so no task ever holds more than two parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscope.llm.components import connected_components
from dockscope.llm.storage import cut_lineage, stored
from dockscope.sources.feed import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
SHARD_SIZE = 2000


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as an unsigned number.

    ASCII letters are lower-cased and words end at ASCII white space.  A text
    of fewer than ``words`` words is one shingle; a text without words, or
    null, has fingerprint 0.
    """
    tokens = text.encode("utf-8", "replace").lower().split() if text else []
    if not tokens:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    shingles = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else [tokens]
    hashes = np.array([digest(join(s), HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for block in np.split(hashes, range(65536, len(hashes), 65536)):
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(majority.view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """``(id, fp)`` and the columns in ``keep`` for every row, the fingerprint held as a signed long."""

    def add(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            prints = np.array([fingerprint(t, words) for t in batch.column(text_col).to_pylist()], dtype=np.uint64)
            kept = [batch.column(c) for c in ("id", *keep)]
            yield pa.RecordBatch.from_arrays([kept[0], pa.array(prints.view(np.int64)), *kept[1:]], names=["id", "fp", *keep])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_col, *keep)
    return rows.mapInArrow(add, rows.select("id", F.lit(0).cast("long").alias("fp"), *keep).schema)


class BKTree:
    """Fingerprints in a tree whose edges carry the Hamming distance between child and parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while True:
            distance = (node[0] ^ value).bit_count()
            if distance == 0:
                return
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Every stored value at most ``radius`` bits away.

        A match below an edge of length e is between e - radius and e + radius
        away from the parent, so other edges need not be followed.
        """
        pending = [self.root] if self.root else []
        while pending:
            stored, children = pending.pop()
            distance = (stored ^ value).bit_count()
            if distance <= radius:
                yield stored
            for edge, child in children.items():
                if distance - radius <= edge <= distance + radius:
                    pending.append(child)


def shard_links(prints: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``radius`` bits in one shard: a spanning forest, not all pairs."""
    tree, parent, links = BKTree(), {}, []

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for value in prints:
        if value in parent:
            continue
        parent[value] = value
        for other in tree.within(value, radius):
            a, b = find(value), find(other)
            if a != b:
                parent[a] = b
                links.append((value, other))
        tree.add(value)
    return links


def _shards(prints: DataFrame, max_bits: int, shard_size: int) -> DataFrame:
    """The members of every shard with two fingerprints or more, large shards as pairs of parts."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    pieces = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    masks = [(x | y) - (1 << 64 if (x | y) >> 63 else 0) for x, y in combinations(pieces, 2)]
    keys = F.array(*(F.struct(F.lit(i).alias("pair"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)))
    members = prints.select("fp", F.explode(keys).alias("k")).select("fp", "k.pair", "k.bits")
    large = members.groupBy("pair", "bits").count().filter(F.col("count") > shard_size)
    parts = F.coalesce(F.ceil(F.col("count") / shard_size), F.lit(1)).cast("int")
    other = F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("part"))))
    return (
        members.join(large, ["pair", "bits"], "left")
        .select("fp", "pair", "bits", parts.alias("parts"))
        .withColumn("part", F.pmod(F.xxhash64("fp"), "parts").cast("int"))
        .withColumn("other", other)
        .groupBy("pair", "bits", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
        .agg(F.collect_list("fp").alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    shard_size: int = SHARD_SIZE,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``(id, fp, component)`` and the columns in ``keep`` per row: documents linked by fingerprints within ``max_bits`` bits.

    ``component`` is the smallest id reachable over links, the row's own id
    included.  Texts that are null or without words share fingerprint 0 and
    are linked like any others.  Rows with equal text, or with a repeated id,
    each keep a row.  A row without an id never names a component.  Other
    columns of ``docs`` are not read.
    """
    found = cut_lineage(with_fingerprints(docs, id_col, text_col, words, keep))
    prints = cut_lineage(found.groupBy("fp").agg(F.min("id").alias("first")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mask = (1 << 64) - 1
        for batch in batches:
            links = [x for members in batch["members"] for x in shard_links([int(v) & mask for v in members], max_bits)]
            yield pd.DataFrame(np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64), columns=["u", "v"])

    links = _shards(prints, max_bits, shard_size).mapInPandas(search, "u long, v long")
    members = connected_components(links)
    # A component is named by its smallest document, not by its smallest fingerprint.
    labelled = prints.join(members, prints.fp == members.node, "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("root"))
    named = labelled.groupBy("root").agg(F.min("first").alias("component"))
    classes = labelled.join(named, "root").select("fp", "component")
    return found.join(classes, "fp").select("id", "fp", "component", *keep)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: ``doc_id, fingerprint, component_id``."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The documents left when each near-duplicate group keeps the one with the smallest id.

    Rows are told apart by a hash of id and text, so a missing or repeated id
    affects no other group.  A document without an id stays only if its whole
    group has none, and of rows that are equal in id and text, one stays.
    """
    key = F.xxhash64("doc_id", "text").alias("key")
    groups = near_duplicates(docs.select(key, "doc_id", "text"), "key", keep=("doc_id",))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "id"))["id"]
    stays = groups.groupBy("component").agg(first.alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    surplus = stored(groups.join(stays, "component").groupBy(F.col("id").alias("key")).agg(
        F.bool_or(F.col("id") == F.col("first")).alias("stays"), F.count("*").alias("n")).filter("not stays or n > 1"))
    whole = docs.select(F.struct("*").alias("doc"), key)
    kept = whole.join(surplus, "key", "left_anti")
    repeated = surplus.filter("stays")
    if not repeated.isEmpty():
        kept = kept.unionByName(whole.join(repeated, "key", "left_semi").dropDuplicates(["key"]))
    return kept.select("doc.*")
