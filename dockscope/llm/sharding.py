"""Deal documents into shards of nearly equal size by contiguous minimax partition.

Equal texts always go to the same shard.  Texts are ordered by hash and
gathered into at most ``GROUPS`` groups, which are never cut.  A binary search
finds the smallest capacity with which the ordered groups fit into the shards,
each candidate checked by filling shards greedily.  Among the cuts that respect
this capacity, the ones nearest to equal shares are taken.  A group larger than
a fair share, such as the copies of one very frequent text, gets a shard of its
own first.

The search runs inside one SQL expression over the array of group sizes, whose
length does not depend on the number of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockscope.llm.storage import cut_lineage
from dockscope.sources.feed import read_table

SHARDS = 24
GROUPS = 1 << 14
#: Bytes that a document takes besides its text.
OVERHEAD = 8
#: Parts of a shard that are numbered independently.
PARTS = 4096

# The smallest capacity, between the fair share and that plus the largest group, with which `shards` greedy fills reach the end.
SMALLEST_CAPACITY = """
aggregate(sequence(1, 50), named_struct('low', low, 'high', high), (s, step) -> if(s.low >= s.high, s,
  if(aggregate(sequence(1, shards), 0L, (reached, k) -> array_max(filter(ends, e -> e <= reached + (s.low + s.high) div 2))) = total,
    named_struct('low', s.low, 'high', (s.low + s.high) div 2),
    named_struct('low', (s.low + s.high) div 2 + 1, 'high', s.high)))).high
"""

# For each shard from the last back to the first, the earliest end from which the shards after it still reach the end.
EARLIEST_ENDS = """
aggregate(sequence(1, shards - 1), array(total), (found, k) ->
  concat(array(array_min(filter(ends, e -> e >= found[0] - capacity))), found))
"""

# Each shard ends nearest to its equal share, but no earlier than the rest allows and no later than its capacity.
SHARD_ENDS = """
aggregate(sequence(1, shards), array(0L), (found, k) -> concat(found, array(greatest(earliest[k - 1], least(
  array_max(filter(ends, e -> e <= element_at(found, -1) + capacity)),
  array_min(transform(ends, e -> named_struct('off', abs(e * shards - k * total), 'at', e))).at)))))
"""


def group_shards(groups: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``(group, shard)`` for ordered groups ``(group, size)``, of which there may be no more than ``GROUPS``."""
    by_size, in_order = Window.orderBy(F.desc("size"), "group"), Window.orderBy("group")
    # From the largest group on, each that exceeds the fair share of what is left takes a shard of its own.
    left = F.col("total") - F.col("reached") + F.col("size")
    placed = (
        groups.select("group", "size", F.row_number().over(by_size).alias("place"), F.sum("size").over(by_size).alias("reached"),
                      F.sum("size").over(by_size.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"))
        .withColumn("alone", (F.col("place") < shards) & (F.col("size") * (shards + 1 - F.col("place")) > left))
        .withColumn("shared", F.when(F.col("alone"), 0).otherwise(F.col("size")))
        .withColumn("end", F.sum("shared").over(in_order))
    )
    cuts = (
        placed.agg(
            F.collect_list(F.struct("group", "place", "alone", "end")).alias("groups"),
            F.concat(F.array(F.lit(0).cast("long")), F.array_sort(F.collect_set(F.when(~F.col("alone"), F.col("end"))))).alias("ends"),
            F.max("shared").alias("largest"), F.max("end").alias("total"), (F.lit(shards) - F.count_if("alone")).cast("int").alias("shards"))
        .withColumn("low", F.greatest("largest", F.expr("(total + shards - 1) div shards")))
        .withColumn("high", F.expr("total div shards + largest"))
        .withColumn("capacity", F.expr(SMALLEST_CAPACITY))
        .withColumn("earliest", F.expr(EARLIEST_ENDS))
        .withColumn("cuts", F.expr(SHARD_ENDS))
    )
    shard = F.expr(f"if(g.alone, {shards} - g.place, size(filter(cuts, c -> c < g.end)) - 1)").cast("int")
    return cuts.select("cuts", F.explode("groups").alias("g")).select("g.group", shard.alias("shard"))


def deal(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS) -> DataFrame:
    """``(id, size, text_crc32, shard, slot)`` per row; slots count from 0 in each shard without gaps.

    A document's size is the UTF-8 length of its text plus ``OVERHEAD``.  A
    null text counts as an empty one.  Rows that repeat an id are dealt like
    any others.  With fewer groups than shards some shards stay empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = cut_lineage(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(OVERHEAD)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("group")))
    dealt = group_shards(rows.groupBy("group").agg(F.sum("size").alias("size")), shards)
    # At most GROUPS small rows, so every task can have them.
    placed = rows.join(F.broadcast(dealt), "group").withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int"))
    # At most shards * PARTS small rows: the slots before each part of each shard.
    offsets = placed.groupBy("shard", "part").count().select(
        "shard", "part", (F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")).alias("before"))
    in_part = Window.partitionBy("shard", "part").orderBy("id", "text_crc32", "size")
    return (
        placed.withColumn("place", F.row_number().over(in_part)).join(F.broadcast(offsets), ["shard", "part"])
        .select("id", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` in shards of nearly equal bytes.

    ``doc_id, size, text_crc32, law`` (``bytes``: what the shards are equal
    in), ``shard, slot`` and ``grown_shard``, which stays null because a
    partition by bytes is made anew when a shard is added.
    """
    return deal(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
