"""Counting, shares, orderings and top-k.

Counts are plain ``groupBy().agg()``: Spark aggregates partially on the map
side before the shuffle, so a hot key (one station holding a large part of the
feed) costs one small partial row per task, not a skewed reduce task.  Shares
and rankings run over already aggregated rows, whose number is bounded by the
number of distinct keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockscope.functions import percentage


def count_by(df: DataFrame, *keys: str | Column, name: str = "n") -> DataFrame:
    """Rows per key as a bigint ``n``; keys without rows do not appear."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_count_by(df: DataFrame, key: str, value: str | Column, total: str = "total", n: str = "n") -> DataFrame:
    """Per key, the sum of ``value`` (NULLs left out) and the number of rows."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(key).agg(F.sum(v).cast("bigint").alias(total), F.count(F.lit(1)).alias(n))


def with_share(counts: DataFrame, partition_by: Sequence[str] = (), n: str = "n", name: str = "pct") -> DataFrame:
    """Add each row's percentage of its partition's total, ``(n / total) * 100``.

    Runs over aggregated rows.  With no partition columns the total is over the
    whole input; callers use that only on outputs bounded by the number of
    stations, slots or hours.
    """
    w = Window.partitionBy(*partition_by)
    return counts.withColumn(name, percentage(F.col(n), F.sum(n).over(w)))


def order_by_count(counts: DataFrame, key: str = "station", n: str = "n") -> DataFrame:
    """Sort by count descending, ties by key ascending (byte order equals code point order)."""
    return counts.orderBy(F.col(n).desc(), F.col(key).asc())


def top(counts: DataFrame, k: int, key: str = "station", n: str = "n") -> DataFrame:
    """The first ``k`` rows by count descending, then key: a top-k, planned without a full sort."""
    return order_by_count(counts, key, n).limit(k)


def top_per_group(
    counts: DataFrame, group: Sequence[str], k: int, key: str = "station", n: str = "n", position: str = "position"
) -> DataFrame:
    """The first ``k`` rows of each group by count descending, then key, with their 1-based position."""
    w = Window.partitionBy(*group).orderBy(F.col(n).desc(), F.col(key).asc())
    return counts.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)


def dense_positions(counts: DataFrame, n: str = "n", name: str = "position") -> DataFrame:
    """Dense ranking by count: 1 + the number of distinct larger counts.

    Computed without a single-partition window: distinct counts are few (at
    most the square root of twice the total), so they are ranked on their
    own and joined back.
    """
    levels = counts.select(n).distinct()
    ranked = levels.withColumn(name, F.dense_rank().over(Window.orderBy(F.col(n).desc())).cast("int"))
    return counts.join(ranked, n)
