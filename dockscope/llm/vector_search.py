"""Exact search for the vectors with the highest inner product with each query.

Vectors are compared piecewise first.  For a segment of two vectors, the means
and deviations of its components bound the distance from below:
``distance² >= length * ((mean - mean')² + (deviation - deviation')²)``.  The
vectors' norms are known, so a lower bound for the distance is an upper bound
for the inner product.  A few long segments rule out most pairs, more and
shorter ones most of the rest, and only pairs that might still reach a query's
best results are multiplied in full.

Queries are dealt into blocks and vectors into parts, and every block meets every
part in a cell of its own.  A task reads the cell's queries first and then
streams its vectors past them, so neither side is ever broadcast or held whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockscope.sources.feed import read_table

#: Segments per vector, coarse to fine.
LEVELS = (4, 16)
QUERIES_PER_BLOCK = 1 << 13
#: Most vectors that one cell streams past its queries; small tables use smaller parts, so that all cores have work.
VECTORS_PER_PART = 1 << 18
MIN_VECTORS_PER_PART = 1 << 12
#: Queries and vectors whose bounds are computed at once.
TILE = 1 << 10
#: Pairs multiplied in full at once.
PAIRS = 1 << 16
#: Where more than one in this many pairs is left, a whole tile is multiplied at once.
DENSE = 32
#: Most partitions of the comparison; beyond it, a partition works through several cells.
MAX_PARTITIONS = 20_000


def segment_statistics(values: np.ndarray, segments: int) -> np.ndarray:
    """Rows whose inner products are at least those of the rows of ``values``: scaled means and deviations per segment."""
    parts = values.astype(np.float64).reshape(len(values), segments, -1)
    scale = np.sqrt(parts.shape[2])
    return np.hstack([parts.mean(axis=2) * scale, parts.std(axis=2) * scale])


def _with_slack(statistics: np.ndarray, values: np.ndarray, share: float) -> np.ndarray:
    """One more column, which lifts each bound by more than its rounding errors."""
    return np.column_stack([statistics, share * (1 + np.linalg.norm(values.astype(np.float64), axis=1))])


def _levels(values: np.ndarray, share: float) -> list[np.ndarray]:
    """The statistics at every resolution; at the finest, each component is a segment of its own."""
    return [_with_slack(x, values, share) for x in (*(segment_statistics(values, n) for n in LEVELS), values.astype(np.float64))]


def _rule_out(may: np.ndarray, mine: np.ndarray, theirs: np.ndarray, limit: np.ndarray) -> None:
    """Clear the pairs in ``may`` whose bound is below the query's limit: one by one if few are left, else all at once."""
    if np.count_nonzero(may) * DENSE > may.size:
        may &= mine @ theirs.T >= limit[:, None]
        return
    query, vector = np.nonzero(may)
    for i in range(0, len(query), PAIRS):
        q, v = query[i : i + PAIRS], vector[i : i + PAIRS]
        may[q, v] = np.einsum("ij,ij->i", mine[q], theirs[v]) >= limit[q]


class _Best:
    """The best results so far for up to ``TILE`` queries."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, k: int):
        self.ids, self.values, self.k = ids, values, k
        self.levels = _levels(values, 1e-9)
        self.query, self.other, self.score = (np.zeros(0, np.int64) for _ in range(3))
        #: Score that a query's next result must reach.
        self.limit = np.full(len(ids), -np.inf)

    def _multiply(self, ids: np.ndarray, values: np.ndarray, query: np.ndarray, vector: np.ndarray) -> None:
        """Take the exact products of the given pairs into the results."""
        found = [np.einsum("ij,ij->i", self.values[query[i : i + PAIRS]], values[vector[i : i + PAIRS]]) for i in range(0, len(query), PAIRS)]
        score = np.concatenate(found) if found else np.zeros(0, np.int64)
        keep = (score >= self.limit[query]) & (ids[vector] != self.ids[query])
        query, other, score = (np.concatenate(p) for p in (
            (self.query, query[keep]), (self.other, ids[vector[keep]]), (self.score, score[keep])))
        order = np.lexsort((other, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        top = order[rank < self.k]
        self.query, self.other, self.score = query[rank < self.k], other[top], score[top]
        last = np.flatnonzero(rank == self.k - 1)
        self.limit[query[last]] = score[order[last]]

    def compare(self, ids: np.ndarray, values: np.ndarray, levels: list[np.ndarray]) -> None:
        """Take up to ``TILE`` vectors into the results."""
        fresh = np.flatnonzero(np.isinf(self.limit))
        may = np.ones((len(self.ids), len(ids)), dtype=bool)
        if len(fresh):
            # The best of the first vectors set the first limits.
            few = min(self.k + 1, len(ids))
            first = np.argpartition(-(self.levels[-1][fresh] @ levels[-1].T), few - 1, axis=1)[:, :few]
            self._multiply(ids, values, np.repeat(fresh, few), first.ravel())
            may[fresh[:, None], first] = False
        for mine, theirs in zip(self.levels, levels):
            _rule_out(may, mine, theirs, self.limit)
        query, vector = np.nonzero(may)
        if len(query):
            self._multiply(ids, values, query, vector)


def _runs(batches: Iterator) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray]]:
    """Rows of one cell and one side that follow each other: ``cell, is_vector, ids, values``."""
    for batch in batches:
        cell, side, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "is_vector", "id"))
        values = batch.column("values").flatten().to_numpy().reshape(len(ids), -1)
        cuts = np.flatnonzero((np.diff(cell) != 0) | (np.diff(side.astype(int)) != 0)) + 1
        for low, high in zip([0, *cuts], [*cuts, len(ids)]):
            for i in range(low, high, TILE):
                yield int(cell[i]), bool(side[i]), ids[i : min(i + TILE, high)], values[i : min(i + TILE, high)]


def _search(k: int):
    """The best ``k`` results within each cell."""

    def search(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def results() -> Iterator:
            for b in tiles:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (b.ids[b.query], b.other, b.score)], names=["query_id", "id", "score"])

        at, tiles = None, []
        for cell, is_vector, ids, values in _runs(batches):
            if cell != at:
                yield from results()
                at, tiles = cell, []
            if not is_vector:
                tiles.append(_Best(ids, values, k))
            elif tiles:
                levels = _levels(values, 1.0)
                for tile in tiles:
                    tile.compare(ids, values, levels)
        yield from results()

    return search


def highest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, id, score)``: for each query the ``k`` other vectors with the highest inner product.

    Both tables are ``(id long, values array<long>)``.  Ranks begin at 1 and
    ties go to the smaller id.  A vector never answers a query with its own
    id.  Rows without id or values take no part, nor do values that hold a
    null; shorter vectors are filled up with zeros.  A query id that repeats is
    searched once, with its smallest values; vectors that repeat an id each
    count.  Scores are exact as long as they fit a long.
    """
    spark = vectors.sparkSession
    usable = "id is not null and values is not null and not exists(values, x -> x is null)"
    vectors = vectors.select("id", "values").filter(usable)
    queries = queries.select("id", "values").filter(usable).groupBy("id").agg(F.min("values").alias("values"))
    measure = (F.count("*").alias("n"), F.coalesce(F.max(F.size("values")), F.lit(0)).alias("size"))
    all_vectors, all_queries = vectors.agg(*measure).first(), queries.agg(*measure).first()
    blocks = ceil(all_queries["n"] / QUERIES_PER_BLOCK) or 1
    parts = max(ceil(all_vectors["n"] / VECTORS_PER_PART), 1,
                min(ceil(all_vectors["n"] / MIN_VECTORS_PER_PART), ceil(2 * spark.sparkContext.defaultParallelism / blocks)))
    size = max(ceil(max(all_vectors["size"], all_queries["size"]) / LEVELS[-1]), 1) * LEVELS[-1]
    filled = F.concat("values", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("values"))).alias("values")
    share = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cells = (
        queries.select("id", filled, F.lit(False).alias("is_vector"), share(blocks).alias("block"), every(parts).alias("part"))
        .unionByName(vectors.select("id", filled, F.lit(True).alias("is_vector"), share(parts).alias("part"), every(blocks).alias("block")))
        .select((F.col("block") * parts + F.col("part")).cast("int").alias("cell"), "is_vector", "id", "values")
        .repartitionById(min(blocks * parts, MAX_PARTITIONS), "cell").sortWithinPartitions("cell", "is_vector")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        cells.mapInArrow(_search(k), "query_id long, id long, score long")
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
    )


def whole_steps(embedding: str, per_unit: int = 64) -> Column:
    """A vector's components in whole steps of 1/``per_unit``; null for vectors with null or non-finite components."""
    odd = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(embedding, lambda x: F.floor(x.cast("double") * per_unit)))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth id of ``embeddings``, the 20 vectors with the highest product: ``query_id, rank, vec_id, score``."""
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), whole_steps("embedding").alias("values"))
    found = highest_products(vectors, vectors.filter("id % 20 = 0"), 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
