"""Near-duplicate vectors by sorted projection passes.

Each pass hashes every vector by the signs of its projections on random
directions and sorts the vectors by the concatenated signs, so that vectors
with a small angle tend to lie close together.  Each vector is then compared
with its next ``WINDOW`` neighbours.  One pass can part a similar pair; with
several independent ones few pairs stay apart.  All passes run as one sort.

Only a rounded copy of each vector travels through the sort.  It settles every
pair whose cosine is not within the rounding error of the limit; those pairs
are compared again in double precision.

The passes give groups of linked vectors.  The links of each vector are
counted within its group, in blocks of bounded size, since a window would miss
some of the links in a group larger than itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscope.llm.components import connected_components
from dockscope.llm.storage import cut_lineage
from dockscope.sources.feed import read_table

MIN_COSINE = 0.93
#: Passes for labels of up to ``PASSES_UP_TO`` vectors; larger ones get more, see :func:`passes_for`.
PASSES = 10
PASSES_UP_TO = 30_000
WINDOW = 256
#: Vectors of one group that are compared with each other at once.
BLOCK_SIZE = 1000
#: Rows of the sorted passes per task.
TASK_ROWS = 50_000

_SIGNS = 62
#: What a component of 1 becomes in a rounded vector.
_SCALE = 32767


def passes_for(largest: int) -> int:
    """Passes that keep the share of missed pairs level when one label holds ``largest`` vectors.

    The more vectors a label has, the more of them fall between two similar
    ones, so a single pass finds fewer pairs.
    """
    return ceil(PASSES * max(1.0, largest / PASSES_UP_TO) ** 0.2)


def _unit(vectors: pd.Series) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _signs(rows: np.ndarray, passes: int) -> np.ndarray:
    """One long of projection signs per row and pass, the first direction in the highest bit."""
    weights = np.int64(1) << np.arange(_SIGNS - 1, -1, -1, dtype=np.int64)
    return np.stack([
        (rows @ np.random.default_rng(p).standard_normal((rows.shape[1], _SIGNS)) > 0) @ weights for p in range(passes)
    ], axis=1)


def _neighbour_links(stretch: pd.DataFrame, min_cosine: float, window: int) -> pd.DataFrame:
    """``u, v, sure`` for linked neighbours in a sorted stretch of passes.

    Of the sure links only those that first connect two groups are kept, at
    most one for each vector.  The others may lie on either side of the limit.
    """
    found = []
    for width, same in stretch.groupby("width", sort=False):
        rows = np.frombuffer(b"".join(same["rounded"]), dtype="<i2").reshape(-1, width).astype(np.float32) / _SCALE
        ids, places = same["id"].to_numpy(), same[["pass", "label"]].to_numpy()
        run = np.concatenate(([0], (places[1:] != places[:-1]).any(axis=1).cumsum()))
        group = np.arange(len(ids))
        error = (width**0.5 + 1) / _SCALE + width * 1e-7
        for start in range(0, len(ids), window):
            left, right = slice(start, start + window), slice(start, start + 2 * window)
            cosines = rows[left] @ rows[right].T
            ahead = np.arange(cosines.shape[1]) - np.arange(cosines.shape[0])[:, None]
            near = (cosines >= min_cosine - error) & (ahead > 0) & (ahead <= window) & (run[left][:, None] == run[right])
            sure = near & (cosines >= min_cosine + error)
            u, v = np.nonzero(near & ~sure)
            found.append(np.stack((ids[start + u], ids[start + v], np.zeros(len(u), np.int64)), axis=1))
            for u in np.flatnonzero(sure.any(axis=1)):
                mine = start + np.flatnonzero(sure[u])
                others, first = np.unique(group[mine], return_index=True)
                for other, v in zip(others, mine[first]):
                    if other != group[start + u]:
                        group[group == other] = group[start + u]
                        found.append(np.array([[ids[start + u], ids[v], 1]]))
    links = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    return pd.DataFrame({"u": links[:, 0], "v": links[:, 1], "sure": links[:, 2] == 1})


def _candidate_links(vectors: DataFrame, min_cosine: float, passes: int | None, window: int) -> DataFrame:
    """Links ``(u, v)`` that connect the groups among ``vectors(id, label, width, vector)``."""
    sizes = vectors.groupBy("label").count().agg(F.sum("count"), F.max("count")).first()
    passes = passes or passes_for(sizes[1] or 0)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby("width"):
                rows = _unit(same["vector"])
                rounded = [r.tobytes() for r in np.rint(rows * _SCALE).astype("<i2")]
                yield same.drop(columns="vector").assign(rounded=rounded, signs=list(_signs(rows, passes)))

    ordered = ["width", "pass", "label", "signs", "id"]
    stretches = (
        vectors.select("id", "label", "width", "vector")
        .mapInPandas(project, "id long, label long, width int, rounded binary, signs array<long>")
        .select("id", "label", "width", "rounded", F.posexplode("signs").alias("pass", "signs"))
        .repartitionByRange(ceil((sizes[0] or 1) * passes / TASK_ROWS), *ordered).sortWithinPartitions(*ordered)
        .select("id", "label", "width", "pass", "rounded")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The links within a task's stretch, and the rows at its edges, whose neighbours other tasks hold."""
        edge, seen, last = TaskContext.get().partitionId(), 0, None
        at_edge = lambda rows, edge: rows.assign(u=0, v=0, sure=False, edge=edge)
        for batch in batches:
            if edge and seen < window:
                yield at_edge(batch[: window - seen], edge - 1)
            seen += len(batch)
            held = batch if last is None else pd.concat([last, batch])
            yield _neighbour_links(held, min_cosine, window).assign(edge=-1, id=0, label=0, width=0, rounded=b"", **{"pass": 0})
            last = held[-window:]
        if last is not None:
            yield at_edge(last, edge)

    row = "id long, label long, width int, pass int, rounded binary"
    found = cut_lineage(stretches.mapInPandas(compare, f"u long, v long, sure boolean, edge long, {row}"))

    def across(rows: pd.DataFrame) -> pd.DataFrame:
        return _neighbour_links(rows.sort_values("order"), min_cosine, window)

    # Sorted by place in the passes: the rows before the edge were stored by an earlier task than those behind it.
    edges = found.filter("edge >= 0").withColumn("order", F.monotonically_increasing_id())
    links = found.filter("edge < 0").select("u", "v", "sure").unionByName(
        edges.groupBy("edge").applyInPandas(across, "u long, v long, sure boolean"))
    links = cut_lineage(links)

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby("width"):
                near = np.einsum("ij,ij->i", _unit(same["a"]), _unit(same["b"])) >= min_cosine
                yield same.loc[near, ["u", "v"]]

    side = lambda key, name: vectors.select(F.col("id").alias(key), F.col("vector").alias(name))
    doubtful = links.filter("not sure").select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
    doubtful = doubtful.join(side("u", "a"), "u").join(side("v", "b"), "v").withColumn("width", F.size("a"))
    return links.filter("sure").select("u", "v").unionByName(doubtful.mapInPandas(verify, "u long, v long"))


def _count_links(members: DataFrame, min_cosine: float, block_size: int) -> DataFrame:
    """``(id, n)``: for every vector of a group ``(component, id, copies, vector)``, the rows it is linked with."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                sides = [[m for m in row.members if m["part"] == p] for p in sorted({row.a, row.b})]
                ids, copies = ([np.array([m[k] for m in s]) for s in sides] for k in ("id", "copies"))
                rows = [_unit(pd.Series([m["vector"] for m in s])) if s else np.zeros((0, 1)) for s in sides]
                if len(sides) == 1:
                    near = rows[0] @ rows[0].T >= min_cosine
                    np.fill_diagonal(near, False)
                    yield pd.DataFrame({"id": ids[0], "n": near @ copies[0]})
                elif len(ids[0]) and len(ids[1]):
                    near = rows[0] @ rows[1].T >= min_cosine
                    yield pd.DataFrame({"id": np.concatenate(ids), "n": np.concatenate((near @ copies[1], copies[0] @ near))})

    # Cut off, so that the join below is between two plain shuffles, of which Spark splits the large partitions.
    sizes = cut_lineage(members.groupBy("component").agg(F.ceil(F.count("*") / block_size).cast("int").alias("parts")))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (
        members.join(sizes, "component")
        .withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")).withColumn("other", other)
        .groupBy("component", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
        .agg(F.collect_list(F.struct("id", "copies", "part", "vector")).alias("members"))
        .mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    )


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   min_cosine: float = MIN_COSINE, passes: int | None = None, window: int = WINDOW, block_size: int = BLOCK_SIZE) -> DataFrame:
    """``(id, n_links, component)`` per row: vectors of equal label and width linked by cosine.

    ``n_links`` counts the rows linked directly, ``component`` is the smallest
    id reachable.  Equal vectors are searched once and counted as often as
    they occur.  A row links with nothing when its label is null, or when its
    vector is null, empty, zero or has a null or non-finite component.  Rows
    that repeat an id count as rows of their own.  Rows without an id link with
    nothing.  Unless ``passes`` is given, it follows from the largest label.
    """
    usable = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"))
    distinct = cut_lineage(
        rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & usable)
        .groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .withColumn("key", F.monotonically_increasing_id())
    )
    searched = distinct.select(F.col("key").alias("id"), "label", F.size("vector").alias("width"), "vector")
    groups = connected_components(_candidate_links(searched, min_cosine, passes, window))
    rooted = distinct.join(groups, distinct["key"] == groups.node, "left").withColumn("root", F.coalesce("component", "key")).drop("node", "component")
    named = cut_lineage(rooted.groupBy("root").agg(F.min("first").alias("component"), F.count("*").alias("size")).filter("size > 1"))
    rooted = rooted.join(named, "root", "left")
    members = rooted.filter("size > 1").select(F.col("root").alias("component"), F.col("key").alias("id"), "copies", "vector")
    counts = _count_links(members, min_cosine, block_size)
    classes = rooted.join(counts, rooted["key"] == counts.id, "left").select(
        "label", "vector", F.coalesce("component", "first").alias("component"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.join(classes, ["label", "vector"], "left").select(
        "id", F.coalesce(F.when(F.col("id").isNotNull(), F.col("n_links")), F.lit(0)).alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked vectors of the whole ``embeddings`` table: ``vec_id, n_links, component_id, kept`` (the first of each group)."""
    return linked_vectors(read_table(spark, tables_dir, "embeddings")).select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
