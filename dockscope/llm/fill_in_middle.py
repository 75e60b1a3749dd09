"""Rearrange texts so that a model learns to fill a gap between two known ends.

A text is cut into prefix, middle and suffix, and the middle is moved behind
the other two, each part led by a mark.  Spark draws the cuts from a hash of the
document's id.  Moving the parts then needs no loop over texts: within a
part every byte moves by the same distance, so the differences between
neighbouring parts' distances are noted where parts begin, their running sum is
the distance of every byte of the batch, and one scatter writes all outputs.  The
same distances, used to gather, give the texts back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscope.sources.feed import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
#: Of 100 texts, how many may be rearranged; the others stay plain.
REARRANGED_PERCENT = 90
#: Of 100 rearranged texts, how many begin with their suffix.
SUFFIX_FIRST_PERCENT = 20
#: Bytes moved at once.  Longer texts are moved in several steps, so that memory stays near the texts' own size.
BLOCK = 1 << 20

#: Place of prefix, middle and suffix in the output, by form.
_PLACES = {"psm": (0, 2, 1), "spm": (1, 2, 0)}


def _draws(id_col: Column, seed: int) -> list[Column]:
    """Four numbers of 32 bits for each id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def _unit_positions(data: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where the code points with the given ascending numbers begin in UTF-8 ``data``; its end for the number after the last."""
    found, done = np.full(len(wanted), len(data), dtype=np.int64), 0
    for low in range(0, len(data), BLOCK):
        begins = np.flatnonzero((data[low : low + BLOCK] & 0xC0) != 0x80)
        first, last = np.searchsorted(wanted, (done, done + len(begins)))
        found[first:last] = begins[wanted[first:last] - done] + low
        done += len(begins)
    return found


def _moves(begins: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Blocks of ``size`` bytes with the place each byte moves to, for parts that begin at ``begins`` and move by ``shifts``."""
    steps, carried = np.diff(shifts, prepend=0), 0
    for low in range(0, size, BLOCK):
        high = min(low + BLOCK, size)
        first, last = np.searchsorted(begins, (low, high))
        moved = np.zeros(high - low, dtype=np.int64)
        np.add.at(moved, begins[first:last] - low, steps[first:last])
        moved[0] += carried
        np.cumsum(moved, out=moved)
        carried = moved[-1]
        yield slice(low, high), moved + np.arange(low, high)


def _layout(sizes: np.ndarray, forms: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For texts with the given part sizes: begin and shift of each part, where the marks stand, and where each output begins."""
    places = np.array([_PLACES.get(form, (0, 1, 2)) for form in forms]).reshape(-1, 3)
    marked = np.array([form in _PLACES for form in forms], dtype=np.int64)
    rows = np.arange(len(forms))[:, None]
    in_order = np.zeros_like(sizes)
    in_order[rows, places] = sizes
    outputs = np.concatenate(([0], np.cumsum(sizes.sum(axis=1) + 9 * marked)))
    marks = outputs[:-1, None] + np.cumsum(in_order, axis=1) - in_order + 3 * marked[:, None] * np.arange(3)
    targets = marks[rows, places] + 3 * marked[:, None]
    begins = (np.cumsum(sizes.ravel()) - sizes.ravel())
    return begins, targets.ravel() - begins, marks, outputs


def _bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow string column without nulls, and where each text begins and ends."""
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def _strings(data: np.ndarray, ends: np.ndarray):
    import pyarrow as pa

    return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data))


def _slices(batches: Iterator, name: str) -> Iterator:
    """Each batch in slices of whole rows with about ``BLOCK`` bytes in column ``name``, or with one longer text."""
    for batch in batches:
        _, ends = _bytes(batch.column(name))
        low = 0
        while low < len(batch):
            high = max(low + 1, int(np.searchsorted(ends, ends[low] + BLOCK, "right")) - 1)
            yield batch.slice(low, high - low)
            low = high


def _scatter(batches: Iterator) -> Iterator:
    import pyarrow as pa

    for batch in _slices(batches, "text"):
        data, ends = _bytes(batch.column("text"))
        forms = batch.column("form").to_pylist()
        n, first, second = (batch.column(c).to_numpy() for c in ("n", "first", "second"))
        before = np.cumsum(n) - n
        cuts = _unit_positions(data, np.stack((before + first, before + second), axis=1).ravel()).reshape(-1, 2)
        sizes = np.diff(np.column_stack((ends[:-1], cuts, ends[1:])), axis=1)
        begins, shifts, marks, outputs = _layout(sizes, forms)
        result = np.empty(outputs[-1], dtype=np.uint8)
        for part, places in _moves(begins, shifts, len(data)):
            result[places] = data[part]
        for form, places in _PLACES.items():
            rows = np.flatnonzero([f == form for f in forms])
            # In the order of the output, a part's mark is that of the part which stands there.
            for part, mark in zip(places, (PREFIX, MIDDLE, SUFFIX)):
                result[marks[rows, part][:, None] + np.arange(3)] = np.frombuffer(mark.encode(), dtype=np.uint8)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("id", "n", "form", "prefix_chars", "middle_chars")), _strings(result, outputs)],
            names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])


def _part_sizes(output: bytes, form: str) -> tuple[int, int, int]:
    """Bytes of prefix, middle and suffix, read off the marks in an output."""
    if form not in _PLACES:
        return len(output), 0, 0
    second = output.index(PREFIX.encode() if form == "spm" else SUFFIX.encode(), 3)
    middle = output.index(MIDDLE.encode(), second)
    in_order = (second - 3, middle - second - 3, len(output) - middle - 3)
    return tuple(in_order[place] for place in _PLACES[form])


def _gather(batches: Iterator) -> Iterator:
    import pyarrow as pa

    for batch in _slices(batches, "output"):
        data, ends = _bytes(batch.column("output"))
        forms = batch.column("form").to_pylist()
        sizes = np.array([_part_sizes(data[a:b].tobytes(), form) for a, b, form in zip(ends, ends[1:], forms)], dtype=np.int64)
        begins, shifts, _, _ = _layout(sizes, forms)
        result = np.empty(sizes.sum(), dtype=np.uint8)
        for part, places in _moves(begins, shifts, len(result)):
            result[part] = data[places]
        texts = _strings(result, np.concatenate(([0], np.cumsum(sizes.sum(axis=1)))))
        yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "restored"])


def rearrange(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
              rearranged_percent: int = REARRANGED_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """``(id, n, form, prefix_chars, middle_chars, output)`` for every row of ``docs``; ``n`` counts the text's code points.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``.  A text stays plain, with null part sizes, if the draw says so,
    if it is empty or null, or if it holds one of the marks, since its parts
    could not be told apart again.  Id and seed alone decide the draws, so
    rows that repeat an id are cut by the same draws.  Rows without an id
    count as having an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.length(text).cast("long").alias("n"), F.array(*_draws(F.col(id_col), seed)).alias("h"))
    cuts = [F.col("h")[k] % (F.col("n") + 1) for k in (0, 1)]
    plain = (F.col("n") == 0) | (F.col("h")[2] % 100 >= rearranged_percent)
    for mark in MARKS:
        plain = plain | F.contains("text", F.lit(mark))
    form = F.when(plain, "plain").when(F.col("h")[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = rows.select("id", "text", "n", form.alias("form"), F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"))
    cut = F.col("form") != "plain"
    rows = rows.select("*", F.when(cut, F.col("first")).alias("prefix_chars"), F.when(cut, F.col("second") - F.col("first")).alias("middle_chars"))
    schema = rows.select("id", "n", "form", "prefix_chars", "middle_chars", F.col("text").alias("output")).schema
    return rows.mapInArrow(_scatter, schema)


def restore(rearranged: DataFrame) -> DataFrame:
    """``rearranged`` with the column ``restored``: the text before it was cut, from ``output`` and ``form`` alone."""
    return rearranged.mapInArrow(_gather, rearranged.select("*", F.col("output").alias("restored")).schema)


def document_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents`` rearranged and restored: ``doc_id, n, form, prefix_chars, middle_chars`` and digests of both texts."""
    found = restore(rearrange(read_table(spark, tables_dir, "documents")))
    return found.select(F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
