"""Remove passages of lines that an earlier place in the corpus already holds.

A passage is a run of whole lines with 50 words or more.  Fifty words are slid
over each text word by word, and the lines they touch make a window, so a text
has at most two windows a line and every passage is a union of windows.

Windows are winnowed: the line with the smallest hash marks its window, and
neighbouring windows mostly share their mark.  Copies of a passage have the same
marks, so a window whose mark stands nowhere else is no copy.  Where a mark
stands in several places, the match is extended both ways to the ends of its
windows: a window is a repeat only if all its lines stand together at an earlier
place.  Each is compared with its first occurrence only, which keeps the work in
proportion to the lines however often a line occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockscope.llm.storage import stored
from dockscope.sources.feed import read_table

#: Words that a repeated run must hold to be removed.
MIN_WORDS = 50

_GAP, _GAP_END = "\x01", "\x02"


def _lines(text: Column) -> Column:
    """The lines of a text that are not blank: position, hash and number of words."""
    # Every run of spaces becomes one mark of two characters, so that words are counted however far apart they stand.
    spaced = F.translate(text, "\t\v\f\r" + _GAP + _GAP_END, "    ")
    gaps = F.replace(F.replace(spaced, F.lit(" "), F.lit(_GAP + _GAP_END)), F.lit(_GAP_END + _GAP), F.lit(""))
    words = lambda line: (
        F.length(line) - F.length(F.translate(line, _GAP, "")) + 1
        - F.startswith(line, F.lit(_GAP)).cast("int") - F.endswith(line, F.lit(_GAP_END)).cast("int"))
    counted = F.zip_with(F.split(text, "\n"), F.split(gaps, "\n"), lambda line, gap: F.struct(
        F.xxhash64(F.trim(line)).alias("h"), F.when(gap == "", 0).otherwise(words(gap)).alias("words")))
    placed = F.transform(counted, lambda line, pos: F.struct(pos.alias("pos"), line["h"].alias("h"), line["words"].alias("words")))
    return F.filter(placed, lambda line: line["words"] > 0)


def _windows(docs: DataFrame, min_words: int) -> DataFrame:
    """``(id, version, key, start, end, mark, first)``: hash, first and last line and mark of each window of ``min_words`` words.

    ``first`` holds for the first window with a mark at one place.
    """
    rows = docs.select("id", "version", _lines(F.col("text")).alias("lines"))
    # For each word the index of its line.  Words of a line beyond a whole window make no new ones.
    rows = rows.select("id", "version", "lines", F.flatten(
        F.transform("lines", lambda line, i: F.array_repeat(i, F.least(line["words"], F.lit(min_words))))).alias("owner"))
    # Both indexes share a number, as distinct numbers are found by hash and distinct structs by comparing all pairs.
    spans = F.array_compact(F.array_distinct(F.zip_with(
        "owner", F.slice("owner", min_words, F.size("owner")), lambda first, last: F.shiftleft(first.cast("long"), 32) + last)))
    rows = rows.select("id", "version", F.col("lines.pos").alias("places"), F.col("lines.h").alias("hashes"), spans.alias("spans"))
    first, last = lambda span: F.shiftright(span, 32).cast("int"), lambda span: span.bitwiseAND(F.lit(2**32 - 1)).cast("int")
    inside = F.transform("spans", lambda span: F.slice("hashes", first(span) + 1, last(span) - first(span) + 1))
    rows = rows.select("id", "version", "places", F.zip_with("spans", inside, lambda span, hashes: F.struct(
        F.xxhash64(hashes).alias("key"), first(span).alias("start"), last(span).alias("end"), F.array_min(hashes).alias("mark"),
        (first(span) + F.array_position(hashes, F.array_min(hashes))).alias("at"))).alias("w"))
    windows = F.transform("w", lambda w, i: F.struct(
        w["key"].alias("key"), F.get("places", w["start"]).alias("start"), F.get("places", w["end"]).alias("end"), w["mark"].alias("mark"),
        (~w["at"].eqNullSafe(F.get("w", i - 1)["at"])).alias("first")))
    return rows.select("id", "version", F.explode(windows).alias("w")).select("id", "version", "w.*")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(id, version, runs)`` for documents ``(id, version, text)``: the line ranges that repeat an earlier place.

    Places are ordered by id, then by position.  ``version`` tells rows with
    the same id apart.
    """
    windows = stored(_windows(docs, min_words))
    marks = windows.filter("first").groupBy("mark").count().filter("count > 1").select("mark")
    windows = windows.join(marks, "mark", "left_semi").withColumn("place", F.struct("id", "version", "start"))
    firsts = windows.groupBy("key").agg(F.min("place").alias("earliest"), F.count("*").alias("n")).filter("n > 1").select("key", "earliest")
    in_order = Window.partitionBy("id", "version").orderBy("start", "end")
    return (
        windows.join(firsts, "key").filter("place > earliest").select("id", "version", "start", "end")
        .withColumn("reached", F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("run", F.sum(F.when(F.col("start") <= F.col("reached"), 0).otherwise(1)).over(in_order))
        .groupBy("id", "version", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("id", "version").agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    )


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages taken out of their texts, and ``removed_lines`` added (or replaced).

    A passage is a run of lines with ``min_words`` words or more, all of which
    stand together at an earlier place; the first copy stays.  Every row
    stays, if need be with an empty text.  A null text stays null with 0
    removed lines.  Rows without an id come before all others.  Rows that
    repeat both id and text are treated as one document, so neither counts as
    the other's repeat.
    """
    columns = [c for c in docs.columns if c != "removed_lines"]
    whole = docs.select(F.struct(*columns).alias("doc")).select(
        "doc", F.col(f"doc.`{id_col}`").alias("id"), F.col(f"doc.`{text_col}`").alias("text"))
    whole = whole.withColumn("version", F.xxhash64("text"))
    runs = repeated_runs(whole.select("id", "version", "text"), min_words).select(
        F.col("id").alias("run_id"), F.col("version").alias("run_version"), "runs")
    joined = whole.join(runs, whole.id.eqNullSafe(runs.run_id) & (whole.version == runs.run_version), "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, pos: ~F.exists("runs", lambda r: pos.between(r["start"], r["end"]))), "\n")
    removed = F.aggregate("runs", F.lit(0), lambda n, r: n + r["end"] - r["start"] + 1)
    return joined.select(
        *(F.when(F.col("runs").isNull(), F.col("text")).otherwise(kept).alias(c) if c == text_col else F.col(f"doc.`{c}`") for c in columns),
        F.coalesce(removed, F.lit(0)).alias("removed_lines"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table without repeated passages: ``doc_id, text, removed_lines``."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Documents with repeated passages removed and ``n_chars`` brought in line with the text."""
    return remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)
