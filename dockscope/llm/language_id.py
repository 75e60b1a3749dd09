"""Language identification with character language models.

One interpolated Kneser-Ney model per language scores the letters of a text;
the language with the lowest cross-entropy per symbol is the answer.  An
answer is rejected when the text fits its language far worse than texts of
that language do, by a limit learned from labelled texts that the counts have
not seen.

The models share their tables: for each n-gram length, a sorted array of
n-gram hashes and beside it one column of log-probabilities per language, so
one binary search serves all languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscope.llm.storage import cut_lineage
from dockscope.sources.feed import read_table

ORDER = 4
#: Labelled texts per language that a model is fitted on (drawn by hash; a fifth of them only calibrates).
TEXTS_PER_LANGUAGE = 400
UNKNOWN = "und"
#: Standard deviations above its language's mean cross-entropy at which a text is rejected.
REJECT_AT = 6.0
#: Symbols scored at once, which bounds the memory of a task whatever the length of its texts.
BLOCK = 1 << 20

_EDGE, _SPACE = 0, 32
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _symbol_table() -> np.ndarray:
    """Lower-case letter for every letter of the basic plane, a space for any other character."""
    table = np.full(1 << 16, _SPACE, dtype=np.uint32)
    for code in range(1, 1 << 16):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    table[0] = _EDGE
    return table


def symbols(texts: list[str], table: np.ndarray, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """The texts as one row of symbols, and where each text begins.

    Each text is preceded by ``order`` - 1 edge symbols.  Whatever lies
    between two runs of letters becomes one space.
    """
    edge = "\0" * (order - 1)
    joined = edge + edge.join(t.replace("\0", " ") + " " for t in texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), dtype="<u4")
    plain = codes < 1 << 16
    found = table[np.where(plain, codes, _SPACE)]
    if not plain.all():
        far = np.flatnonzero(~plain)
        values, which = np.unique(codes[far], return_inverse=True)
        found[far] = np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else _SPACE for c in values], dtype=np.uint32)[which]
    blank = found == _SPACE
    after_gap = np.concatenate(([True], blank[:-1] | (found[:-1] == _EDGE)))
    found = found[~(blank & after_gap)]
    edges = np.flatnonzero(found == _EDGE)
    return found, edges[:: order - 1]


def _hashes(found: np.ndarray, order: int) -> list[np.ndarray]:
    """For n = 1..order, the hash of the n symbols that end at each position."""
    levels = [found.astype(np.uint64) + np.uint64(1)]
    for _ in range(order - 1):
        before = np.concatenate((np.zeros(1, np.uint64), levels[-1][:-1]))
        levels.append(before * _MULTIPLIER + levels[0])
    return levels


@dataclass
class _Level:
    """All n-grams of one length: sorted hashes and a log-probability per language; the same for back-off contexts."""

    grams: np.ndarray
    log_probs: np.ndarray
    contexts: np.ndarray
    log_backoffs: np.ndarray


@dataclass
class LanguageModels:
    languages: list[str]
    levels: list[_Level]
    log_unseen: float
    means: np.ndarray | None = None
    spreads: np.ndarray | None = None
    text_spreads: np.ndarray | None = None
    sharpness: float = 1.0

    @property
    def order(self) -> int:
        return len(self.levels)

    def log_probs(self, hashes: list[np.ndarray], n: int | None = None) -> np.ndarray:
        """Log-probability of the symbol at each position, one column per language."""
        n = self.order if n is None else n
        if n == 0:
            return np.full((len(hashes[0]), len(self.languages)), self.log_unseen, dtype=np.float32)
        level = self.levels[n - 1]
        at = np.minimum(np.searchsorted(level.grams, hashes[n - 1]), len(level.grams) - 1)
        result = level.log_probs[at]
        missing = np.flatnonzero(level.grams[at] != hashes[n - 1])
        if len(missing):
            rest = self.log_probs([h[missing] for h in hashes[:n]], n - 1)
            # The context's hash follows from the n-gram's: take the last symbol off and undo the multiplication.
            context = (hashes[n - 1][missing] - hashes[0][missing]) * np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
            at = np.minimum(np.searchsorted(level.contexts, context), len(level.contexts) - 1)
            known = level.contexts[at] == context
            result[missing] = rest + np.where(known[:, None], level.log_backoffs[at], 0)
        return result

    def totals(self, texts: list[str | None], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per text, the log-likelihood under each language and the number of symbols scored.

        Texts longer than ``BLOCK`` are scored in blocks; only the few symbols
        at a block's start lack their left context.
        """
        scores, lengths = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), dtype=np.int64)
        rows, parts, size = [], [], 0

        def flush() -> None:
            found, starts = symbols(parts, table, self.order)
            values = self.log_probs(_hashes(found, self.order))
            scored = found != _EDGE
            values[~scored] = 0
            np.add.at(scores, rows, np.add.reduceat(values, starts, axis=0, dtype=np.float64))
            np.add.at(lengths, rows, np.add.reduceat(scored.astype(np.int64), starts))

        for row, text in enumerate(texts):
            for i in range(0, len(text or ""), BLOCK):
                if size + min(BLOCK, len(text) - i) > BLOCK and parts:
                    flush()
                    rows, parts, size = [], [], 0
                rows.append(row)
                parts.append(text[i : i + BLOCK])
                size += len(parts[-1])
        if parts:
            flush()
        return scores, lengths

    def predict(self, texts: list[str | None], table: np.ndarray) -> pd.DataFrame:
        """``language, score, rejected`` for each text."""
        found = np.array([any(map(str.isalpha, t)) if t else False for t in texts], dtype=bool)
        if not self.languages or not len(texts):
            return pd.DataFrame({"language": [UNKNOWN] * len(texts), "score": 0.0, "rejected": ~found})
        scores, lengths = self.totals(texts, table)
        lengths = np.maximum(lengths, 1)
        best = scores.argmax(axis=1)
        top = scores.max(axis=1)
        share = 1 / np.exp(self.sharpness * (scores - top[:, None])).sum(axis=1)
        limit = self.means[best] + REJECT_AT * np.sqrt(self.spreads[best] + self.text_spreads[best] / lengths)
        names = np.array(self.languages, dtype=object)[best]
        return pd.DataFrame({
            "language": np.where(found, names, UNKNOWN),
            "score": np.where(found, share, 0.0),
            "rejected": ~found | (-top / lengths > limit),
        })


def _fit(languages: list[str], grams: np.ndarray, counts: np.ndarray) -> LanguageModels:
    """Models from the counts of the longest n-grams: ``grams`` (one row of symbols each) by language in ``counts``."""
    order = grams.shape[1]
    steps = []
    for n in range(order, 0, -1):
        hashed = np.zeros(len(grams), dtype=np.uint64)
        for k in range(n):
            hashed = hashed * _MULTIPLIER + grams[:, k].astype(np.uint64) + np.uint64(1)
        keys, first, which = np.unique(hashed, return_index=True, return_inverse=True)
        summed = np.zeros((len(keys), len(languages)))
        np.add.at(summed, which, counts)
        steps.append((keys, grams[first], summed))
        # A shorter n-gram counts the different symbols seen before it, not its occurrences.
        grams, counts = grams[first][:, 1:], (summed > 0).astype(float)
    alphabet = len(steps[-1][0]) + 1
    below_keys, below = np.zeros(1, np.uint64), np.full((1, len(languages)), 1 / alphabet)
    levels = []
    for keys, rows, summed in reversed(steps):
        n = rows.shape[1]
        last = rows[:, -1].astype(np.uint64) + np.uint64(1)
        context = (keys - last) * np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
        contexts, which = np.unique(context, return_inverse=True)
        total, kinds = np.zeros((len(contexts), len(languages))), np.zeros((len(contexts), len(languages)))
        np.add.at(total, which, summed)
        np.add.at(kinds, which, summed > 0)
        once, twice = (summed == 1).sum(axis=0), (summed == 2).sum(axis=0)
        discount = np.clip(np.where(once > 0, once / np.maximum(once + 2 * twice, 1), 0.5), 0.1, 0.9)
        backoff = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        suffix = np.zeros(len(keys), dtype=np.uint64)
        for k in range(1, n):
            suffix = suffix * _MULTIPLIER + rows[:, k].astype(np.uint64) + np.uint64(1)
        lower = below[np.searchsorted(below_keys, suffix)]
        probs = np.maximum(summed - discount, 0) / np.maximum(total, 1)[which] + backoff[which] * lower
        levels.append(_Level(keys, np.log(probs).astype(np.float32), contexts, np.log(backoff).astype(np.float32)))
        below_keys, below = keys, probs
    return LanguageModels(languages, levels, float(np.log(1 / alphabet)))


def _count_grams(order: int):
    """Per batch, how often each language's texts hold each n-gram of the full length."""

    def pieces(texts: pd.Series) -> Iterator[list[str]]:
        """The texts in lists of about ``BLOCK`` characters; longer texts are cut."""
        held, size = [], 0
        for text in texts:
            for i in range(0, len(text), BLOCK):
                held.append(text[i : i + BLOCK])
                size += len(held[-1])
                if size >= BLOCK:
                    yield held
                    held, size = [], 0
        if held:
            yield held

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = _symbol_table()
        for batch in batches:
            for language, rows in batch.groupby("language"):
                for texts in pieces(rows["text"]):
                    found, _ = symbols(texts, table, order)
                    if len(found) < order:
                        continue
                    windows = np.lib.stride_tricks.sliding_window_view(found, order)
                    grams, counts = np.unique(windows[windows[:, -1] != _EDGE], axis=0, return_counts=True)
                    # Without rows, a list column would have no type.
                    if len(grams):
                        yield pd.DataFrame({"language": language, "gram": grams.tolist(), "n": counts})

    return count


def drawn(share: Column, *key: str) -> Column:
    """Whether a row belongs to a sample of the given share, however small, decided by a hash of its ``key``."""
    return F.xxhash64(*key) / F.lit(2.0**64) + 0.5 < share


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          order: int = ORDER, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModels:
    """Fit one model per language on about ``texts_per_language`` whole texts of each.

    The texts are drawn by a hash of id and text, so rows that are equal in both
    are drawn together.  Rows without text or language are ignored, and so are
    languages whose drawn texts have no letter.  What reaches the driver is the
    sample's n-gram counts, whose number the sample size bounds.
    """
    usable = labelled.select(F.col(lang_col).alias("language"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    usable = usable.filter("language is not null and text is not null")
    sizes = {r["language"]: r["count"] for r in usable.groupBy("language").count().collect()}
    if not sizes:
        return LanguageModels([], [], 0.0)
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, texts_per_language / n)))
    sample = usable.withColumn("size", F.length("text")).filter(drawn(share[F.col("language")], "id", "size"))
    sample = cut_lineage(sample.withColumn("calibrate", F.pmod(F.xxhash64("text"), F.lit(5)) == 0))
    counted = (
        sample.filter("not calibrate").select("language", "text")
        .mapInPandas(_count_grams(order), "language string, gram array<long>, n long")
        .groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas()
    )
    if counted.empty:
        return LanguageModels([], [], 0.0)
    languages = sorted(counted["language"].unique())
    counts = np.zeros((len(counted), len(languages)))
    counts[np.arange(len(counted)), counted["language"].map(languages.index)] = counted["n"]
    models = _fit(languages, np.array(counted["gram"].tolist(), dtype=np.uint32), counts)
    return _calibrate(models, sample.filter("calibrate").select("language", "text"))


def _calibrate(models: LanguageModels, held: DataFrame) -> LanguageModels:
    """Learn from held-back texts how well a language's own texts fit, and how sure a lead makes."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = _symbol_table()
        for batch in batches:
            scores, lengths = models.totals(list(batch["text"]), table)
            yield pd.DataFrame({"language": batch["language"], "scores": list(scores), "n": lengths})

    rows = held.mapInPandas(score, "language string, scores array<double>, n long").filter("n > 0").toPandas()
    rows = rows[rows["language"].isin(models.languages)]
    k = len(models.languages)
    models.means, models.spreads, models.text_spreads = np.full(k, np.inf), np.full(k, 0.01), np.full(k, 1.0)
    if rows.empty:
        return models
    scores = np.array(rows["scores"].tolist())
    own, n = rows["language"].map(models.languages.index).to_numpy(), rows["n"].to_numpy()
    entropy = -scores[np.arange(len(own)), own] / n
    for i in set(own):
        mine = own == i
        models.means[i] = np.average(entropy[mine], weights=n[mine])
        apart = (entropy[mine] - models.means[i]) ** 2
        models.spreads[i] = max(0.01, np.average(apart, weights=n[mine]))
        models.text_spreads[i] = max(1.0, float(np.median(apart * n[mine])))
    lead = scores - scores[np.arange(len(own)), own][:, None]
    options = np.geomspace(0.01, 1, 9)
    losses = [np.log(np.exp(np.minimum(s * lead, 500)).sum(axis=1)).sum() for s in options]
    models.sharpness = float(options[int(np.argmin(losses))])
    return models


def identify(docs: DataFrame, models: LanguageModels, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``language``, ``language_score`` (0 to 1) and ``language_rejected`` added.

    A text that is null or has no letter is ``und`` with score 0 and is
    rejected.  So is every text's language, but without rejection, if the
    models saw no labelled text.  Columns of those three names are replaced.
    """
    # Spark pickles a broadcast value by reference, which needs this package on the executors; cloudpickle's bytes do not.
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(models))
    columns = [c for c in docs.columns if c not in ("language", "language_score", "language_rejected")]
    schema = docs.select(*columns).schema.add("language", "string").add("language_score", "double").add("language_rejected", "boolean")

    def add(batches: Iterator) -> Iterator:
        import pyarrow as pa

        table, known = _symbol_table(), cloudpickle.loads(shared.value)
        for batch in batches:
            found = known.predict(batch.column(text_col).to_pylist(), table)
            extra = [pa.array(found[c], t) for c, t in (("language", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *extra], names=schema.names)

    return docs.select(*columns).mapInArrow(add, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """Rows that never train: a quarter of the ids, by checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every row of ``documents``: ``doc_id, held_out, lang_pred, score, rejected``.

    Models are trained on the labelled rows of the same table that are not held out.
    """
    docs = read_table(spark, tables_dir, "documents")
    models = train(docs.filter(~held_out()))
    return identify(docs.select("doc_id", "text"), models).select(
        "doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"), F.col("language_rejected").alias("rejected"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language is accepted, judged by models trained on their own labelled rows."""
    whole = docs.select(F.struct("*").alias("doc"), "text")
    return identify(whole, train(docs.filter(~held_out()))).filter("not language_rejected").select("doc.*")
