"""Find e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Patterns find the complete forms.  A skip-chain conditional random field then
finds shortened mentions of the same data, such as a phone number that is
repeated without its country code.  Its nodes are the words of a document that
hold a digit or an ``@``.  Neighbouring words share a potential, and so do
words with the same letters and digits however far apart they are.  Loopy
message passing carries labels along both kinds of links, starting from the
words that the patterns have settled.  Every other mention, before or after, is
also linked with a settled one directly, so its distance does not matter.

The field's weights are fitted by pseudo-likelihood on what the patterns find
in a sample of the texts themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscope.sources.feed import read_table

KINDS = ("email", "ip", "card", "phone")
#: Documents from which the weights are learned, about; drawn by hash.
SAMPLE_DOCUMENTS = 4000
#: Probability from which a word counts as personal data.
MIN_PROBABILITY = 0.9
#: Letters and digits that two words must share to be linked over a distance.
MIN_SHARED = 4
#: Most digits that a complete form has.
MAX_DIGITS = 19
ROUNDS = 10
#: Potential of two linked words having the same label, before anything is learned.
AGREEMENT = 3.0

_NONE = len(KINDS)
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_WORD = re.compile(r"\S+")
_MARKS = re.compile(r"[\W_]+")
_ENDS = "\"'.,;:!?<>[]{}#$%&*|=/\\"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their ``@`` so that long words cost no repeated scans."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def passes_luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, kind)`` of every complete form, in order; ends are exclusive."""
    found = [(start, end, 0) for start, end in _emails(text)]
    if _DIGITS.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                found.append((*m.span(), 1))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append((*m.span(), 2))
        for m in _PHONE.finditer(text):
            if 10 <= len(_DIGITS.findall(m[0])) <= 15:
                found.append((*m.span(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


@dataclass
class Words:
    """The nodes of one document's field and the links between them."""

    spans: list[tuple[int, int]]
    features: np.ndarray
    labels: np.ndarray
    settled: np.ndarray
    chain: np.ndarray
    skip: np.ndarray
    anchors: np.ndarray


def _features(word: str) -> list[bool]:
    digits = len(_DIGITS.findall(word))
    return [
        True, "@" in word, "+" in word, "(" in word, "-" in word, any(map(str.isalpha, word)), word.count(".") == 3,
        0 < word.count(".") != 3, digits <= 2, digits == 3, digits == 4, 5 <= digits <= 7, 8 <= digits <= 13, digits >= 14]


def _anchors(cores: list[str], labels: list[int], linked: set[tuple[int, int]]) -> list[tuple[int, int]]:
    """Links from each open word to a settled mention of the same data, one for each kind, unless ``linked`` has it.

    Words match if their letters and digits are equal or, for numbers, if the
    digits of one end with those of the other.
    """
    whole, endings = {}, {}
    number = lambda core: core.isascii() and core.isdigit()
    tails = lambda core: (core[-n:] for n in range(min(len(core), MAX_DIGITS), MIN_SHARED - 1, -1))
    for node, (core, label) in enumerate(zip(cores, labels)):
        if label != _NONE and len(core) >= MIN_SHARED:
            whole.setdefault(core, {}).setdefault(label, node)
            for tail in tails(core) if number(core) else ():
                endings.setdefault(tail, {}).setdefault(label, node)
    links = []
    for node, (core, label) in enumerate(zip(cores, labels)):
        if label == _NONE and len(core) >= MIN_SHARED and whole:
            near = dict(whole.get(core, {}))
            if number(core):
                for found in (endings.get(core, {}), *(whole.get(tail, {}) for tail in tails(core))):
                    near = found | near
            links += [(other, node) for other in near.values() if not {(other, node), (node, other)} & linked]
    return links


def field_words(text: str, found: list[tuple[int, int, int]]) -> Words:
    """Nodes for the words with a digit or ``@``; those that a pattern touches are settled."""
    spans, labels, words, cores, chain, skip, last = [], [], [], [], [], [], {}
    at, before = 0, None
    for number, match in enumerate(_WORD.finditer(text)):
        word = match[0]
        if "@" not in word and not _DIGITS.search(word):
            continue
        start, end = match.span()
        while at < len(found) and found[at][1] <= start:
            at += 1
        node = len(spans)
        spans.append((start, end))
        labels.append(found[at][2] if at < len(found) and found[at][0] < end else _NONE)
        words.append(word)
        if before == number - 1:
            chain.append((node - 1, node))
        before = number
        core = _MARKS.sub("", word).lower()
        cores.append(core)
        if len(core) >= MIN_SHARED:
            if core in last:
                skip.append((last[core], node))
            last[core] = node
    anchors = _anchors(cores, labels, set(skip))
    labels = np.array(labels, dtype=np.int64)
    pairs = lambda x: np.array(x, dtype=np.int64).reshape(-1, 2)
    return Words(spans, np.array([_features(w) for w in words], dtype=float), labels, labels != _NONE, pairs(chain), pairs(skip), pairs(anchors))


@dataclass
class Weights:
    """Potentials: of a word's features, between neighbours, and between repeated words."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def fit(features: np.ndarray, left: np.ndarray, right: np.ndarray, repeats: np.ndarray, labels: np.ndarray, counts: np.ndarray,
        steps: int = 500, rate: float = 0.5, decay: float = 1e-3) -> Weights:
    """Pseudo-likelihood weights: each word's label given its features and the labels around it."""
    k = len(KINDS) + 1
    inputs = np.hstack([features, left, right, repeats])
    target, share = np.eye(k)[labels], (counts / counts.sum())[:, None]
    # Rare kinds weigh as much as frequent ones, or the field would hardly learn them.
    share = share / np.maximum(share.T @ target, 1e-9)[0][labels][:, None] / k
    # The weights are drawn towards a prior by which repeated words agree, as samples hold few repeats.
    prior = np.zeros((inputs.shape[1], k))
    prior[-k:] = AGREEMENT * np.eye(k)
    weights = prior.copy()
    for _ in range(steps):
        scores = inputs @ weights
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        weights += rate * (inputs.T @ (share * (target - chances)) - decay * (weights - prior))
    f = features.shape[1]
    # A link is seen from both of its ends.
    return Weights(weights[:f], (weights[f : f + k] + weights[f + k : f + 2 * k].T) / 2, (weights[f + 2 * k :] + weights[f + 2 * k :].T) / 2)


def label_chances(words: Words, weights: Weights, rounds: int = ROUNDS) -> np.ndarray:
    """Probability of each label for each word, by loopy message passing; settled words keep their label."""
    own = words.features @ weights.unary
    own[words.settled] = -50.0
    own[words.settled, words.labels[words.settled]] = 50.0
    links = ((weights.chain, words.chain), (weights.skip, words.skip), (weights.skip, words.anchors))
    edges = np.vstack([e for _, e in links])
    tables = np.concatenate([np.repeat(t[None], len(e), axis=0) for t, e in links])
    source, target = np.concatenate([edges, edges[:, ::-1]]).T
    tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(edges))
    messages = np.zeros((len(source), own.shape[1]))
    for _ in range(rounds):
        total = own.copy()
        np.add.at(total, target, messages)
        sent = np.logaddexp.reduce((total[source] - messages[back])[:, :, None] + tables, axis=1)
        messages = sent - np.logaddexp.reduce(sent, axis=1, keepdims=True)
    total = own.copy()
    np.add.at(total, target, messages)
    return np.exp(total - np.logaddexp.reduce(total, axis=1, keepdims=True))


def repeated_spans(text: str, found: list[tuple[int, int, int]], weights: Weights) -> list[tuple[int, int, int]]:
    """Spans of words that the field labels like a distant mention; none without a pattern's find to start from."""
    if not found:
        return []
    words = field_words(text, found)
    # Only words that repeat one of another standing can gain a label from afar.
    distant = np.vstack([words.skip, words.anchors])
    repeats = distant[words.settled[distant].any(axis=1)]
    if words.settled[repeats].all():
        return []
    chances = label_chances(words, weights)
    best = chances.argmax(axis=1)
    sure = (chances.max(axis=1) >= MIN_PROBABILITY) & (best != _NONE) & ~words.settled
    supported = np.zeros(len(best), dtype=bool)
    supported[repeats[best[repeats[:, 0]] == best[repeats[:, 1]]]] = True
    joined = {int(b) for a, b in words.chain if sure[a] and sure[b] and best[a] == best[b]}
    spans, run = [], []
    for node in [*np.flatnonzero(sure).tolist(), None]:
        if run and node not in joined:
            if supported[run].any():
                start, end = words.spans[run[0]][0], words.spans[run[-1]][1]
                raw = text[start:end]
                start += len(raw) - len(raw.lstrip(_ENDS))
                spans.append((start, start + len(raw.strip(_ENDS)), int(best[run[0]])))
            run = []
        if node is not None:
            run.append(node)
    return spans


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each word of a field: features, labels to the left, right and among its repeats, and its own label."""
    k = len(KINDS) + 1
    for batch in batches:
        rows = []
        for text in batch["text"]:
            words = field_words(text, pattern_spans(text))
            if not len(words.labels):
                continue
            around = np.zeros((3, len(words.labels), k))
            one = np.eye(k)[words.labels]
            np.add.at(around[0], words.chain[:, 1], one[words.chain[:, 0]])
            np.add.at(around[1], words.chain[:, 0], one[words.chain[:, 1]])
            for a, b in ((0, 1), (1, 0)):
                np.add.at(around[2], words.skip[:, a], one[words.skip[:, b]])
            rows += np.hstack([words.features, *around, words.labels[:, None]]).astype(int).tolist()
        # Without rows, a list column would have no type.
        if rows:
            yield pd.DataFrame({"example": rows})


def learn(docs: DataFrame, text_col: str = "text", sample: int = SAMPLE_DOCUMENTS) -> Weights:
    """Weights from about ``sample`` documents; only the counts of different examples reach the driver."""
    texts = docs.select(F.col(text_col).alias("text"))
    total = texts.count()
    drawn = texts.filter(F.col("text").isNotNull() & (F.pmod(F.xxhash64("text"), F.lit(max(total, 1))) < sample))
    found = drawn.mapInPandas(_examples, "example array<int>").groupBy("example").count().toPandas()
    k, f = len(KINDS) + 1, len(_features(""))
    if found.empty:
        return Weights(np.zeros((f, k)), np.zeros((k, k)), AGREEMENT * np.eye(k))
    rows = np.array(found["example"].tolist(), dtype=float)
    return fit(*np.split(rows[:, :-1], [f, f + k, f + 2 * k], axis=1), rows[:, -1].astype(int), found["count"].to_numpy(float))


def find_personal_data(docs: DataFrame, weights: Weights, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, base, added)`` per row: spans ``(start, end, kind)`` found by patterns and those that the field adds.

    Positions count code points and ends are exclusive.  Added spans never
    touch a pattern's.  A null text is empty and has no spans.
    """
    spans = "array<struct<start:int,end:int,kind:int>>"

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            base = [pattern_spans(t or "") for t in batch["text"]]
            added = [repeated_spans(t, b, weights) if b else [] for t, b in zip(batch["text"], base)]
            yield pd.DataFrame({"id": batch["id"], "base": base, "added": added})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(find, f"id long, base {spans}, added {spans}")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every row of ``documents``.

    ``doc_id, n_email, n_ip, n_card, n_phone`` count the patterns' finds, of
    which ``base_sha256`` is a digest; ``spans`` lists all finds as
    ``kind:start:end``.
    """
    docs = read_table(spark, tables_dir, "documents")
    found = find_personal_data(docs, learn(docs))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(
        F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))),
        lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    kinds = F.transform("base", lambda s: s["kind"])
    counts = (F.size(F.filter(kinds, F.lit(k).__eq__)).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS))
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.concat("base", "added")).alias("spans"))
