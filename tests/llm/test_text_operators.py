"""Operators on texts against brute-force versions, over small rows made up for the tests.

The rows include null and empty texts, repeated rows, missing ids, very long
texts and columns whose names clash with those that the operators add.
"""

import base64
import os
import random
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from dockscope.llm import bpe, decontaminate, language_id, line_dedup, pii, simhash

WORDS = "the cat sat on a warm mat while rain fell over grey hills and nobody came home before dark".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(9)) for _ in range(n))


def table(spark, texts):
    """Documents 0, 1, ... with a clashing extra column."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, version string")


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def test_fingerprints_link_within_three_bits(spark):
    rng = random.Random(1)
    texts = [None, "", "  ", "one", "two words"]
    for _ in range(40):
        words = prose(rng, 300).split()
        texts.append(" ".join(words))
        for _ in range(2):
            words[rng.randrange(300)] = "changed"
            texts.append(" ".join(words))
    found = {r.id: r for r in simhash.near_duplicates(table(spark, texts), shard_size=4).collect()}
    prints = [simhash.fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3 and component[j] < component[i]:
                    component[i], changed = component[j], True
    assert [found[i].component for i in range(len(texts))] == component
    assert len(set(component)) < len(texts) - 5
    assert prints[:3] == [0, 0, 0]


def test_fingerprint_takes_the_majority_of_each_bit(spark):
    text = "A b\tC  d e"
    hashes = [r[0] % 2**64 for r in spark.createDataFrame([("a b c",), ("b c d",), ("c d e",)], "s string").select(F.xxhash64("s")).collect()]
    assert simhash.fingerprint(text) == sum(1 << k for k in range(64) if sum(h >> k & 1 for h in hashes) >= 2)


def test_bk_tree_finds_all_within_radius():
    rng = random.Random(2)
    values = {rng.getrandbits(10) for _ in range(300)}
    tree = simhash.BKTree()
    for v in values:
        tree.add(v)
    for q in range(0, 1024, 50):
        assert set(tree.within(q, 2)) == {v for v in values if (v ^ q).bit_count() <= 2}


def test_one_document_of_each_group_stays(spark, empty):
    docs = table(spark, ["same text here"] * 3 + [None, "", "other words altogether"])
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 5]
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.keep_one_per_group(empty).count() == 0


def test_one_document_stays_without_or_with_repeated_ids(spark):
    rows = [(None, "same text here", "a"), (None, "same text here", "a"), (7, "same text here", "b"), (7, "other words altogether", "c"),
            (8, "third and last one", "d"), (8, "third and last one", "e"), (None, None, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == ["", "other words altogether", "same text here", "third and last one"]


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(3)
    stock = {"en": ["the", "house", "with", "green", "windows", "thought"], "fi": ["talo", "ikkuna", "vihreä", "kanssa", "ajatus", "yö"]}
    rows = [(i, " ".join(rng.choices(stock[lang], k=rng.randrange(3, 60))), lang) for i in range(600) for lang in [rng.choice(["en", "fi"])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language_id.train(docs.filter(~language_id.held_out()))
    found = language_id.identify(docs.filter(language_id.held_out()), models).collect()
    assert len(found) > 50
    assert all(r.language == r.lang and 0 <= r.language_score <= 1 and not r.language_rejected for r in found)
    odd = spark.createDataFrame([(1, None, "kept"), (2, "12 !?", "kept"), (3, "THE HOUSE\0" * 200_000, "kept"), (4, "zzqx kqz jjx " * 50, "kept")],
                                "id long, text string, language string")
    odd = {r.id: r for r in language_id.identify(odd, models).collect()}
    assert [(odd[i].language, odd[i].language_score, odd[i].language_rejected) for i in (1, 2)] == [("und", 0.0, True)] * 2
    assert (odd[3].language, odd[3].language_rejected) == ("en", False)
    assert odd[4].language_rejected


def test_without_labels_nothing_is_rejected_for_its_language(spark, empty):
    models = language_id.train(empty)
    rows = language_id.identify(table(spark, ["words", None]), models).collect()
    assert [(r.language, r.language_rejected) for r in rows] == [("und", False), ("und", True)]


def test_letterless_samples_give_no_model(spark):
    """Some labelled texts have letters, those of one language have none, and a short one fills no n-gram."""
    rows = [(i, "some words here", "en") for i in range(30)] + [(100 + i, t, "xx") for i, t in enumerate(["", "12", "!?", " "] * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language_id.train(docs).languages == ["en"]
    assert language_id.train(docs.filter("lang = 'xx'")).languages == []
    found = language_id.identify(docs, language_id.train(docs.filter("lang = 'xx'"))).collect()
    assert {(r.language, r.language_rejected) for r in found} == {("und", False), ("und", True)}


def test_samples_of_any_share_are_drawn(spark):
    ids = spark.range(2_000_000)
    for share in (400 / 2_000_000, 0.25, 400 / 10**10):
        expected = 2_000_000 * share
        assert abs(ids.filter(language_id.drawn(F.lit(share), "id")).count() - expected) <= 5 * expected**0.5 + 1
    assert ids.filter(language_id.drawn(F.lit(7.0), "id")).count() == 2_000_000
    # Of ten billion rows, 400 would be drawn: as many hashes lie below the share of the range.
    assert ids.select(F.min(F.xxhash64("id") / F.lit(2.0**64) + 0.5)).first()[0] > 0


def test_columns_named_like_the_results_survive(spark):
    rows = [(i, "some words here", "en", f"own {i}") for i in range(30)] + [(30, "12", None, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, language string")
    kept = language_id.keep_identified(docs)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == rows[:30]


def test_character_model_is_a_distribution(spark):
    """After any context, the probabilities of all symbols add up to one."""
    import numpy as np

    models = language_id.train(spark.createDataFrame([(i, t, "en") for i, t in enumerate(["abab abba", "baba aab", "ab", "ba b"] * 5)],
                                                     "doc_id long, text string, lang string"))
    tables = language_id._symbol_table()
    for context in ("ab", "ba a", "bb"):
        total = 0
        for symbol in "ab z":
            found, _ = language_id.symbols([context + symbol + "a"], tables, models.order)
            at = models.order - 1 + len(context)
            total += np.exp(models.log_probs(language_id._hashes(found, models.order))[at, 0])
        assert abs(total - 1) < 1e-3


def test_repeated_passages_go_and_first_copies_stay(spark):
    rng = random.Random(4)
    passage = [prose(rng, 30), prose(rng, 5), prose(rng, 20)]
    single, short = prose(rng, 60), prose(rng, 20)
    own = [prose(rng, 12) for _ in range(5)]
    texts = ["\n".join([own[0], *passage, own[1]]), "\n".join([*passage, "", own[2]]), f"{own[3]}\n{single}\n{short}", f"{single}\n{own[4]}\n{short}",
             None, "", "\n".join(["again", "and again"] * 40)]
    docs = table(spark, texts)
    result = line_dedup.remove_repeated_lines(docs)
    assert result.columns == [*docs.columns, "removed_lines"]
    rows = {r.doc_id: (r.text, r.removed_lines) for r in result.collect()}
    assert rows == {
        0: (texts[0], 0), 1: (f"\n{own[2]}", 3), 2: (texts[2], 0), 3: (f"{own[4]}\n{short}", 1), 4: (None, 0), 5: ("", 0), 6: ("again\nand again", 78)}


def lines_in_repeats(texts, min_words=50):
    """For each text the number of lines in runs of ``min_words`` words or more that stand whole at an earlier place."""
    seen, removed = set(), []
    for text in texts:
        lines, repeated = text.split("\n"), set()
        for i in range(len(lines)):
            for j in range(i, len(lines)):
                run = tuple(lines[i : j + 1])
                if len(" ".join(run).split()) >= min_words:
                    repeated |= set(range(i, j + 1)) if run in seen else set()
                    seen.add(run)
        removed.append(len(repeated))
    return removed


def test_runs_of_short_lines_are_found_when_each_line_is_common(spark):
    """The lines stand in several places each, mostly beside others; the last texts repeat whole runs of them."""
    rng = random.Random(8)
    stock = [prose(rng, rng.randrange(8, 24)) for _ in range(120)]
    texts = ["\n".join(rng.choices(stock, k=rng.randrange(1, 12))) for _ in range(60)]
    texts += ["\n".join(texts[i].split("\n")[1:]) for i in range(0, 60, 4)]
    rows = {r.doc_id: r.removed_lines for r in line_dedup.remove_repeated_lines(table(spark, texts)).collect()}
    removed = lines_in_repeats(texts)
    assert [rows[i] for i in range(len(texts))] == removed
    assert sum(removed) > 50


def test_frequent_lines_in_a_new_order_stay(spark):
    """Nearly every pair of neighbouring lines stands somewhere before, but hardly any passage does."""
    rng = random.Random(9)
    stock = [prose(rng, rng.randrange(7, 13)) for _ in range(40)]
    texts = ["\n".join(rng.sample(stock, k=len(stock))) for _ in range(80)]
    texts.append("\n".join(texts[5].split("\n")[3:12]))
    rows = {r.doc_id: r.removed_lines for r in line_dedup.remove_repeated_lines(table(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == lines_in_repeats(texts) == [0] * 80 + [9]


def test_words_are_counted_however_they_are_spaced(spark):
    """Tables and code hold many blanks; short lines of them stay, and long ones go like any other."""
    rng = random.Random(10)
    space = lambda: rng.choice([" ", "  ", "\t", " \t ", "\r", " " * 60])
    spaced = lambda n: rng.choice(["", " ", "\t"]) + "".join(rng.choice(WORDS) + space() for _ in range(n))
    stock = [spaced(rng.choice([0, 1, 5, 12, 49, 50])) for _ in range(30)] + ["| a" + " " * 60 + "| b |", "\t", " "]
    texts = ["\n".join(stock[i : i + rng.randrange(1, 9)]) for i in rng.choices(range(len(stock)), k=60)]
    rows = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(table(spark, texts)).collect()}
    lines = lambda t: [line.strip(" ") for line in t.split("\n") if line.split()]
    removed = lines_in_repeats(["\n".join(lines(t)) for t in texts])
    assert [len(lines(t)) - len(lines(rows[i])) for i, t in enumerate(texts)] == removed
    assert sum(removed) > 20


def test_equal_rows_and_missing_ids_keep_their_lines_defined(spark):
    long = " ".join(WORDS * 4)
    docs = spark.createDataFrame([(1, long), (1, long), (None, long), (2, long)], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.removed_lines) for r in line_dedup.remove_repeated_lines(docs).collect())
    assert rows == [(0, 0), (1, 1), (1, 1), (2, 1)]


def brute_force_hits(text, items, window=10):
    words, hit, found = decontaminate.words_of(text), set(), set()
    for item, body in items:
        own = decontaminate.words_of(body)
        n = min(window, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            for j in range(len(words) - n + 1):
                if words[j : j + n] == own[i : i + n]:
                    hit |= set(range(j, j + n))
                    found.add(str(item))
    return len(words), sorted(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_passages_match_brute_force(spark, block_bytes):
    rng = random.Random(5)
    words = [rng.choice("ab") for _ in range(4000)]
    items = [(i, " ".join(words[k : k + n])) for i, (k, n) in enumerate([(0, 30), (10, 12), (500, 10), (700, 9), (900, 3)])] + [(5, None), (6, "..."), (6, "B-a ÉÉ")]
    texts = [" ".join(words[k : k + rng.randrange(60)]) for k in range(0, 3000, 150)] + [None, "", "b, A éé ÉÉ b a ÉÉ", "b a ÉÉ"]
    source = spark.createDataFrame(items, "item_id long, text string")
    rows = {r.id: r for r in decontaminate.find_passages(table(spark, texts), source, block_bytes=block_bytes).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        hit = [p for r in rows[i].ranges for p in range(r.start, r.end)]
        assert (rows[i].n_words, hit, rows[i]["items"]) == brute_force_hits(text, items)


def test_uncontaminated_documents_stay(spark):
    items = spark.createDataFrame([(1, " ".join(WORDS))], "item_id long, text string")
    docs = table(spark, [" ".join(WORDS), " ".join(WORDS[:9]), None])
    odd = spark.createDataFrame([(None, " ".join(WORDS)), (3, " ".join(WORDS)), (3, "clean"), (None, "clean too")], "doc_id long, text string")
    assert sorted(r.text for r in decontaminate.keep_uncontaminated(odd, items).collect()) == ["clean", "clean too"]
    assert sorted(r.doc_id for r in decontaminate.keep_uncontaminated(docs, items).collect()) == [1, 2]
    assert decontaminate.keep_uncontaminated(docs, items.limit(0)).count() == 3


def test_tokens_round_trip(spark):
    path = bpe.ranks_path()
    texts = [None, "", "It's  a\n\n test  ", "żółć 🦆 \0", " \t" * 70_000, ("word's 12  \n x  " * 30_000), "y" * 150_000]
    with open(path, "rb") as f:
        whole = bpe.encoding(f.read())
    rows = {r.doc_id: r for r in bpe.encode_documents(table(spark, texts), path).collect()}
    for i, text in enumerate(texts):
        assert rows[i].tokens == whole.encode_ordinary(text or "")
        assert rows[i].n_bytes == len((text or "").encode())


def test_rank_file_lines():
    assert bpe.load_ranks(base64.b64encode(b"ab") + b" 7\n") == {b"ab": 7}
    assert os.path.basename(bpe.ranks_path("/folder")) == bpe.RANKS_FILE


def test_patterns_for_personal_data():
    """All addresses and numbers are made up."""
    text = "a.b@c.d_e@f.gg 1.2.3.4 1.2.3.256, 4111 1111 1111 1111, 4111111111111112 +1 (743) 555-3824 +12 34"
    assert [(pii.KINDS[k], text[a:b]) for a, b, k in pii.pattern_spans(text)] == [
        ("email", "a.b@c.d"), ("email", "_e@f.gg"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (743) 555-3824")]


def test_repeated_mentions_take_the_label_of_the_full_form(spark):
    """All numbers are made up."""
    rng = random.Random(6)
    texts = [f"{prose(rng, 5)} call +1 (743) 555-{i} or 10.0.0.{i % 250} now" for i in range(1000, 1400)]
    texts += ["call +1 (743) 555-0199 today. Or later: 555-0199, not 555-0111", None, ""]
    docs = table(spark, texts)
    rows = {r.id: r for r in pii.find_personal_data(docs, pii.learn(docs)).collect()}
    assert [texts[400][s.start : s.end] for s in rows[400].added] == ["555-0199"]
    assert all(not r.added for i, r in rows.items() if i != 400)
    assert rows[401].base == rows[402].base == []


def test_all_mentions_before_and_after_the_full_form_are_found(spark):
    """All numbers are made up."""
    rng = random.Random(7)
    texts = [f"{prose(rng, 5)} call +1 (743) 555-{i} or +1743555{i} or 10.0.0.{i % 250} now" for i in range(1000, 1400)]
    texts += [" then ".join(["so 555-0199"] * 15 + ["call +1 (743) 555-0199"] + ["and 555-0199"] * 15 + ["not 555-0111"]),
              "first 7435550199 or 743-555-0199 then +17435550199 and later 7435550199 not 7435550111"]
    docs = table(spark, texts)
    rows = {r.id: r for r in pii.find_personal_data(docs, pii.learn(docs)).collect()}
    assert [texts[400][s.start : s.end] for s in rows[400].added] == ["555-0199"] * 30
    assert [texts[401][s.start : s.end] for s in rows[401].added] == ["7435550199", "743-555-0199", "7435550199"]
    assert all(s.kind == 3 for i in (400, 401) for s in rows[i].added)
    assert all(not r.added for i, r in rows.items() if i < 400)


def test_languages_are_found_where_executors_lack_the_package(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    script = f"""
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
from dockscope.llm import language_id
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", {str(tmp_path)!r}).getOrCreate()
docs = spark.createDataFrame([(i, "some words " * (i + 1), "en") for i in range(20)], "doc_id long, text string, lang string")
print({{r.language for r in language_id.identify(docs, language_id.train(docs)).collect()}})
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert done.stdout.strip() == "{'en'}", done.stderr[-2000:]


def test_texts_without_digits_have_no_personal_data(spark, empty):
    """No word is a candidate, so there is nothing to learn from."""
    docs = table(spark, ["plain words only"] * 20 + [None, ""])
    assert all(not r.base and not r.added for r in pii.find_personal_data(docs, pii.learn(docs)).collect())
    assert pii.find_personal_data(empty, pii.learn(empty)).count() == 0
