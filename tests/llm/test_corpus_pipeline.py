"""The pipeline from raw rows to token ids, with missing and repeated ids."""

import os
import random

import pytest

import corpus_pipeline
from dockscope.llm import bpe


@pytest.fixture()
def tables(spark, scratch):
    """Invented prose in two languages, with copies, a repeated passage, a benchmark passage and texts without letters."""
    rng = random.Random(11)
    stock = {"en": ["the", "house", "with", "green", "windows", "thought", "of", "rivers"], "fi": ["talo", "ikkuna", "vihreä", "kanssa", "ajatus", "yö"]}
    prose = lambda lang, n: " ".join("".join(rng.choices(stock[lang], k=2)) if rng.random() < 0.5 else rng.choice(stock[lang]) for _ in range(n))
    rows = [(i, prose(lang, 80), lang) for i in range(160) for lang in [rng.choice(["en", "fi"])]]
    leaked, passage = prose("en", 12), prose("en", 70)
    marked = {
        "copy": [(None, rows[0][1], "en"), (None, rows[0][1], "en"), (0, rows[0][1], None)],
        "passage": [(500, f"{prose('en', 60)}\n{passage}", "en"), (501, f"{passage}\n{prose('en', 60)}", "en")],
        "leak": [(None, f"{prose('en', 40)} {leaked} {prose('en', 40)}", "en"), (1, f"{prose('fi', 40)} {leaked}", None)],
        "empty": [(None, None, None), (600, "", "en"), (601, "12 34", None)],
        "long": [(700, " ".join(f"{w}{i}" for i in range(5000) for w in ("house", "river")), "en")],
    }
    docs = rows + [r for group in marked.values() for r in group]
    rng.shuffle(docs)
    spark.createDataFrame([(*r, "made up", len(r[1] or "")) for r in docs], "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leaked), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch, rows, marked, passage


def test_from_raw_rows_to_tokens(spark, tables):
    folder, rows, marked, passage = tables
    result = corpus_pipeline.run(spark, folder).collect()
    with open(bpe.ranks_path(), "rb") as f:
        decode = bpe.encoding(f.read()).decode
    texts = [decode(r.tokens) for r in result]
    expected = [t for _, t, _ in rows] + [marked["passage"][0][1], marked["passage"][1][1].split("\n")[1], marked["long"][0][1]]
    # Copies lose their only passage, and one of the texts that this empties stays.
    assert sorted(texts) == sorted(["", *expected])


def test_stages_keep_the_columns_and_accept_no_rows(spark, tables):
    folder = tables[0]
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns, name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == 0
