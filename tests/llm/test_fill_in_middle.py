"""Rearranged texts equal a plain version written with string slices, and come back whole."""

import hashlib

import pytest

from dockscope.llm import fill_in_middle


def expected(doc_id, text):
    """Form, sizes and output by slicing the text."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in fill_in_middle.MARKS) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


TEXTS = ["", None, "a", "żółć 🦆 \0 <P", "has a <M> mark", "<<S", "P>x", "é" * 700, "line\nline\r\n", "🦆<", "<P<S<M", "same", "same"]


@pytest.mark.parametrize("block", [7, 64, 1 << 20])
def test_texts_are_rearranged_and_restored(spark, monkeypatch, block):
    monkeypatch.setattr(fill_in_middle, "BLOCK", block)
    rows = [(i, TEXTS[i % len(TEXTS)], "extra") for i in range(400)] + [(None, "no id", "extra"), (3, "again 3", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = fill_in_middle.restore(fill_in_middle.rearrange(docs)).collect()
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(((r.id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) for r in found), key=key) == sorted(
        ((i, *expected(i, t), t or "") for i, t, _ in rows), key=key)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_very_long_text(spark):
    text = "ab🦆é" * 800_000
    docs = spark.createDataFrame([(i, text) for i in (1, 2)], "doc_id long, text string")
    for r in fill_in_middle.restore(fill_in_middle.rearrange(docs)).collect():
        assert r.restored == text and (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.id, text)


def test_job_returns_digests(spark, scratch):
    rows = [(i, t) for i, t in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    found = {tuple(r) for r in fill_in_middle.document_gaps(spark, scratch).collect()}
    assert found == {(i, *(e := expected(i, t))[:4], sha(e[4]), sha(t or "")) for i, t in rows}
    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    assert fill_in_middle.document_gaps(spark, f"{scratch}/none").count() == 0
