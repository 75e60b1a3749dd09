"""The jobs over a folder of tables return what plain versions of their rules give, digests included.

All texts, addresses and numbers are made up.
"""

import hashlib
import random
import re
import zlib

import pytest
import tiktoken
import xxhash

from dockscope.llm import bpe, decontaminate, embedding_dedup, language_id, pii, sharding, simhash

WORDS = "the cat sat on a warm mat while rain fell over grey hills and nobody came home before dark".split()
ITEMS = [(1, " ".join(WORDS[:14])), (2, "Short item"), (10, " ".join(WORDS[4:15])), (3, None)]


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(12)
    prose = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    texts = [None, "", " \t\n", "ÉÉ", "word " * 30_000, "Short-ITEM!", f"x {' '.join(WORDS[2:16])} y", f"{prose(9)} mail a.b@c.de, 10.0.0.300 or 10.0.0.30",
             "card 4111 1111 1111 1111, +1 (743) 555-0199; later 555-0199", "+12 34 x@y 1.2.3.4.5.6.7.8 4111111111111112 a@b.c@d.e"]
    for _ in range(25):
        base = prose(120).split()
        texts += [" ".join(base), " ".join(base), " ".join(base[:60] + ["changed"] + base[61:])]
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, rng.choice(["en", None]), "source", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, texts


def test_fingerprints_and_components(spark, folder):
    path, texts = folder

    def fingerprint(text):
        words = [w for w in re.split("[\x20\x09-\x0d]+", "".join(c.lower() if c.isascii() else c for c in text or "")) if w]
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3) for a in prints]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.document_components(spark, path).collect()}
    assert found == {i: (f"{p:016x}", group[i]) for i, p in enumerate(prints)}


def test_contamination(spark, folder):
    path, texts = folder
    words_of = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    windows = {}
    for item, text in ITEMS:
        words = words_of(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(item))
    expected = {}
    for i, text in enumerate(texts):
        words, hit, items = words_of(text), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(words) - n + 1):
                if found := windows.get(tuple(words[at : at + n])):
                    hit |= set(range(at, at + n))
                    items |= found
        expected[i] = (len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
    assert {r.doc_id: tuple(r)[1:] for r in decontaminate.document_contamination(spark, path).collect()} == expected
    assert sum(e[-1] for e in expected.values()) >= 2


def test_tokens(spark, folder):
    path, texts = folder
    with open(bpe.ranks_path(), "rb") as f:
        whole: tiktoken.Encoding = bpe.encoding(f.read())
    ids = [whole.encode_ordinary(t or "") for t in texts]
    assert {r.doc_id: tuple(r)[1:] for r in bpe.document_tokens(spark, path).collect()} == {
        i: (len(x), sha(" ".join(map(str, x))), sha(texts[i] or "")) for i, x in enumerate(ids)}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    """Spans by the plain patterns, in the order of their kinds."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (pattern, holds) in enumerate(kinds) for m in re.finditer(pattern, text) if holds(m))


def test_personal_data(spark, folder):
    path, texts = folder
    for r in pii.document_personal_data(spark, path).collect():
        spans = plain_spans(texts[r.doc_id] or "")
        listed = [f"{pii.KINDS[k]}:{a}:{b}" for a, k, b in spans]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for _, k, _ in spans) for kind in range(4)]
        assert r.base_sha256 == sha(",".join(listed)) and set(listed) <= set(r.spans.split(","))


def test_shards(spark, folder):
    path, texts = folder
    rows = sharding.document_shards(spark, path).collect()
    assert {r.doc_id: (r.size, r.text_crc32, r.law, r.grown_shard) for r in rows} == {
        i: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode()), "bytes", None) for i, t in enumerate(texts)}
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert 0 <= shard < 24 and slots == list(range(len(slots)))


def test_languages(spark, folder):
    path, texts = folder
    for r in language_id.document_languages(spark, path).collect():
        letters = any(map(str.isalpha, texts[r.doc_id] or ""))
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert r.lang_pred == ("en" if letters else "und") and 0 <= r.score <= 1


def test_jobs_accept_empty_tables(spark, folder, scratch):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder[0]}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    for job in (simhash.document_components, decontaminate.document_contamination, bpe.document_tokens, pii.document_personal_data,
                sharding.document_shards, language_id.document_languages, embedding_dedup.embedding_groups):
        assert job(spark, scratch).count() == 0, job.__name__
