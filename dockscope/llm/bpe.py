"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from dockscope.sources.feed import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How a text is cut before byte pairs are merged: contractions, words, numbers, signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after which a long text is cut at the next safe place.
PIECE_CHARS = 100_000
#: Rows whose tokens a task holds at once.
OUTPUT_ROWS = 500

# No match of the split pattern goes from a visible character on to a blank, so a text can be cut between the two.
_SAFE = re.compile(r"(?<=[^\s\x1c-\x1f])(?=[ \n])")


def load_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def encoding(content: bytes) -> tiktoken.Encoding:
    """A tokenizer over the ranks in a rank file's ``content``, without special tokens."""
    return tiktoken.Encoding("local-ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(content), special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """A long text in parts that encode to the same tokens as the whole; a part may outgrow ``size`` if no cut is safe."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(tokenizer: tiktoken.Encoding, text: str | None) -> list[int]:
    """Token ids of a whole text; a null text is empty."""
    return [i for part in pieces(text or "") for i in tokenizer.encode_ordinary(part)]


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, tokens, n_bytes)`` per row, where ``n_bytes`` is the length of what the tokens decode to.

    A null or empty text has no tokens.  A text whose tokens do not decode to
    its own bytes fails the job.
    """
    with open(ranks_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    schema = docs.select(id_col).schema.add("tokens", ArrayType(IntegerType())).add("n_bytes", "long")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, OUTPUT_ROWS):
                part = batch.slice(start, OUTPUT_ROWS)
                texts = [t or "" for t in part.column("text").to_pylist()]
                tokens = [np.array(encode(tokenizer, t), dtype=np.int32) for t in texts]
                sizes = []
                for text, ids in zip(texts, tokens):
                    decoded = tokenizer.decode_bytes(ids.tolist())
                    if decoded != text.encode():
                        raise ValueError("a text does not survive the round trip through its tokens")
                    sizes.append(len(decoded))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(tokens, pa.list_(pa.int32())), pa.array(sizes, pa.int64())], names=schema.names)

    return rows.mapInArrow(add, schema)


def token_digests(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, ids_sha256, decoded_sha256)`` per row: a round trip through the tokenizer without keeping the tokens."""
    with open(ranks_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = encoding(shared.value)
        decimal = [str(i) for i in range(tokenizer.n_vocab)]
        for batch in batches:
            out = []
            for number, text in zip(batch["id"], batch["text"]):
                ids = encode(tokenizer, text)
                listed = " ".join([decimal[i] for i in ids]).encode()
                out.append((number, len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(tokenizer.decode_bytes(ids)).hexdigest()))
            yield pd.DataFrame(out, columns=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(digest, "id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, which defaults to the one named by the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every row of ``documents``: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    return token_digests(read_table(spark, tables_dir, "documents"), ranks_path()).withColumnRenamed("id", "doc_id")
