"""From raw documents to token ids: the cleaning stages in order.

Each stage is ``(spark, docs, tables_dir) -> DataFrame``.  All but the last
return the columns of the ``documents`` table.  Stages are written out in
between, so that each reads what its predecessor kept from storage and a lost
executor costs at most the running stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from dockscope.llm import bpe, decontaminate, language_id, line_dedup, simhash
from dockscope.session import shared_dir
from dockscope.sources.feed import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose language is recognised."""
    return language_id.keep_identified(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take passages out of texts that repeat an earlier document."""
    return line_dedup.without_repeats(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the ``benchmark`` table."""
    return decontaminate.keep_uncontaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each text, checked to decode to the text's bytes: ``doc_id, tokens``."""
    return bpe.encode_documents(docs, bpe.ranks_path())


STAGES = [
    ("language identification", identify_language),
    ("repeated passages", remove_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table; each result is a new Parquet folder under the shared folder."""
    docs = read_table(spark, tables_dir, "documents")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
