"""Intermediate results in the folder that the whole cluster shares."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``, where rows outlive the executors that made them.

    Only a session that names no folder gets a new temporary one, which suits
    a single machine.
    """
    if not spark.sparkContext.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="checkpoints-")
        spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared folder and return it as read from there."""
    _shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table of its own into the shared folder.

    Unlike after :func:`cut_lineage`, Spark knows the size of what it reads
    back.  It broadcasts the table to a join only if that is small.
    """
    path = f"{_shared_folder(df.sparkSession)}/stored-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
