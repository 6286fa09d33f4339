"""Intermediate tables, written where every executor can read them again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from segmint.session import checkpoint_root


BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of at most ``BATCH_BYTES``, so long ones don't fill a task's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: a lost executor costs only the stage that was running.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
