"""Exactly-once micro-batch sinks on plain Parquet folders.

Structured Streaming replays a micro-batch after a failure, so every sink
here is idempotent:

* ``write_batch``: every micro-batch has a folder of its own, which a replay
  replaces.
* ``overwrite_partitions``: the batch rewrites exactly the partitions it
  touches (dynamic partition overwrite), computed from scratch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_sink(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The sink table at ``path``, or None before its first write."""
    from pyspark.errors import AnalysisException

    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as e:
        # A folder without data files is a table whose first write had no rows.
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_batch(rows: DataFrame, path: str, batch_id: int, partition: str) -> DataFrame | None:
    """Write a micro-batch to its own folder, which a replay replaces; returns what was written, if anything."""
    own = f"{path}/run={batch_id}"
    rows.write.mode("overwrite").partitionBy(partition).parquet(own)
    return read_sink(rows.sparkSession, own)


def overwrite_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Replace exactly the partitions present in ``df``."""
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(partition).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", old)
