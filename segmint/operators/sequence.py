"""Ordered per-key steps that stay spread out when one key is very hot.

A window partitioned by a key alone puts every row of that key in one
task.  These helpers split each key's sequence into time buckets: the
window runs per (key, bucket), and the single value that crosses a bucket
border comes from a per-(key, bucket) summary with one row per non-empty
bucket, which is ranked cheaply.  With many keys that summary is a large
table, so its joins ask for a merge: by the size of compressed files, Spark
might take it for small and broadcast it through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def salted_join(big: DataFrame, small: DataFrame, keys: Sequence[str], salt_of: Column,
                n_salt: int, how: str = "inner") -> DataFrame:
    """Equi-join where one key value may hold a large share of ``big``.

    ``big`` rows get a salt in ``[0, n_salt)`` from ``salt_of``; ``small``
    (few rows per key) is replicated once per salt.  A hot key is then
    spread over ``n_salt`` tasks.  ``small`` has few rows per key, but may have
    very many keys, so it is never broadcast.
    """
    b = big.withColumn("_salt", F.pmod(salt_of, F.lit(n_salt)).cast("int"))
    s = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salt - 1))))
    return b.join(s.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def previous_value(df: DataFrame, key: str, bucket: Column, order: Sequence[str], value: Column,
                   out: str) -> DataFrame:
    """Add ``out``: ``struct(v)`` of the previous row of the key's sequence, null for the first.

    ``order`` must be a total order within a key.
    """
    d = df.withColumn("_bk", bucket).withColumn("_v", F.struct(value.alias("v")))
    w = Window.partitionBy(key, "_bk").orderBy(*order)
    d = d.withColumn("_lag", F.lag("_v").over(w)).withColumn("_pos", F.row_number().over(w))
    summ = d.groupBy(key, "_bk").agg(F.max(F.struct(*[F.col(o) for o in order], F.col("_v"))).alias("_last"))
    ws = Window.partitionBy(key).orderBy("_bk")
    carry = summ.withColumn("_prev", F.lag("_last").over(ws)).select(
        key, "_bk", F.col("_prev._v").alias("_carry"))
    d = d.join(carry.hint("merge"), [key, "_bk"], "left")
    return d.withColumn(out, F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col("_lag"))) \
        .drop("_bk", "_v", "_lag", "_pos", "_carry")


def next_value(df: DataFrame, key: str, bucket: Column, order: Sequence[str], value: Column,
               out: str) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the key's sequence, null for the last."""
    d = df.withColumn("_bk", bucket).withColumn("_v", value)
    w = Window.partitionBy(key, "_bk").orderBy(*order)
    wr = Window.partitionBy(key, "_bk").orderBy(*[F.col(o).desc() for o in order])
    d = d.withColumn("_lead", F.lead("_v").over(w)).withColumn("_rpos", F.row_number().over(wr))
    summ = d.groupBy(key, "_bk").agg(F.min(F.struct(*[F.col(o) for o in order], F.col("_v"))).alias("_first"))
    ws = Window.partitionBy(key).orderBy("_bk")
    carry = summ.withColumn("_nx", F.lead("_first").over(ws)).select(key, "_bk", F.col("_nx._v").alias("_carry"))
    d = d.join(carry.hint("merge"), [key, "_bk"], "left")
    return d.withColumn(out, F.when(F.col("_rpos") == 1, F.col("_carry")).otherwise(F.col("_lead"))) \
        .drop("_bk", "_v", "_lead", "_rpos", "_carry")
