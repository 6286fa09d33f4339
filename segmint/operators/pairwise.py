"""Blocked all-pairs sums without materialising pairs.

Some measures (the exact silhouette) need, for every point, the sum of
its distances to all points of each cluster.  The work is quadratic, but
the pairs never become rows: weighted distinct points are hashed into
blocks, every (block, block) pair is one ``cogroup`` task that computes a
NumPy distance matrix, and only per-point, per-cluster partial sums leave
the task.  Memory per task is bounded by the block sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def silhouette(assigned: DataFrame, features: Sequence[str], blocks: int | None = None,
               reference: DataFrame | None = None, tuples_per_block: int = 4000) -> DataFrame:
    """Mean silhouette per cluster plus an overall row (cluster_id null).

    ``assigned``: one row per point with ``cluster_id`` and features.
    Equal points are separate points.  With ``reference`` (a subset of the
    points, e.g. a sample), distances are averaged over the reference points
    instead of all points, which estimates the same quantity.
    """
    f = list(features)
    dist = assigned.groupBy("cluster_id", *f).agg(F.count(F.lit(1)).alias("w")) \
        .withColumn("pid", F.xxhash64("cluster_id", *f))
    ref = dist if reference is None else reference.groupBy("cluster_id", *f).agg(F.count(F.lit(1)).alias("w")) \
        .withColumn("pid", F.xxhash64("cluster_id", *f))
    sizes = ref.groupBy("cluster_id").agg(F.sum("w").alias("n_c"))
    left = dist.select("pid", "cluster_id", *f)
    if blocks is None:
        # Each task compares one block of points with one block of the
        # reference: blocks grow with the number of distinct tuples so a
        # task's distance matrix stays about tuples_per_block squared.
        n = dist.count()
        blocks = max(2, -(-n // tuples_per_block))
    sums = _sums_left_right(left, ref, f, blocks)
    own_n = sizes.withColumnRenamed("cluster_id", "to_cluster")
    s = sums.join(F.broadcast(own_n), "to_cluster")
    # A point that is in the reference is no neighbour of itself.
    s = s.join(ref.select("pid", F.lit(1).alias("self_w")), "pid", "left").fillna(0, ["self_w"])
    per = s.groupBy("pid", "cluster_id").agg(
        F.max(F.when(F.col("to_cluster") == F.col("cluster_id"),
                     F.try_divide(F.col("dist_sum"), F.col("n_c") - F.col("self_w")))).alias("a"),
        F.min(F.when(F.col("to_cluster") != F.col("cluster_id"), F.col("dist_sum") / F.col("n_c"))).alias("b"),
    )
    sil = F.when(F.col("a").isNull() | F.col("b").isNull(), F.lit(0.0)) \
        .when((F.col("a") == 0) & (F.col("b") == 0), F.lit(0.0)) \
        .otherwise((F.col("b") - F.col("a")) / F.greatest(F.col("a"), F.col("b")))
    per = per.withColumn("s", sil).join(dist.select("pid", "w"), "pid")
    return per.rollup("cluster_id").agg(
        F.sum("w").cast("bigint").alias("size"),
        (F.sum(F.col("s") * F.col("w")) / F.sum("w")).alias("silhouette"))


def squared_silhouette(assigned: DataFrame, features: Sequence[str], weight: str) -> DataFrame:
    """Mean silhouette on squared distances per cluster, and over all points (cluster_id null).

    ``assigned`` has one row per distinct point, which stands for ``weight``
    points.  The squared distances from x to all n points of a cluster sum to
    n|x|^2 - 2 x.s + q, with s the sum of those points and q that of their
    squared lengths, so no pair is ever formed.  Only these sums, one row per
    cluster, reach the driver.
    """
    w = F.col(weight).cast("bigint")
    length2 = sum((F.col(f).cast("bigint") * F.col(f) for f in features), F.lit(0).cast("bigint"))
    clusters = assigned.groupBy("cluster_id").agg(
        F.sum(w).alias("n"), F.sum(w * length2).alias("q"), *[F.sum(w * F.col(f)).alias(f"s_{f}") for f in features]).collect()
    own, others = [F.lit(None).cast("double")] * 2, [F.lit(None).cast("double")] * 2
    for c in clusters:
        # A sum may fit an INT while its product with a feature does not.
        total = length2 * c["n"] - sum((F.col(f).cast("bigint") * (2 * c[f"s_{f}"]) for f in features), F.lit(0)) + F.lit(c["q"])
        inside = F.col("cluster_id") == c["cluster_id"]
        own.append(F.when(inside, F.try_divide(total, F.lit(c["n"] - 1))).cast("double"))
        others.append(F.when(~inside, total / F.lit(c["n"])).cast("double"))
    a, b = F.coalesce(*own), F.least(*others)
    value = F.coalesce(F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0))
    scored = assigned.select("cluster_id", w.alias("w"), F.when(a.isNotNull() & b.isNotNull(), value).otherwise(0.0).alias("s"))
    return scored.rollup("cluster_id").agg(
        F.sum("w").alias("size"), (F.sum(F.col("s") * F.col("w")) / F.sum("w")).alias("silhouette"))


def _sums_left_right(left: DataFrame, right: DataFrame, f: list[str], blocks: int) -> DataFrame:
    lb = left.withColumn("bl", F.pmod(F.col("pid"), F.lit(blocks)).cast("int")) \
        .withColumn("br", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    # The right side's feature columns get names of their own: both sides
    # usually derive from one table, and distinct names keep the two
    # cogroup inputs from sharing attributes.
    rf = [f"_r_{x}" for x in f]
    rb = right.select(F.col("cluster_id").alias("to_cluster"), F.col("w").alias("_r_w"),
                      *[F.col(x).alias(y) for x, y in zip(f, rf)], "pid") \
        .withColumn("br", F.pmod(F.col("pid"), F.lit(blocks)).cast("int")) \
        .withColumn("bl", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).drop("pid")

    def sums(lp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        cols = {"pid": [], "cluster_id": [], "to_cluster": [], "dist_sum": []}
        if lp.empty or rp.empty:
            return pd.DataFrame(cols)
        a = lp[f].to_numpy(dtype=np.float64)
        b = rp[rf].to_numpy(dtype=np.float64)
        w = rp["_r_w"].to_numpy(dtype=np.float64)
        labels = rp["to_cluster"].to_numpy()
        out = []
        for c in np.unique(labels):
            sel = labels == c
            bc, wc = b[sel], w[sel]
            total = np.zeros(a.shape[0])
            step = max(1, 4_000_000 // max(1, bc.shape[0] * len(f)))
            for i in range(0, a.shape[0], step):
                d = np.sqrt(((a[i:i + step, None, :] - bc[None, :, :]) ** 2).sum(axis=2))
                total[i:i + step] = d @ wc
            out.append(pd.DataFrame({"pid": lp["pid"].to_numpy(), "cluster_id": lp["cluster_id"].to_numpy(),
                                     "to_cluster": np.full(a.shape[0], int(c)), "dist_sum": total}))
        return pd.concat(out, ignore_index=True)

    partial = lb.groupBy("bl", "br").cogroup(rb.groupBy("bl", "br")).applyInPandas(
        sums, "pid bigint, cluster_id int, to_cluster int, dist_sum double")
    return partial.groupBy("pid", "cluster_id", "to_cluster").agg(F.sum("dist_sum").alias("dist_sum"))
