"""Naming clusters and labelling points.

Cluster names come from a lookup of exact centre tuples when one is given
(a centre missing from it is an error), else ``CLUSTER_<cluster_id + 1>``.
The named-centre table has one row per cluster and is broadcast to label
points, so labelling every point is a map-side join with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_clusters(centers: DataFrame, features: Sequence[str], lookup: DataFrame | None = None,
                   prefix: str = "CLUSTER_") -> DataFrame:
    """``cluster_id, label`` plus centre coordinates (and size when present)."""
    extra = [c for c in centers.columns if c not in ("cluster_id", *features)]
    if lookup is None:
        label = F.concat(F.lit(prefix), (F.col("cluster_id") + 1).cast("string"))
        return centers.select("cluster_id", label.alias("label"), *features, *extra)
    names = lookup.select(*[F.col(f).cast("bigint").alias(f"_l_{f}") for f in features], F.col("label").alias("_name"))
    cond = None
    for f in features:
        term = F.col(f).cast("bigint") == F.col(f"_l_{f}")
        cond = term if cond is None else cond & term
    joined = centers.join(F.broadcast(names), cond, "left")
    label = F.when(F.col("_name").isNull(),
                   F.raise_error(F.concat(F.lit("no name for centre "), F.col("cluster_id").cast("string")))
                   ).otherwise(F.col("_name"))
    return joined.select("cluster_id", label.cast("string").alias("label"), *features, *extra)


def cluster_report(labelled_centers: DataFrame, sizes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Label, cluster_id, centre and size of each non-empty cluster, ordered by label."""
    lc = labelled_centers.select("cluster_id", "label", *features)
    return lc.join(sizes.where(F.col("size") > 0), "cluster_id", "inner") \
        .select("label", "cluster_id", *features, "size").orderBy("label")


def label_points(assigned: DataFrame, labelled_centers: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Each assigned point with its cluster's label (broadcast lookup join)."""
    names = labelled_centers.select("cluster_id", "label")
    return assigned.join(F.broadcast(names), "cluster_id", "inner").select(*keep, "label")
