"""Many independent k-means fits at once, one per group (a mall, a K value).

All groups iterate together: the centre table (one row per group and
cluster) is a Spark table, each pass is one join of the weighted points
with their group's centres and one aggregate per (group, cluster), and
groups that have converged are frozen.  The centre table is checkpointed
to the shared folder after every pass, so lineage stays one pass long.

A group with very many points (one mall holding a large share of members)
does not slow the others: points are pre-aggregated to weighted distinct
tuples per group, the centres reach the points through a broadcast join
when the centre table is small (checked) and otherwise through a salted
join, and sums are combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmint.functions.hashing import seeded_md5
from segmint.operators.sequence import salted_join

BROADCAST_CENTER_ROWS = 200_000


def grouped_initial_centers(points: DataFrame, group: str, features: Sequence[str], k: int,
                            id_col: str, seed: int = 35) -> DataFrame:
    """Per group: lowest id per distinct tuple, ordered by the seeded hash, first k.

    Groups with fewer than k distinct tuples get no centres.
    """
    f = list(features)
    firsts = points.groupBy(group, *f).agg(F.min(id_col).alias("_id"))
    # The rank filter lets Spark keep only the first k per group map-side
    # (a window group limit); group sizes come from a separate aggregate, so
    # no task holds a whole large group.
    w = Window.partitionBy(group).orderBy(seeded_md5(seed, "_id"), "_id")
    ranked = firsts.withColumn("cluster_id", (F.row_number().over(w) - 1).cast("int")).where(F.col("cluster_id") < k)
    enough = ranked.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= k).select(group)
    return ranked.join(enough, group, "left_semi").select(
        group, "cluster_id", *[F.col(x).cast("bigint").alias(x) for x in f])


def fit_grouped(points: DataFrame, init: DataFrame, group: str, features: Sequence[str],
                tol: float = 0.1, max_iter: int = 100) -> tuple[DataFrame, DataFrame]:
    """Truncated-mean k-means per group from ``init`` (``group, cluster_id, features``).

    Returns the final centres (``group, cluster_id, features, size``) and
    the pass table (``group, passes, converged``).  When the centre table is
    small (checked against ``BROADCAST_CENTER_ROWS``) it is held by the
    driver between passes, so each pass is one Spark job; otherwise it stays
    a checkpointed Spark table.
    """
    rows = init.limit(BROADCAST_CENTER_ROWS + 1).collect()
    if len(rows) <= BROADCAST_CENTER_ROWS:
        return _fit_grouped_small(points, rows, init.schema, group, features, tol, max_iter)
    return _fit_grouped_large(points, init, group, features, tol, max_iter)


def _centers_d2(f: list[str]):
    def d2(c):
        total = None
        for x in f:
            d = F.col(x).cast("bigint") - c[x]
            total = d * d if total is None else total + d * d
        return total
    return d2


def _fit_grouped_small(points: DataFrame, rows, schema, group: str, features: Sequence[str],
                       tol: float, max_iter: int) -> tuple[DataFrame, DataFrame]:
    import math

    f = list(features)
    spark = points.sparkSession
    centers: dict = {}
    for r in rows:
        centers.setdefault(r[group], {})[int(r["cluster_id"])] = tuple(int(r[x]) for x in f)
    sizes = {g: {c: 0 for c in cs} for g, cs in centers.items()}
    passes = {g: 0 for g in centers}
    done = {g: False for g in centers}
    gtype = schema[group].dataType.simpleString()
    from segmint.operators.kmeans import compact_cache
    weighted = compact_cache(points.groupBy(group, *f).agg(F.count(F.lit(1)).alias("_w")))
    d2 = _centers_d2(f)
    try:
        for _ in range(max_iter):
            active = [g for g in centers if not done[g]]
            if not active:
                break
            packed_rows = [(g, [(c, *centers[g][c]) for c in sorted(centers[g])]) for g in active]
            packed = spark.createDataFrame(
                packed_rows, f"{group} {gtype}, _cs array<struct<cluster_id: int, "
                + ", ".join(f"{x}: bigint" for x in f) + ">>")
            joined = weighted.join(F.broadcast(packed), group)
            best = F.array_min(F.transform("_cs", lambda c: F.struct(d2(c).alias("d2"), c["cluster_id"].alias("cid"))))
            sums = joined.select(group, *f, "_w", best.getField("cid").alias("cluster_id")) \
                .groupBy(group, "cluster_id").agg(
                    *[F.sum(F.col(x).cast("bigint") * F.col("_w")).alias(f"_s_{x}") for x in f],
                    F.sum("_w").cast("bigint").alias("_n")).collect()
            got: dict = {}
            for r in sums:
                got.setdefault(r[group], {})[int(r["cluster_id"])] = ([r[f"_s_{x}"] for x in f], int(r["_n"]))
            for g in active:
                shift = 0.0
                for c, old in list(centers[g].items()):
                    s = got.get(g, {}).get(c)
                    if s and s[1] > 0:
                        new = tuple((abs(int(t)) // s[1]) * (1 if t >= 0 else -1) for t in s[0])
                        shift += math.sqrt(sum((a - b) ** 2 for a, b in zip(old, new)))
                        centers[g][c] = new
                        sizes[g][c] = s[1]
                    else:
                        sizes[g][c] = 0
                passes[g] += 1
                done[g] = shift <= tol
    finally:
        weighted.unpersist()
    out = [(g, c, *centers[g][c], sizes[g][c]) for g in centers for c in sorted(centers[g])]
    cdf = spark.createDataFrame(out, f"{group} {gtype}, cluster_id int, " + ", ".join(f"{x} bigint" for x in f)
                                + ", size bigint")
    sdf = spark.createDataFrame([(g, passes[g], done[g]) for g in centers],
                                f"{group} {gtype}, passes int, converged boolean")
    return cdf, sdf


def _fit_grouped_large(points: DataFrame, init: DataFrame, group: str, features: Sequence[str],
                       tol: float = 0.1, max_iter: int = 100) -> tuple[DataFrame, DataFrame]:
    f = list(features)
    spark = points.sparkSession
    weighted = points.groupBy(group, *f).agg(F.count(F.lit(1)).alias("_w")) \
        .join(init.select(group).distinct(), group, "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
    centers = init.select(group, "cluster_id", *[F.col(x).cast("bigint").alias(x) for x in f]) \
        .withColumn("size", F.lit(0).cast("bigint"))
    state = init.select(group).distinct().withColumn("passes", F.lit(0)).withColumn("converged", F.lit(False))
    centers = centers.checkpoint(eager=True)
    state = state.checkpoint(eager=True)
    n_rows = centers.count()
    try:
        for _ in range(max_iter):
            active = state.where(~F.col("converged")).select(group)
            if active.limit(1).count() == 0:
                break
            packed = centers.join(active, group, "left_semi").groupBy(group).agg(
                F.collect_list(F.struct("cluster_id", *f)).alias("_cs"))
            pts = weighted.join(active, group, "left_semi")
            if n_rows <= BROADCAST_CENTER_ROWS:
                joined = pts.join(F.broadcast(packed), group)
            else:
                joined = salted_join(pts, packed, [group], F.xxhash64(*f), 32)

            def d2(c):
                total = None
                for x in f:
                    d = F.col(x).cast("bigint") - c[x]
                    total = d * d if total is None else total + d * d
                return total

            best = F.array_min(F.transform("_cs", lambda c: F.struct(d2(c).alias("d2"), c["cluster_id"].alias("cid"))))
            sums = joined.select(group, *f, "_w", best.getField("cid").alias("cluster_id")) \
                .groupBy(group, "cluster_id").agg(
                    *[F.sum(F.col(x).cast("bigint") * F.col("_w")).alias(f"_s_{x}") for x in f],
                    F.sum("_w").cast("bigint").alias("_n"))
            old = centers.alias("o")
            upd = old.join(sums.alias("s"), [group, "cluster_id"], "left").join(
                state.select(group, "converged"), group)
            moved = F.col("_n").isNotNull() & (F.col("_n") > 0) & ~F.col("converged")
            new_cols = [F.when(moved, F.expr(f"_s_{x} div _n")).otherwise(F.col(f"o.{x}")).alias(x) for x in f]
            new_size = F.when(F.col("converged"), F.col("o.size")).otherwise(F.coalesce(F.col("_n"), F.lit(0))).alias("size")
            new_centers = upd.select(group, "cluster_id", *new_cols, new_size, *[F.col(f"o.{x}").alias(f"_old_{x}") for x in f],
                                     "converged")
            dist = F.sqrt(sum(((F.col(x) - F.col(f"_old_{x}")) ** 2 for x in f), F.lit(0.0)))
            shifts = new_centers.groupBy(group).agg(F.sum(dist).alias("_shift"))
            new_state = state.join(shifts, group, "left").select(
                group,
                F.when(F.col("converged"), F.col("passes")).otherwise(F.col("passes") + 1).alias("passes"),
                (F.col("converged") | (F.col("_shift") <= tol)).alias("converged"))
            centers = new_centers.select(group, "cluster_id", *f, "size").checkpoint(eager=True)
            state = new_state.checkpoint(eager=True)
    finally:
        weighted.unpersist()
    return centers, state


def assign_grouped(points: DataFrame, centers: DataFrame, group: str, features: Sequence[str],
                   keep: Sequence[str]) -> DataFrame:
    """Each point's nearest centre of its own group: ``keep``, cluster_id, d2, distance."""
    f = list(features)
    packed = centers.groupBy(group).agg(F.collect_list(F.struct("cluster_id", *f)).alias("_cs"))
    small = centers.limit(BROADCAST_CENTER_ROWS + 1).count() <= BROADCAST_CENTER_ROWS
    joined = points.join(F.broadcast(packed), group) if small else \
        salted_join(points, packed, [group], F.xxhash64(*f), 32)

    def d2(c):
        total = None
        for x in f:
            d = F.col(x).cast("bigint") - c[x]
            total = d * d if total is None else total + d * d
        return total

    best = F.array_min(F.transform("_cs", lambda c: F.struct(d2(c).alias("d2"), c["cluster_id"].alias("cid"))))
    return joined.select(*keep, best.alias("_b")).select(
        *keep, F.col("_b.cid").alias("cluster_id"), F.col("_b.d2").alias("d2"),
        F.sqrt(F.col("_b.d2").cast("double")).alias("distance"))
