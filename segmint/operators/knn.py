"""Exact k-nearest-neighbour join and classification.

``knn_join`` returns, for every query row, its ``k`` nearest training rows
(ties to the lower training id) without enumerating all pairs:

1. **Compress.**  Only the ``k`` lowest training ids of each distinct feature
   tuple can ever be chosen, so the training side is reduced to at most ``k``
   entries per tuple (a window with a group limit, trimmed map-side).  Queries
   are reduced to their distinct tuples; equal queries have equal neighbours.
2. **Grid levels.**  Integer feature space is cut into cubic cells of side
   ``s`` (about ``2^(L/3)`` at level L).  Each distinct query picks the smallest level whose own cell
   holds at least ``min(k, n_entries)`` training entries.  Two points of one
   cell are at most ``(s - 1) * sqrt(d)`` apart, and every point outside the
   ``5^d`` cells around the query's own cell is at least ``2s + 1`` away, so
   with ``d <= 3`` features that neighbourhood provably holds every neighbour
   (ties included).  The search is an equi-join on ``(level, cell)``.
   A coarse cell may hold a large share of either side, so the rows of a
   coarse level are spread over several keys per cell.
3. **Rank.**  The candidates of one distinct query are ranked with
   ``row_number`` over ``(d2, train_id)``; each group is bounded by the cell
   volume, not by the data size.
4. **Expand.**  Results are joined back to query rows on the feature tuple;
   the query side is salted so that one tuple holding a large share of the
   queries is spread over many tasks.

Each table here may have a row per distinct point and level, so the joins ask
for a merge; by the size of compressed files Spark might broadcast them.

Real-valued vectors, where no grid helps, have their own search in ``vector_search``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmint.operators.sequence import salted_join

MAX_GRID_DIMENSIONS = 3
# A cell of more than CELL_POINTS possible points is spread over several keys, MAX_SPREAD at most.
CELL_POINTS = 4096
MAX_SPREAD = 256


def _sq(cols_a: Sequence[Column], cols_b: Sequence[Column]) -> Column:
    total = None
    for a, b in zip(cols_a, cols_b, strict=True):
        d = a.cast("bigint") - b.cast("bigint")
        total = d * d if total is None else total + d * d
    return total


def candidate_pairs(query: DataFrame, train: DataFrame, features: Sequence[str],
                    qid: str = "query_id", tid: str = "train_id", label: str = "label") -> DataFrame:
    """Every (query, training) pair with its distance: the brute-force search space.

    This is quadratic by definition; it exists as the reference result that
    the pruned join is checked against, and for small inputs.
    """
    q = query.select(F.col(qid).alias("query_id"), *[F.col(f).alias(f"_q_{f}") for f in features])
    t = train.select(F.col(tid).alias("train_id"), *[F.col(f).alias(f"_t_{f}") for f in features],
                     F.col(label).alias("train_label"))
    d2 = _sq([F.col(f"_q_{f}") for f in features], [F.col(f"_t_{f}") for f in features])
    return q.crossJoin(t).select("query_id", "train_id", F.sqrt(d2.cast("double")).alias("distance"),
                                 "train_label")


def brute_force_neighbors(query: DataFrame, train: DataFrame, k: int, features: Sequence[str],
                          qid: str = "query_id", tid: str = "train_id", label: str = "label") -> DataFrame:
    """k nearest by ranking every pair; what ``knn_join`` is checked against."""
    pairs = candidate_pairs(query, train, features, qid, tid, label)
    w = Window.partitionBy("query_id").orderBy("distance", "train_id")
    return pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "train_id", "distance", F.col("train_label").alias("label"))


def _compress_train(train: DataFrame, k: int, features: Sequence[str], group: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*group, *features).orderBy("train_id")
    return train.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def knn_distinct(query_points: DataFrame, train: DataFrame, k: int, features: Sequence[str],
                 group: Sequence[str] = (), reach: int = 2) -> DataFrame:
    """Exact k nearest training entries of each distinct query tuple.

    ``reach`` is how many cells around the query's own cell are searched;
    2 (the default) is what makes the result exact.  A smaller reach gives
    an approximate search over fewer candidates.

    ``query_points``: ``group..., features...`` (distinct).  ``train``:
    ``group..., train_id, features..., label``.  Returns ``group...,
    features..., rank, train_id, distance, label``.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    features = list(features)
    group = list(group)
    if len(features) > MAX_GRID_DIMENSIONS:
        raise ValueError("grid search covers at most 3 features; use vector_search.nearest_vectors")
    # Both inputs are read several times below (bounds, counts, probes); a
    # reliable checkpoint in the shared folder computes each once and cuts
    # the lineage, so a lost executor recomputes from storage.
    base = train.select(*group, "train_id", *features, "label").checkpoint(eager=True)
    query_points = query_points.checkpoint(eager=True)
    tk = _compress_train(base, k, features, group)
    bounds = base.select(*features, F.lit(1).alias("_t")).unionByName(
        query_points.select(*features, F.lit(0).alias("_t"))).agg(
        *[F.min(f).alias(f"lo_{f}") for f in features], *[F.max(f).alias(f"hi_{f}") for f in features],
        F.sum("_t").alias("_n"),
    ).collect()[0]
    if not bounds["_n"]:
        raise ValueError("no training rows")
    totals = base.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    lo = {f: int(bounds[f"lo_{f}"]) for f in features}
    extent = max(int(bounds[f"hi_{f}"]) - lo[f] for f in features) + 1
    # Cell sides grow by about 2^(1/3) per level, so a cell's volume roughly
    # doubles and the chosen cell holds between k and about 2k entries; the
    # last level is one cell spanning every point.
    sides = sorted({max(1, int(round(2 ** (j / 3)))) for j in range(0, 3 * max(1, int(np.ceil(np.log2(extent)))) + 1)})
    sides = [x for x in sides if x < extent] + [max(extent, 1)]
    side_arr = F.array(*[F.lit(x) for x in sides])
    levels = F.explode(F.sequence(F.lit(0), F.lit(len(sides) - 1))).alias("_lvl")
    spread = F.element_at(F.array(*[F.lit(min(MAX_SPREAD, -(-x ** len(features) // CELL_POINTS))) for x in sides]),
                          F.col("_lvl") + 1)
    every_part = F.explode(F.sequence(F.lit(0), spread - 1)).alias("_part")

    def own_part(*of: str) -> Column:
        return F.pmod(F.xxhash64(*of), spread).cast("int").alias("_part")

    def cells() -> list[Column]:
        side = F.element_at(side_arr, F.col("_lvl") + 1)
        return [F.floor((F.col(f) - F.lit(lo[f])) / side).cast("bigint").alias(f"_c{i}")
                for i, f in enumerate(features)]

    cell_cols = [f"_c{i}" for i in range(len(features))]
    t_lv = tk.select("*", levels).select("*", *cells())
    counts = t_lv.groupBy(*group, "_lvl", *cell_cols).agg(F.count(F.lit(1)).alias("_cnt"))
    q_lv = query_points.select(*group, *features, levels).select("*", *cells())
    with_counts = q_lv.select("*", own_part(*features)).join(
        counts.select("*", every_part).hint("merge"), [*group, "_lvl", *cell_cols, "_part"], "inner")
    if group:
        need = totals.select(*group, F.least(F.col("_n"), F.lit(k)).alias("_need"))
        with_counts = with_counts.join(need, group, "inner")
        enough = F.col("_cnt") >= F.col("_need")
    else:
        enough = F.col("_cnt") >= F.lit(min(k, int(bounds["_n"])))
    chosen = with_counts.where(enough).groupBy(*group, *features).agg(F.min("_lvl").alias("_lvl"))
    offsets = F.explode(F.sequence(F.lit(-reach), F.lit(reach)))
    chosen_side = F.element_at(side_arr, F.col("_lvl") + 1)
    probe = chosen.select("*", *[F.floor((F.col(f) - F.lit(lo[f])) / chosen_side)
                                 .cast("bigint").alias(f"_o{i}") for i, f in enumerate(features)])
    for i in range(len(features)):
        probe = probe.select("*", offsets.alias(f"_d{i}")).withColumn(f"_c{i}", F.col(f"_o{i}") + F.col(f"_d{i}")) \
            .drop(f"_d{i}", f"_o{i}")
    # The k-th neighbour lies within (s - 1) * sqrt(d) of the query (its own
    # cell holds k entries), so probe cells whose box is farther than that
    # cannot hold a neighbour and are dropped before the join.
    gap2 = None
    for i, f in enumerate(features):
        x = (F.col(f) - F.lit(lo[f])).cast("bigint")
        start = F.col(f"_c{i}") * chosen_side
        gap = F.greatest(F.lit(0).cast("bigint"), start - x, x - (start + chosen_side - 1))
        gap2 = gap * gap if gap2 is None else gap2 + gap * gap
    reach_bound = (chosen_side - 1) * (chosen_side - 1) * len(features)
    probe = probe.where(gap2 <= reach_bound)
    t_side = t_lv.select(*group, "_lvl", *cell_cols, own_part("train_id"), "train_id", "label",
                         *[F.col(f).alias(f"_t_{f}") for f in features])
    cand = probe.select("*", every_part).join(t_side.hint("merge"), [*group, "_lvl", *cell_cols, "_part"], "inner")
    d2 = _sq([F.col(f) for f in features], [F.col(f"_t_{f}") for f in features])
    w = Window.partitionBy(*group, *features).orderBy("_d2", "train_id")
    ranked = cand.select(*group, *features, "train_id", "label", d2.alias("_d2")) \
        .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    out = ranked.select(*group, *features, F.col("rank").cast("int"), "train_id",
                        F.sqrt(F.col("_d2").cast("double")).alias("distance"), "label")
    return out


def knn_join(query: DataFrame, train: DataFrame, k: int, features: Sequence[str],
             qid: str = "query_id", tid: str = "train_id", label: str = "label",
             group: Sequence[str] = (), n_salt: int = 16) -> DataFrame:
    """The k nearest training rows of every query row (exact).

    Returns ``group..., query_id, rank, train_id, distance, label`` with
    ranks 1..k (fewer when there are fewer training rows).
    """
    group = list(group)
    t = train.select(*group, F.col(tid).alias("train_id"), *features, F.col(label).alias("label"))
    q = query.select(*group, F.col(qid).alias("query_id"), *features).checkpoint(eager=True)
    per_tuple = knn_distinct(q.select(*group, *features).distinct(), t, k, features, group)
    joined = salted_join(q, per_tuple, [*group, *features], F.xxhash64("query_id"), n_salt)
    return joined.select(*group, "query_id", "rank", "train_id", "distance", "label")


def votes(neighbors: DataFrame, key: Sequence[str] = ("query_id",)) -> DataFrame:
    """Count of each label among a query's neighbours."""
    return neighbors.groupBy(*key, "label").agg(F.count(F.lit(1)).alias("votes"))


def predict_from_votes(vote_table: DataFrame, key: Sequence[str] = ("query_id",), rule: str = "majority") -> DataFrame:
    """One label per query.

    ``majority``: most votes, ties to the greatest label (code-point order).
    ``max_label``: the greatest label among the neighbours, whatever the votes.
    """
    if rule == "majority":
        best = F.max(F.struct(F.col("votes"), F.col("label"))).getField("label")
    elif rule == "max_label":
        best = F.max("label")
    else:
        raise ValueError(f"unknown vote rule {rule!r}")
    return vote_table.groupBy(*key).agg(best.alias("predicted"))


def predict(query: DataFrame, train: DataFrame, k: int, features: Sequence[str], qid: str, tid: str,
            label: str = "label", rule: str = "majority", group: Sequence[str] = (),
            n_salt: int = 16) -> DataFrame:
    """Predicted label per query row: ``group..., query_id, predicted, nearest_distance``.

    Votes and predictions are computed once per distinct query tuple, then
    joined (salted) to the query rows.
    """
    group = list(group)
    t = train.select(*group, F.col(tid).alias("train_id"), *features, F.col(label).alias("label"))
    q = query.select(*group, F.col(qid).alias("query_id"), *features).checkpoint(eager=True)
    per_tuple = knn_distinct(q.select(*group, *features).distinct(), t, k, features, group)
    key = [*group, *features]
    pred = predict_from_votes(votes(per_tuple, key), key, rule)
    nearest = per_tuple.where(F.col("rank") == 1).select(*key, F.col("distance").alias("nearest_distance"))
    per = pred.join(nearest.hint("merge"), key, "inner")
    joined = salted_join(q, per, key, F.xxhash64("query_id"), n_salt)
    return joined.select(*group, "query_id", "predicted", "nearest_distance")
