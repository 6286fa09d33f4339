"""Exact nearest neighbours of real-valued vectors, with whole parts of the space ruled out.

1. **Parts.**  Training vectors belong to their nearest pivot, a bounded number
   of training vectors chosen by hash.  Each pivot's cell is cut into rings by
   the distance to the pivot.
2. **First look.**  Each query searches the nearest parts that hold ``k``
   vectors, which bounds the distance of its ``k``-th neighbour.
3. **The rest.**  A part is searched only if the triangle inequality or the
   plane between two pivots leaves room for a vector within that bound.

Only the pivots and one summary row per part reach Spark's driver or are broadcast; both
are bounded by ``pivots`` and ``rings``.  Large parts, and parts that many
queries ask for, are dealt to several tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUFFER = 1 << 21
# Bounds are widened by this share, so that rounding never rules out a neighbour.
SLACK = 1e-9


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All squared distances between rows of ``a`` and ``b``, with a bounded buffer."""
    out = np.empty((len(a), len(b)))
    step = max(1, BUFFER // max(1, b.size))
    for i in range(0, len(a), step):
        out[i: i + step] = ((a[i: i + step, None] - b) ** 2).sum(axis=2)
    return out


def nearest_columns(a: np.ndarray, b: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``row, column, squared distance`` for at least the ``k`` rows of ``b`` nearest to each row of ``a``, ties included.

    A matrix product gives all distances to within rounding; only those that
    may be among the ``k`` least are worked out exactly.
    """
    k = min(k, len(b))
    length = (b ** 2).sum(axis=1)
    rows, columns = [], []
    step = max(1, BUFFER // max(1, len(b)))
    for i in range(0, len(a), step):
        part = a[i: i + step]
        own = (part ** 2).sum(axis=1)
        near = own[:, None] + length - 2 * (part @ b.T)
        bound = np.partition(near, k - 1, axis=1)[:, k - 1] + SLACK * (own + length.max())
        row, column = np.nonzero(~(near > bound[:, None]))
        rows.append(row + i)
        columns.append(column)
    row, column = np.concatenate(rows), np.concatenate(columns)
    d2 = np.empty(len(row))
    step = max(1, BUFFER // a.shape[1])
    for i in range(0, len(row), step):
        d2[i: i + step] = ((a[row[i: i + step]] - b[column[i: i + step]]) ** 2).sum(axis=1)
    return row, column, d2


def _rows(column: pa.Array, dim: int) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), dim)


class Parts:
    """Pivots and the summary of every part: its pivot, its number of vectors and its distances to the pivot."""

    def __init__(self, pivots: np.ndarray, summary: pd.DataFrame):
        self.pivots = pivots
        self.cell, self.size = summary["cell"].to_numpy(), summary["n"].to_numpy()
        self.low, self.high = summary["low"].to_numpy(), summary["high"].to_numpy()
        self.apart = np.sqrt(squared_distances(pivots, pivots))

    def least_distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How near a vector of each part can be to each of ``vectors``, and the distance to the part's pivot."""
        to_pivot = np.sqrt(squared_distances(vectors, self.pivots))
        home = to_pivot.argmin(axis=1)
        nearest = to_pivot[np.arange(len(vectors)), home][:, None]
        between = self.apart[home]
        plane = np.divide(to_pivot ** 2 - nearest ** 2, 2 * between, out=np.zeros_like(between), where=between > 0)
        own = to_pivot[:, self.cell]
        return np.maximum(np.maximum(own - self.high, self.low - own), plane[:, self.cell]), own

    def first_look(self, least: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
        """For each vector, the nearest parts that together hold ``k`` training vectors."""
        order = np.lexsort((own, np.maximum(least, 0)), axis=1)
        held = np.cumsum(self.size[order], axis=1) - self.size[order]
        chosen = np.zeros(least.shape, dtype=bool)
        np.put_along_axis(chosen, order, held < k, axis=1)
        return chosen


def _place(train: DataFrame, pivots: np.ndarray, rings: int, rows_per_block: int) -> tuple[DataFrame, Parts]:
    """Training vectors with the number of their ``part``, and the summary of all parts."""
    shared = train.sparkSession.sparkContext.broadcast(pivots)

    def nearest(batches):
        for batch in batches:
            d2 = squared_distances(_rows(batch.column(1), shared.value.shape[1]), shared.value)
            cell = d2.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell, pa.int32()), pa.array(np.sqrt(d2[np.arange(len(cell)), cell]), pa.float64())],
                names=[*batch.schema.names, "cell", "radius"])

    label = train.schema["label"].dataType.simpleString()
    kind = train.schema["train_id"].dataType.simpleString()
    placed = train.mapInArrow(nearest, f"train_id {kind}, tv array<double>, label {label}, cell int, radius double").checkpoint(eager=True)
    cells = placed.groupBy("cell").agg(F.min("radius").alias("inner"), F.max("radius").alias("outer"),
                                       F.least(F.lit(rings), F.ceil(F.count(F.lit(1)) / rows_per_block)).alias("rings"))
    ring = F.when(F.col("outer") > F.col("inner"), F.least(
        F.col("rings") - 1, F.floor((F.col("radius") - F.col("inner")) / (F.col("outer") - F.col("inner")) * F.col("rings")))).otherwise(0)
    ringed = placed.join(F.broadcast(cells), "cell").withColumn("ring", ring.cast("int"))
    summary = (ringed.groupBy("cell", "ring").agg(F.count(F.lit(1)).alias("n"), F.min("radius").alias("low"), F.max("radius").alias("high"))
               .orderBy("cell", "ring").toPandas())
    summary["part"] = np.arange(len(summary))
    numbers = train.sparkSession.createDataFrame(summary[["cell", "ring", "part", "n"]], "cell int, ring int, part int, n long")
    return ringed.join(F.broadcast(numbers), ["cell", "ring"]).select("train_id", "tv", "label", "part", "n"), Parts(pivots, summary)


def _search(asked: DataFrame, placed: DataFrame, k: int, rows_per_block: int) -> DataFrame:
    """The ``k`` nearest vectors within each part that a query asks for; ``seen`` counts the vectors compared."""
    asked = asked.checkpoint(eager=True)
    demand = asked.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / rows_per_block).cast("int").alias("query_blocks"))
    sizes = placed.groupBy("part").agg(F.ceil(F.first("n") / rows_per_block).cast("int").alias("train_blocks"))
    plan = F.broadcast(demand.join(sizes, "part"))

    def dealt(rows: DataFrame, key: str, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        return (rows.join(plan, "part").withColumn(own, F.pmod(F.xxhash64(key), F.col(own_blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other_blocks) - 1))).drop("query_blocks", "train_blocks", "n"))

    queries = dealt(asked, "query_id", "qb", "query_blocks", "tb", "train_blocks")
    vectors = dealt(placed, "train_id", "tb", "train_blocks", "qb", "query_blocks")

    def nearest(q: pd.DataFrame, t: pd.DataFrame) -> pd.DataFrame:
        if q.empty or t.empty:
            return pd.DataFrame({c: [] for c in ("query_id", "train_id", "d2", "label", "seen")})
        row, column, d2 = nearest_columns(np.stack(q["qv"].to_numpy()), np.stack(t["tv"].to_numpy()), k)
        ids, n = t["train_id"].to_numpy(), min(k, len(t))
        order = np.lexsort((ids[column], d2, row))
        place = np.arange(len(row)) - np.searchsorted(row, row)
        best = order[place < n]
        row, column, d2 = row[best], column[best], d2[best]
        return pd.DataFrame({"query_id": q["query_id"].to_numpy()[row], "train_id": ids[column], "d2": d2,
                             "label": t["label"].to_numpy()[column], "seen": np.where(np.arange(len(row)) % n, 0, len(t))})

    kinds = {c: t.simpleString() for c, t in [("q", asked.schema["query_id"].dataType), ("t", placed.schema["train_id"].dataType),
                                              ("l", placed.schema["label"].dataType)]}
    return queries.groupBy("part", "qb", "tb").cogroup(vectors.groupBy("part", "qb", "tb")).applyInPandas(
        nearest, f"query_id {kinds['q']}, train_id {kinds['t']}, d2 double, label {kinds['l']}, seen long")


def nearest_vectors(query: DataFrame, train: DataFrame, k: int, vec: str, qid: str, tid: str, label: str,
                    pivots: int = 256, rings: int = 8, rows_per_block: int = 2000) -> DataFrame:
    """Exactly the ``k`` nearest training vectors of every query, ties to the lower id.

    Returns ``query_id, rank, train_id, distance, label, compared``, where
    ``compared`` is the number of training vectors that the query was compared
    with.  Vectors must be of one length and free of nulls, and ids unique.
    With fewer than ``k`` training vectors, all are returned; with none, nothing is.
    """
    t = train.select(F.col(tid).alias("train_id"), F.col(vec).cast("array<double>").alias("tv"), F.col(label).alias("label"))
    # Of equal vectors only the k lowest ids can be chosen, so copies are left out before the search.
    t = (t.withColumn("copy", F.row_number().over(Window.partitionBy("tv").orderBy("train_id"))).where(F.col("copy") <= k)
         .drop("copy").checkpoint(eager=True))
    q = query.select(F.col(qid).alias("query_id"), F.col(vec).cast("array<double>").alias("qv"))
    wanted = min(pivots, int(np.sqrt(t.count())) // 2 + 1)
    chosen = [r.tv for r in t.orderBy(F.xxhash64("train_id"), "train_id").limit(wanted).collect()]
    kind = q.schema["query_id"].dataType.simpleString()
    if not chosen:
        return q.join(t, F.lit(False)).selectExpr("query_id", "1 AS rank", "train_id", "0D AS distance", "label", "0L AS compared")
    placed, parts = _place(t, np.unique(np.array(chosen), axis=0), rings, rows_per_block)
    placed = placed.checkpoint(eager=True)
    shared = t.sparkSession.sparkContext.broadcast(parts)

    def route(rows: DataFrame) -> DataFrame:
        """The parts to search: the first look where ``reach`` is null, else all others within reach."""
        def choose(batches):
            space = shared.value
            for batch in batches:
                for i in range(0, len(batch), 1000):
                    piece = batch.slice(i, 1000)
                    least, own = space.least_distances(_rows(piece.column(1), space.pivots.shape[1]))
                    first = space.first_look(least, own, k)
                    reach = np.asarray(piece.column(2).to_numpy(zero_copy_only=False), dtype=np.float64)[:, None]
                    near = np.where(np.isnan(reach), first, ~first & (least <= reach + SLACK * (1 + own)))
                    row, part = np.nonzero(near)
                    yield pa.RecordBatch.from_arrays(
                        [piece.column(0).take(pa.array(row)), piece.column(1).take(pa.array(row)), pa.array(part, pa.int32())],
                        names=["query_id", "qv", "part"])

        return rows.select("query_id", "qv", "reach").mapInArrow(choose, f"query_id {kind}, qv array<double>, part int")

    order = Window.partitionBy("query_id").orderBy("d2", "train_id")
    first = _search(route(q.withColumn("reach", F.lit(None).cast("double"))), placed, k, rows_per_block).checkpoint(eager=True)
    bound = (first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).groupBy("query_id")
             .agg(F.when(F.count(F.lit(1)) == k, F.sqrt(F.max("d2"))).otherwise(F.lit(float("inf"))).alias("reach")))
    rest = _search(route(q.join(bound, "query_id")), placed, k, rows_per_block)
    return (first.unionByName(rest).withColumn("compared", F.sum("seen").over(Window.partitionBy("query_id")))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "train_id", F.sqrt("d2").alias("distance"), "label", "compared"))
