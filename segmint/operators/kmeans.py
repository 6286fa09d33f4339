"""K-means clustering on Spark DataFrames.

The fit follows Lloyd's algorithm in two centre modes:

* ``mean="truncate"``: integer features, each new centre coordinate is the
  member sum divided by the count truncated toward zero, as in the original
  job.  Sums are BIGINT and distances are ranked on exact integer squared
  distances.
* ``mean="exact"``: real-valued features, centres are exact means.

Scale design:

* Points are first collapsed into *weighted distinct points*; every pass
  works on that cached table, whose size is bounded by the number of distinct
  feature tuples rather than by the row count.  Results are identical
  because assignment depends on the features alone.
* Assignment is a projection: the K centres are inlined as literals and the
  nearest is ``array_min`` over ``(d2, cluster_id)`` structs (ties to the
  lower id).  Each pass is a single partial/final hash aggregate that returns
  K rows; only those K rows and the shift reach the driver.
* Passes can be logged to a table in the shared checkpoint folder after every
  pass, so an interrupted fit resumes from its last saved pass and reaches the
  same result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.functions.geometry import nearest_center
from segmint.functions.hashing import seeded_md5
from segmint.streaming.sinks import read_sink

Center = tuple[int, tuple]


class TooFewPointsError(ValueError):
    """Fewer distinct points than the requested number of clusters."""


def sample_centers(points: DataFrame, k: int, seed: int = 35, id_col: str = "shopper_id",
                   features: Sequence[str] = ("age", "annual_income_k", "spending_score"),
                   check: bool = True) -> DataFrame:
    """K distinct points as repeatable initial centres.

    For each distinct feature tuple keep its lowest id, order by
    ``(md5('<seed>:<id>'), id)``, then by the features, and take the first ``k``; the 0-based
    position is the cluster_id.  Planned as a partial aggregate followed by a
    top-k (``TakeOrderedAndProject``), never a full sort.
    """
    firsts = points.groupBy(*features).agg(F.min(id_col).alias(id_col))
    top = firsts.select(id_col, *features, seeded_md5(seed, id_col).alias("_h")) \
        .orderBy("_h", id_col, *features).limit(k)
    rows = top.collect()
    if check and len(rows) < k:
        raise TooFewPointsError(f"only {len(rows)} distinct points for {k} clusters")
    schema = T.StructType(
        [T.StructField("cluster_id", T.IntegerType(), False)]
        + [points.schema[id_col]]
        + [points.schema[f] for f in features]
    )
    data = [(i, r[id_col], *[r[f] for f in features]) for i, r in enumerate(rows)]
    return points.sparkSession.createDataFrame(data, schema)


def centers_from_df(centers: DataFrame, features: Sequence[str], id_col: str = "cluster_id") -> list[Center]:
    """Collect a small centre table into ``[(cluster_id, coords)]`` ordered by id."""
    rows = centers.select(id_col, *features).orderBy(id_col).collect()
    if len(rows) > 10_000:
        raise ValueError("too many centres to inline")
    return [(int(r[id_col]), tuple(r[f] for f in features)) for r in rows]


def assign(points: DataFrame, centers: Sequence[Center], features: Sequence[str],
           exact_integers: bool = True, keep: Sequence[str] | None = None) -> DataFrame:
    """Each point's nearest centre: ``keep`` columns, ``cluster_id``, ``d2``, ``distance``."""
    best = nearest_center(features, centers, exact_integers)
    keep = list(keep) if keep is not None else list(points.columns)
    return points.select(*keep, best.alias("_best")).select(
        *keep,
        F.col("_best.cluster_id").alias("cluster_id"),
        F.col("_best.d2").alias("d2"),
        F.sqrt(F.col("_best.d2").cast("double")).alias("distance"),
    )


def center_distances(points: DataFrame, centers: DataFrame, id_col: str, features: Sequence[str]) -> DataFrame:
    """Distance from every point to every centre; the centre table is a few broadcast rows."""
    c = centers.select(F.col("cluster_id"), *[F.col(f).alias(f"_c_{f}") for f in features])
    d2 = None
    for f in features:
        diff = F.col(f).cast("bigint") - F.col(f"_c_{f}").cast("bigint")
        d2 = diff * diff if d2 is None else d2 + diff * diff
    return points.join(F.broadcast(c), how="cross").select(
        id_col, "cluster_id", F.sqrt(d2.cast("double")).alias("distance")
    )


def cluster_sums(assigned: DataFrame, features: Sequence[str], weight: str | None = None,
                 exact_integers: bool = True) -> DataFrame:
    """Per-cluster feature sums (BIGINT for integers) and member count."""
    w = F.col(weight) if weight else F.lit(1)
    kind = "bigint" if exact_integers else "double"
    return assigned.groupBy("cluster_id").agg(
        *[F.sum(F.col(f).cast(kind) * w).alias(f"sum_{f}") for f in features],
        F.sum(w).cast("bigint").alias("size"),
    )


def truncated_div(total: int, n: int) -> int:
    """Integer division truncated toward zero (not floor)."""
    q = abs(total) // n
    return q if total >= 0 else -q


def update_from_sums(old: Sequence[Center], sums: dict[int, tuple[Sequence, int]], mean: str) -> list[Center]:
    """New centres from per-cluster sums; an empty cluster keeps its centre."""
    new = []
    for cid, coords in old:
        if cid in sums and sums[cid][1] > 0:
            totals, n = sums[cid]
            if mean == "truncate":
                new.append((cid, tuple(truncated_div(int(t), int(n)) for t in totals)))
            else:
                new.append((cid, tuple(float(t) / n for t in totals)))
        else:
            new.append((cid, tuple(coords)))
    return new


def center_shift(old: Sequence[Center], new: Sequence[Center]) -> tuple[float, int]:
    """Summed Euclidean move of the centres, paired by cluster_id, and how many moved."""
    by_id = dict(new)
    shift, moved = 0.0, 0
    for cid, coords in old:
        other = by_id[cid]
        if all(isinstance(a, int) for a in coords) and all(isinstance(b, int) for b in other):
            d = math.sqrt(sum((a - b) * (a - b) for a, b in zip(coords, other)))
        else:
            d = math.sqrt(sum((float(a) - float(b)) ** 2 for a, b in zip(coords, other)))
        shift += d
        moved += int(tuple(coords) != tuple(other))
    return shift, moved


@dataclass
class PassRecord:
    pass_no: int
    shift: float
    n_moved: int
    centers: list[Center]
    sizes: dict[int, int]


@dataclass
class KMeansResult:
    """Final centres plus the per-pass log of a fit."""

    features: list[str]
    centers: list[Center]
    sizes: dict[int, int]
    passes: int
    converged: bool
    history: list[PassRecord] = field(default_factory=list)
    exact_integers: bool = True

    def assign(self, points: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        return assign(points, self.centers, self.features, self.exact_integers, keep)

    def centers_df(self, spark: SparkSession, id_type: str = "bigint") -> DataFrame:
        kind = "bigint" if self.exact_integers else "double"
        schema = "cluster_id int, " + ", ".join(f"`{f}` {kind}" for f in self.features) + ", size bigint"
        rows = [(cid, *coords, int(self.sizes.get(cid, 0))) for cid, coords in self.centers]
        return spark.createDataFrame(rows, schema)

    def passes_df(self, spark: SparkSession) -> DataFrame:
        rows = [(h.pass_no, float(h.shift), int(h.n_moved)) for h in self.history]
        return spark.createDataFrame(rows, "pass int, shift double, n_moved int")


class PassLog:
    """Pass-by-pass state of a fit, saved to a shared folder.

    Each pass appends one small row (pass number, shift, centres, sizes),
    so a fit stopped after any pass restarts from the last saved one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    _schema = "pass int, shift double, n_moved int, converged boolean, centers string, sizes string"

    def save(self, rec: PassRecord, converged: bool) -> None:
        import json
        row = (rec.pass_no, float(rec.shift), int(rec.n_moved), bool(converged),
               json.dumps([[c, list(v)] for c, v in rec.centers]),
               json.dumps({str(k): v for k, v in rec.sizes.items()}))
        self.spark.createDataFrame([row], self._schema).coalesce(1).write.mode("append").parquet(self.path)

    def last(self) -> tuple[PassRecord, bool] | None:
        import json
        df = read_sink(self.spark, self.path, self._schema)
        if df is None:
            return None
        rows = df.orderBy(F.col("pass").desc()).limit(1).collect()
        if not rows:
            return None
        r = rows[0]
        centers = [(int(c), tuple(v)) for c, v in json.loads(r["centers"])]
        sizes = {int(k): int(v) for k, v in json.loads(r["sizes"]).items()}
        return PassRecord(r["pass"], r["shift"], r["n_moved"], centers, sizes), bool(r["converged"])

    def history(self) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(self.path)


ROWS_PER_PARTITION = 200_000


def compact_cache(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Cache ``df`` in about one partition per ``rows_per_partition`` rows.

    Iterative jobs scan the cached table once per pass; a small table kept
    in many partitions pays task overhead on every pass for nothing.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = cached.count()
    target = max(1, -(-n // rows_per_partition))
    if target >= cached.rdd.getNumPartitions():
        return cached
    compact = cached.coalesce(target).persist(StorageLevel.MEMORY_AND_DISK)
    compact.count()
    cached.unpersist()
    return compact


def weighted_points(points: DataFrame, features: Sequence[str]) -> DataFrame:
    """Distinct feature tuples with their multiplicity, the per-pass input of a fit."""
    return points.groupBy(*features).agg(F.count(F.lit(1)).alias("_w"))


def fit(points: DataFrame, init: Sequence[Center], features: Sequence[str], mean: str = "truncate",
        tol: float = 0.1, max_iter: int = 100, log: PassLog | None = None,
        stop_after: int | None = None) -> KMeansResult:
    """Lloyd's k-means from the given initial centres.

    Stops after the first pass whose summed centre shift is at most ``tol``,
    or after ``max_iter`` passes.  With a ``log``, state is saved after every
    pass and a fit with saved passes resumes after the last one; pass counts
    before and after a stop add up.  ``stop_after`` ends the run early after
    that many passes of this call (to exercise a restart).
    """
    weighted = compact_cache(weighted_points(points, features))
    try:
        return fit_weighted(weighted, init, features, mean, tol, max_iter, log, stop_after)
    finally:
        weighted.unpersist()


def fit_weighted(weighted: DataFrame, init: Sequence[Center], features: Sequence[str], mean: str = "truncate",
                 tol: float = 0.1, max_iter: int = 100, log: PassLog | None = None,
                 stop_after: int | None = None) -> KMeansResult:
    """``fit`` over a weighted distinct-point table (features plus ``_w``)."""
    exact_integers = mean == "truncate"
    features = list(features)
    centers = [(int(c), tuple(v)) for c, v in init]
    history: list[PassRecord] = []
    pass_no, converged, sizes = 0, False, {}
    if log is not None:
        saved = log.last()
        if saved is not None:
            rec, converged = saved
            pass_no, centers, sizes = rec.pass_no, rec.centers, rec.sizes
            history.append(rec)
    run = 0
    while not converged and pass_no < max_iter:
        assigned = assign(weighted, centers, features, exact_integers, keep=[*features, "_w"])
        rows = cluster_sums(assigned, features, "_w", exact_integers).collect()
        sums = {int(r["cluster_id"]): ([r[f"sum_{f}"] for f in features], int(r["size"])) for r in rows}
        new = update_from_sums(centers, sums, mean)
        shift, moved = center_shift(centers, new)
        pass_no += 1
        run += 1
        sizes = {cid: sums.get(cid, (None, 0))[1] for cid, _ in new}
        rec = PassRecord(pass_no, shift, moved, new, sizes)
        history.append(rec)
        centers = new
        converged = shift <= tol
        if log is not None:
            log.save(rec, converged)
        if stop_after is not None and run >= stop_after:
            break
    return KMeansResult(features, centers, sizes, pass_no, converged, history, exact_integers)


def within_cluster_cost(assigned: DataFrame) -> DataFrame:
    """Exact sum of squared distances per cluster plus a total row (cluster_id null)."""
    return assigned.rollup("cluster_id").agg(
        F.count(F.lit(1)).alias("size"), F.sum("d2").cast("bigint").alias("cost")
    ).select("cluster_id", "size", "cost")


def _dense_nearest(mat, centers):
    import numpy as np
    idx, best = np.zeros(mat.shape[0], dtype=np.int64), np.full(mat.shape[0], np.inf)
    for i, c in enumerate(np.asarray(centers, dtype=np.float64)):
        d2 = ((mat - c) ** 2).sum(axis=1)
        idx, best = np.where(d2 < best, i, idx), np.minimum(d2, best)
    return idx, best


def fit_dense(points: DataFrame, vec: str, init: Sequence[Center], tol: float = 1e-6,
              max_iter: int = 100) -> KMeansResult:
    """Exact-mean k-means over an ``array<float|double>`` column.

    Each pass is one ``mapInPandas`` over the cached vectors: a task turns
    its Arrow batch into a matrix, assigns rows to the nearest centre with
    NumPy (ties to the lower cluster_id) and emits only K partial sums;
    Spark adds the partials per cluster.  Only K centres reach the driver.
    """
    import numpy as np
    import pandas as pd

    data = points.select(vec).persist(StorageLevel.MEMORY_AND_DISK)
    dim = len(init[0][1])
    centers = [(int(c), tuple(float(x) for x in v)) for c, v in init]
    history: list[PassRecord] = []
    passes, converged, sizes = 0, False, {}
    schema = "cluster_id int, n bigint, s array<double>"
    try:
        while passes < max_iter:
            cur = [list(v) for _, v in centers]
            ids = [c for c, _ in centers]

            def partial(batches, cur=cur, ids=ids):
                for pdf in batches:
                    if pdf.empty:
                        continue
                    mat = np.stack(pdf[vec].to_numpy()).astype(np.float64)
                    idx, _ = _dense_nearest(mat, cur)
                    rows = []
                    for j in np.unique(idx):
                        sel = idx == j
                        rows.append((ids[j], int(sel.sum()), mat[sel].sum(axis=0).tolist()))
                    yield pd.DataFrame(rows, columns=["cluster_id", "n", "s"])

            parts = data.mapInPandas(partial, schema)
            agg = parts.groupBy("cluster_id").agg(
                F.sum("n").alias("n"),
                F.array(*[F.sum(F.col("s")[i]) for i in range(dim)]).alias("s")).collect()
            sums = {int(r["cluster_id"]): (list(r["s"]), int(r["n"])) for r in agg}
            new = update_from_sums(centers, sums, "exact")
            shift, moved = center_shift(centers, new)
            passes += 1
            sizes = {cid: sums.get(cid, (None, 0))[1] for cid, _ in new}
            history.append(PassRecord(passes, shift, moved, new, sizes))
            centers = new
            if shift <= tol:
                converged = True
                break
    finally:
        data.unpersist()
    return KMeansResult([vec], centers, sizes, passes, converged, history, exact_integers=False)


def assign_dense(points: DataFrame, vec: str, centers: Sequence[Center], keep: Sequence[str]) -> DataFrame:
    """Nearest centre and distance of every vector row (``mapInPandas``)."""
    import numpy as np
    import pandas as pd

    cur = [list(v) for _, v in centers]
    ids = np.array([c for c, _ in centers])
    keep = list(keep)
    fields = ", ".join(f"`{k}` {points.schema[k].dataType.simpleString()}" for k in keep)

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            mat = np.stack(pdf[vec].to_numpy()).astype(np.float64)
            idx, d2 = _dense_nearest(mat, cur)
            out = pdf[keep].copy()
            out["cluster_id"] = ids[idx].astype("int32")
            out["distance"] = np.sqrt(d2)
            yield out

    return points.select(*keep, vec).mapInPandas(run, f"{fields}, cluster_id int, distance double")
