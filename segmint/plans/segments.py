"""Segmentation jobs over the member table.

Each public function takes ``(spark, folder)``, reads the tables it needs
from ``folder`` and returns a DataFrame.  Model tables (final centres,
pass logs) are written under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.functions.cleaning import normalise_gender
from segmint.functions.geometry import nearest_center
from segmint.operators import kmeans as KM
from segmint.operators import labels as L
from segmint.operators import members as M
from segmint.plans import common as C
from segmint.session import output_dir, work_dir
from segmint.sources.tables import FEATURES

K = 5
SEED = 35
TOL = 0.1
MAX_ITER = 100


def distinct_points(spark: SparkSession, folder: str) -> DataFrame:
    return M.distinct_points(C.points(spark, folder))


def sample_centers(spark: SparkSession, folder: str) -> DataFrame:
    return KM.sample_centers(C.points(spark, folder), K, SEED, "shopper_id", FEATURES)


def center_distances(spark: SparkSession, folder: str) -> DataFrame:
    protos = C.prototypes(spark, folder)
    centers = spark.createDataFrame([(pid, *c) for pid, _, c in protos],
                                    "cluster_id int, age int, annual_income_k int, spending_score int")
    return KM.center_distances(C.points(spark, folder), centers, "shopper_id", FEATURES)


def _prototype_assignment(spark: SparkSession, folder: str) -> tuple[DataFrame, list]:
    protos = C.prototypes(spark, folder)
    centers = C.prototype_centers(protos)
    return KM.assign(C.points(spark, folder), centers, FEATURES, keep=["shopper_id", *FEATURES]), centers


def assign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    assigned, _ = _prototype_assignment(spark, folder)
    return assigned.select("shopper_id", "cluster_id", "distance")


def cluster_sums(spark: SparkSession, folder: str) -> DataFrame:
    assigned, _ = _prototype_assignment(spark, folder)
    sums = KM.cluster_sums(assigned, FEATURES)
    return sums.select("cluster_id", *[F.col(f"sum_{f}") for f in FEATURES], "size")


def _one_update(spark: SparkSession, folder: str) -> tuple[list, list, dict]:
    assigned, centers = _prototype_assignment(spark, folder)
    rows = KM.cluster_sums(assigned, FEATURES).collect()
    sums = {int(r["cluster_id"]): ([r[f"sum_{f}"] for f in FEATURES], int(r["size"])) for r in rows}
    return centers, KM.update_from_sums(centers, sums, "truncate"), {c: s[1] for c, s in sums.items()}


def update_centers(spark: SparkSession, folder: str) -> DataFrame:
    _, new, sizes = _one_update(spark, folder)
    rows = [(cid, *coords, int(sizes.get(cid, 0))) for cid, coords in new]
    return spark.createDataFrame(
        rows, "cluster_id int, age bigint, annual_income_k bigint, spending_score bigint, size bigint")


def center_shift(spark: SparkSession, folder: str) -> DataFrame:
    old, new, _ = _one_update(spark, folder)
    shift, moved = KM.center_shift(old, new)
    return spark.createDataFrame([(float(shift), int(moved), bool(shift <= TOL))],
                                 "shift double, n_moved bigint, converged boolean")


def fit_members(spark: SparkSession, folder: str, k: int = K, log: KM.PassLog | None = None,
                stop_after: int | None = None) -> tuple[DataFrame, KM.KMeansResult]:
    pts = C.points(spark, folder)
    init = KM.centers_from_df(KM.sample_centers(pts, k, SEED, "shopper_id", FEATURES), FEATURES)
    result = KM.fit(pts, init, FEATURES, "truncate", TOL, MAX_ITER, log=log, stop_after=stop_after)
    return pts, result


def save_model(spark: SparkSession, result: KM.KMeansResult, name: str) -> str:
    """Write the final centres, the passes and the outcome of a fit as model tables."""
    path = work_dir(spark, name)
    spark.createDataFrame([(result.passes, result.converged)], "passes int, converged boolean") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/outcome")
    result.centers_df(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/centers")
    result.passes_df(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/passes")
    return path


def kmeans_fit(spark: SparkSession, folder: str) -> DataFrame:
    pts, result = fit_members(spark, folder)
    save_model(spark, result, "kmeans_fit")
    return result.assign(pts, keep=["shopper_id"]).select("shopper_id", "cluster_id", "distance")


def _final(spark: SparkSession, folder: str):
    pts, result = fit_members(spark, folder)
    assigned = result.assign(pts, keep=["shopper_id", *FEATURES])
    centers = result.centers_df(spark)
    return pts, result, assigned, L.label_clusters(centers, FEATURES)


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    _, _, assigned, _ = _final(spark, folder)
    return assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))


def label_clusters(spark: SparkSession, folder: str) -> DataFrame:
    _, _, _, named = _final(spark, folder)
    return named.select("cluster_id", "label", *FEATURES)


def cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each final segment's label, centre and size, written as a table and read back."""
    _, _, assigned, named = _final(spark, folder)
    sizes = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    path = output_dir(spark, "cluster_report", folder)
    L.cluster_report(named, sizes, FEATURES).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy("label")


def label_points(spark: SparkSession, folder: str) -> DataFrame:
    _, _, assigned, named = _final(spark, folder)
    return L.label_points(assigned, named, ["shopper_id", *FEATURES])


def within_cluster_cost(spark: SparkSession, folder: str) -> DataFrame:
    _, _, assigned, _ = _final(spark, folder)
    return KM.within_cluster_cost(assigned)


def cluster_feature_stats(spark: SparkSession, folder: str) -> DataFrame:
    _, _, assigned, named = _final(spark, folder)
    lp = L.label_points(assigned, named, FEATURES)
    stats = []
    for f in FEATURES:
        stats.append(lp.groupBy("label").agg(
            F.lit(f).alias("feature"), F.count(F.lit(1)).alias("n"),
            F.min(f).alias("min_value"), F.max(f).alias("max_value"),
            F.avg(f).alias("mean"), F.stddev_samp(f).alias("stddev")))
    out = stats[0]
    for s in stats[1:]:
        out = out.unionByName(s)
    return out.withColumn("stddev", F.when(F.col("n") > 1, F.col("stddev")))


def cluster_gender_mix(spark: SparkSession, folder: str) -> DataFrame:
    pts = C.points(spark, folder, extra=["gender"])
    init = KM.centers_from_df(KM.sample_centers(pts, K, SEED, "shopper_id", FEATURES), FEATURES)
    result = KM.fit(pts.select("shopper_id", *FEATURES), init, FEATURES, "truncate", TOL, MAX_ITER)
    named = L.label_clusters(result.centers_df(spark), FEATURES)
    assigned = result.assign(pts, keep=["shopper_id", "gender"])
    lp = L.label_points(assigned.withColumn("gender", normalise_gender("gender")), named, ["gender"])
    counts = lp.groupBy("label", "gender").agg(F.count(F.lit(1)).alias("n"))
    size = Window.partitionBy("label")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(size))


def kmeans_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Fit with a pass log, stop after two passes, resume from the log to the end."""
    log = KM.PassLog(spark, work_dir(spark, "kmeans_restart") + "/passes")
    fit_members(spark, folder, log=log, stop_after=2)
    pts, result = fit_members(spark, folder, log=log)
    return result.assign(pts, keep=["shopper_id"]).select("shopper_id", "cluster_id", "distance")


def segment_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Points beyond their cluster's nearest-rank 99th-percentile distance.

    The threshold is the exact value at position ceil(0.99 n) of the sorted
    distances.  Distances take few distinct values (integer squared
    distances), so each cluster's distribution is a small histogram of d2;
    the threshold is found from a running count over that histogram instead
    of sorting every point of a (possibly huge) cluster in one task.
    """
    _, _, assigned, _ = _final(spark, folder)
    hist = assigned.groupBy("cluster_id", "d2").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("cluster_id").orderBy("d2").rowsBetween(Window.unboundedPreceding, 0)
    tot = Window.partitionBy("cluster_id")
    ranked = hist.withColumn("_cum", F.sum("_c").over(w)).withColumn("_n", F.sum("_c").over(tot))
    position = F.expr("(99 * _n + 99) div 100")
    thr = ranked.where(F.col("_cum") >= position) \
        .groupBy("cluster_id").agg(F.min("d2").alias("_t2"))
    out = assigned.join(F.broadcast(thr), "cluster_id").where(F.col("d2") > F.col("_t2"))
    return out.select("shopper_id", "cluster_id", "distance", F.sqrt(F.col("_t2").cast("double")).alias("threshold"))


def kmeans_k_sweep(spark: SparkSession, folder: str, ks: range = range(2, 11)) -> DataFrame:
    """Cost, passes and convergence for each K, all K fitted together.

    Each K is one group of the grouped engine over the same weighted
    points; its initial centres are the first K of one shared hash order.
    """
    from segmint.operators import grouped_kmeans as G
    pts = C.points(spark, folder)
    firsts = KM.sample_centers(pts, max(ks), SEED, "shopper_id", FEATURES, check=False)
    ordered = KM.centers_from_df(firsts, FEATURES)
    if len(ordered) < max(ks):
        raise KM.TooFewPointsError(f"only {len(ordered)} distinct points for {max(ks)} clusters")
    init = spark.createDataFrame([(k, cid, *c) for k in ks for cid, c in ordered[:k]],
                                 "k int, cluster_id int, age bigint, annual_income_k bigint, spending_score bigint")
    ks_df = spark.createDataFrame([(k,) for k in ks], "k int")
    kpts = pts.crossJoin(F.broadcast(ks_df))
    centers, state = G.fit_grouped(kpts, init, "k", FEATURES, TOL, MAX_ITER)
    weighted = KM.weighted_points(pts, FEATURES).crossJoin(F.broadcast(ks_df))
    cost = G.assign_grouped(weighted, centers, "k", FEATURES, ["k", "_w"]) \
        .groupBy("k").agg(F.sum(F.col("d2") * F.col("_w")).cast("bigint").alias("cost"))
    nonempty = centers.groupBy("k").agg(F.count_if(F.col("size") > 0).cast("int").alias("n_nonempty"))
    return state.join(cost, "k").join(nonempty, "k").select("k", "cost", "passes", "converged", "n_nonempty")


def kmeans_from_profiles_fit(spark: SparkSession, folder: str):
    protos = C.prototypes(spark, folder)
    pts = C.points(spark, folder, extra=["mall_code"])
    result = KM.fit(pts.select("shopper_id", *FEATURES), C.prototype_centers(protos), FEATURES,
                    "truncate", TOL, MAX_ITER)
    names = C.prototype_names(spark, protos)
    return pts, result, names


def profile_model(spark: SparkSession, folder: str) -> str:
    """Where the centres refined from the analysts' prototypes are kept."""
    return output_dir(spark, "kmeans_from_profiles", folder) + "/centers"


def kmeans_from_profiles(spark: SparkSession, folder: str) -> DataFrame:
    pts, result, names = kmeans_from_profiles_fit(spark, folder)
    result.centers_df(spark).withColumnRenamed("cluster_id", "profile_id").join(names, "profile_id") \
        .coalesce(1).write.mode("overwrite").parquet(profile_model(spark, folder))
    assigned = result.assign(pts, keep=["shopper_id"]).withColumnRenamed("cluster_id", "profile_id")
    return assigned.join(F.broadcast(names), "profile_id").select("shopper_id", "profile_id", "segment_name")


def profile_segment_report(spark: SparkSession, folder: str) -> DataFrame:
    pts, result, names = kmeans_from_profiles_fit(spark, folder)
    total = sum(result.sizes.values())
    centers = result.centers_df(spark).withColumnRenamed("cluster_id", "profile_id")
    return centers.join(names, "profile_id").select(
        "profile_id", "segment_name", *FEATURES, "size",
        F.try_divide(F.col("size"), F.lit(total)).cast("double").alias("share"),
    ).orderBy("segment_name")


def mall_segment_share(spark: SparkSession, folder: str) -> DataFrame:
    pts, result, names = kmeans_from_profiles_fit(spark, folder)
    assigned = result.assign(pts, keep=["mall_code"]).withColumnRenamed("cluster_id", "profile_id")
    counts = assigned.groupBy("mall_code", "profile_id").agg(F.count(F.lit(1)).alias("n")) \
        .join(F.broadcast(names), "profile_id")
    w = Window.partitionBy("mall_code")
    return counts.select("mall_code", "segment_name", "n", (F.col("n") / F.sum("n").over(w)).alias("share"))


def nearest_prototype(df: DataFrame, protos, prefix: str = "") -> DataFrame:
    """Add ``profile_id`` and ``_d2`` of the nearest active prototype (null when features invalid)."""
    from segmint.functions.cleaning import valid_features
    best = nearest_center([prefix + f for f in FEATURES], C.prototype_centers(protos))
    ok = valid_features(prefix)
    return df.withColumn("_np", F.when(ok, best)).withColumn("profile_id", F.col("_np.cluster_id")) \
        .withColumn("_d2", F.col("_np.d2")).drop("_np")


def kmeans_sql(src: str, id_col: str, features: list[str], k: int | None = None, seed: int = SEED,
               passes: int = MAX_ITER, init: str | None = None, group: str | None = None) -> str:
    """DuckDB CTEs stating a truncated-mean k-means fit over the rows of ``src``.

    Passes are unrolled: with integer centres a pass whose shift is at most
    0.1 moves nothing, so every later pass repeats it and ``c<passes>`` holds
    the final centres whether or not the fit stopped early.  Defines
    ``final_centers``, ``fit_passes`` (passes run and convergence per group)
    and ``assigned`` (each row's final cluster and squared distance).
    """
    gsel = f"{group}, " if group else ""
    f = features
    fl = ", ".join(f)
    out = [f"w AS MATERIALIZED (SELECT {gsel}{fl}, count(*) AS n, min({id_col}) AS min_id FROM {src} GROUP BY ALL)"]
    if init is None:
        part = f"PARTITION BY {group} " if group else ""
        out.append(
            f"c0 AS MATERIALIZED (SELECT * FROM (SELECT {gsel}(row_number() OVER ({part}ORDER BY "
            f"md5('{seed}:' || min_id::VARCHAR), min_id, {fl}) - 1)::INTEGER AS cluster_id, "
            + ", ".join(f"{x}::BIGINT AS {x}" for x in f)
            + f" FROM w) WHERE cluster_id < {k})")
    else:
        out.append(f"c0 AS MATERIALIZED ({init})")

    def on(a: str, b: str, key_a: str = "cluster_id", key_b: str = "cluster_id") -> str:
        cond = f"{a}.{key_a} = {b}.{key_b}"
        return cond + (f" AND {a}.{group} = {b}.{group}" if group else "")

    d2 = lambda a, b: " + ".join(f"({a}.{x} - {b}.{x}) * ({a}.{x} - {b}.{x})" for x in f)
    gcols = lambda a: f"{a}.{group}, " if group else ""
    wjoin = f"ON c.{group} = w.{group}" if group else "ON TRUE"
    shifts = []
    for i in range(1, passes + 1):
        out.append(
            f"a{i} AS (SELECT {gcols('w')}" + ", ".join(f"w.{x}" for x in f) + ", w.n, "
            f"arg_min(c.cluster_id, {{'d': {d2('w', 'c')}, 'c': c.cluster_id}}) AS cid "
            f"FROM w JOIN c{i - 1} c {wjoin} GROUP BY ALL)")
        out.append(
            f"s{i} AS (SELECT {gsel}cid, " + ", ".join(f"sum({x} * n) AS s_{x}" for x in f)
            + f", sum(n) AS size FROM a{i} GROUP BY ALL)")
        out.append(
            f"c{i} AS MATERIALIZED (SELECT {gcols('c')}c.cluster_id, "
            + ", ".join(f"CASE WHEN s.size > 0 THEN (s.s_{x} // s.size)::BIGINT ELSE c.{x} END AS {x}" for x in f)
            + f", coalesce(s.size, 0)::BIGINT AS size FROM c{i - 1} c LEFT JOIN s{i} s ON {on('c', 's', 'cluster_id', 'cid')})")
        shifts.append(
            f"SELECT {gcols('a')}{i} AS pass, sum(sqrt({d2('a', 'b')})) AS shift "
            f"FROM c{i} a JOIN c{i - 1} b ON {on('a', 'b')} GROUP BY ALL")
    out.append("shifts AS (" + " UNION ALL ".join(shifts) + ")")
    out.append(
        f"fit_passes AS (SELECT {gsel}coalesce(min(pass) FILTER (WHERE shift <= 0.1), {passes}) AS passes, "
        f"bool_or(shift <= 0.1) AS converged FROM shifts GROUP BY ALL)")
    out.append(f"final_centers AS (SELECT * FROM c{passes})")
    out.append(
        f"assigned AS (SELECT {gcols('p')}p.{id_col}, arg_min(c.cluster_id, {{'d': {d2('p', 'c')}, 'c': c.cluster_id}}) AS cluster_id, "
        f"min({d2('p', 'c')}) AS d2 FROM {src} p JOIN final_centers c "
        + (f"ON c.{group} = p.{group}" if group else "ON TRUE") + f" GROUP BY ALL)")
    return ",\n".join(out)


_FIT = f"{C.MEMBER_BASE_SQL},\n" + kmeans_sql("points", "shopper_id", FEATURES, K)
_LABELLED_FINAL = _FIT + """,
named AS (SELECT cluster_id, 'CLUSTER_' || (cluster_id + 1)::VARCHAR AS label, age, annual_income_k, spending_score FROM final_centers),
labelled_points AS (SELECT p.shopper_id, p.age, p.annual_income_k, p.spending_score, p.gender, a.cluster_id, a.d2, n.label
  FROM points p JOIN assigned a USING (shopper_id) JOIN named n USING (cluster_id))"""

DISTINCT_POINTS_SQL = C.MEMBER_BASE_SQL + """
SELECT age, annual_income_k, spending_score, count(*) AS n_points, min(shopper_id) AS min_shopper_id
FROM points GROUP BY ALL"""

SAMPLE_CENTERS_SQL = C.MEMBER_BASE_SQL + """,
firsts AS (SELECT min(shopper_id) AS shopper_id, age, annual_income_k, spending_score FROM points GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY md5('35:' || shopper_id::VARCHAR), shopper_id) - 1)::INTEGER AS cluster_id,
       shopper_id, age, annual_income_k, spending_score
FROM firsts ORDER BY md5('35:' || shopper_id::VARCHAR), shopper_id LIMIT 5"""

_PROTO_ASSIGN = C.MEMBER_BASE_SQL + ",\n" + C.PROTOTYPES_SQL + """,
dist AS (SELECT p.shopper_id, p.age, p.annual_income_k, p.spending_score, c.profile_id AS cluster_id,
  (p.age - c.age) * (p.age - c.age) + (p.annual_income_k - c.annual_income_k) * (p.annual_income_k - c.annual_income_k)
  + (p.spending_score - c.spending_score) * (p.spending_score - c.spending_score) AS d2
  FROM points p CROSS JOIN protos c),
assigned AS (SELECT shopper_id, age, annual_income_k, spending_score,
  arg_min(cluster_id, {'d': d2, 'c': cluster_id}) AS cluster_id, min(d2) AS d2 FROM dist GROUP BY ALL),
sums AS (SELECT cluster_id, sum(age)::BIGINT AS sum_age, sum(annual_income_k)::BIGINT AS sum_annual_income_k,
  sum(spending_score)::BIGINT AS sum_spending_score, count(*) AS size FROM assigned GROUP BY cluster_id),
updated AS (SELECT c.profile_id AS cluster_id,
  CASE WHEN s.size > 0 THEN s.sum_age // s.size ELSE c.age END AS age,
  CASE WHEN s.size > 0 THEN s.sum_annual_income_k // s.size ELSE c.annual_income_k END AS annual_income_k,
  CASE WHEN s.size > 0 THEN s.sum_spending_score // s.size ELSE c.spending_score END AS spending_score,
  coalesce(s.size, 0) AS size, c.age AS old_age, c.annual_income_k AS old_inc, c.spending_score AS old_score
  FROM protos c LEFT JOIN sums s ON s.cluster_id = c.profile_id)"""

CENTER_DISTANCES_SQL = _PROTO_ASSIGN + "\nSELECT shopper_id, cluster_id, sqrt(d2) AS distance FROM dist"
ASSIGN_CLUSTERS_SQL = _PROTO_ASSIGN + "\nSELECT shopper_id, cluster_id, sqrt(d2) AS distance FROM assigned"
CLUSTER_SUMS_SQL = _PROTO_ASSIGN + "\nSELECT * FROM sums"
UPDATE_CENTERS_SQL = _PROTO_ASSIGN + "\nSELECT cluster_id, age, annual_income_k, spending_score, size FROM updated"
CENTER_SHIFT_SQL = _PROTO_ASSIGN + """
SELECT sum(sqrt((age - old_age) * (age - old_age) + (annual_income_k - old_inc) * (annual_income_k - old_inc)
  + (spending_score - old_score) * (spending_score - old_score))) AS shift,
  count(*) FILTER (WHERE age <> old_age OR annual_income_k <> old_inc OR spending_score <> old_score) AS n_moved,
  sum(sqrt((age - old_age) * (age - old_age) + (annual_income_k - old_inc) * (annual_income_k - old_inc)
  + (spending_score - old_score) * (spending_score - old_score))) <= 0.1 AS converged
FROM updated"""

KMEANS_FIT_SQL = _FIT + "\nSELECT shopper_id, cluster_id, sqrt(d2) AS distance FROM assigned"
KMEANS_RESTART_SQL = KMEANS_FIT_SQL
CLUSTER_SIZES_SQL = _FIT + "\nSELECT cluster_id, count(*) AS size FROM assigned GROUP BY cluster_id"
LABEL_CLUSTERS_SQL = _LABELLED_FINAL + "\nSELECT cluster_id, label, age, annual_income_k, spending_score FROM named"
CLUSTER_REPORT_SQL = _LABELLED_FINAL + """
SELECT n.label, n.cluster_id, n.age, n.annual_income_k, n.spending_score, s.size
FROM named n JOIN (SELECT cluster_id, count(*) AS size FROM assigned GROUP BY cluster_id) s USING (cluster_id)
ORDER BY n.label"""
LABEL_POINTS_SQL = _LABELLED_FINAL + "\nSELECT shopper_id, age, annual_income_k, spending_score, label FROM labelled_points"
WITHIN_CLUSTER_COST_SQL = _FIT + """
SELECT cluster_id, count(*) AS size, sum(d2)::BIGINT AS cost FROM assigned GROUP BY ROLLUP (cluster_id)"""
CLUSTER_FEATURE_STATS_SQL = _LABELLED_FINAL + """
SELECT label, feature, count(*) AS n, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean,
  CASE WHEN count(*) > 1 THEN stddev_samp(v) END AS stddev
FROM (SELECT label, 'age' AS feature, age AS v FROM labelled_points
      UNION ALL SELECT label, 'annual_income_k', annual_income_k FROM labelled_points
      UNION ALL SELECT label, 'spending_score', spending_score FROM labelled_points)
GROUP BY label, feature"""
CLUSTER_GENDER_MIX_SQL = _LABELLED_FINAL + """,
g AS (SELECT label, CASE WHEN gender IS NULL THEN NULL
  WHEN lower(trim(gender)) IN ('female', 'f') THEN 'Female'
  WHEN lower(trim(gender)) IN ('male', 'm') THEN 'Male' ELSE 'Other' END AS gender FROM labelled_points)
SELECT label, gender, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY label) AS share
FROM g GROUP BY label, gender"""
SEGMENT_OUTLIERS_SQL = _FIT + """,
ranked AS (SELECT shopper_id, cluster_id, d2, row_number() OVER (PARTITION BY cluster_id ORDER BY d2) AS pos,
  count(*) OVER (PARTITION BY cluster_id) AS n FROM assigned),
thr AS (SELECT cluster_id, d2 AS t2 FROM ranked WHERE pos = (99 * n + 99) // 100)
SELECT a.shopper_id, a.cluster_id, sqrt(a.d2) AS distance, sqrt(t.t2) AS threshold
FROM assigned a JOIN thr t USING (cluster_id) WHERE a.d2 > t.t2"""

_PROFILE_INIT = """SELECT profile_id AS cluster_id, age::BIGINT AS age, annual_income_k::BIGINT AS annual_income_k,
  spending_score::BIGINT AS spending_score FROM segment_profiles WHERE active"""
_PROFILE_FIT = f"{C.MEMBER_BASE_SQL},\n" + kmeans_sql("points", "shopper_id", FEATURES, init=_PROFILE_INIT)
KMEANS_FROM_PROFILES_SQL = _PROFILE_FIT + """
SELECT a.shopper_id, a.cluster_id AS profile_id, sp.segment_name
FROM assigned a JOIN segment_profiles sp ON sp.profile_id = a.cluster_id"""
PROFILE_SEGMENT_REPORT_SQL = _PROFILE_FIT + """
SELECT c.cluster_id AS profile_id, sp.segment_name, c.age, c.annual_income_k, c.spending_score, c.size,
  c.size / (SELECT count(*) FROM points) AS share
FROM final_centers c JOIN segment_profiles sp ON sp.profile_id = c.cluster_id ORDER BY sp.segment_name"""
MALL_SEGMENT_SHARE_SQL = _PROFILE_FIT + """
SELECT p.mall_code, sp.segment_name, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY p.mall_code) AS share
FROM assigned a JOIN points p USING (shopper_id) JOIN segment_profiles sp ON sp.profile_id = a.cluster_id
GROUP BY p.mall_code, sp.segment_name"""


def silhouette_by_cluster(spark: SparkSession, folder: str) -> DataFrame:
    from segmint.operators.pairwise import silhouette
    _, _, assigned, _ = _final(spark, folder)
    return silhouette(assigned, FEATURES).select("cluster_id", "size", "silhouette")


def silhouette_by_cluster_at_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Exact silhouette of every segment on squared distances; the work is linear in the members."""
    from segmint.operators.pairwise import squared_silhouette
    points, result = fit_members(spark, folder)
    return squared_silhouette(result.assign(KM.weighted_points(points, FEATURES), keep=[*FEATURES, "_w"]), FEATURES, "_w")


def approx_silhouette(spark: SparkSession, folder: str, per_cluster: int = 2000) -> DataFrame:
    """Silhouette estimated against a seeded hash sample of each cluster.

    Every point is scored, but its mean distances are taken over a sample of
    about ``per_cluster`` points of each cluster rather than all of them, so
    the work grows linearly with the points.
    """
    from segmint.functions.hashing import hash_unit
    from segmint.operators.pairwise import silhouette
    _, _, assigned, _ = _final(spark, folder)
    sizes = {r["cluster_id"]: r["n"] for r in assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    rate = F.create_map(*[x for c, n in sizes.items() for x in (F.lit(c), F.lit(min(1.0, per_cluster / n)))])
    ref = assigned.where(hash_unit(7, "shopper_id") < F.element_at(rate, F.col("cluster_id")) * F.lit(2 ** 32))
    return silhouette(assigned, FEATURES, reference=ref).select("cluster_id", "size", "silhouette")


_SILHOUETTE_SQL = """,
lp AS (SELECT p.shopper_id, p.age, p.annual_income_k, p.spending_score, a.cluster_id FROM points p JOIN assigned a USING (shopper_id)),
wp AS (SELECT cluster_id, age, annual_income_k, spending_score, count(*) AS n FROM lp GROUP BY ALL),
sz AS (SELECT cluster_id, sum(n) AS n_c FROM wp GROUP BY cluster_id),
ds AS (SELECT p.cluster_id, p.age, p.annual_income_k, p.spending_score, p.n AS w, q.cluster_id AS to_c,
  sum(q.n * {root}((p.age - q.age) * (p.age - q.age) + (p.annual_income_k - q.annual_income_k) * (p.annual_income_k - q.annual_income_k)
    + (p.spending_score - q.spending_score) * (p.spending_score - q.spending_score))) AS s
  FROM wp p CROSS JOIN wp q GROUP BY ALL),
ab AS (SELECT d.cluster_id, d.age, d.annual_income_k, d.spending_score, d.w,
  max(CASE WHEN d.to_c = d.cluster_id THEN CASE WHEN z.n_c > 1 THEN d.s / (z.n_c - 1) END END) AS a,
  min(CASE WHEN d.to_c <> d.cluster_id THEN d.s / z.n_c END) AS b,
  max(CASE WHEN d.to_c = d.cluster_id THEN z.n_c END) AS n_own
  FROM ds d JOIN sz z ON z.cluster_id = d.to_c GROUP BY ALL),
sv AS (SELECT *, CASE WHEN n_own <= 1 OR a IS NULL OR b IS NULL THEN 0.0 WHEN a = 0 AND b = 0 THEN 0.0
  ELSE (b - a) / greatest(a, b) END AS s FROM ab)
SELECT cluster_id, sum(w)::BIGINT AS size, sum(s * w) / sum(w) AS silhouette FROM sv GROUP BY ROLLUP (cluster_id)"""

SILHOUETTE_BY_CLUSTER_SQL = _FIT + _SILHOUETTE_SQL.format(root="sqrt")
SILHOUETTE_BY_CLUSTER_AT_SCALE_SQL = _FIT + _SILHOUETTE_SQL.format(root="")


def _clusters_with_labels(spark: SparkSession, folder: str) -> DataFrame:
    _, _, assigned, _ = _final(spark, folder)
    lab = C.labelled(spark, folder).select("shopper_id", "label")
    return assigned.select("shopper_id", "cluster_id").join(lab, "shopper_id", "inner")


def cluster_label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    j = _clusters_with_labels(spark, folder)
    counts = j.groupBy("cluster_id", "label").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("cluster_id").agg(
        F.sum("n").alias("n_labelled"), F.max(F.struct("n", "label")).alias("_top"),
    ).select("cluster_id", "n_labelled", F.col("_top.label").alias("top_label"), F.col("_top.n").alias("n_top"),
             (F.col("_top.n") / F.col("n_labelled")).alias("purity"))


def adjusted_rand_index(spark: SparkSession, folder: str) -> DataFrame:
    from segmint.operators.metrics import adjusted_rand_index as ari
    return ari(_clusters_with_labels(spark, folder), "cluster_id", "label")


_CL_SQL = _FIT + ",\n" + C.LABELLED_SQL + """,
cl AS (SELECT a.cluster_id, l.label FROM assigned a JOIN labelled l USING (shopper_id)),
nij AS (SELECT cluster_id, label, count(*) AS n FROM cl GROUP BY ALL)"""
CLUSTER_LABEL_AGREEMENT_SQL = _CL_SQL + """
SELECT cluster_id, sum(n) AS n_labelled, arg_max(label, (n, label)) AS top_label, max(n) AS n_top, max(n) / sum(n) AS purity
FROM nij GROUP BY cluster_id"""
ADJUSTED_RAND_INDEX_SQL = _CL_SQL + """,
s AS (SELECT sum(n * (n - 1) / 2) AS S, sum(n) AS n FROM nij),
a AS (SELECT sum(x * (x - 1) / 2) AS A FROM (SELECT sum(n) AS x FROM nij GROUP BY cluster_id)),
b AS (SELECT sum(x * (x - 1) / 2) AS B FROM (SELECT sum(n) AS x FROM nij GROUP BY label)),
e AS (SELECT S, n, A, B, CASE WHEN n * (n - 1) / 2 <> 0 THEN A * B / (n * (n - 1) / 2) END AS E FROM s, a, b)
SELECT coalesce(n, 0)::BIGINT AS n, CASE WHEN (A + B) / 2 - E <> 0 THEN (S - E) / ((A + B) / 2 - E) END AS ari FROM e"""


def kmeans_per_mall(spark: SparkSession, folder: str) -> DataFrame:
    """K-means per mall, all malls fitted together by the grouped engine."""
    from segmint.operators import grouped_kmeans as G
    pts = C.points(spark, folder, extra=["mall_code"])
    init = G.grouped_initial_centers(pts, "mall_code", FEATURES, K, "shopper_id", SEED)
    centers, _ = G.fit_grouped(pts, init, "mall_code", FEATURES, TOL, MAX_ITER)
    return G.assign_grouped(pts, centers, "mall_code", FEATURES, ["mall_code", "shopper_id"]) \
        .select("mall_code", "shopper_id", "cluster_id", "distance")


KMEANS_PER_MALL_SQL = f"{C.MEMBER_BASE_SQL},\n" + kmeans_sql("points", "shopper_id", FEATURES, K, group="mall_code") + """,
ok AS (SELECT mall_code FROM c0 GROUP BY mall_code HAVING count(*) = 5)
SELECT a.mall_code, a.shopper_id, a.cluster_id, sqrt(a.d2) AS distance FROM assigned a JOIN ok USING (mall_code)"""


def _k_sweep_sql() -> str:
    init = """SELECT k, cluster_id, age, annual_income_k, spending_score FROM (
  SELECT (row_number() OVER (ORDER BY md5('35:' || min_id::VARCHAR), min_id) - 1)::INTEGER AS cluster_id,
    age::BIGINT AS age, annual_income_k::BIGINT AS annual_income_k, spending_score::BIGINT AS spending_score
  FROM (SELECT age, annual_income_k, spending_score, min(shopper_id) AS min_id FROM points GROUP BY ALL)) o
  JOIN (SELECT unnest(range(2, 11)) AS k) ks ON o.cluster_id < ks.k"""
    return f"{C.MEMBER_BASE_SQL},\n" + """kpoints AS (SELECT ks.k, p.* FROM points p CROSS JOIN (SELECT unnest(range(2, 11)) AS k) ks),
""" + kmeans_sql("kpoints", "shopper_id", FEATURES, init=init, group="k") + """
SELECT f.k::INTEGER AS k, sum(a.d2)::BIGINT AS cost, f.passes::INTEGER AS passes, f.converged,
  (SELECT count(*) FROM final_centers c WHERE c.k = f.k AND c.size > 0)::INTEGER AS n_nonempty
FROM fit_passes f JOIN assigned a USING (k) GROUP BY f.k, f.passes, f.converged"""


KMEANS_K_SWEEP_SQL = _k_sweep_sql()


FILES_PER_LABEL = 64


def export_segment_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the labelled points as CSV, one folder per label, and count lines per label.

    Files carry a header line; a rerun replaces the previous output.  The
    returned counts are read back from the written files.
    """
    _, _, assigned, named = _final(spark, folder)
    lp = L.label_points(assigned, named, ["shopper_id", *FEATURES])
    path = out or output_dir(spark, "export_segment_files", folder)
    # Many members share a label, so each label is written as several files.
    lp.repartition("label", F.pmod(F.xxhash64("shopper_id"), F.lit(FILES_PER_LABEL))).write.mode("overwrite").partitionBy("label").option("header", True).csv(path)
    back = spark.read.option("header", True).schema(
        "shopper_id bigint, age int, annual_income_k int, spending_score int, label string").csv(path)
    return back.groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"))


EXPORT_SEGMENT_FILES_SQL = _LABELLED_FINAL + "\nSELECT label, count(*) AS n_rows FROM labelled_points GROUP BY label"


def kmeans_parallel_init(spark: SparkSession, folder: str, k: int = K, rounds: int = 5,
                         oversample: float = 2.0, seed: int = SEED) -> DataFrame:
    """Scalable k-means++ seeding (k-means||) over the weighted distinct points.

    Start from the point first in the seeded hash order; in each round every
    point joins the candidates independently with probability
    ``min(1, l * w * d2 / cost)`` (``l = oversample * k``), decided by a
    seeded hash so the draw is repeatable.  Candidates (about ``l`` per round)
    are weighted by the points nearest to them and reduced to k centres by
    weighted k-means++ on that small set.  Returns the k centres.
    """
    import random

    from segmint.functions.hashing import hash_unit
    pts = C.points(spark, folder)
    weighted = KM.weighted_points(pts, FEATURES).withColumn(
        "_id", F.xxhash64(*FEATURES)).persist()
    try:
        first = weighted.orderBy(hash_unit(seed, "_id"), "_id").limit(1).collect()[0]
        cands = [tuple(int(first[f]) for f in FEATURES)]
        ell = oversample * k
        for r in range(rounds):
            centers = list(enumerate(cands))
            a = KM.assign(weighted, centers, FEATURES, keep=["_id", *FEATURES, "_w"])
            cost = a.agg(F.sum(F.col("d2") * F.col("_w"))).collect()[0][0] or 0
            if cost == 0:
                break
            p = F.least(F.lit(1.0), F.lit(ell) * F.col("_w") * F.col("d2") / F.lit(float(cost)))
            drawn = a.where(hash_unit(seed + 1 + r, "_id") < p * F.lit(2 ** 32)).select(*FEATURES).collect()
            cands.extend(tuple(int(x[f]) for f in FEATURES) for x in drawn)
            cands = list(dict.fromkeys(cands))
        centers = list(enumerate(cands))
        wts = {int(r["cluster_id"]): int(r["n"]) for r in
               KM.assign(weighted, centers, FEATURES, keep=["_w"]).groupBy("cluster_id")
               .agg(F.sum("_w").alias("n")).collect()}
    finally:
        weighted.unpersist()
    rng = random.Random(seed)
    pool = [(c, wts.get(i, 0)) for i, c in enumerate(cands) if wts.get(i, 0) > 0]
    chosen = [max(pool, key=lambda t: (t[1], t[0]))[0]]
    while len(chosen) < min(k, len(pool)):
        d2 = [(c, w * min(sum((a - b) ** 2 for a, b in zip(c, x)) for x in chosen)) for c, w in pool]
        total = sum(v for _, v in d2)
        if total == 0:
            break
        u, acc = rng.random() * total, 0.0
        for c, v in d2:
            acc += v
            if acc >= u and c not in chosen:
                chosen.append(c)
                break
    rows = [(i, *c) for i, c in enumerate(chosen)]
    return spark.createDataFrame(rows, "cluster_id int, age bigint, annual_income_k bigint, spending_score bigint")


def sampled_kmeans(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    """Fit centres on a seeded hash sample of the points, then size them on all points.

    The sample keeps about ``fraction`` of the points; the fit is the usual truncated-mean k-means
    from the hash-ordered initial centres of the sample.  Returns each
    centre with its size over every point.
    """
    from segmint.functions.hashing import hash_unit
    pts = C.points(spark, folder)
    sample = pts.where(hash_unit(11, "shopper_id") < F.lit(int(fraction * 2 ** 32)))
    init = KM.centers_from_df(KM.sample_centers(sample, K, SEED, "shopper_id", FEATURES), FEATURES)
    result = KM.fit(sample, init, FEATURES, "truncate", TOL, MAX_ITER)
    sizes = result.assign(pts, keep=["shopper_id"]).groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    centers = result.centers_df(spark).drop("size")
    return centers.join(sizes, "cluster_id", "left").fillna(0, ["size"]) \
        .select("cluster_id", *FEATURES, "size")
