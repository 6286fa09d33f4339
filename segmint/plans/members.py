"""Member table jobs: current rows, quality, change feed merges, history and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.functions.cleaning import valid_features
from segmint.functions.geometry import nearest_center
from segmint.functions.timeutil import utc_instant, utc_month
from segmint.operators import changes as CH
from segmint.operators import members as M
from segmint.operators.sequence import next_value, previous_value
from segmint.plans import common as C
from segmint.plans import segments as S
from segmint.session import output_dir, work_dir
from segmint.streaming.sinks import read_sink
from segmint.sources.tables import FEATURES, SHOPPER_COLUMNS, read_table

AS_OF = "2026-01-01 00:00:00"


def _raw_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "profile_changes")


def _changes(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """The change feed with each change_id once, as first delivered.

    With ``columns``, only those (plus the id and arrival time) are read.
    """
    raw = _raw_changes(spark, folder)
    if columns is not None:
        raw = raw.select(*dict.fromkeys(["change_id", "ingest_time", *columns]))
    return CH.first_deliveries(raw)


def dedupe_shoppers(spark: SparkSession, folder: str) -> DataFrame:
    return C.current(spark, folder)


def shopper_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    return M.data_quality(C.shoppers(spark, folder))


def applied(spark: SparkSession, folder: str) -> DataFrame:
    return CH.apply_changes(C.current(spark, folder), _changes(spark, folder))


def apply_profile_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merged member table with the last change applied; a rerun replaces both with the same rows."""
    path = output_dir(spark, "apply_profile_changes", folder)
    applied(spark, folder).write.mode("overwrite").parquet(f"{path}/members")
    _raw_changes(spark, folder).agg(F.max("ingest_time").alias("applied_through")) \
        .write.mode("overwrite").parquet(f"{path}/progress")
    return spark.read.parquet(f"{path}/members")


def shopper_state_as_of(spark: SparkSession, folder: str, at: str = AS_OF) -> DataFrame:
    ts = utc_instant(at)
    return CH.state_as_of(C.shoppers(spark, folder), _changes(spark, folder), ts)


def requests_enriched_as_of(spark: SparkSession, folder: str) -> DataFrame:
    req = read_table(spark, folder, "scoring_requests").where(F.col("shopper_id").isNotNull()) \
        .select("request_id", "shopper_id", "requested_at").dropDuplicates(["request_id"])
    out = CH.as_of_states(req, C.shoppers(spark, folder), _changes(spark, folder))
    return out.select("request_id", "shopper_id", *CH.PROFILE, "state_time")


def _segment_of(df: DataFrame, protos, out: str = "segment_name", prefix: str = "") -> DataFrame:
    """Nearest active prototype's name for valid features, else null."""
    best = nearest_center([prefix + f for f in FEATURES], C.prototype_centers(protos))
    names = F.create_map(*[x for pid, name, _ in protos for x in (F.lit(pid), F.lit(name))])
    seg = F.when(valid_features(prefix), F.element_at(names, best.getField("cluster_id")))
    return df.withColumn(out, seg)


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    protos = C.prototypes(spark, folder)
    before = _segment_of(C.current(spark, folder), protos, "from_segment").select("shopper_id", "from_segment")
    after = _segment_of(applied(spark, folder), protos, "to_segment").select("shopper_id", "to_segment")
    j = before.join(after, "shopper_id", "full_outer")
    return j.where(F.col("from_segment").isNotNull() | F.col("to_segment").isNotNull()) \
        .groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("n"))


def score_with_saved_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Score the merged member table with the centres that ``kmeans_from_profiles`` saved.

    Only if it never ran on this folder is it run first.
    """
    path = output_dir(spark, "score_with_saved_centers", folder)
    saved = read_sink(spark, S.profile_model(spark, folder))
    if saved is None:
        S.kmeans_from_profiles(spark, folder)
        saved = spark.read.parquet(S.profile_model(spark, folder))
    model = saved.orderBy("profile_id").collect()
    centers = [(int(r["profile_id"]), tuple(int(r[f]) for f in FEATURES)) for r in model]
    name_map = F.create_map(*[x for r in model for x in (F.lit(int(r["profile_id"])), F.lit(r["segment_name"]))])
    members = applied(spark, folder).where(valid_features())
    best = nearest_center(FEATURES, centers)
    scores = members.select(
        "shopper_id", best.getField("cluster_id").alias("profile_id"),
        F.element_at(name_map, best.getField("cluster_id")).alias("segment_name"),
        F.sqrt(best.getField("d2").cast("double")).alias("distance"))
    scores.write.mode("overwrite").parquet(f"{path}/scores")
    return spark.read.parquet(f"{path}/scores")


def segment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 intervals of each member's prototype segment.

    States are the current row and every later change of a member; ordered
    steps (previous state, next interval start) use the bucketed helpers so
    the house card's long history is spread over many tasks.  Those steps read
    the states several times, so they are written once.
    """
    protos = C.prototypes(spark, folder)
    cur = C.current(spark, folder)
    chg = _changes(spark, folder, ["shopper_id", "op", "event_time", *FEATURES])
    later = CH.later_changes(chg, cur)
    states = cur.select("shopper_id", F.col("updated_at").alias("t"), F.lit(None).cast("bigint").alias("cid"),
                        F.lit(True).alias("live"), *FEATURES) \
        .unionByName(later.select("shopper_id", F.col("event_time").alias("t"), F.col("change_id").alias("cid"),
                                  (F.col("op") == "upsert").alias("live"), *FEATURES))
    path = work_dir(spark, "segment_history")
    _segment_of(states, protos, "seg").select(
        "shopper_id", "t", "cid", "live", F.when(F.col("live"), F.col("seg")).alias("seg")).write.parquet(path)
    states = spark.read.parquet(path)
    value = F.struct(F.col("live"), F.col("seg"))
    bucket = F.date_trunc("hour", F.col("t"))
    prev = previous_value(states, "shopper_id", bucket, ["t", "cid"], value, "_prev")
    starts = prev.where(F.col("_prev").isNull() | ~F.col("_prev.v").eqNullSafe(value))
    nxt = next_value(starts, "shopper_id", bucket, ["t", "cid"], F.col("t"), "valid_to")
    return nxt.where(F.col("live")).select(
        "shopper_id", F.col("seg").alias("segment_name"), F.col("t").alias("valid_from"), "valid_to")


def approx_active_members(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct changes and a HyperLogLog estimate of distinct members per (mall, month).

    The per-group HLL sketch (DataSketches, 2^16 buckets, about 0.4%
    relative error, exact while a group holds few members) is built with
    partial aggregation, so one busy mall never gathers its rows in one
    task; sketches can also be merged across months or malls later.
    """
    chg = _changes(spark, folder, ["shopper_id", "mall_code", "event_time"])
    month = utc_month("event_time")
    return chg.groupBy("mall_code", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.hll_sketch_estimate(F.hll_sketch_agg("shopper_id", 16)).alias("n_members_est"))


def approx_cluster_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    protos = C.prototypes(spark, folder)
    pts = _segment_of(C.points(spark, folder), protos)
    q = F.percentile_approx("annual_income_k", [0.25, 0.5, 0.75, 0.9], 10000)
    return pts.groupBy("segment_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "segment_name", "n", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])])


def segment_drift_monthly(spark: SparkSession, folder: str) -> DataFrame:
    protos = C.prototypes(spark, folder)
    chg = _changes(spark, folder, ["op", "event_time", *FEATURES]).where((F.col("op") == "upsert") & valid_features()) \
        .select("change_id", "event_time", *FEATURES)
    seg = _segment_of(chg, protos)
    counts = seg.groupBy(utc_month("event_time").alias("month"), "segment_name") \
        .agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("month")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(w))


_CHANGES_SQL = """dchg AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY ingest_time) AS _rn
  FROM profile_changes) WHERE _rn = 1)"""

_APPLY_SQL = """latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY shopper_id ORDER BY event_time DESC, change_id DESC) AS _rn
  FROM {changes}) WHERE _rn = 1),
{out} AS (
  SELECT coalesce(m.shopper_id, l.shopper_id) AS shopper_id,
    CASE WHEN l.shopper_id IS NOT NULL AND (m.shopper_id IS NULL OR l.event_time > m.updated_at) THEN l.gender ELSE m.gender END AS gender,
    CASE WHEN l.shopper_id IS NOT NULL AND (m.shopper_id IS NULL OR l.event_time > m.updated_at) THEN l.age ELSE m.age END AS age,
    CASE WHEN l.shopper_id IS NOT NULL AND (m.shopper_id IS NULL OR l.event_time > m.updated_at) THEN l.annual_income_k ELSE m.annual_income_k END AS annual_income_k,
    CASE WHEN l.shopper_id IS NOT NULL AND (m.shopper_id IS NULL OR l.event_time > m.updated_at) THEN l.spending_score ELSE m.spending_score END AS spending_score,
    CASE WHEN m.shopper_id IS NOT NULL THEN m.mall_code ELSE l.mall_code END AS mall_code,
    m.joined_on,
    CASE WHEN l.shopper_id IS NOT NULL AND (m.shopper_id IS NULL OR l.event_time > m.updated_at) THEN l.event_time ELSE m.updated_at END AS updated_at
  FROM {base} m FULL OUTER JOIN latest l ON m.shopper_id = l.shopper_id
  WHERE NOT (l.shopper_id IS NOT NULL AND (m.shopper_id IS NULL OR l.event_time > m.updated_at) AND l.op = 'delete'))"""

DEDUPE_SHOPPERS_SQL = f"WITH {C.CURRENT_MEMBERS_SQL}\nSELECT * FROM current"

SHOPPER_DATA_QUALITY_SQL = f"""WITH {C.CURRENT_MEMBERS_SQL},
f AS (SELECT 'age' AS feature, age AS v, 1 AS lo, 120 AS hi FROM current
  UNION ALL SELECT 'annual_income_k', annual_income_k, 1, 1000 FROM current
  UNION ALL SELECT 'spending_score', spending_score, 1, 100 FROM current)
SELECT feature, (SELECT count(*) FROM shoppers) AS n_rows, count(*) AS n_current,
  count(*) FILTER (WHERE v IS NULL) AS n_null,
  count(*) FILTER (WHERE v IS NOT NULL AND (v < lo OR v > hi)) AS n_out_of_range,
  min(v) AS min_value, max(v) AS max_value
FROM f GROUP BY feature"""

APPLY_PROFILE_CHANGES_SQL = f"WITH {C.CURRENT_MEMBERS_SQL},\n{_CHANGES_SQL},\n" + \
    _APPLY_SQL.format(changes="dchg", base="current", out="applied") + "\nSELECT * FROM applied"

SHOPPER_STATE_AS_OF_SQL = f"""WITH base AS (
  SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY shopper_id ORDER BY updated_at DESC) AS _rn
  FROM shoppers WHERE updated_at <= TIMESTAMPTZ '{AS_OF}+00') WHERE _rn = 1),
{_CHANGES_SQL},
chg AS (SELECT * FROM dchg WHERE event_time <= TIMESTAMPTZ '{AS_OF}+00'),
""" + _APPLY_SQL.format(changes="chg", base="base", out="applied") + "\nSELECT * FROM applied"

REQUESTS_ENRICHED_AS_OF_SQL = f"""WITH {_CHANGES_SQL},
req AS (SELECT DISTINCT request_id, shopper_id, requested_at FROM scoring_requests WHERE shopper_id IS NOT NULL),
b AS (SELECT r.request_id, arg_max(s, s.updated_at) AS s FROM req r JOIN shoppers s ON s.shopper_id = r.shopper_id AND s.updated_at <= r.requested_at GROUP BY r.request_id),
c AS (SELECT r.request_id, arg_max(p, (p.event_time, p.change_id)) AS c FROM req r JOIN dchg p ON p.shopper_id = r.shopper_id AND p.event_time <= r.requested_at GROUP BY r.request_id),
j AS (SELECT r.request_id, r.shopper_id, b.s, c.c,
  c.c IS NOT NULL AND (b.s IS NULL OR c.c.event_time > b.s.updated_at) AS applies FROM req r LEFT JOIN b USING (request_id) LEFT JOIN c USING (request_id))
SELECT request_id, shopper_id,
  CASE WHEN applies AND c.op = 'upsert' THEN c.gender WHEN NOT applies THEN s.gender END AS gender,
  CASE WHEN applies AND c.op = 'upsert' THEN c.age WHEN NOT applies THEN s.age END AS age,
  CASE WHEN applies AND c.op = 'upsert' THEN c.annual_income_k WHEN NOT applies THEN s.annual_income_k END AS annual_income_k,
  CASE WHEN applies AND c.op = 'upsert' THEN c.spending_score WHEN NOT applies THEN s.spending_score END AS spending_score,
  CASE WHEN applies AND c.op = 'upsert' THEN c.event_time WHEN NOT applies THEN s.updated_at END AS state_time
FROM j"""

_SEG_SQL = """(SELECT sp.segment_name FROM segment_profiles sp WHERE sp.active
   AND {p}age BETWEEN 1 AND 120 AND {p}annual_income_k BETWEEN 1 AND 1000 AND {p}spending_score BETWEEN 1 AND 100
   ORDER BY ({p}age - sp.age) * ({p}age - sp.age) + ({p}annual_income_k - sp.annual_income_k) * ({p}annual_income_k - sp.annual_income_k)
     + ({p}spending_score - sp.spending_score) * ({p}spending_score - sp.spending_score), sp.profile_id LIMIT 1)"""

SEGMENT_MIGRATION_SQL = f"WITH {C.CURRENT_MEMBERS_SQL},\n{_CHANGES_SQL},\n" + \
    _APPLY_SQL.format(changes="dchg", base="current", out="applied") + f""",
bf AS (SELECT shopper_id, {_SEG_SQL.format(p='current.')} AS from_segment FROM current),
af AS (SELECT shopper_id, {_SEG_SQL.format(p='applied.')} AS to_segment FROM applied)
SELECT from_segment, to_segment, count(*) AS n FROM bf FULL OUTER JOIN af USING (shopper_id)
WHERE from_segment IS NOT NULL OR to_segment IS NOT NULL GROUP BY ALL"""

SEGMENT_DRIFT_MONTHLY_SQL = f"""WITH {_CHANGES_SQL},
u AS (SELECT date_trunc('month', event_time AT TIME ZONE 'UTC')::DATE AS month, {_SEG_SQL.format(p='dchg.')} AS segment_name
  FROM dchg WHERE op = 'upsert'
  AND age BETWEEN 1 AND 120 AND annual_income_k BETWEEN 1 AND 1000 AND spending_score BETWEEN 1 AND 100),
c AS (SELECT month, segment_name, count(*) AS n FROM u GROUP BY month, segment_name)
SELECT month, segment_name, n, n / sum(n) OVER (PARTITION BY month) AS share FROM c"""

SEGMENT_HISTORY_SQL = f"""WITH {C.CURRENT_MEMBERS_SQL},
{_CHANGES_SQL},
states AS (
  SELECT shopper_id, updated_at AS t, NULL::BIGINT AS cid, true AS live, age, annual_income_k, spending_score FROM current
  UNION ALL
  SELECT d.shopper_id, d.event_time, d.change_id, d.op = 'upsert', d.age, d.annual_income_k, d.spending_score
  FROM dchg d LEFT JOIN current c USING (shopper_id) WHERE c.shopper_id IS NULL OR d.event_time > c.updated_at),
segs AS (SELECT *, CASE WHEN live THEN {_SEG_SQL.format(p='states.')} END AS seg FROM states),
marked AS (SELECT *, lag(live) OVER w AS plive, lag(seg) OVER w AS pseg, row_number() OVER w AS pos
  FROM segs WINDOW w AS (PARTITION BY shopper_id ORDER BY t, cid NULLS FIRST)),
starts AS (SELECT * FROM marked WHERE pos = 1 OR plive IS DISTINCT FROM live OR pseg IS DISTINCT FROM seg),
iv AS (SELECT *, lead(t) OVER (PARTITION BY shopper_id ORDER BY t, cid NULLS FIRST) AS valid_to FROM starts)
SELECT shopper_id, seg AS segment_name, t AS valid_from, valid_to FROM iv WHERE live"""

SCORE_WITH_SAVED_CENTERS_SQL = S._PROFILE_FIT + f""",
{_CHANGES_SQL},
""" + _APPLY_SQL.format(changes="dchg", base="current", out="applied") + """,
v AS (SELECT * FROM applied WHERE age BETWEEN 1 AND 120 AND annual_income_k BETWEEN 1 AND 1000 AND spending_score BETWEEN 1 AND 100),
d AS (SELECT v.shopper_id, c.cluster_id,
  (v.age - c.age) * (v.age - c.age) + (v.annual_income_k - c.annual_income_k) * (v.annual_income_k - c.annual_income_k)
  + (v.spending_score - c.spending_score) * (v.spending_score - c.spending_score) AS d2 FROM v CROSS JOIN final_centers c),
b AS (SELECT shopper_id, arg_min(cluster_id, (d2, cluster_id)) AS profile_id, min(d2) AS d2 FROM d GROUP BY shopper_id)
SELECT b.shopper_id, b.profile_id, sp.segment_name, sqrt(b.d2) AS distance
FROM b JOIN segment_profiles sp ON sp.profile_id = b.profile_id"""
