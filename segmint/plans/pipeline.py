"""The whole segmentation job: exports in, cluster report and classifier scores out.

1. Parse the member CSV export lines; malformed lines go to quarantine.
2. Cluster the parsed points (one per valid line) into K segments with
   truncated-mean k-means and name them ``CLUSTER_<c + 1>``.
3. Split the labelled points into training and query sets by seeded hash.
4. Predict each query point from its 3 nearest training points.
5. Report per-segment counts, precision and recall, dataset counts and
   accuracy.

Two rule sets are offered.  The default uses a majority vote and matches
predictions to actual labels by line id.  ``reference_rules=True`` follows
the original job: the greatest neighbour label wins, predictions are
matched on equal features (m equal points give m * m matches, so precision
and recall can exceed 1), and only segments with a correct match are kept.

Note that the "actual" labels come from the clustering itself, so the
scores measure agreement with the clustering, not with ground truth.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.operators import kmeans as KM
from segmint.operators import knn as N
from segmint.operators import labels as L
from segmint.operators import metrics as MT
from segmint.operators.split import train_query_split
from segmint.session import work_dir
from segmint.sources import exports as X
from segmint.sources.tables import FEATURES, read_table


@dataclass
class RunOutputs:
    scores: DataFrame
    report: DataFrame
    predictions: DataFrame
    counts: DataFrame
    accuracy: DataFrame
    quarantine: DataFrame


def run_segmentation(lines: DataFrame, out: str, k: int = 5, neighbours: int = 3,
                     reference_rules: bool = False) -> RunOutputs:
    spark = lines.sparkSession
    members, quarantine = X.ingest_exports(lines, f"{out}/ingest")
    pts = members.select(F.col("line_id"), *FEATURES)
    init = KM.centers_from_df(KM.sample_centers(pts, k, 35, "line_id", FEATURES), FEATURES)
    result = KM.fit(pts, init, FEATURES, "truncate", 0.1, 100)
    named = L.label_clusters(result.centers_df(spark), FEATURES)
    assigned = result.assign(pts, keep=["line_id", *FEATURES])
    sizes = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    L.cluster_report(named, sizes, FEATURES).write.mode("overwrite").parquet(f"{out}/cluster_report")
    labelled = L.label_points(assigned, named, ["line_id", *FEATURES])
    split = train_query_split(labelled, "line_id").checkpoint(eager=True)
    train = split.where(F.col("split") == "train")
    query = split.where(F.col("split") == "query")
    rule = "max_label" if reference_rules else "majority"
    pred = N.predict(query, train, neighbours, FEATURES, "line_id", "line_id", "label", rule)
    preds = query.select(F.col("line_id"), F.col("label").alias("actual"), *FEATURES) \
        .join(pred.select(F.col("query_id").alias("line_id"), "predicted"), "line_id")
    preds.select("line_id", "actual", "predicted").write.mode("overwrite").parquet(f"{out}/predictions")
    preds = spark.read.parquet(f"{out}/predictions").join(
        query.select("line_id", *FEATURES), "line_id")
    counts = split.agg(F.count_if(F.col("split") == "train").alias("n_training"),
                       F.count_if(F.col("split") == "query").alias("n_query")) \
        .crossJoin(preds.agg(F.count(F.lit(1)).alias("n_predicted"))) \
        .select("n_training", "n_query", (F.col("n_training") * F.col("n_query")).alias("n_pairs"), "n_predicted")
    counts.write.mode("overwrite").parquet(f"{out}/counts")
    if reference_rules:
        per = MT.feature_match_per_class(preds, FEATURES).where(F.col("n_correct") > 0)
        acc = MT.feature_match_accuracy(preds, FEATURES)
    else:
        matched = preds.withColumn("correct", F.col("actual") == F.col("predicted"))
        per = MT.per_class(matched)
        acc = MT.accuracy(matched)
    acc.write.mode("overwrite").parquet(f"{out}/accuracy")
    scores = per.select(
        "label", "n_actual", "n_predicted", "n_correct",
        F.try_divide(F.col("n_correct"), F.col("n_predicted")).cast("double").alias("precision"),
        F.try_divide(F.col("n_correct"), F.col("n_actual")).cast("double").alias("recall"),
    )
    return RunOutputs(scores, spark.read.parquet(f"{out}/cluster_report"), spark.read.parquet(f"{out}/predictions"),
                      spark.read.parquet(f"{out}/counts"), spark.read.parquet(f"{out}/accuracy"), quarantine)


def segmentation_run(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "export_lines")
    return run_segmentation(lines, work_dir(spark, "segmentation_run")).scores.orderBy("label")


def segmentation_run_reference_rules(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "export_lines")
    return run_segmentation(lines, work_dir(spark, "segmentation_run_reference_rules"),
                            reference_rules=True).scores.orderBy("label")


def _run_sql(reference_rules: bool) -> str:
    from segmint.plans.exports import CLASSIFIED_SQL
    from segmint.plans.segments import kmeans_sql

    vote = "max(label)" if reference_rules else "arg_max(label, (votes, label))"
    base = CLASSIFIED_SQL + """,
pts AS (SELECT line_id, age, annual_income_k, spending_score FROM classified WHERE ok),
""" + kmeans_sql("pts", "line_id", FEATURES, 5) + """,
lab AS (SELECT p.line_id, p.age, p.annual_income_k, p.spending_score, 'CLUSTER_' || (a.cluster_id + 1)::VARCHAR AS label
  FROM pts p JOIN assigned a USING (line_id)),
sp AS (SELECT *, ('0x' || substr(md5('20:' || line_id::VARCHAR), 1, 8))::BIGINT * 9 < 7 * 4294967296 AS is_train FROM lab),
tr AS (SELECT * FROM sp WHERE is_train), qr AS (SELECT * FROM sp WHERE NOT is_train),
nb AS (SELECT q.line_id AS qid, t.line_id AS tid, t.label FROM qr q CROSS JOIN tr t
  QUALIFY row_number() OVER (PARTITION BY q.line_id ORDER BY (q.age - t.age) * (q.age - t.age)
    + (q.annual_income_k - t.annual_income_k) * (q.annual_income_k - t.annual_income_k)
    + (q.spending_score - t.spending_score) * (q.spending_score - t.spending_score), t.line_id) <= 3),
v AS (SELECT qid, label, count(*) AS votes FROM nb GROUP BY ALL),
pr AS (SELECT qid, """ + vote + """ AS predicted FROM v GROUP BY qid),
m AS (SELECT q.line_id, q.age, q.annual_income_k, q.spending_score, q.label AS actual, pr.predicted
  FROM qr q JOIN pr ON pr.qid = q.line_id)"""
    if not reference_rules:
        return base + """,
pc AS (SELECT label, sum(a)::BIGINT AS n_actual, sum(p)::BIGINT AS n_predicted, sum(c)::BIGINT AS n_correct FROM (
  SELECT actual AS label, 1 AS a, 0 AS p, (actual = predicted)::INT AS c FROM m
  UNION ALL SELECT predicted, 0, 1, 0 FROM m) GROUP BY label)
SELECT label, n_actual, n_predicted, n_correct,
  CASE WHEN n_predicted > 0 THEN n_correct / n_predicted END AS precision,
  CASE WHEN n_actual > 0 THEN n_correct / n_actual END AS recall FROM pc ORDER BY label"""
    return base + """,
cnt AS (SELECT label, sum(a)::BIGINT AS n_actual, sum(p)::BIGINT AS n_predicted FROM (
  SELECT actual AS label, 1 AS a, 0 AS p FROM m UNION ALL SELECT predicted, 0, 1 FROM m) GROUP BY label),
cor AS (SELECT a.actual AS label, count(*) AS n_correct FROM m a JOIN m p ON a.age = p.age
  AND a.annual_income_k = p.annual_income_k AND a.spending_score = p.spending_score
  WHERE a.actual = p.predicted GROUP BY a.actual)
SELECT label, n_actual, n_predicted, n_correct, n_correct / n_predicted AS precision, n_correct / n_actual AS recall
FROM cnt JOIN cor USING (label) WHERE n_correct > 0 ORDER BY label"""


SEGMENTATION_RUN_SQL = _run_sql(False)
SEGMENTATION_RUN_REFERENCE_RULES_SQL = _run_sql(True)
