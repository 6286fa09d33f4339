"""Nearest-neighbour classification jobs over the analyst-labelled members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.functions.cleaning import valid_features
from segmint.operators import knn as N
from segmint.operators import members as M
from segmint.operators import metrics as MT
from segmint.operators.split import fold_of
from segmint.plans import common as C
from segmint.session import work_dir
from segmint.sources.tables import FEATURES, read_table

K_NEIGHBOURS = 3


def labelled_shoppers(spark: SparkSession, folder: str) -> DataFrame:
    return C.labelled(spark, folder)


def train_query_split(spark: SparkSession, folder: str) -> DataFrame:
    return C.labelled_split(spark, folder).select("shopper_id", "label", "split")


def _sides(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    split = C.labelled_split(spark, folder)
    train = split.where(F.col("split") == "train").drop("split")
    query = split.where(F.col("split") == "query").drop("split")
    return train, query


def candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    train, query = _sides(spark, folder)
    return N.candidate_pairs(query, train, FEATURES, "shopper_id", "shopper_id", "label")


def knn_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    train, query = _sides(spark, folder)
    return N.knn_join(query, train, K_NEIGHBOURS, FEATURES, "shopper_id", "shopper_id", "label")


def knn_votes(spark: SparkSession, folder: str) -> DataFrame:
    return N.votes(knn_neighbors(spark, folder))


def _predictions(spark: SparkSession, folder: str, rule: str) -> DataFrame:
    train, query = _sides(spark, folder)
    pred = N.predict(query, train, K_NEIGHBOURS, FEATURES, "shopper_id", "shopper_id", "label", rule)
    actual = query.select(F.col("shopper_id").alias("query_id"), F.col("label").alias("actual"), *FEATURES)
    return actual.join(pred, "query_id", "inner")


def knn_predict_majority(spark: SparkSession, folder: str) -> DataFrame:
    out = _predictions(spark, folder, "majority").select("query_id", "actual", "predicted")
    path = work_dir(spark, "knn_predict_majority")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def knn_predict_max_label(spark: SparkSession, folder: str) -> DataFrame:
    return _predictions(spark, folder, "max_label").select("query_id", "actual", "predicted")


def _matched(spark: SparkSession, folder: str) -> DataFrame:
    pred = _predictions(spark, folder, "majority")
    return pred.select(F.col("query_id").alias("shopper_id"), "actual", "predicted",
                       (F.col("actual") == F.col("predicted")).alias("correct"))


def dataset_counts(spark: SparkSession, folder: str) -> DataFrame:
    split = C.labelled_split(spark, folder)
    counts = split.agg(F.count_if(F.col("split") == "train").alias("n_training"),
                       F.count_if(F.col("split") == "query").alias("n_query"))
    n_pred = _predictions(spark, folder, "majority").agg(F.count(F.lit(1)).alias("n_predicted"))
    return counts.crossJoin(n_pred).select(
        "n_training", "n_query", (F.col("n_training") * F.col("n_query")).alias("n_pairs"), "n_predicted")


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    return MT.class_counts(_matched(spark, folder))


def match_predictions_by_id(spark: SparkSession, folder: str) -> DataFrame:
    return _matched(spark, folder)


def match_predictions_by_features(spark: SparkSession, folder: str) -> DataFrame:
    pred = _predictions(spark, folder, "majority")
    return MT.feature_match_rows(pred, FEATURES)


def class_precision(spark: SparkSession, folder: str) -> DataFrame:
    return MT.precision(_matched(spark, folder))


def class_recall(spark: SparkSession, folder: str) -> DataFrame:
    return MT.recall(_matched(spark, folder))


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return MT.accuracy(_matched(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return MT.confusion_matrix(_matched(spark, folder))


def class_f1(spark: SparkSession, folder: str) -> DataFrame:
    return MT.f1_table(_matched(spark, folder))


def knn_cross_validation(spark: SparkSession, folder: str, n_folds: int = 5) -> DataFrame:
    """Five-fold accuracy; all folds run in one job with the fold as a group key.

    Each labelled row is a query of its own fold and a training row of the
    other four; the grid join and the ranking are keyed by fold, so the five
    classifiers share every shuffle.
    """
    rows = C.labelled(spark, folder).withColumn("fold", fold_of("shopper_id", n_folds))
    query = rows
    folds = F.array(*[F.lit(i) for i in range(n_folds)])
    train = rows.withColumn("_f", F.explode(F.filter(folds, lambda f: f != F.col("fold")))) \
        .drop("fold").withColumnRenamed("_f", "fold")
    pred = N.predict(query, train, K_NEIGHBOURS, FEATURES, "shopper_id", "shopper_id", "label",
                     "majority", group=["fold"])
    joined = pred.join(rows.select("fold", F.col("shopper_id").alias("query_id"), "label"), ["fold", "query_id"])
    return joined.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_query"),
        F.count_if(F.col("predicted") == F.col("label")).alias("n_correct"),
    ).withColumn("accuracy", F.col("n_correct") / F.col("n_query"))


KS = (1, 3, 5, 7, 9, 11, 15)


def knn_k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy for several k from one neighbour search with the largest k."""
    train, query = _sides(spark, folder)
    t = train.select(F.col("shopper_id").alias("train_id"), *FEATURES, "label")
    q = query.select(F.col("shopper_id").alias("query_id"), *FEATURES, F.col("label").alias("actual"))
    per_tuple = N.knn_distinct(q.select(*FEATURES).distinct(), t, max(KS), FEATURES)
    ks = F.explode(F.array(*[F.lit(k) for k in KS])).alias("k")
    per_k = per_tuple.select("*", ks).where(F.col("rank") <= F.col("k"))
    key = ["k", *FEATURES]
    pred = N.predict_from_votes(N.votes(per_k, key), key, "majority")
    joined = q.join(pred, FEATURES, "inner")
    n_query = q.agg(F.count(F.lit(1)).alias("n_query"))
    acc = joined.groupBy("k").agg(F.count_if(F.col("predicted") == F.col("actual")).alias("n_correct"))
    all_k = spark.createDataFrame([(k,) for k in KS], "k int")
    return all_k.crossJoin(n_query).join(acc, "k", "left").select(
        "k", "n_query", F.coalesce("n_correct", F.lit(0)).cast("bigint").alias("n_correct"),
        F.try_divide(F.coalesce("n_correct", F.lit(0)), F.col("n_query")).cast("double").alias("accuracy"))


def scoring_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct scoring requests with valid features (retries repeat the whole row)."""
    req = read_table(spark, folder, "scoring_requests")
    return req.where(valid_features()).select("request_id", *FEATURES).dropDuplicates(["request_id"])


def knn_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    train = C.labelled(spark, folder)
    pred = N.predict(scoring_queries(spark, folder), train, K_NEIGHBOURS, FEATURES, "request_id",
                     "shopper_id", "label", "majority")
    out = pred.select(F.col("query_id").alias("request_id"), "predicted", "nearest_distance")
    path = work_dir(spark, "knn_score_requests")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def request_scoring_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How well scored requests agree with the segments that analysts gave them afterwards.

    One row per label, and one with a null label over all requests that have
    both a prediction and a judgement.
    """
    judged = M.latest_labels(read_table(spark, folder, "request_labels"), read_table(spark, folder, "segment_profiles"),
                             key="request_id")
    matched = knn_score_requests(spark, folder).join(judged.withColumnRenamed("label", "actual"), "request_id") \
        .withColumn("correct", F.col("actual") == F.col("predicted"))
    per = MT.per_class(matched)
    counts = ["n_actual", "n_predicted", "n_correct"]
    total = per.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    return per.unionByName(total.withColumn("label", F.lit(None).cast("string"))).select(
        "label", *counts,
        F.try_divide("n_correct", "n_predicted").cast("double").alias("precision"),
        F.try_divide("n_correct", "n_actual").cast("double").alias("recall"))


def approx_knn_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate scoring: neighbours searched in the 27 cells around the query's cell.

    The cell is the smallest one holding at least three training entries.
    Searching one ring of cells instead of the two that make the search
    exact visits about a fifth of the candidates, but may miss a closer
    neighbour just beyond the ring.  Every reported distance is a true
    distance to a training row, so it is never below the exact nearest one.
    """
    train = C.labelled(spark, folder)
    q = scoring_queries(spark, folder)
    per = N.knn_distinct(q.select(*FEATURES).distinct(),
                         train.select(F.col("shopper_id").alias("train_id"), *FEATURES, "label"),
                         K_NEIGHBOURS, FEATURES, reach=1)
    pred = N.predict_from_votes(N.votes(per, FEATURES), FEATURES, "majority")
    nearest = per.where(F.col("rank") == 1).select(*FEATURES, F.col("distance").alias("nearest_distance"))
    return q.join(pred.join(nearest, FEATURES), FEATURES).select("request_id", "predicted", "nearest_distance")


def lookalike_audience(spark: SparkSession, folder: str, size: int = 1000,
                       seed_label: str = "Premium Trendsetters") -> DataFrame:
    """The ``size`` unlabelled members nearest to any seed member (a top-k report)."""
    lab = C.labelled(spark, folder)
    seeds = lab.where(F.col("label") == seed_label)
    cands = C.points(spark, folder).join(lab.select("shopper_id"), "shopper_id", "left_anti")
    near = N.knn_join(cands, seeds, 1, FEATURES, "shopper_id", "shopper_id", "label")
    top = near.select(F.col("query_id").alias("shopper_id"), "distance", F.col("train_id").alias("nearest_seed")) \
        .orderBy("distance", "shopper_id").limit(size)
    rows = top.collect()
    data = [(i + 1, r["shopper_id"], r["distance"], r["nearest_seed"]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "rank int, shopper_id bigint, distance double, nearest_seed bigint")


_PAIRS_SQL = C.LABELLED_BASE_SQL + """,
pairs AS (SELECT q.shopper_id AS query_id, t.shopper_id AS train_id, t.label AS train_label,
  (q.age - t.age) * (q.age - t.age) + (q.annual_income_k - t.annual_income_k) * (q.annual_income_k - t.annual_income_k)
  + (q.spending_score - t.spending_score) * (q.spending_score - t.spending_score) AS d2
  FROM query q CROSS JOIN train t),
nb AS (SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY d2, train_id)::INTEGER AS rank,
  train_id, sqrt(d2) AS distance, train_label AS label FROM pairs QUALIFY rank <= 3),
votes AS (SELECT query_id, label, count(*) AS votes FROM nb GROUP BY query_id, label),
maj AS (SELECT query_id, arg_max(label, (votes, label)) AS predicted FROM votes GROUP BY query_id),
mx AS (SELECT query_id, max(label) AS predicted FROM nb GROUP BY query_id),
pred AS (SELECT q.shopper_id AS query_id, q.label AS actual, m.predicted, q.age, q.annual_income_k, q.spending_score
  FROM query q JOIN maj m ON m.query_id = q.shopper_id),
matched AS (SELECT query_id AS shopper_id, actual, predicted, actual = predicted AS correct FROM pred),
per_class AS (SELECT label, sum(a)::BIGINT AS n_actual, sum(p)::BIGINT AS n_predicted, sum(c)::BIGINT AS n_correct FROM (
  SELECT actual AS label, 1 AS a, 0 AS p, correct::INT AS c FROM matched
  UNION ALL SELECT predicted, 0, 1, 0 FROM matched) GROUP BY label)"""

LABELLED_SHOPPERS_SQL = C.LABELLED_BASE_SQL + "\nSELECT shopper_id, age, annual_income_k, spending_score, label FROM labelled"
TRAIN_QUERY_SPLIT_SQL = C.LABELLED_BASE_SQL + "\nSELECT shopper_id, label, split FROM split"
CANDIDATE_PAIRS_SQL = _PAIRS_SQL + "\nSELECT query_id, train_id, sqrt(d2) AS distance, train_label FROM pairs"
KNN_NEIGHBORS_SQL = _PAIRS_SQL + "\nSELECT * FROM nb"
KNN_VOTES_SQL = _PAIRS_SQL + "\nSELECT * FROM votes"
KNN_PREDICT_MAJORITY_SQL = _PAIRS_SQL + "\nSELECT query_id, actual, predicted FROM pred"
KNN_PREDICT_MAX_LABEL_SQL = _PAIRS_SQL + """
SELECT q.shopper_id AS query_id, q.label AS actual, m.predicted FROM query q JOIN mx m ON m.query_id = q.shopper_id"""
DATASET_COUNTS_SQL = _PAIRS_SQL + """
SELECT (SELECT count(*) FROM train) AS n_training, (SELECT count(*) FROM query) AS n_query,
  (SELECT count(*) FROM train) * (SELECT count(*) FROM query) AS n_pairs, (SELECT count(*) FROM pred) AS n_predicted"""
CLASS_COUNTS_SQL = _PAIRS_SQL + "\nSELECT label, n_actual, n_predicted FROM per_class"
MATCH_PREDICTIONS_BY_ID_SQL = _PAIRS_SQL + "\nSELECT * FROM matched"
MATCH_PREDICTIONS_BY_FEATURES_SQL = _PAIRS_SQL + """
SELECT a.age, a.annual_income_k, a.spending_score, a.actual, p.predicted, a.actual = p.predicted AS correct
FROM pred a JOIN pred p ON a.age = p.age AND a.annual_income_k = p.annual_income_k AND a.spending_score = p.spending_score"""
CLASS_PRECISION_SQL = _PAIRS_SQL + """
SELECT label, n_predicted, n_correct, CASE WHEN n_predicted > 0 THEN n_correct / n_predicted END AS precision
FROM per_class ORDER BY label"""
CLASS_RECALL_SQL = _PAIRS_SQL + """
SELECT label, n_actual, n_correct, CASE WHEN n_actual > 0 THEN n_correct / n_actual END AS recall
FROM per_class ORDER BY label"""
ACCURACY_SQL = _PAIRS_SQL + """
SELECT count(*) AS n_matched, count(*) FILTER (WHERE correct) AS n_correct,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE correct) / count(*) END AS accuracy FROM matched"""
CONFUSION_MATRIX_SQL = _PAIRS_SQL + "\nSELECT actual, predicted, count(*) AS n FROM matched GROUP BY ALL"
CLASS_F1_SQL = _PAIRS_SQL + """,
pr AS (SELECT label, CASE WHEN n_predicted > 0 THEN n_correct / n_predicted END AS precision,
  CASE WHEN n_actual > 0 THEN n_correct / n_actual END AS recall FROM per_class),
f AS (SELECT label, precision, recall, CASE WHEN precision IS NULL THEN NULL WHEN precision + recall = 0 THEN 0.0
  ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM pr)
SELECT * FROM f UNION ALL SELECT NULL, avg(precision), avg(recall), avg(f1) FROM f"""

_CV_SQL = C.MEMBER_BASE_SQL + ",\n" + C.LABELLED_SQL + """,
fl AS (SELECT *, (('0x' || substr(md5('20:' || shopper_id::VARCHAR), 1, 8))::BIGINT % 5)::INTEGER AS fold FROM labelled),
pairs AS (SELECT q.fold, q.shopper_id AS query_id, q.label AS actual, t.shopper_id AS train_id, t.label,
  (q.age - t.age) * (q.age - t.age) + (q.annual_income_k - t.annual_income_k) * (q.annual_income_k - t.annual_income_k)
  + (q.spending_score - t.spending_score) * (q.spending_score - t.spending_score) AS d2
  FROM fl q JOIN fl t ON t.fold <> q.fold),
nb AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY d2, train_id) <= 3),
v AS (SELECT fold, query_id, actual, label, count(*) AS votes FROM nb GROUP BY ALL),
p AS (SELECT fold, query_id, actual, arg_max(label, (votes, label)) AS predicted FROM v GROUP BY ALL)"""
KNN_CROSS_VALIDATION_SQL = _CV_SQL + """
SELECT fold, count(*) AS n_query, count(*) FILTER (WHERE predicted = actual) AS n_correct,
  count(*) FILTER (WHERE predicted = actual) / count(*) AS accuracy FROM p GROUP BY fold"""

KNN_K_SWEEP_SQL = C.LABELLED_BASE_SQL + """,
pairs AS (SELECT q.shopper_id AS query_id, q.label AS actual, t.shopper_id AS train_id, t.label,
  (q.age - t.age) * (q.age - t.age) + (q.annual_income_k - t.annual_income_k) * (q.annual_income_k - t.annual_income_k)
  + (q.spending_score - t.spending_score) * (q.spending_score - t.spending_score) AS d2
  FROM query q CROSS JOIN train t),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY d2, train_id) AS rk FROM pairs),
ks AS (SELECT unnest([1, 3, 5, 7, 9, 11, 15]) AS k),
v AS (SELECT k, query_id, actual, label, count(*) AS votes FROM ranked JOIN ks ON rk <= k GROUP BY ALL),
p AS (SELECT k, query_id, actual, arg_max(label, (votes, label)) AS predicted FROM v GROUP BY ALL),
nq AS (SELECT count(*) AS n_query FROM query)
SELECT ks.k::INTEGER AS k, nq.n_query, count(p.query_id) FILTER (WHERE p.predicted = p.actual) AS n_correct,
  CASE WHEN nq.n_query > 0 THEN count(p.query_id) FILTER (WHERE p.predicted = p.actual) / nq.n_query END AS accuracy
FROM ks CROSS JOIN nq LEFT JOIN p ON p.k = ks.k GROUP BY ks.k, nq.n_query"""

KNN_SCORE_REQUESTS_SQL = C.MEMBER_BASE_SQL + ",\n" + C.LABELLED_SQL + """,
req AS (SELECT DISTINCT request_id, age, annual_income_k, spending_score FROM scoring_requests
  WHERE age BETWEEN 1 AND 120 AND annual_income_k BETWEEN 1 AND 1000 AND spending_score BETWEEN 1 AND 100),
pairs AS (SELECT r.request_id, t.shopper_id AS train_id, t.label,
  (r.age - t.age) * (r.age - t.age) + (r.annual_income_k - t.annual_income_k) * (r.annual_income_k - t.annual_income_k)
  + (r.spending_score - t.spending_score) * (r.spending_score - t.spending_score) AS d2
  FROM req r CROSS JOIN labelled t),
nb AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY d2, train_id) AS rk FROM pairs QUALIFY rk <= 3),
v AS (SELECT request_id, label, count(*) AS votes FROM nb GROUP BY ALL)
SELECT v.request_id, arg_max(label, (votes, label)) AS predicted,
  (SELECT sqrt(d2) FROM nb WHERE nb.request_id = v.request_id AND rk = 1) AS nearest_distance
FROM v GROUP BY v.request_id"""

REQUEST_SCORING_ACCURACY_SQL = f"""WITH scored AS ({KNN_SCORE_REQUESTS_SQL}),
judged AS (SELECT request_id, arg_max(segment_name, labelled_at) AS name FROM request_labels
  WHERE segment_name IS NOT NULL GROUP BY request_id),
m AS (SELECT sp.segment_name AS actual, s.predicted FROM scored s JOIN judged j USING (request_id)
  JOIN segment_profiles sp ON lower(regexp_replace(j.name, '^\\s+|\\s+$', '', 'g')) = lower(sp.segment_name)),
c AS (SELECT label, sum(a)::BIGINT AS n_actual, sum(p)::BIGINT AS n_predicted, sum(c)::BIGINT AS n_correct FROM (
  SELECT actual AS label, 1 AS a, 0 AS p, (actual = predicted)::INT AS c FROM m
  UNION ALL SELECT predicted, 0, 1, 0 FROM m) GROUP BY label
  UNION ALL SELECT NULL, count(*), count(*), count(*) FILTER (WHERE actual = predicted) FROM m)
SELECT *, CASE WHEN n_predicted > 0 THEN n_correct / n_predicted END AS precision,
  CASE WHEN n_actual > 0 THEN n_correct / n_actual END AS recall FROM c"""

LOOKALIKE_AUDIENCE_SQL = C.MEMBER_BASE_SQL + ",\n" + C.LABELLED_SQL + """,
seeds AS (SELECT * FROM labelled WHERE label = 'Premium Trendsetters'),
cands AS (SELECT * FROM points WHERE shopper_id NOT IN (SELECT shopper_id FROM labelled)),
d AS (SELECT c.shopper_id, s.shopper_id AS seed_id,
  (c.age - s.age) * (c.age - s.age) + (c.annual_income_k - s.annual_income_k) * (c.annual_income_k - s.annual_income_k)
  + (c.spending_score - s.spending_score) * (c.spending_score - s.spending_score) AS d2 FROM cands c CROSS JOIN seeds s),
best AS (SELECT shopper_id, min(d2) AS d2, arg_min(seed_id, (d2, seed_id)) AS nearest_seed FROM d GROUP BY shopper_id)
SELECT row_number() OVER (ORDER BY d2, shopper_id)::INTEGER AS rank, shopper_id, sqrt(d2) AS distance, nearest_seed
FROM best ORDER BY d2, shopper_id LIMIT 1000"""
