"""Real-valued mode: k-means and nearest-neighbour evaluation on embedding vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.functions.hashing import seeded_md5
from segmint.operators import kmeans as KM
from segmint.operators import knn as N
from segmint.operators import metrics as MT
from segmint.operators.split import split_side
from segmint.operators.vector_search import nearest_vectors
from segmint.sources.tables import read_table

DIM = 64


def vectors(spark: SparkSession, folder: str, dim: int = DIM) -> DataFrame:
    """Embedding rows with a full-length, null-free vector."""
    # The vector arithmetic costs far more than reading, so it is spread over all cores.
    e = read_table(spark, folder, "embeddings").repartition(spark.sparkContext.defaultParallelism)
    ok = F.col("embedding").isNotNull() & (F.size("embedding") == dim) & \
        ~F.exists("embedding", lambda x: x.isNull())
    return e.where(ok)


def _columns(df: DataFrame, dim: int) -> tuple[DataFrame, list[str]]:
    cols = [f"e{i}" for i in range(dim)]
    return df.select("vec_id", *[F.col("embedding")[i].cast("double").alias(c) for i, c in enumerate(cols)]), cols


def embedding_kmeans(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Exact-mean k-means on 64-dimensional vectors (K = 10, tolerance 1e-6).

    Initial centres follow the seeded hash rule over the lowest id of each
    distinct vector; passes run as vectorised NumPy inside Spark tasks.
    """
    v = vectors(spark, folder)
    firsts = v.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
    top = firsts.select("vec_id", "embedding", seeded_md5(35, "vec_id").alias("_h")).orderBy("_h", "vec_id").limit(k)
    rows = top.collect()
    if len(rows) < k:
        raise KM.TooFewPointsError(f"only {len(rows)} distinct vectors for {k} clusters")
    init = [(i, tuple(float(x) for x in r["embedding"])) for i, r in enumerate(rows)]
    result = KM.fit_dense(v, "embedding", init, 1e-6, 100)
    return KM.assign_dense(v, "embedding", result.centers, ["vec_id"])


def embedding_knn_eval(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Hold-out 3-NN evaluation with an exact search that rules out distant parts of the space."""
    v = vectors(spark, folder).where(F.col("label").isNotNull()) \
        .withColumn("split", split_side("vec_id"))
    train = v.where(F.col("split") == "train")
    query = v.where(F.col("split") == "query")
    nb = nearest_vectors(query, train, k, "embedding", "vec_id", "vec_id", "label")
    pred = N.predict_from_votes(N.votes(nb), ["query_id"], "majority")
    matched = query.select(F.col("vec_id").alias("query_id"), F.col("label").alias("actual")) \
        .join(pred, "query_id").withColumn("correct", F.col("actual") == F.col("predicted"))
    per = MT.per_class(matched)
    return per.select("label", "n_actual", "n_predicted", "n_correct",
                      F.try_divide(F.col("n_correct"), F.col("n_predicted")).cast("double").alias("precision"),
                      F.try_divide(F.col("n_correct"), F.col("n_actual")).cast("double").alias("recall"))


EMBEDDING_KNN_EVAL_SQL = """WITH v AS (SELECT vec_id, embedding, label FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 64 AND label IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL)) = 0),
sp AS (SELECT *, ('0x' || substr(md5('20:' || vec_id::VARCHAR), 1, 8))::BIGINT * 9 < 7 * 4294967296 AS is_train FROM v),
tr AS (SELECT * FROM sp WHERE is_train), qr AS (SELECT * FROM sp WHERE NOT is_train),
nb AS (SELECT q.vec_id AS qid, q.label AS actual, t.label FROM qr q CROSS JOIN tr t
  QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY list_distance(q.embedding::DOUBLE[], t.embedding::DOUBLE[]), t.vec_id) <= 3),
vo AS (SELECT qid, actual, label, count(*) AS votes FROM nb GROUP BY ALL),
m AS (SELECT qid, actual, arg_max(label, (votes, label)) AS predicted FROM vo GROUP BY qid, actual),
pc AS (SELECT label, sum(a)::BIGINT AS n_actual, sum(p)::BIGINT AS n_predicted, sum(c)::BIGINT AS n_correct FROM (
  SELECT actual AS label, 1 AS a, 0 AS p, (actual = predicted)::INT AS c FROM m
  UNION ALL SELECT predicted, 0, 1, 0 FROM m) GROUP BY label)
SELECT label, n_actual, n_predicted, n_correct,
  CASE WHEN n_predicted > 0 THEN n_correct / n_predicted END AS precision,
  CASE WHEN n_actual > 0 THEN n_correct / n_actual END AS recall FROM pc"""
