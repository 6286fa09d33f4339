"""Segmentation of a folder of member CSV files.

The caller names the folder and, if they like, the segments: a table from exact
centre to name.  Plain text files have no line ids, so everything here rests on
the lines' content alone, and the result is the same however the lines are
ordered or dealt into files.

Points with equal features share their cluster and their neighbours.  After one
scan of the files, the job therefore works on the distinct feature tuples with the number of
points behind each, a table bounded by the feature space.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.operators import kmeans as KM
from segmint.operators import knn as N
from segmint.operators import labels as L
from segmint.operators.split import split_side
from segmint.session import output_dir
from segmint.sources import exports as X
from segmint.sources.tables import FEATURES


@dataclass
class SegmentedFiles:
    """Tables of a run: the segments with their scores, overall accuracy and the lines set aside."""

    report: DataFrame
    accuracy: DataFrame
    quarantine: DataFrame


def _predicted(query: DataFrame, train: DataFrame, neighbours: int) -> DataFrame:
    """Majority label of the nearest training points of every distinct query tuple.

    More than ``neighbours`` training points of one tuple can't matter, so at
    most that many stand for it.  Their ids sort by features, which
    settles equal distances.
    """
    copies = F.explode(F.sequence(F.lit(1), F.least("n_train", F.lit(neighbours)).cast("int")))
    train = train.withColumn("copy", copies).select(F.struct(*FEATURES, "copy").alias("train_id"), *FEATURES, "label")
    near = N.knn_distinct(query.select(*FEATURES), train, neighbours, FEATURES)
    return N.predict_from_votes(N.votes(near, FEATURES), FEATURES)


def segment_files(spark: SparkSession, path: str, names: DataFrame | None = None, k: int = 5, neighbours: int = 3,
                  seed: int = 35) -> SegmentedFiles:
    """Cluster the valid lines under ``path`` and score the neighbour classifier on them.

    ``names`` has the feature columns and ``label``: the name of each final
    centre.  A centre with members but without a name fails the job.
    Without ``names``, cluster ``c`` is called ``CLUSTER_<c + 1>``.

    The report has one row per segment with members: its centre and size over
    all points, and counts, precision and recall over the query points.
    Malformed lines are set aside in the quarantine table and never fail the job.
    """
    out = output_dir(spark, "segment_files", path)
    members, quarantine = X.ingest_exports(X.scan_text(spark, path), f"{out}/lines")
    tuples = members.groupBy(*FEATURES).agg(
        F.min("customer_id").alias("customer_id"), F.count(F.lit(1)).alias("_w"),
        F.count_if(split_side("customer_id") == "train").alias("n_train")).checkpoint(eager=True)
    init = KM.centers_from_df(KM.sample_centers(tuples, k, seed, "customer_id", FEATURES), FEATURES)
    fit = KM.fit_weighted(KM.compact_cache(tuples.select(*FEATURES, "_w")), init, FEATURES)
    assigned = fit.assign(tuples, keep=[*FEATURES, "_w", "n_train"])
    sizes = assigned.groupBy("cluster_id").agg(F.sum("_w").alias("size"))
    named = L.label_clusters(fit.centers_df(spark).drop("size").join(sizes, "cluster_id"), FEATURES, names).checkpoint(eager=True)
    points = L.label_points(assigned, named, [*FEATURES, "_w", "n_train"]).checkpoint(eager=True)
    query = points.where("_w > n_train").withColumn("n", F.col("_w") - F.col("n_train"))
    train = points.where("n_train > 0")
    matched = query.withColumn("predicted", F.lit(None).cast("string")) if train.isEmpty() else \
        query.join(_predicted(query, train, neighbours), FEATURES, "left")
    matched = matched.withColumn("correct", F.when(F.col("label") == F.col("predicted"), F.col("n")).otherwise(0)).checkpoint(eager=True)
    actual = matched.groupBy("label").agg(F.sum("n").alias("n_actual"), F.sum("correct").alias("n_correct"))
    predicted = matched.groupBy(F.col("predicted").alias("label")).agg(F.sum("n").alias("n_predicted"))
    report = (named.join(actual, "label", "left").join(predicted, "label", "left").fillna(0, ["n_actual", "n_predicted", "n_correct"])
              .select("label", *FEATURES, "size", "n_actual", "n_predicted", "n_correct",
                      F.try_divide("n_correct", "n_predicted").alias("precision"), F.try_divide("n_correct", "n_actual").alias("recall")))
    report.coalesce(1).write.mode("overwrite").parquet(f"{out}/report")
    total = matched.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_query"), F.coalesce(F.sum("correct"), F.lit(0)).alias("n_correct"))
    total.withColumn("accuracy", F.try_divide("n_correct", "n_query")).write.mode("overwrite").parquet(f"{out}/accuracy")
    return SegmentedFiles(spark.read.parquet(f"{out}/report").orderBy("label"), spark.read.parquet(f"{out}/accuracy"), quarantine)
