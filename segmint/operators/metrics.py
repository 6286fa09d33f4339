"""Evaluation tables for a classifier: counts, matches, precision, recall, F1.

Everything is a grouped aggregate over the match table, with one row per
class rather than a map on the driver.  Division uses ``try_divide`` so an
empty denominator gives null, never NaN or an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


MATCHES_PER_CHUNK = 100_000


def _both_labels(matched: DataFrame, correct: Column) -> DataFrame:
    """Each row once under its actual and once under its predicted label, from one pass over ``matched``."""
    sides = F.array(F.struct(F.col("actual").alias("label"), F.lit(1).alias("a"), F.lit(0).alias("p"), correct.alias("c")),
                    F.struct(F.col("predicted").alias("label"), F.lit(0).alias("a"), F.lit(1).alias("p"), F.lit(0).alias("c")))
    return matched.select(F.explode(sides).alias("side")).select("side.*")


def class_counts(matched: DataFrame) -> DataFrame:
    """Rows per actual and per predicted label (0 where none)."""
    return _both_labels(matched, F.lit(0)).groupBy("label").agg(
        F.sum("a").cast("bigint").alias("n_actual"), F.sum("p").cast("bigint").alias("n_predicted"))


def match_by_key(actual: DataFrame, predicted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join actual and predicted labels on ``keys`` and mark agreement."""
    return actual.join(predicted, list(keys), "inner").withColumn(
        "correct", F.col("actual") == F.col("predicted"))


def per_class(matched: DataFrame) -> DataFrame:
    """n_actual, n_predicted and n_correct per label occurring on either side."""
    return _both_labels(matched, F.col("correct").cast("int")).groupBy("label").agg(
        F.sum("a").cast("bigint").alias("n_actual"),
        F.sum("p").cast("bigint").alias("n_predicted"),
        F.sum("c").cast("bigint").alias("n_correct"),
    )


def precision(matched: DataFrame) -> DataFrame:
    pc = per_class(matched)
    return pc.select("label", "n_predicted", "n_correct",
                     F.try_divide(F.col("n_correct"), F.col("n_predicted")).cast("double").alias("precision")) \
        .orderBy("label")


def recall(matched: DataFrame) -> DataFrame:
    pc = per_class(matched)
    return pc.select("label", "n_actual", "n_correct",
                     F.try_divide(F.col("n_correct"), F.col("n_actual")).cast("double").alias("recall")) \
        .orderBy("label")


def precision_recall(matched: DataFrame) -> DataFrame:
    pc = per_class(matched)
    return pc.select(
        "label", "n_actual", "n_predicted", "n_correct",
        F.try_divide(F.col("n_correct"), F.col("n_predicted")).cast("double").alias("precision"),
        F.try_divide(F.col("n_correct"), F.col("n_actual")).cast("double").alias("recall"),
    ).orderBy("label")


def accuracy(matched: DataFrame) -> DataFrame:
    return matched.agg(
        F.count(F.lit(1)).alias("n_matched"), F.count_if("correct").alias("n_correct"),
    ).select("n_matched", "n_correct",
             F.try_divide(F.col("n_correct"), F.col("n_matched")).cast("double").alias("accuracy"))


def confusion_matrix(matched: DataFrame) -> DataFrame:
    return matched.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))


def f1_table(matched: DataFrame) -> DataFrame:
    """Per-label F1 plus a macro row (label null) of means over non-null values."""
    pr = precision_recall(matched).select("label", "precision", "recall")
    f1 = F.when(F.col("precision").isNull(), F.lit(None).cast("double")) \
        .when((F.col("precision") + F.col("recall")) == 0, F.lit(0.0)) \
        .otherwise(2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    per = pr.withColumn("f1", f1)
    macro = per.agg(F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
                    F.avg("f1").alias("f1")).select(F.lit(None).cast("string").alias("label"), "*")
    return per.unionByName(macro)


def feature_matches(query_rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Ordered pairs (a, p) of query rows with equal features: a's actual, p's predicted.

    The original evaluation matches on features, so m equal rows yield m*m
    pairs.  Rather than emitting the pairs per hot tuple in one task, the
    pair table is built from per-tuple label counts: for each tuple the
    (actual, predicted) combinations with multiplicity
    ``n_actual(label_a) * n_predicted(label_p)``.
    """
    f = list(features)
    a = query_rows.groupBy(*f, "actual").agg(F.count(F.lit(1)).alias("_na"))
    p = query_rows.groupBy(*f, "predicted").agg(F.count(F.lit(1)).alias("_np"))
    return a.join(p, f, "inner").withColumn("_m", F.col("_na") * F.col("_np"))


def feature_match_rows(query_rows: DataFrame, features: Sequence[str], chunk: int = MATCHES_PER_CHUNK) -> DataFrame:
    """One row per match.

    The matches of a large group are numbered in chunks, and the chunks are
    dealt over all tasks before their rows are written out, so neither one
    task nor one array holds a whole group.
    """
    spark = query_rows.sparkSession
    chunks = feature_matches(query_rows, features).withColumn("_at", F.explode(F.sequence(F.lit(0), F.col("_m") - 1, F.lit(chunk))))
    # A given number of partitions keeps the few small rows from being put together again.
    dealt = chunks.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *features, "actual", "predicted", "_at")
    out = dealt.withColumn("_i", F.explode(F.sequence(F.lit(1), F.least(F.lit(chunk), F.col("_m") - F.col("_at")))))
    return out.select(*features, "actual", "predicted", (F.col("actual") == F.col("predicted")).alias("correct"))


def feature_match_per_class(query_rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Reference-rule class table: counts per label and correct matched pairs, without expansion."""
    counts = class_counts(query_rows)
    combos = feature_matches(query_rows, features)
    correct = combos.where(F.col("actual") == F.col("predicted")).groupBy(F.col("actual").alias("label")) \
        .agg(F.sum("_m").cast("bigint").alias("n_correct"))
    return counts.join(correct, "label", "left").fillna(0, ["n_correct"])


def feature_match_accuracy(query_rows: DataFrame, features: Sequence[str]) -> DataFrame:
    combos = feature_matches(query_rows, features)
    return combos.agg(
        F.sum("_m").cast("bigint").alias("n_matched"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("_m")).otherwise(0)).cast("bigint").alias("n_correct"),
    ).select("n_matched", "n_correct",
             F.try_divide(F.col("n_correct"), F.col("n_matched")).cast("double").alias("accuracy"))


def adjusted_rand_index(pairs: DataFrame, a: str = "cluster_id", b: str = "label") -> DataFrame:
    """ARI between two labelings from the contingency table (no pair enumeration)."""
    def c2(x):
        return x * (x - 1) / 2

    nij = pairs.groupBy(a, b).agg(F.count(F.lit(1)).alias("_n"))
    s = nij.agg(F.sum(c2(F.col("_n").cast("double"))).alias("S"), F.sum("_n").alias("n"))
    ai = nij.groupBy(a).agg(F.sum("_n").alias("_a")).agg(F.sum(c2(F.col("_a").cast("double"))).alias("A"))
    bj = nij.groupBy(b).agg(F.sum("_n").alias("_b")).agg(F.sum(c2(F.col("_b").cast("double"))).alias("B"))
    t = s.crossJoin(ai).crossJoin(bj)
    e = F.try_divide(F.col("A") * F.col("B"), c2(F.col("n").cast("double")))
    t = t.withColumn("E", e)
    denom = (F.col("A") + F.col("B")) / 2 - F.col("E")
    ari = F.when(denom == 0, F.lit(None).cast("double")).otherwise((F.col("S") - F.col("E")) / denom)
    return t.select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), ari.alias("ari"))
