"""Repeatable training/query splits and folds.

Spark's ``randomSplit`` depends on partitioning and row order; here a row's
side depends on its id alone through the seeded MD5 hash, so a split is the
same on any cluster size and under any re-partitioning, and it is a
projection with no shuffle.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.functions.hashing import hash_unit


def split_side(id_col: str, weights: tuple[float, float] = (0.7, 0.2), seed: int = 20) -> Column:
    """'train' when ``u * den < num * 2^32`` for the normalised first weight, else 'query'.

    Weights are normalised (0.7 and 0.2 become 7/9 and 2/9) and no row is
    dropped.
    """
    a = Fraction(str(weights[0]))
    b = Fraction(str(weights[1]))
    share = a / (a + b)
    u = hash_unit(seed, id_col)
    return F.when(u * F.lit(share.denominator) < F.lit(share.numerator * 2**32), "train").otherwise("query")


def train_query_split(points: DataFrame, id_col: str, weights: tuple[float, float] = (0.7, 0.2),
                      seed: int = 20) -> DataFrame:
    """``points`` plus a ``split`` column."""
    return points.withColumn("split", split_side(id_col, weights, seed))


def fold_of(id_col: str, n_folds: int = 5, seed: int = 20) -> Column:
    """Fold number ``u mod n_folds`` from the seeded hash."""
    return F.pmod(hash_unit(seed, id_col), F.lit(n_folds)).cast("int")
