"""Member table operators: current rows, valid points, quality profile, labels.

Per-member reductions use ``groupBy(...).agg(max(struct(...)))``: the
aggregate is combined map-side before the shuffle, so a hot key (the shared
walk-in house card) costs one partial row per partition, never one task
holding all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.functions.cleaning import VALID_RANGES, label_key, valid_features
from segmint.sources.tables import FEATURES, SHOPPER_COLUMNS


def latest_per_key(df: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    Rows equal in key and order must be equal, so the result is
    deterministic.  Expressed as a partial + final hash aggregate.
    """
    payload = [c for c in columns if c != key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in columns if c != key]) \
        .select(*columns)


def current_members(shoppers: DataFrame) -> DataFrame:
    """One row per shopper_id: the row with the greatest updated_at, values as stored."""
    return latest_per_key(shoppers.select(*SHOPPER_COLUMNS), "shopper_id", ["updated_at"], SHOPPER_COLUMNS)


def valid_points(members: DataFrame, id_col: str = "shopper_id", extra: list[str] | None = None) -> DataFrame:
    """Members whose three features are present and in range: id plus features."""
    cols = [id_col, *FEATURES, *(extra or [])]
    return members.where(valid_features()).select(*cols)


def distinct_points(points: DataFrame, features: list[str] = FEATURES, id_col: str = "shopper_id") -> DataFrame:
    """Weighted distinct points: count and least id per distinct feature tuple."""
    return points.groupBy(*features).agg(
        F.count(F.lit(1)).alias("n_points"), F.min(id_col).alias(f"min_{id_col}")
    )


def data_quality(shoppers: DataFrame) -> DataFrame:
    """Per-feature null, out-of-range, min and max over current rows, with row counts.

    Two aggregations: one over all rows and one over the current rows; the
    per-feature figures come out of a single pass and are unpivoted with
    ``stack``.
    """
    n_rows = shoppers.agg(F.count(F.lit(1)).alias("n_rows"))
    cur = current_members(shoppers)
    aggs = [F.count(F.lit(1)).alias("n_current")]
    for name, (lo, hi) in VALID_RANGES.items():
        c = F.col(name)
        aggs += [
            F.count_if(c.isNull()).alias(f"{name}__null"),
            F.count_if(c.isNotNull() & ~c.between(lo, hi)).alias(f"{name}__oor"),
            F.min(c).alias(f"{name}__min"),
            F.max(c).alias(f"{name}__max"),
        ]
    wide = cur.agg(*aggs).crossJoin(n_rows)
    stack_args = ", ".join(
        f"'{n}', `{n}__null`, `{n}__oor`, `{n}__min`, `{n}__max`" for n in VALID_RANGES
    )
    return wide.selectExpr(
        "n_rows", "n_current",
        f"stack({len(VALID_RANGES)}, {stack_args}) as (feature, n_null, n_out_of_range, min_value, max_value)",
    ).select("feature", "n_rows", "n_current", "n_null", "n_out_of_range", "min_value", "max_value")


def latest_labels(labels: DataFrame, profiles: DataFrame, key: str = "shopper_id") -> DataFrame:
    """The latest non-null analyst label of each ``key``, spelled as in the profile table.

    The name is trimmed and matched case-insensitively to any profile name;
    a latest label that matches no profile leaves the key unlabelled.
    The profile table is a handful of rows and is broadcast.
    """
    latest = latest_per_key(
        labels.where(F.col("segment_name").isNotNull()).select(key, "labelled_at", "segment_name"),
        key, ["labelled_at"], [key, "labelled_at", "segment_name"],
    )
    names = profiles.select(label_key("segment_name").alias("_k"), F.col("segment_name").alias("label"))
    return latest.join(F.broadcast(names), label_key(latest["segment_name"]) == F.col("_k"), "inner") \
        .select(key, "label")


def labelled_points(shoppers: DataFrame, labels: DataFrame, profiles: DataFrame) -> DataFrame:
    """Valid current points joined to each member's latest label: id, features, label."""
    points = valid_points(current_members(shoppers))
    return points.join(latest_labels(labels, profiles), "shopper_id", "inner") \
        .select("shopper_id", *FEATURES, "label")
