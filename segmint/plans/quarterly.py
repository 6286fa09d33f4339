"""Refits of the named segments at regular dates, each starting where the last one ended.

Segments that are refitted from scratch change their meaning every time.  Here each
fit starts at the centres saved by the one before, so a segment keeps its
identity while it follows its members, and movements between dates can be counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.functions.cleaning import valid_features
from segmint.functions.timeutil import utc_instant
from segmint.operators import changes as CH
from segmint.operators import kmeans as KM
from segmint.plans import common as C
from segmint.plans.members import _APPLY_SQL, _CHANGES_SQL
from segmint.plans.segments import kmeans_sql
from segmint.session import output_dir
from segmint.sources.tables import FEATURES, read_table

QUARTERS = ("2025-04-01", "2025-07-01", "2025-10-01", "2026-01-01", "2026-04-01", "2026-07-01")


def saved_centres(spark: SparkSession, model: str) -> list[KM.Center]:
    return KM.centers_from_df(spark.read.parquet(model), FEATURES, "profile_id")


def refit(members: DataFrame, start: list[KM.Center], names: DataFrame, out: str) -> None:
    """Fit ``members`` from ``start``; write the named centres and every member's segment under ``out``."""
    spark = members.sparkSession
    fit = KM.fit(members, start, FEATURES)
    assigned = fit.assign(members, keep=["shopper_id"]).select("shopper_id", F.col("cluster_id").alias("profile_id"))
    assigned.write.mode("overwrite").parquet(f"{out}/members")
    centres = fit.centers_df(spark).drop("size").withColumnRenamed("cluster_id", "profile_id").join(names, "profile_id")
    centres.coalesce(1).write.mode("overwrite").parquet(f"{out}/centres")


def movements(before: DataFrame, after: DataFrame) -> DataFrame:
    """``profile_id, n_in, n_out``: members that joined and left each segment, from or to anywhere."""
    both = before.withColumnRenamed("profile_id", "was").join(after.withColumnRenamed("profile_id", "is"), "shopper_id", "full_outer")
    moves = both.where(~F.col("was").eqNullSafe(F.col("is"))).groupBy("was", "is").agg(F.count(F.lit(1)).alias("n"))
    sides = F.array(F.struct(F.col("is").alias("profile_id"), F.col("n").alias("n_in"), F.lit(0).cast("long").alias("n_out")),
                    F.struct(F.col("was").alias("profile_id"), F.lit(0).cast("long").alias("n_in"), F.col("n").alias("n_out")))
    return (moves.select(F.explode(sides).alias("s")).select("s.*").where("profile_id is not null")
            .groupBy("profile_id").agg(F.sum("n_in").alias("n_in"), F.sum("n_out").alias("n_out")))


def quarterly_segment_refit(spark: SparkSession, folder: str, dates: tuple[str, ...] = QUARTERS) -> DataFrame:
    """Centre, size, arrivals and departures of every named segment at each of ``dates``.

    The members at a date are those of the member table as it then stood, with
    all features valid.  At the first date nobody has moved yet, so both
    counts are null.  The centres of each date stay in a model table of their own.
    """
    protos = C.prototypes(spark, folder)
    names = C.prototype_names(spark, protos)
    changes = CH.first_deliveries(read_table(spark, folder, "profile_changes")).checkpoint(eager=True)
    shoppers, root = C.shoppers(spark, folder), output_dir(spark, "quarterly_segment_refit", folder)
    start, before, report = C.prototype_centers(protos), None, None
    for date in dates:
        out = f"{root}/{date}"
        state = CH.state_as_of(shoppers, changes, utc_instant(f"{date} 00:00:00")).where(valid_features())
        refit(state.select("shopper_id", *FEATURES), start, names, out)
        start, members = saved_centres(spark, f"{out}/centres"), spark.read.parquet(f"{out}/members")
        rows = (spark.read.parquet(f"{out}/centres")
                .join(members.groupBy("profile_id").agg(F.count(F.lit(1)).alias("size")), "profile_id", "left").fillna(0, ["size"]))
        if before is None:
            rows = rows.withColumn("n_in", F.lit(None).cast("long")).withColumn("n_out", F.lit(None).cast("long"))
        else:
            rows = rows.join(movements(before, members), "profile_id", "left").fillna(0, ["n_in", "n_out"])
        rows = rows.select(F.lit(dt.date.fromisoformat(date)).alias("as_of"), "profile_id", "segment_name", *FEATURES, "size", "n_in", "n_out")
        report, before = rows if report is None else report.unionByName(rows), members
    return report


def _refit_sql() -> str:
    """One nested fit per date; its rows are the final centres, and the members with their segments."""
    fits, start = [], f"SELECT profile_id AS cluster_id, {', '.join(f'{f}::BIGINT AS {f}' for f in FEATURES)} FROM segment_profiles WHERE active"
    for i, date in enumerate(QUARTERS):
        at = f"TIMESTAMPTZ '{date} 00:00:00+00'"
        fits.append(f"""f{i} AS MATERIALIZED (WITH base AS (
  SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY shopper_id ORDER BY updated_at DESC) AS _rn
  FROM shoppers WHERE updated_at <= {at}) WHERE _rn = 1),
chg AS (SELECT * FROM dchg WHERE event_time <= {at}),
{_APPLY_SQL.format(changes="chg", base="base", out="applied")},
points AS (SELECT shopper_id, age, annual_income_k, spending_score FROM applied
  WHERE age BETWEEN 1 AND 120 AND annual_income_k BETWEEN 1 AND 1000 AND spending_score BETWEEN 1 AND 100),
{kmeans_sql("points", "shopper_id", FEATURES, init=start, passes=60)}
SELECT NULL::BIGINT AS shopper_id, cluster_id, age, annual_income_k, spending_score FROM final_centers
UNION ALL SELECT shopper_id, cluster_id, NULL, NULL, NULL FROM assigned)""")
        start = f"SELECT cluster_id, age, annual_income_k, spending_score FROM f{i} WHERE shopper_id IS NULL"
    rows = []
    for i, date in enumerate(QUARTERS):
        def moved(a: str, b: str) -> str:
            return (f"(SELECT count(*) FROM f{a} x WHERE x.shopper_id IS NOT NULL AND x.cluster_id = c.cluster_id AND NOT EXISTS "
                    f"(SELECT 1 FROM f{b} y WHERE y.shopper_id = x.shopper_id AND y.cluster_id = x.cluster_id))") if i else "NULL::BIGINT"
        rows.append(f"""SELECT DATE '{date}' AS as_of, c.cluster_id AS profile_id, p.segment_name, c.age, c.annual_income_k, c.spending_score,
  (SELECT count(*) FROM f{i} x WHERE x.shopper_id IS NOT NULL AND x.cluster_id = c.cluster_id) AS size,
  {moved(i, i - 1)} AS n_in, {moved(i - 1, i)} AS n_out
FROM f{i} c JOIN segment_profiles p ON p.profile_id = c.cluster_id WHERE c.shopper_id IS NULL""")
    return f"WITH {_CHANGES_SQL},\n" + ",\n".join(fits) + "\n" + "\nUNION ALL ".join(rows)


QUARTERLY_SEGMENT_REFIT_SQL = _refit_sql()
