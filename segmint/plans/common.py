"""Shared inputs of the jobs: current members, valid points, prototypes, labelled set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.operators import members as M
from segmint.operators.split import train_query_split
from segmint.sources.tables import FEATURES, read_table

MAX_PROTOTYPES = 1000


def shoppers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shoppers")


def current(spark: SparkSession, folder: str) -> DataFrame:
    return M.current_members(shoppers(spark, folder))


def points(spark: SparkSession, folder: str, extra: list[str] | None = None) -> DataFrame:
    """Valid current member points: shopper_id and the three features."""
    return M.valid_points(current(spark, folder), extra=extra)


def prototypes(spark: SparkSession, folder: str) -> list[tuple[int, str, tuple[int, int, int]]]:
    """Active segment prototypes ``(profile_id, segment_name, centre)``, ordered by id.

    The prototype table is analyst-defined and tiny; its size is checked
    before it is brought to the driver and inlined into expressions.
    """
    df = read_table(spark, folder, "segment_profiles").where(F.col("active"))
    rows = df.select("profile_id", "segment_name", *FEATURES).orderBy("profile_id").limit(MAX_PROTOTYPES + 1).collect()
    if len(rows) > MAX_PROTOTYPES:
        raise ValueError("too many segment prototypes to inline")
    return [(int(r["profile_id"]), r["segment_name"], tuple(int(r[f]) for f in FEATURES)) for r in rows]


def prototype_centers(protos) -> list[tuple[int, tuple]]:
    return [(pid, c) for pid, _, c in protos]


def prototype_names(spark: SparkSession, protos) -> DataFrame:
    return spark.createDataFrame([(pid, name) for pid, name, _ in protos], "profile_id int, segment_name string")


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Valid current points with each member's latest analyst label."""
    return M.labelled_points(
        shoppers(spark, folder), read_table(spark, folder, "analyst_labels"),
        read_table(spark, folder, "segment_profiles"))


def labelled_split(spark: SparkSession, folder: str) -> DataFrame:
    return train_query_split(labelled(spark, folder), "shopper_id")


# SQL (DuckDB dialect) stating the shared inputs, used to check the jobs.
CURRENT_MEMBERS_SQL = """current AS (
  SELECT shopper_id, gender, age, annual_income_k, spending_score, mall_code, joined_on, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY shopper_id ORDER BY updated_at DESC) AS _rn FROM shoppers)
  WHERE _rn = 1)"""

VALID_POINTS_SQL = """points AS (
  SELECT shopper_id, age, annual_income_k, spending_score, gender, mall_code FROM current
  WHERE age BETWEEN 1 AND 120 AND annual_income_k BETWEEN 1 AND 1000 AND spending_score BETWEEN 1 AND 100)"""

LABELLED_SQL = """latest_label AS (
  SELECT shopper_id, segment_name FROM (
    SELECT *, row_number() OVER (PARTITION BY shopper_id ORDER BY labelled_at DESC) AS _rn
    FROM analyst_labels WHERE segment_name IS NOT NULL) WHERE _rn = 1),
labelled AS (
  SELECT p.shopper_id, p.age, p.annual_income_k, p.spending_score, sp.segment_name AS label
  FROM points p JOIN latest_label l USING (shopper_id)
  JOIN segment_profiles sp
    ON lower(regexp_replace(l.segment_name, '^\\s+|\\s+$', '', 'g')) = lower(sp.segment_name))"""

SPLIT_SQL = """split AS (
  SELECT *, CASE WHEN ('0x' || substr(md5('20:' || shopper_id::VARCHAR), 1, 8))::BIGINT * 9 < 7 * 4294967296
                 THEN 'train' ELSE 'query' END AS split
  FROM labelled),
train AS (SELECT * FROM split WHERE split = 'train'),
query AS (SELECT * FROM split WHERE split = 'query')"""

PROTOTYPES_SQL = """protos AS (
  SELECT profile_id, segment_name, age::BIGINT AS age, annual_income_k::BIGINT AS annual_income_k,
         spending_score::BIGINT AS spending_score
  FROM segment_profiles WHERE active)"""

MEMBER_BASE_SQL = f"WITH {CURRENT_MEMBERS_SQL},\n{VALID_POINTS_SQL}"
LABELLED_BASE_SQL = f"{MEMBER_BASE_SQL},\n{LABELLED_SQL},\n{SPLIT_SQL}"
