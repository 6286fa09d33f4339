"""Recency / balance / spend segmentation of order-placing customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.operators import kmeans as KM
from segmint.session import work_dir
from segmint.sources.tables import read_table

RFM_FEATURES = ["recency", "balance", "spend"]
REFERENCE_DAY = "2001-08-01"


def _round_half_away(x):
    return F.round(x, 0).cast("bigint")


def customer_points(spark: SparkSession, folder: str) -> DataFrame:
    """One integer point per customer with orders: recency, balance and spend.

    Money is converted to whole cents first so the sums do not depend on
    addition order.  Orders are pre-aggregated per customer before the join,
    so the join meets one row per customer on each side.  Null dates and
    prices are skipped; a customer left without one of the three drops out.
    """
    orders = read_table(spark, folder, "orders").select(
        "o_custkey", "o_orderdate", _round_half_away(F.col("o_totalprice") * 100).alias("_cents"))
    per_cust = orders.groupBy("o_custkey").agg(
        F.max("o_orderdate").alias("_last"), F.sum("_cents").alias("_spent"))
    cust = read_table(spark, folder, "customer").select("c_custkey", "c_acctbal")
    joined = cust.join(per_cust, cust["c_custkey"] == per_cust["o_custkey"], "inner")
    return joined.select(
        F.col("c_custkey").alias("id"),
        F.expr(f"datediff(DATE'{REFERENCE_DAY}', to_date(_last)) div 30").cast("bigint").alias("recency"),
        F.expr("(cast(round(c_acctbal * 100, 0) as bigint) + 100000) div 10000").alias("balance"),
        F.expr("_spent div 5000000").cast("bigint").alias("spend"),
    ).dropna()


def fit_rfm(spark: SparkSession, folder: str, k: int = 5) -> tuple[DataFrame, KM.KMeansResult]:
    pts = customer_points(spark, folder)
    init = KM.centers_from_df(KM.sample_centers(pts, k, 35, "id", RFM_FEATURES), RFM_FEATURES)
    return pts, KM.fit(pts, init, RFM_FEATURES, "truncate", 0.1, 100)


def rfm_segment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Five customer groups: integer centre and size; the pass log is saved beside it."""
    _, result = fit_rfm(spark, folder)
    path = work_dir(spark, "rfm_segment_report")
    result.passes_df(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/passes")
    return result.centers_df(spark).select("cluster_id", *RFM_FEATURES, "size")


def segment_purchase_profile(spark: SparkSession, folder: str) -> DataFrame:
    """What each customer group buys: revenue by product type, its share, and its lift over all customers.

    Purchases are summed by part before the part table is joined, so a
    best-selling part is one row per group there.  The sums are decimal, so
    they do not depend on addition order.
    """
    points, result = fit_rfm(spark, folder)
    groups = result.assign(points, keep=["id"]).select(F.col("id").alias("o_custkey"), "cluster_id")
    orders = read_table(spark, folder, "orders").select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey").join(groups, "o_custkey")
    by_part = (read_table(spark, folder, "lineitem").select("l_orderkey", "l_partkey", "l_extendedprice").join(orders, "l_orderkey")
               .groupBy("cluster_id", F.col("l_partkey").alias("p_partkey"))
               .agg(F.count(F.lit(1)).alias("n_lines"), F.sum(F.coalesce(F.col("l_extendedprice").cast("decimal(24,6)"), F.lit(0))).alias("revenue")))
    types = read_table(spark, folder, "part").select("p_partkey", "p_type")
    bought = (by_part.join(types, "p_partkey", "left").groupBy("cluster_id", "p_type")
              .agg(F.sum("n_lines").alias("n_lines"), F.sum("revenue").cast("double").alias("revenue")).checkpoint(eager=True))
    of_all = F.try_divide(F.sum("revenue").over(Window.partitionBy("p_type")), F.col("_all"))
    share = F.try_divide("revenue", F.sum("revenue").over(Window.partitionBy("cluster_id")))
    return (bought.crossJoin(bought.agg(F.sum("revenue").alias("_all")))
            .select("cluster_id", "p_type", "n_lines", "revenue", share.alias("share"), of_all.alias("_of_all"))
            .withColumn("lift", F.try_divide("share", "_of_all")).drop("_of_all"))


def _groups_sql() -> str:
    from segmint.plans.segments import kmeans_sql
    return """WITH sums AS (
  SELECT c_custkey AS id,
    (date_diff('day', max(o_orderdate)::DATE, DATE '2001-08-01') // 30)::BIGINT AS recency,
    ((round(c_acctbal * 100)::BIGINT + 100000) // 10000)::BIGINT AS balance,
    (sum(round(o_totalprice * 100)::BIGINT) // 5000000)::BIGINT AS spend
  FROM customer JOIN orders ON o_custkey = c_custkey GROUP BY c_custkey, c_acctbal),
pts AS (SELECT * FROM sums WHERE recency IS NOT NULL AND balance IS NOT NULL AND spend IS NOT NULL),
""" + kmeans_sql("pts", "id", RFM_FEATURES, 5)


RFM_SEGMENT_REPORT_SQL = _groups_sql() + "\nSELECT cluster_id, recency, balance, spend, size FROM final_centers"

SEGMENT_PURCHASE_PROFILE_SQL = _groups_sql() + """,
b AS (SELECT a.cluster_id, p_type, count(*) AS n_lines, sum(coalesce(l_extendedprice, 0)::DECIMAL(24, 6))::DOUBLE AS revenue
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN assigned a ON a.id = o_custkey
  LEFT JOIN part ON l_partkey = p_partkey GROUP BY ALL),
s AS (SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY cluster_id), 0) AS share,
  sum(revenue) OVER (PARTITION BY p_type) / nullif(sum(revenue) OVER (), 0) AS of_all FROM b)
SELECT cluster_id, p_type, n_lines, revenue, share, share / nullif(of_all, 0) AS lift FROM s"""
