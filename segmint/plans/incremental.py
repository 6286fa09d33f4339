"""Incremental jobs: a segment score table kept current from the change feed."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.functions.cleaning import valid_features
from segmint.functions.geometry import nearest_center
from segmint.plans import common as C
from segmint.plans.members import _APPLY_SQL, _CHANGES_SQL
from segmint.session import output_dir
from segmint.sources.tables import FEATURES, read_table
from segmint.streaming.sinks import read_sink
from segmint.streaming.store import MemberStore


class SegmentScorer:
    """Members with their segment, updated run by run from new changes.

    Each run takes the changes that arrived after the last processed
    ``ingest_time`` (kept in a progress table) and merges them into the member
    store, which rescores only the members they touched.  The segment is part
    of the member's row, so one write updates both.  A run that broke off is
    simply repeated: changes that are in already change nothing.
    """

    def __init__(self, spark: SparkSession, path: str, protos):
        self.spark = spark
        self.path = path
        best = nearest_center(FEATURES, C.prototype_centers(protos)).getField("cluster_id")
        names = F.create_map(*[x for pid, name, _ in protos for x in (F.lit(pid), F.lit(name))])
        self.store = MemberStore(spark, f"{path}/members", derived={
            "segment": F.when(valid_features(), F.struct(best.alias("profile_id"), F.element_at(names, best).alias("segment_name")))})

    def initialise(self, current: DataFrame) -> None:
        self.store.initialise(current)

    def last_processed(self):
        progress = read_sink(self.spark, f"{self.path}/progress")
        return None if progress is None else progress.agg(F.max("through")).collect()[0][0]

    def run(self, changes: DataFrame, through) -> None:
        """Process changes with last_processed < ingest_time <= through."""
        last = self.last_processed()
        batch = changes.where(F.col("ingest_time") <= F.lit(through))
        if last is not None:
            batch = batch.where(F.col("ingest_time") > F.lit(last))
        self.store.merge(batch, "run_" + str(through).replace(" ", "T").replace(":", ""))
        self.spark.createDataFrame([(through,)], "through timestamp").write.mode("append") \
            .parquet(f"{self.path}/progress")

    def catch_up(self, changes: DataFrame, runs: int) -> None:
        """Process all changes that arrived since the last run, in ``runs`` runs of about equal size."""
        last = self.last_processed()
        new = changes if last is None else changes.where(F.col("ingest_time") > F.lit(last))
        end = new.agg(F.max("ingest_time")).first()[0]
        if end is None:
            return
        cuts = new.select(F.col("ingest_time").cast("double").alias("t")).approxQuantile("t", [i / runs for i in range(1, runs)], 0.001)
        for through in sorted({*map(dt.datetime.fromtimestamp, cuts), end}):
            self.run(new, through)

    def scores(self) -> DataFrame:
        return self.store.state().where("not _deleted and segment is not null").select("shopper_id", "segment.*")


def incremental_rescore(spark: SparkSession, folder: str, runs: int = 4) -> DataFrame:
    """Catch the score table up with the change feed, in ``runs`` runs.

    The table lasts: the next call takes only the changes that arrived since.
    It belongs to the member export and the prototypes that it started from, so
    other ones start a table of their own.
    """
    protos = C.prototypes(spark, folder)
    export = read_table(spark, folder, "shoppers").agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0]
    origin = hashlib.sha256(repr((export, protos)).encode()).hexdigest()[:16]
    scorer = SegmentScorer(spark, output_dir(spark, f"incremental_rescore/{origin}", folder), protos)
    scorer.initialise(C.current(spark, folder))
    scorer.catch_up(read_table(spark, folder, "profile_changes"), runs)
    return scorer.scores()


INCREMENTAL_RESCORE_SQL = f"WITH {C.CURRENT_MEMBERS_SQL},\n{_CHANGES_SQL},\n" + \
    _APPLY_SQL.format(changes="dchg", base="current", out="applied") + """,
v AS (SELECT * FROM applied WHERE age BETWEEN 1 AND 120 AND annual_income_k BETWEEN 1 AND 1000 AND spending_score BETWEEN 1 AND 100),
d AS (SELECT v.shopper_id, sp.profile_id, sp.segment_name,
  (v.age - sp.age) * (v.age - sp.age) + (v.annual_income_k - sp.annual_income_k) * (v.annual_income_k - sp.annual_income_k)
  + (v.spending_score - sp.spending_score) * (v.spending_score - sp.spending_score) AS d2
  FROM v JOIN segment_profiles sp ON sp.active)
SELECT shopper_id, arg_min(profile_id, (d2, profile_id)) AS profile_id, arg_min(segment_name, (d2, profile_id)) AS segment_name
FROM d GROUP BY shopper_id"""
