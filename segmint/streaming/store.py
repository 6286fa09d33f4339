"""A member table kept current by merging change batches into touched buckets.

The table is Parquet partitioned by ``bucket = pmod(xxhash64(shopper_id), n)``.
A merge reads only the buckets its changes touch, decides per member which
version wins and rewrites exactly those buckets (dynamic partition
overwrite, staged first because a job may not overwrite what it reads).
A merge that breaks off while buckets are replaced is finished from its
staged rows by the next one.

Each row remembers the version that produced it: ``_t`` (event time or the
export's ``updated_at``), ``_cid`` (change id, null for an exported row),
``_deleted`` (a kept tombstone) and ``_base`` (whether the member came from
the export).  A change wins over a row when
``(event_time, change_id) > (_t, _cid)`` for a change-made row, or when
``event_time > _t`` for an exported one.  Merging the same changes again is
a no-op, and the result does not depend on how changes are divided into
batches or on their arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.operators.changes import PROFILE
from segmint.sources.tables import SHOPPER_COLUMNS
from segmint.operators.changes import first_deliveries
from segmint.streaming.sinks import overwrite_partitions, read_sink

N_BUCKETS = 64
STATE_COLUMNS = [*SHOPPER_COLUMNS, "_t", "_cid", "_deleted", "_base"]


def bucket_of(col: str = "shopper_id", n: int = N_BUCKETS):
    return F.pmod(F.xxhash64(col), F.lit(n)).cast("int")


class MemberStore:
    def __init__(self, spark: SparkSession, path: str, n_buckets: int = N_BUCKETS, derived: dict[str, Column] | None = None):
        """``derived`` columns are computed from a member's profile whenever it changes and kept in its row."""
        self.spark = spark
        self.path = path
        self.n = n_buckets
        self.derived = derived or {}

    @property
    def table(self) -> str:
        return f"{self.path}/state"

    def initialise(self, current: DataFrame) -> None:
        """Start from the current member rows (one per shopper)."""
        self._finish()
        if read_sink(self.spark, self.table) is not None:
            return
        rows = current.select(
            *SHOPPER_COLUMNS, F.col("updated_at").alias("_t"), F.lit(None).cast("bigint").alias("_cid"),
            F.lit(False).alias("_deleted"), F.lit(True).alias("_base"), bucket_of("shopper_id", self.n).alias("bucket"))
        rows.withColumns(self.derived).write.mode("overwrite").partitionBy("bucket").parquet(self.table)

    def state(self) -> DataFrame:
        return self.spark.read.parquet(self.table)

    def members(self) -> DataFrame:
        return self.state().where(~F.col("_deleted")).select(*SHOPPER_COLUMNS)

    def _note(self, tag: str | None) -> None:
        self.spark.createDataFrame([(tag,)], "tag string").write.mode("overwrite").parquet(f"{self.path}/replacing")

    def _finish(self) -> None:
        """Replace the buckets again whose replacement broke off."""
        noted = read_sink(self.spark, f"{self.path}/replacing", "tag string")
        for row in noted.where("tag is not null").collect() if noted is not None else []:
            self._replace(row.tag)

    def _replace(self, tag: str) -> None:
        staged = self.spark.read.parquet(f"{self.path}/stage/{tag}")
        overwrite_partitions(staged.select(*STATE_COLUMNS, *self.derived, "bucket"), self.table, "bucket")
        self._note(None)

    def merge(self, changes: DataFrame, tag: str) -> DataFrame:
        """Merge a batch of changes; returns the new rows of the touched members."""
        self._finish()
        # Known from the ids alone, before the changes are reduced.
        touched = [r[0] for r in changes.select(bucket_of("shopper_id", self.n).alias("bucket")).distinct().collect()]
        changes = first_deliveries(changes.select("change_id", "ingest_time", "shopper_id", "event_time", "op", *PROFILE, "mall_code"))
        payload = F.struct("event_time", "change_id", "op", *PROFILE, "mall_code")
        latest = changes.groupBy("shopper_id").agg(F.max(payload).alias("c")) \
            .withColumn("bucket", bucket_of("shopper_id", self.n))
        if not touched:
            return latest.limit(0)
        old = self.state().where(F.col("bucket").isin(touched))
        j = old.alias("s").join(latest.hint("merge").alias("l"), ["shopper_id", "bucket"], "full_outer")
        c, has = F.col("l.c"), F.col("s._t").isNotNull()
        beats = c.isNotNull() & (
            ~has
            | (F.col("s._cid").isNull() & (c.getField("event_time") > F.col("s._t")))
            | (F.col("s._cid").isNotNull() & (F.struct(c.getField("event_time"), c.getField("change_id"))
                                              > F.struct(F.col("s._t"), F.col("s._cid")))))
        upsert = c.getField("op") == "upsert"
        base = F.coalesce(F.col("s._base"), F.lit(False))
        new = j.select(
            "shopper_id", "bucket",
            *[F.when(beats & upsert, c.getField(p)).when(beats, F.col(f"s.{p}")).otherwise(F.col(f"s.{p}")).alias(p)
              for p in PROFILE],
            F.when(beats & ~base, c.getField("mall_code")).otherwise(F.col("s.mall_code")).alias("mall_code"),
            F.col("s.joined_on").alias("joined_on"),
            F.when(beats, c.getField("event_time")).otherwise(F.col("s.updated_at")).alias("updated_at"),
            F.when(beats, c.getField("event_time")).otherwise(F.col("s._t")).alias("_t"),
            F.when(beats, c.getField("change_id")).otherwise(F.col("s._cid")).alias("_cid"),
            F.when(beats, ~upsert).otherwise(F.col("s._deleted")).alias("_deleted"),
            base.alias("_base"),
            beats.alias("_changed"), *[F.col(f"s.{name}").alias(f"_old_{name}") for name in self.derived],
        ).withColumns({name: F.when(F.col("_changed"), value).otherwise(F.col(f"_old_{name}"))
                       for name, value in self.derived.items()})
        # A tombstone keeps the last live values of the member so that a later
        # upsert keeps its mall_code and joined_on, as the batch merge does.
        stage = f"{self.path}/stage/{tag}"
        new.write.mode("overwrite").parquet(stage)
        self._note(tag)
        self._replace(tag)
        return self.spark.read.parquet(stage).where(F.col("_changed")).select(*STATE_COLUMNS)
