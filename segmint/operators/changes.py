"""Profile change feed: dedupe, merge into the member table, time travel, history.

Rules shared by every job here:

* A change's position is ``(event_time, change_id)``; arrival order and
  lateness never matter.  Redeliveries repeat a change_id with the same
  payload, so they collapse.
* For each member the latest change wins.  It applies only when its
  event_time is after the member row's ``updated_at``; a delete removes the
  member, an upsert replaces the four profile fields (nulls included) and
  ``updated_at``, keeping ``mall_code`` and ``joined_on``.  A change for an
  unknown member inserts it when it is an upsert.

The member-level reductions are ``max(struct(...))`` aggregates, combined
map-side, so the shared house card (a tenth of all changes) never lands in
one task.  Per-member ordered work (history, as-of lookups) is split into
time buckets: each (member, bucket) is ranked on its own and a small
per-bucket summary carries state across bucket borders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmint.sources.tables import SHOPPER_COLUMNS

PROFILE = ["gender", "age", "annual_income_k", "spending_score"]
CHANGE_PAYLOAD = ["op", *PROFILE, "mall_code"]


def first_deliveries(changes: DataFrame) -> DataFrame:
    """One row per change_id: its first delivery (least ingest_time), values as stored."""
    cols = [c for c in changes.columns if c not in ("change_id", "ingest_time")]
    best = F.min(F.struct("ingest_time", *cols)).alias("_b")
    return changes.groupBy("change_id").agg(best).select(
        "change_id", *[F.col(f"_b.{c}").alias(c) for c in cols], F.col("_b.ingest_time").alias("ingest_time"))


def latest_change(changes: DataFrame) -> DataFrame:
    """Per shopper the latest change by (event_time, change_id): ``shopper_id, c``."""
    payload = F.struct("event_time", "change_id", *CHANGE_PAYLOAD)
    return changes.groupBy("shopper_id").agg(F.max(payload).alias("c"))


def apply_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """The member table after the change feed (one row per surviving shopper).

    ``current`` has one row per shopper (``SHOPPER_COLUMNS``).  Both sides are
    keyed by shopper_id after their aggregates, so the full outer join
    meets one row per key on each side.
    """
    latest = latest_change(changes)
    j = current.alias("m").join(latest.alias("l"), "shopper_id", "full_outer")
    has_row = F.col("m.updated_at").isNotNull()
    c = F.col("l.c")
    applies = c.isNotNull() & (~has_row | (c.getField("event_time") > F.col("m.updated_at")))
    keep = has_row & ~applies
    upsert = applies & (c.getField("op") == "upsert")
    out = j.where(keep | upsert).select(
        "shopper_id",
        *[F.when(upsert, c.getField(p)).otherwise(F.col(f"m.{p}")).alias(p) for p in PROFILE],
        F.when(has_row, F.col("m.mall_code")).otherwise(c.getField("mall_code")).alias("mall_code"),
        F.col("m.joined_on").alias("joined_on"),
        F.when(upsert, c.getField("event_time")).otherwise(F.col("m.updated_at")).alias("updated_at"),
    )
    return out.select(*SHOPPER_COLUMNS)


def later_changes(changes: DataFrame, current: DataFrame) -> DataFrame:
    """The changes that came after their member's current row, and all changes of members without one.

    There may be very many members, so their rows are never broadcast.  Each
    has one row, so Spark can divide a hot member's changes over tasks by itself.
    """
    since = current.select("shopper_id", F.col("updated_at").alias("_since"))
    return changes.join(since.hint("merge"), "shopper_id", "left") \
        .where(F.col("_since").isNull() | (F.col("event_time") > F.col("_since"))).drop("_since")


def state_as_of(shoppers: DataFrame, changes: DataFrame, at: Column) -> DataFrame:
    """Member table as it stood at instant ``at`` (a timestamp literal)."""
    from segmint.operators.members import current_members
    base = current_members(shoppers.where(F.col("updated_at") <= at))
    return apply_changes(base, changes.where(F.col("event_time") <= at))


def _bucket(ts: Column, unit: str) -> Column:
    return F.date_trunc(unit, ts)


def as_of_states(requests: DataFrame, shoppers: DataFrame, changes: DataFrame, unit: str = "hour") -> DataFrame:
    """Member state at each request's ``requested_at``.

    ``requests``: ``request_id, shopper_id, requested_at``.  Returns
    ``request_id, shopper_id``, the state's profile fields and
    ``state_time`` (all null when the member had no live state then).

    The state at T needs the latest member row and the latest change at or
    before T.  Each is found in two bounded steps: a running max inside each
    (member, time bucket), where requests are merged with the events of the
    same bucket; and, for earlier buckets, a running max over the small
    per-(member, bucket) summary.  A member with a very long history is thus
    spread over many tasks instead of one.
    """
    rows = shoppers.select(
        "shopper_id", F.col("updated_at").alias("t"), F.lit(None).cast("bigint").alias("cid"),
        F.lit("base").alias("op"), *PROFILE)
    chg = changes.select(
        "shopper_id", F.col("event_time").alias("t"), F.col("change_id").alias("cid"), "op", *PROFILE)
    req = requests.select("request_id", "shopper_id", F.col("requested_at").alias("T")) \
        .withColumn("_b", _bucket(F.col("T"), unit))
    base = _latest_at(req, rows, unit).withColumnRenamed("_state", "_base")
    last = _latest_at(req, chg, unit).withColumnRenamed("_state", "_chg")
    r = req.select("request_id", "shopper_id").join(base, "request_id", "left").join(last, "request_id", "left")
    b, c = F.col("_base"), F.col("_chg")
    applies = c.isNotNull() & (b.isNull() | (c.getField("t") > b.getField("t")))
    upsert = applies & (c.getField("op") == "upsert")
    live_base = ~applies & b.isNotNull()
    return r.select(
        "request_id", "shopper_id",
        *[F.when(upsert, c.getField(p)).when(live_base, b.getField(p)).alias(p) for p in PROFILE],
        F.when(upsert, c.getField("t")).when(live_base, b.getField("t")).alias("state_time"),
    )


def _latest_at(req: DataFrame, events: DataFrame, unit: str) -> DataFrame:
    """For each request, the greatest event ``(t, cid, ...)`` of its member with ``t <= T``."""
    order = F.struct("t", "cid", *PROFILE, "op")
    ev = events.select("shopper_id", _bucket(F.col("t"), unit).alias("_b"), F.col("t").alias("_t"),
                       order.alias("_e"))
    etype = ev.schema["_e"].dataType
    # Same bucket: requests and events in one sequence; at equal times the
    # event sorts first, so an event at exactly T counts.
    seq = ev.select("shopper_id", "_b", "_t", F.lit(0).alias("_r"), F.lit(None).cast("bigint").alias("request_id"), "_e") \
        .unionByName(req.select("shopper_id", "_b", F.col("T").alias("_t"), F.lit(1).alias("_r"), "request_id",
                                F.lit(None).cast(etype).alias("_e")))
    wb = Window.partitionBy("shopper_id", "_b").orderBy("_t", "_r").rowsBetween(Window.unboundedPreceding, 0)
    inside = seq.withColumn("_in", F.max("_e").over(wb)).where(F.col("_r") == 1).select("request_id", "_in")
    # Earlier buckets: one summary row per (member, bucket) with events and a
    # marker per (member, bucket) with requests; markers sort before the
    # summary of their own bucket, so the running max over preceding rows is
    # the latest event of strictly earlier buckets.
    summ = ev.groupBy("shopper_id", "_b").agg(F.max("_e").alias("_e")).withColumn("_k", F.lit(1))
    marks = req.select("shopper_id", "_b").distinct().withColumn("_e", F.lit(None).cast(etype)).withColumn("_k", F.lit(0))
    wp = Window.partitionBy("shopper_id").orderBy("_b", "_k").rowsBetween(Window.unboundedPreceding, -1)
    carry = summ.unionByName(marks).withColumn("_carry", F.max("_e").over(wp)).where(F.col("_k") == 0) \
        .select("shopper_id", "_b", "_carry")
    per_req = req.select("request_id", "shopper_id", "_b").join(carry, ["shopper_id", "_b"], "left") \
        .join(inside, "request_id", "left")
    return per_req.select("request_id", F.greatest(F.col("_in"), F.col("_carry")).alias("_state"))
