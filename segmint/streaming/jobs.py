"""Structured Streaming jobs over landing folders of Parquet files.

Each job reads its input with ``readStream`` (one file per micro-batch by
default, so arrival order is kept).  Spark's keyed state remembers which ids have
been delivered, so a repeat is dropped however late it comes, and it keeps the
open event-time windows.  Most jobs process every micro-batch in
``foreachBatch`` and write it to a folder of its own, with progress in a
checkpoint folder.  Stopping a job and starting it again with the same
checkpoint resumes after the last committed batch; a replayed batch adds
nothing twice.  ``run`` drives a job over whatever has landed
(``availableNow``) and returns when it is all processed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.functions.cleaning import valid_features
from segmint.functions.geometry import nearest_center
from segmint.functions.timeutil import utc_date, utc_month
from segmint.operators import knn as N
from segmint.sources import exports as X
from segmint.sources.tables import FEATURES
from segmint.streaming.sinks import overwrite_partitions, read_sink, write_batch
from segmint.streaming.store import MemberStore

LATE_AFTER = "INTERVAL 24 HOURS"
# A change that is at most a day late arrives within two calendar days of its event day.
ON_TIME_DAYS = 2
# Keeps the state on the executors' disks; the number of remembered ids grows with the stream.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_landing(spark: SparkSession, path: str, schema, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def once_per_key(stream: DataFrame, key: str, order: str) -> DataFrame:
    """Each ``key`` once over the whole life of the stream: its first delivery, by ``order``.

    Repeats inside a micro-batch are settled first, in the task that holds
    all rows of the key; keys of earlier batches are known from the stream's state.
    """
    def first(batches):
        found = list(batches)
        if found:
            rows = pa.Table.from_batches(found).sort_by(order)
            yield from rows.take(pa.array(np.unique(rows[key].to_numpy(), return_index=True)[1])).combine_chunks().to_batches()

    return stream.repartition(F.col(key)).mapInArrow(first, stream.schema).dropDuplicates([key])


def _start(writer, checkpoint: str) -> None:
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything that has landed, batch by batch, then return."""
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    _start(stream.writeStream.foreachBatch(handler), checkpoint)


# --- member exports ---------------------------------------------------------

def export_ingest_handler(out: str) -> Callable[[DataFrame, int], None]:
    """Parse each batch of export lines into members and quarantine.

    Parsing is stateless, so a batch writes its own folder (replaced when
    the batch is replayed).
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = X.classify_lines(batch).where(F.col("kind").isin("valid", "invalid"))
        classified.write.mode("overwrite").partitionBy("kind").parquet(f"{out}/batches/batch_id={batch_id}")
    return handle


def export_members(spark: SparkSession, out: str) -> DataFrame:
    stored = read_sink(spark, f"{out}/batches")
    return X.valid_members(stored)


def export_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return X.quarantined(read_sink(spark, f"{out}/batches"))


# --- change feed ------------------------------------------------------------

def change_dedupe_handler(out: str) -> Callable[[DataFrame, int], None]:
    """Store the changes of a stream that holds each once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("ingest_month", utc_month("ingest_time")), f"{out}/clean", batch_id, "ingest_month")
    return handle


def clean_changes(spark: SparkSession, out: str) -> DataFrame:
    return read_sink(spark, f"{out}/clean").drop("run", "ingest_month")


def late_changes_handler(out: str) -> Callable[[DataFrame, int], None]:
    """Per batch of new changes: store them, set late ones aside, refresh the touched event days.

    An on-time change of day D arrives by D + 2, so the on-time figures of D
    are recomputed from three ingest days of the clean table; late changes
    are counted from the side table, partitioned by event day.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = write_batch(batch.withColumn("ingest_month", utc_month("ingest_time")), f"{out}/clean", batch_id, "ingest_month")
        if fresh is None:
            return
        fresh = fresh.withColumn("event_day", utc_date("event_time"))
        late = F.col("ingest_time") > F.col("event_time") + F.expr(LATE_AFTER)
        write_batch(fresh.where(late).drop("ingest_month").withColumn("event_month", F.trunc("event_day", "month")),
                    f"{out}/late", batch_id, "event_month")
        days = [r[0] for r in fresh.select("event_day").distinct().collect()]
        clean = read_sink(batch.sparkSession, f"{out}/clean").withColumn("event_day", utc_date("event_time"))
        lo, hi = min(days), max(days)
        hi_day = F.date_add(F.lit(hi), ON_TIME_DAYS)
        on_time = clean.where(F.col("ingest_month").between(F.trunc(F.lit(lo), "month"), F.trunc(hi_day, "month"))
                              & utc_date("ingest_time").between(F.lit(lo), hi_day)
                              & F.col("event_day").isin(days) & ~late)
        stats = on_time.groupBy("event_day").agg(
            F.count(F.lit(1)).alias("n_on_time"), F.count_if(F.col("op") == "delete").alias("n_deletes"),
            F.count_distinct("shopper_id").alias("n_shoppers"))
        months = sorted({d.replace(day=1) for d in days})
        aside = read_sink(batch.sparkSession, f"{out}/late")
        lates = (fresh.limit(0) if aside is None else aside.where(F.col("event_month").isin(months) & F.col("event_day").isin(days))) \
            .groupBy("event_day").agg(F.count(F.lit(1)).alias("n_late"))
        touched = batch.sparkSession.createDataFrame([(d,) for d in days], "event_day date")
        result = touched.join(stats, "event_day", "left").join(lates, "event_day", "left").select(
            "event_day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ("n_on_time", "n_late", "n_deletes", "n_shoppers")],
            F.trunc("event_day", "month").alias("month"))
        _merge_days(result, f"{out}/daily", months, batch_id)
    return handle


def _merge_days(result: DataFrame, path: str, months: list, batch_id: int) -> None:
    """Replace the touched days inside their month partitions."""
    spark = result.sparkSession
    old = read_sink(spark, path)
    if old is not None:
        kept = old.where(F.col("month").isin(months)).join(result.select("event_day"), "event_day", "left_anti")
        result = kept.select(*result.columns).unionByName(result)
    stage = f"{path}_stage/batch_{batch_id}"
    result.write.mode("overwrite").parquet(stage)
    overwrite_partitions(spark.read.parquet(stage), path, "month")


def daily_late_counts(spark: SparkSession, out: str) -> DataFrame:
    return read_sink(spark, f"{out}/daily").select("event_day", "n_on_time", "n_late", "n_deletes", "n_shoppers")


def profile_upsert_handler(store: MemberStore) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, f"batch_{batch_id}")
    return handle


# --- scoring requests -------------------------------------------------------

def _store_scores(scored: DataFrame, out: str, batch_id: int) -> None:
    write_batch(scored.withColumn("requested_month", utc_month("requested_at")), f"{out}/scores", batch_id, "requested_month")


def prototype_scores(requests: DataFrame, protos) -> DataFrame:
    """Nearest active prototype of each request's own features (null when invalid)."""
    best = nearest_center(FEATURES, [(pid, c) for pid, _, c in protos])
    names = F.create_map(*[x for pid, name, _ in protos for x in (F.lit(pid), F.lit(name))])
    pid = F.when(valid_features(), best.getField("cluster_id"))
    return requests.select("request_id", "requested_at", "received_at", "mall_code",
                           pid.alias("profile_id"), F.element_at(names, pid).alias("segment_name"))


def request_scoring_handler(out: str, protos) -> Callable[[DataFrame, int], None]:
    """Score the requests of a stream that holds each once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _store_scores(prototype_scores(batch, protos), out, batch_id)
    return handle


def request_scores(spark: SparkSession, out: str) -> DataFrame:
    return read_sink(spark, f"{out}/scores").select("request_id", "requested_at", "mall_code", "profile_id",
                                                    "segment_name")


def count_windows(requests: DataFrame, protos, out: str, checkpoint: str, lateness: str = "48 hours") -> None:
    """Append the hourly counts per segment of all windows that the lateness limit has closed.

    Spark keeps the watermark, the ids of requests that may still be repeated
    and the open windows.  Requests received more than the limit after they
    were made are not counted, but move the watermark like any other; one with
    a later time closes what is still open at the end of a stream.
    """
    requests.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    timely = (requests.withWatermark("requested_at", lateness)
              .where(F.col("received_at") <= F.col("requested_at") + F.expr(f"INTERVAL {lateness}"))
              .dropDuplicates(["request_id", "requested_at"]))
    counts = prototype_scores(timely, protos).groupBy(F.window("requested_at", "1 hour"), "segment_name").agg(F.count(F.lit(1)).alias("n"))
    rows = counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "segment_name", "n")
    _start(rows.writeStream.format("parquet").outputMode("append").option("path", f"{out}/windows"), checkpoint)


def window_counts(spark: SparkSession, out: str) -> DataFrame:
    return read_sink(spark, f"{out}/windows")


def knn_scoring_handler(out: str, train: DataFrame, k: int = 3) -> Callable[[DataFrame, int], None]:
    """Score each batch of requests against a fixed labelled training table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        req = batch.where(valid_features()).select("request_id", "requested_at", *FEATURES)
        pred = N.predict(req, train, k, FEATURES, "request_id", "shopper_id", "label", "majority")
        scored = req.select("request_id", "requested_at").join(
            pred.select(F.col("query_id").alias("request_id"), "predicted", "nearest_distance").hint("merge"), "request_id")
        _store_scores(scored, out, batch_id)
    return handle


def knn_scores(spark: SparkSession, out: str) -> DataFrame:
    return read_sink(spark, f"{out}/scores").select("request_id", "predicted", "nearest_distance")


# --- mini-batch k-means -----------------------------------------------------

def minibatch_kmeans_handler(out: str, protos) -> Callable[[DataFrame, int], None]:
    """Move the segment centres with every micro-batch of requests.

    Each centre keeps the count of requests it has absorbed; a batch's
    members of a centre move it to the running mean
    ``c + (sum - m * c) / (n + m)`` (a per-centre learning rate of
    ``1 / n``).  Centres start at the active prototypes.  Each batch writes
    its own centre snapshot (replaced on replay) and reads the snapshot of
    the latest earlier batch.
    """
    init = [(pid, name, tuple(float(v) for v in c), 0) for pid, name, c in protos]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hist = read_sink(spark, f"{out}/centers")
        current = init
        if hist is not None:
            prev = hist.where(F.col("batch_id") < batch_id)
            last = prev.agg(F.max("batch_id")).collect()[0][0]
            if last is not None:
                rows = prev.where(F.col("batch_id") == last).orderBy("profile_id").collect()
                current = [(r["profile_id"], r["segment_name"], (r["age"], r["annual_income_k"], r["spending_score"]),
                            r["n"]) for r in rows]
        centers = [(pid, c) for pid, _, c, _ in current]
        req = batch.where(valid_features())
        best = nearest_center(FEATURES, centers, exact_integers=False)
        sums = req.select(best.getField("cluster_id").alias("pid"), *FEATURES).groupBy("pid").agg(
            F.count(F.lit(1)).alias("m"), *[F.sum(F.col(f).cast("double")).alias(f) for f in FEATURES]).collect()
        by = {r["pid"]: r for r in sums}
        rows = []
        for pid, name, c, n in current:
            r = by.get(pid)
            if r is None or r["m"] == 0:
                rows.append((batch_id, pid, name, *c, n))
                continue
            m = r["m"]
            new = tuple(ci + (r[f] - m * ci) / (n + m) for ci, f in zip(c, FEATURES))
            rows.append((batch_id, pid, name, *new, n + m))
        schema = "batch_id long, profile_id int, segment_name string, age double, annual_income_k double, " \
                 "spending_score double, n long"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite") \
            .parquet(f"{out}/centers/batch={batch_id}")
    return handle


def minibatch_centers(spark: SparkSession, out: str) -> DataFrame:
    return read_sink(spark, f"{out}/centers").drop("batch")
