"""Exact duplicate texts, found by sorting the documents by their content.

Documents are range-partitioned at sampled splitters and sorted, so equal
texts become neighbours, and each text is compared in full with the one before
it.  The sort order goes on to the document's id, so a text with very many
copies is spread over several partitions; runs that cross a partition border
are joined afterwards.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.llm.storage import materialise

SPLITTER_CHARS = 16


def _digest(texts: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in texts], pa.string())


def _plain(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(pc.fill_null(texts, ""))


def content_runs(docs: DataFrame, keep: str = "smallest", text: str = "text", key: str = "doc_id",
                 whole_rows: bool = False) -> DataFrame:
    """One row per document, in content order, with the run of equal texts that it belongs to.

    Texts are equal when identical after lower-casing A-Z.  Returns ``key``,
    ``text_sha256``, ``run``, ``place`` (position in the sorted order) and
    ``first`` (no equal text comes before it in its partition); with
    ``whole_rows``, also the document itself as struct ``row``.  A run's first
    place holds its smallest or largest key, as ``keep`` says; a null key is
    kept only if the group has no other.
    """
    struct = F.struct(*(docs[f"`{c}`"] for c in docs.columns)) if whole_rows else F.lit(None).cast("int")
    source = docs.select(docs[key].alias("id"), docs[text].alias("text"), struct.alias("row"))

    def digests(batches):
        for batch in batches:
            plain = _plain(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pc.utf8_slice_codeunits(plain, 0, SPLITTER_CHARS), _digest(plain)],
                names=["id", "text", "row", "head", "text_sha256"])

    def compare(batches):
        base, place, run, last = TaskContext.get().partitionId() << 32, 0, -1, None
        for batch in batches:
            if not len(batch):
                continue
            texts = _plain(batch.column(1))
            new = np.ones(len(texts), dtype=bool)
            new[0] = last is None or texts[0].as_py() != last
            new[1:] = ~pc.equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
            runs = run + np.cumsum(new)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), batch.column(4), pa.array(runs + base),
                 pa.array(np.arange(place, place + len(texts)) + base), pa.array(new)],
                names=[key, "row", "text_sha256", "run", "place", "first"])
            place, run, last = place + len(texts), int(runs[-1]), texts[-1].as_py()

    kind = docs.schema[key].dataType.simpleString()
    row = source.schema["row"].dataType.simpleString()
    order = [F.col("head"), F.col("text_sha256"),
             F.col("id").desc_nulls_last() if keep == "largest" else F.col("id").asc_nulls_last()]
    runs = (source.mapInArrow(digests, f"id {kind}, text string, row {row}, head string, text_sha256 string")
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(compare, f"`{key}` {kind}, row {row}, text_sha256 string, run long, place long, first boolean"))
    return materialise(runs if whole_rows else runs.drop("row"), "content-runs")


def continued_runs(runs: DataFrame) -> dict[int, int]:
    """Runs that go on from the partition before, with the run that they belong to.

    Reads two digests per partition, so its size follows the number of
    partitions, not of documents.
    """
    borders = (runs.groupBy(F.shiftright("place", 32).alias("part"))
               .agg(F.min(F.struct("place", "run", "text_sha256")).alias("a"),
                    F.max(F.struct("place", "run", "text_sha256")).alias("b"))
               .orderBy("part").collect())
    joined: dict[int, int] = {}
    for before, after in zip(borders, borders[1:]):
        if before.b.text_sha256 == after.a.text_sha256:
            joined[after.a.run] = joined.get(before.b.run, before.b.run)
    return joined


def duplicate_groups(docs: DataFrame, keep: str = "smallest", text: str = "text", key: str = "doc_id") -> DataFrame:
    """For every document, the one of its equal texts that stays.

    Returns ``key, keep_id, group_size, kept, text_sha256``.  A null text counts
    as empty.  Of rows that repeat the kept key as well, one stays.
    """
    spark, runs = docs.sparkSession, content_runs(docs, keep, text, key)
    joined = continued_runs(runs)
    if joined:
        border = spark.createDataFrame(list(joined.items()), "run long, whole long")
        runs = runs.join(F.broadcast(border), "run", "left").withColumn("run", F.coalesce("whole", "run")).drop("whole")
    groups = (runs.groupBy("run").agg(F.count(F.lit(1)).alias("group_size"), F.min(F.struct("place", key)).alias("stays"))
              .where("group_size > 1"))
    whole = F.col("group_size").isNull()
    return runs.join(groups, "run", "left").select(
        key, F.when(whole, F.col(key)).otherwise(F.col(f"stays.{key}")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (whole | (F.col("place") == F.col("stays.place"))).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, keep: str = "smallest", text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents without those whose text equals that of a kept one; columns as given."""
    runs = content_runs(docs, keep, text, key, whole_rows=True)
    joined = list(continued_runs(runs.drop("row")))
    stays = runs.where("first")
    if joined:
        border = docs.sparkSession.createDataFrame([(r,) for r in joined], "run long")
        stays = stays.join(F.broadcast(border), "run", "left_anti")
    return stays.select("row.*")
