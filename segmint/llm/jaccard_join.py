"""Exact similarity join of documents on the Jaccard distance of their shingle sets.

Jaccard distance is a metric, so two documents that are close to each other are
about equally far from any third one, a pivot.

1. Unrelated documents are all equally far apart, which no pivot can tell from
   one another.  So each document first looks for pivots within reach: its set is
   cut into more parts than two linked sets can differ in, hence linked
   documents share at least one whole part.  The first document that holds a
   part is the pivot of all others that hold it.
2. The documents around a pivot are joined exactly: several of them serve as
   pivots in turn, each document goes to the region of the nearest one and,
   where it is close to a border, to the neighbouring regions as well.
   Regions are joined in the same way until they are small or all linked.
3. A pivot with more documents than a task should hold is served by several
   tasks.  What these leave unlinked is compared across them, within the
   distances from the pivot that the triangle inequality allows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.llm.bytetext import mix
from segmint.llm.components import connected_components
from segmint.llm.near_dedup import shingle_sets
from segmint.llm.storage import materialise

REGION_SHINGLES = 4_000_000
PIVOTS, SMALL_REGION = 8, 24
BROADCAST_ROWS = 1_000_000


def _size_classes() -> np.ndarray:
    """First set size of each class; classes grow by half."""
    out = [1]
    while out[-1] < 1 << 40:
        out.append(out[-1] * 3 // 2 + 1)
    return np.array(out)


SIZES = _size_classes()


def shared_parts(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts of a sorted set; any two sets that are ``percent`` % alike, but not equal, have one in common.

    Linked sets differ in at most ``spare`` shingles, so a set with more parts
    than that shares one of them.  The shingles are dealt into parts by hash, as many as sets
    of a size class need.  A set near the top of its class is also dealt as in the
    next one, where larger partners may be.  If too many parts are
    empty, the set also takes a part common to all such sets of the class.
    """
    size, out = len(shingles), []
    spare = size * (100 - percent) // percent
    level = int(np.searchsorted(SIZES, size, "right")) - 1
    while spare and (SIZES[level] <= size or 100 * size >= percent * SIZES[level]):
        parts = int(SIZES[level + 1] - 1) * (100 - percent) // percent + 3
        number = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        begin = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1]]))
        salt = mix(np.array([level + 1], dtype=np.uint64))
        out.append(mix(np.add.reduceat(mix(shingles), begin) ^ salt))
        if len(begin) <= spare:
            out.append(salt)
        level += 1
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


class Region:
    """Sets to be joined, and the component that each belongs to so far."""

    def __init__(self, sets: list[np.ndarray], percent: int, component: np.ndarray | None = None):
        self.percent, self.reach = percent, 1 - percent / 100 + 1e-9
        self.sizes = np.array([len(s) for s in sets])
        self.begin = np.cumsum(self.sizes) - self.sizes
        words, self.terms = np.unique(np.concatenate(sets), return_inverse=True)
        self.marked = np.zeros(len(words), dtype=np.int32)
        self.component = np.arange(len(sets)) if component is None else component

    def compare(self, one: int, members: np.ndarray, terms: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Distances of ``members``, whose terms are given, from set ``one``; links those in reach."""
        own = self.terms[self.begin[one]: self.begin[one] + self.sizes[one]]
        self.marked[own] = 1
        common = np.add.reduceat(self.marked[terms], begin).astype(np.int64)
        self.marked[own] = 0
        union = self.sizes[members] + self.sizes[one] - common
        near = np.unique(self.component[members[100 * common >= self.percent * union]])
        if len(near) > 1 or (len(near) and near[0] != self.component[one]):
            every = np.append(near, self.component[one])
            self.component[np.isin(self.component, every)] = every.min()
        return 1 - common / union

    def join(self, members: np.ndarray | None = None) -> np.ndarray:
        """Link all sets in reach of each other; returns the component of every set."""
        members = np.arange(len(self.sizes)) if members is None else members
        if len(np.unique(self.component[members])) < 2:
            return self.component
        sizes = self.sizes[members]
        begin = np.cumsum(sizes) - sizes
        terms = self.terms[np.repeat(self.begin[members] - begin, sizes) + np.arange(sizes.sum())]
        pivots = members[:: -(-len(members) // PIVOTS)]
        far = np.stack([self.compare(p, members, terms, begin) for p in pivots], axis=1)
        rest = members[~np.isin(members, pivots)]
        far = far[~np.isin(members, pivots)]
        if not len(rest):
            return self.component
        # A document also belongs to the regions that a document in its reach may be nearest to.
        regions = far <= far.min(axis=1, keepdims=True) + 2 * self.reach
        if len(members) > SMALL_REGION and regions.sum(axis=0).max() <= 0.7 * len(members):
            for region in regions.T:
                self.join(rest[region])
            return self.component
        for i, one in enumerate(rest[:-1]):
            others = (self.component[rest] != self.component[one]) & (np.abs(far - far[i]).max(axis=1) <= self.reach)
            others[: i + 1] = False
            if others.any():
                near = rest[others]
                sizes = self.sizes[near]
                begin = np.cumsum(sizes) - sizes
                self.compare(one, near, self.terms[np.repeat(self.begin[near] - begin, sizes) + np.arange(sizes.sum())], begin)
        return self.component


def _sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``id, copy, n_shingles``, a 128-bit key of the whole set (``a``, ``b``) and its ``parts``."""
    def cut(batches):
        for batch in batches:
            rows = [(len(s), s.sum(dtype=np.uint64).view(np.int64), mix(s).sum(dtype=np.uint64).view(np.int64), shared_parts(s, percent).view(np.int64))
                    for s in shingle_sets(batch.column(2), words)]
            n, a, b, parts = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(np.array(x, dtype=np.int64)) for x in (n, a, b)), pa.array(parts, pa.list_(pa.int64()))],
                names=["id", "copy", "n_shingles", "a", "b", "parts"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"id {kind}, copy long, n_shingles long, a long, b long, parts array<long>")


def _joined(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Join the documents of every ``cell`` exactly: ``u, v, far``.

    ``members`` has ``cell, node, id, copy, root, pivot``.  Links have a null ``far``.
    Where ``pivot`` is given, its documents' distances from it follow, in
    steps of the reach.
    """
    def link(batches):
        cell, nodes, roots, sets, pivot = None, [], [], [], None

        def finish():
            if len(sets) > 1:
                first = np.unique(np.array(roots), return_inverse=True)[1]
                region, ids = Region(sets, percent, first.copy()), np.array(nodes)
                if pivot is not None and pivot in nodes:
                    every = np.arange(len(sets))
                    far = region.compare(nodes.index(pivot), every, region.terms, region.begin)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(ids), pivot)), pa.array(ids), pa.array((far / region.reach).astype(np.int32))], names=["u", "v", "far"])
                component = region.join()
                _, at, which = np.unique(component, return_index=True, return_inverse=True)
                new = np.flatnonzero(ids != ids[at[which]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[at[which]][new]), pa.array(ids[new]), pa.nulls(len(new), pa.int32())], names=["u", "v", "far"])

        for batch in batches:
            columns = (batch.column(i).to_pylist() for i in range(4))
            for c, node, root, p, s in zip(*columns, shingle_sets(batch.column(4), words)):
                if c != cell:
                    yield from finish()
                    cell, nodes, roots, sets, pivot = c, [], [], [], p
                nodes.append(node)
                roots.append(root)
                sets.append(s)
        yield from finish()

    texts = docs.withColumnRenamed("id", "_id").withColumnRenamed("copy", "_copy")
    members = materialise(members, "cells")
    few = members.count() <= BROADCAST_ROWS
    held = texts.join(F.broadcast(members) if few else members, F.col("id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy")))
    return (held.select("cell", "node", "root", "pivot", "text").repartition("cell").sortWithinPartitions("cell", "node")
            .mapInArrow(link, "u long, v long, far int"))


def _across_tasks(found: DataFrame, served: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between documents of one pivot that different tasks held.

    Documents that are linked with the pivot by now need no further link among themselves.
    The others meet everything whose distance from the pivot is at most
    one step from their own.
    """
    roots = connected_components(found.where("far is null").select("u", "v"))
    steps = found.where("far is not null").select(F.col("u").alias("pivot"), F.col("v").alias("node"), F.col("far").alias("step")).distinct()
    rooted = (steps.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
              .join(roots.select(F.col("node").alias("pivot"), F.col("root").alias("home")), "pivot", "left")
              .withColumn("apart", F.col("root") != F.coalesce("home", "pivot"))
              .join(served.select("pivot", "node", "id", "copy", "n_shingles"), ["pivot", "node"]))
    rooted = materialise(rooted, "region-steps")
    apart = rooted.where("apart").withColumn("step", F.explode(F.sequence(F.col("step") - 1, F.col("step") + 1)))

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("pivot", "step").agg(F.ceil(2 * F.sum("n_shingles") / REGION_SHINGLES).cast("int").alias(name))

    sizes = blocks(apart, "rows").join(blocks(rooted, "columns"), ["pivot", "step"])
    row, column = (F.pmod(F.xxhash64("node"), n).cast("int") for n in ("rows", "columns"))
    cells = (apart.join(sizes, ["pivot", "step"]).withColumn("row", row).withColumn("column", F.explode(F.sequence(F.lit(0), F.col("columns") - 1)))
             .unionByName(rooted.join(sizes, ["pivot", "step"]).withColumn("column", column)
                          .withColumn("row", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)))))
    members = cells.select(F.xxhash64("pivot", "step", "row", "column").alias("cell"), "node", "id", "copy", "root",
                           F.lit(None).cast("long").alias("pivot")).distinct()
    return _joined(members, docs, words, percent).select("u", "v")


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Groups of documents whose shingle sets are at least ``percent`` % alike, directly or through others.

    Returns ``key, n_shingles, component_id``, one row per input row, also for
    repeated ones.  ``component_id`` is the least key of the group.  Texts without a word (also
    null ones) are linked with nothing.  Every link is found.
    """
    source = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("copy"), F.col(text).alias("text"))
    sets = materialise(_sets(source, words, percent), "shingle-sets")
    nodes = (sets.where("n_shingles > 0").groupBy("a", "b", "n_shingles")
             .agg(F.min("id").alias("least"), F.min(F.struct("id", "copy")).alias("row"), F.first("parts").alias("parts")))
    nodes = materialise(nodes.select(F.monotonically_increasing_id().alias("node"), "a", "b", "n_shingles", "least", "row.*", "parts"), "nodes")
    parts = nodes.select("node", F.explode("parts").alias("part")).repartition("part")
    pivots = parts.groupBy("part").agg(F.min("node").alias("pivot"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    served = materialise(parts.join(pivots, "part").select("pivot", "node").distinct()
                         .join(nodes.select("node", "id", "copy", "n_shingles"), "node"), "regions")
    tasks = served.groupBy("pivot").agg(F.ceil(F.sum("n_shingles") / REGION_SHINGLES).cast("int").alias("tasks"))
    dealt = served.join(tasks, "pivot").withColumn("task", F.explode(
        F.when(F.col("node") == F.col("pivot"), F.sequence(F.lit(0), F.col("tasks") - 1)).otherwise(F.array(F.pmod(F.xxhash64("node"), "tasks").cast("int")))))
    members = dealt.select(F.xxhash64("pivot", "task").alias("cell"), "node", "id", "copy", F.col("node").alias("root"),
                           F.when(F.col("tasks") > 1, F.col("pivot")).alias("pivot"))
    found = materialise(_joined(members, source, words, percent), "links")
    links = found.where("far is null").select("u", "v")
    if not found.where("far is not null").isEmpty():
        links = links.unionByName(_across_tasks(found, served, source, words, percent))
    roots = connected_components(links)
    grouped = nodes.select("node", "a", "b", "n_shingles", "least").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = grouped.join(least, "root").select("a", "b", "n_shingles", "component_id")
    return sets.join(named, ["a", "b", "n_shingles"], "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
