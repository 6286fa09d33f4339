"""Near-duplicate documents by one-permutation MinHash, confirmed on full shingle sets.

1. Every document becomes a set of word shingles, hashed once.  The hash range
   is cut into bins and each bin keeps its least hash; an empty bin borrows
   from the first filled one in an order of its own (optimal densification).
2. Bands of the signature put likely neighbours into buckets.  A bucket links
   its members to its least one, so it makes one pair per member.  Where that
   one is too unlike some of them, all members of the bucket are linked among
   themselves.
3. These links join documents into families.  Inside a family the shingle sets
   themselves are compared, which finds every link, also between documents
   that were never a pair in step 2.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.llm.bytetext import mix, slices, word_hashes
from segmint.llm.components import connected_components
from segmint.llm.storage import materialise

BANDS, ROWS = 48, 6
BINS = BANDS * ROWS
FAMILY_SHARE = 0.55
BLOCK_SHINGLES = 2_000_000
BLOCK_MEMBERS = 10_000
BROADCAST_ROWS = 2_000_000


@lru_cache(maxsize=1)
def _borrowing_order() -> np.ndarray:
    """For each bin, the order in which it looks for a filled one."""
    rng = np.random.default_rng(20240601)
    return np.stack([rng.permutation(BINS) for _ in range(BINS)])


def shingle_sets(texts: pa.Array, words: int):
    """Yield each text's sorted distinct shingle hashes; a shorter text is one shingle, an empty one none."""
    for first, last in slices(texts, 4 << 20):
        hashes, starts = word_hashes(texts[first:last])
        joined = hashes.copy()
        for k in range(1, words):
            joined[:-k] = mix(joined[:-k] * np.uint64(3) + hashes[k:]) if k < len(hashes) else joined[:-k]
        for a, b in zip(starts[:-1], starts[1:]):
            if b - a >= words:
                yield np.unique(joined[a: b - words + 1])
            elif b > a:
                whole = hashes[a: a + 1]
                for at in range(a + 1, b):
                    whole = mix(whole * np.uint64(3) + hashes[at: at + 1])
                yield whole ^ np.uint64(b - a)
            else:
                yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Least hash of every bin.  ``shingles`` are sorted, so each bin is a run and its first entry the least."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    first = np.flatnonzero(np.diff(bins, prepend=np.uint64(BINS)))
    filled, out = np.zeros(BINS, dtype=bool), np.zeros(BINS, np.uint64)
    filled[bins[first].astype(np.int64)] = True
    out[filled] = shingles[first]
    empty = np.flatnonzero(~filled)
    order = _borrowing_order()[empty]
    out[empty] = out[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    return out


def _bands(sig: np.ndarray) -> np.ndarray:
    weights = mix(np.arange(1, BINS + 1, dtype=np.uint64)).reshape(BANDS, ROWS) | np.uint64(1)
    return mix((mix(sig).reshape(BANDS, ROWS) * weights).sum(axis=1, dtype=np.uint64)).view(np.int64)


def signatures(docs: DataFrame, words: int, text: str, key: str) -> DataFrame:
    """``id, n_shingles``, a 128-bit key of the whole set (``a``, ``b``), ``bands`` and ``sketch`` of every document."""
    def sketch(batches):
        for batch in batches:
            rows = []
            for s in shingle_sets(batch.column(1), words):
                if len(s):
                    sig = signature(s)
                    rows.append((len(s), int(s.sum(dtype=np.uint64).view(np.int64)),
                                 int(mix(s).sum(dtype=np.uint64).view(np.int64)), _bands(sig), sig.astype(np.uint8).tobytes()))
                else:
                    rows.append((0, None, None, None, None))
            n, a, b, bands, sketches = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                names=["id", "n_shingles", "a", "b", "bands", "sketch"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        sketch, f"id {kind}, n_shingles long, a long, b long, bands array<long>, sketch binary")


def _compared(pairs: DataFrame) -> DataFrame:
    """``u, v, near``: whether the signatures of a pair agree in at least ``FAMILY_SHARE`` of the bins.

    Far below any accepted similarity, so this only parts chance meetings.
    """
    def compare(batches):
        for batch in batches:
            left, right = (np.frombuffer(b"".join(x.as_py() for x in batch.column(i)), np.uint8).reshape(-1, BINS) for i in (2, 3))
            near = (left == right).mean(axis=1) >= FAMILY_SHARE
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(near)], names=["u", "v", "near"])

    kind = pairs.schema["u"].dataType.simpleString()
    return pairs.mapInArrow(compare, f"u {kind}, v {kind}, near boolean")


def link_sketches(sketches: np.ndarray) -> np.ndarray:
    """Component number of every row, where rows that agree in at least ``FAMILY_SHARE`` of the bins are linked."""
    component = np.full(len(sketches), -1)
    left, rest = np.arange(len(sketches)), sketches
    for seed in range(len(sketches)):
        if component[seed] >= 0:
            continue
        component[seed], todo = seed, [seed]
        while todo and len(left):
            near = np.count_nonzero(rest == sketches[todo.pop()], axis=1) >= FAMILY_SHARE * BINS
            hit = left[near]
            hit = hit[component[hit] < 0]
            component[hit] = seed
            todo.extend(hit.tolist())
            free = component[left] < 0
            if 4 * np.count_nonzero(free) <= 3 * len(left):
                left, rest = left[free], rest[free]
    return component


def _linked_members(members: DataFrame) -> DataFrame:
    """Edges ``u, v`` that hold each block's components together; rows have ``block, id, sketch``, sorted by block."""
    def link(batches):
        block, ids, sketches = None, [], []

        def finish():
            if len(ids) > 1:
                roots = link_sketches(np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, BINS))
                other = np.flatnonzero(roots != np.arange(len(roots)))
                taken = pa.array(ids, kind)
                yield pa.RecordBatch.from_arrays(
                    [taken.take(pa.array(other)), taken.take(pa.array(roots[other]))], names=["u", "v"])

        for batch in batches:
            kind = batch.column(1).type
            for b, i, s in zip(*(column.to_pylist() for column in batch.columns)):
                if b != block:
                    yield from finish()
                    block, ids, sketches = b, [], []
                ids.append(i)
                sketches.append(s)
        yield from finish()

    kind = members.schema["id"].dataType.simpleString()
    return members.mapInArrow(link, f"u {kind}, v {kind}")


def _in_blocks(members: DataFrame, group: str) -> DataFrame:
    """``id, block`` such that any two members of a group meet in one block; ``blocks`` is the number a group is cut into.

    A group of several blocks is compared block against block, each pair of blocks in one place.
    """
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    return (members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("id", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")).alias("block")))


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component number of every set, where sets at least ``percent`` % alike are linked.

    Walks each component from one set to the next and compares it with those
    not reached yet, so a close group is settled in a few passes.
    """
    sizes = np.array([len(s) for s in sets])
    _, terms = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    ends = np.cumsum(sizes)
    marked = np.zeros(terms.max() + 1, dtype=bool)
    component = np.full(len(sets), -1)
    for seed in range(len(sets)):
        if component[seed] >= 0:
            continue
        component[seed], todo = seed, [seed]
        left = np.flatnonzero(component < 0)
        keep = component[owner] < 0
        terms_left, owner_left = terms[keep], owner[keep]
        while todo and len(left):
            at = todo.pop()
            own = terms[ends[at] - sizes[at]: ends[at]]
            marked[own] = True
            common = np.bincount(owner_left, weights=marked[terms_left], minlength=len(sets))[left].astype(np.int64)
            marked[own] = False
            hit = left[100 * common >= percent * (sizes[at] + sizes[left] - common)]
            if len(hit):
                component[hit] = seed
                todo.extend(hit.tolist())
                left = left[component[left] < 0]
                keep = component[owner_left] < 0
                terms_left, owner_left = terms_left[keep], owner_left[keep]
    return component


def _confirmed(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges ``u, v`` that hold each block's components together; rows have ``block, id, text``, sorted by block."""
    def link(batches):
        block, ids, sets = None, [], []

        def finish():
            if len(sets) > 1:
                roots = link_sets(sets, percent)
                other = np.flatnonzero(roots != np.arange(len(roots)))
                taken = pa.array(ids, kind)
                yield pa.RecordBatch.from_arrays(
                    [taken.take(pa.array(other)), taken.take(pa.array(roots[other]))], names=["u", "v"])

        for batch in batches:
            kind = batch.column(1).type
            for b, i, s in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), shingle_sets(batch.column(2), words)):
                if b != block:
                    yield from finish()
                    block, ids, sets = b, [], []
                ids.append(i)
                sets.append(s)
        yield from finish()

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(link, f"u {kind}, v {kind}")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` % alike, directly or through others.

    Returns ``key, n_shingles, component_id, kept, text_key``, one row per input row.
    ``component_id`` is the least key of the group, which is the one kept.
    Texts without a word (also null ones) are linked with nothing and kept.
    Rows that repeat a key but not its text are documents of their own; rows without a key
    stand alone.  A pair at the very threshold is missed in step 2 with a
    probability of about 5e-7.
    """
    # A document is known by its key and text, as keys may repeat.
    source = docs.select(F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("copy")).alias("id"), F.col(text).alias("text"))
    sets = materialise(signatures(source, words, "text", "id"), "signatures")
    full = sets.where("n_shingles > 0 and id.key is not null")
    same = full.groupBy("a", "b", "n_shingles").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    classes = materialise(full.select("id", "a", "b", "n_shingles").join(same, ["a", "b", "n_shingles"])
                          .where("id != rep").select("id", "rep").distinct(), "copies")
    reps = full.join(classes, "id", "left_anti")
    # Dealt by band once, for the least member and for the pairs; a large family spreads over the keys of all bands.
    rows = reps.select("id", F.explode("bands").alias("band")).repartition("band")
    hubs = rows.groupBy("band").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = materialise(rows.join(hubs, "band"), "buckets")
    pairs = buckets.where("id != hub").select(F.col("hub").alias("u"), F.col("id").alias("v")).distinct()
    pairs = (pairs.join(reps.select(F.col("id").alias("u"), F.col("sketch").alias("left")), "u")
             .join(reps.select(F.col("id").alias("v"), F.col("sketch").alias("right")), "v").select("u", "v", "left", "right"))
    compared = materialise(_compared(pairs), "compared")
    # A hub unlike some members says nothing about how these resemble each other or the rest.
    unlike = compared.where("not near").select(F.col("u").alias("hub"), F.col("v").alias("id"))
    mixed = buckets.where("n > 2").join(unlike, ["hub", "id"], "left_semi").select("band").distinct()
    met = _in_blocks(buckets.join(mixed, "band", "left_semi").withColumn("blocks", F.ceil(F.col("n") / BLOCK_MEMBERS).cast("int")), "band")
    met = met.join(reps.select("id", "sketch"), "id").select("block", "id", "sketch").repartition("block").sortWithinPartitions("block", "id")
    stars = connected_components(compared.where("near").select("u", "v").unionByName(_linked_members(met)))
    members = stars.select(F.col("node").alias("id"), F.col("root").alias("family")).unionByName(
        stars.select(F.col("root").alias("id"), F.col("root").alias("family")).distinct())
    sized = members.join(reps.select("id", "n_shingles"), "id")
    blocks = sized.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = materialise(_in_blocks(sized.join(blocks, "family"), "family"), "families")
    few = placed.count() <= BROADCAST_ROWS
    texts = source.join(F.broadcast(placed) if few else placed, "id").select("block", "id", "text").repartition("block").sortWithinPartitions("block", "id")
    linked = connected_components(_confirmed(texts, words, percent))
    groups = (classes.join(linked.withColumnRenamed("node", "rep"), "rep", "left")
              .select("id", F.coalesce("root", "rep").alias("component_id"))
              .unionByName(linked.select(F.col("node").alias("id"), F.col("root").alias("component_id"))))
    return sets.join(groups, "id", "left").select(
        F.col("id.key").alias(key), "n_shingles", F.coalesce("component_id", "id")["key"].alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"), F.col("id.copy").alias("text_key"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents without those that nearly equal a kept one; columns as given."""
    dropped = near_duplicates(docs, words, percent, text, key).where("not kept").select(
        F.col(key).alias("_dropped"), F.col("text_key").alias("_text_key")).distinct()
    return docs.join(dropped, (F.col(f"`{key}`") == F.col("_dropped")) & (F.xxhash64(text) == F.col("_text_key")), "left_anti")
