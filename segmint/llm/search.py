"""Ranked lexical search of many queries over all documents.

A document's terms each have an impact, which grows with their number and
shrinks with the document's length.  All impacts of a document are folded into a
small sketch: a term falls into a few places by hash and each place keeps the
largest impact.  The least of a term's places is at least its impact, so looking
a query's terms up in a sketch gives a bound that the document's score never
exceeds.  Documents are scored exactly from the highest bound
down, until no bound reaches the last place of the ranking.
"""

from __future__ import annotations

import math
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmint.llm.bytetext import Terms, separators, slices, word_hashes
from segmint.llm.storage import materialise

ALPHANUMERIC = separators(string.ascii_letters + string.digits)
QUERIES_PER_BLOCK = 512
PLACES_PER_TERM, LOOKUPS = 16, 3
FULL = 1_000_000
FIRST_LOOK = 4

RANKED_SEARCH_SQL = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents),
items AS (
    SELECT item_id, unnest(regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
asked AS (SELECT item_id, term, count(*) AS times FROM items GROUP BY ALL),
corpus AS (SELECT count(*)::BIGINT AS n, sum(len(terms))::BIGINT AS l FROM docs WHERE len(terms) > 0),
held AS (SELECT doc_id, any_value(size) AS size, term, count(*) AS tf
         FROM (SELECT doc_id, len(terms) AS size, unnest(terms) AS term FROM docs)
         WHERE term IN (SELECT term FROM asked) GROUP BY doc_id, term),
weights AS (SELECT term, floor(1000 * ln((2 * any_value(n) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM held, corpus GROUP BY term),
scores AS (
    SELECT item_id, doc_id,
           sum(times * w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * size * n) // l))))::BIGINT AS score
    FROM asked JOIN held USING (term) JOIN weights USING (term), corpus GROUP BY ALL)
SELECT item_id, rank::INT AS rank, doc_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank FROM scores WHERE score > 0)
WHERE rank <= 10
"""


def impact(tf: np.ndarray, size: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What ``tf`` occurrences of a term contribute in a document of ``size`` terms, in whole numbers below ``FULL``."""
    length = 25 + 75 * size * n_docs // max(n_terms, 1)
    return 1_000_000_000 * tf // (1000 * tf + 8 * length)


def _term_counts(texts: pa.Array, terms: Terms | None = None):
    """``row, term, tf`` of every different term (or listed one, by number) of every text, and each text's size."""
    hashes, starts = word_hashes(texts, between=ALPHANUMERIC)
    sizes = np.diff(starts)
    if terms is None:
        row, found = np.repeat(np.arange(len(texts)), sizes), hashes
    else:
        at, found = terms.find(hashes)
        row = np.searchsorted(starts, at, "right") - 1
    order = np.lexsort((found, row))
    row, found = row[order], found[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
    begin = np.flatnonzero(new)
    return row[begin], found[begin], np.diff(np.append(begin, len(row))), sizes


def _places(terms: np.ndarray, width: np.ndarray | int, lookup: int) -> np.ndarray:
    """Where in a sketch of ``width`` places each term falls, the ``lookup``-th time."""
    return ((terms >> np.uint64(21 * lookup)) & np.asarray(width - 1, dtype=np.uint64)).astype(np.int64)


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Number of documents with a term, and of all terms."""
    def count(batches):
        for batch in batches:
            for a, b in slices(batch.column(0), 4 << 20):
                sizes = np.diff(word_hashes(batch.column(0)[a:b], between=ALPHANUMERIC)[1])
                yield pa.RecordBatch.from_arrays([pa.array([np.count_nonzero(sizes)]), pa.array([sizes.sum()])], names=["docs", "terms"])

    row = docs.select("text").mapInArrow(count, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    return row[0] or 0, row[1] or 0


def term_documents(docs: DataFrame, terms: Terms) -> np.ndarray:
    """In how many documents each of the listed terms stands."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches):
        n = np.zeros(len(shared.value.words), dtype=np.int64)
        for batch in batches:
            for a, b in slices(batch.column(0), 4 << 20):
                n += np.bincount(_term_counts(batch.column(0)[a:b], shared.value)[1], minlength=len(n))
        some = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(n[some])], names=["number", "docs"])

    found = docs.select("text").mapInArrow(count, "number int, docs long").groupBy("number").agg(F.sum("docs").alias("docs")).toPandas()
    out = np.zeros(len(terms.words), dtype=np.int64)
    out[found["number"]] = found["docs"]
    return out


def sketches(docs: DataFrame, n_docs: int, n_terms: int) -> DataFrame:
    """``id, copy, sketch`` of every document with a term.

    A sketch has a power of two places, at least ``PLACES_PER_TERM`` for each
    different term.  Impacts are rounded up to a byte, so bounds stay bounds.
    """
    def fold(batches):
        for batch in batches:
            for a, b in slices(batch.column(2), 4 << 20):
                row, term, tf, sizes = _term_counts(batch.column(2)[a:b])
                value = -(-255 * impact(tf, sizes[row], n_docs, n_terms) // FULL)
                different = np.bincount(row, minlength=b - a)
                width = np.where(different > 0, 1 << np.ceil(np.log2(np.maximum(PLACES_PER_TERM * different, 8))).astype(np.int64), 0)
                ends = np.concatenate([[0], np.cumsum(width)])
                table = np.zeros(ends[-1], dtype=np.uint8)
                for lookup in range(LOOKUPS):
                    np.maximum.at(table, ends[row] + _places(term, width[row], lookup), value.astype(np.uint8))
                full = np.flatnonzero(width)
                made = pa.Array.from_buffers(pa.large_binary(), len(full), [
                    None, pa.py_buffer(np.append(ends[full], ends[-1])), pa.py_buffer(table)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i)[a:b].take(pa.array(full)) for i in (0, 1)), made], names=["id", "copy", "sketch"])

    return docs.select("id", "copy", "text").mapInArrow(fold, f"id {_kind(docs)}, copy long, sketch binary")


def _kind(docs: DataFrame) -> str:
    return docs.schema["id"].dataType.simpleString()


class Queries:
    """The terms of a block of queries with their weights, and bounds for documents from their sketches."""

    def __init__(self, texts: list[str | None]):
        hashes, starts = word_hashes(pa.array(texts, pa.string()), between=ALPHANUMERIC)
        self.terms = Terms(hashes)
        numbers = np.searchsorted(self.terms.words, hashes)
        self.asked = [Counter(numbers[a:b].tolist()) for a, b in zip(starts, starts[1:])]

    def weigh(self, held: np.ndarray, n_docs: int) -> None:
        weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) if df else 0 for df in held.tolist()]
        self.places = [np.array(list(q), dtype=np.int64) for q in self.asked]
        self.factors = [np.array([n * weights[t] for t, n in q.items()], dtype=np.int64) for q in self.asked]

    def bounds(self, found: pa.Array):
        """Yield ``(rows, queries, bounds)``: for some of the sketches at a time, what each query's score cannot exceed."""
        queries = np.flatnonzero([len(q) for q in self.asked])
        if not len(queries):
            return
        terms = self.terms.words[np.concatenate(self.places)]
        factors = np.concatenate(self.factors).astype(np.float32)
        begin = np.cumsum([0, *(len(self.asked[q]) for q in queries[:-1])])
        sizes = np.asarray(pc.binary_length(found), dtype=np.int64)
        for width in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == width)
            step = max(1, (4 << 20) // max(width, len(terms)))
            for i in range(0, len(rows), step):
                part = rows[i: i + step]
                table = np.frombuffer(b"".join(x.as_py() for x in found.take(pa.array(part))), np.uint8).reshape(-1, width)
                least = table[:, _places(terms, width, 0)]
                for lookup in range(1, LOOKUPS):
                    np.minimum(least, table[:, _places(terms, width, lookup)], out=least)
                # The last factor outweighs the rounding of single precision.
                yield part, queries, np.add.reduceat(least * factors, begin, axis=1).astype(np.float64) * (FULL / 255 * 1.0001)

    def scores(self, texts: pa.Array, wanted: pa.Array, n_docs: int, n_terms: int):
        """Exact scores of every text for the queries that ``wanted`` lists for it: ``(row, query, score)``."""
        row, term, tf, sizes = _term_counts(texts, self.terms)
        value, ends = impact(tf, sizes[row], n_docs, n_terms), np.searchsorted(row, np.arange(len(texts) + 1))
        own = np.zeros(len(self.terms.words), dtype=np.int64)
        for i, queries in enumerate(wanted.to_pylist()):
            mine = term[ends[i]: ends[i + 1]]
            own[mine] = value[ends[i]: ends[i + 1]]
            for q in queries:
                yield i, q, int(own[self.places[q]] @ self.factors[q])
            own[mine] = 0


def _candidates(found: DataFrame, shared, least: np.ndarray | None, first: int) -> DataFrame:
    """``id, copy, query, bound``: the ``first`` highest bounds of every query, or all that reach ``least``."""
    def look(batches):
        queries = shared.value
        floor = np.full(len(queries.asked), 0.5) if least is None else np.maximum(least, 0.5)
        for batch in batches:
            for rows, asked, bounds in queries.bounds(batch.column(2)):
                if least is None and len(rows) > first:
                    floor[asked] = np.maximum(floor[asked], np.partition(bounds, -first, axis=0)[-first])
                row, query = np.nonzero(bounds >= floor[asked])
                at = pa.array(rows[row])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), pa.array(asked[query], pa.int32()), pa.array(bounds[row, query])],
                    names=["id", "copy", "query", "bound"])

    out = found.mapInArrow(look, f"id {_kind(found)}, copy long, query int, bound double")
    if least is not None:
        return out
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("bound"), "id", "copy"))
    return out.withColumn("rank", rank).where(F.col("rank") <= first).drop("rank")


def _scored(docs: DataFrame, candidates: DataFrame, shared, n_docs: int, n_terms: int) -> DataFrame:
    """``id, copy, query, score`` of every candidate, from the document's whole text."""
    def score(batches):
        for batch in batches:
            for a, b in slices(batch.column(2), 4 << 20):
                rows, query, value = zip(*shared.value.scores(batch.column(2)[a:b], batch.column(3)[a:b], n_docs, n_terms))
                at = pa.array(np.array(rows) + a)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), pa.array(query, pa.int32()), pa.array(value, pa.int64())],
                    names=["id", "copy", "query", "score"])

    # Written first, so that its size is known and only a small table is sent to all executors.
    wanted = materialise(candidates.groupBy(F.col("id").alias("_id"), F.col("copy").alias("_copy"))
                         .agg(F.collect_set("query").alias("queries")), "candidates")
    return (docs.join(wanted, F.col("id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy")))
            .select("id", "copy", "text", "queries").mapInArrow(score, f"id {_kind(docs)}, copy long, query int, score long"))


def search(docs: DataFrame, queries: DataFrame, top: int = 10, text: str = "text", key: str = "doc_id",
           query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``top`` documents of every query: ``query_key, rank, key, score``.

    Equal scores rank by the document's key, and documents without any of the
    query's terms are left out.  Every row of ``queries`` is a query and every
    row of ``docs`` a document, also repeated ones; null and empty texts find
    nothing and are never found.  Queries are taken in blocks, so what
    is sent to the executors is bounded; the sketches are made once for all.
    """
    source = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("copy"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_key).alias("item"), F.col(query_text).alias("text"))
    spark, blocks = docs.sparkSession, -(-asked.count() // QUERIES_PER_BLOCK)
    item_kind = queries.schema[query_key].dataType.simpleString()
    found = spark.createDataFrame([], f"`{query_key}` {item_kind}, rank int, `{key}` {_kind(source)}, score long")
    n_docs, n_terms = corpus_size(source)
    stored = materialise(sketches(source, n_docs, n_terms), "sketches") if n_docs and blocks else None
    for block in range(blocks if n_docs else 0):
        rows = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        wanted = Queries([r.text for r in rows])
        wanted.weigh(term_documents(source, wanted.terms), n_docs)
        shared = spark.sparkContext.broadcast(wanted)
        tops = materialise(_scored(source, _candidates(stored, shared, None, FIRST_LOOK * top), shared, n_docs, n_terms), "first-scores")
        place = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        last = tops.withColumn("rank", F.row_number().over(place)).where(F.col("rank") == top).toPandas()
        least = np.zeros(len(rows))
        least[last["query"]] = last["score"]
        scored = _scored(source, _candidates(stored, shared, least, 0), shared, n_docs, n_terms)
        names = spark.createDataFrame([(i, r.item) for i, r in enumerate(rows)], f"query int, item {item_kind}")
        found = found.unionByName(
            scored.where("score > 0").withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top)
            .join(F.broadcast(names), "query").select(F.col("item").alias(query_key), "rank", F.col("id").alias(key), "score"))
    return found
