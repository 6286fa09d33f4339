"""How the sources of a language differ in the words that they use.

Only terms in enough documents of a language take part.  They are found by
prefix refinement: prefixes of a few bytes are counted first, and only those in
enough documents are extended, so the long tail of rare terms is mostly dropped
before it is ever written out.  Then the share of each kept term in every source
is compared with the other sources and with the whole language, all in
integers.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmint.llm.bytetext import LETTERS, column_bytes, mix, range_hashes, slices, word_windows
from segmint.llm.slots import in_slots, marked_slots
from segmint.llm.storage import materialise

SCALE = 1_000_000_000
FIRST_PREFIX = 6
TERMS_PER_BLOCK, SOURCES_PER_BLOCK = 4096, 256

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM (SELECT *, row_number() OVER () AS r FROM documents)),
rows AS (SELECT row_number() OVER () AS doc, * FROM docs),
words AS (SELECT doc, lang, source, unnest(terms) AS term FROM rows),
kept AS (SELECT lang, term, count(*) AS total FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
v AS (SELECT lang, count(*) AS v, sum(total) AS n FROM kept GROUP BY lang),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT s.lang, s.source, k.term, k.total, count(w.term) AS n
    FROM sources s JOIN kept k ON s.lang = k.lang
    LEFT JOIN words w ON w.lang = s.lang AND w.source = s.source AND w.term = k.term
    GROUP BY ALL),
sized AS (SELECT *, sum(n) OVER (PARTITION BY lang, source) AS group_n FROM counts),
shares AS (
    SELECT s.lang, source, term, s.n,
           1 + (1000000000::HUGEINT * (s.n + 2)) // (group_n::HUGEINT + 2 * v) AS p,
           1 + (1000000000::HUGEINT * (total + 2)) // (v.n::HUGEINT + 2 * v) AS q
    FROM sized s JOIN v ON s.lang = v.lang),
pairs AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           coalesce((SELECT sum(((x.p - y.p) * (x.p - y.p)) // (x.p + y.p)) FROM shares x JOIN shares y ON x.term = y.term
                     WHERE x.lang = a.lang AND y.lang = a.lang AND x.source = a.source AND y.source = b.source), 0)::BIGINT AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source),
telling AS (
    SELECT lang, source, 'term' AS part, term AS item, (((p - q) * (p - q)) // (p + q))::BIGINT AS value
    FROM shares WHERE n > 0 AND p > q)
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
    FROM (SELECT * FROM pairs UNION ALL SELECT * FROM telling))
WHERE part = 'pair' OR rank <= 10
"""


def _codes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's string among the different ones, and a hash of each of these."""
    encoded = values.dictionary_encode()
    hashes = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in encoded.dictionary.to_pylist()]
    return np.asarray(encoded.indices, dtype=np.int64), np.array(hashes, dtype=np.uint64)


def _first_of_each(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that sorts ``keys``, where each run of equal ones begins in it, and the length of each run."""
    order = np.argsort(keys)
    ranked = keys[order]
    begin = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return order, begin, np.diff(np.append(begin, len(keys)))


def _keys(data: np.ndarray, first: np.ndarray, last: np.ndarray, lang_hash: np.ndarray, goes_on: np.ndarray | bool) -> np.ndarray:
    """One number per prefix and language; a whole term differs from the equal prefix of a longer one."""
    return mix(range_hashes(data, first, last) ^ lang_hash) ^ np.uint64(1) * np.asarray(goes_on, dtype=np.uint64)


def _prefix_counts(texts: pa.Array, langs: pa.Array, sources: pa.Array, shorter: int, length: int, open_: np.ndarray | None):
    """Documents and occurrences of every prefix of ``length`` bytes, or whole term up to that length.

    Only terms longer than ``shorter`` count, and of these only the ones whose
    prefix of that length is marked in ``open_``.  Terms are counted by source,
    prefixes over all sources of the language.
    """
    offsets = column_bytes(texts)[1]
    lang, lang_hash = _codes(langs)
    source, _ = _codes(sources)
    keys, rows, firsts, sizes = ([np.zeros(0, kind)] for kind in (np.uint64, np.int64, np.int64, np.int64))
    for data, first, last, pos in word_windows(texts, between=LETTERS):
        size = last - first + 1
        row = np.searchsorted(offsets, first + pos, "right") - 1
        own = lang_hash[lang[row]]
        if open_ is not None:
            at = np.flatnonzero(size > shorter)
            parent = _keys(data, first[at], first[at] + shorter - 1, own[at], True)
            at = at[in_slots(open_, parent)]
            first, size, row, own = first[at], size[at], row[at], own[at]
        keys.append(_keys(data, first, first + np.minimum(size, length) - 1, own, size > length))
        rows.append(row)
        firsts.append(first + pos)
        sizes.append(size)
    key, row, first, size = (np.concatenate(x) for x in (keys, rows, firsts, sizes))
    # Once per document, then once per source or, for a prefix, once per language.
    order, begin, n = _first_of_each(mix(key ^ mix(row.astype(np.uint64))))
    one = order[begin]
    group = np.where(size[one] > length, 0, source[row[one]] + 1)
    order, begin, docs = _first_of_each(mix(key[one] ^ mix(group.astype(np.uint64) + np.uint64(1 << 40))))
    total = np.add.reduceat(n[order], begin) if len(begin) else n
    return one[order[begin]], key, row, first, size, docs, total


def _level(docs: DataFrame, shorter: int, length: int, open_: np.ndarray | None, min_docs: int) -> DataFrame:
    """``lang, source, key, term, n`` of the terms and prefixes in at least ``min_docs`` documents of their language.

    Only terms longer than ``shorter`` count.  For a prefix that goes on, ``lang``, ``source`` and ``term`` are null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(open_)

    def count(batches):
        for batch in batches:
            for a, b in slices(batch.column(0), 8 << 20):
                texts, langs, sources = (batch.column(i)[a:b] for i in range(3))
                at, key, row, first, size, n_docs, total = _prefix_counts(texts, langs, sources, shorter, length, shared.value)
                data = column_bytes(texts)[0]
                terms = [None if size[i] > length else data[first[i]: first[i] + size[i]].tobytes().decode() for i in at]
                rows = pa.array(row[at], mask=size[at] > length)
                yield pa.RecordBatch.from_arrays(
                    [langs.take(rows), sources.take(rows), pa.array(key[at].view(np.int64)),
                     pc.ascii_lower(pa.array(terms, pa.string())), pa.array(n_docs, pa.int64()), pa.array(total, pa.int64())],
                    names=["lang", "source", "key", "term", "docs", "n"])

    found = docs.mapInArrow(count, "lang string, source string, key long, term string, docs long, n long")
    # The rare ones, by far the most, go by their keys before strings are compared or anything is written.
    # Two terms may share a key, so those that are left are judged by the term itself.
    near = found.withColumn("all", F.sum("docs").over(Window.partitionBy("key"))).where(F.col("all") >= min_docs)
    counts = near.groupBy("key", "lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    whole = F.sum("docs").over(Window.partitionBy("key", "lang", "term"))
    return materialise(counts.withColumn("all", whole).where(F.col("all") >= min_docs).select("lang", "source", "key", "term", "n"), "prefixes")


def _open_slots(level: DataFrame) -> np.ndarray | None:
    """Marks the prefixes that go on; None if there are none.

    Two prefixes may share a slot, which lets a rare one through to the next
    level, where its terms are counted exactly.
    """
    kept = level.where("term is null")
    return None if kept.isEmpty() else marked_slots(kept, "key")


def frequent_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang, source, term, n`` for the terms in at least ``min_docs`` documents of their language; ``docs`` is text, lang, source."""
    shorter, length, open_, out = 0, FIRST_PREFIX, None, None
    while True:
        level = _level(docs, shorter, length, open_, min_docs)
        # A term's length settles its level, so each level can be judged alone.
        terms = level.where("term is not null")
        out = terms if out is None else out.unionByName(terms)
        open_ = _open_slots(level)
        if open_ is None:
            break
        shorter, length = length, 2 * length
    return out.select("lang", "source", "term", "n")


def _share(n: Column | str, total: str) -> Column:
    """``1 + floor(SCALE * (n + 2) / total)`` without rounding or overflow."""
    return F.expr(f"1 + (cast({SCALE} as decimal(10, 0)) * cast({n} + 2 as decimal(20, 0))) div cast({total} as decimal(20, 0))")


def _distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _pair_sums(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, part_sum, terms``: distances of two sources over the terms that occur in their blocks.

    Terms and sources are dealt into blocks, and each task compares the
    sources of two blocks over one block of terms.
    """
    terms = F.pmod(F.xxhash64("term"), F.greatest(F.lit(1), F.ceil(F.col("v") / TERMS_PER_BLOCK))).alias("terms")
    own, other = (F.array_sort(F.array(F.col("block"), F.col("with")))[i] for i in (0, 1))
    cell = ["lang", "terms", "a", "b"]

    def meet(rows: DataFrame) -> DataFrame:
        return rows.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("a", own).withColumn("b", other)

    def compare(key, present, known):
        names, base = known["source"].to_pylist(), known["rest"].to_numpy()
        place = {name: i for i, name in enumerate(names)}
        term = np.asarray(present["term"].combine_chunks().dictionary_encode().indices, dtype=np.int64)
        table = np.repeat(base[:, None], term.max(initial=-1) + 1, axis=1)
        table[[place[s] for s in present["source"].to_pylist()], term] = present["p"].to_numpy()
        block, out = known["block"].to_numpy(), []
        for i in np.flatnonzero(block == key[2].as_py()):
            others = np.flatnonzero(block == key[3].as_py())
            gap = table[others] - table[i]
            out += [(names[i], names[j], v) for j, v in zip(others, (gap * gap // (table[others] + table[i])).sum(axis=1).tolist()) if i != j]
            if key[2] != key[3]:
                out += [(b, a, v) for a, b, v in out[-len(others):]]
        source, item, value = zip(*out) if out else ((),) * 3
        return pa.table({"lang": pa.array([key[0].as_py()] * len(out), pa.string()), "source": pa.array(source, pa.string()),
                         "item": pa.array(item, pa.string()), "part_sum": pa.array(value, pa.int64()),
                         "seen": pa.array([table.shape[1]] * len(out), pa.int64())})

    left = meet(counts.join(groups.select("lang", "source", "block", "blocks", "v"), ["lang", "source"]).withColumn("terms", terms))
    used = left.select(*(F.col(c).alias(c) for c in cell)).distinct()
    right = meet(groups).join(used, ["lang", "a", "b"]).select(*cell, "source", "block", "rest")
    return (left.select(*cell, "source", "term", "p").groupBy(*cell).cogroup(right.groupBy(*cell))
            .applyInArrow(compare, "lang string, source string, item string, part_sum long, seen long")
            .groupBy("lang", "source", "item").agg(F.sum("part_sum").alias("part_sum"), F.sum("seen").alias("seen")))


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10, text: str = "text", lang: str = "lang",
                      source: str = "source") -> DataFrame:
    """How far the sources of each language are apart, and which terms set a source off.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` compares a
    source with every other one of its language; part ``term`` lists the ``top``
    terms that it uses more than the language as a whole.  A null text,
    language or source counts as an empty one, every row is a document, and an
    empty table gives an empty result.
    """
    plain = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((text, "text"), (lang, "lang"), (source, "source"))))
    counts = materialise(frequent_terms(plain, min_docs), "source-terms")
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("total"))
    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("total").alias("lang_n"))
    block = F.floor((F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1) / SOURCES_PER_BLOCK).cast("int")
    groups = (plain.select("lang", "source").distinct()
              .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("group_n")), ["lang", "source"], "left")
              .join(sizes, "lang", "left").fillna(0, ["group_n", "v", "lang_n"])
              .withColumn("rest", F.when(F.col("v") > 0, _share("0", "group_n + 2 * v")))
              .withColumn("block", block).withColumn("blocks", F.max(block).over(Window.partitionBy("lang")) + 1))
    groups = materialise(groups, "sources")
    shares = counts.join(groups.select("lang", "source", "group_n", "v"), ["lang", "source"]).withColumn("p", _share("n", "group_n + 2 * v"))
    sums = _pair_sums(shares.select("lang", "source", "term", "p"), groups)
    others = groups.select("lang", F.col("source").alias("item"), F.col("rest").alias("item_rest"))
    pairs = (groups.join(others, "lang").where("source != item").join(sums, ["lang", "source", "item"], "left")
             .withColumn("unseen", F.col("v") - F.coalesce("seen", F.lit(0)))
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     F.coalesce(F.coalesce("part_sum", F.lit(0)) + F.col("unseen") * _distance("rest", "item_rest"), F.lit(0)).alias("value")))
    whole = terms.join(sizes, "lang").select("lang", "term", _share("total", "lang_n + 2 * v").alias("q"))
    telling = (shares.join(whole, ["lang", "term"]).where("p > q")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance("p", "q").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(telling.withColumn("rank", rank).where(F.col("rank") <= top))
