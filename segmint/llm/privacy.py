"""Sanitising of personal data and of the words that give it away.

E-mail and IP addresses, card and phone numbers are found by their form.
Taking such a value out is not enough where other words of the document tell a
reader which value stood there.  How much they tell is measured over the corpus: a
word discloses a value as far as knowing that a document holds the word lowers
the information needed to name the value.  Such words are sanitised wherever they
stand in a document that holds the value.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.llm.bytetext import LETTERS, column_bytes, range_hashes, slices, word_hashes, word_windows
from segmint.llm.slots import in_slots, marked_slots
from segmint.llm.storage import materialise

KINDS = ("email", "ip", "card", "phone")
LABEL = {kind: f"[{kind.upper()}]" for kind in KINDS}
LEAST_BYTES = 3
PART_ENDS = (1, 4, 16, 64)
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMERIC = re.compile(r"[+0-9][0-9(). -]+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str):
    """Addresses from left to right.  The local part is read backwards from each @, which keeps long runs linear."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all personal data, by kind in the order of ``KINDS``, then by start."""
    found = {kind: [] for kind in KINDS}
    found["email"] = list(_emails(text))
    for part in NUMERIC.finditer(text):
        value, base = part.group(), part.start()
        if len(value) < 7:
            continue
        for m in IP.finditer(value):
            if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m.group().split(".")):
                found["ip"].append((base + m.start(), base + m.end()))
        for m in CARD.finditer(value):
            digits = m.group().replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                found["card"].append((base + m.start(), base + m.end()))
        for m in PHONE.finditer(value):
            if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
                found["phone"].append((base + m.start(), base + m.end()))
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def _hash(*parts: str) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(parts).encode(), digest_size=8).digest(), "little", signed=True)


def _words(texts: list[str]):
    """``row, hash, start, end`` of every word of at least ``LEAST_BYTES`` bytes outside personal data, in code points."""
    blank = []
    for text in texts:
        out, at = [], 0
        for start, end in sorted((a, b) for _, a, b in personal_spans(text)):
            if end > at:
                out += text[at:start], " " * (end - max(at, start))
                at = end
        blank.append("".join(out) + text[at:])
    column = pa.array(blank, pa.string())
    data, offsets = column_bytes(column)
    point = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    for part, first, last, pos in word_windows(column, between=LETTERS):
        long = last - first >= LEAST_BYTES - 1
        first, last = first[long], last[long]
        row = np.searchsorted(offsets, first + pos, "right") - 1
        yield row, range_hashes(part, first, last).view(np.int64), point[first + pos] - point[offsets[row]], point[last + pos + 1] - point[offsets[row]]


def personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, text_key, spans, values``: personal data in every whole text, and a hash of each different value.

    ``text_key`` tells rows of equal ``key`` but different text apart.
    """
    def find(batches):
        for batch in batches:
            rows = []
            for value in batch.column(2):
                x = value.as_py() or ""
                spans = personal_spans(x)
                rows.append({"spans": [dict(zip(("kind", "start", "end"), s)) for s in spans],
                             "values": sorted({_hash(kind, x[a:b].lower()) for kind, a, b in spans})})
            made = pa.RecordBatch.from_pylist(rows, schema=found)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *made.columns], names=[key, "text_key", *found.names])

    found = pa.schema([
        ("spans", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))),
        ("values", pa.list_(pa.int64()))])
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.xxhash64(text).alias("text_key"), F.col(text)).mapInArrow(
        find, f"`{key}` {kind}, text_key long, spans array<struct<kind:string,start:long,end:long>>, values array<long>")


def _texts_of(docs: DataFrame, keys: DataFrame, text: str) -> DataFrame:
    """``text_key, text`` and the other columns of ``keys`` for the texts that it lists, each once."""
    return docs.select(F.xxhash64(text).alias("text_key"), F.col(text).alias("text")).join(keys, "text_key").dropDuplicates(["text_key"])


def _document_words(texts: DataFrame) -> DataFrame:
    """``text_key, word`` for the different words of every text; ``texts`` is text_key, text."""
    def find(batches):
        for batch in batches:
            for a, b in slices(batch.column(1), 4 << 20):
                own = [np.stack([row, word]) for row, word, _, _ in _words(batch.column(1)[a:b].to_pylist())]
                pairs = np.unique(np.concatenate(own, axis=1), axis=1) if own else np.zeros((2, 0), np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b].take(pa.array(pairs[0])), pa.array(pairs[1])], names=["text_key", "word"])

    return texts.mapInArrow(find, "text_key long, word long")


def _word_counts(docs: DataFrame, words: DataFrame, text: str) -> DataFrame:
    """``word, n_word``: in how many of the documents each of ``words`` stands; others may be among them."""
    shared = docs.sparkSession.sparkContext.broadcast(marked_slots(words, "word"))

    def count(batches):
        for batch in batches:
            for a, b in slices(batch.column(0), 4 << 20):
                found, starts = word_hashes(batch.column(0)[a:b], between=LETTERS)
                at = np.flatnonzero(in_slots(shared.value, found))
                row = np.searchsorted(starts, at, "right") - 1
                pairs = np.unique(np.stack([row, found[at].view(np.int64)]), axis=1)
                word, n = np.unique(pairs[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], names=["word", "n_word"])

    return docs.select(text).mapInArrow(count, "word long, n_word long").groupBy("word").agg(F.sum("n_word").alias("n_word"))


def _corpus_counts(docs: DataFrame, words: DataFrame, text: str) -> DataFrame:
    """``word, n_word``: in how many documents of the corpus each of ``words`` stands, if in no more than its ``limit``.

    The corpus is counted in parts, each larger than all before it.  A word
    beyond its limit is not counted any further, so common words, which stand
    everywhere, cost little however long the corpus and the list of words are.
    """
    part, words = F.pmod(F.xxhash64(text), F.lit(PART_ENDS[-1])), words.withColumn("n_word", F.lit(0).cast("long"))
    for first, end in zip((0, *PART_ENDS), PART_ENDS):
        found = _word_counts(docs.where((part >= first) & (part < end)), words, text).withColumnRenamed("n_word", "more")
        total = F.col("n_word") + F.coalesce("more", F.lit(0))
        words = materialise(words.join(found, "word", "left").select("word", "limit", total.alias("n_word")).where("n_word <= limit"), "rare-words")
    return words.select("word", "n_word")


def disclosing_words(docs: DataFrame, found: DataFrame, generalise_at: float, remove_at: float, min_texts: int,
                     text: str = "text") -> DataFrame:
    """Words that disclose a value of their document: ``text_key, word, remove``.

    Disclosure is the pointwise mutual information of word and value, counted
    over whole documents of the corpus, over the value's own information: 1 if the word settles
    which value it is, 0 if it tells nothing.  A word that stands with a
    value in fewer than ``min_texts`` different texts is no evidence.

    Values that stand in the same documents count as one, and so do words, so
    a document with very many of both gives few pairs.
    """
    total = docs.count()
    held = found.where(F.size("values") > 0).groupBy("text_key").agg(F.count(F.lit(1)).alias("copies"), F.first("values").alias("values"))
    held = materialise(held.select("text_key", "copies", F.explode("values").alias("value")), "values")

    def together(rows: DataFrame, name: str) -> DataFrame:
        """Each recurring ``name`` with its group, those that stand in the same texts, and its number of documents."""
        place = F.xxhash64("text_key")
        same = (rows.groupBy(name).agg(F.count(F.lit(1)).alias("texts"), F.sum("copies").alias("docs"),
                                       F.bit_xor(place).alias("x"), F.bit_xor(F.xxhash64(place, F.lit(1))).alias("y"))
                .where(F.col("texts") >= min_texts))
        return same.select(name, F.xxhash64("texts", "x", "y").alias(f"{name}s"), F.col("docs").alias(f"n_{name}"))

    values = materialise(held.join(together(held, "value"), "value").select("text_key", "copies", "values", "n_value").distinct(), "recurring-values")
    copies = materialise(values.select("text_key", "copies").distinct(), "value-texts")
    words = materialise(_document_words(_texts_of(docs, copies, text).select("text_key", "text")).join(copies, "text_key"), "value-words")
    groups = materialise(together(words, "word").withColumnRenamed("n_word", "n_near"), "word-groups")
    placed = materialise(words.join(groups, "word").select("text_key", "words", "n_near").distinct(), "placed-words")
    known = F.log2(F.lit(total) / F.col("n_value"))

    def disclosure(n_word: str) -> Column:
        gained = F.log2(F.col("both") * F.lit(total) / (F.col(n_word) * F.col("n_value")))
        return F.when(known > 0, gained / known).otherwise(0.0)

    # A word stands in the corpus at least as often as beside the values.  One that tells too little even
    # if it stands nowhere else needs no count over the corpus, and common words are ruled out before they are paired.
    able = F.log2("n_near") <= F.log2("n_value") + (1 - generalise_at) * known + 1e-9
    pairs = materialise(
        placed.join(values, "text_key").where(able).groupBy("words", "values", "n_near", "n_value")
        .agg(F.count(F.lit(1)).alias("texts"), F.sum("copies").alias("both"))
        .where((F.col("texts") >= min_texts) & (disclosure("n_near") >= generalise_at - 1e-9)), "word-pairs")
    # The most documents that a word may stand in and still disclose one of its values, with room for rounding.
    limit = F.when(known > 0, F.col("both") * F.lit(total) / F.col("n_value") * F.pow(F.lit(2.0), -generalise_at * known) * (1 + 1e-6))
    limits = pairs.groupBy("words").agg(F.max(F.coalesce(limit, F.lit(float(total)))).alias("limit"))
    telling = materialise(groups.join(limits, "words").select("word", "words", "limit"), "telling-words")
    counted = materialise(telling.select("word", "words").join(_corpus_counts(docs, telling.select("word", "limit"), text), "word"), "counted-words")
    # Words of a group that are equally common in the corpus disclose alike.
    told = (pairs.join(counted.select("words", "n_word").distinct(), "words").withColumn("disclosure", disclosure("n_word"))
            .where(F.col("disclosure") >= generalise_at)
            .select("words", "n_word", "values", (F.col("disclosure") >= remove_at).alias("remove")))
    return (told.join(values.select("text_key", "values"), "values").join(placed.select("text_key", "words"), ["text_key", "words"])
            .join(counted, ["words", "n_word"]).groupBy("text_key", "word").agg(F.max("remove").alias("remove")))


def _placed(texts: DataFrame) -> DataFrame:
    """``text_key, words``: where the words that ``told`` lists for a text stand in it."""
    def find(batches):
        for batch in batches:
            told = [{t["word"]: t["remove"] for t in x} for x in batch.column(2).to_pylist()]
            words = [[] for _ in told]
            for part in _words(batch.column(1).to_pylist()):
                for row, word, start, end in zip(*(x.tolist() for x in part)):
                    if word in told[row]:
                        words[row].append({"start": start, "end": end, "remove": told[row][word]})
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, kind)], names=["text_key", "words"])

    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("remove", pa.bool_())]))
    return texts.mapInArrow(find, "text_key long, words array<struct<start:long,end:long,remove:boolean>>")


def sensitive_spans(docs: DataFrame, generalise_at: float = 0.8, remove_at: float = 0.95, min_texts: int = 3,
                    text: str = "text", key: str = "doc_id") -> DataFrame:
    """All spans to sanitise in every text: personal data, then the words that disclose it.

    Returns ``key, text_key, spans, words``, one row per input row.  ``spans``
    are the personal data (kind, start, end) and ``words`` the disclosing words
    (start, end, remove).  A null or empty text has none.
    """
    found = materialise(personal_data(docs, text, key), "personal-data")
    told = disclosing_words(docs, found, generalise_at, remove_at, min_texts, text)
    told = materialise(told.groupBy("text_key").agg(F.collect_list(F.struct("word", "remove")).alias("told")), "disclosing-words")
    return found.drop("values").join(_placed(_texts_of(docs, told, text).select("text_key", "text", "told")), "text_key", "left").select(
        key, "text_key", "spans", "words")


def redact(text: str, spans: list, words: list) -> str:
    """The text with personal data replaced by its kind and disclosing words generalised or removed."""
    edits = [(s["start"], s["end"], LABEL[s["kind"]]) for s in spans]
    edits += [(w["start"], w["end"], "" if w["remove"] else "[WORD]") for w in words]
    out, at = [], 0
    for start, end, new in sorted(edits):
        if start >= at:
            out += text[at:start], new
        at = max(at, end)
    return "".join(out) + text[at:]


def sanitise(docs: DataFrame, text: str = "text", key: str = "doc_id", **thresholds) -> DataFrame:
    """The documents with sanitised texts; columns as given, null texts stay null.

    Rows of equal text are sanitised alike and all stay.
    """
    found = (sensitive_spans(docs, text=text, key=key, **thresholds).where(F.size("spans") > 0).dropDuplicates(["text_key"])
             .select(F.col("text_key").alias("_text_key"), F.col("spans").alias("_spans"), F.col("words").alias("_words")))

    def edit(texts, spans, words):
        import pandas as pd

        return pd.Series([x if s is None else redact(x, s, w if w is not None else []) for x, s, w in zip(texts, spans, words)])

    apply = F.pandas_udf(edit, "string")
    return (docs.join(found, F.xxhash64(text) == F.col("_text_key"), "left")
            .withColumn(text, apply(F.col(text), F.col("_spans"), F.col("_words"))).select(*docs.columns))
