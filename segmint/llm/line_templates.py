"""Removal of boilerplate lines by their template.

Lines are sorted into a tree of fixed depth: by their number of tokens, then by
their leading tokens.  Within a leaf, fields that vary from line to line are
generalised, which leaves the template that the lines were made from.  Lines
whose template recurs across documents are dropped.

Everything here is DataFrame functions; lines travel as hashes wherever their
text is not needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.llm.storage import materialise

FIELD = "<*>"
# A token in fewer of its template's documents is the value of a field.
CONSTANT_SHARE = 0.5
# A token that holds a digit; the look-behind and possessive parts keep the search linear.
NUMBERED = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
OTHER_SPACE = r"[\t\r\f\x0B]"


def _lines(docs: DataFrame, text: str, key: str, depth: int, min_tokens: int) -> DataFrame:
    """Every line that holds a letter: ``key, copy, place, line, leaf``.

    ``copy`` tells texts apart.  Numbered tokens of longer lines are generalised
    already; short lines stand for themselves and have no ``leaf``.
    """
    spaced = F.when(F.col(text).rlike(OTHER_SPACE), F.translate(text, "\t\r\f\x0b", "    ")).otherwise(F.col(text))
    lines = (docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("copy"), F.posexplode(F.split(spaced, "\n")).alias("place", "line"))
             .select("key", "copy", "place", F.trim("line").alias("line")).where(F.col("line").rlike(r"\p{L}")))
    line = F.col("line")
    tokens = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    long = lines.withColumn("tokens", tokens).withColumn("line", F.when(
        (F.col("tokens") >= min_tokens) & line.rlike("[0-9]"), F.regexp_replace(line, NUMBERED, FIELD)).otherwise(line))
    leaf = F.when(F.col("tokens") >= min_tokens, F.xxhash64("tokens", F.substring_index("line", " ", depth)))
    return long.select("key", "copy", "place", "line", leaf.alias("leaf"))


def _recurring(lines: DataFrame, places: DataFrame, min_docs: int, min_constant: float) -> DataFrame:
    """Hashes ``h`` of all lines that stand, or whose template stands, in at least ``min_docs`` different texts.

    ``places`` holds the hashes of ``lines``, which is read again only for the
    text of lines that may belong to a template.
    """
    # One occurrence of each line, its spot, is enough to read the text again; so a common line's text isn't gathered.
    spot = F.xxhash64("key", "copy", "place").alias("spot")
    counted = materialise(places.select("h", "leaf", "copy", spot).groupBy("h", "leaf", "copy").agg(F.min("spot").alias("spot"))
                          .groupBy("h", "leaf").agg(F.count(F.lit(1)).alias("docs"), F.min("spot").alias("spot")), "lines")
    plain = counted.where(F.col("docs") >= min_docs).select("h")
    # Only leaves with several different lines can hold a variable field.
    leaves = counted.where("leaf is not null").groupBy("leaf").agg(F.count(F.lit(1)).alias("lines"), F.sum("docs").alias("all")).where(
        (F.col("lines") > 1) & (F.col("all") >= min_docs)).select("leaf")
    open_lines = counted.join(leaves, "leaf", "left_semi")
    content = (lines.where("leaf is not null").select(F.xxhash64("line").alias("h"), spot, "line")
               .join(open_lines.select("h", "spot"), ["h", "spot"], "left_semi").select("h", "line").dropDuplicates(["h"]))
    tokens = materialise(content.join(open_lines, "h").select(
        "h", "leaf", "docs", F.posexplode(F.split("line", " ")).alias("place", "token")), "line-tokens")
    common = (tokens.groupBy("leaf", "place", "token").agg(F.sum("docs").alias("seen"))
              .where(F.col("seen") >= min_docs))
    shaped = (tokens.where(F.col("token") != FIELD).join(common, ["leaf", "place", "token"])
              .groupBy("h").agg(F.collect_list(F.struct("seen", F.xxhash64("place", "token").alias("part"))).alias("parts")))
    sized = tokens.groupBy("h").agg(F.first("leaf").alias("leaf"), F.first("docs").alias("docs"),
                                    F.ceil(min_constant * F.count(F.lit(1))).cast("int").alias("least"))
    # A template's constant tokens stand in all of its documents, so the rarest of the ``least`` most common ones tells their number.
    matched = (shaped.join(sized, "h").where(F.size("parts") >= F.col("least"))
               .withColumn("group", F.get(F.sort_array(F.transform("parts", lambda p: p["seen"]), asc=False), F.greatest(F.col("least"), F.lit(1)) - 1))
               .withColumn("constant", F.filter("parts", lambda p: p["seen"] >= CONSTANT_SHARE * F.col("group")))
               .select("h", "leaf", "docs", F.xxhash64(F.sort_array(F.transform("constant", lambda p: p["part"]))).alias("template")))
    recurring = matched.groupBy("leaf", "template").agg(F.sum("docs").alias("all")).where(F.col("all") >= min_docs)
    return plain.unionByName(matched.join(recurring, ["leaf", "template"]).select("h")).distinct()


def drop_recurring_lines(docs: DataFrame, depth: int = 4, min_tokens: int = 5, min_docs: int = 3,
                         min_constant: float = 0.7, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with every recurring line taken out of ``text``, and ``lines_dropped``.

    ``depth`` leading tokens and the number of tokens lead to a leaf;
    a template must keep at least ``min_constant`` of its tokens constant.
    Lines of fewer than ``min_tokens`` tokens, and so lines of scripts without
    spaces, are too short for a template: they go when the same line stands in
    ``min_docs`` documents.  Lines without a letter always stay.  A null text
    stays null; an empty table gives an empty result.  Documents of the same
    text count as one when lines are judged, and all rows are returned, also
    those with a null or repeated key.
    """
    lines = _lines(docs, text, key, depth, min_tokens)
    places = materialise(lines.select("key", "copy", "place", F.xxhash64("line").alias("h"), "leaf"), "line-places")
    recurring = materialise(_recurring(lines, places, min_docs, min_constant), "recurring-lines")
    dropped = (places.join(recurring, "h").groupBy("key", "copy").agg(F.collect_set("place").alias("places"))
               .select(F.col("key").alias("dropped_key"), F.col("copy").alias("dropped_copy"), "places"))
    rows = docs.drop("lines_dropped")
    held = rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("doc"), F.col(key).alias("key"), F.xxhash64(text).alias("copy"))
    joined = held.join(dropped, F.col("key").eqNullSafe(F.col("dropped_key")) & (F.col("copy") == F.col("dropped_copy")), "left")

    def without(content: Column) -> Column:
        # The lines are bound to a name, so that the text is split once, and kept places are found by hashing.
        kept = lambda all_lines: F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("places"))
        return F.transform(F.array(F.split(content, "\n")), lambda all_lines: F.array_join(
            F.transform(kept(all_lines), lambda place: F.get(all_lines, place)), "\n"))[0]

    content = F.col("doc").getField(text)
    return joined.select(
        *(F.when(F.col("places").isNull(), content).otherwise(without(content)).alias(c) if c == text else F.col("doc").getField(c).alias(c)
          for c in rows.columns),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("lines_dropped"))
