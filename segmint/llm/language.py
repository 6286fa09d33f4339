"""Language identification by compression.

Each language is a zstandard dictionary of raw text.  A text belongs to the
language whose dictionary lets it be encoded smallest; a text that two
languages encode about equally well is rejected.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
# Own texts are tried in pieces of so many bytes; a text may be encoded so much larger than the worst of them.
TRIAL, SLACK = 200, 1.1
NO_LETTER = re.compile(r"[\W\d_]+")


class LanguageCoder:
    """Encodes text with the dictionary of every language.

    ``samples`` lists ``(language, text)``, the most common language first;
    ties go to the earlier one.
    """

    def __init__(self, samples: list[tuple[str, str]], level: int = 3, window: int = 4096):
        import zstandard

        def coder(content: bytes) -> zstandard.ZstdCompressor:
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=level)
            return zstandard.ZstdCompressor(level=level, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False)

        self.names, self.window, self.coders, self.limits = [name for name, _ in samples], window, [], []
        for _, sample in samples:
            content = NO_LETTER.sub(" ", sample.lower()).encode()
            self.coders.append(coder(content))
            # How small the language's own texts become that its dictionary doesn't hold.
            cut = len(content) * 7 // 8
            trial, own = coder(content[:cut]), [content[i: i + TRIAL] for i in range(cut, len(content) - TRIAL, TRIAL)]
            self.limits.append(SLACK * max((len(trial.compress(x)) / TRIAL for x in own), default=np.inf))

    def best(self, text: str) -> tuple[str, float, int, bool]:
        """The best language, the share by which it beats the next one, the text's letter bytes, and whether it reads like that language."""
        letters = NO_LETTER.sub(" ", text.lower()).strip()
        # Fractions and circled numbers pass for parts of words, but are no letters.
        if not self.coders or not any(map(str.isalpha, letters)):
            return UNDETERMINED, 0.0, 0, True
        letters = letters.encode()
        parts = [letters[i: i + self.window] for i in range(0, len(letters), self.window)]
        sizes = [sum(len(coder.compress(p)) for p in parts) for coder in self.coders]
        order = np.argsort(sizes, kind="stable")
        gain = 1 - sizes[order[0]] / sizes[order[1]] if len(sizes) > 1 else 1.0
        return self.names[order[0]], float(gain), len(letters), sizes[order[0]] <= self.limits[order[0]] * len(letters)


def language_samples(labelled: DataFrame, pieces: int = 256, piece_chars: int = 1000, text: str = "text",
                     lang: str = "lang") -> list[tuple[str, str]]:
    """Dictionary content of each language: the starts of up to ``pieces`` of its labelled texts.

    The texts are dealt into ``pieces`` groups by a hash of their content and
    one of each group is taken, so the sample does not depend on the order or
    on copies, and never exceeds ``pieces * piece_chars`` characters a
    language.  Rows without text or language are left out.
    """
    hashed = (labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
              .where("lang is not null and text is not null").withColumn("h", F.xxhash64("text")))
    chosen = (hashed.groupBy("lang", F.pmod("h", F.lit(pieces))).agg(F.min("h").alias("h"), F.count(F.lit(1)).alias("n"))
              .select("lang", "h", "n").collect())
    if not chosen:
        return []
    common: dict[str, int] = {}
    for r in chosen:
        common[r.lang] = common.get(r.lang, 0) + r.n
    rows = (hashed.where(F.col("h").isin([r.h for r in chosen]))
            .groupBy("lang", "h").agg(F.min(F.substring("text", 1, piece_chars)).alias("piece")).collect())
    texts = {(r.lang, r.h): r.piece for r in rows}
    return [(name, " ".join(texts[r.lang, r.h] for r in sorted(chosen, key=lambda r: r.h) if r.lang == name))
            for name in sorted(common, key=lambda name: (-common[name], name))]


def identify(docs: DataFrame, samples: list[tuple[str, str]], min_gain: float = 0.01, min_letters: int = 64,
             text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_rejected`` to ``docs``.

    The whole text is encoded.  ``lang_score`` is the share by which the best
    language's encoding is smaller than the next one's.  Rejected are texts
    without a letter (``und``, also null and empty ones) and texts of at least
    ``min_letters`` bytes of letters that either score below ``min_gain`` or
    can't be encoded nearly as small as the language's own texts; shorter texts
    are too short to tell and keep their best guess.  Columns of these names are
    replaced; all others pass through.
    """
    added = ["lang_pred", "lang_score", "lang_rejected"]
    kept = docs.drop(*added)
    content = docs.sparkSession.sparkContext.broadcast(samples)
    names, at = [*kept.columns, *added], kept.columns.index(text)

    def predict(batches):
        coder = LanguageCoder(content.value)
        for batch in batches:
            found = [coder.best(x.as_py() or "") for x in batch.column(at)]
            rejected = [name == UNDETERMINED or (n >= min_letters and (gain < min_gain or not usual)) for name, gain, n, usual in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64()), pa.array(rejected, pa.bool_())],
                names=names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(predict, schema + ", lang_pred string, lang_score double, lang_rejected boolean")
