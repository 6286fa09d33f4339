"""Token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from segmint.llm.encoder import PieceEncoder, tokenizer_text


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    Returns ``key, n_bytes, n_tokens, over_limit``, one row per input row.
    Texts are encoded in windows of equal bytes, whatever their number; a long
    text spans several windows, cut where no token can be split.  Null counts
    as an empty text with no tokens; repeated rows are counted one by one.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer_path))

    def counts(batches):
        encoder = PieceEncoder(content.value, lengths_only=True)
        for batch in batches:
            texts = batch.column(1)
            n = encoder.lengths(texts)
            size = pc.cast(pc.fill_null(pc.binary_length(texts), 0), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), size, pa.array(n), pa.array(n > limit)],
                names=[key, "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        counts, f"`{key}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
