"""Packing of documents into fixed-size training windows by best-fit decreasing.

A document becomes its token ids followed by an end id.  A document longer
than a window is first cut into full windows; what remains of it is packed
like any short document, into the open window that it fills best.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.llm.bytetext import slices
from segmint.llm.encoder import PieceEncoder, tokenizer_text

BLOCK_BYTES = 16 << 20


class OpenWindows:
    """Open windows in a segment tree over their remaining capacity."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _add(self, room: int, n: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += n
            node >>= 1

    def put(self, window: int, room: int) -> None:
        if room:
            self.windows[room].append(window)
            self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return ``(window, room)`` of least room that holds ``length``; None if there is none."""
        node = length + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.windows[room].pop(), room


def best_fit(lengths, size: int) -> list[tuple[int, int]]:
    """``(window, offset)`` of each piece, for pieces given in decreasing length."""
    free, made, out = OpenWindows(size), 0, []
    for n in lengths:
        window, room = free.take(n) or (made, size)
        made = max(made, window + 1)
        out.append((window, size - room))
        free.put(window, room - n)
    return out


def window_pieces(docs: DataFrame, tokenizer_path: str, size: int, end_id: int, text: str = "text",
                  key: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """Cut every document's ids into pieces of at most ``size``.

    Returns ``key, start, length, ids_crc32, doc_tokens`` and, if asked for,
    ``ids``.  A null or empty text is the end id alone.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer_path))

    def cut(batches):
        encoder = PieceEncoder(content.value)
        for batch in (b.slice(first, last - first) for b in batches for first, last in slices(b.column(1), 4 << 20)):
            ids, starts = encoder.ids(batch.column(1))
            rows, begin, length, crc, total, kept = [], [], [], [], [], []
            for i in range(len(batch)):
                own = np.append(ids[starts[i]: starts[i + 1]], np.uint32(end_id)).astype("<u4")
                for at in range(0, len(own), size):
                    part = own[at: at + size]
                    rows.append(i)
                    begin.append(at)
                    length.append(len(part))
                    crc.append(zlib.crc32(part.tobytes()))
                    total.append(len(own))
                    if with_ids:
                        kept.append(part.astype(np.int32))
            columns = [batch.column(0).take(pa.array(rows, pa.int64())),
                       *(pa.array(x, pa.int64()) for x in (begin, length, crc, total))]
            names = [key, "start", "length", "ids_crc32", "doc_tokens"]
            if with_ids:
                columns.append(pa.array(kept, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    return docs.select(key, text).mapInArrow(cut, schema)


def pack(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1, text: str = "text",
         key: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """Place every piece of every document in a training window of ``size`` tokens.

    Adds ``sequence_id`` and ``offset`` to the columns of ``window_pieces``.
    The pieces are dealt into blocks of about ``BLOCK_BYTES`` of text, each
    packed by one task, so the only loss against one global packing is a few
    windows a block.  Documents with equal keys, or null ones, are packed one by one.
    """
    pieces = window_pieces(docs, tokenizer_path, size, end_id, text, key, with_ids)
    blocks = 1 + (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // BLOCK_BYTES

    def fill(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches).sort_by([("length", "descending"), (key, "ascending"), ("start", "ascending")])
        placed = np.array(best_fit(table["length"].to_pylist(), size), dtype=np.int64).reshape(-1, 2)
        base = TaskContext.get().partitionId() << 32
        table = table.append_column("sequence_id", pa.array(placed[:, 0] + base))
        yield from table.append_column("offset", pa.array(placed[:, 1])).to_batches(max_chunksize=2_000)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return pieces.repartition(blocks, F.col(key), F.col("start")).mapInArrow(fill, schema)
