"""Vectorised access to the words of an Arrow text column.

Words are maximal runs of bytes other than separators (ASCII white space unless
told otherwise), with A-Z lower-cased.  They are hashed straight from the
column's UTF-8 buffer, so no Python string is made per word, and long texts
pass through in bounded pieces.
"""

from __future__ import annotations

import hashlib
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEP = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
LONG_WORD = 512


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective finaliser that spreads every input bit over the 64-bit result."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def separators(kept: str) -> np.ndarray:
    """Separator table for words made of the ASCII characters in ``kept`` and of all others beyond ASCII."""
    table = np.arange(256) < 128
    table[[ord(c) for c in kept]] = False
    return table


LETTERS = separators(string.ascii_letters)


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each text; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


def range_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range ``data[first:last + 1]``.

    Ranges are read eight bytes at a time, all side by side, and each step is
    mixed before the next, so regular texts don't cancel out.  The few
    ranges beyond ``LONG_WORD`` bytes are digested one by one.
    """
    size = last - first + 1
    eight = np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    out = mix((eight[first] & _FIRST_BYTES[np.minimum(size, 8)]) ^ size.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    at, done = np.flatnonzero((size > 8) & (size <= LONG_WORD)), 8
    while len(at):
        out[at] = mix(out[at] ^ (eight[first[at] + done] & _FIRST_BYTES[np.minimum(size[at] - done, 8)]))
        done += 8
        at = at[size[at] > done]
    for i in np.flatnonzero(size > LONG_WORD):
        digest = hashlib.blake2b(data[first[i]: last[i] + 1], digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


def _window_end(data: np.ndarray, offsets: np.ndarray, pos: int, step: int, between: np.ndarray) -> int:
    """End of the next window: a text's start or just after a separator, so that no word is cut."""
    end = pos + step
    if end >= len(data):
        return len(data)
    space = np.flatnonzero(between[data[pos:end]])
    border = int(offsets[np.searchsorted(offsets, end, "right") - 1])
    best = max(border, pos + int(space[-1]) + 1 if len(space) else pos)
    return best if best > pos else _window_end(data, offsets, pos, 2 * step, between)


def word_windows(texts: pa.Array, step: int = STEP, between: np.ndarray = _SPACE):
    """Yield windows of the column's bytes, lower-cased, that cut no word: ``(bytes, first, last, position)``.

    ``first`` and ``last`` are the ends of every word in ``bytes``, which begins
    at ``position`` in the column.
    """
    data, offsets = column_bytes(texts)
    pos = 0
    while pos < len(data):
        end = _window_end(data, offsets, pos, step, between)
        part = data[pos:end]
        word = ~between[part]
        inner = offsets[np.searchsorted(offsets, pos): np.searchsorted(offsets, end)] - pos
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        begins[inner] = word[inner]
        ends = word.copy()
        ends[:-1] &= ~word[1:] | begins[1:]
        yield _LOWER[part], np.flatnonzero(begins), np.flatnonzero(ends), pos
        pos = end


def word_hashes(texts: pa.Array, step: int = STEP, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word, in order, and each text's first position among them.

    Returns ``(hashes, starts)``; text ``i`` has ``hashes[starts[i]:starts[i + 1]]``.
    """
    hashes, firsts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for data, first, last, pos in word_windows(texts, step, between):
        hashes.append(range_hashes(data, first, last))
        firsts.append(first + pos)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(firsts), column_bytes(texts)[1])


def slices(texts: pa.Array, max_bytes: int):
    """Row ranges ``(first, last)`` of at most ``max_bytes`` text each; a longer text comes alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    first, total = 0, 0
    for i, n in enumerate(sizes):
        if i > first and total + n > max_bytes:
            yield first, i
            first, total = i, 0
        total += n
    if len(sizes) > first:
        yield first, len(sizes)


class Terms:
    """Numbers the words of a fixed list; a small table sorts out most other words first."""

    def __init__(self, words: np.ndarray):
        self.words = np.unique(words)
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.words & np.uint64((1 << 20) - 1)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of listed words in ``hashes``, and their numbers."""
        if not len(self.words):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.flatnonzero(self.maybe[hashes & np.uint64((1 << 20) - 1)])
        number = np.minimum(np.searchsorted(self.words, hashes[at]), len(self.words) - 1)
        same = self.words[number] == hashes[at]
        return at[same], number[same]
