"""Fast exact tokenization of an Arrow text column with a byte-level BPE file.

Texts are cut at *safe boundaries*: places where the tokenizer's own split
pattern always starts a new word, whatever stands around them.  The pieces
between repeat a lot, so each distinct one is encoded once and remembered.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from segmint.llm.bytetext import column_bytes, range_hashes

WINDOW = 2 << 20
REMEMBERED = 2_000_000


def safe_cuts(b: np.ndarray) -> np.ndarray:
    """True at every byte before which the text may be cut without changing a token.

    That is before a single space or line break between two visible
    characters, after such a line break, and before a comma or full stop that
    follows an ASCII letter.  Characters count as visible if they are ASCII
    or of a two-byte range without white space.
    """
    cut = np.zeros(len(b) + 1, dtype=bool)
    if len(b) < 3:
        return cut[:-1]
    visible = (b > 0x20) & (b < 0x7F)
    lead = (b >= 0xC3) & (b < 0xE0)
    before = np.zeros(len(b), dtype=bool)
    before[1:] = visible[:-1]
    before[2:] |= lead[:-2]
    after = np.zeros(len(b), dtype=bool)
    after[:-1] = visible[1:] | lead[1:]
    single = before & after
    line = single & (b == 0x0A)
    letter = (b | 0x20 >= 0x61) & (b | 0x20 <= 0x7A) & (b < 0x80)
    mark = (b == 0x2C) | (b == 0x2E)
    mark[0] = False
    mark[1:] &= letter[:-1]
    cut[:-1] = (single & (b == 0x20)) | line | mark
    cut[1:] |= line
    return cut[:-1]


class PieceEncoder:
    """Encodes text columns; remembers what the pieces seen so far encode to.

    Pieces are known by a 64-bit hash in sorted arrays, a few bytes each.  With
    ``lengths_only`` the number of ids of a piece is kept, not the ids.
    """

    def __init__(self, tokenizer_json: str, lengths_only: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.lengths_only = Tokenizer.from_str(tokenizer_json), lengths_only
        self._forget()

    def _forget(self) -> None:
        self.keys, self.sizes, self.first = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        sizes, parts = [], []
        for i in range(0, len(pieces), 5000):
            for e in self.tokenizer.encode_batch_fast(pieces[i: i + 5000], add_special_tokens=False):
                sizes.append(len(e))
                if not self.lengths_only:
                    parts += e.ids
        sizes = np.array(sizes, dtype=np.int32)
        at = np.searchsorted(self.keys, keys)
        self.first = np.insert(self.first, at, len(self.flat) + _sums(sizes)[:-1])
        self.keys, self.sizes = np.insert(self.keys, at, keys), np.insert(self.sizes, at, sizes)
        self.flat = np.concatenate([self.flat, np.array(parts, dtype=np.uint32)])

    def _windows(self, texts: pa.Array):
        """Per window: each text's first piece, and where each piece's ids are kept."""
        data, offsets = column_bytes(texts)
        pos, size = 0, WINDOW
        while pos < len(data):
            end = min(pos + size, len(data))
            low = max(pos - 2, 0)
            cut = safe_cuts(data[low: end + 1])[pos - low: end - low].copy()
            inner = offsets[np.searchsorted(offsets, pos): np.searchsorted(offsets, end)] - pos
            cut[inner] = True
            cut[0] = True
            at = np.flatnonzero(cut)
            if end < len(data):
                if len(at) < 2:
                    size *= 2
                    continue
                end = pos + int(at[-1])
            else:
                at = np.append(at, end - pos)
            size = WINDOW
            keys, example, which = np.unique(
                range_hashes(data[pos:end], at[:-1], at[1:] - 1), return_index=True, return_inverse=True)
            place = np.searchsorted(self.keys, keys)
            new = np.ones(len(keys), dtype=bool)
            inside = place < len(self.keys)
            new[inside] = self.keys[place[inside]] != keys[inside]
            if len(self.keys) + new.sum() > REMEMBERED:
                self._forget()
                new[:] = True
            text = data[pos:end].tobytes()
            self._learn(keys[new], [text[at[i]: at[i + 1]].decode() for i in example[new]])
            yield np.searchsorted(at[:-1] + pos, offsets), np.searchsorted(self.keys, keys)[which]
            pos = end

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        total = np.zeros(len(texts), dtype=np.int64)
        for starts, which in self._windows(texts):
            total += np.diff(_sums(self.sizes[which])[starts])
        return total

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids (uint32) and each text's first position among them."""
        parts, total = [np.zeros(0, np.uint32)], np.zeros(len(texts), dtype=np.int64)
        for starts, which in self._windows(texts):
            n = self.sizes[which]
            ends = _sums(n)
            parts.append(self.flat[np.repeat(self.first[which] - ends[:-1], n) + np.arange(ends[-1])])
            total += np.diff(ends[starts])
        return np.concatenate(parts), _sums(total)


def _sums(n: np.ndarray) -> np.ndarray:
    """Running sums from 0: where each of the parts with these sizes begins, and the end."""
    return np.concatenate([[0], np.cumsum(n)]).astype(np.int64)


def tokenizer_text(path: str) -> str:
    """The tokenizer file's content; a vocabulary file is small and of fixed size."""
    with open(path, encoding="utf-8") as f:
        return f.read()
