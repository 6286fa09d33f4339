"""A small table that marks which 64-bit numbers may be in a column, of the same size for any column."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 23


def marked_slots(numbers: DataFrame, column: str) -> np.ndarray:
    """True in slot ``x mod 2 ** SLOT_BITS`` of every ``x`` in ``column``.

    Numbers may share a slot, so a mark only rules out what is surely not
    there.  At most ``2 ** (SLOT_BITS - 6)`` rows reach the driver.
    """
    slot = F.col(column).bitwiseAND((1 << SLOT_BITS) - 1)
    bits = numbers.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(`{column}` & 63 as int))")).alias("bits")).toPandas()
    words = np.zeros(1 << SLOT_BITS - 6, dtype=np.int64)
    words[bits["word"]] = bits["bits"]
    return np.unpackbits(words.view(np.uint8), bitorder="little").astype(bool)


def in_slots(slots: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    return slots[(numbers.view(np.uint64) & np.uint64(len(slots) - 1)).astype(np.int64)]
