"""Seeded hashing that makes sampling and splitting repeatable.

A row's draw depends on its id alone, never on partitioning or row order:
``h(seed, id)`` is the lower-case hex MD5 digest of the text ``'<seed>:<id>'``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_md5(seed: int, id_col: str | Column) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<id>'``."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.md5(F.concat(F.lit(f"{seed}:"), col.cast("string")))


def hash_unit(seed: int, id_col: str | Column) -> Column:
    """The unsigned integer value (0 to 2^32 - 1) of the first 8 hex digits of the seeded MD5."""
    return F.conv(F.substring(seeded_md5(seed, id_col), 1, 8), 16, 10).cast("bigint")
