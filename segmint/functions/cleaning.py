"""Column rules for member data: valid feature ranges, gender and label spelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid inclusive ranges of the three member features.
VALID_RANGES = {
    "age": (1, 120),
    "annual_income_k": (1, 1000),
    "spending_score": (1, 100),
}


def valid_features(prefix: str = "") -> Column:
    """True when every feature is non-null and inside its valid range."""
    cond = F.lit(True)
    for name, (lo, hi) in VALID_RANGES.items():
        c = F.col(prefix + name)
        cond = cond & c.isNotNull() & c.between(lo, hi)
    return cond


def normalise_gender(col: str | Column) -> Column:
    """Trimmed, case-insensitive: f/female -> Female, m/male -> Male, null stays null, else Other."""
    c = F.col(col) if isinstance(col, str) else col
    key = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(key.isin("female", "f"), F.lit("Female"))
        .when(key.isin("male", "m"), F.lit("Male"))
        .otherwise(F.lit("Other"))
    )


def label_key(col: str | Column) -> Column:
    """Match key of a free-text segment name: white space trimmed, lower case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
