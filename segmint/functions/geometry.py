"""Distance expressions that stay inside whole-stage codegen.

Integer features give exact BIGINT squared distances, so ranking and tie
breaking never depend on floating-point rounding; the reported distance is
the square root of that exact value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def squared_distance(left: Sequence[str | Column], right: Sequence[str | Column | int | float],
                     exact_integers: bool = True) -> Column:
    """Sum of squared differences between two equally long feature lists."""
    kind = "bigint" if exact_integers else "double"
    terms = []
    for a, b in zip(left, right, strict=True):
        bcol = b if isinstance(b, Column) else (F.col(b) if isinstance(b, str) else F.lit(b))
        diff = _c(a).cast(kind) - bcol.cast(kind)
        terms.append(diff * diff)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def euclidean(left: Sequence[str | Column], right: Sequence[str | Column | int | float],
              exact_integers: bool = True) -> Column:
    """Unscaled Euclidean distance (the square root, not the squared value)."""
    return F.sqrt(squared_distance(left, right, exact_integers).cast("double"))


def nearest_center(features: Sequence[str], centers: Sequence[tuple[int, Sequence]],
                   exact_integers: bool = True) -> Column:
    """Struct ``(d2, cluster_id)`` of the nearest of a few centres.

    ``centers`` is a short list of ``(cluster_id, coordinates)``; they are
    inlined as literals, so assignment is a plain projection with no join and
    no shuffle.  ``array_min`` over ``(d2, cluster_id)`` structs gives ties to
    the lower cluster_id.
    """
    kind = "bigint" if exact_integers else "double"
    options = [
        F.struct(
            squared_distance(features, [F.lit(v).cast(kind) for v in coords], exact_integers).alias("d2"),
            F.lit(int(cid)).alias("cluster_id"),
        )
        for cid, coords in centers
    ]
    return F.array_min(F.array(*options))


def vector_squared_distance(vec: str | Column, center: Sequence[float]) -> Column:
    """Squared distance between an array<float|double> column and a literal vector."""
    lit_vec = F.array(*[F.lit(float(v)) for v in center])
    return F.aggregate(
        F.zip_with(_c(vec), lit_vec, lambda a, b: (a.cast("double") - b) * (a.cast("double") - b)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def nearest_vector_center(vec: str | Column, centers: Sequence[tuple[int, Sequence[float]]]) -> Column:
    """Struct ``(d2, cluster_id)`` of the nearest literal centre for a vector column."""
    options = [
        F.struct(vector_squared_distance(vec, coords).alias("d2"), F.lit(int(cid)).alias("cluster_id"))
        for cid, coords in centers
    ]
    return F.array_min(F.array(*options))
