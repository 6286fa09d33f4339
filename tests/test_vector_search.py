"""The pruned vector search equals brute force and leaves most pairs out."""

from __future__ import annotations

import numpy as np
import pytest

from segmint.operators.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label string"


def table(spark, vectors, first=0):
    rows = [(first + i, [float(x) for x in v], "ab"[i % 2]) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def brute_force(queries, vectors, k):
    out = {}
    for i, q in enumerate(queries.astype(np.float32).astype(float)):
        d2 = ((vectors.astype(np.float32).astype(float) - q) ** 2).sum(axis=1)
        out[i] = [int(x) for x in np.lexsort((np.arange(len(vectors)), d2))[:k]]
    return out


def neighbours(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append(r.train_id)
    return out


@pytest.mark.parametrize("block", [40, 2000])
def test_equals_brute_force_on_clustered_vectors(spark, block):
    rng = np.random.default_rng(1)
    centers = rng.normal(0, 20, (30, 16))
    vectors = centers[rng.integers(0, 30, 3000)] + rng.normal(0, 1, (3000, 16))
    # One vector holds a third of all rows, so its part is split and ties decide.
    vectors[1000:2000] = vectors[0]
    queries = np.vstack([vectors[:50], centers[rng.integers(0, 30, 100)] + rng.normal(0, 1, (100, 16)), rng.normal(0, 40, (10, 16))])
    got = nearest_vectors(table(spark, queries), table(spark, vectors), 3, "embedding", "vec_id", "vec_id", "label", rows_per_block=block).collect()
    assert neighbours(got) == brute_force(queries, vectors, 3)
    assert all(r.label == "ab"[r.train_id % 2] for r in got)
    compared = {r.query_id: r.compared for r in got}
    assert sum(compared.values()) < 0.25 * len(queries) * len(vectors)


def test_few_or_no_training_vectors(spark):
    vectors = np.array([[0.0, 0.0], [3.0, 4.0]])
    got = nearest_vectors(table(spark, vectors), table(spark, vectors), 3, "embedding", "vec_id", "vec_id", "label").collect()
    assert neighbours(got) == {0: [0, 1], 1: [1, 0]}
    assert {r.distance for r in got} == {0.0, 5.0}
    none = table(spark, vectors).limit(0)
    assert nearest_vectors(table(spark, vectors), none, 3, "embedding", "vec_id", "vec_id", "label").count() == 0
    assert nearest_vectors(none, table(spark, vectors), 3, "embedding", "vec_id", "vec_id", "label").count() == 0


def test_nearest_columns_keep_all_ties_and_exact_distances():
    import numpy as np

    from segmint.operators.vector_search import nearest_columns

    rng = np.random.default_rng(3)
    a, b = 1e3 + rng.integers(0, 3, (40, 8)).astype(float), 1e3 + rng.integers(0, 3, (300, 8)).astype(float)
    exact = ((a[:, None] - b) ** 2).sum(axis=2)
    row, column, d2 = nearest_columns(a, b, 3)
    assert (d2 == exact[row, column]).all()
    needed = exact <= np.sort(exact, axis=1)[:, 2:3]
    assert {*zip(*np.nonzero(needed))} <= {*zip(row, column)} and len(row) < exact.size / 2
