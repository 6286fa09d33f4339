"""The exact similarity join against a comparison of all pairs; all texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from segmint.llm import jaccard_join
from segmint.llm.near_dedup import shingle_sets

ODD = [None, "", " \n ", "one", "one two", "ONE two", "x" * 100_000, "lorem ipsum dolor " * 10_000, "日本語 テキスト"]


def near_copies(rng, groups, most):
    """Groups of texts that differ from each other in a few places."""
    texts = list(ODD)
    for _ in range(groups):
        base = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(rng.randint(5, 150))]
        for _ in range(rng.randint(1, most)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = "".join(rng.choices("abcdefgh", k=5))
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return texts


def brute_force(texts, percent):
    sets = [frozenset(s.tolist()) for s in shingle_sets(pa.array(texts, pa.string()), 3)]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and root[i] != root[j] and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root, [len(s) for s in sets]


@pytest.mark.parametrize("percent,region", [(90, 4_000_000), (90, 400), (80, 4_000_000), (70, 1000)])
def test_components_equal_brute_force(spark, monkeypatch, percent, region):
    """With small regions, the documents of a pivot are spread over many tasks."""
    monkeypatch.setattr(jaccard_join, "REGION_SHINGLES", region)
    texts = near_copies(random.Random(percent + region), 14, 30)
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, node int, id int")
    got = {r.doc_id: r for r in jaccard_join.jaccard_components(docs, 3, percent).collect()}
    root, sizes = brute_force(texts, percent)
    assert [got[i].component_id for i in range(len(texts))] == root
    assert [got[i].n_shingles for i in range(len(texts))] == sizes


def test_linked_sets_share_a_part():
    rng = np.random.default_rng(3)
    for _ in range(3000):
        a = np.unique(rng.integers(0, 2**63, rng.integers(1, 400)).astype(np.uint64) * np.uint64(2))
        b = a[rng.random(len(a)) > rng.choice([0.02, 0.05, 0.1])]
        b = np.unique(np.concatenate([b, rng.integers(0, 2**63, rng.integers(0, 1 + len(a) // 20)).astype(np.uint64) * np.uint64(2)]))
        common = len(np.intersect1d(a, b))
        if 100 * common >= 90 * (len(a) + len(b) - common) and common < max(len(a), len(b)):
            assert len(np.intersect1d(jaccard_join.shared_parts(a, 90), jaccard_join.shared_parts(b, 90)))


def test_regions_link_what_is_in_reach():
    """Enough close and half-alike sets for several levels of regions."""
    rng = np.random.default_rng(4)
    sets = []
    for _ in range(12):
        base = rng.integers(0, 5000, 200)
        for _ in range(40):
            sets.append(np.unique(np.where(rng.random(200) < rng.choice([0.01, 0.04, 0.3]), rng.integers(0, 5000, 200), base)).astype(np.uint64))
    component = jaccard_join.Region(sets, 90).join()
    root = list(range(len(sets)))
    plain = [set(s.tolist()) for s in sets]
    for i, a in enumerate(plain):
        for j, b in enumerate(plain[:i]):
            if root[i] != root[j] and 100 * len(a & b) >= 90 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert component.tolist() == root


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "d e f"), (5, "a b c"), (5, "d e f"), (5, "d e f"), (None, "a b c")],
                                 "doc_id long, text string")
    got = [(r.doc_id, r.component_id) for r in jaccard_join.jaccard_components(docs, 3, 90).collect()]
    assert sorted(got, key=str) == sorted([(1, 1), (2, 2), (5, 1), (5, 2), (5, 2), (None, 1)], key=str)
    assert jaccard_join.jaccard_components(docs.limit(0)).count() == 0
