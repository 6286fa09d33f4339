"""Real-valued mode: the vector k-means equals a plain NumPy Lloyd loop."""

from __future__ import annotations

import numpy as np
import pandas as pd

from support import data_dir
from segmint.plans import embeddings as EM


def numpy_kmeans(ids, mat, init_idx, tol=1e-6, max_iter=100):
    centers = mat[init_idx].copy()
    for _ in range(max_iter):
        d2 = ((mat[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        assign = d2.argmin(axis=1)
        new = centers.copy()
        for c in range(len(centers)):
            if (assign == c).any():
                new[c] = mat[assign == c].mean(axis=0)
        shift = np.sqrt(((new - centers) ** 2).sum(axis=1)).sum()
        centers = new
        if shift <= tol:
            break
    d2 = ((mat[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    return pd.DataFrame({"vec_id": ids, "cluster_id": d2.argmin(axis=1), "distance": np.sqrt(d2.min(axis=1))})


def test_embedding_kmeans_matches_numpy(spark):
    import hashlib

    folder = data_dir("sf0.001")
    got = EM.embedding_kmeans(spark, folder).toPandas().sort_values("vec_id").reset_index(drop=True)
    raw = pd.read_parquet(f"{folder}/embeddings.parquet")
    raw = raw[raw["embedding"].map(lambda v: v is not None and len(v) == 64 and not pd.isna(v).any())]
    raw = raw.sort_values("vec_id").reset_index(drop=True)
    mat = np.stack(raw["embedding"].to_numpy()).astype(np.float64)
    first = {}
    for i, (vid, vec) in enumerate(zip(raw["vec_id"], raw["embedding"])):
        key = tuple(vec)
        if key not in first or vid < raw["vec_id"][first[key]]:
            first[key] = i
    order = sorted(first.values(), key=lambda i: (hashlib.md5(f"35:{raw['vec_id'][i]}".encode()).hexdigest(),
                                                 raw["vec_id"][i]))
    want = numpy_kmeans(raw["vec_id"].to_numpy(), mat, order[:10])
    assert len(got) == len(want)
    assert (got["cluster_id"].to_numpy() == want["cluster_id"].to_numpy()).mean() > 0.999
    assert np.allclose(got["distance"].to_numpy(), want["distance"].to_numpy(), atol=1e-6)
