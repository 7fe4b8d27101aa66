"""Exact clustering against plain k-means."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from maintspend.llm import clustering, queries


def plain_clusters(ids, x, clusters, rounds):
    """The same clustering with all distances calculated."""
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest(), x[i].tolist()))
    centres = x[order[:clusters]].copy()
    for left in range(rounds, -1, -1):
        away = ((x[:, None] - centres[None]) ** 2).sum(axis=2)
        nearest = away.argmin(axis=1)
        for c in range(len(centres)) if left else ():
            if (nearest == c).any():
                centres[c] = x[nearest == c].sum(axis=0) // (nearest == c).sum()
    return nearest, away.min(axis=1), centres


@pytest.mark.parametrize("clusters, rounds", [(16, 3), (5, 8), (1, 2), (40, 0)])
def test_equals_plain_k_means(spark, clusters, rounds):
    rng = np.random.default_rng(clusters)
    # Few different values make ties; copies make equal centroids and clusters without vectors.
    x = np.vstack([rng.integers(-3, 4, (150, 4)), np.zeros((60, 4), int), rng.integers(-900, 900, (80, 4)), [[7, 7, 7, 7]] * 40])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None)], "id bigint, v array<bigint>").repartition(5)
    found, centres = clustering.cluster_vectors(table, clusters, rounds)
    got = {r.id: (r.cluster, r.distance) for r in found.collect()}
    nearest, away, wanted = plain_clusters(range(len(x)), x, clusters, rounds)
    assert got == {i: (c, d) for i, (c, d) in enumerate(zip(nearest.tolist(), away.tolist()))}
    assert (centres == wanted).all()


def test_bounds_save_distances_and_stay_exact(monkeypatch):
    rng = np.random.default_rng(2)
    x = np.vstack([rng.integers(-20, 20, (500, 6)) + 1000 * c for c in range(8)])
    centres = x[::500].copy()
    state = [np.zeros(len(x), np.int32), np.ones(len(x), np.int32), np.full(len(x), np.inf), np.zeros(len(x))]
    clustering.Search(centres).update(x, *state)
    moved = centres + 3
    measured = []
    plain = clustering.Search.distance
    monkeypatch.setattr(clustering.Search, "distance", lambda self, v, which: measured.append(len(v)) or plain(self, v, which))
    clustering.Search(moved, centres).update(x, *state)
    assert sum(measured) == 0
    assert (state[0] == ((x[:, None] - moved[None]) ** 2).sum(axis=2).argmin(axis=1)).all()


def test_odd_vectors_and_tables(spark):
    rows = [(1, [0.5, 1.0]), (2, [0.5]), (3, [0.5, None]), (4, [math.nan, 1.0]), (5, [math.inf, 1.0]), (6, None), (7, []),
            (8, [-0.01, 1e9]), (9, [-0.01, 2.0]), (9, [-0.01, 2.0])]
    table = spark.createDataFrame(rows, "id bigint, e array<double>").select("id", clustering.whole_vector(F.col("e"), size=2).alias("v"))
    got = clustering.cluster_vectors(table)[0].collect()
    assert sorted((r.id, r.v, r.distance) for r in got) == [(1, [32, 64], 0), (9, [-1, 128], 0), (9, [-1, 128], 0)]
    empty, centres = clustering.cluster_vectors(table.limit(0))
    assert empty.collect() == [] and len(centres) == 0 and empty.columns == ["id", "v", "cluster", "distance"]


def test_query_over_embeddings(spark, tmp_path):
    rng = np.random.default_rng(3)
    e = rng.normal(0, 0.2, (300, 64)).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(e)] + [(400, None, 2), (401, [0.1] * 63, 3)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, cluster int").write.parquet(f"{tmp_path}/embeddings.parquet")
    x = np.floor(64 * e.astype(float)).astype(int)
    nearest, away, centres = plain_clusters(range(300), x, 16, 3)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    got = {tuple(r) for r in queries.embedding_clusters(spark, str(tmp_path)).collect()}
    assert got == {(i, c, d, int(away[nearest == c].sum()), int(away.sum()), names[c]) for i, (c, d) in enumerate(zip(nearest.tolist(), away.tolist()))}
