"""Clusters of embeddings against a plain search over all vectors and centroids."""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pytest

from farebox.llm import centroids


def _expected(rows, clusters, rounds):
    """Assign and move with Python's own integers."""
    kept = [(key, [math.floor(256 * x) for x in vector]) for key, vector in rows]
    centres = [v for _, v in sorted(kept, key=lambda row: sha256(f"2:{row[0]}".encode()).hexdigest())[:clusters]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, centre)), i) for i, centre in enumerate(centres))

    for _ in range(rounds):
        groups = [[] for _ in centres]
        for _, vector in kept:
            groups[nearest(vector)[1]].append(vector)
        centres = [[sum(x) // len(group) for x in zip(*group)] if group else old for group, old in zip(groups, centres)]
    return {key: (*nearest(vector)[::-1], centres[nearest(vector)[1]]) for key, vector in kept}


@pytest.mark.parametrize("size", [8, 5])
def test_clusters(spark, size, monkeypatch):
    monkeypatch.setattr(centroids, "CHUNK_ROWS", 64)
    made = np.random.default_rng(1)
    vectors = (made.normal(size=(6, size))[np.arange(300) % 6] + made.normal(scale=0.2, size=(300, size))).tolist()
    rows = [(i, x) for i, x in enumerate(vectors)] + [(1000 + i, vectors[7]) for i in range(150)]
    bad = [(2000, None), (2001, [1.0]), (2002, [float("nan")] * size), (2003, [None] * size), (2004, [1e300] * size)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>").repartition(3)
    found = centroids.cluster_vectors(centroids.integer_vectors(table, "vec_id", "embedding", size), 7, 3).collect()
    expected = _expected(rows, 7, 3)
    assert {x.key: (x.cluster, x.distance, x.centroid) for x in found} == expected and len(found) == len(rows)
    for x in found:
        assert x.cluster_inertia == sum(d for c, d, _ in expected.values() if c == x.cluster)
        assert x.inertia == sum(d for _, d, _ in expected.values())


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(3, [0.5, 0.25]), (3, [0.5, 0.25]), (4, [0.0, -0.001])], "id long, v array<float>")
    vectors = centroids.integer_vectors(table, "id", "v", 2)
    found = sorted((x.key, x.distance, x.centroid) for x in centroids.cluster_vectors(vectors).collect())
    assert found == [(3, 0, [128, 64])] * 2 + [(4, 0, [0, -1])]
    assert centroids.cluster_vectors(vectors.where("false")).collect() == []
