"""Clustering and hard-negative mining against brute force. All vectors are made up."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from audience_engine.llm import hard_negatives, sharded_clusters
from audience_engine.llm.hard_negatives import mine_hard_negatives
from audience_engine.llm.sharded_clusters import cluster_vectors

VECTOR = "vec_id long, embedding array<double>, label long, cluster string"


def rows_of(vectors, labels=None):
    labels = [0] * len(vectors) if labels is None else labels
    return [(i, v, l, "a column of the caller") for i, (v, l) in enumerate(zip(vectors, labels, strict=True))]


def brute_clusters(x, clusters, rounds):
    order = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centre = x[order[:clusters]].copy()

    def nearest():
        squares = ((x[:, None] - centre) ** 2).sum(2)
        return squares.argmin(1), squares.min(1)

    for _ in range(rounds):
        cluster, _ = nearest()
        for c in set(cluster.tolist()):
            centre[c] = x[cluster == c].sum(0) // (cluster == c).sum()
    return *nearest(), centre


@pytest.mark.parametrize("columns", [32, 2])
def test_clusters_equal_brute_force(spark, monkeypatch, columns):
    monkeypatch.setattr(sharded_clusters, "BLOCK_COLUMNS", columns)
    monkeypatch.setattr(sharded_clusters, "GROUP_ROWS", 7)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(90, 5)) + rng.integers(0, 3, (90, 1)) * 4
    vectors[10:40] = vectors[10]
    odd = [None, [], [1.0] * 4, [None] * 5, [float("nan")] * 5, [float("inf")] * 5]
    found = cluster_vectors(spark.createDataFrame(rows_of([*vectors.tolist(), *odd]), VECTOR), 6, 4, 5)
    cluster, distance, centre = brute_clusters(np.floor(256 * vectors).astype(int), 6, 4)
    inertia = np.bincount(cluster, distance, 6)
    texts = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centre.tolist()]
    assert sorted(map(tuple, found.collect())) == [
        (i, c, distance[i], inertia[c], inertia.sum(), texts[c]) for i, c in enumerate(cluster.tolist())
    ]


def test_few_vectors_and_none_are_clustered(spark):
    rows = [(1, [1.0, 0.0], 0, ""), (1, [1.0, 0.0], 0, ""), (2, [0.0, 1.0], 0, ""), (None, [0.0, 1.0], 0, "")]
    found = cluster_vectors(spark.createDataFrame(rows, VECTOR), width=2).collect()
    assert [r.distance for r in found] == [0, 0, 0] and len({r.cluster for r in found}) == 2
    assert cluster_vectors(spark.createDataFrame([], VECTOR)).collect() == []
    with pytest.raises(Exception, match="overflow"):
        cluster_vectors(spark.createDataFrame([(1, [1e30, 0.0], 0, "")], VECTOR), width=2).collect()


def brute_negatives(x, labels, anchors):
    out = []
    for a in anchors:
        score = x @ x[a]
        order = np.lexsort((np.arange(len(x)), -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(a, p, n + 1, i, score[p], score[i]) for n, i in enumerate(fits[:10])]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 4)
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 3, 300)
    vectors = rng.normal(size=(3, 11))[labels] + rng.normal(size=(300, 11))
    vectors[20:60], labels[299] = vectors[20], 7  # ties, and an anchor without positives
    odd = [(None, 1), ([], 1), ([float("nan")] * 11, 1), ([1.0, 2.0], 1), ([1.0] * 11, None)]
    rows = rows_of([*vectors.tolist(), *[v for v, _ in odd]], [*labels.tolist(), *[l for _, l in odd]])
    table = spark.createDataFrame(rows + rows[:50] + [(None, [1.0] * 11, 1, "")], VECTOR)
    found = mine_hard_negatives(table, (F.col("vec_id") % 13 == 0))
    x = np.floor(256 * vectors).astype(int)
    assert sorted(map(tuple, found.collect())) == brute_negatives(x, labels, range(0, 300, 13))
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") == 0).collect() == []


def test_segment_bounds_hold_the_exact_score():
    rng = np.random.default_rng(6)
    left = rng.integers(-300, 300, (40, 24))
    right = np.concatenate([left[:10], left[:10] * -2, np.tile(rng.integers(-300, 300, (30, 1)), 24)])
    exact, widths = left @ right.T, []
    for a, b in zip(hard_negatives.levels(left), hard_negatives.levels(right), strict=True):
        low, high = hard_negatives.bounds(a, b)
        assert (low <= exact).all() and (exact <= high).all()
        widths.append((high - low).mean())
    assert widths == sorted(widths, reverse=True)


def test_copies_of_the_anchors_are_never_broadcast(spark):
    rows = spark.range(40).selectExpr("id AS vec_id", "id % 3 AS label", "array(0.5D, id / 40D) AS embedding", "2 AS width")
    groups = hard_negatives._packed(rows, 10, hard_negatives.GROUP)
    anchors = rows.where("vec_id < 4").selectExpr("*", "array(-1000000L) AS low", "array(1000000L) AS high")
    found = hard_negatives._search(anchors, groups, True, 2)
    assert found.count() == 8
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
