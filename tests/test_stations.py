import math

import numpy as np
from pyspark.sql import functions as F

from quarry.plans import stations


def _valid(spark, sf001):
    rows = stations.station_vectors(spark, sf001).orderBy("station").collect()
    return [r.station for r in rows], np.array([r.vec for r in rows])


def test_vectors_and_quarantine(spark, sf001):
    names, X = _valid(spark, sf001)
    assert X.shape[1] == 36 and np.isfinite(X).all()
    bad = stations.station_quarantine(spark, sf001).count()
    total = spark.read.parquet(f"{sf001}/stations.parquet").count()
    assert bad + len(names) == total


def test_fixed_center_jobs_brute_force(spark, sf001):
    names, X = _valid(spark, sf001)
    C = X[:15].reshape(3, 5, 36)
    d2 = ((X[:, None, None, :] - C[None]) ** 2).sum(-1)
    lab = d2.argmin(-1)
    got = {(r.station, r.run): r for r in stations.station_nearest_centroid(spark, sf001).collect()}
    for i, s in enumerate(names):
        for run in range(3):
            assert got[(s, run)].cluster == lab[i, run]
            assert math.isclose(got[(s, run)].dist2, d2[i, run].min(), rel_tol=1e-9, abs_tol=1e-9)
    step = {(r.run, r.cluster): r for r in stations.station_kmeans_step(spark, sf001).collect()}
    for run in range(3):
        for c in range(5):
            m = lab[:, run] == c
            new = X[m].mean(0) if m.any() else C[run, c]
            assert step[(run, c)].n_points == m.sum()
            assert np.allclose(step[(run, c)].center, new)
            assert math.isclose(step[(run, c)].moved, np.linalg.norm(new - C[run, c]), abs_tol=1e-9)
    cost = {r.run: r for r in stations.station_kmeans_cost(spark, sf001).collect()}
    costs = d2.min(-1).sum(0)
    assert all(math.isclose(cost[r].cost, costs[r], rel_tol=1e-9) for r in range(3))
    assert math.isclose(cost[0].log2_max, math.log2(costs.max()))
    empty = {(r.run, r.cluster) for r in stations.kmeans_empty_clusters(spark, sf001).collect()}
    assert empty == {(r, c) for r in range(3) for c in range(5) if not (lab[:, r] == c).any()}
    ent = {r.i: r.entropy for r in stations.station_cluster_stability(spark, sf001).collect()}
    for i in (1, 2, 3):
        _, counts = np.unique(lab[:, :i], axis=0, return_counts=True)
        p = counts / counts.sum()
        assert math.isclose(ent[i], -(p * np.log2(p)).sum(), rel_tol=1e-9)
    assert ent[1] <= ent[2] <= ent[3]


def test_entropy_example(spark):
    from quarry.operators.cluster import entropy_of_prefixes
    df = spark.createDataFrame([([0, 0],), ([0, 1],), ([1, 0],), ([1, 1],)], "labels array<int>")
    assert {r.i: r.entropy for r in entropy_of_prefixes(df, "labels", 2).collect()} == {1: 1.0, 2: 2.0}


def test_seeds_and_best_run(spark, sf001):
    names, X = _valid(spark, sf001)
    seeds = stations.station_kmeans_seeds(spark, sf001, runs=4, seed=3).collect()
    again = stations.station_kmeans_seeds(spark, sf001, runs=4, seed=3).collect()
    assert sorted(map(tuple, seeds)) == sorted(map(tuple, again))
    vec = dict(zip(names, X))
    for run in range(4):
        rows = [r for r in seeds if r.run == run]
        assert len({r.station for r in rows}) == 5
        assert all(np.allclose(r.center, vec[r.station]) for r in rows)
    best = stations.station_kmeans_best_run(spark, sf001, runs=4, max_iter=20).collect()
    assert len(best) == 5 and sum(r.n_points for r in best) == len(names)
    C = np.array([r.center for r in sorted(best, key=lambda r: r.cluster)])
    cost = ((X[:, None, :] - C[None]) ** 2).sum(-1).min(-1).sum()
    assert math.isclose(best[0].cost, cost, rel_tol=1e-9)
