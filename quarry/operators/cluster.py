"""k-means building blocks for many runs at once.

Centers (runs x k vectors) are small and bounded by the parameters, so they travel inside the plan
as literal arrays: assigning a point to the nearest center of every run is a projection over the
point rows, with no join. Lloyd updates are grouped aggregates on (run, cluster) using MLlib's
vector ``Summarizer`` (partial aggregation before the shuffle), and seeding draws use a keyed hash,
so they do not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centers = list[list[list[float]]]  # run -> cluster -> vector


def sq_dist(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two equal-length double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def centers_literal(centers: Centers) -> Column:
    """``array<array<array<double>>>`` literal of the centers, indexed run, cluster, dimension."""
    return F.array(*[F.array(*[F.array(*[F.lit(float(v)) for v in vec]) for vec in run]) for run in centers])


def nearest_per_run(vec: Column, centers: Centers) -> Column:
    """``array<struct<dist2, cluster>>``: for each run, the nearest center (lowest cluster on ties)."""
    lit = centers_literal(centers)
    return F.transform(lit, lambda run_centers: F.array_min(
        F.transform(run_centers, lambda c, j: F.struct(sq_dist(vec, c).alias("dist2"), j.cast("int").alias("cluster")))))


def assign(points: DataFrame, vec_col: str, centers: Centers, keep: Sequence[str] = ()) -> DataFrame:
    """One row per point and run: ``keep..., run, cluster, dist2`` (and the vector)."""
    near = nearest_per_run(F.col(vec_col), centers)
    return points.select(*keep, vec_col, F.posexplode(near).alias("run", "a")) \
        .select(*keep, vec_col, F.col("run").cast("int"), F.col("a.cluster").alias("cluster"), F.col("a.dist2").alias("dist2"))


def cluster_means(assigned: DataFrame, vec_col: str) -> DataFrame:
    """Mean vector and size per (run, cluster) of assigned points."""
    v = array_to_vector(F.col(vec_col))
    return assigned.groupBy("run", "cluster").agg(
        F.count(F.lit(1)).alias("n_points"), vector_to_array(Summarizer.mean(v)).alias("mean"))


def lloyd_update(centers: Centers, means: list) -> tuple[Centers, list[float], dict]:
    """New centers from collected cluster means; an empty cluster keeps its center.

    Returns the new centers, each run's summed center movement and the cluster sizes.
    """
    by_key = {(r.run, r.cluster): r for r in means}
    new, moved, sizes = [], [], {}
    for run, run_centers in enumerate(centers):
        nc, total = [], 0.0
        for c, old in enumerate(run_centers):
            row = by_key.get((run, c))
            vec = list(row.mean) if row is not None else list(old)
            sizes[(run, c)] = row.n_points if row is not None else 0
            total += math.sqrt(sum((a - b) ** 2 for a, b in zip(old, vec)))
            nc.append(vec)
        new.append(nc)
        moved.append(total)
    return new, moved, sizes


def uniform_key(seed: int, run: Column, draw: int, key: Column) -> Column:
    """A uniform number in (0, 1) from a keyed 64-bit hash of (seed, run, draw, key)."""
    h = F.xxhash64(F.lit(seed), run, F.lit(draw), key)
    return (F.abs(h.cast("double")) + 0.5) / float(2 ** 63)


def kmeans_pp_seeds(points: DataFrame, key_col: str, vec_col: str, k: int, runs: int, seed: int) -> list:
    """k-means++ seeding of ``runs`` runs at once: a uniform first center, then each next center
    drawn with probability proportional to the squared distance to the nearest chosen center.

    Weighted draws use the exponential-key method (Efraimidis and Spirakis): the point with the
    smallest -ln(u)/w is a draw proportional to w, where u is a keyed hash of (seed, run, draw,
    point). Each draw is one pass over the points for all runs: every task keeps its best
    candidate per run (NumPy distances) and a grouped ``min_by`` picks the winners. Returns rows
    ``(run, cluster, key, center)``.
    """
    import numpy as np
    import pandas as pd

    chosen: list[list[tuple]] = [[] for _ in range(runs)]
    for draw in range(k):
        us = F.transform(F.sequence(F.lit(0), F.lit(runs - 1)),
                         lambda r: uniform_key(seed, r, draw, F.col(key_col)))
        staged = points.select(key_col, vec_col, us.alias("_u"))
        C = np.asarray([[c[1] for c in chosen[r]] for r in range(runs)], dtype="float64") if draw else None

        def best(batches, C=C):
            top = {}
            for pdf in batches:
                if pdf.empty:
                    continue
                X = np.stack(pdf[vec_col].to_numpy()).astype("float64")
                U = np.stack(pdf["_u"].to_numpy()).astype("float64")
                keys = pdf[key_col].to_numpy()
                for r in range(runs):
                    if C is None:
                        score = U[:, r]
                    else:
                        d2 = ((X[:, None, :] - C[r][None, :, :]) ** 2).sum(axis=2).min(axis=1)
                        with np.errstate(divide="ignore"):
                            score = np.where(d2 > 0, -np.log(U[:, r]) / d2, np.inf)
                    i = int(np.argmin(score))
                    if np.isfinite(score[i]) and (r not in top or score[i] < top[r][0]):
                        top[r] = (float(score[i]), keys[i], X[i].tolist())
            yield pd.DataFrame({"run": list(top), "score": [v[0] for v in top.values()],
                                key_col: [v[1] for v in top.values()], vec_col: [v[2] for v in top.values()]})

        schema = f"run int, score double, {key_col} {points.schema[key_col].dataType.simpleString()}, " \
                 f"{vec_col} array<double>"
        cand = staged.mapInPandas(best, schema)
        picks = cand.groupBy("run").agg(F.min_by(F.struct(key_col, vec_col), F.struct("score", key_col)).alias("p")).collect()
        got = {r.run: r.p for r in picks}
        if len(got) < runs:
            raise ValueError(f"fewer than {k} distinct points: cannot seed {k} centers")
        for r in range(runs):
            chosen[r].append((got[r][key_col], list(got[r][vec_col])))
    return [(r, c, chosen[r][c][0], chosen[r][c][1]) for r in range(runs) for c in range(k)]


def entropy_of_prefixes(labels: DataFrame, labels_col: str, runs: int) -> DataFrame:
    """For i = 1..runs, the groups of the points' joint labels over the first i runs and their entropy in bits."""
    pref = labels.select(F.explode(F.sequence(F.lit(1), F.lit(runs))).alias("i"), labels_col) \
        .select("i", F.slice(labels_col, 1, F.col("i")).alias("prefix"))
    sizes = pref.groupBy("i", "prefix").agg(F.count(F.lit(1)).alias("c")).groupBy("i", "c").agg(F.count(F.lit(1)).alias("m"))
    # Adding up equal groups together and in order keeps the entropy from falling by rounding alone.
    found = sizes.groupBy("i").agg(F.sum("m").alias("n_groups"), F.sum(F.col("c") * F.col("m")).alias("_t"),
                                   F.sort_array(F.collect_list(F.struct("c", "m"))).alias("s"))
    part = lambda acc, s: acc - s["m"] * (s["c"] / F.col("_t")) * F.log2(s["c"] / F.col("_t"))
    return found.select(F.col("i").cast("int"), "n_groups", F.aggregate("s", F.lit(0.0), part).alias("entropy"))


def run_labels(points: DataFrame, key_col: str, vec_col: str, centers: Centers) -> DataFrame:
    """``key, labels``: each point's nearest cluster in every run (lowest cluster on ties)."""
    import numpy as np
    import pandas as pd

    C = np.asarray(centers, dtype="float64")

    def label(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            X = np.stack(pdf[vec_col].to_numpy()).astype("float64")
            near = [((X[:, None, :] - run[None, :, :]) ** 2).sum(axis=2).argmin(axis=1) for run in C]
            yield pd.DataFrame({key_col: pdf[key_col], "labels": list(np.stack(near, axis=1).astype("int32"))})

    kind = points.schema[key_col].dataType.simpleString()
    return points.select(key_col, vec_col).mapInPandas(label, f"{key_col} {kind}, labels array<int>")


def lloyd_partials(points: DataFrame, vec_col: str, centers: Centers) -> DataFrame:
    """Per (run, cluster) sums for a Lloyd step of every run at once, as long rows
    ``(run, cluster, dim, v)``: ``dim`` -2 holds the number of assigned points, -1 their summed
    squared distance and 0..d-1 the vector sum.

    Each task assigns its points with NumPy (exact squared differences, lowest cluster on ties) and
    emits one partial row per run, cluster and dimension; one grouped sum combines the tasks, so
    the shuffle size depends on runs x k x dimensions, not on the number of points.
    """
    import numpy as np
    import pandas as pd

    C = np.asarray(centers, dtype="float64")  # runs x k x d
    runs, k, d = C.shape

    def fold(batches):
        acc = np.zeros((runs, k, d + 2))
        for pdf in batches:
            if pdf.empty:
                continue
            X = np.stack(pdf[vec_col].to_numpy()).astype("float64")
            for r in range(runs):
                dist = ((X[:, None, :] - C[r][None, :, :]) ** 2).sum(axis=2)
                lab = dist.argmin(axis=1)
                acc[r, :, 0] += np.bincount(lab, minlength=k)
                acc[r, :, 1] += np.bincount(lab, weights=dist[np.arange(len(X)), lab], minlength=k)
                np.add.at(acc[r, :, 2:], lab, X)
        rr, cc, dd = np.meshgrid(np.arange(runs), np.arange(k), np.arange(-2, d), indexing="ij")
        yield pd.DataFrame({"run": rr.ravel(), "cluster": cc.ravel(), "dim": dd.ravel(), "v": acc.ravel()})

    parts = points.select(vec_col).mapInPandas(fold, "run int, cluster int, dim int, v double")
    return parts.groupBy("run", "cluster", "dim").agg(F.sum("v").alias("v"))


def lloyd_from_partials(centers: Centers, partials: list) -> tuple[Centers, list[float], dict, list[float]]:
    """New centers (mean of assigned points; an empty cluster keeps its center), each run's summed
    movement, cluster sizes and each run's cost, from collected ``lloyd_partials`` rows."""
    vals: dict = {}
    for r in partials:
        vals[(r.run, r.cluster, r.dim)] = r.v
    new, moved, sizes, costs = [], [], {}, []
    for run, run_centers in enumerate(centers):
        nc, total, cost = [], 0.0, 0.0
        for c, old in enumerate(run_centers):
            cnt = int(round(vals.get((run, c, -2), 0.0)))
            vec = [vals[(run, c, j)] / cnt for j in range(len(old))] if cnt else list(old)
            cost += vals.get((run, c, -1), 0.0)
            sizes[(run, c)] = cnt
            total += math.sqrt(sum((a - b) ** 2 for a, b in zip(old, vec)))
            nc.append(vec)
        new.append(nc)
        moved.append(total)
        costs.append(cost)
    return new, moved, sizes, costs
