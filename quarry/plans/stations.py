"""Weather stations as monthly climate vectors: validation, k-means++ and many-run k-means.

A station's vector is its 12 monthly mean temperatures, temperature ranges and snow depths (36
values). Fixed-center jobs take the centers from the first valid stations by name, which gives a
reproducible small grid of runs x clusters for checking assignment, updates, cost and stability.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import cluster as km
from quarry.session import fresh_path
from quarry.sources.tables import read_table

MONTHS = 12
FIXED_RUNS = 3
K = 5
RUNS = 25
TOL = 0.1
MAX_ITER = 100
SEED = 17


def _array_reason(col: str, required: bool = True) -> F.Column:
    c = F.col(col)
    return (F.when(c.isNull(), F.lit(f"{col} missing"))
            .when(F.size(c) != MONTHS, F.lit(f"{col} length"))
            .when(F.exists(c, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))), F.lit(f"{col} value")))


def checked_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station with ``vec`` (36 doubles) and a ``reason`` that is null for valid ones."""
    s = read_table(spark, data_dir, "stations")
    reason = F.coalesce(_array_reason("tavg"), _array_reason("trange"), _array_reason("snwd"))
    vec = F.concat(F.col("tavg").cast("array<double>"), F.col("trange").cast("array<double>"),
                   F.col("snwd").cast("array<double>"))
    return s.select("station", vec.alias("vec"), reason.alias("reason"))


def station_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid stations with their 36-value vector."""
    return checked_stations(spark, data_dir).filter(F.col("reason").isNull()).select("station", "vec")


def station_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid stations with the reason."""
    return checked_stations(spark, data_dir).filter(F.col("reason").isNotNull()).select("station", "reason")


def fixed_centers(spark: SparkSession, data_dir: str, runs: int = FIXED_RUNS, k: int = K) -> list:
    """Centers (run, cluster) = vector of the valid station ranked run * k + cluster + 1 by name."""
    first = station_vectors(spark, data_dir).orderBy("station").limit(runs * k).collect()
    if len(first) < runs * k:
        raise ValueError("not enough valid stations for the fixed centers")
    return [[list(first[r * k + c].vec) for c in range(k)] for r in range(runs)]


def station_nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each valid station and run of fixed centers: nearest cluster and squared distance."""
    centers = fixed_centers(spark, data_dir)
    return km.assign(station_vectors(spark, data_dir), "vec", centers, ["station"]) \
        .select("station", "run", "cluster", "dist2")


def station_kmeans_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Lloyd update of the fixed centers for every run: n_points, new center, movement."""
    centers = fixed_centers(spark, data_dir)
    means = km.cluster_means(km.assign(station_vectors(spark, data_dir), "vec", centers), "vec")
    grid = spark.createDataFrame([(r, c, centers[r][c]) for r in range(len(centers)) for c in range(K)],
                                 "run int, cluster int, old array<double>")
    j = grid.join(means, ["run", "cluster"], "left")
    new = F.coalesce(F.col("mean"), F.col("old"))
    return j.select("run", "cluster", F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"),
                    new.alias("center"), F.sqrt(km.sq_dist(F.col("old"), new)).alias("moved"))


def _costs(points: DataFrame, centers) -> DataFrame:
    return km.assign(points, "vec", centers).groupBy("run").agg(F.sum("dist2").alias("cost"))


def with_log2_summary(costs: DataFrame) -> DataFrame:
    s = costs.agg(F.log2(F.max("cost")).alias("log2_max"), F.log2(F.min("cost")).alias("log2_min"),
                  F.log2(F.avg("cost")).alias("log2_mean"))
    return costs.crossJoin(s)


def station_kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of each fixed-center run with log2 of the largest, smallest and mean cost."""
    centers = fixed_centers(spark, data_dir)
    return with_log2_summary(_costs(station_vectors(spark, data_dir), centers)) \
        .select("run", "cost", "log2_max", "log2_min", "log2_mean")


def _labels(points: DataFrame, centers) -> DataFrame:
    near = km.nearest_per_run(F.col("vec"), centers)
    return points.select("station", F.transform(near, lambda a: a["cluster"]).alias("labels"))


def station_cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy of the stations' joint labels over the first i fixed-center runs."""
    centers = fixed_centers(spark, data_dir)
    return km.entropy_of_prefixes(_labels(station_vectors(spark, data_dir), centers), "labels", len(centers)) \
        .select("i", "entropy")


def kmeans_empty_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """(run, cluster) pairs of the fixed centers that no station is nearest to."""
    centers = fixed_centers(spark, data_dir)
    used = km.assign(station_vectors(spark, data_dir), "vec", centers).select("run", "cluster").distinct()
    grid = spark.createDataFrame([(r, c) for r in range(len(centers)) for c in range(K)], "run int, cluster int")
    return grid.join(used, ["run", "cluster"], "left_anti")


def station_kmeans_seeds(spark: SparkSession, data_dir: str, k: int = K, runs: int = RUNS,
                         seed: int = SEED) -> DataFrame:
    """k-means++ seeds of all runs drawn together: run, cluster (draw order), station, center."""
    rows = km.kmeans_pp_seeds(station_vectors(spark, data_dir), "station", "vec", k, runs, seed)
    return spark.createDataFrame(rows, "run int, cluster int, station string, center array<double>")


def fit_kmeans_runs(spark: SparkSession, points: DataFrame, k: int = K, runs: int = RUNS, tol: float = TOL,
                    max_iter: int = MAX_ITER, seed: int = SEED) -> tuple[list, list, list]:
    """k-means++ seeding and Lloyd iterations for every run together.

    Each iteration is one pass over the cached points for all runs still moving; a run stops once
    its summed center movement is at most ``tol``. Only runs x k centers reach the driver.
    Returns the final centers, each run's last movement and the iterations used.
    """
    points = points.select("station", "vec").persist()
    try:
        seeds = km.kmeans_pp_seeds(points, "station", "vec", k, runs, seed)
        centers = [[None] * k for _ in range(runs)]
        for r, c, _, vec in seeds:
            centers[r][c] = vec
        active = list(range(runs))
        last_move = [math.inf] * runs
        iters = [0] * runs
        for _ in range(max_iter):
            if not active:
                break
            sub = [centers[r] for r in active]
            partials = km.lloyd_partials(points, "vec", sub).collect()
            new, moved, _, _ = km.lloyd_from_partials(sub, partials)
            still = []
            for idx, r in enumerate(active):
                centers[r] = new[idx]
                last_move[r] = moved[idx]
                iters[r] += 1
                if moved[idx] > tol:
                    still.append(r)
            active = still
        return centers, last_move, iters
    finally:
        points.unpersist()


def _run_table(spark: SparkSession, points: DataFrame, centers: list, moved: list) -> DataFrame:
    _, _, sizes, costs = km.lloyd_from_partials(centers, km.lloyd_partials(points, "vec", centers).collect())
    grid = spark.createDataFrame(
        [(r, c, centers[r][c], float(moved[r]), int(sizes[(r, c)]), float(costs[r]))
         for r in range(len(centers)) for c in range(len(centers[r]))],
        "run int, cluster int, center array<double>, moved double, n_points long, cost double")
    return with_log2_summary(grid.select("run", "cost").distinct()).join(grid.drop("cost"), "run")


def station_kmeans_runs(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Final centers of every run with cluster sizes, run cost and log2 cost summaries."""
    points = station_vectors(spark, data_dir)
    centers, moved, _ = fit_kmeans_runs(spark, points, **params)
    return _run_table(spark, points, centers, moved)


def write_kmeans_runs(spark: SparkSession, data_dir: str, out_dir: str, **params) -> None:
    """Fit all runs once and write them under ``out_dir`` as Parquet.

    ``runs`` holds every run's centers, cluster sizes, cost and the log2 cost summaries; ``stability``
    the entropy of the stations' joint labels over the first i runs; ``quarantine`` invalid stations.
    """
    points = station_vectors(spark, data_dir)
    centers, moved, _ = fit_kmeans_runs(spark, points, **params)
    _run_table(spark, points, centers, moved).write.parquet(f"{out_dir}/runs")
    km.entropy_of_prefixes(km.run_labels(points, "station", "vec", centers), "labels", len(centers)) \
        .write.parquet(f"{out_dir}/stability")
    station_quarantine(spark, data_dir).write.parquet(f"{out_dir}/quarantine")


def station_kmeans_best_run(spark: SparkSession, data_dir: str, out_dir: str | None = None, **params) -> DataFrame:
    """Centers of the cheapest of the k-means runs (lowest run on ties), with sizes and cost.

    All runs, their stability and the invalid stations are written under ``out_dir`` (by default a new
    folder beside the session's checkpoints).
    """
    out_dir = out_dir or fresh_path(spark, "station_kmeans")
    write_kmeans_runs(spark, data_dir, out_dir, **params)
    runs = spark.read.parquet(f"{out_dir}/runs")
    best = runs.groupBy().agg(F.min(F.struct("cost", "run")).alias("b")).select(F.col("b.run").alias("run"))
    return runs.join(best, "run").select("run", "cluster", "center", F.col("n_points").cast("long"), "cost")


def station_run_agreement(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Whether independently seeded runs agree: groups and entropy of the stations' joint labels over the
    first i fitted runs, with the cost of the i-th run."""
    points = station_vectors(spark, data_dir)
    centers, _, _ = fit_kmeans_runs(spark, points, **params)
    _, _, _, costs = km.lloyd_from_partials(centers, km.lloyd_partials(points, "vec", centers).collect())
    cost = spark.createDataFrame([(i, float(c)) for i, c in enumerate(costs, 1)], "i int, cost double")
    agreement = km.entropy_of_prefixes(km.run_labels(points, "station", "vec", centers), "labels", len(centers))
    return agreement.join(cost, "i").select(F.col("i").alias("runs"), "n_groups", "entropy", "cost")
