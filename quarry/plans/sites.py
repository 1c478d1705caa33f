"""Motif sites along genomes: spacings, interval counts, hotspots and goodness-of-fit tests.

Sites are cleaned to distinct in-range (genome, location) pairs. Ranks along a genome come from a
bucketed distributed rank (see ``quarry.operators.order``), and neighbours k places apart are found
by an equi-join on ``(genome_id, i + k)``, so a genome holding most of the sites never has to be
ordered inside one task. Interval counts use arithmetic bin numbers and a generated bin grid.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.distributions import binomial_upper_p, chi2_upper_p
from quarry.operators import order
from quarry.operators.regression import ols_by_group
from quarry.sources.tables import read_table

INTERVAL_WIDTH = 4000
HOTSPOT_THRESHOLD = 6
SCAN_RUN = 5
UNIFORM_CLASSES = 10
# Class upper bounds, in multiples of the mean spacing, for the spacing tests.
EXPONENTIAL_BOUNDS = [0.25, 0.5, 1.0, 1.5, 2.0, 3.0]
GAMMA_BOUNDS = [0.5, 1.0, 1.5, 2.0, 3.0, 4.0]


def genomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "genomes").select("genome_id", "length")


def clean_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (genome_id, location) of known genomes with 1 <= location <= length."""
    s = read_table(spark, data_dir, "sites").select("genome_id", "location")
    return s.join(genomes(spark, data_dir), "genome_id") \
        .filter((F.col("location") >= 1) & (F.col("location") <= F.col("length"))) \
        .select("genome_id", "location", "length").distinct()


def site_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many site rows were dropped as out of range (or of an unknown genome) and as repeats."""
    s = read_table(spark, data_dir, "sites").select("genome_id", "location")
    j = s.join(genomes(spark, data_dir), "genome_id", "left")
    ok = F.col("length").isNotNull() & (F.col("location") >= 1) & (F.col("location") <= F.col("length"))
    per = j.groupBy("genome_id", "location").agg(F.count(F.lit(1)).alias("c"), F.first(ok).alias("ok"))
    return per.agg(F.sum(F.when(~F.col("ok"), F.col("c")).otherwise(0)).alias("n_out_of_range"),
                   F.sum(F.when(F.col("ok"), F.col("c") - 1).otherwise(0)).alias("n_repeats"),
                   F.sum(F.when(F.col("ok"), 1).otherwise(0)).alias("n_kept"))


def ranked_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sites with their 1-based rank ``i`` along the genome and the genome's ``n``."""
    clean = clean_sites(spark, data_dir)
    pos = order.positions(clean, ["genome_id"], "location")
    return pos.join(genomes(spark, data_dir), "genome_id")


def _lagged(ranked: DataFrame, lags: list[int]) -> DataFrame:
    """Pairs (x_i, x_{i+k}) for each lag k, by an equi-join on (genome_id, i + k)."""
    left = ranked.select("genome_id", "i", "location", "n", "length",
                         F.explode(F.array(*[F.lit(k) for k in lags])).alias("lag"))
    right = ranked.select("genome_id", F.col("i").alias("_j"), F.col("location").alias("_x2"))
    return left.join(right, (left.genome_id == right.genome_id) & (right._j == left.i + left.lag)) \
        .select(left.genome_id, "lag", "i", "location", "n", "length",
                (F.col("_x2") - F.col("location")).alias("spacing"))


def site_lag_spacings(spark: SparkSession, data_dir: str, lags: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """x(i+k) - x(i) for every genome, lag k and i in 1..n-k."""
    return _lagged(ranked_sites(spark, data_dir), list(lags)) \
        .select("genome_id", F.col("lag").cast("int"), F.col("i").cast("long"), F.col("spacing").cast("long"))


def site_r_scan(spark: SparkSession, data_dir: str, r: int = SCAN_RUN) -> DataFrame:
    """Span x(i+r) - x(i) of each run of r consecutive gaps: (genome_id, i, start, scan)."""
    return _lagged(ranked_sites(spark, data_dir), [r]).select(
        "genome_id", F.col("i").cast("long"), F.col("location").alias("start"), F.col("spacing").alias("scan"))


def _bins_of(length: Column, width: int) -> Column:
    return F.greatest(F.lit(1), F.floor(length / width)).cast("long")


def _bin_of(location: Column, length: Column, width: int) -> Column:
    b = F.when(location <= 1, F.lit(1)).otherwise(F.ceil((location - 1) / width))
    return F.least(b, _bins_of(length, width)).cast("long")


def site_interval_counts(spark: SparkSession, data_dir: str, width: int = INTERVAL_WIDTH) -> DataFrame:
    """Sites per fixed-width interval along every genome, empty intervals included.

    Edges are 1, 1 + w, 1 + 2w, ... and the genome length; intervals are right-closed, the first
    also holding position 1, and the last absorbs the remainder.
    """
    clean = clean_sites(spark, data_dir)
    counts = clean.groupBy("genome_id", _bin_of(F.col("location"), F.col("length"), width).alias("bin")) \
        .agg(F.count(F.lit(1)).alias("n"))
    g = genomes(spark, data_dir)
    nb = _bins_of(F.col("length"), width)
    grid = g.select("genome_id", "length", nb.alias("_B"), F.explode(F.sequence(F.lit(1).cast("long"), nb)).alias("bin"))
    low = F.lit(1) + (F.col("bin") - 1) * width
    high = F.when(F.col("bin") == F.col("_B"), F.col("length")).otherwise(F.lit(1) + F.col("bin") * width)
    return grid.join(counts, ["genome_id", "bin"], "left").fillna(0, ["n"]) \
        .select("genome_id", "bin", low.cast("long").alias("low"), high.cast("long").alias("high"), "n")


def site_count_distribution(spark: SparkSession, data_dir: str, width: int = INTERVAL_WIDTH) -> DataFrame:
    """Per genome, how many intervals hold exactly c sites, for c = 0..largest count."""
    iv = site_interval_counts(spark, data_dir, width)
    dist = iv.groupBy("genome_id", F.col("n").alias("c")).agg(F.count(F.lit(1)).alias("n_bins"))
    top = iv.groupBy("genome_id").agg(F.max("n").alias("_m"))
    grid = top.select("genome_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_m"))).alias("c"))
    return grid.join(dist, ["genome_id", "c"], "left").fillna(0, ["n_bins"]) \
        .select("genome_id", "c", "n_bins")


def site_hotspots(spark: SparkSession, data_dir: str, threshold: int = HOTSPOT_THRESHOLD,
                  width: int = INTERVAL_WIDTH) -> DataFrame:
    """Intervals with more than ``threshold`` sites, ranked fullest first within each genome."""
    iv = site_interval_counts(spark, data_dir, width).filter(F.col("n") > threshold)
    w = Window.partitionBy("genome_id").orderBy(F.col("n").desc(), F.col("bin").asc())
    return iv.select("genome_id", "bin", ((F.col("low") + F.col("high")) / 2).alias("mid"), "n",
                     F.row_number().over(w).cast("int").alias("rnk"))


def site_significant_clusters(spark: SparkSession, data_dir: str, width: int = INTERVAL_WIDTH,
                              level: float = 0.05) -> DataFrame:
    """Exact binomial test of every interval with sites for holding more of them than chance explains.

    By chance each of a genome's sites falls on any position with equal probability. The p-value is
    corrected for the number of intervals tried (Bonferroni).
    """
    # A genome has length / width intervals, so a window over it stays small.
    genome = Window.partitionBy("genome_id")
    iv = site_interval_counts(spark, data_dir, width).select(
        "*", F.sum("n").over(genome).alias("_sites"), F.count(F.lit(1)).over(genome).alias("_tries"),
        F.max("high").over(genome).alias("_length")).filter(F.col("n") > 0)
    positions = F.col("high") - F.col("low") + F.when(F.col("bin") == 1, 1).otherwise(0)
    tested = iv.withColumn("_q", positions / F.col("_length")) \
        .withColumn("p_value", binomial_upper_p(F.col("n"), F.col("_sites"), F.col("_q")))
    adjusted = F.least(F.lit(1.0), F.col("_tries") * F.col("p_value"))
    return tested.select("genome_id", "bin", "low", "high", "n", (F.col("_sites") * F.col("_q")).alias("expected"),
                         "p_value", adjusted.alias("p_adjusted"), (adjusted < level).alias("significant"))


def site_spacing_trend(spark: SparkSession, data_dir: str, lags: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Least-squares trend of spacing x(i+k) - x(i) on i per genome and lag, beside the
    spacing k * length / (n - 1) expected of uniformly placed sites."""
    lagged = _lagged(ranked_sites(spark, data_dir), list(lags))
    meta = lagged.groupBy("genome_id", "lag").agg(F.first("n").alias("_n"), F.first("length").alias("_len"))
    fit = ols_by_group(lagged, ["genome_id", "lag"], F.col("spacing").cast("double"), F.col("i").cast("double"))
    return fit.join(meta, ["genome_id", "lag"]).filter(F.col("n") >= 3).select(
        "genome_id", F.col("lag").cast("int"), F.col("n").alias("n_points"), "intercept", "slope",
        F.when(F.col("syy") > 0, F.col("r2")).alias("r2"),
        (F.col("lag") * F.col("_len") / (F.col("_n") - 1)).alias("expected"))


def chi2_table(classes: DataFrame, n_classes: int) -> DataFrame:
    """Add Pearson and standardized residuals, chi2, df and p to ``(genome_id, cls, low, high,
    observed, expected)`` holding every class of every genome."""
    w = Window.partitionBy("genome_id")
    o, e = F.col("observed"), F.col("expected")
    total = F.sum(o).over(w)
    t = classes.withColumn("_total", total).withColumn("chi2", F.sum((o - e) ** 2 / e).over(w))
    t = t.select("genome_id", F.col("cls").cast("int"), F.col("low").cast("double"), F.col("high").cast("double"),
                 o.cast("long").alias("observed"), e.alias("expected"),
                 ((o - e) / F.sqrt(e)).alias("pearson"),
                 F.try_divide(o - e, F.sqrt(e * (1 - e / F.col("_total")))).alias("std_resid"),
                 "chi2", F.lit(n_classes - 1).alias("df"))
    return t.withColumn("p_value", chi2_upper_p(F.col("chi2"), F.col("df")))


def site_gof_uniform(spark: SparkSession, data_dir: str, classes: int = UNIFORM_CLASSES) -> DataFrame:
    """Chi-square test that sites are uniform along each genome (n >= 10), classes with edges
    round(b * length / classes), halves to even."""
    clean = clean_sites(spark, data_dir)
    n = clean.groupBy("genome_id").agg(F.count(F.lit(1)).alias("_n"))
    L = F.col("length").cast("double")
    edge = lambda b: F.bround(b * L / classes, 0)
    b1 = F.least(F.greatest(F.ceil(F.col("location") * classes / L), F.lit(1)), F.lit(classes))
    cls = F.when(F.col("location") > edge(b1), b1 + 1).when(F.col("location") <= edge(b1 - 1), b1 - 1).otherwise(b1)
    obs = clean.groupBy("genome_id", cls.alias("cls")).agg(F.count(F.lit(1)).alias("observed"))
    grid = genomes(spark, data_dir).join(n.filter(F.col("_n") >= 10), "genome_id") \
        .select("genome_id", "length", "_n", F.explode(F.sequence(F.lit(1), F.lit(classes))).alias("cls"))
    full = grid.join(obs, ["genome_id", "cls"], "left").fillna(0, ["observed"])
    Lf = F.col("length").cast("double")
    out = full.select("genome_id", "cls", F.bround((F.col("cls") - 1) * Lf / classes, 0).alias("low"),
                      F.bround(F.col("cls") * Lf / classes, 0).alias("high"), "observed",
                      (F.col("_n") / classes).alias("expected"))
    return chi2_table(out, classes)


def _poisson_cdf(k: int, lam: Column) -> Column:
    term = F.exp(-lam)
    acc = term
    for j in range(1, k + 1):
        term = term * lam / j
        acc = acc + term
    return acc


def _poisson_tail(k: int, lam: Column, terms: int = 40) -> Column:
    """P(X >= k) as a sum of its terms, which stays exact where 1 - cdf would round to nothing."""
    first = F.exp(-lam) * F.pow(lam, F.lit(float(k))) / math.factorial(k)
    return F.aggregate(F.sequence(F.lit(k + 1), F.lit(k + terms - 1)), F.struct(first.alias("term"), first.alias("total")),
                       lambda acc, j: F.struct((acc["term"] * lam / j).alias("term"),
                                               (acc["total"] + acc["term"] * lam / j).alias("total")),
                       lambda acc: acc["total"])


def site_gof_poisson(spark: SparkSession, data_dir: str, width: int = INTERVAL_WIDTH) -> DataFrame:
    """Chi-square test of per-interval counts against Poisson(mean count), classes <=2, 3..7, >=8
    (genomes with at least 7 intervals). An expectation too small for a double counts as 1e-290."""
    iv = site_interval_counts(spark, data_dir, width)
    stats = iv.groupBy("genome_id").agg(F.count(F.lit(1)).alias("_B"), F.avg("n").alias("_lam"))
    cls = (F.least(F.greatest(F.col("n") - 1, F.lit(1)), F.lit(7))).cast("int")
    obs = iv.groupBy("genome_id", cls.alias("cls")).agg(F.count(F.lit(1)).alias("observed"))
    grid = stats.filter(F.col("_B") >= 7).select("*", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("cls"))
    lam = F.col("_lam")
    prob = F.when(F.col("cls") == 1, _poisson_cdf(2, lam)) \
        .when((F.col("cls") == 7) & (lam < 4), _poisson_tail(8, lam)) \
        .when(F.col("cls") == 7, 1 - _poisson_cdf(7, lam))
    for c in range(2, 7):
        k = c + 1
        pk = F.exp(-lam + k * F.log(lam) - math.lgamma(k + 1))
        prob = prob.when(F.col("cls") == c, pk)
    full = grid.join(obs, ["genome_id", "cls"], "left").fillna(0, ["observed"])
    low = F.when(F.col("cls") == 1, F.lit(None)).otherwise(F.col("cls") + 1)
    high = F.when(F.col("cls") == 7, F.lit(None)).otherwise(F.greatest(F.col("cls") + 1, F.lit(2)))
    out = full.select("genome_id", "cls", low.alias("low"), high.alias("high"), "observed",
                      F.greatest(F.col("_B") * prob, F.lit(1e-290)).alias("expected"))
    return chi2_table(out, 7)


def _spacing_test(spark: SparkSession, data_dir: str, lag: int, bounds: list[float], cdf) -> DataFrame:
    sites = ranked_sites(spark, data_dir)
    lagged = _lagged(sites, [lag]).filter(F.col("n") >= 10)
    m = F.col("length") / (F.col("n") - 1)
    cls = F.lit(1)
    for b in bounds:
        cls = cls + (F.col("spacing") > F.lit(b) * m).cast("int")
    obs = lagged.groupBy("genome_id", cls.alias("cls")).agg(F.count(F.lit(1)).alias("observed"))
    ranked = sites.groupBy("genome_id").agg(F.first("n").alias("n"), F.first("length").alias("length"))
    k = len(bounds) + 1
    grid = ranked.filter(F.col("n") >= 10).select("*", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("cls"))
    lam = (F.col("n") - 1) / F.col("length")
    mm = 1 / lam
    arr_b = F.array(*[F.lit(b) for b in bounds])
    low = F.when(F.col("cls") == 1, F.lit(0.0)).otherwise(F.element_at(arr_b, F.col("cls") - 1) * mm)
    high = F.when(F.col("cls") == k, F.lit(None).cast("double")).otherwise(F.element_at(arr_b, F.col("cls")) * mm)
    p_hi = F.when(F.col("cls") == k, F.lit(1.0)).otherwise(cdf(lam, F.element_at(arr_b, F.col("cls")) * mm))
    p_lo = F.when(F.col("cls") == 1, F.lit(0.0)).otherwise(cdf(lam, F.element_at(arr_b, F.col("cls") - 1) * mm))
    full = grid.join(obs, ["genome_id", "cls"], "left").fillna(0, ["observed"])
    out = full.select("genome_id", "cls", low.alias("low"), high.alias("high"), "observed",
                      ((F.col("n") - lag) * (p_hi - p_lo)).alias("expected"))
    return chi2_table(out, k)


def site_gof_exponential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of neighbour spacings against an exponential law of rate (n - 1)/length."""
    return _spacing_test(spark, data_dir, 1, EXPONENTIAL_BOUNDS, lambda lam, x: 1 - F.exp(-lam * x))


def site_gof_gamma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of spacings two sites apart against a gamma law of shape 2, rate (n - 1)/length."""
    return _spacing_test(spark, data_dir, 2, GAMMA_BOUNDS,
                         lambda lam, x: 1 - F.exp(-lam * x) * (1 + lam * x))


def site_cluster_scan(spark: SparkSession, data_dir: str, width: int = INTERVAL_WIDTH, r: int = SCAN_RUN) -> DataFrame:
    """Per genome with at least 6 sites: fullest interval, tightest run of r gaps and uniformity test."""
    iv = site_interval_counts(spark, data_dir, width)
    hot = iv.groupBy("genome_id").agg(
        F.count(F.lit(1)).alias("n_bins"), F.sum("n").alias("n_sites"),
        F.min(F.struct((-F.col("n")).alias("k"), F.col("bin"), ((F.col("low") + F.col("high")) / 2).alias("mid"))).alias("h"))
    scan = site_r_scan(spark, data_dir, r).groupBy("genome_id").agg(
        F.min(F.struct("scan", "i", "start")).alias("s"))
    uni = site_gof_uniform(spark, data_dir).groupBy("genome_id").agg(
        F.first("chi2").alias("chi2_uniform"), F.first("p_value").alias("p_uniform"))
    return hot.filter(F.col("n_sites") >= 6).join(scan, "genome_id", "left").join(uni, "genome_id", "left").select(
        "genome_id", "n_sites", "n_bins", (-F.col("h.k")).alias("max_count"), F.col("h.bin").alias("hot_bin"),
        F.col("h.mid").alias("hot_mid"), F.col("s.scan").alias("min_scan"), F.col("s.start").alias("min_scan_start"),
        "chi2_uniform", "p_uniform")


def site_scan_significance(spark: SparkSession, data_dir: str, r: int = SCAN_RUN, trials: int = 2000, seed: int = 5,
                           batch: int = 50) -> DataFrame:
    """Whether each genome's tightest run of ``r`` gaps is tighter than random placement explains.

    The p-value is the share of ``trials`` random placements of as many distinct sites with a run at
    least as tight anywhere on the genome. Trials run in batches of their own seed, spread over the
    tasks, so the result does not depend on how the input is split.
    """
    runs = site_r_scan(spark, data_dir, r).groupBy("genome_id").agg(
        F.min(F.struct("scan", "i", "start")).alias("s"), (F.count(F.lit(1)) + r).alias("n_sites"))
    tight = runs.join(genomes(spark, data_dir), "genome_id").select(
        "genome_id", "n_sites", F.col("s.scan").alias("min_scan"), F.col("s.start").alias("min_scan_start"), "length")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            hits = []
            for row in pdf.itertuples():
                rng = np.random.default_rng([seed, row.genome_id & (1 << 63) - 1, row.batch])
                found = 0
                for _ in range(batch):
                    x = np.sort(rng.choice(row.length, row.n_sites, replace=False, shuffle=False))
                    found += int((x[r:] - x[:-r]).min() <= row.min_scan)
                hits.append(found)
            yield pdf[["genome_id"]].assign(hits=hits)

    work = tight.select("*", F.explode(F.sequence(F.lit(0), F.lit(-(-trials // batch) - 1))).alias("batch"))
    hits = work.repartition("genome_id", "batch").mapInPandas(place, "genome_id long, hits long")
    share = hits.groupBy("genome_id").agg((F.sum("hits") / (F.count(F.lit(1)) * batch)).alias("p_value"))
    return tight.drop("length").join(share, "genome_id")


def write_interval_counts(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write per-genome interval counts as Parquet."""
    site_interval_counts(spark, data_dir).write.parquet(out_path)


# DuckDB statements of the same results, used by the tests as independent checks.
_CLEAN_SQL = """
SELECT DISTINCT s.genome_id, s.location, g.length FROM sites s JOIN genomes g USING (genome_id)
WHERE s.location BETWEEN 1 AND g.length
"""

_RANKED_SQL = f"""
SELECT genome_id, location, length, row_number() OVER (PARTITION BY genome_id ORDER BY location) AS i,
       count(*) OVER (PARTITION BY genome_id) AS n
FROM ({_CLEAN_SQL})
"""

SITE_LAG_SPACINGS_SQL = f"""
WITH r AS ({_RANKED_SQL})
SELECT a.genome_id, CAST(k AS INTEGER) AS lag, a.i, b.location - a.location AS spacing
FROM r a, range(1, 4) t(k), r b WHERE b.genome_id = a.genome_id AND b.i = a.i + k
"""

SITE_R_SCAN_SQL = f"""
WITH r AS ({_RANKED_SQL})
SELECT a.genome_id, a.i, a.location AS start, b.location - a.location AS scan
FROM r a JOIN r b ON b.genome_id = a.genome_id AND b.i = a.i + 5
"""

SITE_INTERVAL_COUNTS_SQL = f"""
WITH g AS (SELECT genome_id, length, greatest(1, length // 4000) AS nb FROM genomes),
grid AS (SELECT genome_id, length, nb, b FROM g, range(1, nb + 1) t(b)),
c AS (SELECT genome_id, least(CASE WHEN location <= 1 THEN 1 ELSE CAST(ceil((location - 1) / 4000) AS BIGINT) END,
                              greatest(1, length // 4000)) AS b, count(*) AS n
      FROM ({_CLEAN_SQL}) GROUP BY ALL)
SELECT genome_id, b AS bin, 1 + (b - 1) * 4000 AS low, CASE WHEN b = nb THEN length ELSE 1 + b * 4000 END AS high,
       coalesce(n, 0) AS n
FROM grid LEFT JOIN c USING (genome_id, b)
"""

SITE_COUNT_DISTRIBUTION_SQL = f"""
WITH iv AS ({SITE_INTERVAL_COUNTS_SQL}),
m AS (SELECT genome_id, max(n) AS m FROM iv GROUP BY genome_id),
grid AS (SELECT genome_id, c FROM m, range(0, m + 1) t(c)),
d AS (SELECT genome_id, n AS c, count(*) AS n_bins FROM iv GROUP BY ALL)
SELECT genome_id, c, coalesce(n_bins, 0) AS n_bins FROM grid LEFT JOIN d USING (genome_id, c)
"""

SITE_HOTSPOTS_SQL = f"""
SELECT genome_id, bin, (low + high) / 2 AS mid, n,
       CAST(row_number() OVER (PARTITION BY genome_id ORDER BY n DESC, bin) AS INTEGER) AS rnk
FROM ({SITE_INTERVAL_COUNTS_SQL}) WHERE n > 6
"""

SITE_SPACING_TREND_SQL = f"""
WITH s AS ({SITE_LAG_SPACINGS_SQL}),
m AS (SELECT DISTINCT genome_id, n, length FROM ({_RANKED_SQL}))
SELECT genome_id, lag, count(*) AS n_points, regr_intercept(spacing, i) AS intercept, regr_slope(spacing, i) AS slope,
       CASE WHEN regr_syy(spacing, i) > 0 THEN power(regr_sxy(spacing, i), 2) / (regr_sxx(spacing, i) * regr_syy(spacing, i)) END AS r2,
       lag * m.length / (m.n - 1) AS expected
FROM s JOIN m USING (genome_id) GROUP BY genome_id, lag, m.n, m.length HAVING count(*) >= 3
"""
