"""Gauge calibration: per-gauge regression of gain on density and the inverse calibration.

Readings with a missing or non-positive gain are dropped. Two models are fitted per gauge: log gain
on density over all readings (with residual diagnostics), and density on the log of the mean gain
per known level (the calibration, with confidence and prediction bands and a leave-one-level-out
coverage check). All fits are grouped aggregates; per-reading outputs join the per-gauge fit back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.distributions import norm_pdf, t_quantile, t_two_sided_p
from quarry.operators.order import rank_spans
from quarry.operators.regression import ols_by_group
from quarry.sources.tables import read_table

HELD_OUT_LEVELS = [0.002, 0.506]


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a density and a positive gain; repeated rows each count."""
    return read_table(spark, data_dir, "gauge_readings").select("gauge_id", "density", "gain") \
        .filter(F.col("density").isNotNull() & (F.col("gain") > 0))


def _log_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    r = readings(spark, data_dir)
    fit = ols_by_group(r, ["gauge_id"], F.log(F.col("gain")), F.col("density"))
    return fit.filter((F.col("n") >= 3) & (F.col("sxx") > 0))


def gauge_ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gauge, least squares of ln(gain) on density: n, intercept, slope, r2, adj_r2, f_stat, sigma."""
    fit = _log_fit(spark, data_dir)
    r2, n = F.col("r2"), F.col("n")
    return fit.select("gauge_id", "n", "intercept", "slope", "r2",
                      (1 - (1 - r2) * (n - 1) / (n - 2)).alias("adj_r2"),
                      F.when(r2 < 1, r2 * (n - 2) / (1 - r2)).alias("f_stat"), F.col("sigma"))


def gauge_ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard error, t, two-sided p and 95% interval of each gauge's intercept and slope."""
    fit = _log_fit(spark, data_dir)
    se_slope = F.col("sigma") / F.sqrt(F.col("sxx"))
    se_int = F.col("sigma") * F.sqrt(1 / F.col("n") + F.col("mean_x") ** 2 / F.col("sxx"))
    terms = fit.select("gauge_id", "n", F.explode(F.array(
        F.struct(F.lit("intercept").alias("term"), F.col("intercept").alias("estimate"), se_int.alias("std_error")),
        F.struct(F.lit("slope").alias("term"), F.col("slope").alias("estimate"), se_slope.alias("std_error")),
    )).alias("c")).select("gauge_id", "n", "c.*")
    t = F.try_divide(F.col("estimate"), F.col("std_error"))
    dfree = F.col("n") - 2
    q = t_quantile(F.lit(0.975), dfree)
    return terms.select("gauge_id", "term", "estimate", "std_error", t.alias("t"),
                        t_two_sided_p(t, dfree).alias("p_value"),
                        (F.col("estimate") - q * F.col("std_error")).alias("ci_low"),
                        (F.col("estimate") + q * F.col("std_error")).alias("ci_high"))


def _residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = _log_fit(spark, data_dir).select("gauge_id", "n", "intercept", "slope", "mean_x", "sxx", "sigma")
    r = readings(spark, data_dir).join(fit, "gauge_id")
    fitted = F.col("intercept") + F.col("slope") * F.col("density")
    resid = F.log(F.col("gain")) - fitted
    lev = 1 / F.col("n") + (F.col("density") - F.col("mean_x")) ** 2 / F.col("sxx")
    std = F.try_divide(resid, F.col("sigma") * F.sqrt(1 - lev))
    return r.select("gauge_id", "density", "gain", fitted.alias("fitted"), resid.alias("residual"),
                    lev.alias("leverage"), std.alias("std_resid"))


def gauge_ols_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading: fitted ln gain, residual, leverage, standardized residual and |std| > 3 flag."""
    return _residuals(spark, data_dir).withColumn("outlier", F.abs(F.col("std_resid")) > 3)


def gauge_residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gauge over residuals: mean, variance, range, kurtosis (population sd), RMSE, sum |e|."""
    e = F.col("residual")
    g = _residuals(spark, data_dir).groupBy("gauge_id").agg(
        F.count(e).alias("n"), F.avg(e).alias("mean"), F.var_samp(e).alias("variance"),
        (F.max(e) - F.min(e)).alias("range"), F.kurtosis(e).alias("_k"),
        F.var_pop(e).alias("_vp"), F.sqrt(F.avg(e * e)).alias("rmse"), F.sum(F.abs(e)).alias("sum_abs"))
    return g.select("gauge_id", "n", "mean", "variance", "range",
                    F.when(F.col("_vp") > 0, F.col("_k") + 3).alias("kurtosis"), "rmse", "sum_abs")


def gauge_residual_normality(spark: SparkSession, data_dir: str, bins: int = 8) -> DataFrame:
    """Histogram of standardized residuals per gauge (equal bins, right-closed, first closed)
    beside the count a standard normal curve gives at each bin midpoint."""
    sr = _residuals(spark, data_dir).filter(F.col("std_resid").isNotNull()).select("gauge_id", "std_resid")
    span = sr.groupBy("gauge_id").agg(F.min("std_resid").alias("lo"), F.max("std_resid").alias("hi"),
                                      F.count(F.lit(1)).alias("total"))
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("std_resid") <= F.col("lo"), 1).otherwise(
        F.least(F.greatest(F.ceil((F.col("std_resid") - F.col("lo")) / width), F.lit(1)), F.lit(bins))).cast("int")
    counts = sr.join(span, "gauge_id").groupBy("gauge_id", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = span.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    full = grid.join(counts, ["gauge_id", "bin"], "left").fillna(0, ["n"])
    low = F.col("lo") + (F.col("bin") - 1) * width
    high = F.col("lo") + F.col("bin") * width
    return full.select("gauge_id", F.col("bin").cast("int"), low.alias("low"), high.alias("high"), "n",
                       (F.col("total") * width * norm_pdf((low + high) / 2)).alias("expected"))


def gauge_group_mean_sd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and sample standard deviation of gain per gauge and density level."""
    return readings(spark, data_dir).groupBy("gauge_id", "density").agg(
        F.count(F.lit(1)).alias("n"), F.avg("gain").alias("mean"), F.stddev_samp("gain").alias("sd"))


def gauge_group_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gauge and level's gains as one ascending array (repeats kept)."""
    return readings(spark, data_dir).groupBy("gauge_id", "density").agg(
        F.sort_array(F.collect_list("gain")).alias("gains"))


def _level_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings(spark, data_dir).groupBy("gauge_id", "density").agg(F.avg("gain").alias("mean_gain")) \
        .withColumn("lm", F.log("mean_gain"))


def _calibration(levels: DataFrame, by: list[str]) -> DataFrame:
    fit = ols_by_group(levels, by, F.col("density"), F.col("lm"))
    return fit.select(*by, F.col("n").alias("q"), "intercept", "slope", F.col("mean_x").alias("mean_lm"),
                      F.col("sxx").alias("sxx_lm"), "sigma",
                      t_quantile(F.lit(0.975), F.col("n") - 2).alias("tq"))


def gauge_calibrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit density = a + b ln(mean gain) over each gauge's levels and predict every level."""
    levels = _level_means(spark, data_dir)
    fit = _calibration(levels, ["gauge_id"]).filter(F.col("q") >= 3)
    return levels.join(fit, "gauge_id").select(
        "gauge_id", "density", "mean_gain", "intercept", "slope",
        (F.col("intercept") + F.col("slope") * F.col("lm")).alias("predicted"))


def gauge_predict_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence and prediction bands of each gauge's calibration at its levels' mean gains."""
    levels = _level_means(spark, data_dir)
    fit = _calibration(levels, ["gauge_id"]).filter(F.col("q") >= 3)
    j = levels.join(fit, "gauge_id")
    fitted = F.col("intercept") + F.col("slope") * F.col("lm")
    h = 1 / F.col("q") + F.try_divide((F.col("lm") - F.col("mean_lm")) ** 2, F.col("sxx_lm"))
    ts = F.col("tq") * F.col("sigma")
    return j.select("gauge_id", "density", fitted.alias("fitted"),
                    (fitted - ts * F.sqrt(h)).alias("conf_low"), (fitted + ts * F.sqrt(h)).alias("conf_high"),
                    (fitted - ts * F.sqrt(1 + h)).alias("pred_low"), (fitted + ts * F.sqrt(1 + h)).alias("pred_high"))


def gauge_holdout_coverage(spark: SparkSession, data_dir: str, held_out: list[float] | None = None,
                           min_other_levels: int = 4) -> DataFrame:
    """Leave one level out, calibrate on the rest, and check the confidence interval at the
    held-out level's mean gain covers its true density (ends included)."""
    held = held_out or HELD_OUT_LEVELS
    levels = _level_means(spark, data_dir)
    hs = F.explode(F.array(*[F.lit(float(h)) for h in held])).alias("held_out")
    others = levels.select("*", hs).filter(F.col("density") != F.col("held_out"))
    fit = _calibration(others, ["gauge_id", "held_out"]).filter(F.col("q") >= min_other_levels)
    target = levels.select("gauge_id", F.col("density").alias("held_out"), "lm")
    j = fit.join(target, ["gauge_id", "held_out"])
    pred = F.col("intercept") + F.col("slope") * F.col("lm")
    h = 1 / F.col("q") + F.try_divide((F.col("lm") - F.col("mean_lm")) ** 2, F.col("sxx_lm"))
    half = F.col("tq") * F.col("sigma") * F.sqrt(h)
    out = j.select("gauge_id", "held_out", pred.alias("predicted"), (pred - half).alias("conf_low"),
                   (pred + half).alias("conf_high"))
    return out.withColumn("covered", (F.col("conf_low") <= F.col("held_out")) & (F.col("held_out") <= F.col("conf_high")))


def write_calibration_fits(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write each gauge's calibration fit (intercept, slope, sigma, t value) as Parquet."""
    _calibration(_level_means(spark, data_dir), ["gauge_id"]).write.parquet(out_path)


def _nearest_radii(spans: DataFrame, limits: DataFrame, grid: DataFrame, points: int) -> DataFrame:
    """Distance from every grid point to the farthest reading of the nearest share: gauge_id, i, g, radius.

    The nearest readings are neighbours in rank, so the radius is the least of max(g - low, high - g)
    over all ``spans``. Spans centred below g are bounded by their low end, the others by their high
    end; only the innermost of each side counts, so spans are reduced to one row per grid cell first.
    """
    step = (F.col("hi") - F.col("lo")) / (points - 1)
    cell = F.ceil(F.try_divide((F.col("low") + F.col("high")) / 2 - F.col("lo"), step)).cast("int")
    cells = spans.join(limits, "gauge_id").groupBy(
        "gauge_id", F.least(F.coalesce(cell, F.lit(0)), F.lit(points - 1)).alias("i")).agg(
        F.max("low").alias("low"), F.min("high").alias("high"))
    by = Window.partitionBy("gauge_id").orderBy("i")
    return grid.join(cells, ["gauge_id", "i"], "left").select(
        "gauge_id", "i", "g", F.least(
            F.col("g") - F.max("low").over(by.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            F.min("high").over(by.rowsBetween(1, Window.unboundedFollowing)) - F.col("g")).alias("radius"))


def gauge_local_smooth(spark: SparkSession, data_dir: str, span: float = 0.75, points: int = 50) -> DataFrame:
    """Tricube-weighted local quadratic fit of gain on density at an equally spaced grid per gauge.

    Readings are first collapsed to distinct densities per gauge (count, sum of gain). The radius of
    every grid point comes from ranks, so no density is sorted once per grid point; the weighted sums
    then meet the grid in each task and leave it as one row per grid point.
    """
    r = readings(spark, data_dir)
    pts = r.groupBy("gauge_id", "density").agg(F.count(F.lit(1)).alias("c"), F.sum("gain").alias("sy"))
    g = r.groupBy("gauge_id").agg(F.min("density").alias("lo"), F.max("density").alias("hi"))
    grid = g.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))).select(
        "gauge_id", "i", (F.col("lo") + F.col("i") * (F.col("hi") - F.col("lo")) / (points - 1)).alias("g"))
    radii = _nearest_radii(rank_spans(r, "gauge_id", "density", span), g, grid, points)
    fits = radii.groupBy("gauge_id").agg(F.collect_list(F.struct("i", "g", "radius")).alias("grid"))
    j = pts.join(fits, "gauge_id").select("gauge_id", "density", "c", "sy", F.inline("grid"))
    u = F.col("density") - F.col("g")
    wt = F.when(F.abs(u) < F.col("radius"), F.pow(1 - F.pow(F.abs(u) / F.col("radius"), 3), 3)).otherwise(0.0)
    j = j.withColumn("w", wt)
    s = j.groupBy("gauge_id", "i", "g").agg(
        *[F.sum(F.col("w") * F.col("c") * u ** k).alias(f"s{k}") for k in range(5)],
        *[F.sum(F.col("w") * F.col("sy") * u ** k).alias(f"t{k}") for k in range(3)])
    s0, s1, s2, s3, s4 = (F.col(f"s{k}") for k in range(5))
    t0, t1, t2 = (F.col(f"t{k}") for k in range(3))
    det = s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)
    num = t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)
    return s.select("gauge_id", F.col("i").cast("int"), "g", F.try_divide(num, det).alias("fitted"))


# DuckDB statements of the same results, used by the tests as independent checks.
_READINGS_SQL = "SELECT gauge_id, density, gain FROM gauge_readings WHERE density IS NOT NULL AND gain > 0"

_FIT_SQL = f"""
SELECT gauge_id, regr_count(ln(gain), density) AS n, regr_avgx(ln(gain), density) AS mx,
       regr_sxx(ln(gain), density) AS sxx, regr_syy(ln(gain), density) AS syy, regr_sxy(ln(gain), density) AS sxy,
       regr_slope(ln(gain), density) AS slope, regr_intercept(ln(gain), density) AS intercept
FROM ({_READINGS_SQL}) GROUP BY gauge_id HAVING regr_count(ln(gain), density) >= 3 AND regr_sxx(ln(gain), density) > 0
"""

GAUGE_OLS_FIT_SQL = f"""
WITH f AS ({_FIT_SQL}),
g AS (SELECT *, sxy * sxy / (sxx * syy) AS r2, sqrt(greatest(syy - slope * sxy, 0) / (n - 2)) AS sigma FROM f)
SELECT gauge_id, n, intercept, slope, r2, 1 - (1 - r2) * (n - 1) / (n - 2) AS adj_r2,
       CASE WHEN r2 < 1 THEN r2 * (n - 2) / (1 - r2) END AS f_stat, sigma
FROM g
"""

GAUGE_OLS_RESIDUALS_SQL = f"""
WITH f AS ({_FIT_SQL}),
g AS (SELECT *, sqrt(greatest(syy - slope * sxy, 0) / (n - 2)) AS sigma FROM f),
r AS (SELECT r.gauge_id, density, gain, intercept + slope * density AS fitted,
             ln(gain) - (intercept + slope * density) AS residual,
             1.0 / n + power(density - mx, 2) / sxx AS leverage, sigma
      FROM ({_READINGS_SQL}) r JOIN g USING (gauge_id))
SELECT gauge_id, density, gain, fitted, residual, leverage, residual / (sigma * sqrt(1 - leverage)) AS std_resid,
       abs(residual / (sigma * sqrt(1 - leverage))) > 3 AS outlier
FROM r
"""

GAUGE_RESIDUAL_SUMMARY_SQL = f"""
WITH r AS ({GAUGE_OLS_RESIDUALS_SQL}),
m AS (SELECT gauge_id, avg(residual) AS mu, var_pop(residual) AS vp FROM r GROUP BY gauge_id)
SELECT gauge_id, count(*) AS n, avg(residual) AS mean, var_samp(residual) AS variance,
       max(residual) - min(residual) AS range,
       CASE WHEN vp > 0 THEN avg(power(residual - mu, 4)) / (vp * vp) END AS kurtosis,
       sqrt(avg(residual * residual)) AS rmse, sum(abs(residual)) AS sum_abs
FROM r JOIN m USING (gauge_id) GROUP BY gauge_id, vp
"""

GAUGE_RESIDUAL_NORMALITY_SQL = f"""
WITH r AS (SELECT gauge_id, std_resid FROM ({GAUGE_OLS_RESIDUALS_SQL}) WHERE std_resid IS NOT NULL),
s AS (SELECT gauge_id, min(std_resid) AS lo, max(std_resid) AS hi, count(*) AS total FROM r GROUP BY gauge_id),
c AS (SELECT gauge_id, CASE WHEN std_resid <= lo THEN 1
                            ELSE least(greatest(ceil((std_resid - lo) / ((hi - lo) / 8)), 1), 8) END AS bin,
             count(*) AS n
      FROM r JOIN s USING (gauge_id) GROUP BY ALL),
g AS (SELECT s.*, b AS bin FROM s, range(1, 9) t(b))
SELECT gauge_id, CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * (hi - lo) / 8 AS low, lo + bin * (hi - lo) / 8 AS high,
       coalesce(n, 0) AS n,
       total * (hi - lo) / 8 * exp(-0.5 * power(lo + (bin - 0.5) * (hi - lo) / 8, 2)) / sqrt(2 * pi()) AS expected
FROM g LEFT JOIN c USING (gauge_id, bin)
"""

GAUGE_GROUP_MEAN_SD_SQL = f"""
SELECT gauge_id, density, count(*) AS n, avg(gain) AS mean, stddev_samp(gain) AS sd
FROM ({_READINGS_SQL}) GROUP BY gauge_id, density
"""

GAUGE_GROUP_VALUES_SQL = f"""
SELECT gauge_id, density, list_sort(list(gain)) AS gains FROM ({_READINGS_SQL}) GROUP BY gauge_id, density
"""

GAUGE_CALIBRATE_SQL = f"""
WITH l AS (SELECT gauge_id, density, avg(gain) AS mean_gain FROM ({_READINGS_SQL}) GROUP BY gauge_id, density),
f AS (SELECT gauge_id, regr_intercept(density, ln(mean_gain)) AS a, regr_slope(density, ln(mean_gain)) AS b
      FROM l GROUP BY gauge_id HAVING count(*) >= 3)
SELECT gauge_id, density, mean_gain, a AS intercept, b AS slope, a + b * ln(mean_gain) AS predicted
FROM l JOIN f USING (gauge_id)
"""

GAUGE_LOCAL_SMOOTH_SQL = f"""
WITH r AS ({_READINGS_SQL}),
s AS (SELECT gauge_id, count(*) AS n, floor(0.75 * count(*)) AS q, min(density) AS lo, max(density) AS hi
      FROM r GROUP BY gauge_id),
g AS (SELECT gauge_id, q, i, lo + i * (hi - lo) / 49 AS g FROM s, range(0, 50) t(i)),
d AS (SELECT g.gauge_id, i, g.g, q, r.density - g.g AS u, abs(r.density - g.g) AS d, gain,
             row_number() OVER (PARTITION BY g.gauge_id, i ORDER BY abs(r.density - g.g)) AS k
      FROM g JOIN r USING (gauge_id)),
rad AS (SELECT gauge_id, i, max(d) FILTER (WHERE k = q) AS radius FROM d GROUP BY gauge_id, i),
w AS (SELECT d.*, CASE WHEN d < radius THEN power(1 - power(d / radius, 3), 3) ELSE 0 END AS w
      FROM d JOIN rad USING (gauge_id, i)),
m AS (SELECT gauge_id, i, g, sum(w) s0, sum(w * u) s1, sum(w * u * u) s2, sum(w * u * u * u) s3,
             sum(w * u * u * u * u) s4, sum(w * gain) t0, sum(w * u * gain) t1, sum(w * u * u * gain) t2
      FROM w GROUP BY gauge_id, i, g)
SELECT gauge_id, CAST(i AS INTEGER) AS i, g,
       (t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2))
       / nullif(s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2), 0) AS fitted
FROM m
"""
