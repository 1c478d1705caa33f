"""Birth-weight study: cleaning coded births and comparing smoking groups.

The births table codes unknown answers as 9, 98, 99 or 999 per column. Cleaning removes rows
repeated in every column and turns each column's own codes into null. The group statistics then
reduce each smoking group to sufficient statistics or to distinct-value counts (weights are whole
ounces), so a large group never has to be sorted or held in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.distributions import norm_ppf, t_quantile, t_two_sided_p
from quarry.operators import order
from quarry.operators.clean import sentinels_to_null
from quarry.sources.tables import read_table

# Unknown-value codes of the births table, per column.
UNKNOWN_CODES = {
    "gestation": [999], "wt": [999], "dwt": [999],
    "parity": [99], "race": [99], "age": [99], "ht": [99], "drace": [99], "dage": [99], "dht": [99],
    "ed": [9], "ded": [9], "smoke": [9],
    "inc": [98, 99], "time": [98, 99], "number": [98, 99],
}

MEASURED = ["gestation", "wt", "parity", "race", "age", "ed", "ht", "drace", "dage", "ded", "dht",
            "dwt", "inc", "time", "number"]

LOW_WEIGHT_OZ = 88
SHORT_GESTATION_DAYS = 259
SMOKE_GROUPS = [0, 1, 2, 3]


def clean_births(births: DataFrame) -> DataFrame:
    """Distinct rows with per-column unknown codes as null."""
    return sentinels_to_null(births.distinct(), UNKNOWN_CODES)


def births_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Births with repeated rows removed and unknown codes turned into nulls (all 20 columns)."""
    return clean_births(read_table(spark, data_dir, "births"))


def write_clean_births(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the cleaned births table as Parquet."""
    births_clean(spark, data_dir).write.parquet(out_path)


def _weights(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = births_clean(spark, data_dir)
    return clean.filter(F.col("smoke").isin(SMOKE_GROUPS) & F.col("wt").isNotNull()).select("smoke", "wt")


def births_smoking_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch two-sample tests, smokers (smoke = 1) against never (smoke = 0), for every measured column."""
    clean = births_clean(spark, data_dir).filter(F.col("smoke").isin(0, 1))
    aggs = []
    for c in MEASURED:
        for g, tag in ((1, "s"), (0, "v")):
            x = F.when(F.col("smoke") == g, F.col(c).cast("double"))
            aggs += [F.count(x).alias(f"{c}__n{tag}"), F.avg(x).alias(f"{c}__m{tag}"),
                     F.var_samp(x).alias(f"{c}__v{tag}")]
    wide = clean.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__ns`, `{c}__nv`, `{c}__ms`, `{c}__mv`, `{c}__vs`, `{c}__vv`" for c in MEASURED)
    long = wide.selectExpr(f"stack({len(MEASURED)}, {stack}) AS (col, n1, n0, m1, m0, v1, v0)")
    a1, a0 = F.col("v1") / F.col("n1"), F.col("v0") / F.col("n0")
    se = F.sqrt(a1 + a0)
    ok = (F.col("n1") >= 2) & (F.col("n0") >= 2) & (se > 0)
    dfree = (a1 + a0) ** 2 / (a1 ** 2 / (F.col("n1") - 1) + a0 ** 2 / (F.col("n0") - 1))
    out = long.select(
        "col", F.col("n1").alias("n_smoker"), F.col("n0").alias("n_never"),
        F.col("m1").alias("mean_smoker"), F.col("m0").alias("mean_never"),
        F.when(ok, (F.col("m1") - F.col("m0")) / se).alias("t"),
        F.when(ok, dfree).alias("df"), F.when(ok, se).alias("_se"))
    q = t_quantile(F.lit(0.975), F.col("df"))
    diff = F.col("mean_smoker") - F.col("mean_never")
    return out.select("col", "n_smoker", "n_never", "mean_smoker", "mean_never", "t", "df",
                      t_two_sided_p(F.col("t"), F.col("df")).alias("p_value"),
                      (diff - q * F.col("_se")).alias("ci_low"), (diff + q * F.col("_se")).alias("ci_high"))


def births_shape_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness mean(z^3) and kurtosis mean(z^4) of weight per group, z scaled by the sample sd."""
    w = _weights(spark, data_dir)
    g = w.groupBy("smoke").agg(F.count("wt").alias("n"), F.avg("wt").alias("mean"),
                               F.stddev_samp("wt").alias("sd"),
                               F.skewness("wt").alias("_sk"), F.kurtosis("wt").alias("_ku"))
    ratio = (F.col("n") - 1) / F.col("n")
    ok = (F.col("n") >= 2) & (F.col("sd") > 0)
    return g.select("smoke", "n", "mean", "sd",
                    F.when(ok, F.col("_sk") * ratio ** 1.5).alias("skewness"),
                    F.when(ok, (F.col("_ku") + 3) * ratio ** 2).alias("kurtosis"))


def births_weight_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of low (< 88 oz) and normal weights within each smoking group, zero cells included."""
    w = _weights(spark, data_dir).withColumn(
        "band", F.when(F.col("wt") < LOW_WEIGHT_OZ, "low").otherwise("normal"))
    counts = w.groupBy("smoke", "band").agg(F.count(F.lit(1)).alias("n"))
    groups = w.select("smoke").distinct()
    bands = groups.crossJoin(F.broadcast(w.sparkSession.createDataFrame([("low",), ("normal",)], "band string")))
    full = bands.join(counts, ["smoke", "band"], "left").fillna(0, ["n"])
    total = F.sum("n").over(Window.partitionBy("smoke"))
    return full.select("smoke", "band", "n", (F.col("n") / total).alias("share"))


def births_histogram(spark: SparkSession, data_dir: str, low: int = 40, high: int = 180,
                     width: int = 10) -> DataFrame:
    """Weight histogram per group on right-closed bins (the first also holds its lower edge)."""
    w = _weights(spark, data_dir)
    groups = w.select("smoke").distinct()
    inside = w.filter((F.col("wt") >= low) & (F.col("wt") <= high))
    b = F.when(F.col("wt") == low, 1).otherwise(F.ceil((F.col("wt") - low) / width)).cast("int")
    counts = inside.groupBy("smoke", b.alias("b")).agg(F.count(F.lit(1)).alias("n"))
    nbins = (high - low) // width
    grid = groups.crossJoin(F.broadcast(w.sparkSession.range(1, nbins + 1).select(F.col("id").cast("int").alias("b"))))
    full = grid.join(counts, ["smoke", "b"], "left").fillna(0, ["n"])
    binned = F.sum("n").over(Window.partitionBy("smoke"))
    lo = (F.lit(low) + (F.col("b") - 1) * width).cast("double")
    return full.select("smoke", lo.alias("bin_low"), (lo + width).alias("bin_high"),
                       (lo + width / 2).alias("mid"), "n",
                       F.try_divide(F.col("n"), binned * width).alias("density"))


def births_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, Tukey hinges, whiskers and outlier count of weight per smoking group."""
    vc = order.value_counts(_weights(spark, data_dir), ["smoke"], "wt")
    return box_stats_from_counts(vc, ["smoke"], "wt")


def box_stats_from_counts(vc: DataFrame, by: list[str], value: str) -> DataFrame:
    """Box-plot statistics from distinct value counts ``(by..., value, c)``."""
    cum = order.cumulative_counts(vc, by, value)
    n = F.col("n")
    d = F.floor((n + 3) / 2) / 2
    med = (n + 1) / 2
    v = lambda pos: order.value_at(value, pos).cast("double")
    stats = cum.groupBy(*by).agg(
        F.first("n").alias("n"),
        ((v(F.floor(med)) + v(F.ceil(med))) / 2).alias("median"),
        ((v(F.floor(d)) + v(F.ceil(d))) / 2).alias("lower_hinge"),
        ((v(F.floor(n + 1 - d)) + v(F.ceil(n + 1 - d))) / 2).alias("upper_hinge"))
    spread = F.col("upper_hinge") - F.col("lower_hinge")
    fences = stats.select(*by, (F.col("lower_hinge") - 1.5 * spread).alias("_lf"),
                          (F.col("upper_hinge") + 1.5 * spread).alias("_uf"))
    x = F.col(value).cast("double")
    tails = cum.join(fences, by).groupBy(*by).agg(
        F.min(F.when(x >= F.col("_lf"), x)).alias("lower_whisker"),
        F.max(F.when(x <= F.col("_uf"), x)).alias("upper_whisker"),
        F.sum(F.when((x < F.col("_lf")) | (x > F.col("_uf")), F.col("c")).otherwise(0)).alias("n_outliers"))
    return stats.join(tails, by).select(*by, "n", "lower_whisker", "lower_hinge", "median",
                                        "upper_hinge", "upper_whisker",
                                        F.col("n_outliers").cast("long").alias("n_outliers"))


def births_quadrant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per smoking group in the quadrants short (< 259 days) x low (< 88 oz), zero cells included."""
    clean = births_clean(spark, data_dir).filter(
        F.col("smoke").isNotNull() & F.col("wt").isNotNull() & F.col("gestation").isNotNull())
    q = clean.select("smoke", (F.col("gestation") < SHORT_GESTATION_DAYS).alias("short"),
                     (F.col("wt") < LOW_WEIGHT_OZ).alias("low"))
    counts = q.groupBy("smoke", "short", "low").agg(F.count(F.lit(1)).alias("n"))
    cells = q.sparkSession.createDataFrame([(s, l) for s in (False, True) for l in (False, True)],
                                           "short boolean, low boolean")
    grid = q.select("smoke").distinct().crossJoin(F.broadcast(cells))
    return grid.join(counts, ["smoke", "short", "low"], "left").fillna(0, ["n"]) \
        .select("smoke", "short", "low", "n")


def births_qq_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted weights per group against standard normal quantiles at (i - a)/(n + 1 - 2a)."""
    pos = order.positions(_weights(spark, data_dir), ["smoke"], "wt")
    a = F.when(F.col("n") <= 10, F.lit(0.375)).otherwise(F.lit(0.5))
    p = (F.col("i") - a) / (F.col("n") + 1 - 2 * a)
    return pos.select("smoke", F.col("i").cast("long").alias("i"), F.col("wt").cast("double").alias("value"),
                      norm_ppf(p).alias("theoretical"))


def births_resample_group_stats(spark: SparkSession, data_dir: str, trials: int = 70, seed: int = 7,
                                fraction: float = 0.9) -> DataFrame:
    """Per group and trial, floor(0.9 n) weights drawn with replacement: size, mean, sd, pct_low.

    A with-replacement sample of m rows is a multinomial draw over the group's distinct values, so
    each trial is drawn from the distinct-value counts (one small pandas step per group) instead of
    materialising m rows.
    """
    from quarry.operators.resample import multinomial_trials
    vc = order.value_counts(_weights(spark, data_dir), ["smoke"], "wt")
    draws = multinomial_trials(vc, "smoke", "wt", trials, seed, fraction)
    x = F.col("wt").cast("double")
    stats = draws.groupBy("smoke", "trial").agg(
        F.sum("k").alias("size"), F.sum(F.col("k") * x).alias("_s1"), F.sum(F.col("k") * x * x).alias("_s2"),
        F.sum(F.when(x < LOW_WEIGHT_OZ, F.col("k")).otherwise(0)).alias("_low"))
    mean = F.col("_s1") / F.col("size")
    var = (F.col("_s2") - F.col("size") * mean * mean) / (F.col("size") - 1)
    return stats.select("smoke", F.col("trial").cast("int"), F.col("size").cast("long"), mean.alias("mean"),
                        F.when(F.col("size") >= 2, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("sd"),
                        (100.0 * F.col("_low") / F.col("size")).alias("pct_low"))


def births_adjusted_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth weight of smokers minus never-smokers, crude and within strata of income, education and gestation.

    Only strata with both groups count; each weighs as much as it has births. Three confounders are
    taken one by one and then all together, from one grouped pass of sums.
    """
    births = births_clean(spark, data_dir).filter(F.col("smoke").isin(0, 1) & F.col("wt").isNotNull())
    short = (F.col("gestation") < SHORT_GESTATION_DAYS).cast("int")
    none = F.lit(None).cast("int")
    parts = {"inc": (F.col("inc"), none, none), "ed": (none, F.col("ed"), none), "gestation": (none, none, short),
             "all": (F.col("inc"), F.col("ed"), short)}
    used = {"inc": F.col("inc").isNotNull(), "ed": F.col("ed").isNotNull(), "gestation": short.isNotNull()}
    used["all"] = used["inc"] & used["ed"] & used["gestation"]
    strata = F.filter(F.array(*[F.struct(F.lit(name).alias("confounder"), *[v.alias(k) for k, v in zip("abc", values)],
                                         used[name].alias("used")) for name, values in parts.items()]), lambda s: s["used"])
    smokes = F.col("smoke") == 1
    sums = births.select("smoke", "wt", F.explode(strata).alias("s")).groupBy("s").agg(
        F.count_if(smokes).alias("n1"), F.count_if(~smokes).alias("n0"),
        F.sum(F.when(smokes, F.col("wt"))).alias("w1"), F.sum(F.when(~smokes, F.col("wt"))).alias("w0"))
    n = F.col("n1") + F.col("n0")
    d = F.col("w1") / F.col("n1") - F.col("w0") / F.col("n0")
    found = sums.filter("n1 > 0 and n0 > 0").groupBy("s.confounder").agg(
        F.count(F.lit(1)).alias("n_strata"), F.sum(n).alias("n_births"),
        (F.sum("w1") / F.sum("n1") - F.sum("w0") / F.sum("n0")).alias("crude_diff"),
        (F.sum(n * d) / F.sum(n)).alias("adjusted_diff"))
    names = spark.createDataFrame([(name,) for name in parts], "confounder string")
    return names.join(found, "confounder", "left").fillna(0, ["n_strata", "n_births"])


# DuckDB statements of the same results, used by the tests as independent checks.
_SQL_COLUMNS = ["id", "pluralty", "outcome", "date", "gestation", "wt", "parity", "race", "age", "ed", "ht",
                "drace", "dage", "ded", "dht", "dwt", "inc", "smoke", "time", "number"]

BIRTHS_CLEAN_SQL = "SELECT " + ", ".join(
    f'CASE WHEN "{c}" IN ({", ".join(map(str, UNKNOWN_CODES[c]))}) THEN NULL ELSE "{c}" END AS "{c}"'
    if c in UNKNOWN_CODES else f'"{c}"' for c in _SQL_COLUMNS) + " FROM (SELECT DISTINCT * FROM births)"

_WEIGHTS_SQL = f"SELECT smoke, CAST(wt AS DOUBLE) AS x FROM ({BIRTHS_CLEAN_SQL}) " \
               "WHERE smoke IN (0, 1, 2, 3) AND wt IS NOT NULL"

BIRTHS_SHAPE_MOMENTS_SQL = f"""
WITH w AS ({_WEIGHTS_SQL}),
g AS (SELECT smoke, count(*) AS n, avg(x) AS m, stddev_samp(x) AS s FROM w GROUP BY smoke)
SELECT smoke, n, m AS mean, s AS sd,
       CASE WHEN n >= 2 AND s > 0 THEN avg(power((x - m) / s, 3)) END AS skewness,
       CASE WHEN n >= 2 AND s > 0 THEN avg(power((x - m) / s, 4)) END AS kurtosis
FROM w JOIN g USING (smoke) GROUP BY smoke, n, m, s
"""

BIRTHS_WEIGHT_BANDS_SQL = f"""
WITH w AS ({_WEIGHTS_SQL}),
grid AS (SELECT DISTINCT smoke, band FROM w, (VALUES ('low'), ('normal')) AS b(band)),
c AS (SELECT smoke, CASE WHEN x < 88 THEN 'low' ELSE 'normal' END AS band, count(*) AS n FROM w GROUP BY ALL)
SELECT smoke, band, coalesce(n, 0) AS n, coalesce(n, 0) / sum(coalesce(n, 0)) OVER (PARTITION BY smoke) AS share
FROM grid LEFT JOIN c USING (smoke, band)
"""

BIRTHS_HISTOGRAM_SQL = f"""
WITH w AS ({_WEIGHTS_SQL}),
grid AS (SELECT DISTINCT smoke, b FROM w, range(1, 15) AS r(b)),
c AS (SELECT smoke, CASE WHEN x = 40 THEN 1 ELSE CAST(ceil((x - 40) / 10) AS BIGINT) END AS b, count(*) AS n
      FROM w WHERE x BETWEEN 40 AND 180 GROUP BY ALL),
f AS (SELECT smoke, b, coalesce(n, 0) AS n FROM grid LEFT JOIN c USING (smoke, b))
SELECT smoke, 40.0 + (b - 1) * 10 AS bin_low, 50.0 + (b - 1) * 10 AS bin_high, 45.0 + (b - 1) * 10 AS mid, n,
       n / nullif(sum(n) OVER (PARTITION BY smoke) * 10.0, 0) AS density
FROM f
"""

BIRTHS_BOX_STATS_SQL = f"""
WITH w AS ({_WEIGHTS_SQL}),
r AS (SELECT smoke, x, row_number() OVER (PARTITION BY smoke ORDER BY x) AS i,
             count(*) OVER (PARTITION BY smoke) AS n FROM w),
p AS (SELECT DISTINCT smoke, n, ((n + 3) // 2) / 2 AS d FROM r),
s AS (SELECT smoke, p.n, d,
        (max(x) FILTER (WHERE i = floor((p.n + 1) / 2)) + max(x) FILTER (WHERE i = ceil((p.n + 1) / 2))) / 2 AS median,
        (max(x) FILTER (WHERE i = floor(d)) + max(x) FILTER (WHERE i = ceil(d))) / 2 AS lh,
        (max(x) FILTER (WHERE i = floor(p.n + 1 - d)) + max(x) FILTER (WHERE i = ceil(p.n + 1 - d))) / 2 AS uh
      FROM r JOIN p USING (smoke) GROUP BY smoke, p.n, d)
SELECT smoke, s.n,
       min(x) FILTER (WHERE x >= lh - 1.5 * (uh - lh)) AS lower_whisker, lh AS lower_hinge, median,
       uh AS upper_hinge, max(x) FILTER (WHERE x <= uh + 1.5 * (uh - lh)) AS upper_whisker,
       count(*) FILTER (WHERE x < lh - 1.5 * (uh - lh) OR x > uh + 1.5 * (uh - lh)) AS n_outliers
FROM w JOIN s USING (smoke) GROUP BY smoke, s.n, lh, median, uh
"""

BIRTHS_QUADRANT_COUNTS_SQL = f"""
WITH c AS (SELECT smoke, gestation < 259 AS short, wt < 88 AS low FROM ({BIRTHS_CLEAN_SQL})
           WHERE smoke IS NOT NULL AND wt IS NOT NULL AND gestation IS NOT NULL),
grid AS (SELECT DISTINCT smoke, s AS short, l AS low FROM c, (VALUES (false), (true)) a(s), (VALUES (false), (true)) b(l)),
k AS (SELECT smoke, short, low, count(*) AS n FROM c GROUP BY ALL)
SELECT smoke, short, low, coalesce(n, 0) AS n FROM grid LEFT JOIN k USING (smoke, short, low)
"""


def births_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown values per column of the cleaned births (codes already turned into nulls)."""
    from quarry.operators.profile import missing_counts
    clean = births_clean(spark, data_dir)
    cols = [c for c in clean.columns if c != "id"]
    return missing_counts(clean, cols).select(
        "col", "n_rows", "n_missing", (F.col("n_missing") / F.col("n_rows")).alias("missing_fraction"))


BIRTHS_MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS col, count(*) AS n_rows, count(*) - count(\"{c}\") AS n_missing, "
    f"(count(*) - count(\"{c}\")) / count(*) AS missing_fraction FROM ({BIRTHS_CLEAN_SQL})"
    for c in _SQL_COLUMNS if c != "id")


BIRTHS_ADJUSTED_DIFFERENCE_SQL = f"""
WITH b AS (SELECT inc, ed, gestation < 259 AS short, smoke, CAST(wt AS DOUBLE) AS wt FROM ({BIRTHS_CLEAN_SQL})
           WHERE smoke IN (0, 1) AND wt IS NOT NULL),
c AS (SELECT 'inc' AS confounder, CAST(inc AS VARCHAR) AS s, smoke, wt FROM b WHERE inc IS NOT NULL
      UNION ALL SELECT 'ed', CAST(ed AS VARCHAR), smoke, wt FROM b WHERE ed IS NOT NULL
      UNION ALL SELECT 'gestation', CAST(short AS VARCHAR), smoke, wt FROM b WHERE short IS NOT NULL
      UNION ALL SELECT 'all', inc || '/' || ed || '/' || short, smoke, wt FROM b
      WHERE inc IS NOT NULL AND ed IS NOT NULL AND short IS NOT NULL),
g AS (SELECT confounder, s, count(*) AS n, avg(wt) FILTER (WHERE smoke = 1) - avg(wt) FILTER (WHERE smoke = 0) AS d
      FROM c GROUP BY confounder, s HAVING count(DISTINCT smoke) = 2),
r AS (SELECT confounder, avg(wt) FILTER (WHERE smoke = 1) - avg(wt) FILTER (WHERE smoke = 0) AS crude
      FROM c SEMI JOIN g USING (confounder, s) GROUP BY confounder),
names AS (SELECT unnest(['inc', 'ed', 'gestation', 'all']) AS confounder),
t AS (SELECT confounder, count(*) AS k, sum(n) AS n, sum(n * d) / sum(n) AS adjusted FROM g GROUP BY confounder)
SELECT confounder, coalesce(k, 0) AS n_strata, coalesce(n, 0) AS n_births, crude AS crude_diff, adjusted AS adjusted_diff
FROM names LEFT JOIN t USING (confounder) LEFT JOIN r USING (confounder)
"""
