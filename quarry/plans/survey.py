"""Survey of play time and liking: parsing, recodes, tables and interval estimates.

Answers arrive as whitespace-separated text lines. Parsed rows feed finite-population, t and
bootstrap intervals for the share of players and mean play time. Every estimate is reduced to a
handful of sums in one pass; the bootstrap and the kernel density work on distinct-value counts,
so their cost follows the number of distinct answers, not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.distributions import chi2_upper_p, norm_pdf, t_quantile
from quarry.operators import order
from quarry.operators.clean import recode
from quarry.sources.tables import read_table
from quarry.sources.text_tables import parse_whitespace_table

COLUMNS = ["time", "like", "where", "freq", "busy", "educ", "sex", "home", "work", "own", "grade"]
QUESTIONS = COLUMNS[1:]
NO_ANSWER = 99
POPULATION_FACTOR = 4
Z95 = 1.96

# Liking answer collapsed into groups: 1 never played, 2-3 like, 4-5 dislike.
LIKE_GROUPS = {1: "never", (2, 3): "like", (4, 5): "dislike"}


def parse_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """All non-blank, non-header lines with typed answers and a ``reason`` for malformed ones."""
    lines = read_table(spark, data_dir, "survey_lines")
    return parse_whitespace_table(lines, "line_no", "line", COLUMNS, decimal_cols=["time"])


def survey_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed answer lines as typed rows (codes such as 99 kept)."""
    return parse_survey(spark, data_dir).filter(F.col("reason").isNull()).drop("reason")


def survey_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed answer lines with their line number and the reason."""
    return parse_survey(spark, data_dir).filter(F.col("reason").isNotNull()).select("line_no", "reason")


def _valid_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_parse(spark, data_dir).filter(F.col("time").isNotNull() & (F.col("time") != NO_ANSWER)) \
        .select("time")


def _time_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return _valid_times(spark, data_dir).agg(
        F.count(F.lit(1)).alias("n"), F.avg("time").alias("mean"), F.stddev_samp("time").alias("sd"),
        F.avg((F.col("time") > 0).cast("double")).alias("p"))


def survey_proportion_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share who played (time > 0) with a finite-population 95% interval, N = 4n."""
    s = _time_sums(spark, data_dir)
    n, big = F.col("n"), F.col("n") * POPULATION_FACTOR
    se = F.sqrt(F.col("p") * (1 - F.col("p")) * (big - n) / ((n - 1) * big))
    ok = n >= 2
    return s.select(n.alias("n"), big.cast("long").alias("big_n"), F.when(ok, F.col("p")).alias("p"),
                    F.when(ok, se).alias("se"), F.when(ok, F.col("p") - Z95 * se).alias("lower"),
                    F.when(ok, F.col("p") + Z95 * se).alias("upper"))


def survey_mean_ci_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean play time with a finite-population 95% interval, N = 4n."""
    s = _time_sums(spark, data_dir)
    n, big = F.col("n"), F.col("n") * POPULATION_FACTOR
    se = F.col("sd") * F.sqrt((big - n) / (n * big))
    return s.select(n.alias("n"), big.cast("long").alias("big_n"), "mean", se.alias("se"),
                    (F.col("mean") - Z95 * se).alias("lower"), (F.col("mean") + Z95 * se).alias("upper"))


def survey_mean_ci_t(spark: SparkSession, data_dir: str, level: float = 0.95) -> DataFrame:
    """Mean play time with a one-sample t interval on n - 1 degrees of freedom."""
    s = _time_sums(spark, data_dir)
    half = t_quantile(F.lit((1 + level) / 2), F.col("n") - 1) * F.col("sd") / F.sqrt(F.col("n"))
    return s.select("n", "mean", "sd", (F.col("mean") - half).alias("lower"), (F.col("mean") + half).alias("upper"))


def survey_bootstrap_mean_ci(spark: SparkSession, data_dir: str, replicates: int = 1000,
                             seed: int = 11) -> DataFrame:
    """Bootstrap standard error of mean play time and the interval mean +/- 1.96 se.

    Replicates use Poisson(1) weights per row (the Poisson bootstrap). Rows sharing a value are
    drawn together as one Poisson(c) weight, so the work is replicates x distinct values.
    """
    from quarry.operators.bootstrap import poisson_replicate_sums
    vc = order.value_counts(_valid_times(spark, data_dir).withColumn("_g", F.lit(0)), ["_g"], "time")
    reps = poisson_replicate_sums(vc, "time", replicates, seed)
    rep_means = reps.select((F.col("sw_x") / F.col("sw")).alias("m"))
    se = rep_means.agg(F.stddev_samp("m").alias("se"))
    s = _time_sums(spark, data_dir)
    return s.crossJoin(se).select("n", "mean", "se", (F.col("mean") - Z95 * F.col("se")).alias("lower"),
                                  (F.col("mean") + Z95 * F.col("se")).alias("upper"))


def survey_game_estimates(spark: SparkSession, data_dir: str, replicates: int = 1000, seed: int = 11) -> DataFrame:
    """The four estimates side by side: played share and mean time (finite, t, bootstrap).

    The three closed-form intervals come from one pass of sums; the bootstrap adds one pass over
    the distinct times.
    """
    s = _time_sums(spark, data_dir)
    n, big = F.col("n"), F.col("n") * POPULATION_FACTOR
    p, mean, sd = F.col("p"), F.col("mean"), F.col("sd")
    se_p = F.sqrt(p * (1 - p) * (big - n) / ((n - 1) * big))
    se_f = sd * F.sqrt((big - n) / (n * big))
    half_t = t_quantile(F.lit(0.975), n - 1) * sd / F.sqrt(n)
    ok = n >= 2
    rows = F.array(
        F.struct(F.lit("played_share").alias("estimate"), F.when(ok, p).alias("value"),
                 F.when(ok, p - Z95 * se_p).alias("lower"), F.when(ok, p + Z95 * se_p).alias("upper")),
        F.struct(F.lit("mean_time_finite").alias("estimate"), mean.alias("value"),
                 (mean - Z95 * se_f).alias("lower"), (mean + Z95 * se_f).alias("upper")),
        F.struct(F.lit("mean_time_t").alias("estimate"), mean.alias("value"),
                 (mean - half_t).alias("lower"), (mean + half_t).alias("upper")))
    closed = s.select(F.inline(rows))
    boot = survey_bootstrap_mean_ci(spark, data_dir, replicates, seed).select(
        F.lit("mean_time_bootstrap").alias("estimate"), F.col("mean").alias("value"), "lower", "upper")
    return closed.unionByName(boot)


def like_group(col):
    return recode(col, LIKE_GROUPS)


def survey_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liking answer collapsed into never / like / dislike; anything else null."""
    return survey_parse(spark, data_dir).select("line_no", "like", like_group(F.col("like")).alias("like_group"))


def survey_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of liking group by sex (0, 1), zero cells included, with total and row shares."""
    rows = survey_parse(spark, data_dir).select(like_group(F.col("like")).alias("like_group"), "sex") \
        .filter(F.col("like_group").isNotNull() & F.col("sex").isin(0, 1))
    counts = rows.groupBy("like_group", "sex").agg(F.count(F.lit(1)).alias("n"))
    sexes = rows.sparkSession.createDataFrame([(0,), (1,)], "sex int")
    grid = rows.select("like_group").distinct().crossJoin(F.broadcast(sexes))
    full = grid.join(counts, ["like_group", "sex"], "left").fillna(0, ["n"])
    return full.select("like_group", "sex", "n",
                       (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share_total"),
                       (F.col("n") / F.sum("n").over(Window.partitionBy("like_group"))).alias("share_row"))


def survey_liking_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which traits and habits go with liking games: Pearson's chi-square test of independence and Cramer's V
    of the liking group against every other question."""
    factors = COLUMNS[2:]
    stack = ", ".join(f"'{q}', `{q}`" for q in factors)
    answers = survey_parse(spark, data_dir).withColumn("like_group", like_group(F.col("like"))) \
        .selectExpr("like_group", f"stack({len(factors)}, {stack}) AS (factor, value)") \
        .filter(F.col("like_group").isNotNull() & (F.col("value") != NO_ANSWER))
    cells = answers.groupBy("factor", "value", "like_group").agg(F.count(F.lit(1)).alias("o"))
    total = lambda *by: F.sum("o").over(Window.partitionBy("factor", *by))
    cells = cells.withColumn("total", total()).withColumn("e", total("value") * total("like_group") / F.col("total"))
    # Empty cells add their expectation: what the found cells leave of the total.
    chi2 = F.sum((F.col("o") - F.col("e")) ** 2 / F.col("e")) + F.greatest(F.lit(0.0), F.sum("o") - F.sum("e"))
    tests = cells.groupBy("factor").agg(F.sum("o").alias("n"), F.count_distinct("value").alias("n_values"),
                                        F.count_distinct("like_group").alias("groups"), chi2.alias("chi2"))
    names = spark.createDataFrame([(q,) for q in factors], "factor string")
    full = names.join(tests, "factor", "left").fillna(0, ["n", "n_values", "groups"])
    df = F.greatest(F.lit(0), F.col("groups") - 1) * F.greatest(F.lit(0), F.col("n_values") - 1)
    full = full.withColumn("df", df.cast("int")).withColumn("chi2", F.when(F.col("df") > 0, F.col("chi2")))
    smaller = F.least(F.col("groups"), F.col("n_values")) - 1
    return full.select("factor", "n", "n_values", "chi2", "df", chi2_upper_p(F.col("chi2"), F.col("df")).alias("p_value"),
                       F.when(F.col("df") > 0, F.sqrt(F.col("chi2") / (F.col("n") * smaller))).alias("cramers_v"))


def survey_answer_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each answer code per question; 99 and null form one null level."""
    answers = survey_parse(spark, data_dir)
    stack = ", ".join(f"'{q}', `{q}`" for q in QUESTIONS)
    long = answers.selectExpr(f"stack({len(QUESTIONS)}, {stack}) AS (question, level)") \
        .withColumn("level", F.when(F.col("level") != NO_ANSWER, F.col("level")))
    counts = long.groupBy("question", "level").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("question", "level", "n",
                         (F.col("n") / F.sum("n").over(Window.partitionBy("question"))).alias("share"))


def survey_kernel_density(spark: SparkSession, data_dir: str, points: int = 512, adjust: float = 1.0) -> DataFrame:
    """Gaussian kernel density of play time among players on an equally spaced grid.

    Bandwidth is adjust * 0.9 * min(sd, IQR / 1.34) * n^(-1/5) (sd when that minimum is 0); the
    grid runs from min - 3 bw to max + 3 bw. Each distinct value contributes c kernels at once.
    """
    x = _valid_times(spark, data_dir).filter(F.col("time") > 0).withColumn("_g", F.lit(0))
    q = order.quantiles(x, ["_g"], "time", {"q1": 0.25, "q3": 0.75})
    s = x.groupBy("_g").agg(F.stddev_samp("time").alias("sd"), F.min("time").alias("lo"),
                            F.max("time").alias("hi"))
    m = F.least(F.col("sd"), (F.col("q3") - F.col("q1")) / 1.34)
    bw = adjust * 0.9 * F.when(m > 0, m).otherwise(F.col("sd")) * F.pow(F.col("n"), -0.2)
    params = q.join(s, "_g").select("_g", "n", bw.alias("bw")) \
        .withColumn("start", F.lit(0.0)).join(s.select("_g", "lo", "hi"), "_g") \
        .withColumn("start", F.col("lo") - 3 * F.col("bw")) \
        .withColumn("step", (F.col("hi") - F.col("lo") + 6 * F.col("bw")) / (points - 1))
    vc = order.value_counts(x, ["_g"], "time")
    grid = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i")
    contrib = vc.join(F.broadcast(params), "_g").select("time", "c", "n", "bw", "start", "step", grid)
    g = F.col("start") + F.col("i") * F.col("step")
    dens = contrib.groupBy("i").agg(
        F.first(g).alias("g"),
        F.sum(F.col("c") * norm_pdf((g - F.col("time")) / F.col("bw")) / (F.col("n") * F.col("bw"))).alias("density"))
    return dens.select(F.col("i").cast("int"), "g", "density")


# DuckDB statements of the same results, used by the tests as independent checks.
def _typed(i: int, c: str) -> str:
    typ, pat = ("DOUBLE", r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$") if c == "time" else ("INTEGER", r"^[+-]?[0-9]+$")
    return (f"CASE WHEN f[{i}] = 'NA' THEN NULL ELSE TRY_CAST(f[{i}] AS {typ}) END AS \"{c}\"",
            f"(f[{i}] = 'NA' OR (regexp_matches(f[{i}], '{pat}') AND TRY_CAST(f[{i}] AS {typ}) IS NOT NULL))")


SURVEY_PARSE_SQL = (
    "WITH s AS (SELECT line_no, regexp_replace(line, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS s FROM survey_lines), "
    "f AS (SELECT line_no, regexp_split_to_array(s, '[ \\t]+') AS f FROM s WHERE s <> ''), "
    "h AS (SELECT * FROM f WHERE array_to_string(f, ' ') <> '" + " ".join(COLUMNS) + "') "
    "SELECT line_no, " + ", ".join(_typed(i + 1, c)[0] for i, c in enumerate(COLUMNS)) +
    " FROM h WHERE len(f) = 11 AND " + " AND ".join(_typed(i + 1, c)[1] for i, c in enumerate(COLUMNS)))

_VALID_SQL = f"SELECT time FROM ({SURVEY_PARSE_SQL}) WHERE time IS NOT NULL AND time <> 99"

SURVEY_PROPORTION_CI_SQL = f"""
WITH s AS (SELECT count(*) AS n, 4 * count(*) AS big_n, avg(CASE WHEN time > 0 THEN 1.0 ELSE 0.0 END) AS p
           FROM ({_VALID_SQL})),
e AS (SELECT *, sqrt(p * (1 - p) * (big_n - n) / ((n - 1) * big_n)) AS se FROM s)
SELECT n, big_n, p, se, p - 1.96 * se AS lower, p + 1.96 * se AS upper FROM e
"""

SURVEY_MEAN_CI_FINITE_SQL = f"""
WITH s AS (SELECT count(*) AS n, 4 * count(*) AS big_n, avg(time) AS m, stddev_samp(time) AS sd FROM ({_VALID_SQL})),
e AS (SELECT *, sd * sqrt((big_n - n) / (n * big_n)) AS se FROM s)
SELECT n, big_n, m AS mean, se, m - 1.96 * se AS lower, m + 1.96 * se AS upper FROM e
"""

SURVEY_RECODE_SQL = f"""
SELECT line_no, "like", CASE WHEN "like" = 1 THEN 'never' WHEN "like" IN (2, 3) THEN 'like'
                             WHEN "like" IN (4, 5) THEN 'dislike' END AS like_group
FROM ({SURVEY_PARSE_SQL})
"""

SURVEY_CROSSTAB_SQL = f"""
WITH r AS (SELECT like_group, sex FROM ({SURVEY_RECODE_SQL}) JOIN ({SURVEY_PARSE_SQL}) USING (line_no)
           WHERE like_group IS NOT NULL AND sex IN (0, 1)),
grid AS (SELECT DISTINCT like_group, s AS sex FROM r, (VALUES (0), (1)) v(s)),
c AS (SELECT like_group, sex, count(*) AS n FROM r GROUP BY ALL),
f AS (SELECT like_group, sex, coalesce(n, 0) AS n FROM grid LEFT JOIN c USING (like_group, sex))
SELECT like_group, sex, n, n / sum(n) OVER () AS share_total, n / sum(n) OVER (PARTITION BY like_group) AS share_row
FROM f
"""

SURVEY_ANSWER_FREQUENCIES_SQL = f"""
WITH p AS ({SURVEY_PARSE_SQL}),
l AS ({' UNION ALL '.join(f"SELECT '{q}' AS question, \"{q}\" AS level FROM p" for q in QUESTIONS)}),
c AS (SELECT question, CASE WHEN level <> 99 THEN level END AS level, count(*) AS n FROM l GROUP BY ALL)
SELECT question, level, n, n / sum(n) OVER (PARTITION BY question) AS share FROM c
"""

SURVEY_KERNEL_DENSITY_SQL = f"""
WITH x AS (SELECT time AS x FROM ({_VALID_SQL}) WHERE time > 0),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
             min(x) AS lo, max(x) AS hi FROM x),
b AS (SELECT *, 0.9 * CASE WHEN least(sd, (q3 - q1) / 1.34) > 0 THEN least(sd, (q3 - q1) / 1.34) ELSE sd END
                    * power(n, -0.2) AS bw FROM s),
g AS (SELECT i, lo - 3 * bw + i * (hi - lo + 6 * bw) / 511 AS g, n, bw FROM b, range(0, 512) r(i))
SELECT CAST(i AS INTEGER) AS i, g, sum(exp(-0.5 * power((g - x) / bw, 2)) / sqrt(2 * pi())) / (n * bw) AS density
FROM g, x GROUP BY i, g, n, bw
"""


TREE_FEATURES = ["time", "where", "freq", "busy", "educ", "sex", "home", "work", "own", "grade"]


def survey_like_tree(spark: SparkSession, data_dir: str, min_rows_per_node: int = 5, max_depth: int = 30) -> DataFrame:
    """Classification tree of liking (like = 1, dislike = 0, among players) on the other answers.

    An entropy-split MLlib tree grown without pruning, down to ``min_rows_per_node`` rows per
    node, fitted on answers with every feature known (99 counts as unknown). Returns the training
    confusion counts with class and overall error, beside the tree's leaf count and depth.
    """
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.feature import VectorAssembler

    from quarry.operators.relational import crosstab

    rows = survey_parse(spark, data_dir).withColumn("like_group", like_group(F.col("like"))) \
        .filter(F.col("like_group").isin("like", "dislike"))
    for c in TREE_FEATURES:
        rows = rows.filter(F.col(c).isNotNull() & (F.col(c) != NO_ANSWER))
    data = VectorAssembler(inputCols=TREE_FEATURES, outputCol="features").transform(
        rows.withColumn("label", (F.col("like_group") == "like").cast("double"))
            .withColumns({c: F.col(c).cast("double") for c in TREE_FEATURES}))
    model = DecisionTreeClassifier(labelCol="label", featuresCol="features", impurity="entropy",
                                   minInstancesPerNode=min_rows_per_node, maxDepth=max_depth).fit(data)
    scored = model.transform(data).select(F.col("label").cast("int").alias("actual"),
                                          F.col("prediction").cast("int").alias("predicted"))
    counts = crosstab(scored, "actual", "predicted", [0, 1])
    wrong = F.when(F.col("actual") != F.col("predicted"), F.col("n")).otherwise(0)
    return counts.select(
        "actual", "predicted", "n",
        F.try_divide(F.sum(wrong).over(Window.partitionBy("actual")), F.sum("n").over(Window.partitionBy("actual"))).alias("class_error"),
        F.try_divide(F.sum(wrong).over(Window.partitionBy()), F.sum("n").over(Window.partitionBy())).alias("overall_error"),
        F.lit((model.numNodes + 1) // 2).alias("n_leaves"), F.lit(model.depth).alias("depth"))
