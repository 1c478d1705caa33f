"""Anonymised insurance claims: profiling, missing values, encodings and stand-in scores.

Two wide tables (train with a 0/1 target, test without) share an ``ID`` key and 131 anonymous
columns, string and double. A value is missing when null or, in a string column, empty. Per-column
statistics are single wide aggregates or long-form aggregates over distinct values, so every job
is one or two passes over the table whatever its height.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StringType

from quarry.operators import order
from quarry.operators.clean import complete_cases, is_missing, row_missing_count
from quarry.operators.profile import (
    long_values, missing_counts, pairwise_correlations, value_profile,
)
from quarry.sources.tables import read_table

KEY = "ID"
LABEL = "target"
CLIP = 1e-15
SAMPLE_SIZE = 1000
SAMPLE_SEED = 2016
BLOCK = 1000


def train_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claims_train")


def test_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claims_test")


def _num(c: str) -> int:
    m = re.fullmatch(r"v(\d+)", c)
    return int(m.group(1)) if m else -1


def feature_columns(df: DataFrame) -> list[str]:
    """v1..v131 in column-number order."""
    return sorted((c for c in df.columns if _num(c) > 0), key=_num)


def double_features(df: DataFrame) -> list[str]:
    return [c for c in feature_columns(df) if isinstance(df.schema[c].dataType, DoubleType)]


def string_features(df: DataFrame) -> list[str]:
    return [c for c in feature_columns(df) if isinstance(df.schema[c].dataType, StringType)]


def claims_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, numeric (integer and double) and string columns of each claims table."""
    out = None
    for name in ("claims_train", "claims_test"):
        df = read_table(spark, data_dir, name)
        n_num = sum(isinstance(f.dataType, NumericType) for f in df.schema.fields)
        n_str = sum(isinstance(f.dataType, StringType) for f in df.schema.fields)
        one = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("tbl"), "n_rows", F.lit(len(df.columns)).alias("n_columns"),
            F.lit(n_num).alias("n_numeric"), F.lit(n_str).alias("n_string"))
        out = one if out is None else out.unionByName(one)
    return out


def claims_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null values per training column, plus one when the column holds a null."""
    df = train_table(spark, data_dir)
    prof = value_profile(long_values(df, df.columns, blank_is_missing=False))
    return prof.select("col", "n_distinct")


def claims_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of both tables: kind, missing values, cardinality and range."""
    out = None
    for name in ("claims_train", "claims_test"):
        df = read_table(spark, data_dir, name)
        kinds = spark.createDataFrame(
            [(c, "numeric" if isinstance(df.schema[c].dataType, NumericType) else "string") for c in df.columns],
            "col string, kind string")
        prof = value_profile(long_values(df, df.columns)).join(F.broadcast(kinds), "col")
        one = prof.select(F.lit(name).alias("tbl"), "col", "kind", "n_rows", "n_missing",
                          (F.col("n_missing") / F.col("n_rows")).alias("missing_fraction"), "n_distinct",
                          "min", "mean", "max")
        out = one if out is None else out.unionByName(one)
    return out


def write_exploration(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the column profile of both claims tables as Parquet."""
    claims_exploration(spark, data_dir).write.parquet(out_path)


def claims_frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each level of every string column; missing values form one null level."""
    df = train_table(spark, data_dir)
    long = long_values(df, string_features(df))
    level = F.when(~F.col("missing"), F.col("str"))
    counts = long.groupBy("col", level.alias("level")).agg(F.count(F.lit(1)).alias("n"))
    rows = df.agg(F.count(F.lit(1)).alias("_rows"))
    return counts.crossJoin(rows).select("col", "level", "n", (F.col("n") / F.col("_rows")).alias("share"))


def _numeric_long(df: DataFrame) -> DataFrame:
    return long_values(df, double_features(df)).select("col", F.col("num").alias("x"))


def claims_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, exact quartiles (linear interpolation), mean, max and null count per double column."""
    df = train_table(spark, data_dir)
    long = _numeric_long(df)
    q = order.quantiles(long, ["col"], "x", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    basic = long.groupBy("col").agg(F.count("x").alias("n"), F.count_if(F.col("x").isNull()).alias("n_null"),
                                    F.min("x").alias("min"), F.avg("x").alias("mean"), F.max("x").alias("max"))
    return basic.join(q.drop("n"), "col", "left").select(
        "col", "n", "n_null", "min", "q1", "median", "mean", "q3", "max")


def approx_claims_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of every double column (rank error about n / accuracy), exact n."""
    df = train_table(spark, data_dir)
    cols = double_features(df)
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"n__{c}"), F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy).alias(f"q__{c}")]
    wide = df.agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("col"), F.col(f"n__{c}").alias("n"), F.col(f"q__{c}").alias("q")) for c in cols])).alias("r"))
    return long.select("r.col", "r.n", F.col("r.q")[0].alias("q1"), F.col("r.q")[1].alias("median"),
                       F.col("r.q")[2].alias("q3"))


def claims_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and fraction per column (ID excluded), ranked by count then column number."""
    df = train_table(spark, data_dir)
    cols = [LABEL] + feature_columns(df)
    m = missing_counts(df, cols)
    order_no = F.when(F.col("col") == LABEL, 0).otherwise(F.regexp_extract("col", r"^v(\d+)$", 1).cast("int"))
    w = Window.orderBy(F.col("n_missing").asc(), order_no.asc())
    return m.select("col", "n_missing", (F.col("n_missing") / F.col("n_rows")).alias("missing_fraction"),
                    F.row_number().over(w).cast("int").alias("rnk"))


def claims_missing_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and percentage per column within each target class."""
    df = train_table(spark, data_dir)
    m = missing_counts(df, feature_columns(df), [LABEL])
    return m.select(LABEL, "col", "n_rows", "n_missing", (100.0 * F.col("n_missing") / F.col("n_rows")).alias("pct_missing"))


def claims_missing_map(spark: SparkSession, data_dir: str, block: int = BLOCK) -> DataFrame:
    """Missing counts per block of IDs (floor(ID / block)) and column."""
    df = train_table(spark, data_dir).withColumn("block", F.floor(F.col(KEY) / block).cast("long"))
    m = missing_counts(df, feature_columns(df), ["block"])
    return m.select("block", "col", "n_rows", "n_missing")


def claims_category_correspondence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of string columns that repeat each other: whether one column's level determines the other's.

    Every claim adds one row per pair of its known levels. They are counted before the shuffle, so
    what travels is the distinct combinations of levels.
    """
    df = train_table(spark, data_dir)
    cols = string_features(df)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    both = F.filter(F.array(*[F.struct(F.lit(k).alias("k"), F.col(a).alias("a"), F.col(b).alias("b"))
                              for k, (a, b) in enumerate(pairs)]),
                    lambda p: p["a"].isNotNull() & p["b"].isNotNull() & (p["a"] != "") & (p["b"] != ""))
    combos = df.select(F.inline(both)).groupBy("k", "a", "b").agg(F.count(F.lit(1)).alias("c"))
    found = combos.groupBy("k").agg(F.sum("c").alias("n"), F.count_distinct("a").alias("levels_a"),
                                    F.count_distinct("b").alias("levels_b"), F.count(F.lit(1)).alias("n_pairs"))
    names = spark.createDataFrame([(k, a, b) for k, (a, b) in enumerate(pairs)], "k int, col_a string, col_b string")
    return names.join(found, "k", "left").select(
        "col_a", "col_b", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "levels_a", "levels_b", "n_pairs")],
        (F.col("n_pairs") == F.col("levels_a")).alias("a_determines_b"),
        (F.col("n_pairs") == F.col("levels_b")).alias("b_determines_a"))


def claims_target_distributions(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """How many claims of each target class hold each level of a string column, or fall in each of ``bins``
    equal-width bins of a double column, with the share of class 1."""
    df = train_table(spark, data_dir)
    doubles, strings = double_features(df), string_features(df)
    clean = df.select(LABEL, *strings, *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in doubles])
    spans = clean.agg(*[F.struct(F.min(c).alias("lo"), F.max(c).alias("hi")).alias(c) for c in doubles])
    spans = spans.select(F.inline(F.array(*[F.struct(F.lit(c).alias("col"), f"{c}.lo", f"{c}.hi") for c in doubles])))
    long = long_values(clean, doubles + strings, [LABEL]).filter(~F.col("missing")).join(F.broadcast(spans), "col", "left")
    at = F.ceil(bins * (F.col("num") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    b = F.when(F.col("hi") > F.col("lo"), F.least(F.greatest(at, F.lit(1)), F.lit(bins))).when(F.col("hi") == F.col("lo"), 1)
    counts = long.groupBy("col", F.col("str").alias("level"), b.cast("int").alias("bin")).agg(
        F.count_if(F.col(LABEL) == 0).alias("n_0"), F.count_if(F.col(LABEL) == 1).alias("n_1"))
    return counts.withColumn("rate_1", F.col("n_1") / (F.col("n_0") + F.col("n_1")))


def claims_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every pair of double columns over rows where both are present."""
    df = train_table(spark, data_dir)
    cols = double_features(df)
    found = pairwise_correlations(df, cols)
    names = spark.createDataFrame(list(enumerate(cols)), "i int, name string")
    a, b = names.toDF("a", "col_a"), names.toDF("b", "col_b")
    return found.join(F.broadcast(a), "a").join(F.broadcast(b), "b").select(
        "col_a", "col_b", F.col("n").cast("long").alias("n"), "r")


def claims_correlation_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each double column's lowest and highest r with another column (lowest partner number on ties)."""
    m = claims_correlation_matrix(spark, data_dir)
    both = m.select(F.col("col_a").alias("col"), F.col("col_b").alias("other"), "r") \
        .unionByName(m.select(F.col("col_b").alias("col"), F.col("col_a").alias("other"), "r"))
    num = F.regexp_extract("other", r"^v(\d+)$", 1).cast("int")
    g = both.groupBy("col").agg(
        F.min(F.when(F.col("r").isNotNull(), F.struct(F.col("r"), num.alias("k"), F.col("other")))).alias("lo"),
        F.min(F.when(F.col("r").isNotNull(), F.struct((-F.col("r")).alias("r"), num.alias("k"), F.col("other")))).alias("hi"))
    return g.select("col", F.col("lo.r").alias("min_r"), F.col("lo.other").alias("min_with"),
                    (-F.col("hi.r")).alias("max_r"), F.col("hi.other").alias("max_with"))


def claims_impute_median_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill values: exact median of each double column, most frequent level (smallest on ties)
    of each string column."""
    df = train_table(spark, data_dir)
    med = order.quantiles(_numeric_long(df), ["col"], "x", {"fill_number": 0.5}) \
        .select("col", "fill_number")
    long = long_values(df, string_features(df)).filter(~F.col("missing"))
    counts = long.groupBy("col", "str").agg(F.count(F.lit(1)).alias("n"))
    mode = counts.groupBy("col").agg(F.min(F.struct((-F.col("n")).alias("n"), F.col("str"))).alias("m")) \
        .select("col", F.col("m.str").alias("fill_level"))
    cols = spark.createDataFrame([(c,) for c in feature_columns(df)], "col string")
    return cols.join(med, "col", "left").join(mode, "col", "left").select("col", "fill_number", "fill_level")


def fill_missing(df: DataFrame, fills: list) -> DataFrame:
    """Replace missing values (null, or empty string) by per-column fill values ``(col, number, level)``."""
    exprs = {}
    for col, number, level in fills:
        if col not in df.columns:
            continue
        value = number if isinstance(df.schema[col].dataType, DoubleType) else level
        if value is not None:
            exprs[col] = F.when(is_missing(df, col), F.lit(value)).otherwise(F.col(col))
    return df.withColumns(exprs)


def write_imputed(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the training claims with every missing value filled by median or mode."""
    fills = [tuple(r) for r in claims_impute_median_mode(spark, data_dir).collect()]
    fill_missing(train_table(spark, data_dir), fills).write.parquet(out_path)


def claims_complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDs of training claims with no missing value in any column."""
    return complete_cases(train_table(spark, data_dir)).select(KEY)


def claims_row_null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values among v1..v131 in each claim of both tables."""
    out = None
    for name, split in (("claims_train", "train"), ("claims_test", "test")):
        df = read_table(spark, data_dir, name)
        one = df.select(KEY, F.lit(split).alias("split"), row_missing_count(df, feature_columns(df)).alias("null_count"))
        out = one if out is None else out.unionByName(one)
    return out


def sample_rows(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, each equally likely.

    Rows are ordered by a keyed hash of (seed, key), which does not depend on partitioning, and
    the first n kept; the top-n selection keeps only n rows per task before merging.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    return df.orderBy(h, F.col(key)).limit(n)


def claims_sample_rows(spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """IDs of n training claims drawn without replacement, reproducibly by seed."""
    return sample_rows(train_table(spark, data_dir).select(KEY), KEY, n, seed)


def stand_in_score(col: str) -> F.Column:
    """A fixed score v / (1 + v) where v is non-null and >= 0."""
    v = F.col(col)
    return F.when(v.isNotNull() & (v >= 0), v / (1 + v))


def clip(p: F.Column) -> F.Column:
    """Clip probabilities to [1e-15, 1 - 1e-15]; null stays null (greatest/least skip nulls)."""
    return F.when(p.isNotNull(), F.least(F.greatest(p, F.lit(CLIP)), F.lit(1 - CLIP)))


def log_loss(y: F.Column, p: F.Column) -> F.Column:
    """Mean negative log likelihood of 0/1 labels (aggregate); p is clipped to [1e-15, 1 - 1e-15]."""
    pc = clip(p)
    return -F.avg(y * F.log(pc) + (1 - y) * F.log(1 - pc))


def claims_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss of the stand-in score v50 / (1 + v50) beside the base-rate loss."""
    s = train_table(spark, data_dir).select(F.col(LABEL).cast("double").alias("y"), stand_in_score("v50").alias("p")) \
        .filter(F.col("p").isNotNull())
    g = s.agg(F.count(F.lit(1)).alias("n"), log_loss(F.col("y"), F.col("p")).alias("loss"),
              F.avg("y").alias("ybar"))
    # With the constant prediction pb = clip(mean y), the mean log likelihood is
    # ybar ln pb + (1 - ybar) ln(1 - pb); no second pass over the rows is needed.
    pb = clip(F.col("ybar"))
    return g.select("n", "loss", (-(F.col("ybar") * F.log(pb) + (1 - F.col("ybar")) * F.log(1 - pb))).alias("base_loss"))


def confusion_matrix(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """Counts per (actual, predicted) in {0, 1}^2 with class and overall error rates."""
    counts = scored.groupBy(F.col(label).alias("actual"), F.col(prediction).alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("n"))
    grid = scored.sparkSession.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    full = grid.join(counts, ["actual", "predicted"], "left").fillna(0, ["n"])
    wrong = F.when(F.col("actual") != F.col("predicted"), F.col("n")).otherwise(0)
    w_class, w_all = Window.partitionBy("actual"), Window.partitionBy()
    return full.select("actual", "predicted", "n",
                       F.try_divide(F.sum(wrong).over(w_class), F.sum("n").over(w_class)).alias("class_error"),
                       F.try_divide(F.sum(wrong).over(w_all), F.sum("n").over(w_all)).alias("overall_error"))


def claims_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the stand-in score cut at one half."""
    s = train_table(spark, data_dir).select(F.col(LABEL).cast("int").alias("y"), clip(stand_in_score("v50")).alias("p")) \
        .filter(F.col("p").isNotNull())
    scored = s.withColumn("pred", (F.col("p") >= 0.5).cast("int"))
    return confusion_matrix(scored, "y", "pred")


def average_ensemble(scored: list[DataFrame], key: str, prob: str) -> DataFrame:
    """Mean of the available probabilities per key over several scored tables."""
    stacked = scored[0].select(key, prob)
    for s in scored[1:]:
        stacked = stacked.unionByName(s.select(key, prob))
    return stacked.groupBy(key).agg(F.avg(prob).alias(prob))


def claims_average_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of two stand-in scores (from v50 and v10) per test claim; null when neither exists."""
    t = test_table(spark, data_dir)
    s1 = t.select(KEY, stand_in_score("v50").alias("PredictedProb"))
    s2 = t.select(KEY, stand_in_score("v10").alias("PredictedProb"))
    return average_ensemble([s1, s2], KEY, "PredictedProb")


def _levels(spark: SparkSession, data_dir: str) -> DataFrame:
    tr, te = train_table(spark, data_dir), test_table(spark, data_dir)
    cols = string_features(tr)
    ltr = long_values(tr, cols).filter(~F.col("missing")).select("col", F.col("str").alias("level")).distinct() \
        .withColumn("in_train", F.lit(True))
    lte = long_values(te, [c for c in cols if c in te.columns]).filter(~F.col("missing")) \
        .select("col", F.col("str").alias("level")).distinct()
    return lte.join(ltr, ["col", "level"], "full").fillna(False, ["in_train"])


def claims_ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-based codes per string column: train levels in code-point order, then test-only levels."""
    # Each level counts once; a leading 0 or 1 puts the train levels first.
    lv = _levels(spark, data_dir).select("col", F.concat(F.when(F.col("in_train"), "0").otherwise("1"), "level").alias("key"),
                                         F.lit(1).cast("long").alias("c"))
    ranked = order.cumulative_counts(lv, ["col"], "key")
    return ranked.select("col", F.substring("key", 2, 1 << 30).alias("level"), F.col("cum").cast("int").alias("code"),
                         F.col("key").startswith("0").alias("in_train"))


def claims_one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse indicators: one row per claim (both tables) and string column with a level."""
    codes = claims_ordinal_encode(spark, data_dir).select("col", "level", "code")
    out = None
    for df in (train_table(spark, data_dir), test_table(spark, data_dir)):
        long = long_values(df, string_features(df), [KEY]).filter(~F.col("missing")) \
            .select(KEY, "col", F.col("str").alias("level"))
        out = long if out is None else out.unionByName(long)
    return out.join(codes, ["col", "level"]).select(KEY, "col", "level", "code")


def claims_l2_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double columns of both tables divided by the column's Euclidean norm over the training rows."""
    tr, te = train_table(spark, data_dir), test_table(spark, data_dir)
    cols = double_features(tr)
    norms = tr.agg(*[F.sqrt(F.sum(F.col(c) * F.col(c))).alias(c) for c in cols])
    nlong = norms.select(F.explode(F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).alias("norm")) for c in cols])).alias("r")) \
        .select("r.*")
    out = None
    for df, split in ((tr, "train"), (te, "test")):
        long = long_values(df, cols, [KEY]).select(KEY, F.lit(split).alias("split"), "col", "num")
        out = long if out is None else out.unionByName(long)
    return out.join(F.broadcast(nlong), "col").select(
        KEY, "split", "col", F.when(F.col("norm") > 0, F.col("num") / F.col("norm")).alias("value"))


# DuckDB statements of the same results, used by the tests as independent checks.
# The string columns of the claims tables; the other v1..v131 columns are doubles.
STRING_COLUMNS = ["v3", "v22", "v24", "v30", "v31", "v47", "v52", "v56", "v66", "v71", "v74", "v75", "v79", "v91",
                  "v107", "v110", "v112", "v113", "v125"]
_FEATURES = [f"v{i}" for i in range(1, 132)]
_DOUBLES = [c for c in _FEATURES if c not in STRING_COLUMNS]


def _miss(c: str) -> str:
    return f"({c} IS NULL OR {c} = '')" if c in STRING_COLUMNS else f"({c} IS NULL)"


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


CLAIMS_DISTINCT_COUNTS_SQL = _union(
    [f"SELECT '{c}' AS col, count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS n_distinct "
     f"FROM claims_train" for c in ["ID", "target"] + _FEATURES])

CLAIMS_MISSING_PROFILE_SQL = "SELECT col, n_missing, n_missing / n_rows AS missing_fraction, " \
    "CAST(row_number() OVER (ORDER BY n_missing, k) AS INTEGER) AS rnk FROM (" + _union(
        [f"SELECT '{c}' AS col, {k} AS k, count(*) FILTER (WHERE {_miss(c)}) AS n_missing, count(*) AS n_rows "
         f"FROM claims_train" for k, c in enumerate(["target"] + _FEATURES)]) + ")"

CLAIMS_MISSING_BY_CLASS_SQL = _union(
    [f"SELECT target, '{c}' AS col, count(*) AS n_rows, count(*) FILTER (WHERE {_miss(c)}) AS n_missing, "
     f"100.0 * count(*) FILTER (WHERE {_miss(c)}) / count(*) AS pct_missing FROM claims_train GROUP BY target"
     for c in _FEATURES])

CLAIMS_MISSING_MAP_SQL = _union(
    [f"SELECT CAST(floor(ID / 1000) AS BIGINT) AS block, '{c}' AS col, count(*) AS n_rows, "
     f"count(*) FILTER (WHERE {_miss(c)}) AS n_missing FROM claims_train GROUP BY 1" for c in _FEATURES])

CLAIMS_NUMERIC_SUMMARY_SQL = _union(
    [f"SELECT '{c}' AS col, count({c}) AS n, count(*) - count({c}) AS n_null, min({c}) AS min, "
     f"quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, avg({c}) AS mean, "
     f"quantile_cont({c}, 0.75) AS q3, max({c}) AS max FROM claims_train" for c in _DOUBLES])

CLAIMS_FREQUENCY_TABLE_SQL = _union(
    [f"SELECT '{c}' AS col, CASE WHEN {c} = '' THEN NULL ELSE {c} END AS level, count(*) AS n, "
     f"count(*) / (SELECT count(*) FROM claims_train) AS share FROM claims_train GROUP BY 2" for c in STRING_COLUMNS])

_LONG_DOUBLES_SQL = "SELECT ID, col, x FROM (UNPIVOT (SELECT ID, " + ", ".join(_DOUBLES) + \
    " FROM claims_train) ON " + ", ".join(_DOUBLES) + " INTO NAME col VALUE x)"

CLAIMS_CORRELATION_MATRIX_SQL = f"""
WITH l AS ({_LONG_DOUBLES_SQL}),
k AS (SELECT col, CAST(substr(col, 2) AS INTEGER) AS k FROM (SELECT DISTINCT col FROM l)),
p AS (SELECT a.col AS col_a, b.col AS col_b, a.x AS xa, b.x AS xb
      FROM l a JOIN k ka ON ka.col = a.col JOIN l b ON b.ID = a.ID JOIN k kb ON kb.col = b.col WHERE ka.k < kb.k),
names AS (SELECT a.col AS col_a, b.col AS col_b FROM k a JOIN k b ON a.k < b.k)
SELECT col_a, col_b, coalesce(n, 0) AS n,
       CASE WHEN n >= 2 AND va > 0 AND vb > 0 THEN greatest(-1, least(1, r)) END AS r
FROM names LEFT JOIN (SELECT col_a, col_b, count(*) AS n, var_pop(xa) AS va, var_pop(xb) AS vb, corr(xa, xb) AS r
                      FROM p GROUP BY ALL) USING (col_a, col_b)
"""

CLAIMS_COMPLETE_CASES_SQL = "SELECT ID FROM claims_train WHERE " + " AND ".join(
    f"NOT {_miss(c)}" for c in ["ID", "target"] + _FEATURES)

CLAIMS_ROW_NULL_COUNT_SQL = _union(
    [f"SELECT ID, '{split}' AS split, CAST(" + " + ".join(f"CAST({_miss(c)} AS INTEGER)" for c in _FEATURES) +
     f" AS INTEGER) AS null_count FROM {t}" for t, split in (("claims_train", "train"), ("claims_test", "test"))])

CLAIMS_LOG_LOSS_SQL = """
WITH s AS (SELECT CAST(target AS DOUBLE) AS y, greatest(1e-15, least(1 - 1e-15, v50 / (1 + v50))) AS p
           FROM claims_train WHERE v50 IS NOT NULL AND v50 >= 0),
b AS (SELECT greatest(1e-15, least(1 - 1e-15, avg(y))) AS pb FROM s)
SELECT count(*) AS n, -avg(y * ln(p) + (1 - y) * ln(1 - p)) AS loss, -avg(y * ln(pb) + (1 - y) * ln(1 - pb)) AS base_loss
FROM s, b
"""

CLAIMS_CONFUSION_MATRIX_SQL = """
WITH s AS (SELECT target AS actual, CASE WHEN greatest(1e-15, least(1 - 1e-15, v50 / (1 + v50))) >= 0.5 THEN 1 ELSE 0 END AS predicted
           FROM claims_train WHERE v50 IS NOT NULL AND v50 >= 0),
g AS (SELECT a AS actual, p AS predicted FROM (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(p)),
c AS (SELECT actual, predicted, count(*) AS n FROM s GROUP BY ALL),
f AS (SELECT actual, predicted, coalesce(n, 0) AS n FROM g LEFT JOIN c USING (actual, predicted))
SELECT actual, predicted, n,
       sum(CASE WHEN actual <> predicted THEN n ELSE 0 END) OVER (PARTITION BY actual) / nullif(sum(n) OVER (PARTITION BY actual), 0) AS class_error,
       sum(CASE WHEN actual <> predicted THEN n ELSE 0 END) OVER () / nullif(sum(n) OVER (), 0) AS overall_error
FROM f
"""

CLAIMS_AVERAGE_ENSEMBLE_SQL = """
SELECT ID, (coalesce(CASE WHEN v50 >= 0 THEN v50 / (1 + v50) END, 0) + coalesce(CASE WHEN v10 >= 0 THEN v10 / (1 + v10) END, 0))
           / nullif((CASE WHEN v50 >= 0 THEN 1 ELSE 0 END) + (CASE WHEN v10 >= 0 THEN 1 ELSE 0 END), 0) AS PredictedProb
FROM claims_test
"""

_LEVELS_SQL = _union(
    [f"SELECT DISTINCT '{c}' AS col, {c} AS level, {int(t == 'claims_train')} AS tr FROM {t} WHERE {c} <> ''"
     for c in STRING_COLUMNS for t in ("claims_train", "claims_test")])

CLAIMS_ORDINAL_ENCODE_SQL = f"""
WITH l AS (SELECT col, level, max(tr) = 1 AS in_train FROM ({_LEVELS_SQL}) GROUP BY ALL)
SELECT col, level, CAST(row_number() OVER (PARTITION BY col ORDER BY in_train DESC, level) AS INTEGER) AS code, in_train
FROM l
"""

CLAIMS_ONE_HOT_ENCODE_SQL = f"""
WITH codes AS ({CLAIMS_ORDINAL_ENCODE_SQL}),
v AS ({_union([f"SELECT ID, '{c}' AS col, {c} AS level FROM {t} WHERE {c} <> ''" for c in STRING_COLUMNS for t in ("claims_train", "claims_test")])})
SELECT ID, col, level, code FROM v JOIN codes USING (col, level)
"""

CLAIMS_L2_SCALE_SQL = f"""
WITH n AS ({_union([f"SELECT '{c}' AS col, sqrt(sum({c} * {c})) AS norm FROM claims_train" for c in _DOUBLES])}),
v AS ({_union([f"SELECT ID, '{split}' AS split, '{c}' AS col, {c} AS x FROM {t}" for c in _DOUBLES for t, split in (("claims_train", "train"), ("claims_test", "test"))])})
SELECT ID, split, col, CASE WHEN norm > 0 THEN x / norm END AS value FROM v JOIN n USING (col)
"""

CLAIMS_IMPUTE_MEDIAN_MODE_SQL = _union(
    [f"SELECT '{c}' AS col, NULL::DOUBLE AS fill_number, "
     f"(SELECT {c} FROM claims_train WHERE {c} <> '' GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS fill_level"
     if c in STRING_COLUMNS else
     f"SELECT '{c}' AS col, (SELECT quantile_cont({c}, 0.5) FROM claims_train) AS fill_number, NULL::VARCHAR AS fill_level"
     for c in _FEATURES])


CLAIMS_CATEGORY_CORRESPONDENCE_SQL = _union(
    [f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS n, count(DISTINCT {a}) AS levels_a, count(DISTINCT {b}) AS levels_b, "
     f"count(DISTINCT ({a}, {b})) AS n_pairs, "
     f"CASE WHEN count(*) > 0 THEN count(DISTINCT ({a}, {b})) = count(DISTINCT {a}) END AS a_determines_b, "
     f"CASE WHEN count(*) > 0 THEN count(DISTINCT ({a}, {b})) = count(DISTINCT {b}) END AS b_determines_a "
     f"FROM claims_train WHERE {a} <> '' AND {b} <> ''"
     for i, a in enumerate(STRING_COLUMNS) for b in STRING_COLUMNS[i + 1:]])

CLAIMS_TARGET_DISTRIBUTIONS_SQL = "SELECT *, n_1 / (n_0 + n_1) AS rate_1 FROM (" + _union(
    [f"SELECT '{c}' AS col, {c} AS level, CAST(NULL AS INTEGER) AS bin, count(*) FILTER (WHERE target = 0) AS n_0, "
     f"count(*) FILTER (WHERE target = 1) AS n_1 FROM claims_train WHERE {c} <> '' GROUP BY {c}" for c in STRING_COLUMNS] +
    [f"SELECT '{c}', NULL, CAST(CASE WHEN hi = lo THEN 1 ELSE greatest(1, least(100, ceil(100 * (x - lo) / (hi - lo)))) END "
     f"AS INTEGER) AS bin, count(*) FILTER (WHERE target = 0), count(*) FILTER (WHERE target = 1) "
     f"FROM (SELECT target, {c} AS x, min({c}) OVER () AS lo, max({c}) OVER () AS hi FROM claims_train "
     f"WHERE NOT isnan({c})) GROUP BY bin" for c in _DOUBLES]) + ")"
