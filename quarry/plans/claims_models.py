"""Models of the claims target: logistic regression on MLlib, boosted trees and a random forest.

Feature preparation keeps the row key throughout: string columns get the shared 1-based ordinal
codes (train levels first), every missing value is then filled with -1, and the count of missing
fields per row is added as a feature. Holdouts and folds come from keyed hashes of the ID, so they
are reproducible whatever the partitioning.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.boosting import Boosted, Boosting
from quarry.operators.classify import (
    assemble, balanced_folds, class1_probability, permuted_copies, with_cyclic_partner,
)
from quarry.operators.clean import is_missing, row_missing_count
from quarry.operators.forest import Trees
from quarry.operators.profile import long_values
from quarry.plans import claims as cl
from quarry.session import fresh_path, shared_dir
from quarry.sources.files import read_csv

FILL = -1.0
HOLDOUT_SEED = 5
LOGISTIC_COLUMNS = ["v50", "v10", "v20", "v12", "v119"]
LOGISTIC_CATEGORIES = ["v71", "v66", "v3", "v30"]


def holdout_flag(key: str = cl.KEY, parts: int = 5, seed: int = HOLDOUT_SEED) -> F.Column:
    """True for about one row in ``parts``, chosen by a keyed hash of the ID."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(parts)) == 0


def claims_prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tables as ``ID, split, target, features``: ordinal codes for string columns, -1 for
    every missing value, plus the number of missing fields of the row."""
    tr, te = cl.train_table(spark, data_dir), cl.test_table(spark, data_dir)
    strings = cl.string_features(tr)
    doubles = cl.double_features(tr)
    codes = cl.claims_ordinal_encode(spark, data_dir).select("col", F.col("level").alias("str"), "code")
    frames = []
    for df, split in ((tr, "train"), (te, "test")):
        base = df.select(cl.KEY, F.lit(split).alias("split"),
                         (F.col(cl.LABEL) if cl.LABEL in df.columns else F.lit(None)).cast("double").alias("label"),
                         row_missing_count(df, cl.feature_columns(df)).cast("double").alias("null_count"),
                         *[F.coalesce(F.col(c), F.lit(FILL)).alias(c) for c in doubles])
        long = long_values(df, strings, [cl.KEY]).filter(~F.col("missing")).select(cl.KEY, "col", "str")
        coded = long.join(codes, ["col", "str"]).groupBy(cl.KEY).pivot("col", strings).agg(F.first("code"))
        wide = base.join(coded, cl.KEY, "left")
        frames.append(wide.fillna(FILL, strings))
    both = frames[0].unionByName(frames[1])
    feats = doubles + strings + ["null_count"]
    return assemble(both.withColumns({c: F.col(c).cast("double") for c in strings}), feats) \
        .select(cl.KEY, "split", "label", "features")


def claims_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared model features of both tables as plain arrays: ID, split, label, features."""
    return claims_prepare_features(spark, data_dir).withColumn("features", vector_to_array("features"))


def write_submission(pred: DataFrame, path: str) -> None:
    """Write ``ID,PredictedProb`` as header CSV without quotes or row names."""
    pred.select(cl.KEY, "PredictedProb").write.option("header", True).option("quoteAll", False).csv(path)


def _submitted(pred: DataFrame, name: str, out_path: str | None) -> DataFrame:
    """The submission as written: by default to a new folder beside the session's checkpoints."""
    spark = pred.sparkSession
    out_path = out_path or fresh_path(spark, name)
    write_submission(pred, out_path)
    return read_csv(spark, out_path, f"{cl.KEY} long, PredictedProb double")


def boosted_model(train: DataFrame, rounds: int = 1200, seed: int = 1) -> Boosted:
    """Gradient-boosted trees with logistic loss: rate 0.01, depth up to 10, 80% of rows and features a tree.

    The first tree enters at full weight, so it must not be overconfident: every leaf of a tree holds
    at least a tenth of the rows.
    """
    return Boosting(rounds, rate=0.01, max_depth=10, share=0.8, leaf_share=0.1, seed=seed).fit(train)


def _boosting_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared features, kept once for all passes."""
    shared_dir(spark)
    return claims_prepare_features(spark, data_dir).checkpoint()


def claims_boosted_submission(spark: SparkSession, data_dir: str, rounds: int = 1200, seeds: tuple[int, ...] = (1, 2),
                              out_path: str | None = None) -> DataFrame:
    """Class-1 probabilities of the test claims, averaged over boosted models with different seeds and
    written as a submission file."""
    rows = _boosting_rows(spark, data_dir)
    train, test = (rows.filter(F.col("split") == split) for split in ("train", "test"))
    # The models are independent: fit them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(seeds)) as pool:
        models = list(pool.map(lambda seed: boosted_model(train, rounds, seed), seeds))
    scored = [m.transform(test).select(cl.KEY, class1_probability().alias("PredictedProb")) for m in models]
    return _submitted(cl.average_ensemble(scored, cl.KEY, "PredictedProb"), "boosted-submission", out_path)


def claims_learning_curve(spark: SparkSession, data_dir: str, rounds: int = 1200, seed: int = 1) -> DataFrame:
    """Holdout log loss of one boosted model after each number of trees (a fifth of train held out)."""
    train = _boosting_rows(spark, data_dir).filter(F.col("split") == "train")
    model = boosted_model(train.filter(~holdout_flag()), rounds, seed)
    losses = model.losses(train.filter(holdout_flag()))
    return spark.createDataFrame(list(enumerate(losses, 1)), "rounds int, holdout_loss double")


def _forest(seed: int = 1, trees: int = 100, mtry: int = 10) -> Trees:
    return Trees(trees=trees, mtry=mtry, share=0.632, max_depth=30, min_rows=5, seed=seed)


def _forest_data(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    tr, te = cl.train_table(spark, data_dir), cl.test_table(spark, data_dir)
    cols = cl.double_features(tr)
    frames = [df.select(cl.KEY, F.lit(split).alias("split"),
                        (F.col(cl.LABEL) if cl.LABEL in df.columns else F.lit(None)).cast("double").alias("label"),
                        *[F.coalesce(F.col(c), F.lit(FILL)).alias(c) for c in cols])
              for df, split in ((tr, "train"), (te, "test"))]
    both = frames[0].unionByName(frames[1])
    return assemble(both, cols).select(cl.KEY, "split", "label", "features"), cols


def claims_forest_submission(spark: SparkSession, data_dir: str, trees: int = 100, mtry: int = 10,
                             out_path: str | None = None) -> DataFrame:
    """Random-forest class-1 probabilities of the test claims from the double columns (nulls as -1),
    written as a submission file. The base rate votes like one more tree, which keeps certainty out."""
    data, _ = _forest_data(spark, data_dir)
    data = data.persist()
    train = data.filter(F.col("split") == "train")
    model = _forest(trees=trees, mtry=mtry).fit(train)
    base = train.agg(F.avg("label")).first()[0]
    pred = model.transform(data.filter(F.col("split") == "test")).select(
        cl.KEY, ((class1_probability() * trees + F.lit(base)) / (trees + 1)).alias("PredictedProb"))
    return _submitted(pred, "forest-submission", out_path)


def claims_feature_importance(spark: SparkSession, data_dir: str, trees: int = 100, mtry: int = 10,
                              seed: int = 9) -> DataFrame:
    """Double columns ranked by normalized impurity decrease, with the holdout accuracy lost when
    the column is permuted among holdout rows."""
    data, cols = _forest_data(spark, data_dir)
    train = data.filter(F.col("split") == "train").persist()
    model = _forest(trees=trees, mtry=mtry).fit(train.filter(~holdout_flag()))
    hold = train.filter(holdout_flag())
    correct = (F.col("prediction") == F.col("label")).cast("double")
    base = model.transform(hold).agg(F.avg(correct).alias("base_acc"))
    perm = permuted_copies(with_cyclic_partner(hold, cl.KEY, "features", seed), "features", len(cols))
    acc = model.transform(perm).groupBy("j").agg(F.avg(correct).alias("acc"))
    imp = model.featureImportances.toArray()
    names = spark.createDataFrame([(j, c, float(imp[j]), int(c[1:])) for j, c in enumerate(cols)],
                                  "j int, col string, impurity double, k int")
    out = names.join(acc, "j", "left").crossJoin(base)
    w = Window.orderBy(F.col("impurity").desc(), F.col("k").asc())
    return out.select("col", "impurity", (F.col("base_acc") - F.col("acc")).alias("permutation_drop"),
                      F.row_number().over(w).cast("int").alias("rnk"))


def claims_logistic_cv(spark: SparkSession, data_dir: str, folds: int = 10, seed: int = 3) -> DataFrame:
    """Unpenalized logistic model on five columns (each scaled by its norm) with ten-fold
    cross-validated log loss and the bias-adjusted form."""
    tr = cl.train_table(spark, data_dir)
    rows = tr.filter(F.col(cl.LABEL).isNotNull())
    for c in LOGISTIC_COLUMNS:
        rows = rows.filter(F.col(c).isNotNull())
    norms = rows.agg(*[F.sqrt(F.sum(F.col(c) * F.col(c))).alias(c) for c in LOGISTIC_COLUMNS]).first()
    scaled = rows.select(cl.KEY, F.col(cl.LABEL).cast("double").alias("label"),
                         *[(F.col(c) / F.lit(norms[c])).alias(c) for c in LOGISTIC_COLUMNS])
    data = balanced_folds(assemble(scaled, LOGISTIC_COLUMNS), cl.KEY, folds, seed) \
        .select(cl.KEY, "label", "features", "fold").persist()
    lr = LogisticRegression(labelCol="label", featuresCol="features", regParam=0.0, fitIntercept=True)
    p = class1_probability(None)

    def loss(model, df):
        return model.transform(df).agg(cl.log_loss(F.col("label"), p).alias("l"), F.count(F.lit(1)).alias("n")).first()

    full = lr.fit(data)
    full_row = loss(full, data)
    n = full_row.n

    def fold_losses(k):
        held = data.filter(F.col("fold") == k)
        if held.limit(1).count() == 0:
            return 0.0, 0.0
        model = lr.fit(data.filter(F.col("fold") != k))
        h = loss(model, held)
        return h.l * h.n / n, loss(model, data).l * h.n / n

    # Fold models are independent: fit them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=min(folds, 4)) as pool:
        parts = list(pool.map(fold_losses, range(folds)))
    cv = sum(p[0] for p in parts)
    on_all = sum(p[1] for p in parts)
    data.unpersist()
    return spark.createDataFrame([(n, full_row.l, cv, cv + full_row.l - on_all)],
                                 "n long, full_loss double, cv_loss double, adjusted_cv_loss double")


def claims_logistic_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probabilities of test claims from a logistic model on five numeric and four category columns.

    Unpenalized maximum likelihood with an effect per level, on rows where all nine are known. A level
    that only the test table has counts as one more level, without an effect.
    """
    def known(df: DataFrame) -> DataFrame:
        kept = df.select("*", *[F.col(c).alias(f"x_{c}") for c in LOGISTIC_COLUMNS])
        for c in LOGISTIC_COLUMNS + LOGISTIC_CATEGORIES:
            kept = kept.filter(~is_missing(df, c) & ~F.isnan(c) if c in LOGISTIC_COLUMNS else ~is_missing(df, c))
        return kept

    train = known(cl.train_table(spark, data_dir)).filter(F.col(cl.LABEL).isNotNull()) \
        .withColumn("label", F.col(cl.LABEL).cast("double"))
    codes, flags = ([f"{kind}_{c}" for c in LOGISTIC_CATEGORIES] for kind in ("code", "flag"))
    steps = [StringIndexer(inputCols=LOGISTIC_CATEGORIES, outputCols=codes, handleInvalid="keep"),
             OneHotEncoder(inputCols=codes, outputCols=flags, handleInvalid="keep"),
             VectorAssembler(inputCols=[f"x_{c}" for c in LOGISTIC_COLUMNS] + flags, outputCol="features"),
             LogisticRegression(labelCol="label", regParam=0.0, maxIter=1000, tol=1e-10)]
    model = Pipeline(stages=steps).fit(train)
    return model.transform(known(cl.test_table(spark, data_dir))).select(cl.KEY, class1_probability().alias("PredictedProb"))
