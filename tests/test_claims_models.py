import math

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from quarry.operators.classify import assemble, balanced_folds, class1_probability, permuted_copies, with_cyclic_partner
from quarry.plans import claims, claims_models as cm


def test_prepared_features_cover_both_tables(spark, sf001):
    feats = cm.claims_prepare_features(spark, sf001)
    counts = {r.split: r["count"] for r in feats.groupBy("split").count().collect()}
    assert counts == {"train": claims.train_table(spark, sf001).count(), "test": claims.test_table(spark, sf001).count()}
    width = feats.select(F.size(vector_to_array("features")).alias("w")).distinct().collect()
    assert [r.w for r in width] == [132]


def test_forest_submission_laws(spark, sf001):
    pred = cm.claims_forest_submission(spark, sf001, trees=20).collect()
    ids = [r.ID for r in pred]
    assert len(ids) == len(set(ids)) == claims.test_table(spark, sf001).count()
    assert all(0 < r.PredictedProb < 1 for r in pred)


def test_boosted_submission_small(spark, sf001):
    pred = cm.claims_boosted_submission(spark, sf001, rounds=5).collect()
    assert len({r.ID for r in pred}) == claims.test_table(spark, sf001).count()
    assert all(0 < r.PredictedProb < 1 for r in pred)
    curve = cm.claims_learning_curve(spark, sf001, rounds=5).collect()
    assert [r.rounds for r in curve] == [1, 2, 3, 4, 5] and all(r.holdout_loss > 0 for r in curve)


def test_feature_importance_and_permutation(spark, sf001):
    imp = cm.claims_feature_importance(spark, sf001, trees=20).collect()
    assert len(imp) == 112 and math.isclose(sum(r.impurity for r in imp), 1.0, rel_tol=1e-9)
    assert sorted(r.rnk for r in imp) == list(range(1, 113))
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 30)], "ID long, x double")
    v = assemble(df, ["x"])
    p = permuted_copies(with_cyclic_partner(v, "ID", "features", 4), "features", 1)
    got = [r[0] for r in p.select(vector_to_array("features")[0]).collect()]
    assert sorted(got) == [float(i) for i in range(1, 30)]
    assert any(r.ID != r.x for r in p.select("ID", vector_to_array("features")[0].alias("x")).collect())


def test_logistic_cv_and_folds(spark, sf001):
    df = spark.range(1000).withColumnRenamed("id", "ID")
    sizes = [r["count"] for r in balanced_folds(df, "ID", 10, 1).groupBy("fold").count().collect()]
    assert max(sizes) - min(sizes) <= 1
    r = cm.claims_logistic_cv(spark, sf001).first()
    assert r.n > 0 and 0 < r.full_loss <= r.cv_loss * 1.5 and r.adjusted_cv_loss > 0


def test_boosting_learns_a_planted_signal(spark):
    data = planted(spark, 1500)
    model = cm.boosted_model(data.filter("id % 5 > 0"), rounds=20)
    p = model.transform(data.filter("id % 5 = 0")).select("label", class1_probability().alias("p"))
    low, high = (r[0] for r in p.groupBy("label").agg(F.avg("p")).orderBy("label").select("avg(p)").collect())
    assert high > low + 0.2 and p.filter("p <= 0 OR p >= 1").count() == 0


def planted(spark, n):
    """Made-up rows whose label mostly follows the first of three columns."""
    rows = spark.range(n).select("id", *[(F.pmod(F.xxhash64("id", F.lit(k)), F.lit(1000)) / 1000).alias(f"x{k}") for k in range(3)])
    rows = rows.withColumn("label", ((F.col("x0") >= 0.4) != (F.pmod(F.xxhash64("id"), F.lit(10)) == 0)).cast("double"))
    return assemble(rows, ["x0", "x1", "x2"])


def test_a_driving_column_is_important(spark):
    importance = cm._forest(trees=10, mtry=2).fit(planted(spark, 800)).featureImportances.toArray()
    assert importance[0] > 0.5 and importance.argmax() == 0


def test_logistic_submission_against_newton_steps(spark, tmp_path):
    rng = np.random.default_rng(4)
    n = 900
    x = rng.normal(size=(n, 5)) * [1, 10, 0.1, 1, 1]
    kinds = rng.integers(0, 3, (n, 4))
    y = (rng.random(n) < 1 / (1 + np.exp(-(x[:, 0] + kinds[:, 0] - 1)))).astype(int)
    names = cm.LOGISTIC_COLUMNS + cm.LOGISTIC_CATEGORIES
    rows = [(i, int(t), *map(float, a), *(f"L{v}" for v in k)) for i, (t, a, k) in enumerate(zip(y, x, kinds))]
    rows += [(n, 1, None, *rows[0][3:]), (n + 1, 1, *rows[0][2:7], "", *rows[0][8:]), (n + 2, 0, float("nan"), *rows[0][3:])]
    schema = "ID long, target int, " + ", ".join(f"{c} double" for c in names[:5]) + ", " + ", ".join(f"{c} string" for c in names[5:])
    table = spark.createDataFrame(rows, schema)
    table.write.parquet(str(tmp_path / "claims_train.parquet"))
    extra = spark.createDataFrame([(n + 5, 0, *rows[0][2:7], "new", *rows[0][8:])], schema)
    table.union(extra).drop("target").write.parquet(str(tmp_path / "claims_test.parquet"))
    got = {r.ID: r.PredictedProb for r in cm.claims_logistic_submission(spark, str(tmp_path)).collect()}
    assert got.keys() == {*range(n), n + 5} and 0 <= got[n + 5] <= 1
    flags = [(kinds[:, j] == v) for j in range(4) for v in (1, 2)]
    design = np.column_stack([np.ones(n), x, *flags]).astype(float)
    beta = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ beta))
        beta += np.linalg.solve(design.T * (p * (1 - p)) @ design, design.T @ (y - p))
    assert max(abs(got[i] - p[i]) for i in range(n)) < 1e-3
