import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from quarry.operators.boosting import Boosting
from quarry.operators.classify import class1_probability
from tests.test_claims_models import planted


def probabilities(model, data):
    return np.array([r.p for r in model.transform(data).select("id", class1_probability().alias("p")).orderBy("id").collect()])


def test_all_rows_and_features_give_the_trees_of_mllib(spark):
    data = planted(spark, 1200).localCheckpoint()
    mllib = GBTClassifier(maxIter=8, stepSize=0.01, maxDepth=10, minWeightFractionPerNode=0.1).fit(data)
    assert np.abs(probabilities(mllib, data) - probabilities(Boosting(8, share=1.0).fit(data), data)).max() < 1e-6


def test_trees_grown_together_equal_trees_grown_one_by_one(spark):
    data = planted(spark, 1500).localCheckpoint()
    together, single = (Boosting(12, window=window).fit(data) for window in (32, 1))
    assert [t.splits for t in together.trees] == [t.splits for t in single.trees]
    assert max(np.abs(a.values - b.values).max() for a, b in zip(together.trees, single.trees)) < 1e-6


def test_many_rounds_take_fewer_jobs_than_rounds(spark):
    data = planted(spark, 1500).localCheckpoint()
    spark.sparkContext.setJobGroup("boosting", "many rounds")
    model = Boosting(100).fit(data)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("boosting"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(model.trees) == 100 and 0 < jobs < 100


def test_losses_follow_the_trees(spark):
    data = planted(spark, 900).localCheckpoint()
    model = Boosting(10).fit(data)
    p = probabilities(model, data)
    label = np.array([r.label for r in data.orderBy("id").select("label").collect()])
    losses = model.losses(data)
    assert len(losses) == 10 and abs(losses[-1] + np.log(np.where(label == 1, p, 1 - p)).mean()) < 1e-9
    assert np.isnan(model.losses(data.filter(F.lit(False)))).all()
