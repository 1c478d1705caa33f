import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from quarry.operators.classify import assemble, permuted_copies
from quarry.operators.forest import Trees
from tests.test_claims_models import planted


@pytest.mark.parametrize("branch_rows", [100, 100_000])
def test_one_full_tree_equals_mllib(spark, branch_rows):
    data = planted(spark, 1200).cache()
    expected = DecisionTreeClassifier(maxDepth=30, minInstancesPerNode=5).fit(data)
    got = Trees(branch_rows=branch_rows).fit(data)
    assert (got.numNodes, got.depth) == (expected.numNodes, expected.depth)
    assert got.featureImportances.toArray() == pytest.approx(expected.featureImportances.toArray())
    both = got.transform(data).select("id", F.col("prediction").alias("p")).join(expected.transform(data), "id")
    assert both.filter("p != prediction").count() == 0


def test_large_pure_leaves_stay_whole(spark):
    data = assemble(spark.range(1000).selectExpr("id", "double(id) AS x", "double(id >= 300) AS label"), ["x"])
    model = Trees(trees=3, share=0.7, branch_rows=50).fit(data)
    assert all(600 < rows < 800 for rows in model.nodes.counts[model.roots].sum(1))
    assert model.transform(data).filter("prediction != label").count() < 30


def test_copies_of_few_rows_are_spread(spark):
    rows = assemble(spark.range(4, numPartitions=1).selectExpr("id", "double(id) AS x"), ["x"]).withColumn("partner", F.col("features"))
    copies = permuted_copies(rows, "features", 1)
    assert copies.count() == 4 and copies.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
