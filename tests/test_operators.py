"""Small hand-built cases for the operators, including nulls, repeats and degenerate groups."""

import math

from pyspark.sql import functions as F

from quarry.operators import order
from quarry.operators.clean import blanks_to_null, complete_cases, recode, row_missing_count, sentinels_to_null
from quarry.operators.profile import long_values, missing_counts, pairwise_correlations, value_profile
from quarry.plans import claims, sites


def test_distinct_count_counts_null_once(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "x string")
    assert value_profile(long_values(df, ["x"], blank_is_missing=False)).first().n_distinct == 2


def test_quantiles_type7_and_repeats(spark):
    df = spark.createDataFrame([(0, 1.0), (0, 2.0), (0, 4.0), (0, 9.0), (1, 5.0), (1, 5.0), (1, None)], "g int, x double")
    q = {r.g: r for r in order.quantiles(df, ["g"], "x", {"q1": 0.25, "med": 0.5}).collect()}
    assert q[0].q1 == 1.75 and q[0].med == 3.0
    assert q[1].n == 2 and q[1].q1 == 5.0
    pos = sorted((r.g, r.i, r.x) for r in order.positions(df, ["g"], "x").collect())
    assert pos == [(0, 1, 1.0), (0, 2, 2.0), (0, 3, 4.0), (0, 4, 9.0), (1, 1, 5.0), (1, 2, 5.0)]


def test_rank_is_independent_of_partitioning(spark):
    df = spark.range(5000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("x"))
    a = order.positions(df, ["g"], "x")
    b = order.positions(df.repartition(13), ["g"], "x")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    chk = a.groupBy("g").agg(F.min("i"), F.max("i"), F.count("*"), F.countDistinct("i")).collect()
    assert all(r[1] == 1 and r[2] == r[3] == r[4] for r in chk)


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, None), (3.0, 5.0, 6.0), (None, 5.0, 7.0)], "a double, b double, c double")
    r = {(x.a, x.b): (x.n, x.r) for x in pairwise_correlations(df, ["a", "b", "c"]).collect()}
    assert r[(0, 1)][1] is None
    assert r[(0, 2)][0] == 2 and math.isclose(r[(0, 2)][1], 1.0)
    assert r[(1, 2)][1] is None


def test_missing_and_cleaning(spark):
    df = spark.createDataFrame([(1, "", 99), (2, "x", None), (3, None, 7)], "id long, s string, v int")
    assert [r.n for r in df.select(row_missing_count(df, ["s", "v"]).alias("n")).orderBy("id").collect()] == [1, 1, 1]
    m = {r.col: r.n_missing for r in missing_counts(df, ["s", "v"]).collect()}
    assert m == {"s": 2, "v": 1}
    assert complete_cases(df).count() == 0
    assert blanks_to_null(df, ["s"]).filter("s IS NULL").count() == 2
    assert sentinels_to_null(df, {"v": [99]}).filter("v IS NULL").count() == 2
    out = [r[0] for r in spark.createDataFrame([(1,), (2,), (5,), (99,), (None,)], "x int")
           .select(recode(F.col("x"), {1: "never", (2, 3): "like", (4, 5): "dislike"})).collect()]
    assert out == ["never", "like", "dislike", None, None]


def test_log_loss_and_clip(spark):
    df = spark.createDataFrame([(1.0, 0.5), (0.0, 0.5), (1.0, None)], "y double, p double")
    assert math.isclose(df.filter("p IS NOT NULL").agg(claims.log_loss(F.col("y"), F.col("p"))).first()[0], math.log(2))
    assert [r[0] for r in df.select(claims.clip(F.col("p")).alias("c")).collect()][2] is None


def test_r_scan_example(spark):
    df = spark.createDataFrame([(1, x, 20) for x in (1, 4, 9, 16)], "genome_id long, location long, length long")
    ranked = order.positions(df, ["genome_id"], "location").join(df.select("genome_id", "length").distinct(), "genome_id")
    got = sorted((r.i, r.spacing) for r in sites._lagged(ranked, [2]).collect())
    assert got == [(1, 8), (2, 12)]


def test_confusion_and_ensemble(spark):
    scored = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0)], "y int, p int")
    cm = {(r.actual, r.predicted): r for r in claims.confusion_matrix(scored, "y", "p").collect()}
    assert cm[(1, 0)].n == 1 and cm[(0, 1)].n == 0 and cm[(1, 1)].class_error == 0.5
    assert cm[(0, 0)].overall_error == 0.25
    a = spark.createDataFrame([(1, 0.2), (2, None)], "ID long, PredictedProb double")
    b = spark.createDataFrame([(1, 0.4), (2, None)], "ID long, PredictedProb double")
    got = {r.ID: r.PredictedProb for r in claims.average_ensemble([a, b], "ID", "PredictedProb").collect()}
    assert math.isclose(got[1], 0.3) and got[2] is None


def test_sample_rows_exact_size(spark):
    df = spark.range(100).withColumnRenamed("id", "ID")
    assert claims.sample_rows(df, "ID", 10, 1).count() == 10
    assert claims.sample_rows(df, "ID", 1000, 1).count() == 100


def test_concentrated_values_spread_over_ranges_and_keep_exact_quantiles(spark):
    import random
    rnd = random.Random(3)
    vals = [rnd.lognormvariate(0, 4) * rnd.choice([-1, 1]) for _ in range(20_000)] + [0.0, 0.0, 1e300]
    df = spark.createDataFrame([(0, v) for v in vals] + [(1, 1.0), (None, 2.0)], "g int, x double")
    got = {r.g: r for r in order.quantiles(df, ["g"], "x", {"q": 0.3}).collect()}
    xs = sorted(vals)
    h = 1 + 0.3 * (len(xs) - 1)
    lo, hi = xs[math.floor(h) - 1], xs[math.ceil(h) - 1]
    assert math.isclose(got[0].q, lo + (h - math.floor(h)) * (hi - lo), rel_tol=1e-12) and got[1].q == 1.0
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would join such small ranges
    try:
        parts = order.range_counts(order.value_counts(df, ["g"], "x"), ["g"], "x").groupBy("part").count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = sorted(p["count"] for p in parts)
    assert len(sizes) == 8 and sizes[-1] <= 2 * sizes[len(sizes) // 2]

def test_student_quantile_approaches_the_normal_one():
    from quarry.functions.distributions import t_ppf
    assert abs(t_ppf(0.975, 1e12) - 1.959963984540) < 1e-9
    assert abs(t_ppf(0.975, 29) - 2.045229642132704) < 1e-9


def test_positions_of_a_value_repeated_very_often(spark):
    from quarry.operators.order import positions
    repeated = spark.range(200_000).select(F.lit(1).alias("g"), F.when(F.col("id") < 3, 1.0).otherwise(2.0).alias("v"))
    got = positions(repeated, ["g"], "v").agg(F.count("*"), F.countDistinct("i"), F.min("i"), F.max("i"),
                                              F.sum(F.when(F.col("v") == 1.0, F.col("i")))).first()
    assert tuple(got) == (200_000, 200_000, 1, 200_000, 6)


def test_long_values_of_odd_column_names(spark):
    df = spark.createDataFrame([(1, "", 2.5, 2**60 + 1), (2, None, None, None)],
                               "k int, `it's` string, `a``b\\c` double, `d.e` long")
    found = sorted(tuple(r) for r in long_values(df, df.columns[1:], ["k"]).filter("k = 1").collect())
    assert found == [(1, "a`b\\c", 2.5, None, False), (1, "d.e", float(2**60), str(2**60 + 1), False),
                     (1, "it's", None, "", True)]
    assert long_values(df, df.columns[1:]).filter("missing").count() == 4
