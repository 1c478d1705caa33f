import math

import pytest
from pyspark.sql import functions as F

from quarry.plans import births
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("fn,sql,key", [
    (births.births_clean, births.BIRTHS_CLEAN_SQL, None),
    (births.births_shape_moments, births.BIRTHS_SHAPE_MOMENTS_SQL, 1),
    (births.births_weight_bands, births.BIRTHS_WEIGHT_BANDS_SQL, 2),
    (births.births_histogram, births.BIRTHS_HISTOGRAM_SQL, 2),
    (births.births_box_stats, births.BIRTHS_BOX_STATS_SQL, 1),
    (births.births_quadrant_counts, births.BIRTHS_QUADRANT_COUNTS_SQL, 3),
    (births.births_missing_profile, births.BIRTHS_MISSING_PROFILE_SQL, 1),
])
def test_births_match_sql(spark, sf001, fn, sql, key):
    assert_same_rows(fn(spark, sf001).collect(), duck(sf001).execute(sql).fetchall(), key_len=key)


def test_box_stats_hinges_example(spark):
    from quarry.operators.order import value_counts
    df = spark.createDataFrame([(0, v) for v in (1, 2, 4, 9)], "g int, x int")
    row = births.box_stats_from_counts(value_counts(df, ["g"], "x"), ["g"], "x").first()
    assert (row.lower_hinge, row.median, row.upper_hinge) == (1.5, 3.0, 6.5)


def test_smoking_tests_statistics(spark, sf001):
    rows = {r.col: r for r in births.births_smoking_tests(spark, sf001).collect()}
    assert len(rows) == 15
    con = duck(sf001)
    n1, n0, m1, m0, v1, v0 = con.execute(
        f"SELECT count(wt) FILTER (smoke=1), count(wt) FILTER (smoke=0), avg(wt) FILTER (smoke=1),"
        f" avg(wt) FILTER (smoke=0), var_samp(wt) FILTER (smoke=1), var_samp(wt) FILTER (smoke=0)"
        f" FROM ({births.BIRTHS_CLEAN_SQL})").fetchall()[0]
    r = rows["wt"]
    se = math.sqrt(v1 / n1 + v0 / n0)
    assert (r.n_smoker, r.n_never) == (n1, n0)
    assert math.isclose(r.t, (m1 - m0) / se, rel_tol=1e-9)
    assert 0 <= r.p_value <= 1 and r.ci_low < m1 - m0 < r.ci_high


def test_qq_normal_positions(spark, sf001):
    qq = births.births_qq_normal(spark, sf001)
    n = births.births_shape_moments(spark, sf001).select("smoke", "n")
    chk = qq.groupBy("smoke").agg(F.count("*").alias("k"), F.max("i").alias("m")).join(n, "smoke").collect()
    assert all(r.k == r.n == r.m for r in chk)
    mid = qq.filter("abs(theoretical) < 1e-12").count()
    assert mid <= 4
    from statistics import NormalDist
    sample = spark.createDataFrame([(p,) for p in (0.001, 0.02, 0.3, 0.5, 0.77, 0.999)], "p double")
    from quarry.functions.distributions import norm_ppf
    for p, q in sample.select("p", norm_ppf(F.col("p"))).collect():
        assert math.isclose(q, NormalDist().inv_cdf(p), rel_tol=1e-12, abs_tol=1e-12)


def test_resample_reproducible_and_centred(spark, sf001):
    a = births.births_resample_group_stats(spark, sf001, seed=3)
    rows = a.collect()
    assert sorted(tuple(r) for r in rows) == sorted(tuple(r) for r in births.births_resample_group_stats(spark, sf001, seed=3).collect())
    stats = {r.smoke: r for r in births.births_shape_moments(spark, sf001).collect()}
    for g in stats:
        tr = [r for r in rows if r.smoke == g]
        assert len(tr) == 70 and all(r.size == math.floor(0.9 * stats[g].n) for r in tr)
        avg = sum(r.mean for r in tr) / 70
        assert abs(avg - stats[g].mean) <= 4 * stats[g].sd / math.sqrt(tr[0].size * 70)
