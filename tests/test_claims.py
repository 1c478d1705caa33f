import math

import pytest
from pyspark.sql import functions as F

from quarry.plans import claims
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("name,key,rel", [
    ("claims_distinct_counts", 1, 1e-9),
    ("claims_missing_profile", 1, 1e-9),
    ("claims_missing_by_class", 2, 1e-9),
    ("claims_missing_map", 2, 1e-9),
    ("claims_numeric_summary", 1, 1e-9),
    ("claims_frequency_table", 2, 1e-9),
    ("claims_correlation_matrix", 2, 1e-6),
    ("claims_complete_cases", 1, 1e-9),
    ("claims_row_null_count", 1, 1e-9),
    ("claims_log_loss", None, 1e-9),
    ("claims_confusion_matrix", 2, 1e-9),
    ("claims_average_ensemble", 1, 1e-9),
    ("claims_ordinal_encode", 2, 1e-9),
    ("claims_one_hot_encode", 2, 1e-9),
    ("claims_l2_scale", 3, 1e-9),
    ("claims_impute_median_mode", 1, 1e-9),
])
def test_claims_match_sql(spark, sf001, name, key, rel):
    fn = getattr(claims, name)
    sql = getattr(claims, name.upper() + "_SQL")
    assert_same_rows(fn(spark, sf001).collect(), duck(sf001).execute(sql).fetchall(), key_len=key, rel=rel)


def test_extremes_and_exploration(spark, sf001):
    m = claims.claims_correlation_matrix(spark, sf001).collect()
    ex = {r.col: r for r in claims.claims_correlation_extremes(spark, sf001).collect()}
    for col, row in ex.items():
        rs = [(r.r, int(r.col_b[1:] if r.col_a == col else r.col_a[1:]))
              for r in m if col in (r.col_a, r.col_b) and r.r is not None]
        if not rs:
            assert row.min_r is None
            continue
        lo = min(rs, key=lambda t: (t[0], t[1]))
        hi = min(rs, key=lambda t: (-t[0], t[1]))
        assert math.isclose(row.min_r, lo[0]) and row.min_with == f"v{lo[1]}"
        assert math.isclose(row.max_r, hi[0]) and row.max_with == f"v{hi[1]}"
    prof = {(r.tbl, r.col): r for r in claims.claims_exploration(spark, sf001).collect()}
    con = duck(sf001)
    n, miss, dist = con.execute("SELECT count(*), count(*) FILTER (WHERE v22 IS NULL OR v22 = ''), "
                                "count(DISTINCT v22) FILTER (WHERE v22 <> '') FROM claims_test").fetchall()[0]
    r = prof[("claims_test", "v22")]
    assert (r.n_rows, r.n_missing, r.n_distinct) == (n, miss, dist + (1 if miss else 0)) and r.kind == "string"
    lo, mean = con.execute("SELECT min(v50), avg(v50) FROM claims_train").fetchall()[0]
    r = prof[("claims_train", "v50")]
    assert math.isclose(r.min, lo) and math.isclose(r.mean, mean) and r.kind == "numeric"
    shape = {r.tbl: r for r in claims.claims_table_shape(spark, sf001).collect()}
    assert shape["claims_train"].n_columns == 133 and shape["claims_train"].n_string == 19
    assert shape["claims_test"].n_numeric == 113


def test_sample_and_approx_quantiles(spark, sf001):
    a = {r.ID for r in claims.claims_sample_rows(spark, sf001, n=50, seed=1).collect()}
    df = claims.train_table(spark, sf001).select("ID").repartition(7)
    b = {r.ID for r in claims.sample_rows(df, "ID", 50, 1).collect()}
    c = {r.ID for r in claims.claims_sample_rows(spark, sf001, n=50, seed=2).collect()}
    assert a == b and len(a) == 50 and a != c
    exact = {r.col: r for r in claims.claims_numeric_summary(spark, sf001).collect()}
    con = duck(sf001)
    for r in claims.approx_claims_quantiles(spark, sf001).collect():
        assert r.n == exact[r.col].n
        if r.n == 0:
            continue
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            below, le = con.execute(f"SELECT count(*) FILTER (WHERE {r.col} < ?), count(*) FILTER (WHERE {r.col} <= ?) "
                                    f"FROM claims_train", [v, v]).fetchall()[0]
            target = math.ceil(p * r.n)
            assert below + 1 - 0.01 * r.n - 1 <= target <= le + 0.01 * r.n + 1
