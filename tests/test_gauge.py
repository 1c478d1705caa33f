import math

import numpy as np
import pytest

from quarry.functions.distributions import t_ppf
from quarry.operators import order
from quarry.plans import gauge
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("fn,sql,key,rel", [
    (gauge.gauge_ols_fit, gauge.GAUGE_OLS_FIT_SQL, 1, 1e-6),
    (gauge.gauge_ols_residuals, gauge.GAUGE_OLS_RESIDUALS_SQL, None, 1e-6),
    (gauge.gauge_residual_summary, gauge.GAUGE_RESIDUAL_SUMMARY_SQL, 1, 1e-6),
    (gauge.gauge_residual_normality, gauge.GAUGE_RESIDUAL_NORMALITY_SQL, 2, 1e-6),
    (gauge.gauge_group_mean_sd, gauge.GAUGE_GROUP_MEAN_SD_SQL, 2, 1e-9),
    (gauge.gauge_group_values, gauge.GAUGE_GROUP_VALUES_SQL, 2, 1e-12),
    (gauge.gauge_calibrate, gauge.GAUGE_CALIBRATE_SQL, 2, 1e-6),
    (gauge.gauge_local_smooth, gauge.GAUGE_LOCAL_SMOOTH_SQL, 2, 1e-6),
])
def test_gauge_match_sql(spark, sf001, fn, sql, key, rel):
    assert_same_rows(fn(spark, sf001).collect(), duck(sf001).execute(sql).fetchall(), key_len=key, rel=rel)


def test_coefficients_against_numpy(spark, sf001):
    con = duck(sf001)
    gid = con.execute("SELECT min(gauge_id) FROM gauge_readings").fetchall()[0][0]
    xy = np.array(con.execute(f"SELECT density, ln(gain) FROM gauge_readings WHERE gauge_id = {gid} "
                              "AND density IS NOT NULL AND gain > 0").fetchall())
    x, y = xy[:, 0], xy[:, 1]
    n = len(x)
    X = np.column_stack([np.ones(n), x])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    s2 = resid @ resid / (n - 2)
    cov = s2 * np.linalg.inv(X.T @ X)
    rows = {r.term: r for r in gauge.gauge_ols_coefficients(spark, sf001).filter(f"gauge_id = {gid}").collect()}
    q = t_ppf(0.975, n - 2)
    for k, term in enumerate(["intercept", "slope"]):
        r = rows[term]
        assert math.isclose(r.estimate, beta[k], rel_tol=1e-9)
        assert math.isclose(r.std_error, math.sqrt(cov[k, k]), rel_tol=1e-9)
        assert math.isclose(r.ci_high - r.estimate, q * math.sqrt(cov[k, k]), rel_tol=1e-9)
        assert 0 <= r.p_value <= 1


def test_intervals_and_coverage(spark, sf001):
    iv = gauge.gauge_predict_intervals(spark, sf001).collect()
    assert iv and all(r.pred_low <= r.conf_low <= r.fitted <= r.conf_high <= r.pred_high for r in iv)
    cov = gauge.gauge_holdout_coverage(spark, sf001).collect()
    assert {r.held_out for r in cov} == {0.002, 0.506}
    assert all((r.conf_low <= r.held_out <= r.conf_high) == r.covered for r in cov)


@pytest.mark.parametrize("run", [3, 65_536])
def test_rank_spans_against_sorted_lists(spark, monkeypatch, run):
    monkeypatch.setattr(order, "RANK_RUN", run)
    groups = {1: [5.0] * 9 + [1.0, 2.0, 2.0, 7.5], 2: [3.0], 3: [float(i * i % 17) for i in range(40)], 4: [4.0, 4.0]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in [*values, None]], "g int, v double")
    expected = set()
    for g, values in groups.items():
        values, q = sorted(values), math.floor(0.75 * len(values))
        expected |= {(g, low, values[at + q - 1]) for low in values if q and (at := values.index(low)) + q <= len(values)}
    found = [tuple(r) for r in order.rank_spans(rows, "g", "v", 0.75).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
