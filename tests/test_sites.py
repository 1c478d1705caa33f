import math

import numpy as np
import pytest

from quarry.functions.distributions import chi2_sf
from quarry.plans import sites
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("fn,sql,key", [
    (sites.site_lag_spacings, sites.SITE_LAG_SPACINGS_SQL, 3),
    (sites.site_r_scan, sites.SITE_R_SCAN_SQL, 2),
    (sites.site_interval_counts, sites.SITE_INTERVAL_COUNTS_SQL, 2),
    (sites.site_count_distribution, sites.SITE_COUNT_DISTRIBUTION_SQL, 2),
    (sites.site_hotspots, sites.SITE_HOTSPOTS_SQL, 2),
    (sites.site_spacing_trend, sites.SITE_SPACING_TREND_SQL, 2),
])
def test_sites_match_sql(spark, sf001, fn, sql, key):
    assert_same_rows(fn(spark, sf001).collect(), duck(sf001).execute(sql).fetchall(), key_len=key)


def _genome_positions(sf001):
    con = duck(sf001)
    rows = con.execute(
        "SELECT DISTINCT s.genome_id, s.location, g.length FROM sites s JOIN genomes g USING (genome_id) "
        "WHERE s.location BETWEEN 1 AND g.length").fetchall()
    out = {}
    for g, loc, length in rows:
        out.setdefault(g, (length, []))[1].append(loc)
    return {g: (length, np.sort(np.array(x))) for g, (length, x) in out.items()}


def test_gof_tests_brute_force(spark, sf001):
    data = _genome_positions(sf001)
    uni = sites.site_gof_uniform(spark, sf001).collect()
    expo = sites.site_gof_exponential(spark, sf001).collect()
    gam = sites.site_gof_gamma(spark, sf001).collect()
    for g, (length, x) in data.items():
        n = len(x)
        if n < 10:
            continue
        edges = [0] + [round(b * length / 10) for b in range(1, 11)]
        obs = [int(((x > edges[b - 1]) & (x <= edges[b])).sum()) for b in range(1, 11)]
        chi2 = sum((o - n / 10) ** 2 / (n / 10) for o in obs)
        mine = sorted((r for r in uni if r.genome_id == g), key=lambda r: r.cls)
        assert [r.observed for r in mine] == obs
        assert math.isclose(mine[0].chi2, chi2, rel_tol=1e-9)
        assert math.isclose(mine[0].p_value, chi2_sf(chi2, 9), rel_tol=1e-9)
        m = length / (n - 1)
        for rows, lag, bounds, cdf in (
                (expo, 1, sites.EXPONENTIAL_BOUNDS, lambda v: 1 - math.exp(-v / m)),
                (gam, 2, sites.GAMMA_BOUNDS, lambda v: 1 - math.exp(-v / m) * (1 + v / m))):
            sp = x[lag:] - x[:-lag]
            cuts = [0.0] + [b * m for b in bounds] + [math.inf]
            o = [int(((sp > cuts[c]) if c else (sp >= 0)).__and__(sp <= cuts[c + 1]).sum()) for c in range(len(cuts) - 1)]
            e = [(n - lag) * ((cdf(cuts[c + 1]) if c + 1 < len(cuts) - 1 else 1.0) - (cdf(cuts[c]) if c else 0.0))
                 for c in range(len(cuts) - 1)]
            mine = sorted((r for r in rows if r.genome_id == g), key=lambda r: r.cls)
            assert [r.observed for r in mine] == o
            assert all(math.isclose(r.expected, ee, rel_tol=1e-9) for r, ee in zip(mine, e))


def test_poisson_and_scan(spark, sf001):
    iv = sites.site_interval_counts(spark, sf001).collect()
    po = sites.site_gof_poisson(spark, sf001).collect()
    by = {}
    for r in iv:
        by.setdefault(r.genome_id, []).append(r.n)
    for g, counts in by.items():
        rows = sorted((r for r in po if r.genome_id == g), key=lambda r: r.cls)
        if len(counts) < 7:
            assert not rows
            continue
        lam = sum(counts) / len(counts)
        pmf = [math.exp(-lam) * lam ** k / math.factorial(k) for k in range(8)]
        exp = [len(counts) * sum(pmf[:3])] + [len(counts) * pmf[k] for k in range(3, 8)] + [len(counts) * (1 - sum(pmf))]
        obs = [sum(c <= 2 for c in counts)] + [sum(c == k for c in counts) for k in range(3, 8)] + [sum(c >= 8 for c in counts)]
        assert [r.observed for r in rows] == obs
        assert all(math.isclose(r.expected, e, rel_tol=1e-9) for r, e in zip(rows, exp))
    data = _genome_positions(sf001)
    scan = {r.genome_id: r for r in sites.site_cluster_scan(spark, sf001).collect()}
    for g, (length, x) in data.items():
        if len(x) < 6:
            assert g not in scan
            continue
        spans = x[5:] - x[:-5]
        assert scan[g].min_scan == spans.min() and scan[g].min_scan_start == x[int(np.argmin(spans))]
        assert scan[g].max_count == max(by[g])


def test_interval_edges_example(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(229354,)], "length long")
    assert df.select(sites._bins_of(F.col("length"), 4000)).first()[0] == 57
    locs = spark.createDataFrame([(1, 229354), (224001, 229354), (224002, 229354), (229354, 229354)], "location long, length long")
    assert [r[0] for r in locs.select(sites._bin_of(F.col("location"), F.col("length"), 4000)).collect()] == [1, 56, 57, 57]
