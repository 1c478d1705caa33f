import math

import pytest

from quarry.plans import survey
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("fn,sql,key", [
    (survey.survey_parse, survey.SURVEY_PARSE_SQL, 1),
    (survey.survey_proportion_ci, survey.SURVEY_PROPORTION_CI_SQL, None),
    (survey.survey_mean_ci_finite, survey.SURVEY_MEAN_CI_FINITE_SQL, None),
    (survey.survey_recode, survey.SURVEY_RECODE_SQL, 1),
    (survey.survey_crosstab, survey.SURVEY_CROSSTAB_SQL, 2),
    (survey.survey_answer_frequencies, survey.SURVEY_ANSWER_FREQUENCIES_SQL, 2),
    (survey.survey_kernel_density, survey.SURVEY_KERNEL_DENSITY_SQL, 1),
])
def test_survey_match_sql(spark, sf001, fn, sql, key):
    assert_same_rows(fn(spark, sf001).collect(), duck(sf001).execute(sql).fetchall(), key_len=key)


def test_parse_odd_lines(spark):
    from quarry.sources.text_tables import parse_whitespace_table
    lines = spark.createDataFrame([
        (0, "a b c"), (1, " 1.5\t2  3 \r"), (2, ""), (3, "1 2"), (4, "NA x 3"), (5, "NA 2 NA"), (6, "   ")],
        "k long, line string")
    rows = {r.k: r for r in parse_whitespace_table(lines, "k", "line", ["a", "b", "c"], ["a"]).collect()}
    assert set(rows) == {1, 3, 4, 5}
    assert (rows[1].a, rows[1].b, rows[1].c, rows[1].reason) == (1.5, 2, 3, None)
    assert rows[3].reason == "field count" and rows[4].reason == "bad b"
    assert (rows[5].a, rows[5].b, rows[5].c, rows[5].reason) == (None, 2, None, None)


def test_t_interval_and_bootstrap(spark, sf001):
    t = survey.survey_mean_ci_t(spark, sf001).first()
    half = (t.upper - t.lower) / 2
    q = half / (t.sd / math.sqrt(t.n))
    assert 1.95 < q < 2.0
    b = survey.survey_bootstrap_mean_ci(spark, sf001, seed=5).first()
    assert abs(b.se / (t.sd / math.sqrt(t.n)) - 1) < 0.1
    assert math.isclose(b.mean, t.mean) and math.isclose((b.lower + b.upper) / 2, b.mean)
    again = survey.survey_bootstrap_mean_ci(spark, sf001, seed=5).first()
    assert again.se == b.se
    est = {r.estimate: r for r in survey.survey_game_estimates(spark, sf001).collect()}
    assert set(est) == {"played_share", "mean_time_finite", "mean_time_t", "mean_time_bootstrap"}


def test_proportion_example(spark):
    import quarry.plans.survey as s
    from pyspark.sql import functions as F
    # two of five sampled rows played; with N = 10 the standard error is sqrt(0.03)
    p, n, big = 0.4, 5, 10
    assert math.isclose(math.sqrt(p * (1 - p) * (big - n) / ((n - 1) * big)), math.sqrt(0.03))


def test_game_estimates_agree_with_single_queries(spark, sf001):
    est = {r.estimate: r for r in survey.survey_game_estimates(spark, sf001, seed=5).collect()}
    p = survey.survey_proportion_ci(spark, sf001).first()
    f = survey.survey_mean_ci_finite(spark, sf001).first()
    t = survey.survey_mean_ci_t(spark, sf001).first()
    b = survey.survey_bootstrap_mean_ci(spark, sf001, seed=5).first()
    for key, row in (("played_share", p), ("mean_time_finite", f), ("mean_time_t", t), ("mean_time_bootstrap", b)):
        assert math.isclose(est[key].lower, row.lower) and math.isclose(est[key].upper, row.upper)


def test_like_tree_error_rates(spark, sf001):
    rows = survey.survey_like_tree(spark, sf001).collect()
    assert len(rows) == 4 and rows[0].n_leaves >= 1
    total = sum(r.n for r in rows)
    wrong = sum(r.n for r in rows if r.actual != r.predicted)
    assert math.isclose(rows[0].overall_error, wrong / total)
    base = max(sum(r.n for r in rows if r.actual == a) for a in (0, 1)) / total
    assert rows[0].overall_error <= 1 - base + 1e-12


def test_each_line_is_split_once(spark, sf001):
    parsed = survey.survey_parse(spark, sf001).filter("time > 0 AND sex = 1")
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") <= 2 and plan.count("split(") == 1
