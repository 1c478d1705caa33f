"""Tests of jobs that look for differences: clusters of sites, word use, confounders, classes and runs."""

import datetime
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.distributions import binomial_sf, chi2_sf
from quarry.plans import births, claims, posts, sites, stations, survey
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("fn,sql,key", [
    (births.births_adjusted_difference, births.BIRTHS_ADJUSTED_DIFFERENCE_SQL, 1),
    (claims.claims_category_correspondence, claims.CLAIMS_CATEGORY_CORRESPONDENCE_SQL, 2),
    (claims.claims_target_distributions, claims.CLAIMS_TARGET_DISTRIBUTIONS_SQL, 3),
])
def test_comparisons_match_sql(spark, sf001, fn, sql, key):
    assert_same_rows(fn(spark, sf001).collect(), duck(sf001).execute(sql).fetchall(), key_len=key)


def test_adjusted_difference_by_hand(spark, tmp_path):
    # inc, smoke, wt: stratum 1 differs by -10 (3 births), stratum 2 by -4 (2 births), stratum 3 has smokers only.
    rows = [(1, 0, 120), (1, 0, 130), (1, 1, 115), (2, 0, 110), (2, 1, 106), (3, 1, 50), (None, 1, 60), (4, 2, 90)]
    columns = ["id", *births.MEASURED, "smoke", "pluralty", "outcome", "date"]
    data = [tuple({"id": i, "inc": a, "smoke": s, "wt": w}.get(c) for c in columns) for i, (a, s, w) in enumerate(rows)]
    spark.createDataFrame(data, ", ".join(f"{c} int" for c in columns)).write.parquet(str(tmp_path / "births.parquet"))
    got = {r.confounder: r for r in births.births_adjusted_difference(spark, str(tmp_path)).collect()}
    assert (got["inc"].n_strata, got["inc"].n_births) == (2, 5)
    assert math.isclose(got["inc"].adjusted_diff, (3 * -10 + 2 * -4) / 5)
    assert math.isclose(got["inc"].crude_diff, (115 + 106) / 2 - 120)
    assert tuple(got["all"])[1:] == (0, 0, None, None) and len(got) == 4


def test_binomial_tails_keep_their_precision():
    for n, p, ks in ((400, Fraction(1, 200), (0, 1, 2, 5, 40, 150, 400)), (90, Fraction(1, 3), (10, 30, 31, 90)), (7, Fraction(1), (7,))):
        for k in ks:
            exact = sum(math.comb(n, j) * p ** j * (1 - p) ** (n - j) for j in range(k, n + 1))
            if exact > Fraction(1, 10 ** 300):
                assert math.isclose(binomial_sf(k, n, float(p)), float(exact), rel_tol=1e-9), (n, k)


def test_significant_clusters(spark, sf001):
    intervals = defaultdict(list)
    for r in sites.site_interval_counts(spark, sf001).collect():
        intervals[r.genome_id].append(r)
    rows = {(r.genome_id, r.bin): r for r in sites.site_significant_clusters(spark, sf001).collect()}
    assert len(rows) == sum(i.n > 0 for own in intervals.values() for i in own)
    for g, own in intervals.items():
        total, length = sum(i.n for i in own), max(i.high for i in own)
        for i in own:
            if i.n:
                r, q = rows[g, i.bin], (i.high - i.low + (i.bin == 1)) / length
                assert math.isclose(r.expected, total * q, rel_tol=1e-12)
                assert math.isclose(r.p_value, binomial_sf(i.n, total, q), rel_tol=1e-9)
                assert r.significant == (min(1, len(own) * r.p_value) < 0.05) and (not r.significant or r.n > r.expected)


def test_a_dense_interval_is_significant(spark, tmp_path):
    spark.createDataFrame([(1, "made up", 41_000)], "genome_id long, name string, length long").write.parquet(str(tmp_path / "genomes.parquet"))
    places = [(1, x, 5) for x in [*range(4002, 4022), *range(9000, 41_001, 4000)] for _ in range(2)]
    spark.createDataFrame(places, "genome_id long, location long, motif_len int").write.parquet(str(tmp_path / "sites.parquet"))
    rows = sites.site_significant_clusters(spark, str(tmp_path)).collect()
    assert [r.bin for r in rows if r.significant] == [2] and sum(r.n for r in rows) == 29


def test_scan_significance(spark, tmp_path):
    # Six sites have one run of five gaps: the chance of a span of at most s is known.
    length, spans = 60, {1: 30, 2: 45, 3: 59}
    spark.createDataFrame([(g, "made up", length) for g in spans], "genome_id long, name string, length long") \
        .write.parquet(str(tmp_path / "genomes.parquet"))
    places = [(g, x, 5) for g, s in spans.items() for x in (1, 2, 3, 4, 5, 1 + s, 2)]
    spark.createDataFrame(places, "genome_id long, location long, motif_len int").write.parquet(str(tmp_path / "sites.parquet"))
    got = {r.genome_id: r for r in sites.site_scan_significance(spark, str(tmp_path)).collect()}
    for g, s in spans.items():
        p = sum((length - d) * math.comb(d - 1, 4) for d in range(5, s + 1)) / math.comb(length, 6)
        assert abs(got[g].p_value - p) <= 4 * math.sqrt(p * (1 - p) / 1000) + 0.002
        assert (got[g].n_sites, got[g].min_scan, got[g].min_scan_start) == (6, s, 1)


def post_words(spark, data_dir):
    words = defaultdict(set)
    for r in posts.post_tokens(spark, data_dir).collect():
        words[r.line_id].add(r.token)
    return words


def test_groups_of_unmapped_users_against_plain_version(spark, sf001):
    words, mapping = post_words(spark, sf001), dict(duck(sf001).execute("SELECT user_id, group_id FROM user_groups").fetchall())
    users, n_posts, counts = defaultdict(Counter), Counter(), defaultdict(Counter)
    all_posts = posts.posts_ingest(spark, sf001).select("line_id", "user_id").collect()
    for r in all_posts:
        n_posts[mapping.get(r.user_id, r.user_id)] += 1
        (counts[mapping[r.user_id]] if r.user_id in mapping else users[r.user_id]).update(words[r.line_id])
    vocabulary, total = set().union(*counts.values()), sum(n_posts[g] for g in counts)
    got = {r.user_id: r for r in posts.unmapped_user_groups(spark, sf001).collect()}
    assert got.keys() == {r.user_id for r in all_posts} - mapping.keys() and got
    for u, r in got.items():
        score = sorted((-math.log(n_posts[g] / total) - sum(
            k * math.log((c[t] + 1) / (c.total() + len(vocabulary))) for t, k in users[u].items() if t in vocabulary), g)
            for g, c in counts.items())
        assert r.n_posts == n_posts[u] and math.isclose(r.margin, score[1][0] - score[0][0], abs_tol=1e-6)
        assert r.group_id == score[0][1] or r.margin < 1e-6


def made_up_posts(spark, path, rows, groups):
    value = '{{"id_str":"{0}","user":{{"id_str":"{1}"}},"text":"{2}","created_at":"{3}T10:00:00Z"}}'
    lines = [(i, "f", datetime.datetime(2026, 3, 1), value.format(i, *r)) for i, r in enumerate(rows)]
    spark.createDataFrame(lines, "line_id long, file_name string, ingested_at timestamp, value string") \
        .write.parquet(f"{path}/post_lines.parquet")
    spark.createDataFrame(groups, "user_id string, group_id int").write.parquet(f"{path}/user_groups.parquet")


def test_equal_scores_go_to_the_lowest_group(spark, tmp_path):
    day = "2026-03-01"
    made_up_posts(spark, tmp_path / "a", [("m1", "red sky", day), ("m2", "sky blue", day), ("u", "sky", day), ("w", "blue new", day),
                                          ("q", "", day)], [("m1", 4), ("m2", 2), ("idle", 0)])
    got = {r.user_id: (r.group_id, r.margin == 0) for r in posts.unmapped_user_groups(spark, str(tmp_path / "a")).collect()}
    assert got == {"u": (2, True), "w": (2, False), "q": (2, True)}
    made_up_posts(spark, tmp_path / "b", [("u", "sky", day)], [("idle", 0)])
    assert posts.unmapped_user_groups(spark, str(tmp_path / "b")).collect() == []
    made_up_posts(spark, tmp_path / "c", [("u", "sky", day), ("m", "x", day)], [("m", 5)])
    assert [tuple(r) for r in posts.unmapped_user_groups(spark, str(tmp_path / "c")).collect()] == [("u", 1, 5, None)]


def test_groups_of_users_with_odd_map_rows(spark, tmp_path):
    # Made-up posts: one user is mapped twice, one to two groups, one to no group; repeated posts count once.
    rows = [("a", "red sky red", "2026-03-01"), ("b", "sky blue", "2026-03-01"), ("n", "red", "2026-03-01"), ("u", "sky new", "2026-03-02"),
            ("u", "Sky blue", "2026-03-01"), ("e", "", "2026-03-01")]
    made_up_posts(spark, tmp_path, rows, [("a", 1), ("a", 1), ("b", 1), ("b", 2), ("n", None)])
    lines = spark.read.parquet(f"{tmp_path}/post_lines.parquet")
    lines.withColumn("line_id", F.col("line_id") + 100).write.mode("append").parquet(f"{tmp_path}/post_lines.parquet")
    found = posts.unmapped_user_groups(spark, str(tmp_path))
    groups = {1: (2, Counter(red=1, sky=2, blue=1)), 2: (1, Counter(sky=1, blue=1))}
    for user, n, words in (("n", 1, ["red"]), ("u", 2, ["sky", "sky", "blue"]), ("e", 1, [])):
        score = {g: math.log(p / 3) + sum(math.log((c[t] + 1) / (c.total() + 3)) for t in words) for g, (p, c) in groups.items()}
        row, = found.filter(F.col("user_id") == user).collect()
        assert (row.n_posts, row.group_id) == (n, max(score, key=score.get))
        assert math.isclose(row.margin, abs(score[1] - score[2]), abs_tol=1e-8)
    assert found.count() == 3


def test_tokens_of_unmapped_users_are_added_up_before_the_shuffle(spark, tmp_path):
    made_up_posts(spark, tmp_path, [("m", "sky", "2026-03-01"), ("u", "sky", "2026-03-01")], [("m", 4)])
    plan = posts.unmapped_user_groups(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    sent = re.findall(r"Exchange hashpartitioning\(user_id#\d+, group_id#[^\n]*\n[^\n]*", plan)
    assert len(sent) == 1 and "partial_sum" in sent[0]


def test_trending_tokens_against_plain_version(spark, sf001):
    words = post_words(spark, sf001)
    totals, held, overall = Counter(), defaultdict(Counter), Counter()
    days = posts.posts_ingest(spark, sf001).select("line_id", F.date_format("created_at", "yyyy-MM-dd").alias("d")).collect()
    for r in days:
        overall.update(words[r.line_id])
        if r.d:
            day = datetime.date.fromisoformat(r.d)
            totals[day] += 1
            held[day].update(words[r.line_id])
    expected = []
    for day, n_all in totals.items():
        week = [day - datetime.timedelta(k) for k in range(1, 8)]
        b_all = sum(totals[d] for d in week)
        rising = []
        for t, n in held[day].items():
            b = sum(held[d][t] for d in week if d in held)
            if overall[t] >= 100 and b_all and n * b_all > b * n_all:
                p = (n + b) / (n_all + b_all)
                rising.append((-(n / n_all - b / b_all) / math.sqrt(p * (1 - p) * (1 / n_all + 1 / b_all)), t, n, b))
        expected += [(day, i, t, n, b, -s) for i, (s, t, n, b) in enumerate(sorted(rising)[:10], 1)]
    assert expected
    assert_same_rows(posts.posts_trending_tokens(spark, sf001).collect(), expected, key_len=2)


def test_liking_factors_against_plain_version(spark, sf001):
    answers = [r.asDict() for r in survey.survey_parse(spark, sf001).collect()]
    groups = {1: "never", 2: "like", 3: "like", 4: "dislike", 5: "dislike"}
    got = {r.factor: r for r in survey.survey_liking_factors(spark, sf001).collect()}
    assert got.keys() == set(survey.COLUMNS[2:])
    for factor, r in got.items():
        pairs = [(groups[a["like"]], a[factor]) for a in answers if a["like"] in groups and a[factor] not in (None, 99)]
        cells, rows, cols = Counter(pairs), Counter(p[0] for p in pairs), Counter(p[1] for p in pairs)
        chi2 = sum((cells[g, v] - rows[g] * cols[v] / len(pairs)) ** 2 / (rows[g] * cols[v] / len(pairs)) for g in rows for v in cols)
        df = (len(rows) - 1) * (len(cols) - 1)
        assert (r.n, r.n_values, r.df) == (len(pairs), len(cols), df)
        assert math.isclose(r.chi2, chi2, rel_tol=1e-9) and math.isclose(r.p_value, chi2_sf(chi2, df), rel_tol=1e-7)
        assert math.isclose(r.cramers_v, math.sqrt(chi2 / len(pairs) / min(len(rows) - 1, len(cols) - 1)), rel_tol=1e-9)


def test_run_agreement(spark, sf001):
    rows = stations.station_run_agreement(spark, sf001, runs=6).orderBy("runs").collect()
    assert [r.runs for r in rows] == list(range(1, 7)) and rows[0].n_groups <= 5
    assert all(a.n_groups <= b.n_groups and a.entropy <= b.entropy for a, b in zip(rows, rows[1:]))
    assert all(0 <= r.entropy <= math.log2(r.n_groups) + 1e-12 for r in rows)
    best = stations.station_kmeans_best_run(spark, sf001, runs=6).first().cost
    assert np.isclose(min(r.cost for r in rows), best, rtol=1e-9)
