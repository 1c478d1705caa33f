"""Plan shape checks: the physical plans keep the properties the jobs rely on at scale."""

from quarry.plans import books, births, claims, posts, sites


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_ngrams_limit_before_shuffle(spark, sf001):
    plan = _plan(books.book_top_ngrams(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_post_lines_parsed_once(spark, sf001):
    plan = posts.posts_ingest(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_no_python_or_cartesian_on_row_level_jobs(spark, sf001):
    for df in (sites.site_lag_spacings(spark, sf001), births.births_box_stats(spark, sf001),
               claims.claims_missing_map(spark, sf001), posts.frequent_tokens(spark, sf001)):
        plan = _plan(df)
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, bad


def test_scan_prunes_columns(spark, sf001):
    plan = _plan(posts.posts_per_group(spark, sf001))
    assert "ingested_at" not in plan
