import os
import tempfile

from quarry.__main__ import jobs, main


def test_catalogue_lists_jobs():
    names = jobs()
    assert {"book_top_ngrams", "posts_ingest", "site_hotspots", "stream_posts_ingest"} <= set(names)
    assert "write_posts" not in names


def test_run_writes_parquet(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "hotspots")
    assert main(["run", "site_interval_counts", sf001, out]) == 0
    assert spark.read.parquet(out).count() > 0
