"""Every job that writes a table: the written rows are read back and compared with the job's result."""

from pyspark.sql import functions as F

from quarry.plans import births, claims, claims_models, gauge, posts, sites, stations


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_tables_equal_their_jobs(spark, sf001, tmp_path):
    for write, job in ((births.write_clean_births, births.births_clean),
                       (claims.write_exploration, claims.claims_exploration),
                       (sites.write_interval_counts, sites.site_interval_counts)):
        out = str(tmp_path / write.__name__)
        write(spark, sf001, out)
        expected = job(spark, sf001)
        assert _rows(spark.read.parquet(out).select(*expected.columns)) == _rows(expected)


def test_written_posts_and_quarantine(spark, sf001, tmp_path):
    good, bad = str(tmp_path / "posts"), str(tmp_path / "quarantine")
    posts.write_posts(spark, sf001, good, bad)
    expected = posts.posts_ingest(spark, sf001)
    assert _rows(spark.read.parquet(good).select(*expected.columns)) == _rows(expected)
    assert spark.read.parquet(bad).count() == posts.posts_quarantine(spark, sf001).count() > 0


def test_written_claims_have_no_gaps(spark, sf001, tmp_path):
    claims.write_imputed(spark, sf001, str(tmp_path / "imputed"))
    got, raw = spark.read.parquet(str(tmp_path / "imputed")), claims.train_table(spark, sf001)
    assert got.count() == raw.count()
    assert got.where(" or ".join(f"{c} is null" for c in claims.feature_columns(raw))).count() == 0


def test_written_calibration_fits(spark, sf001, tmp_path):
    gauge.write_calibration_fits(spark, sf001, str(tmp_path / "fits"))
    fits = spark.read.parquet(str(tmp_path / "fits"))
    assert 0 < fits.count() == fits.select("gauge_id").distinct().count()


def test_submission_file_has_the_exact_header(spark, tmp_path):
    made_up = spark.createDataFrame([(3, 0.25), (7, 0.5)], "ID long, PredictedProb double")
    claims_models.write_submission(made_up.coalesce(1), str(tmp_path / "submission"))
    lines = [r.value for r in spark.read.text(str(tmp_path / "submission")).collect()]
    assert lines == ["ID,PredictedProb", "3,0.25", "7,0.5"]


def test_kmeans_runs_and_stability(spark, sf001, tmp_path):
    out = str(tmp_path / "kmeans")
    best = stations.station_kmeans_best_run(spark, sf001, out, runs=4, k=3)
    runs = spark.read.parquet(f"{out}/runs")
    assert runs.count() == 12
    assert best.first()["cost"] == runs.agg(F.min("cost")).first()[0]
    assert best.agg(F.sum("n_points")).first()[0] == stations.station_vectors(spark, sf001).count()
    entropy = [r.entropy for r in spark.read.parquet(f"{out}/stability").orderBy("i").collect()]
    assert len(entropy) == 4 and all(a <= b + 1e-9 for a, b in zip(entropy, entropy[1:]))
    assert spark.read.parquet(f"{out}/quarantine").count() == stations.station_quarantine(spark, sf001).count()
