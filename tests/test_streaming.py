import os
import tempfile

from pyspark.sql import functions as F

from quarry.plans import posts
from quarry.sources.tables import read_table
from quarry.streaming import posts_stream as ps


def _split_source(spark, sf001, folder, parts):
    """Write post_lines as several files, one per slice of arrival order."""
    lines = read_table(spark, sf001, "post_lines")
    ranked = lines.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("ingested_at", "line_id")))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part{p}")
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_ingest_stream_resumes_and_matches_batch(spark, sf001):
    base = tempfile.mkdtemp(prefix="stream-")
    staged = os.path.join(base, "staged")
    src_dir = os.path.join(base, "incoming")
    os.makedirs(src_dir)
    parts = _split_source(spark, sf001, staged, 3)

    def deliver(i):
        for name in os.listdir(parts[i]):
            if name.endswith(".parquet"):
                os.link(os.path.join(parts[i], name), os.path.join(src_dir, f"p{i}-{name}"))

    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    deliver(0)
    ps.start_posts_ingest(ps.read_post_line_stream(spark, src_dir, max_files_per_trigger=1), out, ckpt).awaitTermination()
    first = ps.read_ingested_posts(spark, out).count()
    deliver(1)
    deliver(2)
    # a restarted query with the same checkpoint continues after the committed files
    ps.start_posts_ingest(ps.read_post_line_stream(spark, src_dir, max_files_per_trigger=1), out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in ps.read_ingested_posts(spark, out).collect())
    exp = sorted(tuple(r) for r in posts.posts_ingest(spark, sf001).collect())
    assert 0 < first < len(exp)
    assert got == exp
    bad = ps.read_quarantine(spark, out).count()
    assert bad == posts.posts_quarantine(spark, sf001).count()


def test_running_counts_match_batch(spark, sf001):
    tok = ps.stream_group_token_counts(spark, sf001)
    batch = posts.distinct_post_tokens(posts._grouped(spark, sf001), ["group_id"]) \
        .groupBy("group_id", "token").agg(F.count(F.lit(1)).alias("n_posts"))
    assert sorted(map(tuple, tok.collect())) == sorted(map(tuple, batch.collect()))
    hourly = ps.stream_hourly_group_posts(spark, sf001)
    exp = posts._grouped(spark, sf001).filter(F.col("created_at").isNotNull()) \
        .groupBy(ps.utc_hour(F.col("created_at")).alias("hour"), "group_id").agg(F.count(F.lit(1)).alias("n_posts"))
    assert sorted(map(tuple, hourly.collect())) == sorted(map(tuple, exp.collect()))


def test_utc_hour_ignores_session_zone(spark):
    df = spark.createDataFrame([("2026-03-01T10:47:00+00:00",)], "s string").select(F.col("s").cast("timestamp").alias("t"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = df.select(F.unix_seconds(ps.utc_hour(F.col("t")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got % 3600 == 0 and got == df.select(F.unix_seconds("t")).first()[0] - 47 * 60


def test_streams_read_tables_of_many_files(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/post_lines.parquet")
    lines.repartition(3).write.parquet(str(tmp_path / "post_lines.parquet"))
    got = ps.stream_posts_ingest(spark, str(tmp_path))
    assert got.count() == ps.stream_posts_ingest(spark, sf001).count() > 0


def test_counts_use_the_first_copy_of_a_changed_post(spark, tmp_path):
    """Made-up lines: a post delivered twice with different texts and times, the smaller line_id last."""
    def line(text, hour):
        return (f'{{"id_str": "p1", "created_at": "2026-03-01T{hour}:00:00+00:00", '
                f'"user": {{"id_str": "u1"}}, "text": "{text}"}}')

    for line_id, value in [(9, line("later copy", "11")), (2, line("first copy", "10"))]:
        spark.createDataFrame([(line_id, "f", value)], "line_id long, file_name string, value string").select(
            "line_id", "file_name", F.current_timestamp().alias("ingested_at"), "value").coalesce(1).write.mode(
            "append").parquet(str(tmp_path / "post_lines.parquet"))
    spark.createDataFrame([("u1", 3)], "user_id string, group_id int").write.parquet(str(tmp_path / "user_groups.parquet"))
    tokens = ps.stream_group_token_counts(spark, str(tmp_path))
    assert sorted(map(tuple, tokens.collect())) == [(3, "copy", 1), (3, "first", 1)]
    hours = ps.stream_hourly_group_posts(spark, str(tmp_path)).select(F.unix_seconds("hour") % 86400, "n_posts")
    assert [tuple(r) for r in hours.collect()] == [(36000, 1)]


def test_replayed_batch_counts_once(spark, tmp_path):
    # Made-up lines: a post, a post without id, and two broken lines that are alike.
    lines = spark.createDataFrame([(1, "f", '{"id_str":"7","user":{"id_str":"u"},"text":"a"}'),
                                   (2, "f", '{"user":{"id_str":"u"},"text":"b"}'), (3, "f", "{"), (3, "f", "{")],
                                  "line_id long, file_name string, value string")
    write = ps._epoch_writer(str(tmp_path), True)
    for _ in range(2):
        write(ps.src.parse_post_lines(lines), 0)
    assert sorted(r.line_id for r in ps.read_ingested_posts(spark, str(tmp_path)).collect()) == [1, 2]
    assert [r.line_id for r in ps.read_quarantine(spark, str(tmp_path)).collect()] == [3, 3]
