"""Inputs that once broke a job or changed its result. All rows are made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from quarry.functions.html_entities import decode_entities
from quarry.functions.post_tokens import tokenize
from quarry.operators.profile import long_values, pairwise_correlations, value_profile
from quarry.plans import sites
from quarry.sources.posts import parse_post_lines


def test_padded_references_decode(spark):
    df = spark.createDataFrame([("&#0000000065;&#0;&#99999999;",)], "t string")
    assert df.select(decode_entities(F.col("t"))).first()[0] == "A\x00&#99999999;"


def test_tokens_stop_at_unicode_spaces(spark):
    df = spark.createDataFrame([("http://a.b/c next",)], "t string")
    assert df.select(tokenize(F.col("t"))).first()[0] == ["http://a.b/c", "next"]


def test_text_after_the_object_is_malformed(spark):
    post = json.dumps({"id_str": "1", "user": {"id_str": "2"}, "text": "x", "created_at": "2026-03-01T10:00:00Z"})
    late = post.replace("2026-03-01T10:00:00Z", "12:30:00")
    lines = [post, post + " trailing", post + post, post + "," + post, post + "] x", late]
    df = spark.createDataFrame([(i, "f", v) for i, v in enumerate(lines)], "line_id long, file_name string, value string")
    rows = {r.line_id: r for r in parse_post_lines(df).collect()}
    assert [rows[i].reason for i in range(6)] == [None, *["malformed json"] * 4, None]
    assert rows[0].created_at is not None and rows[5].created_at is None


def test_large_means_and_large_integers(spark):
    df = spark.range(100).select((F.col("id") + 1.7e9).alias("a"), F.col("id").cast("double").alias("b"),
                                 (F.col("id") % 5 + F.lit(1 << 60)).alias("c"))
    assert abs(pairwise_correlations(df, ["a", "b"]).first().r - 1) < 1e-9
    assert value_profile(long_values(df, ["c"])).first()["n_distinct"] == 5


def test_sparse_and_dense_genomes_keep_their_rows(spark, tmp_path):
    spark.createDataFrame([(1, "sparse", 228_000), (2, "dense", 80_000)], "genome_id long, name string, length long") \
        .write.parquet(str(tmp_path / "genomes.parquet"))
    dense = spark.range(1, 80_000, 4).select(F.lit(2).cast("long").alias("genome_id"), F.col("id").alias("location"))
    dense.unionAll(spark.createDataFrame([(1, 50)], "genome_id long, location long")).withColumn("motif_len", F.lit(6)) \
        .write.parquet(str(tmp_path / "sites.parquet"))
    rows = sites.site_gof_poisson(spark, str(tmp_path)).collect()
    assert sorted({r.genome_id for r in rows}) == [1, 2] and len(rows) == 14


def test_column_known_only_far_from_its_mean_still_correlates(spark):
    df = spark.range(100).select(F.when(F.col("id") < 50, 0.0).otherwise(1e9 + F.col("id")).alias("a"),
                                 F.when(F.col("id") >= 50, 2.0 * F.col("id")).alias("b"), F.lit(1e9 + 0.1).alias("c"))
    r = {(x.a, x.b): (x.n, x.r) for x in pairwise_correlations(df, ["a", "b", "c"]).collect()}
    assert r[(0, 1)][0] == 50 and abs(r[(0, 1)][1] - 1) < 1e-9
    assert r[(0, 2)] == (100, None) and r[(1, 2)] == (50, None)


def test_text_after_a_post_inside_a_list_is_malformed(spark):
    post = '{"id_str":"1","user":{"id_str":"u"},"text":"made up"}'
    lines = [post, post + ",0] junk", post + ",0]", f"[{post}]", post + "," + post]
    df = spark.createDataFrame([(i, "f", v) for i, v in enumerate(lines)], "line_id long, file_name string, value string")
    assert [r.reason is None for r in parse_post_lines(df).orderBy("line_id").collect()] == [True] + [False] * 4
