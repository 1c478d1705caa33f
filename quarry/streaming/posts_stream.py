"""Streaming post ingest with Structured Streaming, and counts over the posts ingested so far.

Raw post lines are read as a file stream. ``foreachBatch`` writes every attempt at a micro-batch into a
folder of its own and never removes one; a batch replayed after a failure counts once when read. The
checkpoint records which offsets were committed, so a restarted query resumes after the last
committed batch.

A re-delivered post may arrive arbitrarily late and may differ from the first copy. The posts table
keeps the smallest line_id per post id when read, and the counts are taken from that table, so they
agree with it after every batch and the stream holds no state that grows with the number of posts.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.posts import DEFAULT_GROUP, distinct_post_tokens, with_groups
from quarry.session import fresh_path
from quarry.sources import posts as src
from quarry.sources.tables import read_table, table_path

POST_LINE_SCHEMA = "line_id bigint, file_name string, ingested_at timestamp, value string"


def read_post_line_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Post lines arriving as Parquet files in ``folder`` (files matching ``file_glob``)."""
    reader = spark.readStream.schema(POST_LINE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post line table as a stream, whether it is one file or a folder of files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, "post_lines"))
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    # A file source watches folders, so a single file is picked out of its folder by name.
    return read_post_line_stream(spark, data_dir, path.getName()) if status.isFile() else \
        read_post_line_stream(spark, path.toString())


def _epoch_writer(out_dir: str, split_invalid: bool):
    def write(batch: DataFrame, epoch_id: int) -> None:
        parsed, attempt = batch.persist(), os.path.join(f"epoch={epoch_id}", f"attempt={time.time_ns()}")
        try:
            valid = parsed.filter(F.col("reason").isNull()).select(*src.POST_COLUMNS)
            valid.write.parquet(os.path.join(out_dir, "posts", attempt))
            if split_invalid:
                parsed.filter(F.col("reason").isNotNull()).select("line_id", "file_name", "reason") \
                    .write.parquet(os.path.join(out_dir, "quarantine", attempt))
        finally:
            parsed.unpersist()
    return write


def start_posts_ingest(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start validating a stream of post lines into ``out_dir`` (posts and quarantine folders)."""
    parsed = src.parse_post_lines(lines)
    w = parsed.writeStream.foreachBatch(_epoch_writer(out_dir, True)) \
        .option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()


def read_ingested_posts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The posts table as written so far: one row per post id (smallest line_id) plus id-less posts."""
    raw = spark.read.schema(_posts_schema()).parquet(os.path.join(out_dir, "posts"))
    return src.dedupe_posts(raw.select(*src.POST_COLUMNS))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected lines as written so far, from the last attempt at every micro-batch."""
    raw = spark.read.parquet(os.path.join(out_dir, "quarantine"))
    last = raw.groupBy("epoch").agg(F.max("attempt").alias("attempt"))
    return raw.join(last, ["epoch", "attempt"]).select("line_id", "file_name", "reason")


def _posts_schema() -> str:
    return ("line_id bigint, post_id string, user_id string, created_at timestamp, text string, "
            "file_name string, epoch int, attempt bigint")


def _run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_posts_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the post lines of ``data_dir`` as a stream until caught up; return the posts table."""
    run = fresh_path(spark, "stream_posts_ingest")
    lines = _table_stream(spark, data_dir)
    _run_to_end(start_posts_ingest(lines, os.path.join(run, "out"), os.path.join(run, "checkpoint")))
    return read_ingested_posts(spark, os.path.join(run, "out"))


def utc_hour(ts: F.Column) -> F.Column:
    """The UTC hour an instant falls in, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def group_token_counts(posts: DataFrame, groups: DataFrame) -> DataFrame:
    """Posts containing each token per group: group_id, token, n_posts."""
    tokens = distinct_post_tokens(with_groups(posts, groups, DEFAULT_GROUP), ["group_id"])
    return tokens.groupBy("group_id", "token").agg(F.count(F.lit(1)).alias("n_posts"))


def hourly_group_posts(posts: DataFrame, groups: DataFrame) -> DataFrame:
    """Posts per hour of creation (UTC) and group; posts without a creation time are left out."""
    dated = with_groups(posts.filter(F.col("created_at").isNotNull()), groups, DEFAULT_GROUP)
    return dated.groupBy(utc_hour(F.col("created_at")).alias("hour"), "group_id").agg(
        F.count(F.lit(1)).alias("n_posts"))


def stream_group_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the post lines as a stream until caught up; return the posts per group and token."""
    return group_token_counts(stream_posts_ingest(spark, data_dir), read_table(spark, data_dir, "user_groups"))


def stream_hourly_group_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the post lines as a stream until caught up; return the posts per hour and group."""
    return hourly_group_posts(stream_posts_ingest(spark, data_dir), read_table(spark, data_dir, "user_groups"))
