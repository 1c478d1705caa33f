"""Helpers shared by the corpus operators: written intermediate tables, folds, links to components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.session import fresh_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, which also cuts its lineage.

    The files are deleted when the application ends, so a result that is read from them must be used or saved by then.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    made = spark._jvm.org.apache.hadoop.fs.Path(path)
    made.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(made)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id) -> F.Column:
    """True for the fifth of the ids that model fitting never sees (a null id is never held out)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows holding about ``max_bytes`` of UTF-8 text each.

    Yields (first row, end row, bytes, starts): ``starts`` has one more entry than rows. Null texts
    count as empty. A single longer text forms a run of its own.
    """
    texts = batch.column(column)
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    n = len(texts)
    if n == 0:
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + n + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(at, at[first] + max_bytes, side="right")) - 1)
        end = min(end, n)
        yield first, end, raw[at[first]:at[end]], at[first:end + 1] - at[first]
        first = end


def _only_stars(edges: DataFrame) -> bool:
    """True once every node either hangs on one smaller node or holds others, never both."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("e"))
    ups = ends.groupBy("e.node").agg(F.sum("e.up").alias("ups"), F.min("e.up").alias("least"))
    return ups.where("ups > 1 or (ups = 1 and least = 0)").agg(F.count("*")).first()[0] == 0


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Smallest id reachable from every node of the undirected edges ``(a, b)``: rows (node, root).

    Alternates "large star" and "small star" steps: each node hangs its neighbours on the smallest
    one, until only stars are left. Every step is an aggregation and a join, is written to the
    shared folder, and leaves at most as many edges as before, so a hub with very many neighbours
    never sits in one row. Self-loops and null ends are ignored.
    """
    spark: SparkSession = edges.sparkSession
    now = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now = written(now, name)
    while not _only_stars(now):
        both = now.select("a", "b").unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(
            F.explode(F.array(F.struct(F.col("a"), F.col("m").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        now = written(small.select("e.*").where("a != b").distinct(), name)
    roots = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionAll(now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
