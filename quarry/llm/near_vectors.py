"""Near-duplicate embeddings: an epsilon grid order join on leading principal dimensions."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.common import connected_components, written
from quarry.llm.vectors import matrix, usable
from quarry.sources.tables import read_table


def principal_axes(rows: DataFrame, total: int, dimensions: int = 6, most: int = 10_000) -> np.ndarray:
    """Leading principal axes from about ``most`` unit vectors; they steer the order, never the result."""
    share = min(1.0, most / max(1, total))
    sample = rows.where(F.pmod(F.col("key.b"), F.lit(1 << 20)) < share * (1 << 20)).select("embedding").toArrow()
    if not sample.num_rows:
        return np.zeros((0, 0))
    v = matrix(sample.column("embedding"))
    v /= np.sqrt((v * v).sum(axis=1, keepdims=True))
    _, axes = np.linalg.eigh(np.cov(v.T, bias=True).reshape(v.shape[1], v.shape[1]))
    return axes[:, ::-1][:, :dimensions]


def _apart(a: np.ndarray, b: np.ndarray) -> float:
    """Least distance between the bounding boxes of two sequences of projected vectors."""
    gap = np.maximum(0, np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)))
    return float(np.sqrt((gap * gap).sum()))


class _Links:
    """Weighted link counts and a spanning forest over the rows of two blocks."""

    def __init__(self, n: int):
        self.count, self.parent = np.zeros(n, np.int64), list(range(n))

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def union(self, i: int, j: int) -> None:
        i, j = self.find(i), self.find(j)
        self.parent[max(i, j)] = min(i, j)


def _join(units: np.ndarray, places: np.ndarray, copies: np.ndarray, a: range, b: range, least: float, reach: float,
          links: _Links, leaf: int = 256) -> None:
    """Join two intervals of the sequence: skip them if they lie too far apart, halve the longer one, or compare all."""
    if not len(a) or not len(b) or a is not b and _apart(places[a.start:a.stop], places[b.start:b.stop]) > reach:
        return
    if max(len(a), len(b)) > leaf:
        if a is b:
            low, high = a[:len(a) // 2], a[len(a) // 2:]
            for x, y in ((low, low), (low, high), (high, high)):
                _join(units, places, copies, x, y, least, reach, links, leaf)
        else:
            long, short = (a, b) if len(a) >= len(b) else (b, a)
            for half in (long[:len(long) // 2], long[len(long) // 2:]):
                _join(units, places, copies, half, short, least, reach, links, leaf)
        return
    near = units[a.start:a.stop] @ units[b.start:b.stop].T >= least
    if a is b:
        np.fill_diagonal(near, False)
    if not near.any():
        return
    links.count[a.start:a.stop] += near @ copies[b.start:b.stop]
    if a is not b:
        links.count[b.start:b.stop] += copies[a.start:a.stop] @ near
    # Rows with the same first partner hang together through it; what differs is walked pair by pair.
    rows = np.flatnonzero(near.any(axis=1))
    first = near[rows].argmax(axis=1)
    for i, j in zip(rows.tolist(), first.tolist()):
        links.union(a.start + i, b.start + j)
    root = np.array([links.find(b.start + j) for j in range(len(b))])
    own = np.array([links.find(a.start + i) for i in rows.tolist()])
    cross = near[rows] & (own[:, None] != root[None, :])
    for i, j in zip(*(x.tolist() for x in np.nonzero(cross))):
        links.union(a.start + int(rows[i]), b.start + j)


def near_duplicate_vectors(rows: DataFrame, least: float = 0.95, block_rows: int = 8192) -> DataFrame:
    """Link all rows of (vec_id, embedding) whose cosine is at least ``least``.

    Equal vectors form one class with a count. Classes are sorted by the cells of a grid on the
    leading principal dimensions, as wide as the largest distance of a link, and cut into blocks.
    Blocks whose bounding boxes lie farther apart are never joined; the others are joined
    recursively. Returns one row per vec_id, however often it is repeated: vec_id, n_links (other
    vec_ids), component_id and kept (the first of its component). Unusable vectors link with nothing.
    """
    good = usable(rows)
    classes = written(good.groupBy("key").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"),
                                              F.first("embedding").alias("embedding")), "classes")
    total = classes.count()
    reach = math.sqrt(max(0.0, 2 - 2 * least)) + 1e-6
    axes = principal_axes(classes, total)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = matrix(batch.column("embedding"))
                place = v / np.sqrt((v * v).sum(axis=1, keepdims=True)) @ axes
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("copies"), batch.column("embedding"),
                     pa.array(list(np.floor(place / reach).astype(np.int32)), pa.list_(pa.int32()))],
                    names=["id", "copies", "embedding", "cells"])

    kind = dict(classes.dtypes)["embedding"]
    order = classes.select("id", "copies", "embedding").mapInArrow(
        locate, f"id long, copies long, embedding {kind}, cells array<int>").repartitionByRange(
        max(1, -(-total // block_rows)), "cells", "id").sortWithinPartitions("cells", "id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number, held = TaskContext.get().partitionId(), 0, []

        def block(some: pa.Table) -> pa.RecordBatch:
            v = matrix(some.column("embedding"))
            v /= np.sqrt((v * v).sum(axis=1, keepdims=True))
            place = v @ axes
            return pa.RecordBatch.from_arrays(
                [pa.array([(part << 32) + number]), pa.array([list(place.min(axis=0))], pa.list_(pa.float64())),
                 pa.array([list(place.max(axis=0))], pa.list_(pa.float64())),
                 pa.array([some.column("id").to_numpy().tobytes()]), pa.array([some.column("copies").to_numpy().tobytes()]),
                 pa.array([v.tobytes()])], names=["block", "low", "high", "ids", "copies", "units"])

        for batch in batches:
            held.append(batch)
            while sum(h.num_rows for h in held) >= block_rows:
                table = pa.Table.from_batches(held)
                yield block(table.slice(0, block_rows))
                number, held = number + 1, table.slice(block_rows).to_batches()
        if sum(h.num_rows for h in held):
            yield block(pa.Table.from_batches(held))

    blocks = written(order.mapInArrow(
        cut, "block long, low array<double>, high array<double>, ids binary, copies binary, units binary"), "blocks")
    # Candidate block pairs share a cell of the first dimension, one side widened by the reach.
    cell = lambda x: F.floor(x / F.lit(reach)).cast("long")
    boxes = blocks.select("block", "low", "high")
    left = boxes.select(F.explode(F.sequence(cell(F.col("low")[0]) - 1, cell(F.col("high")[0]) + 1)).alias("cell"),
                        F.col("block").alias("a"), F.col("low").alias("low_a"), F.col("high").alias("high_a"))
    right = boxes.select(F.explode(F.sequence(cell(F.col("low")[0]), cell(F.col("high")[0]))).alias("cell"),
                         F.col("block").alias("b"), "low", "high")
    gaps = F.zip_with(F.arrays_zip("low_a", "high_a"), F.arrays_zip("low", "high"), lambda x, y: F.greatest(
        F.lit(0.0), x["low_a"] - y["high"], y["low"] - x["high_a"]))
    apart = F.aggregate(gaps, F.lit(0.0), lambda s, g: s + g * g)
    pairs = left.join(right, "cell").where((F.col("a") <= F.col("b")) & (apart <= reach * reach)).select("a", "b").distinct()
    sides = [blocks.select(F.col("block").alias(s), F.struct("ids", "copies", "units").alias(f"block_{s}")) for s in "ab"]
    joined = pairs.join(sides[0], "a").join(sides[1], "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1).to_pylist()[0]
                same = one["a"] == one["b"]
                own = [one["block_a"]] if same else [one["block_a"], one["block_b"]]
                ids, copies = (np.concatenate([np.frombuffer(o[c], np.int64) for o in own]) for c in ("ids", "copies"))
                units = np.concatenate([np.frombuffer(o["units"]).reshape(len(o["ids"]) // 8, -1) for o in own])
                links = _Links(len(ids))
                first = range(len(own[0]["ids"]) // 8)
                _join(units, units @ axes, copies, first, first if same else range(len(first), len(ids)), least, reach, links)
                hit = np.flatnonzero(links.count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[hit]), pa.array(links.count[hit]),
                     pa.array(ids[[links.find(i) for i in hit.tolist()]].astype(np.int64))], names=["id", "links", "root"])

    found = written(joined.mapInArrow(compare, "id long, links long, root long"), "links")
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classed = classes.select("key", "id", "copies").join(
        found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(
        roots.withColumnRenamed("node", "id"), "id", "left").select(
        "key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("root", "id").alias("component_id"))
    linked = good.select("vec_id", "key").join(classed, "key").select("vec_id", "n_links", "component_id").distinct()
    return rows.select("vec_id").distinct().join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
