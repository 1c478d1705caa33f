"""Approximate nearest neighbours: one navigable small-world graph per shard, results merged."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.llm.common import written
from quarry.llm.vectors import matrix, usable
from quarry.sources.tables import read_table


class Graph:
    """A hierarchical navigable small-world graph over unit vectors.

    The links of layer l are one flat array: node i's neighbours stand from i * width[l] on, and
    -1 marks free places. The lowest layer has room for twice the neighbours of the others.
    """

    def __init__(self, units: np.ndarray, degree: int = 12, reach: int = 64, seed: int = 0):
        self.units, self.degree, self.reach = units.astype(np.float32), degree, reach
        n = len(units)
        draws = np.random.default_rng(seed).random(n)
        self.level = np.minimum(-np.log(1 - draws) / math.log(degree), 12).astype(int)
        top = int(self.level.max(initial=0))
        self.width = [2 * degree] + [degree] * top
        self.links = [np.full(n * w, -1, np.int32) for w in self.width]
        self.entry = -1
        self.seen, self.round = np.zeros(n, np.int64), 0
        for i in range(n):
            self._insert(i)

    def _near(self, i: int, layer: int) -> np.ndarray:
        w = self.width[layer]
        row = self.links[layer][i * w:(i + 1) * w]
        return row[row >= 0]

    def _search(self, q: np.ndarray, starts: list[int], reach: int, layer: int) -> list[tuple[float, int]]:
        """The ``reach`` nearest nodes found, as (similarity, node), best first."""
        self.round += 1
        self.seen[starts] = self.round
        found = [(float(self.units[s] @ q), s) for s in starts]
        ahead = [(-s, i) for s, i in found]
        heapq.heapify(found)
        heapq.heapify(ahead)
        while ahead:
            s, i = heapq.heappop(ahead)
            if -s < found[0][0] and len(found) >= reach:
                break
            near = self._near(i, layer)
            near = near[self.seen[near] != self.round]
            if not len(near):
                continue
            self.seen[near] = self.round
            for s, j in zip((self.units[near] @ q).tolist(), near.tolist()):
                if len(found) < reach:
                    heapq.heappush(found, (s, j))
                elif s > found[0][0]:
                    heapq.heapreplace(found, (s, j))
                else:
                    continue
                heapq.heappush(ahead, (-s, j))
        return sorted(found, reverse=True)

    def _choose(self, ranked: list[int], similar: list[float], most: int) -> list[int]:
        """Neighbours nearer to the node than to each other, so links point in different directions; then the nearest."""
        own = self.units[ranked]
        between = (own @ own.T).tolist()
        kept: list[int] = []
        for x in range(len(ranked)):
            if len(kept) == most:
                break
            row = between[x]
            if all(row[y] < similar[x] for y in kept):
                kept.append(x)
        chosen = set(kept)
        kept += [x for x in range(len(ranked)) if x not in chosen][:most - len(kept)]
        return [ranked[x] for x in kept]

    def _insert(self, i: int) -> None:
        if self.entry < 0:
            self.entry = i
            return
        q, high = self.units[i], int(self.level[self.entry])
        starts = [self.entry]
        for layer in range(high, int(self.level[i]), -1):
            starts = [self._search(q, starts, 1, layer)[0][1]]
        for layer in range(min(high, int(self.level[i])), -1, -1):
            found = self._search(q, starts, self.reach, layer)
            starts = [j for _, j in found]
            w = self.width[layer]
            chosen = self._choose(starts, [s for s, _ in found], self.degree)
            self.links[layer][i * w:i * w + len(chosen)] = chosen
            for j in chosen:
                own = self._near(j, layer)
                if len(own) < w:
                    self.links[layer][j * w + len(own)] = i
                    continue
                own = np.append(own, i)
                similar = self.units[own] @ self.units[j]
                order = np.argsort(-similar)
                self.links[layer][j * w:(j + 1) * w] = self._choose(own[order].tolist(), similar[order].tolist(), w)
        if self.level[i] > high:
            self.entry = i

    def nearest(self, q: np.ndarray, k: int) -> list[int]:
        starts = [self.entry]
        for layer in range(int(self.level[self.entry]), 0, -1):
            starts = [self._search(q, starts, 1, layer)[0][1]]
        return [j for _, j in self._search(q, starts, max(self.reach, k), 0)[:k]]


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 4096) -> DataFrame:
    """The ``k`` nearest ``rows`` of every row of ``queries`` by cosine, without the query's own id.

    Both have vec_id and embedding; unusable vectors take no part, and repeated rows of a vec_id count once. Equal vectors are indexed once
    with their k + 1 smallest ids, which is all that a result can show of them. Every shard's graph
    answers every query; exact cosines in double precision, then smaller ids, decide the merge.
    Returns query_id, rank, vec_id, score.
    """
    same = Window.partitionBy("key").orderBy("vec_id")
    kept = usable(rows).withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= k + 1)
    classes = written(kept.groupBy("key").agg(F.first("embedding").alias("embedding"),
                                              F.sort_array(F.collect_list("vec_id")).alias("ids")), "classes")
    shards = max(1, -(-classes.count() // shard_rows))
    asked = usable(queries).select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
                                   F.lit(1).alias("asks"), "embedding", F.array("vec_id").alias("ids"))
    indexed = classes.select(F.pmod(F.col("key.a"), F.lit(shards)).cast("long").alias("shard"), F.lit(0).alias("asks"),
                             "embedding", "ids")
    dealt = indexed.unionByName(asked).repartitionByRange(shards, "shard").sortWithinPartitions("shard", "asks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, ids, graph = None, [], [], None
        for batch in batches:
            marks = np.stack([batch.column("shard").to_numpy(), batch.column("asks").to_numpy()])
            cuts = [0, *(np.flatnonzero((np.diff(marks) != 0).any(axis=0)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                part, own = batch.slice(a, b - a), int(marks[0, a])
                if own != shard:
                    shard, parts, ids, graph = own, [], [], None
                vectors, names = matrix(part.column("embedding")), part.column("ids").to_pylist()
                if not marks[1, a]:
                    parts.append(vectors)
                    ids += names
                    continue
                if not parts:
                    continue
                if graph is None:
                    whole = np.concatenate(parts)
                    norms = np.sqrt((whole * whole).sum(axis=1))
                    graph = Graph(whole / norms[:, None])
                out = []
                for q, (query,) in zip(vectors, names):
                    norm = np.sqrt((q * q).sum())
                    near = graph.nearest((q / norm).astype(np.float32), k + 1)
                    scores = (whole[near] * q).sum(axis=1) / (norms[near] * norm)
                    hits = [(-float(s), i) for s, j in zip(scores, near) for i in ids[j] if i != query]
                    out += [(query, i, -s) for s, i in sorted(hits)[:k]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([o[c] for o in out], t) for c, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                    names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return dealt.mapInArrow(search, "query_id long, vec_id long, score double").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    rows = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(rows, rows.where(F.col("vec_id") % 50 == 0))
