"""Random forests and single decision trees for a 0/1 label whose deep trees stay cheap on many rows.

Spark counts labels per bin over all rows only while a node is large. The rows of every smaller node are
then shuffled together once, and each such group grows its branch to the end. So the shuffle grows with rows
times trees, not with the number of nodes. Thresholds, splits and the merging of equal leaves follow MLlib.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import DataFrame, functions as F

from quarry.session import shared_dir

BINS = 32
CANDIDATE_ROWS = 10_000  # rows whose values give the candidate thresholds, as in MLlib; all rows are counted


@dataclass
class Nodes:
    """Binary trees as arrays: a row goes left if its bin is at most ``cut``; the right child follows the left."""

    feature: np.ndarray  # -1 in a leaf
    cut: np.ndarray
    left: np.ndarray
    counts: np.ndarray   # rows of label 0 and 1

    def leaves(self, bins: np.ndarray, start: int = 0) -> np.ndarray:
        """The leaf that each row reaches from the node ``start``."""
        flat, rows, node = bins.ravel(), np.arange(len(bins)), np.full(len(bins), start, np.int64)
        found = np.empty(len(bins), np.int64)
        while len(rows):
            feature = self.feature.take(node)
            inner = feature >= 0
            if not inner.all():
                found[rows[~inner]] = node[~inner]
                rows, node, feature = rows[inner], node[inner], feature[inner]
            node = self.left.take(node) + (flat.take(rows * bins.shape[1] + feature) > self.cut.take(node))
        return found

    def merged(self, roots: np.ndarray) -> tuple[Nodes, np.ndarray, int]:
        """Without splits into two leaves of one prediction, renumbered from the roots; with the depth."""
        feature, ones = self.feature.copy(), self.counts[:, 1] > self.counts[:, 0]
        inner = np.flatnonzero(feature >= 0)
        while len(inner):
            a = self.left[inner]
            same = (feature[a] < 0) & (feature[a + 1] < 0) & (ones[a] == ones[a + 1])
            if not same.any():
                break
            feature[inner[same]] = -1
            inner = inner[~same]
        levels, left, size = [np.asarray(roots)], np.zeros(len(feature), np.int32), len(roots)
        while len(parents := levels[-1][feature[levels[-1]] >= 0]):
            left[parents] = size + 2 * np.arange(len(parents))
            levels.append((self.left[parents][:, None] + [0, 1]).ravel())
            size += len(levels[-1])
        kept = np.concatenate(levels)
        return Nodes(feature[kept], self.cut[kept], left[kept], self.counts[kept]), np.arange(len(roots)), len(levels) - 1


def impurity(counts: np.ndarray, entropy: bool) -> np.ndarray:
    """Gini impurity or entropy of label counts in the last axis."""
    share = counts / np.maximum(counts.sum(-1, keepdims=True), 1)
    if not entropy:
        return 1.0 - share[..., 0] ** 2 - share[..., 1] ** 2
    bits = share * np.log(np.where(share > 0, share, 1.0)) / np.log(2)
    return -bits[..., 0] - bits[..., 1]


def best_splits(histogram: Callable[[int], np.ndarray], tried: np.ndarray, min_rows: int, entropy: bool):
    """The best (feature, cut, left counts) of each node, feature -1 where no split gains; ``histogram(j)`` counts
    nodes x bins x labels for the nodes' j-th tried feature."""
    n = len(tried)
    best, feature, cut, left = np.zeros(n), np.full(n, -1, np.int16), np.zeros(n, np.uint8), np.zeros((n, 2), np.int64)
    for j in range(tried.shape[1]):
        below = histogram(j).cumsum(1)
        total = below[:, -1:]
        below, above = below[:, :-1], total - below[:, :-1]
        size, lower, upper = total.sum(-1), below.sum(-1), above.sum(-1)
        gain = impurity(total, entropy) - lower / size * impurity(below, entropy) - upper / size * impurity(above, entropy)
        gain[(lower < min_rows) | (upper < min_rows)] = -1
        at = gain.argmax(1)
        top = gain[np.arange(n), at]
        better = top > best
        best[better], feature[better], cut[better] = top[better], tried[better, j], at[better]
        left[better] = below[better, at[better]]
    return feature, cut, left


def tried_features(rng: np.random.Generator, nodes: int, width: int, mtry: int) -> np.ndarray:
    """``mtry`` different features for each node, ascending."""
    if mtry >= width:
        return np.tile(np.arange(width), (nodes, 1))
    return np.sort(rng.random((nodes, width)).argpartition(mtry, 1)[:, :mtry], 1)


def grow(bins: np.ndarray, label: np.ndarray, weight: np.ndarray, tree: Trees, depth: int, rng: np.random.Generator) -> Nodes:
    """One branch, level by level, from its rows; ``weight`` counts equal rows."""
    start = np.bincount(label, weight, 2).astype(np.int64)[None]
    levels, counts, size = [], start, 1
    rows, at = np.arange(len(label)), np.zeros(len(label), np.int64)
    while len(counts):
        feature, cut, left = np.full(len(counts), -1, np.int16), np.zeros(len(counts), np.uint8), np.zeros(len(counts), np.int32)
        open_ = np.flatnonzero((counts.min(1) > 0) & (counts.sum(1) >= 2 * tree.min_rows)) if depth < tree.max_depth else []
        below = np.zeros((0, 2), np.int64)
        if len(open_):
            place = np.full(len(counts), -1)
            place[open_] = np.arange(len(open_))
            stay = place[at] >= 0
            rows, at = rows[stay], place[at[stay]]
            tried = tried_features(rng, len(open_), bins.shape[1], tree.mtry)

            def histogram(j: int) -> np.ndarray:
                code = (at * BINS + bins[rows, tried[at, j]]) * 2 + label[rows]
                return np.bincount(code, weight[rows], len(open_) * BINS * 2).astype(np.int64).reshape(-1, BINS, 2)

            f, c, lower = best_splits(histogram, tried, tree.min_rows, tree.entropy)
            split = f >= 0
            parents = open_[split]
            feature[parents], cut[parents] = f[split], c[split]
            left[parents] = size + 2 * np.arange(len(parents))
            below = np.stack([lower[split], counts[parents] - lower[split]], 1).reshape(-1, 2)
            child = np.where(split, 2 * (split.cumsum() - 1), -1)
            stay = split[at]
            rows, at = rows[stay], at[stay]
            at = child[at] + (bins[rows, f[at]] > c[at])
        levels.append((feature, cut, left, counts))
        counts, size, depth = below, size + len(below), depth + 1
    return Nodes(*(np.concatenate(part) for part in zip(*levels)))


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A binary column of ``width`` bytes a row as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    if not len(column):
        return np.zeros((0, width), np.uint8)
    begin = np.frombuffer(column.buffers()[1], np.int32)[column.offset]
    return np.frombuffer(column.buffers()[2], np.uint8, len(column) * width, begin).reshape(-1, width)


def _binary(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(matrix))])


def binned(values: pa.Array, thresholds: list[np.ndarray]) -> np.ndarray:
    x = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), len(thresholds))
    return np.stack([np.searchsorted(t, x[:, j]) for j, t in enumerate(thresholds)], 1).astype(np.uint8)


def thresholds_of(values: np.ndarray) -> np.ndarray:
    """At most ``BINS - 1`` thresholds between the different values, with about equally many rows between them."""
    different, counts = np.unique(values[~np.isnan(values)], return_counts=True)
    middles = (different[:-1] + different[1:]) / 2
    if len(middles) < BINS:
        return middles
    stride = counts.sum() / BINS
    target, found, reached = stride, [], counts.cumsum()
    for i, middle in enumerate(middles):
        if abs(reached[i] - target) < abs(reached[i + 1] - target):
            found.append(middle)
            target += stride
    return np.array(found)


def binned_rows(data: DataFrame, seed: int) -> tuple[DataFrame, list[np.ndarray], int]:
    """The label and the features' bins of every row, with the thresholds between bins and the number of rows."""
    shared_dir(data.sparkSession)
    values = data.select(F.col("label").cast("int").alias("label"), vector_to_array("features").alias("x"))
    n = values.count()
    part = values if n <= CANDIDATE_ROWS else values.sample(CANDIDATE_ROWS / n, seed)
    seen = np.array([r.x for r in part.select("x").collect()])
    thresholds = [thresholds_of(column) for column in seen.T]

    def to_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column("label"), _binary(binned(b.column("x"), thresholds))], ["label", "bins"])

    return values.mapInArrow(to_bins, "label int, bins binary"), thresholds, n


def in_bag(draw: np.ndarray, tree: int, share: float) -> np.ndarray:
    """Whether a tree uses each row: a mixed hash of the row's draw and the tree lies below the share."""
    if share >= 1:
        return np.ones(len(draw), bool)
    h = draw.astype(np.uint64) + np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return (h ^ (h >> np.uint64(31))) < np.uint64(int(share * (1 << 64)))


@dataclass
class Trees:
    """Settings of a forest: ``share`` of the rows for each tree, drawn without replacement, ``mtry`` features tried a
    split. Nodes of at most ``branch_rows`` rows are grown to the end by one task."""

    trees: int = 1
    mtry: int = 1 << 30
    share: float = 1.0
    max_depth: int = 30
    min_rows: int = 5
    entropy: bool = False
    seed: int = 1
    branch_rows: int = 1 << 16

    def fit(self, data: DataFrame) -> Forest:
        """Fit to ``label`` (0 or 1) and the vector ``features``."""
        rows, thresholds, n = binned_rows(data, self.seed)
        width = len(thresholds)
        if self.share >= 1:  # equal rows go the same way in every tree
            rows = rows.groupBy("label", "bins").agg(F.count("*").alias("weight"))
        else:
            rows = rows.withColumn("weight", F.lit(1).cast("long"))
        rows = rows.withColumn("draw", (F.rand(self.seed) * (1 << 52)).cast("long")).checkpoint()
        tops, grown = self._large_nodes(rows, width, n)
        return self._with_branches(rows, width, thresholds, tops, grown)

    def _bag(self, draw: np.ndarray, tree: int) -> np.ndarray:
        return np.flatnonzero(in_bag(draw, tree, self.share))

    def _large_nodes(self, rows: DataFrame, width: int, n: int) -> tuple[list[Nodes], list[np.ndarray]]:
        """The top of every tree, split over all rows while nodes are large, and the depth of its nodes."""
        tops = [Nodes(np.full(1, -1, np.int16), np.zeros(1, np.uint8), np.zeros(1, np.int32), np.zeros((1, 2), np.int64))
                for _ in range(self.trees)]
        depths = [np.zeros(1, np.int64) for _ in tops]
        large = [(t, 0) for t in range(self.trees)] if n * self.share > self.branch_rows else []
        rng = np.random.default_rng(self.seed)
        level = 0
        while large and level < self.max_depth:
            tried = tried_features(rng, len(large), width, self.mtry)
            found = rows.mapInArrow(self._counter(tops, large, tried, width), "slot int, counts binary").groupBy("slot") \
                .applyInArrow(self._chooser(tried), "slot int, feature int, cut int, counts array<long>").collect()
            level, following = level + 1, []
            for r in sorted(found):
                t, node = large[r.slot]
                top, children = tops[t], np.array(r.counts).reshape(2, 2)
                top.counts[node] = children.sum(0)
                if r.feature < 0:
                    continue
                at = len(top.feature)
                top.feature[node], top.cut[node], top.left[node] = r.feature, r.cut, at
                tops[t] = Nodes(np.append(top.feature, np.int16([-1, -1])), np.append(top.cut, np.uint8([0, 0])),
                                np.append(top.left, np.int32([0, 0])), np.concatenate([top.counts, children]))
                depths[t] = np.append(depths[t], [level, level])
                following += [(t, at + i) for i in (0, 1) if children[i].sum() > self.branch_rows and children[i].min() > 0]
            large = following
        return tops, depths

    def _counter(self, tops: list[Nodes], large: list[tuple[int, int]], tried: np.ndarray, width: int):
        slots = [np.full(len(top.feature), -1) for top in tops]
        for slot, (t, node) in enumerate(large):
            slots[t][node] = slot
        wanted = sorted({t for t, _ in large})

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((len(large), tried.shape[1], BINS, 2), np.int64)
            for b in batches:
                bins = _matrix(b.column("bins"), width)
                label, weight, draw = (b.column(c).to_numpy() for c in ("label", "weight", "draw"))
                for t in wanted:
                    rows = self._bag(draw, t)
                    slot = slots[t][tops[t].leaves(bins[rows])]
                    rows, slot = rows[slot >= 0], slot[slot >= 0]
                    for s in np.unique(slot):
                        mine = rows[slot == s]
                        code = (np.arange(tried.shape[1]) * BINS + bins[mine][:, tried[s]]) * 2 + label[mine, None]
                        counts[s] += np.bincount(code.ravel(), np.repeat(weight[mine], tried.shape[1]),
                                                 counts[s].size).astype(np.int64).reshape(counts[s].shape)
            for s in np.flatnonzero(counts.any((1, 2, 3))):
                yield pa.RecordBatch.from_arrays([pa.array([s], pa.int32()), pa.array([counts[s].tobytes()])], ["slot", "counts"])
        return run

    def _chooser(self, tried: np.ndarray):
        def run(table: pa.Table) -> pa.Table:
            slot = table.column("slot")[0].as_py()
            total = sum(np.frombuffer(c.as_py(), np.int64) for c in table.column("counts")).reshape(1, -1, BINS, 2)
            feature, cut, left = best_splits(lambda j: total[:, j], tried[slot:slot + 1], self.min_rows, self.entropy)
            children = np.concatenate([left[0], total[0, 0].sum(0) - left[0]])
            return pa.table({"slot": pa.array([slot], pa.int32()), "feature": pa.array([int(feature[0])], pa.int32()),
                             "cut": pa.array([int(cut[0])], pa.int32()), "counts": pa.array([children.tolist()], pa.list_(pa.int64()))})
        return run

    def _with_branches(self, rows: DataFrame, width: int, thresholds: list[np.ndarray], tops: list[Nodes],
                       depths: list[np.ndarray]) -> Forest:
        """Shuffle the rows of each remaining leaf together, grow its branch and join all trees."""
        first = np.cumsum([0] + [len(top.feature) for top in tops])
        depth = np.concatenate(depths)
        # Leaves that can still be split; a tree that was small from the start has no counts yet.
        open_ = [(top.counts.sum(1) == 0) | ((top.counts.sum(1) <= self.branch_rows) & (top.counts.min(1) > 0)
                                             & (top.counts.sum(1) >= 2 * self.min_rows)) for top in tops]

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                bins = _matrix(b.column("bins"), width)
                label, weight, draw = (b.column(c).to_numpy() for c in ("label", "weight", "draw"))
                for t, top in enumerate(tops):
                    mine = self._bag(draw, t)
                    leaf = top.leaves(bins[mine])
                    mine, leaf = mine[open_[t][leaf]], leaf[open_[t][leaf]]
                    if len(mine):
                        part = bins[mine]
                        yield pa.RecordBatch.from_arrays([pa.array(first[t] + leaf, pa.int32()), pa.array(label[mine]),
                                                          pa.array(weight[mine]), _binary(part)], ["leaf", "label", "weight", "bins"])

        def branch(table: pa.Table) -> pa.Table:
            leaf = table.column("leaf")[0].as_py()
            nodes = grow(_matrix(table.column("bins"), width), table.column("label").to_numpy(), table.column("weight").to_numpy(),
                         self, int(depth[leaf]), np.random.default_rng([self.seed, leaf])).merged(np.zeros(1, np.int64))[0]
            return pa.table({"leaf": pa.array([leaf], pa.int32()), **{
                c: pa.array([getattr(nodes, c).tobytes()]) for c in ("feature", "cut", "left", "counts")}})

        tasks = min(int(first[-1]), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        found = rows.mapInArrow(deal, "leaf int, label int, weight long, bins binary").repartition(tasks, "leaf") \
            .groupBy("leaf").applyInArrow(branch, "leaf int, feature binary, cut binary, left binary, counts binary").collect()
        parts = [[np.concatenate([getattr(top, c) for top in tops])] for c in ("feature", "cut", "left", "counts")]
        parts[2][0] = parts[2][0] + np.repeat(first[:-1], np.diff(first)).astype(np.int32)
        size = int(first[-1])
        for r in found:
            nodes = Nodes(np.frombuffer(r.feature, np.int16), np.frombuffer(r.cut, np.uint8), np.frombuffer(r.left, np.int32) + np.int32(size),
                          np.frombuffer(r.counts, np.int64).reshape(-1, 2))
            for part, more in zip(parts, (nodes.feature, nodes.cut, nodes.left, nodes.counts)):
                part[0][r.leaf] = more[0]  # the branch's root takes the leaf's place
                part.append(more)
            size += len(nodes.feature)
        nodes, roots, deepest = Nodes(*map(np.concatenate, parts)).merged(first[:-1])
        return Forest(nodes, roots, deepest, thresholds, self.entropy)


@dataclass
class Forest:
    """A fitted forest; a row's probability is the mean of its leaves' shares of label 1."""

    nodes: Nodes
    roots: np.ndarray
    depth: int
    thresholds: list[np.ndarray]
    entropy: bool

    @property
    def numNodes(self) -> int:
        return len(self.nodes.feature)

    @property
    def featureImportances(self) -> DenseVector:
        """Impurity decrease by feature, each tree's and the whole scaled to sum 1."""
        nodes, tree = self.nodes, np.zeros(self.numNodes, np.int64)
        tree[self.roots] = np.arange(len(self.roots))
        level = self.roots
        while len(level := level[nodes.feature[level] >= 0]):
            below = (nodes.left[level][:, None] + [0, 1])
            tree[below] = tree[level][:, None]
            level = below.ravel()
        lost = nodes.counts.sum(1) * impurity(nodes.counts, self.entropy)
        inner = np.flatnonzero(nodes.feature >= 0)
        gain = lost[inner] - lost[nodes.left[inner]] - lost[nodes.left[inner] + 1]
        width = len(self.thresholds)
        total = np.bincount(tree[inner] * width + nodes.feature[inner], gain, len(self.roots) * width).reshape(-1, width)
        total = (total / np.where(total.sum(1) > 0, total.sum(1), 1)[:, None]).sum(0)
        return Vectors.dense(total / (total.sum() or 1))

    def transform(self, data: DataFrame) -> DataFrame:
        """Add ``probability`` (a vector of both labels) and ``prediction`` from the vector ``features``."""
        share = (self.nodes.counts[:, 1] / self.nodes.counts.sum(1)).astype(np.float64)
        slim = Nodes(self.nodes.feature, self.nodes.cut, self.nodes.left, np.zeros((0, 2)))
        model = data.sparkSession.sparkContext.broadcast((slim, share, self.roots, self.thresholds))

        @F.arrow_udf("double")
        def score(values: pa.Array) -> pa.Array:
            nodes, share, roots, thresholds = model.value
            bins = binned(values, thresholds)
            return pa.array(sum(share[nodes.leaves(bins, root)] for root in roots) / len(roots))

        return data.withColumn("_p", score(vector_to_array("features"))) \
            .withColumn("probability", array_to_vector(F.array(1 - F.col("_p"), F.col("_p")))) \
            .withColumn("prediction", (F.col("_p") > 0.5).cast("double")).drop("_p")
