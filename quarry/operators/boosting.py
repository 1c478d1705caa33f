"""Gradient-boosted trees with logistic loss that fit many rounds with few Spark jobs.

Every tree needs the margins left by the trees before it, but a small learning rate changes them little. So
a window of trees grows at once: each job counts gradients for all of them, with the earlier trees as they
stand, and then corrects every split and value. A tree is final once it is the best one for the margins of
its final predecessors. The result is that of fitting one tree after the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, functions as F

from quarry.operators.forest import BINS, binned, binned_rows, in_bag

BLOCK_ROWS = 1 << 15
UNIT = 1 << 20   # gradients are rounded to 1 / UNIT: whole sums do not depend on the order of rows
ONE_ROW = 1 << 37  # a row's count, above any sum of a block's gradients: one pass adds up both
TOLERANCE = 1e-6  # margins of a row that differ by less count as equal


@dataclass
class Tree:
    """Split i moves the rows of its leaf whose bin is above the cut to the new leaf i + 1."""

    number: int
    splits: list[tuple[int, int, int]] = field(default_factory=list)  # leaf, feature, cut
    values: np.ndarray = field(default_factory=lambda: np.zeros(1))   # added to the margin, by leaf
    settled: bool = False  # its splits were the best when last counted
    moved: float = np.inf  # how far the trees before it changed a margin since it was last counted

    def leaves(self, columns: np.ndarray) -> np.ndarray:
        leaf = np.zeros(columns.shape[1], np.uint16)
        for new, (old, feature, cut) in enumerate(self.splits, 1):
            leaf += ((leaf == old) & (columns[feature] > cut)) * np.uint16(new - old)
        return leaf

    def change(self, before: Tree) -> float:
        return np.abs(self.values - before.values).max() if self.splits == before.splits else np.inf


def probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margin))


@dataclass
class Boosting:
    """Settings: each tree sees ``share`` of the rows and of the features, and every leaf holds at least
    ``leaf_share`` of the tree's rows. The first tree enters at full weight, the others at ``rate``, as in MLlib."""

    rounds: int
    rate: float = 0.01
    max_depth: int = 10
    share: float = 0.8
    leaf_share: float = 0.1
    seed: int = 1
    window: int = 32

    def fit(self, data: DataFrame) -> Boosted:
        """Fit to ``label`` (0 or 1) and the vector ``features``."""
        rows, thresholds, n = binned_rows(data, self.seed)
        context = data.sparkSession.sparkContext
        tasks = max(1, min(context.defaultParallelism, n // 2048), n // (8 * BLOCK_ROWS))
        rows = rows.withColumn("draw", (F.rand(self.seed) * (1 << 52)).cast("long")).repartition(tasks).checkpoint()
        width = len(thresholds)
        blocks = rows.rdd.mapPartitions(lambda part: _blocks(part, width)).persist(StorageLevel.MEMORY_AND_DISK)
        trees, added, growing, older = [], 0, [Tree(0)], None
        while growing:
            if len(trees) - added >= self.window:
                older, recent = blocks, trees[added:]
                blocks = blocks.map(lambda block, recent=recent: _advanced(block, recent)).persist(StorageLevel.MEMORY_AND_DISK)
                added = len(trees)
            found = self._counted(blocks, trees[added:], growing, width, tasks)
            if older:
                older.unpersist()
                older = None
            moved, final = 0.0, 0
            for i, (before, tree) in enumerate(zip(growing, found)):
                if final == i and tree.settled and self._checked(before) and moved <= TOLERANCE:
                    final += 1
                tree.moved = moved
                moved += tree.change(before)
            trees += found[:final]
            growing = found[final:]
            if trees:  # the first tree changes all margins, so the others wait for it
                following = len(trees) + len(growing)
                growing += [Tree(t) for t in range(following, min(self.rounds, len(trees) + self.window))]
        blocks.unpersist()
        return Boosted(trees, thresholds)

    def _checked(self, tree: Tree) -> bool:
        """Whether all splits are compared, not only values refined: not while earlier trees still move."""
        return not tree.settled or tree.moved <= 100 * TOLERANCE

    def _features(self, tree: Tree, width: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, tree.number])
        return np.sort(rng.permutation(width)[:max(1, int(np.ceil(self.share * width)))])

    def _counted(self, blocks: RDD, recent: list[Tree], growing: list[Tree], width: int, tasks: int) -> list[Tree]:
        """The growing trees, corrected by one pass over all rows."""
        def count(part: Iterator[tuple]) -> Iterator[tuple[int, np.ndarray]]:
            totals = [0] * len(growing)
            for block in part:
                columns, label, draw, margin = _advanced(block, recent)
                for i, tree in enumerate(growing):
                    leaf = tree.leaves(columns)
                    weight = np.rint((label - probability(margin)) * UNIT) + ONE_ROW
                    weight *= in_bag(draw, self.seed * 1_000_003 + tree.number, self.share)
                    totals[i] = totals[i] + self._sums(columns, leaf, weight, tree, width)
                    margin = margin + tree.values[leaf]
            yield from enumerate(totals) if np.ndim(totals[0]) else ()

        sums = blocks.mapPartitions(count).reduceByKey(np.add, min(tasks, len(growing)))
        found = dict(sums.map(lambda kv: (kv[0], self._corrected(growing[kv[0]], kv[1], width))).collect())
        return [found[i] for i in range(len(growing))]

    def _sums(self, columns: np.ndarray, leaf: np.ndarray, weight: np.ndarray, tree: Tree, width: int) -> np.ndarray:
        """Rows and gradients by leaf, and by feature and bin where splits are compared."""
        leaves = len(tree.values)
        if self._checked(tree):
            start = leaf.astype(np.int64) * BINS
            both = np.stack([np.bincount(start + columns[f], weight, leaves * BINS).reshape(leaves, BINS)
                             for f in self._features(tree, width)], 1)
        else:
            both = np.bincount(leaf, weight, leaves)
        rows = np.floor(both / ONE_ROW + 0.5)
        return np.stack([rows, both - rows * ONE_ROW]).astype(np.int64)

    def _corrected(self, tree: Tree, sums: np.ndarray, width: int) -> Tree:
        """The tree with the best split of every counted node; what lies below a changed split starts anew."""
        step = (4 if tree.number == 0 else 8 * self.rate) / UNIT
        if not self._checked(tree):
            return Tree(tree.number, tree.splits, step * sums[1] / np.maximum(sums[0], 1), True)
        # Nodes: the splits in their order, then the leaves. A split node holds the rows of both its parts.
        inner, part = len(tree.splits), sums.copy()
        nodes, below, at = [None] * inner, [None] * inner, list(range(inner, 2 * inner + 1))
        for i in reversed(range(inner)):
            old = tree.splits[i][0]
            part[:, old] += part[:, i + 1]
            nodes[i], below[i], at[old] = part[:, old].copy(), (at[old], at[i + 1]), i
        nodes = np.concatenate([np.stack(nodes, 1), sums], 1) if inner else sums
        total = nodes[:, :, 0].sum(-1).astype(float)
        left = nodes.cumsum(-1)[..., :-1].astype(float)
        right = total[:, :, None, None] - left
        least = max(1, self.leaf_share * total[0, at[0]])
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - (total[1] ** 2 / total[0])[:, None, None]
        gain = np.where((left[0] >= least) & (right[0] >= least), gain, -1).reshape(len(gain), -1)
        best, features = gain.argmax(1), self._features(tree, width)
        splits, values = [], [0.0]

        def follow(node: int, leaf: int, depth: int) -> None:
            if depth == self.max_depth or gain[node, best[node]] <= 1e-9 * UNIT ** 2:
                values[leaf] = total[1, node] / max(total[0, node], 1)
                return
            f, cut = divmod(int(best[node]), BINS - 1)
            splits.append((leaf, int(features[f]), cut))
            new = len(splits)
            values.append(0.0)
            if node < inner and tree.splits[node][1:] == splits[-1][1:]:
                follow(below[node][0], leaf, depth + 1)
                follow(below[node][1], new, depth + 1)
            else:
                values[leaf], values[new] = (side[1, node, f, cut] / side[0, node, f, cut] for side in (left, right))

        follow(at[0], 0, 0)
        return Tree(tree.number, splits, step * np.array(values), splits == tree.splits)


def _blocks(part: Iterator, width: int) -> Iterator[tuple]:
    """Rows as blocks of columns: bins, labels, draws and margins."""
    rows = []
    for row in part:
        rows.append(row)
        if len(rows) == BLOCK_ROWS:
            yield _block(rows, width)
            rows = []
    if rows:
        yield _block(rows, width)


def _block(rows: list, width: int) -> tuple:
    bins = np.frombuffer(b"".join(r.bins for r in rows), np.uint8).reshape(-1, width)
    return (np.ascontiguousarray(bins.T), np.array([r.label for r in rows], np.uint8),
            np.array([r.draw for r in rows], np.int64), np.zeros(len(rows)))


def _advanced(block: tuple, trees: list[Tree]) -> tuple:
    columns, label, draw, margin = block
    return columns, label, draw, sum((t.values[t.leaves(columns)] for t in trees), margin)


@dataclass
class Boosted:
    """Fitted boosted trees."""

    trees: list[Tree]
    thresholds: list[np.ndarray]

    def transform(self, data: DataFrame) -> DataFrame:
        """Add ``probability`` (a vector of both labels) and ``prediction`` from the vector ``features``."""
        model = data.sparkSession.sparkContext.broadcast((self.trees, self.thresholds))

        @F.arrow_udf("double")
        def score(values: pa.Array) -> pa.Array:
            trees, thresholds = model.value
            columns = np.ascontiguousarray(binned(values, thresholds).T)
            return pa.array(probability(sum((t.values[t.leaves(columns)] for t in trees), np.zeros(len(values)))))

        return data.withColumn("_p", score(vector_to_array("features"))) \
            .withColumn("probability", array_to_vector(F.array(1 - F.col("_p"), F.col("_p")))) \
            .withColumn("prediction", (F.col("_p") > 0.5).cast("double")).drop("_p")

    def losses(self, data: DataFrame) -> list[float]:
        """Log loss on labelled rows with the first tree, the first two and so on."""
        model = data.sparkSession.sparkContext.broadcast((self.trees, self.thresholds))

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trees, thresholds = model.value
            for b in batches:
                columns = np.ascontiguousarray(binned(b.column("x"), thresholds).T)
                label, margin, lost = b.column("label").to_numpy() == 1, np.zeros(b.num_rows), []
                for t in trees:
                    margin += t.values[t.leaves(columns)]
                    p = np.clip(probability(margin), 1e-15, 1 - 1e-15)
                    lost.append(-np.log(np.where(label, p, 1 - p)).sum())
                yield pa.RecordBatch.from_arrays([pa.array(range(len(trees)), pa.int32()), pa.array(lost),
                                                  pa.array([b.num_rows] * len(trees), pa.int64())], ["tree", "lost", "n"])

        found = data.select("label", vector_to_array("features").alias("x")).mapInArrow(add_up, "tree int, lost double, n long") \
            .groupBy("tree").agg((F.sum("lost") / F.sum("n")).alias("loss")).collect()
        by_tree = {r.tree: r.loss for r in found}
        return [by_tree.get(i, float("nan")) for i in range(len(self.trees))]
