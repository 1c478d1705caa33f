"""Ranked lexical search by a dual-tree: hierarchies over search items and over documents, pruned in pairs.

Every node of either tree holds the largest value below it in each coordinate (term). The product of
two such vectors bounds the score of any item below one node with any document below the other. If
it falls short of the weakest ``k``-th score that these items already have, the whole batch of pairs
is skipped. Only pairs of leaves that survive are scored, so the results are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.llm.common import written
from quarry.sources.tables import read_table

# Bytes of ASCII letters (as small letters), ASCII digits and all other characters stand for themselves.
_WORD_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))


def words(text: str | None, slice_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in lists, each from about ``slice_bytes`` of it: runs of letters, digits and non-ASCII characters."""
    raw = (text or "").encode().translate(_WORD_BYTES)
    at = 0
    while at < len(raw):
        end = raw.find(b" ", at + slice_bytes)
        end = len(raw) if end < 0 else end
        yield raw[at:end].split()
        at = end


def term_vectors(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """doc_id, n_words and, for those of ``terms`` that a text holds, their numbers and occurrences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {t: i for i, t in enumerate(terms)}
        for batch in batches:
            sizes, held = [], []
            for text in batch.column("text"):
                n, found = 0, Counter()
                for some in words(text.as_py()):
                    n += len(some)
                    found.update(filter(number.__contains__, some))
                sizes.append(n)
                held.append(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array([[number[t] for t in h] for h in held], pa.list_(pa.int32())),
                 pa.array([list(h.values()) for h in held], pa.list_(pa.int64()))],
                names=["doc_id", "n_words", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_words long, terms array<int>, counts array<long>")


class ItemTree:
    """A hierarchy over items: level 0 holds the items, every node above the maxima of up to ``fan`` nodes below it.

    Items are sorted by their weightiest term first, so that neighbours have terms in common.
    """

    def __init__(self, items: list[dict[int, int]], weights: np.ndarray, fan: int = 4):
        self.order = sorted(range(len(items)), key=lambda i: max(((int(weights[t]), t) for t in items[i]), default=(0, 0)))
        self.terms = np.array(sorted(set().union(*items)), np.int64)
        column = {t: c for c, t in enumerate(self.terms.tolist())}
        heaviest = max(sum(i.values()) for i in items) * int(weights.max(initial=1)) * 10 ** 6
        # Doubles are exact up to 2^53, which takes an item of some hundred thousand words to reach.
        self.kind = np.float64 if heaviest < 1 << 53 else np.int64
        leaves = np.zeros((len(items), len(self.terms)), self.kind)
        for row, i in enumerate(self.order):
            for t, count in items[i].items():
                leaves[row, column[t]] = count
        self.levels, self.fan = [leaves], fan
        while len(self.levels[-1]) > 1:
            self.levels.append(np.maximum.reduceat(self.levels[-1], np.arange(0, len(self.levels[-1]), fan), axis=0))


class Search:
    """The best ``k`` documents of every item of a tree, over all documents shown to it so far."""

    def __init__(self, tree: ItemTree, k: int, leaf: int = 8, fan: int = 4):
        self.tree, self.k, self.leaf, self.fan = tree, k, leaf, fan
        self.best: list[dict[int | None, int]] = [{} for _ in tree.order]
        self.weakest = [np.ones(len(level), tree.kind) for level in tree.levels]
        self.scored = 0

    def show(self, ids: list[int | None], rows: np.ndarray) -> None:
        """Search a block of documents, given as term weights in the tree's columns."""
        # Documents with the same weightiest term stand together, which keeps the maxima above them low.
        order = np.lexsort((-rows.sum(axis=1), rows.argmax(axis=1)))
        self.ids, levels = [ids[i] for i in order.tolist()], [rows[order]]
        levels.append(np.maximum.reduceat(levels[0], np.arange(0, len(rows), self.leaf), axis=0))
        while len(levels[-1]) > 1:
            levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), self.fan), axis=0))
        self.documents = levels
        top = len(self.tree.levels) - 1
        self._visit(len(levels) - 1, 0, top, np.arange(len(self.tree.levels[top])))

    def _visit(self, high: int, node: int, level: int, items: np.ndarray) -> None:
        """Pair one document node with item nodes of one level; both sides then go a level down."""
        held = self.documents[high][node]
        while True:
            items = items[self.tree.levels[level][items] @ held >= self.weakest[level][items]]
            if not len(items):
                return
            down = level
            if level:
                down, fan = level - 1, self.tree.fan
                items = (items[:, None] * fan + np.arange(fan)).ravel()
                items = items[items < len(self.tree.levels[down])]
            if high > 1:
                below = range(node * self.fan, min((node + 1) * self.fan, len(self.documents[high - 1])))
                for child in below:
                    self._visit(high - 1, child, down, items)
                return
            if not level:
                self._score(node, items)
                return
            level = down

    def _score(self, node: int, items: np.ndarray) -> None:
        first = node * self.leaf
        scores = self.documents[0][first:first + self.leaf] @ self.tree.levels[0][items].T
        self.scored += scores.size
        changed = False
        for row, col in zip(*(x.tolist() for x in np.nonzero(scores >= self.weakest[0][items]))):
            best, score, doc = self.best[items[col]], int(scores[row, col]), self.ids[first + row]
            if score <= best.get(doc, 0):
                continue
            best[doc] = score
            if len(best) > self.k:
                # Of equal scores the smaller ids stay, before rows without an id.
                del best[min(best, key=lambda d: (best[d], d is not None, -(d or 0)))]
            if len(best) == self.k:
                self.weakest[0][items[col]] = min(best.values())
                changed = True
        if changed:
            for level in range(1, len(self.weakest)):
                below = self.weakest[level - 1]
                self.weakest[level] = np.minimum.reduceat(below, np.arange(0, len(below), self.tree.fan))


def _groups(items: list[dict[int, int]], most_terms: int, most_items: int) -> list[list[int]]:
    """Runs of items with few enough terms together for one dense matrix."""
    groups: list[list[int]] = []
    held: set[int] = set()
    for i, own in enumerate(items):
        if not groups or len(groups[-1]) == most_items or len(held | own.keys()) > most_terms:
            groups.append([])
            held = set()
        groups[-1].append(i)
        held |= own.keys()
    return groups


def _search_block(docs: DataFrame, items: list, k: int, block_docs: int) -> DataFrame:
    """Rank all documents for a bounded list of (item_id, text) rows."""
    counts = [Counter(w for some in words(r.text) for w in some) for r in items]
    terms = sorted(set().union(*counts))
    number = {t: i for i, t in enumerate(terms)}
    wanted = [{number[t]: c for t, c in own.items()} for own in counts]
    vectors = written(term_vectors(docs, terms), "term-vectors")
    total = vectors.agg(F.count_if(F.col("n_words") > 0).alias("docs"), F.sum("n_words").alias("words")).first()
    n_docs, n_words = total.docs, total.words or 0
    weights = np.zeros(len(terms), np.int64)
    for r in vectors.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        weights[r.t] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["count"] + 1)))
    ids = [r.item_id for r in items]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = [g for g in _groups(wanted, 4096, 256) if any(wanted[i] for i in g)]
        searches = [Search(ItemTree([wanted[i] for i in g], weights), k) for g in groups]
        column = np.full(len(terms), -1)
        for batch in batches:
            for at in range(0, batch.num_rows, block_docs):
                part = batch.slice(at, block_docs)
                names = part.column("doc_id").to_pylist()
                sizes = part.column("n_words").to_pylist()
                norm = np.array([25 + 75 * n * n_docs // max(1, n_words) for n in sizes], np.int64)
                held = part.column("terms")
                row = np.repeat(np.arange(len(names)), np.diff(held.offsets.to_numpy()))
                term, count = held.flatten().to_numpy(), part.column("counts").flatten().to_numpy()
                value = weights[term] * (10 ** 9 * count // (1000 * count + 8 * norm[row]))
                for search in searches:
                    own = search.tree.terms
                    column[own] = np.arange(len(own))
                    use = column[term] >= 0
                    rows = np.zeros((len(names), len(own)), search.tree.kind)
                    rows[row[use], column[term[use]]] = value[use]
                    column[own] = -1
                    search.show(names, rows)
        found = [(ids[g[i]], doc, score) for g, s in zip(groups, searches)
                 for i, best in zip(s.tree.order, s.best) for doc, score in best.items()]
        yield pa.RecordBatch.from_arrays([pa.array([f[c] for f in found], pa.int64()) for c in range(3)],
                                         names=["item_id", "doc_id", "score"])

    return vectors.where(F.size("terms") > 0).mapInArrow(run, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_docs: int = 1024,
                   item_bytes: int = 4 << 20) -> DataFrame:
    """The ``k`` best documents of (doc_id, text) for every item of (item_id, text): item_id, rank, doc_id, score.

    Rare terms weigh more, repeats of a term less and less, and terms of long documents less. Only
    scores above 0 count; of equal ones the smaller doc_id ranks first. Items are sent to all tasks,
    about ``item_bytes`` of their text at a time. Null and empty texts match nothing. Of rows that
    share an item_id the smallest text counts. Document rows that share a doc_id are documents of
    their own in the statistics, but take one place in a ranking, that of the best of them.
    """
    asked = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // item_bytes)
    schema = "item_id long, rank int, doc_id long, score long"
    found = None
    for b in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).collect()
        if any(w for r in part for w in words(r.text)):
            own = _search_block(docs, part, k, block_docs)
            found = own if found is None else found.unionAll(own)
    if found is None:
        return docs.sparkSession.createDataFrame([], schema)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.groupBy("item_id", "doc_id").agg(F.max("score").alias("score")).withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
