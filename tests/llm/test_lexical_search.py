"""Dual-tree search against scoring every pair, on small made-up texts."""

import math
import re
from collections import Counter

import numpy as np

from quarry.llm.lexical_search import ItemTree, Search, rank_documents, words

DOCS = "doc_id long, text string, item_id string, score int"
ITEMS = "item_id long, text string, rank string"


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m.group().lower(), w) for w in found]


def plain(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        best: dict = {}
        for i, c in counts:
            m = 25 + 75 * sum(c.values()) * n_docs // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if t in c)
            if score > best.get(i, 0):
                best[i] = score
        ranked = sorted(best.items(), key=lambda x: (-x[1], x[0]))[:k]
        out += [(item, r, i, s) for r, (i, s) in enumerate(ranked, 1)]
    return sorted(out)


def test_words_of_long_and_odd_texts():
    for text in (None, "", "  ", "É_Été-9 x\x1cy z ÀB", "ab cd " * 50):
        for size in (1, 7, 1 << 20):
            assert [w.decode() for some in words(text, size) for w in some] == terms(text)


def test_rank_against_every_pair(spark):
    rng = np.random.default_rng(8)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "THE", "the"]
    share = 1 / np.arange(1, 64)
    make = lambda n: " ".join(rng.choice(vocabulary, n, p=share / share.sum()))
    docs = [(i, make(int(rng.integers(1, 60)))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "..."), (403, docs[7][1]), (3, docs[7][1]), (3, docs[7][1]), (404, "w1 " * 5000)]
    items = [(i, make(int(rng.integers(1, 25)))) for i in range(30)] + [(30, None), (31, "-"), (32, "unheard of"), (33, "w5 w5 w5")]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], DOCS).repartition(3)
    asked = spark.createDataFrame([(*i, "x") for i in items + items[:2]], ITEMS)
    for k, block, size in ((10, 64, 4 << 20), (1, 1000, 300)):
        out = rank_documents(frame, asked, k, block_docs=block, item_bytes=size).collect()
        assert sorted(tuple(r) for r in out) == plain(docs, items, k)


def test_whole_batches_are_skipped():
    rows = np.kron(np.eye(32), np.ones((64, 1))) * np.arange(1, 2049)[::-1, None]
    search = Search(ItemTree([{i: 1} for i in range(32)], np.ones(32, np.int64)), 5)
    search.show(list(range(2048)), rows)
    assert search.scored < 0.02 * 32 * 2048
    assert search.best[0].keys() == set(range(64 * search.tree.order[0], 64 * search.tree.order[0] + 5))


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    some = spark.createDataFrame([(1, "word", "x")], ITEMS)
    assert rank_documents(docs, items).collect() == [] and rank_documents(docs, some).collect() == []
