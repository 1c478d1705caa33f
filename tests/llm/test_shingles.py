"""Shingle sets of long texts, which are hashed in pieces."""

import numpy as np

from quarry.llm.shingles import shingle_sets


def sets(texts, **options):
    data = [t.encode() for t in texts]
    starts = np.cumsum([0, *map(len, data)])
    return shingle_sets(np.frombuffer(b"".join(data), np.uint8), starts, **options)


def test_pieces_do_not_change_a_set():
    rng = np.random.default_rng(8)
    parts = ["a", "bc", "Straße", "x" * 90, " " * 70, "\n\t", "D"]
    texts = [" ".join(rng.choice(parts, n)) for n in (1, 3, 4, 5, 6, 40, 400)] + ["y" * 500, " " * 500, ""]
    for text in texts:
        whole = sets([text])[0]
        for piece in (1, 7, 64):
            assert np.array_equal(sets([text], piece=piece)[0], whole), (text[:40], piece)


def test_sets_match_plain_python():
    texts = ["a b c d e f", "A  b\tc d\ne F", "a b c d e", "b c d e f", "a b", "ab", "", "a b c d e a b c d e"]
    found = sets(texts)
    plain = []
    for t in texts:
        w = t.lower().split()
        plain.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    for x, a in zip(found, plain):
        for y, b in zip(found, plain):
            assert len(x) == len(a) and len(np.intersect1d(x, y)) == len(a & b)
