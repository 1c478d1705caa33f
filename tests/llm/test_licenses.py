"""License scan against a plain-Python version, on notices inside long, odd and repeated texts."""

import re

import numpy as np

from quarry.llm.licenses import PHRASES, scan_licenses
from quarry.llm.notices import OPENINGS, WHOLE

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_scan(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in found]
    return (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found})))


def test_phrases_match_plain_python(spark):
    rng = np.random.default_rng(5)
    parts = ["MIT", "License", "license,", "apache", "general", "public", "ÉCOLE", "K", "İ", "12", "_", "\t\n", "''"]
    texts = [" ".join(rng.choice(parts, rng.integers(0, 60))) for _ in range(150)]
    texts += ["", None, " -- ", "mitlicense", "x " * 200_000 + "General-Public LICENSE"]
    rows = [(i, t, "own", 7) for i, t in enumerate(texts)]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, labels string, known long")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_scan(texts[r.doc_id]), r.doc_id
        assert 0 <= r.score <= 1


def test_each_notice_gets_its_own_label_wherever_it_stands(spark):
    rng = np.random.default_rng(6)
    filler = [f"w{i}" for i in range(300)]
    rows = []
    for label, notice in [*OPENINGS.items(), *WHOLE.items()]:
        for before in (0, 13, 31, 127, 300):
            rows.append((len(rows), f"{' '.join(rng.choice(filler, before))} {notice}\n{' '.join(rng.choice(filler, 40))}", label))
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, want string")).collect()}
    assert {i: got[i].labels for i, _, _ in rows} == {i: want for i, _, want in rows}


def test_threshold_is_exact_and_repeated_rows_stay(spark):
    notice = [("ten", "a b c d e f g h i j")]
    rows = [(1, "a b c d e f g h"), (2, "a b c d e f g x"), (3, "j i h g f e d c"), (4, "a a a a a a a a b b"),
            (1, "a b c d e f g h"), (None, "a b c d e f g h"), (None, "MIT license")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), notice).collect()
    assert sorted((r.doc_id or 0, r.labels, r.score) for r in got) == [
        (0, "", 0.0), (0, "mit", 1.0), (1, "ten", 0.8), (1, "ten", 0.8), (2, "", 0.0), (3, "ten", 0.8), (4, "", 0.0)]
