from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from quarry.operators.text import (
    _prefix_counter, ngram_counts, ngram_windows, split_records, split_sentences, top_ngrams, word_tokens,
)
from quarry.plans import books
from tests.conftest import assert_same_rows, duck


def test_top_ngrams_match_sql(spark, sf001):
    got = books.book_top_ngrams(spark, sf001).collect()
    exp = duck(sf001).execute(books.BOOK_TOP_NGRAMS_SQL).fetchall()
    assert_same_rows(got, exp, key_len=2)
    assert {r.n for r in got} == {1, 2, 3, 4, 5}


def test_ngram_counts_match_sql(spark, sf001):
    got = books.book_ngram_counts(spark, sf001)
    exp = duck(sf001).execute(f"SELECT count(*), sum(cnt) FROM ({books.BOOK_NGRAM_COUNTS_SQL})").fetchall()[0]
    row = got.agg(F.count("*"), F.sum("cnt")).collect()[0]
    assert (row[0], row[1]) == (exp[0], exp[1])


def test_ngrams_do_not_cross_sentences(spark):
    df = spark.createDataFrame([(1, "A b. A b c")], "id long, text string")
    sents = split_sentences(df, "text", ["id"]).select(word_tokens(F.col("sentence")).alias("t"))
    rows = {(r.n, r.ngram): r.cnt for r in ngram_counts(sents, "t", [], 2).collect()}
    assert rows[(2, "a b")] == 2 and rows[(2, "b c")] == 1 and (2, "b a") not in rows


def test_one_window_per_token_is_shuffled(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), ([],)], "t array<string>")
    assert [r[0] for r in df.select(ngram_windows(F.col("t"), 2)).collect()] == [["a b", "b c", "c"], []]


def test_single_tokens_are_counted_before_the_shuffle(spark):
    # Only the longer n-grams need the windows, so the plan reads them once. Null keys and empty sentences keep their meaning.
    df = spark.createDataFrame([(1, ["a", "b", "a"]), (None, ["a"]), (2, []), (2, None), (1, ["c"])], "book int, t array<string>")
    found = ngram_counts(df, "t", ["book"], 2)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [
        (1, 1, "a", 2), (1, 1, "b", 1), (1, 1, "c", 1), (None, 1, "a", 1), (1, 2, "a b", 1), (1, 2, "b a", 1)]))


def test_ngram_counts_over_many_batches(spark):
    # Made-up sentences whose words begin alike; batches are so short that equal n-grams lie in several.
    words = ["a", "ab", "a_b", "é", "ab1"]
    rows = [(None if i % 3 == 0 else i % 3, [words[i * j * j % 5] for j in range(i % 9)]) for i in range(200)]
    want = Counter((g, n, " ".join(t[i:i + n])) for g, t in rows for n in range(1, 6) for i in range(len(t) - n + 1))
    df = spark.createDataFrame(rows, "g int, t array<string>")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        got = ngram_counts(df, "t", ["g"]).collect()
        total = ngram_counts(df, "t").collect()
        top = top_ngrams(df, "t", ["g"], k=3).collect()
    finally:
        spark.conf.set(size, before)
    ranked = {(g, n): sorted((-cnt, ngram) for (h, m, ngram), cnt in want.items() if (h, m) == (g, n))[:3] for g, n, _ in want}
    assert {(r.g, r.n, r.rnk): (-r.cnt, r.ngram) for r in top} == {(*k, i): x for k, v in ranked.items() for i, x in enumerate(v, 1)}
    assert len(top) == sum(map(len, ranked.values()))
    assert len(got) == len(want) and {(r.g, r.n, r.ngram): r.cnt for r in got} == want
    overall = Counter()
    for (_, n, ngram), cnt in want.items():
        overall[n, ngram] += cnt
    assert len(total) == len(overall) and {(r.n, r.ngram): r.cnt for r in total} == overall


def test_a_task_passes_on_only_ngrams_that_can_be_in_the_top():
    windows = sorted(f"w{i % 400} x y" for i in range(900))
    batches = [pa.RecordBatch.from_pydict({"g": [1] * 300, "ngram": windows[i:i + 300]}) for i in (0, 300, 600)]
    found = pa.Table.from_batches(_prefix_counter(["g"], range(1, 4), 2)(iter(batches))).to_pylist()
    assert sum(r["cnt"] for r in found if r["n"] == 1) == 900
    pairs = sorted((-r["cnt"], r["ngram"]) for r in found if r["n"] == 2)
    assert len(pairs) <= 3 * 4 and pairs[:2] == [(-3, "w0 x"), (-3, "w1 x")]


def test_a_task_passes_on_only_single_tokens_of_a_group_that_can_be_in_the_top(spark):
    windows = pa.RecordBatch.from_pydict({"g": [1] * 900, "ngram": sorted(f"w{i % 400} x" for i in range(900))})
    found = pa.Table.from_batches(_prefix_counter(["g"], range(1, 3), 2, lead=1)(iter([windows]))).to_pylist()
    single = sorted((-r["cnt"], r["ngram"]) for r in found if r["n"] == 1)
    assert len(single) <= 4 and single[:2] == [(-3, "w0"), (-3, "w1")]
    df = spark.createDataFrame([(1, ["a", "b"])], "g int, t array<string>")
    dealt = {bool(g): top_ngrams(df, "t", g)._jdf.queryExecution().executedPlan().toString() for g in (["g"], [])}
    assert "substring_index(ngram#" in dealt[True] and ",  , 1), " in dealt[True] and ",  , 2), " in dealt[False]


def test_top_ngrams_of_books_with_odd_rows(spark, tmp_path):
    # Made-up books: two rows share an id, one id is missing, and two books have no words.
    rows = [(1, "A b. a"), (1, "a B"), (None, "c c"), (2, None), (3, ". ,")]
    spark.createDataFrame(rows, "book_id long, body string").write.parquet(str(tmp_path / "books.parquet"))
    found = {tuple(r) for r in books.book_top_ngrams_per_book(spark, str(tmp_path)).collect()}
    assert found == {(1, 1, 1, "a", 3), (1, 1, 2, "b", 2), (1, 2, 1, "a b", 2), (None, 1, 1, "c", 2), (None, 2, 1, "c c", 1)}


def test_top_ngrams_per_book(spark, tmp_path):
    # Made-up books: each word follows from the place, so some n-grams repeat and many counts tie.
    bodies = {b: ". ".join(" ".join(f"W{i * i * (b + j) % 7}" for i in range(j % 8)) for j in range(60)) for b in (1, 2)}
    spark.createDataFrame(list(bodies.items()), "book_id long, body string").write.parquet(str(tmp_path / "books.parquet"))
    want = []
    for b, body in bodies.items():
        sentences = [s.lower().split() for s in body.split(". ")]
        for n in range(1, 6):
            counts = Counter(" ".join(t[i:i + n]) for t in sentences for i in range(len(t) - n + 1))
            top = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:5]
            want += [(b, n, k, ngram, cnt) for k, (ngram, cnt) in enumerate(top, 1)]
    assert sorted(map(tuple, books.book_top_ngrams_per_book(spark, str(tmp_path)).collect())) == want


def test_ngrams_are_dealt_once_by_their_first_two_tokens(spark):
    df = spark.createDataFrame([(1, [f"w{i * j % 11}" for i in range(30)]) for j in range(1, 11)], "book int, t array<string>")
    dealt = ngram_counts(df, "t", ["book"]).filter("n > 1").select(
        "book", F.substring_index("ngram", " ", 2).alias("head"), F.spark_partition_id().alias("task"))
    tasks = dealt.groupBy("book", "head").agg(F.collect_set("task").alias("tasks")).collect()
    assert {len(r.tasks) for r in tasks} == {1} and len({r.tasks[0] for r in tasks}) > 1


def test_records_strip_bom_and_drop_empty_tail(spark):
    body = "﻿one\r\ntwo\r\n\r\n\r\n\r\nthree\r\n\r\n"
    df = spark.createDataFrame([(7, body)], "book_id long, body string")
    recs = [tuple(r) for r in split_records(df, "body", ["book_id"]).orderBy("rec_no").collect()]
    assert recs == [(7, 0, "one\r\ntwo"), (7, 1, ""), (7, 2, "three")]


def test_unicode_tokens(spark):
    df = spark.createDataFrame([("Café it's 2024_x!",)], "s string")
    assert df.select(word_tokens(F.col("s"))).first()[0] == ["café", "it", "s", "2024_x"]
