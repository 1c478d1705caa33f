"""Book text jobs: records, sentences, normalized sentences and word n-gram statistics.

Bodies are split at blank CRLF lines into records and at the literal ". " into sentences. After the
split the rows are re-distributed by (book, record), so one long book does not keep the tokenizing
and n-gram work inside the single task that scanned it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.text import (
    ngram_counts, normalize_sentences, split_records, split_sentences, top_ngrams, word_tokens,
)
from quarry.sources.tables import read_table

RECORD_DELIMITER = "\r\n\r\n"
SENTENCE_SEPARATOR = ". "


def book_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each book body split into records at blank CRLF lines: (book_id, rec_no, record)."""
    books = read_table(spark, data_dir, "books").select("book_id", "body")
    return split_records(books, "body", ["book_id"], RECORD_DELIMITER)


def _spread(df: DataFrame, spark: SparkSession) -> DataFrame:
    # Records of one book are scattered over all shuffle partitions for the per-sentence work.
    return df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "book_id", "rec_no")


def book_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records split at every literal period-space, empty pieces kept: (book_id, rec_no, sent_no, sentence)."""
    records = _spread(book_records(spark, data_dir), spark)
    return split_sentences(records, "record", ["book_id", "rec_no"], SENTENCE_SEPARATOR)


def book_normalized_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences as lower-case word tokens joined by single spaces; token-less sentences dropped."""
    return normalize_sentences(book_sentences(spark, data_dir), "sentence")


def _sentence_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    # Sentences without tokens stay: they have no n-grams, and a filter would extract every sentence's tokens twice.
    return book_sentences(spark, data_dir).select("book_id", word_tokens(F.col("sentence")).alias("tokens"))


def book_ngram_counts(spark: SparkSession, data_dir: str, max_n: int = 5) -> DataFrame:
    """Occurrences of every word n-gram (n = 1..max_n) over all books: (n, ngram, cnt)."""
    return ngram_counts(_sentence_tokens(spark, data_dir), "tokens", [], max_n)


def book_top_ngrams(spark: SparkSession, data_dir: str, k: int = 5, max_n: int = 5) -> DataFrame:
    """The k most frequent n-grams for each n, ties by n-gram code points: (n, rnk, ngram, cnt)."""
    top = top_ngrams(_sentence_tokens(spark, data_dir), "tokens", [], max_n, k)
    return top.select("n", "rnk", "ngram", "cnt")


def book_top_ngrams_per_book(spark: SparkSession, data_dir: str, k: int = 5, max_n: int = 5) -> DataFrame:
    """The k most frequent n-grams for each book and n: (book_id, n, rnk, ngram, cnt)."""
    top = top_ngrams(_sentence_tokens(spark, data_dir), "tokens", ["book_id"], max_n, k)
    return top.select("book_id", "n", "rnk", "ngram", "cnt")


# DuckDB statement of the same n-gram counts, used by the tests as an independent check.
BOOK_NGRAM_COUNTS_SQL = r"""
WITH b AS (
  SELECT book_id, CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS body
  FROM books),
r AS (
  SELECT book_id, generate_subscripts(p, 1) AS i, unnest(p) AS record, len(p) AS np
  FROM (SELECT book_id, string_split(body, chr(13) || chr(10) || chr(13) || chr(10)) AS p FROM b)),
r2 AS (SELECT * FROM r WHERE NOT (i = np AND record = '')),
s AS (SELECT book_id, i AS rec_no, unnest(string_split(record, '. ')) AS sentence FROM r2),
t AS (SELECT book_id, list_transform(regexp_extract_all(sentence, '[\p{L}\p{N}_]+'), lambda x: lower(x)) AS toks
      FROM s),
t2 AS (SELECT * FROM t WHERE len(toks) > 0),
g AS (SELECT n, array_to_string(toks[i:i + n - 1], ' ') AS ngram
      FROM t2, range(1, 6) AS rn(n), range(1, len(toks) + 1) AS ri(i)
      WHERE i + n - 1 <= len(toks))
SELECT CAST(n AS INTEGER) AS n, ngram, count(*) AS cnt FROM g GROUP BY n, ngram
"""

BOOK_TOP_NGRAMS_SQL = f"""
WITH c AS ({BOOK_NGRAM_COUNTS_SQL}),
r AS (SELECT n, CAST(row_number() OVER (PARTITION BY n ORDER BY cnt DESC, ngram) AS INTEGER) AS rnk,
             ngram, cnt FROM c)
SELECT n, rnk, ngram, cnt FROM r WHERE rnk <= 5
"""
