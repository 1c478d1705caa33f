"""Text operators: record and sentence splitting, word tokens and n-gram counting.

All splitting and token extraction stays inside JVM expressions (``split``, ``regexp_extract_all``,
higher-order array functions). Only the counting of sorted n-grams runs in Python, on Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

# A word token: a maximal run of Unicode letters, Unicode digits/numbers and underscore.
WORD_PATTERN = r"[\p{L}\p{N}_]+"

BOM = "﻿"


def split_records(docs: DataFrame, text_col: str, key_cols: list[str],
                  delimiter: str = "\r\n\r\n", strip_bom: bool = True) -> DataFrame:
    """One row per record of ``text_col`` split on the literal ``delimiter``.

    One leading byte-order mark is removed first, and an empty final piece (a body ending in the
    delimiter) is dropped. Returns ``key_cols + [rec_no, record]``; ``rec_no`` is 0-based.
    """
    body = F.col(text_col)
    if strip_bom:
        body = F.when(body.startswith(BOM), F.expr(f"substring({text_col}, 2)")).otherwise(body)
    # Split once and take the piece count before the generator: expressions listed beside a
    # generator are evaluated per output row, which would re-split a whole body for every record.
    staged = docs.select(*key_cols, F.split(body, _literal_regex(delimiter), -1).alias("_p")) \
        .select(*key_cols, F.size("_p").alias("_n"), "_p")
    exploded = staged.select(*key_cols, "_n", F.posexplode("_p").alias("rec_no", "record"))
    keep = ~((F.col("rec_no") == F.col("_n") - 1) & (F.col("record") == ""))
    return exploded.filter(keep).select(*key_cols, F.col("rec_no").cast("int"), "record")


def split_sentences(records: DataFrame, text_col: str, key_cols: list[str],
                    separator: str = ". ") -> DataFrame:
    """One row per piece of ``text_col`` split on the literal ``separator``; empty pieces kept."""
    pieces = F.split(F.col(text_col), _literal_regex(separator), -1)
    return records.select(*key_cols, F.posexplode(pieces).alias("sent_no", "sentence")) \
        .withColumn("sent_no", F.col("sent_no").cast("int"))


def word_tokens(text: Column) -> Column:
    """Array of lower-cased word tokens (maximal runs of letters, digits and underscore)."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), lambda t: F.lower(t))


def normalize_sentences(sentences: DataFrame, text_col: str = "sentence") -> DataFrame:
    """Replace ``text_col`` by its tokens joined with single spaces; sentences without tokens drop."""
    toks = word_tokens(F.col(text_col))
    return (sentences.withColumn("_toks", toks)
            .filter(F.size("_toks") > 0)
            .withColumn(text_col, F.array_join("_toks", " "))
            .drop("_toks"))


def ngram_windows(tokens: Column, max_n: int = 5) -> Column:
    """For every token, the ``max_n`` tokens from there on (fewer at the end) joined by single spaces."""
    @F.arrow_udf("array<string>")
    def windows(joined: pa.Array) -> pa.Array:
        text, offsets, spaces, first = _spaced(joined)
        size = np.where(np.diff(offsets) > 0, np.diff(first) + 1, 0)
        rows = np.append(0, size.cumsum())
        number = np.arange(rows[-1]) - np.repeat(rows[:-1], size)  # of the token in its sentence
        space = np.repeat(first[:-1], size) + number
        begin = np.where(number == 0, np.repeat(offsets[:-1], size), spaces.take(space - 1, mode="clip") + 1)
        end = np.where(number + max_n >= np.repeat(size, size), np.repeat(offsets[1:], size),
                       spaces.take(space + max_n - 1, mode="clip"))
        return pa.ListArray.from_arrays(pa.array(rows, pa.int32()), _cut(text, begin, end))

    return windows(F.coalesce(F.array_join(tokens, " "), F.lit("")))


def _spaced(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a string column, where its rows begin and end, its spaces (never none) and the first space of each row."""
    column = column.cast(pa.string())
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:][:len(column) + 1].astype(np.int64)
    text = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    spaces = np.flatnonzero(text == ord(" "))
    return text, offsets, spaces if len(spaces) else np.zeros(1, np.int64), np.searchsorted(spaces, offsets)


def _cut(text: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """The pieces of ``text`` from each begin to its end as strings."""
    length = end - begin
    to = np.append(0, length.cumsum())
    shift, cut = begin - to[:-1], np.empty(to[-1], np.uint8)
    parts = np.append(np.searchsorted(to, np.arange(0, to[-1], 1 << 18)), len(begin))  # the places take eight times the text
    for a, b in zip(parts[:-1], parts[1:]):
        cut[to[a]:to[b]] = text[np.arange(to[a], to[b]) + np.repeat(shift[a:b], length[a:b])]
    return pa.StringArray.from_buffers(len(begin), pa.py_buffer(to.astype(np.int32)), pa.py_buffer(cut))


def ngram_counts(sentences: DataFrame, tokens_col: str, group_cols: list[str] | None = None,
                 max_n: int = 5) -> DataFrame:
    """Occurrences of every n-gram (n = 1..max_n) within sentences, grouped by ``group_cols``.

    Single tokens repeat so often that each task counts its own before they are shuffled. Every longer n-gram
    begins a window, so only windows of two or more tokens are shuffled, dealt by their first two tokens. Sorted
    windows hold equal n-grams one after another: each task counts them in one pass and keeps no table of them.
    Tokens hold no spaces or control characters, as those of ``word_tokens``.
    """
    keys = group_cols or []
    # A plain explode would first filter by the size of the array, and so extract the tokens twice.
    single = sentences.select(*keys, F.lit(1).alias("n"), F.explode_outer(tokens_col).alias("ngram")).filter("ngram is not null") \
        .groupBy(*keys, "n", "ngram").agg(F.count(F.lit(1)).alias("cnt"))
    if max_n == 1:
        return single
    windows = _dealt_windows(sentences, tokens_col, keys, max_n, 2).filter(F.contains("ngram", F.lit(" ")))
    return single.unionByName(_counted(windows, keys, range(2, max_n + 1)))


def top_ngrams(sentences: DataFrame, tokens_col: str, group_cols: list[str] | None = None, max_n: int = 5,
               k: int = 5) -> DataFrame:
    """The ``k`` most frequent n-grams of each group and n with their rank, ties by n-gram code points.

    All windows that begin with the same tokens of a group are in one task. So counts there are final, and a task
    passes on only n-grams that can still be among the first ``k``. Within groups, windows are dealt by their first
    token. Without groups a frequent token would fill one task, so they are dealt by their first two tokens, and
    the counts of single tokens are added up once more.
    """
    keys, lead = [*(group_cols or []), "n"], 1 if group_cols else 2
    counts = _counted(_dealt_windows(sentences, tokens_col, keys[:-1], max_n, lead), keys[:-1], range(1, max_n + 1), k, lead) \
        .groupBy(*keys, "ngram").agg(F.sum("cnt").alias("cnt"))
    return top_k_per_group(counts, keys, [F.col("cnt").desc(), F.col("ngram").asc()], k)


def _dealt_windows(sentences: DataFrame, tokens_col: str, keys: list[str], max_n: int, lead: int) -> DataFrame:
    """One row per window; those of a group that begin with the same ``lead`` tokens are in one partition."""
    return sentences.select(*keys, F.explode(ngram_windows(F.col(tokens_col), max_n)).alias("ngram")) \
        .repartition(int(sentences.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys, F.substring_index("ngram", " ", lead))


def _counted(windows: DataFrame, keys: list[str], sizes: range, most: int | None = None, lead: int = 2) -> DataFrame:
    schema = StructType([*(windows.schema[k] for k in keys), StructField("n", IntegerType(), False),
                         StructField("ngram", StringType(), False), StructField("cnt", LongType(), False)])
    return windows.sortWithinPartitions(*keys, "ngram").mapInArrow(_prefix_counter(keys, sizes, most, lead), schema)


def _prefix_counter(keys: list[str], sizes: range, most: int | None,
                    lead: int = 2) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the first n tokens of sorted windows for each n of ``sizes``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: dict[int, pa.Table] = {}  # the last n-gram of each n may go on in the next batch
        for batch in filter(len, batches):
            for n, found in _prefixes(batch, keys, sizes, most, lead):
                if n in last:
                    found = pa.concat_tables([_added(pa.concat_tables([last[n], found.slice(0, 1)]), keys), found.slice(1)])
                last[n] = found.slice(len(found) - 1)
                yield from found.slice(0, len(found) - 1).to_batches()
        for found in last.values():
            yield from found.to_batches()
    return run


def _prefixes(batch: pa.RecordBatch, keys: list[str], sizes: range, most: int | None,
              lead: int) -> Iterator[tuple[int, pa.Table]]:
    """For each n the different first n tokens of sorted windows, with their counts. With ``most`` and from ``lead`` tokens,
    only the most frequent of each key, besides the first and the last, whose counts may be incomplete."""
    text, offsets, spaces, first = _spaced(batch.column("ngram"))
    size = np.diff(first) + 1
    begin, done = offsets[:-1], offsets[:-1]
    new_key = _new_keys(batch, keys)
    same = ~new_key  # as the row before: the keys and the tokens up to ``done``
    for n in sizes:
        full = size >= n
        if not full.any():
            return
        end = np.where(size == n, offsets[1:], spaces.take(first[:-1] + n - 1, mode="clip"))
        rows = np.flatnonzero(same & full)
        rows = rows[full[rows - 1]]
        rows = rows[(end - done)[rows] == (end - done)[rows - 1]]
        equal = pc.equal(_cut(text, done[rows], end[rows]), _cut(text, done[rows - 1], end[rows - 1]))
        same = np.zeros(len(full), bool)
        same[rows[equal.to_numpy(zero_copy_only=False)]] = True
        starts = np.flatnonzero(full & ~same)
        counts = np.diff(np.append(full.cumsum()[starts] - 1, full.sum()))
        if most is not None and n >= lead:
            kept = _most_frequent(new_key.cumsum()[starts], counts, most)
            kept[[0, -1]] = True
            starts, counts = starts[kept], counts[kept]
        columns = {k: batch.column(k).take(pa.array(starts)) for k in keys}
        yield n, pa.table(columns | {"n": pa.array(np.full(len(starts), n, np.int32)),
                                     "ngram": _cut(text, begin[starts], end[starts]), "cnt": pa.array(counts)})
        done = np.where(full, end, done)


def _new_keys(rows: pa.RecordBatch | pa.Table, keys: list[str]) -> np.ndarray:
    """Marks the first row and those that differ from the row before in a key; null keys are equal."""
    new = np.arange(len(rows)) == 0
    for key in keys:
        column = rows.column(key)
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        code = column.dictionary_encode("encode").indices.to_numpy()
        new[1:] |= code[1:] != code[:-1]
    return new


def _most_frequent(group: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """Marks the ``most`` highest counts of each group, of equal counts the first; groups ascend."""
    order = np.lexsort((-counts, group))
    kept = np.zeros(len(group), bool)
    kept[order[np.arange(len(group)) - np.searchsorted(group, group) < most]] = True
    return kept


def _added(pair: pa.Table, keys: list[str]) -> pa.Table:
    """Two rows as one with their counts added, if they have the same keys and n-gram."""
    if _new_keys(pair, [*keys, "ngram"])[1]:
        return pair
    return pair.slice(0, 1).set_column(pair.schema.get_field_index("cnt"), "cnt", pa.array([pc.sum(pair.column("cnt")).as_py()]))


def top_k_per_group(df: DataFrame, by: list[str], order: list[Column], k: int,
                    rank_col: str = "rnk") -> DataFrame:
    """First ``k`` rows of each group by ``order`` (a total order, ties broken by the caller).

    ``row_number() <= k`` over a partitioned window is planned with a per-task group limit
    before the shuffle, so each task ships at most k rows per group.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k) \
        .withColumn(rank_col, F.col(rank_col).cast("int"))


def _literal_regex(text: str) -> str:
    """Escape ``text`` so Spark's regex ``split`` treats it literally."""
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)
