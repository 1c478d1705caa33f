"""License notices in documents: fixed phrases, and an exact containment join with notice templates."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.llm.common import written
from quarry.llm.notices import OPENINGS, WHOLE
from quarry.sources.tables import read_table

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
TEMPLATES = (*OPENINGS.items(), *WHOLE.items())
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of the whole text: runs of letters, digits and non-ASCII characters, in lower case; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN), "")


def phrase_starts(words: Column, phrase: str) -> Column:
    """Ascending word positions (from 0) where the phrase's words stand one after the other."""
    parts = phrase.split()

    def here(i: Column) -> Column:
        found = F.get(words, i) == parts[0]
        for k, part in enumerate(parts[1:], 1):
            found = found & F.coalesce(F.get(words, i + k) == part, F.lit(False))
        return found

    # Only documents that have the phrase's last word walk their positions.
    return F.when(F.array_contains(words, parts[-1]), F.filter(F.sequence(F.lit(0), F.size(words) - 1), here)).otherwise(
        F.array().cast("array<int>"))


def _split_templates(templates: Iterable[tuple[str, str]]) -> list[tuple[str, list[str]]]:
    return [(label, [w for w in re.split(_BETWEEN, text.lower()) if w]) for label, text in templates]


def _block_matches(docs: DataFrame, templates: list[tuple[str, set[str]]], span: int, order: dict[str, int],
                   threshold: float) -> DataFrame:
    """Matches of templates of at most ``span`` words with blocks of twice that length, one starting every ``span``."""
    rows = []
    for label, words in templates:
        ranked = sorted(words, key=order.__getitem__)
        need = math.ceil(threshold * len(ranked) - 1e-9)
        rows += [(w, label, ranked, need, place) for place, w in enumerate(ranked[:len(ranked) - need + 1])]
    prefixes = docs.sparkSession.createDataFrame(
        rows, "word string, label string, template array<string>, need int, place int")
    seeds = F.array(*[F.lit(w) for w in sorted({r[0] for r in rows})])
    ordered = F.array(*[F.lit(w) for w in sorted(set().union(*[words for _, words in templates]), key=order.__getitem__)])
    blocks = docs.where(F.arrays_overlap("known", seeds)).select(
        "doc_id", "known", F.explode(F.sequence(F.lit(0), F.size("known") - 1, F.lit(span))).alias("first_block_word"))
    # Intersecting from the ordered side leaves each block's words in the global order.
    blocks = blocks.select("doc_id", "first_block_word", F.array_intersect(
        ordered, F.slice("known", F.col("first_block_word") + 1, 2 * span)).alias("block"))
    found = blocks.select("*", F.posexplode("block").alias("at", "word")).join(F.broadcast(prefixes), "word").where(
        (F.size("block") >= F.col("need"))
        & (1 + F.least(F.size("block") - F.col("at") - 1, F.size("template") - F.col("place") - 1)
           + F.least("at", "place") >= F.col("need")))
    shared = F.size(F.array_intersect("block", "template"))
    return found.where(shared >= F.col("need")).select(
        "doc_id", "first_block_word", "label", (shared / F.size("template")).alias("containment")).distinct()


def template_matches(docs: DataFrame, templates: Iterable[tuple[str, str]], threshold: float = 0.8) -> DataFrame:
    """Blocks of (doc_id, known) that hold at least ``threshold`` of a template's distinct words.

    ``known`` has an entry for every word of the text, null where no template has the word. Blocks
    are two to four times as long as a template and overlap by half, so no notice falls between them.
    Template words are ordered by how many documents have them, rarest first. A block that meets the
    threshold must have one of the first few words of a template (prefix filter), enough words at all
    (length filter), and enough words left on both sides from the first shared word on (positional
    filter); what remains is counted exactly. Returns doc_id, first_block_word, label and containment.
    """
    lists = _split_templates(templates)
    counted = docs.select(F.explode(F.array_distinct(F.array_compact("known"))).alias("word")).groupBy("word").count()
    frequency = {r["word"]: r["count"] for r in counted.collect()}  # at most the templates' words
    vocabulary = {w for _, words in lists for w in words}
    order = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w)))}
    by_span: dict[int, list[tuple[str, set[str]]]] = {}
    for label, words in lists:
        by_span.setdefault(1 << (len(words) - 1).bit_length(), []).append((label, set(words)))
    return reduce(DataFrame.unionAll, [_block_matches(docs, some, span, order, threshold)
                                       for span, some in sorted(by_span.items())])


def scan_licenses(docs: DataFrame, templates: Iterable[tuple[str, str]] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """License phrases and notices of every whole text of (doc_id, text); null texts count as empty.

    ``templates`` are (label, notice) pairs. Returns doc_id, n_words, n_base, first_word, last_word,
    base_labels, labels and score: 1 where a phrase stands, else the best containment of a template.
    Every row is kept, also repeated ones, and other columns are ignored. Rows that share a doc_id
    share template labels; rows without one get phrase labels only. Texts are split into words once;
    what the templates need of them is written to the shared folder.
    """
    templates = tuple(templates)
    vocabulary = sorted({w for _, words in _split_templates(templates) for w in words})
    worded = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    starts = [phrase_starts(F.col("words"), p).alias(f"p{k}") for k, p in enumerate(PHRASES)]
    base = worded.select("doc_id", F.size("words").cast("long").alias("n_words"), *starts,
                         F.transform("words", lambda w: F.when(w.isin(vocabulary), w)).alias("known"))
    places = F.concat(*[F.col(f"p{k}") for k in range(len(PHRASES))])
    labels = F.filter(F.array(*[F.when(F.size(f"p{k}") > 0, label) for k, label in enumerate(PHRASES.values())]),
                      lambda x: x.isNotNull())
    base = written(base.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"), labels.alias("_base"), "known"), "license-words")
    notices = template_matches(base, templates, threshold).groupBy("doc_id").agg(
        F.collect_set("label").alias("notices"), F.max("containment").alias("best"))
    every = F.array_union("_base", F.coalesce("notices", F.array().cast("array<string>")))
    return base.drop("known").join(notices, "doc_id", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort(F.array_distinct("_base")), ",").alias("base_labels"),
        F.array_join(F.array_sort(every), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of all documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
