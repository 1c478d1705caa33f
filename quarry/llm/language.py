"""Language identification: each document as a mixture of languages, fitted by expectation-maximisation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.common import held_out, text_slices
from quarry.sources.tables import read_table

SLOTS = 1 << 16
BLOCK = 16  # consecutive n-grams that share one language


def _fold_bytes() -> np.ndarray:
    """Bytes as n-grams see them: ASCII letters in lower case, other ASCII as blanks."""
    table = np.arange(256, dtype=np.uint8)
    for b in range(128):
        table[b] = ord(chr(b).lower()) if chr(b).isalpha() else 32
    return table


def _ngram_slots(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash slot for the four bytes that end at each byte; texts begin after blanks."""
    folded = _fold_bytes()[raw]
    # Latin letters with accents in upper case follow the byte C3; their lower case lies 32 higher.
    upper = np.flatnonzero((raw[:-1] == 0xC3) & (raw[1:] >= 0x80) & (raw[1:] <= 0x9E)) + 1
    folded[upper] += 32
    slots = folded.astype(np.uint32) * np.uint32(2654435761)
    for k, factor in ((1, 2246822519), (2, 3266489917), (3, 668265263)):
        back = np.empty_like(folded)
        back[k:] = folded[:-k] if k < len(folded) else 0
        for j in range(k):
            at = starts[:-1] + j
            back[at[at < starts[1:]]] = 32
        slots += back.astype(np.uint32) * np.uint32(factor)
        slots ^= slots >> np.uint32(13)
    slots *= np.uint32(2654435761)
    return slots >> np.uint32(16)


def fit_languages(docs: DataFrame, rows_per_language: int = 1500) -> tuple[list[str], np.ndarray]:
    """Learn n-gram log probabilities of every language from (doc_id, text, lang) rows outside the held-out fold.

    Texts are read whole; about ``rows_per_language`` rows of a language, picked by a hash of their
    id, bound what is read. Returns the language names and an array (slots, languages).
    """
    known = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    names = sorted(counts)
    if not names:
        return [], np.zeros((SLOTS, 0), np.float32)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    share = F.create_map(*[x for k, n in counts.items() for x in (F.lit(k), F.lit(rows_per_language / n))])
    sample = known.where(draw < F.element_at(share, F.col("lang"))).select("lang", "text").repartition(8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((len(names), SLOTS), np.int64)
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for first, end, raw, starts in text_slices(batch, "text"):
                slots = _ngram_slots(raw, starts) if len(raw) else np.zeros(0, np.uint32)
                for i in range(first, end):
                    a, b = starts[i - first], starts[i - first + 1]
                    seen[names.index(langs[i])] += np.bincount(slots[a:b], minlength=SLOTS)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(names)), pa.int32()), pa.array([s.tobytes() for s in seen])],
                                         names=["lang", "counts"])

    total = np.full((len(names), SLOTS), 0.5)
    for row in sample.mapInArrow(count, "lang int, counts binary").toLocalIterator():
        total[row["lang"]] += np.frombuffer(row["counts"], np.int64)
    return names, np.log(total / total.sum(axis=1, keepdims=True)).T.astype(np.float32).copy()


def _mixtures(likely: np.ndarray, of: np.ndarray, begins: np.ndarray, size: np.ndarray, share: np.ndarray,
              steps: int) -> tuple[np.ndarray, np.ndarray]:
    """EM for all texts at once: language shares, and the log likelihood of each text under them."""
    for _ in range(steps):
        joint = likely * share[of]
        joint /= joint.sum(axis=1, keepdims=True)
        share = np.add.reduceat(joint, begins, axis=0) / size[:, None]
    return share, np.add.reduceat(np.log((likely * share[of]).sum(axis=1)), begins)


def _block_logs(raw: np.ndarray, table: np.ndarray, starts: np.ndarray, blocks: np.ndarray,
                slice_blocks: int = 1 << 16) -> np.ndarray:
    """Log likelihood of every block under every language, a slice of the text at a time to bound memory."""
    logs = np.empty((len(blocks), table.shape[1]), np.float32)
    for at in range(0, len(blocks), slice_blocks):
        own = blocks[at:at + slice_blocks]
        low, high = int(own[0]), int(blocks[at + slice_blocks]) if at + slice_blocks < len(blocks) else len(raw)
        lead = min(4, low)  # the first n-grams reach back three bytes, of which the first may be half a letter
        inside = starts[(starts > low - lead) & (starts < high)] - (low - lead)
        slots = _ngram_slots(raw[low - lead:high], np.concatenate([[0], inside, [high - low + lead]]))
        logs[at:at + slice_blocks] = np.add.reduceat(table[slots[lead:]], own - low, axis=0)
    return logs


def language_mixture(raw: np.ndarray, starts: np.ndarray, table: np.ndarray, steps: int = 8) -> np.ndarray:
    """Language shares of every (non-empty) text.

    Blocks of n-grams are the draws of the mixture. Starting from all languages, the smallest one
    is dropped again and again; the set with the best likelihood less half a log of the number of
    blocks per language is kept.
    """
    size = -(-np.diff(starts) // BLOCK)
    of = np.repeat(np.arange(len(size)), size)
    begins = np.concatenate([[0], np.cumsum(size)[:-1]])
    logs = _block_logs(raw, table, starts, starts[of] + BLOCK * (np.arange(len(of)) - begins[of]))
    top = logs.max(axis=1, keepdims=True)
    likely = np.exp(np.maximum(logs - top, -60)).astype(np.float64)
    n, k = len(size), table.shape[1]
    share, fit = _mixtures(likely, of, begins, size, np.full((n, k), 1.0 / k), steps)
    best, best_cost = share, fit - 0.5 * k * np.log(size + 1)
    for left in range(k - 1, 0, -1):
        share = share.copy()
        smallest = np.where(share > 0, share, 2).argmin(axis=1)
        share[np.arange(n), smallest] = 0
        share = np.maximum(share, 1e-12 * (share > 0))
        share /= np.maximum(share.sum(axis=1, keepdims=True), 1e-300)
        share, fit = _mixtures(likely, of, begins, size, share, max(1, steps // 2) if left > 1 else 1)
        cost = fit - 0.5 * left * np.log(size + 1)
        better = cost > best_cost
        best = np.where(better[:, None], share, best)
        best_cost = np.where(better, cost, best_cost)
    return best


def identify_languages(docs: DataFrame, names: list[str], table: np.ndarray, carry: tuple[str, ...] = ()) -> DataFrame:
    """Predict the language of every whole text of (doc_id, text).

    Returns doc_id, lang_pred (the language with the largest share), score (that share), and
    languages, the chosen set by falling share. Texts that are null or have no letter are "und"
    with score 0, and so is every text if no language could be learned. Equal shares go to the first
    language by name. Repeated rows are predicted alike, and long texts are read in slices. Columns named in ``carry``
    come along under their names with "_" before them.
    """
    kept = docs.select("doc_id", "text", *[F.col(c).alias(f"_{c}") for c in carry])
    schema = ", ".join(["doc_id long, lang_pred string, score double, languages array<string>",
                        *(f"`{n}` {t}" for n, t in kept.dtypes[2:])])
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for first, end, raw, starts in text_slices(batch, "text"):
                n = end - first
                pred, score, sets = ["und"] * n, [0.0] * n, [[] for _ in range(n)]
                ascii_letter = np.concatenate([[0], np.cumsum(((raw | 32) >= 97) & ((raw | 32) <= 122), dtype=np.int32)])
                lettered = ascii_letter[starts[1:]] > ascii_letter[starts[:-1]]
                for i in np.flatnonzero(~lettered & (np.diff(starts) > 0)):
                    lettered[i] = any(map(str.isalpha, texts[first + int(i)].as_py()))
                rows = np.flatnonzero(lettered)
                if names and len(rows):
                    own = np.repeat(lettered, np.diff(starts))
                    share = language_mixture(raw[own], np.concatenate([[0], np.cumsum(np.diff(starts)[rows])]),
                                             shared.value)
                    for i, s in zip(rows, share):
                        order = np.argsort(-s, kind="stable")
                        pred[i], score[i] = names[order[0]], float(min(1.0, s[order[0]]))
                        sets[i] = [names[j] for j in order if s[j] > 1e-6]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:end], pa.array(pred), pa.array(score, pa.float64()),
                     pa.array(sets, pa.list_(pa.string())), *(batch.column(f"_{c}")[first:end] for c in carry)],
                    names=["doc_id", "lang_pred", "score", "languages", *(f"_{c}" for c in carry)])

    return kept.mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs, *fit_languages(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "languages")
