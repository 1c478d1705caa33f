"""Toxicity scores: gradient-boosted trees over dense text features, with isotonic calibration."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.common import held_out, written
from quarry.sources.tables import read_table

# Common English insults, so that a small set of labels still has a lexicon.
INSULTS = frozenset("""idiot moron stupid loser scum trash pathetic disgusting worthless clown dumb fool jerk
creep imbecile filth vermin""".split())
# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = frozenset("""you your yours yourself du dich dir dein deine tu te toi ton ta tes vous votre
vos ti tus usted ustedes vosotros""".split())

STEM = 5  # letters of a word's beginning that the lexicon also counts, for inflected and joined forms

_WORD = re.compile(r"[^\W\d_]+")
_MASKED = re.compile(r"[A-Za-z][0-9@$!*#%&]+[A-Za-z]")
_CAPITALS = bytes(range(65, 91))
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def text_features(text: str, lexicon: dict[str, float]) -> list[float]:
    """Lexicon densities, closeness to the reader, capitals, punctuation and obfuscation of a whole text."""
    words = _WORD.findall(text.lower())
    n = len(words)
    hits = [i for i, w in enumerate(words) if w[:STEM] in lexicon or w in lexicon or w in INSULTS]
    weights = [lexicon.get(words[i], lexicon.get(words[i][:STEM], 0.0)) for i in hits]
    near = 0.0
    if hits:
        you = [i for i, w in enumerate(words) if w in SECOND_PERSON]
        if you:
            near = 1.0 / min(min(abs(i - j) for j in (you[k - 1], you[k % len(you)]))
                             for i in hits for k in [_after(you, i)])
    raw = text.encode()
    size = len(raw) + 20.0
    return [len(hits) / (n + 20.0), sum(words[i] in INSULTS for i in hits) / (n + 20.0), math.log1p(len(hits)),
            sum(weights) / (n + 20.0), max(weights, default=0.0), sum(weights), near,
            (len(raw) - len(raw.translate(None, _CAPITALS))) / size, text.count("!") / size,
            (len(raw) - len(raw.translate(None, _MARKS))) / size, len(_MASKED.findall(text)) / (n + 20.0),
            math.log1p(n)]


def _after(places: list[int], i: int) -> int:
    from bisect import bisect_left

    return bisect_left(places, i)


def labelled_sample(docs: DataFrame, labels: DataFrame, most_per_class: int = 8000) -> DataFrame:
    """(doc_id, text, toxic) for at most about ``most_per_class`` rows of each label outside the held-out fold."""
    known = labels.select("doc_id", "toxic").where(
        ~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).distinct()
    counts = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    share = F.when(F.col("toxic") == 1, most_per_class / max(1, counts.get(1, 0))).otherwise(
        most_per_class / max(1, counts.get(0, 0)))
    # The draw bounds the broadcast side at about two classes of rows of two numbers.
    picked = F.broadcast(known.where(draw < share))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(picked, "doc_id")


def learn_lexicon(sample: DataFrame, least_contexts: int = 5, least_odds: float = 8.0) -> dict[str, float]:
    """Words and word beginnings that toxic rows use far more than others, with their log odds.

    A word counts once for each different word before it, so copies of one text count once.
    """
    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part, seen = batch.slice(at, 200), set()
                for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
                    words = _WORD.findall(text.lower())
                    seen.update((w, before, toxic) for before, w in zip(["", *words], words))
                    seen.update((w[:STEM], before, toxic) for before, w in zip(["", *words], words) if len(w) > STEM)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s[0] for s in seen], pa.string()), pa.array([s[1] for s in seen], pa.string()),
                     pa.array([s[2] for s in seen], pa.int32())], names=["word", "before", "toxic"])

    pairs = sample.mapInArrow(contexts, "word string, before string, toxic int").groupBy(
        F.xxhash64("before").alias("before"), "word").agg(F.max("toxic").alias("bad"), F.min("toxic").alias("all_bad"))
    words = pairs.groupBy("word").agg(F.sum("bad").alias("t"), F.sum(1 - F.col("all_bad")).alias("c"))
    totals = sample.agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).first()
    prior = (totals["n"] - (totals["t"] or 0) + 1.0) / ((totals["t"] or 0) + 1.0)
    odds = (F.col("t") + 0.5) / (F.col("c") + 0.5) * F.lit(prior)
    rows = words.where((F.col("t") >= least_contexts) & (odds >= least_odds)).select("word", F.log(odds).alias("w"))
    return {r["word"]: r["w"] for r in rows.collect()}


def with_features(df: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """Replace ``text`` by its feature vector, ``features``; other columns stay."""
    others = [c for c in df.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [text_features(t.as_py() or "", lexicon) for t in part.column("text")]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), pa.array(found, pa.list_(pa.float64()))],
                                                 names=[*others, "f"])

    schema = ", ".join([*(f"`{c}` {t}" for c, t in df.drop("text").dtypes), "f array<double>"])
    return df.mapInArrow(run, schema).withColumn("features", array_to_vector("f")).drop("f")


def score_toxicity(docs: DataFrame, labels: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) for toxicity as ``labels`` (doc_id, toxic) mark it.

    Three quarters of the labelled sample fit the trees; the rest calibrates their margin. A
    thousandth of the score is the margin itself, which ranks texts inside a calibration step.
    Null texts count as empty. With one class or no labels, every score is that class's share.
    Returns doc_id, score (0 to 1), predicted, and the columns of ``carry`` with "_" before their names.
    """
    carried = [F.col(c).alias(f"_{c}") for c in carry]
    names = [f"_{c}" for c in carry]
    sample = written(labelled_sample(docs, labels), "labelled")
    classes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(classes) < 2:
        share = float(max(classes, default=0))
        return docs.select("doc_id", F.lit(share).alias("score"), F.lit(int(share >= 0.5)).alias("predicted"), *carried)
    lexicon = learn_lexicon(sample)
    known = written(with_features(sample, lexicon).withColumn(
        "fit", F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(4)) > 0).coalesce(4), "features")
    fit, rest = known.where("fit"), known.where("not fit")
    if fit.select("toxic").distinct().count() < 2 or rest.select("toxic").distinct().count() < 2:
        fit = rest = known
    trees = GBTClassifier(labelCol="toxic", maxIter=40, maxDepth=4, stepSize=0.2, minInstancesPerNode=5, seed=5,
                          cacheNodeIds=False).fit(fit)

    def margin(df: DataFrame) -> DataFrame:
        return trees.transform(df).withColumn("margin", vector_to_array("probability")[1])

    steps = IsotonicRegression(featuresCol="margin", labelCol="toxic", predictionCol="calibrated").fit(
        margin(rest).select("margin", F.col("toxic").cast("double").alias("toxic")))
    scored = steps.transform(margin(with_features(docs.select("doc_id", "text", *carried), lexicon)))
    score = F.least(F.lit(1.0), F.greatest(F.lit(0.0), 0.999 * F.col("calibrated") + 0.001 * F.col("margin")))
    return scored.select("doc_id", score.alias("score"), *names).select(
        "doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), *names)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned from the labels outside the held-out fold."""
    scored = score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
