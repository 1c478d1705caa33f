"""Binary classification helpers on MLlib: feature assembly, scoring, folds and permutations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators import order


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Dense feature vector from numeric columns (nulls must be filled first)."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(df)


def class1_probability(scored: DataFrame | None = None, prob_col: str = "probability") -> Column:
    """Probability of class 1 from an MLlib probability vector."""
    return vector_to_array(F.col(prob_col))[1]


def hashed_rank(df: DataFrame, key: str, seed: int) -> DataFrame:
    """Adds ``rank`` (1..n): a random order from a keyed hash, computed with a distributed rank."""
    h = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key))).withColumn("_g", F.lit(0))
    ranked = order.positions(h.select("_g", "_h"), ["_g"], "_h")
    return h.join(ranked.select("_h", F.col("i").alias("rank"), "n"), "_h").drop("_g", "_h")


def balanced_folds(df: DataFrame, key: str, folds: int, seed: int) -> DataFrame:
    """Adds ``fold`` in 0..folds-1 with sizes differing by at most one, from a keyed random order."""
    return hashed_rank(df, key, seed).withColumn("fold", ((F.col("rank") - 1) % folds).cast("int")).drop("rank", "n")


def with_cyclic_partner(df: DataFrame, key: str, vec_col: str, seed: int) -> DataFrame:
    """Adds ``partner``: the vector of the next row in a keyed random cycle over all rows, so that
    taking one feature from the partner permutes that feature among the rows."""
    ranked = hashed_rank(df, key, seed)
    nxt = ranked.select(F.col("rank").alias("_r"), F.col(vec_col).alias("partner"))
    target = F.when(F.col("rank") == F.col("n"), F.lit(1)).otherwise(F.col("rank") + 1)
    return ranked.withColumn("_r", target).join(nxt, "_r").drop("_r", "rank", "n")


def permuted_copies(df: DataFrame, vec_col: str, n_features: int) -> DataFrame:
    """One copy of every row per feature j, with feature j taken from the row's partner.

    The rows are dealt over all shuffle partitions first: their copies are many, however few they are.
    """
    j = F.explode(F.sequence(F.lit(0), F.lit(n_features - 1))).alias("j")
    out = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))).select("*", j)
    return out.withColumn(vec_col, array_to_vector(F.transform(
        vector_to_array(F.col(vec_col)), lambda x, i: F.when(i == F.col("j"), F.element_at(vector_to_array(F.col("partner")), i + 1)).otherwise(x))))
