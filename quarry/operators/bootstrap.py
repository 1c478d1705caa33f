"""Poisson bootstrap over distinct-value counts.

Giving every row an independent Poisson(1) weight per replicate approximates drawing n rows with
replacement (Oza and Russell, 2001). Rows that share a value can be drawn together: the sum of c
independent Poisson(1) weights is Poisson(c). Random streams are keyed by (seed, value), so the
replicates do not depend on partitioning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _key_seed(seed: int, value) -> int:
    return int(hashlib.md5(f"{seed}:{value!r}".encode()).hexdigest()[:16], 16)


def poisson_replicate_sums(vc: DataFrame, value: str, replicates: int, seed: int) -> DataFrame:
    """Per replicate b = 1..replicates: ``sw`` (total weight), ``sw_x`` and ``sw_xx``.

    ``vc`` holds distinct values with counts ``c``. Each task emits one partial row per replicate;
    the final sums need a single small aggregation.
    """

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sw = np.zeros(replicates)
        sx = np.zeros(replicates)
        sxx = np.zeros(replicates)
        for pdf in batches:
            for v, c in zip(pdf[value].to_numpy(dtype="float64"), pdf["c"].to_numpy(dtype="float64")):
                w = np.random.default_rng(_key_seed(seed, float(v))).poisson(c, replicates)
                sw += w
                sx += w * v
                sxx += w * v * v
        yield pd.DataFrame({"b": np.arange(1, replicates + 1), "sw": sw, "sw_x": sx, "sw_xx": sxx})

    parts = vc.select(value, "c").mapInPandas(draw, "b long, sw double, sw_x double, sw_xx double")
    return parts.groupBy("b").agg(F.sum("sw").alias("sw"), F.sum("sw_x").alias("sw_x"),
                                  F.sum("sw_xx").alias("sw_xx")).filter(F.col("sw") > 0)
