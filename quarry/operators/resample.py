"""Reproducible resampling from distinct-value counts.

Seeds come from a keyed hash of (seed, group, trial), so the draws do not depend on how the input
is partitioned or ordered.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stream_seed(*parts) -> int:
    digest = hashlib.md5(":".join(str(p) for p in parts).encode()).hexdigest()
    return int(digest[:16], 16)


def multinomial_trials(vc: DataFrame, group: str, value: str, trials: int, seed: int,
                       fraction: float) -> DataFrame:
    """For each group and trial 1..trials, how often each distinct value is drawn in
    floor(fraction * n) draws with replacement. Input ``(group, value, c)``; output
    ``(group, trial, value, k)``.

    The work per group is proportional to its number of distinct values, not its rows.
    """
    schema = f"{group} {vc.schema[group].dataType.simpleString()}, trial int, " \
             f"{value} {vc.schema[value].dataType.simpleString()}, k long"

    def draw(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(value, kind="mergesort")
        counts = pdf["c"].to_numpy(dtype="float64")
        n = counts.sum()
        size = int(np.floor(fraction * n))
        key = pdf[group].iloc[0]
        out = []
        for t in range(1, trials + 1):
            rng = np.random.default_rng(_stream_seed(seed, key, t))
            k = rng.multinomial(size, counts / n)
            out.append(pd.DataFrame({group: key, "trial": t, value: pdf[value].to_numpy(), "k": k}))
        return pd.concat(out, ignore_index=True)

    return vc.groupBy(group).applyInPandas(draw, schema).filter(F.col("k") > 0)
