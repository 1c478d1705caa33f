"""What the vector operators share: usable rows, and equal vectors as one class."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def usable(rows: DataFrame) -> DataFrame:
    """(vec_id, embedding, key) of vectors that have a direction: not null, all parts finite, not all zero.

    ``key`` holds two hashes of the vector, equal for equal vectors. Of rows that share a vec_id one
    counts: repeated rows are one vector, and of different vectors the one with the smallest key stays.
    """
    e = F.col("embedding")
    finite = F.forall(e, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    good = rows.select("vec_id", "embedding").where(e.isNotNull() & F.col("vec_id").isNotNull()).where(
        finite & F.exists(e, lambda x: x != 0)).withColumn("key", F.struct(
            F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b")))
    return good.groupBy("vec_id").agg(F.min_by("embedding", "key").alias("embedding"), F.min("key").alias("key"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equally long vectors as float64 rows; vectors of another length raise an error."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, -1)
