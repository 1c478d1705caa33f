"""Order statistics without single-task windows.

Rank-based statistics (quartiles, hinges, Q-Q positions, lagged neighbours) normally need a window
ordered over a whole group, which runs a group in one task. Here values are first collapsed to
distinct ``(group, value, c)`` counts (map-side partial aggregation) and sorted into ranges that
Spark cuts at sampled quantiles, so every task gets about as many rows, however concentrated the
values or the groups are. Each task adds up the counts of its own rows; a small table of range
totals then shifts them to ranks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from quarry.session import shared_dir

RANK_RUN = 65_536  # ranks that one row is expanded to at most


def value_counts(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Distinct ``(by..., value)`` with their multiplicity ``c``; null values are left out."""
    return df.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("c"))


def range_counts(vc: DataFrame, by: list[str], value: str) -> DataFrame:
    """Distinct value counts in sorted ranges: adds ``part``, the range, and ``within``, the rows of the
    group in this range up to and including the value.

    The result is checkpointed: a lost range is read again instead of being cut anew elsewhere.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, carried = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            keys = [batch.column(k) for k in by]
            same = np.ones(n, bool)
            same[0] = last == [k[0].as_py() for k in keys]
            for k in keys:
                now, before = k.slice(1), k.slice(0, n - 1)
                equal = pc.or_(pc.fill_null(pc.equal(now, before), False), pc.and_(pc.is_null(now), pc.is_null(before)))
                same[1:] &= equal.to_numpy(zero_copy_only=False)
            c = batch.column("c").to_numpy()
            total = np.cumsum(c)
            starts = np.flatnonzero(~same)
            if same[0]:
                starts = np.insert(starts, 0, 0)
            within = total - np.repeat((total - c)[starts], np.diff(np.append(starts, n)))
            if same[0]:
                within[:starts[1] if len(starts) > 1 else n] += carried
            last, carried = [k[n - 1].as_py() for k in keys], within[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(n, part, np.int32)), pa.array(within)],
                                             names=[*batch.schema.names, "part", "within"])

    shared_dir(vc.sparkSession)
    schema = StructType([*vc.schema.fields, StructField("part", IntegerType()), StructField("within", LongType())])
    return vc.repartitionByRange(*by, value).sortWithinPartitions(*by, value).mapInArrow(add, schema).checkpoint()


def cumulative_counts(vc: DataFrame, by: list[str], value: str) -> DataFrame:
    """Add ``cum`` (rows with value <= this one) and ``n`` (group size) to distinct value counts.

    ``vc`` holds one row per distinct ``(by..., value)`` with a count ``c``. Rows with a null in ``by``
    are left out.
    """
    ranges = range_counts(vc, by, value)
    totals = ranges.groupBy(*by, "part").agg(F.max("within").alias("_in"))
    before = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select(*by, "part", F.coalesce(F.sum("_in").over(before), F.lit(0)).alias("_shift"),
                           F.sum("_in").over(Window.partitionBy(*by)).alias("n"))
    return ranges.join(shifts, [*by, "part"]).withColumn("cum", F.col("_shift") + F.col("within")).drop("part", "within", "_shift")


def value_at(value: str, position: Column) -> Column:
    """Aggregate over cumulative counts: the value holding 1-based sorted ``position``."""
    return F.min(F.when(F.col("cum") >= position, F.col(value)))


def quantile_type7(value: str, p: float) -> list[Column]:
    """Pieces of the linear-interpolation quantile at ``p`` (position 1 + p(n - 1)).

    Returns aggregate columns ``_lo, _hi`` (values at the floor and ceiling positions); combine
    with ``interpolate``.
    """
    h = F.lit(1.0) + F.lit(p) * (F.col("n") - 1)
    return [value_at(value, F.floor(h)), value_at(value, F.ceil(h))]


def quantiles(df: DataFrame, by: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Exact linear-interpolation quantiles (R type 7) per group: ``by..., n, <name>...``."""
    cum = cumulative_counts(value_counts(df, by, value), by, value)
    aggs = [F.first("n").alias("n")]
    for name, p in probs.items():
        lo, hi = quantile_type7(value, p)
        aggs += [lo.alias(f"_{name}_lo"), hi.alias(f"_{name}_hi")]
    out = cum.groupBy(*by).agg(*aggs)
    for name, p in probs.items():
        h = F.lit(1.0) + F.lit(p) * (F.col("n") - 1)
        frac = h - F.floor(h)
        lo, hi = F.col(f"_{name}_lo").cast("double"), F.col(f"_{name}_hi").cast("double")
        out = out.withColumn(name, lo + frac * (hi - lo)).drop(f"_{name}_lo", f"_{name}_hi")
    return out


def positions(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Every non-null value with its 1-based rank ``i`` in ascending order within its group.

    Repeated values get consecutive ranks. Output: ``by..., i, value, n``.
    """
    cum = cumulative_counts(value_counts(df, by, value), by, value)
    # A value repeated very often is cut into runs of ranks first, which are spread over the tasks.
    runs = cum.select(*by, value, "n", "cum", F.explode(
        F.sequence(F.col("cum") - F.col("c") + 1, F.col("cum"), F.lit(RANK_RUN))).alias("_from"))
    return runs.repartition(*by, "_from").select(
        *by, F.explode(F.sequence("_from", F.least(F.col("_from") + (RANK_RUN - 1), F.col("cum")))).alias("i"),
        value, "n")


def rank_spans(df: DataFrame, by: str, value: str, share: float) -> DataFrame:
    """Intervals that hold floor(share * n) readings of consecutive rank: ``by, low, high``.

    One interval per distinct value with enough readings from it on. Its end is looked up within a
    run of ranks, so no task holds a whole group.
    """
    cum = cumulative_counts(value_counts(df, [by], value), [by], value).withColumn("_first", F.col("cum") - F.col("c"))
    starts = cum.select(by, F.explode(F.sequence(F.floor(F.col("_first") / RANK_RUN), F.floor((F.col("cum") - 1) / RANK_RUN)))
                        .alias("_run"), F.col("_first").alias("_rank"), F.lit(0).alias("_asks"), F.col(value).alias("_value"))
    last = F.col("_first") + F.floor(F.col("n") * share) - 1
    asked = cum.where((last >= F.col("_first")) & (last < F.col("n"))).select(
        by, F.floor(last / RANK_RUN).alias("_run"), last.alias("_rank"), F.lit(1).alias("_asks"), F.col(value).alias("_value"))
    upto = Window.partitionBy(by, "_run").orderBy("_rank", "_asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.unionByName(asked).withColumn(
        "high", F.last(F.when(F.col("_asks") == 0, F.col("_value")), ignorenulls=True).over(upto)).where(
        "_asks = 1").select(by, F.col("_value").alias("low"), "high")
