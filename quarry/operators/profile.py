"""Column profiles of wide tables.

Per-column statistics are computed either as one wide aggregate (one pass, one partial row per
task) and unpivoted afterwards, or over a long ``(col, value)`` form where distinct values are
collapsed with counts before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StringType

from quarry.operators.clean import is_missing


def numeric_columns(df: DataFrame, cols: Sequence[str] | None = None) -> list[str]:
    cols = cols or df.columns
    return [c for c in cols if isinstance(df.schema[c].dataType, NumericType)]


def string_columns(df: DataFrame, cols: Sequence[str] | None = None) -> list[str]:
    cols = cols or df.columns
    return [c for c in cols if isinstance(df.schema[c].dataType, StringType)]


def long_values(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), blank_is_missing: bool = True) -> DataFrame:
    """One row per input row and column: ``keep..., col, num, str, missing``.

    ``num`` holds numeric values as double and ``str`` string values; ``missing`` marks nulls (and
    empty strings when ``blank_is_missing``).
    """
    items = []
    for c in cols:
        typ, name = df.schema[c].dataType, "`" + c.replace("`", "``") + "`"
        label = c.replace("\\", "\\\\").replace("'", "\\'")
        is_str = isinstance(typ, StringType)
        # Integers also travel as text: doubles would merge large ones.
        num = "null" if is_str else name
        text = name if is_str or isinstance(typ, IntegralType) else "null"
        missing = f"{name} is null" + (f" or {name} = ''" if is_str and blank_is_missing else "")
        items.append(f"named_struct('col', '{label}', 'num', cast({num} as double), 'str', cast({text} as string), "
                     f"'missing', {missing})")
    # One SQL text: building hundreds of columns call by call takes longer than reading a small table.
    return df.select(*keep, F.explode(F.expr(f"array({', '.join(items)})")).alias("_v")).select(*keep, "_v.*")


def value_profile(long: DataFrame, by: Sequence[str] = ("col",)) -> DataFrame:
    """Per column from a long form: n_rows, n_missing, n_distinct (non-missing distinct values,
    plus one when any value is missing), min, mean and max of numeric values."""
    by = list(by)
    vals = long.groupBy(*by, "num", "str", "missing").agg(F.count(F.lit(1)).alias("c"))
    ok = ~F.col("missing")
    return vals.groupBy(*by).agg(
        F.sum("c").alias("n_rows"),
        F.sum(F.when(F.col("missing"), F.col("c")).otherwise(0)).alias("n_missing"),
        (F.count_if(ok) + F.max(F.col("missing").cast("int"))).alias("n_distinct"),
        F.min(F.when(ok, F.col("num"))).alias("min"),
        (F.sum(F.when(ok, F.col("num") * F.col("c"))) / F.sum(F.when(ok & F.col("num").isNotNull(), F.col("c")))).alias("mean"),
        F.max(F.when(ok, F.col("num"))).alias("max"))


def missing_counts(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Missing count per column (one wide aggregate), unpivoted: ``by..., col, n_rows, n_missing``."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.sum(is_missing(df, c).cast("long")).alias(f"m__{c}") for c in cols]
    wide = df.groupBy(*by).agg(*aggs)
    long = wide.select(*by, "_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("col"), F.col(f"`m__{c}`").alias("n_missing")) for c in cols])).alias("_m"))
    return long.select(*by, "_m.col", F.col("_rows").alias("n_rows"), "_m.n_missing")


def pairwise_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sufficient statistics of every column pair a < b over rows where both are present:
    ``a, b, ca, cb, n, sa, sb, saa, sbb, sab`` (column indexes into ``cols``; sums are around ca and cb).

    Each task folds its rows into p x p matrices with NumPy (one matrix product per statistic) and
    emits one partial row per pair; a grouped sum combines the tasks. The cost is one pass over the
    rows and a shuffle of p^2 / 2 rows per task, independent of the row count.
    """
    cols = list(cols)
    p = len(cols)
    # Sums around the column means keep columns with a large mean exact; correlations don't change.
    means = df.agg(*[F.avg(F.col(f"`{c}`").cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    centre = np.array([0.0 if m is None or not np.isfinite(m) else m for m in means])
    iu = np.triu_indices(p, 1)

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = None
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan) - centre
            m = ~np.isnan(x)
            x0 = np.where(m, x, 0.0)
            mf = m.astype("float64")
            part = (mf.T @ mf, x0.T @ mf, (x0 * x0).T @ mf, x0.T @ x0)
            acc = part if acc is None else tuple(a + b for a, b in zip(acc, part))
        if acc is None:
            return
        n, sx, sxx, sab = acc
        yield pd.DataFrame({"a": iu[0], "b": iu[1], "ca": centre[iu[0]], "cb": centre[iu[1]], "n": n[iu], "sa": sx[iu],
                            "sb": sx.T[iu], "saa": sxx[iu], "sbb": sxx.T[iu], "sab": sab[iu]})

    schema = ("a int, b int, ca double, cb double, n double, sa double, sb double, saa double, sbb double, "
              "sab double")
    parts = df.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in cols]).mapInPandas(fold, schema)
    return parts.groupBy("a", "b", "ca", "cb").agg(*[F.sum(c).alias(c) for c in ["n", "sa", "sb", "saa", "sbb", "sab"]])


def _exact_moments(df: DataFrame, cols: Sequence[str], pairs: list) -> DataFrame:
    """Centred sums, and whether a column is constant, for the listed pairs alone: rows of a, b with the
    means ma, mb over their common rows."""
    a, b = (np.array([p[i] for p in pairs]) for i in (0, 1))
    ma, mb = (np.array([p[i] for p in pairs]) for i in (2, 3))

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((3, len(pairs)))
        low, high = np.full((2, len(pairs)), np.inf), np.full((2, len(pairs)), -np.inf)
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan)
            for k in range(len(pairs)):
                both = x[:, [a[k], b[k]]]
                both = both[~np.isnan(both).any(axis=1)]
                if len(both):
                    low[:, k], high[:, k] = np.minimum(low[:, k], both.min(axis=0)), np.maximum(high[:, k], both.max(axis=0))
                    u, v = (both - (ma[k], mb[k])).T
                    sums[:, k] += u @ u, v @ v, u @ v
        yield pd.DataFrame({"a": a, "b": b, "va": sums[0], "vb": sums[1], "cov": sums[2],
                            "la": low[0], "lb": low[1], "ha": high[0], "hb": high[1]})

    schema = "a int, b int, va double, vb double, cov double, la double, lb double, ha double, hb double"
    parts = df.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in cols]).mapInPandas(fold, schema)
    return parts.groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in ("va", "vb", "cov")],
        ((F.min("la") == F.max("ha")) | (F.min("lb") == F.max("hb"))).alias("constant"))


def pairwise_correlations(df: DataFrame, cols: Sequence[str], doubtful: float = 1e-6) -> DataFrame:
    """Pearson r of every column pair a < b over rows where both are present: ``a, b, n, r``.

    r is null when n < 2 or a column is constant on the common rows. Where a column varies little
    beside its distance from its overall mean, sums of squares cancel; those pairs are computed again
    around their own means.
    """
    spark = df.sparkSession
    m = pairwise_moments(df, cols)
    n = F.col("n")
    va, vb = n * F.col("saa") - F.col("sa") ** 2, n * F.col("sbb") - F.col("sb") ** 2
    # There are at most columns squared / 2 pairs, so they fit the driver whatever the number of rows.
    found = m.select("a", "b", "n", va.alias("va"), vb.alias("vb"), (n * F.col("sab") - F.col("sa") * F.col("sb")).alias("cov"),
                     ((n >= 2) & ((va <= doubtful * n * F.col("saa")) | (vb <= doubtful * n * F.col("sbb")))).alias("again"),
                     (F.col("ca") + F.try_divide("sa", "n")).alias("ma"), (F.col("cb") + F.try_divide("sb", "n")).alias("mb")).collect()
    exact = {}
    again = [(r.a, r.b, r.ma, r.mb) for r in found if r.again]
    if again:
        exact = {(r.a, r.b): r for r in _exact_moments(df, cols, again).collect()}
    out = []
    for r in found:
        s = exact.get((r.a, r.b), r)
        varies = r.n >= 2 and not (r.again and s.constant) and s.va > 0 and s.vb > 0
        out.append((r.a, r.b, int(r.n), max(-1.0, min(1.0, s.cov / s.va ** 0.5 / s.vb ** 0.5)) if varies else None))
    return spark.createDataFrame(out, "a int, b int, n long, r double")
