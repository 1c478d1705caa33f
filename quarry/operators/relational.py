"""Relational helpers: key lookups with defaults, vocabulary filters, complete grids, tagged
unions, crosstabs and right-closed histograms.

Small domains (levels, bins, classes) are broadcast only when their size is a parameter of the
call; lookups against data-sized dimensions stay regular joins, which Spark broadcasts when the
measured size is under its threshold and otherwise shuffles (with adaptive skew splitting).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lookup_with_default(df: DataFrame, dim: DataFrame, key: str, value: str, default) -> DataFrame:
    """Attach ``dim.value`` by ``key`` (dim unique on key); rows without a match get ``default``."""
    return df.join(dim.select(key, value), key, "left").withColumn(value, F.coalesce(F.col(value), F.lit(default)))


def keep_vocabulary(tokens: DataFrame, vocab: DataFrame, key: str = "token") -> DataFrame:
    """Rows whose ``key`` occurs in ``vocab`` (a semi join; vocab columns are not added)."""
    return tokens.join(vocab.select(key), key, "left_semi")


def attach_totals(group_counts: DataFrame, key: str, count_col: str, total_col: str = "total") -> DataFrame:
    """Add the sum of ``count_col`` over all groups sharing ``key`` to every row."""
    return group_counts.withColumn(total_col, F.sum(count_col).over(Window.partitionBy(key)))


def complete_grid(df: DataFrame, keys: Sequence[str], domains: Mapping[str, Sequence], fill: Mapping[str, object]) -> DataFrame:
    """Add rows for absent combinations of ``keys`` over small literal ``domains``, filling ``fill``.

    Keys without a listed domain take the values present in ``df``.
    """
    spark = df.sparkSession
    grid = None
    for k in keys:
        if k in domains:
            typ = df.schema[k].dataType.simpleString()
            part = F.broadcast(spark.createDataFrame([(v,) for v in domains[k]], f"{k} {typ}"))
        else:
            part = df.select(k).distinct()
        grid = part if grid is None else grid.crossJoin(part)
    return grid.join(df, list(keys), "left").fillna(dict(fill))


def union_tagged(frames: Mapping[str, DataFrame], tag_col: str = "split") -> DataFrame:
    """Stack frames by column name, keeping duplicates, with a tag naming each row's source."""
    out = None
    for tag, df in frames.items():
        t = df.withColumn(tag_col, F.lit(tag))
        out = t if out is None else out.unionByName(t, allowMissingColumns=True)
    return out


def missing_keys(expected: DataFrame, observed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Expected key combinations that never occur in ``observed``."""
    return expected.select(*keys).distinct().join(observed.select(*keys), list(keys), "left_anti")


def crosstab(df: DataFrame, row: str, col: str, col_levels: Sequence | None = None) -> DataFrame:
    """Two-way counts with zero cells: ``row, col, n, share_total, share_row``."""
    counts = df.groupBy(row, col).agg(F.count(F.lit(1)).alias("n"))
    domains = {col: list(col_levels)} if col_levels is not None else {}
    full = complete_grid(counts, [row, col], domains, {"n": 0})
    return full.select(row, col, "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share_total"),
                       (F.col("n") / F.sum("n").over(Window.partitionBy(row))).alias("share_row"))


def frequency_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count and share of each value of each column: ``col, level, n, share`` (levels as strings)."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("col"), F.col(c).cast("string").alias("level")) for c in cols])).alias("v")).select("v.*")
    counts = long.groupBy("col", "level").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("col")))


def right_closed_bin(x: Column, edges: Sequence[float]) -> Column:
    """1-based bin of ``x`` for ascending ``edges``: bins (a, b], the first also holding its lower edge;
    null outside [edges[0], edges[-1]]."""
    expr = F.when(x == edges[0], F.lit(1))
    for i in range(1, len(edges)):
        expr = expr.when((x > edges[i - 1]) & (x <= edges[i]), F.lit(i))
    return expr


def histogram(df: DataFrame, col: str, edges: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Counts, midpoints and densities per right-closed bin, empty bins included."""
    by = list(by)
    b = right_closed_bin(F.col(col), edges).alias("bin")
    counts = df.select(*by, b).filter(F.col("bin").isNotNull()).groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    bins = F.broadcast(spark.createDataFrame(
        [(i, float(edges[i - 1]), float(edges[i])) for i in range(1, len(edges))], "bin int, low double, high double"))
    grid = (df.select(*by).distinct().crossJoin(bins) if by else bins)
    full = grid.join(counts, by + ["bin"], "left").fillna(0, ["n"])
    total = F.sum("n").over(Window.partitionBy(*by)) if by else F.sum("n").over(Window.partitionBy())
    width = F.col("high") - F.col("low")
    return full.select(*by, "bin", "low", "high", ((F.col("low") + F.col("high")) / 2).alias("mid"), "n",
                       F.try_divide(F.col("n"), total * width).alias("density"))


def holdout_split(df: DataFrame, col: str, value, split_col: str = "split") -> DataFrame:
    """Mark rows whose ``col`` equals ``value`` as "test" and the rest as "train"."""
    return df.withColumn(split_col, F.when(F.col(col) == value, "test").otherwise("train"))


def threshold_bands(x: Column, cuts: Sequence[float], labels: Sequence[str]) -> Column:
    """Label by cut-offs: ``labels[i]`` for x < cuts[i] (first match), the last label otherwise."""
    expr = None
    for cut, label in zip(cuts, labels):
        expr = F.when(x < cut, F.lit(label)) if expr is None else expr.when(x < cut, F.lit(label))
    return expr.otherwise(F.lit(labels[len(cuts)]))
