"""Cleaning operators: sentinel codes to null, blanks to null, complete cases, recodes and bands."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sentinels_to_null(df: DataFrame, codes_by_column: Mapping[str, Sequence]) -> DataFrame:
    """Turn each column's own "unknown" codes into null in one projection."""
    return df.withColumns({
        c: F.when(F.col(c).isin(list(codes)), F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c))
        for c, codes in codes_by_column.items()})


def blanks_to_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Empty strings become null in the named string columns."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in cols})


def is_missing(df: DataFrame, col: str) -> Column:
    """Null, or the empty string in a string column."""
    c = F.col(f"`{col}`")
    if df.schema[col].dataType.typeName() == "string":
        return c.isNull() | (c == "")
    return c.isNull()


def complete_cases(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows with no missing value (null or empty string) in ``cols`` (all columns by default)."""
    cols = list(cols or df.columns)
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~is_missing(df, c)
    return df.filter(cond)


def recode(col: Column, mapping: Mapping, default=None) -> Column:
    """One ``CASE`` over the mapping (rules cannot cascade); unmapped values give ``default``."""
    expr = None
    for src, dst in mapping.items():
        cond = col.isin(list(src)) if isinstance(src, tuple) else (col == src)
        expr = F.when(cond, F.lit(dst)) if expr is None else expr.when(cond, F.lit(dst))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def row_missing_count(df: DataFrame, cols: Sequence[str]) -> Column:
    """Number of missing fields per row among ``cols``."""
    total = F.lit(0)
    for c in cols:
        total = total + is_missing(df, c).cast("int")
    return total
