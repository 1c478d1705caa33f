"""Whitespace-separated text tables: parse lines into typed columns and quarantine the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER = r"^[+-]?[0-9]+$"


def parse_whitespace_table(lines: DataFrame, key: str, text: str, columns: Sequence[str],
                           decimal_cols: Sequence[str] = (), na_tokens: Sequence[str] = ("NA",)) -> DataFrame:
    """Split each line on runs of spaces or tabs into ``columns``.

    Leading and trailing spaces, tabs and carriage returns are stripped; empty lines and header
    lines (fields equal to ``columns``) are skipped. Returns ``key, columns..., reason`` where
    ``reason`` is null for a well-formed line and names the problem otherwise. Decimal columns
    become doubles and the others ints; ``na_tokens`` become null.
    """
    # One-element generators keep one split and one parse per line: otherwise the optimizer copies
    # both into every column, and into every filter on a column.
    stripped = F.regexp_replace(F.col(text), r"^[ \t\r]+|[ \t\r]+$", "")
    fields = F.split(stripped, r"[ \t]+")
    staged = lines.select(key, F.explode(F.array(F.struct(stripped.alias("_s"), fields.alias("_f")))).alias("_l")) \
        .select(key, "_l._s", "_l._f")
    header = " ".join(columns)
    staged = staged.filter((F.col("_s") != "") & F.col("_s").isNotNull()) \
        .filter(F.array_join("_f", " ") != header)
    out = {}
    bad = F.when(F.size("_f") != len(columns), F.lit("field count"))
    for i, c in enumerate(columns):
        tok = F.col("_f")[i]
        is_na = tok.isin(list(na_tokens))
        pattern = DECIMAL if c in decimal_cols else INTEGER
        typ = "double" if c in decimal_cols else "int"
        out[c] = F.when(is_na, F.lit(None).cast(typ)).otherwise(tok.try_cast(typ))
        bad = bad.when(~is_na & (~tok.rlike(pattern) | out[c].isNull()), F.lit(f"bad {c}"))
    parsed = F.struct(*[F.when(F.size("_f") == len(columns), v).alias(c) for c, v in out.items()], bad.alias("reason"))
    return staged.select(key, F.explode(F.array(parsed)).alias("_r")).select(key, "_r.*")
