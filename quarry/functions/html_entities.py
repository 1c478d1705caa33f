"""Decoding HTML character entities with Spark expressions.

Text is cut into entity-shaped pieces and plain runs with one ``regexp_extract_all``; each piece is
mapped in a ``transform`` and the pieces are joined again. Produced text is never decoded again.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pieces: a decimal reference, a named reference, a run without "&", or a lone "&".
_PIECES = r"&#[0-9]+;|&[A-Za-z][A-Za-z0-9]*;|[^&]+|&"
MAX_CODE_POINT = 0x10FFFF


def _named_map() -> Column:
    # The 252 named character entities of HTML 4, from Python's standard library table.
    pairs = []
    for name, cp in sorted(name2codepoint.items()):
        pairs += [F.lit(f"&{name};"), F.lit(chr(cp))]
    return F.create_map(*pairs)


def decode_entities(text: Column) -> Column:
    """``&amp;`` becomes " and ", valid decimal references and HTML 4 named entities become their
    characters, and everything else (hexadecimal forms, unknown names) stays as written."""
    named = _named_map()

    def piece(p: Column) -> Column:
        # Without leading zeros, more than seven digits lie beyond the last code point.
        digits = F.regexp_extract(p, r"^&#0*([0-9]+);$", 1)
        cp = F.when(F.length(digits) <= 7, digits.try_cast("long"))
        valid = cp.isNotNull() & (cp <= MAX_CODE_POINT) & ~cp.between(0xD800, 0xDFFF)
        as_char = F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")
        return (F.when(p == "&amp;", F.lit(" and "))
                .when(p.startswith("&#") & valid, as_char)
                .when(p.startswith("&") & p.endswith(";"), F.coalesce(F.element_at(named, p), p))
                .otherwise(p))

    return F.when(text.isNull(), text).otherwise(
        F.array_join(F.transform(F.regexp_extract_all(text, F.lit(_PIECES), 0), piece), ""))
