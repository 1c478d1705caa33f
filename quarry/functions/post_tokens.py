"""A tokenizer for social posts as one Java regular expression.

At each position the first matching class wins, each class taking its longest match: phone
numbers, URLs, emoticons, HTML tags, @mentions and #hashtags, words joined by inner apostrophes or
dashes, numbers with separators, plain word runs, ellipses, and any other non-space character.
Tokens are lower-cased except URLs and emoticons.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PHONE = r"(?:\(\d{3}\)[-. ]?|\d{3}[-. ])\d{3,4}[-. ]\d{4}"
URL = r"https?://[^\s\p{Z}]+"
_EYES = r"[:;=8]"
_NOSE = r"[-o*']"
_MOUTH = r"[)\](\[dDpP/:}{@|\\]"
EMOTICON = rf"{_EYES}{_NOSE}?{_MOUTH}|{_MOUTH}{_NOSE}?{_EYES}|<3"
HTML_TAG = r"<[^\s\p{Z}>]+>"
MENTION_OR_TAG = r"[@#][\p{L}\p{N}_]+"
JOINED_WORD = r"\p{L}+(?:['-]\p{L}+)+"
NUMBER = r"\d+(?:[,.]\d+)+"
WORD = r"[\p{L}\p{N}_]+"
ELLIPSIS = r"\.{2,}"
OTHER = r"[^\s\p{Z}]"

TOKEN_PATTERN = "|".join(f"(?:{p})" for p in (
    PHONE, URL, EMOTICON, HTML_TAG, MENTION_OR_TAG, JOINED_WORD, NUMBER, WORD, ELLIPSIS, OTHER))
_KEEP_CASE = rf"^(?:{URL}|{EMOTICON})$"


def tokenize(text: Column) -> Column:
    """Ordered array of tokens of ``text``."""
    raw = F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)
    return F.transform(raw, lambda t: F.when(t.rlike(_KEEP_CASE), t).otherwise(F.lower(t)))
