"""Raw JSON post lines: validation, quarantine and de-duplication.

Each line is parsed once into Spark's VARIANT type (``try_parse_json``), which keeps JSON types, so
a string ``id_str`` can be told from a number and a null ``text`` from a missing one. A valid post is
one JSON object whose ``user`` is an object with a string ``id_str`` and whose ``text`` is a string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An ISO 8601 instant: date, time and offset.
INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"

POST_COLUMNS = ["line_id", "post_id", "user_id", "created_at", "text", "file_name"]


def _type_of(path: str) -> F.Column:
    return F.expr(f"schema_of_variant(variant_get(_j, '{path}', 'variant'))")


def parse_post_lines(lines: DataFrame) -> DataFrame:
    """All lines with parsed fields and a ``reason`` that is null for valid posts."""
    # The parser ignores text after the first value. Inside a list, followed by the line's own digest, only
    # a line that is one value and nothing else leaves the digest in second and last place. No line can
    # hold its own digest.
    listed = lines.select("line_id", "file_name", "value",
                          F.expr("""try_parse_json('[' || value || ',"' || sha2(value, 256) || '"]')""").alias("_l"))
    whole = F.expr("try_variant_get(_l, '$[1]', 'string') = sha2(value, 256) and variant_get(_l, '$[2]', 'variant') is null")
    j = listed.select("line_id", "file_name", "value",
                      F.when(whole, F.expr("variant_get(_l, '$[0]', 'variant')")).alias("_j"))
    # Field paths only resolve inside objects, so a non-object line fails the user and text checks
    # without computing the schema of the whole line.
    user = F.expr("variant_get(_j, '$.user', 'variant')")
    reason = (F.when(F.col("value").isNull(), F.lit("null line"))
              .when(F.col("_j").isNull(), F.lit("malformed json"))
              .when(F.expr("variant_get(_j, '$.delete', 'variant')").isNotNull() & user.isNull(), F.lit("delete notice"))
              .when(F.expr("try_variant_get(_j, '$.user', 'map<string,variant>')").isNull(), F.lit("no user object"))
              .when(F.coalesce(_type_of("$.user.id_str"), F.lit("")) != "STRING", F.lit("no user id_str"))
              .when(F.coalesce(_type_of("$.text"), F.lit("")) != "STRING", F.lit("no text")))
    created = F.expr("variant_get(_j, '$.created_at', 'string')")
    fields = F.struct(
        F.col("line_id"), F.col("file_name"),
        F.expr("variant_get(_j, '$.id_str', 'string')").alias("post_id"),
        F.expr("variant_get(_j, '$.user.id_str', 'string')").alias("user_id"),
        F.when(created.rlike(INSTANT), created.try_cast("timestamp")).alias("created_at"),
        F.expr("variant_get(_j, '$.text', 'string')").alias("text"),
        reason.alias("reason"))
    # The fields leave through a one-element generator: a later filter on ``reason`` cannot be
    # pushed below it, so each line is parsed once instead of once per referenced check.
    return j.select(F.inline(F.array(fields)))


def dedupe_posts(valid: DataFrame) -> DataFrame:
    """One row per post id, the one with the smallest line_id; posts without an id are all kept.

    One grouped ``min`` over a struct led by line_id, keyed by (post_id, line_id when the id is
    missing), so id-less posts form groups of one and the input is read once. The aggregate is
    partial before the shuffle, so a post delivered many times ships one partial row per task.
    """
    lone = F.when(F.col("post_id").isNull(), F.col("line_id"))
    first = valid.groupBy("post_id", lone.alias("_lone")).agg(
        F.min(F.struct("line_id", "user_id", "created_at", "text", "file_name")).alias("p"))
    return first.select(F.col("p.line_id"), "post_id", "p.user_id", "p.created_at", "p.text", "p.file_name")


def ingest_posts(lines: DataFrame) -> DataFrame:
    """Valid, de-duplicated posts from raw lines."""
    parsed = parse_post_lines(lines)
    return dedupe_posts(parsed.filter(F.col("reason").isNull()).select(*POST_COLUMNS))


def quarantine(lines: DataFrame) -> DataFrame:
    """Invalid lines with line_id, file_name and the reason."""
    return parse_post_lines(lines).filter(F.col("reason").isNotNull()).select("line_id", "file_name", "reason")
