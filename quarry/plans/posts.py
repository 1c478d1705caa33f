"""Social posts: ingest, group lookup, entity decoding, tokens and distinctive tokens per group.

Lines are validated and de-duplicated by post id once; posts get their author's group through a
left join with the user-group map (absent users fall to group 7). Tokens are counted once per
post, so the vocabulary and per-group counts are plain grouped aggregates with partial
aggregation. The join is a regular equi-join: Spark broadcasts the map only when its measured size
is under the broadcast threshold, and adaptive skew handling splits the partition of a very active
user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.html_entities import decode_entities
from quarry.functions.post_tokens import tokenize
from quarry.session import shared_dir
from quarry.sources import posts as src
from quarry.sources.tables import read_table

DEFAULT_GROUP = 7
MIN_POSTS = 100
TOP_TOKENS = 10


def post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_lines").select("line_id", "file_name", "value")


def posts_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, de-duplicated posts: line_id, post_id, user_id, created_at, text, file_name."""
    return src.ingest_posts(post_lines(spark, data_dir))


def posts_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid post lines with their reason."""
    return src.quarantine(post_lines(spark, data_dir))


def write_posts(spark: SparkSession, data_dir: str, posts_path: str, quarantine_path: str) -> None:
    """Write the posts table and the quarantined lines as Parquet."""
    parsed = src.parse_post_lines(post_lines(spark, data_dir)).cache()
    try:
        parsed.filter(F.col("reason").isNotNull()).select("line_id", "file_name", "reason") \
            .write.parquet(quarantine_path)
        src.dedupe_posts(parsed.filter(F.col("reason").isNull()).select(*src.POST_COLUMNS)) \
            .write.parquet(posts_path)
    finally:
        parsed.unpersist()


def post_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, invalid lines, repeats dropped, kept posts and distinct users, from one parse."""
    parsed = src.parse_post_lines(post_lines(spark, data_dir))
    valid = F.col("reason").isNull()
    key = F.when(valid & F.col("post_id").isNotNull(), F.concat(F.lit("p:"), F.col("post_id"))) \
        .otherwise(F.concat(F.lit("l:"), F.col("line_id").cast("string")))
    per_key = parsed.groupBy(key.alias("_k"), valid.alias("_valid")).agg(
        F.count(F.lit(1)).alias("c"), F.min(F.struct("line_id", "user_id")).alias("_first"))
    return per_key.agg(
        F.sum("c").alias("n_lines"),
        F.sum(F.when(~F.col("_valid"), F.col("c")).otherwise(0)).alias("n_invalid"),
        F.sum(F.when(F.col("_valid"), F.col("c") - 1).otherwise(0)).alias("n_repeats"),
        F.count_if(F.col("_valid")).alias("n_posts"),
        F.count_distinct(F.when(F.col("_valid"), F.col("_first.user_id"))).alias("n_users"))


def with_groups(posts: DataFrame, groups: DataFrame, default: int = DEFAULT_GROUP) -> DataFrame:
    """Attach each post's user group (exact user_id match), ``default`` when the user is absent."""
    g = groups.select(F.col("user_id"), F.col("group_id"))
    return posts.join(g, "user_id", "left").withColumn("group_id", F.coalesce("group_id", F.lit(default)))


def _grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_groups(posts_ingest(spark, data_dir), read_table(spark, data_dir, "user_groups"))


def post_group_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post with its author's group: line_id, user_id, group_id."""
    return _grouped(spark, data_dir).select("line_id", "user_id", "group_id")


def posts_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and distinct users per user group."""
    return _grouped(spark, data_dir).groupBy("group_id").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_distinct("user_id").alias("n_users"))


def approx_distinct_users_per_group(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct posting users per group (HyperLogLog++, relative error about ``rsd``)."""
    return _grouped(spark, data_dir).groupBy("group_id").agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_users"))


def posts_clean_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post texts with HTML character entities decoded: line_id, text."""
    return posts_ingest(spark, data_dir).select("line_id", decode_entities(F.col("text")).alias("text"))


def post_token_arrays(posts: DataFrame) -> DataFrame:
    """Adds ``tokens``: the ordered tokens of the decoded text."""
    return posts.withColumn("tokens", tokenize(decode_entities(F.col("text"))))


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of every post: line_id, pos (0-based), token."""
    t = post_token_arrays(posts_ingest(spark, data_dir))
    return t.select("line_id", F.posexplode("tokens").alias("pos", "token")) \
        .withColumn("pos", F.col("pos").cast("int"))


def distinct_post_tokens(posts: DataFrame, keep: list[str]) -> DataFrame:
    """Each distinct token of each post once, with the ``keep`` columns."""
    t = post_token_arrays(posts)
    return t.select(*keep, F.explode(F.array_distinct("tokens")).alias("token"))


def frequent_tokens(spark: SparkSession, data_dir: str, min_count: int = MIN_POSTS) -> DataFrame:
    """Tokens found in at least ``min_count`` posts, with the number of posts containing them."""
    toks = distinct_post_tokens(posts_ingest(spark, data_dir), [])
    return toks.groupBy("token").agg(F.count(F.lit(1)).alias("n_posts")).filter(F.col("n_posts") >= min_count)


def approx_frequent_tokens(spark: SparkSession, data_dir: str, min_count: int = MIN_POSTS) -> DataFrame:
    """Post counts of every token found in at least ``min_count`` posts.

    Grouped counting is already distributed with partial aggregation, so the counts are exact,
    which satisfies any approximation bound; a sketch could not guarantee listing every token
    above the threshold.
    """
    return frequent_tokens(spark, data_dir, min_count).withColumnRenamed("n_posts", "est_posts")


def group_distinctive_tokens(spark: SparkSession, data_dir: str, min_count: int = MIN_POSTS,
                             k: int = TOP_TOKENS) -> DataFrame:
    """Per group, the k tokens with the highest log2(group posts with token / all posts with token),
    among tokens found in at least ``min_count`` posts; ties by token code points."""
    toks = distinct_post_tokens(_grouped(spark, data_dir), ["group_id"])
    per_group = toks.groupBy("group_id", "token").agg(F.count(F.lit(1)).alias("group_posts"))
    # Totals by token from the (at most 8 x vocabulary) per-group rows, without a second pass
    # over the posts.
    totals = per_group.withColumn("all_posts", F.sum("group_posts").over(Window.partitionBy("token")))
    scored = totals.filter(F.col("all_posts") >= min_count).withColumn(
        "score", F.log2(F.col("group_posts") / F.col("all_posts")))
    w = Window.partitionBy("group_id").orderBy(F.col("score").desc(), F.col("token").asc())
    top = scored.withColumn("rnk", F.row_number().over(w)).filter(F.col("rnk") <= k)
    return top.select("group_id", F.col("rnk").cast("int"), "token", "group_posts", "all_posts", "score")


def unmapped_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the group of posting users that the group map lacks, from the words they use.

    Multinomial naive Bayes with add-one smoothing, learned from the posts of mapped users. A group
    that never uses a token adds ln(1) = 0 for it, so scores are sums over the tokens that a user and
    a group share: an equi-join of two count tables instead of users x groups x vocabulary.
    """
    groups = read_table(spark, data_dir, "user_groups").select("user_id", "group_id").distinct()
    posts = posts_ingest(spark, data_dir).join(groups, "user_id", "left")
    user = F.when(F.col("group_id").isNull(), F.col("user_id")).alias("user_id")
    # One pass over the posts: how many posts of each group, or of each unmapped user, hold each token. The
    # null token counts the posts themselves.
    tokens = post_token_arrays(posts).select("group_id", user, F.explode(
        F.concat(F.array(F.lit(None).cast("string")), F.array_distinct("tokens"))).alias("token"))
    shared_dir(spark)
    counts = tokens.groupBy("group_id", "user_id", "token").agg(F.count(F.lit(1)).alias("c")).checkpoint()
    mapped, unmapped = counts.filter(F.col("group_id").isNotNull()), counts.filter(F.col("group_id").isNull())
    vocabulary = mapped.filter(F.col("token").isNotNull()).select("group_id", "token", "c")
    # One row that holds every group's posts P and tokens C: as long as there are groups.
    per_group = mapped.groupBy("group_id").agg(F.sum(F.when(F.col("token").isNull(), F.col("c"))).alias("p"),
                                               F.sum(F.when(F.col("token").isNotNull(), F.col("c")).otherwise(0)).alias("t"))
    model = per_group.agg(F.sort_array(F.collect_list(F.struct("group_id", "p", "t"))).alias("groups"), F.sum("p").alias("posts")) \
        .filter("posts > 0").crossJoin(vocabulary.agg(F.count_distinct("token").alias("v")))
    held = unmapped.filter(F.col("token").isNotNull()).select("user_id", "token", F.col("c").alias("k"))
    # Decimals add up exactly in any order, so that equal scores tie and tasks can add up a user's tokens before the shuffle.
    # Only a token's first group counts the words: a token that several groups share counts once.
    weights = vocabulary.select("token", "group_id", F.log1p("c").cast("decimal(17,15)").alias("weight"),
                                (F.col("group_id") == F.min("group_id").over(Window.partitionBy("token"))).alias("first"))
    gains = held.join(weights, "token").groupBy("user_id", "group_id").agg(
        F.sum(F.col("k") * F.col("weight")).cast("double").alias("gain"), F.sum(F.when(F.col("first"), F.col("k"))).alias("words"))
    gains = gains.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("group_id", "gain"))).alias("gains"),
                                         F.sum("words").alias("words"))
    users = unmapped.filter(F.col("token").isNull()).select("user_id", F.col("c").alias("n_posts"))
    zero = F.lit(0.0)
    scored = users.join(gains, "user_id", "left").crossJoin(F.broadcast(model)).select(
        "user_id", "n_posts", F.array_sort(F.transform("groups", lambda g: F.struct(
            # Ascending: the highest score comes first, then the lowest group.
            (-F.round(F.log(g["p"] / F.col("posts")) + F.coalesce(F.element_at("gains", g["group_id"]), zero)
                      - F.coalesce("words", F.lit(0)) * F.when(g["t"] + F.col("v") > 0, F.log(g["t"] + F.col("v"))).otherwise(0.0),
                      9)).alias("loss"), g["group_id"].alias("group_id")))).alias("s"))
    return scored.select("user_id", "n_posts", F.col("s")[0]["group_id"].alias("group_id"),
                         (F.get("s", 1)["loss"] - F.col("s")[0]["loss"]).alias("margin"))


def posts_trending_tokens(spark: SparkSession, data_dir: str, min_count: int = MIN_POSTS, k: int = TOP_TOKENS,
                          days: int = 7) -> DataFrame:
    """Per day, the ``k`` frequent tokens whose share of posts rose most clearly over the ``days`` before.

    The score is the two-sample z statistic of the shares. Days without posts, or without any in the
    days before, have no rows.
    """
    shared_dir(spark)
    posts = posts_ingest(spark, data_dir).withColumn("day", F.to_date(F.convert_timezone(
        F.current_timezone(), F.lit("UTC"), F.col("created_at").cast("timestamp_ntz"))))
    # As above, the null token counts the posts themselves. Posts without a time count towards frequency only.
    tokens = post_token_arrays(posts).select("day", F.explode(
        F.concat(F.array(F.lit(None).cast("string")), F.array_distinct("tokens"))).alias("token"))
    daily = tokens.groupBy("token", "day").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    frequent = daily.filter(F.col("token").isNotNull()).groupBy("token").agg(F.sum("n").alias("all")).filter(
        F.col("all") >= min_count).select("token")
    dated = daily.filter(F.col("day").isNotNull())
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    before = Window.partitionBy("token").orderBy(number).rangeBetween(-days, -1)
    prior = F.coalesce(F.sum("n").over(before), F.lit(0))
    totals = dated.filter(F.col("token").isNull()).select("day", F.col("n").alias("posts"), prior.alias("earlier")) \
        .filter("earlier > 0")
    held = dated.join(frequent, "token").select("day", "token", "n", prior.alias("b"))
    n, b, posts, earlier = (F.col(c) for c in ("n", "b", "posts", "earlier"))
    p = (n + b) / (posts + earlier)
    rising = held.join(totals, "day").filter(n * earlier > b * posts).withColumn(
        "score", (n / posts - b / earlier) / F.sqrt(p * (1 - p) * (1 / posts + 1 / earlier)))
    best = Window.partitionBy("day").orderBy(F.desc("score"), "token")
    return rising.withColumn("rnk", F.row_number().over(best).cast("int")).filter(F.col("rnk") <= k).select(
        "day", "rnk", "token", n.alias("n_posts"), b.alias("prior_posts"), "score")


def posts_from_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of exactly the files listed in the manifest (a file listed twice is read once)."""
    listed = read_table(spark, data_dir, "post_manifest").select("file_name").distinct()
    return post_lines(spark, data_dir).join(listed, "file_name", "left_semi").select("line_id", "file_name", "value")


def post_manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed files without lines ("missing") and files with lines that are not listed ("unlisted")."""
    listed = read_table(spark, data_dir, "post_manifest").select("file_name").distinct()
    delivered = post_lines(spark, data_dir).select("file_name").distinct()
    missing = listed.join(delivered, "file_name", "left_anti").withColumn("problem", F.lit("missing"))
    unlisted = delivered.join(listed, "file_name", "left_anti").withColumn("problem", F.lit("unlisted"))
    return missing.unionByName(unlisted)


# DuckDB statements of the same results, used by the tests as independent checks.
_PARSED_SQL = """
SELECT line_id, file_name, value,
       coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT'
                AND coalesce(json_type(value, '$.user') = 'OBJECT', false)
                AND coalesce(json_type(value, '$.user.id_str') = 'VARCHAR', false)
                AND coalesce(json_type(value, '$.text') = 'VARCHAR', false) END, false) AS ok
FROM post_lines
"""

_VALID_SQL = f"""
SELECT line_id, json_extract_string(j, '$.id_str') AS post_id,
       json_extract_string(j, '$.user.id_str') AS user_id,
       TRY_CAST(json_extract_string(j, '$.created_at') AS TIMESTAMPTZ) AS created_at,
       json_extract_string(j, '$.text') AS text, file_name
FROM (SELECT *, CASE WHEN ok THEN value END AS j FROM ({_PARSED_SQL})) WHERE ok
"""

POSTS_INGEST_SQL = f"""
WITH v AS ({_VALID_SQL})
SELECT * FROM v WHERE post_id IS NULL
   OR line_id = (SELECT min(line_id) FROM v v2 WHERE v2.post_id = v.post_id)
"""

POST_LINE_COUNTS_SQL = f"""
WITH p AS ({_PARSED_SQL}), k AS ({POSTS_INGEST_SQL})
SELECT (SELECT count(*) FROM p) AS n_lines, (SELECT count(*) FROM p WHERE NOT ok) AS n_invalid,
       (SELECT count(*) FROM p WHERE ok) - (SELECT count(*) FROM k) AS n_repeats,
       (SELECT count(*) FROM k) AS n_posts, (SELECT count(DISTINCT user_id) FROM k) AS n_users
"""

POST_GROUP_LOOKUP_SQL = f"""
SELECT k.line_id, k.user_id, coalesce(g.group_id, 7) AS group_id
FROM ({POSTS_INGEST_SQL}) k LEFT JOIN user_groups g ON g.user_id = k.user_id
"""

POSTS_PER_GROUP_SQL = f"""
SELECT coalesce(g.group_id, 7) AS group_id, count(*) AS n_posts, count(DISTINCT k.user_id) AS n_users
FROM ({POSTS_INGEST_SQL}) k LEFT JOIN user_groups g ON g.user_id = k.user_id GROUP BY ALL
"""

POSTS_FROM_MANIFEST_SQL = """
SELECT line_id, file_name, value FROM post_lines WHERE file_name IN (SELECT file_name FROM post_manifest)
"""
