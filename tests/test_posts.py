import math
from html.entities import name2codepoint

import pytest
import regex
from pyspark.sql import functions as F

from quarry.functions.html_entities import decode_entities
from quarry.functions.post_tokens import TOKEN_PATTERN, tokenize
from quarry.plans import posts
from quarry.sources.posts import ingest_posts, quarantine
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("fn,sql,key", [
    (posts.posts_ingest, posts.POSTS_INGEST_SQL, 1),
    (posts.post_line_counts, posts.POST_LINE_COUNTS_SQL, None),
    (posts.post_group_lookup, posts.POST_GROUP_LOOKUP_SQL, 1),
    (posts.posts_per_group, posts.POSTS_PER_GROUP_SQL, 1),
    (posts.posts_from_manifest, posts.POSTS_FROM_MANIFEST_SQL, 1),
])
def test_posts_match_sql(spark, sf001, fn, sql, key):
    assert_same_rows(fn(spark, sf001).collect(), duck(sf001).execute(sql).fetchall(), key_len=key)


def test_ingest_odd_lines(spark):
    # made-up post lines for the test, several deliberately broken
    lines = spark.createDataFrame([
        (1, "f", '{"id_str":"9","user":{"id_str":"u1"},"text":"a\\u00e9"}'),
        (2, "f", '{bad'), (3, "f", '3'), (4, "f", None), (5, "f", '{"delete":{"id":1}}'),
        (6, "f", '{"id_str":"8","user":{"id_str":"u2"},"text":null}'),
        (7, "f", '{"id_str":"7","user":{"id_str":5},"text":"x"}'),
        (8, "f", '{"user":null,"text":"x"}'),
        (0, "f", '{"text":"b","user":{"id_str":"u1"},"id_str":"9"}'),
        (10, "f", '{"user":{"id_str":"u3"},"text":"no id"}'),
        (11, "f", '{"user":{"id_str":"u3"},"text":"no id"}'),
    ], "line_id long, file_name string, value string")
    kept = {r.line_id: r for r in ingest_posts(lines).collect()}
    assert set(kept) == {0, 10, 11}
    assert kept[0].text == "b" and kept[0].user_id == "u1"
    assert {r.line_id for r in quarantine(lines).collect()} == {2, 3, 4, 5, 6, 7, 8}


def test_entities(spark):
    df = spark.createDataFrame([("&amp;amp; caf&eacute; &#8364; &#x41; &bogus; &Eacute; &#55296;",)], "t string")
    assert df.select(decode_entities(F.col("t"))).first()[0] == " and amp; café € &#x41; &bogus; É &#55296;"
    assert len(name2codepoint) == 252


def test_token_classes(spark):
    df = spark.createDataFrame([("Hi :D &amp; #Tag",), ("call (202) 555-0100 or 202.555.0100 <b>x</b> can't x-ray 1,250.5 ... http://a.b/C :-P",)], "t string")
    rows = [r[0] for r in df.select(tokenize(decode_entities(F.col("t")))).collect()]
    assert rows[0] == ["hi", ":D", "and", "#tag"]
    assert rows[1] == ["call", "(202) 555-0100", "or", "202.555.0100", "<b>", "x", "</b>", "can't", "x-ray",
                       "1,250.5", "...", "http://a.b/C", ":-P"]


def _decode(text):
    def piece(m):
        s = m.group(0)
        if s == "&amp;":
            return " and "
        if s.startswith("&#"):
            n = int(s[2:-1])
            return chr(n) if n <= 0x10FFFF and not 0xD800 <= n <= 0xDFFF else s
        name = s[1:-1]
        return chr(name2codepoint[name]) if name in name2codepoint else s
    return regex.sub(r"&#[0-9]+;|&[A-Za-z][A-Za-z0-9]*;", piece, text)


def _tokens(text):
    keep = regex.compile(r"^(?:https?://\S+|[:;=8][-o*']?[)\](\[dDpP/:}{@|\\]|[)\](\[dDpP/:}{@|\\][-o*']?[:;=8]|<3)$")
    return [t if keep.match(t) else t.lower() for t in regex.findall(TOKEN_PATTERN, _decode(text))]


def test_frequent_and_distinctive_tokens_brute_force(spark, sf001):
    rows = posts.post_group_lookup(spark, sf001).join(posts.posts_ingest(spark, sf001), ["line_id", "user_id"]) \
        .select("group_id", "text").collect()
    per_token, per_group = {}, {}
    for r in rows:
        for t in set(_tokens(r.text)):
            per_token[t] = per_token.get(t, 0) + 1
            per_group[(r.group_id, t)] = per_group.get((r.group_id, t), 0) + 1
    freq = {r.token: r.n_posts for r in posts.frequent_tokens(spark, sf001).collect()}
    assert freq == {t: c for t, c in per_token.items() if c >= 100}
    got = posts.group_distinctive_tokens(spark, sf001).collect()
    for g in {k[0] for k in per_group}:
        cand = sorted(((math.log2(c / per_token[t]), t) for (gg, t), c in per_group.items()
                       if gg == g and per_token[t] >= 100), key=lambda x: (-x[0], x[1].encode()))[:10]
        mine = sorted((r for r in got if r.group_id == g), key=lambda r: r.rnk)
        assert [r.token for r in mine] == [t for _, t in cand]
        assert all(r.score <= 0 for r in mine)
