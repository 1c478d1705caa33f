"""Corpus operators against brute force and round trips. All texts, chats and vectors are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import chat, language, licenses, near_texts, near_vectors, neighbours, packing, sharding, tokens, toxicity

DOCS = "doc_id long, text string, lang string, size long, shard string, key string"


def made_docs(spark):
    """Near and exact copies, an empty, a null, a one-word and a very long text, and clashing column names."""
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choice(words, 120)) for _ in range(6)]
    near = base[0].rsplit(" ", 3)[0] + " and then more"
    far = " ".join(base[0].split()[:60] + base[1].split()[:60])
    short = ["a b c d e f g h i", "A b c d e f g h i", "a b c d e f g h i j", "one", "", None, "  \t\n", "&&& 12"]
    texts = [*base, near, base[1], base[1].upper(), far, *short, " ".join(rng.choice(words, 30_000))]
    return spark.createDataFrame([(i, t, "en", 1, "x", "y") for i, t in enumerate(texts)], DOCS)


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_texts_match_brute_force(spark):
    docs = made_docs(spark)
    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_texts.near_duplicate_documents(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}


def test_shards_are_gapless_and_growth_moves_rows_only_into_the_new_shard(spark):
    tree = sharding.even_tree(16)
    rows = sharding.shard_documents(spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text")),
                                    tree, sharding.grow(tree, 16)).collect()
    assert {r.size for r in rows} == {3}
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {16}
    for s in range(16):
        own = sorted(r.slot for r in rows if r.shard == s)
        assert own == list(range(len(own))) and len(own) > 60


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "[\\INST]", "<\\\\/s>", "<", "[", "<ROLE x>", "\\", ""])
def test_chat_texts_survive_the_template(text):
    turns = [("system", text), ("user", text), ("assistant", text), ("", text)]
    formatted, spans = chat.format_turns(turns)
    assert chat.parse_turns(formatted) == turns
    assert "".join(chat.unquote(formatted[a:b]) for a, b in spans) == text


def test_best_path_of_a_reply_tree(spark):
    rows = [(1, 1, None, 1.0), (1, 2, 1, 5.0), (1, 3, 1, 1.0), (1, 4, 3, 1.0), (1, 5, 4, 9.0), (2, 6, None, 0.0)]
    got = chat.best_paths(spark.createDataFrame(rows, "tree long, node long, parent long, score double")).collect()
    assert sorted((r.tree, r.depth, r.node) for r in got) == [(1, 0, 1), (1, 1, 3), (1, 2, 4), (1, 3, 5), (2, 0, 6)]


TEXTS = ["Hello  world's  end.\n\n  New", "<|endoftext|> a<|startoftext|>b", "日本語 と emoji 🎉🎉", "x\x1cy \x1f z", " lead",
         "trail ", "½ ² Ⅷ 1234", "İstanbul ǅ", "é café", "", "\t", "word " * 3000]


def test_tokens_equal_the_tokenizers_library():
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    whole = {n: Tokenizer.from_file(os.path.join(folder, n)) for n in (tokens.BYTE_VOCABULARY, tokens.WORD_VOCABULARY)}
    by_bytes, by_chunks = tokens.ByteEncoder(), tokens.ChunkEncoder(mean_chunk=4)
    for text in TEXTS:
        ids = whole[tokens.BYTE_VOCABULARY].encode(text, add_special_tokens=False).ids
        assert np.frombuffer(by_bytes.encode(text), "<u4").tolist() == ids
        raw = np.frombuffer(text.encode(), np.uint8)
        got, decoded = by_chunks.encode(text.encode(), by_chunks.cuts(raw).tolist())
        ids = whole[tokens.WORD_VOCABULARY].encode(text, add_special_tokens=False).ids
        assert np.frombuffer(got, "<u4").tolist() == ids
        assert decoded == whole[tokens.WORD_VOCABULARY].decode(ids, skip_special_tokens=False)


def test_packing_places_every_piece_once():
    lengths = np.random.default_rng(1).integers(1, 1024, 600).tolist()
    bins = packing.pack_island(lengths, 1024)
    assert sorted(i for b in bins for i in b) == list(range(600))
    assert max(sum(lengths[i] for i in b) for b in bins) <= 1024
    assert len(bins) <= 1.03 * -(-sum(lengths) // 1024)


def vectors(spark):
    rng = np.random.default_rng(5)
    v = rng.normal(size=(300, 16))
    v[100:200] = v[:100] + rng.normal(size=(100, 16)) * 0.25
    v[200:220] = v[7]
    rows = [(i, [float(x) for x in r]) for i, r in enumerate(v)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    return v, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_vector_links_match_brute_force(spark):
    v, rows = vectors(spark)
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    root = np.arange(300)
    for _ in range(300):
        root = np.minimum(root, np.where(near, root[None, :], 999).min(axis=1))
    got = {r.vec_id: (r.n_links, r.component_id) for r in
           near_vectors.near_duplicate_vectors(rows, block_rows=64).collect()}
    assert got == {i: (int(near[i].sum()), int(root[i])) for i in range(300)} | {i: (0, i) for i in range(900, 904)}


def test_neighbours_recall_and_ties(spark):
    v, rows = vectors(spark)
    got = neighbours.nearest_neighbours(rows, rows.where("vec_id % 10 = 0"), shard_rows=100).collect()
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 300, 10):
        s = np.round(unit @ unit[q], 12)
        best = [i for i in np.lexsort((np.arange(300), -s)) if i != q][:5]
        hits += len({*best} & {r.vec_id for r in got if r.query_id == q})
    assert len(got) == 150 and hits >= 135


def test_license_phrases_and_templates(spark):
    docs = spark.createDataFrame([(1, "MIT license, mit-LICENSE"), (2, licenses.OPENINGS["bsd"]), (3, None), (4, "mit")],
                                 "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels)
           for r in licenses.scan_licenses(docs).collect()}
    assert got[1] == (4, 2, 0, 2, "mit", "mit") and got[2][4:] == ("", "bsd")
    assert got[3] == (0, 0, None, None, "", "") and got[4][:2] == (1, 0)


def test_language_and_toxicity_handle_odd_rows(spark):
    docs = made_docs(spark)
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, *language.fit_languages(docs)).collect()}
    assert found[0] == "en" and {found[14], found[15], found[16], found[17]} == {"und"}
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert {r.predicted for r in toxicity.score_toxicity(docs, labels).collect()} == {0}


def test_held_out_toxicity(spark, sf001):
    scored = toxicity.document_toxicity(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    rows = scored.where("held_out").collect()
    assert np.mean([r.predicted == r.toxic for r in rows]) >= 0.95


def test_empty_tables(spark):
    docs = made_docs(spark).limit(0)
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    tree = sharding.even_tree(2)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    chats = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    for df in (near_texts.near_duplicate_documents(docs), sharding.shard_documents(docs, tree, tree),
               toxicity.score_toxicity(docs, labels), licenses.scan_licenses(docs), chat.format_conversations(chats),
               neighbours.nearest_neighbours(none, none), near_vectors.near_duplicate_vectors(none),
               language.identify_languages(docs, *language.fit_languages(docs)),
               packing.pack_pieces(packing.token_pieces(docs)), tokens.encode_documents(docs)):
        assert df.count() == 0
