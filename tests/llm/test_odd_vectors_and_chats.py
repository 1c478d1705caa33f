"""Repeated rows, null ids and long texts; the data is made up for the tests."""

import hashlib
import random

import numpy as np

from quarry.llm import chat, language, near_vectors, neighbours

VECTORS = "vec_id long, embedding array<double>"


def test_repeated_vectors_count_once(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.standard_normal(8).tolist()) for i in range(40)]
    rows += [(100 + i, rows[0][1]) for i in range(3)]
    once = spark.createDataFrame(rows, VECTORS)
    often = spark.createDataFrame(rows + rows[:5] * 8 + rows[40:] * 4 + [(None, rows[0][1]), (7, None)], VECTORS)
    asked = lambda df: df.where("vec_id % 10 = 0")
    found = [sorted(map(tuple, neighbours.nearest_neighbours(df, asked(df)).collect())) for df in (once, often)]
    assert found[0] == found[1] and len(found[0]) == 25
    links = [{r.vec_id: tuple(r)[1:] for r in near_vectors.near_duplicate_vectors(df).collect()} for df in (once, often)]
    assert links[1].pop(None) == (0, None, None) and links[0] == links[1] and links[0][100] == (3, 0, False)


def test_large_ids_survive_beside_a_null_id(spark):
    big = (1 << 60) + 1
    turns = [(big, 0, "user", "a"), (big, 1, "assistant", "b"), (None, 0, "user", None), (None, 0, "user", None), (3, 0, None, "c")]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, tree string")
    got = {r.conv_id: r for r in chat.digest_conversations(chat.format_conversations(frame.coalesce(1))).collect()}
    assert {k: r.n_turns for k, r in got.items()} == {big: 2, None: 2, 3: 1}
    assert got[big].turns_sha256 == hashlib.sha256(b"user\na\nassistant\nb\n").hexdigest() and got[big].loss_chars == 1


def test_slices_of_long_texts_change_nothing():
    rng = random.Random(1)
    texts = ["".join(rng.choices("abc dÉé\n", k=n)).encode() for n in (1, 15, 16, 17, 500, 3, 90)]
    raw, starts = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    table = np.random.default_rng(2).standard_normal((language.SLOTS, 3)).astype(np.float32)
    blocks = np.concatenate([np.arange(a, b, language.BLOCK) for a, b in zip(starts[:-1], starts[1:])])
    whole = np.add.reduceat(table[language._ngram_slots(raw, starts)], blocks, axis=0)
    for size in (1, 2, 7, 1000):
        assert np.array_equal(language._block_logs(raw, table, starts, blocks, size), whole)
