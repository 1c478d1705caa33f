"""Fast token ids against the tokenizers library on odd made-up texts."""

import random

import numpy as np
import pytest

from quarry.llm.tokens import BYTE_VOCABULARY, WORD_VOCABULARY, ByteEncoder, WordEncoder, encode_documents, open_tokenizer

PARTS = ["the", " the", "  ", "\n\n", " \t", "\x1c", "\x85", " ", "'s", "'LL", "’re", "12", "½", "Ⅷ", "é", "é", "ß", "中文", "🙂",
         "‍", "<|endoftext|>", "<|endof", "!!", " ...", "_", "\x00", "ﬁ", "İ", "x" * 300, " ", "﻿", "ʼn"]


def odd_texts(n: int) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(n)] + ["", " ", "a b " * 400, " " * 60_000 + "x"]


@pytest.mark.parametrize("slice_chars", [1 << 20, 1, 20])
def test_byte_ids_equal_the_library(slice_chars):
    encoder, library = ByteEncoder(slice_chars=slice_chars), open_tokenizer(None, BYTE_VOCABULARY)
    for text in odd_texts(3000):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_word_ids_of_many_texts_at_once_equal_the_library(spark):
    texts = odd_texts(600) + [None] + ["A passage that several texts share, word for word. " * 30 + str(i % 7) for i in range(20)]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    library = open_tokenizer(None, WORD_VOCABULARY)
    for r in encode_documents(rows).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_word_ids_of_every_character_equal_the_library():
    encoder, library = WordEncoder(), open_tokenizer(None, WORD_VOCABULARY)
    characters = [chr(c) for c in [*range(0xd800), *range(0xe000, 0x20000)]]
    for at in range(0, len(characters), 64):
        text = " ".join(f"Ab{c}c {c}1{c}" for c in characters[at:at + 64])
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text)[0] == np.array(ids, "<u4").tobytes(), hex(ord(characters[at]))


def test_every_entry_of_the_word_vocabulary_equals_the_library():
    encoder, library = WordEncoder(), open_tokenizer(None, WORD_VOCABULARY)
    for text in [*library.get_vocab(), "x" * 50_000, "ab" * 30_000, "Σ ΑΣ"]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == (np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)), text[:50]
