"""Byte-pair encoding at corpus speed, with the ids of the tokenizers library."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.common import text_slices
from quarry.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"

# How the byte-level vocabulary cuts a text into pieces before it merges their bytes.
BYTE_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# How the word vocabulary cuts a lower-cased text; white space between the pieces is dropped.
WORD_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
# Characters that Python and the tokenizers library surely treat alike: without combining marks, so that composing
# them changes nothing, and with one lower case whatever stands beside them. The mark of a word end is not among them.
_PLAIN = re.compile(
    "[\\x00\\x02-\\x1b\\x20-\u017f\u0388-\u03a1\u03a4-\u03ce\u0400-\u045f\u05d0-\u05ea\u0621-\u063a\u0641-\u064a"
    "\u2010-\u2027\u2030-\u205e\u3001-\u3003\u3008-\u3011\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3\uff01-\uff5e"
    "\U0001f300-\U0001f64f]*")
_WORD_START = re.compile(r" (?=\S)")
_LONG_SPACE = re.compile(r"\s{50000}")


def open_tokenizer(folder: str | None, name: str):
    """A tokenizers file from ``folder``, by default the one named by TOKENIZER_DIR on this worker."""
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


class _Memo(dict):
    """A dictionary that fills itself and starts over when full, which bounds a worker's memory."""

    def __init__(self, make, most: int = 500_000):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.make(key)
        return value


class ByteEncoder:
    """Ids of whole texts under a byte-level vocabulary, the same as the tokenizers library gives.

    The vocabulary is also there as a plain list of ranks, which tiktoken merges several times as
    fast. Texts that spell a special token, or hold very long white space, go through the tokenizers
    library itself.
    """

    def __init__(self, folder: str | None = None, slice_chars: int = 1 << 20):
        self.tokenizer = open_tokenizer(folder, BYTE_VOCABULARY)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], BYTE_RANKS), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.fast = tiktoken.Encoding("bytes", pat_str=BYTE_PIECES, mergeable_ranks=ranks, special_tokens={})
        self.slice_chars = slice_chars

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids."""
        if any(s in text for s in self.special) or _LONG_SPACE.search(text):
            return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        # A space before a visible character always starts a new piece, so long texts can be cut there.
        ids, at = [], 0
        while len(text) - at > self.slice_chars and (cut := _WORD_START.search(text, at + self.slice_chars)):
            ids.append(_packed(self.fast.encode_ordinary(text[at:cut.start()])))
            at = cut.start()
        return b"".join([*ids, _packed(self.fast.encode_ordinary(text[at:] if at else text))])


class WordEncoder:
    """Ids and decoded text under the vocabulary with word ends, the same as the tokenizers library gives.

    The merges are handed to tiktoken as ranks of byte strings in which a mark byte stands for the
    end of a word; joining it to the last byte comes before all merges. Texts with other than plain
    characters or special tokens go through the tokenizers library itself.
    """

    mark = "\x01"

    def __init__(self, folder: str | None = None):
        self.tokenizer = open_tokenizer(folder, WORD_VOCABULARY)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)) as file:
            model = json.load(file)["model"]
        # Byte-level vocabularies write each byte as a visible character: itself, or the next one from 256 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
        hidden = [b for b in range(256) if b not in shown]
        letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        tokens = [*letters, *(c + WORD_END for c in letters), *("".join(pair) for pair in model["merges"])]
        ranks = {}
        for rank, token in enumerate(tokens):
            word = token.removesuffix(WORD_END)
            ranks[bytes(letters[c] for c in word) + (self.mark.encode() if word != token else b"")] = rank
        self.tokens, self.ids = tokens, np.array([model["vocab"][t] for t in tokens], "<u4")
        self.fast = tiktoken.Encoding("words", pat_str=f"[^{self.mark}]+{self.mark}", mergeable_ranks=ranks, special_tokens={})
        self.pieces = regex.compile(WORD_PIECES)

    def encode(self, text: str) -> tuple[bytes, str]:
        """Little-endian unsigned 32-bit ids, and the text they decode to."""
        if _PLAIN.fullmatch(text) and not any(s in text for s in self.special):
            pieces = self.pieces.findall(text.lower())
            if not pieces:
                return b"", ""
            found = self.fast.encode_ordinary(self.mark.join(pieces) + self.mark)
            return self.ids[found].tobytes(), " ".join([self.tokens[i] for i in found])
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return _packed(ids), self.tokenizer.decode(ids, skip_special_tokens=False)


class ChunkEncoder:
    """Ids and decoded text under a vocabulary that drops white space, by content-defined chunks.

    A rolling hash over the last eight bytes decides where chunks end, so texts that share a
    passage share its chunks, wherever the passage stands. A chunk is encoded once per worker,
    without the words that it may have cut at its ends. At each join these ends are put together
    and encoded again; white space always separates tokens there, so from the first white space on
    both encodings agree exactly.
    """

    def __init__(self, folder: str | None = None, mean_chunk: int = 512, chunks_kept: int = 20_000):
        self.encoder = WordEncoder(folder)
        self.words = _Memo(self.encoder.encode)
        self.chunks = _Memo(self._chunk, most=chunks_kept)
        self.mask = np.uint32((1 << max(1, int(mean_chunk).bit_length() - 1)) - 1)
        self.table = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)

    def _chunk(self, raw: bytes) -> tuple[str, bytes, str, str | None]:
        """(cut word at the start, ids between, decoded between, cut word at the end or None if it is all one word)."""
        text = raw.decode()
        head = "" if text[:1].isspace() else "".join(text.split(None, 1)[:1])
        if head == text:
            return head, b"", "", None
        tail = "" if text[-1].isspace() else text.rsplit(None, 1)[-1]
        return head, *self.encoder.encode(text[len(head):len(text) - len(tail)]), tail

    def cuts(self, raw: np.ndarray) -> np.ndarray:
        """Chunk ends in UTF-8 ``raw``: where the hash of the last eight bytes is 0 under the mask, at whole characters."""
        if len(raw) < 9:
            return np.zeros(0, np.int64)
        mixed = self.table[raw]
        rolled = mixed[7:].copy()
        for k in range(1, 8):
            rolled += mixed[7 - k:len(mixed) - k] * np.uint32(2 * k + 1)
        rolled ^= rolled >> np.uint32(15)
        ends = np.flatnonzero((rolled & self.mask) == 0) + 8
        ends = ends[ends < len(raw)]
        return ends[(raw[ends] & 0xC0) != 0x80]

    def encode(self, raw: bytes, cuts: list[int]) -> tuple[bytes, str]:
        """Ids and decoded text of one text, given its chunk ends."""
        # Python counts these as white space, the tokenizers library does not.
        if any(c in raw for c in (b"\x1c", b"\x1d", b"\x1e", b"\x1f")):
            return self.encoder.encode(raw.decode())
        ids, decoded, open_word, at = [], [], "", 0
        for end in [*cuts, len(raw)]:
            head, middle, text, tail = self.chunks[raw[at:end]]
            at = end
            open_word += head
            if tail is None:
                continue
            if open_word:
                joined = self.words[open_word]
                ids.append(joined[0])
                decoded.append(joined[1])
            if middle:
                ids.append(middle)
                decoded.append(text)
            open_word = tail
        if open_word:
            joined = self.words[open_word]
            ids.append(joined[0])
            decoded.append(joined[1])
        return b"".join(ids), " ".join([d for d in decoded if d])


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None, keep_ids: bool = True) -> DataFrame:
    """Encode and decode every whole text of (doc_id, text); other columns are ignored.

    Returns doc_id, n_tokens, ids_sha256 (over little-endian unsigned 32-bit ids), decoded_sha256
    and, with ``keep_ids``, ids and decoded. Null texts count as empty and have no tokens.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + (
        ", ids binary, decoded string" if keep_ids else "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer_dir)
        for batch in batches:
            for first, end, raw, starts in text_slices(batch, "text"):
                cuts = encoder.cuts(raw)
                where = np.searchsorted(cuts, starts)
                rows = []
                for i in range(end - first):
                    a, b = int(starts[i]), int(starts[i + 1])
                    own = cuts[where[i]:where[i + 1]]
                    # A hash that reaches back into the text before is no cut of this one.
                    own = own[own >= a + 8] - a
                    rows.append(encoder.encode(raw[a:b].tobytes(), own.tolist()))
                out = [batch.column("doc_id")[first:end], pa.array([len(r[0]) // 4 for r in rows], pa.int64()),
                       pa.array([hashlib.sha256(r[0]).hexdigest() for r in rows]),
                       pa.array([hashlib.sha256(r[1].encode()).hexdigest() for r in rows])]
                if keep_ids:
                    out += [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())]
                yield pa.RecordBatch.from_arrays(out, names=[f.split()[0] for f in schema.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of all documents under the word vocabulary, and of what they decode to."""
    return encode_documents(read_table(spark, data_dir, "documents"), tokenizer_dir, keep_ids=False)
