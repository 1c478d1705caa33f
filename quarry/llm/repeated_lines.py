"""Reversible line de-duplication: exact reference counts behind sharded cuckoo filters.

A line's key is a 128-bit hash of the line without surrounding white space, A-Z in lower case. The
index holds two tables. ``references`` has one row per key and document, so the documents that hold
a line can be counted exactly and taken out again. ``filters`` has one cuckoo filter per shard of
keys, with a fingerprint of every key that enough documents share. The filters are some ten times
smaller than the keys they stand for. They clear most references on the spot; only the rest is
looked up in the exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.common import written
from quarry.sources.tables import read_table

SLOTS = 4  # fingerprints in a bucket
MIX = 0x9E3779B97F4A7C15


class CuckooFilter:
    """A set of 64-bit hashes as 16-bit fingerprints in buckets of four, with insertion and deletion.

    Every fingerprint has two possible buckets; when both are full, it pushes another one to that
    one's second bucket. A hash that finds no place after many moves goes to a short exact list, so
    none is ever lost. Hashes inserted twice must be deleted twice.
    """

    def __init__(self, expected: int = 0, table: bytes | None = None, overflow: list[int] | None = None):
        buckets = 1 << (int(expected / 0.85) // SLOTS).bit_length()
        self.table = np.zeros(buckets * SLOTS, np.uint16) if table is None else np.frombuffer(table, np.uint16)
        self.last = len(self.table) // SLOTS - 1  # also the mask that turns a hash into a bucket
        self.overflow = list(overflow or [])

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprints (never 0) and both buckets; a bucket and the fingerprint give the other bucket."""
        h = np.ascontiguousarray(hashes, np.int64).view(np.uint64)
        mark = (h >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)
        first = h & np.uint64(self.last)
        hop = (mark * np.uint64(MIX) >> np.uint64(20) | np.uint64(1)) & np.uint64(self.last)
        return mark.astype(np.uint16), first.astype(np.int64), (first ^ hop).astype(np.int64)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ ((mark * MIX & (1 << 64) - 1) >> 20 | 1) & self.last

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """False only for hashes that are certainly not held."""
        mark, first, second = self._places(hashes)
        buckets = self.table.reshape(-1, SLOTS)
        found = ((buckets[first] == mark[:, None]) | (buckets[second] == mark[:, None])).any(axis=1)
        return found | np.isin(hashes, self.overflow) if self.overflow else found

    def insert(self, hashes: np.ndarray, moves: int = 500) -> None:
        cells = self.table.tolist()
        for h, mark, first, second in zip(hashes.tolist(), *(x.tolist() for x in self._places(hashes))):
            at = first if 0 in cells[first * SLOTS:(first + 1) * SLOTS] else second
            trail = []
            while 0 not in (bucket := cells[at * SLOTS:(at + 1) * SLOTS]) and len(trail) < moves:
                slot = at * SLOTS + len(trail) % SLOTS
                trail.append((slot, cells[slot]))
                cells[slot], mark = mark, cells[slot]
                at = self._other(at, mark)
            if 0 in bucket:
                cells[at * SLOTS + bucket.index(0)] = mark
                continue
            for slot, old in reversed(trail):  # undo the moves and keep the new hash itself
                cells[slot] = old
            self.overflow.append(h)
        self.table = np.array(cells, np.uint16)

    def delete(self, hashes: np.ndarray) -> None:
        """Take out hashes that were inserted before."""
        cells = self.table.tolist()
        for h, mark, first, second in zip(hashes.tolist(), *(x.tolist() for x in self._places(hashes))):
            if h in self.overflow:
                self.overflow.remove(h)
                continue
            at = first if mark in cells[first * SLOTS:(first + 1) * SLOTS] else second
            cells[cells.index(mark, at * SLOTS, (at + 1) * SLOTS)] = 0
        self.table = np.array(cells, np.uint16)


def line_key(line: bytes, least_chars: int) -> bytes | None:
    """The 128-bit key of a line in UTF-8, or None if fewer than ``least_chars`` code points are left of it."""
    key = line.strip().lower()  # for bytes: white space \x20 and \x09-\x0D, and A-Z alone
    if len(key) < least_chars or not key.isascii() and len(key.decode()) < least_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def line_references(docs: DataFrame, least_chars: int = 20) -> DataFrame:
    """Distinct (a, b, doc_id) of all lines of at least ``least_chars`` code points; ``a`` and ``b`` are the key's halves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes = [], []
            for text in batch.column("text"):
                raw = (text.as_py() or "").encode()
                own = {line_key(line, least_chars) for line in raw.split(b"\n")} - {None} if len(raw) >= least_chars else ()
                keys.append(b"".join(own))
                sizes.append(len(own))
            halves = np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]),
                 batch.column("doc_id").take(pa.array(np.repeat(np.arange(batch.num_rows), sizes)))], names=["a", "b", "doc_id"])

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").dropna()
    return found.mapInArrow(run, "a long, b long, doc_id long")


@dataclass(frozen=True)
class LineIndex:
    """References of all indexed documents, keys that at least ``least_docs`` of them share, and filters over these."""

    references: DataFrame  # a, b, doc_id
    repeated: DataFrame  # a, b, docs, last (the largest doc_id)
    filters: DataFrame  # shard, table, overflow
    shards: int
    least_chars: int
    least_docs: int


def _repeated(references: DataFrame, least_docs: int) -> DataFrame:
    """Exact counts per key; partial counts before the shuffle keep a very frequent line off any single task."""
    return written(references.groupBy("a", "b").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last"))
                   .where(F.col("docs") >= least_docs), "line-counts")


def _filters(changes: DataFrame, shards: int, held: DataFrame | None = None) -> DataFrame:
    """One filter per shard after (a, b, sign) changes: keys with sign 1 go in, those with -1 come out."""
    def change(own: pa.Table, old: pa.Table | None = None) -> pa.Table:
        signs, hashes = own.column("sign").to_numpy(), own.column("a").to_numpy()
        known = old is not None and old.num_rows
        one = CuckooFilter(0, *(old.column(c)[0].as_py() for c in ("table", "overflow"))) if known else CuckooFilter(len(hashes))
        one.delete(hashes[signs < 0])
        one.insert(hashes[signs > 0])
        shard = (old if known else own).column("shard")[0].as_py()
        return pa.table({"shard": pa.array([shard], pa.int32()), "table": pa.array([one.table.tobytes()]),
                         "overflow": pa.array([one.overflow], pa.list_(pa.int64()))})

    schema = "shard int, table binary, overflow array<long>"
    dealt = changes.select("a", "sign", F.pmod("b", F.lit(shards)).cast("int").alias("shard")).groupBy("shard")
    if held is None:
        return written(dealt.applyInArrow(lambda own: change(own), schema), "line-filters")
    return written(dealt.cogroup(held.groupBy("shard")).applyInArrow(lambda own, old: change(own, old), schema), "line-filters")


def _new_filters(repeated: DataFrame, shard_keys: int) -> tuple[DataFrame, int]:
    shards = -(-max(1, repeated.count()) // shard_keys)
    return _filters(repeated.select("a", "b", F.lit(1).alias("sign")), shards), shards


def index_lines(docs: DataFrame, least_docs: int = 3, least_chars: int = 20, shard_keys: int = 200_000) -> LineIndex:
    """Index the lines of (doc_id, text); ``shard_keys`` is about how many repeated keys one filter stands for.

    Rows that share a doc_id are one document. Rows without an id or text have no part in the index.
    """
    references = written(line_references(docs, least_chars).distinct(), "line-references")
    repeated = _repeated(references, least_docs)
    return LineIndex(references, repeated, *_new_filters(repeated, shard_keys), least_chars, least_docs)


def _updated(index: LineIndex, references: DataFrame, most_overflow: int = 64) -> LineIndex:
    """The index over other references: keys that became or ceased to be repeated change the filters."""
    references = written(references.select("a", "b", "doc_id"), "line-references")
    repeated = _repeated(references, index.least_docs)
    old, new = (t.select("a", "b", F.lit(True).alias(side)) for t, side in ((index.repeated, "old"), (repeated, "new")))
    changes = old.join(new, ["a", "b"], "full").where("old is null or new is null").select(
        "a", "b", F.when(F.col("old").isNull(), 1).otherwise(-1).alias("sign"))
    filters, shards = _filters(changes, index.shards, index.filters), index.shards
    if filters.where(F.size("overflow") > most_overflow).count():  # outgrown: make larger ones from the exact counts
        filters, shards = _new_filters(repeated, max(1, repeated.count() // (2 * shards)))
    return replace(index, references=references, repeated=repeated, filters=filters, shards=shards)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with more documents. Lines of a doc_id that it already holds are added to that document."""
    return _updated(index, index.references.unionByName(line_references(docs, index.least_chars)).distinct())


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index without the documents whose ``doc_id`` is listed, as if they had never been added."""
    return _updated(index, index.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti"))


def _suspects(index: LineIndex, most_bytes: int) -> DataFrame:
    """References that the filters don't clear; all of them where the filters are too large to send to every task."""
    size = index.filters.agg(F.sum(F.length("table") + 8 * F.size("overflow"))).first()[0] or 0
    if size > most_bytes:
        return index.references
    sent = index.references.sparkSession.sparkContext.broadcast(
        {r.shard: (bytes(r["table"]), r.overflow) for r in index.filters.collect()})
    shards = index.shards

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = {shard: CuckooFilter(0, *held) for shard, held in sent.value.items()}
        for batch in batches:
            a, b = batch.column("a").to_numpy(), batch.column("b").to_numpy()
            keep = np.zeros(len(a), bool)
            for shard, one in filters.items():
                own = np.flatnonzero(b % shards == shard)
                keep[own] = one.may_hold(a[own])
            yield batch.filter(pa.array(keep))

    return index.references.mapInArrow(check, "a long, b long, doc_id long")


def lines_to_drop(index: LineIndex, filter_bytes: int = 128 << 20) -> DataFrame:
    """(doc_id, keys) of documents that hold repeated lines, with the keys that a larger doc_id also holds."""
    suspects = _suspects(index, filter_bytes)
    # Fewer than 10,000 keys can each have a ten-thousandth of all references. These few travel to every
    # task, which spreads their references; no other key is large enough to burden a single one.
    hot = F.col("docs") > index.references.count() / 10_000
    found = None
    for keys in (F.broadcast(index.repeated.where(hot)), index.repeated.where(~hot)):
        part = suspects.join(keys, ["a", "b"]).where(F.col("doc_id") < F.col("last")).select("doc_id", "a", "b")
        found = part if found is None else found.unionAll(part)
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("a", "b")).alias("keys"))


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Take lines that enough documents share out of (doc_id, text), except in the largest doc_id that holds them.

    ``index`` must cover the documents. Returns doc_id, n_lines (before), n_dropped and text, the
    other lines joined by line feeds. A null text counts as one empty line and becomes empty. Rows
    that share a doc_id lose the same lines; rows without one lose none.
    """
    least = index.least_chars

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, dropped, kept = [], [], []
            for text, keys in zip(batch.column("text"), batch.column("keys")):
                raw = (text.as_py() or "").encode()
                lines = raw.split(b"\n")
                sizes.append(len(lines))
                if keys.is_valid:
                    pairs = keys.values
                    halves = np.stack([pairs.field("a").to_numpy(), pairs.field("b").to_numpy()], axis=1).tobytes()
                    gone = {halves[i:i + 16] for i in range(0, len(halves), 16)}
                    lines = [line for line in lines if line_key(line, least) not in gone]
                    raw = b"\n".join(lines)
                dropped.append(sizes[-1] - len(lines))
                kept.append(raw.decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64()),
                                              pa.array(kept, pa.string())], names=["doc_id", "n_lines", "n_dropped", "text"])

    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return own.join(lines_to_drop(index), "doc_id", "left").select("doc_id", "text", "keys").mapInArrow(
        run, "doc_id long, n_lines long, n_dropped long, text string")


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of all documents and a digest of what is left without lines that three or more share."""
    docs = read_table(spark, data_dir, "documents")
    return drop_repeated_lines(docs, index_lines(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
