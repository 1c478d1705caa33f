"""Packing documents into training sequences of fixed length with a grouping genetic algorithm."""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.common import written
from quarry.llm.tokens import ByteEncoder
from quarry.sources.tables import read_table

END_OF_TEXT = 2


def token_pieces(docs: DataFrame, capacity: int = 1024, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize every whole text of (doc_id, text), end it with an end mark, and cut it to ``capacity``.

    Only longer documents are cut; all pieces but the first have exactly ``capacity`` tokens.
    Returns doc_id, piece, start, length, ids_crc32. Null texts count as empty: one end mark.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(tokenizer_dir)
        end = np.array([END_OF_TEXT], dtype="<u4").tobytes()
        for batch in batches:
            out: list[list] = [[], [], [], [], []]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + end
                n = len(ids) // 4
                start, stop, piece = 0, (n - 1) % capacity + 1, 0
                while start < n:
                    for column, value in zip(out, (doc_id, piece, start, stop - start,
                                                   zlib.crc32(ids[4 * start:4 * stop]))):
                        column.append(value)
                    start, stop, piece = stop, stop + capacity, piece + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[0], pa.int64()), pa.array(out[1], pa.int32()), *(pa.array(c, pa.int64()) for c in out[2:])],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


class _Bins:
    """One arrangement: items in bins, with bins findable by the room that is left in them."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.items: list[list[int]] = []
        self.room: list[int] = []
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.mask = 0  # bit r is set while some bin has r tokens of room

    def add_bin(self, items: list[int]) -> None:
        self.items.append(items)
        self.room.append(self.capacity - sum(self.lengths[i] for i in items))
        self._offer(len(self.items) - 1)

    def _offer(self, b: int) -> None:
        r = self.room[b]
        self.by_room[r].append(b)
        self.mask |= 1 << r

    def best_fit(self, items: list[int]) -> None:
        """Put each item, longest first, into the fullest bin with room for it, else into a new one."""
        for i in sorted(items, key=self.lengths.__getitem__, reverse=True):
            need = self.lengths[i]
            fits = self.mask >> need
            if not fits:
                self.add_bin([i])
                continue
            r = need + (fits & -fits).bit_length() - 1
            b = self.by_room[r].pop()
            if not self.by_room[r]:
                self.mask &= ~(1 << r)
            self.items[b].append(i)
            self.room[b] = r - need
            self._offer(b)

    def fitness(self) -> tuple[int, int]:
        """Fewer bins first; then uneven room, which leaves whole bins to empty."""
        return len(self.items), -sum(r * r for r in self.room)


def _cross(a: _Bins, b: _Bins, rng: random.Random) -> _Bins:
    """Inject well-filled bins of ``b`` into ``a``; drop a's bins that repeat their items; refit what that displaces."""
    ranked = sorted(range(len(b.items)), key=lambda x: (b.room[x], rng.random()))
    gift = [b.items[x] for x in ranked[:max(1, len(ranked) // 4)]]
    given = {i for items in gift for i in items}
    child = _Bins(a.lengths, a.capacity)
    for items in gift:
        child.add_bin(list(items))
    displaced: list[int] = []
    keep_from = sorted(a.room)[int(len(a.room) * 0.9)]  # the emptiest bins are opened as well
    for items, room in zip(a.items, a.room):
        if given.isdisjoint(items) and (room < keep_from or room == 0):
            child.add_bin(list(items))
        else:
            displaced += [i for i in items if i not in given]
    child.best_fit(displaced)
    return child


def pack_island(lengths: list[int], capacity: int, seed: int = 0, inherited: list[list[int]] | None = None,
                population: int = 4, generations: int = 10) -> list[list[int]]:
    """Arrange items into few bins: best-fit starts, then crossover of whole bins, keeping the better half.

    It stops early at the fewest bins that the total length allows.
    """
    rng = random.Random(seed)
    least = -(-sum(lengths) // capacity)
    everyone = []
    for k in range(population):
        start = _Bins(lengths, capacity)
        order = list(range(len(lengths)))
        if k == 0 and inherited:
            for items in inherited:
                start.add_bin(list(items))
        else:
            rng.shuffle(order)
            # The first start is plain best fit; others pair up some random items beforehand.
            free = order[:len(order) * (k - (1 if inherited else 0)) // (2 * population)] if k else []
            for i in free:
                start.best_fit([i])
            start.best_fit(order[len(free):])
        everyone.append(start)
    for _ in range(generations):
        everyone.sort(key=_Bins.fitness)
        if len(everyone[0].items) <= least:
            break
        parents = everyone[:max(2, population // 2)]
        everyone = parents + [_cross(*rng.sample(parents, 2), rng) for _ in range(population - len(parents))]
    return min(everyone, key=_Bins.fitness).items


def _evolve(pieces: DataFrame, capacity: int, epoch: int) -> DataFrame:
    """Each partition is an island: read its pieces, arrange them, return them with sequence, offset and fill."""
    schema = ("doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, "
              "fill long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        island = TaskContext.get().partitionId()
        rows = pa.Table.from_batches(list(batches), schema=None) if (batches := list(batches)) else None
        if rows is None or not rows.num_rows:
            return
        lengths = rows.column("length").to_pylist()
        inherited = None
        if "sequence_id" in rows.column_names:
            groups: dict[int, list[int]] = {}
            for i, s in enumerate(rows.column("sequence_id").to_pylist()):
                groups.setdefault(s, []).append(i)
            inherited = list(groups.values())
        arranged = pack_island(lengths, capacity, seed=island, inherited=inherited)
        sequence, offset, fill = (np.zeros(len(lengths), np.int64) for _ in range(3))
        for b, items in enumerate(arranged):
            at = 0
            for i in items:
                sequence[i], offset[i] = (epoch << 56) + (island << 28) + b, at
                at += lengths[i]
            fill[items] = at
        own = rows.select(["doc_id", "piece", "start", "length", "ids_crc32"])
        for name, values in (("sequence_id", sequence), ("offset", offset), ("fill", fill)):
            own = own.append_column(name, pa.array(values))
        yield from own.combine_chunks().to_batches()

    return pieces.mapInArrow(run, schema)


def pack_pieces(pieces: DataFrame, capacity: int = 1024, island_rows: int = 8192, epochs: int = 3,
                elite_fill: float = 0.998) -> DataFrame:
    """Pack (doc_id, piece, start, length, ids_crc32) rows into few sequences of at most ``capacity``.

    Islands of about ``island_rows`` pieces evolve apart. After an epoch, sequences that are full
    to ``elite_fill`` are settled. All others migrate whole to new islands, where they start the
    next population together with migrants from elsewhere; the last epoch settles everything.
    """
    pieces = written(pieces, "pieces")
    full = pieces.where(F.col("length") == capacity)
    settled = [full.withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))]
    rest = pieces.where(F.col("length") < capacity)
    for epoch in range(epochs):
        islands = max(1, -(-rest.count() // island_rows))
        dealt = rest.repartition(islands) if epoch == 0 else rest.repartition(islands, "sequence_id")
        moved = written(_evolve(dealt, capacity, epoch), "islands")
        done = moved if epoch == epochs - 1 or islands == 1 else moved.where(F.col("fill") >= elite_fill * capacity)
        settled.append(done.drop("fill"))
        if done is moved:
            break
        rest = moved.where(F.col("fill") < elite_fill * capacity).drop("offset", "fill")
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces of at most 1024 tokens, with their sequence and place in it."""
    return pack_pieces(token_pieces(read_table(spark, data_dir, "documents"), 1024, tokenizer_dir), 1024)
