"""Near-duplicate documents: an exact, size-aware Jaccard join of word shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.llm.common import connected_components, text_slices, written
from quarry.llm.shingles import mix, shingle_sets
from quarry.sources.tables import read_table

COUNTERS = 1 << 20   # cells of the frequency sketch, 4 MB whatever the input
SLICES = 16
BITS = 2048          # per document, for the overlap bound
HUBS = 4             # members of a list that all others are compared with first
FILTER_BITS = 1 << 24


def _need(n: int) -> int:
    """Fewest shared shingles of a set of ``n`` with any set at similarity 0.75."""
    return -(-3 * n // 4)


def _common(n: int) -> int:
    """Prefixes reach this many shingles beyond the shortest possible one, so matching sets share as many of them."""
    return 1 + n // 25


def _digests(docs: DataFrame) -> DataFrame:
    """Per document its set size, two sums that identify the set, and a bitmap; per task a slice of shingle counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        names = ["doc_id", "n", "s1", "s2", "bits", "slice", "counts"]
        for batch in batches:
            for first, end, raw, starts in text_slices(batch, "text"):
                sets = shingle_sets(raw, starts)
                every = np.concatenate(sets)
                counts += np.bincount(every >> np.uint64(44), minlength=COUNTERS).astype(np.uint32)
                bits = np.zeros((len(sets), BITS), bool)
                bits[np.repeat(np.arange(len(sets)), [len(s) for s in sets]), every % np.uint64(BITS)] = True
                none = pa.nulls(len(sets))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:end], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(np.array([s.sum(dtype=np.uint64) for s in sets]).view(np.int64)),
                     pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets]).view(np.int64)),
                     pa.array([b.tobytes() for b in np.packbits(bits, axis=1)]), none.cast(pa.int32()),
                     none.cast(pa.binary())], names=names)
        width = COUNTERS // SLICES
        none = pa.nulls(SLICES)
        yield pa.RecordBatch.from_arrays(
            [*(none.cast(pa.int64()) for _ in range(4)), none.cast(pa.binary()), pa.array(range(SLICES), pa.int32()),
             pa.array([counts[k * width:(k + 1) * width].tobytes() for k in range(SLICES)])], names=names)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n long, s1 long, s2 long, bits binary, slice int, counts binary")


def _frequencies(digests: DataFrame) -> np.ndarray:
    """The tasks' counts added up slice by slice on the executors; only the 8 MB sum reaches the driver."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column("slice").to_pylist(), batch.column("counts")):
                own = np.frombuffer(counts.as_py(), np.uint32)
                sums[k] = sums[k] + own if k in sums else own.astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                         names=["slice", "counts"])

    parts = digests.where("slice is not null").select("slice", "counts").repartition(SLICES, "slice").mapInArrow(
        add, "slice int, counts binary").collect()
    if not parts:
        return np.zeros(COUNTERS, np.int64)
    return np.concatenate([np.frombuffer(p["counts"], np.int64) for p in sorted(parts, key=lambda p: p["slice"])])


def choose_boundary(sizes: dict[int, int], list_length: float, largest: int = 32) -> int:
    """The largest light set size: where pairs of prefix shingles cost less than scanning single shingles' lists."""
    def cost(x: int) -> float:
        total = 0.0
        for n, many in sizes.items():
            prefix = n - _need(n) + 1
            if n <= x:
                total += many * (prefix + 1) * prefix / 2
            if n > 0.75 * x:
                total += many * prefix * (1 + list_length)
        return total

    return min(range(0, largest + 1), key=cost)


def _postings(docs: DataFrame, counts: np.ndarray, boundary: int) -> DataFrame:
    """Join keys of every distinct set: single prefix shingles of heavy sets, pairs of them of light sets.

    Shingles are ordered by their estimated frequency, rarest first. Sets just below the boundary
    send both kinds, since they can match heavy ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(np.minimum(counts, (1 << 24) - 1).astype(np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for first, end, raw, starts in text_slices(batch, "text"):
                out: list[list] = [[], [], [], [], [], []]
                for i, s in enumerate(shingle_sets(raw, starts)):
                    n = len(s)
                    if not n or ids[first + i] is None:
                        continue
                    rank = (shared.value[s >> np.uint64(44)] << np.uint64(40)) | (s & np.uint64((1 << 40) - 1))
                    ordered = s[np.argsort(rank, kind="stable")[:n - _need(n) + 1 + _common(n)]]
                    keys = [ordered[:n - _need(n) + _common(n)]] if n > 0.75 * boundary else []
                    singles = len(keys[0]) if keys else 0
                    if n <= boundary and n - _need(n) + 2 <= len(s):
                        ordered = ordered[:n - _need(n) + 2]
                        a, b = np.array(list(combinations(range(len(ordered)), 2))).T
                        keys.append(mix(np.minimum(ordered[a], ordered[b]) * np.uint64(3) + np.maximum(ordered[a], ordered[b])))
                    for column, value in zip(out, (ids[first + i], n, s.sum(dtype=np.uint64).astype(np.int64),
                                                   mix(s).sum(dtype=np.uint64).astype(np.int64), singles,
                                                   np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64))):
                        column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in out[:5]), pa.array(out[5], pa.list_(pa.int64()))],
                    names=["id", "n", "s1", "s2", "singles", "keys"])

    rows = docs.select("doc_id", "text").mapInArrow(
        run, "id long, n long, s1 long, s2 long, singles long, keys array<long>")
    sets = rows.groupBy("s1", "s2").agg(F.min("id").alias("id"), F.first("n").alias("n"),
                                        F.first("singles").alias("singles"), F.first("keys").alias("keys"))
    return sets.select("id", "n", "singles", F.posexplode("keys").alias("at", "key")).select(
        "key", "id", F.col("n").cast("int").alias("n"),
        F.when(F.col("at") < F.col("singles"), F.col("at")).otherwise(F.lit(-1)).alias("at"))


def _possible(n, at, m, bt):
    """Length and positional filters: the two sets can still share enough, given one shared key at these places."""
    shared = F.when((at < 0) | (bt < 0), F.least(n, m)).otherwise(
        1 + F.least(n - at - 1, m - bt - 1) + F.least(at, bt))
    return (4 * F.least(n, m) >= 3 * F.greatest(n, m)) & (7 * shared >= 3 * (n + m))


def _possible_from(n, at, m, bt):
    """The same, if this is the first key that the two sets share: nothing before it counts."""
    shared = F.when((at < 0) | (bt < 0), F.least(n, m)).otherwise(F.least(n - at, m - bt))
    return (4 * F.least(n, m) >= 3 * F.greatest(n, m)) & (7 * shared >= 3 * (n + m))


def _promising(lists: DataFrame) -> DataFrame:
    """Only members that share enough keys with anyone at all: a partner has at least 3/4 of a set's size."""
    enough = 1 + F.floor(F.ceil(F.col("n") * 0.75) / 25)
    ids = lists.groupBy("id", "n").count().where(F.col("count") >= enough).select("id")
    return lists.join(ids, "id", "left_semi")


def _hub_pairs(lists: DataFrame) -> DataFrame:
    """Compare every member of a list with the list's first members; (a, b) once per pair."""
    order = Window.partitionBy("key").orderBy("id")
    so_far = order.rowsBetween(Window.unboundedPreceding, -1)
    hub = F.struct("id", "n", "at", "root")
    first = F.array(*[F.nth_value(hub, k + 1).over(so_far) for k in range(HUBS)])
    return lists.withColumn("hubs", first).withColumn("hub", F.explode("hubs")).where(
        (F.col("hub.root") != F.col("root"))
        & _possible(F.col("n"), F.col("at"), F.col("hub.n"), F.col("hub.at"))).select(
        F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct()


def _could_match(pairs: DataFrame, digests: DataFrame) -> DataFrame:
    """Drop pairs whose bitmaps differ in too many places: each such place is a shingle that only one set has."""
    sides = [digests.select(F.col("doc_id").alias(s), F.col("n").alias(f"n_{s}"), F.col("bits").alias(f"bits_{s}"))
             for s in "ab"]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(f"bits_{s}").to_pylist()), np.uint64).reshape(batch.num_rows, -1)
                    for s in "ab")
            n = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            most = (n - np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)) // 2
            yield batch.select(["a", "b"]).filter(pa.array(7 * most >= 3 * n))

    return pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(keep, "a long, b long")


def _sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, set) of at least the documents in ``ids``: a bitmap of hashed ids, 2 MB at most, spares the others."""
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    # Spark numbers bitmap positions from 1.
    rows = ids.select((slot + 1).alias("h")).groupBy(F.bitmap_bucket_number("h").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("h")).alias("bits")).collect()
    wanted = np.zeros(FILTER_BITS + 32768, np.uint8)
    for r in rows:
        own = np.unpackbits(np.frombuffer(r["bits"], np.uint8), bitorder="little")
        at = (r["bucket"] - 1) * 32768
        wanted[at:at + len(own)] |= own
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = shared.value
        for batch in batches:
            h = batch.column("h").to_numpy()
            some = batch.filter(pa.array((packed[h >> 3] >> (7 - (h & 7)).astype(np.uint8)) & 1 == 1))
            for first, end, raw, starts in text_slices(some, "text"):
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id")[first:end], pa.array([s.tobytes() for s in shingle_sets(raw, starts)], pa.binary())],
                    names=["id", "set"])

    return docs.where("doc_id is not null").select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)).alias("h")).mapInArrow(
        run, "id long, set binary")


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets have a Jaccard similarity of 0.75 or more."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = np.concatenate([x, y])
                both.sort()
                good.append(7 * int((both[1:] == both[:-1]).sum()) >= 3 * len(both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    sides = [sets.select(F.col("id").alias(s), F.col("set").alias(f"set_{s}")) for s in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(check, "a long, b long")


def near_duplicate_documents(docs: DataFrame) -> DataFrame:
    """Link all (doc_id, text) rows whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

    Equal sets are joined as one. Light sets meet through pairs of their rarest shingles, heavy
    sets through inverted lists of single ones; estimated costs set the boundary. Only components
    are asked for, so the members of a list are first compared with a few of them, and then with all
    members that belong to other components, at the first key that a pair shares; no link that would
    join two components is lost. Returns doc_id, n_shingles and component_id, the smallest
    doc_id reachable by links. Documents without words link with nothing; rows without a doc_id
    link with nothing and have a null component.
    """
    digests = written(_digests(docs), "digests")
    counts = _frequencies(digests)
    digests = digests.where("slice is null").drop("slice", "counts")
    known = digests.where("n > 0 and doc_id is not null")
    total = float(counts.sum())
    length = max(0.0, float((counts.astype(float) ** 2).sum()) / max(total, 1.0) - total / COUNTERS)
    sizes = {r["n"]: r["count"] for r in known.where("n <= 60").groupBy("n").count().collect()}
    boundary = choose_boundary(sizes, length)
    turn = Window.partitionBy("key").orderBy("id")
    lists = written(_postings(docs, counts, boundary).withColumns({
        "place": F.row_number().over(turn), "_next": F.lead("id").over(turn)}).where(
        (F.col("place") > 1) | F.col("_next").isNotNull()).drop("_next"), "lists")
    lists = written(_promising(lists), "lists")
    pairs = written(_could_match(_hub_pairs(lists.withColumn("root", F.col("id"))), known), "pairs")
    long_lists = lists.where(F.col("place") > HUBS + 1).select("key").distinct()
    left = lists.join(long_lists, "key", "left_semi")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).unionAll(left.select("id")).distinct()
    sets = written(_sets_of(docs, ids), "sets")
    edges = written(_links(pairs, sets), "edges")
    roots = connected_components(edges)
    # Lists in which every member has met all others, or all belong together, are finished.
    now = left.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    mixed = now.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo != hi").select("key")
    unmet = written(_promising(now.where(F.col("place") > HUBS).join(mixed, "key", "left_semi")), "unmet")
    other = unmet.select("key", *[F.col(c).alias(f"{c}_b") for c in ("id", "n", "at", "root")])
    more = unmet.join(other, "key").where(
        (F.col("id") < F.col("id_b")) & (F.col("root") != F.col("root_b"))
        & _possible_from(F.col("n"), F.col("at"), F.col("n_b"), F.col("at_b"))).select(
        F.col("id").alias("a"), F.col("id_b").alias("b")).distinct()
    found = written(_links(_could_match(more, known), sets), "edges")
    if found.limit(1).count():
        # The components so far, as stars, stand for all earlier links.
        roots = connected_components(found.unionAll(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    first = known.groupBy("s1", "s2").agg(F.min("doc_id").alias("node")).join(roots, "node", "left").select(
        "s1", "s2", F.coalesce("root", "node").alias("component_id"))
    linked = known.select("doc_id", "s1", "s2").join(first, ["s1", "s2"]).select("doc_id", "component_id")
    return digests.select("doc_id", F.col("n").alias("n_shingles")).join(linked.distinct(), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicate_documents(read_table(spark, data_dir, "documents"))
