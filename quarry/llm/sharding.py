"""Placing documents on storage shards with a hierarchical weighted hash tree."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from quarry.sources.tables import read_table


@dataclass(frozen=True)
class Shard:
    """One leaf of the tree. Names of regions, racks and shards decide the draws, not their order."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 4, racks_per_region: int = 2) -> list[Shard]:
    """``shards`` equal leaves, filled rack by rack and region by region."""
    out = []
    for s in range(shards):
        rack = s // per_rack
        out.append(Shard(f"region{rack // racks_per_region}", f"rack{rack}", s))
    return out


def grow(tree: list[Shard], shard: int, weight: float = 1.0) -> list[Shard]:
    """Add a shard in a region of its own: only its own subtree gains weight, so rows move only into it."""
    return [*tree, Shard(f"region+{shard}", f"rack+{shard}", shard, weight)]


def _draw(key: Column, children: dict[str, dict[str, float]], parent: Column) -> Column:
    """The child of ``parent`` with the smallest exponential draw -ln(u) / weight (u has 53 random bits)."""
    table = F.create_map(*[x for name, kids in sorted(children.items()) for x in (
        F.lit(name), F.array(*[F.struct(F.lit(k).alias("name"), F.lit(float(w)).alias("weight"))
                               for k, w in sorted(kids.items())]))])

    def one(kid: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, kid["name"]), 11).cast("double") + 0.5) / F.lit(float(1 << 53))
        return F.struct((-F.log(u) / kid["weight"]).alias("draw"), kid["name"].alias("name"))

    return F.array_min(F.transform(F.element_at(table, parent), one))["name"]


def place(key: Column, tree: list[Shard]) -> Column:
    """The shard of ``key``: draw a region, then one of its racks, then one of that rack's shards.

    A subtree's weight is the sum of its leaves'. Raising a weight can only win draws for that
    subtree and lowering it can only lose them, so rows move only into or out of subtrees whose
    weights change. Null keys share one place.
    """
    leaves = [leaf for leaf in tree if leaf.weight > 0]
    if not leaves:
        raise ValueError("the tree needs a shard with a positive weight")
    at = F.lit("")
    for depth in range(3):
        children: dict[str, dict[str, float]] = {}
        for leaf in leaves:
            path = ["", leaf.region, f"{leaf.region}/{leaf.rack}", str(leaf.shard)]
            kids = children.setdefault(path[depth], {})
            kids[path[depth + 1]] = kids.get(path[depth + 1], 0.0) + leaf.weight
        at = _draw(key, children, at)
    return at.cast("int")


def number_slots(df: DataFrame, group: str, order: list[str], buckets: int = 256) -> DataFrame:
    """Add ``slot``: positions 0, 1, ... without gaps inside each ``group``.

    Rows are numbered inside hash buckets of a group and shifted by the sizes of the buckets
    before, so one group is spread over ``buckets`` tasks. The table of shifts has at most groups x
    buckets rows and is broadcast when ``group`` has few values, as shards have.
    """
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = df.groupBy(group, "_bucket").agg(F.count("*").alias("_n")).withColumn(
        "_shift", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inside = Window.partitionBy(group, "_bucket").orderBy(*order)
    return df.withColumn("slot", F.row_number().over(inside) - 1).join(
        F.broadcast(shifts), [group, "_bucket"]).withColumn(
        "slot", F.col("slot") + F.col("_shift")).drop("_bucket", "_shift")


def shard_documents(docs: DataFrame, tree: list[Shard], grown: list[Shard]) -> DataFrame:
    """Every row's shard, its slot there, and its shard after growth.

    Needs ``doc_id`` and ``text``; other columns are ignored. A null text has no bytes (size 1,
    checksum 0). Repeated rows share a shard and get slots of their own.
    """
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = docs.select(
        "doc_id", (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"),
        F.lit("key").alias("law"), place(F.col("doc_id"), tree).alias("shard"),
        place(F.col("doc_id"), grown).alias("grown_shard"))
    out = number_slots(placed, "shard", ["doc_id", "text_crc32", "size"])
    return out.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"),
                      "grown_shard")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """All documents over ``shards`` equal shards, with their places after one more shard joins."""
    tree = even_tree(shards)
    return shard_documents(read_table(spark, data_dir, "documents"), tree, grow(tree, shards))
