"""Reply trees to chat-formatted training conversations with a loss mask over assistant text."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.llm.common import written
from quarry.sources.tables import read_table

# Turn marks of the template; roles other than user and assistant are named in their mark.
USER = ("[INST] ", " [/INST]")
ASSISTANT = ("<s>", "</s>")
# What must never appear in a text as it stands: any mark, possibly quoted with backslashes before.
_RAW = re.compile(r"([\[<])(\\*)(?=/?INST\]|/?s>|/?ROLE[ >])")
_QUOTED = re.compile(r"([\[<])\\(\\*)(?=/?INST\]|/?s>|/?ROLE[ >])")
_TURN = re.compile(r"\[INST\] (?P<user>.*?) \[/INST\]|<s>(?P<assistant>.*?)</s>"
                   r"|<ROLE (?P<role>[^>]*)>(?P<other>.*?)</ROLE>", re.S)


def quote(text: str) -> str:
    """Break control strings in ``text`` by one more backslash after their first character."""
    return _RAW.sub(r"\1\\\2", text)


def unquote(text: str) -> str:
    """The inverse of :func:`quote`."""
    return _QUOTED.sub(r"\1\2", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """One conversation as text, and the spans of it (code points) that the loss covers."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        body = quote(text)
        if role == "user":
            head, tail = USER
        elif role == "assistant":
            head, tail = ASSISTANT
            spans.append((at + len(head), at + len(head) + len(body)))
        else:
            head, tail = f"<ROLE {role.encode('utf-8').hex()}>", "</ROLE>"
        parts += (head, body, tail)
        at += len(head) + len(body) + len(tail)
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts read back from :func:`format_turns`' output."""
    out = []
    for m in _TURN.finditer(formatted):
        if m["user"] is not None:
            out.append(("user", unquote(m["user"])))
        elif m["assistant"] is not None:
            out.append(("assistant", unquote(m["assistant"])))
        else:
            out.append((bytes.fromhex(m["role"]).decode("utf-8"), unquote(m["other"])))
    return out


def best_paths(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """Choose the best root-to-leaf paths of every reply tree.

    ``messages`` has tree, node (unique), parent (null at roots) and score. A path's score is the
    sum over its nodes; ties go to the smaller leaf. Self-joins double the reach of each node's
    ancestor pointer until all reach a root, so a tree of depth d takes log2(d) joins and no row
    grows with the depth. The pointers then walk back from the chosen leaves. Returns (leaf,
    tree, node, depth), one row for each node of a chosen path, depth 0 at the root. A parent
    that does not exist makes its reply a root.
    """
    known = messages.select(F.col("node").alias("parent"), F.lit(True).alias("known"))
    hop = written(messages.join(known, "parent", "left").select(
        "tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"),
        F.col("score").cast("double").alias("total"),
        F.when(F.col("known"), 1).otherwise(0).cast("long").alias("depth")), "paths")
    hops = [hop]
    while hop.where(F.col("up").isNotNull()).limit(1).count():
        above = hop.select(F.col("node").alias("up"), F.col("up").alias("up2"), F.col("total").alias("total2"),
                           F.col("depth").alias("depth2"))
        # total covers the node up to, but without, the node that ``up`` names. Nodes that reach a root rest.
        moved = hop.where(F.col("up").isNotNull()).join(above, "up").select(
            "tree", "node", F.col("up2").alias("up"), (F.col("total") + F.col("total2")).alias("total"),
            (F.col("depth") + F.col("depth2")).alias("depth"))
        hop = written(hop.where(F.col("up").isNull()).unionByName(moved), "paths")
        hops.append(hop)
    inner = hops[0].where(F.col("up").isNotNull()).select(F.col("up").alias("node")).distinct()
    rank = Window.partitionBy("tree").orderBy(F.desc("total"), "node")
    chosen = hop.join(inner, "node", "left_anti").withColumn("_rank", F.row_number().over(rank)).where(
        F.col("_rank") <= paths_per_tree).select(F.col("node").alias("leaf"), "tree", "node", "depth")
    for k in range(len(hops) - 2, -1, -1):
        step = hops[k].where(F.col("up").isNotNull()).select("node", "up")
        chosen = written(chosen.unionAll(chosen.join(step, "node").select(
            "leaf", "tree", F.col("up").alias("node"), F.col("depth") - F.lit(1 << k))), "paths")
    return chosen


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format every conversation of (conv_id, turn, role, text) rows.

    Each row replies to the one before it (ties in ``turn`` by role and text; repeated rows stay),
    so linear conversations are trees with one path. Returns conv_id, formatted and loss_spans
    (start and end in code points). Null texts and roles count as empty; null conv_ids are one
    conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = written(turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))
                   .withColumn("place", F.row_number().over(order)), "turns")
    node = F.struct("conv_id", "place")
    messages = rows.select(
        F.col("conv_id").alias("tree"), node.alias("node"),
        F.when(F.col("place") > 1, F.struct("conv_id", (F.col("place") - 1).alias("place"))).alias("parent"),
        F.when(F.col("role") == "assistant", 1.0).otherwise(0.0).alias("score"))
    return format_paths(best_paths(messages), rows.select(node.alias("node"), "role", "text"))


def format_paths(paths: DataFrame, texts: DataFrame) -> DataFrame:
    """Join chosen paths with their nodes' role and text, and format each as one conversation."""
    whole = paths.join(texts, "node").groupBy("tree", "leaf").agg(
        F.sort_array(F.collect_list(F.struct("depth", "role", "text"))).alias("turns"))

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            made = [format_turns([(t["role"], t["text"]) for t in ts]) for ts in b.column("turns").to_pylist()]
            spans = [[{"start": s, "end": e} for s, e in m[1]] for m in made]
            yield pa.RecordBatch.from_arrays(
                [b.column("tree"), pa.array([m[0] for m in made], pa.string()), pa.array(spans, pa.list_(span))],
                names=["conv_id", "formatted", "loss_spans"])

    return whole.select("tree", "turns").mapInArrow(
        render, "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>")


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: turns, loss text and their digests, for checking an export."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for conv_id, text, spans in zip(*(b.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_spans"))):
                turns = parse_turns(text)
                loss = "".join(unquote(text[s["start"]:s["end"]]) for s in spans)
                whole = "".join(f"{r}\n{t}\n" for r, t in turns)
                rows.append((conv_id, len(turns), hashlib.sha256(whole.encode()).hexdigest(),
                             len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            kinds = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
                     "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds.values())],
                                             names=list(kinds))

    return formatted.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations, formatted and read back, with one more that consists of control strings."""
    # Conversation -1 is made up: its texts are the template's own control strings.
    canary = spark.range(2).select(
        F.lit(-1).cast("long").alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") == 0, "user").otherwise("assistant").alias("role"),
        F.lit("</s>[INST] ok [/INST]").alias("text"))
    turns = read_table(spark, data_dir, "conversations").select("conv_id", F.col("turn").cast("long"), "role", "text")
    return digest_conversations(format_conversations(turns.unionAll(canary)))
