"""From raw documents to packed training sequences: language, toxicity, near copies, packing.

Every stage takes (spark, docs, data_dir) and works on all that the stage before it kept. The first
three return the columns of ``documents``; the last returns pieces with their sequences. Null texts go
at the first stage. Rows that share a doc_id are one document, so they stay or go together. Nulls in
other columns, further columns and empty tables pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.common import written
from quarry.llm.language import fit_languages, identify_languages
from quarry.llm.near_texts import near_duplicate_documents
from quarry.llm.packing import pack_pieces, token_pieces
from quarry.llm.toxicity import score_toxicity
from quarry.sources.tables import read_table


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without text or without a letter."""
    found = identify_languages(docs, *fit_languages(docs), carry=tuple(docs.columns))
    return found.where(F.col("lang_pred") != "und").select(*[F.col(f"_{c}").alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    scored = score_toxicity(docs, read_table(spark, data_dir, "labels"), carry=tuple(docs.columns))
    return scored.where(F.col("predicted") == 0).select(*[F.col(f"_{c}").alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    copies = near_duplicate_documents(docs).where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the kept documents into training sequences of 1024 tokens."""
    return pack_pieces(token_pieces(docs))


STAGES = [
    ("language", keep_identified),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written as Parquet and read back by the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
