"""Corpus pipeline: from raw documents to packed training sequences.

Toxic documents go, then repeated lines, then near copies; the sources are
mixed to their weights, and what is left is packed.  Each stage reads what
the one before wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.llm.common import table, written
from fxmart.llm.mixing import mixed_documents
from fxmart.llm.near_documents import near_duplicate_documents
from fxmart.llm.packing import packed_texts
from fxmart.llm.repeated_lines import without_repeated_lines
from fxmart.llm.toxicity import TOXIC_FROM, model_of, toxicity_scores


def measured(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars``, if there, counted anew."""
    return rows.select(*(F.char_length("text").cast("long").alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that count as toxic; the model learns from ``labels``."""
    toxic = toxicity_scores(docs, model_of(docs, table(spark, sf_dir, "labels"))).where(F.col("score") >= TOXIC_FROM).select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest of lines that are equal but for one character."""
    return measured(without_repeated_lines(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    copies = near_duplicate_documents(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that the sources come near their weights."""
    return measured(mixed_documents(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: the place and the text of every piece of a document."""
    return packed_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed sequences."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
