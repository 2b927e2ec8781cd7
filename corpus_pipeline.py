"""A training corpus in five steps, each over everything its predecessor kept.

``run(spark, tables_dir)`` removes toxic documents, all but one of each group of near
duplicates and documents that repeat benchmark passages, masks live-looking secrets, and
mixes what is left by source. ``STAGES`` lists the steps; each takes ``(spark, docs,
tables_dir)`` and returns documents with their columns, the last one with ``mix_copies`` added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import decontamination, mixing, secrets, simhash, toxicity
from keelson.llm.shared import stored
from keelson.runtime import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents whose toxicity score reaches 0.5."""
    model = toxicity.toxic_model(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model)["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group: the one with the smallest id."""
    return simhash.one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that share a passage of ten or more words with a benchmark item.

    Shorter items, such as a one-word answer, also stand in clean documents.
    """
    for search in decontamination.item_blocks(read_table(spark, tables_dir, "benchmark"), min_item_words=10):
        docs = docs.where(F.size(search(F.col("text"))["hits"]) == 0)
    return docs


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask secrets that look live; documents without any stay as they are."""
    return secrets.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents by source weight; ``mix_copies`` says how often each one is repeated."""
    return mixing.SourceMix(docs).apply(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
