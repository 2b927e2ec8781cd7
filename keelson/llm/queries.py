"""The corpus operators over a folder of landed tables: each function takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import (
    alignment,
    archives,
    decontamination,
    infilling,
    language,
    licenses,
    mixing,
    pages,
    quality,
    secrets,
    simhash,
    toxicity,
    urls,
)
from keelson.runtime import read_table, scratch_path


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence wording of every document, by plain phrases and by templates."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article text of every web page, without site templates and page furniture."""
    return pages.main_text(read_table(spark, tables_dir, "pages"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for every page's URL, by the longest rule or the learned path template."""
    return urls.judge_urls(read_table(spark, tables_dir, "pages"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, with how many of them look live."""
    return secrets.scan_secrets(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat benchmark passages, and the items they come from."""
    benchmark = read_table(spark, tables_dir, "benchmark")
    found = decontamination.find_contamination(read_table(spark, tables_dir, "documents"), benchmark)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside one fold."""
    return language.identify_languages(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from every document."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-by-line quality counts and verdict of every document."""
    return quality.judge_lines(read_table(spark, tables_dir, "documents")).drop("clean_text")


def toxic_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside one fold."""
    labels = read_table(spark, tables_dir, "labels")
    return toxicity.score_toxicity(read_table(spark, tables_dir, "documents"), labels).drop("passages")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    aligned = alignment.align_corpus(
        read_table(spark, tables_dir, "documents"), keep=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    )
    return aligned.withColumnRenamed("groups", "groups_sha256")


def infilling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, with digests of that text and of the one restored from it."""
    rows = infilling.fill_in_middle(read_table(spark, tables_dir, "documents"))
    return rows.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored("output", "form"), 256).alias("restored_sha256"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of all web pages, read back from the archives written for them."""
    folder = scratch_path(spark, "page-archives")
    archives.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return archives.read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
