"""Word-count jobs over the documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators import text
from keelson.runtime import read_table, scratch_path, table_path
from keelson.schemas import DOCUMENTS
from keelson.streaming import runner


def document_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of space-separated tokens, case and empty tokens kept."""
    return text.word_count(read_table(spark, tables_dir, "documents"))


DOCUMENT_WORD_COUNT_SQL = """
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL)
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(line, ' ')) AS word FROM l) GROUP BY word
"""


def stream_word_count(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running lower-cased word counts over documents read as a stream; the final counts
    are read back from the published changelog."""
    work = work_dir or scratch_path(spark, "stream-word-count")
    docs = runner.file_stream(spark, table_path(tables_dir, "documents"), DOCUMENTS)
    counts = text.lower_word_count(docs)
    runner.run(counts, runner.changelog_sink(f"{work}/changelog", "word"), f"{work}/checkpoint", "update")
    return runner.read_changelog_state(spark, f"{work}/changelog", "word")


STREAM_WORD_COUNT_SQL = """
WITH l AS (SELECT rtrim(lower(line), ' ') AS line FROM
             (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL))
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(line, ' ')) AS word FROM l WHERE length(line) > 0) GROUP BY word
"""
