"""Word counts over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lines(docs: DataFrame, col: str = "text") -> DataFrame:
    """Each text split into lines at LF; a null text gives no lines."""
    return docs.select(F.explode(F.split(F.col(col), "\n", -1)).alias("line"))


def word_count(docs: DataFrame, col: str = "text") -> DataFrame:
    """Tokens split at every single space, case kept, empty tokens counted."""
    words = lines(docs, col).select(F.explode(F.split("line", " ", -1)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def lower_word_count(docs: DataFrame, col: str = "text") -> DataFrame:
    """Lower-cased tokens; trailing spaces removed, lines left empty give no words, and
    empty tokens from leading or adjacent spaces count as the empty word."""
    ls = lines(docs, col).select(F.rtrim(F.lower("line")).alias("line")).where(F.length("line") > 0)
    words = ls.select(F.explode(F.split("line", " ", -1)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
