"""Index constituent tables extracted from raw web pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.text import normalize_label

SORTABLE_TABLE = r'(?is)<table[^>]*class\s*=\s*"wikitable sortable"[^>]*>(.*?)</table>'
ROW = r"(?is)<tr[^>]*>(.*?)</tr>"
CELL = r"(?is)<td[^>]*>(.*?)</td>"


def cell_text(c: Column) -> Column:
    """A cell's text: inner tags removed, outer white space trimmed."""
    return F.regexp_replace(F.regexp_replace(c, r"<[^>]*>", ""), r"^\s+|\s+$", "")


def html_constituents(pages: DataFrame, ticker_cell: int = 0, sector_cell: int = 3) -> DataFrame:
    """From the first sortable wiki table of each page, one row per table row with td
    cells: its 0-based position among those rows, ticker (cell 0) and sector (cell 3)."""
    table = F.regexp_extract("html", SORTABLE_TABLE, 1)
    with_table = pages.where(F.col("html").rlike(SORTABLE_TABLE)).select("page_id", table.alias("_table"))
    rows = F.filter(F.regexp_extract_all("_table", F.lit(ROW), 1), lambda r: r.rlike("(?i)<td"))
    exploded = with_table.select("page_id", F.posexplode(rows).alias("pos", "_row"))
    cells = F.regexp_extract_all("_row", F.lit(CELL), 1)
    return exploded.select(
        "page_id",
        F.col("pos").cast("int").alias("pos"),
        cell_text(F.get(cells, ticker_cell)).alias("ticker"),
        cell_text(F.get(cells, sector_cell)).alias("sector"),
    )


def tickers_by_sector(constituents: DataFrame) -> DataFrame:
    """Each sector's tickers in page order (by page, then position), repeats kept."""
    keyed = constituents.withColumn("sector_key", normalize_label("sector"))
    grouped = keyed.groupBy("sector_key").agg(F.array_sort(F.collect_list(F.struct("page_id", "pos", "ticker"))).alias("_t"))
    return grouped.select(
        "sector_key", F.transform("_t", lambda x: x["ticker"]).alias("tickers"), F.size("_t").cast("int").alias("count")
    )
