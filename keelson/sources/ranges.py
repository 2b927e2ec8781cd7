"""Ranges of a numeric column that hold nearly equal numbers of rows, for parallel reads.

Equal steps between the lowest and highest value leave most rows in a few slices when the
column is skewed. Here quantiles propose the cuts, one pass counts the rows between them
exactly, and neighbouring pieces are put together to ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pieces that are counted for each range that is wanted.
PIECES = 50
Piece = tuple[float, int, bool]


def _pieces(rows: DataFrame, column: str, wanted: int) -> list[Piece]:
    """First value, rows and singleness (only one value) of consecutive pieces of the column."""
    values = rows.where(F.col(column).isNotNull()).select(F.col(column).alias("v"))
    steps = [k / (PIECES * wanted) for k in range(PIECES * wanted + 1)]
    quantiles = F.percentile_approx("v", steps, 100 * PIECES * wanted)
    # Quantiles of the distinct values find rare values beside frequent ones.
    by_rows, by_values = values.agg(quantiles).first()[0], values.distinct().agg(quantiles).first()[0]
    cuts = sorted({*(by_rows or []), *(by_values or [])})
    if not cuts:
        return []
    at = F.expr(f"array({', '.join(f'{c!r}D' for c in cuts)})")
    # The last cut at or below a value, by halving.
    found = values.withColumn("cut", F.lit(0))
    step = 1 << (len(cuts).bit_length() - 1)
    while step:
        after = F.col("cut") + step
        found = found.withColumn("cut", F.when((after < len(cuts)) & (F.get(at, after) <= F.col("v")), after).otherwise(F.col("cut")))
        step >>= 1
    first = F.get(at, F.col("cut"))
    higher = F.when(F.col("v") > first, F.col("v"))
    counts = found.groupBy("cut").agg(F.count("*").alias("n"), F.count(higher), F.min(higher), F.max(higher)).collect()
    pieces = []
    for cut, n, others, low, high in sorted(counts):
        pieces.append((cuts[cut], n - others, True))
        if others:
            pieces.append((low, others, low == high))
    return pieces


def _packed(pieces: list[Piece], most: int) -> list[list[Piece]]:
    """Consecutive pieces put together while they hold at most ``most`` rows; larger ones stay alone."""
    ranges: list[list[Piece]] = []
    held = most + 1
    for piece in pieces:
        if held + piece[1] > most:
            ranges.append([])
            held = 0
        ranges[-1].append(piece)
        held += piece[1]
    return ranges


def _size(pieces: list[Piece]) -> int:
    return sum(p[1] for p in pieces)


def _split(pieces: list[Piece]) -> list[list[Piece]]:
    """Two parts of a range as equal as its pieces allow."""
    cut = min(range(1, len(pieces)), key=lambda k: abs(_size(pieces[:k]) - _size(pieces[k:])))
    return [pieces[:cut], pieces[cut:]]


def packed_ranges(pieces: list[Piece], wanted: int) -> list[list[Piece]]:
    """``wanted`` ranges (or one per piece, if there are fewer) with the largest as small as possible."""
    low, high = 1, max(_size(pieces), 1)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if len(_packed(pieces, middle)) <= wanted else (middle + 1, high)
    ranges = _packed(pieces, low)
    while len(ranges) < min(wanted, len(pieces)):
        k = max((k for k, r in enumerate(ranges) if len(r) > 1), key=lambda k: _size(ranges[k]))
        ranges[k : k + 1] = _split(ranges[k])
    return ranges


def balanced_ranges(rows: DataFrame, column: str, wanted: int = 20) -> DataFrame:
    """``range_no``, ``lower``, ``upper`` and ``rows`` of ranges that hold every row of ``rows`` once.

    A range holds the values from ``lower`` up to but without ``upper``; the first and last are
    open, and the first also takes nulls. Only a range of a single value may be much larger than
    the others. The column is compared as double."""
    spark = rows.sparkSession
    column_rows = rows.select(F.col(column).cast("double").alias("v"))
    ranges = packed_ranges(_pieces(column_rows, "v", wanted), wanted) or [[]]
    nulls = column_rows.where(F.col("v").isNull()).count()
    starts = [None, *(r[0][0] for r in ranges[1:])]
    found = [
        (k + 1, start, stop, _size(r) + (0 if k else nulls))
        for k, (r, start, stop) in enumerate(zip(ranges, starts, [*starts[1:], None], strict=True))
    ]
    return spark.createDataFrame(found if _size(ranges[0]) or nulls else [], "range_no int, lower double, upper double, rows bigint")


def range_conditions(ranges: DataFrame, column: str) -> list[str]:
    """One WHERE condition per range, for :func:`keelson.sources.jdbc.jdbc_predicate_scan`."""
    name = '"' + column.replace('"', '""') + '"'
    conditions = []
    for row in ranges.orderBy("range_no").collect():
        bounds = [f"{name} >= {row.lower!r}"] * (row.lower is not None) + [f"{name} < {row.upper!r}"] * (row.upper is not None)
        inside = " AND ".join(bounds) or f"{name} IS NOT NULL"
        conditions.append(f"({inside} OR {name} IS NULL)" if row.lower is None else inside)
    return conditions
