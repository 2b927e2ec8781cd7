"""Text cleanup, pattern flags and hashing as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scrub(c) -> Column:
    """Replace each run of CR/LF, then each run of tabs, with one space."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"[\r\n]+", " "), r"\t+", " ")


def scrub_strings(df: DataFrame, cols=None) -> DataFrame:
    """Make string columns safe for line-based text files (all string columns by default)."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: scrub(c) for c in cols})


def normalize_label(c) -> Column:
    """Outer white space removed, lower-cased, each space turned into an underscore."""
    stripped = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.replace(F.lower(stripped), F.lit(" "), F.lit("_"))


def like_flag(c, pattern: str) -> Column:
    """1 when the SQL LIKE pattern matches, else 0; a null value gives 0."""
    return F.when(_col(c).like(pattern), 1).otherwise(0).cast("int")


def equals_ignore_case(c, value: str) -> Column:
    """Case-blind equality without trimming; null compares false."""
    return F.coalesce(F.upper(_col(c)) == F.lit(value.upper()), F.lit(False))


def java_string_hash(c) -> Column:
    """The JVM ``String.hashCode`` of a text value: h = 31·h + unit over its UTF-16 code units,
    wrapped to signed 32 bits. Computed from the UTF-16 bytes inside the JVM, so equal strings
    always hash alike and hashes agree with producers that partition by it."""
    hx = F.hex(F.encode(_col(c), "UTF-16BE"))
    units = (F.length(hx) / 4).cast("int")
    two31 = F.lit(2_147_483_648)
    two32 = F.lit(4_294_967_296)
    folded = F.aggregate(
        F.sequence(F.lit(0), units - 1),
        F.lit(0).cast("long"),
        lambda acc, i: F.pmod(
            acc * 31 + F.conv(F.substring(hx, i * 4 + 1, 4), 16, 10).cast("long") + two31, two32
        )
        - two31,
    )
    return F.when(_col(c).isNull(), None).when(units == 0, F.lit(0).cast("long")).otherwise(folded)


def format_fields(sep: str, *parts: Column) -> Column:
    """Join already-rendered text fields with ``sep``; a null field renders as empty text."""
    return F.concat_ws(sep, *[F.coalesce(p, F.lit("")) for p in parts])


def fixed_decimals(c, digits: int = 4) -> Column:
    """A double as plain decimal text with exactly ``digits`` places, rounded half up."""
    return F.round(_col(c).cast("decimal(38,10)"), digits).cast(f"decimal(38,{digits})").cast("string")
