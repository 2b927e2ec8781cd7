"""Helpers shared by the corpus operators: per-text Arrow functions, stored intermediate tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.runtime import scratch_path

#: Words of lower-cased UTF-8 bytes: digits, a-z and every character outside ASCII.
WORD_BYTES = re.compile(rb"[0-9a-z\x80-\xff]+")
#: The same words for the JVM's regular expressions.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "array<string>": pa.list_(pa.string()),
    "array<struct<start:bigint,stop:bigint>>": pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])),
    "array<struct<start:bigint,stop:bigint,score:double>>": pa.list_(
        pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("score", pa.float64())])
    ),
}


def ascii_lower(col: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    return F.translate(col, UPPER, UPPER.lower())


def words(text: bytes) -> list[bytes]:
    """Words of one text (UTF-8), A-Z lower-cased."""
    return WORD_BYTES.findall(text.lower())


def byte_values(values: pa.Array) -> Iterator[bytes | None]:
    """The strings of an Arrow array as UTF-8 bytes, one at a time."""
    return (v.as_py() for v in values.cast(pa.large_binary()))


def per_text(fn: Callable[[bytes | None], tuple], fields: dict[str, str]) -> Callable[[Column], Column]:
    """A column function that calls ``fn`` with each text's UTF-8 bytes (or None) and returns
    its tuple as a struct with the given field names and SQL types."""
    types = [ARROW_TYPES[t] for t in fields.values()]
    names = list(fields)

    @F.arrow_udf(", ".join(f"{n} {t}" for n, t in fields.items()))
    def run(texts: pa.Array) -> pa.Array:
        columns = list(zip(*map(fn, byte_values(texts)), strict=True)) or [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return run


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Lost executors cannot take the result with them, and Spark plans later joins from the
    table's measured size: it broadcasts it only below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def share_of_ids(column: Column, modulus: int) -> Column:
    """``crc32`` of an id's text modulo ``modulus``; null for a null id."""
    return F.crc32(column.cast("string")) % modulus
