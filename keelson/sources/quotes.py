"""End-of-day quote files: strict typed loads with quarantine, delimited text tables,
Avro datasets and tolerant scans.

Quote files are comma-separated lines with a header line; data lines end with a trailing
comma and dates read like 04-Mar-2019. They arrive as (file_name, line_no, line) rows.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from keelson.schemas import QUOTE_COLUMNS, QUOTE_HEADER, QUOTES
from keelson.sources.files import files_to_records

log = logging.getLogger(__name__)

QUOTE_DATE_FORMAT = "dd-MMM-yyyy"
QUOTE_FIELD_COUNT = len(QUOTE_COLUMNS)
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
QUOTE_OUTPUT = ["file_name", "line_no", *[n for n, _ in QUOTE_COLUMNS]]


def _convert(raw: Column, typ: str) -> Column:
    if typ == "string":
        return raw
    if typ == "date":
        return F.try_to_date(raw, QUOTE_DATE_FORMAT)
    return raw.try_cast(typ)


def parse_quote_lines(lines: DataFrame) -> DataFrame:
    """Split and type every data line. Adds ``well_formed``: 13 fields (or 14 with an
    empty last one) that all convert. Empty lines and header lines are removed."""
    text = F.regexp_replace(F.col("line"), r"\s+$", "")
    data = lines.withColumn("_t", text).where((F.col("_t") != "") & (F.col("_t") != QUOTE_HEADER))
    data = data.withColumn("_f", F.split("_t", ",", -1))
    n = F.size("_f")
    shape_ok = (n == QUOTE_FIELD_COUNT) | ((n == QUOTE_FIELD_COUNT + 1) & (F.get("_f", QUOTE_FIELD_COUNT) == ""))
    typed = {}
    ok = shape_ok
    for i, (name, typ) in enumerate(QUOTE_COLUMNS):
        raw = F.get("_f", i)
        typed[name] = _convert(raw, typ)
        if typ != "string":
            ok = ok & typed[name].isNotNull()
        else:
            ok = ok & raw.isNotNull()
    return data.withColumns(typed).withColumn("well_formed", F.coalesce(ok, F.lit(False))).drop("_t", "_f")


def quote_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where("well_formed").select(*QUOTE_OUTPUT)


def malformed_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("well_formed")).select("file_name", "line_no", "line")


def row_count(spark: SparkSession, path: str) -> int:
    """Rows in a parquet table, 0 when it does not exist yet."""
    try:
        return spark.read.parquet(path).count()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return 0
        raise


def load_quote_files(spark: SparkSession, lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Parse with the fixed quote schema, append well-formed rows to the quotes table and
    malformed lines (with file name and line number) to the quarantine; logs the table's
    row count before and after. Returns the loaded rows."""
    parsed = parse_quote_lines(lines)
    before = row_count(spark, table_path)
    # Both outputs come from one parse; keep it only while the two appends run.
    parsed.persist()
    try:
        quote_rows(parsed).write.mode("append").parquet(table_path)
        malformed_lines(parsed).write.mode("append").parquet(quarantine_path)
    finally:
        parsed.unpersist()
    after = row_count(spark, table_path)
    log.info("quotes table %s: %d rows before, %d after", table_path, before, after)
    return quote_rows(parse_quote_lines(lines))


def text_table_ddl(name: str, location: str) -> str:
    cols = ", ".join(["`file_name` string", "`line_no` int"] + [f"`{n}` {t}" for n, t in QUOTE_COLUMNS])
    opts = f"sep ',', quote '\"', escape '\\\\', dateFormat '{QUOTE_DATE_FORMAT}', mode 'PERMISSIVE', header 'false'"
    opts += ", ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false'"
    return f"CREATE TABLE {name} ({cols}) USING csv OPTIONS ({opts}) LOCATION '{location}'"


def load_text_table(spark: SparkSession, lines: DataFrame, name: str, location: str) -> DataFrame:
    """Drop and recreate a comma-delimited text table of quotes and load the quote lines into
    it. Lines are split and typed by the same rules as the quote files; missing fields and
    fields that do not convert become null instead of dropping the line."""
    rows = parse_quote_lines(lines).select(*QUOTE_OUTPUT)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(text_table_ddl(name, location))
    rows.write.insertInto(name)
    return spark.table(name)


def avro_quote_schema(name: str = "Quote") -> str:
    """Avro record schema of a loaded quote: every field a nullable union, dates as the
    date logical type and floats as Avro floats."""
    avro_types = {
        "string": "string",
        "int": "int",
        "bigint": "long",
        "float": "float",
        "double": "double",
        "date": {"type": "int", "logicalType": "date"},
    }
    cols = [("file_name", "string"), ("line_no", "int"), *QUOTE_COLUMNS]
    fields = [{"name": n, "type": ["null", avro_types[t]], "default": None} for n, t in cols]
    return json.dumps({"type": "record", "name": name, "namespace": "keelson.quotes", "fields": fields})


def write_avro(df: DataFrame, path: str, schema_json: str) -> None:
    df.write.mode("overwrite").format(AVRO_FORMAT).option("avroSchema", schema_json).save(path)


def read_avro(spark: SparkSession, path: str, schema_json: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).option("avroSchema", schema_json).load(path)


def scan_or_empty(spark: SparkSession, path: str, schema: str = QUOTES) -> DataFrame:
    """Read a quotes table; a missing path is an empty table with the quotes schema. Every
    other read failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def quotes_scan(spark: SparkSession, paths: str) -> DataFrame:
    """Read end-of-day quote CSV files directly into typed, well-formed quote rows (file
    name and 0-based line number kept)."""
    lines = files_to_records(spark, paths, "line").select(
        "file_name", F.col("key").alias("line_no"), F.col("value").alias("line")
    )
    return quote_rows(parse_quote_lines(lines))
