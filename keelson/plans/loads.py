"""Loading and export jobs: quote files, warehouse bars, ORC, Avro, CSV and JDBC."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import backtests as bt
from keelson.operators.records import one_per_record
from keelson.runtime import read_table, scratch_path
from keelson.schemas import QUOTE_COLUMNS, QUOTE_HEADER
from keelson.sources import bars as bs
from keelson.sources import jdbc
from keelson.sources import quotes as qs
from keelson.sources.avro import record_schema
from keelson.sources.files import table_append

BAR_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "adj_close", "volume", "snapshot_date"]


def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, "quote_lines")


def quote_file_load(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Typed quotes from the quote file lines, appended to the quotes table; malformed lines
    go to a quarantine with their file name and line number."""
    work = work_dir or scratch_path(spark, "quote-load")
    return qs.load_quote_files(spark, _lines(spark, tables_dir), f"{work}/quotes", f"{work}/quarantine")


def _quote_fields_sql(strict: bool) -> str:
    casts = []
    for i, (name, typ) in enumerate(QUOTE_COLUMNS, start=1):
        raw = f"f[{i}]"
        if typ == "string":
            casts.append(f"{raw} AS {name}")
        elif typ == "date":
            casts.append(f"CAST(try_strptime({raw}, '%d-%b-%Y') AS DATE) AS {name}")
        else:
            duck = {"float": "FLOAT", "double": "DOUBLE", "bigint": "BIGINT", "int": "INTEGER"}[typ]
            casts.append(f"TRY_CAST({raw} AS {duck}) AS {name}")
    names = ", ".join(n for n, _ in QUOTE_COLUMNS)
    checks = " AND ".join(f"{n} IS NOT NULL" for n, t in QUOTE_COLUMNS if t != "string")
    where = f"WHERE (n = 13 OR (n = 14 AND extra = '')) AND {checks}" if strict else ""
    return f"""
WITH t AS (SELECT file_name, line_no, regexp_replace(line, '\\s+$', '') AS l FROM quote_lines),
d AS (SELECT file_name, line_no, string_split(l, ',') AS f FROM t WHERE l <> '' AND l <> '{QUOTE_HEADER}'),
p AS (SELECT file_name, line_no, len(f) AS n, f[14] AS extra, {", ".join(casts)} FROM d)
SELECT file_name, line_no, {names} FROM p {where}
"""


QUOTE_FILE_LOAD_SQL = _quote_fields_sql(strict=True)


def quote_text_table_load(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Recreate the delimited text quotes table and load the quote lines into it."""
    work = work_dir or scratch_path(spark, "quote-text-table")
    name = f"quotes_text_{uuid.uuid4().hex[:8]}"
    return qs.load_text_table(spark, _lines(spark, tables_dir), name, f"{work}/table")


QUOTE_TEXT_TABLE_LOAD_SQL = _quote_fields_sql(strict=False)


def quote_avro_roundtrip(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Loaded quotes written as Avro under the quote record schema and read back by it."""
    work = work_dir or scratch_path(spark, "quote-avro")
    rows = qs.quote_rows(qs.parse_quote_lines(_lines(spark, tables_dir)))
    schema = qs.avro_quote_schema()
    qs.write_avro(rows, f"{work}/avro", schema)
    return qs.read_avro(spark, f"{work}/avro", schema).select(*qs.QUOTE_OUTPUT)


QUOTE_AVRO_ROUNDTRIP_SQL = QUOTE_FILE_LOAD_SQL


def scan_or_empty(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load the quotes, then scan the quotes table path (a missing path reads as empty)."""
    work = work_dir or scratch_path(spark, "quote-scan")
    qs.load_quote_files(spark, _lines(spark, tables_dir), f"{work}/quotes", f"{work}/quarantine")
    return qs.scan_or_empty(spark, f"{work}/quotes").select(*qs.QUOTE_OUTPUT)


SCAN_OR_EMPTY_SQL = QUOTE_FILE_LOAD_SQL


def _bars(spark, tables_dir):
    return read_table(spark, tables_dir, "daily_bars")


def market_data_load(spark: SparkSession, tables_dir: str, tickers=None, start=None, end=None, table: str | None = None) -> DataFrame:
    """Chosen vendor bars appended to the warehouse bars table under warehouse names."""
    path = table or f"{scratch_path(spark, 'warehouse')}/bars"
    return bs.market_data_load(spark, _bars(spark, tables_dir), path, tickers, start, end)


MARKET_DATA_LOAD_SQL = """
SELECT ticker, date AS trade_date, open AS open_price, high AS high_price, low AS low_price, close AS close_price,
       adj_close AS adj_close_price, volume, snapshot_date FROM daily_bars
"""


def bars_partition_overwrite(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Replace the snapshot partitions present in the bars load; other partitions stay."""
    path = target or f"{scratch_path(spark, 'bars-by-snapshot')}/bars"
    bars = _bars(spark, tables_dir)
    bs.partition_overwrite(bars, path, ["snapshot_date"])
    back = spark.read.parquet(path).withColumn("snapshot_date", F.col("snapshot_date").cast("date"))
    present = bars.select("snapshot_date").distinct()
    out = back.join(present, "snapshot_date", "left_semi")
    return out.select(*[c for c in BAR_COLUMNS if c != "snapshot_date"], "load_flag", "snapshot_date")


BARS_PARTITION_OVERWRITE_SQL = """
SELECT ticker, date, open, high, low, close, adj_close, volume, 'Y' AS load_flag, snapshot_date FROM daily_bars
"""


def bars_orc_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bars exported as ORC sorted by ticker and date in each file, bloom filter on ticker;
    returns the files read back."""
    path = out_dir or f"{scratch_path(spark, 'bars-orc')}/bars"
    bs.orc_export(_bars(spark, tables_dir), path, ["ticker", "date"], ["ticker"])
    return spark.read.orc(path).select(*BAR_COLUMNS)


BARS_ORC_EXPORT_SQL = "SELECT * FROM daily_bars"


def private_database(spark: SparkSession) -> str:
    """URL of a new in-memory database that only this process sees. Executors of a cluster would
    each open their own, so there the caller has to name a database."""
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("name the database: executors of a cluster share no embedded one")
    return f"jdbc:derby:memory:keelson_{uuid.uuid4().hex[:8]};create=true"


def jdbc_bars_copy(
    spark: SparkSession,
    tables_dir: str,
    url: str | None = None,
    user: str | None = None,
    password: str | None = None,
    partitions: int = 8,
    lower: str = "2015-01-01",
    upper: str = "2020-01-01",
    ticker_chars: int = 1024,
) -> DataFrame:
    """Append the bars to a database table, then read them back in parallel date ranges.
    Without a URL a local-mode session uses an embedded in-memory database private to this
    process; on a cluster every executor would open its own, so there a URL is required."""
    types = f"ticker VARCHAR({ticker_chars}), date DATE, snapshot_date DATE"
    url = url or private_database(spark)
    table = "BARS"
    jdbc.jdbc_write(_bars(spark, tables_dir), url, table, "append", types, user, password)
    back = jdbc.jdbc_parallel_scan(spark, url, table, "date", lower, upper, partitions, user, password)
    return back.select(*BAR_COLUMNS)


JDBC_BARS_COPY_SQL = BARS_ORC_EXPORT_SQL


def equity_csv_append(spark: SparkSession, tables_dir: str, fields=("run_id", "date", "equity"), out_dir: str | None = None) -> DataFrame:
    """Benchmark equity curves appended as CSV with a header in every file, read back."""
    path = out_dir or f"{scratch_path(spark, 'equity-csv')}/equity"
    curves = bt.buy_and_hold(read_table(spark, tables_dir, "backtest_runs"), _bars(spark, tables_dir))
    bs.csv_append(curves, path, list(fields))
    return bs.read_csv_with_header(spark, path, "run_id bigint, date date, equity double")


def market_slice(
    spark: SparkSession,
    tables_dir: str,
    tickers=None,
    start="2017-01-01",
    end="2017-12-31",
    columns=("ticker", "date", "close", "volume"),
) -> DataFrame:
    """Vendor bars by ticker list, inclusive date range and columns; by default the five
    alphabetically first tickers (found by a distributed top-5, not on the driver)."""
    bars = _bars(spark, tables_dir)
    if tickers is None:
        first5 = bars.select("ticker").distinct().orderBy("ticker").limit(5)
        sliced = bs.market_slice(bars, None, start, end, list(bars.columns))
        return sliced.join(first5, "ticker", "left_semi").select(*columns)
    return bs.market_slice(bars, tickers, start, end, list(columns))


MARKET_SLICE_SQL = """
SELECT ticker, date, close, volume FROM daily_bars
WHERE ticker IN (SELECT DISTINCT ticker FROM daily_bars ORDER BY ticker LIMIT 5)
  AND date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'
"""


def refresh_stale_tickers(spark: SparkSession, tables_dir: str, as_of: str = "2020-01-06", max_age: int = 7) -> DataFrame:
    """Per ticker, the newest snapshot on or before the as-of date, its age and whether the
    ticker needs a fresh download."""
    bars = _bars(spark, tables_dir)
    day = F.lit(dt.date.fromisoformat(as_of))
    per_snapshot = bars.groupBy("ticker", "snapshot_date").agg(F.count(F.lit(1)).alias("bars"))
    usable = F.when(F.col("snapshot_date") <= day, F.col("snapshot_date"))
    pick = per_snapshot.groupBy("ticker").agg(F.max_by(F.struct("snapshot_date", "bars"), usable).alias("_s"))
    age = F.datediff(day, F.col("_s.snapshot_date"))
    return pick.select(
        "ticker",
        F.col("_s.snapshot_date").alias("snapshot_date"),
        age.alias("age_days"),
        F.coalesce(age >= max_age, F.lit(True)).alias("needs_refresh"),
        F.coalesce(F.col("_s.bars"), F.lit(0)).cast("bigint").alias("bars"),
    )


REFRESH_STALE_TICKERS_SQL = """
WITH s AS (SELECT ticker, snapshot_date, count(*) AS bars FROM daily_bars GROUP BY ALL),
p AS (SELECT ticker, max(snapshot_date) FILTER (WHERE snapshot_date <= DATE '2020-01-06') AS snap FROM s GROUP BY ticker)
SELECT p.ticker, p.snap AS snapshot_date, CAST(DATE '2020-01-06' - p.snap AS INTEGER) AS age_days,
       coalesce(DATE '2020-01-06' - p.snap >= 7, true) AS needs_refresh, coalesce(s.bars, 0) AS bars
FROM p LEFT JOIN s ON s.ticker = p.ticker AND s.snapshot_date = p.snap
"""


def bars_skew_histogram(spark: SparkSession, tables_dir: str, lo: str = "2015-01-01", hi: str = "2020-01-01", n: int = 20) -> DataFrame:
    """Rows per equal-width bucket of the bar date's day number."""
    return bs.skew_histogram(_bars(spark, tables_dir), bs.day_number("date"), bs.date_day_number(lo), bs.date_day_number(hi), n)


BARS_SKEW_HISTOGRAM_SQL = """
WITH d AS (SELECT date - DATE '1970-01-01' AS day FROM daily_bars),
b AS (SELECT CASE WHEN day < 16436 THEN 0 WHEN day >= 18262 THEN 21
                  ELSE 1 + CAST(floor(20 * (day - 16436) / (18262 - 16436)) AS BIGINT) END AS bucket FROM d)
SELECT CAST(bucket AS BIGINT) AS bucket, count(*) AS rows FROM b GROUP BY bucket
"""


def _invoice_records(spark, tables_dir):
    return one_per_record(read_table(spark, tables_dir, "pos_invoices"))


def invoice_avro_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole invoices archived as Avro under their nested record schema, read back by it."""
    path = out_dir or f"{scratch_path(spark, 'invoice-archive')}/invoices"
    invoices = _invoice_records(spark, tables_dir)
    schema = record_schema(invoices.schema, "Invoice")
    qs.write_avro(invoices, path, schema)
    return qs.read_avro(spark, path, schema)


INVOICE_AVRO_ARCHIVE_SQL = 'SELECT DISTINCT ON ("partition", "offset") * FROM pos_invoices'


def invoice_history_append(
    spark: SparkSession, tables_dir: str, cutoff: str = "2026-03-16T00:00:00+00:00", table: str | None = None
) -> DataFrame:
    """Append the invoices that arrived from ``cutoff`` on to the history table and count its
    rows per store before and after. The table is managed by the catalog; without a name the
    job creates a new one from the invoices that arrived earlier."""
    invoices = _invoice_records(spark, tables_dir)
    arrived = F.col("arrival_time") >= F.lit(dt.datetime.fromisoformat(cutoff))
    if table is None:
        table = f"invoice_history_{uuid.uuid4().hex[:8]}"
        table_append(spark, invoices.where(~arrived), table)
    before = stored_counts(spark, table, "rows_before")
    table_append(spark, invoices.where(arrived), table)
    after = spark.table(table).groupBy("store_id").agg(F.count(F.lit(1)).alias("rows_after"))
    added = invoices.where(arrived).groupBy("store_id").agg(F.count(F.lit(1)).alias("rows_appended"))
    counts = after.join(before, "store_id", "left").join(added, "store_id", "left")
    return counts.select(
        "store_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_before", "rows_appended")], "rows_after"
    )


def stored_counts(spark: SparkSession, table: str, name: str) -> DataFrame:
    """Rows of a table per store, written down so that later appends do not change them."""
    path = scratch_path(spark, "table-counts")
    counts = spark.table(table).groupBy("store_id").agg(F.count(F.lit(1)).alias(name))
    counts.write.parquet(path)
    return spark.read.schema(counts.schema).parquet(path)


INVOICE_HISTORY_APPEND_SQL = f"""
SELECT store_id, count(*) FILTER (WHERE arrival_time < TIMESTAMPTZ '2026-03-16 00:00:00+00') AS rows_before,
       count(*) FILTER (WHERE arrival_time >= TIMESTAMPTZ '2026-03-16 00:00:00+00') AS rows_appended, count(*) AS rows_after
FROM ({INVOICE_AVRO_ARCHIVE_SQL}) GROUP BY store_id
"""

INVOICE_HEADER = [
    "partition", "offset", "invoice_number", "created_time", "store_id", "customer_type", "payment_method",
    "delivery_type", "number_of_items", "total_amount",
]
#: Values that get their own slice of the invoice headers; all others share one.
INVOICE_SLICES = {"payment_method": ["CARD", "CASH"], "delivery_type": ["TAKEAWAY", "HOME-DELIVERY"]}


def jdbc_invoice_slices(
    spark: SparkSession,
    tables_dir: str,
    url: str | None = None,
    user: str | None = None,
    password: str | None = None,
) -> DataFrame:
    """Append the invoice headers to a database table, then read them back in parallel, one
    slice per combination of payment method and delivery type. The URL is chosen as in
    :func:`jdbc_bars_copy`."""
    url = url or private_database(spark)
    table = "INVOICE_HEADERS"
    headers = _invoice_records(spark, tables_dir).select(*INVOICE_HEADER)
    jdbc.jdbc_write(headers, url, table, "append", user=user, password=password)
    slices = jdbc.disjoint_conditions(INVOICE_SLICES)
    return jdbc.jdbc_predicate_scan(spark, url, table, slices, user, password).select(*INVOICE_HEADER)


JDBC_INVOICE_SLICES_SQL = f"""
SELECT {", ".join(f'"{c}"' for c in INVOICE_HEADER)} FROM ({INVOICE_AVRO_ARCHIVE_SQL})
"""
