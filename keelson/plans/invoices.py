"""Point-of-sale invoice jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keelson.operators import invoices as inv
from keelson.operators.recommendations import card_recommendations
from keelson.runtime import read_table, scratch_path, table_path
from keelson.sources.ranges import balanced_ranges
from keelson.streaming import invoices as inv_stream

log = logging.getLogger(__name__)


# One row per record: copies share (partition, offset).
RECORDS_SQL = 'SELECT DISTINCT ON ("partition", "offset") * FROM pos_invoices'
# Each invoice number once: its lowest (offset, partition) record.
FIRST_PER_INVOICE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY invoice_number ORDER BY "offset", "partition") AS rn
  FROM pos_invoices) WHERE rn = 1
"""


def _invoices(spark, tables_dir):
    return read_table(spark, tables_dir, "pos_invoices")


def shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-delivery invoices, whole and unmasked."""
    return inv.shipments(_invoices(spark, tables_dir))


SHIPMENTS_SQL = f"SELECT * FROM ({RECORDS_SQL}) WHERE upper(delivery_type) = 'HOME-DELIVERY'"


def loyalty_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loyalty points at 2% per prime-customer invoice."""
    return inv.loyalty_notifications(_invoices(spark, tables_dir))


LOYALTY_NOTIFICATIONS_SQL = f"""
SELECT "partition", "offset", invoice_number, customer_card_no, total_amount,
       total_amount * 0.02 AS earned_loyalty_points
FROM ({RECORDS_SQL}) WHERE upper(customer_type) = 'PRIME'
"""


def mask_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices without card numbers, and without address line and contact on deliveries."""
    return inv.mask_invoices(_invoices(spark, tables_dir))


MASK_INVOICES_SQL = f"""
SELECT invoice_number, created_time, store_id, pos_id, cashier_id, customer_type,
       NULL::VARCHAR AS customer_card_no, total_amount, number_of_items, payment_method, taxable_amount,
       cgst, sgst, cess, delivery_type,
       CASE WHEN upper(delivery_type) = 'HOME-DELIVERY' AND delivery_address IS NOT NULL
            THEN struct_pack(address_line := NULL::VARCHAR, city := delivery_address.city,
                             state := delivery_address.state, pin_code := delivery_address.pin_code,
                             contact_number := NULL::VARCHAR)
            ELSE delivery_address END AS delivery_address,
       line_items, "partition", "offset", arrival_time
FROM ({RECORDS_SQL})
"""


def flatten_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per invoice line item with header fields."""
    return inv.flatten_invoices(_invoices(spark, tables_dir))


FLATTEN_INVOICES_SQL = f"""
WITH x AS (
  SELECT *, generate_subscripts(line_items, 1) - 1 AS item_index, unnest(line_items) AS item FROM ({RECORDS_SQL}))
SELECT "partition", "offset", CAST(item_index AS INTEGER) AS item_index, invoice_number, created_time, store_id, pos_id,
       customer_type, payment_method, delivery_type,
       CASE WHEN upper(delivery_type) = 'HOME-DELIVERY' THEN delivery_address.city END AS city,
       CASE WHEN upper(delivery_type) = 'HOME-DELIVERY' THEN delivery_address.state END AS state,
       CASE WHEN upper(delivery_type) = 'HOME-DELIVERY' THEN delivery_address.pin_code END AS pin_code,
       item.item_code AS item_code, item.item_description AS item_description, item.item_price AS item_price,
       item.item_qty AS item_qty, item.total_value AS total_value
FROM x
"""


def loyalty_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loyalty notifications with each card's running points total, kept as streaming state."""
    return inv_stream.loyalty_totals_stream(spark, table_path(tables_dir, "pos_invoices"))


def loyalty_totals_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same totals computed over all records at once."""
    return inv.loyalty_totals(_invoices(spark, tables_dir))


LOYALTY_TOTALS_SQL = f"""
SELECT "partition", "offset", invoice_number, customer_card_no, total_amount,
       total_amount * 0.02 AS earned_loyalty_points,
       CASE WHEN customer_card_no IS NOT NULL THEN
         sum(coalesce(total_amount * 0.02, 0.0)) OVER (
           PARTITION BY customer_card_no ORDER BY created_time NULLS FIRST, invoice_number, "partition", "offset"
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS total_loyalty_points
FROM ({RECORDS_SQL}) WHERE upper(customer_type) = 'PRIME'
"""


def invoice_total_check(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate header totals and item counts against the items. Whole records are written
    once, split by validity into a clean folder (valid=true) and a quarantine folder
    (valid=false); the check rows are read back from that write."""
    out = out_dir or scratch_path(spark, "invoice-total-check")
    checked = inv.invoice_checks(_invoices(spark, tables_dir))
    checked.write.mode("overwrite").partitionBy("valid").parquet(out)
    back = spark.read.parquet(out).withColumn("valid", F.col("valid").cast("boolean"))
    return back.select(*inv.CHECK_COLUMNS)


INVOICE_TOTAL_CHECK_SQL = f"""
WITH c AS (
  SELECT "partition", "offset", invoice_number,
         coalesce(list_sum(list_transform(line_items, lambda x: coalesce(x.total_value, 0.0))), 0.0) AS lines_total,
         total_amount, number_of_items, line_items
  FROM ({RECORDS_SQL})),
d AS (
  SELECT "partition", "offset", invoice_number, lines_total,
         coalesce(total_amount IS NOT NULL AND abs(total_amount - lines_total) <= 0.005, false) AS total_ok,
         coalesce(number_of_items = coalesce(len(line_items), 0), false) AS count_ok,
         coalesce(list_bool_and(list_transform(line_items, lambda x: coalesce(
             x.item_price IS NOT NULL AND x.item_qty IS NOT NULL AND x.total_value IS NOT NULL
             AND abs(x.total_value - x.item_price * x.item_qty) <= 0.005, false))), true) AS lines_ok
  FROM c)
SELECT *, total_ok AND count_ok AND lines_ok AS valid FROM d
"""


def store_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily invoices, revenue, prime invoices and items per store, redeliveries once."""
    return inv.store_daily_revenue(_invoices(spark, tables_dir))


UTC_DAY = "(DATE '1970-01-01' + CAST(floor(created_time / 86400000.0) AS INTEGER))"
ITEM_QTY = "coalesce(list_sum(list_transform(line_items, lambda x: coalesce(x.item_qty, 0)::BIGINT)), 0)"

STORE_DAILY_REVENUE_SQL = f"""
SELECT store_id, {UTC_DAY} AS day, count(*) AS invoice_count, sum(total_amount) AS revenue,
       count(*) FILTER (WHERE upper(customer_type) = 'PRIME') AS prime_count,
       CAST(sum({ITEM_QTY}) AS BIGINT) AS item_quantity
FROM ({FIRST_PER_INVOICE_SQL}) WHERE created_time > 0
GROUP BY store_id, day
"""


def item_sales_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity and value sold per delivery state and item over home deliveries."""
    return inv.item_sales_by_state(_invoices(spark, tables_dir))


ITEM_SALES_BY_STATE_SQL = f"""
WITH l AS (SELECT delivery_address.state AS state, unnest(line_items) AS item
           FROM ({FIRST_PER_INVOICE_SQL}) WHERE upper(delivery_type) = 'HOME-DELIVERY')
SELECT state, item.item_code AS item_code, CAST(sum(item.item_qty) AS BIGINT) AS quantity,
       sum(item.total_value) AS value, count(*) AS lines
FROM l GROUP BY state, item.item_code
"""


def distinct_cards_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct loyalty cards and records per store."""
    return inv.distinct_cards_per_store(_invoices(spark, tables_dir))


DISTINCT_CARDS_PER_STORE_SQL = f"""
SELECT store_id, count(DISTINCT customer_card_no) AS distinct_cards, count(*) AS records
FROM ({RECORDS_SQL}) GROUP BY store_id
"""


def approx_distinct_cards_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct loyalty cards per store."""
    return inv.approx_distinct_cards_per_store(_invoices(spark, tables_dir))


def approx_invoice_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based median and 90th percentile invoice total per store."""
    return inv.approx_invoice_total_quantiles(_invoices(spark, tables_dir))


def invoice_null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete and incomplete invoice records and nulls per column."""
    return inv.invoice_null_audit(_invoices(spark, tables_dir))


INVOICE_NULL_AUDIT_SQL = (
    f"WITH r AS ({RECORDS_SQL}), t AS (SELECT count(*) AS records, count(*) FILTER (WHERE "
    + " AND ".join(f'"{c}" IS NOT NULL' for c in inv.INVOICE_COLUMNS)
    + ") AS complete FROM r)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS \"column\", (SELECT count(*) FROM r WHERE \"{c}\" IS NULL) AS null_count, records, complete, "
        "records - complete AS incomplete FROM t"
        for c in inv.INVOICE_COLUMNS
    )
)


def assign_card_partitions(spark: SparkSession, tables_dir: str, n: int = 8) -> tuple[DataFrame, Observation]:
    """Output partition per card-holding record, plus an Observation that reports the number
    of records rejected for a null card once the result has been computed (same pass)."""
    rejects = Observation("card_partition_rejects")
    return inv.card_partition_assignment(_invoices(spark, tables_dir), n, rejects), rejects


def card_partition_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output partition per card-holding record from the card's string hash. The rows are
    stored, and the number of records rejected for a null card is logged by the same pass."""
    assigned, rejects = assign_card_partitions(spark, tables_dir)
    path = scratch_path(spark, "card-partitions")
    assigned.write.parquet(path)
    log.info("card partitions: %d records rejected for a null card", rejects.get["rejected_null_card"])
    return spark.read.schema(assigned.schema).parquet(path)


def invoice_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time per record with the partition's previous valid time as fallback."""
    return inv.invoice_event_time(_invoices(spark, tables_dir))


INVOICE_EVENT_TIME_SQL = f"""
SELECT "partition", "offset", invoice_number, created_time,
       coalesce(make_timestamp(last_value(CASE WHEN created_time > 0 THEN created_time END IGNORE NULLS)
                  OVER (PARTITION BY "partition" ORDER BY "offset" ROWS UNBOUNDED PRECEDING) * 1000),
                CAST(arrival_time AS TIMESTAMP)) AS event_time,
       NOT coalesce(created_time > 0, false) AS used_fallback
FROM ({RECORDS_SQL})
"""


def invoice_times_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice times as timestamps and ISO-8601 UTC text."""
    return inv.invoice_times_utc(_invoices(spark, tables_dir))


INVOICE_TIMES_UTC_SQL = f"""
SELECT "partition", "offset", created_time, make_timestamp(created_time * 1000) AS created_at,
       strftime(make_timestamp(created_time * 1000), '%Y-%m-%dT%H:%M:%S.%gZ') AS created_text
FROM ({RECORDS_SQL})
"""


def largest_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 largest invoice records."""
    return inv.largest_invoices(_invoices(spark, tables_dir))


LARGEST_INVOICES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, invoice_number, "partition", "offset") AS INTEGER) AS rank,
       "partition", "offset", invoice_number, store_id, total_amount
FROM ({RECORDS_SQL}) WHERE total_amount IS NOT NULL
ORDER BY total_amount DESC, invoice_number, "partition", "offset" LIMIT 100
"""


def delivery_like_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 when the delivery type matches HOME%, else 0."""
    return inv.delivery_like_flag(_invoices(spark, tables_dir))


DELIVERY_LIKE_FLAG_SQL = f"""
SELECT "partition", "offset", delivery_type, CAST(CASE WHEN delivery_type LIKE 'HOME%' THEN 1 ELSE 0 END AS INTEGER) AS home_flag
FROM ({RECORDS_SQL})
"""


def scrub_item_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat item rows with line breaks and tabs in text turned into spaces."""
    return inv.scrub_item_descriptions(inv.flatten_invoices(_invoices(spark, tables_dir)))


def _scrub_sql(c):
    return f"regexp_replace(regexp_replace({c}, '[\\r\\n]+', ' ', 'g'), '\\t+', ' ', 'g') AS {c}"


SCRUB_ITEM_DESCRIPTIONS_SQL = (
    'SELECT "partition", "offset", item_index, '
    + ", ".join(_scrub_sql(c) for c in inv.SCRUB_COLUMNS)
    + f" FROM ({FLATTEN_INVOICES_SQL})"
)


def encode_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loyalty notifications as keyed JSON records."""
    return inv.encode_notifications(inv.loyalty_notifications(_invoices(spark, tables_dir)))


def store_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices per store per five-minute event-time window, kept current by a stream."""
    return inv_stream.store_window_counts_stream(spark, table_path(tables_dir, "pos_invoices"))


STORE_WINDOW_COUNTS_SQL = f"""
SELECT store_id, make_timestamp(floor(created_time / 300000)::BIGINT * 300000 * 1000) AS window_start,
       make_timestamp((floor(created_time / 300000)::BIGINT * 300000 + 300000) * 1000) AS window_end,
       count(*) AS invoice_count
FROM ({RECORDS_SQL}) WHERE created_time > 0 GROUP BY ALL
"""


def final_store_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store window counts emitted once per window at close, late records dropped."""
    return inv_stream.final_store_window_counts(spark, table_path(tables_dir, "pos_invoices"))


def invoice_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming fan-out to shipments, loyalty notifications and masked analytics rows."""
    return inv_stream.invoice_fanout(spark, table_path(tables_dir, "pos_invoices"))


INVOICE_FANOUT_SQL = f"""
SELECT invoice_number, created_time, store_id, pos_id, customer_type, payment_method, delivery_type, city, state,
       pin_code, item_code, item_description, item_price, item_qty, total_value
FROM ({FLATTEN_INVOICES_SQL})
"""


def invoice_feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies, redeliveries, bad event times and arrival delay per store and arrival day."""
    return inv.invoice_feed_health(_invoices(spark, tables_dir))


INVOICE_FEED_HEALTH_SQL = """
WITH r AS (SELECT store_id, CAST(arrival_time AS DATE) AS day, "partition", "offset", count(*) AS copies,
                  any_value(invoice_number) AS invoice_number, any_value(created_time) AS created_time,
                  any_value(arrival_time) AS arrival_time
           FROM pos_invoices GROUP BY ALL)
SELECT store_id, day, sum(copies) AS rows, count(*) AS records, sum(copies) - count(*) AS copies,
       count(*) - count(DISTINCT invoice_number) AS redeliveries,
       count(*) FILTER (WHERE NOT coalesce(created_time > 0, false)) AS bad_created_time,
       max(CASE WHEN created_time > 0 THEN (epoch_us(arrival_time) - created_time * 1000) / 1e6 END) AS max_delay_seconds
FROM r GROUP BY store_id, day
"""


def store_channel_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices, revenue and revenue share per store by delivery type and payment method."""
    return inv.store_channel_mix(_invoices(spark, tables_dir))


STORE_CHANNEL_MIX_SQL = f"""
WITH m AS (SELECT store_id, delivery_type, payment_method, count(*) AS invoices, sum(total_amount) AS revenue
           FROM ({FIRST_PER_INVOICE_SQL}) GROUP BY ALL)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY store_id), 0) AS revenue_share FROM m
"""


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each pair of items is bought on one invoice, and how far that exceeds chance."""
    return inv.items_bought_together(_invoices(spark, tables_dir))


ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT invoice_number, item.item_code AS item
           FROM (SELECT invoice_number, unnest(line_items) AS item FROM ({FIRST_PER_INVOICE_SQL}))
           WHERE item.item_code IS NOT NULL),
n AS (SELECT item, count(*) AS n FROM b GROUP BY item),
p AS (SELECT x.item AS item_a, y.item AS item_b, count(*) AS baskets
      FROM b x JOIN b y ON x.invoice_number = y.invoice_number AND x.item < y.item GROUP BY ALL)
SELECT item_a, item_b, baskets, a.n AS baskets_a, c.n AS baskets_b,
       baskets * (SELECT count(DISTINCT invoice_number) FROM b) / (a.n * c.n)::DOUBLE AS lift
FROM p JOIN n a ON a.item = item_a JOIN n c ON c.item = item_b
"""


def loyalty_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loyalty notifications with each card's running points total in the order of arrival."""
    return inv_stream.loyalty_totals_stream(spark, table_path(tables_dir, "pos_invoices"), order=inv.ARRIVED)


LOYALTY_TOTALS_STREAM_SQL = f"""
SELECT "partition", "offset", invoice_number, customer_card_no, total_amount,
       total_amount * 0.02 AS earned_loyalty_points,
       CASE WHEN customer_card_no IS NOT NULL THEN
         sum(coalesce(total_amount * 0.02, 0.0)) OVER (
           PARTITION BY customer_card_no ORDER BY arrival_time, "partition", "offset"
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS total_loyalty_points
FROM ({RECORDS_SQL}) WHERE upper(customer_type) = 'PRIME'
"""


def balanced_read_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty ranges of invoice totals with nearly equal numbers of rows, for a parallel database read."""
    return balanced_ranges(_invoices(spark, tables_dir), "total_amount", 20)


def card_item_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten items that go best with what each loyalty card has bought, without those it has."""
    return card_recommendations(_invoices(spark, tables_dir))


CARD_ITEM_RECOMMENDATIONS_SQL = f"""
WITH b AS (SELECT DISTINCT customer_card_no, item.item_code AS item_code
           FROM (SELECT customer_card_no, unnest(line_items) AS item FROM ({FIRST_PER_INVOICE_SQL}))
           WHERE customer_card_no IS NOT NULL AND item.item_code IS NOT NULL),
n AS (SELECT item_code, count(*) AS n FROM b GROUP BY item_code),
s AS (SELECT a.item_code, c.item_code AS other, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS similarity
      FROM b a JOIN b c ON a.customer_card_no = c.customer_card_no AND a.item_code <> c.item_code
      JOIN n x ON x.item_code = a.item_code JOIN n y ON y.item_code = c.item_code GROUP BY ALL),
r AS (SELECT customer_card_no, other AS item_code, round(sum(similarity), 9) AS score FROM b JOIN s USING (item_code) GROUP BY ALL)
SELECT customer_card_no, CAST(row_number() OVER w AS INTEGER) AS position, item_code, score
FROM r ANTI JOIN b USING (customer_card_no, item_code)
WINDOW w AS (PARTITION BY customer_card_no ORDER BY score DESC, item_code) QUALIFY row_number() OVER w <= 10
"""
