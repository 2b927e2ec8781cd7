"""Point-of-sale invoice operators: fan-out targets, loyalty points, masking, flattening,
validation and store-level reports.

Invoices arrive as records in the landed envelope; rows equal in (partition, offset) are
copies of one record, while a redelivered invoice (same number, new offset) is a separate
record unless a report says to count each invoice number once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from keelson.functions.text import equals_ignore_case, java_string_hash, like_flag, scrub
from keelson.functions.time import MS_PER_DAY, millis_to_iso_utc, millis_to_ts, millis_to_utc_date, ts_to_utc_date
from keelson.operators.records import fill_forward, one_per_record, running_total
from keelson.runtime import checkpoint_root

HOME_DELIVERY = "HOME-DELIVERY"
PRIME = "PRIME"
LOYALTY_FACTOR = 0.02
# Tax rates applied to an assembled invoice total: central and state GST, and cess.
CGST_RATE = 0.025
SGST_RATE = 0.025
CESS_RATE = 0.00125
AMOUNT_TOLERANCE = 0.005

INVOICE_COLUMNS = [
    "invoice_number", "created_time", "store_id", "pos_id", "cashier_id", "customer_type",
    "customer_card_no", "total_amount", "number_of_items", "payment_method", "taxable_amount",
    "cgst", "sgst", "cess", "delivery_type", "delivery_address", "line_items", "partition",
    "offset", "arrival_time",
]


def is_home_delivery(c="delivery_type") -> Column:
    return equals_ignore_case(c, HOME_DELIVERY)


def is_prime(c="customer_type") -> Column:
    return equals_ignore_case(c, PRIME)


def first_per_invoice(invoices: DataFrame, cols) -> DataFrame:
    """Each invoice number once: the record with the lowest offset (then partition). One
    aggregate with partial ``min_by``, so a heavily redelivered invoice stays cheap."""
    pick = F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct("offset", "partition")).alias("_r")
    return invoices.groupBy("invoice_number").agg(pick).select("invoice_number", "_r.*")


def _records(invoices: DataFrame, dedupe: bool, where: Column | None = None) -> DataFrame:
    if dedupe:
        return one_per_record(invoices, where=where)
    return invoices if where is None else invoices.where(where)


def shipments(invoices: DataFrame, dedupe: bool = True) -> DataFrame:
    """Whole, unmasked home-delivery invoices for the shipping service. ``dedupe=False``
    when the input already holds one row per record."""
    return _records(invoices, dedupe, is_home_delivery()).select(*INVOICE_COLUMNS)


def loyalty_notifications(invoices: DataFrame, factor: float = LOYALTY_FACTOR, dedupe: bool = True) -> DataFrame:
    """Loyalty points per prime-customer invoice record, unrounded."""
    return (
        _records(invoices, dedupe, is_prime())
        .select(
            "partition",
            "offset",
            "invoice_number",
            "customer_card_no",
            "total_amount",
            (F.col("total_amount") * F.lit(factor)).alias("earned_loyalty_points"),
        )
    )


def mask_invoices(invoices: DataFrame, dedupe: bool = True) -> DataFrame:
    """Card number always removed; address line and contact removed on home deliveries."""
    addr = F.col("delivery_address")
    masked_addr = addr.withField("address_line", F.lit(None).cast("string")).withField(
        "contact_number", F.lit(None).cast("string")
    )
    return (
        _records(invoices, dedupe)
        .withColumn("customer_card_no", F.lit(None).cast("string"))
        .withColumn("delivery_address", F.when(is_home_delivery() & addr.isNotNull(), masked_addr).otherwise(addr))
        .select(*INVOICE_COLUMNS)
    )


FLAT_HEADER = ["invoice_number", "created_time", "store_id", "pos_id", "customer_type", "payment_method", "delivery_type"]
FLAT_ITEM = ["item_code", "item_description", "item_price", "item_qty", "total_value"]


def flatten_invoices(invoices: DataFrame, with_position: bool = True, dedupe: bool = True) -> DataFrame:
    """One row per line item with header fields; delivery city, state and pin code only on
    home deliveries. A null or empty item list gives no rows."""
    recs = _records(invoices, dedupe, F.size("line_items") > 0)
    home = is_home_delivery()
    geo = [F.when(home, F.col(f"delivery_address.{f}")).alias(f) for f in ("city", "state", "pin_code")]
    exploded = recs.select(
        "partition", "offset", *FLAT_HEADER, *geo, F.posexplode("line_items").alias("item_index", "item")
    )
    cols = ["partition", "offset", "item_index"] if with_position else []
    return exploded.select(*cols, *FLAT_HEADER, "city", "state", "pin_code", *[F.col(f"item.{f}").alias(f) for f in FLAT_ITEM])


CREATED = ("created_time", "invoice_number", "partition", "offset")
ARRIVED = ("arrival_time", "partition", "offset")
TOTAL_COLUMNS = [
    "partition", "offset", "invoice_number", "customer_card_no", "total_amount", "earned_loyalty_points",
    "total_loyalty_points",
]


def card_points(invoices: DataFrame, order=CREATED, factor: float = LOYALTY_FACTOR, dedupe: bool = True) -> DataFrame:
    """Prime invoices with the points they earn, and the day (``bucket``) of the first column of
    ``order``; rows without that time come before all days."""
    time = F.col("created_time") if order[0] == "created_time" else F.unix_millis(order[0])
    return _records(invoices, dedupe, is_prime()).select(
        "partition", "offset", "invoice_number", "customer_card_no", "total_amount", "created_time", "arrival_time",
        (F.col("total_amount") * F.lit(factor)).alias("earned_loyalty_points"),
        F.coalesce(F.floor(time / F.lit(MS_PER_DAY)), F.lit(-(2**62))).alias("bucket"),
    )


def card_day_points(points: DataFrame) -> DataFrame:
    """Points of every card and day."""
    earned = F.sum(F.coalesce("earned_loyalty_points", F.lit(0.0)))
    return points.groupBy("customer_card_no", "bucket").agg(earned.alias("total"))


def card_totals(points: DataFrame, order=CREATED, days: DataFrame | None = None) -> DataFrame:
    """Notifications with each card's running total, from :func:`card_points` in the same
    ``order``. The sum is split by day, so a very active card never needs one task for its whole
    history; ``days`` are the points of every card and day, if the caller keeps them."""
    out = running_total(
        points, ["customer_card_no"], list(order), F.col("bucket"), "earned_loyalty_points", "total_loyalty_points", days
    )
    return out.select(*TOTAL_COLUMNS)


def loyalty_totals(invoices: DataFrame, factor: float = LOYALTY_FACTOR, order=CREATED) -> DataFrame:
    """Loyalty notifications with each card's running points total in ``order``, nulls first."""
    return card_totals(card_points(invoices, order, factor), order)


def assemble_invoices(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Invoice totals and taxes from headers and their item lines. ``lines`` carries the
    header identity (partition, offset) plus item_price and item_qty; the lines are summed
    per invoice (partial aggregation) and joined back to the headers."""
    value = F.when(F.col("item_price").isNotNull() & F.col("item_qty").isNotNull(), F.col("item_price") * F.col("item_qty"))
    sums = lines.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_total")
    )
    total = F.coalesce(F.col("_total"), F.lit(0.0))
    return headers.join(sums, ["partition", "offset"], "left").select(
        "partition",
        "offset",
        "invoice_number",
        "store_id",
        F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("number_of_items"),
        total.alias("total_amount"),
        total.alias("taxable_amount"),
        (total * F.lit(CGST_RATE)).alias("cgst"),
        (total * F.lit(SGST_RATE)).alias("sgst"),
        (total * F.lit(CESS_RATE)).alias("cess"),
    )


def invoice_checks(invoices: DataFrame, tolerance: float = AMOUNT_TOLERANCE) -> DataFrame:
    """Adds lines_total, total_ok, count_ok, lines_ok and valid to each record, computed with
    higher-order functions over the item array (no explode, no shuffle)."""
    items = F.coalesce(F.col("line_items"), F.array())
    lines_total = F.aggregate(items, F.lit(0.0), lambda acc, x: acc + F.coalesce(x["total_value"], F.lit(0.0)))

    def line_ok(x):
        return F.coalesce(
            x["item_price"].isNotNull()
            & x["item_qty"].isNotNull()
            & x["total_value"].isNotNull()
            & (F.abs(x["total_value"] - x["item_price"] * x["item_qty"]) <= tolerance),
            F.lit(False),
        )

    return (
        one_per_record(invoices)
        .withColumn("lines_total", lines_total)
        .withColumn(
            "total_ok",
            F.coalesce(
                F.col("total_amount").isNotNull() & (F.abs(F.col("total_amount") - F.col("lines_total")) <= tolerance),
                F.lit(False),
            ),
        )
        .withColumn("count_ok", F.coalesce(F.col("number_of_items") == F.size(items), F.lit(False)))
        .withColumn("lines_ok", F.forall(items, line_ok))
        .withColumn("valid", F.col("total_ok") & F.col("count_ok") & F.col("lines_ok"))
    )


CHECK_COLUMNS = ["partition", "offset", "invoice_number", "lines_total", "total_ok", "count_ok", "lines_ok", "valid"]


def invoice_total_check(invoices: DataFrame) -> DataFrame:
    return invoice_checks(invoices).select(*CHECK_COLUMNS)


def item_quantity(c="line_items") -> Column:
    """Sum of item_qty over an item array (nulls skipped, 0 when none). Reading the field
    array ``line_items.item_qty`` lets the scan prune the other item fields."""
    qty = F.coalesce(F.col(f"{c}.item_qty"), F.array().cast("array<int>"))
    return F.aggregate(qty, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x.cast("bigint"), F.lit(0).cast("bigint")))


def store_daily_revenue(invoices: DataFrame) -> DataFrame:
    """Daily invoice count, revenue, prime count and item quantity per store, each invoice
    number counted once (its first delivery)."""
    slim = invoices.select(
        "invoice_number", "offset", "partition", "store_id", "created_time", "total_amount",
        is_prime().alias("prime"), item_quantity().alias("qty"),
    )
    first = first_per_invoice(slim, ["store_id", "created_time", "total_amount", "prime", "qty"])
    kept = first.where(F.col("created_time") > 0).withColumn("day", millis_to_utc_date("created_time"))
    return kept.groupBy("store_id", "day").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("total_amount").alias("revenue"),
        F.count_if("prime").alias("prime_count"),
        F.sum("qty").cast("bigint").alias("item_quantity"),
    )


def item_sales_by_state(invoices: DataFrame) -> DataFrame:
    """Quantity, value and line count per (delivery state, item) over home deliveries, each
    invoice number counted once. Only the three item fields used are read from the scan."""
    items = F.arrays_zip(
        F.col("line_items.item_code").alias("item_code"),
        F.col("line_items.item_qty").alias("item_qty"),
        F.col("line_items.total_value").alias("total_value"),
    )
    slim = invoices.select(
        "invoice_number", "offset", "partition", "delivery_type",
        F.col("delivery_address.state").alias("state"), items.alias("items"),
    )
    first = first_per_invoice(slim, ["delivery_type", "state", "items"]).where(is_home_delivery())
    lines = first.select("state", F.explode("items").alias("item"))
    return lines.groupBy("state", F.col("item.item_code").alias("item_code")).agg(
        F.sum(F.col("item.item_qty").cast("bigint")).alias("quantity"),
        F.sum("item.total_value").alias("value"),
        F.count(F.lit(1)).alias("lines"),
    )


def distinct_cards_per_store(invoices: DataFrame) -> DataFrame:
    """Exact distinct cards and record count per store (one distinct aggregate; the shuffle
    by (store, card) spreads a hot store over its cards)."""
    recs = one_per_record(invoices).select("store_id", "customer_card_no")
    return recs.groupBy("store_id").agg(
        F.count_distinct("customer_card_no").alias("distinct_cards"), F.count(F.lit(1)).alias("records")
    )


def approx_distinct_cards_per_store(invoices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cards per store: fixed-size sketches merged per
    store, no shuffle of card values. Copies never change a sketch."""
    return invoices.groupBy("store_id").agg(
        F.approx_count_distinct("customer_card_no", rsd).cast("double").alias("approx_cards")
    )


def approx_invoice_total_quantiles(invoices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile invoice total per store from mergeable quantile sketches."""
    recs = one_per_record(invoices, where=F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9], accuracy)
    return recs.groupBy("store_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "store_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


NULL_AUDIT_COLUMNS = INVOICE_COLUMNS


def null_audit(df: DataFrame, cols=None) -> DataFrame:
    """Null count per top-level column plus complete and incomplete record counts, in one
    aggregate pass, turned into one row per column."""
    cols = list(cols or df.columns)
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    aggs = [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)]
    totals = df.agg(F.count(F.lit(1)).alias("records"), F.count_if(complete).alias("complete"), *aggs)
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
    return totals.selectExpr(
        f"stack({len(cols)}, {pairs}) AS (column, null_count)", "records", "complete", "records - complete AS incomplete"
    )


def invoice_null_audit(invoices: DataFrame) -> DataFrame:
    return null_audit(one_per_record(invoices), INVOICE_COLUMNS)


def card_partition_assignment(invoices: DataFrame, n: int = 8, rejects: Observation | None = None) -> DataFrame:
    """Output partition per card-holding record from the JVM string hash of the card, taken
    non-negative modulo n, so a card's invoices always land together. Records without a card
    are rejected; pass an ``Observation`` to have their count reported by the same pass."""
    recs = one_per_record(invoices)
    if rejects is not None:
        recs = recs.observe(rejects, F.count_if(F.col("customer_card_no").isNull()).alias("rejected_null_card"))
    return recs.where(F.col("customer_card_no").isNotNull()).select(
        "partition", "offset", "customer_card_no",
        F.pmod(java_string_hash("customer_card_no"), F.lit(n)).cast("int").alias("target_partition"),
    )


def invoice_event_time(invoices: DataFrame, offset_stride: int = 1 << 20) -> DataFrame:
    """Event time per record: created_time when positive, else the nearest earlier valid
    record's time in the same topic partition, else the arrival time. The backward search
    runs in offset strides with a carried summary, so a topic partition is never one task."""
    recs = one_per_record(invoices).select("partition", "offset", "invoice_number", "created_time", "arrival_time")
    valid = F.col("created_time") > 0
    recs = recs.withColumn("_valid_ms", F.when(valid, F.col("created_time")))
    filled = fill_forward(recs, ["partition"], ["offset"], F.floor(F.col("offset") / F.lit(offset_stride)), "_valid_ms", "_ms")
    return filled.select(
        "partition",
        "offset",
        "invoice_number",
        "created_time",
        F.coalesce(millis_to_ts("_ms"), F.col("arrival_time")).alias("event_time"),
        (~F.coalesce(valid, F.lit(False))).alias("used_fallback"),
    )


def invoice_times_utc(invoices: DataFrame) -> DataFrame:
    return one_per_record(invoices).select(
        "partition", "offset", "created_time",
        millis_to_ts("created_time").alias("created_at"), millis_to_iso_utc("created_time").alias("created_text"),
    )


def largest_invoices(invoices: DataFrame, k: int = 100) -> DataFrame:
    """Top-k records by total, repeatable order; planned as a distributed top-k."""
    order = [F.col("total_amount").desc(), F.col("invoice_number").asc(), F.col("partition").asc(), F.col("offset").asc()]
    top = one_per_record(invoices, where=F.col("total_amount").isNotNull()).orderBy(*order).limit(k)
    top = top.select("partition", "offset", "invoice_number", "store_id", "total_amount")
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def delivery_like_flag(invoices: DataFrame, pattern: str = "HOME%") -> DataFrame:
    flag = like_flag("delivery_type", pattern).alias("home_flag")
    return one_per_record(invoices).select("partition", "offset", "delivery_type", flag)


SCRUB_COLUMNS = ["invoice_number", "store_id", "item_code", "item_description"]


def scrub_item_descriptions(flat: DataFrame) -> DataFrame:
    return flat.select("partition", "offset", "item_index", *[scrub(c).alias(c) for c in SCRUB_COLUMNS])


def encode_notifications(notes: DataFrame) -> DataFrame:
    """Loyalty notifications as keyed JSON records (key = card number); null fields are
    left out of the JSON text."""
    body = F.to_json(
        F.struct(
            F.col("invoice_number").alias("InvoiceNumber"),
            F.col("customer_card_no").alias("CustomerCardNo"),
            F.col("total_amount").alias("TotalAmount"),
            F.col("earned_loyalty_points").alias("EarnedLoyaltyPoints"),
        )
    )
    return notes.select("partition", "offset", F.col("customer_card_no").alias("key"), body.alias("value"))


def store_window_counts(invoices: DataFrame, minutes: int = 5) -> DataFrame:
    """Records per store in epoch-aligned tumbling windows of event time (positive
    created_time only)."""
    recs = one_per_record(invoices, where=F.col("created_time") > 0)
    size = minutes * 60_000
    start = F.floor(F.col("created_time") / F.lit(size)) * F.lit(size)
    counts = recs.groupBy("store_id", start.alias("_start")).agg(F.count(F.lit(1)).alias("invoice_count"))
    return counts.select(
        "store_id",
        millis_to_ts("_start").alias("window_start"),
        millis_to_ts(F.col("_start") + F.lit(size)).alias("window_end"),
        "invoice_count",
    )


def invoice_feed_health(invoices: DataFrame) -> DataFrame:
    """Per store and UTC arrival day: rows landed, distinct records, exact copies,
    redeliveries (records beyond the first per invoice number that day), records with a
    missing or non-positive created_time, and the largest arrival delay in seconds."""
    day = ts_to_utc_date("arrival_time")
    rows = invoices.select("store_id", day.alias("day"), "partition", "offset", "invoice_number", "created_time", "arrival_time")
    per_record = rows.groupBy("store_id", "day", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("invoice_number").alias("invoice_number"),
        F.first("created_time").alias("created_time"),
        F.first("arrival_time").alias("arrival_time"),
    )
    delay = F.when(F.col("created_time") > 0, (F.unix_micros("arrival_time") - F.col("created_time") * 1000) / 1e6)
    return per_record.groupBy("store_id", "day").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("copies"),
        (F.count(F.lit(1)) - F.count_distinct("invoice_number")).alias("redeliveries"),
        F.count_if(~F.coalesce(F.col("created_time") > 0, F.lit(False))).alias("bad_created_time"),
        F.max(delay).alias("max_delay_seconds"),
    )


def store_channel_mix(invoices: DataFrame) -> DataFrame:
    """Per store, delivery type and payment method: invoices, revenue and the share of the
    store's revenue, each invoice number counted once (its first delivery). The share's
    window runs over the already aggregated rows, a handful per store."""
    cols = ["store_id", "delivery_type", "payment_method", "total_amount"]
    first = first_per_invoice(invoices.select("invoice_number", "offset", "partition", *cols[:3], "total_amount"), cols)
    mix = first.groupBy("store_id", "delivery_type", "payment_method").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("total_amount").alias("revenue")
    )
    store_revenue = F.sum("revenue").over(Window.partitionBy("store_id"))
    return mix.withColumn("revenue_share", F.try_divide(F.col("revenue"), F.nullif(store_revenue, F.lit(0.0))))


def items_bought_together(invoices: DataFrame) -> DataFrame:
    """Every pair of items found on one invoice, how many baskets hold both and each, and the
    lift over chance. Each invoice number gives one basket of distinct item codes; pairs are
    built inside a basket and counted before they are shuffled."""
    codes = F.filter(F.transform("line_items", lambda x: x["item_code"]), lambda code: code.isNotNull())
    slim = invoices.select("invoice_number", "offset", "partition", F.array_sort(F.array_distinct(codes)).alias("items"))
    baskets = first_per_invoice(slim, ["items"]).where(F.size("items") > 0).select("items")
    # Three counts read the baskets; they are built once.
    checkpoint_root(invoices.sparkSession)
    baskets = baskets.checkpoint(eager=True)
    each = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    placed = baskets.select("items", F.posexplode("items").alias("at", "item_a"))
    later = F.slice("items", F.col("at") + 2, F.size("items"))
    pairs = placed.select("item_a", F.explode(later).alias("item_b")).groupBy("item_a", "item_b")
    pairs = pairs.agg(F.count(F.lit(1)).alias("baskets"))
    total = baskets.agg(F.count(F.lit(1))).scalar()
    counted = pairs.join(each.select(F.col("item").alias("item_a"), F.col("n").alias("baskets_a")), "item_a")
    counted = counted.join(each.select(F.col("item").alias("item_b"), F.col("n").alias("baskets_b")), "item_b")
    lift = F.col("baskets") * total / (F.col("baskets_a") * F.col("baskets_b"))
    return counted.select("item_a", "item_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))
