"""Ad-impression, ad-click and web-click operators.

Inputs are record streams in the landed envelope (``topic``, ``partition``, ``offset``,
``arrival_time``) and work both on static and on streaming DataFrames unless noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.text import normalize_label
from keelson.functions.time import millis_to_ts
from keelson.operators.records import fill_forward, one_per_record
from keelson.runtime import checkpoint_root

AD_IDENTITY = ("topic", "partition", "offset")
IMPRESSIONS = "ad_impressions"
CLICKS = "ad_clicks"
INVENTORY_CLICKS = "inventory_clicks"
SESSION_GAP_MS = 5 * 60 * 1000


def campaign_counts(events: DataFrame) -> DataFrame:
    """Per campaigner, impression and click counts from one tagged pass (a single shuffle by
    campaigner with partial counts, so a dominant campaigner costs no more than others)."""
    tagged = one_per_record(events, AD_IDENTITY, F.col("topic").isin(IMPRESSIONS, CLICKS) & F.col("campaigner").isNotNull())
    return tagged.groupBy("campaigner").agg(
        F.count_if(F.col("topic") == IMPRESSIONS).alias("ad_impressions"),
        F.count_if(F.col("topic") == CLICKS).alias("ad_clicks"),
    )


def campaign_performance(events: DataFrame) -> DataFrame:
    """Impressions left-joined to clicks by campaigner: clicks are null when a campaigner
    has none, and click-only campaigners give no row."""
    return campaign_performance_from_counts(campaign_counts(events))


def campaign_performance_from_counts(counts: DataFrame) -> DataFrame:
    """Final rows from (campaigner, impression count, click count)."""
    return counts.where(F.col("ad_impressions") > 0).select(
        "campaigner",
        F.col("ad_impressions").cast("bigint").alias("ad_impressions"),
        F.when(F.col("ad_clicks") > 0, F.col("ad_clicks")).cast("bigint").alias("ad_clicks"),
    )


def inventory_click_lookup(events: DataFrame, inventory: DataFrame) -> DataFrame:
    """Inventory clicks enriched with the news type of their slot; unknown or null ids drop.
    The inventory is a dimension; the join strategy is left to the planner's size checks."""
    clicks = one_per_record(events, AD_IDENTITY, F.col("topic") == INVENTORY_CLICKS)
    dim = inventory.select("inventory_id", "news_type")
    return clicks.join(dim, "inventory_id", "inner").select(
        "partition", "offset", "inventory_id", "news_type", "created_time"
    )


def clicks_by_news_type(lookup: DataFrame) -> DataFrame:
    """Click count per non-null news type."""
    return (
        lookup.where(F.col("news_type").isNotNull())
        .groupBy("news_type")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


def top_news_types(counts: DataFrame, k: int = 3) -> DataFrame:
    """The k news types with most clicks, ties broken by name; ranked from the full counts.
    ``limit`` after ``orderBy`` plans as a per-partition top-k merged once."""
    top = counts.orderBy(F.col("clicks").desc(), F.col("news_type").asc()).limit(k)
    w = Window.orderBy(F.col("clicks").desc(), F.col("news_type").asc())
    return top.select(F.row_number().over(w).alias("rank"), "news_type", F.col("clicks").cast("bigint"))


def normalize_news_types(inventory: DataFrame) -> DataFrame:
    """News type labels as lower-case snake-case keys."""
    return inventory.select("inventory_id", "news_type", normalize_label("news_type").alias("news_key"))


def merged_click_feed(events: DataFrame, clicks: DataFrame) -> DataFrame:
    """Bag union of the ad topics and the web click stream, tagged with their origin."""
    ads = events.select(
        F.col("topic").alias("origin"),
        F.col("event_key").alias("record_key"),
        "created_time",
        "partition",
        "offset",
        "arrival_time",
        "campaigner",
        F.lit(None).cast("string").alias("current_link"),
        F.lit(None).cast("string").alias("next_link"),
    )
    web = clicks.select(
        F.lit("user_clicks").alias("origin"),
        F.col("user_id").alias("record_key"),
        "created_time",
        "partition",
        "offset",
        "arrival_time",
        F.lit(None).cast("string").alias("campaigner"),
        "current_link",
        "next_link",
    )
    return ads.unionByName(web)


def user_sessions(
    clicks: DataFrame, gap_ms: int = SESSION_GAP_MS, bucket_ms: int = 3_600_000, late_after_ms: int | None = None
) -> DataFrame:
    """Clicks per user session; clicks at most ``gap_ms`` apart share a session. With
    ``late_after_ms``, ``late_clicks`` counts those that arrived more than that after their time.

    Sessions are found in two levels so that a hot user (a crawler) never lands in one
    task: first inside each (user, hour bucket), then the bucket boundaries are stitched
    from a per-bucket summary whose size is the number of buckets, not clicks.
    """
    recs = one_per_record(clicks, where=F.col("created_time").isNotNull())
    t = F.col("created_time")
    late = F.lit(False)
    if late_after_ms is not None:
        late = F.unix_micros("arrival_time") > (t + late_after_ms) * 1000
    data = recs.select("user_id", t.alias("t"), F.floor(t / F.lit(bucket_ms)).alias("bucket"), late.alias("late"))
    w = Window.partitionBy("user_id", "bucket").orderBy("t")
    data = data.withColumn("_new", F.coalesce((F.col("t") - F.lag("t").over(w)) > gap_ms, F.lit(True)).cast("int"))
    data = data.withColumn("local", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    local = data.groupBy("user_id", "bucket", "local").agg(
        F.min("t").alias("start"), F.max("t").alias("end"), F.count(F.lit(1)).alias("clicks"),
        F.count_if("late").alias("late_clicks"),
    )
    # Local sessions feed both the bucket summary and the final stitch; materialize them
    # once in the checkpoint folder instead of re-reading and re-sorting every click.
    checkpoint_root(clicks.sparkSession)
    local = local.checkpoint(eager=True)
    buckets = local.groupBy("user_id", "bucket").agg(
        F.min("start").alias("first_t"), F.max("end").alias("last_t"), F.max("local").alias("n_local")
    )
    wb = Window.partitionBy("user_id").orderBy("bucket")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    upto = wb.rowsBetween(Window.unboundedPreceding, 0)
    joins = F.coalesce((F.col("first_t") - F.lag("last_t").over(wb)) <= gap_ms, F.lit(False)).cast("long")
    buckets = buckets.withColumn("_joins", joins).select(
        "user_id",
        "bucket",
        F.coalesce(F.sum("n_local").over(before), F.lit(0)).alias("_before"),
        F.sum("_joins").over(upto).alias("_merged"),
    )
    sessions = local.join(buckets, ["user_id", "bucket"]).withColumn(
        "session", F.col("_before") + F.col("local") - F.col("_merged")
    )
    out = sessions.groupBy("user_id", "session").agg(
        F.min("start").alias("s"), F.max("end").alias("e"), F.sum("clicks").alias("clicks"),
        F.sum("late_clicks").alias("late_clicks"),
    )
    out = out.select(
        "user_id", millis_to_ts("s").alias("session_start"), millis_to_ts("e").alias("session_end"), "clicks", "late_clicks"
    )
    return out.drop("late_clicks") if late_after_ms is None else out


def campaigner_click_through(events: DataFrame) -> DataFrame:
    """Impressions, clicks and click-through rate per campaigner name normalized by outer
    white space and case, so one advertiser written several ways is reported once."""
    kept = F.col("topic").isin(IMPRESSIONS, CLICKS) & F.col("campaigner").isNotNull()
    name = F.lower(F.regexp_replace("campaigner", r"^\s+|\s+$", ""))
    recs = one_per_record(events, AD_IDENTITY, kept).withColumn("campaigner_key", name)
    counts = recs.groupBy("campaigner_key").agg(
        F.count_if(F.col("topic") == IMPRESSIONS).alias("impressions"),
        F.count_if(F.col("topic") == CLICKS).alias("clicks"),
        F.count_distinct("campaigner").alias("spellings"),
    )
    return counts.withColumn("click_through", F.try_divide(F.col("clicks"), F.col("impressions")))


def click_attribution(events: DataFrame, bucket_ms: int = 86_400_000) -> DataFrame:
    """Each ad click with the latest impression of its key that is not newer than the click.

    ``status`` is ``unmatched`` without such an impression, ``first`` for the earliest click of
    an impression and ``repeat`` for every other. Impressions and clicks of a key are scanned
    together in time order, cut into days, so a key with very many events is spread out."""
    kept = one_per_record(events, AD_IDENTITY, F.col("topic").isin(IMPRESSIONS, CLICKS))
    shown = (F.col("topic") == IMPRESSIONS) & F.col("event_key").isNotNull() & F.col("created_time").isNotNull()
    impression = F.struct("partition", "offset", "campaigner", "created_time")
    both = kept.select(
        "event_key", "created_time", (F.col("topic") == CLICKS).alias("is_click"), "offset", "partition", "campaigner",
        F.when(shown, impression).alias("shown"),
    )
    order = ["created_time", "is_click", "offset", "partition"]
    seen = fill_forward(both, ["event_key"], order, F.floor(F.col("created_time") / F.lit(bucket_ms)), "shown", "impression")
    clicks = seen.where("is_click").select(
        "partition", "offset", "event_key", "campaigner", "created_time", "impression",
        F.col("impression.partition").alias("_p"), F.col("impression.offset").alias("_o"),
    )
    place = F.struct("created_time", "offset", "partition")
    first = clicks.where(F.col("_o").isNotNull()).groupBy("_p", "_o").agg(F.min(place).alias("_first"))
    status = (
        F.when(F.col("_first").isNull(), "unmatched").when(place == F.col("_first"), "first").otherwise("repeat")
    )
    return clicks.join(first, ["_p", "_o"], "left").select(
        "partition", "offset", "event_key", "campaigner", status.alias("status"),
        F.col("impression.campaigner").alias("impression_campaigner"),
        (F.col("created_time") - F.col("impression.created_time")).alias("delay_ms"),
    )
