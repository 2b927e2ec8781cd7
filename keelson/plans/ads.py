"""Ad campaign, inventory click and web click jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators import ads
from keelson.runtime import read_table, table_path
from keelson.streaming import ads as ads_stream
from keelson.streaming import sessions


def campaign_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaigner, impressions and clicks, kept current by a streaming changelog job."""
    return ads_stream.campaign_performance_stream(spark, table_path(tables_dir, "ad_events"))


def campaign_performance_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same result computed as one batch aggregate."""
    return ads.campaign_performance(read_table(spark, tables_dir, "ad_events"))


CAMPAIGN_PERFORMANCE_SQL = """
SELECT campaigner,
       count(*) FILTER (WHERE topic = 'ad_impressions') AS ad_impressions,
       CASE WHEN count(*) FILTER (WHERE topic = 'ad_clicks') > 0
            THEN count(*) FILTER (WHERE topic = 'ad_clicks') END AS ad_clicks
FROM (SELECT DISTINCT topic, "partition", "offset", campaigner FROM ad_events
      WHERE topic IN ('ad_impressions', 'ad_clicks') AND campaigner IS NOT NULL) r
GROUP BY campaigner
HAVING count(*) FILTER (WHERE topic = 'ad_impressions') > 0
"""


def inventory_click_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory clicks with the news type of their ad slot."""
    inventory = read_table(spark, tables_dir, "ad_inventory")
    return ads_stream.inventory_click_lookup_stream(spark, table_path(tables_dir, "ad_events"), inventory)


INVENTORY_CLICK_LOOKUP_SQL = """
SELECT c."partition", c."offset", c.inventory_id, i.news_type, c.created_time
FROM (SELECT DISTINCT topic, "partition", "offset", inventory_id, created_time FROM ad_events
      WHERE topic = 'inventory_clicks') c
JOIN ad_inventory i ON c.inventory_id = i.inventory_id
"""


def clicks_by_news_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory clicks per news type."""
    return ads.clicks_by_news_type(inventory_click_lookup(spark, tables_dir))


CLICKS_BY_NEWS_TYPE_SQL = f"""
SELECT news_type, count(*) AS clicks FROM ({INVENTORY_CLICK_LOOKUP_SQL}) l
WHERE news_type IS NOT NULL GROUP BY news_type
"""


def top_news_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most clicked news types, kept current by a complete-mode streaming job."""
    return ads_stream.top_news_types_stream(
        spark, table_path(tables_dir, "ad_events"), read_table(spark, tables_dir, "ad_inventory")
    )


TOP_NEWS_TYPES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, news_type) AS INTEGER) AS rank, news_type, clicks
FROM ({CLICKS_BY_NEWS_TYPE_SQL}) c
ORDER BY clicks DESC, news_type LIMIT 3
"""


def normalize_news_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News type labels as snake-case keys."""
    return ads.normalize_news_types(read_table(spark, tables_dir, "ad_inventory"))


def merged_click_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad topics and web clicks in one tagged feed, duplicates kept."""
    return ads.merged_click_feed(read_table(spark, tables_dir, "ad_events"), read_table(spark, tables_dir, "user_clicks"))


MERGED_CLICK_FEED_SQL = """
SELECT topic AS origin, event_key AS record_key, created_time, "partition", "offset", arrival_time,
       campaigner, NULL::VARCHAR AS current_link, NULL::VARCHAR AS next_link FROM ad_events
UNION ALL
SELECT 'user_clicks', user_id, created_time, "partition", "offset", arrival_time,
       NULL::VARCHAR, current_link, next_link FROM user_clicks
"""


def user_session_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per user session with a five-minute inactivity gap."""
    return sessions.session_counts(spark, table_path(tables_dir, "user_clicks"))


USER_SESSION_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT "partition", "offset", user_id, created_time FROM user_clicks
           WHERE created_time IS NOT NULL),
f AS (SELECT *, CASE WHEN created_time - lag(created_time) OVER (PARTITION BY user_id ORDER BY created_time)
                          <= 300000 THEN 0 ELSE 1 END AS new_session FROM c),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY created_time, "partition", "offset"
                                        ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT user_id, make_timestamp(min(created_time) * 1000) AS session_start,
       make_timestamp(max(created_time) * 1000) AS session_end, count(*) AS clicks
FROM s GROUP BY user_id, sid
"""


def campaigner_click_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-through per campaigner with names normalized by case and outer blanks."""
    return ads.campaigner_click_through(read_table(spark, tables_dir, "ad_events"))


CAMPAIGNER_CLICK_THROUGH_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", campaigner FROM ad_events
           WHERE topic IN ('ad_impressions', 'ad_clicks') AND campaigner IS NOT NULL)
SELECT lower(regexp_replace(campaigner, '^\\s+|\\s+$', '', 'g')) AS campaigner_key,
       count(*) FILTER (WHERE topic = 'ad_impressions') AS impressions,
       count(*) FILTER (WHERE topic = 'ad_clicks') AS clicks,
       count(DISTINCT campaigner) AS spellings,
       count(*) FILTER (WHERE topic = 'ad_clicks') / nullif(count(*) FILTER (WHERE topic = 'ad_impressions'), 0) AS click_through
FROM r GROUP BY 1
"""


def click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ad click with the impression it came from; repeated and unmatched clicks marked."""
    return ads.click_attribution(read_table(spark, tables_dir, "ad_events"))


CLICK_ATTRIBUTION_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM ad_events),
m AS (SELECT c."partition", c."offset", c.event_key, c.campaigner, c.created_time,
             i.campaigner AS impression_campaigner, i.created_time AS shown, i."partition" AS ip, i."offset" AS io,
             row_number() OVER (PARTITION BY c."partition", c."offset"
                                ORDER BY i.created_time DESC, i."offset" DESC, i."partition" DESC) AS newest
      FROM r c LEFT JOIN r i ON i.topic = 'ad_impressions' AND i.event_key = c.event_key
                            AND i.created_time <= c.created_time
      WHERE c.topic = 'ad_clicks')
SELECT "partition", "offset", event_key, campaigner,
       CASE WHEN io IS NULL THEN 'unmatched'
            WHEN row_number() OVER (PARTITION BY ip, io ORDER BY created_time, "offset", "partition") = 1 THEN 'first'
            ELSE 'repeat' END AS status,
       impression_campaigner, created_time - shown AS delay_ms
FROM m WHERE newest = 1
"""


def user_session_counts_stream(spark: SparkSession, tables_dir: str, late_after_ms: int = 60_000) -> DataFrame:
    """User sessions kept current as clicks stream in, with the clicks that came over a minute late."""
    return sessions.session_counts(spark, table_path(tables_dir, "user_clicks"), late_after_ms=late_after_ms)


USER_SESSION_COUNTS_STREAM_SQL = """
WITH c AS (SELECT DISTINCT "partition", "offset", user_id, created_time,
                  epoch_us(arrival_time) > (created_time + 60000) * 1000 AS late
           FROM user_clicks WHERE created_time IS NOT NULL),
f AS (SELECT *, CASE WHEN created_time - lag(created_time) OVER w <= 300000 THEN 0 ELSE 1 END AS starts
      FROM c WINDOW w AS (PARTITION BY user_id ORDER BY created_time, "partition", "offset")),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY created_time, "partition", "offset") AS session FROM f)
SELECT user_id, make_timestamp(min(created_time) * 1000) AS session_start,
       make_timestamp(max(created_time) * 1000) AS session_end, count(*) AS clicks,
       count(*) FILTER (WHERE late) AS late_clicks
FROM s GROUP BY user_id, session
"""


def session_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of session reports as clicks arrive, each with the number of reports it replaces."""
    return sessions.session_updates(spark, table_path(tables_dir, "user_clicks"))
