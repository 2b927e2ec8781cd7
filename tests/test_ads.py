from keelson.operators import ads
from keelson.plans import ads as jobs
from tests.oracle import assert_same, duck


def test_campaign_performance_stream_matches_sql(spark, sf001):
    assert_same(jobs.campaign_performance(spark, sf001), duck(sf001, jobs.CAMPAIGN_PERFORMANCE_SQL))


def test_campaign_performance_batch_on_odd_rows(spark, odd):
    assert_same(jobs.campaign_performance_batch(spark, odd), duck(odd, jobs.CAMPAIGN_PERFORMANCE_SQL))


def test_campaign_two_impressions_one_click(spark):
    rows = [
        ("i1", "ad_impressions", "ABC", None, 1, 0, 1),
        ("i2", "ad_impressions", "ABC", None, 2, 0, 2),
        ("i2", "ad_impressions", "ABC", None, 2, 0, 2),  # exact copy counts once
        ("i1", "ad_clicks", "ABC", None, 3, 0, 3),
        ("i9", "ad_impressions", "NOCLICK", None, 4, 0, 4),
        ("i8", "ad_clicks", "CLICKONLY", None, 5, 0, 5),
    ]
    df = spark.createDataFrame(
        rows, "event_key string, topic string, campaigner string, inventory_id string, created_time long, partition int, offset long"
    )
    got = {r.campaigner: (r.ad_impressions, r.ad_clicks) for r in ads.campaign_performance(df).collect()}
    assert got == {"ABC": (2, 1), "NOCLICK": (1, None)}


def test_inventory_lookup_and_top(spark, sf001):
    assert_same(jobs.inventory_click_lookup(spark, sf001), duck(sf001, jobs.INVENTORY_CLICK_LOOKUP_SQL))
    assert_same(jobs.clicks_by_news_type(spark, sf001), duck(sf001, jobs.CLICKS_BY_NEWS_TYPE_SQL))
    assert_same(jobs.top_news_types(spark, sf001), duck(sf001, jobs.TOP_NEWS_TYPES_SQL), ordered=False)


def test_merged_feed(spark, odd):
    assert_same(jobs.merged_click_feed(spark, odd), duck(odd, jobs.MERGED_CLICK_FEED_SQL))


def test_sessions_match_sql(spark, sf001, odd):
    assert_same(jobs.user_session_counts(spark, sf001), duck(sf001, jobs.USER_SESSION_COUNTS_SQL))
    assert_same(jobs.user_session_counts(spark, odd), duck(odd, jobs.USER_SESSION_COUNTS_SQL))


def test_sessions_bridge_across_buckets(spark):
    minute = 60_000
    base = 1_700_000_000_000 - (1_700_000_000_000 % 3_600_000) + 57 * minute
    times = [0, 4, 9, 14, 19]  # crosses an hour bucket, each gap under five minutes
    rows = [("u", base + t * minute, "a", "b", 0, i, None) for i, t in enumerate(times)]
    rows += [("u", base + 24 * minute + 1, "a", "b", 0, 99, None)]  # gap just over 5 min: new session
    rows += [("v", base, "a", "b", 0, 100, None), ("v", base + 5 * minute, "a", "b", 0, 101, None)]  # exactly 5 min joins
    df = spark.createDataFrame(
        rows, "user_id string, created_time long, current_link string, next_link string, partition int, offset long, arrival_time timestamp"
    )
    got = sorted((r.user_id, r.clicks) for r in ads.user_sessions(df, bucket_ms=600_000).collect())
    assert got == [("u", 1), ("u", 5), ("v", 2)]


def test_normalize_is_idempotent(spark, odd):
    df = jobs.normalize_news_types(spark, odd)
    twice = df.select("news_key", ads.normalize_label("news_key").alias("again")).collect()
    assert all(r.news_key == r.again for r in twice)
