"""Streaming ad jobs: campaign performance changelog, inventory click lookup and top-3."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators import ads
from keelson.runtime import scratch_path
from keelson.schemas import AD_EVENTS
from keelson.streaming import runner


def ad_event_stream(spark: SparkSession, path: str, files_per_trigger=None) -> DataFrame:
    """The ad topics as a stream."""
    return runner.file_stream(spark, path, AD_EVENTS, files_per_trigger=files_per_trigger)


def inventory_click_lookup_stream(
    spark: SparkSession, events_path: str, inventory: DataFrame, work_dir: str | None = None
) -> DataFrame:
    """Each new inventory click joined with the table of ad slots, appended batch by batch."""
    work = work_dir or scratch_path(spark, "inventory-clicks")
    clicks = ads.inventory_click_lookup(ad_event_stream(spark, events_path), inventory)
    runner.run(clicks, runner.folder_sink(f"{work}/clicks"), f"{work}/checkpoint")
    return runner.read_appended(spark, f"{work}/clicks")


def campaign_performance_stream(
    spark: SparkSession, events_path: str, work_dir: str | None = None, files_per_trigger=None
) -> DataFrame:
    """Keep campaign results current as a changelog keyed by campaigner, then return the
    final state. Each micro-batch writes the campaigners it changed; the newest row per
    campaigner is the current result, so a restart from the checkpoint converges to the
    same final counts."""
    work = work_dir or scratch_path(spark, "campaign-performance")
    stream = ad_event_stream(spark, events_path, files_per_trigger=files_per_trigger)
    counts = ads.campaign_counts(stream)
    runner.run(counts, runner.changelog_sink(f"{work}/changelog", "campaigner"), f"{work}/checkpoint", "update")
    state = runner.read_changelog_state(spark, f"{work}/changelog", "campaigner")
    return ads.campaign_performance_from_counts(state)


def top_news_types_stream(
    spark: SparkSession, events_path: str, inventory: DataFrame, work_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Clicks per news type kept in a complete-mode aggregate; each batch re-ranks the full
    counts (never a forgotten subset) and overwrites the published top-k."""
    work = work_dir or scratch_path(spark, "top-news-types")
    stream = ad_event_stream(spark, events_path)
    counts = ads.clicks_by_news_type(ads.inventory_click_lookup(stream, inventory))

    def publish(batch: DataFrame, batch_id: int) -> None:
        ads.top_news_types(batch, k).write.mode("overwrite").parquet(f"{work}/top")

    runner.run(counts, publish, f"{work}/checkpoint", "complete")
    return spark.read.parquet(f"{work}/top")
