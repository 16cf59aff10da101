"""User page profiles: running activity, snapshots, search classification and scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import logs as lg
from shoplake.operators import profiles as pf
from shoplake.plans import sources


def _pages_with_arrival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page records that keep the broker arrival time of their message."""
    logs = lg.with_repaired_new_flag(sources.app_logs(spark, source_dir))
    return logs.where(F.col("start").isNull())


def device_search_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page views as user, time, device attributes and search phrase."""
    return pf.device_search_events(sources.pages(spark, source_dir))


def dedup_profile_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile records with exact repeats for the same user removed."""
    return pf.dedup_profile_records(pf.device_search_events(sources.pages(spark, source_dir)))


def running_user_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per record, the user's running page-view count and distinct values so far."""
    return pf.running_user_profile(dedup_profile_records(spark, source_dir))


def _window_number(millis: Column, minutes: int) -> Column:
    return F.floor(millis / F.lit(minutes * 60_000))


def user_profile_snapshots(spark: SparkSession, source_dir: str, minutes: int = 2) -> DataFrame:
    """Cumulative profile of each user at the end of every active 2-minute window."""
    profile = pf.running_user_profile(dedup_profile_records(spark, source_dir), last_in=_window_number(F.col("ts"), minutes))
    return pf.user_profile_snapshots(profile, minutes)


def user_profile_snapshots_arrival(spark: SparkSession, source_dir: str, minutes: int = 2,
                                   range_size: int = 1_000_000) -> DataFrame:
    """Snapshots on the arrival clock: accumulate in message order, window on arrival time."""
    records = pf.dedup_profile_records(
        pf.device_search_events(_pages_with_arrival(spark, source_dir), keep_arrival=True))
    profile = pf.running_user_profile(records, order=["msg_id"],
                                      range_key=F.floor(F.col("msg_id") / F.lit(range_size)),
                                      last_in=_window_number(F.unix_millis("arrival_ts"), minutes))
    return pf.user_profile_snapshots(profile, minutes, time_col="arrival_ts", order=["msg_id"])


CATEGORY_TABLES = ("base_category1", "base_category2", "base_category3")


def category_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Level-3 categories with their level-2 and level-1 names."""
    return pf.category_hierarchy(sources.db_changes(spark, source_dir, tables=CATEGORY_TABLES))


def _snapshots_to_classify(spark: SparkSession, source_dir: str, hierarchy: DataFrame, minutes: int = 2) -> DataFrame:
    """Profile snapshots that list only the search terms which can decide a category."""
    profile = pf.running_user_profile(dedup_profile_records(spark, source_dir), last_in=_window_number(F.col("ts"), minutes),
                                      prepare=lambda values: pf.deciding_terms(values, hierarchy))
    return pf.user_profile_snapshots(profile, minutes)


def classify_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Level-1 and search-interest category of every profile snapshot."""
    hierarchy = category_hierarchy(spark, source_dir)
    return pf.classify_search(_snapshots_to_classify(spark, source_dir, hierarchy), hierarchy,
                              sources.category_compare(spark, source_dir))


def device_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age-band scores from each snapshot's operating system."""
    return pf.device_scores(user_profile_snapshots(spark, source_dir))


def search_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age-band scores from each snapshot's search-interest category."""
    return pf.search_scores(classify_search(spark, source_dir))


def user_page_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The page-profile labels: snapshots with device and search scores."""
    return pf.user_page_labels(user_profile_snapshots(spark, source_dir), category_hierarchy(spark, source_dir),
                               sources.category_compare(spark, source_dir))


def page_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The labels of :func:`user_page_labels` for callers that read their scores, not their lists of searches."""
    hierarchy = category_hierarchy(spark, source_dir)
    return pf.user_page_labels(_snapshots_to_classify(spark, source_dir, hierarchy), hierarchy,
                               sources.category_compare(spark, source_dir))
