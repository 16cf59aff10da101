"""Traffic, visitor and login summaries (event-time windows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import audience as au
from shoplake.operators import traffic as tr
from shoplake.plans import sources


def flag_daily_first_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each page view flagged when it is its device's first of the UTC day."""
    return (tr.flag_daily_first_visits(sources.pages(spark, source_dir))
            .select("msg_id", "mid", "visit_date", "is_daily_first"))


def traffic_window_summary(spark: SparkSession, source_dir: str, seconds: int = 10) -> DataFrame:
    """Visitors, sessions, page views and dwell time per 10-second window."""
    return tr.traffic_window_summary(tr.keyed_pages(sources.pages(spark, source_dir)), seconds)


def home_detail_window_summary(spark: SparkSession, source_dir: str, seconds: int = 10) -> DataFrame:
    """Daily unique visitors of the home and product-detail pages per window."""
    return tr.home_detail_window_summary(sources.pages_as_sent(spark, source_dir), seconds)


def returning_user_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    """First login of each user and day, with the returning-user flag."""
    return tr.returning_user_logins(sources.pages_as_sent(spark, source_dir))


def login_window_summary(spark: SparkSession, source_dir: str, seconds: int = 10) -> DataFrame:
    """Unique and returning logged-in users per window."""
    return tr.login_window_summary(tr.returning_user_logins(sources.pages_as_sent(spark, source_dir)), seconds)


def traffic_page_path_summary(spark: SparkSession, source_dir: str, seconds: int = 10) -> DataFrame:
    """Page transitions and dwell time per 10-second window: where sessions go after each page."""
    return au.page_path_summary(sources.pages_as_sent(spark, source_dir), seconds)


def visitor_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of each day's new devices come back on each later day."""
    return au.visitor_retention(sources.app_logs(spark, source_dir, shared=False))
