"""Streaming summaries replayed exactly in arrival order.

The streaming jobs in :mod:`shoplake.streaming` decide lateness and "first
of the day" as messages arrive.  These plans compute the same final
content from a landed topic with batch operators, so a replay is
deterministic whatever the micro-batch sizes were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import arrival as ar
from shoplake.operators import trade as td
from shoplake.plans import sources
from shoplake.plans.keywords import lexicon


def traffic_window_summary_stream(spark: SparkSession, source_dir: str, seconds: int = 10) -> DataFrame:
    """Traffic summary with late rows dropped and daily firsts decided by arrival."""
    return ar.traffic_summary_in_arrival_order(sources.pages(spark, source_dir), seconds)


def login_window_summary_stream(spark: SparkSession, source_dir: str, seconds: int = 10) -> DataFrame:
    """Login summary with late logins dropped and firsts decided by arrival."""
    return ar.login_summary_in_arrival_order(sources.pages(spark, source_dir), seconds)


def cart_add_uu_window_summary_stream(spark: SparkSession, source_dir: str, seconds: int = 2) -> DataFrame:
    """Daily first cart-adding users per window, late rows dropped, firsts by arrival."""
    adds = td.cart_add_fact(sources.db_changes(spark, source_dir, tables=("cart_info",)))
    return ar.cart_add_summary_in_arrival_order(adds, seconds)


def keyword_window_summary_stream(spark: SparkSession, source_dir: str, seconds: int = 10,
                                  delay_seconds: int = 3) -> DataFrame:
    """Keyword counts with a 3-second watermark delay, late keywords dropped."""
    return ar.keyword_summary_in_arrival_order(sources.pages(spark, source_dir),
                                               lexicon(spark, source_dir), seconds, delay_seconds)
