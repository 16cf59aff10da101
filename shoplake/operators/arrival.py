"""Arrival-order semantics of the streaming summaries, computed exactly over a replay.

A streaming summary decides two things in message-arrival order:

* a row is *late* when its window ended at or before the watermark, i.e. the
  largest event time among earlier-arrived rows minus the allowed delay;
* "first of the day" means first to *arrive*, among rows that were not late.

Replaying a landed topic, both are computed with set operations.  The
running maximum over arrival order is split into fixed ranges of the
arrival key: each range is a bounded window, and the maximum carried in
from earlier ranges comes from a one-row-per-range aggregate.  No step sees
more than one range of rows, whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.timefmt import tumbling, window_end, window_labels
from shoplake.operators.keywords import keyword_window_summary, search_keywords
from shoplake.operators.traffic import (
    keyed_pages, login_events, login_window_summary, traffic_window_summary,
)

DEFAULT_RANGE = 1_000_000


def prior_max(df: DataFrame, order_col: str, value_col: str, out_col: str,
              range_size: int = DEFAULT_RANGE) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows with a smaller ``order_col``.

    ``order_col`` is an increasing arrival key such as the message id.
    """
    bucket = F.floor(F.col(order_col) / F.lit(range_size)).alias("_range")
    df = df.withColumn("_range", bucket)
    per_range = df.groupBy("_range").agg(F.max(value_col).alias("_range_max"))
    carry_w = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select("_range", F.max("_range_max").over(carry_w).alias("_carry"))
    within_w = (Window.partitionBy("_range").orderBy(order_col)
                .rowsBetween(Window.unboundedPreceding, -1))
    df = df.withColumn("_within", F.max(value_col).over(within_w))
    return (df.join(carry, "_range", "left")
            .withColumn(out_col, F.greatest("_carry", "_within"))
            .drop("_range", "_carry", "_within"))


def not_late(event_time: Column, watermark_base: Column, window_seconds: int, delay_seconds: int = 0) -> Column:
    """True unless the row's window ended at or before ``watermark_base - delay``."""
    end = window_end(event_time, window_seconds)
    limit = watermark_base - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    return watermark_base.isNull() | (end > limit)


def with_watermark_base(pages: DataFrame) -> DataFrame:
    """Page rows with ``wm`` = largest event time among earlier-arrived page rows."""
    return prior_max(pages, "msg_id", "event_time", "wm")


def traffic_summary_in_arrival_order(pages: DataFrame, seconds: int = 10) -> DataFrame:
    """The traffic summary as a stream computes it: late rows dropped, daily firsts by arrival."""
    rows = keyed_pages(with_watermark_base(pages.where(F.col("event_time").isNotNull())))
    rows = rows.where(not_late(F.col("event_time"), F.col("wm"), seconds))
    return traffic_window_summary(rows, seconds, ["msg_id"])


def login_summary_in_arrival_order(pages: DataFrame, seconds: int = 10, back_days: int = 8) -> DataFrame:
    """The login summary as a stream computes it, deciding firsts and returns by arrival."""
    logins = login_events(with_watermark_base(pages.where(F.col("event_time").isNotNull())))
    logins = logins.where(not_late(F.col("event_time"), F.col("wm"), seconds))
    kept = (logins.groupBy("uid", "login_date")
            .agg(F.min(F.struct("msg_id", "event_time")).alias("f"))
            .select("uid", "login_date", "f.msg_id", "f.event_time"))
    prev = F.lag("login_date").over(Window.partitionBy("uid").orderBy("msg_id"))
    back = F.when(prev.isNotNull() & (F.datediff(F.col("login_date"), prev) >= back_days), 1).otherwise(0)
    return login_window_summary(kept.withColumn("back_ct", back), seconds)


def cart_add_summary_in_arrival_order(cart_adds: DataFrame, seconds: int = 2) -> DataFrame:
    """Daily first cart-adding users per window as a stream computes them."""
    adds = prior_max(cart_adds.where(F.col("ts").isNotNull()), "seq", "ts", "wm")
    firsts = (adds.where(F.col("user_id").isNotNull() & not_late(F.col("ts"), F.col("wm"), seconds))
              .groupBy("user_id", F.to_date("ts")).agg(F.min_by("ts", "seq").alias("ts")))
    agg = (firsts.groupBy(tumbling(F.col("ts"), seconds).alias("w"))
           .agg(F.count(F.lit(1)).alias("cart_add_uu_ct")))
    return agg.select(*window_labels(F.col("w")), "cart_add_uu_ct")


def keyword_summary_in_arrival_order(pages: DataFrame, lexicon: list[str], seconds: int = 10,
                                     delay_seconds: int = 3) -> DataFrame:
    """Keyword counts as a stream with a watermark delay computes them."""
    pages_wm = with_watermark_base(pages.where(F.col("event_time").isNotNull()))
    kws = search_keywords(pages_wm, lexicon, extra=["wm"])
    kws = kws.where(not_late(F.col("event_time"), F.col("wm"), seconds, delay_seconds))
    return keyword_window_summary(kws, seconds)
