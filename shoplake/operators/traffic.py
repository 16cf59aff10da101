"""Traffic, visitor and login summaries over the page stream.

Firsts of the day are aggregates per key and date, merged within each input
split, never a window or a join on the key: so one very busy device, such as a
shop kiosk, doesn't land all its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.timefmt import tumbling, window_labels

ORDER = ["ts", "msg_id"]


def keyed_pages(pages: DataFrame) -> DataFrame:
    """Page rows with a device and a time, with ``mid`` and UTC ``visit_date`` columns."""
    return (pages.where(F.col("common.mid").isNotNull() & F.col("ts").isNotNull())
            .withColumn("mid", F.col("common.mid"))
            .withColumn("visit_date", F.to_date("event_time")))


def flag_daily_first_visits(pages: DataFrame) -> DataFrame:
    """Each page view with ``is_daily_first`` = 1 for its device's first view of the day.

    The firsts are joined back by message id, which spreads evenly.
    """
    rows = keyed_pages(pages)
    firsts = (rows.groupBy("mid", "visit_date").agg(F.min(F.struct(*ORDER)).alias("f"))
              .select("f.msg_id", F.lit(1).alias("is_daily_first")))
    return rows.join(firsts, "msg_id", "left").withColumn("is_daily_first", F.coalesce("is_daily_first", F.lit(0)))


def traffic_window_summary(rows: DataFrame, seconds: int = 10, order: list[str] | None = None) -> DataFrame:
    """Visitors, sessions, page views and dwell time per window and vc, ch, ar, is_new.

    ``rows`` are :func:`keyed_pages`.  A visitor counts where the device's first row of the day by
    ``order`` lies.  Those rows are added to the views as counts of their own, so no join is needed.
    """
    last_page = F.col("page.last_page_id")
    group = [F.col(f"common.{c}").alias(c) for c in ("vc", "ch", "ar", "is_new")]
    views = rows.select("event_time", *group, F.lit(0).alias("uv"),
                        (last_page.isNull() | (last_page == "")).cast("int").alias("sv"), F.lit(1).alias("pv"),
                        F.coalesce(F.col("page.during_time"), F.lit(0)).alias("dur"))
    firsts = (rows.groupBy("mid", "visit_date").agg(F.min(F.struct(*(order or ORDER), "event_time", *group)).alias("f"))
              .select("f.event_time", "f.vc", "f.ch", "f.ar", "f.is_new",
                      F.lit(1).alias("uv"), F.lit(0).alias("sv"), F.lit(0).alias("pv"), F.lit(0).alias("dur")))
    agg = (views.unionByName(firsts)
           .groupBy(tumbling(F.col("event_time"), seconds).alias("w"), "vc", "ch", "ar", "is_new")
           .agg(*[F.sum(c).cast("bigint").alias(name) for c, name in
                  (("uv", "uv_ct"), ("sv", "sv_ct"), ("pv", "pv_ct"), ("dur", "dur_sum"))]))
    return agg.select(*window_labels(F.col("w")), "vc", "ch", "ar", "is_new",
                      "uv_ct", "sv_ct", "pv_ct", "dur_sum")


def home_detail_window_summary(pages: DataFrame, seconds: int = 10) -> DataFrame:
    """Daily-first visits of the home and product-detail pages per window."""
    firsts = (keyed_pages(pages)
              .where(F.col("page.page_id").isin("home", "good_detail"))
              .groupBy("mid", F.col("page.page_id").alias("page_id"), "visit_date")
              .agg(F.min("event_time").alias("event_time")))
    agg = (firsts.groupBy(tumbling(F.col("event_time"), seconds).alias("w"))
           .agg(F.count_if(F.col("page_id") == "home").cast("bigint").alias("home_uv_ct"),
                F.count_if(F.col("page_id") == "good_detail").cast("bigint").alias("good_detail_uv_ct")))
    return agg.select(*window_labels(F.col("w")), "home_uv_ct", "good_detail_uv_ct")


def login_events(pages: DataFrame) -> DataFrame:
    """Page views of a logged-in user arriving from the login page or from nowhere."""
    uid, last = F.col("common.uid"), F.col("page.last_page_id")
    return (pages.where(uid.isNotNull() & (uid != "") & F.col("ts").isNotNull()
                        & (last.isNull() | (last == "") | (last == "login")))
            .withColumn("uid", uid)
            .withColumn("login_date", F.to_date("event_time")))


def returning_user_logins(pages: DataFrame, back_days: int = 8) -> DataFrame:
    """Each user's first login of a day, flagged when the previous login day is
    ``back_days`` or more days earlier.

    The per-day firsts are an aggregate; the comparison with the previous
    login day runs over one row per user and day, which is small per user.
    """
    logins = login_events(pages)
    firsts = (logins.groupBy("uid", "login_date")
              .agg(F.min(F.struct("ts", "msg_id", "event_time")).alias("f"))
              .select("uid", "login_date", F.col("f.msg_id").alias("msg_id"),
                      F.col("f.event_time").alias("event_time")))
    w = Window.partitionBy("uid").orderBy("login_date")
    prev = F.lag("login_date").over(w)
    back = F.when(prev.isNotNull() & (F.datediff(F.col("login_date"), prev) >= back_days), 1).otherwise(0)
    return firsts.select("msg_id", "uid", "login_date", back.cast("int").alias("back_ct"), "event_time")


def login_window_summary(logins: DataFrame, seconds: int = 10) -> DataFrame:
    agg = (logins.groupBy(tumbling(F.col("event_time"), seconds).alias("w"))
           .agg(F.sum("back_ct").cast("bigint").alias("back_ct"),
                F.count(F.lit(1)).alias("uu_ct")))
    return agg.select(*window_labels(F.col("w")), "back_ct", "uu_ct")
