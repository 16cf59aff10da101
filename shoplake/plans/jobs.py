"""Runnable batch jobs: compute the warehouse layers from a landed source folder and write them.

Each job takes the source folder and an output folder and writes with the
idempotent writers of :mod:`shoplake.sources.sinks`, so a failed job is
simply run again.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from shoplake.operators import customer_facts as cf
from shoplake.operators import logs as lg
from shoplake.operators import trade as td
from shoplake.plans import (
    arrival, dimensions, keywords, labels, moderation, profiles, sources, trade, traffic,
)
from shoplake.plans import logs as log_plans
from shoplake.sources import sinks


def _out(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, name)


def run_log_layer(spark: SparkSession, source_dir: str, out_dir: str) -> None:
    """Parse, repair and split app logs into five stream folders plus ``dirty_data``."""
    logs = sources.repaired_logs(spark, source_dir)
    writers = {"error": lg.error_logs, "start": lg.start_logs, "display": lg.display_logs,
               "action": lg.action_logs, "page": lg.page_logs}
    for name, op in writers.items():
        op(logs).write.mode("overwrite").parquet(_out(out_dir, name))
    log_plans.dirty_app_logs(spark, source_dir).write.mode("overwrite").parquet(_out(out_dir, "dirty_data"))


def run_change_landing(spark: SparkSession, source_dir: str, out_dir: str) -> None:
    """Decoded changes partitioned by table, and the quarantine of unreadable messages."""
    sinks.replace_routed(dimensions.land_change_feed(spark, source_dir), _out(out_dir, "changes"), "table")
    sinks.replace_routed(dimensions.source_row_history(spark, source_dir), _out(out_dir, "history"), "table")
    dimensions.latest_row_images(spark, source_dir).write.mode("overwrite").parquet(_out(out_dir, "latest_rows"))
    dimensions.change_feed_quarantine(spark, source_dir).write.mode("overwrite").parquet(
        _out(out_dir, "quarantine"))


def run_dimensions(spark: SparkSession, source_dir: str, out_dir: str) -> None:
    """Every dimension table under the live rules, one folder per table."""
    sinks.replace_routed(dimensions.build_dimension_tables(spark, source_dir), _out(out_dir, "dim"))
    sinks.replace_routed(dimensions.route_fact_changes(spark, source_dir), _out(out_dir, "dwd_routed"))


def run_trade_facts(spark: SparkSession, source_dir: str, out_dir: str) -> None:
    """Trade facts and the cart state table.

    A fact is computed from the whole topic, so it replaces the one before: keys
    that left it are gone, and a second run changes nothing.
    """
    facts = {"order_detail": trade.order_detail_fact, "order_cancel": trade.order_cancel_fact,
             "payment_success": trade.payment_success_fact, "refund_payment": trade.refund_payment_fact,
             "comment": trade.comment_fact, "cart_add": trade.cart_add_fact,
             "order_refund": trade.refund_apply_fact, "user_register": trade.user_register_fact}
    for name, plan in facts.items():
        plan(spark, source_dir).write.mode("overwrite").parquet(_out(out_dir, f"dwd_{name}"))
    favourites = trade.favor_add_fact(spark, source_dir)
    for action in ("add", "cancel"):
        favourites.where(favourites["action"] == action).write.mode("overwrite").parquet(
            _out(out_dir, f"dwd_interaction_favor_{action}"))
    registered = spark.read.parquet(_out(out_dir, "dwd_user_register"))
    cf.new_users_per_day(registered).write.mode("overwrite").parquet(_out(out_dir, "new_users_per_day"))
    changes = sources.db_changes(spark, source_dir, tables=("cart_info",))
    apply_cart_rows(spark, td.cart_rows(changes), out_dir)


def apply_cart_rows(spark: SparkSession, rows, out_dir: str) -> None:
    """Merge cart rows into the raw-row log and rebuild the touched ``ds`` partitions
    of the cart state table; a replayed or out-of-order batch gives the same table."""
    merged_rows = sinks.merge_partitions(spark, rows, _out(out_dir, "cart_rows"), "ds",
                                         lambda df: df.dropDuplicates(["seq"]))
    state = td.merge_latest_non_null(merged_rows, ["id", "ds"], td.CART_STATE_COLUMNS, ["ts_ms", "seq"])
    state = state.select("id", "ds", state["_pos.ts_ms"].alias("ts_ms"), *td.CART_STATE_COLUMNS)
    sinks.write_partitions(state, _out(out_dir, "cart_state"), ["ds"])


def run_summaries(spark: SparkSession, source_dir: str, store_dir: str) -> None:
    """Every window summary, loaded into the summary store partitioned by ``cur_date``."""
    plans = {
        "traffic_vc_ch_ar_isnew": traffic.traffic_window_summary,
        "traffic_home_detail": traffic.home_detail_window_summary,
        "user_login": traffic.login_window_summary,
        "traffic_page_path": traffic.traffic_page_path_summary,
        "traffic_keyword": keywords.keyword_window_summary,
        "trade_cart_add_uu": trade.cart_add_uu_window_summary,
        "trade_province_order": trade.province_order_window_summary,
        "trade_sku_order": trade.sku_order_window_summary,
        "trade_province_order_stream": trade.province_order_window_summary_stream,
        "trade_sku_order_stream": trade.sku_order_window_summary_stream,
        "traffic_vc_ch_ar_isnew_stream": arrival.traffic_window_summary_stream,
        "user_login_stream": arrival.login_window_summary_stream,
        "traffic_keyword_stream": arrival.keyword_window_summary_stream,
        "trade_cart_add_uu_stream": arrival.cart_add_uu_window_summary_stream,
    }
    for name, plan in plans.items():
        sinks.write_summary(plan(spark, source_dir), _out(store_dir, name))
    sinks.write_partitions(trade.sku_daily_performance(spark, source_dir), _out(store_dir, "sku_daily"), ["dt"])


def run_profiles(spark: SparkSession, source_dir: str, out_dir: str) -> None:
    """User page labels, order labels, demographic labels and the combined age band."""
    outputs = {"user_page_labels": profiles.user_page_labels, "user_order_labels": labels.user_order_labels,
               "user_demographic_labels": labels.user_demographic_labels, "user_age_band": labels.user_age_band}
    for name, plan in outputs.items():
        plan(spark, source_dir).write.mode("overwrite").parquet(_out(out_dir, name))


def run_moderation(spark: SparkSession, source_dir: str, out_dir: str) -> None:
    """Comments with their orders, and graded comments (every comment, clean or not)."""
    moderation.comments_with_orders(spark, source_dir).write.mode("overwrite").parquet(
        _out(out_dir, "comments_with_orders"))
    moderation.comment_moderation(spark, source_dir).write.mode("overwrite").parquet(
        _out(out_dir, "comment_moderation"))


JOBS = {
    "logs": run_log_layer,
    "changes": run_change_landing,
    "dimensions": run_dimensions,
    "facts": run_trade_facts,
    "summaries": run_summaries,
    "profiles": run_profiles,
    "moderation": run_moderation,
}
