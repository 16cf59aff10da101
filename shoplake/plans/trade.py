"""Trade facts and trade summaries, from the shop database change topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import audience as au
from shoplake.operators import customer_facts as cf
from shoplake.operators import trade as td
from shoplake.operators import trade_arrival as ta
from shoplake.operators import trade_summaries as ts
from shoplake.plans import sources

# Source tables each family of facts reads; decoding skips every other message.
ORDER_TABLES = ("order_detail", "order_info", "order_detail_activity", "order_detail_coupon")
PAYMENT_TABLES = ORDER_TABLES + ("payment_info", "base_dic")
REFUND_TABLES = ("refund_payment", "order_refund_info", "order_info", "base_dic")
CART_TABLES = ("cart_info",)
REQUEST_TABLES = ("order_refund_info", "base_dic")
COMMENT_TABLES = ("comment_info", "base_dic")
CATALOGUE_TABLES = ("sku_info", "spu_info", "base_trademark", "base_category1", "base_category2", "base_category3")


def order_detail_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inserted order lines with order, activity and coupon, split amounts and dates."""
    return td.order_detail_fact(sources.db_changes(spark, source_dir, tables=ORDER_TABLES))


def order_detail_fact_stream(spark: SparkSession, source_dir: str, retention_seconds: int = 10) -> DataFrame:
    """Order lines as the streaming job keeps them: partners more than the join
    state retention apart in event time never meet."""
    return td.order_detail_fact(sources.db_changes(spark, source_dir, tables=ORDER_TABLES), within_seconds=retention_seconds)


def order_cancel_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of orders cancelled while unpaid (1001 -> 1003)."""
    changes = sources.db_changes(spark, source_dir, tables=ORDER_TABLES)
    return td.order_cancel_fact(changes, td.order_detail_fact(changes))


def order_cancel_fact_stream(spark: SparkSession, source_dir: str, retention_seconds: int = 1805) -> DataFrame:
    """Cancelled lines where a cancellation meets only lines within the state retention."""
    changes = sources.db_changes(spark, source_dir, tables=ORDER_TABLES)
    return td.order_cancel_fact(changes, td.order_detail_fact(changes), within_seconds=retention_seconds)


def payment_success_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid order lines with the payment type name."""
    changes = sources.db_changes(spark, source_dir, tables=PAYMENT_TABLES)
    return td.payment_success_fact(changes, td.order_detail_fact(changes))


def refund_payment_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful refund payments with refund record, refunded order and type name."""
    return td.refund_payment_fact(sources.db_changes(spark, source_dir, tables=REFUND_TABLES))


def refund_payment_fact_stream(spark: SparkSession, source_dir: str, retention_seconds: int = 5) -> DataFrame:
    """Refund payments whose refund record and order change lie within the retention."""
    return td.refund_payment_fact(sources.db_changes(spark, source_dir, tables=REFUND_TABLES), within_seconds=retention_seconds)


def comment_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inserted product comments with their appraisal name."""
    return td.comment_fact(sources.db_changes(spark, source_dir, tables=COMMENT_TABLES))


def cart_add_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append-only log of cart additions (new lines and quantity increases)."""
    return td.cart_add_fact(sources.db_changes(spark, source_dir, tables=CART_TABLES))


def cart_state_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cart state per cart and day, each column at its latest non-null value."""
    return td.cart_state_table(sources.db_changes(spark, source_dir, tables=CART_TABLES))


def cart_add_uu_window_summary(spark: SparkSession, source_dir: str, seconds: int = 2) -> DataFrame:
    """Daily first cart-adding users per 2-second window."""
    return ts.cart_add_uu_window_summary(td.cart_add_fact(sources.db_changes(spark, source_dir, tables=CART_TABLES)), seconds)


def province_order_window_summary(spark: SparkSession, source_dir: str, seconds: int = 4) -> DataFrame:
    """Distinct orders and amount per province per 4-second window."""
    changes = sources.db_changes(spark, source_dir, tables=ORDER_TABLES + ("base_province",))
    return ts.province_order_window_summary(td.order_detail_fact(changes), changes, seconds)


def sku_order_window_summary(spark: SparkSession, source_dir: str, seconds: int = 10) -> DataFrame:
    """Order amounts per SKU per 10-second window with the catalogue names."""
    changes = sources.db_changes(spark, source_dir, tables=ORDER_TABLES + CATALOGUE_TABLES)
    return ts.sku_order_window_summary(td.order_detail_fact(changes), changes, seconds)


def sku_order_window_summary_arrival(spark: SparkSession, source_dir: str, seconds: int = 10) -> DataFrame:
    """The SKU summary windowed on broker arrival time of each line's insert message."""
    changes = sources.db_changes(spark, source_dir, tables=ORDER_TABLES + CATALOGUE_TABLES)
    details = td.order_detail_fact(changes, keep_arrival=True)
    return ts.sku_order_window_summary(details, changes, seconds, time_col="arrival_ts")


def daily_trade_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily ordered, paid, cancelled and refunded totals."""
    changes = sources.db_changes(spark, source_dir, tables=PAYMENT_TABLES + REFUND_TABLES)
    details = td.order_detail_fact(changes)
    return ts.daily_trade_amounts(details, td.payment_success_fact(changes, details),
                                  td.order_cancel_fact(changes, details), td.refund_payment_fact(changes))


def latest_order_revision(spark: SparkSession, source_dir: str, hold_seconds: int = 5) -> DataFrame:
    """Newest version of each order line within 5-second holds."""
    return ts.latest_order_revision(ts.order_revisions(sources.db_changes(spark, source_dir, tables=("order_detail",))), hold_seconds)


def retract_order_revisions(spark: SparkSession, source_dir: str, retention_seconds: int = 10) -> DataFrame:
    """Order line revisions as a retraction stream (old amount taken back, new added)."""
    return ts.retract_order_revisions(ts.order_revisions(sources.db_changes(spark, source_dir, tables=("order_detail",))),
                                      retention_seconds)


def payment_success_fact_stream(spark: SparkSession, source_dir: str, retention_seconds: int = 10) -> DataFrame:
    """Paid order lines, from the lines as the streaming order line fact holds them."""
    changes = sources.db_changes(spark, source_dir, tables=PAYMENT_TABLES)
    return td.payment_success_fact(changes, td.order_detail_fact(changes, within_seconds=retention_seconds))


def province_order_window_summary_stream(spark: SparkSession, source_dir: str, seconds: int = 4) -> DataFrame:
    """Orders and amounts per province and window, a revised line's old amount taken back."""
    changes = sources.db_changes(spark, source_dir, tables=("order_detail", "order_info", "base_province"))
    return ta.province_summary_in_arrival_order(changes, seconds)


def sku_order_window_summary_stream(spark: SparkSession, source_dir: str, seconds: int = 10) -> DataFrame:
    """Order amounts per SKU and window over order lines held until their revisions settle."""
    changes = sources.db_changes(spark, source_dir, tables=("order_detail",) + CATALOGUE_TABLES)
    return ta.sku_summary_in_arrival_order(changes, seconds)


def favor_add_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products added to the favourites, and favourites cancelled."""
    return cf.favourite_facts(sources.db_changes(spark, source_dir, shared=False, tables=("favor_info",)))


def refund_apply_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requested refunds with the names of their type and reason."""
    return cf.refund_request_fact(sources.db_changes(spark, source_dir, tables=REQUEST_TABLES))


def user_register_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newly registered users with their registration date."""
    return cf.registration_fact(sources.db_changes(spark, source_dir, shared=False, tables=("user_info",)))


def sku_daily_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exposures, views, cart additions, favourites, orders, payments and refund requests per product and day."""
    changes = sources.db_changes(spark, source_dir,
                                 tables=PAYMENT_TABLES + CART_TABLES + ("favor_info", "order_refund_info", "sku_info"))
    details = td.order_detail_fact(changes)
    return au.sku_daily_performance(
        sources.app_logs(spark, source_dir), changes, td.cart_add_fact(changes), cf.favourite_facts(changes),
        details, td.payment_success_fact(changes, details), cf.refund_request_fact(changes))
