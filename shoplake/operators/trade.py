"""Trade facts built from the canonical change table.

Each fact selects one or a few source tables, keeps the last version of
each key and joins on order keys.  Order keys spread evenly, so these joins
are plain shuffle joins; the small dictionary and catalogue lookups are left
for adaptive execution to broadcast once their measured size allows it.

An optional ``within_seconds`` bound turns a join into the streaming form,
where partners further apart in event time than the join state retention
never meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.timefmt import DATE_FMT, datetime_from_text
from shoplake.operators.changes import current_table, latest_per_key, table_changes

MONEY = "decimal(16,2)"


def money(text: Column) -> Column:
    return text.try_cast(MONEY)


def integer(text: Column, type_: str = "int") -> Column:
    return text.try_cast(type_)


def after(col: str) -> Column:
    return F.col("after")[col]


def latest_inserts(changes: DataFrame, table: str, key: str = "id") -> DataFrame:
    """The last insert of each row of a source table; snapshots, updates and deletes don't count."""
    df = table_changes(changes, table, ("insert",)).withColumn("_key", after(key))
    df = df.where(F.col("_key").isNotNull() & (F.col("_key") != ""))
    return latest_per_key(df, ["_key"]).drop("_key")


def _within(a: Column, b: Column, seconds: int | None) -> Column:
    if seconds is None:
        return F.lit(True)
    return F.abs(F.unix_micros(a) - F.unix_micros(b)) <= seconds * 1_000_000


FACT_COLUMNS = ["id", "order_id", "user_id", "sku_id", "sku_name", "province_id",
                "activity_id", "activity_rule_id", "coupon_id", "date_id", "create_time",
                "sku_num", "split_original_amount", "split_activity_amount",
                "split_coupon_amount", "split_total_amount", "ts"]


def order_detail_fact(changes: DataFrame, within_seconds: int | None = None,
                      keep_arrival: bool = False) -> DataFrame:
    """Inserted order lines with their order, activity and coupon.

    ``within_seconds`` (10 in the streaming job) bounds how far apart in
    event time a detail and its partners may be.  ``keep_arrival`` adds the
    broker arrival time of the line's insert message as ``arrival_ts``.
    """
    d = latest_inserts(changes, "order_detail").select(
        after("id").alias("id"), after("order_id").alias("order_id"),
        after("sku_id").alias("sku_id"), after("sku_name").alias("sku_name"),
        integer(after("sku_num")).alias("sku_num"),
        money(after("order_price")).alias("order_price"),
        money(after("split_activity_amount")).alias("split_activity_amount"),
        money(after("split_coupon_amount")).alias("split_coupon_amount"),
        money(after("split_total_amount")).alias("split_total_amount"),
        datetime_from_text(after("create_time")).alias("create_time"),
        F.col("event_time").alias("ts"), "arrival_ts")
    o = latest_inserts(changes, "order_info").select(
        after("id").alias("o_id"), after("user_id").alias("user_id"),
        after("province_id").alias("province_id"), F.col("event_time").alias("o_time"))

    def partner(table: str, cols: list[str]) -> DataFrame:
        return (latest_inserts(changes, table)
                .select(after("order_detail_id").alias(f"{table}_detail"),
                        *[after(c).alias(c) for c in cols],
                        F.col("event_time").alias(f"{table}_time"), F.col("seq").alias(f"{table}_seq")))

    a = partner("order_detail_activity", ["activity_id", "activity_rule_id"])
    c = partner("order_detail_coupon", ["coupon_id"])

    joined = d.join(o, (d["order_id"] == o["o_id"]) & _within(d["ts"], o["o_time"], within_seconds), "inner")
    for table, df in (("order_detail_activity", a), ("order_detail_coupon", c)):
        # several partners of one detail: the highest seq wins
        if within_seconds is None:
            # As an aggregate the partners are known to be unique, so Spark leaves the join
            # out of plans that don't read their columns.
            values = [c for c in df.columns if c != f"{table}_detail"]
            df = (df.groupBy(f"{table}_detail").agg(F.max_by(F.struct(*values), f"{table}_seq").alias("last"))
                  .select(f"{table}_detail", "last.*"))
            joined = joined.join(df, joined["id"] == df[f"{table}_detail"], "left")
        else:
            cond = ((joined["id"] == df[f"{table}_detail"])
                    & _within(joined["ts"], df[f"{table}_time"], within_seconds))
            joined = latest_per_key(joined.join(df, cond, "left"), ["id"], [f"{table}_seq"])
    return joined.select(
        "id", "order_id", "user_id", "sku_id", "sku_name", "province_id",
        "activity_id", "activity_rule_id", "coupon_id",
        F.date_format("create_time", DATE_FMT).alias("date_id"), "create_time", "sku_num",
        (F.col("sku_num").cast(MONEY) * F.col("order_price")).alias("split_original_amount"),
        "split_activity_amount", "split_coupon_amount", "split_total_amount", "ts",
        *(["arrival_ts"] if keep_arrival else []))


def status_updates(changes: DataFrame, table: str, column: str, to: str,
                   from_: str | None = None, from_not_null: bool = False) -> DataFrame:
    """Updates where ``column`` changed to ``to`` (optionally from ``from_``)."""
    cond = (F.array_contains("changed", column) & (after(column) == to))
    if from_ is not None:
        cond = cond & (F.col("before")[column] == from_)
    if from_not_null:
        cond = cond & F.col("before")[column].isNotNull()
    return table_changes(changes, table, ("update",)).where(cond)


def order_cancel_fact(changes: DataFrame, details: DataFrame,
                      within_seconds: int | None = None) -> DataFrame:
    """Order lines of orders that went from unpaid (1001) to cancelled (1003)."""
    cancels = latest_per_key(
        status_updates(changes, "order_info", "order_status", "1003", from_="1001")
        .withColumn("_key", after("id")), ["_key"]).select(
        after("id").alias("c_order_id"),
        datetime_from_text(after("operate_time")).alias("cancel_time"),
        F.col("event_time").alias("c_time"))
    joined = details.join(cancels, (details["order_id"] == cancels["c_order_id"])
                          & _within(details["ts"], cancels["c_time"], within_seconds), "inner")
    return joined.select(
        "id", "order_id", "user_id", "sku_id", "sku_name", "province_id",
        "activity_id", "activity_rule_id", "coupon_id",
        F.date_format("cancel_time", DATE_FMT).alias("date_id"), "cancel_time", "sku_num",
        "split_original_amount", "split_activity_amount", "split_coupon_amount",
        "split_total_amount", F.col("c_time").alias("ts"))


def dictionary(changes: DataFrame) -> DataFrame:
    """Current ``base_dic`` as ``dic_code, dic_name``."""
    return current_table(changes, "base_dic").select(
        F.col("pk").alias("dic_code"), F.col("image")["dic_name"].alias("dic_name"))


def payment_success_fact(changes: DataFrame, details: DataFrame,
                         before_seconds: int = 1800, after_seconds: int = 5) -> DataFrame:
    """Paid order lines: successful payments joined to lines created shortly before."""
    pays = status_updates(changes, "payment_info", "payment_status", "1602", from_not_null=True).select(
        after("order_id").alias("p_order_id"), after("payment_type").alias("payment_type_code"),
        datetime_from_text(after("callback_time")).alias("callback_time"),
        F.col("event_time").alias("p_time"), F.col("seq").alias("p_seq"))
    dic = dictionary(changes)
    micros_d, micros_p = F.unix_micros(details["ts"]), F.unix_micros(pays["p_time"])
    cond = ((details["order_id"] == pays["p_order_id"])
            & (micros_d >= micros_p - before_seconds * 1_000_000)
            & (micros_d <= micros_p + after_seconds * 1_000_000))
    joined = (details.join(pays, cond, "inner")
              .join(dic, F.col("payment_type_code") == dic["dic_code"], "inner"))
    joined = latest_per_key(joined, ["id"], ["p_time", "p_seq"])
    return joined.select(
        F.col("id").alias("order_detail_id"), "order_id", "user_id", "sku_id", "sku_name",
        "province_id", "activity_id", "activity_rule_id", "coupon_id", "payment_type_code",
        F.col("dic_name").alias("payment_type_name"), "callback_time", "sku_num",
        "split_original_amount", "split_activity_amount", "split_coupon_amount",
        F.col("split_total_amount").alias("split_payment_amount"), F.col("p_time").alias("ts"))


def refund_payment_fact(changes: DataFrame, within_seconds: int | None = None) -> DataFrame:
    """Successful refund payments with their refund record, refunded order and type name."""
    rp = latest_per_key(status_updates(changes, "refund_payment", "refund_status", "1602")
                        .withColumn("_key", after("id")), ["_key"]).select(
        after("id").alias("id"), after("order_id").alias("order_id"), after("sku_id").alias("sku_id"),
        after("payment_type").alias("payment_type_code"),
        datetime_from_text(after("callback_time")).alias("callback_time"),
        money(after("total_amount")).alias("refund_amount"), F.col("event_time").alias("ts"))
    ri = (status_updates(changes, "order_refund_info", "refund_status", "0705")
          .withColumn("ri_order_id", after("order_id")).withColumn("ri_sku_id", after("sku_id")))
    ri = latest_per_key(ri, ["ri_order_id", "ri_sku_id"]).select(
        "ri_order_id", "ri_sku_id", after("user_id").alias("user_id"),
        integer(after("refund_num")).alias("refund_num"), F.col("event_time").alias("ri_time"))
    o = latest_per_key(status_updates(changes, "order_info", "order_status", "1006")
                       .withColumn("o_id", after("id")), ["o_id"]).select(
        "o_id", after("province_id").alias("province_id"), F.col("event_time").alias("o_time"))
    dic = dictionary(changes)
    joined = (rp.join(ri, (rp["order_id"] == ri["ri_order_id"]) & (rp["sku_id"] == ri["ri_sku_id"])
                      & _within(rp["ts"], ri["ri_time"], within_seconds), "inner")
              .join(o, (rp["order_id"] == o["o_id"]) & _within(rp["ts"], o["o_time"], within_seconds), "inner")
              .join(dic, F.col("payment_type_code") == dic["dic_code"], "inner"))
    return joined.select(
        "id", "user_id", "order_id", "sku_id", "province_id", "payment_type_code",
        F.col("dic_name").alias("payment_type_name"),
        F.date_format("callback_time", DATE_FMT).alias("date_id"), "callback_time",
        "refund_num", "refund_amount", "ts")


def comment_fact(changes: DataFrame) -> DataFrame:
    """Inserted comments with the name of their appraisal code (unknown codes dropped)."""
    c = latest_inserts(changes, "comment_info").select(
        after("id").alias("id"), after("user_id").alias("user_id"), after("sku_id").alias("sku_id"),
        after("appraise").alias("appraise"), after("comment_txt").alias("comment_txt"),
        F.col("event_time").alias("ts"))
    dic = dictionary(changes)
    return (c.join(dic, c["appraise"] == dic["dic_code"], "inner")
            .select("id", "user_id", "sku_id", "appraise", F.col("dic_name").alias("appraise_name"),
                    "comment_txt", "ts"))


def cart_add_fact(changes: DataFrame) -> DataFrame:
    """Cart additions: new lines with their quantity and quantity increases by the difference."""
    carts = table_changes(changes, "cart_info", ("insert", "update"))
    new_num = integer(after("sku_num"))
    old_num = integer(F.col("before")["sku_num"])
    num = (F.when(F.col("op") == "insert", new_num)
           .when(F.array_contains("changed", "sku_num") & (new_num > old_num), new_num - old_num))
    return (carts.select("seq", after("id").alias("id"), after("user_id").alias("user_id"),
                         after("sku_id").alias("sku_id"), num.alias("sku_num"),
                         F.col("event_time").alias("ts"))
            .where(F.col("sku_num").isNotNull()))


CART_STATE_COLUMNS = ["is_ordered", "sku_num", "create_time", "user_id", "sku_id", "sku_name", "operate_time"]


def cart_rows(changes: DataFrame) -> DataFrame:
    """Cart inserts and updates as typed rows with a ``ds`` day partition."""
    ts_ms = F.unix_millis("event_time")
    return (table_changes(changes, "cart_info", ("insert", "update"))
            .select(integer(after("id"), "bigint").alias("id"),
                    F.date_format("event_time", "yyyyMMdd").alias("ds"),
                    ts_ms.alias("ts_ms"), "seq",
                    F.coalesce(integer(after("is_ordered")), F.lit(0)).alias("is_ordered"),
                    F.coalesce(integer(after("sku_num")), F.lit(0)).alias("sku_num"),
                    F.unix_millis(datetime_from_text(after("create_time"))).alias("create_time"),
                    after("user_id").alias("user_id"),
                    integer(after("sku_id"), "bigint").alias("sku_id"),
                    after("sku_name").alias("sku_name"),
                    F.unix_millis(datetime_from_text(after("operate_time"))).alias("operate_time"))
            .where(F.col("id").isNotNull()))


def merge_latest_non_null(rows: DataFrame, keys: list[str], columns: list[str],
                          order: list[str]) -> DataFrame:
    """Per key, each column's latest non-null value by ``order`` (a partial-update merge).

    Applying the same rows twice, or in any order, gives the same result.
    """
    pos = F.struct(*order)
    aggs = [F.max(pos).alias("_pos")]
    aggs += [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), pos)).alias(c) for c in columns]
    return rows.groupBy(*keys).agg(*aggs)


def cart_state_table(changes: DataFrame) -> DataFrame:
    merged = merge_latest_non_null(cart_rows(changes), ["id", "ds"], CART_STATE_COLUMNS, ["ts_ms", "seq"])
    return merged.select("id", "ds", F.col("_pos.ts_ms").alias("ts_ms"), "is_ordered", "sku_num",
                         "create_time", "user_id", "sku_id", "sku_name", "operate_time")
