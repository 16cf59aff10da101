"""Trade facts from streams that meet each other while they are close in time.

Order lines meet the order, activity, coupon, payment and cancellation of their order,
and refund payments meet their refund request and refunded order, in stream-stream joins
with a watermark on both sides and a time range.  So Spark forgets a row once no partner can
come any more, and the kept state depends on the traffic of some hours, not on the length of
the topic.

A joined row says that two rows belong together.  Such pairs are appended to a table by day,
each exactly once, and a fact is one aggregate of a line's pairs: the last version of each
partner wins.  Results therefore don't depend on the order in which partners
arrive, and no row waits for an activity or coupon that may never come.

Rows older than ``lateness`` compared with the newest one are dropped.  Everything else
takes part however the topic is cut into batches.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions.timefmt import DATE_FMT, datetime_from_text
from shoplake.operators import changes as ch
from shoplake.operators.trade import FACT_COLUMNS, MONEY, after, integer, money

LATENESS = "6 hours"
ORDER_RANGE = 1805  # seconds between an order line and any of its partners
LINE_RANGE = 10  # seconds between a line and the order, activity and coupon inserted with it
PAYMENT_RANGE = (1800, 5)  # seconds that a line may be older, or newer, than its payment
REFUND_RANGE = 5


def _changed_to(column: str, to: str) -> Column:
    return (F.col("op") == "update") & F.array_contains("changed", column) & (after(column) == to)


def _is_insert(table: str) -> Column:
    return (F.col("table") == table) & (F.col("op") == "insert")


def _partners(changes: DataFrame, kinds: dict[str, tuple[Column, Column]], columns: dict[str, Column],
              lateness: str) -> DataFrame:
    """Rows of each kind, given by its condition and join key, with ``columns``."""
    kind, key = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, (condition, joined_by) in kinds.items():
        kind = F.when(condition, F.lit(name)).otherwise(kind)
        key = F.when(condition, joined_by).otherwise(key)
    partner = F.struct(F.col("event_time").alias("time"), "seq", *(value.alias(name) for name, value in columns.items()))
    return (changes.where(F.col("db") == "retail_oltp").withWatermark("event_time", lateness)
            .select(key.alias("partner_key"), kind.alias("kind"), F.col("event_time").alias("partner_time"), partner.alias("partner"))
            .where("kind is not null and partner_key is not null"))


def _pairs(rows: DataFrame, keys: list[Column], values: Column, partners: DataFrame, seconds: int, lateness: str) -> DataFrame:
    """``row``, ``kind``, ``partner`` and the row's ``day`` for all partners within ``seconds``."""
    rows = (rows.where(F.col("db") == "retail_oltp").withWatermark("event_time", lateness)
            .select(F.array(*keys).alias("keys"), F.col("event_time").alias("row_time"), values.alias("row"))
            .select(F.explode("keys").alias("row_key"), "row_time", "row")
            .where("row_key is not null"))
    together = F.expr(f"""row_key = partner_key
        AND row_time >= partner_time - INTERVAL {seconds} SECONDS
        AND row_time <= partner_time + INTERVAL {seconds} SECONDS""")
    return rows.join(partners, together).select("row", "kind", "partner", F.date_format("row_time", DATE_FMT).alias("day"))


def _start(pairs: DataFrame, store: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (pairs.writeStream.outputMode("append").format("parquet").partitionBy("day").option("path", store)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def order_pairs(topic: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Order lines of a change topic, each with every partner that comes within ``ORDER_RANGE`` seconds of it."""
    lines = ch.decode_changes(topic, deduplicate=False, tables=("order_detail",)).where(_is_insert("order_detail"))
    others = ch.decode_changes(topic, deduplicate=False, tables=(
        "order_info", "order_detail_activity", "order_detail_coupon", "payment_info"))
    line_key, order_key = F.concat(F.lit("line "), after("order_detail_id")), F.concat(F.lit("order "), after("order_id"))
    own_key = F.concat(F.lit("order "), after("id"))
    partners = _partners(others, {
        "order": (_is_insert("order_info"), own_key),
        "cancellation": ((F.col("table") == "order_info") & _changed_to("order_status", "1003")
                         & (F.col("before")["order_status"] == "1001"), own_key),
        "activity": (_is_insert("order_detail_activity"), line_key),
        "coupon": (_is_insert("order_detail_coupon"), line_key),
        "payment": ((F.col("table") == "payment_info") & _changed_to("payment_status", "1602")
                    & F.col("before")["payment_status"].isNotNull(), order_key),
    }, {
        **{name: after(name) for name in ("user_id", "province_id", "activity_id", "activity_rule_id", "coupon_id", "payment_type")},
        "cancel_time": datetime_from_text(after("operate_time")), "callback_time": datetime_from_text(after("callback_time")),
    }, lateness)
    create_time = datetime_from_text(after("create_time"))
    line = F.struct(
        after("id").alias("id"), after("order_id").alias("order_id"), after("sku_id").alias("sku_id"),
        after("sku_name").alias("sku_name"), F.date_format(create_time, DATE_FMT).alias("date_id"), create_time.alias("create_time"),
        integer(after("sku_num")).alias("sku_num"),
        (integer(after("sku_num")).cast(MONEY) * money(after("order_price"))).alias("split_original_amount"),
        *(money(after(c)).alias(c) for c in ("split_activity_amount", "split_coupon_amount", "split_total_amount")),
        F.col("event_time").alias("ts"), "seq")
    keys = [F.concat(F.lit("line "), after("id")), F.concat(F.lit("order "), after("order_id"))]
    return _pairs(lines.where(after("id") != ""), keys, line, partners, ORDER_RANGE, lateness)


def order_pairs_stream(topic: DataFrame, store: str, checkpoint: str, lateness: str = LATENESS,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append :func:`order_pairs` to ``store``; a restarted job goes on from ``checkpoint``."""
    return _start(order_pairs(topic, lateness), store, checkpoint, trigger)


def refund_pairs(topic: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Successful refund payments, each with its refund request and refunded order within ``REFUND_RANGE`` seconds."""
    payments = ch.decode_changes(topic, deduplicate=False, tables=("refund_payment",)).where(
        (F.col("table") == "refund_payment") & _changed_to("refund_status", "1602"))
    line_key = F.concat(F.lit("line "), after("order_id"), F.lit(" "), after("sku_id"))
    partners = _partners(ch.decode_changes(topic, deduplicate=False, tables=("order_refund_info", "order_info")), {
        "request": ((F.col("table") == "order_refund_info") & _changed_to("refund_status", "0705"), line_key),
        "order": ((F.col("table") == "order_info") & _changed_to("order_status", "1006"), F.concat(F.lit("order "), after("id"))),
    }, {"user_id": after("user_id"), "province_id": after("province_id"), "refund_num": integer(after("refund_num"))}, lateness)
    payment = F.struct(
        after("id").alias("id"), after("order_id").alias("order_id"), after("sku_id").alias("sku_id"),
        after("payment_type").alias("payment_type_code"), datetime_from_text(after("callback_time")).alias("callback_time"),
        money(after("total_amount")).alias("refund_amount"), F.col("event_time").alias("ts"), "seq")
    return _pairs(payments, [line_key, F.concat(F.lit("order "), after("order_id"))], payment, partners, REFUND_RANGE, lateness)


def refund_pairs_stream(topic: DataFrame, store: str, checkpoint: str, lateness: str = LATENESS,
                        trigger: dict | None = None) -> StreamingQuery:
    """Append :func:`refund_pairs` to ``store``; a restarted job goes on from ``checkpoint``."""
    return _start(refund_pairs(topic, lateness), store, checkpoint, trigger)


def read_pairs(spark: SparkSession, store: str, days: Iterable[str] | None = None) -> DataFrame:
    """Pairs of all rows, or of the rows of some ``days`` (``yyyy-MM-dd``), each version once.

    A message that was delivered again counts as its first delivery.
    """
    pairs = spark.read.parquet(store)
    if days is not None:
        pairs = pairs.where(F.col("day").isin(*days))
    first = {name: F.min(f"{name}.seq").alias(f"{name}_seq") for name in ("row", "partner")}
    versions = pairs.withColumns({f"{name}_version": F.col(name).dropFields("seq") for name in first})
    return (versions.groupBy("kind", "row_version", "partner_version").agg(*first.values())
            .select("kind", F.col("row_version").alias("row"), F.col("partner_version").alias("partner"), "row_seq", "partner_seq"))


def _last(kind: str, within: Column, order: list[str]) -> Column:
    """The last partner of a kind within its range, by ``order``."""
    return F.max_by("partner", F.when((F.col("kind") == kind) & within, F.struct(*order))).alias(kind)


def _distance(seconds: int | None) -> Column:
    apart = F.abs(F.unix_micros("row.ts") - F.unix_micros("partner.time"))
    return apart <= seconds * 1_000_000 if seconds else F.lit(True)


def _lines(pairs: DataFrame, seconds: int | None, *more: Column) -> DataFrame:
    """One row per order line whose order came within ``seconds``, with its partners."""
    by_time, by_arrival = ["partner.time", "partner_seq"], ["partner_seq"]
    found = pairs.groupBy("row.id").agg(
        F.max_by("row", F.struct("row.ts", "row_seq")).alias("line"), _last("order", _distance(seconds), by_time),
        _last("activity", _distance(seconds), by_arrival), _last("coupon", _distance(seconds), by_arrival), *more)
    return found.where("order is not null").select(
        "line.*", "order.user_id", "order.province_id", "activity.activity_id", "activity.activity_rule_id", "coupon.coupon_id",
        *(c for c in found.columns if c not in ("id", "line", "order", "activity", "coupon")))


def order_details(pairs: DataFrame) -> DataFrame:
    """The order line fact: lines with the order, activity and coupon inserted within ``LINE_RANGE`` seconds of them."""
    return _lines(pairs, LINE_RANGE).select(FACT_COLUMNS)


def order_cancellations(pairs: DataFrame) -> DataFrame:
    """Lines of orders that were cancelled unpaid within ``ORDER_RANGE`` seconds."""
    cancelled = _last("cancellation", _distance(ORDER_RANGE), ["partner.time", "partner_seq"])
    rows = _lines(pairs, None, cancelled).where("cancellation is not null").withColumns({
        "cancel_time": F.col("cancellation.cancel_time"), "ts": F.col("cancellation.time"),
        "date_id": F.date_format("cancellation.cancel_time", DATE_FMT)})
    return rows.select(["cancel_time" if c == "create_time" else c for c in FACT_COLUMNS])


def payment_successes(pairs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Paid order lines; ``dictionary`` has ``dic_code`` and ``dic_name``, and payments of unknown type don't count."""
    before, later = PAYMENT_RANGE
    ahead = F.unix_micros("partner.time") - F.unix_micros("row.ts")
    in_range = ahead.between(-later * 1_000_000, before * 1_000_000) & F.col("dic_name").isNotNull()
    named = pairs.join(dictionary, F.col("partner.payment_type") == F.col("dic_code"), "left").withColumn(
        "partner", F.col("partner").withField("type_name", F.col("dic_name")))
    rows = _lines(named, LINE_RANGE, _last("payment", in_range, ["partner.time", "partner_seq"])).where("payment is not null")
    return rows.select(
        F.col("id").alias("order_detail_id"), "order_id", "user_id", "sku_id", "sku_name", "province_id", "activity_id",
        "activity_rule_id", "coupon_id", F.col("payment.payment_type").alias("payment_type_code"),
        F.col("payment.type_name").alias("payment_type_name"), "payment.callback_time", "sku_num", "split_original_amount",
        "split_activity_amount", "split_coupon_amount", F.col("split_total_amount").alias("split_payment_amount"),
        F.col("payment.time").alias("ts"))


def refund_payments(pairs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Refund payments with their request, refunded order and payment type."""
    order = ["partner.time", "partner_seq"]
    found = pairs.groupBy("row.id").agg(F.max_by("row", F.struct("row.ts", "row_seq")).alias("payment"),
                                        _last("request", _distance(REFUND_RANGE), order), _last("order", _distance(REFUND_RANGE), order))
    complete = found.where("request is not null and order is not null")
    return complete.join(dictionary, F.col("payment.payment_type_code") == F.col("dic_code")).select(
        "id", "request.user_id", "payment.order_id", "payment.sku_id", "order.province_id", "payment.payment_type_code",
        F.col("dic_name").alias("payment_type_name"), F.date_format("payment.callback_time", DATE_FMT).alias("date_id"),
        "payment.callback_time", "request.refund_num", "payment.refund_amount", "payment.ts")
