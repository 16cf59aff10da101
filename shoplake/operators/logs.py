"""App behaviour logs: parsing, new-visitor repair and the five log streams.

A log record is ``{"common": {...}, "page" | "start": {...}, "err",
"displays", "actions", "ts"}``.  Records are parsed once with an explicit
schema; text that is not exactly one JSON object is dirty and kept verbatim.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.jsontext import integer_text, is_json_object, parse_object, quote_decimals
from shoplake.operators.changes import first_deliveries

STR = T.StringType()
STRMAP = T.MapType(STR, STR)

COMMON_FIELDS = ["mid", "uid", "sid", "is_new", "vc", "ch", "ar", "os", "md", "ba"]
PAGE_FIELDS = ["page_id", "last_page_id", "item", "item_type"]

_RAW_LOG_SCHEMA = T.StructType([
    T.StructField("common", T.StructType([T.StructField(f, STR) for f in COMMON_FIELDS])),
    T.StructField("page", T.StructType([T.StructField(f, STR) for f in PAGE_FIELDS + ["during_time"]])),
    T.StructField("start", STRMAP),
    T.StructField("err", STRMAP),
    T.StructField("displays", T.ArrayType(STRMAP)),
    T.StructField("actions", T.ArrayType(STRMAP)),
    T.StructField("ts", STR),
])


def _typed_page(page: Column) -> Column:
    return F.when(page.isNotNull(), F.struct(
        *[page[f].alias(f) for f in PAGE_FIELDS],
        integer_text(page["during_time"]).alias("during_time")))


def _typed_common(common: Column) -> Column:
    return F.when(common.isNotNull(), F.struct(*[common[f].alias(f) for f in COMMON_FIELDS]))


def _parsed(msgs: DataFrame) -> DataFrame:
    value = F.col("value")
    parsed = parse_object(quote_decimals(value), _RAW_LOG_SCHEMA)
    return (first_deliveries(msgs)
            .select("msg_id", "arrival_ts", "value", parsed.alias("rec"))
            .withColumn("is_object", is_json_object(value, F.col("rec"))))


_LOG_ROW = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("common", T.StructType([T.StructField(f, STR) for f in COMMON_FIELDS])),
    T.StructField("page", T.StructType([T.StructField(f, STR) for f in PAGE_FIELDS]
                                       + [T.StructField("during_time", T.LongType())])),
    T.StructField("start", STRMAP), T.StructField("err", STRMAP),
    T.StructField("displays", T.ArrayType(STRMAP)), T.StructField("actions", T.ArrayType(STRMAP)),
    T.StructField("ts", T.LongType()), T.StructField("event_time", T.TimestampType()),
])


def parse_app_logs(msgs: DataFrame, share: bool = False, whole: bool = False) -> DataFrame:
    """Typed behaviour records, one per first delivery of a JSON-object message.

    Records leave through ``inline`` (a generator) so that later filters on
    their fields read the parsed columns rather than re-running the JSON
    parser inside each filter.  ``share`` passes the records through a
    shuffle keyed by message id (a window on it) that every branch of a plan
    reuses, so a plan with several branches parses each message once.  Branches
    that read different columns need ``whole`` for that: records then pass as
    arrays of one, of which no branch can keep its own selection of columns.
    """
    rec = F.col("rec")
    staged = _parsed(msgs).select("msg_id", "arrival_ts", "is_object", "rec",
                                  integer_text(rec["ts"]).alias("ts"))
    row = F.struct(
        F.col("msg_id"), F.col("arrival_ts"),
        _typed_common(rec["common"]).alias("common"),
        _typed_page(rec["page"]).alias("page"),
        rec["start"].alias("start"), rec["err"].alias("err"),
        rec["displays"].alias("displays"), rec["actions"].alias("actions"),
        F.col("ts"), F.timestamp_millis(F.col("ts")).alias("event_time"))
    rows = F.when(F.col("is_object"), F.array(row)).otherwise(F.array().cast(T.ArrayType(_LOG_ROW)))
    records = staged.select(F.inline(rows))
    if share:
        w = Window.partitionBy("msg_id").orderBy("msg_id")
        if whole:
            records = records.select("msg_id", F.array(F.struct(*records.columns)).alias("_record"))
        records = records.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")
        if whole:
            records = records.select(F.inline("_record"))
    return records


def dirty_app_logs(msgs: DataFrame) -> DataFrame:
    """First deliveries whose text is not exactly one JSON object, text unchanged."""
    return _parsed(msgs).where(~F.col("is_object")).select("msg_id", "arrival_ts", "value")


EVENT_ORDER = ("ts", "msg_id")
ARRIVAL_ORDER = ("msg_id",)


def first_visit_dates(logs: DataFrame, order: tuple[str, ...] = EVENT_ORDER) -> DataFrame:
    """Per device, the first-visit date fixed by its first record by ``order``.

    The first record's UTC date when it claims ``is_new = '1'``, otherwise the
    day before.  A partial aggregate per device: a device sending a large
    share of all records costs one row per input split before the shuffle.
    """
    keyed = logs.where(F.col("common.mid").isNotNull() & F.col("ts").isNotNull())
    first = (keyed.groupBy(F.col("common.mid").alias("mid"))
             .agg(F.min(F.struct(*order, F.col("common.is_new").alias("is_new"),
                                 F.to_date("event_time").alias("day"))).alias("f")))
    return first.select(
        "mid",
        F.when(F.col("f.is_new") == "1", F.col("f.day"))
        .otherwise(F.date_sub(F.col("f.day"), 1)).alias("first_visit_date"))


def with_repaired_new_flag(logs: DataFrame, order: tuple[str, ...] = EVENT_ORDER, ways: int = 8,
                           first_visits: DataFrame | None = None) -> DataFrame:
    """Logs with ``common.is_new`` repaired and the sent value kept as ``is_new_sent``.

    A ``'1'`` on any date other than the device's first-visit date becomes
    ``'0'``; nothing becomes ``'1'``.  Records without device or time keep
    the flag as sent.  ``order`` decides which record of a device is its first;
    ``first_visits`` (``mid, first_visit_date``) gives dates that are known already.

    The records of each device are joined in ``ways`` parts, to a copy of its
    date each.  As the copies are shuffled for the join, adaptive execution can
    split the parts of a very busy device further.
    """
    if first_visits is None:
        first_visits = first_visit_dates(logs, order)
    firsts = first_visits.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(ways - 1))))
    part = F.pmod(F.hash("msg_id"), F.lit(ways))
    joined = (logs.join(firsts, (logs["common.mid"] == firsts["mid"]) & (part == firsts["part"]), "left")
              .drop("mid", "part"))
    sent = F.col("common.is_new")
    wrong = ((sent == "1") & F.col("ts").isNotNull() & F.col("first_visit_date").isNotNull()
             & (F.to_date("event_time") != F.col("first_visit_date")))
    repaired = F.when(wrong, F.lit("0")).otherwise(sent)
    return (joined.withColumn("is_new_sent", sent)
            .withColumn("common", F.col("common").withField("is_new", repaired))
            .drop("first_visit_date"))


def repair_new_visitor(logs: DataFrame) -> DataFrame:
    keyed = logs.where(F.col("common.mid").isNotNull() & F.col("ts").isNotNull())
    return (with_repaired_new_flag(keyed)
            .select("msg_id", F.col("common.mid").alias("mid"), "ts", "is_new_sent",
                    F.col("common.is_new").alias("is_new")))


def error_logs(logs: DataFrame) -> DataFrame:
    return logs.where(F.col("err").isNotNull()).select(
        "msg_id", "common", "page", "start", "err", "displays", "actions", "ts")


def start_logs(logs: DataFrame) -> DataFrame:
    return logs.where(F.col("start").isNotNull()).select("msg_id", "common", "start", "ts")


def _non_start(logs: DataFrame) -> DataFrame:
    return logs.where(F.col("start").isNull())


def display_logs(logs: DataFrame) -> DataFrame:
    return (_non_start(logs)
            .select("msg_id", F.posexplode("displays").alias("idx", "display"), "common", "page", "ts")
            .select("msg_id", F.col("idx").cast("int").alias("idx"), "common", "page", "display", "ts"))


def action_logs(logs: DataFrame) -> DataFrame:
    return (_non_start(logs)
            .select("msg_id", F.posexplode("actions").alias("idx", "action"), "common", "page")
            .select("msg_id", F.col("idx").cast("int").alias("idx"), "common", "page", "action"))


def page_logs(logs: DataFrame) -> DataFrame:
    return _non_start(logs).select("msg_id", "common", "page", "ts", "event_time")


_STREAM_ROW = T.StructType([T.StructField("stream", STR), T.StructField("idx", T.IntegerType()),
                           T.StructField("item", STR)])


def split_app_logs(logs: DataFrame) -> DataFrame:
    """All five streams as one long table ``stream, msg_id, idx, ...``.

    One pass over the records: each yields its rows through a single
    ``explode`` of an array built per record, so the split costs no extra scan.
    """
    common, page = F.col("common"), F.col("page")

    def row(stream: str, idx: Column, item: Column) -> Column:
        return F.struct(F.lit(stream).alias("stream"), idx.cast("int").alias("idx"), item.alias("item"))

    err_rows = F.when(F.col("err").isNotNull(), F.array(row("err", F.lit(0), page["item"])))
    start_rows = F.array(row("start", F.lit(0), page["item"]))
    displays = F.transform(F.coalesce(F.col("displays"), F.array().cast(T.ArrayType(STRMAP))),
                           lambda d, i: row("display", i, d["item"]))
    actions = F.transform(F.coalesce(F.col("actions"), F.array().cast(T.ArrayType(STRMAP))),
                          lambda a, i: row("action", i, a["item"]))
    page_rows = F.array(row("page", F.lit(0), page["item"]))
    empty = F.array().cast(T.ArrayType(_STREAM_ROW))
    body = F.when(F.col("start").isNotNull(), start_rows).otherwise(F.concat(displays, actions, page_rows))
    rows = F.concat(F.coalesce(err_rows, empty), body)
    return (logs.select("msg_id", "ts", common["mid"].alias("mid"), common["uid"].alias("uid"),
                        common["is_new"].alias("is_new"), page["page_id"].alias("page_id"),
                        F.explode(rows).alias("r"))
            .select(F.col("r.stream").alias("stream"), "msg_id", F.col("r.idx").alias("idx"),
                    "mid", "uid", "is_new", "page_id", F.col("r.item").alias("item"), "ts"))
