"""Structured Streaming forms of the warehouse jobs.

Each job reads a topic as a stream (``sources.topics.read_topic_stream`` for
a landed folder, ``read_kafka_topic`` for the broker), applies the same
column expressions as the batch operators, and writes with a checkpoint so a
restarted job resumes where it stopped without loss or double counting.

Summaries append each window once, when the watermark closes it.  "First of
the day" flags need per-key state: a ``transformWithStateInPandas``
processor keyed by device or user keeps the last flagged date in RocksDB.
The stateful stage runs with a watermark delay of one window so that Spark
never drops a row the summary could still count; the processor itself drops
rows whose window has already closed (window end at or before the event
time high-water mark), so late rows neither count nor consume a daily
first.  With one message per trigger this is exactly the arrival-order
result of :mod:`shoplake.plans.arrival`; with larger triggers rows of one
micro-batch share the watermark of the batch before, as Spark defines.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from shoplake.functions.jsontext import integer_text, is_json_object, parse_object, quote_decimals
from shoplake.functions.timefmt import tumbling, window_labels
from shoplake.functions.words import segments
from shoplake.operators import changes as ch
from shoplake.operators import logs as lg
from shoplake.operators import trade as td
from shoplake.operators.keywords import search_phrases
from shoplake.streaming.arrival import MARK, open_rows

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def enable_rocksdb_state(spark: SparkSession) -> None:
    """Keyed state lives in RocksDB (spills to local disk, checkpointed remotely)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def parse_log_stream(topic: DataFrame) -> DataFrame:
    """Log records of a topic stream: JSON objects only, typed as in the batch parser."""
    rec = parse_object(quote_decimals(F.col("value")), lg._RAW_LOG_SCHEMA)
    staged = topic.where(F.col("value").isNotNull()).select("msg_id", "arrival_ts", "value", rec.alias("rec"))
    rec = F.col("rec")
    ts = integer_text(rec["ts"])
    return (staged.where(is_json_object(F.col("value"), rec))
            .select("msg_id", "arrival_ts", "value",
                    lg._typed_common(rec["common"]).alias("common"), lg._typed_page(rec["page"]).alias("page"),
                    rec["start"].alias("start"), rec["err"].alias("err"),
                    rec["displays"].alias("displays"), rec["actions"].alias("actions"),
                    ts.alias("ts"), F.timestamp_millis(ts).alias("event_time")))


def page_rows(topic: DataFrame) -> DataFrame:
    """Page views of a log topic stream, as the summaries read them; ``value`` is a digest of the message."""
    common = F.col("common")
    return (parse_log_stream(topic).where(F.col("start").isNull() & F.col("ts").isNotNull())
            .select("msg_id", "arrival_ts", *(common[c].alias(c) for c in ("mid", "uid", "vc", "ch", "ar", "is_new")), "page", "event_time",
                    F.sha2("value", 256).alias("value")))


def _open_pages(source: DataFrame, seconds: int, delay_seconds: int = 0) -> DataFrame:
    """Page rows of a topic, or the landed ones whose window was open when they arrived."""
    return open_rows(source if MARK in source.columns else page_rows(source), "event_time", seconds, delay_seconds)


def first_of_day_processor(window_ms: int, delay_ms: int, order_col: str, time_col: str) -> StatefulProcessor:
    """A processor that, per key, drops rows whose window has closed and flags
    (``is_first`` = 1) the first arrival of each UTC day; ``prev_day`` is the
    key's previously flagged day (for returning-user tests).

    State: the dates flagged for the key that rows can still belong to, and the
    last one flagged, so that rows around midnight in any order flag each day once.  The class
    is local so executors receive it by value and need only pandas.
    """

    class FirstOfDay(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.days = handle.getValueState("flagged_days", T.StructType(
                [T.StructField("last", T.StringType()), T.StructField("days", T.StringType())]))

        def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
            mark = timerValues.getCurrentWatermarkInMs()
            high_water = mark + delay_ms if mark > 0 else None
            last, days = self.days.get() if self.days.exists() else (None, "")
            flagged = set(days.split(",")) if days else set()
            out = []
            for pdf in rows:
                pdf = pdf.sort_values(order_col)
                times = pd.to_datetime(pdf[time_col], utc=True)
                if high_water is not None:
                    ends = (times.astype("int64") // 1_000_000 // window_ms + 1) * window_ms
                    pdf, times = pdf.loc[ends.values > high_water], times.loc[ends.values > high_water]
                flags, prevs = [], []
                for day in times.dt.strftime("%Y-%m-%d"):
                    prevs.append(last)
                    flags.append(0 if day in flagged else 1)
                    if day not in flagged:
                        flagged.add(day)
                        last = day
                out.append(pdf.assign(is_first=pd.Series(flags, index=pdf.index, dtype="int32"),
                                      prev_day=pd.Series(prevs, index=pdf.index, dtype="object")))
            if last is not None:
                if high_water is not None:  # rows of earlier days are dropped above
                    oldest = pd.Timestamp(high_water - window_ms, unit="ms").strftime("%Y-%m-%d")
                    flagged = {day for day in flagged if day >= oldest}
                self.days.update((last, ",".join(sorted(flagged))))
            if out:
                yield pd.concat(out)

        def close(self) -> None:
            pass

    return FirstOfDay()


def _flag_first(df: DataFrame, key: str, window_seconds: int, order_col: str, time_col: str) -> DataFrame:
    """``df`` (watermarked on ``time_col`` with a delay of one window) with ``is_first``."""
    schema = T.StructType(list(df.schema.fields) + [T.StructField("is_first", T.IntegerType()),
                                                    T.StructField("prev_day", T.StringType())])
    return (df.groupBy(key)
            .transformWithStateInPandas(
                first_of_day_processor(window_seconds * 1000, window_seconds * 1000, order_col, time_col),
                schema, "Append", "EventTime", eventTimeColumnName=time_col))


def _write_summary(df: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = (df.writeStream.outputMode("append").format("parquet").partitionBy("cur_date")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def traffic_summary_stream(source: DataFrame, out_dir: str, checkpoint: str, seconds: int = 10,
                           trigger: dict | None = None) -> StreamingQuery:
    """Traffic summary per window and vc, ch, ar, is_new, appended when each window closes.

    The new-visitor flag is the one sent; the repaired flag needs the device's
    first-ever record, which the batch repair job provides.
    """
    pages = _open_pages(source, seconds).where(F.col("mid").isNotNull()).select(
        "msg_id", "mid", "vc", "ch", "ar", "is_new", "page.last_page_id", "page.during_time", "event_time", "value")
    pages = pages.withWatermark("event_time", f"{seconds} seconds").dropDuplicatesWithinWatermark(["value"])
    flagged = _flag_first(pages.drop("value"), "mid", seconds, "msg_id", "event_time")
    agg = (flagged.groupBy(tumbling(F.col("event_time"), seconds).alias("w"), "vc", "ch", "ar", "is_new")
           .agg(F.sum("is_first").cast("bigint").alias("uv_ct"),
                F.count_if(F.col("last_page_id").isNull() | (F.col("last_page_id") == "")).cast("bigint").alias("sv_ct"),
                F.count(F.lit(1)).alias("pv_ct"),
                F.sum(F.coalesce("during_time", F.lit(0))).cast("bigint").alias("dur_sum")))
    out = agg.select(*window_labels(F.col("w")), "vc", "ch", "ar", "is_new", "uv_ct", "sv_ct", "pv_ct", "dur_sum")
    return _write_summary(out, out_dir, checkpoint, trigger)


def login_summary_stream(source: DataFrame, out_dir: str, checkpoint: str, seconds: int = 10,
                         back_days: int = 8, trigger: dict | None = None) -> StreamingQuery:
    """Unique and returning logged-in users per window, decided in arrival order."""
    uid, last = F.col("uid"), F.col("page.last_page_id")
    is_login = uid.isNotNull() & (uid != "") & (last.isNull() | (last == "") | (last == "login"))
    pages = (_open_pages(source, seconds).select("msg_id", "uid", is_login.alias("is_login"), "event_time", "value")
             .withWatermark("event_time", f"{seconds} seconds"))
    # All pages move the watermark: a condition on the event time stays behind it.
    logins = (pages.where(F.when(F.col("event_time").isNotNull(), F.col("is_login"))).drop("is_login")
              .dropDuplicatesWithinWatermark(["value"]))
    kept = _flag_first(logins.drop("value"), "uid", seconds, "msg_id", "event_time").where(F.col("is_first") == 1)
    back = F.when(F.col("prev_day").isNotNull()
                  & (F.datediff(F.to_date("event_time"), F.to_date("prev_day")) >= back_days), 1).otherwise(0)
    agg = (kept.withColumn("back_ct", back)
           .groupBy(tumbling(F.col("event_time"), seconds).alias("w"))
           .agg(F.sum("back_ct").cast("bigint").alias("back_ct"), F.count(F.lit(1)).alias("uu_ct")))
    return _write_summary(agg.select(*window_labels(F.col("w")), "back_ct", "uu_ct"), out_dir, checkpoint, trigger)


def keyword_summary_stream(source: DataFrame, lexicon: list[str], out_dir: str, checkpoint: str,
                           seconds: int = 10, delay_seconds: int = 3, trigger: dict | None = None) -> StreamingQuery:
    """Keyword counts per window; keywords of closed windows are dropped.

    The watermark lies a window behind the delay, since Spark drops rows by their own
    time: a keyword is kept as long as its window may be open.
    """
    pages = _open_pages(source, seconds, delay_seconds)
    pages = pages.withWatermark("event_time", f"{delay_seconds + seconds} seconds").dropDuplicatesWithinWatermark(["value"])
    kws = (search_phrases(pages)
           .select("event_time", F.explode(segments(F.col("page.item"), lexicon)).alias("keyword")))
    agg = (kws.groupBy(tumbling(F.col("event_time"), seconds).alias("w"), "keyword")
           .agg(F.count(F.lit(1)).alias("keyword_count")))
    return _write_summary(agg.select(*window_labels(F.col("w")), "keyword", "keyword_count"),
                          out_dir, checkpoint, trigger)


def cart_rows(topic: DataFrame) -> DataFrame:
    """Cart additions of a change topic stream."""
    return td.cart_add_fact(ch.decode_changes(topic, deduplicate=False, tables=("cart_info",)))


def cart_add_summary_stream(source: DataFrame, out_dir: str, checkpoint: str, seconds: int = 2,
                            trigger: dict | None = None) -> StreamingQuery:
    """Daily first cart-adding users per window, appended as windows close."""
    rows = open_rows(source if MARK in source.columns else cart_rows(source), "ts", seconds)
    adds = (rows.where(F.col("user_id").isNotNull())
            .withWatermark("ts", f"{seconds} seconds"))
    flagged = _flag_first(adds, "user_id", seconds, "seq", "ts")
    agg = (flagged.where(F.col("is_first") == 1)
           .groupBy(tumbling(F.col("ts"), seconds).alias("w"))
           .agg(F.count(F.lit(1)).alias("cart_add_uu_ct")))
    return _write_summary(agg.select(*window_labels(F.col("w")), "cart_add_uu_ct"), out_dir, checkpoint, trigger)


def first_copies(topic: DataFrame, redelivery_window: str) -> DataFrame:
    """A topic without null values and redelivered copies (same text).

    Copies are skipped across micro-batches while they are read within
    ``redelivery_window`` of the first.  That time is the job's own clock, so a first
    delivery is kept however late it arrives.
    """
    return (topic.where(F.col("value").isNotNull())
            .withColumns({"read_at": F.current_timestamp(), "digest": F.sha2("value", 256)})
            .withWatermark("read_at", redelivery_window)
            .dropDuplicatesWithinWatermark(["digest"]).drop("read_at", "digest"))


def land_changes_stream(topic: DataFrame, out_dir: str, checkpoint: str, redelivery_window: str = "1 day",
                        trigger: dict | None = None) -> StreamingQuery:
    """Land the change topic as decoded changes partitioned by table.

    Each micro-batch is written under its batch id, so a batch replayed after a
    failure replaces its own output.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = ch.decode_changes(batch, deduplicate=True)
        (decoded.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", "table").parquet(out_dir))

    writer = first_copies(topic, redelivery_window).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def quarantine_stream(topic: DataFrame, out_dir: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Every change message that cannot be decoded, text unchanged (each copy listed)."""
    bad = ch.change_quarantine(topic)
    writer = (bad.writeStream.outputMode("append").format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
