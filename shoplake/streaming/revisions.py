"""Order summaries over revised order lines, as streams with keyed state and timers.

An order line is corrected up to a few times, seconds after its insert.  The SKU summary
waits until a line has settled: a processor keeps each line in a hold that a timer ends.  The
province summary counts a line at once and takes its old amount back when it is revised: a
processor remembers each line's last amount until a timer forgets it.

Both decide by the columns of the messages alone, in the order of ``seq``, so the result does not
depend on how the topic is cut into batches.  State holds lines of the last minutes or hours only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from shoplake.functions.timefmt import tumbling
from shoplake.operators import changes as ch
from shoplake.operators.trade import MONEY, after, latest_inserts
from shoplake.operators.trade_arrival import line_revisions
from shoplake.operators.trade_summaries import province_order_window_summary, sku_order_window_summary
from shoplake.sources.sinks import write_partitions
from shoplake.streaming.arrival import open_rows

AMOUNTS = ["split_original_amount", "split_activity_amount", "split_coupon_amount", "split_total_amount"]
REDELIVERY_SECONDS = 3600  # a revision that is sent again within this time of its line's last one is skipped


def revision_rows(topic: DataFrame) -> DataFrame:
    """Order line revisions of a change topic stream, with a ``version`` that copies of a revision share."""
    revisions = line_revisions(ch.decode_changes(topic, deduplicate=False, tables=("order_detail",)))
    return revisions.withColumn("version", F.xxhash64("event_time", "order_id", "sku_id", *AMOUNTS))


def hold_processor(hold_seconds: int, remember_seconds: int) -> StatefulProcessor:
    """Gives each line's newest revision when its hold has ended, at ``settled_at``.

    The first revision outside a hold opens one; ``held`` is the newest so far.  The versions
    seen are kept for ``remember_seconds`` of arrival time after the last one.  The class is local so
    that executors receive it by value and need only pandas.
    """

    class Hold(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.handle = handle
            self.held = handle.getValueState("held", "start long, time long, seq long, sku_id string, amounts array<string>")
            self.seen = handle.getValueState("seen", "last long, versions array<long>")

        def _settled(self, key, held) -> pd.DataFrame:
            start, _, _, sku_id, amounts = held
            return pd.DataFrame({"id": [key[0]], "sku_id": [sku_id], "amounts": [list(amounts)],
                                 "settled_at": [pd.Timestamp(start + hold_seconds * 1_000_000, unit="us")]})

        def _set_timer(self, micros: int) -> None:
            # One millisecond early: a row that is given out must be newer than the last batch's watermark.
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)
            self.handle.registerTimer(micros // 1000 - 1)

        def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
            revisions = pd.concat(list(rows)).sort_values("seq")  # a few corrections of one line
            held = self.held.get() if self.held.exists() else None
            last, versions = self.seen.get() if self.seen.exists() else (0, [])
            versions, settled = list(versions), []
            for row in revisions.itertuples():
                if row.version in versions:
                    continue
                versions.append(row.version)
                last = max(last, row.arrival)
                if held is not None and row.arrival > held[0] + hold_seconds * 1_000_000:
                    settled.append(self._settled(key, held))
                    held = None
                if held is None or (row.time, row.seq) > (held[1], held[2]):
                    held = (row.arrival if held is None else held[0], row.time, row.seq, row.sku_id, list(row.amounts))
            if held is not None:
                self.held.update(held)
                self._set_timer(held[0] + hold_seconds * 1_000_000)
            self.seen.update((last, versions))
            yield from settled

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
            if self.held.exists():
                yield self._settled(key, self.held.get())
                self.held.clear()
                self._set_timer(self.seen.get()[0] + remember_seconds * 1_000_000)
            else:
                self.seen.clear()

        def close(self) -> None:
            pass

    return Hold()


def settled_lines(revisions: DataFrame, hold_seconds: int = 5, remember_seconds: int = REDELIVERY_SECONDS,
                  disorder: str = "1 second") -> DataFrame:
    """``id``, ``sku_id``, the amounts and ``settled_at`` of each line, once for every hold.

    ``disorder`` is how far arrival times may lie behind those of earlier messages; a hold ends that much later.
    """
    rows = revisions.withWatermark("arrival_ts", disorder).select(
        "id", "arrival_ts", "sku_id", "seq", "version", F.unix_micros("arrival_ts").alias("arrival"),
        F.unix_micros("event_time").alias("time"), F.array(*(F.col(c).cast("string") for c in AMOUNTS)).alias("amounts"))
    settled = rows.groupBy("id").transformWithStateInPandas(
        hold_processor(hold_seconds, remember_seconds), "id string, sku_id string, amounts array<string>, settled_at timestamp",
        "Append", "EventTime", eventTimeColumnName="settled_at")
    kinds = {name: revisions.schema[name].dataType for name in AMOUNTS}
    return settled.select("id", "sku_id", "settled_at", *(F.col("amounts")[i].cast(kinds[c]).alias(c) for i, c in enumerate(AMOUNTS)))


def sku_summary_stream(topic: DataFrame, catalogue: DataFrame, out_dir: str, checkpoint: str, seconds: int = 10,
                       hold_seconds: int = 5, trigger: dict | None = None) -> StreamingQuery:
    """Order amounts per SKU and window of settled lines; each window is appended once, when it has closed.

    ``catalogue`` has the changes of the product tables, as a landed table, for the names.
    """
    settled = settled_lines(revision_rows(topic), hold_seconds)
    summary = sku_order_window_summary(settled, catalogue, seconds, "settled_at")
    return (summary.writeStream.outputMode("append").format("parquet").partitionBy("cur_date").option("path", out_dir)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def retraction_processor(retract_seconds: int, remember_seconds: int) -> StatefulProcessor:
    """Gives each revision's amount, less that of the line's revision before if that one arrived
    at most ``retract_seconds`` earlier.

    A line is forgotten ``remember_seconds`` of event time after its last revision, which must be
    longer than event times can run ahead of arrival times.
    """

    class Retraction(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.handle = handle
            self.last = handle.getValueState("last", "arrival long, cents long, versions array<long>")

        def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
            revisions = pd.concat(list(rows)).sort_values("seq")  # a few corrections of one line
            arrival, cents, versions = self.last.get() if self.last.exists() else (None, 0, [])
            versions, kept, signed = list(versions), [], []
            for row in revisions.itertuples():
                kept.append(row.version not in versions)
                if not kept[-1]:
                    continue
                recent = arrival is not None and row.arrival - arrival <= retract_seconds * 1_000_000
                signed.append(row.cents - (cents if recent else 0))
                arrival, cents = row.arrival, row.cents
                versions.append(row.version)
            self.last.update((arrival, cents, versions))
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)
            newest = int(revisions["event_time"].max().timestamp() * 1000)
            self.handle.registerTimer(max(newest, timerValues.getCurrentWatermarkInMs()) + remember_seconds * 1000)
            if signed:
                yield revisions.loc[kept, ["order_id", "event_time"]].assign(cents=signed)

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
            self.last.clear()
            return iter([])

        def close(self) -> None:
            pass

    return Retraction()


def order_amounts(revisions: DataFrame, seconds: int = 4, retract_seconds: int = 10,
                  remember_seconds: int = REDELIVERY_SECONDS) -> DataFrame:
    """``order_id``, ``ts`` and ``split_total_amount`` of each order and closed window, where ``ts`` is the window's start.

    ``revisions`` are landed in order; those of windows that were closed when they arrived don't count.
    """
    rows = open_rows(revisions, "event_time", seconds).withWatermark("event_time", f"{seconds} seconds").select(
        "id", "order_id", "event_time", "seq", "version", F.unix_micros("arrival_ts").alias("arrival"),
        (F.col("split_total_amount") * 100).cast("long").alias("cents"))
    signed = rows.groupBy("id").transformWithStateInPandas(
        retraction_processor(retract_seconds, remember_seconds), "order_id string, event_time timestamp, cents long",
        "Append", "EventTime", eventTimeColumnName="event_time")
    sums = signed.groupBy(tumbling(F.col("event_time"), seconds).alias("w"), "order_id").agg(F.sum("cents").alias("cents"))
    return sums.select("order_id", F.col("w.start").alias("ts"), (F.col("cents").cast("decimal(18,0)") / 100).cast(MONEY).alias("split_total_amount"))


def province_summary_stream(revisions: DataFrame, lookups: Callable[[], DataFrame], out_dir: str, checkpoint: str,
                            seconds: int = 4, trigger: dict | None = None) -> StreamingQuery:
    """Orders and amounts per province and window; each window is written once, when it has closed.

    ``revisions`` are rows of :func:`revision_rows`, landed and read in order.  ``lookups`` gives the changes of
    ``order_info`` and ``base_province`` landed so far; an order must have been landed when its window closes.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changes = lookups()
        orders = latest_inserts(changes, "order_info").select(after("id").alias("order_id"), after("province_id").alias("province_id"))
        summary = province_order_window_summary(batch.join(orders, "order_id"), changes, seconds)
        write_partitions(summary.withColumn("batch_id", F.lit(batch_id)), out_dir, ["cur_date", "batch_id"])

    return (order_amounts(revisions, seconds).writeStream.outputMode("append").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
