"""User profiles as a stream: cumulative activity that goes on from where an earlier run or a batch result ended.

Each user's views are first summed by window, partly before they are shuffled, so a user with
a large share of all views (all anonymous visitors are one) is a single row for each window.  A
processor then adds the windows up in a map of totals for each user.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from shoplake.functions.timefmt import DATETIME_FMT
from shoplake.operators.profiles import EVENT_FIELDS, PROFILE_FIELDS, device_search_events
from shoplake.streaming.arrival import MARK
from shoplake.streaming.jobs import parse_log_stream

_SETS = ", ".join(f"{field} array<string>" for field in PROFILE_FIELDS)


def profile_rows(topic: DataFrame) -> DataFrame:
    """Profile records of a log topic stream; equal records share a ``version``.

    Land them with :func:`shoplake.streaming.arrival.land_in_order` (``copies="version"``), which leaves repeats out.
    """
    pages = parse_log_stream(topic).where(F.col("start").isNull())
    return device_search_events(pages, keep_arrival=True).withColumn(
        "version", F.xxhash64(*(F.struct(F.col(c).isNull(), c) for c in EVENT_FIELDS)))


def profile_totals(records: DataFrame, *by: object) -> DataFrame:
    """``pv`` and the distinct values of each profile field by user: what a stream can start from."""
    def values(field: str):
        return F.collect_set(F.when(F.col(field) != "", F.col(field))).alias(field)

    return records.groupBy("uid", *by).agg(F.count(F.lit(1)).alias("pv"), *(values(field) for field in PROFILE_FIELDS))


def _totals_processor() -> StatefulProcessor:
    """Adds each user's windows up in their order.  The class is local so that executors
    receive it by value and need only pandas."""
    fields = list(PROFILE_FIELDS)

    class Totals(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.views = handle.getValueState("views", "pv long")
            self.values = handle.getMapState("values", "field string, value string", "seen boolean")

        def _add(self, row, known: dict[str, set]) -> None:
            for field in fields:
                for value in getattr(row, field):
                    if value not in known[field]:
                        known[field].add(value)
                        self.values.updateValue((field, value), (True,))

        def _known(self) -> dict[str, set]:
            known = {field: set() for field in fields}
            if self.values.exists():
                for field, value in self.values.keys():
                    known[field].add(value)
            return known

        def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
            row = next(initialState.itertuples())
            self._add(row, self._known())
            self.views.update((int(row.pv),))

        def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
            known = self._known()
            pv = self.views.get()[0] if self.views.exists() else 0
            snapshots = []
            for row in pd.concat(list(rows)).sort_values("start").itertuples():  # one row for each closed window
                pv += int(row.pv)
                self._add(row, known)
                snapshots.append((key[0], row.start, row.end, pv, *(sorted(known[field]) for field in fields)))
            self.views.update((pv,))
            yield pd.DataFrame(snapshots, columns=["uid", "start", "end", "pv", *fields])

        def close(self) -> None:
            pass

    return Totals()


def profile_snapshot_stream(records: DataFrame, out_dir: str, checkpoint: str, minutes: int = 2, start: DataFrame | None = None,
                            trigger: dict | None = None) -> StreamingQuery:
    """The cumulative profile of each user after every window of arrival time in which the user was active.

    ``records`` are landed rows of :func:`profile_rows`; each window is appended once, when it has closed.
    ``start`` has :func:`profile_totals` of earlier records; it counts in the first run of a checkpoint only.
    """
    rows = records.drop(MARK).withWatermark("arrival_ts", "1 second")
    windows = profile_totals(rows, F.window("arrival_ts", f"{minutes} minutes").alias("w")).select(
        "uid", F.col("w.start").alias("start"), F.col("w.end").alias("end"), "pv", *PROFILE_FIELDS)
    totals = windows.groupBy("uid").transformWithStateInPandas(
        _totals_processor(), f"uid string, start timestamp, end timestamp, pv long, {_SETS}", "Append", "None",
        initialState=start.groupBy("uid") if start is not None else None)

    def joined(field: str):
        none = "" if field == "search_item" else None
        return F.when(F.size(field) > 0, F.array_join(F.array_sort(field), ",")).otherwise(F.lit(none)).alias(field)

    snapshots = totals.select("uid", F.date_format("start", DATETIME_FMT).alias("stt"), F.date_format("end", DATETIME_FMT).alias("edt"),
                              "pv", *(joined(field) for field in PROFILE_FIELDS))
    return (snapshots.writeStream.outputMode("append").format("parquet").option("path", out_dir)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
