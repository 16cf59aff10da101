"""Time expressions: event times, window labels and date-time text.

The warehouse works in UTC wall time (the session time zone is set to UTC
by :mod:`shoplake.session`), so every ``date_format`` below is a UTC label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_FMT = "yyyy-MM-dd HH:mm:ss"
DATE_FMT = "yyyy-MM-dd"
DAY_PARTITION_FMT = "yyyyMMdd"


def epoch_ms(ts: Column) -> Column:
    """Milliseconds since the epoch of a timestamp."""
    return F.unix_millis(ts)


def datetime_from_text(text: Column) -> Column:
    """A change-image date-time: epoch-millisecond digits or ``yyyy-MM-dd HH:mm:ss`` text."""
    digits = text.rlike(r"^-?[0-9]+$")
    return (F.when(digits, F.timestamp_millis(text.try_cast("bigint")))
            .otherwise(F.try_to_timestamp(text, F.lit(DATETIME_FMT))))


def window_labels(window: Column) -> list[Column]:
    """``stt``, ``edt`` and ``cur_date`` of a ``window`` struct."""
    return [
        F.date_format(window["start"], DATETIME_FMT).alias("stt"),
        F.date_format(window["end"], DATETIME_FMT).alias("edt"),
        F.date_format(window["start"], DATE_FMT).alias("cur_date"),
    ]


def tumbling(ts: Column, seconds: int) -> Column:
    """Epoch-aligned tumbling window ``[start, start + seconds)``."""
    return F.window(ts, f"{seconds} seconds")


def window_end(ts: Column, seconds: int) -> Column:
    """End of the epoch-aligned window holding ``ts``, as a timestamp."""
    micros = F.unix_micros(ts)
    size = seconds * 1_000_000
    start = micros - F.pmod(micros, F.lit(size))
    return F.timestamp_micros(start + size)
