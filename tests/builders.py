"""Small builders of topic messages for tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
import json
import re

EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def ms(seconds: float, base: dt.datetime = EPOCH) -> int:
    return int((base.timestamp() + seconds) * 1000)


_RAW = re.compile(r'"@num:([^"]*)@"')


def num(text: str) -> str:
    """An unquoted JSON number written exactly as ``text`` (e.g. ``10.50``)."""
    return f"@num:{text}@"


def _dumps(obj) -> str:
    return _RAW.sub(lambda m: m.group(1), json.dumps(obj, ensure_ascii=False))


def env_a(table: str, op: str, after: dict | None, before: dict | None = None, ts_ms: int | None = None,
          db: str = "retail_oltp", server_id: int = 1) -> str:
    """A change message in envelope A (row images, c/u/d/r, epoch ms)."""
    return _dumps({"before": before, "after": after,
                   "source": {"db": db, "table": table, "server_id": server_id, "snapshot": "false"},
                   "op": op, "ts_ms": ts_ms})


def env_b(table: str, type_: str, data: dict | None, old: dict | None = None, ts: int | None = None,
          db: str = "retail_oltp") -> str:
    """A change message in envelope B (data/old, insert/update/delete, epoch seconds)."""
    msg = {"database": db, "table": table, "type": type_, "ts": ts, "data": data}
    if old is not None:
        msg["old"] = old
    return _dumps(msg)


def log(mid: str | None, ts: int | None, page: dict | None = None, uid: str | None = None,
        is_new: str = "1", start: dict | None = None, err: dict | None = None,
        displays: list | None = None, actions: list | None = None, **common) -> str:
    """An app log record (made up)."""
    rec = {"common": {"mid": mid, "uid": uid, "is_new": is_new, "vc": common.get("vc", "v1"),
                      "ch": common.get("ch", "web"), "ar": common.get("ar", "1"),
                      "os": common.get("os", "iOS 16.1"), "md": common.get("md", "m1"),
                      "ba": common.get("ba", "b1"), "sid": "s1"}}
    if page is not None:
        rec["page"] = page
    if start is not None:
        rec["start"] = start
    if err is not None:
        rec["err"] = err
    if displays is not None:
        rec["displays"] = displays
    if actions is not None:
        rec["actions"] = actions
    if ts is not None:
        rec["ts"] = ts
    return json.dumps(rec, ensure_ascii=False)


def topic(spark, values: list[str | None], arrival_base: dt.datetime = EPOCH):
    """A topic DataFrame: msg_id = position + 1, arrival one second apart."""
    rows = [(i + 1, arrival_base + dt.timedelta(seconds=i), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_id bigint, arrival_ts timestamp, msg_key string, value string")


def change_topic(spark, values: list[str | None], arrival_base: dt.datetime = EPOCH):
    return topic(spark, values, arrival_base).drop("msg_key")
