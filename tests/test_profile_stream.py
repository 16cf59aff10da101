"""Streamed user profiles equal the arrival-order plan, go on after a restart and start from a batch result."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import log, ms
from shoplake.operators import logs as lg
from shoplake.operators import profiles as pf
from shoplake.sources import topics
from shoplake.streaming import arrival, profiles

pytestmark = pytest.mark.usefixtures("small_state")


def _view(at, uid, **more):
    item = more.pop("item", None)
    return log("m", ms(at), uid=uid, page={"page_id": "good_list", "item_type": "keyword" if item else None, "item": item}, **more)


# (arrival second, made-up record)
VIEWS = [(1, _view(1, "a", item="tv")), (2, _view(2, None, ba="x")), (3, _view(1, "a", item="tv")), (100, _view(50, "a", os="Android 11")),
         (119, _view(119, "", ba="y")), (130, _view(2, None, ba="x")), (131, _view(131, None, item="pen")), (250, _view(250, "a", ch="")),
         (251, _view(251, "b", os=None)), (500, _view(400, "a", item="cup")), (501, _view(501, None, ba="z")), (9000, _view(9000, "zz"))]


def _rows(df):
    return sorted(df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).toPandas().iloc[:, 0])


def _messages(spark):
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, start + dt.timedelta(seconds=at), None, text) for i, (at, text) in enumerate(VIEWS)],
                                 topics.APP_LOG_SCHEMA)


def _want(messages):
    pages = lg.parse_app_logs(messages).where(F.col("start").isNull())
    records = pf.dedup_profile_records(pf.device_search_events(pages, keep_arrival=True))
    profile = pf.running_user_profile(records, ["msg_id"], F.lit(0))
    return pf.user_profile_snapshots(profile, 2, "arrival_ts", ["msg_id"]).where("uid != 'zz'")


def _run(spark, messages, base, cuts, start=None):
    for low, high in zip(cuts, cuts[1:]):
        messages.where((F.col("msg_id") >= low) & (F.col("msg_id") < high)).coalesce(1).write.mode("append").parquet(f"{base}/topic")
        rows = profiles.profile_rows(topics.read_topic_stream(spark, f"{base}/topic", topics.APP_LOG_SCHEMA))
        arrival.land_in_order(rows, "msg_id", "arrival_ts", f"{base}/landed", f"{base}/landing", copies="version").awaitTermination()
        profiles.profile_snapshot_stream(arrival.read_in_order(spark, f"{base}/landed", rows.schema), f"{base}/out", f"{base}/checkpoint",
                                         start=start).awaitTermination()
    return spark.read.parquet(f"{base}/out")


@pytest.mark.parametrize("cuts", [[0, 99], [0, 3, 6, 99]])
def test_snapshots_equal_the_arrival_order_plan(spark, tmp_path, cuts):
    messages = _messages(spark)
    want = _want(messages)
    assert _rows(_run(spark, messages, tmp_path, cuts).select(want.columns)) == _rows(want) != []


def test_counts_go_on_from_a_batch_result(spark, tmp_path):
    messages = _messages(spark)
    earlier = pf.device_search_events(lg.parse_app_logs(messages.where("msg_id < 7")).where(F.col("start").isNull()))
    start = profiles.profile_totals(pf.dedup_profile_records(earlier))
    want = _want(messages).where("stt >= '2026-03-02 00:04:00'")
    assert _rows(_run(spark, messages, tmp_path, [7, 10, 99], start).select(want.columns)) == _rows(want) != []
