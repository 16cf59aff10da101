"""Streaming jobs replayed one message per trigger equal the arrival-order batch result."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from builders import log, ms, topic
from shoplake.operators import arrival as ar
from shoplake.operators import logs as lg
from shoplake.sources.topics import APP_LOG_SCHEMA, read_topic_stream
from shoplake.streaming import jobs


def _land_one_per_file(values, folder):
    os.makedirs(folder)
    base = 1_700_000_000
    for i, v in enumerate(values):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        table = pa.table({"msg_id": pa.array([i + 1], pa.int64()),
                          "arrival_ts": pa.array([dt.datetime(2026, 3, 2) + dt.timedelta(seconds=i)],
                                                 pa.timestamp("us", tz="UTC")),
                          "msg_key": pa.array([None], pa.string()), "value": pa.array([v], pa.string())})
        pq.write_table(table, path)
        os.utime(path, (base + i, base + i))


def test_traffic_stream_matches_arrival_order_replay(spark, tmp_path):
    jobs.enable_rocksdb_state(spark)
    values = [
        log("m1", ms(25), page={"page_id": "home", "during_time": 5}),
        log("m2", ms(5), page={"page_id": "home"}),                              # late
        log("m2", ms(21), page={"page_id": "good_list", "last_page_id": "home"}),
        log("m1", ms(27), page={"page_id": "home"}),
        log("m1", ms(27), page={"page_id": "home"}),                             # same text: redelivery
        log("m3", ms(86_400 + 3), page={"page_id": "home"}),
        log("m1", ms(86_400 + 4), page={"page_id": "home"}),
        log("zz", ms(10 * 86_400), page={"page_id": "home"}),                     # closes every window
    ]
    src = str(tmp_path / "topic")
    _land_one_per_file(values, src)
    stream = read_topic_stream(spark, src, APP_LOG_SCHEMA, max_files_per_trigger=1)
    out = str(tmp_path / "out")
    query = jobs.traffic_summary_stream(stream, out, str(tmp_path / "cp"))
    query.awaitTermination(600)
    got = {(r.stt, r.vc, r.ch, r.ar, r.is_new): (r.uv_ct, r.sv_ct, r.pv_ct, r.dur_sum)
           for r in spark.read.parquet(out).collect()}
    pages = lg.page_logs(lg.parse_app_logs(topic(spark, values)))
    want = {(r.stt, r.vc, r.ch, r.ar, r.is_new): (r.uv_ct, r.sv_ct, r.pv_ct, r.dur_sum)
            for r in ar.traffic_summary_in_arrival_order(pages).collect()}
    last = max(want)
    want.pop(last)
    assert got == want


def test_login_stream_matches_arrival_order_replay(spark, tmp_path):
    jobs.enable_rocksdb_state(spark)
    day = 86_400
    values = [
        log("m1", ms(5), uid="u1", page={"page_id": "home"}),
        log("m1", ms(6), uid="u1", page={"page_id": "home", "last_page_id": "login"}),
        log("m2", ms(8 * day + 5), uid="u1", page={"page_id": "home"}),           # returning after 8 days
        log("m2", ms(8 * day + 1), uid="u2", page={"page_id": "home"}),           # earlier time, but its window is still open
        log("m3", ms(3), uid="u3", page={"page_id": "home"}),                     # late: window closed
        log("m2", ms(9 * day), uid="u2", page={"page_id": "home", "last_page_id": "cart"}),
        log("zz", ms(30 * day), uid="zz", page={"page_id": "home"}),
    ]
    src = str(tmp_path / "topic")
    _land_one_per_file(values, src)
    stream = read_topic_stream(spark, src, APP_LOG_SCHEMA, max_files_per_trigger=1)
    out = str(tmp_path / "out")
    jobs.login_summary_stream(stream, out, str(tmp_path / "cp")).awaitTermination(600)
    got = {r.stt: (r.back_ct, r.uu_ct) for r in spark.read.parquet(out).collect()}
    pages = lg.page_logs(lg.parse_app_logs(topic(spark, values)))
    want = {r.stt: (r.back_ct, r.uu_ct) for r in ar.login_summary_in_arrival_order(pages).collect()}
    want.pop(max(want))
    assert got == want
    assert sum(b for b, _ in got.values()) == 1


def test_change_landing_stream_writes_changes_and_quarantine(spark, tmp_path):
    from builders import env_a, env_b
    from shoplake.sources.topics import CHANGE_TOPIC_SCHEMA
    good = env_a("sku_info", "c", {"id": 1, "price": "9.90"}, ts_ms=ms(1))
    values = [good, env_b("cart_info", "insert", {"id": 2, "sku_num": 1}, ts=ms(2) // 1000),
              '{"before":null', good, '{"before":null']   # broken text and redeliveries (made up)
    folder = str(tmp_path / "topic")
    os.makedirs(folder)
    for i, v in enumerate(values):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(pa.table({"msg_id": pa.array([i + 1], pa.int64()),
                                 "arrival_ts": pa.array([dt.datetime(2026, 3, 2)], pa.timestamp("us", tz="UTC")),
                                 "value": pa.array([v], pa.string())}), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    def stream():
        return read_topic_stream(spark, folder, CHANGE_TOPIC_SCHEMA, max_files_per_trigger=1)

    out, bad = str(tmp_path / "changes"), str(tmp_path / "quarantine")
    jobs.land_changes_stream(stream(), out, str(tmp_path / "cp1")).awaitTermination(600)
    jobs.quarantine_stream(stream(), bad, str(tmp_path / "cp2")).awaitTermination(600)
    landed = spark.read.parquet(out)
    assert sorted(r.table for r in landed.collect()) == ["cart_info", "sku_info"]   # copy in a later batch skipped
    assert landed.where("table = 'sku_info'").first().after["price"] == "9.90"
    assert sorted(r.msg_id for r in spark.read.parquet(bad).collect()) == [3, 5]
