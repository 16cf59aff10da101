"""Inputs beyond ordinary sizes and shapes: odd JSON, long word lists, full filters, late messages."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from builders import env_a, log, ms, topic
from shoplake.operators import changes as ch
from shoplake.operators import logs as lg
from shoplake.operators.bloom import bloom_dedup
from shoplake.sources.topics import APP_LOG_SCHEMA, CHANGE_TOPIC_SCHEMA, read_topic_stream
from shoplake.streaming import jobs

# Deliberately broken and unusual texts, made up for the test.
OBJECTS = ['{"a":1}', '{"a":1}\n', ' {"ts":1} ', '{"err":"boom","ts":1}', '{}']
OTHERS = ['{"a":1} {"b":2}', '{"a":1}}', "{'a':1}", '{"ts":NaN}', '{"a":1},{"b":1}', '[{"a":1}]', "null", "1", "", '{"a":',
          '﻿{"a":1}', '{"a":1} x']


def test_only_whole_json_objects_are_records(spark):
    parsed = lg.parse_app_logs(topic(spark, OBJECTS + OTHERS))
    assert sorted(r.msg_id for r in parsed.select("msg_id").collect()) == [1, 2, 3, 4, 5]
    assert parsed.where("msg_id = 4").first().ts == 1


def test_change_with_an_extra_text_field_is_readable(spark):
    message = env_a("sku_info", "c", {"id": 1}, ts_ms=ms(1))
    message = message[:-1] + ',"data":"extra"}'
    changes = ch.decode_changes(topic(spark, [message]).drop("msg_key"))
    assert [r.after["id"] for r in changes.collect()] == ["1"]


def test_filter_beyond_its_first_capacity(spark):
    df = spark.range(20_000).select(F.col("id").alias("key"), F.col("id").alias("seq"))
    kept = bloom_dedup(df.union(df), ["key"], ["seq"], capacity=500, fp_rate=0.01, partitions=2)
    n, distinct = kept.count(), kept.select("key").distinct().count()
    assert n == distinct and n >= 19_800


def _land(folder, rows, schema_key):
    os.makedirs(folder, exist_ok=True)
    ids, times, values = zip(*rows)
    columns = {"msg_id": pa.array(ids, pa.int64()), "arrival_ts": pa.array(times, pa.timestamp("us", tz="UTC"))}
    if schema_key:
        columns["msg_key"] = pa.array([None] * len(ids), pa.string())
    pq.write_table(pa.table({**columns, "value": pa.array(values, pa.string())}), f"{folder}/{ids[0]:05d}.parquet")
    os.utime(f"{folder}/{ids[0]:05d}.parquet", (1_700_000_000 + ids[0],) * 2)


def test_lagging_messages_are_landed(spark, tmp_path):
    folder, start = str(tmp_path / "topic"), dt.datetime(2026, 3, 2)
    values = [env_a("sku_info", "c", {"id": i}, ts_ms=ms(i)) for i in range(1, 5)]
    _land(folder, [(1, start + dt.timedelta(days=5), values[0])], False)
    _land(folder, [(2, start, values[1]), (3, start, values[0])], False)
    _land(folder, [(4, start + dt.timedelta(days=9), values[2])], False)
    _land(folder, [(5, start + dt.timedelta(days=1), values[3]), (6, start, values[1])], False)
    stream = read_topic_stream(spark, folder, CHANGE_TOPIC_SCHEMA, max_files_per_trigger=1)
    out = str(tmp_path / "out")
    jobs.land_changes_stream(stream, out, str(tmp_path / "cp")).awaitTermination(600)
    assert sorted(r.seq for r in spark.read.parquet(out).select("seq").collect()) == [1, 2, 4, 5]


# In files of three, the page at two seconds to midnight comes after its window has closed.
@pytest.mark.parametrize("per_file, pages", [(3, 5), (100, 6)])
def test_each_device_is_first_once_a_day(spark, tmp_path, per_file, pages):
    jobs.enable_rocksdb_state(spark)
    day, folder = 86_400, str(tmp_path / "topic")
    seconds = [day - 4, day + 1, day - 3, day + 2, day - 2, day + 3, 5 * day]
    rows = [(i + 1, dt.datetime(2026, 3, 3), log("m1" if i < 6 else "end", ms(s), page={"page_id": "home", "during_time": i}))
            for i, s in enumerate(seconds)]
    for at in range(0, len(rows), per_file):
        _land(folder, rows[at:at + per_file], True)
    stream = read_topic_stream(spark, folder, APP_LOG_SCHEMA, max_files_per_trigger=1)
    out = str(tmp_path / "out")
    jobs.traffic_summary_stream(stream, out, str(tmp_path / "cp")).awaitTermination(600)
    visits = spark.read.parquet(out).where("cur_date < '2026-03-05'").agg(F.sum("uv_ct"), F.sum("pv_ct")).first()
    assert tuple(visits) == (2, pages)
