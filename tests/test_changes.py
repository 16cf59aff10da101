from pyspark.sql import functions as F

from builders import change_topic, env_a, env_b, ms, num
from shoplake.operators import changes as ch
from shoplake.operators import trade as td


def test_both_envelopes_decode_to_one_change_shape(spark):
    raw = [
        env_a("order_info", "c", {"id": 1, "order_status": "1001", "total_amount": "59.97"}, ts_ms=ms(1)),
        env_b("payment_info", "update", {"id": 7, "payment_status": "1602", "total_amount": num("10.50")},
              old={"payment_status": "1601"}, ts=ms(2) // 1000),
        env_b("cart_info", "delete", {"id": 3, "sku_num": 2}, ts=ms(3) // 1000),
        env_b("cart_info", "bootstrap-start", None, ts=ms(3) // 1000),
        env_b("cart_info", "bootstrap-insert", {"id": 4, "sku_num": 1}, ts=ms(3) // 1000),
        env_a("base_dic", "r", {"dic_code": "1101", "dic_name": "x"}, ts_ms=ms(0)),
        None,
    ]
    rows = {r.seq: r for r in ch.decode_changes(change_topic(spark, raw)).collect()}
    assert rows[1].op == "insert" and rows[1].after["total_amount"] == "59.97" and rows[1].changed == []
    pay = rows[2]
    assert pay.op == "update"
    assert pay.after["total_amount"] == "10.50"          # number text as written
    assert pay.before["payment_status"] == "1601" and pay.changed == ["payment_status"]
    assert rows[3].op == "delete" and rows[3].after is None and rows[3].before["id"] == "3"
    assert 4 not in rows                                  # bootstrap marker gives no row
    assert rows[5].op == "snapshot"
    assert rows[6].op == "snapshot" and rows[6].server_id == "1"
    assert 7 not in rows


def test_redeliveries_skipped_and_bad_messages_quarantined(spark):
    good = env_a("order_info", "c", {"id": 1}, ts_ms=ms(1))
    # made-up broken messages
    raw = [good, good, '{"before":null', "[]", "﻿" + good, good + " x",
           env_a("order_info", "c", {"id": 2}, ts_ms=None), '{"hello": 1}', None]
    msgs = change_topic(spark, raw)
    decoded = [r.seq for r in ch.decode_changes(msgs).collect()]
    assert decoded == [1]
    bad = {r.msg_id: r.reason for r in ch.change_quarantine(msgs).collect()}
    assert set(bad) == {3, 4, 5, 6, 7, 8}
    assert bad[7] == ch.REASON_NO_TIME and bad[8] == ch.REASON_NO_ENVELOPE


def test_envelope_a_changed_columns(spark):
    raw = [env_a("order_info", "u", {"id": 1, "a": "x", "b": None}, before={"id": 1, "a": "y", "b": None},
                 ts_ms=ms(1))]
    (row,) = ch.decode_changes(change_topic(spark, raw)).collect()
    assert row.changed == ["a"]


def test_latest_row_images_uses_event_time_not_arrival(spark):
    raw = [
        env_a("sku_info", "c", {"id": 1, "sku_name": "new"}, ts_ms=ms(10)),
        env_a("sku_info", "u", {"id": 1, "sku_name": "old"}, before={"id": 1, "sku_name": "x"}, ts_ms=ms(5)),
        env_a("sku_info", "c", {"id": 2, "sku_name": "gone"}, ts_ms=ms(1)),
        env_a("sku_info", "d", None, before={"id": 2, "sku_name": "gone"}, ts_ms=ms(2)),
        env_a("base_dic", "r", {"dic_code": "1201", "dic_name": "good"}, ts_ms=ms(0)),
        env_a("sku_info", "c", {"id": "", "sku_name": "no key"}, ts_ms=ms(0)),
    ]
    rows = {(r.table, r.pk): r.image for r in ch.latest_row_images(ch.decode_changes(change_topic(spark, raw))).collect()}
    assert rows == {("sku_info", "1"): {"id": "1", "sku_name": "new"},
                    ("base_dic", "1201"): {"dic_code": "1201", "dic_name": "good"}}


def test_status_transition_only_when_column_changed(spark):
    raw = [
        env_b("payment_info", "update", {"id": 1, "order_id": 9, "payment_status": "1602"},
              old={"payment_status": "1601"}, ts=100),
        env_b("payment_info", "update", {"id": 1, "order_id": 9, "payment_status": "1602", "subject": "z"},
              old={"subject": "y"}, ts=101),
        env_a("payment_info", "u", {"id": 2, "payment_status": "1602"}, before={"id": 2, "payment_status": "1601"},
              ts_ms=102_000),
        env_a("payment_info", "u", {"id": 2, "payment_status": "1602", "subject": "q"},
              before={"id": 2, "payment_status": "1602", "subject": "p"}, ts_ms=103_000),
    ]
    changes = ch.decode_changes(change_topic(spark, raw))
    hits = sorted(r.seq for r in td.status_updates(changes, "payment_info", "payment_status", "1602",
                                                   from_not_null=True).collect())
    assert hits == [1, 3]


def test_cart_additions_are_inserts_and_increases(spark):
    raw = [
        env_b("cart_info", "insert", {"id": 1, "user_id": 5, "sku_id": 8, "sku_num": 2}, ts=100),
        env_b("cart_info", "update", {"id": 1, "user_id": 5, "sku_id": 8, "sku_num": 5}, old={"sku_num": 2}, ts=101),
        env_b("cart_info", "update", {"id": 1, "user_id": 5, "sku_id": 8, "sku_num": 4}, old={"sku_num": 5}, ts=102),
        env_b("cart_info", "update", {"id": 1, "user_id": 5, "sku_id": 8, "sku_num": 4, "is_ordered": 1},
              old={"is_ordered": 0}, ts=103),
        env_b("cart_info", "delete", {"id": 1, "user_id": 5, "sku_id": 8, "sku_num": 4}, ts=104),
    ]
    adds = td.cart_add_fact(ch.decode_changes(change_topic(spark, raw))).orderBy("seq").collect()
    assert [a.sku_num for a in adds] == [2, 3]
    assert all(a.id == "1" and a.user_id == "5" for a in adds)


def test_cart_state_keeps_latest_non_null_per_column(spark):
    raw = [
        env_b("cart_info", "update", {"id": 1, "sku_name": None, "sku_num": 5}, old={"sku_num": 1}, ts=1_773_000_003),
        env_b("cart_info", "insert", {"id": 1, "sku_name": "x", "sku_num": 1}, ts=1_773_000_001),
        env_b("cart_info", "update", {"id": 1, "sku_name": "y", "sku_num": 2}, old={"sku_num": 1}, ts=1_773_000_002),
    ]
    (row,) = td.cart_state_table(ch.decode_changes(change_topic(spark, raw))).collect()
    assert (row.sku_name, row.sku_num, row.ts_ms) == ("y", 5, 1_773_000_003_000)
    # applying the same rows twice changes nothing
    twice = change_topic(spark, raw + raw)
    again = td.cart_state_table(ch.decode_changes(twice, deduplicate=False)).collect()
    assert [tuple(r) for r in again] == [tuple(row)]


def test_decoded_columns_are_not_reparsed_in_filters(spark):
    raw = [env_a("order_detail", "c", {"id": 1, "order_id": 2}, ts_ms=ms(1))]
    df = td.table_changes(ch.decode_changes(change_topic(spark, raw)), "order_detail").where(
        F.col("after")["id"] == "1")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
