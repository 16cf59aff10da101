from decimal import Decimal

from builders import change_topic, env_a, env_b, ms
from shoplake.operators import changes as ch
from shoplake.operators import trade as td

DIC = [env_a("base_dic", "r", {"dic_code": c, "dic_name": n}, ts_ms=ms(0))
       for c, n in [("1101", "alipay"), ("1201", "good")]]


def _changes(spark, raw):
    return ch.decode_changes(change_topic(spark, DIC + raw))


def _order(oid, t, user=3, province=4):
    return env_a("order_info", "c", {"id": oid, "user_id": user, "province_id": province,
                                     "order_status": "1001", "original_total_amount": "59.97"}, ts_ms=t)


def _detail(did, oid, t, price="19.99", num=3, total="59.97"):
    return env_a("order_detail", "c", {"id": did, "order_id": oid, "sku_id": 1, "sku_name": "s",
                                       "order_price": price, "sku_num": num, "split_total_amount": total,
                                       "split_activity_amount": None, "split_coupon_amount": None,
                                       "create_time": t}, ts_ms=t)


def test_order_detail_fact(spark):
    raw = [_order(10, ms(0)), _detail(100, 10, ms(1)), _detail(101, 99, ms(1))]
    rows = td.order_detail_fact(_changes(spark, raw)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.id == "100" and r.split_original_amount == Decimal("59.9700")
    assert r.activity_id is None and r.coupon_id is None and r.user_id == "3" and r.date_id == "2026-03-02"


def test_partners_highest_seq_and_stream_bound(spark):
    raw = [_order(10, ms(0)), _detail(100, 10, ms(1)),
           env_a("order_detail_activity", "c", {"id": 1, "order_detail_id": 100, "activity_id": "a1"}, ts_ms=ms(2)),
           env_a("order_detail_activity", "c", {"id": 2, "order_detail_id": 100, "activity_id": "a2"}, ts_ms=ms(30)),
           _order(11, ms(0)), _detail(200, 11, ms(20))]
    changes = _changes(spark, raw)
    batch = {r.id: r.activity_id for r in td.order_detail_fact(changes).collect()}
    assert batch == {"100": "a2", "200": None}
    stream = {r.id: r.activity_id for r in td.order_detail_fact(changes, within_seconds=10).collect()}
    assert stream == {"100": "a1"}


def test_cancellation_only_from_unpaid(spark):
    raw = [_order(10, ms(0)), _detail(100, 10, ms(1)), _order(11, ms(0)), _detail(110, 11, ms(1)),
           env_a("order_info", "u", {"id": 10, "order_status": "1003", "operate_time": ms(50)},
                 before={"id": 10, "order_status": "1001", "operate_time": None}, ts_ms=ms(50)),
           env_a("order_info", "u", {"id": 11, "order_status": "1003", "operate_time": ms(60)},
                 before={"id": 11, "order_status": "1002", "operate_time": None}, ts_ms=ms(60))]
    changes = _changes(spark, raw)
    rows = td.order_cancel_fact(changes, td.order_detail_fact(changes)).collect()
    assert [r.id for r in rows] == ["100"]


def test_payment_window_bounds(spark):
    raw = []
    for i, offset in enumerate([-1801, -1800, 5, 6]):
        oid = 20 + i
        raw += [_order(oid, ms(offset)), _detail(300 + i, oid, ms(offset)),
                env_b("payment_info", "update", {"id": oid, "order_id": oid, "payment_type": "1101",
                                                 "payment_status": "1602", "callback_time": "2026-03-02 00:00:00"},
                      old={"payment_status": "1601"}, ts=ms(0) // 1000)]
    changes = _changes(spark, raw)
    rows = td.payment_success_fact(changes, td.order_detail_fact(changes)).collect()
    assert sorted(r.order_detail_id for r in rows) == ["301", "302"]
    assert all(r.payment_type_name == "alipay" for r in rows)


def test_comment_fact_needs_known_appraisal(spark):
    raw = [env_a("comment_info", "c", {"id": 1, "user_id": 2, "sku_id": 3, "appraise": "1201",
                                       "comment_txt": "  ok  "}, ts_ms=ms(1)),
           env_a("comment_info", "c", {"id": 2, "user_id": 2, "sku_id": 3, "appraise": "1299"}, ts_ms=ms(1)),
           env_a("comment_info", "c", {"id": 3, "user_id": 2, "sku_id": 3, "appraise": None}, ts_ms=ms(1))]
    rows = td.comment_fact(_changes(spark, raw)).collect()
    assert [(r.id, r.appraise_name, r.comment_txt) for r in rows] == [("1", "good", "  ok  ")]


def _revision(did, t, total, op="c", seq_before=None):
    after = {"id": did, "order_id": 1, "sku_id": 1, "split_total_amount": total}
    if op == "c":
        return env_a("order_detail", "c", after, ts_ms=t)
    return env_a("order_detail", "u", after, before=dict(after, split_total_amount=seq_before), ts_ms=t)
