import datetime as dt

from pyspark.sql import functions as F

from builders import log, ms, topic
from shoplake.operators import arrival as ar
from shoplake.operators import logs as lg
from shoplake.operators import traffic as tr

DAY = 86_400


def _logs(spark, values):
    return lg.parse_app_logs(topic(spark, values))


def test_clean_dirty_and_skipped_add_up(spark):
    good = log("m1", ms(1), page={"page_id": "home"})
    # made-up junk deliveries
    values = [good, good, '{"common":', "[]", "null", "heartbeat", "", "﻿" + good, good + "x", None,
              log("m2", ms(2), page={"page_id": "home", "during_time": 12.5})]
    msgs = topic(spark, values)
    clean = {r.msg_id for r in lg.parse_app_logs(msgs).collect()}
    dirty = {r.msg_id: r.value for r in lg.dirty_app_logs(msgs).collect()}
    assert clean == {1, 11}
    assert set(dirty) == {3, 4, 5, 6, 7, 8, 9}
    assert dirty[8] == "﻿" + good            # text kept byte for byte
    assert len(clean) + len(dirty) + 2 == len(values)
    row = lg.parse_app_logs(msgs).where("msg_id = 11").first()
    assert row.page.during_time is None and row.ts == ms(2)


def test_split_streams(spark):
    values = [
        log("m1", ms(1), page={"page_id": "home", "item": "p"}, err={"error_code": "1"},
            displays=[{"item": "a"}, {"item": "b"}], actions=[{"item": "c", "ts": "5"}]),
        log("m1", ms(2), start={"entry": "icon"}, err={"error_code": "2"}, displays=[{"item": "z"}]),
    ]
    logs = lg.with_repaired_new_flag(_logs(spark, values))
    counts = {r.stream: r["count"] for r in lg.split_app_logs(logs).groupBy("stream").count().collect()}
    assert counts == {"err": 2, "display": 2, "action": 1, "page": 1, "start": 1}
    assert lg.error_logs(logs).count() == 2 and lg.start_logs(logs).count() == 1
    assert [r.idx for r in lg.display_logs(logs).orderBy("idx").collect()] == [0, 1]
    assert lg.action_logs(logs).first().action["ts"] == "5"
    assert lg.page_logs(logs).count() == 1


def test_new_visitor_repair(spark):
    day1, day2 = 0, DAY
    values = [
        log("A", ms(day1 + 10), page={"page_id": "home"}, is_new="1"),
        log("A", ms(day1 + 20), page={"page_id": "home"}, is_new="1"),
        log("A", ms(day2 + 10), page={"page_id": "home"}, is_new="1"),
        log("B", ms(day1 + 10), page={"page_id": "home"}, is_new="0"),
        log("B", ms(day1 + 20), page={"page_id": "home"}, is_new="1"),
    ]
    got = {r.msg_id: r.is_new for r in lg.repair_new_visitor(_logs(spark, values)).collect()}
    assert got == {1: "1", 2: "1", 3: "0", 4: "0", 5: "0"}


def test_traffic_summary_windows(spark):
    values = [
        log("m1", ms(1), page={"page_id": "home", "during_time": 100}),
        log("m1", ms(9), page={"page_id": "good_list", "last_page_id": "home", "during_time": 200}),
        log("m1", ms(10), page={"page_id": "good_list", "last_page_id": "home", "during_time": 300}),
    ]
    pages = lg.page_logs(lg.with_repaired_new_flag(_logs(spark, values)))
    rows = tr.traffic_window_summary(tr.flag_daily_first_visits(pages)).orderBy("stt").collect()
    assert [(r.uv_ct, r.sv_ct, r.pv_ct, r.dur_sum) for r in rows] == [(1, 1, 2, 300), (0, 0, 1, 300)]
    assert rows[0].stt == "2026-03-02 00:00:00" and rows[0].edt == "2026-03-02 00:00:10"
    assert rows[0].cur_date == "2026-03-02"


def test_daily_uv_law(spark):
    values = [log(f"m{i % 3}", ms(i * 7000), page={"page_id": "home"}) for i in range(40)]
    pages = lg.page_logs(_logs(spark, values))
    flagged = tr.flag_daily_first_visits(pages)
    per_day = flagged.groupBy("visit_date").agg(F.sum("is_daily_first").alias("uv"),
                                                F.countDistinct("mid").alias("mids")).collect()
    assert all(r.uv == r.mids for r in per_day)


def test_home_detail_only_repeats_give_no_row(spark):
    values = [
        log("m1", ms(1), page={"page_id": "home"}),
        log("m1", ms(2), page={"page_id": "good_detail"}),
        log("m1", ms(11), page={"page_id": "home"}),
    ]
    rows = tr.home_detail_window_summary(lg.page_logs(_logs(spark, values))).collect()
    assert [(r.home_uv_ct, r.good_detail_uv_ct) for r in rows] == [(1, 1)]


def test_returning_users(spark):
    jan = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    days = [0, 0, 7, 15]
    values = [log("m1", ms(d * DAY + 60, jan), uid="u1", page={"page_id": "home"}) for d in days]
    rows = tr.returning_user_logins(lg.page_logs(_logs(spark, values))).orderBy("login_date").collect()
    assert [r.back_ct for r in rows] == [0, 0, 1]


def test_prior_max_across_ranges(spark):
    import random
    rnd = random.Random(7)
    vals = [(i, rnd.randint(0, 1000) if i % 5 else None) for i in range(1, 300)]
    df = spark.createDataFrame(vals, "k bigint, v int")
    got = {r.k: r.pm for r in ar.prior_max(df, "k", "v", "pm", range_size=17).collect()}
    best = None
    for k, v in vals:
        assert got[k] == best
        if v is not None:
            best = v if best is None else max(best, v)


def test_late_rows_dropped_in_arrival_order(spark):
    values = [
        log("m1", ms(25), page={"page_id": "home"}),
        log("m2", ms(5), page={"page_id": "home"}),       # window [0,10) closed by 25 s: late
        log("m2", ms(21), page={"page_id": "home"}),      # window [20,30) still open
        log("m1", ms(100), page={"page_id": "home"}),
    ]
    pages = lg.page_logs(lg.with_repaired_new_flag(_logs(spark, values)))
    rows = {r.stt[-8:]: r.pv_ct for r in ar.traffic_summary_in_arrival_order(pages).collect()}
    assert rows == {"00:00:20": 2, "00:01:40": 1}


def test_log_maps_keep_number_text(spark):
    import json
    # made-up launch record with decimal values written with trailing zeros
    rec = json.loads(log("m1", ms(1), start={"entry": "icon"}))
    text = json.dumps(rec)[:-1] + ', "err": {"code": 1.50, "msg": "x\\":2.50"}, "page": {"during_time": 12.5}}'
    row = lg.parse_app_logs(topic(spark, [text])).first()
    assert row.err == {"code": "1.50", "msg": 'x":2.50'}
    assert row.page.during_time is None


def test_branches_of_a_plan_share_one_parse(spark):
    logs = lg.parse_app_logs(topic(spark, [log("m1", ms(1), page={"page_id": "home"}), log("m2", ms(2), start={"entry": "icon"})]), share=True, whole=True)
    rows = lg.split_app_logs(lg.with_repaired_new_flag(logs, lg.ARRIVAL_ORDER))
    assert sorted(r.stream for r in rows.collect()) == ["page", "start"]
    final_plan = rows._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final_plan.count("lengthOfJsonArray") == 1
