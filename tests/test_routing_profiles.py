import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from builders import env_a, log, ms, topic
from shoplake.operators import changes as ch
from shoplake.operators import logs as lg
from shoplake.operators import profiles as pf


def _rule(table, sink, cols, key="id", op="r", t=0, before=None):
    after = None if op == "d" else {"source_table": table, "sink_table": sink, "sink_family": "info",
                                    "sink_columns": cols, "sink_row_key": key}
    return env_a("table_process_dim", op, after, before=before, ts_ms=t, db="retail_config")


def _profile_brute(records):
    out, state = {}, {}
    for r in sorted(records, key=lambda r: (r["uid"], r["ts"], r["msg_id"])):
        s = state.setdefault(r["uid"], {"pv": 0, "os": set(), "ch": set(), "md": set(), "ba": set(),
                                        "search_item": set()})
        s["pv"] += 1
        for f in pf.PROFILE_FIELDS:
            if r[f] not in (None, ""):
                s[f].add(r[f])
        joined = {f: (",".join(sorted(s[f])) if s[f] else None) for f in pf.PROFILE_FIELDS}
        joined["search_item"] = joined["search_item"] or ""
        out[r["msg_id"]] = (s["pv"], joined["os"], joined["ch"], joined["md"], joined["ba"], joined["search_item"])
    return out


def test_running_profile_matches_brute_force_across_ranges(spark):
    rnd = random.Random(3)
    records = []
    for i in range(1, 400):
        uid = "-1" if i % 3 else str(i % 7)          # one hot anonymous user
        records.append({"msg_id": i, "uid": uid, "ts": rnd.randint(0, 50_000), "ar": "1",
                        "ba": rnd.choice(["b1", "b2", None]), "ch": rnd.choice(["web", "app", ""]),
                        "md": rnd.choice(["m1", "m2"]), "os": rnd.choice(["iOS", "Android", None]),
                        "vc": "v1", "search_item": rnd.choice([None, None, "手机", "tv,x", "耳机"])})
    df = spark.createDataFrame(records, "msg_id bigint, uid string, ts bigint, ar string, ba string, ch string, "
                                        "md string, os string, vc string, search_item string")
    # ranges of 1000 ms force many ranges per user
    got = pf.running_user_profile(df, range_key=F.floor(F.col("ts") / 1000)).collect()
    got = {r.msg_id: (r.pv, r.os, r.ch, r.md, r.ba, r.search_item) for r in got}
    assert got == _profile_brute(records)


def test_snapshots_are_cumulative(spark):
    values = [log("m1", ms(1), uid="u1", page={"page_id": "home"}),
              log("m1", ms(2), uid="u1", page={"page_id": "home"}, os="Android 11"),
              log("m1", ms(130), uid="u1", page={"page_id": "home"})]
    pages = lg.page_logs(lg.parse_app_logs(topic(spark, values)))
    profile = pf.running_user_profile(pf.dedup_profile_records(pf.device_search_events(pages)))
    snaps = pf.user_profile_snapshots(profile).orderBy("stt").collect()
    assert [(s.pv, s.os) for s in snaps] == [(2, "Android,iOS"), (3, "Android,iOS")]
    scores = pf.device_scores(pf.user_profile_snapshots(profile)).orderBy("stt").first()
    assert scores.judge_os == "Android" and scores.device_18_24 == 0.08


def _lists_built(df):
    """The profile fields whose values the plan collects."""
    return set(re.findall(r"collect_list\(CASE WHEN \(field#\d+ = (\w+)\)", df._jdf.queryExecution().optimizedPlan().toString()))


def test_scores_build_only_the_lists_that_they_read(spark):
    values = [log("m1", ms(1), uid="u1", page={"page_id": "home"})]
    pages = lg.page_logs(lg.parse_app_logs(topic(spark, values)))
    snaps = pf.user_profile_snapshots(pf.running_user_profile(pf.dedup_profile_records(pf.device_search_events(pages))))
    assert _lists_built(snaps) == set(pf.PROFILE_FIELDS)
    assert _lists_built(pf.device_scores(snaps)) == {"os"}
    assert _lists_built(snaps.select("uid", "search_item")) == {"search_item"}


def test_device_and_search_scores(spark):
    df = spark.createDataFrame([("u", "s1", "iOS", "性价比"), ("u", "s2", "Linux", None)],
                               "uid string, stt string, os string, search_category string")
    dev = {r.stt: [r[f"device_{b}"] for b in ["18_24", "25_29", "30_34", "35_39", "40_49", "50"]]
           for r in pf.device_scores(df).collect()}
    assert dev == {"s1": [0.07, 0.06, 0.05, 0.04, 0.03, 0.02], "s2": [None] * 6}
    srch = {r.stt: [r[f"search_{b}"] for b in ["18_24", "25_29", "30_34", "35_39", "40_49", "50"]]
            for r in pf.search_scores(df).collect()}
    assert srch == {"s1": [0.03, 0.06, 0.09, 0.105, 0.12, 0.12], "s2": [0.0] * 6}


def test_classify_search_first_sorted_term_wins(spark):
    hierarchy = spark.createDataFrame([("5", "手机", "x", "数码"), ("9", "手机", "x", "手机"), ("7", "耳机", "y", "家用电器")],
                                      "id string, b3name string, b2name string, b1name string")
    compare = spark.createDataFrame([(1, "手机", "科技与数码"), (2, "手机", "性价比"), (3, "家用电器 ", "性价比")],
                                    "id bigint, category_name string, search_category string")
    snaps = spark.createDataFrame([("u", "s1", "耳机,手机"), ("u", "s2", "tv"), ("u", "s3", "")],
                                  "uid string, stt string, search_item string")
    got = {r.stt: (r.b1_category, r.search_category) for r in pf.classify_search(snaps, hierarchy, compare).collect()}
    assert got == {"s1": ("手机", "科技与数码"), "s2": (None, None), "s3": (None, None)}


def test_classify_search_ties_and_missing_names(spark):
    hierarchy = spark.createDataFrame([("5", "手机", "x", "数码"), ("9", "手机", "x", "手机"), ("7", "耳机", "y", "家用电器")],
                                      "id string, b3name string, b2name string, b1name string")
    compare = spark.createDataFrame([(1, "手机", "科技与数码"), (2, "手机", "性价比"), (3, "家用电器", None)],
                                    "id bigint, category_name string, search_category string")
    snaps = spark.createDataFrame([("u", "s1", "耳机,手机"), ("u", "s2", "tv"), ("u", "s3", ""), ("u", "s4", "耳机"),
                                   ("u", "s5", None)], "uid string, stt string, search_item string")
    got = {tuple(r) for r in pf.classify_search(snaps, hierarchy, compare).collect()}
    assert got == {("u", "s1", "手机", "科技与数码"), ("u", "s2", None, None), ("u", "s3", None, None),
                   ("u", "s4", "家用电器", None), ("u", "s5", None, None)}


def test_profile_needs_only_the_last_records_of_windows(spark):
    rng = random.Random(4)
    fields = ["os", "ch", "md", "ba", "search_item"]
    records = [(i, rng.choice(["-1", "1", "2"]), rng.randrange(0, 3 * 3_600_000, 20_000), *(rng.choice([None, "", "a", "b", "c"]) for _ in fields))
               for i in range(600)]
    df = spark.createDataFrame(records, "msg_id long, uid string, ts long, " + ", ".join(f"{f} string" for f in fields))
    views, seen, every, last = Counter(), defaultdict(set), {}, {}
    for msg_id, uid, ts, *values in sorted(records, key=lambda r: (r[2], r[0])):
        views[uid] += 1
        for field, value in zip(fields, values):
            seen[uid, field] |= {value} - {None, ""}
        sets = [",".join(sorted(seen[uid, f])) or ("" if f == "search_item" else None) for f in fields]
        every[msg_id] = last[uid, ts // 120_000] = (msg_id, uid, ts, views[uid], *sets)
    assert {r.msg_id: tuple(r) for r in pf.running_user_profile(df).collect()} == every
    some = [tuple(r) for r in pf.running_user_profile(df, last_in=F.floor(F.col("ts") / 120_000)).collect()]
    assert set(last.values()) <= set(some) <= set(every.values()) and len(some) == len(set(some)) < len(records)


def test_snapshots_stay_in_place_while_searches_are_classified(spark):
    snapshots = spark.createDataFrame([("1", "t", "", 1, "iOS", None, None, None, "pans,pots,tea"), ("2", "t", "", 1, None, None, None, None, "")],
                                      "uid string, stt string, edt string, pv long, os string, ch string, md string, ba string, search_item string")
    hierarchy = spark.createDataFrame([("2", "pots", "x", "Kitchen"), ("10", "pots", "x", "Garden"), ("3", "tea", "x", "Food")],
                                      "id string, b3name string, b2name string, b1name string")
    compare = spark.createDataFrame([(2, "Garden", "late"), (1, "Garden", "green")], "id long, category_name string, search_category string")
    for classify in (pf.classify_search, pf.user_page_labels):
        found = classify(snapshots, hierarchy, compare)
        assert {(r.uid, r.b1_category, r.search_category) for r in found.collect()} == {("1", "Garden", "green"), ("2", None, None)}
        assert "hashpartitioning(uid" not in found._jdf.queryExecution().executedPlan().toString()


def test_lists_to_classify_hold_only_terms_that_can_decide(spark):
    phrases = [None, "", "tea,a", "pots", "x,", ",", "zz,pots,tea", *(f"phrase {i}" for i in range(60))]
    rng = random.Random(5)
    records = [(i, rng.choice(["-1", "1", "2"]), i * 1000, None, None, None, None, rng.choice(phrases)) for i in range(300)]
    df = spark.createDataFrame(records, "msg_id long, uid string, ts long, os string, ch string, md string, ba string, search_item string")
    compare = spark.createDataFrame([(1, "Food", "green")], "id long, category_name string, search_category string")
    for names in (["tea", "pots"], ["tea", "pots", ""], [""], []):
        hierarchy = spark.createDataFrame([(str(i), n, "x", "Food" if n == "tea" else f"of {n}") for i, n in enumerate(names)],
                                          "id string, b3name string, b2name string, b1name string")
        whole = pf.running_user_profile(df)
        cut = pf.running_user_profile(df, prepare=lambda values: pf.deciding_terms(values, hierarchy))
        expected, found = ({tuple(r) for r in pf.classify_search(p, hierarchy, compare, keep=("msg_id",)).collect()} for p in (whole, cut))
        assert found == expected and len(found) == len(records)
        assert cut.agg(F.max(F.length("search_item"))).first()[0] <= len("￿,,,pots,tea") < whole.agg(F.max(F.length("search_item"))).first()[0]
