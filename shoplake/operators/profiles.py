"""User page profiles: per-user running activity, window snapshots and search classification.

Anonymous visitors all share the user id ``-1``, so one "user" can hold a
large share of all page views.  The running profile therefore never puts a
user's whole history in one task: it works in ranges of the ordering key
(an hour of event time, or a range of message ids), and carries what
earlier ranges contributed through small per-(user, range) aggregates.
Lists of values are built once for each change of them, not for each record.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.scores import (
    DEVICE_RATE, DEVICE_WEIGHTS, SEARCH_OTHER, SEARCH_RATE, SEARCH_WEIGHTS, band_scores,
)
from shoplake.functions.timefmt import DATETIME_FMT
from shoplake.operators.changes import current_table

PROFILE_FIELDS = ["os", "ch", "md", "ba", "search_item"]
EVENT_FIELDS = ["uid", "ts", "ar", "ba", "ch", "md", "os", "vc", "search_item"]
ANONYMOUS = "-1"


def device_search_events(pages: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Page views reduced to user, time, device attributes and search phrase."""
    common, page = F.col("common"), F.col("page")
    uid = common["uid"]
    extra = [F.col("arrival_ts")] if keep_arrival else []
    return (pages.where(F.col("ts").isNotNull() & (uid.isNull() | (uid != "")))
            .select("msg_id", F.coalesce(uid, F.lit(ANONYMOUS)).alias("uid"), "ts",
                    common["ar"].alias("ar"), common["ba"].alias("ba"), common["ch"].alias("ch"),
                    common["md"].alias("md"), F.substring_index(common["os"], " ", 1).alias("os"),
                    common["vc"].alias("vc"),
                    F.when(page["item_type"] == "keyword", page["item"]).alias("search_item"),
                    *extra))


def dedup_profile_records(events: DataFrame) -> DataFrame:
    """Drop records equal in every column but the message id; the lowest id stays.

    Grouping by all columns (time included) spreads evenly; nulls group together.
    """
    extra = [F.min_by("arrival_ts", "msg_id").alias("arrival_ts")] if "arrival_ts" in events.columns else []
    return (events.groupBy(*EVENT_FIELDS)
            .agg(F.min("msg_id").alias("msg_id"), *extra)
            .select("msg_id", *EVENT_FIELDS, *[c for c in ["arrival_ts"] if extra]))


def _joined_set(values: Column) -> Column:
    return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), ","))


def _sets_seen(records: DataFrame, prepare: Callable[[DataFrame], DataFrame] | None) -> DataFrame:
    """What each user's sets hold after every record that adds to them, numbered from 1.

    ``records`` have their position ``_pos`` and range ``_r``; ``prepare`` changes their values.
    """
    # Most records repeat earlier values, so whole rows of values come together first.
    at = F.struct("_pos", "_r")
    combined = records.groupBy("uid", *PROFILE_FIELDS).agg(F.min(at).alias("at"))
    if prepare is not None:
        combined = prepare(combined)
    firsts = (combined.select("uid", "at", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in PROFILE_FIELDS])).alias("fv"))
        .where(F.col("fv.value").isNotNull() & (F.col("fv.value") != ""))
        .groupBy("uid", F.col("fv.field").alias("field"), F.col("fv.value").alias("value")).agg(F.min("at").alias("at")))
    added = firsts.groupBy("uid", "at").agg(*[
        F.collect_list(F.when(F.col("field") == f, F.col("value"))).alias(f) for f in PROFILE_FIELDS])
    by_time = Window.partitionBy("uid").orderBy("at")
    upto = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sets = added.select("uid", "at.*", F.row_number().over(by_time).alias("_set"),
                        *[F.flatten(F.collect_list(F.when(F.size(f) > 0, F.col(f))).over(upto)).alias(f) for f in PROFILE_FIELDS])
    return sets.select("uid", "_pos", "_r", "_set", *[_joined_set(F.col(f)).alias(f) for f in PROFILE_FIELDS])


def running_user_profile(records: DataFrame, order: list[str] | None = None,
                         range_key: Column | None = None, last_in: Column | None = None,
                         prepare: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Per record, the user's page views so far and the distinct values seen so far.

    ``order`` is the per-user order (default ``ts, msg_id``) and ``range_key``
    an integer that never decreases along it (default: the hour of ``ts``).
    Views are counted by (user, range), from the count at the range's start.
    Records carry the number of their user's sets only; the sets, which are
    few, are joined at the end.

    With ``last_in``, a record may be left out if the user's next one has an
    equal value of it: for callers that need the last record of each value.
    ``prepare`` changes the values before they are listed: for callers that
    don't need them whole, such as :func:`deciding_terms`.
    """
    order = order or ["ts", "msg_id"]
    range_key = range_key if range_key is not None else F.floor(F.col("ts") / F.lit(3_600_000))
    rec = records.withColumn("_r", range_key).withColumn("_pos", F.struct(*order))
    sets = _sets_seen(rec, prepare)

    no_set = F.lit(None).cast("int").alias("_set")
    marks = sets.select("uid", "_r", "_pos", F.lit(0).cast("long").alias("_n"), "_set")
    # Counting ids reads the columns that the other branches read, so all share one shuffle.
    per_range = (rec.groupBy("uid", "_r").agg(F.count("msg_id").alias("_n")).withColumn("_set", no_set)
                 .unionByName(marks.drop("_pos")).groupBy("uid", "_r").agg(F.sum("_n").alias("_n"), F.max("_set").alias("_set")))
    earlier = Window.partitionBy("uid").orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_range.select("uid", "_r", F.sum("_n").over(earlier).alias("_n"), F.max("_set").over(earlier).alias("_set"))

    kept = ["msg_id", "ts", *[c for c in rec.columns if c == "arrival_ts"]]
    rows = rec.select("uid", "_r", "_pos", F.lit(1).cast("long").alias("_n"), no_set, F.lit(True).alias("_record"), *kept,
                      *([last_in.alias("_last_in")] if last_in is not None else []))
    events = rows.unionByName(marks, allowMissingColumns=True).unionByName(starts, allowMissingColumns=True)
    by_pos = Window.partitionBy("uid", "_r").orderBy(F.col("_pos").asc_nulls_first(), "_n")  # a range's start, then marks before records
    upto = by_pos.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = events.select("uid", *kept, "_record", F.sum("_n").over(upto).alias("pv"), F.max("_set").over(upto).alias("_set"),
                            *([F.col("_last_in").eqNullSafe(F.lead("_last_in").over(by_pos)).alias("_more")] if last_in is not None else []))
    running = running.where("_record" if last_in is None else "_record and not _more")

    return (running.join(sets.drop("_pos", "_r"), ["uid", "_set"], "left")
            .select("msg_id", "uid", "ts", "pv", *PROFILE_FIELDS[:-1], F.coalesce("search_item", F.lit("")).alias("search_item"),
                    *kept[2:]))


def user_profile_snapshots(profile: DataFrame, minutes: int = 2, time_col: str = "event_time",
                           order: list[str] | None = None) -> DataFrame:
    """The last cumulative profile of each user in every window where the user was active.

    Each column is taken on its own, so callers that read a few don't build the other lists.
    """
    order = order or ["ts", "msg_id"]
    df = profile
    if time_col == "event_time" and "event_time" not in df.columns:
        df = df.withColumn("event_time", F.timestamp_millis("ts"))
    last = (df.groupBy("uid", F.window(time_col, f"{minutes} minutes").alias("w"))
            .agg(*[F.max_by(c, F.struct(*order)).alias(c) for c in ["pv", *PROFILE_FIELDS]]))
    return last.select("uid", F.date_format("w.start", DATETIME_FMT).alias("stt"),
                       F.date_format("w.end", DATETIME_FMT).alias("edt"),
                       "pv", "os", "ch", "md", "ba", "search_item")


def category_hierarchy(changes: DataFrame) -> DataFrame:
    """Each level-3 category with its level-2 and level-1 names (inner joins)."""
    c3 = current_table(changes, "base_category3").select(
        F.col("pk").alias("id"), F.col("image")["name"].alias("b3name"),
        F.col("image")["category2_id"].alias("c2"))
    c2 = current_table(changes, "base_category2").select(
        F.col("pk").alias("c2_id"), F.col("image")["name"].alias("b2name"),
        F.col("image")["category1_id"].alias("c1"))
    c1 = current_table(changes, "base_category1").select(
        F.col("pk").alias("c1_id"), F.col("image")["name"].alias("b1name"))
    return (c3.join(c2, c3["c2"] == c2["c2_id"]).join(c1, F.col("c1") == c1["c1_id"])
            .select("id", "b3name", "b2name", "b1name"))


def _numeric_first(id_col: Column) -> Column:
    return F.struct(id_col.try_cast("bigint").alias("n"), id_col.alias("t"))


def _name_lookup(hierarchy: DataFrame) -> DataFrame:
    """Level-3 name -> level-1 name; a name on several level-3 rows takes the highest id."""
    return (hierarchy.where(F.col("b3name").isNotNull()).groupBy("b3name")
            .agg(F.max_by("b1name", _numeric_first(F.col("id"))).alias("b1name")))


def _search_lookup(compare: DataFrame) -> DataFrame:
    """Level-1 name -> search category; a name on several rows takes the lowest id."""
    return (compare.where(F.col("category_name").isNotNull()).groupBy("category_name")
            .agg(F.min_by("search_category", "id").alias("search_category")))


NO_TERM = "\uffff"  # not a character, so no category's name


def deciding_terms(values: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """``values`` with each search phrase cut to its first term that names a level-3 category.

    :func:`classify_search` finds the same in lists of these as in lists of whole phrases,
    which grow with all that a user, or all anonymous visitors together, ever searched for.
    """
    known = _name_lookup(hierarchy).agg(F.collect_set("b3name").alias("known"))
    phrase = F.col("search_item")
    term = F.get(F.array_intersect(F.array_sort(F.split(phrase, ",")), "known"), F.lit(0))
    cut = F.when(term == "", ",").otherwise(F.coalesce(term, F.lit(NO_TERM)))  # "," still holds an empty term in a list
    return (values.crossJoin(F.broadcast(known))
            .withColumn("search_item", F.when(phrase != "", cut)).drop("known"))


def classify_search(snapshots: DataFrame, hierarchy: DataFrame, compare: DataFrame,
                    keep: tuple[str, ...] = ("uid", "stt")) -> DataFrame:
    """Level-1 category and search-interest category of each snapshot's searches, after its ``keep`` columns.

    Terms are taken in sorted order; the first naming a level-3 category decides.
    The categories are a small catalogue that every task holds, so snapshots aren't moved.
    """
    names = _name_lookup(hierarchy)
    known = names.agg(F.collect_set("b3name").alias("known"))
    term = F.get(F.array_intersect(F.array_sort(F.split("search_item", ",")), "known"), F.lit(0))
    dic = _search_lookup(compare)
    return (snapshots.crossJoin(F.broadcast(known)).select(*keep, term.alias("b3name"))
            .join(F.broadcast(names.withColumnRenamed("b1name", "b1_category")), "b3name", "left")
            .join(F.broadcast(dic), F.col("b1_category") == F.col("category_name"), "left")
            .select(*keep, "b1_category", "search_category"))


def device_scores(snapshots: DataFrame) -> DataFrame:
    judge = F.substring_index(F.col("os"), ",", 1)
    return snapshots.select("uid", "stt", judge.alias("judge_os"),
                            *band_scores(judge, DEVICE_WEIGHTS, DEVICE_RATE, "device"))


def search_scores(classified: DataFrame) -> DataFrame:
    return classified.select("uid", "stt", "search_category",
                             *band_scores(F.col("search_category"), SEARCH_WEIGHTS, SEARCH_RATE, "search",
                                          other=SEARCH_OTHER))


def user_page_labels(snapshots: DataFrame, hierarchy: DataFrame, compare: DataFrame) -> DataFrame:
    """Snapshots with device scores, search classification and search scores."""
    df = classify_search(snapshots, hierarchy, compare, keep=tuple(snapshots.columns))
    judge = F.substring_index(F.col("os"), ",", 1)
    return df.select(
        "uid", "stt", "edt", "pv", "os", "ch", "md", "ba", "search_item", judge.alias("judge_os"),
        *band_scores(judge, DEVICE_WEIGHTS, DEVICE_RATE, "device"),
        "b1_category", "search_category",
        *band_scores(F.col("search_category"), SEARCH_WEIGHTS, SEARCH_RATE, "search", other=SEARCH_OTHER))
