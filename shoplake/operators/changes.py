"""Decoding the database change topic into one canonical change table.

Two capture tools write the topic:

* envelope A: ``before``/``after`` row images, ``source.db/table``, ``op`` in
  c/u/d/r and ``ts_ms`` in epoch milliseconds;
* envelope B: ``database``, ``table``, ``type`` (insert, update, delete and
  ``bootstrap-*``), the new row in ``data``, the previous values of changed
  columns in ``old`` and ``ts`` in epoch seconds.

Both become rows of ``seq, db, table, op, before, after, changed,
event_time, arrival_ts, server_id`` where ``op`` is insert, update, delete or
snapshot and images are string maps holding each value's JSON text as
written.  ``changed`` lists, for updates, the columns whose value changed,
so "column c changed" tests read ``array_contains(changed, c)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.jsontext import integer_text, is_json_object, parse_object, quote_decimals

IMAGE = T.MapType(T.StringType(), T.StringType())

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("before", IMAGE),
    T.StructField("after", IMAGE),
    T.StructField("source", T.StructType([
        T.StructField("db", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("server_id", T.StringType()),
        T.StructField("snapshot", T.StringType()),
    ])),
    T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.StringType()),
    T.StructField("database", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("data", IMAGE),
    T.StructField("old", IMAGE),
])

CHANGE_COLUMNS = ["seq", "db", "table", "op", "before", "after", "changed",
                  "event_time", "arrival_ts", "server_id"]

# Envelope A operation codes and their canonical names.
ENVELOPE_A_OPS = {"c": "insert", "u": "update", "d": "delete", "r": "snapshot"}
# Envelope B bootstrap markers that carry no row.
BOOTSTRAP_MARKERS = ("bootstrap-start", "bootstrap-complete")

# Primary-key column of each source table whose key is not ``id``.
PRIMARY_KEYS = {"base_dic": "dic_code"}

REASON_NOT_OBJECT = "not a JSON object"
REASON_NO_ENVELOPE = "neither change envelope"
REASON_NO_TIME = "unreadable event time"


def first_deliveries(msgs: DataFrame) -> DataFrame:
    """Drop null values and redelivered copies (same text as a lower ``msg_id``).

    One shuffle keyed by the message text, which spreads evenly whatever the
    producer key; the aggregate is partial, so copies in one input split are
    merged before the shuffle.
    """
    return (msgs.where(F.col("value").isNotNull())
            .groupBy("value")
            .agg(F.min("msg_id").alias("msg_id"),
                 F.min_by("arrival_ts", "msg_id").alias("arrival_ts")))


def _envelope(value: Column) -> Column:
    return parse_object(quote_decimals(value), ENVELOPE_SCHEMA)


def message_source(value: Column) -> Column:
    """The source ``table`` of a change message and its ``row``, nulls where it can't be read.

    The row is the one after the change, or the one before a delete.
    """
    env = _envelope(value)
    after = F.when(F.size(env["after"]) > 0, env["after"])
    return F.struct(F.coalesce(env["source"]["table"], env["table"]).alias("table"),
                    F.coalesce(after, env["before"], env["data"]).alias("row"))


def _kind(env: Column) -> Column:
    is_a = env["op"].isNotNull() & env["source"]["table"].isNotNull()
    is_b = env["type"].isNotNull() & env["table"].isNotNull()
    return F.when(is_a, F.lit("A")).when(is_b, F.lit("B"))


def _event_ms(env: Column, kind: Column) -> Column:
    return (F.when(kind == "A", integer_text(env["ts_ms"]))
            .when(kind == "B", integer_text(env["ts"]) * 1000))


def _reason(value: Column, env: Column) -> Column:
    kind = _kind(env)
    return (F.when(~is_json_object(value, env), F.lit(REASON_NOT_OBJECT))
            .when(kind.isNull(), F.lit(REASON_NO_ENVELOPE))
            .when(_event_ms(env, kind).isNull(), F.lit(REASON_NO_TIME)))


def change_quarantine(msgs: DataFrame) -> DataFrame:
    """Every non-null message that cannot be decoded, text unchanged, with a reason.

    Copies of a bad message are each listed: nothing is de-duplicated here.
    """
    env = _envelope(F.col("value"))
    return (msgs.where(F.col("value").isNotNull())
            .select("msg_id", "arrival_ts", "value", _reason(F.col("value"), env).alias("reason"))
            .where(F.col("reason").isNotNull()))


def decode_changes(msgs: DataFrame, deduplicate: bool = True, share: bool = False,
                   tables: tuple[str, ...] | None = None) -> DataFrame:
    """Readable change messages as canonical change rows.

    Redeliveries are skipped (``deduplicate``), unreadable messages are left
    to :func:`change_quarantine`, bootstrap markers give no row.

    ``share`` is for plans that read several source tables from one feed:
    the decoded rows pass through a shuffle keyed by message id (a window on
    it), which every table branch of the plan then reuses, so the feed is
    parsed once per plan instead of once per branch.

    ``tables`` limits decoding to messages that can belong to those source
    tables: a message of table ``t`` always contains the JSON string ``"t"``,
    so a plain substring test (a superset, checked again after decoding)
    skips parsing every other message.

    The decoded row leaves through ``inline`` (a generator).  Filters on its
    columns cannot be pushed below a generator, so downstream selections
    (``table = 'order_detail'``, key tests on the images) read the decoded
    columns instead of re-running the JSON decoding inside every filter.
    """
    if tables:
        mentions = [F.col("value").contains(f'"{t}"') for t in tables]
        msgs = msgs.where(reduce(lambda a, b: a | b, mentions))
    base = first_deliveries(msgs) if deduplicate else msgs.where(F.col("value").isNotNull())
    value = F.col("value")
    staged = (base.select("msg_id", "arrival_ts", "value", _envelope(value).alias("env"))
              .select("msg_id", "arrival_ts", "value", "env",
                      _kind(F.col("env")).alias("kind"),
                      is_json_object(value, F.col("env")).alias("is_object")))
    env, kind = F.col("env"), F.col("kind")
    staged = staged.select(
        "msg_id", "arrival_ts", "kind",
        (F.col("is_object") & kind.isNotNull()).alias("readable"),
        _event_ms(env, kind).alias("event_ms"),
        F.when(kind == "A", env["source"]["db"]).otherwise(env["database"]).alias("db"),
        F.when(kind == "A", env["source"]["table"]).otherwise(env["table"]).alias("table"),
        env["op"].alias("a_op"), env["type"].alias("b_type"),
        env["source"]["server_id"].alias("a_server_id"),
        env["before"].alias("a_before"), env["after"].alias("a_after"),
        env["data"].alias("data"), env["old"].alias("old"))

    is_a = F.col("kind") == "A"
    b_type = F.col("b_type")
    a_op = F.col("a_op")
    for code, name in ENVELOPE_A_OPS.items():
        a_op = F.when(F.col("a_op") == code, F.lit(name)).otherwise(a_op)
    b_op = F.when(b_type == "bootstrap-insert", F.lit("snapshot")).otherwise(b_type)
    op = F.when(is_a, a_op).otherwise(b_op)

    no_image = F.create_map().cast(IMAGE)
    data, old = F.col("data"), F.coalesce(F.col("old"), no_image)
    a_before, a_after = F.col("a_before"), F.col("a_after")
    overlaid = F.map_concat(F.map_filter(data, lambda k, v: ~F.array_contains(F.map_keys(old), k)), old)
    b_before = F.when(b_type == "update", overlaid).when(b_type == "delete", data)
    b_after = F.when(b_type != "delete", data)
    a_changed = F.array_sort(F.filter(
        F.array_distinct(F.concat(F.map_keys(F.coalesce(a_before, no_image)),
                                  F.map_keys(F.coalesce(a_after, no_image)))),
        lambda k: ~a_before[k].eqNullSafe(a_after[k])))
    b_changed = F.array_sort(F.map_keys(old))
    empty = F.array().cast(T.ArrayType(T.StringType()))
    changed = F.when(op != "update", empty).when(is_a, a_changed).otherwise(b_changed)

    row = F.struct(
        F.col("msg_id").alias("seq"), F.col("db"), F.col("table"), op.alias("op"),
        F.when(is_a, a_before).otherwise(b_before).alias("before"),
        F.when(is_a, a_after).otherwise(b_after).alias("after"),
        changed.alias("changed"),
        F.timestamp_millis(F.col("event_ms")).alias("event_time"),
        F.col("arrival_ts"),
        F.when(is_a, F.col("a_server_id")).alias("server_id"))
    keep = (F.col("readable") & F.col("event_ms").isNotNull()
            & ~(~is_a & F.coalesce(b_type.isin(*BOOTSTRAP_MARKERS), F.lit(False))))
    rows = F.when(keep, F.array(row)).otherwise(F.array().cast(T.ArrayType(row_type())))
    decoded = staged.select(F.inline(rows))
    if share:
        w = Window.partitionBy("seq").orderBy("seq")
        decoded = decoded.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")
    return decoded


def row_type() -> T.StructType:
    """Schema of a canonical change row."""
    return T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("db", T.StringType()),
        T.StructField("table", T.StringType()), T.StructField("op", T.StringType()),
        T.StructField("before", IMAGE), T.StructField("after", IMAGE),
        T.StructField("changed", T.ArrayType(T.StringType())),
        T.StructField("event_time", T.TimestampType()), T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("server_id", T.StringType())])


def image() -> Column:
    """The row image of a change: ``after``, or ``before`` for deletes or an empty ``after``."""
    after = F.col("after")
    return F.when(after.isNull() | (F.size(after) == 0), F.col("before")).otherwise(after)


def primary_key(table: Column, img: Column) -> Column:
    key = img["id"]
    for name, column in PRIMARY_KEYS.items():
        key = F.when(table == name, img[column]).otherwise(key)
    return key


def table_changes(changes: DataFrame, table: str, ops: tuple[str, ...] | None = None,
                  db: str | None = "retail_oltp") -> DataFrame:
    """Changes of one source table (and optionally some operations)."""
    cond = F.col("table") == table
    if db is not None:
        cond = cond & (F.col("db") == db)
    if ops:
        cond = cond & F.col("op").isin(*ops)
    return changes.where(cond)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """The last row per key by ``(event_time, seq)`` (or ``order``), ties going to the later one.

    Keys here are row ids with a handful of versions each, so a per-key sort
    is small; hot keys never reach this helper.
    """
    order = order or ["event_time", "seq"]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_row_images(changes: DataFrame, db: str = "retail_oltp",
                      tables: tuple[str, ...] | None = None) -> DataFrame:
    """Current state of every source table: per (table, key) the last change decides.

    A delete as last change leaves no row; otherwise the row is its ``after``
    image.  Keys are compared as text; null or empty keys are ignored.
    """
    df = changes.where(F.col("db") == db)
    if tables:
        df = df.where(F.col("table").isin(*tables))
    img = image()
    df = (df.select("table", primary_key(F.col("table"), img).alias("pk"), "op",
                    F.col("after").alias("image"), "event_time", "seq")
          .where(F.col("pk").isNotNull() & (F.col("pk") != "")))
    return (latest_per_key(df, ["table", "pk"])
            .where(F.col("op") != "delete")
            .select("table", "pk", "image", "event_time", "seq"))


def current_table(changes: DataFrame, table: str, db: str = "retail_oltp") -> DataFrame:
    """Current rows of one source table as ``pk, image``."""
    return latest_row_images(changes, db=db, tables=(table,)).select("pk", "image")
