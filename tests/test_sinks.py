"""Sink round trips: written tables read back equal, replays change nothing."""

import os

from builders import change_topic, env_b
from shoplake.operators import changes as ch
from shoplake.operators import trade as td
from shoplake.plans import jobs
from shoplake.session import checkpoint_dir


def _cart_batch(spark, raw):
    return td.cart_rows(ch.decode_changes(change_topic(spark, raw)))


def test_cart_state_replay_and_order_independence(spark, tmp_path):
    checkpoint_dir(spark, str(tmp_path / "checkpoints"))
    first = [env_b("cart_info", "insert", {"id": 1, "sku_name": "x", "sku_num": 1}, ts=1_773_000_001)]
    second = [env_b("cart_info", "update", {"id": 1, "sku_name": None, "sku_num": 5}, old={"sku_num": 1},
                    ts=1_773_000_003),
              env_b("cart_info", "update", {"id": 1, "sku_name": "y", "sku_num": 2}, old={"sku_num": 1},
                    ts=1_773_000_002)]
    out_a, out_b = str(tmp_path / "a"), str(tmp_path / "b")
    # the seq of a row is its position in its topic, so give the batches distinct offsets
    rows_1 = _cart_batch(spark, first)
    rows_2 = _cart_batch(spark, [None] + second)
    for batch in (rows_1, rows_2, rows_2):            # second batch replayed
        jobs.apply_cart_rows(spark, batch, out_a)
    for batch in (rows_2, rows_1):                    # other order
        jobs.apply_cart_rows(spark, batch, out_b)
    a = [tuple(r) for r in spark.read.parquet(os.path.join(out_a, "cart_state")).collect()]
    b = [tuple(r) for r in spark.read.parquet(os.path.join(out_b, "cart_state")).collect()]
    assert a == b and len(a) == 1
    row = spark.read.parquet(os.path.join(out_a, "cart_state")).first()
    assert (row.sku_name, row.sku_num) == ("y", 5)


def test_topic_messages_round_trip(spark, tmp_path):
    from shoplake.sources.topics import write_topic
    df = spark.createDataFrame([("1", 2, None)], "id string, n int, s string")
    write_topic(df, None, "dws_test", folder=str(tmp_path))
    back = spark.read.schema("id string, n int, s string").json(str(tmp_path / "dws_test")).collect()
    assert [tuple(r) for r in back] == [("1", 2, None)]
