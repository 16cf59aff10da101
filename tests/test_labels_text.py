import datetime as dt

from builders import  log
from shoplake.operators import changes as ch


def test_bloom_dedup_keeps_first_row_per_key(spark):
    from shoplake.operators.bloom import bloom_dedup, bloom_size
    rows = [(k % 50, k, f"r{k}") for k in range(400)] + [(None, 1000, "null key"), (None, 1001, "null again")]
    df = spark.createDataFrame(rows, "key bigint, seq bigint, txt string")
    kept = bloom_dedup(df, ["key"], ["seq"], capacity=1000, fp_rate=0.01, partitions=3).collect()
    keys = [r.key for r in kept]
    assert len(keys) == len(set(keys))                        # never a key twice
    firsts = {r.key: r.seq for r in kept}
    assert all(seq == (1000 if key is None else key) for key, seq in firsts.items())
    assert len(firsts) >= 51 - (0.01 * 51 + 10)
    assert bloom_size(1_000_000, 0.01) == (9585059, 7)
