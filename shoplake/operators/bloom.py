"""Probabilistic de-duplication with per-partition Bloom filters.

Rows are hash-partitioned by key, so every copy of a key lands in the same
partition, and sorted within the partition by the processing order.  Each
partition then runs Bloom filters over its rows: a row is kept when its key is
judged unseen.  The first filter is sized for ``capacity`` keys; when it is
full a filter of twice the size and half the error follows, so that the errors
of any number of keys add up to less than ``fp_rate``.
Filters never give false negatives, so no key is kept twice; a false
positive drops a key's first row, which is the approximation the filter
trades for bounded memory.  The filter is a plain bit array in numpy,
updated batch by batch, and hashes are vectorised over Arrow batches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEP = "\x1f"
_HASH_KEYS = ("shoplake-bloom-1", "shoplake-bloom-2")


def bloom_size(capacity: int, fp_rate: float) -> tuple[int, int]:
    """Bits and hash functions of a Bloom filter for ``capacity`` keys at ``fp_rate``."""
    bits = math.ceil(-capacity * math.log(fp_rate) / (math.log(2) ** 2))
    hashes = max(1, round(bits / capacity * math.log(2)))
    return bits, hashes


def bloom_dedup(df: DataFrame, keys: list[str], order: list[str], capacity: int = 1_000_000,
                fp_rate: float = 0.01, partitions: int | None = None) -> DataFrame:
    """Keep rows whose key a Bloom filter judges unseen, in ``order`` within each key."""
    sizes = [(capacity << i, *bloom_size(capacity << i, fp_rate / 2 ** (i + 1))) for i in range(24)]
    key_text = F.concat_ws(_SEP, *[F.coalesce(F.col(k).cast("string"), F.lit("\x00")) for k in keys])
    staged = df.withColumn("_bloom_key", key_text)
    staged = (staged.repartition(partitions, *keys) if partitions else staged.repartition(*keys))
    staged = staged.sortWithinPartitions(*order)
    out_schema = df.schema
    hash_keys = _HASH_KEYS

    # Runs on executors; self-contained so it needs only numpy and pandas there.
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filters = [np.zeros(sizes[0][1], dtype=np.bool_)]
        held = 0
        for pdf in batches:
            key_col = pdf["_bloom_key"]
            h1 = pd.util.hash_pandas_object(key_col, index=False, hash_key=hash_keys[0]).to_numpy(np.uint64)
            h2 = (pd.util.hash_pandas_object(key_col, index=False, hash_key=hash_keys[1]).to_numpy(np.uint64)
                  | np.uint64(1))
            judged_seen = key_col.duplicated().to_numpy()
            start = 0
            while start < len(pdf):  # no more rows at a time than the last filter has room for
                part = slice(start, start + sizes[len(filters) - 1][0] - held)
                for seen, (_, bits, hashes) in zip(filters, sizes):
                    steps = np.arange(hashes, dtype=np.uint64)
                    with np.errstate(over="ignore"):
                        pos = (h1[part, None] + steps[None, :] * h2[part, None]) % np.uint64(bits)
                    judged_seen[part] |= seen[pos].all(axis=1)
                new = ~judged_seen[part]
                seen[pos[new].ravel()] = True
                held += int(new.sum())
                start = part.stop
                if held >= sizes[len(filters) - 1][0]:
                    filters.append(np.zeros(sizes[len(filters)][1], dtype=np.bool_))
                    held = 0
            yield pdf.loc[~judged_seen].drop(columns=["_bloom_key"])

    return staged.mapInPandas(run, out_schema)
