"""Near-duplicate texts by word shingles.

Fast similarity sketching gives every text a sketch whose coordinates are all
filled: in each round every shingle falls into one hashed bin, a bin keeps the
smallest hash of the first round that reaches it, and after as many rounds as
there are bins the rest are filled one by one.  Two texts agree in a coordinate
with a chance equal to their similarity, sharply concentrated.  Bands of
coordinates propose families of texts; inside a family full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.components import connected_components
from shoplake.llm.scratch import stored
from shoplake.llm.textwords import mix, sorted_groups, split_words, text_slices

# A pair at similarity 0.8 shares a band with a chance of 1 - (1 - 0.8**8)**64,
# over 0.99999; one at 0.3 in 1 case of 240.
BANDS, ROWS = 64, 8
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _times_odd(n: int) -> np.uint64:
    return np.uint64(n * int(_ODD) % (1 << 64))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's runs of ``width`` words; a shorter
    text is one shingle, a text without words has none."""
    words = split_words(texts)
    hashes = words.hashes()[words.codes] if len(words.codes) else np.empty(0, np.uint64)
    runs = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for i in range(width):
        runs = mix(runs + hashes[i:i + len(runs)] + _ODD)
    sets = []
    for start, end in zip(words.starts[:-1], words.starts[1:]):
        if end - start >= width:
            run = np.sort(runs[start:end - width + 1])
            sets.append(run[np.append(True, run[1:] != run[:-1])])
        elif end > start:
            short = np.uint64(end - start)
            for value in hashes[start:end]:
                short = mix(np.array([short], np.uint64) + value)[0]
            sets.append(np.array([short], np.uint64))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def sketch(sets: list[np.ndarray], size: int = BANDS * ROWS) -> np.ndarray:
    """A row of ``size`` coordinates for each non-empty set."""
    n = len(sets)
    values = np.concatenate(sets) if n else np.empty(0, np.uint64)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    filled = np.full(n * size, np.iinfo(np.uint64).max, np.uint64)
    empty = np.ones(n * size, bool)
    for turn in range(2 * size):
        hashes = mix(values + _times_odd(turn + 1))
        if turn < size:
            bins = owner * size + (hashes >> np.uint64(32)).astype(np.int64) % size
        else:
            bins = owner * size + turn - size
        reached = empty[bins]
        bins = bins[reached]
        np.minimum.at(filled, bins, mix(hashes[reached]))
        empty[bins] = False
        if turn < 16 or turn % 16 == 0:  # go on with the sets that have empty bins
            going = empty.reshape(n, size).any(axis=1)[owner]
            values, owner = values[going], owner[going]
            if not len(values):
                break
    return filled.reshape(n, size)


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band; keys of different bands never meet by design."""
    keys = np.zeros((len(coordinates), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64) * _ODD
    for i in range(ROWS):
        keys = mix(keys + coordinates[:, i::ROWS])
    return keys


def signatures(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (a hash of the set, null if empty) and ``bands``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=3 << 20):
            sets = shingle_sets(part.column("text"), width)
            sizes = np.array([len(s) for s in sets], np.int64)
            some = np.flatnonzero(sizes)
            ids: list[int | None] = [None] * len(sets)
            bands: list[bytes | None] = [None] * len(sets)
            keys = band_keys(sketch([sets[i] for i in some]))
            for i, row in zip(some, keys):
                ids[i], bands[i] = set_hash(sets[i]), row.tobytes()
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes), pa.array(ids, pa.int64()),
                                              pa.array(bands, pa.binary())], ["doc_id", "n_shingles", "set_id", "bands"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_id long, bands binary")


def set_hash(shingles: np.ndarray) -> int:
    """A hash of the whole set, equal for equal sets."""
    total = mix(shingles).sum(dtype=np.uint64, keepdims=True) + _times_odd(len(shingles))
    return int(mix(total)[0].astype(np.int64))


def _links(a: np.ndarray, b: np.ndarray, band: np.ndarray | None = None) -> pa.RecordBatch:
    bands = pa.nulls(len(a), pa.int64()) if band is None else pa.array(band.astype(np.int64))
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), bands], ["a", "b", "band"])


def band_links(signed: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all sets with a band in common.

    Each batch links the sets of a band to the first of them and passes on only
    that one, so that a band shared by a third of all rows stays small in the
    shuffle; there, sorted by band, each set is linked to the one before it.
    """

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, first = np.unique(batch.column("set_id").to_numpy(), return_index=True)
            keys = np.stack([np.frombuffer(batch.column("bands")[int(i)].as_buffer(), np.uint64) for i in first])
            band, owner = keys.ravel(), np.repeat(np.arange(len(ids)), BANDS)
            order = np.argsort(band, kind="stable")
            band, owner = band[order], owner[order]
            opens = np.append(True, band[1:] != band[:-1])
            hub = owner[np.maximum.accumulate(np.where(opens, np.arange(len(band)), 0))]
            linked = np.unique(np.stack([ids[hub[~opens]], ids[owner[~opens]]], 1), axis=0)
            yield _links(linked[:, 0], linked[:, 1])
            yield _links(ids[owner[opens]], ids[owner[opens]], band[opens])

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_band, last_id = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            band, ids = batch.column("band").to_numpy(), batch.column("a").to_numpy()
            same = band[1:] == band[:-1]
            a, b = ids[:-1][same], ids[1:][same]
            if band[0] == last_band:
                a, b = np.append(a, last_id), np.append(b, ids[0])
            last_band, last_id = band[-1], ids[-1]
            distinct = a != b
            yield pa.RecordBatch.from_arrays([pa.array(a[distinct]), pa.array(b[distinct])], ["a", "b"])

    found = signed.where("set_id is not null").select("set_id", "bands").mapInArrow(within, "a long, b long, band long")
    shared = (found.where("band is not null").select("band", "a").repartition("band")
              .sortWithinPartitions("band").mapInArrow(across, "a long, b long"))
    return found.where("band is null").select("a", "b").union(shared)


def linked_sets(sets: list[np.ndarray], group: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links (i, j) with similarity of at least ``percent`` that join ``group`` numbers.

    Sets of one group count as joined already.  Every pair of different groups is
    compared, until their groups are one.
    """
    group = group.copy()
    sizes = np.array([len(s) for s in sets], np.int64)
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(codes.max(initial=0) + 1, bool)
    found = []
    for i in range(len(sets)):
        near = np.flatnonzero((group != group[i]) & (100 * sizes >= percent * sizes[i]) & (100 * sizes[i] >= percent * sizes))
        if not len(near):
            continue
        own = codes[starts[i]:starts[i + 1]]
        marked[own] = True
        taken = sizes[near]
        before = np.cumsum(taken) - taken
        at = np.repeat(starts[near] - before, taken) + np.arange(int(taken.sum()))
        shared = np.add.reduceat(marked[codes[at]].astype(np.int64), before)
        marked[own] = False
        hits = near[100 * shared >= percent * (sizes[i] + taken - shared)]
        joined, first = np.unique(group[hits], return_index=True)
        found += [(i, int(hits[f])) for f in first]
        group[np.isin(group, joined)] = group[i]
    return found


def confirmed_links(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare the texts of each ``task``; ``grp`` names sets that are joined already.

    Texts whose shingle set isn't the expected ``set_id`` are left out.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in sorted_groups(batches, ["task"]):
            rows = task.combine_chunks()
            sets = shingle_sets(rows["text"].combine_chunks(), width)
            expected = rows["set_id"].to_numpy()
            kept = [i for i, s in enumerate(sets) if len(s) and set_hash(s) == expected[i]]
            _, group = np.unique(rows["grp"].to_numpy()[kept], return_inverse=True)
            links = linked_sets([sets[i] for i in kept], group, percent) if len(kept) > 1 else []
            if links:
                a, b = (np.array([expected[kept[i]] for i in side], np.int64) for side in zip(*links))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (members.select("task", "set_id", "grp", "text").repartition("task").sortWithinPartitions("task")
            .mapInArrow(compare, "a long, b long"))


def verified_components(documents: DataFrame, signed: DataFrame, width: int, percent: int,
                        task_shingles: int) -> DataFrame:
    """``id`` and ``component`` of the sets that have a confirmed link.

    A family over ``task_shingles`` is split: first into blocks, each with the
    family's first set in common; then all sets outside the family's largest group
    are compared with every block, so that no pair of different groups is left out.
    """
    families = connected_components(band_links(signed)).withColumnsRenamed({"id": "set_id", "component": "family"})
    known = signed.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))
    families = stored(known.join(families, "set_id"), "families")
    sizes = stored(families.groupBy("family").agg(
        F.ceil(F.sum("n") / task_shingles).cast("int").alias("blocks"), F.min("set_id").alias("hub")), "family-sizes")
    members = families.join(sizes, "family")
    block = F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("blocks")).cast("int")
    # Equal doc_ids may carry other texts: those are told apart by their set.
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    members = stored(texts.join(members.hint("shuffle_hash"), texts["doc_id"].eqNullSafe(members["doc_id"]))
                     .select("family", "set_id", "n", "blocks", "hub", "text", block.alias("block")), "family-texts")
    everywhere = F.explode(F.when(F.col("set_id") == F.col("hub"), F.sequence(F.lit(0), F.col("blocks") - 1))
                           .otherwise(F.array("block"))).alias("in_block")
    first = members.select("*", everywhere).select(
        F.xxhash64("family", "in_block").alias("task"), "set_id", F.col("set_id").alias("grp"), "text")
    links = stored(confirmed_links(first, width, percent), "confirmed")
    large = members.where("blocks > 1")
    if not large.isEmpty():
        groups = connected_components(links).withColumnRenamed("id", "set_id")
        large = stored(large.join(groups, "set_id", "left").withColumn("grp", F.coalesce("component", "set_id")), "large")
        counts = large.groupBy("family", "grp").agg(F.count("*").alias("size"), F.sum("n").alias("n"))
        main = counts.groupBy("family").agg(F.max_by("grp", F.struct("size", "grp")).alias("main"),
                                            (F.sum("n") - F.max(F.struct("size", "grp", "n"))["n"]).alias("rest"))
        main = stored(main.withColumn("chunks", F.ceil(F.col("rest") / task_shingles).cast("int")).where("rest > 0"), "main")
        large = large.join(main, "family")
        chunk = F.pmod(F.xxhash64("set_id", F.lit(2)), F.col("chunks")).cast("int")
        each_chunk = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("c")
        each_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("b")
        outside = large.where("grp != main").select("*", chunk.alias("c")).select("*", each_block)
        inside = large.select("*", F.col("block").alias("b")).select("*", each_chunk)
        grid = [side.select(F.xxhash64("family", "b", "c").alias("task"), "set_id", "grp", "text")
                for side in (outside, inside)]
        links = links.union(confirmed_links(grid[0].union(grid[1]), width, percent))
    return connected_components(links)


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80,
                    task_shingles: int = 4_000_000) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Texts are linked where their sets of ``width``-word shingles share at least
    ``percent`` of their union; ``component_id`` is the smallest ``doc_id`` reachable
    by links, and its document is kept.  A text without words, null or not, is
    linked with nothing and kept.  Equal rows get equal results; rows without
    ``doc_id`` count as linked like others but never name a component while one
    with an id is there; an empty table gives no rows; further columns are ignored.
    """
    signed = stored(signatures(documents, width), "signatures")
    components = verified_components(documents, signed, width, percent, task_shingles)
    named = (signed.where("set_id is not null").select("doc_id", "set_id")
             .join(components.withColumnRenamed("id", "set_id"), "set_id", "left")
             .select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component")))
    first = stored(named.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("size"))
                   .where("size > 1").drop("size"), "component-names")
    of_set = stored(named.select("set_id", "component").distinct().join(first, "component")
                    .select("set_id", "component_id"), "set-names")
    labelled = signed.drop("bands").join(of_set, "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return labelled.select("doc_id", "n_shingles", component.alias("component_id"),
                           F.col("doc_id").eqNullSafe(component).alias("kept"))


def without_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, with all its columns; of equal rows one stays."""
    found = near_duplicates(documents, width, percent)
    ids = stored(found.groupBy("doc_id").agg(F.count("*").alias("n"), F.max("kept").alias("kept"))
                 .where("n > 1 or not kept"), "dropped-ids")
    # The list grows with the corpus, so it is never broadcast; the texts move once.
    single = documents.join(ids.select("doc_id").hint("shuffle_hash"), "doc_id", "left_anti").select(documents.columns)
    repeated = ids.where("kept and doc_id is not null").select("doc_id")
    if repeated.isEmpty():
        return single
    doubled = documents.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.union(doubled.select(documents.columns))
