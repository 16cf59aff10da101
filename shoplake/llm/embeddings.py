"""Near-duplicate embeddings by sorted projection passes.

In each pass vectors are ordered by their signs on a few random hyperplanes, concatenated, and
the order is cut into windows of neighbours, in which all pairs are compared.  Vectors with
equal signs always share a window: where a dense cluster makes such a run longer than a window, it is
compared block by block.  A close pair has equal signs with a chance that depends on its own
angle only, so the number of passes holds for any distribution of the vectors.  Links of all
passes form the components; inside them all pairs are compared to count the links exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.components import connected_components
from shoplake.llm.scratch import stored
from shoplake.llm.textwords import sorted_groups

SAMPLE = 1000


def same_sign(vectors: DataFrame, n: int) -> np.ndarray:
    """For pairs of a sample of the ``n`` vectors, the chance to lie on one side of a random hyperplane."""
    rows = vectors.select("embedding").sample(min(1.0, SAMPLE / max(n, 1)), seed=0).toArrow().column("embedding")
    sizes = np.array([len(v) for v in rows])
    chance = np.zeros((len(rows), len(rows)))
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        unit = _unit(rows.take(pa.array(at)).combine_chunks())
        chance[np.ix_(at, at)] = 1 - np.arccos(np.clip(unit @ unit.T, -1, 1)) / math.pi
    return chance[~np.eye(len(rows), dtype=bool)]


def plan_passes(n: int, chances: np.ndarray, threshold: float, window: int, miss: float, block: int) -> tuple[int, int]:
    """Hyperplanes of a pass, and passes after which a pair at ``threshold`` never had equal signs
    with a chance of at most ``miss``.

    Evenly spread vectors get runs of about ``window``.  Where the sampled ``chances`` show
    denser ones, more planes are taken as long as shorter runs save more than further
    passes cost; comparing with ``block`` others counts as much as moving a vector.
    """
    fewest = max(0, math.ceil(math.log2(max(n, 1) / window)))
    plans = []
    for planes in range(fewest, min(fewest + 12, 62) + 1):
        agree = (1 - math.acos(threshold) / math.pi) ** planes
        passes = math.ceil(math.log(miss) / math.log1p(-min(agree, 0.99))) if planes else 1
        others = n * float(np.mean(chances ** planes)) if len(chances) else 0.0
        plans.append((passes * (1 + others / block), planes, passes))
    return min(plans)[1:]


def comparable(embedding: Column) -> Column:
    """Whether a vector has a direction: not null, only finite components, not all zero."""
    odd = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(embedding, lambda x: x != 0), F.lit(False))


def _unit(column: pa.Array) -> np.ndarray:
    """Equally long vectors in double precision, scaled to length 1."""
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def joining_links(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Links that suffice to connect what ``linked`` connects; its rows are the vectors
    ``left``, its columns the vectors ``right``."""
    group, found = np.arange(max(left.max(), right.max()) + 1), []
    for i in np.flatnonzero(linked.any(axis=1)):
        own = group[left[i]]
        hits = right[linked[i]]
        hits = hits[group[hits] != own]
        if len(hits):
            joined, first = np.unique(group[hits], return_index=True)
            found += [(int(left[i]), int(hits[f])) for f in first]
            group[np.isin(group, joined)] = own
    return found


def _in_blocks(rows: DataFrame, keys: list[str], *columns: str) -> DataFrame:
    """Rows dealt out so that each two ``blocks`` of a group (rows with equal ``keys``) meet in one ``task``."""
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = (rows.withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    task = F.xxhash64(*keys, F.least("own", "other"), F.greatest("own", "other"))
    return (placed.select(task.alias("task"), "id", "own", "other", "embedding", *columns).repartition("task")
            .sortWithinPartitions("task"))


def _blocks(size: Column, block: int) -> Column:
    return F.ceil(size / block).cast("int").alias("blocks")


def neighbour_windows(codes: DataFrame, window: int, block: int) -> DataFrame:
    """The ``window`` of each ``turn`` and ``code``, and its number of ``blocks``.

    In the order of the codes, a window takes those that start within ``window`` places.  A code with more
    vectors than that has a window of its own.
    """
    counts = codes.groupBy("turn", "code").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("turn").orderBy("code").rowsBetween(Window.unboundedPreceding, -1)
    place = F.floor(F.coalesce(F.sum("n").over(earlier), F.lit(0)) / window)
    placed = counts.withColumn("window", 2 * place + F.when(F.col("n") > window, 1).otherwise(0))
    size = F.sum("n").over(Window.partitionBy("turn", "window"))
    return stored(placed.select("turn", "code", "window", _blocks(size, block)), "windows")


def _compared(batches: Iterator[pa.RecordBatch],
              threshold: float) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """The rows of each task, those of its two blocks (the same ones for a block with itself), and which link."""
    for group in sorted_groups(batches, ["task"]):
        if group.num_rows == 1:
            continue
        rows = group.combine_chunks().to_batches()[0]
        side = rows.column("own").to_numpy()
        left, right = np.flatnonzero(side == side.min()), np.flatnonzero(side == side.max())
        same = side.min() == side.max()
        if same and not (rows.column("other").to_numpy() == side).all():
            continue  # the other block is empty
        unit = _unit(rows.column("embedding"))
        linked = unit[left] @ unit[right].T >= threshold
        if same:
            np.fill_diagonal(linked, False)
        yield rows, left, right, linked


def window_links(vectors: DataFrame, planes: int, passes: int, threshold: float, window: int, block: int, seed: int = 0) -> DataFrame:
    """Links ``a``, ``b`` that connect all vectors which link and share a window in some pass."""

    def projected(with_vectors: bool):
        names = ["turn", "code", "id", "embedding"] if with_vectors else ["turn", "code"]

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            normals: dict[int, np.ndarray] = {}
            for batch in batches:
                sizes = batch.column("size").to_numpy()
                for size in np.unique(sizes):
                    rows = batch.filter(pa.array(sizes == size))
                    if size not in normals:
                        normals[size] = np.random.default_rng([seed, int(size)]).standard_normal((passes, size, planes))
                    unit = _unit(rows.column("embedding"))
                    for turn in range(passes):
                        code = (unit @ normals[size][turn] > 0) @ (1 << np.arange(planes, dtype=np.int64)[::-1])
                        columns = [pa.array(np.full(len(code), turn * 1_000_000 + size, np.int64)),
                                   pa.array(code.astype(np.int64)), rows.column("id"), rows.column("embedding")]
                        yield pa.RecordBatch.from_arrays(columns[:len(names)], names)

        return project

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, left, right, linked in _compared(batches, threshold):
            if links := joining_links(linked, left, right):
                a, b = np.array(links).T
                ids = rows.column("id").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    sized = vectors.withColumn("size", F.size("embedding").cast("long")).select("id", "size", "embedding")
    windows = neighbour_windows(sized.mapInArrow(projected(False), "turn long, code long"), window, block)
    coded = sized.mapInArrow(projected(True), f"turn long, code long, id long, embedding {kind}")
    return _in_blocks(coded.join(windows, ["turn", "code"]), ["turn", "window"]).mapInArrow(link, "a long, b long")


def count_links(members: DataFrame, threshold: float, block: int) -> DataFrame:
    """``id`` and ``links``: how many vectors of its component each vector links to.

    ``n`` is how often a vector occurs.  Components over ``block`` vectors are compared
    block by block, each pair of blocks in a task of its own.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, left, right, linked in _compared(batches, threshold):
            n, ids = rows.column("n").to_numpy(), rows.column("id").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids[left]), pa.array(linked @ n[right])], ["id", "links"])
            if left[0] != right[0]:
                yield pa.RecordBatch.from_arrays([pa.array(ids[right]), pa.array(n[left] @ linked)], ["id", "links"])

    sizes = members.groupBy("component").agg(_blocks(F.count("*"), block))
    placed = _in_blocks(members.join(sizes, "component"), ["component"], "n")
    return placed.mapInArrow(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.95, window: int = 1024,
                           miss: float = 1e-6, block: int = 2048) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Vectors link where their cosine is at least ``threshold``; equal vectors are
    compared once.  Vectors that are null, all zero or hold null or non-finite
    components link with nothing, as do vectors of different lengths.  Rows with
    equal ids are vectors of their own; further columns are ignored; an empty
    table gives no rows.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    distinct = (rows.where(comparable(F.col("embedding"))).groupBy("embedding")
                .agg(F.min("vec_id").alias("first"), F.count("*").alias("n")))
    distinct = stored(distinct.withColumn("id", F.monotonically_increasing_id()), "vectors")
    n = distinct.count()
    planes, passes = plan_passes(n, same_sign(distinct, n), threshold, window, miss, block)
    components = stored(connected_components(window_links(distinct, planes, passes, threshold, window, block)), "components")
    members = distinct.join(components, "id")
    links = count_links(members, threshold, block)
    names = members.groupBy("component").agg(F.min("first").alias("component_id"))
    known = stored(distinct.join(components.join(names, "component").drop("component"), "id", "left").join(links, "id", "left")
                   .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                           F.coalesce("component_id", "first").alias("component_id")), "vector-links")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
