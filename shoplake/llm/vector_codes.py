"""Vectors compressed to codes: one byte-sized codebook index for each part of a vector.

Every vector is turned into integers and cut into parts.  Each part position has a codebook,
improved by rounds of Lloyd's method.  A task assigns its parts with two trees, one over the
parts and one over the codebook's entries.  Pairs of nodes are compared by the distances
between their boxes: entries that can't be nearest to any part of a node are dropped, a node
left with one entry is assigned as a whole with its cached sum, and only what remains at the
leaves is compared part by part, in integers.  So the result is exactly that of comparing all
parts with all entries.  Only sums by entry leave the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAF = 16  # parts in a leaf, about
LARGEST = 1 << 28  # up to here sums of squares fit into 64 bits
_FAR = np.int64(1) << 40


class _Tree(NamedTuple):
    """Points in an order in which every node is a range; ``boxes`` has the corners of all nodes, level by level."""

    order: np.ndarray
    borders: np.ndarray  # of the leaves
    boxes: list[tuple[np.ndarray, np.ndarray]]


def _build(points: np.ndarray, leaf: int) -> _Tree:
    """Halve the nodes along their widest dimension down to ``leaf`` points or fewer."""
    n, depth = len(points), 0
    while n > leaf << depth:
        depth += 1
    order = np.arange(n)
    for level in range(depth):
        borders = np.arange((1 << level) + 1) * n >> level
        node, placed = np.repeat(np.arange(1 << level), np.diff(borders)), points[order]
        spread = np.maximum.reduceat(placed, borders[:-1]) - np.minimum.reduceat(placed, borders[:-1])
        order = order[np.lexsort((placed[np.arange(n), spread.argmax(axis=1)[node]], node))]
    borders = np.arange((1 << depth) + 1) * n >> depth
    filled = np.diff(borders) > 0
    low = np.full((1 << depth, points.shape[1]), _FAR)
    high = -low
    low[filled] = np.minimum.reduceat(points[order], borders[:-1][filled])
    high[filled] = np.maximum.reduceat(points[order], borders[:-1][filled])
    boxes = [(low, high)]
    for _ in range(depth):
        low, high = np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2])
        boxes.insert(0, (low, high))
    return _Tree(order, borders, boxes)


def _squared(distances: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", distances, distances)


def _children(nodes: np.ndarray) -> np.ndarray:
    return (2 * nodes[:, None] + np.arange(2)).ravel()


def assign(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest of ``entries`` for each point (the first of equally near ones), and by entry the
    sum and number of its points."""
    tree, book = _build(points, LEAF), _build(entries, 1)
    placed = points[tree.order]
    running = np.concatenate([np.zeros((1, points.shape[1]), np.int64), placed.cumsum(axis=0)])
    code = np.zeros(len(points), np.int64)  # in the tree's order
    sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
    depth = len(tree.boxes) - 1
    nodes, groups, level, book_level = np.zeros(1, np.int64), np.zeros(1, np.int64), 0, 0
    while True:
        (low, high), (book_low, book_high) = tree.boxes[level], book.boxes[book_level]
        gap = np.maximum(0, np.maximum(book_low[groups] - high[nodes], low[nodes] - book_high[groups]))
        reach = np.maximum(book_high[groups] - low[nodes], high[nodes] - book_low[groups])
        filled = book_low[groups, 0] < _FAR
        bound = np.full(1 << level, np.iinfo(np.int64).max)
        np.minimum.at(bound, nodes[filled], _squared(reach[filled]))
        possible = filled & (_squared(np.where(filled[:, None], gap, 0)) <= bound[nodes])
        nodes, groups = nodes[possible], groups[possible]
        if book_level == len(book.boxes) - 1:
            certain = np.bincount(nodes, minlength=1 << level)[nodes] == 1
            entry = book.order[book.borders[groups[certain]]]
            starts, ends = (tree.borders[(nodes[certain] + side) << (depth - level)] for side in (0, 1))
            np.add.at(sums, entry, running[ends] - running[starts])
            np.add.at(counts, entry, ends - starts)
            inside = np.repeat(starts - np.cumsum(ends - starts) + (ends - starts), ends - starts) + np.arange((ends - starts).sum())
            code[inside] = np.repeat(entry, ends - starts)
            nodes, groups = nodes[~certain], groups[~certain]
            if level == depth or not len(nodes):
                break
        if level < depth:
            nodes, groups, level = _children(nodes), np.repeat(groups, 2), level + 1
        if book_level < len(book.boxes) - 1:
            nodes, groups, book_level = np.repeat(nodes, 2), _children(groups), book_level + 1
    sizes = np.diff(tree.borders)[nodes]
    point = np.repeat(tree.borders[nodes] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    entry = np.repeat(book.order[book.borders[groups]], sizes)
    distance = _squared(placed[point] - entries[entry])
    nearest = np.full(len(points), np.iinfo(np.int64).max)
    np.minimum.at(nearest, point, distance)
    tied = distance == nearest[point]
    uncertain = np.unique(point)
    code[uncertain] = len(entries)
    np.minimum.at(code, point[tied], entry[tied])
    np.add.at(sums, code[uncertain], placed[uncertain])
    np.add.at(counts, code[uncertain], 1)
    found = np.empty_like(code)
    found[tree.order] = code
    return found, sums, counts


class Codebooks(NamedTuple):
    """Integer ``entries``: part position, entry, component."""

    entries: np.ndarray

    def sha256(self) -> str:
        """A digest of all components as decimal numbers, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has finite components only."""
    infinite = float("inf")
    return vectors.where(F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < infinite), F.lit(False))))


def _integers(vectors: pa.Array, parts: int, scale: int) -> np.ndarray:
    """Vectors of one length as integers: row, part position, component."""
    lengths = pc.unique(pc.list_value_length(vectors)).to_pylist()
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(lengths) > 1 or lengths and (lengths[0] == 0 or lengths[0] % parts):
        raise ValueError(f"vectors need one length, a multiple of {parts}; these have {lengths}")
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"components must be at most {LARGEST // scale} in size")
    return values.astype(np.int64).reshape(len(vectors), parts, -1) if len(vectors) else np.empty((0, parts, 1), np.int64)


def _improved(vectors: DataFrame, entries: np.ndarray, scale: int) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(entries), np.zeros(entries.shape[:2], np.int64)
        for batch in batches:
            points = _integers(batch.column("embedding"), len(entries), scale)
            for part in range(len(entries)) if len(points) else ():
                _, more, n = assign(points[:, part], entries[part])
                sums[part] += more
                counts[part] += n
        used = np.flatnonzero(np.repeat(counts.ravel(), entries.shape[2]))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used]),
                                          pa.array(counts.ravel()[used // entries.shape[2]])], ["place", "total", "n"])

    totals = (vectors.select("embedding").mapInArrow(add_up, "place long, total long, n long")
              .groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas())  # a row for each component
    improved = entries.copy()
    improved.ravel()[totals["place"].to_numpy()] = totals["total"].to_numpy() // totals["n"].to_numpy()
    return improved


def train_codebooks(embeddings: DataFrame, parts: int = 16, size: int = 64, rounds: int = 2, scale: int = 256) -> Codebooks:
    """Learn a codebook of ``size`` entries for each of ``parts`` part positions from all vectors.

    Components become ``floor(scale * x)``.  The first entries are the vectors of the smallest
    ``vec_id`` (of equal ids, the smaller vectors).  Rows whose ``embedding`` is null or has null
    or non-finite components take no part; repeated rows count each time.  A table with fewer vectors
    than ``size`` gives as many entries as it has, an empty table none.
    """
    vectors = _usable(embeddings)
    first = vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(size).collect()
    entries = _integers(pa.array([r.embedding for r in first], pa.list_(pa.float64())), parts, scale).transpose(1, 0, 2)
    for _ in range(rounds if len(first) else 0):
        entries = _improved(vectors, entries, scale)
    return Codebooks(np.ascontiguousarray(entries))


def encode_vectors(embeddings: DataFrame, codebooks: Codebooks, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label``, ``code`` and ``error`` of every row with a usable vector.

    ``code`` has two hexadecimal digits for each part, the nearest entry's index (the
    lower one of equally near entries); ``error`` is the squared distance to those entries.
    Further columns are ignored.
    """
    entries = codebooks.entries
    digits = np.array([f"{i:02x}" for i in range(entries.shape[1])], "S2")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _integers(batch.column("embedding"), len(entries), scale)
            if not len(points):
                continue
            codes = np.stack([assign(points[:, part], entries[part])[0] for part in range(len(entries))], axis=1)
            error = ((points - entries[np.arange(len(entries)), codes]) ** 2).sum(axis=(1, 2))
            text = np.ascontiguousarray(digits[codes]).view(f"S{2 * len(entries)}").ravel()
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(text.astype(str)), pa.array(error)],
                                             ["vec_id", "label", "code", "error"])

    rows = _usable(embeddings).select("vec_id", "label", "embedding")
    kinds = {name: rows.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    return rows.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")
