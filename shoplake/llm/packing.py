"""Packing documents into fixed token windows with related neighbours.

A window starts with a seed document; a BM25 index over a shard of the corpus
returns its nearest unused neighbours, which fill the window greedily.  The
index is sharded: each shard holds a bounded number of tokens and is built and
used inside one task, while document frequencies cover the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.scratch import stored
from shoplake.llm.textwords import text_slices
from shoplake.llm.tokens import tokenizer

END_ID = 1
K1, B = 1.2, 0.75
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")


def tokenized(documents: DataFrame, ranks_path: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id`` and ``ids``: little-endian 32-bit token ids of the whole text, then ``end_id``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(ranks_path)
        for part in text_slices(batches):
            flat, sizes = encoder.encode(part.column("text"))
            flat = np.insert(flat, np.cumsum(sizes), end_id).astype("<u4")
            ends = np.concatenate([[0], np.cumsum(sizes + 1) * 4]).astype(np.int32)
            ids = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(flat)])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def _ids(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), "<u4") for x in column]


def document_frequencies(tokens: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each token id; as long as the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            for ids in _ids(batch.column("ids")):
                seen = np.zeros(size, bool)
                seen[ids] = True
                held += seen
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["token", "n"])

    rows = tokens.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    total = np.zeros(size, np.int64)
    for token, n in rows.toPandas().itertuples(index=False):
        total[token] = n
    return total


class Shard:
    """An inverted index over text pieces, from which windows are filled."""

    def __init__(self, pieces: list[np.ndarray], idf: np.ndarray, query_terms: int):
        self.sizes = np.array([len(p) for p in pieces], np.int64)
        owner = np.repeat(np.arange(len(pieces), dtype=np.int64), self.sizes)
        keys, tf = np.unique(np.concatenate(pieces).astype(np.int64) * len(pieces) + owner, return_counts=True)
        term, piece = np.divmod(keys, len(pieces))
        norm = K1 * (1 - B + B * self.sizes / self.sizes.mean())
        weight = idf[term] * tf * (K1 + 1) / (tf + norm[piece])
        first = np.flatnonzero(np.diff(term, prepend=-1))
        last = np.append(first[1:], len(term))
        self.piece, self.weight = piece, weight
        self.free = np.ones(len(pieces), bool)
        # The strongest terms of each piece are its query; a term that no
        # other piece of the shard holds can't find one.
        slot = np.repeat(np.arange(len(first)), last - first)
        shared = (last - first > 1)[slot]
        by_piece = np.lexsort((-weight * shared, piece))
        starts = np.searchsorted(piece[by_piece], np.arange(len(pieces) + 1))
        self.queries = [slot[by_piece[a:min(b, a + query_terms)]] for a, b in zip(starts[:-1], starts[1:])]
        self.first, self.last = first, last

    def neighbours(self, seed: int, most: int = 48) -> np.ndarray:
        """Free pieces by falling BM25 score against the seed's strongest terms."""
        spans = [slice(self.first[t], self.last[t]) for t in self.queries[seed]]
        if not spans:
            return np.empty(0, np.int64)
        scores = np.bincount(np.concatenate([self.piece[s] for s in spans]),
                             np.concatenate([self.weight[s] for s in spans]), len(self.free))
        scores *= self.free
        top = np.argpartition(-scores, most)[:most] if len(scores) > most else np.arange(len(scores))
        top = top[scores[top] > 0]
        return top[np.argsort(-scores[top], kind="stable")]


def fill_windows(pieces: list[np.ndarray], idf: np.ndarray, window: int,
                 query_terms: int = 12) -> Iterator[list[tuple[int, int, int]]]:
    """Windows as lists of (piece, start, length), each piece used up exactly once.

    Neighbours that fit whole are taken by falling score; then the best one left
    is cut to fill the window, and its rest stays available.  Only the last
    window can be short.
    """
    shard = Shard(pieces, idf, query_terms)
    free, left, begun = shard.free, shard.sizes.copy(), np.zeros(len(pieces), np.int64)
    order = np.argsort(-left, kind="stable")
    seed_at = 0

    def take(i: int, room: int) -> tuple[int, int, int]:
        n = min(int(left[i]), room)
        part = (i, int(begun[i]), n)
        begun[i] += n
        left[i] -= n
        free[i] = left[i] > 0
        return part

    while True:
        while seed_at < len(order) and not free[order[seed_at]]:
            seed_at += 1
        if seed_at == len(order):
            return
        seed = int(order[seed_at])
        parts, room = [take(seed, window)], window
        room -= parts[0][2]
        if room:
            near = shard.neighbours(seed)
            for i in near[left[near] <= room]:
                if left[i] <= room:
                    parts.append(take(int(i), room))
                    room -= parts[-1][2]
            for i in near:
                if room and free[i]:
                    parts.append(take(int(i), room))
                    room -= parts[-1][2]
        at = seed_at
        while room and at < len(order):  # without neighbours: the next free pieces
            if free[order[at]]:
                parts.append(take(int(order[at]), room))
                room -= parts[-1][2]
            at += 1
        yield parts


def pack_documents(documents: DataFrame, ranks_path: str, window: int = 2048,
                   shard_tokens: int = 2_000_000, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document with its place in a sequence of ``window`` tokens.

    ``ids`` holds the piece's token ids (little-endian, 32 bits); reading a
    ``sequence_id`` by ``offset`` gives the training sequence.  Windows that one
    document fills alone stay whole; the tails and short documents are packed by
    retrieval.  Every id lies in exactly one piece.  A null or empty text is its
    end token; rows with equal or null ids are packed one by one; an empty table
    gives no rows; further columns are ignored.
    """
    tokens = stored(tokenized(documents, ranks_path, end_id), "tokens")
    size = max(tokenizer(ranks_path).size, end_id + 1)
    frequency = document_frequencies(tokens, size)
    idf = np.log1p((frequency.max(initial=0) - frequency + 0.5) / (frequency + 0.5))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 36
        docs: list = []
        texts: list[np.ndarray] = []
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            rows = []
            for doc, ids in enumerate(texts):
                for start in range(0, len(ids) - window + 1, window):
                    rows.append((doc, start, window, sequence, 0))
                    sequence += 1
            tails = [(doc, len(ids) // window * window) for doc, ids in enumerate(texts) if len(ids) % window]
            if tails:
                for parts in fill_windows([texts[doc][start:] for doc, start in tails], idf, window):
                    offset = 0
                    for i, start, length in parts:
                        rows.append((tails[i][0], tails[i][1] + start, length, sequence, offset))
                        offset += length
                    sequence += 1
            for at in range(0, len(rows), 4096):
                doc, start, length, seq, offset = (np.array(c, np.int64) for c in zip(*rows[at:at + 4096]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([docs[d] for d in doc], pa.int64()), pa.array(start), pa.array(length),
                     pa.array([len(texts[d]) for d in doc], pa.int64()), pa.array(seq), pa.array(offset),
                     pa.array([texts[d][s:s + n].tobytes() for d, s, n in zip(doc, start, length)], pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), _ids(batch.column("ids"))):
                docs.append(doc)
                texts.append(ids.copy())
                held += len(ids)
                if held >= shard_tokens:
                    yield from flush()
                    docs, texts, held = [], [], 0
        if docs:
            yield from flush()

    return tokens.mapInArrow(pack, PIECES)
