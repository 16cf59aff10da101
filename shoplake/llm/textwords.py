"""Whole texts as arrays of word codes, a slice of a batch at a time."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


@dataclass
class Words:
    """Words of several texts: word ``i`` is ``vocabulary[codes[i]]`` of text ``doc[i]``;
    the words of text ``d`` are ``starts[d]:starts[d + 1]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    doc: np.ndarray
    starts: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each vocabulary entry, the same in every task."""
        return hash_strings(self.vocabulary)


def hash_strings(values: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of each string: the sum of its scrambled (position, byte) pairs."""
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset:values.offset + len(values) + 1]
    lengths = np.diff(offsets).astype(np.int64)
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    position = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix((position * 256 + data + 1).astype(np.uint64)))])
    ends = np.cumsum(lengths)
    return mix(sums[ends] - sums[ends - lengths] + lengths.astype(np.uint64))


def joined(values: pa.StringArray, separator: str) -> str:
    """All strings as one."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values), separator)[0].as_py()


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``max_bytes`` of text each (one row at least), so
    that memory does not depend on the number of long texts in a batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = np.flatnonzero(np.diff(group)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Split at ASCII white space (space, and tab to carriage return); ``lower``
    folds the letters A-Z only.  A null text has no words."""
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    doc = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    blank = pc.index(encoded.dictionary, "").as_py()  # left by white space at a text's ends
    if blank >= 0:
        real = codes != blank
        codes, doc = codes[real], doc[real]
    starts = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=len(texts)))]).astype(np.int64)
    return Words(encoded.dictionary, codes, doc, starts)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Groups of rows with equal ``keys``, from batches sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows, bool)
        for key in keys:
            values = batch.column(key).to_numpy(zero_copy_only=False)
            change[1:] |= values[1:] != values[:-1]
        first = tuple(batch.column(key)[0].as_py() for key in keys)
        change[0] = last is not None and first != last
        start = 0
        for cut in np.flatnonzero(change):
            if cut > start:
                held.append(batch.slice(start, cut - start))
            if held:
                yield pa.Table.from_batches(held)
            held, start = [], cut
        held.append(batch.slice(start))
        last = tuple(batch.column(key)[batch.num_rows - 1].as_py() for key in keys)
    if held:
        yield pa.Table.from_batches(held)


def char_ngrams(strings: pa.Array, sizes: tuple[int, ...], buckets: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of ``<string>``: a bucket for each, and the string it is from."""
    if not len(strings):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    chars = np.frombuffer(f"<{joined(strings, '><')}>".encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(strings).to_numpy(zero_copy_only=False).astype(np.int64) + 2
    owner = np.repeat(np.arange(len(strings)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(chars))  # characters up to the string's end
    rolling = np.full(len(chars), seed + 1, np.uint64)
    found, owners = [], []
    for n in range(1, max(sizes) + 1):
        upto = len(chars) - n + 1
        if upto <= 0:
            break
        rolling = rolling[:upto] * np.uint64(0x100000001B3) + chars[n - 1:] + np.uint64(1)
        if n in sizes:
            inside = left[:upto] >= n
            found.append(mix(rolling[inside]) % np.uint64(buckets))
            owners.append(owner[:upto][inside])
    return np.concatenate(found).astype(np.int64), np.concatenate(owners)


PUNCTUATION = ".,;:!?\"'()[]{}<>|*#$%&-_…“”‘’«»¿¡"


def normal_words(vocabulary: pa.StringArray) -> pa.StringArray:
    """Words in lower case without signs at their ends."""
    return pc.utf8_trim(pc.utf8_lower(vocabulary), characters=PUNCTUATION)
