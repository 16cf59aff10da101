"""Byte-level BPE as relational queries: encoding texts to token ids, and ids back to bytes.

Each Spark task runs its rows through an in-process DuckDB database.  To encode, the
distinct words of a slice of texts become rows of (word, position, token), one for each
byte.  A recursive query joins neighbouring tokens with the table of merges and contracts
the pair of lowest rank in every word, the leftmost first where two overlap, until no
pair merges.  To decode, tokens are joined with the vocabulary and aggregated in order.

Both take any number of texts and any length: a task holds a few megabytes of text, or
one text, at a time.  A null text is an empty one, without ids.  Equal texts get equal
ids.  An empty table gives an empty one.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoplake.llm.textwords import text_slices
from shoplake.llm.tokens import PIECES

SLICE_BYTES = 2 << 20
DECODED_AT_ONCE = 1 << 19  # ids
KNOWN_WORDS = 600_000  # a process remembers the ids of so many words

# Merged tokens are named by their rank, so the lowest merge of a word is its smallest new id.
# All places of that merge are contracted together, every other one in a run of overlapping
# places: a merge of higher rank can't come between, as a pair that holds the new token
# always ranks after it.  ``repeats`` counts the places of the merge right before a token.
# Positions go on from word to word, so one order of a single number serves all windows.
CONTRACT = """
WITH RECURSIVE state(word, position, id, finished) AS (
    SELECT word, position, id, false FROM letters
    UNION ALL
    (WITH pairs AS (
        SELECT word, position, place, state.id, merges.id AS merged
        FROM (SELECT word, position, id, row_number() OVER tokens AS place,
                     CASE WHEN lead(word) OVER tokens = word THEN lead(id) OVER tokens END AS following
              FROM state WHERE NOT finished WINDOW tokens AS (ORDER BY position)) AS state
        LEFT JOIN merges ON merges.first_id = state.id AND merges.second_id = state.following),
    ranked AS (
        SELECT pairs.*, lowest
        FROM pairs JOIN (SELECT word, min(merged) AS lowest FROM pairs GROUP BY word) USING (word)),
    runs AS (
        SELECT *, place - 1 - coalesce(
            last_value(CASE WHEN (merged = lowest) IS NOT TRUE THEN place END IGNORE NULLS)
            OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS repeats
        FROM ranked)
    SELECT word, position, CASE WHEN merged = lowest THEN merged ELSE id END, lowest IS NULL
    FROM runs WHERE lowest IS NULL OR repeats % 2 = 0)
)
SELECT word, id FROM state WHERE finished ORDER BY position
"""

# The database works in one thread, so rows are aggregated in the order of the inner query.
DECODE = """
SELECT text, unhex(string_agg(digits, '')) AS decoded
FROM (SELECT text, digits FROM tokens JOIN vocabulary USING (id) ORDER BY position) GROUP BY text
"""


def merge_table(ranks: dict[bytes, int]) -> list[tuple[int, int, int]]:
    """``(first, second, merged)`` for every token of two or more bytes that merges build.

    A token's two parts are what its own bytes merge into just before the last merge.
    No other neighbours can ever form it, since merges inside its bytes always come in
    the same order.
    """
    merges = []
    for token, rank in ranks.items():
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            joined = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
            lowest = min(joined)
            if lowest == len(ranks):
                break
            at = joined.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            first, second = ranks[parts[0]], ranks[parts[1]]
            if len(parts[0]) > 1 and first > rank or len(parts[1]) > 1 and second > rank:
                raise ValueError(f"token {rank} ranks before its own parts, so this isn't a table of merges")
            merges.append((first, second, rank))
    return merges


def _ranges(characters: set[str]) -> list[tuple[int, int]]:
    codes = np.array(sorted(map(ord, characters)), np.int64)
    return [(int(run[0]), int(run[-1])) for run in np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1) if len(run)]


class _Pieces:
    """Splits texts as the vocabulary's own library does, which may know fewer letters and
    numbers than the newest Unicode; it takes the others for signs."""

    def __init__(self, byte_ranks: dict[bytes, int]):
        import regex
        import tiktoken

        def unknown(kind: str) -> set[str]:
            every = "".join(regex.findall(kind, "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))))
            known = tiktoken.Encoding("kind", pat_str=kind, mergeable_ranks=byte_ranks, special_tokens={})
            return set(every) - set(known.decode(known.encode_ordinary(every)))

        newer = _ranges(unknown(r"\p{L}") | unknown(r"\p{N}"))
        self._newer = f"[{''.join(f'\\x{{{a:x}}}-\\x{{{b:x}}}' for a, b in newer)}]" if newer else None
        signs = "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in newer)
        self._split = regex.compile(PIECES)
        self._split_newer = regex.compile(
            PIECES.replace(r"[^\s\p{L}\p{N}]", "SIGN").replace(r"\p{L}", rf"[\p{{L}}--[{signs}]]")
            .replace(r"\p{N}", rf"[\p{{N}}--[{signs}]]").replace("SIGN", rf"(?:[^\s\p{{L}}\p{{N}}]|[{signs}])"),
            regex.V1) if newer else self._split

    def split(self, texts: pa.Array) -> list[list[str]]:
        with_newer = pc.match_substring_regex(texts, self._newer).to_pylist() if self._newer else [False] * len(texts)
        return [(self._split_newer if newer else self._split).findall(text)
                for text, newer in zip(texts.to_pylist(), with_newer)]


class BytePairs:
    """A vocabulary and its merges in a database of this Python process."""

    def __init__(self, ranks_path: str):
        import duckdb

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._pieces = _Pieces({token: rank for token, rank in ranks.items() if len(token) == 1})
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        first, second, merged = zip(*merge_table(ranks))
        self._create("merges", first_id=pa.array(first, pa.int32()), second_id=pa.array(second, pa.int32()),
                     id=pa.array(merged, pa.int32()))
        self._create("vocabulary", id=pa.array(ranks.values(), pa.int32()), digits=pa.array([t.hex() for t in ranks]))
        # Words with their ids: at first the vocabulary's entries, each of which is one token.
        self._vocabulary = (pa.array(ranks, pa.binary()), np.fromiter(ranks.values(), np.int32), np.ones(len(ranks), np.int64))
        self._known = self._vocabulary

    def _create(self, table: str, **columns: pa.Array) -> None:
        self._database.register("given", pa.table(columns))
        self._database.execute(f"CREATE TABLE {table} AS FROM given")
        self._database.unregister("given")

    def _query(self, sql: str, table: str, **columns: np.ndarray) -> pa.Table:
        self._database.register(table, pa.table(columns))
        found = self._database.sql(sql).to_arrow_table()
        self._database.unregister(table)
        return found

    def _learn(self, words: pa.Array) -> None:
        """Merge distinct words and remember their ids."""
        sizes = pc.binary_length(words).to_numpy().astype(np.int64)
        letters = self._byte_ids[np.frombuffer(b"".join(words.to_pylist()), np.uint8)]
        merged = self._query(CONTRACT, "letters", id=letters, word=np.repeat(np.arange(len(words), dtype=np.int32), sizes),
                             position=np.arange(len(letters), dtype=np.int32))
        known, ids, lengths = self._known
        self._known = (pa.concat_arrays([known, words]), np.concatenate([ids, merged["id"].to_numpy()]),
                       np.concatenate([lengths, np.bincount(merged["word"].to_numpy(), minlength=len(words))]))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = self._pieces.split(pc.fill_null(texts, ""))
        encoded = pa.array(chain.from_iterable(split), pa.string()).dictionary_encode()
        words = encoded.dictionary.cast(pa.binary())
        entries = pc.index_in(words, self._known[0])
        if len(self._known[0]) + entries.null_count > KNOWN_WORDS:
            self._known = self._vocabulary
            entries = pc.index_in(words, self._known[0])
        if entries.null_count:
            new, first_new = entries.is_null(), len(self._known[0])
            self._learn(words.filter(new))
            entries = pc.replace_with_mask(entries, new, pa.array(np.arange(first_new, len(self._known[0]), dtype=np.int32)))
        _, ids, lengths = self._known
        codes = entries.to_numpy()[encoded.indices.to_numpy(zero_copy_only=False)]
        taken = lengths[codes]
        ends = np.cumsum(taken)
        starts = np.cumsum(lengths) - lengths
        flat = ids[np.repeat(starts[codes] - ends + taken, taken) + np.arange(int(taken.sum()))].astype("<u4")
        borders = np.concatenate([[0], ends])[np.cumsum([0, *map(len, split)])] * 4
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(borders), pa.py_buffer(flat)])

    def decode(self, ids: pa.Array) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        numbers = [np.frombuffer(text or b"", "<u4") for text in ids.to_pylist()]
        flat = np.concatenate([np.empty(0, "<u4"), *numbers]).astype(np.int32)
        text = np.repeat(np.arange(len(numbers), dtype=np.int32), [len(n) for n in numbers])
        decoded = [[] for _ in numbers]
        for start in range(0, len(flat), DECODED_AT_ONCE):
            part = slice(start, start + DECODED_AT_ONCE)
            found = self._query(DECODE, "tokens", id=flat[part], text=text[part], position=np.arange(len(flat[part]), dtype=np.int32))
            for at, piece in zip(found["text"].to_pylist(), found["decoded"].to_pylist()):
                decoded[at].append(piece)
        return [b"".join(pieces) for pieces in decoded]


@lru_cache(maxsize=2)
def byte_pairs(ranks_path: str) -> BytePairs:
    """The vocabulary of this Python process, loaded once."""
    return BytePairs(ranks_path)


def encode_texts(documents: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every row's whole ``text``: little-endian unsigned 32-bit integers.

    ``ranks_path`` is a rank file that every executor can open.  Text that looks like a
    special token is ordinary text.  Further columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=SLICE_BYTES):
            ids = byte_pairs(ranks_path).encode(part.column("text")).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the bytes of the text that the ids stand for.

    The ids are as :func:`encode_texts` gives them; null stands for none.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "ids", SLICE_BYTES):
            decoded = pa.array(byte_pairs(ranks_path).decode(part.column("ids")), pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns, decoded], ["doc_id", "ids", "decoded"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")
