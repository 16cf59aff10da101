"""Token ids of whole texts with a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoplake.llm.textwords import joined

# How the vocabulary's texts are cut before merging: contractions, words,
# numbers and signs with one leading space, and white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# A space between white space: there a text can't be cut before each space.
_LONG_GAP = f"{_SPACE} (?:{_SPACE}|$)|^ (?:{_SPACE}|$)"
_OPEN_END = f"^$|^{_SPACE}|{_SPACE}$"
END_OF_TEXT = "<|endoftext|>"  # one token wherever it stands, the first id after the ranks


def default_ranks() -> str:
    """The rank file of the 50,257-entry vocabulary in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class WordTokenizer:
    """Encodes each distinct word once: merges never cross a word's start."""

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.size = len(ranks) + 1
        encoding = tiktoken.Encoding("words", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self._encode = encoding.encode_ordinary
        self._encode_whole = partial(encoding.encode, allowed_special="all")
        self._spaced = np.zeros(self.size, bool)
        self._spaced[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of each word with a space before it: all ids, and where each word's start and how many they are.

        All words are encoded as one text; there each begins with the only
        tokens that start with a space.  Words with white space at an end are
        encoded alone, as it would join the next word's space.
        """
        alone = pc.match_substring_regex(words, _OPEN_END).to_numpy(zero_copy_only=False)
        ids = np.array([] if alone.all() else self._encode(" " + joined(words.filter(pa.array(~alone)), " ")), np.uint32)
        begins = np.flatnonzero(self._spaced[ids])
        single = [self._encode(" " + word) for word in words.filter(pa.array(alone)).to_pylist()]
        lengths = np.zeros(len(words), np.int64)
        starts = np.zeros(len(words), np.int64)
        lengths[~alone] = np.diff(np.append(begins, len(ids)))
        starts[~alone] = begins
        lengths[alone] = [len(x) for x in single]
        starts[alone] = len(ids) + np.cumsum(lengths[alone]) - lengths[alone]
        return np.concatenate([ids, np.fromiter(chain.from_iterable(single), np.uint32)]), starts, lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, text after text, and the number of ids of each text."""
        texts = pc.fill_null(texts, "")
        whole = pc.or_(pc.match_substring_regex(texts, _LONG_GAP), pc.match_substring(texts, END_OF_TEXT)).to_numpy(zero_copy_only=False)
        plain = pc.if_else(pa.array(whole), "", texts)
        lists = pc.split_pattern(plain, " ")
        sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        words = lists.flatten()
        encoded = words.dictionary_encode()
        first = np.cumsum(sizes) - sizes
        openings = words.take(pa.array(first)).to_pylist()
        for i in np.flatnonzero(whole):
            openings[i] = texts[i].as_py()
        ids, starts, lengths = self._words(encoded.dictionary)
        codes = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        codes[first] = len(lengths) + np.arange(len(texts))  # a text's first word has no space before it
        opened = [self._encode_whole(opening) for opening in openings]
        more = np.array([len(x) for x in opened], np.int64)
        starts = np.concatenate([starts, len(ids) + np.cumsum(more) - more])
        lengths = np.concatenate([lengths, more])
        ids = np.concatenate([ids, np.fromiter(chain.from_iterable(opened), np.uint32)])
        taken = lengths[codes]
        ends = np.cumsum(taken)
        flat = ids[np.repeat(starts[codes] - (ends - taken), taken) + np.arange(int(taken.sum()))]
        return flat, np.add.reduceat(taken, first) if len(texts) else taken


@lru_cache(maxsize=2)
def tokenizer(ranks_path: str) -> WordTokenizer:
    """The tokenizer of this Python process, loaded once."""
    return WordTokenizer(ranks_path)
