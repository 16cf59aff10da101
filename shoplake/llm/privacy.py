"""Removal of personal data, and of the words that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  The words of
documents that hold them are weighed by information content: how much a word tells
about a protected value is its pointwise mutual information with the value over the
corpus, as a share of what there is to know.  Words over the thresholds are
generalised to their kind or removed wherever they stand, in every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.scratch import stored
from shoplake.llm.textwords import hash_strings, normal_words, split_words, text_slices

KINDS = ("email", "ip", "card", "phone")
GENERALISED, REMOVED = "general", "removed"  # words that give a value away
# Possessive repeats: a failed match is never tried again from inside a run.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
FILTER_BITS = 24
BATCH_ROWS = 1 << 18


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def _emails(text: str) -> Iterator[Span]:
    taken = 0
    for domain in _DOMAIN.finditer(text):
        start = at = domain.start()
        while start > taken and _LOCAL.match(text, start - 1, start):
            start -= 1
        if start < at:
            taken = domain.end()
            yield Span(start, taken, "email")


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def _luhn(digits: list[int]) -> bool:
    doubled = (2 * d - 9 * (d > 4) for d in digits[-2::-2])
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def find_spans(text: str) -> list[Span]:
    """Personal data in a text by start, then kind; kinds may overlap.  Positions are code points."""
    found = list(_emails(text)) if "@" in text else []
    found += [Span(*m.span(), "ip") for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    found += [Span(*m.span(), "card") for m in _CARD.finditer(text)
              if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits)]
    if "+" in text:
        found += [Span(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def _nearby(text: str, spans: list[Span], around: int) -> Iterator[tuple[int, int, int]]:
    """(span, start, end) of up to ``around`` words on each side of a span."""
    reach = 24 * around
    for i, span in enumerate(spans):
        before = [m.span() for m in _WORD.finditer(text, max(0, span.start - reach), span.start)][-around:]
        after = [m.span() for m in _WORD.finditer(text, span.end, span.end + reach)][:around]
        for start, end in before + after:
            if all(end <= s.start or start >= s.end for s in spans):
                yield i, start, end


def _hashed(words: list[str]) -> np.ndarray:
    return hash_strings(normal_words(pa.array(words, pa.string()))).astype(np.int64)


def _free_words(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    """Positions of the words that touch none of ``spans``, which are sorted by start."""
    found, at, reached = [], 0, 0
    for match in _WORD.finditer(text):
        while at < len(spans) and spans[at].start < match.end():
            reached = max(reached, spans[at].end)
            at += 1
        if reached <= match.start():
            found.append(match.span())
    return found


def disclosing_words(documents: DataFrame, around: int = 8, least: int = 3, generalise: float = 0.8,
                     remove: float = 0.95) -> DataFrame:
    """``row`` (a document's hash) and ``words``: spans of words that reveal a protected value.

    A word and a value count as together in a document that holds both, at any distance.
    Their pair needs ``least`` different surroundings of the value, so that copies of one
    text prove nothing: one from each document, and all those with the word among the
    ``around`` nearest.  Word frequencies cover all documents.
    """

    def mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = []
            for row, text in zip(part.column("row").to_pylist(), part.column("text").to_pylist()):
                seen = set()
                for span in find_spans(text) if text else ():
                    value, scene = _value_and_scene(text, span)
                    found.append((row, value, scene, int(value not in seen)))
                    seen.add(value)
            if found:
                row, value, scene, n = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row), pa.array(hash_strings(pa.array(value)).astype(np.int64)),
                     pa.array(hash_strings(pa.array(scene)).astype(np.int64)), pa.array(n)], ["row", "value", "scene", "n"])

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            held, size = [], 0
            for text, wanted in zip(part.column("text").to_pylist(), part.column("values").to_pylist()):
                spans, wanted = find_spans(text), set(wanted)
                words = _free_words(text, spans)
                if not words:
                    continue
                terms = np.unique(_hashed([text[start:end] for start, end in words]))
                values, scenes = zip(*(_value_and_scene(text, span) for span in spans))
                values = hash_strings(pa.array(values)).astype(np.int64).tolist()
                scenes = hash_strings(pa.array(scenes)).astype(np.int64).tolist()
                seen = set()
                for value, scene in zip(values, scenes):
                    if value in wanted and value not in seen:
                        seen.add(value)
                        held.append((np.full(len(terms), value), terms, np.full(len(terms), scene), np.ones(len(terms), np.int64)))
                        size += len(terms)
                        if size > BATCH_ROWS:
                            yield _pair_rows(held)
                            held, size = [], 0
                near = [(i, text[start:end]) for i, start, end in _nearby(text, spans, around) if values[i] in wanted]
                if near:
                    at, words_near = zip(*near)
                    held.append((np.array([values[i] for i in at]), _hashed(list(words_near)),
                                 np.array([scenes[i] for i in at]), np.zeros(len(at), np.int64)))
                    size += len(at)
            if held:
                yield _pair_rows(held)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = split_words(part.column("text"), lower=False)
            terms = normal_words(words.vocabulary).dictionary_encode()
            number = terms.indices.to_numpy(zero_copy_only=False).astype(np.int64)[words.codes]
            size = max(len(terms.dictionary), 1)
            held = np.bincount(np.unique(words.doc.astype(np.int64) * size + number) % size, minlength=size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hash_strings(terms.dictionary).astype(np.int64)), pa.array(held[:len(terms.dictionary)])],
                ["term", "n"])

    rows = documents.select("row", "text")
    total = documents.count()
    found = stored(rows.mapInArrow(mentions, "row long, value long, scene long, n long"), "mentions")
    # A value with fewer surroundings can't have enough of them with any word.
    values = stored(found.groupBy("value").agg(F.sum("n").alias("with_value"), F.countDistinct("scene").alias("scenes"))
                    .where((F.col("scenes") >= least) & (F.col("with_value") < total)).drop("scenes"), "values")
    holders = stored(found.join(values, "value").groupBy("row").agg(F.collect_set("value").alias("values")), "holders")
    pairs = rows.join(holders, "row").select("text", "values").mapInArrow(
        together, "value long, term long, scene long, n long")
    pairs = (pairs.groupBy("value", "term", "scene").agg(F.sum("n").alias("n")).groupBy("value", "term")
             .agg(F.sum("n").alias("together"), F.count("*").alias("scenes")).where(F.col("scenes") >= least))
    terms = rows.mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("with_term"))
    content = F.log2(F.lit(float(total)) / F.col("with_value"))
    told = F.log2(F.col("together") * float(total) / (F.col("with_value") * F.col("with_term")))
    kind = F.when(F.max("disclosure") >= remove, REMOVED).otherwise(GENERALISED)
    judged = stored(pairs.join(values, "value").join(terms, "term").withColumn("disclosure", told / content)
                    .where(F.col("disclosure") >= generalise).groupBy("term").agg(kind.alias("kind")), "disclosures")
    spans = _occurrences(rows, judged).join(judged, "term")
    return stored(spans.groupBy("row", "start", "end").agg(F.first("kind").alias("kind")).groupBy("row")
                  .agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("words")), "disclosing")


def _value_and_scene(text: str, span: Span) -> tuple[str, str]:
    """A protected value's name, and the text around it."""
    return f"{span.kind}:{text[span.start:span.end].lower()}", text[max(0, span.start - 40):span.end + 40]


def _pair_rows(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], ["value", "term", "scene", "n"])


def _occurrences(rows: DataFrame, judged: DataFrame) -> DataFrame:
    """``row``, ``term``, ``start`` and ``end`` of all words that may be in ``judged``.

    Every task holds a bitmap of the terms' last bits, of one size for any number of terms;
    the caller's join drops what only shares those bits.
    """
    places = judged.select(F.col("term").bitwiseAND((1 << FILTER_BITS) - 1).alias("place")).distinct().toPandas()["place"]
    marked = np.zeros(1 << FILTER_BITS, bool)
    marked[places.to_numpy(np.int64)] = True
    packed = np.packbits(marked)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.unpackbits(packed).astype(bool)
        for part in text_slices(batches):
            words = split_words(part.column("text"), lower=False)
            terms = hash_strings(normal_words(words.vocabulary)).astype(np.int64)
            hits = np.flatnonzero(bitmap[terms & ((1 << FILTER_BITS) - 1)][words.codes])
            found = []
            for doc in np.unique(words.doc[hits]).tolist():
                text, row = part.column("text")[doc].as_py(), part.column("row")[doc].as_py()
                for start, end in _free_words(text, find_spans(text)):
                    found.append((row, start, end, text[start:end]))
            if found:
                row, start, end, word = zip(*found)
                term = _hashed(list(word))
                kept = pa.array(bitmap[term & ((1 << FILTER_BITS) - 1)])
                yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(term), pa.array(start, pa.int32()),
                                                  pa.array(end, pa.int32())], ["row", "term", "start", "end"]).filter(kept)

    return rows.mapInArrow(find, "row long, term long, start int, end int")


def with_private_spans(documents: DataFrame) -> DataFrame:
    """Add ``spans``, an array of (start, end, kind) by start, to documents with a ``text``.

    Kinds are e-mail addresses, IP addresses, cards and phones, and words to
    generalise or remove.  Null and empty texts have no spans; equal rows get equal
    spans; columns ``row``, ``words`` and ``spans`` are replaced; an empty table stays empty.
    """
    documents = documents.drop("spans", "words").withColumn("row", F.xxhash64("doc_id", "text"))
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
    schema = documents.withColumn("spans", F.lit(None).cast("array<struct<start: int, end: int, kind: string>>")).schema

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            spans = [[s._asdict() for s in find_spans(text)] if text else [] for text in part.column("text").to_pylist()]
            yield part.append_column("spans", pa.array(spans, span_type))

    def place(kind: Column) -> Column:
        return F.array_position(F.array(*map(F.lit, (*KINDS, GENERALISED, REMOVED))), kind).cast("int")

    def by_start(a: Column, b: Column) -> Column:
        return F.when(a["start"] == b["start"], place(a["kind"]) - place(b["kind"])).otherwise(a["start"] - b["start"])

    # Patterns first: a caller that only wants spans then joins them without the texts.
    words = disclosing_words(documents).hint("shuffle_hash")
    both = F.when(F.col("words").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", "words"), by_start))
    return documents.mapInArrow(find, schema).join(words, "row", "left").withColumn("spans", both).drop("row", "words")


def sanitised(documents: DataFrame) -> DataFrame:
    """The documents with every private span replaced by its kind, or taken out."""
    found = with_private_spans(documents)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                parts, at = [], 0
                for span in spans or ():
                    if span["end"] > at:
                        if span["start"] >= at:  # else it runs on from the one before
                            parts += [text[at:span["start"]], _placeholder(text[span["start"]:span["end"]], span["kind"])]
                        at = span["end"]
                texts.append(text if not parts else "".join([*parts, text[at:]]))
            column = batch.schema.get_field_index("text")
            yield batch.set_column(column, "text", pa.array(texts, pa.string())).drop_columns(["spans"])

    return found.mapInArrow(replace, found.drop("spans").schema)


def _placeholder(value: str, kind: str) -> str:
    if kind == REMOVED:
        return ""
    if kind == GENERALISED:
        return "[NUMBER]" if any(c.isdigit() for c in value) else "[NAME]" if value[:1].isupper() else "[WORD]"
    return f"[{kind.upper()}]"
