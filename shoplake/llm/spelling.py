"""Spelling variants: words one edit apart, found by exact signatures of their letters.

A word's letters, with repetition, are a binary vector with one place for each letter and
occurrence.  One inserted or deleted letter changes one place of it, a replaced letter two.
The alphabet is divided into parts, and every word gives one signature for each choice of
parts to leave out: its letters in all others.  Words an edit apart differ in the parts of
the edited letters only, so they share the signature that leaves those out.  Words are
joined on equal signatures and the texts of the pairs are compared, so nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.scratch import stored
from shoplake.llm.textwords import split_words, text_slices

LETTERS = "A-Za-zÀ-ÿ"
PARTS = 6


def count_words(documents: DataFrame, shortest: int = 6) -> DataFrame:
    """``word`` and ``n``, the occurrences of every run of letters in the whole texts.

    A-Z are lower-cased; runs of fewer than ``shortest`` code points don't count.  A null
    text has no words; repeated rows count each time; further columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = pc.fill_null(part.column("text"), "")
            words = split_words(pc.replace_substring_regex(texts, f"[^{LETTERS}]+", " "))
            n = np.bincount(words.codes, minlength=len(words.vocabulary))
            counted = pa.RecordBatch.from_arrays([words.vocabulary, pa.array(n)], ["word", "n"])
            yield counted.filter(pc.and_(pc.greater_equal(pc.utf8_length(words.vocabulary), shortest), pa.array(n > 0)))

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _parts(words: DataFrame) -> list[str]:
    """All letters of the words in ``PARTS`` groups of about equal weight."""
    letters = [row.letter for row in words.select(F.explode(F.split("word", "")).alias("letter"))
               .groupBy("letter").count().orderBy(F.desc("count"), "letter").collect()]  # an alphabet
    groups = [""] * PARTS
    for rank, letter in enumerate(letters):
        turn, at = divmod(rank, PARTS)
        groups[at if turn % 2 == 0 else PARTS - 1 - at] += letter
    return groups


def _signatures(parts: list[str], longer: int) -> Column:
    """Signatures of ``word``: two parts left out for a replaced letter, one for an inserted
    or deleted letter, which meets words ``longer`` letters longer."""
    letters = F.array_join(F.array_sort(F.split("word", "")), "")
    left_out = [*combinations(parts, 2), *((part,) for part in parts)]
    return F.array(*(
        F.xxhash64(F.lit(i), F.length("word") + (longer if len(groups) == 1 else 0),
                   F.translate(letters, "".join(groups), "")) for i, groups in enumerate(left_out)))


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of distinct words that differ by exactly one inserted, deleted or replaced
    letter, once in each direction: ``word``, ``near`` and ``near_n``.

    The join is by sorting: a word has many signatures, so a table that is small enough
    as a file to be broadcast would no longer be small."""
    parts = _parts(words)
    left = words.select(F.explode(_signatures(parts, 1)).alias("signature"), F.col("word").alias("a"), F.col("n").alias("a_n"))
    right = words.select(F.explode(_signatures(parts, 0)).alias("signature"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    shorter_first = (F.length("a") < F.length("b")) | ((F.length("a") == F.length("b")) & (F.col("a") < F.col("b")))
    pairs = (left.join(right.hint("merge"), "signature").where(shorter_first & (F.levenshtein("a", "b", 1) == 1))
             .drop("signature").distinct())
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms.  Each turn doubles the links followed."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("end"))
        joined = stored(roots.join(further.hint("merge"), "root", "left").select(
            "word", F.coalesce("end", "root").alias("root"), F.col("end").isNotNull().alias("moved")), "roots")
        if joined.where("moved").isEmpty():
            return joined.drop("moved")
        roots = joined.drop("moved")


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` of each of the distinct ``words``.

    ``n_near`` is the number of words one edit away.  A word's ``form`` is the most frequent
    of them (of equally frequent ones, the first in code-point order) if that occurs at least
    ``times`` as often as the word, else null.  ``root`` is where following the forms ends: the word
    itself if it has none.  An empty table gives no rows.
    """
    words = stored(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best"))
    is_form = F.col("best.near_n") >= F.col("n") * times
    formed = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, F.col("best.near_n")).alias("form_n")), "forms")
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots.hint("merge"), "word", "left").withColumn("root", F.coalesce("root", "word"))
