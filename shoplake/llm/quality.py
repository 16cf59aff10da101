"""Quality classification with supervised subword embeddings.

Words and their character n-grams hash to learned vectors; a document is the
average of its words, and a softmax layer turns it into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.textwords import Words, char_ngrams, split_words, text_slices

BUCKETS = 1 << 17
NGRAMS = (1, 2, 3)
AGAIN = BUCKETS  # stands for a word that repeats the one before it


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the vocabulary's words, the word each belongs to, and its weight:
    a word is the average of itself and its character n-grams."""
    grams, of_gram = char_ngrams(words.vocabulary, NGRAMS, BUCKETS)
    whole = (words.hashes() % np.uint64(BUCKETS)).astype(np.int64)
    bucket = np.concatenate([grams, whole])
    owner = np.concatenate([of_gram, np.arange(len(whole))])
    return bucket, owner, (1 / np.bincount(owner, minlength=len(whole)))[owner]


def repeats(words: Words) -> np.ndarray:
    """How many words of each text equal the word before them."""
    again = (words.codes[1:] == words.codes[:-1]) & (words.doc[1:] == words.doc[:-1])
    return np.bincount(words.doc[1:][again], minlength=len(words.starts) - 1)


def document_features(labelled: DataFrame) -> DataFrame:
    """``quality`` and the document's average as sparse buckets and weights, in binary."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = split_words(part.column("text"), lower=False)
            bucket, owner, weight = word_features(words)
            order = np.argsort(owner, kind="stable")
            bucket, weight = bucket[order], weight[order]
            first = np.searchsorted(owner[order], np.arange(len(words.vocabulary) + 1))
            again, rows = repeats(words), []
            for d in range(part.num_rows):
                codes, counts = np.unique(words.codes[words.starts[d]:words.starts[d + 1]], return_counts=True)
                sizes = first[codes + 1] - first[codes]
                at = np.repeat(first[codes] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                used, inverse = np.unique(bucket[at], return_inverse=True)
                total = np.bincount(inverse, weight[at] * np.repeat(counts, sizes), len(used))
                used, total = np.append(used, AGAIN), np.append(total, again[d])
                rows.append((used.astype("<i4").tobytes(), (total / max(1, counts.sum() + again[d])).astype("<f4").tobytes()))
            buckets, weights = zip(*rows)
            yield pa.RecordBatch.from_arrays([part.column("quality"), pa.array(buckets, pa.binary()),
                                              pa.array(weights, pa.binary())], ["quality", "buckets", "weights"])

    return labelled.mapInArrow(features, "quality int, buckets binary, weights binary")


class QualityModel(NamedTuple):
    """What each bucket adds to the log odds of label 1, and the log odds of an empty text."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts, lower=False)
        bucket, owner, weight = word_features(words)
        by_word = np.bincount(owner, self.weights[bucket] * weight, len(words.vocabulary))
        again = repeats(words)
        total = np.bincount(words.doc, by_word[words.codes], len(texts)) + again * self.weights[AGAIN]
        odds = total / np.maximum(np.diff(words.starts) + again, 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def train(examples: list[tuple[int, np.ndarray, np.ndarray]], size: int = 12, epochs: int = 12,
          rate: float = 1.0, seed: int = 0) -> QualityModel:
    """Stochastic gradient descent over (label, buckets, weights).

    Without examples of both labels the score is that of the label there is, or 0.5.
    """
    labels = np.array([label for label, _, _ in examples])
    weights = np.zeros(BUCKETS + 1, np.float32)
    if len(set(labels)) < 2:
        return QualityModel(weights, 0.0 if not len(labels) else 5.0 * (2 * labels[0] - 1))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (BUCKETS + 1, size)).astype(np.float32)
    output, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    step, steps = 0, epochs * len(examples)
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            label, buckets, amounts = examples[i]
            hidden = amounts @ vectors[buckets]
            odds = hidden @ output + bias
            slope = np.exp(odds - odds.max())
            slope /= slope.sum()
            slope[label] -= 1
            speed = rate * (1 - step / steps)
            back = output @ slope
            output -= speed * np.outer(hidden, slope)
            bias -= speed * slope
            # An average moves its few parts little: they take a larger step.
            vectors[buckets] -= (speed * 20) * amounts[:, None] * back
            step += 1
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train_from_labels(documents: DataFrame, labels: DataFrame, max_per_label: int = 1500) -> QualityModel:
    """Fit on at most ``max_per_label`` labelled documents of each label, the first by
    hash of ``doc_id``; documents labelled both ways are left out."""
    known = (labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id")
             .agg(F.min("quality").cast("int").alias("quality"), F.max("quality").alias("other"))
             .where("quality = other and doc_id is not null").select("doc_id", "quality"))
    # Only documents that are there count; each once.
    known = known.join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    first = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_label)
             for q in (0, 1)]
    sample = F.broadcast(first[0].union(first[1]))  # 2 * max_per_label narrow rows at most
    rows = document_features(documents.select("doc_id", "text").join(sample, "doc_id").select("quality", "text"))
    examples = [(row.quality, np.frombuffer(row.buckets, "<i4"), np.frombuffer(row.weights, "<f4"))
                for row in rows.collect()]
    examples.sort(key=lambda e: (e[0], e[1].tobytes()))
    return train(examples)


def score_quality(documents: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """Add ``column``: how likely label 1 is, from the whole text alone.

    Null and empty texts get the model's score for no words; rows keep their other
    columns; a column of that name is replaced; an empty table stays empty.
    """
    documents = documents.drop(column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield part.append_column(column, pa.array(model.scores(part.column("text"))))

    return documents.mapInArrow(score, documents.withColumn(column, F.lit(0.0)).schema)
