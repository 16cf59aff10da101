"""URL filtering: explicit rules first, a learned judgement for the rest.

The judgement is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.textwords import char_ngrams

ALLOW, BLOCK = "allow", "block"
BUCKETS = 1 << 18
NGRAMS = (2, 3, 4)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end; A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the longest that fits) and its ``rule_verdict``.

    Both are null where no rule fits; a null URL has an empty host and path.
    """
    urls = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):  # the longest is asked first
        fits = (F.concat(F.lit("."), "host").endswith(f".{rule.host}")) & F.col("path").startswith(rule.path)
        text = F.when(fits, rule.text).otherwise(text)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return urls.withColumns({"rule": text, "rule_verdict": verdict})


def _features(hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    host, of_host = char_ngrams(hosts, NGRAMS, BUCKETS // 2)
    path, of_path = char_ngrams(paths, NGRAMS, BUCKETS // 2, seed=1)
    return np.concatenate([host, path + BUCKETS // 2]), np.concatenate([of_host, of_path])


class UrlModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def allow_scores(self, hosts: pa.Array, paths: pa.Array) -> np.ndarray:
        bucket, owner = _features(hosts, paths)
        n = np.bincount(owner, minlength=len(hosts))
        total = np.bincount(owner, self.weights[bucket], len(hosts)) / np.sqrt(np.maximum(n, 1))
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def train(hosts: Sequence[str], paths: Sequence[str], allowed: np.ndarray, steps: int = 80,
          rate: float = 0.5, decay: float = 1e-4) -> UrlModel:
    """Fit by gradient steps with per-weight rates; both labels weigh the same.

    Without examples of both labels every URL gets the label there is, or is allowed.
    """
    if not len(allowed) or allowed.all() or not allowed.any():
        return UrlModel(np.zeros(BUCKETS, np.float32), 5.0 if not len(allowed) or allowed[0] else -5.0)
    bucket, owner = _features(pa.array(hosts, pa.string()), pa.array(paths, pa.string()))
    scale = 1 / np.sqrt(np.maximum(np.bincount(owner, minlength=len(allowed)), 1))
    importance = np.where(allowed, 0.5 / allowed.sum(), 0.5 / (~allowed).sum())
    weights, seen, bias = np.zeros(BUCKETS), np.full(BUCKETS, 1e-12), 0.0
    for _ in range(steps):
        logit = np.bincount(owner, weights[bucket], len(allowed)) * scale + bias
        error = (1 / (1 + np.exp(-logit)) - allowed) * importance
        slope = np.bincount(bucket, (error * scale)[owner], BUCKETS) + decay * weights
        seen += slope * slope
        weights -= rate * slope / np.sqrt(seen)
        bias -= rate * error.sum()
    return UrlModel(weights.astype(np.float32), bias)


def filter_urls(urls: DataFrame, rules: Sequence[Rule], labelled: DataFrame,
                max_labelled: int = 20_000) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``allow_score`` to rows with a ``url``.

    ``labelled`` holds ``host``, ``path`` and ``verdict``; training reads at most
    ``max_labelled`` of its rows, the first by hash.  The rule's verdict wins;
    without a rule the model's score decides at 0.5.  Rows repeat as they came;
    columns named like the added ones are replaced; an empty table stays empty.
    """
    sample = (labelled.select("host", "path", "verdict").where(F.col("verdict").isin(ALLOW, BLOCK)).distinct()
              .orderBy(F.xxhash64("host", "path"), "verdict").limit(max_labelled).toPandas())
    model = train(sample["host"].tolist(), sample["path"].tolist(), (sample["verdict"] == ALLOW).to_numpy(bool))
    ruled = match_rules(urls.drop("verdict", "allow_score"), rules)
    schema = ruled.withColumn("allow_score", F.lit(0.0)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.allow_scores(batch.column("host"), batch.column("path"))
            yield batch.append_column("allow_score", pa.array(scores))

    judged = F.coalesce("rule_verdict", F.when(F.col("allow_score") >= 0.5, ALLOW).otherwise(BLOCK))
    return ruled.mapInArrow(score, schema).withColumn("verdict", judged).drop("rule_verdict")
