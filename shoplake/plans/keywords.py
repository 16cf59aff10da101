"""Search keyword outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.functions.text import collect_words, normalised_lexicon
from shoplake.operators import keywords as kw
from shoplake.plans import sources

SEGMENT_LIST = "segment"


def lexicon(spark: SparkSession, source_dir: str) -> list[str]:
    """The search-phrase lexicon, normalised like the phrases."""
    return normalised_lexicon(collect_words(sources.word_list(spark, source_dir, SEGMENT_LIST)))


def search_keywords(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every search phrase split into keywords, one row per occurrence."""
    return kw.search_keywords(sources.pages_as_sent(spark, source_dir), lexicon(spark, source_dir))


def keyword_window_summary(spark: SparkSession, source_dir: str, seconds: int = 10) -> DataFrame:
    """Keyword counts per 10-second window of the log's event time."""
    return kw.keyword_window_summary(search_keywords(spark, source_dir), seconds)
