"""Search keywords: lexicon tokenising of search phrases and keyword counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.timefmt import tumbling, window_labels
from shoplake.functions.words import segments


def search_phrases(pages: DataFrame) -> DataFrame:
    """Search phrases: items of result pages reached from the search page."""
    page = F.col("page")
    return pages.where((page["last_page_id"] == "search") & (page["item_type"] == "keyword")
                       & page["item"].isNotNull())


def search_keywords(pages: DataFrame, lexicon: list[str], extra: list[str] | None = None) -> DataFrame:
    """One row per keyword occurrence: ``msg_id, pos, keyword, event_time``.

    Phrases are NFKC-normalised and lower-cased; ``lexicon`` must already be
    (see :func:`shoplake.functions.text.normalised_lexicon`).
    """
    keywords = F.posexplode(segments(F.col("page.item"), lexicon)).alias("pos", "keyword")
    return (search_phrases(pages).select("msg_id", "event_time", *(extra or []), keywords)
            .select("msg_id", F.col("pos").cast("int").alias("pos"), "keyword", "event_time", *(extra or [])))


def keyword_window_summary(keywords: DataFrame, seconds: int = 10) -> DataFrame:
    agg = (keywords.groupBy(tumbling(F.col("event_time"), seconds).alias("w"), "keyword")
           .agg(F.count(F.lit(1)).alias("keyword_count")))
    return agg.select(*window_labels(F.col("w")), "keyword", "keyword_count")
