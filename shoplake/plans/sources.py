"""Shared inputs of the plans: decoded topics read from a landed source folder.

Every plan takes ``(spark, source_dir)``, where ``source_dir`` holds the
landed topics and lookup tables as ``<name>.parquet``.  Decoding is lazy: a
plan that needs logs and changes builds one DataFrame graph, and Spark reuses
identical shuffles inside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import changes as ch
from shoplake.operators import logs as lg
from shoplake.session import configure
from shoplake.sources import topics


def app_logs(spark: SparkSession, source_dir: str, shared: bool = True, whole: bool = False) -> DataFrame:
    """Parsed app log records (first deliveries of JSON objects).

    ``shared`` (the default) makes every branch of a plan reuse one parse of
    the topic; single-branch plans pass False to skip that shuffle.  ``whole``
    is for plans whose branches read different columns.
    """
    configure(spark)
    return lg.parse_app_logs(topics.read_app_logs(spark, source_dir), share=shared, whole=whole)


def repaired_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed app logs with the new-visitor flag repaired."""
    return lg.with_repaired_new_flag(app_logs(spark, source_dir, whole=True))


def pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The page stream (non-launch records, repaired flag)."""
    return lg.page_logs(lg.with_repaired_new_flag(app_logs(spark, source_dir)))


def pages_as_sent(spark: SparkSession, source_dir: str) -> DataFrame:
    """The page stream for plans that don't read the new-visitor flag, which is left as sent."""
    return lg.page_logs(app_logs(spark, source_dir, shared=False))


def db_changes(spark: SparkSession, source_dir: str, shared: bool = True,
               tables: tuple[str, ...] | None = None) -> DataFrame:
    """Decoded shop-database changes (redeliveries skipped, bad messages left out).

    ``shared`` (the default) makes every table branch of a plan reuse one
    decoding of the feed; single-branch plans pass False to skip that shuffle.
    ``tables`` decodes only messages that can belong to those tables.
    """
    configure(spark)
    return ch.decode_changes(topics.read_db_changes(spark, source_dir), share=shared, tables=tables)


def config_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded routing-rule changes."""
    configure(spark)
    return ch.decode_changes(topics.read_config_changes(spark, source_dir))


def word_list(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One named word list (``banned``, ``sensitive`` or ``segment``)."""
    return topics.read_word_lists(spark, source_dir).where(F.col("list_name") == name)


def category_compare(spark: SparkSession, source_dir: str) -> DataFrame:
    return topics.read_category_compare(spark, source_dir)
