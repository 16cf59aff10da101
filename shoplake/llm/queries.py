"""The operators applied to the tables of a folder: ``(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (
    bpe, embeddings, neardup, packing, privacy, quality, urls, vector_codes, warc,
)
from shoplake.llm.scratch import new_folder, stored
from shoplake.llm.tokens import default_ranks


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens, with a checksum of their ids."""
    pieces = packing.pack_documents(_table(spark, source_dir, "documents"), default_ranks())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


# Verdicts that hold whatever a URL looks like: (verdict, host, path).
URL_RULES = (
    urls.Rule("allow", "org", "/"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
)


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page's URL; pages that a rule covers label the training table."""
    pages = _table(spark, source_dir, "pages").select("page_id", "url")
    labelled = urls.match_rules(pages, URL_RULES).withColumnRenamed("rule_verdict", "verdict")
    judged = urls.filter_urls(pages, URL_RULES, labelled)
    return judged.select("page_id", "host", "path", "rule", "verdict", "allow_score")


def _crc32_modulo(column: str, divisor: int) -> Column:
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document; a third of the ids is held out from training."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    labels = _table(spark, source_dir, "labels").where(_crc32_modulo("doc_id", 3) != 1)
    scored = quality.score_quality(documents, quality.train_from_labels(documents, labels))
    return scored.select("doc_id", F.coalesce(_crc32_modulo("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_archive_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page, then read the archives back."""
    folder = new_folder(spark, "archives")
    warc.write_archives(_table(spark, source_dir, "pages"), folder)
    return warc.read_archives(spark, folder).drop("payload")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents that share four fifths of their four-word shingles."""
    return neardup.near_duplicates(_table(spark, source_dir, "documents"), width=4)


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group vectors with a cosine of at least 0.95."""
    return embeddings.near_duplicate_vectors(_table(spark, source_dir, "embeddings"))


def private_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts, and spans as ``kind:start:end`` in code points."""
    found = privacy.with_private_spans(_table(spark, source_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in privacy.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(of(*privacy.KINDS)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that these decode to."""
    encoded = bpe.encode_texts(_table(spark, source_dir, "documents"), default_ranks())
    decoded = bpe.decode_ids(encoded, default_ranks())
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector as 16 codes, with its error and the error of all vectors with its label."""
    vectors = _table(spark, source_dir, "embeddings")
    codebooks = vector_codes.train_codebooks(vectors)
    coded = stored(vector_codes.encode_vectors(vectors, codebooks), "codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks.sha256()).alias("codebooks_sha256"))
