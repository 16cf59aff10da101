"""Rows of a stream landed with the newest event time that had arrived before them.

A streaming summary leaves out a row whose window was already closed when it arrived.  Spark
knows the newest event time only of earlier micro-batches, so which rows count would depend
on how the topic is cut.  This job computes it row by row: a running maximum inside each batch,
started from the mark that the batch before left behind.  Summaries that read the landed rows
compare each one with its own ``mark`` (:func:`open_rows`) and give the same result for any cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplake.operators.arrival import not_late, prior_max
from shoplake.operators.changes import latest_per_key
from shoplake.sources.sinks import write_partitions

MARK = "mark"
RESENT_SECONDS = 3600


def land_in_order(rows: DataFrame, order_col: str, time_col: str, store: str, checkpoint: str,
                  copies: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Land ``rows`` under ``store`` with ``mark``, the largest ``time_col`` of all rows with a smaller ``order_col``.

    ``order_col`` must increase from batch to batch.  Rows without a time are left out.  Of rows with
    equal ``copies`` whose ``arrival_ts`` lie within ``RESENT_SECONDS``, only the first is landed.

    Each batch has its own partition and leaves one row with its mark for the next, so a batch
    repeated after a failure gives the same rows.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = F.lit(None).cast("timestamp")
        if batch_id:
            earlier = F.lit(spark.read.schema("newest timestamp").parquet(f"{store}/marks/batch_id={batch_id - 1}").first().newest)
        timed = batch.where(F.col(time_col).isNotNull())
        if copies:
            timed = latest_per_key(timed.withColumn("later", -F.col(order_col)), [copies], ["later"]).drop("later")
            first = timed.agg(F.min("arrival_ts")).first()[0]
            if batch_id and first:
                landed = spark.read.schema(T.StructType([*batch.schema.fields, T.StructField("batch_id", T.LongType())])).parquet(f"{store}/rows")
                recent = F.col("arrival_ts") >= F.lit(first) - F.expr(f"INTERVAL {RESENT_SECONDS} SECONDS")
                timed = timed.join(landed.where((F.col("batch_id") < batch_id) & recent).select(copies), copies, "left_anti")
        timed = timed.persist()
        marked = prior_max(timed, order_col, time_col, MARK).withColumn(MARK, F.greatest(MARK, earlier.cast("timestamp")))
        write_partitions(marked.withColumn("batch_id", F.lit(batch_id)), f"{store}/rows", ["batch_id"])
        newest = timed.agg(F.greatest(F.max(time_col), earlier.cast("timestamp")).alias("newest"))
        write_partitions(newest.withColumn("batch_id", F.lit(batch_id)), f"{store}/marks", ["batch_id"])
        timed.unpersist()

    return (rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_in_order(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    """The landed rows as a stream; ``schema`` is that of the rows given to :func:`land_in_order`."""
    return spark.readStream.schema(T.StructType([*schema.fields, T.StructField(MARK, T.TimestampType())])).parquet(f"{store}/rows")


def open_rows(rows: DataFrame, time_col: str, window_seconds: int, delay_seconds: int = 0) -> DataFrame:
    """Rows whose window was open when they arrived.  Rows of a topic that wasn't landed
    in order have no mark and are left to Spark's watermark."""
    if MARK not in rows.columns:
        return rows
    return rows.where(not_late(F.col(time_col), F.col(MARK), window_seconds, delay_seconds)).drop(MARK)
