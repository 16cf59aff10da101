"""Spark session settings the warehouse relies on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC wall time for all date labels, adaptive
# execution so joins pick broadcast or shuffle at run time from measured
# sizes and skewed partitions are split, and partition values (cur_date,
# ds, sink_table) read back as the strings they were written as.
WAREHOUSE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the warehouse depends on to an existing session."""
    for key, value in WAREHOUSE_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "shoplake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse settings.

    ``master`` defaults to the cluster manager given by spark-submit; pass
    ``local[N]`` for a single machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in WAREHOUSE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return configure(spark)


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared checkpoint folder named by the cluster (``spark.checkpoint.dir``).

    The setting is read from the session; only when it is absent (a test or a
    single-machine run) is ``fallback`` used and recorded on the session, so
    ``DataFrame.checkpoint`` works.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    if fallback is None:
        raise RuntimeError("spark.checkpoint.dir is not set and no fallback folder was given")
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def new_work_folder(spark: SparkSession, name: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, which all executors share.

    Only a single-machine session may lack that setting; it gets a temporary folder.
    """
    local = spark.sparkContext.master.startswith("local") and not spark.conf.get("spark.checkpoint.dir", None)
    folder = checkpoint_dir(spark, tempfile.mkdtemp(prefix="shoplake-") if local else None)
    return f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"
