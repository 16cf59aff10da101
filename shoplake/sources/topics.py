"""Readers for the raw message topics and the configuration lookup tables.

A topic is read as rows of ``msg_id`` (the broker offset, increasing with
arrival), ``arrival_ts`` (broker time) and ``value`` (the message text as
delivered).  Batch jobs read a landed copy of the topic (Parquet); streaming
jobs read the same folder as a file stream or the broker itself.  Schemas are
always explicit, so no job infers types from data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

APP_LOG_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

CHANGE_TOPIC_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

CATEGORY_COMPARE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("search_category", T.StringType()),
])

WORD_LIST_SCHEMA = T.StructType([
    T.StructField("word_id", T.LongType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("word", T.StringType()),
])

DICTIONARY_SCHEMA = T.StructType([
    T.StructField("word_id", T.LongType()),
    T.StructField("word", T.StringType()),
])

# Topic and lookup names as landed in a source folder.
APP_LOG_TOPIC = "app_log_msgs"
DB_CHANGE_TOPIC = "db_change_msgs"
CONFIG_CHANGE_TOPIC = "config_change_msgs"
CATEGORY_COMPARE_TABLE = "category_compare_dic"
WORD_LIST_TABLE = "word_lists"
DICTIONARY_TABLE = "segment_dictionary"

_SCHEMAS = {
    APP_LOG_TOPIC: APP_LOG_SCHEMA,
    DB_CHANGE_TOPIC: CHANGE_TOPIC_SCHEMA,
    CONFIG_CHANGE_TOPIC: CHANGE_TOPIC_SCHEMA,
    CATEGORY_COMPARE_TABLE: CATEGORY_COMPARE_SCHEMA,
    WORD_LIST_TABLE: WORD_LIST_SCHEMA,
    DICTIONARY_TABLE: DICTIONARY_SCHEMA,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed topic or lookup table with its explicit schema."""
    schema = _SCHEMAS[name]
    df = spark.read.parquet(table_path(source_dir, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_app_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, APP_LOG_TOPIC)


def read_db_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, DB_CHANGE_TOPIC)


def read_config_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, CONFIG_CHANGE_TOPIC)


def read_category_compare(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, CATEGORY_COMPARE_TABLE)


def read_word_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, WORD_LIST_TABLE)


def read_topic_stream(spark: SparkSession, folder: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed topic folder read as a file stream (new files are new messages)."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def stream_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One landed topic of a source folder as a stream, with its explicit schema."""
    path = table_path(source_dir, name)
    # As a pattern the path may be one file; a plain path must be a folder for a stream.
    df = read_topic_stream(spark, path.removesuffix("t") + "[t]", spark.read.parquet(path).schema)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in _SCHEMAS[name].fields])


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                     starting_offsets: str = "earliest", streaming: bool = True,
                     skip_lost_messages: bool = False) -> DataFrame:
    """Read a broker topic into the common ``msg_id, arrival_ts, msg_key, value`` shape.

    ``msg_id`` is the partition offset folded with the partition number so it
    stays unique (a topic has far fewer than 2^20 partitions) and increases
    with arrival within a partition.  Null values
    (delete tombstones) are kept; decoders skip them.  If the broker has lost messages
    that weren't read yet, the query fails unless ``skip_lost_messages`` is set.
    Needs the Kafka connector on the classpath.
    """
    reader = spark.readStream if streaming else spark.read
    raw = (reader.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .option("failOnDataLoss", str(not skip_lost_messages).lower())
           .load())
    return raw.selectExpr(
        "offset * 1048576 + partition AS msg_id",
        "timestamp AS arrival_ts",
        "CAST(key AS STRING) AS msg_key",
        "CAST(value AS STRING) AS value",
    )


def read_jdbc(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read a configuration or lookup table over JDBC (column aliases in ``query`` are kept).

    Large tables pass ``partition_column`` with bounds so the read is split
    across tasks.  Needs the database's JDBC driver on the classpath.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("dbtable", f"({query}) q")
                  .option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions or 8)))
    else:
        reader = reader.option("query", query)
    return reader.load()


def to_messages(df: DataFrame, key_col: str | None = None) -> DataFrame:
    """Rows as topic messages: ``value`` is the row as one JSON object (snake-case names)."""
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    cols = [value.alias("value")]
    if key_col:
        cols.insert(0, F.col(key_col).cast("string").alias("key"))
    return df.select(*cols)


def write_topic(df: DataFrame, bootstrap_servers: str | None, topic: str, folder: str | None = None,
                key_col: str | None = None) -> None:
    """Append rows as JSON messages to a broker topic, or to a JSON folder when no broker is given."""
    messages = to_messages(df, key_col)
    if bootstrap_servers:
        (messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
    else:
        messages.write.mode("append").text(f"{folder.rstrip('/')}/{topic}")
