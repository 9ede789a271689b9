"""Message-log sources: a Kafka topic, or message records already landed as files.

Both yield the same envelope, so every message job runs unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The message envelope: payload key and value as text plus the topic position and
# the producer time.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Producer settings for publishing: wait for all replicas, no retries, 16 KiB
# batches, 1 ms linger and a 32 MiB buffer.
DEFAULT_PRODUCER_SETTINGS = {
    "acks": "all",
    "retries": "0",
    "batch.size": "16384",
    "linger.ms": "1",
    "buffer.memory": "33554432",
}


def kafka_reader_options(brokers: str, topic: str, starting_offsets: str = "earliest",
                         min_partitions: int | None = None, extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for Spark's Kafka source: subscribe to one topic from `starting_offsets`.

    `min_partitions` splits the topic partitions across more readers. A restarted
    query resumes from its checkpoint and ignores `starting_offsets`.
    """
    opts = {"kafka.bootstrap.servers": brokers, "subscribe": topic, "startingOffsets": starting_offsets}
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    opts.update(extra or {})
    return opts


def kafka_writer_options(brokers: str, topic: str, settings: dict[str, str] | None = None) -> dict[str, str]:
    """Options for Spark's Kafka sink with producer settings passed as `kafka.*` options."""
    merged = {**DEFAULT_PRODUCER_SETTINGS, **(settings or {})}
    return {"kafka.bootstrap.servers": brokers, "topic": topic,
            **{f"kafka.{k}": v for k, v in merged.items()}}


def kafka_envelope(raw: DataFrame) -> DataFrame:
    """Cast Kafka's binary key and value to text and keep the envelope columns."""
    return raw.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                      "topic", "partition", "offset", "timestamp")


def kafka_stream(spark: SparkSession, brokers: str, topic: str, **kwargs) -> DataFrame:
    """A streaming DataFrame of one topic's messages (needs the Kafka connector on the classpath)."""
    raw = spark.readStream.format("kafka").options(**kafka_reader_options(brokers, topic, **kwargs)).load()
    return kafka_envelope(raw)


def landed_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over message records landed as Parquet files under `path`.

    Files are picked up once each, in arrival order; the checkpoint of the query
    remembers which were read, so a restart resumes without loss or repeats.
    """
    return landed_stream(spark, path, MESSAGE_SCHEMA, max_files_per_trigger)


def landed_stream(spark: SparkSession, path: str, schema: T.StructType | str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over any Parquet records landed under `path` with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def table_files(base: str, name: str) -> str:
    """A path pattern under which a stream finds table `name`, kept as one file or as a folder.

    A stream source takes a folder or a pattern but not a single file.
    """
    return f"{base.rstrip('/')}/{name}.parque[t]"


def text_line_stream(spark: SparkSession, folder: str, line_sep: str = "\n",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of text lines (column `value`) from files arriving in `folder`.

    It has the schema of a socket line source but is replayable from its
    checkpoint and reads files in parallel.
    """
    reader = spark.readStream.option("lineSep", line_sep)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder)
