"""Streaming sources: the trace and feed topics from Kafka, or a stored table replayed as a stream.

The Kafka connector (``org.apache.spark:spark-sql-kafka-0-10_2.13``) must be on
the cluster's classpath for ``kafka_topic_stream``; replays read Parquet files
with the same columns and need nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spantally.sources.tables import SCHEMAS


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str, *,
                       starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None,
                       extra_options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to one topic; rows carry the topic-table columns (key and value as text).

    ``starting_offsets`` takes Kafka's JSON form (``{"trace-events": {"0": 42}}``)
    to resume a consumer group at its committed offsets.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return message_values(reader.load())


def message_values(records: DataFrame) -> DataFrame:
    """Kafka records as topic-table rows: the payload and key as text, broker time as ``arrival_ts``."""
    return records.select("topic", "partition", "offset", F.col("timestamp").alias("arrival_ts"),
                          F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay a stored table (one Parquet file or folder named ``<name>.parquet``) as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("basePath", data_dir.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")
