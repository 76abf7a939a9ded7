"""Stored tables with their declared schemas.

Every reader takes the table's location as an argument and reads it with an
explicit schema, so no inference pass runs and Parquet column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One row per record of the trace topic as the broker delivered it.
TRACE_RECORDS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# One row per line of the archived trace log files.
TRACE_ARCHIVE_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

# One row per record of the metric feed topic.
STAT_LINES_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Offsets committed by consumer groups on the trace topic.
CONSUMER_COMMITS_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

# Identity of a topic record: equal identities are redelivered copies of one record.
RECORD_KEY = ("topic", "partition", "offset")

SCHEMAS = {
    "trace_records": TRACE_RECORDS_SCHEMA,
    "trace_archive": TRACE_ARCHIVE_SCHEMA,
    "stat_lines": STAT_LINES_SCHEMA,
    "consumer_commits": CONSUMER_COMMITS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


#: Session setting: how many partitions messages are dealt into before they are decoded.
DECODE_PARTITIONS = "spark.spantally.decodePartitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal messages evenly before decoding, where the session sets ``spark.spantally.decodePartitions``.

    Decoding costs far more than reading, so a small table stored in one file
    gains from a shuffle over all cores.  Without the setting, as for any table
    of many files, messages are decoded where they are read.
    """
    partitions = df.sparkSession.conf.get(DECODE_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the project's tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_trace_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trace topic, ready for decoding."""
    return spread(read_table(spark, data_dir, "trace_records"))


def read_trace_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived trace lines, ready for decoding."""
    return spread(read_table(spark, data_dir, "trace_archive"))


def read_stat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stat_lines")


def read_consumer_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "consumer_commits")


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record identity.

    Rows equal in (topic, partition, offset) are identical copies, so a plain
    ``distinct`` over the selected columns collapses them; it plans as a hash
    aggregate with map-side pre-aggregation, unlike ``dropDuplicates``, whose
    ``first()`` buffers over strings fall back to a sort-based aggregate.
    """
    return df.distinct()
