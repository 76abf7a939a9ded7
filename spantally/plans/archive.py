"""Archived trace log files: line cleanup, backfilled summaries, file inventory and the combined table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spantally.functions.trace import FAULT, decode_traces, span_array
from spantally.operators.spans import fault_rows, span_rows
from spantally.operators.stats import hour_of, latency_stats
from spantally.plans.feed import merge_summary_frames
from spantally.plans.topic import latency_stats_batch
from spantally.sources.storage import fresh_dir
from spantally.sources.tables import read_trace_archive

LINE_ID = ["file", "line_no"]


def clean_text(value: Column) -> Column:
    """The line without one trailing carriage return (files written with CRLF endings)."""
    return F.regexp_replace(value, "\\r\\z", "")


def is_skipped(text: Column) -> Column:
    """Blank lines (empty or white space only) and ``#`` comment lines carry no message."""
    return text.rlike("^\\s*\\z") | text.startswith("#")


def archive_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message lines of the archive (skipped lines removed), with their file and line number."""
    lines = read_trace_archive(spark, data_dir).select(*LINE_ID, clean_text(F.col("value")).alias("value"))
    return lines.where(~is_skipped(F.col("value")))


def archive_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency summaries per (epoch_second, uri) over every message line of the archive."""
    return latency_stats(span_rows(decode_traces(archive_messages(spark, data_dir).select("value")), [], dedupe=True))


def backfill_latency_from_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backfill summaries from the archive into a folder partitioned by hour; report faulted lines.

    The summaries folder is overwritten as a whole, so a rerun replaces its
    output rather than adding to it.  Faulted lines are written with file, line
    number and reason.
    """
    target = out_dir or fresh_dir(spark, "archive_backfill")
    decoded = decode_traces(archive_messages(spark, data_dir)).cache()
    fault_rows(decoded, LINE_ID).write.mode("overwrite").parquet(f"{target}/faulted_lines")
    stats = latency_stats(span_rows(decoded, [], dedupe=True))
    (stats.withColumn("hour_second", hour_of(F.col("epoch_second")))
     .write.mode("overwrite").partitionBy("hour_second").parquet(f"{target}/summaries"))
    decoded.unpersist()
    return spark.read.parquet(f"{target}/summaries").drop("hour_second")


def archive_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive file: line counts by kind and the epoch-second range of its spans."""
    raw = read_trace_archive(spark, data_dir)
    text = clean_text(F.col("value"))
    lines = raw.select("file", F.col("value").endswith("\r").alias("crlf"), is_skipped(text).alias("skipped"),
                       F.when(~is_skipped(text), text).alias("value"))
    decoded = decode_traces(lines)
    spans = span_array(dedupe=True)
    seconds = F.transform(spans, lambda s: s.epoch_second)
    per_line = decoded.select("file", "crlf", "skipped",
                              (~F.col("skipped") & F.col(FAULT).isNotNull()).alias("faulted"),
                              (F.size(spans) > 0).alias("has_spans"),
                              F.array_min(seconds).alias("_lo"), F.array_max(seconds).alias("_hi"))
    return per_line.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("crlf"), 1)).alias("crlf_lines"),
        F.count(F.when(F.col("skipped"), 1)).alias("skipped_lines"),
        F.count(F.when(F.col("faulted"), 1)).alias("faulted_lines"),
        F.count(F.when(F.col("has_spans"), 1)).alias("span_lines"),
        F.min("_lo").alias("min_epoch_second"), F.max("_hi").alias("max_epoch_second"))


def combined_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One latency table over the live topic and the archive, merged per (epoch_second, uri)."""
    return merge_summary_frames(latency_stats_batch(spark, data_dir), archive_stats(spark, data_dir))
