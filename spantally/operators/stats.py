"""Latency summaries: min, max, count and total duration per key, and their merges.

A summary is ``min_ms, max_ms, num_samples, total_ms``.  It is mergeable
(smallest min, largest max, sums), so every aggregate here runs as Spark's
partial + final hash aggregation: each task pre-combines its rows per key before
the single shuffle, which keeps hot keys (one URI or one busy second) from
landing whole on one reducer.  ``total_ms`` is null when the 64-bit sum
overflows instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spantally.functions.trace import floor_to

STAT_COLS = ("min_ms", "max_ms", "num_samples", "total_ms")


def summary_aggs(duration: str = "duration_ms") -> list[Column]:
    """Aggregate expressions of one latency summary over a duration column."""
    d = F.col(duration)
    return [F.min(d).alias("min_ms"), F.max(d).alias("max_ms"), F.count(d).alias("num_samples"),
            F.try_sum(d).alias("total_ms")]


def latency_stats(spans: DataFrame, keys: Sequence[str] = ("epoch_second", "uri")) -> DataFrame:
    """Summary of ``duration_ms`` per key (default: start second and URI; a null URI is its own key)."""
    return spans.groupBy(*keys).agg(*summary_aggs())


def merge_aggs(parts_null_poison: bool = True) -> list[Column]:
    """Aggregates that merge summaries; a null part total makes the merged total null."""
    total = F.try_sum("total_ms")
    if parts_null_poison:
        total = F.when(F.count(F.when(F.col("total_ms").isNull(), 1)) == 0, total)
    return [F.min("min_ms").alias("min_ms"), F.max("max_ms").alias("max_ms"),
            F.sum("num_samples").alias("num_samples"), total.alias("total_ms")]


def merge_latency_stats(*parts: DataFrame, keys: Sequence[str] = ("epoch_second", "uri")) -> DataFrame:
    """Merge partial summaries into one row per key; a key present in one part passes through.

    Associative and commutative, so any split of the input merges to the same
    result; a null (overflowed) total stays null.
    """
    cols = [*keys, *STAT_COLS]
    union = parts[0].select(*cols)
    for p in parts[1:]:
        union = union.unionByName(p.select(*cols))
    return union.groupBy(*keys).agg(*merge_aggs())


def with_mean(stats: DataFrame) -> DataFrame:
    """Add ``avg_ms`` = total_ms / num_samples as a double (null when the total is null)."""
    return stats.withColumn("avg_ms", F.col("total_ms").cast("double") / F.col("num_samples").cast("double"))


def minute_of(second: Column) -> Column:
    """Start of the minute holding an epoch second, rounding toward minus infinity."""
    return floor_to(second, 60)


def hour_of(second: Column) -> Column:
    """Start of the hour holding an epoch second, rounding toward minus infinity."""
    return floor_to(second, 3600)


def latency_by_minute(spans: DataFrame) -> DataFrame:
    """Per-minute summaries per URI with their mean."""
    by_minute = spans.withColumn("minute_second", minute_of(F.col("epoch_second")))
    return with_mean(latency_stats(by_minute, ("minute_second", "uri")))


def latency_by_second(stats: DataFrame) -> DataFrame:
    """One row per second: a map of URI to summary, the null-URI summary, and the map size.

    Spark map keys cannot be null, so spans without a URI get their own column.
    The per-second group holds one entry per distinct URI of that second, which
    is bounded by the URI vocabulary rather than by traffic.
    """
    summary = F.struct(*[F.col(c) for c in STAT_COLS])
    grouped = stats.groupBy("epoch_second").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("uri").isNotNull(), F.struct(F.col("uri"), summary))))
        .alias("by_uri"),
        F.max(F.when(F.col("uri").isNull(), summary)).alias("null_uri"),
    )
    return grouped.withColumn("uri_count", F.size("by_uri"))


def flatten_by_second(by_second: DataFrame) -> DataFrame:
    """Inverse of ``latency_by_second``: back to one row per (epoch_second, uri)."""
    mapped = by_second.select("epoch_second", F.explode("by_uri").alias("uri", "_s"))
    mapped = mapped.select("epoch_second", "uri", *[F.col(f"_s.{c}").alias(c) for c in STAT_COLS])
    nulls = by_second.where(F.col("null_uri").isNotNull()).select(
        "epoch_second", F.lit(None).cast("string").alias("uri"),
        *[F.col(f"null_uri.{c}").alias(c) for c in STAT_COLS])
    return mapped.unionByName(nulls)
