"""The published metric feed read back: validation, consolidation, reconciliation and the upserted table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spantally.functions.formats import parse_stats_line
from spantally.operators.stats import STAT_COLS, merge_aggs
from spantally.operators.upsert import input_source, read_summary_table, upsert_summaries
from spantally.plans.topic import latency_stats_batch
from spantally.sources.storage import fresh_dir
from spantally.sources.tables import RECORD_KEY, distinct_records, read_stat_lines, read_table

KEY = ["epoch_second", "uri"]


def parsed_feed(feed: DataFrame) -> DataFrame:
    """Distinct feed records with their parsed fields and, for invalid ones, a ``reason``."""
    recs = distinct_records(feed.select(*RECORD_KEY, "value"))
    return recs.select(*RECORD_KEY, "value", parse_stats_line(F.col("value")).alias("_p")).select(
        *RECORD_KEY, "value", "_p.*")


def consolidate(parsed: DataFrame) -> DataFrame:
    """Merge the valid partial summaries into one row per (epoch_second, uri)."""
    valid = parsed.where(F.col("reason").isNull())
    return valid.groupBy(*KEY).agg(
        F.min("min_ms").alias("min_ms"), F.max("max_ms").alias("max_ms"),
        F.try_sum("num_samples").alias("num_samples"), F.try_sum("total_ms").alias("total_ms"))


def consolidated_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return consolidate(parsed_feed(read_stat_lines(spark, data_dir)))


def consolidate_stat_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate feed records, quarantine the bad ones and write the merged summaries.

    Each (topic, partition, offset) counts once.  Invalid records go to
    ``<out>/quarantine`` with their identity and reason; merged rows go to
    ``<out>/summaries``, which is returned.
    """
    target = out_dir or fresh_dir(spark, "consolidated_feed")
    parsed = parsed_feed(read_stat_lines(spark, data_dir)).cache()
    (parsed.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "reason", "value")
     .write.mode("overwrite").parquet(f"{target}/quarantine"))
    consolidate(parsed).write.mode("overwrite").parquet(f"{target}/summaries")
    parsed.unpersist()
    return spark.read.parquet(f"{target}/summaries")


def reconcile_feed_vs_recomputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where the consolidated feed and summaries recomputed from the topic disagree."""
    feed = consolidated_feed(spark, data_dir)
    calc = latency_stats_batch(spark, data_dir)
    f = feed.select(*KEY, *[F.col(c).alias(f"feed_{c}") for c in STAT_COLS], F.lit(True).alias("_in_feed"))
    c = calc.select(*[F.col(k).alias(f"_c_{k}") for k in KEY], *[F.col(x).alias(f"calc_{x}") for x in STAT_COLS],
                    F.lit(True).alias("_in_calc"))
    joined = f.join(c, (f.epoch_second == c._c_epoch_second) & f.uri.eqNullSafe(c._c_uri), "full_outer")
    differs = None
    for x in STAT_COLS:
        d = ~F.col(f"feed_{x}").eqNullSafe(F.col(f"calc_{x}"))
        differs = d if differs is None else differs | d
    status = (F.when(F.col("_in_calc").isNull(), F.lit("feed_only"))
              .when(F.col("_in_feed").isNull(), F.lit("calc_only"))
              .when(differs, F.lit("different")))
    out = joined.select(F.coalesce("epoch_second", "_c_epoch_second").alias("epoch_second"),
                        F.when(F.col("_in_feed").isNotNull(), F.col("uri")).otherwise(F.col("_c_uri")).alias("uri"),
                        status.alias("status"), *[f"feed_{x}" for x in STAT_COLS], *[f"calc_{x}" for x in STAT_COLS])
    return out.where(F.col("status").isNotNull())


def upsert_latency_table(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Seed a latency table from the consolidated feed, then upsert summaries recomputed from the topic.

    Each step is a batch named after the records it reads: running it again on
    the same records changes nothing, and other records are added.
    """
    target = table_dir or fresh_dir(spark, "latency_table")
    seed = input_source(read_table(spark, data_dir, "stat_lines"), "feed", [*RECORD_KEY, "arrival_ts"])
    upsert_summaries(spark, target, consolidated_feed(spark, data_dir), seed)
    topic = input_source(read_table(spark, data_dir, "trace_records"), "topic", [*RECORD_KEY, "arrival_ts"])
    upsert_summaries(spark, target, latency_stats_batch(spark, data_dir), topic)
    return read_summary_table(spark, target)


def merge_summary_frames(*parts: DataFrame) -> DataFrame:
    """Union partial summaries and merge them per (epoch_second, uri)."""
    union = parts[0].select(*KEY, *STAT_COLS)
    for p in parts[1:]:
        union = union.unionByName(p.select(*KEY, *STAT_COLS))
    return union.groupBy(*KEY).agg(*merge_aggs())


# Reference SQL (DuckDB, stat_lines as a view) for consolidate_stat_feed.
CONSOLIDATE_STAT_FEED_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", value FROM stat_lines),
t AS (SELECT regexp_replace(value, '\r?\n$', '') AS v FROM r WHERE value IS NOT NULL),
p AS (SELECT string_split(v, ',') AS f FROM t WHERE v <> ''),
q AS (SELECT f[1] AS s, array_to_string(f[2:len(f) - 4], ',') AS u, f[len(f) - 3] AS lo, f[len(f) - 2] AS hi,
             f[len(f) - 1] AS c, f[len(f)] AS tot FROM p WHERE len(f) >= 6),
ok AS (SELECT CAST(s AS BIGINT) AS epoch_second, CASE WHEN u = 'null' THEN NULL ELSE u END AS uri,
              CAST(lo AS BIGINT) AS min_ms, CAST(hi AS BIGINT) AS max_ms, CAST(c AS BIGINT) AS n,
              CAST(tot AS BIGINT) AS total
       FROM q
       WHERE regexp_full_match(s, '-?[0-9]+') AND regexp_full_match(lo, '-?[0-9]+')
         AND regexp_full_match(hi, '-?[0-9]+') AND regexp_full_match(c, '-?[0-9]+')
         AND regexp_full_match(tot, '-?[0-9]+')
         AND TRY_CAST(s AS BIGINT) IS NOT NULL AND TRY_CAST(lo AS BIGINT) IS NOT NULL
         AND TRY_CAST(hi AS BIGINT) IS NOT NULL AND TRY_CAST(c AS BIGINT) IS NOT NULL
         AND TRY_CAST(tot AS BIGINT) IS NOT NULL)
SELECT epoch_second, uri, min(min_ms) AS min_ms, max(max_ms) AS max_ms, CAST(sum(n) AS BIGINT) AS num_samples,
       CAST(sum(total) AS BIGINT) AS total_ms
FROM ok WHERE n >= 1 AND min_ms <= max_ms GROUP BY ALL
"""
