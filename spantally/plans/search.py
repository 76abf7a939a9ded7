"""Search traffic: query terms, distinct query strings and heavy-hitter queries from SR annotations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spantally.functions.text import with_nfc
from spantally.functions.trace import decode_traces
from spantally.operators.spans import annotation_rows
from spantally.sources.tables import RECORD_KEY, distinct_records, read_trace_records

ID = list(RECORD_KEY)

# Error budgets of the approximate answers.
HLL_LG_K = 14            # relative standard error 1.04 / 2^7 = 0.8%; 5% is over six standard errors


def server_receives(spark: SparkSession, data_dir: str) -> DataFrame:
    """SR annotation rows of every topic row (copies count again), before each message's first fault."""
    dec = decode_traces(read_trace_records(spark, data_dir).select("value"))
    return annotation_rows(dec, []).where(F.col("type") == "SR")


def _hour(ms_col: str) -> F.Column:
    return (F.floor(F.col(ms_col) / 3_600_000) * 3600).cast("long")


def search_term_counts(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Most frequent search terms per hour from the ``q`` parameter of request query strings.

    The q value is the text after ``q=`` in the first ``&``-part starting with
    ``q=`` (no percent-decoding); terms are its ``+``-separated pieces in NFC
    and lower case, empty pieces dropped.
    """
    sr = server_receives(spark, data_dir).where(F.col("request_query").isNotNull())
    q = F.expr("substring(try_element_at(filter(split(request_query, '&', -1), p -> startswith(p, 'q=')), 1), 3)")
    terms = sr.select(_hour("timestamp_ms").alias("hour_second"), F.explode(F.split(q, "\\+", -1)).alias("term"))
    terms = with_nfc(terms.where(F.col("term") != ""), "term").withColumn("term", F.lower("term"))
    counts = terms.groupBy("hour_second", "term").agg(F.count(F.lit(1)).alias("uses"))
    w = Window.partitionBy("hour_second").orderBy(F.col("uses").desc(), F.col("term").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("hour_second", F.col("rank").cast("int"), "term", "uses")


def distinct_queries_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request path and hour: SR count and an HLL estimate of distinct query strings.

    HLL sketches are built per task and unioned, so the shuffle carries small
    fixed-size sketches instead of the query strings; small groups are counted
    exactly by the sketch's list mode.  Sketches skip empty texts, so every query gets a leading ``?``.
    """
    sr = server_receives(spark, data_dir)
    return sr.groupBy(_hour("timestamp_ms").alias("hour_second"), "request_path").agg(
        F.count(F.lit(1)).alias("sr_count"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("?"), "request_query"), HLL_LG_K)), F.lit(0))
        .cast("long").alias("distinct_queries"))


def heavy_hitter_queries_approx(spark: SparkSession, data_dir: str, support: float = 0.001) -> DataFrame:
    """Full query strings whose frequency is at least ``support`` of all queries, with their counts.

    Every task counts its own queries first, and the counts are spread over the
    cluster by query, so no task sees the distinct queries of the whole topic.
    """
    sr = server_receives(spark, data_dir).where(F.col("request_query").isNotNull())
    counts = sr.groupBy(F.col("request_query").alias("query")).agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.agg(F.sum("est_count").alias("n"))
    return counts.join(F.broadcast(total), F.col("est_count") >= F.col("n") * support).select("query", "est_count")


def trace_sample_by_uri(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 42) -> DataFrame:
    """Up to ``k`` distinct raw records per server URI, chosen by a seeded hash (same seed, same sample)."""
    recs = distinct_records(read_trace_records(spark, data_dir).select(*ID, "value"))
    from spantally.operators.spans import span_rows
    spans = span_rows(decode_traces(recs), [*ID, "value"], kinds=("server",))
    per_uri = spans.where(F.col("uri").isNotNull()).select("uri", *ID, "value").distinct()
    w = Window.partitionBy("uri").orderBy(F.xxhash64(F.lit(seed), *ID), *ID)
    return (per_uri.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
            .select("uri", *ID, "value"))
