"""Batch jobs over the trace topic table: decoding, spans, faults and latency summaries.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the project's
Parquet tables.  Jobs that summarise traffic count every table row (redelivered
copies and producer retries count again, as the live job sees them); jobs that
describe records work on distinct record identities (topic, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spantally.functions.trace import SERVER_URI_PATH_QUERY, decode_traces
from spantally.operators.spans import annotation_rows, fault_rows, span_outcome_rows, span_rows
from spantally.operators.stats import latency_stats
from spantally.sources.storage import fresh_dir
from spantally.sources.tables import RECORD_KEY, distinct_records, read_trace_records

ID = list(RECORD_KEY)


def decoded_records(spark: SparkSession, data_dir: str, distinct: bool = True,
                    server_uri: str = "path", cols: tuple[str, ...] | None = None) -> DataFrame:
    """Trace topic rows with their decoded traces; ``distinct`` collapses redelivered copies first."""
    records = read_trace_records(spark, data_dir)
    if cols is not None:
        records = records.select(*cols)
    if distinct:
        records = distinct_records(records)
    return decode_traces(records, server_uri=server_uri)


def topic_spans(spark: SparkSession, data_dir: str, *, dedupe: bool = True, distinct: bool = False,
                kinds: tuple[str, ...] = ("server", "client"), server_uri: str = "path",
                extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """Spans of the trace topic; by default every table row counts and last-closed-wins applies.

    With ``distinct`` each record identity counts once.  Redelivered copies are
    identical and yield identical span rows, so every row is decoded in the map
    stage and the copies collapse on the span rows (identity plus close
    position), which are far smaller than the messages they came from.
    """
    records = read_trace_records(spark, data_dir).select(*ID, *extra_cols, "value")
    decoded = decode_traces(records, server_uri=server_uri)
    spans = span_rows(decoded, [*ID, *extra_cols], kinds=kinds, dedupe=dedupe)
    return spans.distinct() if distinct else spans


def latency_stats_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max, count and total span latency per start second and URI over the whole topic.

    Every row counts; spans follow the last-closed-wins rule within a message.
    One narrow decode step, then one partially-aggregated shuffle on
    (epoch_second, uri).
    """
    records = read_trace_records(spark, data_dir).select("value")
    spans = span_rows(decode_traces(records), [], dedupe=True)
    return latency_stats(spans)


def latency_stats_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``latency_stats_batch`` but each (topic, partition, offset) record counts once.

    Redelivered copies are identical, so they yield identical spans: every row
    is decoded in the map stage and the copies are collapsed on the small span
    rows (record identity, close position, second, URI, duration) rather than
    by shuffling whole messages.
    """
    spans = topic_spans(spark, data_dir, distinct=False)
    unique = spans.select(*ID, "close_pos", "epoch_second", "uri", "duration_ms").distinct()
    return latency_stats(unique)


def latency_by_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency summaries where a server span's URI is ``path?query``, telling distinct searches apart."""
    records = read_trace_records(spark, data_dir).select("value")
    spans = span_rows(decode_traces(records, server_uri=SERVER_URI_PATH_QUERY), [], dedupe=True)
    return latency_stats(spans)


def trace_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed annotation rows (SR, SS, CS, CR) of every distinct record, before its first fault."""
    return annotation_rows(decoded_records(spark, data_dir, distinct=False, cols=(*ID, "value")), ID).distinct()


def server_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end request spans: each SS paired with the latest earlier SR of its message."""
    return topic_spans(spark, data_dir, dedupe=False, distinct=True, kinds=("server",))


def client_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downstream call spans: each CR paired with the latest earlier CS of equal sequence."""
    return topic_spans(spark, data_dir, dedupe=False, distinct=True, kinds=("client",))


def span_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status text and exception message of every server and client span."""
    return span_outcome_rows(decoded_records(spark, data_dir, distinct=False, cols=(*ID, "value")), ID).distinct()


def trace_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of every distinct record after the last-closed-wins rule per (epoch_second, uri)."""
    return topic_spans(spark, data_dir, dedupe=True, distinct=True)


def trace_spans_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every server and client span of every distinct record, with no dedupe."""
    return topic_spans(spark, data_dir, dedupe=False, distinct=True)


def trace_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """First fault of every bad distinct record, with its raw value."""
    return fault_rows(decoded_records(spark, data_dir, distinct=False, cols=(*ID, "value")), ID,
                      extra_cols=["value"]).distinct()


def trace_error_quarantine(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write every faulted record with its first fault to a quarantine table and return that table.

    Bad messages never stop the job: they are routed aside with their position
    and reason while clean records flow on.
    """
    target = quarantine_dir or fresh_dir(spark, "trace_quarantine")
    trace_errors(spark, data_dir).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def land_raw_traces(spark: SparkSession, data_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Land distinct topic records with a ``valid`` flag into a table partitioned by arrival hour.

    Appends only record identities not yet landed (an anti-join on
    topic/partition/offset), so landing the same offsets again changes nothing.
    """
    from spantally.operators.landing import land_records
    target = landing_dir or fresh_dir(spark, "trace_landing")
    return land_records(spark, decoded_records(spark, data_dir), target)


def merge_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the live job's per-batch partial summaries into one summary per (epoch_second, uri).

    The partials are the rows the live feed publishes for each 2-second
    arrival window; merging them is associative and commutative, so the result
    equals the batch summary of the whole topic.
    """
    from spantally.operators.stats import merge_latency_stats as merge
    from spantally.streaming.live import feed_rows
    return merge(feed_rows(read_trace_records(spark, data_dir)))
