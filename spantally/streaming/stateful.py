"""Stateful streaming jobs: running summaries, feed consolidation, sketches, dedupe, alerts and monitors.

Each job comes as ``start_*`` (a ``StreamingQuery`` over any stream of topic
rows: Kafka or a replayed table) and as a ``(spark, data_dir)`` function that
replays the stored table through the job, or states the job's final result
directly where the stream's output is an emit-once, event-time stream.

State lives in Spark's state store (checkpointed, restored on restart), in
summary tables upserted per batch id, or with the job's open rows
(:mod:`spantally.streaming.closing`), so a retried batch never counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spantally.functions.formats import is_failure, parse_stats_line
from spantally.functions.trace import decode_traces
from spantally.operators.spacing import spaced
from spantally.operators.spans import span_rows
from spantally.operators.stats import hour_of, merge_aggs, minute_of, summary_aggs
from spantally.operators.upsert import apply_batch, read_summary_table, stream_source, upsert_summaries
from spantally.plans.records import lag_summaries, record_lags, truncate_ts
from spantally.plans.rollups import error_rate_by_uri_minute
from spantally.sources.storage import fresh_dir
from spantally.sources.tables import RECORD_KEY, TRACE_RECORDS_SCHEMA, read_table, read_trace_records, spread
from spantally.streaming.closing import HIGHEST, ClosingJob
from spantally.streaming.live import run_batches, table_writer
from spantally.streaming.sources import table_stream

ID = list(RECORD_KEY)
# KLL sketch size: exact below this many spans per group; normalized rank error about 0.2% above.
KLL_K = 2000


def _run(writer, checkpoint_dir: str, available_now: bool, trigger_seconds: int) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds")
    return writer.start()


# ---------------------------------------------------------------- running summaries

def start_cumulative_stats(records: DataFrame, table_dir: str, checkpoint_dir: str, *, available_now: bool = False,
                           trigger_seconds: int = 2) -> StreamingQuery:
    """Keep running summaries per (epoch_second, uri) across batches and upsert changed keys.

    The streaming aggregation keeps one summary per key in the state store; in
    update mode each batch emits the keys it changed with their full running
    values, which replace the stored rows of the sink table.
    """
    spark = records.sparkSession
    spans = span_rows(decode_traces(records.select("value")), [], dedupe=True)
    running = spans.groupBy("epoch_second", "uri").agg(*summary_aggs())

    def each_batch(changed: DataFrame, batch_id: int) -> None:
        upsert_summaries(spark, table_dir, changed, stream_source(spark, "cumulative"), batch_id, replace=True)

    return _run(running.writeStream.outputMode("update").foreachBatch(each_batch), checkpoint_dir, available_now,
                trigger_seconds)


def stream_cumulative_latency_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the topic through the running-summary job and return the final table."""
    target = out_dir or fresh_dir(spark, "cumulative_latency")
    start_cumulative_stats(table_stream(spark, data_dir, "trace_records"), f"{target}/table", f"{target}/checkpoint",
                           available_now=True).awaitTermination()
    return read_summary_table(spark, f"{target}/table")


# ---------------------------------------------------------------- feed consolidation

def start_feed_merge(feed: DataFrame, table_dir: str, quarantine_dir: str, checkpoint_dir: str, *,
                     available_now: bool = False, trigger_seconds: int = 2) -> StreamingQuery:
    """Validate feed records as they arrive, quarantine bad ones and merge valid ones into a table.

    Record identities are remembered in the state store (``dropDuplicates``),
    so a redelivered copy in a later batch is not merged twice.
    """
    spark = feed.sparkSession
    fresh = feed.dropDuplicates(ID)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.select(*ID, "value", parse_stats_line(F.col("value")).alias("_p")).select(
            *ID, "value", "_p.*").persist()
        table_writer(quarantine_dir)(parsed.where(F.col("reason").isNotNull()).select(*ID, "reason", "value"),
                                     batch_id)
        valid = parsed.where(F.col("reason").isNull()).groupBy("epoch_second", "uri").agg(
            F.min("min_ms").alias("min_ms"), F.max("max_ms").alias("max_ms"),
            F.sum("num_samples").alias("num_samples"), F.try_sum("total_ms").alias("total_ms"))
        upsert_summaries(spark, table_dir, valid, stream_source(spark, "feed"), batch_id)
        parsed.unpersist()

    return _run(fresh.writeStream.foreachBatch(each_batch), checkpoint_dir, available_now, trigger_seconds)


def stream_merge_stat_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the feed topic through the streaming consolidation and return the merged table."""
    target = out_dir or fresh_dir(spark, "feed_merge")
    start_feed_merge(table_stream(spark, data_dir, "stat_lines"), f"{target}/table", f"{target}/quarantine",
                     f"{target}/checkpoint", available_now=True).awaitTermination()
    return read_summary_table(spark, f"{target}/table")


# ---------------------------------------------------------------- percentile sketches

def _merge_sketches(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    return stored.unionByName(incoming).groupBy("hour_second", "minute_second", "uri").agg(
        F.sum("spans").alias("spans"), F.expr("kll_merge_agg_bigint(sketch)").alias("sketch"))


def start_latency_sketches(records: DataFrame, table_dir: str, checkpoint_dir: str, *, available_now: bool = False,
                           trigger_seconds: int = 2) -> StreamingQuery:
    """Keep a mergeable KLL sketch of span latency per (minute, uri), updated batch by batch."""
    spark = records.sparkSession

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spans = span_rows(decode_traces(spread(batch.select("value"))), [], dedupe=False)
        sketches = spans.groupBy(minute_of(F.col("epoch_second")).alias("minute_second"), "uri").agg(
            F.count(F.lit(1)).alias("spans"), F.expr(f"kll_sketch_agg_bigint(duration_ms, {KLL_K})").alias("sketch"))
        apply_batch(spark, table_dir, sketches.withColumn("hour_second", hour_of(F.col("minute_second"))),
                    stream_source(spark, "sketch"), batch_id, _merge_sketches)

    return _run(records.writeStream.foreachBatch(each_batch), checkpoint_dir, available_now, trigger_seconds)


def sketch_percentiles(sketches: DataFrame) -> DataFrame:
    """p50, p95 and p99 read from the stored sketches (exact nearest-rank while a group is small)."""
    q = lambda p: F.expr(f"kll_sketch_get_quantile_bigint(sketch, {p})")
    return sketches.select("minute_second", "uri", "spans", q(0.5).alias("p50_ms"), q(0.95).alias("p95_ms"),
                           q(0.99).alias("p99_ms"))


def stream_latency_sketch_minutes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the topic through the sketch job and read percentiles per minute and URI."""
    target = out_dir or fresh_dir(spark, "latency_sketches")
    start_latency_sketches(table_stream(spark, data_dir, "trace_records"), f"{target}/table", f"{target}/checkpoint",
                           available_now=True).awaitTermination()
    return sketch_percentiles(spark.read.parquet(f"{target}/table"))


# ---------------------------------------------------------------- message dedupe

DEDUPE_HORIZON = "INTERVAL 10 MINUTES"
DEDUPE_MICROS = 600_000_000
RECORD_COLS = [f.name for f in TRACE_RECORDS_SCHEMA]
_LAST_KEPT = "text_key string, last_ts timestamp"


def first_copies(records: DataFrame, last_kept: DataFrame) -> DataFrame:
    """Records (record_key, text_key, ...) without those that arrived up to ten minutes after a kept one of the same text.

    ``last_kept`` says when a text was last kept before, which was no later than any of ``records``.
    """
    at = F.unix_micros("arrival_ts").alias("at")
    times = records.select(F.col("text_key").alias("key"), at)
    before = last_kept.select(F.col("text_key").alias("key"), F.unix_micros("last_ts").alias("at"))
    kept = spaced(times.union(before), DEDUPE_MICROS).join(before, ["key", "at"], "left_anti")
    first = records.groupBy(F.col("text_key").alias("key"), at).agg(F.min(F.struct("partition", "offset", "record_key")).alias("first"))
    return records.join(first.join(kept, ["key", "at"]).select("first.record_key"), "record_key", "left_semi")


def dedupe_job(spark: SparkSession, out_dir: str, checkpoint_dir: str, partitions: int = 1) -> ClosingJob:
    """Drop redelivered copies and same-text retries within ten minutes of the last kept copy.

    Records wait until every partition has passed their arrival time, so that
    they are judged in order of arrival.  Of the kept texts only a digest and
    the arrival time are remembered, for ten minutes.  Records with a null
    value always pass, once each.
    """
    def rows(batch: DataFrame) -> DataFrame:
        identity = F.to_json(F.struct(*ID))
        return batch.select(*RECORD_COLS, identity.alias("record_key"), F.coalesce(F.sha2("value", 256), identity).alias("text_key"),
                            F.unix_millis("arrival_ts").alias("close_ms"))

    def publish(closed: DataFrame, number: int) -> None:
        memory = f"{checkpoint_dir}/kept"
        before = spark.read.parquet(f"{memory}/{number - 1}") if number else spark.createDataFrame([], _LAST_KEPT)
        kept = first_copies(closed, before).persist()
        table_writer(out_dir)(kept.select(*RECORD_COLS), number)
        last = before.union(kept.select("text_key", "arrival_ts")).groupBy("text_key").agg(F.max("last_ts").alias("last_ts"))
        now = closed.agg(F.max("arrival_ts")).first()[0]
        if now is not None:
            last = last.where(F.col("last_ts") + F.expr(DEDUPE_HORIZON) >= F.lit(now))
        last.write.mode("overwrite").parquet(f"{memory}/{number}")
        kept.unpersist()

    return ClosingJob(spark, checkpoint_dir, rows=rows, merge=DataFrame.distinct, publish=publish, partitions=partitions)


def start_dedupe(records: DataFrame, out_dir: str, checkpoint_dir: str, *, partitions: int = 1,
                 available_now: bool = False, trigger_seconds: int = 2) -> StreamingQuery:
    """Start :func:`dedupe_job` on a stream of topic rows; kept records are appended to ``out_dir``."""
    return dedupe_job(records.sparkSession, out_dir, checkpoint_dir, partitions).start(records, available_now, trigger_seconds)


def stream_dedupe_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the topic through the dedupe job and return the kept records."""
    target = out_dir or fresh_dir(spark, "dedupe_messages")
    job = dedupe_job(spark, f"{target}/clean", f"{target}/checkpoint")
    job.start(table_stream(spark, data_dir, "trace_records"), available_now=True).awaitTermination()
    job.finish()
    return spark.read.schema(TRACE_RECORDS_SCHEMA).parquet(f"{target}/clean")


# ---------------------------------------------------------------- event-time minutes

LATE_AFTER_MS = 600_000


def minute_close_ms(minute: Column) -> Column:
    """Last arrival time that is on time for a minute; one too far ahead for milliseconds never closes."""
    return F.coalesce(F.try_add(F.try_multiply(minute + 60, F.lit(1000)), F.lit(LATE_AFTER_MS)), F.lit(HIGHEST))


def event_time_spans(records: DataFrame) -> DataFrame:
    """Spans with their minute, when it closes, and whether they arrived by then."""
    spans = span_rows(decode_traces(records.select("arrival_ts", "value")), ["arrival_ts"], dedupe=True)
    return (spans.select(minute_of(F.col("epoch_second")).alias("minute_second"), "uri", "duration_ms", "arrival_ts")
            .withColumn("close_ms", minute_close_ms(F.col("minute_second")))
            .withColumn("on_time", F.unix_millis("arrival_ts") <= F.col("close_ms")))


def minute_summaries(spans: DataFrame) -> DataFrame:
    """On-time summary and late-span count per (minute_second, uri)."""
    on = F.col("on_time")
    d = F.when(on, F.col("duration_ms"))
    return spans.groupBy("minute_second", "uri").agg(
        F.min(d).alias("min_ms"), F.max(d).alias("max_ms"), F.count(d).alias("num_samples"),
        F.try_sum(d).alias("total_ms"), F.count(F.when(~on, 1)).alias("late_spans"))


def start_event_time_minutes(records: DataFrame, out_dir: str, late_dir: str, checkpoint_dir: str, *, partitions: int = 1,
                             available_now: bool = False, trigger_seconds: int = 2) -> StreamingQuery:
    """Per-minute latency by event time, emitted once per minute after it closes.

    A minute closes when all partitions have passed the arrival time ten minutes
    after its end; until then its summaries are kept.  Spans that arrive later than that
    go to ``late_dir``.  Both folders are replaced by micro-batch on a retry.
    """
    def rows(batch: DataFrame) -> DataFrame:
        return (event_time_spans(spread(batch)).where("on_time").groupBy("close_ms", "minute_second", "uri")
                .agg(*summary_aggs()))

    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy("close_ms", "minute_second", "uri").agg(*merge_aggs())

    def publish(closed: DataFrame, number: int) -> None:
        table_writer(out_dir)(closed.drop("close_ms"), number)

    job = ClosingJob(records.sparkSession, checkpoint_dir, rows=rows, merge=merge, publish=publish, partitions=partitions)

    def each_batch(batch: DataFrame, number: int) -> None:
        late = event_time_spans(spread(batch)).where("NOT on_time")
        table_writer(late_dir)(late.select("minute_second", "uri", "duration_ms", "arrival_ts"), number)
        job.step(batch, number)

    return run_batches(records, each_batch, checkpoint_dir, available_now, trigger_seconds)


def stream_event_time_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final per-minute result of the event-time job over the whole topic: on-time summary and late count."""
    return minute_summaries(event_time_spans(read_trace_records(spark, data_dir)))


# ---------------------------------------------------------------- alerts and monitors

def stream_error_alerts(spark: SparkSession, data_dir: str, min_requests: int = 20,
                        max_error_rate: float = 0.05) -> DataFrame:
    """Minutes in which a URI's server error rate reaches ``max_error_rate`` with at least ``min_requests``."""
    rates = error_rate_by_uri_minute(spark, data_dir)
    return rates.where((F.col("requests") >= min_requests) & (F.col("error_rate") >= max_error_rate))


def start_error_alerts(records: DataFrame, alerts_dir: str, checkpoint_dir: str, *, min_requests: int = 20,
                       max_error_rate: float = 0.05, partitions: int = 1, available_now: bool = False,
                       trigger_seconds: int = 2) -> StreamingQuery:
    """Publish each (minute, uri) alert once, ten minutes after the minute's end by the slowest partition.

    Requests that arrive after that no longer count towards an alert.
    """
    def rows(batch: DataFrame) -> DataFrame:
        spans = span_rows(decode_traces(spread(batch).select("arrival_ts", "value")), ["arrival_ts"], kinds=("server",))
        minute = spans.withColumn("minute_second", minute_of(F.col("epoch_second"))).withColumn("close_ms", minute_close_ms(F.col("minute_second")))
        return (minute.where(F.unix_millis("arrival_ts") <= F.col("close_ms")).groupBy("close_ms", "minute_second", "uri")
                .agg(F.count(F.lit(1)).alias("requests"), F.count(F.when(is_failure(F.col("http_status")), 1)).alias("errors")))

    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy("close_ms", "minute_second", "uri").agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))

    def publish(closed: DataFrame, number: int) -> None:
        rates = closed.drop("close_ms").withColumn("error_rate", F.col("errors") / F.col("requests"))
        table_writer(alerts_dir)(rates.where((F.col("requests") >= min_requests) & (F.col("error_rate") >= max_error_rate)), number)

    return ClosingJob(records.sparkSession, checkpoint_dir, rows=rows, merge=merge, publish=publish,
                      partitions=partitions).start(records, available_now, trigger_seconds)


def top_hosts(per_host: DataFrame, n: int) -> DataFrame:
    """The ``n`` hosts with the most records of each minute, from counts per (minute_ts, key)."""
    minute = Window.partitionBy("minute_ts")
    ranked = per_host.select(
        "minute_ts", "key", "records", (F.col("records") / F.sum("records").over(minute)).alias("share"),
        F.row_number().over(minute.orderBy(F.col("records").desc(), F.col("key").asc_nulls_last())).alias("rank"))
    return ranked.where(F.col("rank") <= n).select("minute_ts", F.col("rank").cast("int"), "key", "records", "share")


def arrival_minute() -> list[Column]:
    """The minute in which a record arrived, and the last millisecond of it."""
    minute = truncate_ts(F.col("arrival_ts"), 60)
    return [minute.alias("minute_ts"), (F.unix_millis(minute) + 59_999).alias("close_ms")]


def stream_top_hosts_per_minute(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per arrival minute, the ``n`` hosts sending the most rows and their share of the minute."""
    rows = read_table(spark, data_dir, "trace_records").select(arrival_minute()[0], "key")
    return top_hosts(rows.groupBy("minute_ts", "key").agg(F.count(F.lit(1)).alias("records")), n)


def start_top_hosts(records: DataFrame, table_dir: str, checkpoint_dir: str, *, n: int = 3, partitions: int = 1,
                    available_now: bool = False, trigger_seconds: int = 2) -> StreamingQuery:
    """Publish the ``n`` busiest hosts of each arrival minute once all partitions have passed it."""
    def rows(batch: DataFrame) -> DataFrame:
        return batch.select(*arrival_minute(), "key").groupBy("minute_ts", "close_ms", "key").agg(F.count(F.lit(1)).alias("records"))

    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy("minute_ts", "close_ms", "key").agg(F.sum("records").alias("records"))

    def publish(closed: DataFrame, number: int) -> None:
        table_writer(table_dir)(top_hosts(closed, n), number)

    return ClosingJob(records.sparkSession, checkpoint_dir, rows=rows, merge=merge, publish=publish,
                      partitions=partitions).start(records, available_now, trigger_seconds)


def start_arrival_lag_monitor(records: DataFrame, out_dir: str, checkpoint_dir: str, *, partitions: int = 1,
                              available_now: bool = False, trigger_seconds: int = 2) -> StreamingQuery:
    """Publish the arrival delay per partition and arrival minute once all partitions have passed the minute.

    Records are kept apart until then, so redelivered copies count once.
    """
    def rows(batch: DataFrame) -> DataFrame:
        return record_lags(spread(batch)).select(*ID, *arrival_minute(), "lag_ms")

    def publish(closed: DataFrame, number: int) -> None:
        table_writer(out_dir)(lag_summaries(closed), number)

    return ClosingJob(records.sparkSession, checkpoint_dir, rows=rows, merge=DataFrame.distinct, publish=publish,
                      partitions=partitions).start(records, available_now, trigger_seconds)
